"""Session reports and the keyed session store against their reference SQL."""

import pytest

from compare import assert_same, duck
from shoplens.operators import engagement, keyed_sessions
from shoplens.plans import session_reports as reports

CASES = [
    (reports.conversion_funnel, engagement.CONVERSION_FUNNEL_SQL),
    (reports.funnel_dropoff, engagement.FUNNEL_DROPOFF_SQL),
    (reports.device_conversion, engagement.DEVICE_CONVERSION_SQL),
    (reports.referrer_conversion, engagement.REFERRER_CONVERSION_SQL),
    (reports.status_distribution, engagement.STATUS_DISTRIBUTION_SQL),
    (reports.device_referrer_conversion, engagement.DEVICE_REFERRER_CONVERSION_SQL),
    (reports.device_share, engagement.DEVICE_SHARE_SQL),
    (reports.engagement_kpis, engagement.ENGAGEMENT_KPIS_SQL),
    (reports.integrated_dashboard, engagement.INTEGRATED_DASHBOARD_SQL),
    (reports.daily_kpis, engagement.DAILY_KPIS_SQL),
    (reports.conversion_reconciliation, engagement.CONVERSION_RECONCILIATION_SQL),
    (reports.order_attribution, engagement.ORDER_ATTRIBUTION_SQL),
    (reports.abandoned_cart_value, engagement.ABANDONED_CART_VALUE_SQL),
    (reports.category_view_to_purchase, engagement.CATEGORY_VIEW_TO_PURCHASE_SQL),
    (reports.page_transitions, engagement.PAGE_TRANSITIONS_SQL),
    (reports.session_flatten, keyed_sessions.SESSION_FLATTEN_SQL),
    (reports.session_store_load, keyed_sessions.SESSION_STORE_LOAD_SQL),
    (reports.session_upsert, keyed_sessions.SESSION_STORE_LOAD_SQL),
    (reports.session_head, keyed_sessions.SESSION_HEAD_SQL),
    (reports.user_sessions, keyed_sessions.USER_SESSIONS_SQL),
    (reports.converted_sessions, keyed_sessions.CONVERTED_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("cut", [0, 7, 100])
def test_upsert_equals_full_load_for_any_cut(spark, data_root, cut):
    data_dir = str(data_root / "sf0.01")
    assert_same(reports.session_upsert(spark, data_dir, cut=cut), duck(data_dir), keyed_sessions.SESSION_STORE_LOAD_SQL)


def test_stationary_shares_sum_to_one_and_are_fixed(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    shares = {r["page_type"]: r["share"] for r in reports.page_flow_stationary(spark, data_dir).collect()}
    assert abs(sum(shares.values()) - 1) < 1e-9
    trans = reports.page_transitions(spark, data_dir).collect()
    entry = {r["to_page"]: r["probability"] for r in trans if r["from_page"] is None}
    moves = {}
    for r in trans:
        if r["from_page"] is not None:
            moves.setdefault(r["from_page"], {})[r["to_page"]] = r["probability"]
    for page in shares:
        inflow = sum(shares[f] * moves.get(f, entry).get(page, 0.0) for f in shares)
        assert abs(inflow - shares[page]) < 1e-9 * max(1.0, shares[page])
