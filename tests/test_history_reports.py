"""Reports on repeat purchases, price changes, delivery, refunds and searches against their reference SQL."""

import pytest

from compare import assert_same, duck
from shoplens.operators import order_history, searches
from shoplens.plans import history_reports as reports

CASES = [
    (reports.repeat_purchase_gaps, order_history.REPEAT_PURCHASE_GAPS_SQL),
    (reports.price_change_impact, order_history.PRICE_CHANGE_IMPACT_SQL),
    (reports.fulfilment_report, order_history.FULFILMENT_REPORT_SQL),
    (reports.refund_report, order_history.REFUND_REPORT_SQL),
    (reports.search_term_report, searches.SEARCH_TERM_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
