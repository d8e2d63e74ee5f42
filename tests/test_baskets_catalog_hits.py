"""Bought-together, catalog and click-stream jobs against their reference SQL."""

import pytest

from compare import assert_same, duck
from shoplens.operators import affinity, catalog, journeys
from shoplens.plans import basket_reports as baskets
from shoplens.plans import clickstream_reports as clicks

CASES = [
    (baskets.multi_product_baskets, affinity.MULTI_PRODUCT_BASKETS_SQL),
    (baskets.product_pairs, affinity.PRODUCT_PAIRS_SQL),
    (baskets.top_product_pairs, affinity.TOP_PRODUCT_PAIRS_SQL),
    (baskets.also_bought, affinity.ALSO_BOUGHT_SQL),
    (baskets.current_prices, catalog.CURRENT_PRICES_SQL),
    (baskets.order_totals, catalog.ORDER_TOTALS_SQL),
    (baskets.stock_ledger, catalog.STOCK_LEDGER_SQL),
    (baskets.sellable_products, catalog.SELLABLE_PRODUCTS_SQL),
    (baskets.restock_alerts, catalog.RESTOCK_ALERTS_SQL),
    (clicks.page_dwell, journeys.PAGE_DWELL_SQL),
    (clicks.session_summary, journeys.SESSION_SUMMARY_SQL),
    (clicks.session_carts, journeys.SESSION_CARTS_SQL),
    (clicks.late_hit_report, journeys.LATE_HIT_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
