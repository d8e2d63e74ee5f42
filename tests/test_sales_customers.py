"""Order and customer reports against their reference SQL."""

import pytest

from compare import assert_same, duck
from shoplens.operators import customers, sales
from shoplens.plans import sales_reports as reports

CASES = [
    (reports.top_customers, sales.TOP_CUSTOMERS_SQL),
    (reports.payment_revenue, sales.PAYMENT_REVENUE_SQL),
    (reports.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    (reports.revenue_trend, sales.REVENUE_TREND_SQL),
    (reports.category_performance, sales.CATEGORY_PERFORMANCE_SQL),
    (reports.top_selling_products, sales.TOP_SELLING_PRODUCTS_SQL),
    (reports.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (reports.top_categories_by_name, sales.TOP_CATEGORIES_BY_NAME_SQL),
    (reports.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    (reports.clv_segments, customers.CLV_SEGMENTS_SQL),
    (reports.frequency_segments, customers.FREQUENCY_SEGMENTS_SQL),
    (reports.percentile_segments, customers.PERCENTILE_SEGMENTS_SQL),
    (reports.cohort_spending, customers.COHORT_SPENDING_SQL),
    (reports.cohort_retention, customers.COHORT_RETENTION_SQL),
    (reports.new_vs_returning_revenue, customers.NEW_VS_RETURNING_REVENUE_SQL),
    (reports.shopper_profile, customers.SHOPPER_PROFILE_SQL),
    (reports.geo_revenue, customers.GEO_REVENUE_SQL),
    (reports.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_revenue_reports_add_up_to_the_dashboard(spark, data_root):
    from shoplens.plans import session_reports

    data_dir = str(data_root / "odd")
    dash = session_reports.integrated_dashboard(spark, data_dir).first()
    total = dash["total_revenue"]
    assert sum(r["total_revenue"] for r in reports.payment_revenue(spark, data_dir).collect()) == total
    assert sum(r["revenue"] for r in reports.monthly_revenue(spark, data_dir).collect()) == total
    assert sum(r["revenue"] for r in reports.revenue_trend(spark, data_dir).collect()) == total
    segments = reports.clv_segments(spark, data_dir).collect()
    assert sum(r["customer_count"] for r in segments) == dash["unique_customers"]
    bins = reports.frequency_segments(spark, data_dir).collect()
    assert sum(r["customer_count"] for r in bins) == dash["unique_customers"]
    tiers = reports.percentile_segments(spark, data_dir).collect()
    assert sum(r["count"] for r in tiers) == dash["unique_customers"]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from shoplens.operators.canonical import unique_orders
    from shoplens.sources.tables import read_table

    data_dir = str(data_root / "sf0.01")
    orders = unique_orders(read_table(spark, data_dir, "purchases"))
    a = sorted(map(tuple, sales.payment_revenue(orders).collect()))
    b = sorted(map(tuple, sales.payment_revenue(orders.repartition(17, "user_id")).collect()))
    assert a == b
    c = sorted(map(tuple, customers.clv_segments(orders.repartition(3)).collect()))
    d = sorted(map(tuple, customers.clv_segments(orders).collect()))
    assert c == d
