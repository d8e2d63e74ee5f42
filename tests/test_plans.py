"""Physical plan checks: pushdown, top-k, no cartesian products, no Python in relational reports."""

import pytest

from shoplens.operators import keyed_sessions as ks
from shoplens.plans import basket_reports, sales_reports, session_reports
from shoplens.sources.storage import publish, read_published
from shoplens.sources.tables import read_table

RELATIONAL = [
    sales_reports.top_customers,
    sales_reports.payment_revenue,
    sales_reports.revenue_trend,
    sales_reports.category_performance,
    sales_reports.top_selling_products,
    sales_reports.revenue_by_category,
    sales_reports.cohort_spending,
    sales_reports.cohort_retention,
    sales_reports.geo_revenue,
    session_reports.conversion_funnel,
    session_reports.funnel_dropoff,
    session_reports.integrated_dashboard,
    session_reports.daily_kpis,
    session_reports.conversion_reconciliation,
    session_reports.page_transitions,
    basket_reports.product_pairs,
    basket_reports.also_bought,
    basket_reports.order_totals,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_cartesian_product_or_python(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text


def test_top_k_is_a_bounded_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_text(sales_reports.top_customers(spark, sf_dir))


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(sales_reports.payment_revenue(spark, sf_dir))
    assert "ReadSchema: struct<transaction_id:string,total:decimal(18,2),payment_method:string>" in text


def test_keyed_lookups_push_filters_into_the_store_scan(spark, sf_dir, out_dir):
    store = f"{out_dir}/store"
    publish(ks.keyed_sessions(read_table(spark, sf_dir, "web_sessions")), store, range_by="row_key", sort_by="row_key")
    table = read_published(spark, store)
    prefix = plan_text(ks.user_sessions(table, "user_000000007"))
    assert "StringStartsWith(row_key,user_000000007_)" in prefix
    point = plan_text(ks.session_details(table, "user_000000007_2026-07-01T00:00:00"))
    assert "EqualTo(row_key,user_000000007_2026-07-01T00:00:00)" in point
