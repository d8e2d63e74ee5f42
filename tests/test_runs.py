"""Multi-report runs publish every report and account for it."""

import pytest

from compare import spark_rows
from shoplens.plans import runs, sales_reports, session_reports
from shoplens.sources.storage import read_published

RUNS = [
    (runs.nightly_spark_reports, 10),
    (runs.funnel_conversion_analysis, 4),
    (runs.chart_data_refresh, 7),
    (runs.document_store_reports, 3),
    (runs.session_store_queries, 4),
    (runs.integrated_analytics_run, 7),
]


@pytest.mark.parametrize("run,reports", RUNS, ids=[r[0].__name__ for r in RUNS])
def test_run_publishes_each_report(spark, data_root, out_dir, run, reports):
    summary = run(spark, str(data_root / "sf0.01"), location=out_dir).collect()
    assert len(summary) == reports
    for row in summary:
        assert read_published(spark, row["location"]).count() == row["rows"]
    assert sum(r["rows"] for r in summary) > 0


def test_nightly_reports_equal_the_single_reports(spark, data_root, out_dir):
    data_dir = str(data_root / "odd")
    published = {r["report"]: r["location"] for r in runs.nightly_spark_reports(spark, data_dir, location=out_dir).collect()}
    for job in (sales_reports.top_customers, sales_reports.payment_revenue, sales_reports.monthly_revenue,
                sales_reports.category_performance, session_reports.device_conversion):
        assert sorted(map(str, spark_rows(read_published(spark, published[job.__name__])))) == sorted(map(str, spark_rows(job(spark, data_dir))))
