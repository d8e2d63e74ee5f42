"""Scheduled runs that produce several reports together.

Each run publishes every report under ``location/<report>`` and returns one
summary row per report (name, row count, where it was published). Inputs
that several reports share are published once and read back, so the run
scans and de-duplicates each raw table a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.money import short_label
from shoplens.operators import affinity, cleaning, customers, engagement, keyed_sessions as ks, sales
from shoplens.operators.canonical import latest_sessions
from shoplens.sources.storage import publish, read_published, shared_dir, work_dir
from shoplens.sources.tables import read_table

SUMMARY_SCHEMA = "report string, rows bigint, location string"


def publish_reports(spark: SparkSession, location: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Publish each report and return ``report, rows, location`` per report."""
    rows = []
    for name, df in reports.items():
        target = f"{location}/{name}"
        publish(df, target)
        rows.append((name, read_published(spark, target).count(), target))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def _stage(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Publish an intermediate once and continue from the published copy."""
    publish(df, location)
    return read_published(spark, location)


def nightly_spark_reports(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load with fixed schemas, clean and publish, then report on sales, devices, product affinity and cohorts."""
    shared_dir(spark)
    location = location or work_dir(spark, "nightly")
    publish(cleaning.clean_users(read_table(spark, data_dir, "shoppers")), f"{location}/clean/users")
    publish(cleaning.clean_products(read_table(spark, data_dir, "products")), f"{location}/clean/products")
    orders = _stage(spark, cleaning.clean_transactions(read_table(spark, data_dir, "purchases")), f"{location}/clean/transactions")
    sessions = _stage(spark, cleaning.clean_sessions(read_table(spark, data_dir, "web_sessions")), f"{location}/clean/sessions")
    by_device = sessions.withColumn("device_profile", F.struct(F.col("device_type").alias("type")))
    reports = {
        "top_customers": sales.top_customers(orders),
        "payment_revenue": sales.payment_revenue(orders),
        "monthly_revenue": sales.monthly_revenue(orders),
        "category_performance": sales.category_performance(orders, read_table(spark, data_dir, "products")),
        "device_conversion": engagement.device_conversion(by_device),
    }
    pairs = _stage(spark, affinity.product_pairs(orders), f"{location}/stage/product_pairs")
    reports.update(
        {
            "multi_product_baskets": affinity.multi_product_baskets(orders),
            "product_pairs": pairs,
            "top_product_pairs": affinity.top_product_pairs(pairs),
            "also_bought": affinity.also_bought(pairs),
            "cohort_spending": customers.cohort_spending(read_table(spark, data_dir, "shoppers"), orders),
        }
    )
    return publish_reports(spark, f"{location}/reports", reports)


def funnel_conversion_analysis(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The purchase funnel with conversion by device and referrer and status counts."""
    location = location or work_dir(spark, "funnel_analysis")
    sessions = _stage(spark, latest_sessions(read_table(spark, data_dir, "web_sessions")), f"{location}/stage/sessions")
    return publish_reports(
        spark,
        f"{location}/reports",
        {
            "conversion_funnel": engagement.conversion_funnel(sessions),
            "device_conversion": engagement.device_conversion(sessions),
            "referrer_conversion": engagement.referrer_conversion(sessions),
            "status_distribution": engagement.status_distribution(sessions),
        },
    )


def chart_data_refresh(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Recompute the data behind the six dashboard charts."""
    shared_dir(spark)
    location = location or work_dir(spark, "charts")
    orders = _stage(spark, cleaning.clean_transactions(read_table(spark, data_dir, "purchases")), f"{location}/stage/orders")
    sessions = _stage(spark, latest_sessions(read_table(spark, data_dir, "web_sessions")), f"{location}/stage/sessions")
    products = read_table(spark, data_dir, "products")
    categories = read_table(spark, data_dir, "categories")
    return publish_reports(
        spark,
        f"{location}/charts",
        {
            "revenue_by_category": sales.top_categories_by_name(orders, products, categories).withColumn(
                "label", short_label("category_name", 20)
            ),
            "customer_segments": customers.percentile_segments(orders),
            "conversion_funnel": engagement.funnel_dropoff(sessions),
            "monthly_revenue": sales.revenue_trend(orders),
            "top_products": sales.top_selling_products(orders, products).withColumn(
                "label", short_label("product_name", 18)
            ),
            "device_performance": engagement.device_conversion(sessions),
            "referrer_performance": engagement.referrer_conversion(sessions),
        },
    )


def document_store_reports(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Best-selling products, revenue by category and order-frequency segments."""
    location = location or work_dir(spark, "order_reports")
    orders = _stage(spark, cleaning.clean_transactions(read_table(spark, data_dir, "purchases")), f"{location}/stage/orders")
    products = read_table(spark, data_dir, "products")
    categories = read_table(spark, data_dir, "categories")
    return publish_reports(
        spark,
        f"{location}/reports",
        {
            "top_selling_products": sales.top_selling_products(orders, products),
            "revenue_by_category": sales.revenue_by_category(orders, products, categories, total_row=True),
            "frequency_segments": customers.frequency_segments(orders, total_row=True),
        },
    )


def session_store_queries(
    spark: SparkSession, data_dir: str, location: str | None = None, user_id: str = "user_000000007"
) -> DataFrame:
    """Load the keyed session store, then run the keyed queries against the published table.

    The store is range-partitioned and sorted by ``row_key``, so the prefix
    and point lookups are pushed into the Parquet scan and skip most files.
    """
    location = location or work_dir(spark, "session_queries")
    store = _stage(spark, ks.keyed_sessions(read_table(spark, data_dir, "web_sessions")), f"{location}/store")
    first = ks.converted_sessions(store, 1).select("row_key").first()
    return publish_reports(
        spark,
        f"{location}/reports",
        {
            "user_sessions": ks.user_sessions(store, user_id),
            "converted_sessions": ks.converted_sessions(store),
            "session_details": ks.session_details(store, first["row_key"] if first else ""),
            "device_counts": store.groupBy(F.coalesce("device_type", F.lit("unknown")).alias("device_type"))
            .agg(F.count("*").alias("sessions"))
            .orderBy(F.col("sessions").desc()),
        },
    )


def integrated_analytics_run(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Lifetime value with tiers, the session funnel with breakdowns, and the dashboard."""
    location = location or work_dir(spark, "integrated")
    orders = _stage(spark, cleaning.clean_transactions(read_table(spark, data_dir, "purchases")), f"{location}/stage/orders")
    sessions = _stage(spark, latest_sessions(read_table(spark, data_dir, "web_sessions")), f"{location}/stage/sessions")
    return publish_reports(
        spark,
        f"{location}/reports",
        {
            "customer_lifetime_value": customers.customer_lifetime_value(orders),
            "clv_segments": customers.clv_segments(orders),
            "conversion_funnel": engagement.conversion_funnel(sessions),
            "device_conversion": engagement.device_conversion(sessions),
            "referrer_conversion": engagement.referrer_conversion(sessions),
            "status_distribution": engagement.status_distribution(sessions),
            "integrated_dashboard": engagement.integrated_dashboard(
                orders, read_table(spark, data_dir, "shoppers"), read_table(spark, data_dir, "products"), sessions
            ),
        },
    )
