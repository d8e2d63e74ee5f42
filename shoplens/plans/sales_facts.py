"""Jobs on the order-line sales table and on sessions matched to visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.canonical import latest_sessions, unique_hits, unique_orders
from shoplens.operators.sales_cube import sales_cube as cube_of
from shoplens.operators.sales_facts import priced_orders, sales_lines, unbalanced_orders
from shoplens.operators.session_matching import session_visits
from shoplens.sources.storage import publish, read_published, work_dir
from shoplens.sources.tables import read_table


def sales_fact_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the sales table and, beside it, the orders whose lines do not come to their total."""
    location = location or work_dir(spark, "sales_facts")
    priced = priced_orders(unique_orders(read_table(spark, data_dir, "purchases")))
    sessions = latest_sessions(read_table(spark, data_dir, "web_sessions").select("session_id", "source_file", "referrer"))
    lines = sales_lines(priced, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "shoppers"), sessions)
    publish(unbalanced_orders(priced), f"{location}/unbalanced_orders")
    publish(lines, f"{location}/sales")
    return read_published(spark, f"{location}/sales")


def sales_cube(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the cube over a freshly loaded sales table."""
    location = location or work_dir(spark, "sales_cube")
    lines = sales_fact_load(spark, data_dir, location)
    publish(cube_of(lines, read_table(spark, data_dir, "shoppers")), f"{location}/cube")
    return read_published(spark, f"{location}/cube")


def session_to_visit_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sessions and the visits that either collector recorded for the same user at the same time."""
    columns = ["hit_id", "visitor_id", "event_time", "user_id"]
    sessions = latest_sessions(read_table(spark, data_dir, "web_sessions").select(
        "session_id", "source_file", "user_id", "start_time", "end_time"))
    plain = unique_hits(read_table(spark, data_dir, "page_hits").select(*columns)).withColumn("session_id", F.lit(None).cast("string"))
    tagged = unique_hits(read_table(spark, data_dir, "session_hits").select(*columns, "session_id"))
    return session_visits(sessions, plain.unionByName(tagged))
