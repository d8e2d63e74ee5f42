"""Reports on what follows an order or a search, read straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import order_history, searches
from shoplens.operators.canonical import unique_hits, unique_orders
from shoplens.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return unique_orders(read_table(spark, data_dir, "purchases").select("transaction_id", "timestamp", *columns))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history.repeat_purchase_gaps(read_table(spark, data_dir, "shoppers"), _orders(spark, data_dir, "user_id"))


def price_change_impact(spark: SparkSession, data_dir: str, weeks: int = 4) -> DataFrame:
    orders = _orders(spark, data_dir, "user_id", "items")
    return order_history.price_change_impact(read_table(spark, data_dir, "products"), orders, weeks)


def fulfilment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history.fulfilment_report(_orders(spark, data_dir), read_table(spark, data_dir, "order_status_changes"))


def refund_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_history.refund_report(_orders(spark, data_dir, "total"), read_table(spark, data_dir, "order_status_changes"))


def search_term_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.search_term_report(unique_hits(read_table(spark, data_dir, "page_hits")))
