"""Bought-together and catalog jobs, read straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import affinity, catalog
from shoplens.operators.canonical import unique_orders
from shoplens.sources.storage import shared_dir
from shoplens.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_orders(read_table(spark, data_dir, "purchases"))


def multi_product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.multi_product_baskets(_orders(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.product_pairs(_orders(spark, data_dir))


def top_product_pairs(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    return affinity.top_product_pairs(affinity.product_pairs(_orders(spark, data_dir)), limit)


def also_bought(spark: SparkSession, data_dir: str, product_id: str = "prod_000001", limit: int = 5) -> DataFrame:
    """Copies of an order are identical, so orders without the product go before copies are looked for."""
    holding = read_table(spark, data_dir, "purchases").where(F.exists("items", lambda line: line["product_id"] == product_id))
    return affinity.also_bought(affinity.product_pairs(unique_orders(holding)), product_id, limit)


def bundle_rules(spark: SparkSession, data_dir: str, min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    return affinity.bundle_rules(_orders(spark, data_dir), min_support, min_confidence)


def co_purchase_components(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    shared_dir(spark)
    return affinity.co_purchase_components(affinity.product_pairs(_orders(spark, data_dir)), min_count)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.current_prices(read_table(spark, data_dir, "products"))


def order_totals(spark: SparkSession, data_dir: str, discount_rate: float = 0.10) -> DataFrame:
    return catalog.order_totals(_orders(spark, data_dir), discount_rate)


def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.stock_ledger(read_table(spark, data_dir, "products"), _orders(spark, data_dir))


def sellable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.sellable_products(read_table(spark, data_dir, "products"), read_table(spark, data_dir, "categories"))


def restock_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    return catalog.restock_alerts(read_table(spark, data_dir, "products"), _orders(spark, data_dir), threshold)
