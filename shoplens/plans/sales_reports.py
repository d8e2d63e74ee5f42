"""Order and revenue reports, read straight from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import customers, sales
from shoplens.operators.canonical import unique_orders
from shoplens.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_orders(read_table(spark, data_dir, "purchases"))


def top_customers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return sales.top_customers(_orders(spark, data_dir), limit)


def payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payment_revenue(_orders(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(_orders(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_trend(_orders(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return sales.category_performance(_orders(spark, data_dir), products, limit)


def top_selling_products(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return sales.top_selling_products(_orders(spark, data_dir), products, limit)


def revenue_by_category(spark: SparkSession, data_dir: str, total_row: bool = False) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    categories = read_table(spark, data_dir, "categories")
    return sales.revenue_by_category(_orders(spark, data_dir), products, categories, total_row)


def top_categories_by_name(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    categories = read_table(spark, data_dir, "categories")
    return sales.top_categories_by_name(_orders(spark, data_dir), products, categories, limit)


def customer_lifetime_value(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    return customers.customer_lifetime_value(_orders(spark, data_dir), limit)


def clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_segments(_orders(spark, data_dir))


def frequency_segments(spark: SparkSession, data_dir: str, total_row: bool = False) -> DataFrame:
    return customers.frequency_segments(_orders(spark, data_dir), total_row=total_row)


def percentile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.percentile_segments(_orders(spark, data_dir))


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_spend_percentiles(_orders(spark, data_dir))


def cohort_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers")
    return customers.cohort_spending(shoppers, _orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers")
    return customers.cohort_retention(shoppers, _orders(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_orders(spark, data_dir))


def shopper_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers")
    sessions = read_table(spark, data_dir, "web_sessions")
    return customers.shopper_profile(shoppers, sessions, _orders(spark, data_dir))


def geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = read_table(spark, data_dir, "shoppers")
    return customers.geo_revenue(_orders(spark, data_dir), shoppers)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_orders(spark, data_dir))
