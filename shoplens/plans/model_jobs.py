"""Model jobs: fit, save and score, reading tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import demand, learning, spend_forecast
from shoplens.operators.canonical import unique_orders
from shoplens.sources.storage import new_version, publish, read_published, shared_dir, work_dir
from shoplens.sources.tables import read_table


def conversion_propensity(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Fit the propensity model, save it as a new version under ``location``/model
    and publish the scores; a rerun adds a version instead of failing on the old one."""
    location = location or work_dir(spark, "conversion_propensity")
    model_path = f"{location}/model/version={new_version()}"
    scores = learning.conversion_propensity(read_table(spark, data_dir, "web_sessions"), model_path)
    publish(scores, f"{location}/scores")
    return read_published(spark, f"{location}/scores")


def implicit_recommendations(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    shared_dir(spark)
    location = location or work_dir(spark, "recommendations")
    orders = unique_orders(read_table(spark, data_dir, "purchases"))
    recs = learning.implicit_recommendations(orders, read_table(spark, data_dir, "products"))
    publish(recs, location)
    return read_published(spark, location)


def spend_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    shared_dir(spark)
    return learning.spend_clusters(unique_orders(read_table(spark, data_dir, "purchases")), k)


def demand_forecast(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the forecast of units per product for the next two weeks."""
    location = location or work_dir(spark, "demand_forecast")
    orders = unique_orders(read_table(spark, data_dir, "purchases").select("transaction_id", "user_id", "timestamp", "items"))
    publish(demand.demand_forecast(read_table(spark, data_dir, "products"), orders), location)
    return read_published(spark, location)


def customer_value_forecast(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish the forecast of each buyer's spend in the next thirty days."""
    location = location or work_dir(spark, "spend_forecast")
    orders = unique_orders(read_table(spark, data_dir, "purchases").select("transaction_id", "user_id", "timestamp", "total"))
    publish(spend_forecast.customer_value_forecast(orders), location)
    return read_published(spark, location)
