"""Visit and click-stream jobs over the raw hits, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import journeys
from shoplens.operators.canonical import unique_hits
from shoplens.sources.tables import read_table


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_hits(read_table(spark, data_dir, "page_hits"))


def page_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.page_dwell(_hits(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_summary(_hits(spark, data_dir))


def session_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.session_carts(_hits(spark, data_dir))


def late_hit_report(spark: SparkSession, data_dir: str, late_minutes: int = 5) -> DataFrame:
    return journeys.late_hit_report(_hits(spark, data_dir), late_minutes)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.approx_daily_visitors(read_table(spark, data_dir, "page_hits"))


def approx_top_viewed_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Copies of a hit are identical, so other hits go before copies are looked for."""
    views = journeys.product_views(read_table(spark, data_dir, "page_hits"))
    return journeys.top_viewed_products(unique_hits(views), k)
