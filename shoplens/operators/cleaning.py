"""Cleaning: one row per key, typed and flattened.

Survivors are chosen deterministically (by the remaining columns, maps
compared through their sorted entries), so a rerun or a retried task picks
the same copy and derived figures such as the mean price agree with the rows
that are published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shoplens.functions.money import avg_money
from shoplens.functions import sqltext as sql
from shoplens.operators.canonical import latest_sessions, unique_orders
from shoplens.schemas import MONEY


def comparable(df: DataFrame, name: str):
    """A sortable, equality-safe form of a column (maps become sorted entry arrays)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (all null keys form one group), chosen deterministically."""
    others = [comparable(df, c).asc_nulls_first() for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*others)
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def clean_users(shoppers: DataFrame) -> DataFrame:
    """Shoppers, one per ``user_id`` (null ids kept as one row), dates and location lifted."""
    return one_per_key(shoppers, "user_id").select(
        "user_id",
        F.to_date("registration_date").alias("registration_date"),
        F.to_date("last_active").alias("last_active"),
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.country").alias("country"),
    )


def mean_price(products: DataFrame):
    """Mean non-null ``base_price`` rounded half up to cents (a scalar; runs a job)."""
    return products.agg(avg_money(F.sum("base_price"), F.count("base_price")).alias("m")).first()["m"]


def clean_products(products: DataFrame) -> DataFrame:
    """Products, one per ``product_id``; a missing price takes the mean price.

    The mean is taken over the deduplicated rows. It is one scalar, computed
    by a global aggregate and applied as a literal.
    """
    deduped = one_per_key(products, "product_id").select(
        "product_id", "name", "category_id", "base_price", "current_stock", "is_active", "creation_date"
    )
    mean = mean_price(deduped)
    fill = F.lit(mean).cast(MONEY) if mean is not None else F.lit(None).cast(MONEY)
    return deduped.withColumn("base_price", F.coalesce(F.col("base_price"), fill).cast(MONEY))


def clean_transactions(purchases: DataFrame) -> DataFrame:
    """Orders, one per ``transaction_id``, with calendar date, month and year."""
    day = F.to_date("timestamp")
    return unique_orders(purchases).select(
        "*",
        day.alias("transaction_date"),
        F.month(day).alias("transaction_month"),
        F.year(day).alias("transaction_year"),
    )


def clean_sessions(web_sessions: DataFrame) -> DataFrame:
    """Sessions, one per ``session_id`` (newest file), with date and device fields."""
    return latest_sessions(web_sessions).select(
        "session_id",
        "user_id",
        "start_time",
        "end_time",
        "duration_seconds",
        "conversion_status",
        "referrer",
        "source_file",
        F.to_date("start_time").alias("session_date"),
        F.col("device_profile.type").alias("device_type"),
        F.col("device_profile.os").alias("device_os"),
        F.col("device_profile.browser").alias("device_browser"),
    )


# Reference SQL (DuckDB, raw tables as views) stating what each cleaning returns.

CLEAN_TRANSACTIONS_SQL = f"""
WITH {sql.ORDERS}
SELECT *, CAST("timestamp" AS DATE) AS transaction_date, CAST(month("timestamp") AS INTEGER) AS transaction_month,
       CAST(year("timestamp") AS INTEGER) AS transaction_year
FROM orders
"""

CLEAN_SESSIONS_SQL = f"""
WITH {sql.SESSIONS}
SELECT session_id, user_id, start_time, end_time, duration_seconds, conversion_status, referrer, source_file,
       CAST(start_time AS DATE) AS session_date, device_profile."type" AS device_type,
       device_profile.os AS device_os, device_profile.browser AS device_browser
FROM sessions
"""
