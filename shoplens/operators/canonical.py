"""One row per business key.

The raw feeds redeliver rows: orders and click hits arrive more than once,
stored sessions reappear in later export files, and catalog rows repeat with
a different stock figure. Every report starts from these canonical views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timetext import session_file_number


def unique_orders(purchases: DataFrame) -> DataFrame:
    """Orders, one row per ``transaction_id`` (redeliveries are identical copies)."""
    return purchases.dropDuplicates(["transaction_id"])


def unique_hits(page_hits: DataFrame) -> DataFrame:
    """Click hits, one row per ``hit_id`` (redeliveries are identical copies)."""
    return page_hits.dropDuplicates(["hit_id"])


def latest_sessions(web_sessions: DataFrame) -> DataFrame:
    """Stored sessions, one row per ``session_id``: the copy from the newest file.

    Files are ``sessions_<n>.json`` and a higher ``n`` is newer; copies within
    one file are identical. ``row_number() = 1`` lets Spark apply the group
    limit on the map side before the shuffle.
    """
    w = Window.partitionBy("session_id").orderBy(
        session_file_number("source_file").desc_nulls_last(), F.col("source_file").desc()
    )
    return (
        web_sessions.withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """Per ``product_id`` the smallest non-null name and category of its copies."""
    return products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("name").alias("name"), F.min("category_id").alias("category_id")
    )


def category_names(categories: DataFrame) -> DataFrame:
    """Per ``category_id`` the smallest non-null name of its copies."""
    return categories.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min("name").alias("category_name")
    )


def stock_catalog(products: DataFrame) -> DataFrame:
    """One product row per ``product_id``: the copy with the smallest stock (null as 0)."""
    w = Window.partitionBy("product_id").orderBy(
        F.coalesce(F.col("current_stock"), F.lit(0)), F.col("current_stock").asc_nulls_first()
    )
    return (
        products.where(F.col("product_id").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``items``, with its 1-based ``position``.

    Carries the order's ``transaction_id``, ``user_id`` and ``timestamp``;
    null or empty ``items`` give no rows.
    """
    return orders.select(
        "transaction_id",
        "user_id",
        "timestamp",
        F.posexplode("items").alias("_pos", "_line"),
    ).select(
        "transaction_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "user_id",
        "timestamp",
        F.col("_line.product_id").alias("product_id"),
        F.col("_line.quantity").alias("quantity"),
        F.col("_line.unit_price").alias("unit_price"),
        F.col("_line.subtotal").alias("subtotal"),
    )
