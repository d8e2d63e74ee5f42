"""The sales cube: totals for every combination of four dimensions, and all their subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timetext import month_key
from shoplens.operators.sales_facts import SALES_FACT_LOAD_SQL
from shoplens.schemas import MONEY

DIMENSIONS = ["month", "category_id", "country", "referrer"]


def sales_cube(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue by month, category, country and referrer, with all subtotals.

    ``lines`` is the order-line sales table. A missing value is ``unknown``; a
    dimension that is summed over is null.

    Of the four dimensions only the category differs between the lines of an
    order. So an order is counted once for each of its categories and once for all
    of them together, and no distinct count over lines is needed. Totals per
    buyer are formed first; only these small rows are repeated for the subtotals.
    """
    named = lambda column: F.coalesce(column, F.lit("unknown"))
    countries = shoppers.where("user_id is not null").groupBy("user_id").agg(F.min("geo_data.country").alias("country"))
    month = named(month_key("timestamp")).alias("month")
    per_category = lines.groupBy("transaction_id", "user_id", month, named(F.col("category_id")).alias("category_id"), named(F.col("referrer")).alias("referrer")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"), F.sum("net").alias("revenue"))
    per_order = per_category.groupBy("transaction_id", "user_id", "month", "referrer").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    per_buyer = (
        per_category.unionByName(per_order.withColumn("category_id", F.lit(None).cast("string")))
        .groupBy("user_id", "month", "category_id", "referrer")
        .agg(F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .join(countries, "user_id", "left").withColumn("country", named(F.col("country")))
    )
    others = [d for d in DIMENSIONS if d != "category_id"]
    subtotals = per_buyer.withColumn("summed", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(others) - 1)))).select(
        "user_id", "category_id", "orders", "units", "revenue",
        *[F.when(F.col("summed").bitwiseAND(2**i) == 0, F.col(d)).alias(d) for i, d in enumerate(others)])
    return (
        subtotals.groupBy("user_id", *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in ("orders", "units", "revenue")])
        .groupBy(*DIMENSIONS).agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("units").alias("units"), F.sum("revenue").cast(MONEY).alias("revenue"))
    )


# Reference SQL (DuckDB, raw tables as views) stating what the cube holds.

SALES_CUBE_SQL = f"""
WITH f AS ({SALES_FACT_LOAD_SQL}),
c AS (SELECT user_id, min(geo_data.country) AS country FROM shoppers WHERE user_id IS NOT NULL GROUP BY 1),
l AS (SELECT coalesce(strftime(f."timestamp", '%Y-%m'), 'unknown') AS month, coalesce(category_id, 'unknown') AS category_id,
             coalesce(country, 'unknown') AS country, coalesce(referrer, 'unknown') AS referrer, transaction_id, f.user_id, quantity, net
      FROM f LEFT JOIN c USING (user_id))
SELECT month, category_id, country, referrer, count(DISTINCT transaction_id) AS orders, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(net) AS DECIMAL(18,2)) AS revenue
FROM l GROUP BY CUBE (month, category_id, country, referrer)
"""
