"""The order-line sales table, with discounts spread over the lines to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.timetext import month_key
from shoplens.operators.joins import broadcast_if_small
from shoplens.schemas import MONEY

_CENTS = "decimal(19,0)"


def spread_cents(amount: Column, weights: Column) -> Column:
    """``amount`` in whole cents split over an array in proportion to ``weights``, by largest remainders.

    Every share is rounded down; the cents left over go one each to the shares
    that lost the largest fractions, of equal ones to the earlier. Where the
    weights add up to 0, the first share is the whole amount. Shares always add up
    to ``amount``.
    """
    total = F.aggregate(weights, F.lit(0).cast("decimal(38,0)"), lambda sum_, w: (sum_ + w).cast("decimal(38,0)"))
    exact = F.transform(weights, lambda w: (amount * w).cast("decimal(38,0)"))
    lost = F.transform(exact, lambda x: F.pmod(x, total).cast("decimal(38,0)"))
    down = F.transform(exact, lambda x: F.call_function("div", (x - F.pmod(x, total)).cast("decimal(38,0)"), total))
    left = amount.cast("long") - F.aggregate(down, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
    by_loss = F.transform(F.array_sort(F.transform(lost, lambda x, i: F.struct((-x).alias("lost"), i.alias("i")))), lambda x: x["i"])
    lucky = F.slice(by_loss, F.lit(1), left.cast("int"))
    even = F.transform(down, lambda x, i: x + F.array_contains(lucky, i).cast("long"))
    first = F.transform(weights, lambda w, i: F.when(i == 0, amount.cast("long")).otherwise(F.lit(0).cast("long")))
    return F.when(total == 0, first).otherwise(even)


def priced_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``gross``, ``discounts`` and ``net_total``: cents per line and what the lines come to."""
    cents = lambda money: (F.coalesce(money, F.lit(0)) * 100).cast(_CENTS)
    return (
        orders.withColumn("gross", F.transform(F.coalesce("items", F.array().cast(orders.schema["items"].dataType)), lambda x: cents(x["subtotal"])))
        .withColumn("cents_off", cents(F.col("discount")))
        .withColumn("discounts", spread_cents(F.col("cents_off"), F.col("gross")))
        .withColumn("net_total", (F.aggregate(F.zip_with("gross", "discounts", lambda g, d: g - d), F.lit(0).cast("decimal(38,0)"),
                                              lambda sum_, x: (sum_ + x).cast("decimal(38,0)")) / 100).cast(MONEY))
    )


def unbalanced_orders(priced: DataFrame) -> DataFrame:
    """Orders whose lines do not come to the order's total."""
    return priced.where(F.col("net_total") != F.col("total")).select("transaction_id", "total", "net_total")


def sales_lines(priced: DataFrame, products: DataFrame, shoppers: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per order line with its share of the discount, category, cohort and referrer.

    ``priced`` comes from :func:`priced_orders`. Buyers and sessions are looked up once
    per order, before its lines are unfolded. What is not found is null.
    """
    cohorts = shoppers.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(month_key(F.min("registration_date")).alias("cohort_month"))
    categories = products.groupBy("product_id").agg(F.min("category_id").alias("category_id")).where("category_id is not null")
    lines = F.arrays_zip(F.col("items"), F.col("gross"), F.col("discounts"))
    money = lambda c: (F.col(c).cast("decimal(20,0)") / 100).cast(MONEY)
    return (
        priced.where(F.size("items") > 0)
        .join(cohorts, "user_id", "left")
        .join(sessions.select("session_id", "referrer"), "session_id", "left")
        .select("transaction_id", "timestamp", "user_id", "cohort_month", "referrer", F.posexplode(lines).alias("at", "line"))
        .select("*", F.col("line.items.product_id").alias("product_id"), F.col("line.items.quantity").alias("quantity"),
                F.col("line.gross").alias("gross_cents"), F.col("line.discounts").alias("off_cents"))
        .join(broadcast_if_small(categories), "product_id", "left")
        .select(
            "transaction_id", (F.col("at") + 1).cast("int").alias("line_no"), "timestamp", "user_id", "product_id", "quantity",
            money("gross_cents").alias("gross"), money("off_cents").alias("discount"),
            (money("gross_cents") - money("off_cents")).cast(MONEY).alias("net"), "category_id", "cohort_month", "referrer")
    )


# Reference SQL (DuckDB, raw tables as views) stating what the table holds.

SALES_FACT_LOAD_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS},
l AS (SELECT *, unnest(items) AS line, generate_subscripts(items, 1) AS line_no,
             CAST(coalesce(discount, 0) * 100 AS HUGEINT) AS off FROM orders),
g AS (SELECT *, CAST(coalesce(line.subtotal, 0) * 100 AS HUGEINT) AS gross_cents FROM l),
t AS (SELECT *, sum(gross_cents) OVER (PARTITION BY transaction_id)::HUGEINT AS all_cents FROM g),
r AS (SELECT *, CASE WHEN all_cents = 0 THEN 0 ELSE off * gross_cents // all_cents END AS share,
             CASE WHEN all_cents = 0 THEN 0 ELSE off * gross_cents % all_cents END AS lost FROM t),
d AS (SELECT *, CASE WHEN all_cents = 0 THEN CASE WHEN line_no = 1 THEN off ELSE 0 END
                     ELSE share + CASE WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY lost DESC, line_no)
                                         <= off - sum(share) OVER (PARTITION BY transaction_id) THEN 1 ELSE 0 END END AS off_cents FROM r),
c AS (SELECT product_id, min(category_id) AS category_id FROM products GROUP BY 1),
u AS (SELECT user_id, strftime(min(registration_date), '%Y-%m') AS cohort_month FROM shoppers WHERE user_id IS NOT NULL GROUP BY 1)
SELECT d.transaction_id, d.line_no::INTEGER AS line_no, d."timestamp", d.user_id, d.line.product_id AS product_id, d.line.quantity AS quantity,
       CAST(gross_cents * 0.01 AS DECIMAL(18,2)) AS gross, CAST(off_cents * 0.01 AS DECIMAL(18,2)) AS discount,
       CAST((gross_cents - off_cents) * 0.01 AS DECIMAL(18,2)) AS net, c.category_id, u.cohort_month, s.referrer
FROM d LEFT JOIN c ON c.product_id = d.line.product_id LEFT JOIN u ON u.user_id = d.user_id LEFT JOIN sessions s ON s.session_id = d.session_id
"""
