"""What happens around and after an order: repeat purchases, price changes, delivery and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.money import money_sum
from shoplens.functions.timetext import month_key
from shoplens.operators.canonical import order_lines
from shoplens.operators.joins import broadcast_if_small
from shoplens.schemas import MONEY

DAY_US = 86_400_000_000


def _micros(start, end):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def repeat_purchase_gaps(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Gaps between a shopper's consecutive orders in whole days, per registration month and bucket.

    One account can hold a large share of all orders, so orders are compared
    within a shopper's day; a summary of one row per shopper and day supplies the
    gaps between days. Gaps are counted per shopper before shoppers are looked up.
    """
    placed = orders.where(F.col("user_id").isNotNull()).select(
        "user_id", "timestamp", F.to_date("timestamp").alias("_day"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("timestamp")
    across = Window.partitionBy("user_id").orderBy("_day")
    within = placed.withColumn("_before", F.lag("timestamp").over(in_day))
    between = (
        placed.groupBy("user_id", "_day")
        .agg(F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("_last"))
        .withColumn("_before", F.lag("_last").over(across))
    )
    days = F.call_function("div", _micros("_before", "timestamp"), F.lit(DAY_US))
    per_shopper = (
        within.select("user_id", "timestamp", "_before")
        .unionByName(between.select("user_id", "timestamp", "_before"))
        .where(F.col("_before").isNotNull())
        .select("user_id", days.alias("_days"))
        .groupBy(
            "user_id",
            F.when(F.col("_days") < 1, "0").when(F.col("_days") <= 7, "1-7").when(F.col("_days") <= 30, "8-30")
            .when(F.col("_days") <= 60, "31-60").otherwise("61+").alias("gap_days"),
        )
        .agg(F.count("*").alias("_gaps"))
    )
    registered = shoppers.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        month_key(F.min("registration_date")).alias("cohort_month"))
    return per_shopper.join(registered, "user_id").groupBy("cohort_month", "gap_days").agg(
        F.sum("_gaps").alias("gaps"), F.count("*").alias("buyers"))


def price_changes(products: DataFrame) -> DataFrame:
    """Every date on which a product's price became another one: ``changed_at``, ``old_price``, ``new_price``.

    On one date the later element of a price history counts, and the lowest
    price where copies of a product disagree.
    """
    known = F.filter("price_history", lambda x: x["date"].isNotNull() & x["price"].isNotNull())
    rows = products.where(F.col("product_id").isNotNull()).select("product_id", known.alias("_known")).select(
        "product_id",
        F.explode(F.filter("_known", lambda x, i: ~F.exists(
            F.slice("_known", i + 2, F.size("_known")), lambda later: later["date"] == x["date"]))).alias("_entry"),
    )
    prices = rows.groupBy("product_id", F.col("_entry.date").alias("changed_at")).agg(
        F.min("_entry.price").cast(MONEY).alias("new_price"))
    dates = Window.partitionBy("product_id").orderBy("changed_at")
    return prices.withColumn("old_price", F.lag("new_price").over(dates)).where("old_price <> new_price").select(
        "product_id", "changed_at", "old_price", "new_price")


def price_change_impact(products: DataFrame, orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Units sold in the ``weeks`` before and after each price change.

    ``covered`` tells whether orders reach over both periods. The few changes go
    to the order lines, so lines of a popular product stay where they are.
    """
    first, last = orders.agg(F.min("timestamp"), F.max("timestamp")).first()
    span = F.expr(f"INTERVAL '{7 * weeks}' DAY")
    changes = price_changes(products)
    lines = order_lines(orders).select("product_id", "timestamp", "quantity")
    after = F.col("timestamp") >= F.col("changed_at")
    units = (
        lines.join(broadcast_if_small(changes.select("product_id", "changed_at")), "product_id")
        .where((F.col("timestamp") >= F.col("changed_at") - span) & (F.col("timestamp") < F.col("changed_at") + span))
        .groupBy("product_id", "changed_at")
        .agg(F.sum(F.when(~after, F.col("quantity"))).alias("_before"), F.sum(F.when(after, F.col("quantity"))).alias("_after"))
    )
    covered = (F.col("changed_at") - span >= F.lit(first).cast("timestamp_ntz")) & (
        F.col("changed_at") + span <= F.lit(last).cast("timestamp_ntz"))
    return changes.join(units, ["product_id", "changed_at"], "left").select(
        "product_id", "changed_at", "old_price", "new_price",
        F.coalesce("_before", F.lit(0)).cast("long").alias("units_before"),
        F.coalesce("_after", F.lit(0)).cast("long").alias("units_after"),
        F.coalesce(covered, F.lit(False)).alias("covered"),
    )


def _status():
    return F.lower(F.trim("status"))


def fulfilment_report(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders per week, how many were shipped and delivered, and the median and 90th percentile of the hours it took.

    A percentile is an exact order statistic: delays are counted by the minute,
    the counts tell which minute holds it, and only that minute's delays are ranked.
    """
    steps = changes.where(F.col("changed_at").isNotNull() & _status().isin("shipped", "delivered")).groupBy(
        "transaction_id").agg(
        F.min(F.when(_status() == "shipped", F.col("changed_at"))).alias("shipped"),
        F.min(F.when(_status() == "delivered", F.col("changed_at"))).alias("delivered"))
    placed = orders.select("transaction_id", "timestamp").join(steps, "transaction_id", "left").withColumn(
        "week_start", F.trunc(F.to_date("timestamp"), "week"))
    delays = placed.select(
        "week_start",
        F.explode(F.array(
            F.struct(F.lit("ship").alias("step"), _micros("timestamp", "shipped").alias("micros")),
            F.struct(F.lit("delivery").alias("step"), _micros("timestamp", "delivered").alias("micros")))).alias("_d"),
    ).select("week_start", "_d.*").where("micros IS NOT NULL").withColumn("_minute", F.floor(F.col("micros") / 60_000_000))
    by_minute = Window.partitionBy("week_start", "step").orderBy("_minute")
    counted = (
        delays.groupBy("week_start", "step", "_minute").agg(F.count("*").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(by_minute))
        .withColumn("_all", F.sum("_n").over(Window.partitionBy("week_start", "step")))
        .withColumn("percentile", F.explode(F.array(F.lit(50), F.lit(90))))
        .withColumn("_place", F.expr("_all * percentile div 100 + 1 - (_upto - _n)"))
        .where("_place BETWEEN 1 AND _n")
        .groupBy("week_start", "step", "_minute").agg(F.collect_list(F.struct("percentile", "_place")).alias("_wanted"))
    )
    in_minute = Window.partitionBy("week_start", "step", "_minute").orderBy("micros")
    hours = (
        delays.join(counted, ["week_start", "step", "_minute"])
        .withColumn("_row", F.row_number().over(in_minute))
        .select("week_start", "step", "micros", "_row", F.explode("_wanted").alias("_w"))
        .where("_row = _w._place")
        .groupBy("week_start").agg(*[
            F.max(F.when((F.col("step") == step) & (F.col("_w.percentile") == p), F.col("micros") / 3.6e9)).alias(f"{step}_hours_p{p}")
            for step in ("ship", "delivery") for p in (50, 90)])
    )
    weeks = placed.groupBy("week_start").agg(
        F.count("*").alias("orders"), F.count("shipped").alias("shipped"), F.count("delivered").alias("delivered"))
    return weeks.join(hours, "week_start", "left")


def refund_report(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders, revenue and refunds per month of the order, whenever the money was paid back."""
    refunds = (
        changes.where((_status() == "refunded") & F.col("transaction_id").isNotNull())
        .select("change_id", "transaction_id", "amount").dropDuplicates(["change_id"])
        .groupBy("transaction_id").agg(F.coalesce(money_sum("amount"), F.lit(0)).cast(MONEY).alias("_refund"))
    )
    return (
        orders.select("transaction_id", "timestamp", "total").join(refunds, "transaction_id", "left")
        .groupBy(month_key("timestamp").alias("month"))
        .agg(F.count("*").alias("orders"), money_sum("total").alias("revenue"), F.count("_refund").alias("refunded_orders"),
             F.coalesce(money_sum("_refund"), F.lit(0)).cast(MONEY).alias("refunds"))
        .withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast(MONEY))
    )


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH {sql.ORDERS},
s AS (SELECT user_id, strftime(min(registration_date), '%Y-%m') AS cohort_month FROM shoppers WHERE user_id IS NOT NULL GROUP BY 1),
g AS (SELECT user_id, cohort_month, date_diff('microsecond',
             lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp"), "timestamp") // {DAY_US} AS d
      FROM orders JOIN s USING (user_id))
SELECT cohort_month,
       CASE WHEN d < 1 THEN '0' WHEN d <= 7 THEN '1-7' WHEN d <= 30 THEN '8-30' WHEN d <= 60 THEN '31-60' ELSE '61+' END AS gap_days,
       count(*) AS gaps, count(DISTINCT user_id) AS buyers
FROM g WHERE d IS NOT NULL GROUP BY 1, 2
"""

PRICE_CHANGE_IMPACT_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
e AS (SELECT r, product_id, i, h.date AS d, h.price AS price FROM (
          SELECT row_number() OVER () AS r, product_id, generate_subscripts(price_history, 1) AS i, unnest(price_history) AS h
          FROM products WHERE product_id IS NOT NULL)
      WHERE h.date IS NOT NULL AND h.price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r, h.date ORDER BY i DESC) = 1),
p AS (SELECT product_id, d, min(price) AS price FROM e GROUP BY 1, 2),
c AS (SELECT product_id, d AS changed_at, lag(price) OVER (PARTITION BY product_id ORDER BY d) AS old_price, price AS new_price FROM p),
span AS (SELECT min("timestamp") AS lo, max("timestamp") AS hi FROM orders)
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(coalesce(sum(l.quantity) FILTER (WHERE l."timestamp" < c.changed_at), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(l.quantity) FILTER (WHERE l."timestamp" >= c.changed_at), 0) AS BIGINT) AS units_after,
       c.changed_at - INTERVAL 28 DAY >= any_value(lo) AND c.changed_at + INTERVAL 28 DAY <= any_value(hi) AS covered
FROM c CROSS JOIN span LEFT JOIN lines l ON l.product_id = c.product_id
     AND l."timestamp" >= c.changed_at - INTERVAL 28 DAY AND l."timestamp" < c.changed_at + INTERVAL 28 DAY
WHERE c.old_price <> c.new_price
GROUP BY 1, 2, 3, 4
"""

FULFILMENT_REPORT_SQL = f"""
WITH {sql.ORDERS},
s AS (SELECT transaction_id, min(changed_at) FILTER (WHERE lower(trim(status)) = 'shipped') AS shipped,
             min(changed_at) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered
      FROM order_status_changes GROUP BY 1),
d AS (SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start,
             date_diff('microsecond', "timestamp", shipped) / 3.6e9 AS ship,
             date_diff('microsecond', "timestamp", delivered) / 3.6e9 AS delivery
      FROM orders LEFT JOIN s USING (transaction_id)),
w AS (SELECT week_start, count(*) AS orders, count(ship) AS shipped, count(delivery) AS delivered,
             list(ship ORDER BY ship) FILTER (WHERE ship IS NOT NULL) AS a,
             list(delivery ORDER BY delivery) FILTER (WHERE delivery IS NOT NULL) AS b
      FROM d GROUP BY 1)
SELECT week_start, orders, shipped, delivered, a[shipped * 50 // 100 + 1] AS ship_hours_p50, a[shipped * 90 // 100 + 1] AS ship_hours_p90,
       b[delivered * 50 // 100 + 1] AS delivery_hours_p50, b[delivered * 90 // 100 + 1] AS delivery_hours_p90
FROM w
"""

REFUND_REPORT_SQL = f"""
WITH {sql.ORDERS},
r AS (SELECT transaction_id, coalesce(sum(amount), 0) AS refund FROM (
          SELECT DISTINCT change_id, transaction_id, amount FROM order_status_changes WHERE lower(trim(status)) = 'refunded')
      GROUP BY 1)
SELECT strftime("timestamp", '%Y-%m') AS month, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
       count(refund) AS refunded_orders, CAST(coalesce(sum(refund), 0) AS DECIMAL(18,2)) AS refunds,
       CAST(sum(total) - coalesce(sum(refund), 0) AS DECIMAL(18,2)) AS net_revenue
FROM orders LEFT JOIN r USING (transaction_id) GROUP BY 1
"""
