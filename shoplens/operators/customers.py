"""Customer value: spend per buyer, tiers, cohorts and profiles.

Everything starts from one aggregate per buyer, built with partial
(map-side) aggregation, so a single buyer holding a large share of orders
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.money import avg_money, money_percent, money_sum, percent, ratio_half_up
from shoplens.functions.timetext import month_key
from shoplens.operators.canonical import latest_sessions
from shoplens.operators.ranking import percentile_position, values_at_positions
from shoplens.schemas import MONEY

# Value tiers from highest to lowest, also the order reports list them in.
TIER_LABELS = ("Platinum", "Gold", "Silver", "Bronze")

# Order-count bins: half-open [1,2), [2,6), [6,16), [16,1000); 1000 or more is "Other".
FREQUENCY_BOUNDS = (1, 2, 6, 16, 1000)
FREQUENCY_LABELS = ("One-time Buyers (1)", "Occasional (2-5)", "Regular (6-15)", "Loyal (16+)")


def customer_spend(orders: DataFrame) -> DataFrame:
    """One row per buyer: ``order_count``, ``total_spent``, first and last order."""
    return (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total").alias("total_spent"),
            F.min("timestamp").alias("first_purchase"),
            F.max("timestamp").alias("last_purchase"),
        )
    )


def value_tier(spent, thresholds=(1000, 500, 100)):
    """Platinum, Gold, Silver at ``>=`` each threshold on the exact sum, else Bronze."""
    c = F.col(spent) if isinstance(spent, str) else spent
    platinum, gold, silver = thresholds
    return (
        F.when(c >= F.lit(platinum), "Platinum")
        .when(c >= F.lit(gold), "Gold")
        .when(c >= F.lit(silver), "Silver")
        .otherwise("Bronze")
    )


def customer_lifetime_value(
    orders: DataFrame, limit: int = 15, thresholds=(1000, 500, 100)
) -> DataFrame:
    """Top customers by lifetime spend with order statistics and a value tier."""
    spend = customer_spend(orders)
    return (
        spend.orderBy(F.col("total_spent").desc(), "user_id")
        .limit(limit)
        .select(
            "user_id",
            "total_spent",
            "order_count",
            avg_money("total_spent", "order_count").alias("avg_order_value"),
            "first_purchase",
            "last_purchase",
            F.col("total_spent").alias("clv_score"),
            value_tier("total_spent", thresholds).alias("customer_segment"),
        )
    )


def clv_segments(orders: DataFrame, thresholds=(1000, 500, 100)) -> DataFrame:
    """Size and revenue of each lifetime-value tier over all buyers."""
    return (
        customer_spend(orders)
        .groupBy(value_tier("total_spent", thresholds).alias("segment"))
        .agg(F.count("*").alias("customer_count"), money_sum("total_spent").alias("total_revenue"))
        .withColumn("avg_clv", avg_money("total_revenue", "customer_count"))
        .orderBy(F.col("total_revenue").desc())
    )


def frequency_segments(
    orders: DataFrame, bounds=FREQUENCY_BOUNDS, labels=FREQUENCY_LABELS, total_row: bool = False
) -> DataFrame:
    """Buyers binned by order count into half-open bins; beyond the last bound is Other.

    With ``total_row`` a last row labelled ``Total`` covers every buyer.
    """
    if len(labels) != len(bounds) - 1:
        raise ValueError("need one label per bin")
    spend = customer_spend(orders)
    n = F.col("order_count")
    segment = None
    for lo, hi, label in zip(bounds[:-1], bounds[1:], labels):
        cond = (n >= lo) & (n < hi)
        segment = F.when(cond, label) if segment is None else segment.when(cond, label)
    segment = segment.otherwise("Other")
    order_of = F.array_position(F.array(*[F.lit(x) for x in (*labels, "Other", "Total")]), F.col("segment"))
    measures = [
        F.count("*").alias("customer_count"),
        money_sum("total_spent").alias("total_revenue"),
        F.sum("order_count").alias("_orders"),
    ]
    binned = spend.withColumn("segment", segment)
    if total_row:
        grouped = binned.groupingSets([["segment"], []], "segment").agg(*measures, F.grouping("segment").alias("_g"))
        grouped = grouped.withColumn("segment", F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("segment")))
    else:
        grouped = binned.groupBy("segment").agg(*measures)
    return grouped.select(
        "segment",
        "customer_count",
        "total_revenue",
        ratio_half_up("_orders", "customer_count", 1).alias("avg_purchases_per_customer"),
        avg_money("total_revenue", "customer_count").alias("avg_customer_value"),
    ).orderBy(order_of)


def spend_percentiles(orders: DataFrame, percents=(25, 50, 75, 90)) -> tuple[int, dict]:
    """Exact buyer-spend percentiles: value at position ``floor(n * p / 100) + 1``.

    Runs Spark jobs (see :func:`values_at_positions`); returns ``(n, {p: spend})``.
    """
    spend = customer_spend(orders).select("total_spent")
    return values_at_positions(
        spend, "total_spent", lambda n: {p: percentile_position(n, p) for p in percents}
    )


def percentile_segments(orders: DataFrame) -> DataFrame:
    """Buyers tiered at the p90, p75 and p50 of spend, with sizes and shares.

    The three thresholds are exact order statistics computed by distributed
    ranking before the tiering plan is built.
    """
    _, found = spend_percentiles(orders, (50, 75, 90))
    spend = customer_spend(orders)
    cuts = [("Platinum", found.get(90)), ("Gold", found.get(75)), ("Silver", found.get(50))]
    tier = None
    for label, value in cuts:
        if value is None:
            continue
        cond = F.col("total_spent") >= F.lit(value).cast(MONEY)
        tier = F.when(cond, label) if tier is None else tier.when(cond, label)
    tier = F.lit("Bronze") if tier is None else tier.otherwise("Bronze")
    thresholds = F.create_map(
        *[x for label, value in cuts for x in (F.lit(label), F.lit(value).cast(MONEY))]
    )
    everyone = Window.partitionBy()
    per_tier = spend.groupBy(tier.alias("segment")).agg(
        F.count("*").alias("count"),
        money_sum("total_spent").alias("total_revenue"),
        F.sum("order_count").alias("_orders"),
    )
    order_of = F.array_position(F.array(*[F.lit(x) for x in TIER_LABELS]), F.col("segment"))
    return per_tier.select(
        "segment",
        "count",
        "total_revenue",
        ratio_half_up("_orders", "count", 2).alias("avg_orders"),
        percent("count", F.sum("count").over(everyone), 1).alias("customer_pct"),
        money_percent("total_revenue", F.sum("total_revenue").over(everyone), 1).alias(
            "revenue_pct"
        ),
        F.element_at(thresholds, F.col("segment")).alias("threshold"),
    ).orderBy(order_of)


def approx_spend_percentiles(
    orders: DataFrame, percents=(25, 50, 75, 90), accuracy: int = 10000
) -> DataFrame:
    """Approximate buyer-spend percentiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    no sort of all buyers happens; the rank error is at most ``n / accuracy``.
    """
    spend = customer_spend(orders)
    fractions = F.array(*[F.lit(p / 100.0) for p in percents])
    approx = spend.agg(F.percentile_approx("total_spent", fractions, accuracy).alias("_v"))
    return approx.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in percents]).alias("p"), F.col("_v").alias("v"))).alias("_i", "_pv")
    ).select(F.col("_pv.p").cast("int").alias("percentile"), F.col("_pv.v").cast(MONEY).alias("spend"))


def first_registration(shoppers: DataFrame) -> DataFrame:
    """Shoppers with an id, one row each, at the earliest registration among copies."""
    return (
        shoppers.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("registration_date").alias("registration_date"))
        .withColumn("cohort_month", month_key("registration_date"))
    )


def cohort_spending(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime spending of shoppers grouped by registration month."""
    cohorts = first_registration(shoppers)
    spend = customer_spend(orders).select("user_id", "order_count", "total_spent")
    joined = cohorts.join(spend, "user_id", "left")
    return (
        joined.groupBy("cohort_month")
        .agg(
            F.count("*").alias("users_in_cohort"),
            F.count("order_count").alias("users_who_purchased"),
            F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("total_transactions"),
            money_sum("total_spent").alias("total_revenue"),
        )
        .withColumn("avg_order_value", avg_money("total_revenue", "total_transactions"))
        .orderBy("cohort_month")
    )


def _month_number(c):
    """Months since year 0 of a date, so month differences are plain subtraction."""
    return F.year(c) * 12 + F.month(c)


def cohort_retention(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each registration-month cohort buying in each later month."""
    cohorts = first_registration(shoppers)
    buyers = (
        orders.where(F.col("user_id").isNotNull())
        .select("user_id", _month_number(F.to_date("timestamp")).alias("_order_month"))
        .distinct()
        .join(cohorts, "user_id")
        .withColumn("month_offset", (F.col("_order_month") - _month_number(F.to_date("registration_date"))).cast("int"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_buyers"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return (
        buyers.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_buyers",
            percent("active_buyers", "cohort_size", 2).alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue split between buyers' first orders and repeat orders."""
    buyer_orders = orders.where(F.col("user_id").isNotNull())
    first = buyer_orders.groupBy("user_id").agg(F.min("timestamp").alias("_first"))
    flagged = buyer_orders.join(first, "user_id").withColumn(
        "_new", F.col("timestamp") == F.col("_first")
    )
    zero = F.lit(0).cast(MONEY)
    return (
        flagged.groupBy(month_key("timestamp").alias("month"))
        .agg(
            F.count_if("_new").alias("new_orders"),
            F.coalesce(money_sum(F.when(F.col("_new"), F.col("total"))), zero).alias("new_revenue"),
            F.count_if(~F.col("_new")).alias("returning_orders"),
            F.coalesce(money_sum(F.when(~F.col("_new"), F.col("total"))), zero).alias(
                "returning_revenue"
            ),
        )
        .orderBy("month")
    )


def shopper_profile(shoppers: DataFrame, web_sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One activity row per shopper: sessions, conversions, orders and spend."""
    people = shoppers.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    sessions = (
        latest_sessions(web_sessions)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("conversion_status") == "converted").alias("converted_sessions"),
        )
    )
    spend = customer_spend(orders).select(
        "user_id",
        F.col("order_count").alias("orders"),
        "total_spent",
        F.col("first_purchase").alias("first_order"),
        F.col("last_purchase").alias("last_order"),
    )
    return people.join(sessions, "user_id", "left").join(spend, "user_id", "left").select(
        "user_id",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("converted_sessions", F.lit(0)).cast("long").alias("converted_sessions"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY)).alias("total_spent"),
        "first_order",
        "last_order",
    )


def geo_revenue(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders, buyers and revenue by the buyer's country and state."""
    w = Window.partitionBy("user_id").orderBy(F.col("last_active").desc_nulls_last())
    geo = (
        shoppers.where(F.col("user_id").isNotNull())
        .withColumn("_copy", F.row_number().over(w))
        .where(F.col("_copy") == 1)
        .select("user_id", F.col("geo_data.country").alias("country"), F.col("geo_data.state").alias("state"))
    )
    joined = orders.join(geo, "user_id", "left")
    return (
        joined.groupBy(
            F.coalesce("country", F.lit("unknown")).alias("country"),
            F.coalesce("state", F.lit("unknown")).alias("state"),
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum("total").alias("revenue"),
            F.count_distinct("user_id").alias("buyers"),
        )
        .orderBy(F.col("revenue").desc(), "country", "state")
    )


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

_SPEND = f"""
WITH {sql.ORDERS},
spend AS (
    SELECT user_id, count(*) AS order_count, CAST(sum(total) AS DECIMAL(18,2)) AS total_spent,
           min("timestamp") AS first_purchase, max("timestamp") AS last_purchase
    FROM orders WHERE user_id IS NOT NULL GROUP BY user_id
)"""

_TIER = """CASE WHEN total_spent >= 1000 THEN 'Platinum' WHEN total_spent >= 500 THEN 'Gold'
                WHEN total_spent >= 100 THEN 'Silver' ELSE 'Bronze' END"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""{_SPEND}
SELECT user_id, total_spent, order_count, {sql.avg_cents('total_spent', 'order_count')} AS avg_order_value,
       first_purchase, last_purchase, total_spent AS clv_score, {_TIER} AS customer_segment
FROM spend ORDER BY total_spent DESC, user_id LIMIT 15
"""

CLV_SEGMENTS_SQL = f"""{_SPEND}
SELECT {_TIER} AS segment, count(*) AS customer_count, CAST(sum(total_spent) AS DECIMAL(18,2)) AS total_revenue,
       {sql.avg_cents('sum(total_spent)', 'count(*)')} AS avg_clv
FROM spend GROUP BY 1 ORDER BY total_revenue DESC
"""

FREQUENCY_SEGMENTS_SQL = f"""{_SPEND}
SELECT CASE WHEN order_count >= 1 AND order_count < 2 THEN 'One-time Buyers (1)'
            WHEN order_count >= 2 AND order_count < 6 THEN 'Occasional (2-5)'
            WHEN order_count >= 6 AND order_count < 16 THEN 'Regular (6-15)'
            WHEN order_count >= 16 AND order_count < 1000 THEN 'Loyal (16+)'
            ELSE 'Other' END AS segment,
       count(*) AS customer_count, CAST(sum(total_spent) AS DECIMAL(18,2)) AS total_revenue,
       {sql.ratio_counts('sum(order_count)', 'count(*)', 1)} AS avg_purchases_per_customer,
       {sql.avg_cents('sum(total_spent)', 'count(*)')} AS avg_customer_value
FROM spend GROUP BY 1
"""

PERCENTILE_SEGMENTS_SQL = f"""{_SPEND},
ranked AS (SELECT total_spent, row_number() OVER (ORDER BY total_spent) AS pos, count(*) OVER () AS n FROM spend),
cuts AS (
    SELECT max(CASE WHEN pos = n * 90 // 100 + 1 THEN total_spent END) AS p90,
           max(CASE WHEN pos = n * 75 // 100 + 1 THEN total_spent END) AS p75,
           max(CASE WHEN pos = n * 50 // 100 + 1 THEN total_spent END) AS p50
    FROM ranked
),
tiered AS (
    SELECT s.*, CASE WHEN total_spent >= p90 THEN 'Platinum' WHEN total_spent >= p75 THEN 'Gold'
                     WHEN total_spent >= p50 THEN 'Silver' ELSE 'Bronze' END AS segment,
           CASE WHEN total_spent >= p90 THEN p90 WHEN total_spent >= p75 THEN p75
                WHEN total_spent >= p50 THEN p50 END AS threshold
    FROM spend s, cuts
),
per AS (
    SELECT segment, count(*) AS count, CAST(sum(total_spent) AS DECIMAL(18,2)) AS total_revenue,
           sum(order_count) AS orders, max(threshold) AS threshold
    FROM tiered GROUP BY segment
)
SELECT segment, count, total_revenue, {sql.ratio_counts('orders', 'count', 2)} AS avg_orders,
       {sql.pct_counts('count', 'sum(count) OVER ()', 1)} AS customer_pct,
       {sql.pct_money('total_revenue', 'sum(total_revenue) OVER ()', 1)} AS revenue_pct,
       threshold
FROM per
"""

COHORT_SPENDING_SQL = f"""{_SPEND},
people AS (SELECT user_id, min(registration_date) AS reg FROM shoppers
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT strftime(p.reg, '%Y-%m') AS cohort_month, count(*) AS users_in_cohort,
       count(s.user_id) AS users_who_purchased,
       CAST(coalesce(sum(s.order_count), 0) AS BIGINT) AS total_transactions,
       CAST(sum(s.total_spent) AS DECIMAL(18,2)) AS total_revenue,
       {sql.avg_cents('sum(s.total_spent)', 'sum(s.order_count)')} AS avg_order_value
FROM people p LEFT JOIN spend s ON p.user_id = s.user_id
GROUP BY 1 ORDER BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH {sql.ORDERS},
people AS (SELECT user_id, min(registration_date) AS reg FROM shoppers
           WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT strftime(reg, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM people GROUP BY 1),
act AS (
    SELECT strftime(p.reg, '%Y-%m') AS cohort_month,
           CAST((year(o."timestamp") * 12 + month(o."timestamp")) - (year(p.reg) * 12 + month(p.reg)) AS INTEGER) AS month_offset,
           count(DISTINCT o.user_id) AS active_buyers
    FROM orders o JOIN people p ON o.user_id = p.user_id
    GROUP BY 1, 2 HAVING month_offset >= 0
)
SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_buyers,
       {sql.pct_counts('a.active_buyers', 's.cohort_size', 2)} AS retention_pct
FROM act a JOIN sizes s USING (cohort_month) ORDER BY 1, 2
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH {sql.ORDERS},
o AS (SELECT *, "timestamp" = min("timestamp") OVER (PARTITION BY user_id) AS is_new
      FROM orders WHERE user_id IS NOT NULL)
SELECT strftime("timestamp", '%Y-%m') AS month,
       count(*) FILTER (WHERE is_new) AS new_orders,
       CAST(coalesce(sum(total) FILTER (WHERE is_new), 0) AS DECIMAL(18,2)) AS new_revenue,
       count(*) FILTER (WHERE NOT is_new) AS returning_orders,
       CAST(coalesce(sum(total) FILTER (WHERE NOT is_new), 0) AS DECIMAL(18,2)) AS returning_revenue
FROM o GROUP BY 1 ORDER BY 1
"""

SHOPPER_PROFILE_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS},
people AS (SELECT DISTINCT user_id FROM shoppers WHERE user_id IS NOT NULL),
ses AS (SELECT user_id, count(*) AS sessions,
               count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions
        FROM sessions GROUP BY user_id),
ord AS (SELECT user_id, count(*) AS orders, sum(total) AS total_spent,
               min("timestamp") AS first_order, max("timestamp") AS last_order
        FROM orders GROUP BY user_id)
SELECT p.user_id, coalesce(s.sessions, 0) AS sessions, coalesce(s.converted_sessions, 0) AS converted_sessions,
       coalesce(o.orders, 0) AS orders, CAST(coalesce(o.total_spent, 0) AS DECIMAL(18,2)) AS total_spent,
       o.first_order, o.last_order
FROM people p LEFT JOIN ses s USING (user_id) LEFT JOIN ord o USING (user_id)
"""

GEO_REVENUE_SQL = f"""
WITH {sql.ORDERS},
geo AS (
    SELECT user_id, geo_data.country AS country, geo_data.state AS state FROM shoppers
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_active DESC NULLS LAST) = 1
)
SELECT coalesce(g.country, 'unknown') AS country, coalesce(g.state, 'unknown') AS state,
       count(*) AS orders, CAST(sum(o.total) AS DECIMAL(18,2)) AS revenue, count(DISTINCT o.user_id) AS buyers
FROM orders o LEFT JOIN geo g ON o.user_id = g.user_id
GROUP BY 1, 2
"""
