"""Visits rebuilt from the raw click stream.

A visit is a visitor's run of hits (ordered by event time, then hit id)
without a gap above 30 minutes. A single visitor can hold a large share of
all hits (a shared store kiosk), so windows never run over a whole visitor:
hits are windowed per visitor and hour, and only a small per-hour summary is
windowed per visitor to carry the previous hit and the open visit across
hour boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.timetext import hour_start, seconds_between
from shoplens.schemas import MONEY
from shoplens.sources.storage import shared_dir

# A visit ends when the next hit comes more than this many minutes later.
VISIT_GAP_MINUTES = 30


def assign_visits(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Add ``visit_start`` (first event time of the hit's visit) and ``next_time``
    (event time of the visitor's next hit, null for the last) to every hit.

    1. Per (visitor, hour): previous and next hit inside the hour; the
       result is checkpointed, so the passes below read it instead of
       rescanning and re-de-duplicating the source (and retries restart here).
    2. Per (visitor, hour) summary: first and last hit and the last visit
       start that the hour itself opens. A window per visitor over these
       summaries (one row per hour, never the raw hits) supplies the
       neighbouring hours and the visit still open when the hour begins.
    3. The summary is joined back and a running maximum inside each hour
       gives every hit its visit start.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    shared_dir(hits.sparkSession)
    in_bucket = Window.partitionBy("visitor_id", "_bucket").orderBy("event_time", "hit_id")
    h = (
        hits.withColumn("_bucket", hour_start("event_time"))
        .withColumn("_prev", F.lag("event_time").over(in_bucket))
        .withColumn("_next", F.lead("event_time").over(in_bucket))
        .checkpoint()
    )
    gap_before = F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("event_time")) > gap_us
    across = Window.partitionBy("visitor_id").orderBy("_bucket")
    summary = (
        h.groupBy("visitor_id", "_bucket")
        .agg(
            F.min("event_time").alias("_first_t"),
            F.max("event_time").alias("_last_t"),
            F.max(F.when(F.col("_prev").isNotNull() & gap_before, F.col("event_time"))).alias("_inner_start"),
        )
        .withColumn("_prev_bucket_last", F.lag("_last_t").over(across))
        .withColumn("_next_bucket_first", F.lead("_first_t").over(across))
        .withColumn(
            "_first_opens",
            F.col("_prev_bucket_last").isNull()
            | (F.timestamp_diff("MICROSECOND", F.col("_prev_bucket_last"), F.col("_first_t")) > gap_us),
        )
        .withColumn(
            "_last_start", F.coalesce("_inner_start", F.when(F.col("_first_opens"), F.col("_first_t")))
        )
        .withColumn(
            "_carried_start", F.max("_last_start").over(across.rowsBetween(Window.unboundedPreceding, -1))
        )
        .select("visitor_id", "_bucket", "_prev_bucket_last", "_next_bucket_first", "_carried_start")
    )
    joined = h.join(summary, ["visitor_id", "_bucket"])
    prev = F.coalesce("_prev", "_prev_bucket_last")
    opens = prev.isNull() | (F.timestamp_diff("MICROSECOND", prev, F.col("event_time")) > gap_us)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = F.max(F.when(opens, F.col("event_time"))).over(upto)
    return joined.select(
        *[c for c in hits.columns],
        F.coalesce(started, F.col("_carried_start")).alias("visit_start"),
        F.coalesce("_next", "_next_bucket_first").alias("next_time"),
    )


def page_dwell(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Seconds from each hit to the next hit of the same visit (null for the last)."""
    gap_us = gap_minutes * 60 * 1_000_000
    v = assign_visits(hits.select("hit_id", "visitor_id", "event_time"), gap_minutes)
    same_visit = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("next_time")) <= gap_us
    return v.select(
        "hit_id",
        "visitor_id",
        "visit_start",
        F.when(same_visit, seconds_between("event_time", "next_time")).alias("view_duration"),
    )


def _status():
    return (
        F.when(F.bool_or(F.col("event_type") == "purchase"), "converted")
        .when(F.bool_or(F.col("event_type") == "add_to_cart"), "abandoned")
        .otherwise("browsed")
    )


def session_summary(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """One row per visit: bounds, length, hit count, user, ordered pages, products seen, outcome."""
    v = assign_visits(
        hits.select("hit_id", "visitor_id", "event_time", "user_id", "event_type", "page_type", "product_id"), gap_minutes
    )
    product_view = (F.col("event_type") == "page_view") & (F.col("page_type") == "product_detail")
    return (
        v.groupBy("visitor_id", "visit_start")
        .agg(
            F.max("event_time").alias("visit_end"),
            F.count("*").alias("hits"),
            F.min("user_id").alias("user_id"),
            F.array_sort(F.collect_list(F.struct("event_time", "hit_id", "page_type"))).alias("_pages"),
            F.array_sort(F.collect_set(F.when(product_view, F.col("product_id")))).alias("products_viewed"),
            _status().alias("status"),
        )
        .select(
            "visitor_id",
            "visit_start",
            "visit_end",
            seconds_between("visit_start", "visit_end").alias("duration_seconds"),
            "hits",
            "user_id",
            F.transform("_pages", lambda x: x["page_type"]).alias("page_types"),
            "products_viewed",
            "status",
        )
    )


def session_carts(hits: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """The cart each visit ends with: net quantity per product and its first add price."""
    cart_hits = hits.select(
        "hit_id", "visitor_id", "event_time", "event_type", "product_id", "quantity", "amount"
    )
    v = assign_visits(cart_hits, gap_minutes).where(
        F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull()
    )
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    is_add = F.col("event_type") == "add_to_cart"
    first_add = F.min_by(
        F.struct(F.col("amount").alias("a"), F.col("quantity").alias("q")),
        F.when(is_add, F.struct("event_time", "hit_id")),
    )
    per_product = v.groupBy("visitor_id", "visit_start", "product_id").agg(
        F.sum(F.when(is_add, qty).otherwise(-qty)).alias("quantity"),
        F.count_if(is_add).alias("_adds"),
        first_add.alias("_first"),
    )
    price = F.when(
        (F.col("_adds") > 0) & (F.col("_first.q") != 0),
        F.round(F.col("_first.a").cast("decimal(30,2)") / F.col("_first.q"), 2),
    ).cast(MONEY)
    return per_product.where(F.col("quantity") > 0).select(
        "visitor_id", "visit_start", "product_id", "quantity", price.alias("price")
    )


def late_hit_report(hits: DataFrame, late_minutes: int = 5) -> DataFrame:
    """Per event day: hits, hits received over ``late_minutes`` late, worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return (
        hits.groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("hits"),
            F.count_if(delay_us > late_minutes * 60 * 1_000_000).alias("late_hits"),
            (F.max(delay_us).cast("double") / F.lit(1_000_000.0)).alias("max_delay_seconds"),
        )
        .orderBy("event_date")
    )


def approx_daily_visitors(hits: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct visitors per day from mergeable HyperLogLog sketches.

    Each task builds one small sketch per day (at most a few KB at
    ``lg_config_k`` 14) and the sketches merge in the shuffle. Below a few
    hundred visitors the sketch stores hashed ids directly, so small days
    are counted almost exactly; large days carry about 1.6% relative error.
    """
    return (
        hits.groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.hll_sketch_agg("visitor_id", lg_config_k).alias("_sketch"))
        .select("event_date", F.hll_sketch_estimate("_sketch").cast("double").alias("visitors_estimate"))
        .orderBy("event_date")
    )


def product_views(hits: DataFrame) -> DataFrame:
    """The hits that show a product page."""
    return hits.where((F.col("event_type") == "page_view") & (F.col("page_type") == "product_detail") & F.col("product_id").isNotNull())


def top_viewed_products(hits: DataFrame, k: int = 20) -> DataFrame:
    """Most-viewed products from product-page views.

    Counts are partial-aggregated per task and spill under memory pressure,
    so memory stays bounded per task; the top-k is a single bounded sort.
    The counts are exact, which is within any allowed error.
    """
    return (
        product_views(hits).groupBy("product_id")
        .agg(F.count("*").cast("double").alias("views_estimate"))
        .orderBy(F.col("views_estimate").desc(), "product_id")
        .limit(k)
    )


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

VISITS_SQL = f"""{sql.HITS},
o AS (
    SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS prev_t,
           lead(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS next_t
    FROM hits
),
f AS (SELECT *, CASE WHEN prev_t IS NULL OR date_diff('microsecond', prev_t, event_time) > 1800000000 THEN 1 ELSE 0 END AS is_new FROM o),
v AS (
    SELECT *, max(CASE WHEN is_new = 1 THEN event_time END)
              OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_start
    FROM f
)"""

PAGE_DWELL_SQL = f"""
WITH {VISITS_SQL}
SELECT hit_id, visitor_id, visit_start,
       CASE WHEN next_t IS NOT NULL AND date_diff('microsecond', event_time, next_t) <= 1800000000
            THEN date_diff('microsecond', event_time, next_t) / 1000000.0 END AS view_duration
FROM v
"""

SESSION_SUMMARY_SQL = f"""
WITH {VISITS_SQL}
SELECT visitor_id, visit_start, max(event_time) AS visit_end,
       date_diff('microsecond', visit_start, max(event_time)) / 1000000.0 AS duration_seconds,
       count(*) AS hits, min(user_id) AS user_id,
       list(page_type ORDER BY event_time, hit_id) AS page_types,
       coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE event_type = 'page_view' AND page_type = 'product_detail' AND product_id IS NOT NULL))), []) AS products_viewed,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'converted'
            WHEN bool_or(event_type = 'add_to_cart') THEN 'abandoned' ELSE 'browsed' END AS status
FROM v GROUP BY visitor_id, visit_start
"""

SESSION_CARTS_SQL = f"""
WITH {VISITS_SQL},
c AS (
    SELECT visitor_id, visit_start, product_id,
           sum(CASE WHEN event_type = 'add_to_cart' THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END) AS quantity,
           arg_min({{'a': amount, 'q': quantity}}, (event_time, hit_id)) FILTER (WHERE event_type = 'add_to_cart') AS fa
    FROM v WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT visitor_id, visit_start, product_id, CAST(quantity AS BIGINT) AS quantity,
       CASE WHEN fa.q <> 0 AND fa.a IS NOT NULL THEN {sql.avg_cents('fa.a', 'fa.q')} END AS price
FROM c WHERE quantity > 0
"""

LATE_HIT_REPORT_SQL = f"""
WITH {sql.HITS}
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS hits,
       count(*) FILTER (WHERE date_diff('microsecond', event_time, received_at) > 300000000) AS late_hits,
       max(date_diff('microsecond', event_time, received_at)) / 1000000.0 AS max_delay_seconds
FROM hits GROUP BY 1
"""
