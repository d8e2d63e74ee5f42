"""Streaming jobs: hit de-duplication, live visits, hourly funnel and revenue, carts, order status.

Sources are Parquet folders read as file streams (a new file is new data).
``run_available`` drives a query over everything present and stops, which is
how a scheduled incremental job runs; the same query can run continuously
with a processing-time trigger.

No job keeps state in the stream itself. Each micro-batch adds its partial
results to a :class:`~shoplens.streaming.tables.MergedTable`, in which late and
repeated data find their place, however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.timetext import hour_start
from shoplens.operators.journeys import VISITS_SQL
from shoplens.schemas import MONEY, ORDER_STATUS_CHANGES, PAGE_HITS, PURCHASES
from shoplens.sources.storage import filesystem
from shoplens.streaming.tables import MergedTable

VISIT_GAP_MINUTES = 30
FILES_PER_BATCH = 1000


def _once_per_batch(apply):
    """Cache a micro-batch while ``apply`` reads it several times.

    The cache is dropped when ``apply`` returns and is rebuilt from the
    replayable source if an executor is lost meanwhile.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def read_stream(
    spark: SparkSession, folder: str, schema, file_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_once(spark: SparkSession, rows: DataFrame, target: str, key: str, day: Column, checkpoint: str) -> DataFrame:
    """Add each row of a stream to ``target`` once, in whatever order files arrive; return the table.

    Copies of a row are identical and so fall on the same ``day``. A batch adds the
    rows that its days do not hold yet; a batch repeated after a failure
    therefore adds only what is missing. A day's rows go to few files, a large
    day's to several.
    """
    fs, path = filesystem(spark, target)
    fs.mkdirs(path)
    schema, kind = rows.schema, rows.schema[key].dataType.simpleString()

    @_once_per_batch
    def apply(batch: DataFrame, batch_id: int) -> None:
        days = [r["stored_day"] for r in batch.select("stored_day").distinct().collect()]
        stored = spark.read.schema(f"`{key}` {kind}, stored_day date").parquet(target)
        stored = stored.where(F.col("stored_day").isin(days)).select("stored_day", key)
        new = batch.dropDuplicates(["stored_day", key]).join(stored, ["stored_day", key], "left_anti")
        new.hint("rebalance", "stored_day").write.mode("append").partitionBy("stored_day").parquet(target)

    dated = rows.withColumn("stored_day", F.coalesce(day, F.lit("1970-01-01").cast("date")))
    run_available(dated.writeStream.foreachBatch(apply), checkpoint)
    return spark.read.schema(schema).parquet(target).select(*schema.names)


def hit_dedup_stream(
    spark: SparkSession, source: str, location: str, file_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep every click hit exactly once in ``location``/hits, by the day it was received."""
    hits = read_stream(spark, source, PAGE_HITS, file_glob, files_per_batch)
    return _keep_once(spark, hits, f"{location}/hits", "hit_id", F.to_date("received_at"), f"{location}/checkpoints/dedup")


def _deduped_hits_stream(spark: SparkSession, location: str) -> DataFrame:
    return read_stream(spark, f"{location}/hits", PAGE_HITS).select(*PAGE_HITS.names)


def _run_into(table: MergedTable, rows: DataFrame, checkpoint: str) -> DataFrame:
    """Add a stream's rows to ``table`` batch by batch; return the table."""
    run_available(rows.writeStream.foreachBatch(table.add), checkpoint)
    return table.read()


def live_sessionize(spark: SparkSession, location: str) -> DataFrame:
    """Visits from the de-duplicated hit stream, kept correct as late hits arrive.

    Hits of one visitor in the same half hour always belong to one visit. The
    stored table therefore holds one piece per visitor and half hour, and late
    hits change only their own piece. Pieces are joined into visits on reading,
    so a batch costs what it brings, however long a visitor's history is.
    """
    happened = F.col("event_type")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time"))
    pieces = _deduped_hits_stream(spark, location).select(
        "visitor_id", F.floor(micros / (VISIT_GAP_MINUTES * 60_000_000)).alias("slot"), F.col("event_time").alias("first_hit"),
        F.col("event_time").alias("last_hit"), F.lit(1).cast("long").alias("hits"),
        F.coalesce(happened == "purchase", F.lit(False)).alias("purchased"), F.coalesce(happened == "add_to_cart", F.lit(False)).alias("carted"))
    table = MergedTable(
        spark, f"{location}/visit_pieces",
        "visitor_id string, slot long, first_hit timestamp_ntz, last_hit timestamp_ntz, hits long, purchased boolean, carted boolean",
        {"first_hit": "min", "last_hit": "max", "hits": "sum", "purchased": "max", "carted": "max"})
    stored = _run_into(table, pieces, f"{location}/checkpoints/visits")
    in_order = Window.partitionBy("visitor_id").orderBy("slot")
    gap = F.timestamp_diff("MICROSECOND", F.lag("last_hit").over(in_order), F.col("first_hit"))
    opens = F.coalesce(gap > VISIT_GAP_MINUTES * 60_000_000, F.lit(True))
    return (
        stored.withColumn("opened", F.when(opens, F.col("first_hit")))
        .withColumn("visit_start", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("visitor_id", "visit_start")
        .agg(
            F.max("last_hit").alias("visit_end"), F.sum("hits").alias("hits"),
            F.when(F.bool_or("purchased"), "converted").when(F.bool_or("carted"), "abandoned").otherwise("browsed").alias("status")))


def live_funnel_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Per event-time hour: page views, adds to cart, purchases and distinct visitors.

    The stored table counts per hour and visitor, so a hit counts in its own
    hour however late it comes; the report sums that table.
    """
    kinds = {"page_views": "page_view", "add_to_carts": "add_to_cart", "purchases": "purchase"}
    counts = _deduped_hits_stream(spark, location).select(
        hour_start("event_time").alias("hour_start"), "visitor_id",
        *[F.coalesce((F.col("event_type") == kind).cast("long"), F.lit(0)).alias(name) for name, kind in kinds.items()])
    table = MergedTable(
        spark, f"{location}/hour_visitors", "hour_start timestamp_ntz, visitor_id string, page_views long, add_to_carts long, purchases long",
        dict.fromkeys(kinds, "sum"))
    return _run_into(table, counts, f"{location}/checkpoints/funnel").groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in kinds], F.count("*").alias("visitors"))


def visitor_cart_state(spark: SparkSession, location: str) -> DataFrame:
    """Each visitor's current cart: units added less units removed, per product."""
    hits = _deduped_hits_stream(spark, location).where(
        F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull()
    )
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    changes = hits.select("visitor_id", "product_id", F.when(F.col("event_type") == "add_to_cart", units).otherwise(-units).alias("quantity"))
    table = MergedTable(spark, f"{location}/carts", "visitor_id string, product_id string, quantity long", {"quantity": "sum"})
    return _run_into(table, changes, f"{location}/checkpoints/carts").where(F.col("quantity") > 0)


def hourly_revenue_stream(spark: SparkSession, source: str, location: str, file_glob: str | None = None) -> DataFrame:
    """Orders and revenue per hour of the order timestamp from the order feed.

    Redelivered orders are found among the stored ones of the same day, so
    they count once however much later they come.
    """
    orders = read_stream(spark, source, PURCHASES, file_glob).select("transaction_id", "timestamp", "total")
    _keep_once(spark, orders, f"{location}/orders", "transaction_id", F.to_date("timestamp"), f"{location}/checkpoints/orders")
    totals = read_stream(spark, f"{location}/orders", orders.schema).select(
        hour_start("timestamp").alias("hour_start"), F.lit(1).cast("long").alias("orders"), F.col("total").alias("revenue"))
    table = MergedTable(
        spark, f"{location}/hourly", "hour_start timestamp_ntz, orders long, revenue decimal(18,2)", {"orders": "sum", "revenue": "sum"})
    return _run_into(table, totals, f"{location}/checkpoints/revenue")


def order_status_tracker(spark: SparkSession, source: str, location: str, file_glob: str | None = None) -> DataFrame:
    """Every order's current status and what was paid back, from the stream of status changes.

    The change with the latest ``changed_at`` decides (of equals the greater
    ``change_id``), not the one that arrives last. Refunds are stored under their
    ``change_id`` and other changes under none, so a change that is sent again, in
    whatever later batch, alters nothing. Changes without an order or a time are
    ignored. ``status`` is in lower case without outer spaces.
    """
    changes = read_stream(spark, source, ORDER_STATUS_CHANGES, file_glob).where(
        F.col("transaction_id").isNotNull() & F.col("changed_at").isNotNull())
    status = F.lower(F.trim("status"))
    refund = status == "refunded"
    known = changes.select(
        "transaction_id", F.when(refund, F.col("change_id")).alias("refund_id"),
        F.struct("changed_at", "change_id", status.alias("status")).alias("latest"),
        F.when(refund, F.col("amount")).alias("refunded"))
    table = MergedTable(
        spark, f"{location}/order_status",
        "transaction_id string, refund_id long, latest struct<changed_at:timestamp_ntz,change_id:long,status:string>, refunded decimal(18,2)",
        {"latest": "max", "refunded": "max"})
    return _run_into(table, known, f"{location}/checkpoints/order_status").groupBy("transaction_id").agg(
        F.max("latest").alias("latest"), F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY).alias("refunded")).select(
        "transaction_id", "latest.status", F.col("latest.changed_at").alias("status_since"), "refunded")


# Reference SQL (DuckDB, raw tables as views) stating each stream's final result.

HIT_DEDUP_STREAM_SQL = f"WITH {sql.HITS} SELECT * FROM hits"

LIVE_SESSIONIZE_SQL = f"""
WITH {VISITS_SQL}
SELECT visitor_id, visit_start, max(event_time) AS visit_end, count(*) AS hits,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'converted'
            WHEN bool_or(event_type = 'add_to_cart') THEN 'abandoned' ELSE 'browsed' END AS status
FROM v GROUP BY visitor_id, visit_start
"""

LIVE_FUNNEL_HOURLY_SQL = f"""
WITH {sql.HITS}
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT visitor_id) AS visitors
FROM hits GROUP BY 1
"""

VISITOR_CART_STATE_SQL = f"""
WITH {sql.HITS}
SELECT visitor_id, product_id,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN coalesce(quantity, 0) ELSE -coalesce(quantity, 0) END) AS BIGINT) AS quantity
FROM hits WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND product_id IS NOT NULL
GROUP BY 1, 2 HAVING quantity > 0
"""

HOURLY_REVENUE_STREAM_SQL = f"""
WITH {sql.ORDERS}
SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS orders, CAST(sum(total) AS DECIMAL(18,2)) AS revenue
FROM orders GROUP BY 1
"""

ORDER_STATUS_TRACKER_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) *, lower(trim(status)) AS state FROM order_status_changes
           WHERE transaction_id IS NOT NULL AND changed_at IS NOT NULL)
SELECT transaction_id, arg_max(state, (changed_at, change_id)) AS status, max(changed_at) AS status_since,
       CAST(coalesce(sum(amount) FILTER (WHERE state = 'refunded'), 0) AS DECIMAL(18,2)) AS refunded
FROM c GROUP BY transaction_id
"""
