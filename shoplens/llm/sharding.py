"""Shards of near-equal size by k-d tree partitioning.

The rows are points in a space of metadata dimensions. Every split takes the
widest dimension of a region and cuts it at the weighted median, so both sides
hold the bytes their shards need; rows that are close in metadata stay
together. Medians come from two histograms per level, summed by Spark, so no
region's rows are ever sorted or gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import read_corpus, staged

BINS = 1024
TIES = 1 << 16
CHUNKS = 4096


def label_position(label: Column) -> Column:
    """A place between 0 and 1 for each distinct label; null: 0."""
    return F.coalesce(F.crc32(label.cast("string")) / F.lit(2.0**32), F.lit(0.0))


def _nearest(sums: DataFrame, place: str, goal: Column) -> DataFrame:
    """Per region, where the running weight along ``place`` passes ``goal``, and the weight before it."""
    along = Window.partitionBy("region").orderBy(place)
    return (
        sums.withColumn("upto", F.sum("weight").over(along))
        .withColumn("before", F.col("upto") - F.col("weight"))
        .where((F.col("upto") >= goal) & (F.col("before") < goal))
    )


def split_evenly(rows: DataFrame, dimensions: list[str], parts: int) -> DataFrame:
    """``rows`` with a column ``region``: 0 to ``parts`` - 1, of near-equal total ``weight``.

    ``rows`` has the ``dimensions`` as doubles, ``weight`` as a positive long
    and ``tie``, a row's hash from 0 to ``TIES`` - 1 that orders rows within one
    histogram bin. The totals differ by about the heaviest row.
    """
    placed = rows.withColumn("region", F.lit(0)).withColumn("parts", F.lit(parts))
    while parts > 1:
        ranges = placed.where("parts > 1").groupBy("region").agg(
            F.first("parts").alias("parts"), F.sum("weight").alias("total"),
            F.array(*[F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(-i).alias("order"), F.min(d).alias("low"))
                      for i, d in enumerate(dimensions)]).alias("spans"))
        ranges = staged(ranges.withColumn("widest", F.array_max("spans")).select(
            "region", -F.col("widest.order") + 1, "widest.low", "widest.width",
            F.floor(F.col("parts") / 2).cast("int"), F.col("total") * F.floor(F.col("parts") / 2) / F.col("parts"),
        ).toDF("region", "axis", "low", "width", "left_parts", "goal"), "shard_ranges")
        at = F.element_at(F.array(*dimensions), F.col("axis"))
        bin_ = F.when(F.col("width") > 0, F.floor((at - F.col("low")) / F.col("width") * (BINS - 1))).otherwise(0)
        seen = placed.join(ranges, "region").withColumn("bin", bin_.cast("int"))
        bins = _nearest(seen.groupBy("region", "bin", "goal").agg(F.sum("weight").alias("weight")), "bin", F.col("goal"))
        bins = staged(bins.select("region", F.col("bin").alias("cut_bin"), "before"), "shard_bins")
        ties = (
            seen.join(bins, "region").where("bin = cut_bin")
            .withColumn("rest", F.col("goal") - F.col("before"))
            .groupBy("region", "tie", "rest").agg(F.sum("weight").alias("weight"))
        )
        cut = _nearest(ties.drop("before"), "tie", F.col("rest")).select(
            "region", (F.col("tie") - (F.col("upto") - F.col("rest") > F.col("rest") - F.col("before")).cast("int"))
            .alias("cut_tie"))
        cuts = staged(ranges.join(bins, "region").join(cut, "region").drop("goal", "before"), "shard_cuts")
        right = (F.col("bin") > F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & (F.col("tie") > F.col("cut_tie")))
        names = [c for c in placed.columns if c not in ("region", "parts")]
        placed = placed.join(cuts, "region", "left").withColumn("bin", bin_.cast("int")).select(
            *names,
            F.when(right, F.col("region") + F.col("left_parts")).otherwise(F.col("region")).alias("region"),
            F.when(right, F.col("parts") - F.col("left_parts"))
            .otherwise(F.coalesce("left_parts", "parts")).alias("parts"))
        parts = -(-parts // 2)
    return placed.drop("parts")


def with_slots(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``slot``, numbered from 0 without gaps in each ``region``.

    A region is cut into chunks by ``tie``; small per-chunk counts give each
    chunk its first number, so no region is sorted as a whole.
    """
    rows = staged(rows.withColumn("chunk", F.col("tie") % CHUNKS), "shard_rows")
    sizes = rows.groupBy("region", "chunk").agg(F.count("*").alias("size"))
    before = Window.partitionBy("region").orderBy("chunk")
    first = sizes.select("region", "chunk", (F.sum("size").over(before) - F.col("size")).alias("first"))
    within = Window.partitionBy("region", "chunk").orderBy(*order)
    return (
        rows.join(first, ["region", "chunk"])
        .withColumn("slot", F.col("first") + F.row_number().over(within) - 1)
        .drop("first", "chunk")
    )


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, shards being near equal in bytes.

    Dimensions are ``source``, ``lang``, ``doc_id`` and ``n_chars`` (null: 0).
    ``size`` is the text's length in UTF-8 bytes plus one; a null text has no
    bytes and the checksum 0. Repeated rows are placed one by one: a running number
    tells them apart, so they may be spread over shards like any others.
    """
    narrow = staged(documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("weight"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
        label_position(F.col("source")).alias("by_source"),
        label_position(F.col("lang")).alias("by_lang"),
        F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)).alias("by_id"),
        F.log1p(F.coalesce(F.greatest("n_chars", F.lit(0)), F.lit(0)).cast("double")).alias("by_length"),
        F.monotonically_increasing_id().alias("running"),
    ).withColumn("same", F.xxhash64("doc_id", "text_crc32", "weight")), "shard_points")
    repeated = narrow.groupBy("same").agg(F.count("*").alias("rows")).where("rows > 1").select("same", F.lit(True).alias("again"))
    top = narrow.agg(*[F.max(F.abs(c)).alias(c) for c in ("by_id", "by_length")]).first()
    scaled = narrow.join(repeated, "same", "left").withColumns({
        c: F.col(c) / F.lit(top[c] or 1.0) for c in ("by_id", "by_length")
    } | {"tie": F.pmod(F.when(F.col("again"), F.xxhash64("same", "running")).otherwise(F.col("same")), F.lit(TIES)).cast("int")}
    ).drop("same", "running", "again")
    placed = split_evenly(scaled, ["by_source", "by_lang", "by_id", "by_length"], shards)
    return with_slots(placed, ["doc_id", "text_crc32"]).select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"),
        F.col("region").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_documents(read_corpus(spark, data_dir, "documents"))
