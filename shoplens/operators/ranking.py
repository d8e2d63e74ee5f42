"""Exact order statistics without a single-task sort.

A global ``row_number`` or ``percentile_disc`` funnels every value through one
task. Here values are first collapsed to (value, multiplicity), range
partitioned, and ranked inside each partition; per-partition totals (one row
per partition) give each partition's offset. Only those totals and the
handful of requested values reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.storage import shared_dir


def values_at_positions(values: DataFrame, column: str, positions_of) -> tuple[int, dict]:
    """Values at 1-based positions of ``column`` sorted ascending, ties repeated.

    ``positions_of(n)`` maps the row count ``n`` to ``{label: position}``.
    Returns ``(n, {label: value})``; positions outside ``1..n`` are left out.
    The ranked frame is checkpointed so both passes see the same partitions,
    even if an executor is lost between them.
    """
    shared_dir(values.sparkSession)
    counts = values.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    ranged = (
        counts.repartitionByRange(column)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = sorted(
        (r["_part"], r["_t"])
        for r in ranged.groupBy("_part").agg(F.sum("_n").alias("_t")).collect()
    )
    n = sum(t for _, t in totals)
    wanted = {label: pos for label, pos in positions_of(n).items() if 1 <= pos <= n}
    if not wanted:
        return n, {}
    offsets, running = [], 0
    for part, total in totals:
        offsets += [F.lit(part), F.lit(running)]
        running += total
    offset = F.element_at(F.create_map(*offsets), F.col("_part"))
    within = Window.partitionBy("_part").orderBy(column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = ranged.withColumn("_upto", F.sum("_n").over(within) + offset).withColumn(
        "_from", F.col("_upto") - F.col("_n")
    )
    hit = F.lit(False)
    for pos in set(wanted.values()):
        hit = hit | ((F.col("_from") < pos) & (F.col("_upto") >= pos))
    rows = ranked.where(hit).select(column, "_from", "_upto").collect()
    found = {}
    for label, pos in wanted.items():
        for r in rows:
            if r["_from"] < pos <= r["_upto"]:
                found[label] = r[column]
    return n, found


def percentile_position(n: int, percent: int) -> int:
    """1-based position of the ``percent`` percentile among ``n`` sorted values."""
    return n * percent // 100 + 1


def with_global_position(df: DataFrame, *order, name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in the total order ``order``.

    A distributed sort range-partitions the rows; each row's index inside
    its partition comes from ``monotonically_increasing_id`` and the
    partition offsets from one count per partition (the only data that
    reaches the driver). The sorted rows are checkpointed so the counts and
    the positions see identical partitions.
    """
    shared_dir(df.sparkSession)
    staged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    totals = sorted((r["_part"], r["_n"]) for r in staged.groupBy("_part").agg(F.count("*").alias("_n")).collect())
    pairs, running = [], 0
    for part, total in totals:
        pairs += [F.lit(part), F.lit(running)]
        running += total
    if not pairs:
        return staged.drop("_part", "_mono").withColumn(name, F.lit(None).cast("long"))
    offset = F.element_at(F.create_map(*pairs), F.col("_part"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return staged.withColumn(name, offset + within + F.lit(1)).drop("_part", "_mono")
