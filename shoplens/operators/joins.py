"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we ship to every executor (rows); above it the join shuffles.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large table; beyond the bound the planner falls back to a shuffle join
    (with adaptive skew splitting).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into a single row.

    The frames are stacked with ``unionByName`` and folded by one global
    aggregate, so no join (and no cartesian product) is planned.
    """
    stacked = one_row_frames[0]
    for frame in one_row_frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = [c for frame in one_row_frames for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
