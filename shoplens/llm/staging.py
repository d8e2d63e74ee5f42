"""Working tables that cut lineage between the steps of an operator."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.storage import filesystem, work_dir
from shoplens.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A text table (documents, benchmark, pages, ...) with the columns its files have."""
    return spark.read.parquet(table_path(data_dir, name))


#: Rows handed to Python at once where each carries a whole text.
TEXT_ROWS = "1000"


def staged(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor never makes them repeat the earlier steps.
    """
    path = work_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_from_texts(df: DataFrame, step: str) -> DataFrame:
    """As :func:`staged`, for what Python makes of whole texts: fewer of them are in memory at once."""
    with few_texts_at_once(df.sparkSession):
        return staged(df, step)


def few_texts_at_once(spark: SparkSession):
    """Inside, Python gets rows in batches small enough for whole texts."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)


def shuffles_freed(spark: SparkSession):
    """Inside, Spark deletes shuffle files when the query that wrote them ends, not when its driver next collects garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Inside, the session's ``key`` is ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class WorkingTables:
    """Staged tables of one run of a job, each of which can go once no later step reads it."""

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def stage(self, df: DataFrame, step: str) -> DataFrame:
        path = self.paths[step] = work_dir(self.spark, step)
        with shuffles_freed(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *steps: str) -> None:
        for step in steps:
            fs, path = filesystem(self.spark, self.paths.pop(step))
            fs.delete(path, True)


_KEPT: list[tuple[str, object]] = []


def kept_by_worker(key: str, build):
    """What ``build`` makes, kept in this Python worker for its later tasks.

    A worker serves one operator after another, so it keeps only the latest value.
    """
    if not _KEPT or _KEPT[0][0] != key:
        _KEPT.clear()
        _KEPT.append((key, build()))
    return _KEPT[0][1]


def free_worker() -> None:
    """Let go of what an earlier operator kept in this Python worker; for operators that keep nothing themselves."""
    _KEPT.clear()


def lower_ascii(text):
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
