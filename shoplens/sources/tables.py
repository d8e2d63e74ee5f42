"""Typed reads of the shop's tables.

Tables live as ``<name>.parquet`` under one data folder. Each read applies
the fixed schema from :mod:`shoplens.schemas`, so column pruning and filter
pushdown reach the Parquet scan and no inference pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where to point a file stream for table ``name``: ``(folder, file glob)``.

    A table stored as a folder of Parquet files streams from that folder; a
    table stored as a single file streams from the data folder, filtered to
    that file name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"
