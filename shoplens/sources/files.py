"""File-level operations: session file chunks, JSON export, key checks, counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# JSON writer settings that make an export read back unchanged: explicit
# nulls and every fraction digit of a timestamp.
EXPORT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
READ_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def session_chunk_ingest(web_sessions: DataFrame, max_files: int | None = None) -> DataFrame:
    """Stored session rows as one table, optionally only the first ``max_files`` files.

    Files are taken in plain name order (``sessions_10.json`` before
    ``sessions_2.json``), as a directory listing gives them. Only the list of
    distinct file names, one row per file, reaches the driver.
    """
    if max_files is None:
        return web_sessions
    names = [
        r["source_file"]
        for r in web_sessions.select("source_file").distinct().orderBy("source_file").limit(max_files).collect()
    ]
    return web_sessions.where(F.col("source_file").isin(names)) if names else web_sessions.limit(0)


def export_json(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write ``df`` as JSON lines, at most ``rows_per_file`` rows per file."""
    (
        df.write.mode("errorifexists")
        .options(**EXPORT_JSON_OPTIONS)
        .option("maxRecordsPerFile", rows_per_file)
        .json(path)
    )


def read_json_lines(spark, path: str, schema) -> DataFrame:
    """Read JSON lines written by :func:`export_json` with a fixed schema."""
    return spark.read.schema(schema).options(**READ_JSON_OPTIONS).json(path)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows (all null keys form one group)."""
    return df.groupBy(key).agg(F.count("*").alias("row_count")).where(F.col("row_count") > 1)


def key_stats(df: DataFrame, key: str | None) -> DataFrame:
    """One row: ``rows``, ``null_keys`` and ``duplicate_keys`` (distinct non-null keys on 2+ rows)."""
    if key is None:
        return df.agg(
            F.count("*").alias("rows"),
            F.lit(0).cast("long").alias("null_keys"),
            F.lit(0).cast("long").alias("duplicate_keys"),
        )
    per_key = df.groupBy(key).agg(F.count("*").alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("long").alias("duplicate_keys"),
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, one row each."""
    frames = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)
