"""Ingest, publish and cleaning jobs.

Published output goes under ``location`` (by default a fresh folder in the
cluster's shared folder). Every table is published as a new immutable
version, so a rerun replaces content without writing over what a reader may
be reading, and a failed run leaves the previous version in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timetext import session_file_number
from shoplens.operators import cleaning
from shoplens.operators import keyed_sessions as ks
from shoplens.operators.canonical import order_lines, unique_orders
from shoplens.functions import sqltext as sql
from shoplens.schemas import PURCHASES, TABLE_KEYS
from shoplens.sources import files
from shoplens.sources.session_json import json_ingest as parse_exports
from shoplens.sources.session_json import parse_session_lines
from shoplens.sources.storage import latest_version, new_version, publish, read_published, work_dir
from shoplens.sources.tables import read_table

# Keys the raw feeds promise are always filled; a null here fails the quality run.
REQUIRED_KEYS = {
    "categories": "category_id",
    "products": "product_id",
    "purchases": "transaction_id",
    "web_sessions": "session_id",
    "page_hits": "hit_id",
}


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_exports(read_table(spark, data_dir, "session_exports"))


def session_chunk_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return files.session_chunk_ingest(read_table(spark, data_dir, "web_sessions"), max_files)


def json_export(spark: SparkSession, data_dir: str, rows_per_file: int = 100_000, location: str | None = None) -> DataFrame:
    """Export every purchases row as JSON lines and return the files read back.

    Each run writes a new version folder under ``location``, so a rerun
    never writes over an earlier export.
    """
    location = location or work_dir(spark, "json_export")
    target = f"{location}/version={new_version()}"
    files.export_json(read_table(spark, data_dir, "purchases"), target, rows_per_file)
    return files.read_json_lines(spark, target, PURCHASES)


def publish_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish shoppers as a new version at ``location`` and return it read back."""
    location = location or work_dir(spark, "shoppers")
    publish(read_table(spark, data_dir, "shoppers"), location)
    return read_published(spark, location)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.key_violations(read_table(spark, data_dir, "shoppers"), "user_id")


def publish_clustered(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Publish order lines range-partitioned and sorted by product; return them read back."""
    location = location or work_dir(spark, "order_lines")
    lines = order_lines(unique_orders(read_table(spark, data_dir, "purchases")))
    # The order id in the range key lets one very popular product span
    # several files instead of landing whole in one task.
    publish(lines, location, range_by=["product_id", "transaction_id"], sort_by=["product_id", "transaction_id", "position"])
    return read_published(spark, location)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["categories", "products", "shoppers", "purchases", "web_sessions", "page_hits", "session_exports"]
    return files.table_counts({n: read_table(spark, data_dir, n) for n in names})


# Layout of each published catalog table: the columns lookups filter on.
CATALOG_LAYOUT = {
    "categories": None,
    "products": ["category_id", "product_id"],
    "shoppers": ["registration_date"],
    "purchases": ["user_id", "timestamp"],
    "purchase_lines": ["product_id", "transaction_id"],
}


def catalog_store_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Reload the raw catalog, shoppers and orders, plus order lines, as published tables.

    Key checks run before anything is published; the report gives rows,
    duplicate keys and null keys per table.
    """
    location = location or work_dir(spark, "catalog_store")
    tables = {n: read_table(spark, data_dir, n) for n in ("categories", "products", "shoppers", "purchases")}
    tables["purchase_lines"] = order_lines(tables["purchases"])
    keys = {n: TABLE_KEYS.get(n) for n in tables}
    report = reduce(
        DataFrame.unionByName,
        [files.key_stats(df, keys[n]).select(F.lit(n).alias("table_name"), "*") for n, df in tables.items()],
    ).collect()
    for name, df in tables.items():
        layout = CATALOG_LAYOUT[name]
        publish(df, f"{location}/{name}", range_by=layout, sort_by=layout)
    return spark.createDataFrame(
        [(r["table_name"], r["rows"], r["duplicate_keys"], r["null_keys"]) for r in report],
        "table_name string, rows_loaded bigint, duplicate_keys bigint, null_keys bigint",
    )


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(read_table(spark, data_dir, "shoppers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(read_table(spark, data_dir, "products"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_table(spark, data_dir, "purchases"))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sessions(read_table(spark, data_dir, "web_sessions"))


def clean_and_publish(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Clean shoppers, products, purchases and sessions, publish them, and account for rows."""
    location = location or work_dir(spark, "cleaned")
    plan = [
        ("shoppers", "user_id", cleaning.clean_users),
        ("products", "product_id", cleaning.clean_products),
        ("purchases", "transaction_id", cleaning.clean_transactions),
        ("web_sessions", "session_id", cleaning.clean_sessions),
    ]
    frames = []
    for name, key, clean in plan:
        raw = read_table(spark, data_dir, name)
        publish(clean(raw), f"{location}/{name}")
        out = read_published(spark, f"{location}/{name}")
        rows_in = raw.agg(F.count("*").alias("rows_in"))
        rows_out = out.agg(
            F.count("*").alias("rows_out"), F.count_if(F.col(key).isNull()).alias("null_key_rows")
        )
        frames.append(
            rows_in.unionByName(rows_out, allowMissingColumns=True)
            .agg(F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"), F.max("null_key_rows").alias("null_key_rows"))
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "null_key_rows")
        )
    return reduce(DataFrame.unionByName, frames)


def _provenance(rows: DataFrame, origin: int, file_no, line_no) -> DataFrame:
    return rows.withColumn("_origin", F.lit(origin)).withColumn("_file_no", file_no.cast("long")).withColumn(
        "_line_no", line_no.cast("long")
    )


def _published_or_empty(spark: SparkSession, location: str, schema) -> DataFrame:
    """The newest version of a table, or no rows before its first one."""
    if latest_version(spark, location) is None:
        return spark.createDataFrame([], schema)
    return read_published(spark, location, schema)


def session_export_ingest(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Parse new session export lines, quarantine bad ones, upsert good ones by row key.

    State under ``location``: ``store`` (the keyed table, each row with the
    file and line of its last write), ``parsed`` (each batch parsed once),
    ``quarantine`` (bad lines with a reason) and ``ledger`` (files already
    merged). Files in the ledger are
    skipped on a rerun; a run stopped between publishing the store and the
    ledger repeats its files, and since the merge keeps the latest write by
    (file number, line number) that repeat changes nothing.
    """
    location = location or work_dir(spark, "session_exports")
    store_at, ledger_at, quarantine_at = f"{location}/store", f"{location}/ledger", f"{location}/quarantine"
    if latest_version(spark, store_at) is None:
        stored = read_table(spark, data_dir, "web_sessions")
        flat = ks.session_flatten(stored.where(F.col("user_id").isNotNull()), keep=["source_file"])
        flat = flat.withColumn("_f", session_file_number("source_file"))
        base = ks.last_write_wins(flat, F.col("_f"), F.col("session_id"))
        publish(_provenance(base, 0, F.col("_f"), F.lit(0)).select(*ks.KEYED_COLUMNS, "_origin", "_file_no", "_line_no"), store_at, range_by="row_key", sort_by="row_key")
    done = _published_or_empty(spark, ledger_at, "file_name string")
    pending = read_table(spark, data_dir, "session_exports").join(done, "file_name", "left_anti")
    if not pending.isEmpty():
        parsed = parse_session_lines(pending, cents=True)
        publish(parsed.select("file_name", "line_no", "valid", "reason", "doc"), f"{location}/parsed")
        batch = read_published(spark, f"{location}/parsed")
        bad = batch.where(~F.col("valid")).select("file_name", "line_no", "reason")
        earlier = _published_or_empty(spark, quarantine_at, bad.schema)
        publish(earlier.unionByName(bad).distinct(), quarantine_at)
        docs = batch.where(F.col("valid")).select("file_name", "line_no", "doc.*")
        incoming = _provenance(
            ks.session_flatten(docs, keep=["file_name", "line_no"]),
            1,
            session_file_number("file_name"),
            F.col("line_no"),
        ).select(*ks.KEYED_COLUMNS, "_origin", "_file_no", "_line_no")
        existing = read_published(spark, store_at)
        merged = ks.last_write_wins(
            existing.unionByName(incoming), F.col("_origin"), F.col("_file_no"), F.col("_line_no")
        )
        publish(merged, store_at, range_by="row_key", sort_by="row_key")
        publish(done.unionByName(batch.select("file_name")).distinct(), ledger_at)
    return read_published(spark, store_at).select(*ks.KEYED_COLUMNS)


def row_digests(df: DataFrame) -> DataFrame:
    """A digest of every row, equal for equal rows only; maps ignore entry order."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    row = F.struct(*[cleaning.comparable(df, c).alias(c) for c in df.columns])
    return df.select(F.sha2(F.to_json(row, options), 256).alias("digest"))


def data_quality_report(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Rows, null keys, duplicated keys and exact repeated rows per raw table.

    Publishes the report, then fails if a key the feeds promise to fill is null.
    """
    location = location or work_dir(spark, "data_quality")
    frames = []
    for name, key in TABLE_KEYS.items():
        df = read_table(spark, data_dir, name)
        stats = files.key_stats(df, key)
        distinct_rows = row_digests(df).distinct().agg(F.count("*").alias("_distinct"))
        frames.append(
            stats.unionByName(distinct_rows, allowMissingColumns=True)
            .agg(*[F.max(c).alias(c) for c in ("rows", "null_keys", "duplicate_keys", "_distinct")])
            .select(
                F.lit(name).alias("table_name"),
                "rows",
                "null_keys",
                "duplicate_keys",
                (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
            )
        )
    publish(reduce(DataFrame.unionByName, frames), location)
    report = read_published(spark, location)
    broken = [
        r["table_name"]
        for r in report.where(F.col("null_keys") > 0).select("table_name").collect()
        if r["table_name"] in REQUIRED_KEYS
    ]
    if broken:
        raise ValueError(f"null keys in tables whose keys must be filled: {sorted(broken)}")
    return report


# Reference SQL (DuckDB, raw tables as views) stating what each job returns.

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("categories", "products", "shoppers", "purchases", "web_sessions", "page_hits", "session_exports")
)

KEY_VIOLATIONS_SQL = "SELECT user_id, count(*) AS row_count FROM shoppers GROUP BY user_id HAVING count(*) > 1"

SESSION_CHUNK_INGEST_SQL = "SELECT * FROM web_sessions"

JSON_EXPORT_SQL = "SELECT * FROM purchases"

PUBLISH_TABLE_SQL = "SELECT * FROM shoppers"

PUBLISH_CLUSTERED_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES}
SELECT transaction_id, CAST(position AS INTEGER) AS position, user_id, "timestamp", product_id, quantity, unit_price, subtotal
FROM lines
"""


def _key_stats_sql(name: str, table: str, key: str | None) -> str:
    if key is None:
        return f"SELECT '{name}' AS table_name, count(*) AS rows_loaded, 0 AS duplicate_keys, 0 AS null_keys FROM {table}"
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {table}) AS rows_loaded, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys, "
        f"(SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_keys"
    )


CATALOG_STORE_LOAD_SQL = "\nUNION ALL\n".join(
    [_key_stats_sql(t, t, TABLE_KEYS[t]) for t in ("categories", "products", "shoppers", "purchases")]
    + [_key_stats_sql("purchase_lines", "(SELECT unnest(items) FROM purchases)", None)]
)

CLEAN_AND_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS rows_out, "
    f"max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS null_key_rows FROM {t}"
    for t, k in (("shoppers", "user_id"), ("products", "product_id"), ("purchases", "transaction_id"), ("web_sessions", "session_id"))
)

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t, k in TABLE_KEYS.items()
)
