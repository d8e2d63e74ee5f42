"""The keyed session store: flat session rows addressed by a row key.

The row key is ``user_id + "_" + start_time`` with the time written
``yyyy-MM-dd'T'HH:mm:ss`` and a six-digit fraction only when it is non-zero,
so one user's rows sort by start time. Stored sorted by key, a prefix lookup
or a capped scan in key order reads few files: ``startswith`` on ``row_key``
reaches the Parquet reader as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timetext import iso_local_text, session_file_number

KEYED_COLUMNS = (
    "row_key",
    "user_id",
    "session_id",
    "duration",
    "conversion_status",
    "referrer",
    "start_time",
    "end_time",
    "device_type",
    "os",
    "browser",
    "city",
    "state",
    "country",
    "ip_address",
    "viewed_products",
    "cart_contents",
    "page_views_count",
)


def row_key(user_id="user_id", start_time="start_time"):
    """``user_id + '_' + start time text``; null when the user is null."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.when(u.isNotNull(), F.concat(u, F.lit("_"), iso_local_text(t)))


def session_flatten(sessions: DataFrame, keep=()) -> DataFrame:
    """Each stored session row in keyed flat form; nothing is removed.

    ``keep`` names extra input columns to carry along (such as ``source_file``).
    """
    return sessions.select(
        row_key().alias("row_key"),
        "user_id",
        "session_id",
        F.col("duration_seconds").alias("duration"),
        "conversion_status",
        "referrer",
        "start_time",
        "end_time",
        F.col("device_profile.type").alias("device_type"),
        F.col("device_profile.os").alias("os"),
        F.col("device_profile.browser").alias("browser"),
        F.col("geo_data.city").alias("city"),
        F.col("geo_data.state").alias("state"),
        F.col("geo_data.country").alias("country"),
        F.col("geo_data.ip_address").alias("ip_address"),
        "viewed_products",
        "cart_contents",
        F.size("page_views").cast("int").alias("page_views_count"),
        *keep,
    )


def last_write_wins(rows: DataFrame, *order) -> DataFrame:
    """One row per ``row_key``: the greatest by ``order`` (later writes first)."""
    w = Window.partitionBy("row_key").orderBy(*[c.desc() if not isinstance(c, str) else F.col(c).desc() for c in order])
    return rows.withColumn("_write", F.row_number().over(w)).where(F.col("_write") == 1).drop("_write")


def keyed_sessions(web_sessions: DataFrame) -> DataFrame:
    """Load stored sessions into the keyed table: files in increasing number,
    a later write replacing an earlier one with the same key, and within one
    file the greater ``session_id`` winning. Sessions without a user are not
    loaded."""
    flat = session_flatten(web_sessions.where(F.col("user_id").isNotNull()), keep=["source_file"])
    flat = flat.withColumn("_file", session_file_number("source_file"))
    return last_write_wins(flat, F.col("_file"), F.col("session_id")).select(*KEYED_COLUMNS)


def sessions_without_user(web_sessions: DataFrame) -> DataFrame:
    """The stored session rows set aside by the keyed load (null ``user_id``)."""
    return web_sessions.where(F.col("user_id").isNull())


def session_upsert(existing: DataFrame, incoming: DataFrame, *incoming_order) -> DataFrame:
    """Merge keyed rows: an incoming row replaces the stored one with its key.

    Among incoming rows with one key the greatest by ``incoming_order`` wins.
    A null key fails the merge, since such a row could never be addressed.
    """
    order_cols = list(incoming_order) or [F.lit(0)]
    checked = incoming.withColumn(
        "row_key",
        F.when(F.col("row_key").isNull(), F.raise_error(F.lit("incoming session row without row_key"))).otherwise(
            F.col("row_key")
        ),
    )
    old = existing.select(*KEYED_COLUMNS).withColumn("_origin", F.lit(0))
    new = checked.withColumn("_origin", F.lit(1))
    for i, c in enumerate(order_cols):
        old = old.withColumn(f"_o{i}", F.lit(None).cast(new.select(c).schema[0].dataType))
        new = new.withColumn(f"_o{i}", c)
    merged = old.unionByName(new.select(*KEYED_COLUMNS, "_origin", *[f"_o{i}" for i in range(len(order_cols))]))
    keys = [F.col("_origin")] + [F.col(f"_o{i}") for i in range(len(order_cols))]
    w = Window.partitionBy("row_key").orderBy(*[k.desc_nulls_last() for k in keys])
    return merged.withColumn("_write", F.row_number().over(w)).where(F.col("_write") == 1).select(*KEYED_COLUMNS)


def session_head(keyed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest row keys, in key order."""
    return keyed.orderBy("row_key").limit(n)


def scanned_sessions(web_sessions: DataFrame, scan_limit: int | None) -> DataFrame:
    """Stored session rows limited to the first ``scan_limit`` keys of the keyed store.

    Reproduces reports that scan only the head of the store in key order;
    ``None`` keeps everything. The head has at most ``scan_limit`` rows, so
    it is broadcast into the semi-join.
    """
    if scan_limit is None:
        return web_sessions
    head = session_head(keyed_sessions(web_sessions), scan_limit).select("session_id")
    return web_sessions.join(F.broadcast(head), "session_id", "left_semi")


def user_sessions(keyed: DataFrame, user_id: str = "user_000000007", limit: int = 10) -> DataFrame:
    """A user's earliest sessions, found by row-key prefix."""
    return (
        keyed.where(F.col("row_key").startswith(F.lit(user_id + "_")))
        .orderBy("row_key")
        .limit(limit)
        .select(
            "row_key",
            "session_id",
            "start_time",
            "duration",
            "conversion_status",
            "device_type",
            "browser",
            "city",
            "state",
            F.col("page_views_count").alias("page_views"),
        )
    )


def converted_sessions(keyed: DataFrame, limit: int = 10, scan_limit: int | None = None) -> DataFrame:
    """The first converted sessions in key order, optionally among the first ``scan_limit`` rows."""
    scanned = session_head(keyed, scan_limit) if scan_limit is not None else keyed
    return (
        scanned.where(F.col("conversion_status") == "converted")
        .orderBy("row_key")
        .limit(limit)
        .select("row_key", "user_id", "session_id", "start_time", "duration", "device_type", "referrer")
    )


def _cart_json():
    """Cart as compact JSON keyed by product id in ascending order, prices with two decimals."""
    entries = F.array_sort(F.map_entries("cart_contents"))

    def entry(e):
        quoted_key = F.to_json(F.array(e["key"]))
        return F.concat(
            quoted_key.substr(F.lit(2), F.length(quoted_key) - 2),
            F.lit(':{"quantity":'),
            F.coalesce(e["value"]["quantity"].cast("string"), F.lit("null")),
            F.lit(',"price":'),
            F.coalesce(e["value"]["price"].cast("string"), F.lit("null")),
            F.lit("}"),
        )

    return F.when(
        F.col("cart_contents").isNotNull(),
        F.concat(F.lit("{"), F.array_join(F.transform(entries, entry), ","), F.lit("}")),
    )


def session_details(keyed: DataFrame, key: str) -> DataFrame:
    """One keyed session as ``family, column, value`` text cells; nulls give no cell."""
    cells = [
        ("session_info", "session_id", F.col("session_id")),
        ("session_info", "duration", F.col("duration").cast("string")),
        ("session_info", "conversion_status", F.col("conversion_status")),
        ("session_info", "referrer", F.col("referrer")),
        ("session_info", "start_time", iso_local_text("start_time")),
        ("session_info", "end_time", iso_local_text("end_time")),
        ("device", "type", F.col("device_type")),
        ("device", "os", F.col("os")),
        ("device", "browser", F.col("browser")),
        ("geo", "city", F.col("city")),
        ("geo", "state", F.col("state")),
        ("geo", "country", F.col("country")),
        ("geo", "ip_address", F.col("ip_address")),
        ("activity", "viewed_products", F.to_json("viewed_products")),
        ("activity", "cart_contents", _cart_json()),
        ("activity", "page_views_count", F.col("page_views_count").cast("string")),
    ]
    structs = F.array(
        *[F.struct(F.lit(f).alias("family"), F.lit(c).alias("column"), v.alias("value")) for f, c, v in cells]
    )
    return (
        keyed.where(F.col("row_key") == F.lit(key))
        .select(F.inline(structs))
        .where(F.col("value").isNotNull())
    )


# Reference SQL (DuckDB, raw tables as views) stating what each query returns.

_KEY_TEXT = """CASE WHEN user_id IS NOT NULL THEN user_id || '_' || strftime(start_time, '%Y-%m-%dT%H:%M:%S') ||
    CASE WHEN microsecond(start_time) % 1000000 <> 0
         THEN '.' || lpad(CAST(microsecond(start_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END END"""

_FLAT_COLUMNS = f"""{_KEY_TEXT} AS row_key, user_id, session_id, duration_seconds AS duration,
    conversion_status, referrer, start_time, end_time, device_profile."type" AS device_type,
    device_profile.os AS os, device_profile.browser AS browser, geo_data.city AS city,
    geo_data.state AS state, geo_data.country AS country, geo_data.ip_address AS ip_address,
    viewed_products, cart_contents, CAST(len(page_views) AS INTEGER) AS page_views_count"""

SESSION_FLATTEN_SQL = f"SELECT {_FLAT_COLUMNS} FROM web_sessions"

_KEYED = rf"""keyed AS (
    SELECT {_FLAT_COLUMNS} FROM web_sessions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_key
        ORDER BY CAST(regexp_extract(source_file, 'sessions_(\d+)\.json$', 1) AS BIGINT) DESC, session_id DESC
    ) = 1
)"""

SESSION_STORE_LOAD_SQL = f"WITH {_KEYED} SELECT * FROM keyed"

SESSION_HEAD_SQL = f"WITH {_KEYED} SELECT * FROM keyed ORDER BY row_key LIMIT 100"

USER_SESSIONS_SQL = f"""WITH {_KEYED}
SELECT row_key, session_id, start_time, duration, conversion_status, device_type, browser, city, state,
       page_views_count AS page_views
FROM keyed WHERE starts_with(row_key, 'user_000000007_') ORDER BY row_key LIMIT 10
"""

CONVERTED_SESSIONS_SQL = f"""WITH {_KEYED}
SELECT row_key, user_id, session_id, start_time, duration, device_type, referrer
FROM keyed WHERE conversion_status = 'converted' ORDER BY row_key LIMIT 10
"""
