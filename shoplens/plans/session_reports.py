"""Session engagement reports and the keyed session store, from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timetext import session_file_number
from shoplens.operators import engagement, keyed_sessions as ks
from shoplens.operators.canonical import latest_sessions, unique_orders
from shoplens.sources.storage import publish, read_published, work_dir
from shoplens.sources.tables import read_table


def _raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


def _sessions(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    """Canonical sessions, optionally only those among the first keys of the store."""
    return latest_sessions(ks.scanned_sessions(_raw_sessions(spark, data_dir), scan_limit))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_orders(read_table(spark, data_dir, "purchases"))


def conversion_funnel(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.conversion_funnel(_sessions(spark, data_dir, scan_limit))


def funnel_dropoff(
    spark: SparkSession, data_dir: str, scan_limit: int | None = None, scale_to: int | None = None
) -> DataFrame:
    return engagement.funnel_dropoff(_sessions(spark, data_dir, scan_limit), scale_to)


def device_conversion(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.device_conversion(_sessions(spark, data_dir, scan_limit))


def referrer_conversion(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.referrer_conversion(_sessions(spark, data_dir, scan_limit))


def device_referrer_conversion(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.device_referrer_conversion(_sessions(spark, data_dir, scan_limit))


def status_distribution(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.status_distribution(_sessions(spark, data_dir, scan_limit))


def device_share(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.device_share(_sessions(spark, data_dir, scan_limit))


def engagement_kpis(spark: SparkSession, data_dir: str, scan_limit: int | None = None) -> DataFrame:
    return engagement.engagement_kpis(_sessions(spark, data_dir, scan_limit))


def integrated_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.integrated_dashboard(
        _orders(spark, data_dir),
        read_table(spark, data_dir, "shoppers"),
        read_table(spark, data_dir, "products"),
        _sessions(spark, data_dir),
    )


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_kpis(_orders(spark, data_dir), _sessions(spark, data_dir))


def conversion_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.conversion_reconciliation(_sessions(spark, data_dir), _orders(spark, data_dir))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.order_attribution(_orders(spark, data_dir), _sessions(spark, data_dir))


def abandoned_cart_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.abandoned_cart_value(_sessions(spark, data_dir))


def category_view_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.category_view_to_purchase(
        _sessions(spark, data_dir), _orders(spark, data_dir), read_table(spark, data_dir, "products")
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.page_transitions(_sessions(spark, data_dir))


def page_flow_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.page_flow_stationary(engagement.page_transitions(_sessions(spark, data_dir)))


# Keyed session store.


def session_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.session_flatten(_raw_sessions(spark, data_dir))


def load_session_store(spark: SparkSession, web_sessions: DataFrame, location: str) -> dict:
    """Publish the keyed table sorted by ``row_key`` at ``location``/sessions and
    the sessions set aside for lacking a user at ``location``/without_user.

    Returns the number of rows of each. A rerun publishes a new version with
    the same content.
    """
    keyed = ks.keyed_sessions(web_sessions)
    publish(keyed, f"{location}/sessions", range_by="row_key", sort_by="row_key")
    publish(ks.sessions_without_user(web_sessions), f"{location}/without_user")
    return {
        "loaded": read_published(spark, f"{location}/sessions").count(),
        "without_user": read_published(spark, f"{location}/without_user").count(),
    }


def session_store_load(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Load every stored session file into the keyed store and return the table."""
    location = location or work_dir(spark, "session_store")
    load_session_store(spark, _raw_sessions(spark, data_dir), location)
    return read_published(spark, f"{location}/sessions")


def session_upsert(spark: SparkSession, data_dir: str, cut: int = 15, location: str | None = None) -> DataFrame:
    """Load files numbered below ``cut``, then merge the later files into a new version."""
    location = location or work_dir(spark, "session_upsert")
    sessions = _raw_sessions(spark, data_dir)
    file_no = session_file_number("source_file")
    load_session_store(spark, sessions.where(file_no < cut), f"{location}/base")
    existing = read_published(spark, f"{location}/base/sessions")
    later = sessions.where((file_no >= cut) & F.col("user_id").isNotNull())
    incoming = ks.session_flatten(later, keep=["source_file"]).withColumn(
        "_file", session_file_number("source_file")
    )
    merged = ks.session_upsert(existing, incoming, F.col("_file"), F.col("session_id"))
    publish(merged, f"{location}/merged", range_by="row_key", sort_by="row_key")
    return read_published(spark, f"{location}/merged")


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ks.keyed_sessions(_raw_sessions(spark, data_dir))


def session_head(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` keys are found from two columns; only their rows are read in full."""
    raw = _raw_sessions(spark, data_dir)
    keys = raw.where(F.col("user_id").isNotNull()).select(ks.row_key().alias("row_key")).distinct().orderBy("row_key").limit(n)
    rows = raw.withColumn("row_key", ks.row_key()).join(F.broadcast(keys), "row_key", "left_semi").drop("row_key")
    return ks.session_head(ks.keyed_sessions(rows), n)


def user_sessions(spark: SparkSession, data_dir: str, user_id: str = "user_000000007", limit: int = 10) -> DataFrame:
    """Only rows whose user the key prefix allows are read."""
    user = F.col("user_id")
    own = _raw_sessions(spark, data_dir).where((user == user_id) | user.startswith(user_id + "_"))
    return ks.user_sessions(ks.keyed_sessions(own), user_id, limit)


def converted_sessions(spark: SparkSession, data_dir: str, limit: int = 10, scan_limit: int | None = None) -> DataFrame:
    return ks.converted_sessions(_keyed(spark, data_dir), limit, scan_limit)


def session_details(spark: SparkSession, data_dir: str, row_key: str | None = None) -> DataFrame:
    """Cells of one keyed session; by default the first converted session in key order.

    A key is a user and a time, and times hold no underscore, so only that user's rows are read.
    """
    if row_key is None:
        first = ks.converted_sessions(_keyed(spark, data_dir), 1).select("row_key").first()
        row_key = first["row_key"] if first else ""
    own = _raw_sessions(spark, data_dir).where((F.col("user_id") == row_key.rpartition("_")[0]) & (ks.row_key() == row_key))
    return ks.session_details(ks.keyed_sessions(own), row_key)
