"""Streaming jobs run over a data folder, each with its own state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.storage import work_dir
from shoplens.sources.tables import stream_location
from shoplens.streaming import jobs


def hit_dedup_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = location or work_dir(spark, "hit_stream")
    folder, glob = stream_location(spark, data_dir, "page_hits")
    return jobs.hit_dedup_stream(spark, folder, location, file_glob=glob)


def _with_deduped_hits(spark: SparkSession, data_dir: str, location: str | None, job: str) -> str:
    location = location or work_dir(spark, job)
    folder, glob = stream_location(spark, data_dir, "page_hits")
    jobs.hit_dedup_stream(spark, folder, location, file_glob=glob)
    return location


def live_sessionize(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = _with_deduped_hits(spark, data_dir, location, "live_visits")
    return jobs.live_sessionize(spark, location)


def live_funnel_hourly(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = _with_deduped_hits(spark, data_dir, location, "live_funnel")
    return jobs.live_funnel_hourly(spark, location)


def visitor_cart_state(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = _with_deduped_hits(spark, data_dir, location, "visitor_carts")
    return jobs.visitor_cart_state(spark, location)


def hourly_revenue_stream(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = location or work_dir(spark, "hourly_revenue")
    folder, glob = stream_location(spark, data_dir, "purchases")
    return jobs.hourly_revenue_stream(spark, folder, location, file_glob=glob)


def order_status_tracker(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    location = location or work_dir(spark, "order_status")
    folder, glob = stream_location(spark, data_dir, "order_status_changes")
    return jobs.order_status_tracker(spark, folder, location, file_glob=glob)
