"""Stored sessions matched to the visits that click hits show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.operators.journeys import assign_visits

HOUR_US = 3_600_000_000


def _hour(ts: str) -> Column:
    """Hours since 1970 of a zone-less timestamp."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts)) / HOUR_US)


def session_visits(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Every pair of a session and a visit of the same user that share an instant.

    ``hits`` has one row per hit with ``session_id`` where a device sent one. A visit
    belongs to every user who is signed in at one of its hits. ``overlap_seconds`` is
    the time shared, and ``tagged`` tells whether a hit of the visit names the session.
    Sessions without a match have one row without a visit.

    Periods meet by user and hour. A pair that shares several hours is kept in the
    first of them only, so there are no repeats to remove, and an account with very
    many sessions is spread over its hours.
    """
    periods = sessions.select(
        "session_id", "user_id", F.col("start_time").alias("session_start"),
        F.greatest("start_time", F.coalesce("end_time", "start_time")).alias("session_end"))
    seen = (
        assign_visits(hits.select("hit_id", "visitor_id", "event_time", "user_id", "session_id"))
        .groupBy("visitor_id", "visit_start", "user_id", "session_id")
        .agg(F.max("event_time").alias("last_hit"))
    )
    visits = seen.groupBy("visitor_id", "visit_start").agg(F.max("last_hit").alias("visit_end"))
    users = seen.where(F.col("user_id").isNotNull()).select("visitor_id", "visit_start", "user_id").distinct()
    tags = seen.where(F.col("session_id").isNotNull()).select(
        "visitor_id", "visit_start", "session_id", F.lit(True).alias("tagged")).distinct()

    by_hour = lambda df, start, end: df.withColumn("first_hour", _hour(start)).withColumn(
        "hour", F.explode(F.sequence("first_hour", _hour(end))))
    own = by_hour(periods.where(F.col("user_id").isNotNull()), "session_start", "session_end").alias("s")
    other = by_hour(users.join(visits, ["visitor_id", "visit_start"]), "visit_start", "visit_end").alias("v")
    pairs = own.join(other, ["user_id", "hour"]).where(
        (F.col("hour") == F.greatest("s.first_hour", "v.first_hour"))
        & (F.col("session_start") <= F.col("visit_end")) & (F.col("visit_start") <= F.col("session_end"))
    ).select(
        "session_id", "visitor_id", "visit_start", "visit_end",
        F.timestamp_diff("SECOND", F.greatest("session_start", "visit_start"), F.least("session_end", "visit_end")).alias("overlap_seconds"))
    found = pairs.join(tags, ["visitor_id", "visit_start", "session_id"], "left").withColumn("tagged", F.coalesce("tagged", F.lit(False)))
    return periods.select("session_id").join(found, "session_id", "left").select(
        "session_id", "visitor_id", "visit_start", "visit_end", "overlap_seconds", "tagged")


# Reference SQL (DuckDB, raw tables as views) stating what the report returns.

SESSION_TO_VISIT_MATCH_SQL = f"""
WITH {sql.SESSIONS}, {sql.HITS},
h AS (
    SELECT visitor_id, user_id, session_id, event_time FROM session_hits
    QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY hit_id) = 1
    UNION ALL SELECT visitor_id, user_id, NULL, event_time FROM hits
),
g AS (SELECT *, lag(event_time) OVER (PARTITION BY visitor_id ORDER BY event_time) AS before FROM h),
n AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR date_diff('microsecond', before, event_time) > 1800000000)
              OVER (PARTITION BY visitor_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM g
),
v AS (SELECT visitor_id, visit, min(event_time) AS visit_start, max(event_time) AS visit_end,
             list(DISTINCT user_id) AS users, list(DISTINCT session_id) AS tags FROM n GROUP BY ALL),
s AS (SELECT session_id, user_id, start_time, greatest(start_time, coalesce(end_time, start_time)) AS end_time FROM sessions)
SELECT s.session_id, v.visitor_id, v.visit_start, v.visit_end,
       CASE WHEN v.visitor_id IS NOT NULL THEN
           date_diff('microsecond', greatest(s.start_time, v.visit_start), least(s.end_time, v.visit_end)) // 1000000 END AS overlap_seconds,
       CASE WHEN v.visitor_id IS NOT NULL THEN coalesce(list_contains(v.tags, s.session_id), FALSE) END AS tagged
FROM s LEFT JOIN (SELECT *, unnest(users) AS user_id FROM v) v
  ON s.user_id = v.user_id AND s.start_time <= v.visit_end AND v.visit_start <= s.end_time
"""
