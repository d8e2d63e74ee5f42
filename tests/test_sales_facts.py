"""The sales table and sessions matched to visits, against SQL and small cases worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from shoplens.operators import sales_facts as facts
from shoplens.operators import session_matching as matching
from shoplens.operators.sales_cube import SALES_CUBE_SQL
from shoplens.plans import sales_facts as jobs
from shoplens.schemas import MONEY


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (jobs.sales_fact_load, facts.SALES_FACT_LOAD_SQL), (jobs.sales_cube, SALES_CUBE_SQL), (jobs.session_to_visit_match, matching.SESSION_TO_VISIT_MATCH_SQL)])
def test_jobs_equal_their_rule(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize(("amount", "weights", "shares"), [
    (100, [1, 1, 1], [34, 33, 33]), (5, [10, 20, 30], [1, 2, 2]), (7, [0, 0], [7, 0]), (0, [3, 4], [0, 0]), (9, [], []),
    (1, [1, 2, 2], [0, 1, 0]), (10**17, [10**18, 10**18 - 1, 3], None)])
def test_shares_add_up(spark, amount, weights, shares):
    got = spark.range(1).select(facts.spread_cents(
        F.lit(Decimal(amount)).cast("decimal(19,0)"), F.array(*[F.lit(Decimal(w)) for w in weights]).cast("array<decimal(19,0)>")).alias("s")).first()["s"]
    assert sum(got) == (amount if weights else 0)
    assert shares is None or got == shares


def test_order_total_is_checked_against_its_lines(spark):
    rows = [("good", "10.00", "1.00", "9.00"), ("bad", "10.00", "1.00", "10.00"), ("none", None, None, "0.00")]
    orders = spark.createDataFrame(rows, "transaction_id string, s string, d string, t string").select(
        "transaction_id", F.col("d").cast(MONEY).alias("discount"), F.col("t").cast(MONEY).alias("total"),
        F.when(F.col("s").isNotNull(), F.array(F.struct(F.col("s").cast(MONEY).alias("subtotal")))).alias("items"))
    assert [r["transaction_id"] for r in facts.unbalanced_orders(facts.priced_orders(orders)).collect()] == ["bad"]


def test_sessions_meet_visits_at_the_edges_of_hours(spark):
    time = lambda text: f"2026-03-01 {text}"
    hits = spark.createDataFrame([
        (1, "v", time("09:50:00"), "u", None), (2, "v", time("10:20:00"), None, "b"), (3, "v", time("10:50:00"), None, None),
        (4, "v", time("11:20:00.000001"), "u", None), (5, "w", time("10:00:00"), None, "a")],
        "hit_id long, visitor_id string, event_time string, user_id string, session_id string").withColumn(
        "event_time", F.col("event_time").cast("timestamp_ntz"))
    sessions = spark.createDataFrame([
        ("a", "u", time("10:50:00"), None), ("b", "u", time("08:00:00"), time("12:00:00")), ("c", "u", time("10:50:01"), time("11:00:00")),
        ("d", None, time("10:00:00"), time("11:00:00")), ("e", "u", time("11:20:01"), time("07:00:00"))],
        "session_id string, user_id string, start_time string, end_time string").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("start_time", "end_time")})
    got = sorted((r["session_id"], str(r["visit_start"])[11:16], r["overlap_seconds"], r["tagged"]) for r in matching.session_visits(sessions, hits).collect())
    assert got == [("a", "09:50", 0, False), ("b", "09:50", 3600, True), ("b", "11:20", 0, False), ("c", "", None, None), ("d", "", None, None), ("e", "", None, None)]
