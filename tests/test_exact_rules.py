"""Rounding and session-line rules that only show on rare values."""

import json
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoplens.functions.money import avg_money, percent
from shoplens.plans import load_jobs
from shoplens.schemas import TABLES
from shoplens.sources.session_json import parse_session_lines


def test_percentages_of_large_counts_round_half_up(spark):
    pairs = [(1_838_017, 4_000_037), (1, 3), (1, 8), (5, 1000), (999_999_999_999, 10**12), (-1, 8), (0, 7)]
    df = spark.createDataFrame(pairs, "a long, b long")
    for a, b, got in df.select("a", "b", percent("a", "b", 1)).collect():
        tenths = abs(Fraction(a * 1000, b))
        want = int(tenths + Fraction(1, 2)) / 10 * (-1 if a < 0 else 1)
        assert got == want, (a, b)


def test_mean_money_is_rounded_once(spark):
    """20,001 prices of which 100 are one cent: the mean is under half a cent."""
    df = spark.range(20_001).select(F.when(F.col("id") < 10_000, "0.01").otherwise("0.00").cast("decimal(18,2)").alias("p"))
    assert str(df.select(avg_money(F.sum("p"), F.count("p"))).first()[0]) == "0.00"
    assert str(df.limit(1).select(avg_money(F.lit("-0.03").cast("decimal(18,2)"), F.lit(2))).first()[0]) == "-0.02"


def session(**changes):
    # Made up for the test.
    body = {"session_id": "s", "user_id": "u", "start_time": "2026-08-01T10:00:00", "duration_seconds": 40,
            "cart_contents": {"p": {"quantity": 1, "price": 2.5}}, "page_views": [{"page_type": "home"}]}
    return json.dumps(body | changes)


@pytest.mark.parametrize("line, valid", [
    (session(), True),
    (session(meta={"type": 5}), True),
    (session(timestamp=1700000000), True),
    (session(promo={"price": "free"}), True),
    (session(referrer="x" * 1_000_000), True),
    (session().replace("2.5", "1.5e1"), True),
    (session().replace("2.5", "2.555"), False),
    (session().replace("2.5", '"2.5"'), False),
    (session(referrer=7), False),
    (session(page_views=[{"page_type": 3}]), False),
])
def test_only_known_fields_decide_whether_a_line_is_valid(spark, line, valid):
    df = spark.createDataFrame([(line,)], "body string")
    row = parse_session_lines(df, cents=True).select("valid", "reason").first()
    assert row["valid"] == valid, row["reason"]


def test_quarantine_keeps_the_bad_lines_of_every_run(spark, data_root, out_dir):
    folder = f"{out_dir}/data"
    spark.read.parquet(f"{data_root}/sf0.001/web_sessions.parquet").write.parquet(f"{folder}/web_sessions.parquet")
    for name in ("sessions_901.json", "sessions_902.json"):
        lines = [(name, 1, session(session_id=name)), (name, 2, "{"), (name, 3, "")]
        spark.createDataFrame(lines, TABLES["session_exports"]).write.mode("append").parquet(f"{folder}/session_exports.parquet")
        load_jobs.session_export_ingest(spark, folder, location=f"{out_dir}/state")
    bad = load_jobs.read_published(spark, f"{out_dir}/state/quarantine")
    assert sorted((r["file_name"], r["line_no"]) for r in bad.collect()) == [
        ("sessions_901.json", 2), ("sessions_901.json", 3), ("sessions_902.json", 2), ("sessions_902.json", 3)]
