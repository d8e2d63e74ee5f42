"""Stock replay with very popular products, page shares, and lookups that read only what they need."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from shoplens.operators import affinity, catalog, engagement, keyed_sessions
from shoplens.plans import basket_reports, session_reports


def replay(stock, lines):
    left, sold, rejected = stock, 0, 0
    for *_, quantity in sorted(lines, key=lambda x: x[:3]):
        if quantity is not None and quantity <= left:
            left, sold = left - quantity, sold + quantity
        else:
            rejected += 1
    return stock, sold, rejected, left


def test_ledger_with_one_product_in_most_lines(spark):
    rng = random.Random(8)
    products = [("hot", 300), ("small", 5), ("returns", 40), ("none", None), ("idle", 7)]
    orders, lines = [], defaultdict(list)
    for i in range(4000):
        time = f"2026-01-{1 + i // 300:02} {rng.randrange(24):02}:{rng.randrange(60):02}:00"
        items = []
        for position in range(1, rng.randint(2, 4)):
            product = rng.choices(["hot", "small", "returns", "none", "unknown"], [20, 1, 1, 1, 1])[0]
            quantity = rng.choice([1, 2, 3, 7, 50, 0, None] + [-3] * 2 * (product == "returns"))
            items.append((product, quantity))
            lines[product].append((time, f"t{i:05}", position, quantity))
        orders.append((f"t{i:05}", "u", time, items))
    table = spark.createDataFrame(orders, "transaction_id string, user_id string, timestamp string, items array<struct<product_id:string,quantity:int>>")
    table = table.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).withColumn("items", F.transform(
        "items", lambda x: F.struct(x["product_id"].alias("product_id"), x["quantity"].alias("quantity"),
                                    F.lit(None).cast("decimal(18,2)").alias("unit_price"), F.lit(None).cast("decimal(18,2)").alias("subtotal"))))
    stock = spark.createDataFrame(products, "product_id string, current_stock int")
    got = {r[0]: tuple(r)[1:] for r in catalog.stock_ledger(stock, table).collect()}
    assert got == {p: replay(s or 0, lines[p]) for p, s in products}
    kept, _ = catalog._lines_that_may_sell(
        catalog.order_lines(table).where("product_id = 'hot'"), stock.withColumn("_stock", F.col("current_stock").cast("long")))
    assert kept.count() < len(lines["hot"]) / 4


@pytest.mark.parametrize(("moves", "shares"), [
    ([(None, "a", 2), ("a", "b", 5), ("b", "a", 1)], {"a": 0.5, "b": 0.5}),
    ([(None, "a", 3), (None, "b", 1), ("a", "b", 1)], {"a": 3 / 7, "b": 4 / 7}),
    ([(None, "a", 3), (None, "b", 1), ("a", "a", 1), ("b", "b", 9)], {"a": 0.75, "b": 0.25}),
    ([(None, "a", 1), ("a", "b", 1), ("b", "c", 1), ("c", "c", 1)], {"c": 1.0}),
    ([(None, "a", 1), ("a", "a", 999_999), ("a", "b", 1), ("b", "b", 99), ("b", "a", 1)], {"a": 10_000 / 10_001, "b": 1 / 10_001})])
def test_page_shares_by_hand(spark, moves, shares):
    got = {r["page_type"]: r["share"] for r in engagement.page_flow_stationary(
        spark.createDataFrame(moves, "from_page string, to_page string, transitions long")).collect()}
    for page, share in got.items():
        assert share == pytest.approx(shares.get(page, 0), rel=1e-6, abs=1e-9)
    assert set(shares) <= set(got) == {b for _, b, _ in moves}


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookups_filter_the_scan_and_keep_their_results(spark, data_root, folder):
    data_dir = str(data_root / folder)
    con = duck(data_dir)
    user = session_reports.user_sessions(spark, data_dir)
    assert_same(user, con, keyed_sessions.USER_SESSIONS_SQL)
    assert_same(session_reports.session_head(spark, data_dir), con, keyed_sessions.SESSION_HEAD_SQL)
    bought = basket_reports.also_bought(spark, data_dir)
    assert_same(bought, con, affinity.ALSO_BOUGHT_SQL)
    key = user.first()["row_key"]
    details = session_reports.session_details(spark, data_dir, key)
    assert details.count() > 5 and session_reports.session_details(spark, data_dir, key + "0").count() == 0
    for df, condition, first in ((user, "user_000000007", "Window"), (details, "user_000000007", "Window"), (bought, "prod_000001", "Aggregate")):
        text = plan(df)
        assert condition in text[text.rindex(first):]
