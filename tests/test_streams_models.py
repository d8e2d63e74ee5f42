"""Streaming jobs against their batch rule, restarts, and model quality bars."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same, duck
from shoplens.operators import demand, learning
from shoplens.operators.canonical import unique_orders
from shoplens.plans import model_jobs, stream_jobs
from shoplens.sources.tables import read_table
from shoplens.streaming import jobs

CASES = [
    (stream_jobs.hit_dedup_stream, jobs.HIT_DEDUP_STREAM_SQL),
    (stream_jobs.live_sessionize, jobs.LIVE_SESSIONIZE_SQL),
    (stream_jobs.live_funnel_hourly, jobs.LIVE_FUNNEL_HOURLY_SQL),
    (stream_jobs.visitor_cart_state, jobs.VISITOR_CART_STATE_SQL),
    (stream_jobs.hourly_revenue_stream, jobs.HOURLY_REVENUE_STREAM_SQL),
    (stream_jobs.order_status_tracker, jobs.ORDER_STATUS_TRACKER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_equals_batch_rule(spark, data_root, folder, job, sql):
    data_dir = str(data_root / folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_restart_changes_nothing(spark, data_root, out_dir, job, sql):
    data_dir = str(data_root / "sf0.001")
    first = job(spark, data_dir, location=out_dir)
    again = job(spark, data_dir, location=out_dir)
    assert_same(again, duck(data_dir), sql)
    assert first.count() == again.count()


def test_propensity_beats_auc_bar_on_held_out_fifth(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = model_jobs.conversion_propensity(spark, data_dir)
    sessions = read_table(spark, data_dir, "web_sessions")
    assert scores.count() == sessions.select("session_id").distinct().count()
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert learning.held_out_auc(scores, sessions) >= 0.75


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_are_new_to_the_buyer_and_as_good_as_popular_products(spark, data_root, folder):
    from collections import Counter, defaultdict

    data_dir = str(data_root / folder)
    orders, products = unique_orders(read_table(spark, data_dir, "purchases")), read_table(spark, data_dir, "products")
    recs = model_jobs.implicit_recommendations(spark, data_dir)
    assert recs.groupBy("user_id").count().where("count > 10").count() == 0
    bought = orders.select("user_id", F.explode("items.product_id").alias("product_id"))
    assert recs.join(bought, ["user_id", "product_id"], "left_semi").count() == 0

    train, held = learning.split_latest_order(orders)
    reached = learning.recommendation_hit_rate(learning.implicit_recommendations(train, products), held)
    units, own, hits, count = Counter(), defaultdict(set), 0, 0
    for user, items in train.select("user_id", "items").collect():
        for line in items or []:
            units[line["product_id"]] += line["quantity"] or 0
            own[user].add(line["product_id"])
    known = {r[0] for r in products.select("product_id").collect()}
    popular = [p for p, _ in sorted(units.items(), key=lambda x: (-x[1], str(x[0]))) if p in known]
    for user, items in held.select("user_id", "items").collect():
        top = [p for p in popular[:10 + len(own[user])] if p not in own[user]][:10]
        hits += any(line["product_id"] in top for line in items or [])
        count += 1
    assert reached >= 0.98 * hits / count, (reached, hits / count)


def test_spend_clusters_are_a_kmeans_fixed_point(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    clusters = model_jobs.spend_clusters(spark, data_dir)
    feats = learning.rfm_features(unique_orders(read_table(spark, data_dir, "purchases")))
    rows = feats.join(clusters, "user_id").collect()
    cols = ("recency", "frequency", "monetary")
    groups = {}
    for r in rows:
        groups.setdefault(r["cluster"], []).append([r[c] for c in cols])
    assert sorted(groups) == [0, 1, 2, 3]
    centers = {k: [sum(x[i] for x in v) / len(v) for i in range(3)] for k, v in groups.items()}
    for r in rows:
        d = {k: sum((r[c] - centers[k][i]) ** 2 for i, c in enumerate(cols)) for k in centers}
        assert d[r["cluster"]] <= min(d.values()) + 1e-9


def test_recommendation_candidates_are_exact(spark, data_root):
    """The pruned candidate search returns what scoring every product would."""
    from collections import Counter, defaultdict

    from shoplens.operators.canonical import order_lines

    data_dir = str(data_root / "odd")
    orders = unique_orders(read_table(spark, data_dir, "purchases"))
    products = read_table(spark, data_dir, "products")
    got = defaultdict(list)
    for r in learning.implicit_recommendations(orders, products).collect():
        got[r["user_id"]].append((r["rank"], r["product_id"]))
    train = orders.where("user_id is not null")
    cat = {}
    for r in products.where("product_id is not null").collect():
        if r["category_id"] is not None:
            cat[r["product_id"]] = min(cat.get(r["product_id"], r["category_id"]), r["category_id"])
        else:
            cat.setdefault(r["product_id"], None)
    lines = [r for r in order_lines(train).collect() if r["product_id"] in cat]
    pop = Counter()
    for r in lines:
        pop[r["product_id"]] += r["quantity"] or 0
    top = max(pop.values())
    per_user = defaultdict(Counter)
    bought = defaultdict(set)
    for r in lines:
        per_user[r["user_id"]][cat[r["product_id"]]] += r["quantity"] or 0
        bought[r["user_id"]].add(r["product_id"])
    for user, cats in per_user.items():
        total = sum(cats.values())
        scored = [
            (-(pop[p] / top) * (1 + 0.5 * cats.get(cat[p], 0) / max(total, 1)), p)
            for p in pop
            if p not in bought[user]
        ]
        want = [p for _, p in sorted(scored)[:10]]
        assert [p for _, p in sorted(got[user])] == want, user


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_forecast_beats_the_last_fortnight(spark, data_root, folder):
    data_dir = str(data_root / folder)
    sold = {p: (now or 0, before or 0) for p, now, before in duck(data_dir).execute("""
        WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
        l AS (SELECT CAST("timestamp" AS DATE) AS d, unnest(items) AS i FROM o),
        a AS (SELECT i.product_id AS p, i.quantity AS q, date_diff('day', d, (SELECT max(CAST("timestamp" AS DATE)) FROM o)) // 14 AS age FROM l)
        SELECT p, sum(q) FILTER (WHERE age = 0), sum(q) FILTER (WHERE age = 1) FROM a GROUP BY p""").fetchall()}
    rows = model_jobs.demand_forecast(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "products").select("product_id").distinct().count()
    assert all(r["forecast_units"] >= 0 and 0 <= r["backtest_units"] < float("inf") for r in rows)
    error = sum((r["backtest_units"] - sold.get(r["product_id"], (0, 0))[0]) ** 2 for r in rows)
    naive = sum((b - a) ** 2 for p, (a, b) in sold.items() if p in {r["product_id"] for r in rows})
    print("demand error", error / naive)
    assert error <= 0.8 * naive


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_spend_forecast_beats_the_last_month(spark, data_root, folder):
    data_dir = str(data_root / folder)
    spent = {u: tuple(float(x or 0) for x in sums) for u, *sums in duck(data_dir).execute("""
        WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases WHERE user_id IS NOT NULL),
        a AS (SELECT user_id, total, date_diff('microsecond', "timestamp", (SELECT max("timestamp") FROM o)) // (720 * 3600000000) AS age FROM o)
        SELECT user_id, sum(total) FILTER (WHERE age = 0), sum(total) FILTER (WHERE age = 1), count(*) FILTER (WHERE age > 0) FROM a GROUP BY 1""").fetchall()}
    rows = {r["user_id"]: r for r in model_jobs.customer_value_forecast(spark, data_dir).collect()}
    assert set(rows) == set(spent) and all(0 <= r["forecast_spend"] < float("inf") for r in rows.values())
    assert all((rows[u]["backtest_spend"] is None) == (not earlier) for u, (*_, earlier) in spent.items())
    known = [(rows[u]["backtest_spend"], now, before) for u, (now, before, earlier) in spent.items() if earlier]
    assert sum((f - now) ** 2 for f, now, _ in known) <= 0.65 * sum((before - now) ** 2 for _, now, before in known)


def test_demand_forecast_without_sales(spark):
    products = spark.createDataFrame([("a",), ("a",), ("b",)], "product_id string")
    orders = spark.createDataFrame([], "transaction_id string, user_id string, timestamp timestamp_ntz, items array<struct<product_id:string,quantity:int,unit_price:decimal(18,2),subtotal:decimal(18,2)>>")
    assert sorted(map(tuple, demand.demand_forecast(products, orders).collect())) == [("a", 0.0, 0.0), ("b", 0.0, 0.0)]


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (3, 1, 4, 2)])
def test_streams_stay_exact_when_hits_arrive_in_several_runs(spark, data_root, out_dir, order):
    """Hits land as four files, in arrival order or not; each file is followed by a run."""
    data_dir = str(data_root / "sf0.01")
    src, state = f"{out_dir}/src", f"{out_dir}/state"
    hits = read_table(spark, data_dir, "page_hits").withColumn("_n", F.monotonically_increasing_id())
    chunk = F.ntile(4).over(Window.orderBy("received_at", "_n"))
    staged = hits.withColumn("_chunk", chunk).cache()
    for i in order:
        staged.where(F.col("_chunk") == i).drop("_n", "_chunk").coalesce(1).write.mode("append").parquet(src)
        jobs.hit_dedup_stream(spark, src, state)
        visits = jobs.live_sessionize(spark, state)
        funnel = jobs.live_funnel_hourly(spark, state)
        carts = jobs.visitor_cart_state(spark, state)
    con = duck(data_dir)
    assert_same(visits, con, jobs.LIVE_SESSIONIZE_SQL)
    assert_same(funnel, con, jobs.LIVE_FUNNEL_HOURLY_SQL)
    assert_same(carts, con, jobs.VISITOR_CART_STATE_SQL)
    assert_same(spark.read.parquet(f"{state}/hits").drop("stored_day"), con, jobs.HIT_DEDUP_STREAM_SQL)


def test_hourly_revenue_stays_exact_over_several_order_files(spark, data_root, out_dir):
    """Orders land as three files in arrival order; each file is followed by a run."""
    data_dir = str(data_root / "odd")
    src, state = f"{out_dir}/orders", f"{out_dir}/state"
    orders = read_table(spark, data_dir, "purchases").withColumn("_n", F.monotonically_increasing_id())
    staged = orders.withColumn("_chunk", F.ntile(3).over(Window.orderBy("_n"))).cache()
    for i in range(1, 4):
        staged.where(F.col("_chunk") == i).drop("_n", "_chunk").coalesce(1).write.mode("append").parquet(src)
        result = jobs.hourly_revenue_stream(spark, src, state)
    assert_same(result, duck(data_dir), jobs.HOURLY_REVENUE_STREAM_SQL)


def test_order_status_by_hand(spark, out_dir):
    """Changes of made-up orders arrive in two files, the later ones first and some of them twice."""
    schema = "change_id long, transaction_id string, status string, changed_at timestamp_ntz, amount decimal(18,2)"
    late = [(5, "a", " Refunded", "2026-01-05 00:00:00", "2.50"), (6, "a", "refunded", "2026-01-06 00:00:00", None),
            (7, "b", "shipped", "2026-01-02 00:00:00", None), (8, "b", "Delivered ", "2026-01-02 00:00:00", None), (9, None, "shipped", "2026-01-02 00:00:00", None)]
    early = [(1, "a", "processing", "2026-01-01 00:00:00", None), (2, "a", "refunded", "2026-01-04 00:00:00", "1.25"),
             (5, "a", " Refunded", "2026-01-05 00:00:00", "2.50"), (3, "b", "processing", None, None), (4, "c", "shipped", "2026-01-01 00:00:00", "9.00")]
    for rows in (late, early, late):
        raw = spark.createDataFrame(rows, "change_id long, transaction_id string, status string, changed_at string, amount string")
        raw.select(*[F.col(f.split()[0]).cast(f.split(None, 1)[1]) for f in schema.split(", ")]).coalesce(1).write.mode("append").parquet(f"{out_dir}/in")
        got = jobs.order_status_tracker(spark, f"{out_dir}/in", f"{out_dir}/state").collect()
    assert sorted((r[0], r[1], str(r[2]), str(r[3])) for r in got) == [
        ("a", "refunded", "2026-01-06 00:00:00", "3.75"), ("b", "delivered", "2026-01-02 00:00:00", "0.00"), ("c", "shipped", "2026-01-01 00:00:00", "0.00")]


def test_propensity_reruns_at_the_same_location(spark, data_root, out_dir):
    data_dir = str(data_root / "sf0.001")
    first = model_jobs.conversion_propensity(spark, data_dir, location=out_dir).count()
    again = model_jobs.conversion_propensity(spark, data_dir, location=out_dir).count()
    assert first == again > 0
