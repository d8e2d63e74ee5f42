"""Queries without reference SQL, checked against brute force or round trips."""

import itertools
import json
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

from compare import assert_same, duck
import pytest
from pyspark.sql import functions as F

from shoplens.operators import affinity
from shoplens.operators.canonical import unique_orders
from shoplens.operators.customers import customer_spend
from shoplens.plans import basket_reports, clickstream_reports, load_jobs, sales_reports, session_reports
from shoplens.sources.storage import publish, read_published
from shoplens.sources.tables import read_table

def _time_ok(v):
    import datetime as dt

    if v is None:
        return True
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?", v):
        return False
    try:
        dt.datetime.fromisoformat(v[:26])
    except ValueError:
        return False
    return True


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _is_text(v):
    return v is None or isinstance(v, str)


def _is_money(v, cents):
    if v is None:
        return True
    if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
        return False
    return not cents or Decimal(v) == Decimal(v).quantize(Decimal("0.01"))


def brute_valid(body, cents=False):
    """Independent validity rule in plain Python."""
    try:
        doc = json.loads(body, parse_float=Decimal, parse_constant=lambda _: body.index("\0"))
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None
    if any(doc.get(k) is None for k in ("session_id", "user_id", "start_time")):
        return None
    ok = all(_is_text(doc.get(k)) for k in ("session_id", "user_id", "conversion_status", "referrer"))
    ok = ok and _time_ok(doc.get("start_time")) and _time_ok(doc.get("end_time")) and _is_int(doc.get("duration_seconds"))
    for name, fields in (("geo_data", ("city", "state", "country", "ip_address")), ("device_profile", ("type", "os", "browser"))):
        v = doc.get(name)
        ok = ok and (v is None or (isinstance(v, dict) and all(_is_text(v.get(f)) for f in fields)))
    vp = doc.get("viewed_products")
    ok = ok and (vp is None or (isinstance(vp, list) and all(_is_text(x) for x in vp)))
    pv = doc.get("page_views")
    ok = ok and (
        pv is None
        or (
            isinstance(pv, list)
            and all(
                x is None
                or (
                    isinstance(x, dict)
                    and _time_ok(x.get("timestamp"))
                    and all(_is_text(x.get(f)) for f in ("page_type", "product_id", "category_id"))
                    and _is_int(x.get("view_duration"))
                )
                for x in pv
            )
        )
    )
    cart = doc.get("cart_contents")
    ok = ok and (
        cart is None
        or (
            isinstance(cart, dict)
            and all(
                x is None or (isinstance(x, dict) and _is_int(x.get("quantity")) and _is_money(x.get("price"), cents))
                for x in cart.values()
            )
        )
    )
    return doc if ok else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_ingest_matches_python_parser(spark, data_root, folder):
    data_dir = str(data_root / folder)
    got = {(r["file_name"], r["line_no"]): r for r in load_jobs.json_ingest(spark, data_dir).collect()}
    raw = read_table(spark, data_dir, "session_exports").collect()
    assert len(got) == len({(r["file_name"], r["line_no"]) for r in raw})
    for r in raw:
        doc = brute_valid(r["body"])
        row = got[(r["file_name"], r["line_no"])]
        assert row["valid"] == (doc is not None), r["body"][:200]
        if doc is not None:
            assert row["session_id"] == doc["session_id"] and row["user_id"] == doc["user_id"]
            assert row["page_views_count"] == (len(doc["page_views"]) if doc.get("page_views") is not None else None)
            assert row["cart_entries"] == (len(doc["cart_contents"]) if doc.get("cart_contents") is not None else None)
        else:
            assert row["session_id"] is None and row["start_time"] is None


def _file_no(name):
    return int(re.search(r"sessions_(\d+)\.json$", name).group(1))


def test_session_export_ingest_upserts_and_restarts(spark, data_root, out_dir):
    data_dir = str(data_root / "odd")
    merged = load_jobs.session_export_ingest(spark, data_dir, location=out_dir)
    base = {r["row_key"]: r for r in session_reports.session_store_load(spark, data_dir).collect()}
    winners = {}
    for r in read_table(spark, data_dir, "session_exports").collect():
        doc = brute_valid(r["body"], cents=True)
        if doc is None:
            continue
        key_time = doc["start_time"]
        if "." in key_time:
            whole, frac = key_time.split(".")
            frac = frac.ljust(6, "0")
            key_time = whole if int(frac) == 0 else f"{whole}.{frac}"
        key = f"{doc['user_id']}_{key_time}"
        rank = (_file_no(r["file_name"]), r["line_no"])
        if key not in winners or rank > winners[key][0]:
            winners[key] = (rank, doc)
    got = {r["row_key"]: r for r in merged.collect()}
    assert set(got) == set(base) | set(winners)
    for key, (_, doc) in winners.items():
        assert got[key]["session_id"] == doc["session_id"]
        assert got[key]["duration"] == doc.get("duration_seconds")
    for key in set(base) - set(winners):
        assert got[key]["session_id"] == base[key]["session_id"]
    again = {r["row_key"]: tuple(r) for r in load_jobs.session_export_ingest(spark, data_dir, location=out_dir).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def _baskets(spark, data_dir):
    orders = unique_orders(read_table(spark, data_dir, "purchases")).collect()
    return [sorted({i["product_id"] for i in (o["items"] or []) if i["product_id"] is not None}) for o in orders]


@pytest.mark.parametrize("folder,min_support", [("sf0.001", 0.02), ("sf0.01", 0.001)])
def test_bundle_rules_match_exhaustive_count(spark, data_root, folder, min_support):
    data_dir = str(data_root / folder)
    baskets = _baskets(spark, data_dir)
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for s in itertools.combinations(b, size):
                counts[s] += 1
    want = {}
    for s, c in counts.items():
        if len(s) < 2 or c < min_support * n - 1e-12:
            continue
        for cons in s:
            ante = tuple(x for x in s if x != cons)
            conf = c / counts[ante]
            if conf >= 0.2 - 1e-12:
                want[(ante, cons)] = (c / n, conf, conf / (counts[(cons,)] / n))
    got = {
        (tuple(r["antecedent"]), r["consequent"]): (r["support"], r["confidence"], r["lift"])
        for r in basket_reports.bundle_rules(spark, data_dir, min_support=min_support).collect()
    }
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[k], v))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    data_dir = str(data_root / folder)
    pairs = [r for r in basket_reports.product_pairs(spark, data_dir).collect() if r["co_occurrence_count"] >= 2]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pairs:
        a, b = find(r["product_a"]), find(r["product_b"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r["product_id"]: (r["component_id"], r["component_size"]) for r in basket_reports.co_purchase_components(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_users_and_products(spark, data_root, folder):
    data_dir = str(data_root / folder)
    users = load_jobs.clean_users(spark, data_dir).collect()
    raw = read_table(spark, data_dir, "shoppers").collect()
    assert len(users) == len({r["user_id"] for r in raw})
    derived = {
        (
            r["user_id"],
            r["registration_date"].date() if r["registration_date"] else None,
            r["last_active"].date() if r["last_active"] else None,
            *(tuple(r["geo_data"]) if r["geo_data"] else (None, None, None)),
        )
        for r in raw
    }
    assert all(tuple(u) in derived for u in users)
    products = load_jobs.clean_products(spark, data_dir).collect()
    raw_p = read_table(spark, data_dir, "products").collect()
    assert len(products) == len({r["product_id"] for r in raw_p})
    by_id = defaultdict(list)
    for r in raw_p:
        by_id[r["product_id"]].append(r)
    for p in products:
        copies = by_id[p["product_id"]]
        assert any(c["name"] == p["name"] and c["current_stock"] == p["current_stock"] for c in copies)
    originals = [p for p in products if any(c["base_price"] == p["base_price"] for c in by_id[p["product_id"]])]
    filled = [p for p in products if p not in originals]
    if filled:
        survivors = [p["base_price"] for p in originals if p["base_price"] is not None]
        mean = (sum(survivors) / len(survivors)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert all(p["base_price"] == mean for p in filled)


def test_session_details_cells(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    store = session_reports.session_store_load(spark, data_dir)
    row = store.where(F.size("cart_contents") > 1).orderBy("row_key").first()
    cells = {(r["family"], r["column"]): r["value"] for r in session_reports.session_details(spark, data_dir, row["row_key"]).collect()}
    assert cells[("session_info", "session_id")] == row["session_id"]
    assert cells[("activity", "page_views_count")] == str(row["page_views_count"])
    assert json.loads(cells[("activity", "viewed_products")]) == list(row["viewed_products"])
    cart = json.loads(cells[("activity", "cart_contents")], parse_float=Decimal)
    assert list(cart) == sorted(row["cart_contents"])
    for k, v in row["cart_contents"].items():
        assert cart[k]["quantity"] == v["quantity"] and cart[k]["price"] == v["price"]
    assert re.search(r'"price":\d+\.\d\d}', cells[("activity", "cart_contents")])
    assert session_reports.session_details(spark, data_dir, "no_such_key").count() == 0


def test_approximate_reports_within_bounds(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    hits = read_table(spark, data_dir, "page_hits")
    exact = {r["d"]: r["n"] for r in hits.groupBy(F.to_date("event_time").alias("d")).agg(F.count_distinct("visitor_id").alias("n")).collect()}
    approx = {r["event_date"]: r["visitors_estimate"] for r in clickstream_reports.approx_daily_visitors(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    orders = unique_orders(read_table(spark, data_dir, "purchases"))
    spend = sorted(r["total_spent"] for r in customer_spend(orders).collect())
    n = len(spend)
    for r in sales_reports.approx_spend_percentiles(spark, data_dir).collect():
        target = n * r["percentile"] // 100 + 1
        ok = [i + 1 for i, v in enumerate(spend) if v == r["spend"]]
        assert any(abs(i - target) <= 0.01 * n for i in ok)


def test_top_viewed_products_law(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    views = Counter(
        r["product_id"]
        for r in read_table(spark, data_dir, "page_hits").dropDuplicates(["hit_id"]).collect()
        if r["event_type"] == "page_view" and r["page_type"] == "product_detail" and r["product_id"]
    )
    got = {r["product_id"]: r["views_estimate"] for r in clickstream_reports.approx_top_viewed_products(spark, data_dir).collect()}
    err = 0.001 * sum(views.values())
    assert len(got) == 20
    kth = sorted(views.values(), reverse=True)[19]
    assert all(abs(got[p] - views[p]) <= err for p in got)
    assert all(p in got for p, c in views.items() if c > kth + err)


def test_session_chunks_take_files_in_name_order(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = load_jobs.session_chunk_ingest(spark, data_dir, max_files=3).select("source_file").distinct().collect()
    assert sorted(r["source_file"] for r in rows) == ["sessions_0.json", "sessions_1.json", "sessions_10.json"]


def test_json_export_bounds_files(spark, data_root, out_dir):
    import glob

    data_dir = str(data_root / "sf0.01")
    back = load_jobs.json_export(spark, data_dir, rows_per_file=100, location=f"{out_dir}/export")
    parts = glob.glob(f"{out_dir}/export/version=*/part-*.json")
    sizes = [sum(1 for _ in open(p)) for p in parts]
    assert max(sizes) <= 100 and sum(sizes) == back.count()
    text = open(parts[0]).read()
    assert '":null' in text
    again = load_jobs.json_export(spark, data_dir, rows_per_file=100, location=f"{out_dir}/export")
    assert again.count() == back.count()


def test_publish_keeps_previous_version_and_reruns_cleanly(spark, data_root, out_dir):
    data_dir = str(data_root / "sf0.001")
    first = load_jobs.publish_table(spark, data_dir, location=f"{out_dir}/t").collect()
    second = load_jobs.publish_table(spark, data_dir, location=f"{out_dir}/t").collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    publish(spark.createDataFrame([(1,)], "x int").where("x > 1"), f"{out_dir}/t2")
    assert read_published(spark, f"{out_dir}/t2").count() == 0


def test_pairs_count_repeated_lines(spark):
    # Hand-made orders: one with a repeated product, one with a null product line.
    orders = spark.createDataFrame(
        [
            ("t1", [("A", 1), ("A", 2), ("B", 1)]),
            ("t2", [("B", 1), (None, 1), ("C", 3)]),
            ("t3", [("C", 1)]),
        ],
        "transaction_id string, items array<struct<product_id:string,quantity:int>>",
    )
    got = {(r["product_a"], r["product_b"]): r["co_occurrence_count"] for r in affinity.product_pairs(orders).collect()}
    assert got == {("A", "B"): 2, ("B", "C"): 1}


def test_total_rows_add_up(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = sales_reports.revenue_by_category(spark, data_dir, total_row=True).collect()
    total = [r for r in rows if r["rank"] is None]
    assert len(total) == 1 and rows[-1]["rank"] is None
    assert total[0]["total_revenue"] == sum(r["total_revenue"] for r in rows if r["rank"] is not None)
    bins = sales_reports.frequency_segments(spark, data_dir, total_row=True).collect()
    assert bins[-1]["segment"] == "Total"
    assert bins[-1]["customer_count"] == sum(r["customer_count"] for r in bins[:-1])


def test_scan_limit_and_rescaled_funnel(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    capped = session_reports.conversion_funnel(spark, data_dir, scan_limit=100).collect()
    assert capped[0]["sessions"] <= 100
    scaled = session_reports.funnel_dropoff(spark, data_dir, scale_to=100_000).collect()
    assert scaled[0]["sessions"] == 100_000


@pytest.mark.parametrize(
    "body,valid",
    [
        # Made-up session lines for the parser; each bends one rule.
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00"}', True),
        ('  {"session_id":"s",\n "user_id":"u",\n "start_time":"2026-07-01T10:00:00.25"}\n\t', True),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","extra":{"a":[1]}}', True),
        ('{"session_id":"s","user_id":"\\u00e9t\\u00e9","start_time":"2026-07-01T10:00:00"}', True),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","duration_seconds":"60"}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","duration_seconds":60.0}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-02-30T10:00:00"}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01 10:00:00"}', False),
        ('{"session_id":"s","user_id":7,"start_time":"2026-07-01T10:00:00"}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","cart_contents":{"p":{"quantity":1,"price":"9.99"}}}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","cart_contents":{"p":{"quantity":1,"price":9.99}}}', True),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00","viewed_products":["a",1]}', False),
        ('{"user_id":"u","start_time":"2026-07-01T10:00:00"}', False),
        ('{"session_id":"s","user_id":"u","start_ti', False),
        ("", False),
        ('[{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00"}]', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00"} {"x":1}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00"}', True),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00.123456789"}', True),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01"}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T10:00:00Z"}', False),
        ('{"session_id":"s","user_id":"u","start_time":"2026-07-01T24:00:00"}', False),
        ('{"session_id":"s","x":1,"user_id":"u","x":{"y":2,"y":3},"start_time":"2026-07-01T10:00:00"}', True),
        ('{"session_id":"s","x":[1,],"user_id":"u","start_time":"2026-07-01T10:00:00"}', False),
        ('{"session_id":"s","x":NaN,"user_id":"u","start_time":"2026-07-01T10:00:00"}', False),
        ("{'session_id':'s','user_id':'u','start_time':'2026-07-01T10:00:00'}", False),
        ('{"session_id":"s } {","user_id":"u\\"}","start_time":"2026-07-01T10:00:00"}', True),
    ],
)
def test_session_line_rules(spark, body, valid):
    from shoplens.sources.session_json import json_ingest

    lines = spark.createDataFrame([("f/sessions_1.json", 1, body)], "file_name string, line_no int, body string")
    row = json_ingest(lines).first()
    assert row["valid"] is valid
    assert (brute_valid(body) is not None) is valid


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, zone):
    from shoplens.operators import journeys, keyed_sessions, sales

    data_dir = str(data_root / "sf0.01")
    con = duck(data_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(sales_reports.revenue_trend(spark, data_dir), con, sales.REVENUE_TREND_SQL)
        assert_same(clickstream_reports.page_dwell(spark, data_dir), con, journeys.PAGE_DWELL_SQL)
        assert_same(session_reports.session_store_load(spark, data_dir), con, keyed_sessions.SESSION_STORE_LOAD_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
