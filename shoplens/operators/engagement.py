"""Session engagement: funnel, conversion by dimension, KPIs and page flow.

All reports take canonical sessions, one row per ``session_id`` (see
``canonical.latest_sessions``), so several reports can share one
de-duplication. Conversion means ``conversion_status`` exactly ``converted``.
The funnel and KPI figures come from a single aggregate pass, the way one
scan can feed several counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.money import money_sum, percent, ratio_half_up
from shoplens.operators.canonical import order_lines, product_attributes
from shoplens.operators.joins import side_by_side
from shoplens.schemas import MONEY
from shoplens.sources.storage import shared_dir

# Labels of the four funnel stages, in funnel order.
FUNNEL_STAGES = ("Sessions Started", "Products Viewed", "Added to Cart", "Completed Purchase")


def _converted():
    """Conversion means the status is exactly ``converted``."""
    return F.col("conversion_status") == "converted"


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Four independently counted stages with each stage's share of all sessions."""
    counts = sessions.agg(
        F.count("*").alias("s1"),
        F.count_if(F.size("page_views.page_type") > 1).alias("s2"),
        F.count_if(F.col("conversion_status").isin("abandoned", "converted")).alias("s3"),
        F.count_if(_converted()).alias("s4"),
    )
    stacked = counts.select(
        F.col("s1").alias("_all"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), F.col(f"s{i + 1}").alias("sessions"))
                    for i, name in enumerate(FUNNEL_STAGES)
                ]
            )
        ).alias("_s"),
    )
    return stacked.select(
        F.col("_s.stage_no").cast("int").alias("stage_no"),
        F.col("_s.stage").alias("stage"),
        F.col("_s.sessions").cast("long").alias("sessions"),
        percent(F.col("_s.sessions"), F.col("_all"), 1).alias("pct_of_total"),
    )


def funnel_dropoff(sessions: DataFrame, scale_to: int | None = None) -> DataFrame:
    """The funnel plus the drop from each stage to the next and the overall rate.

    With ``scale_to`` every stage is first rescaled to that many starting
    sessions (``sessions * scale_to div started``), as a chart of a fixed
    audience shows it. The window runs over the four funnel rows only.
    """
    funnel = conversion_funnel(sessions)
    by_stage = Window.orderBy("stage_no")
    whole = by_stage.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if scale_to is not None:
        started = F.first("sessions").over(whole)
        funnel = funnel.withColumn(
            "sessions", F.when(started > 0, F.col("sessions") * F.lit(scale_to) / started).cast("long")
        )
    previous = F.lag("sessions").over(by_stage)
    first = F.first("sessions").over(whole)
    last = F.last("sessions").over(whole)
    return funnel.select(
        "stage_no",
        "stage",
        "sessions",
        "pct_of_total",
        percent(previous - F.col("sessions"), previous, 1).alias("drop_pct"),
        percent(last, first, 2).alias("overall_rate"),
    ).orderBy("stage_no")


def device_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions, rate and mean known duration per device type."""
    return (
        sessions.groupBy(F.coalesce("device_profile.type", F.lit("unknown")).alias("device_type"))
        .agg(
            F.count("*").alias("total_sessions"),
            F.count_if(_converted()).alias("conversions"),
            F.sum("duration_seconds").alias("_dur"),
            F.count("duration_seconds").alias("_known"),
        )
        .select(
            "device_type",
            "total_sessions",
            "conversions",
            percent("conversions", "total_sessions", 2).alias("conversion_rate"),
            ratio_half_up("_dur", "_known", 0).cast("long").alias("avg_duration_seconds"),
        )
        .orderBy(F.col("conversion_rate").desc(), "device_type")
    )


def referrer_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and conversion rate per traffic referrer."""
    return (
        sessions.groupBy(F.coalesce("referrer", F.lit("unknown")).alias("referrer"))
        .agg(F.count("*").alias("total_sessions"), F.count_if(_converted()).alias("conversions"))
        .withColumn("conversion_rate", percent("conversions", "total_sessions", 2))
        .orderBy(F.col("conversion_rate").desc(), "referrer")
    )


def device_referrer_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, conversions and conversion rate for each device and referrer pair.

    Shows which traffic source converts on which device, the cross of the
    per-device and per-referrer reports; nulls are ``unknown``.
    """
    return (
        sessions.groupBy(
            F.coalesce("device_profile.type", F.lit("unknown")).alias("device_type"),
            F.coalesce("referrer", F.lit("unknown")).alias("referrer"),
        )
        .agg(F.count("*").alias("total_sessions"), F.count_if(_converted()).alias("conversions"))
        .withColumn("conversion_rate", percent("conversions", "total_sessions", 2))
        .orderBy("device_type", "referrer")
    )


def status_distribution(sessions: DataFrame) -> DataFrame:
    """Sessions per conversion status as written; null is ``unknown``."""
    return (
        sessions
        .groupBy(F.coalesce("conversion_status", F.lit("unknown")).alias("conversion_status"))
        .agg(F.count("*").alias("sessions"))
        .orderBy(F.col("sessions").desc(), "conversion_status")
    )


def device_share(sessions: DataFrame) -> DataFrame:
    """Sessions per device type with each type's share of all sessions."""
    per_device = (
        sessions
        .groupBy(F.coalesce("device_profile.type", F.lit("unknown")).alias("device_type"))
        .agg(F.count("*").alias("sessions"))
    )
    return per_device.withColumn(
        "pct", percent("sessions", F.sum("sessions").over(Window.partitionBy()), 1)
    ).orderBy(F.col("sessions").desc(), "device_type")


def _engagement_row(sessions: DataFrame) -> DataFrame:
    counts = sessions.agg(
        F.count("*").alias("total_sessions"),
        F.count_if(_converted()).alias("converted_sessions"),
        F.sum(F.coalesce("duration_seconds", F.lit(0))).alias("_dur"),
    )
    return counts.select(
        "total_sessions",
        "converted_sessions",
        F.coalesce(percent("converted_sessions", "total_sessions", 2), F.lit(0.0)).alias("conversion_rate"),
        F.coalesce(ratio_half_up("_dur", "total_sessions", 0), F.lit(0.0)).cast("long").alias("avg_session_duration"),
    )


def engagement_kpis(sessions: DataFrame) -> DataFrame:
    """One row: sessions, conversions, conversion rate and mean duration (null as 0)."""
    return _engagement_row(sessions)


def integrated_dashboard(
    orders: DataFrame, shoppers: DataFrame, products: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One row of business and engagement KPIs across orders, shoppers, catalog and sessions."""
    revenue = orders.agg(
        money_sum("total").alias("total_revenue"),
        F.count("*").alias("total_transactions"),
        F.coalesce(money_sum("discount"), F.lit(0).cast(MONEY)).alias("total_discount"),
        F.count_distinct("user_id").alias("unique_customers"),
    )
    users = shoppers.agg(F.count_distinct("user_id").alias("total_users"))
    catalog = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.bool_or(F.coalesce("is_active", F.lit(False))).alias("_active"))
        .agg(F.count("*").alias("total_products"), F.count_if("_active").alias("active_products"))
    )
    engagement = _engagement_row(sessions)
    row = side_by_side(revenue, users, catalog, engagement)
    return row.select(
        F.coalesce("total_revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("total_revenue"),
        F.col("total_transactions").cast("long"),
        F.when(
            F.col("total_transactions") > 0,
            F.round(F.col("total_revenue").cast("decimal(30,2)") / F.col("total_transactions"), 2),
        ).cast(MONEY).alias("avg_order_value"),
        F.col("total_discount").cast(MONEY),
        F.col("total_users").cast("long"),
        F.col("unique_customers").cast("long"),
        F.col("total_products").cast("long"),
        F.col("active_products").cast("long"),
        F.col("total_sessions").cast("long"),
        F.col("converted_sessions").cast("long"),
        F.col("conversion_rate").cast("double"),
        F.col("avg_session_duration").cast("long"),
    )


def daily_kpis(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per day: orders and revenue, sessions, conversions and conversion rate."""
    per_day_orders = orders.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("orders"), money_sum("total").alias("revenue")
    )
    per_day_sessions = sessions.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count("*").alias("sessions"), F.count_if(_converted()).alias("converted_sessions")
    )
    joined = per_day_orders.join(per_day_sessions, "day", "full")
    return joined.select(
        "day",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("converted_sessions", F.lit(0)).cast("long").alias("converted_sessions"),
        percent("converted_sessions", "sessions", 2).alias("conversion_rate"),
    ).orderBy("day")


def conversion_reconciliation(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Disagreements between session outcomes and the orders that reference sessions.

    One full outer join of sessions with session orders classifies every
    pair: a converted session with no order, an order on a session with
    another status, and an order naming no known session.
    """
    sessions = sessions.select(
        "session_id", "conversion_status", F.lit(True).alias("_session")
    )
    session_orders = orders.where(F.col("session_id").isNotNull()).select(
        "transaction_id", "session_id", F.lit(True).alias("_order")
    )
    pairs = sessions.join(session_orders, "session_id", "full")
    has_session = F.col("_session").isNotNull()
    has_order = F.col("_order").isNotNull()
    issue = (
        F.when(has_session & ~has_order & _converted(), "converted_without_order")
        .when(has_session & has_order & ~F.coalesce(_converted(), F.lit(False)), "order_on_unconverted_session")
        .when(~has_session & has_order, "order_on_missing_session")
    )
    return (
        pairs.select(issue.alias("issue"), "session_id", "transaction_id")
        .where(F.col("issue").isNotNull())
    )


def order_attribution(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Revenue of session orders by the referrer and device of their session."""
    sessions = sessions.select(
        "session_id",
        F.lit(True).alias("_found"),
        F.coalesce("referrer", F.lit("unknown")).alias("_ref"),
        F.coalesce("device_profile.type", F.lit("unknown")).alias("_dev"),
    )
    joined = orders.where(F.col("session_id").isNotNull()).join(sessions, "session_id", "left")
    found = F.col("_found").isNotNull()
    return (
        joined.groupBy(
            F.when(found, F.col("_ref")).otherwise("unattributed").alias("referrer"),
            F.when(found, F.col("_dev")).otherwise("unattributed").alias("device_type"),
        )
        .agg(
            F.count("*").alias("orders"),
            money_sum("total").alias("revenue"),
            F.count_distinct(F.when(found, F.col("session_id"))).alias("sessions"),
        )
        .orderBy(F.col("revenue").desc(), "referrer", "device_type")
    )


def abandoned_cart_value(sessions: DataFrame) -> DataFrame:
    """Daily count, units and value of carts left in abandoned sessions."""
    abandoned = sessions.where(F.col("conversion_status") == "abandoned")
    entries = F.map_values("cart_contents")
    units = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, e: acc + F.coalesce(e["quantity"].cast("long"), F.lit(0).cast("long")))
    value = F.aggregate(
        entries,
        F.lit(0).cast("decimal(38,2)"),
        lambda acc, e: acc + F.coalesce((e["quantity"] * e["price"]).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")),
    )
    return (
        abandoned.groupBy(F.to_date("start_time").alias("session_date"))
        .agg(
            F.count("*").alias("abandoned_sessions"),
            F.sum(units).cast("long").alias("cart_units"),
            F.sum(value).cast(MONEY).alias("cart_value"),
        )
        .orderBy("session_date")
    )


def category_view_to_purchase(sessions: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: product page views against units sold."""
    views = (
        sessions
        .select(F.inline("page_views"))
        .where((F.col("page_type") == "product_detail") & F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count("*").alias("product_views"))
    )
    units_per_product = (
        order_lines(orders)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_units"))
    )
    sold = (
        units_per_product.join(
            product_attributes(products).where(F.col("category_id").isNotNull()).select("product_id", "category_id"),
            "product_id",
        )
        .groupBy("category_id")
        .agg(F.sum("_units").cast("long").alias("units_sold"))
    )
    joined = views.join(sold, "category_id", "full")
    units = F.coalesce("units_sold", F.lit(0)).cast("long")
    return joined.select(
        "category_id",
        F.coalesce("product_views", F.lit(0)).cast("long").alias("product_views"),
        units.alias("units_sold"),
        F.when(units != 0, F.coalesce("product_views", F.lit(0)) / units).cast("double").alias("views_per_unit"),
    ).orderBy("category_id")


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Measured page-to-page transition counts and probabilities, entries included.

    Each session's consecutive pairs are built inside its own row with array
    functions, so no shuffle by session is needed; only the small transition
    table is aggregated and shared out per ``from_page``.
    """
    pages = F.col("page_views.page_type")
    steps = F.transform(
        pages,
        lambda page, i: F.struct(
            F.when(i > 0, F.element_at(pages, i)).alias("from_page"), page.alias("to_page")
        ),
    )
    counts = (
        sessions
        .select(F.inline(steps))
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    per_from = Window.partitionBy("from_page")
    return counts.withColumn(
        "probability", F.col("transitions") / F.sum("transitions").over(per_from)
    ).orderBy(F.col("from_page").asc_nulls_first(), "to_page")


def page_flow_stationary(transitions: DataFrame, accuracy: float = 1e-10) -> DataFrame:
    """Long-run share of page views per page type from the transition table.

    A page that nobody leaves is followed by a new session, so it leads to the
    entry, which is a state of its own. The table of steps is joined with itself,
    which doubles the number of steps each time, until the shares reached from
    the entry settle. Staying put half of the time keeps shares from alternating.
    """
    shared_dir(transitions.sparkSession)
    name = lambda c, other: F.coalesce(F.concat(F.lit("page "), F.col(c)), F.lit(other))
    moves = transitions.select(name("from_page", "entry").alias("a"), name("to_page", "unnamed").alias("b"), F.col("transitions").alias("n"))
    last = moves.select(F.col("b").alias("a")).distinct().join(moves.select("a").distinct(), "a", "left_anti")
    moves = moves.unionByName(last.select("a", F.lit("entry").alias("b"), F.lit(1).cast("long").alias("n")))
    share = lambda column: F.col(column) / F.sum(column).over(Window.partitionBy("a"))
    stay = moves.select("a").distinct().select("a", F.col("a").alias("b"), F.lit(0.5).alias("p"))
    steps = moves.select("a", "b", (share("n") / 2).alias("p")).unionByName(stay).groupBy("a", "b").agg(F.sum("p").alias("p")).checkpoint()
    while True:
        onward = steps.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("p").alias("q"))
        doubled = steps.join(onward, "b").groupBy("a", F.col("c").alias("b")).agg(F.sum(F.col("p") * F.col("q")).alias("p"))
        doubled = doubled.select("a", "b", share("p").alias("p")).checkpoint()
        change = steps.select("a", "b", (-F.col("p")).alias("p")).unionByName(doubled).where("a = 'entry'").groupBy("b").agg(F.abs(F.sum("p")).alias("d"))
        steps, change = doubled, change.agg(F.max("d")).first()[0] or 0.0
        if change < accuracy:
            break
    pages = steps.where("a = 'entry' and b <> 'entry'")
    return pages.select(
        F.when(F.col("b") != "unnamed", F.expr("substring(b, 6)")).alias("page_type"),
        (F.col("p") / F.sum("p").over(Window.partitionBy("a"))).alias("share"))


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

_FUNNEL = f"""
WITH {sql.SESSIONS},
c AS (
    SELECT count(*) AS s1, count(*) FILTER (WHERE len(page_views) > 1) AS s2,
           count(*) FILTER (WHERE conversion_status IN ('abandoned', 'converted')) AS s3,
           count(*) FILTER (WHERE conversion_status = 'converted') AS s4
    FROM sessions
),
f AS (
    SELECT 1 AS stage_no, 'Sessions Started' AS stage, s1 AS sessions, s1 AS total, s1 AS last FROM c
    UNION ALL SELECT 2, 'Products Viewed', s2, s1, s4 FROM c
    UNION ALL SELECT 3, 'Added to Cart', s3, s1, s4 FROM c
    UNION ALL SELECT 4, 'Completed Purchase', s4, s1, s4 FROM c
)"""

CONVERSION_FUNNEL_SQL = f"""{_FUNNEL}
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, sessions, {sql.pct_counts('sessions', 'total', 1)} AS pct_of_total
FROM f ORDER BY stage_no
"""

FUNNEL_DROPOFF_SQL = f"""{_FUNNEL},
g AS (SELECT *, lag(sessions) OVER (ORDER BY stage_no) AS prev, max(sessions) FILTER (WHERE stage_no = 4) OVER () AS s4 FROM f)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, sessions, {sql.pct_counts('sessions', 'total', 1)} AS pct_of_total,
       CASE WHEN prev > 0 THEN sign(prev - sessions) *
            ((2 * abs(prev - sessions) * 1000 + prev) // (2 * prev)) / 10.0 END AS drop_pct,
       {sql.pct_counts('s4', 'total', 2)} AS overall_rate
FROM g ORDER BY stage_no
"""

DEVICE_CONVERSION_SQL = f"""
WITH {sql.SESSIONS}
SELECT coalesce(device_profile."type", 'unknown') AS device_type, count(*) AS total_sessions,
       count(*) FILTER (WHERE conversion_status = 'converted') AS conversions,
       {sql.pct_counts("count(*) FILTER (WHERE conversion_status = 'converted')", 'count(*)', 2)} AS conversion_rate,
       CAST({sql.ratio_counts('sum(duration_seconds)', 'count(duration_seconds)', 0)} AS BIGINT) AS avg_duration_seconds
FROM sessions GROUP BY 1
"""

REFERRER_CONVERSION_SQL = f"""
WITH {sql.SESSIONS}
SELECT coalesce(referrer, 'unknown') AS referrer, count(*) AS total_sessions,
       count(*) FILTER (WHERE conversion_status = 'converted') AS conversions,
       {sql.pct_counts("count(*) FILTER (WHERE conversion_status = 'converted')", 'count(*)', 2)} AS conversion_rate
FROM sessions GROUP BY 1
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH {sql.SESSIONS}
SELECT coalesce(conversion_status, 'unknown') AS conversion_status, count(*) AS sessions
FROM sessions GROUP BY 1
"""

DEVICE_SHARE_SQL = f"""
WITH {sql.SESSIONS},
d AS (SELECT coalesce(device_profile."type", 'unknown') AS device_type, count(*) AS sessions FROM sessions GROUP BY 1)
SELECT device_type, sessions, {sql.pct_counts('sessions', 'sum(sessions) OVER ()', 1)} AS pct FROM d
"""

_ENGAGEMENT = """
    SELECT count(*) AS total_sessions,
           count(*) FILTER (WHERE conversion_status = 'converted') AS converted_sessions,
           sum(coalesce(duration_seconds, 0)) AS dur
    FROM sessions"""

ENGAGEMENT_KPIS_SQL = f"""
WITH {sql.SESSIONS}, e AS ({_ENGAGEMENT})
SELECT total_sessions, converted_sessions,
       coalesce({sql.pct_counts('converted_sessions', 'total_sessions', 2)}, 0.0) AS conversion_rate,
       CAST(coalesce({sql.ratio_counts('dur', 'total_sessions', 0)}, 0) AS BIGINT) AS avg_session_duration
FROM e
"""

INTEGRATED_DASHBOARD_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS}, e AS ({_ENGAGEMENT}),
o AS (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(18,2)) AS total_revenue, count(*) AS total_transactions,
             {sql.avg_cents('sum(total)', 'count(*)')} AS avg_order_value,
             CAST(coalesce(sum(discount), 0) AS DECIMAL(18,2)) AS total_discount,
             count(DISTINCT user_id) AS unique_customers FROM orders),
u AS (SELECT count(DISTINCT user_id) AS total_users FROM shoppers),
p AS (SELECT count(DISTINCT product_id) AS total_products,
             count(DISTINCT product_id) FILTER (WHERE is_active) AS active_products FROM products)
SELECT o.total_revenue, o.total_transactions, o.avg_order_value, o.total_discount, u.total_users,
       o.unique_customers, p.total_products, p.active_products, e.total_sessions, e.converted_sessions,
       coalesce({sql.pct_counts('e.converted_sessions', 'e.total_sessions', 2)}, 0.0) AS conversion_rate,
       CAST(coalesce({sql.ratio_counts('e.dur', 'e.total_sessions', 0)}, 0) AS BIGINT) AS avg_session_duration
FROM o, u, p, e
"""

DAILY_KPIS_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS},
od AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS orders, sum(total) AS revenue FROM orders GROUP BY 1),
sd AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS sessions,
              count(*) FILTER (WHERE conversion_status = 'converted') AS conv FROM sessions GROUP BY 1)
SELECT coalesce(od.day, sd.day) AS day, coalesce(od.orders, 0) AS orders,
       CAST(coalesce(od.revenue, 0) AS DECIMAL(18,2)) AS revenue, coalesce(sd.sessions, 0) AS sessions,
       coalesce(sd.conv, 0) AS converted_sessions, {sql.pct_counts('sd.conv', 'sd.sessions', 2)} AS conversion_rate
FROM od FULL OUTER JOIN sd ON od.day = sd.day
"""

CONVERSION_RECONCILIATION_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS}
SELECT 'converted_without_order' AS issue, s.session_id, CAST(NULL AS VARCHAR) AS transaction_id
FROM sessions s WHERE s.conversion_status = 'converted'
  AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.session_id = s.session_id)
UNION ALL
SELECT 'order_on_unconverted_session', o.session_id, o.transaction_id
FROM orders o JOIN sessions s ON o.session_id = s.session_id
WHERE s.conversion_status IS DISTINCT FROM 'converted'
UNION ALL
SELECT 'order_on_missing_session', o.session_id, o.transaction_id
FROM orders o WHERE o.session_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = o.session_id)
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS}
SELECT CASE WHEN s.session_id IS NULL THEN 'unattributed' ELSE coalesce(s.referrer, 'unknown') END AS referrer,
       CASE WHEN s.session_id IS NULL THEN 'unattributed' ELSE coalesce(s.device_profile."type", 'unknown') END AS device_type,
       count(*) AS orders, CAST(sum(o.total) AS DECIMAL(18,2)) AS revenue, count(DISTINCT s.session_id) AS sessions
FROM orders o LEFT JOIN sessions s ON o.session_id = s.session_id
WHERE o.session_id IS NOT NULL GROUP BY 1, 2
"""

ABANDONED_CART_VALUE_SQL = f"""
WITH {sql.SESSIONS},
a AS (SELECT * FROM sessions WHERE conversion_status = 'abandoned'),
e AS (SELECT CAST(a.start_time AS DATE) AS d, unnest(map_values(a.cart_contents)) AS v FROM a)
SELECT s.d AS session_date, s.n AS abandoned_sessions, CAST(coalesce(x.units, 0) AS BIGINT) AS cart_units,
       CAST(coalesce(x.value, 0) AS DECIMAL(18,2)) AS cart_value
FROM (SELECT CAST(start_time AS DATE) AS d, count(*) AS n FROM a GROUP BY 1) s
LEFT JOIN (SELECT d, sum(v.quantity) AS units, sum(v.quantity * v.price) AS value FROM e GROUP BY d) x ON s.d = x.d
"""

CATEGORY_VIEW_TO_PURCHASE_SQL = f"""
WITH {sql.ORDERS}, {sql.SESSIONS}, {sql.LINES},
pv AS (SELECT unnest(page_views) AS v FROM sessions),
views AS (SELECT v.category_id AS category_id, count(*) AS product_views FROM pv
          WHERE v.page_type = 'product_detail' AND v.category_id IS NOT NULL GROUP BY 1),
prod AS (SELECT product_id, min(category_id) AS category_id FROM products WHERE product_id IS NOT NULL GROUP BY 1),
sold AS (SELECT p.category_id, sum(l.quantity) AS units_sold FROM lines l JOIN prod p ON l.product_id = p.product_id
         WHERE p.category_id IS NOT NULL GROUP BY 1)
SELECT coalesce(v.category_id, s.category_id) AS category_id, coalesce(v.product_views, 0) AS product_views,
       CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(s.units_sold, 0) <> 0 THEN coalesce(v.product_views, 0) / s.units_sold END AS views_per_unit
FROM views v FULL OUTER JOIN sold s ON v.category_id = s.category_id
"""

PAGE_TRANSITIONS_SQL = f"""
WITH {sql.SESSIONS},
steps AS (
    SELECT CASE WHEN i > 1 THEN page_views[i - 1].page_type END AS from_page, page_views[i].page_type AS to_page
    FROM (SELECT page_views, generate_subscripts(page_views, 1) AS i FROM sessions)
),
c AS (SELECT from_page, to_page, count(*) AS transitions FROM steps GROUP BY 1, 2)
SELECT from_page, to_page, transitions, transitions / sum(transitions) OVER (PARTITION BY from_page) AS probability FROM c
"""

DEVICE_REFERRER_CONVERSION_SQL = f"""
WITH {sql.SESSIONS}
SELECT coalesce(device_profile."type", 'unknown') AS device_type, coalesce(referrer, 'unknown') AS referrer,
       count(*) AS total_sessions, count(*) FILTER (WHERE conversion_status = 'converted') AS conversions,
       {sql.pct_counts("count(*) FILTER (WHERE conversion_status = 'converted')", 'count(*)', 2)} AS conversion_rate
FROM sessions GROUP BY 1, 2
"""
