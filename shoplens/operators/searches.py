"""What visitors search for and what their searches lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.timetext import hour_start
from shoplens.operators.journeys import assign_visits


def search_term(url):
    """The first ``q`` value of a URL, decoded, in lower case and with single spaces; null if it can't be decoded."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    value = F.try_url_decode(F.regexp_extract(F.concat(F.lit("&"), query), r"&q=([^&]*)", 1))
    return F.when(~F.contains(value, F.lit("�")), F.trim(F.regexp_replace(F.lower(value), " +", " ")))


def with_next_hit(hits: DataFrame, name: str, value) -> DataFrame:
    """``hits`` with ``value`` and visit of the visitor's next hit as the struct ``name``.

    Hits are compared within a visitor's hour; one row per hour carries the
    next hour's first hit over, so no task holds all hits of a busy visitor.
    """
    hour = Window.partitionBy("visitor_id", "_hour").orderBy("event_time", "hit_id")
    own = F.struct("event_time", "hit_id", "visit_start", value.alias("value"))
    marked = hits.withColumn("_hour", hour_start("event_time")).withColumn("_own", own)
    firsts = marked.groupBy("visitor_id", "_hour").agg(F.min("_own").alias("_first"))
    following = firsts.withColumn("_following", F.lead("_first").over(Window.partitionBy("visitor_id").orderBy("_hour")))
    return (
        marked.withColumn("_next", F.lead("_own").over(hour))
        .join(following.drop("_first"), ["visitor_id", "_hour"])
        .withColumn(name, F.coalesce("_next", "_following"))
        .drop("_hour", "_own", "_next", "_following")
    )


def search_term_report(hits: DataFrame) -> DataFrame:
    """Per search term: searches, visitors, and how many led to a product page at once or to a cart before the next search."""
    visits = assign_visits(hits.select("hit_id", "visitor_id", "event_time", "event_type", "page_type", "url")
                           .withColumn("term", F.when(F.col("page_type") == "search", search_term(F.col("url")))).drop("url"))
    is_search = F.col("page_type") == "search"
    clicked = with_next_hit(visits.drop("next_time"), "_page", F.col("page_type"))
    acted = with_next_hit(clicked.where(is_search | (F.col("event_type") == "add_to_cart")), "_act", ~is_search)
    same_visit = {name: F.col(f"{name}.visit_start") == F.col("visit_start") for name in ("_page", "_act")}
    return (
        acted.where(is_search & (F.col("term") != ""))
        .groupBy("term", "visitor_id")
        .agg(F.count("*").alias("searches"),
             F.count_if(same_visit["_page"] & (F.col("_page.value") == "product_detail")).alias("product_clicks"),
             F.count_if(same_visit["_act"] & F.col("_act.value")).alias("cart_adds"))
        .groupBy("term")
        .agg(F.sum("searches").alias("searches"), F.count("*").alias("visitors"),
             F.sum("product_clicks").alias("product_clicks"), F.sum("cart_adds").alias("cart_adds"))
    )


SEARCH_TERM_REPORT_SQL = rf"""
WITH {sql.HITS},
a AS (SELECT *, CASE WHEN date_diff('microsecond', lag(event_time) OVER v, event_time) <= 1800000000 THEN 0 ELSE 1 END AS opens
      FROM hits WINDOW v AS (PARTITION BY visitor_id ORDER BY event_time, hit_id)),
b AS (SELECT *, sum(opens) OVER (PARTITION BY visitor_id ORDER BY event_time, hit_id) AS visit FROM a),
c AS (SELECT *, lead(page_type) OVER w AS next_page, sum(CASE WHEN page_type = 'search' THEN 1 ELSE 0 END) OVER w AS nth
      FROM b WINDOW w AS (PARTITION BY visitor_id, visit ORDER BY event_time, hit_id)),
d AS (SELECT *, bool_or(event_type = 'add_to_cart' AND page_type <> 'search') OVER (PARTITION BY visitor_id, visit, nth) AS added FROM c),
t AS (SELECT *, trim(regexp_replace(lower(url_decode(replace(regexp_extract(
             '&' || regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&q=([^&]*)', 1), '+', ' '))), ' +', ' ', 'g')) AS term
      FROM d WHERE page_type = 'search')
SELECT term, count(*) AS searches, count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE next_page = 'product_detail') AS product_clicks, count(*) FILTER (WHERE added) AS cart_adds
FROM t WHERE term <> '' GROUP BY 1
"""
