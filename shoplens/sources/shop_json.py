"""The shop's own JSON files, loaded as typed tables.

An entity's files hold either one array of objects on a single line or one object
per line; both are read alike. A malformed file stops the load before anything
of that entity is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import CATEGORIES, MONEY, PRODUCTS, PURCHASES, SESSION_DOCUMENT, SHOPPERS
from shoplens.sources.storage import publish

ENTITIES = {"categories": CATEGORIES, "products": PRODUCTS, "users": SHOPPERS, "transactions": PURCHASES, "sessions": SESSION_DOCUMENT}
#: The list whose elements are counted, and the amount that is added up.
CHILDREN = {"categories": "subcategories", "products": "price_history", "transactions": "items", "sessions": "page_views"}
AMOUNTS = {"products": "base_price", "transactions": "total"}
REPORT = "entity string, rows_read long, set_aside long, child_rows long, money_total decimal(18,2)"


def read_entity(spark: SparkSession, path: str, entity: str, multi_line: bool = False) -> DataFrame:
    """One entity's JSON files under their fixed schema; a malformed file raises an error when it is read.

    ``multi_line`` is for files whose objects are spread over several lines.
    """
    return spark.read.schema(ENTITIES[entity]).options(mode="FAILFAST", multiLine=multi_line).json(path)


def _added_up(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def _like(spark: SparkSession) -> SparkSession:
    """A new session with the settings of ``spark``. One that has observed a query can no longer run Spark ML models."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def load_shop_json(spark: SparkSession, source: str, location: str, multi_line: bool = False) -> DataFrame:
    """Publish ``source``/<entity> for all five entities at ``location``/<entity>; return what was read.

    Sessions without a ``user_id`` cannot be keyed; they are set aside at
    ``location``/sessions_without_user and counted. A rerun replaces every table.
    Rows are counted while they are written, so each file is read once (sessions twice).
    """
    report, own = [], _like(spark)
    for entity in ENTITIES:
        rows = read_entity(own, f"{source}/{entity}", entity, multi_line)
        without = F.col("user_id").isNull() if entity == "sessions" else F.lit(False)
        seen = Observation()
        counted = rows.observe(
            seen, F.count("*").alias("rows"), F.count_if(without).alias("aside"),
            F.coalesce(F.sum(F.size(F.coalesce(CHILDREN[entity], F.array())) if entity in CHILDREN else F.lit(0)), F.lit(0)).alias("children"),
            _added_up(F.col(AMOUNTS[entity]) if entity in AMOUNTS else F.lit(0)).alias("money"))
        publish(counted.where(~without), f"{location}/{entity}")
        if entity == "sessions":
            publish(rows.where(without), f"{location}/sessions_without_user")
        found = seen.get
        report.append((entity, found["rows"], found["aside"], found["children"], found["money"] if entity in AMOUNTS else None))
    return spark.createDataFrame(report, REPORT.replace(str(MONEY.simpleString()), "decimal(38,2)")).withColumn(
        "money_total", F.col("money_total").cast(MONEY))
