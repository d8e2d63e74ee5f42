"""Catalog rules: current prices, order totals, the stock ledger, sellable goods."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.timetext import hour_start
from shoplens.operators.canonical import category_names, order_lines, stock_catalog
from shoplens.operators.joins import broadcast_if_small
from shoplens.schemas import MONEY
from shoplens.session import ship_library


def current_prices(products: DataFrame) -> DataFrame:
    """Latest price (later array element wins on equal dates) and first price date."""
    dated = F.filter("price_history", lambda x: x["date"].isNotNull())
    latest = F.array_max(
        F.transform(dated, lambda x, i: F.struct(x["date"].alias("d"), i.alias("i"), x["price"].alias("p")))
    )
    return products.select(
        "product_id",
        latest["p"].cast(MONEY).alias("base_price"),
        F.array_min(F.transform(dated, lambda x: x["date"])).alias("creation_date"),
    )


def order_totals(orders: DataFrame, discount_rate: float = 0.10) -> DataFrame:
    """Recompute subtotal, discount and total from the lines at ``discount_rate``.

    Works inside each order row with ``aggregate``, so nothing is shuffled.
    """
    rate = F.lit(Decimal(str(discount_rate)))
    usable = F.filter("items", lambda x: x["quantity"].isNotNull() & x["unit_price"].isNotNull())
    subtotal = F.aggregate(
        usable,
        F.lit(Decimal("0.00")).cast("decimal(38,2)"),
        lambda acc, x: (acc + F.round(x["quantity"] * x["unit_price"], 2)).cast("decimal(38,2)"),
    )
    base = orders.where(F.size(usable) > 0).select("transaction_id", subtotal.cast(MONEY).alias("subtotal"))
    discount = F.round(F.col("subtotal") * rate, 2).cast(MONEY)
    return base.select(
        "transaction_id",
        "subtotal",
        discount.alias("discount"),
        (F.col("subtotal") - discount).cast(MONEY).alias("total"),
    )


_LEDGER_SCHEMA = "product_id string, opening_stock long, units_sold long, rejected_lines long, remaining_stock long"


def _replay(batches):
    """Fold sorted (catalog row, then lines in time order) events per product.

    Rows arrive sorted by product and event order; state is one product at a
    time, carried across Arrow batches, so memory stays bounded however many
    lines a product has.
    """
    current = None
    state = None

    def emit():
        return (current, state[0], state[1], state[2], state[3])

    out = []
    for batch in batches:
        for pid, kind, qty, stock in zip(batch["product_id"], batch["_kind"], batch["quantity"], batch["_stock"]):
            if pid != current:
                if current is not None and state is not None:
                    out.append(emit())
                current, state = pid, None
            if kind == 0:
                opening = int(stock)
                state = [opening, 0, 0, opening]
            elif state is not None:
                if not pd.isna(qty) and state[3] >= qty:
                    state[3] -= int(qty)
                    state[1] += int(qty)
                else:
                    state[2] += 1
        if len(out) >= 10000:
            yield pd.DataFrame(out, columns=["product_id", "opening_stock", "units_sold", "rejected_lines", "remaining_stock"])
            out = []
    if current is not None and state is not None:
        out.append(emit())
    if out:
        yield pd.DataFrame(out, columns=["product_id", "opening_stock", "units_sold", "rejected_lines", "remaining_stock"])


def _lines_that_may_sell(lines: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines to replay, and per product the number of others, which are certain to be rejected.

    Stock only falls, so once a line is rejected every later line of that quantity is
    rejected too: of a quantity q at most stock / q lines can be accepted, and they are
    the earliest. Counts per product, quantity and hour show by when so many have come;
    nothing later needs a replay. What is left for one product depends on its stock, not
    on how many lines ask for it. Products with negative quantities (returns) are replayed
    in full.
    """
    lines = lines.withColumn("_hour", hour_start("timestamp"))
    counts = lines.groupBy("product_id", "quantity", "_hour").agg(F.count("*").alias("_n")).join(
        catalog.select("product_id", "_stock"), "product_id")
    of_quantity = Window.partitionBy("product_id", "quantity")
    earlier = F.coalesce(F.sum("_n").over(of_quantity.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    returns = F.coalesce(F.min("quantity").over(Window.partitionBy("product_id")) < 0, F.lit(False))
    most = F.when(F.col("quantity") > 0, F.call_function("div", F.col("_stock"), F.col("quantity"))).when(F.col("quantity").isNull(), 0)
    judged = counts.select(
        "product_id", "quantity", "_hour", "_n", (returns | most.isNull() | (earlier < most)).alias("_open"))
    ends = judged.groupBy("product_id", "quantity").agg(
        F.max(F.when(F.col("_open"), F.col("_hour"))).alias("_last"), F.sum(F.when(~F.col("_open"), F.col("_n"))).alias("_late"))
    closed = ends.where("_late is not null").select("product_id", F.col("quantity").alias("_quantity"), "_last", "_late")
    same = (lines["product_id"] == closed["product_id"]) & lines["quantity"].eqNullSafe(closed["_quantity"])
    kept = lines.join(closed, same & (closed["_last"].isNull() | (lines["_hour"] > closed["_last"])), "left_anti")
    return kept, closed.groupBy("product_id").agg(F.sum("_late").alias("_late"))


def stock_ledger(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Replay order lines against stock in time order, accepting only covered lines.

    Only lines that stock may still cover are replayed, so a product with a large
    share of all lines takes no longer than another. Their events (the product's
    catalog row, then its lines by timestamp, transaction and position) are
    hash-partitioned by product and sorted within the partition; a streaming fold
    keeps one product's counters at a time. Lines of unknown products are dropped.
    """
    catalog = stock_catalog(products).select(
        "product_id",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("int").alias("quantity"),
        F.coalesce("current_stock", F.lit(0)).cast("long").alias("_stock"),
    )
    lines, rejected = _lines_that_may_sell(
        order_lines(orders).where(F.col("product_id").isNotNull()).select("product_id", "timestamp", "transaction_id", "position", "quantity"), catalog)
    events = (
        catalog.unionByName(lines.drop("_hour").withColumns({"_kind": F.lit(1), "_stock": F.lit(None).cast("long")}))
        .repartition("product_id")
        .sortWithinPartitions("product_id", "_kind", "timestamp", "transaction_id", "position")
    )
    ship_library(orders.sparkSession)
    return events.mapInPandas(_replay, _LEDGER_SCHEMA).join(rejected, "product_id", "left").select(
        "product_id", "opening_stock", "units_sold", (F.col("rejected_lines") + F.coalesce("_late", F.lit(0))).alias("rejected_lines"), "remaining_stock")


def sellable_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with stock above zero, with their category name if known."""
    catalog = stock_catalog(products).where(
        F.coalesce(F.col("is_active"), F.lit(False)) & (F.coalesce("current_stock", F.lit(0)) > 0)
    )
    return catalog.join(broadcast_if_small(category_names(categories)), "category_id", "left").select(
        "product_id", "name", "category_id", "current_stock", "category_name"
    )


def restock_alerts(products: DataFrame, orders: DataFrame, threshold: int = 10) -> DataFrame:
    """Active products whose replayed stock ends below ``threshold``."""
    ledger = stock_ledger(products, orders)
    active = stock_catalog(products).where(F.coalesce(F.col("is_active"), F.lit(False))).select("product_id")
    return ledger.join(active, "product_id").where(F.col("remaining_stock") < threshold).select(
        "product_id", "remaining_stock", "units_sold", "rejected_lines"
    )


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

CURRENT_PRICES_SQL = """
SELECT product_id,
       CAST(list_last(list_sort(list_transform(
           list_filter(list_transform(price_history, lambda x, i: {'d': x.date, 'i': i, 'p': x.price}), lambda y: y.d IS NOT NULL),
           lambda y: {'d': y.d, 'i': y.i, 'p': y.p}))).p AS DECIMAL(18,2)) AS base_price,
       list_min(list_filter(list_transform(price_history, lambda x: x.date), lambda d: d IS NOT NULL)) AS creation_date
FROM products
"""

ORDER_TOTALS_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
t AS (SELECT transaction_id, sum(round(CAST(quantity AS DECIMAL(18,0)) * unit_price, 2)) AS subtotal
      FROM lines WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY transaction_id)
SELECT transaction_id, CAST(subtotal AS DECIMAL(18,2)) AS subtotal,
       CAST(round(subtotal * 0.10, 2) AS DECIMAL(18,2)) AS discount,
       CAST(subtotal - round(subtotal * 0.10, 2) AS DECIMAL(18,2)) AS total
FROM t
"""

SELLABLE_PRODUCTS_SQL = """
WITH cat AS (SELECT category_id, min(name) AS category_name FROM categories WHERE category_id IS NOT NULL GROUP BY 1),
p AS (SELECT * FROM products WHERE product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY coalesce(current_stock, 0)) = 1)
SELECT p.product_id, p.name, p.category_id, p.current_stock, c.category_name
FROM p LEFT JOIN cat c ON p.category_id = c.category_id
WHERE p.is_active AND coalesce(p.current_stock, 0) > 0
"""

STOCK_LEDGER_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
cat AS (SELECT product_id, CAST(coalesce(current_stock, 0) AS BIGINT) AS stock FROM products WHERE product_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY coalesce(current_stock, 0)) = 1),
ev AS (
    SELECT c.product_id, c.stock,
           list({{'rem': CAST(0 AS BIGINT), 'sold': CAST(0 AS BIGINT), 'rej': CAST(0 AS BIGINT), 'q': CAST(l.quantity AS BIGINT)}}
                ORDER BY l."timestamp", l.transaction_id, l.position) FILTER (WHERE l.product_id IS NOT NULL) AS evs
    FROM cat c LEFT JOIN lines l ON l.product_id = c.product_id
    GROUP BY c.product_id, c.stock
),
f AS (
    SELECT product_id, stock,
           list_reduce(
               list_concat([{{'rem': stock, 'sold': CAST(0 AS BIGINT), 'rej': CAST(0 AS BIGINT), 'q': CAST(0 AS BIGINT)}}], coalesce(evs, [])),
               lambda acc, x: CASE WHEN x.q IS NOT NULL AND acc.rem >= x.q
                                THEN {{'rem': acc.rem - x.q, 'sold': acc.sold + x.q, 'rej': acc.rej, 'q': CAST(0 AS BIGINT)}}
                                ELSE {{'rem': acc.rem, 'sold': acc.sold, 'rej': acc.rej + 1, 'q': CAST(0 AS BIGINT)}} END
           ) AS r
    FROM ev
)
SELECT product_id, stock AS opening_stock, r.sold AS units_sold, r.rej AS rejected_lines, r.rem AS remaining_stock FROM f
"""

RESTOCK_ALERTS_SQL = f"""
WITH s AS ({STOCK_LEDGER_SQL}),
active AS (SELECT product_id FROM products WHERE product_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY coalesce(current_stock, 0)) = 1 AND is_active)
SELECT s.product_id, s.remaining_stock, s.units_sold, s.rejected_lines
FROM s JOIN active a ON s.product_id = a.product_id WHERE s.remaining_stock < 10
"""
