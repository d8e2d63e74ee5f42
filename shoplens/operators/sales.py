"""Revenue reports over orders and their lines.

Order revenue is the order ``total`` (after discount); line revenue is the
line ``subtotal`` (before discount), so category figures never add up to
order revenue. Line reports aggregate per product before joining the
catalog, which shrinks the join input from lines to products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.functions.money import avg_money, money_percent, money_sum, percent
from shoplens.functions.timetext import month_key, month_label
from shoplens.operators.canonical import category_names, order_lines, product_attributes
from shoplens.operators.joins import broadcast_if_small


def top_customers(orders: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` biggest spenders: order count, total spent, average order."""
    per_user = (
        orders.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("total_orders"), money_sum("total").alias("total_spent"))
    )
    return (
        per_user.withColumn("avg_order_value", avg_money("total_spent", "total_orders"))
        .orderBy(F.col("total_spent").desc(), F.col("user_id"))
        .limit(limit)
        .select("user_id", "total_orders", "total_spent", "avg_order_value")
    )


def payment_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per payment method as written; null is ``unknown``."""
    return (
        orders.groupBy(F.coalesce("payment_method", F.lit("unknown")).alias("payment_method"))
        .agg(F.count("*").alias("transaction_count"), money_sum("total").alias("total_revenue"))
        .withColumn("avg_transaction", avg_money("total_revenue", "transaction_count"))
        .orderBy(F.col("total_revenue").desc(), "payment_method")
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month of the order timestamp."""
    day = F.to_date("timestamp")
    return (
        orders.groupBy(
            F.year(day).alias("transaction_year"), F.month(day).alias("transaction_month")
        )
        .agg(F.count("*").alias("transactions"), money_sum("total").alias("revenue"))
        .withColumn("avg_order", avg_money("revenue", "transactions"))
        .orderBy("transaction_year", "transaction_month")
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Monthly revenue keyed ``yyyy-MM`` plus one growth figure, first to last month.

    The growth window runs over the monthly table, which has one row per
    month, so an unpartitioned window over it is cheap.
    """
    monthly = (
        orders.groupBy(month_key("timestamp").alias("month"))
        .agg(
            money_sum("total").alias("revenue"),
            F.count("*").alias("transactions"),
            F.min("timestamp").alias("_any_ts"),
        )
        .withColumn("month_label", month_label("_any_ts"))
        .withColumn("avg_order", avg_money("revenue", "transactions"))
    )
    whole = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("revenue").over(whole)
    last = F.last("revenue").over(whole)
    months = F.count("*").over(whole)
    growth = F.when((months >= 2) & (first != 0), money_percent(last - first, first, 1))
    return monthly.select(
        "month",
        "month_label",
        "revenue",
        "transactions",
        "avg_order",
        growth.alias("growth_pct"),
    ).orderBy("month")


def _product_sales(lines: DataFrame) -> DataFrame:
    """Per product: units, line revenue and line count (lines with a product)."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            money_sum("subtotal").alias("line_revenue"),
            F.count("*").alias("lines"),
        )
    )


def category_performance(orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Top categories by line revenue, with distinct orders and units sold."""
    lines = order_lines(orders).select("transaction_id", "product_id", "quantity", "subtotal")
    product_category = product_attributes(products).where(F.col("category_id").isNotNull())
    joined = lines.join(product_category.select("product_id", "category_id"), "product_id")
    return (
        joined.groupBy("category_id")
        .agg(
            F.count_distinct("transaction_id").alias("order_count"),
            F.sum("quantity").cast("long").alias("items_sold"),
            money_sum("subtotal").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "category_id")
        .limit(limit)
    )


def top_selling_products(orders: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Best sellers by units; the cut is taken before the catalog lookup.

    An unknown product therefore uses up a slot. The top list is at most
    ``limit`` rows, so it is broadcast into the catalog join.
    """
    sales = _product_sales(order_lines(orders))
    top = sales.orderBy(F.col("units").desc_nulls_last(), "product_id").limit(limit)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("units").desc_nulls_last(), "product_id")),
    )
    return (
        product_attributes(products)
        .join(F.broadcast(ranked), "product_id")
        .select(
            F.col("rank").cast("int").alias("rank"),
            "product_id",
            F.col("name").alias("product_name"),
            "category_id",
            F.col("units").alias("total_quantity_sold"),
            F.col("line_revenue").alias("total_revenue"),
            F.col("lines").alias("number_of_orders"),
        )
        .orderBy("rank")
    )


def _category_line_sales(orders: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product sales joined to a known product and a known category."""
    sales = _product_sales(order_lines(orders))
    product_category = product_attributes(products).where(F.col("category_id").isNotNull())
    names = broadcast_if_small(category_names(categories))
    return sales.join(product_category.select("product_id", "category_id"), "product_id").join(
        names, "category_id"
    )


def revenue_by_category(
    orders: DataFrame, products: DataFrame, categories: DataFrame, total_row: bool = False
) -> DataFrame:
    """Every category that sold anything, ranked by line revenue; counts lines.

    With ``total_row`` a last row (rank, id and name null) carries the grand
    totals, computed in the same aggregation through grouping sets.
    """
    sales_rows = _category_line_sales(orders, products, categories)
    measures = [
        money_sum("line_revenue").alias("total_revenue"),
        F.sum("units").cast("long").alias("total_items_sold"),
        F.sum("lines").cast("long").alias("number_of_transactions"),
    ]
    if total_row:
        grouped = sales_rows.groupingSets([["category_id", "category_name"], []], "category_id", "category_name")
        per_category = grouped.agg(*measures, F.grouping("category_id").alias("_total"))
    else:
        per_category = sales_rows.groupBy("category_id", "category_name").agg(*measures).withColumn("_total", F.lit(0))
    order = Window.partitionBy("_total").orderBy(F.col("total_revenue").desc_nulls_last(), "category_id")
    rank = F.when(F.col("_total") == 0, F.row_number().over(order))
    return per_category.select(
        rank.cast("int").alias("rank"),
        "category_id",
        "category_name",
        "total_revenue",
        "total_items_sold",
        "number_of_transactions",
    ).orderBy(F.col("rank").asc_nulls_last())


def top_categories_by_name(
    orders: DataFrame, products: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Top category names by line revenue; categories sharing a name merge."""
    return (
        _category_line_sales(orders, products, categories)
        .where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(money_sum("line_revenue").alias("revenue"), F.sum("lines").cast("long").alias("orders"))
        .orderBy(F.col("revenue").desc_nulls_last(), "category_name")
        .limit(limit)
    )


def basket_size_distribution(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value by number of lines per order.

    Shows how much of the revenue comes from single-item orders versus
    larger baskets; an order without items counts as zero lines.
    """
    per_size = orders.groupBy(F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("lines")).agg(
        F.count("*").alias("orders"), money_sum("total").alias("revenue")
    )
    return per_size.select(
        "lines",
        "orders",
        "revenue",
        avg_money("revenue", "orders").alias("avg_order_value"),
        percent("orders", F.sum("orders").over(Window.partitionBy()), 1).alias("pct_of_orders"),
    ).orderBy("lines")


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

TOP_CUSTOMERS_SQL = f"""
WITH {sql.ORDERS}
SELECT user_id, count(*) AS total_orders, CAST(sum(total) AS DECIMAL(18,2)) AS total_spent,
       {sql.avg_cents('sum(total)', 'count(*)')} AS avg_order_value
FROM orders WHERE user_id IS NOT NULL
GROUP BY user_id ORDER BY total_spent DESC, user_id LIMIT 10
"""

PAYMENT_REVENUE_SQL = f"""
WITH {sql.ORDERS}
SELECT coalesce(payment_method, 'unknown') AS payment_method, count(*) AS transaction_count,
       CAST(sum(total) AS DECIMAL(18,2)) AS total_revenue,
       {sql.avg_cents('sum(total)', 'count(*)')} AS avg_transaction
FROM orders GROUP BY 1 ORDER BY total_revenue DESC
"""

MONTHLY_REVENUE_SQL = f"""
WITH {sql.ORDERS}
SELECT CAST(year("timestamp") AS INTEGER) AS transaction_year,
       CAST(month("timestamp") AS INTEGER) AS transaction_month,
       count(*) AS transactions, CAST(sum(total) AS DECIMAL(18,2)) AS revenue,
       {sql.avg_cents('sum(total)', 'count(*)')} AS avg_order
FROM orders GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_TREND_SQL = f"""
WITH {sql.ORDERS},
m AS (
    SELECT strftime("timestamp", '%Y-%m') AS month, strftime("timestamp", '%m/%y') AS month_label,
           CAST(sum(total) AS DECIMAL(18,2)) AS revenue, count(*) AS transactions,
           {sql.avg_cents('sum(total)', 'count(*)')} AS avg_order
    FROM orders GROUP BY 1, 2
),
g AS (
    SELECT count(*) AS months, arg_min(revenue, month) AS first_rev, arg_max(revenue, month) AS last_rev
    FROM m
)
SELECT m.*,
       CASE WHEN g.months >= 2 AND g.first_rev <> 0 THEN
           sign(g.last_rev - g.first_rev) *
           ((2 * abs(CAST((g.last_rev - g.first_rev) * 100 AS HUGEINT)) * 1000 + CAST(g.first_rev * 100 AS HUGEINT))
             // (2 * CAST(g.first_rev * 100 AS HUGEINT))) / 10.0
       END AS growth_pct
FROM m, g ORDER BY month
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
prod AS (SELECT product_id, min(category_id) AS category_id FROM products
         WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.category_id, count(DISTINCT l.transaction_id) AS order_count,
       CAST(sum(l.quantity) AS BIGINT) AS items_sold, CAST(sum(l.subtotal) AS DECIMAL(18,2)) AS revenue
FROM lines l JOIN prod p ON l.product_id = p.product_id
WHERE p.category_id IS NOT NULL
GROUP BY p.category_id ORDER BY revenue DESC NULLS LAST, p.category_id LIMIT 10
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
sales AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_revenue, count(*) AS number_of_orders
    FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
),
top AS (
    SELECT *, CAST(row_number() OVER (ORDER BY total_quantity_sold DESC NULLS LAST, product_id) AS INTEGER) AS rank
    FROM sales ORDER BY total_quantity_sold DESC NULLS LAST, product_id LIMIT 10
),
prod AS (SELECT product_id, min(name) AS name, min(category_id) AS category_id
         FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT t.rank, t.product_id, p.name AS product_name, p.category_id, t.total_quantity_sold,
       t.total_revenue, t.number_of_orders
FROM top t JOIN prod p ON t.product_id = p.product_id ORDER BY t.rank
"""

_CATEGORY_LINES = f"""
WITH {sql.ORDERS}, {sql.LINES},
prod AS (SELECT product_id, min(category_id) AS category_id FROM products
         WHERE product_id IS NOT NULL GROUP BY product_id),
cat AS (SELECT category_id, min(name) AS category_name FROM categories
        WHERE category_id IS NOT NULL GROUP BY category_id),
cl AS (
    SELECT c.category_id, c.category_name, l.quantity, l.subtotal
    FROM lines l JOIN prod p ON l.product_id = p.product_id JOIN cat c ON p.category_id = c.category_id
)"""

REVENUE_BY_CATEGORY_SQL = f"""{_CATEGORY_LINES}
SELECT CAST(row_number() OVER (ORDER BY sum(subtotal) DESC NULLS LAST, category_id) AS INTEGER) AS rank,
       category_id, category_name, CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold, count(*) AS number_of_transactions
FROM cl GROUP BY category_id, category_name ORDER BY rank
"""

TOP_CATEGORIES_BY_NAME_SQL = f"""{_CATEGORY_LINES}
SELECT category_name, CAST(sum(subtotal) AS DECIMAL(18,2)) AS revenue, count(*) AS orders
FROM cl WHERE category_name IS NOT NULL
GROUP BY category_name ORDER BY revenue DESC NULLS LAST, category_name LIMIT 10
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {sql.ORDERS}
SELECT CAST(coalesce(len(items), 0) AS INTEGER) AS lines, count(*) AS orders,
       CAST(sum(total) AS DECIMAL(18,2)) AS revenue, {sql.avg_cents('sum(total)', 'count(*)')} AS avg_order_value,
       {sql.pct_counts('count(*)', 'sum(count(*)) OVER ()', 1)} AS pct_of_orders
FROM orders GROUP BY 1
"""
