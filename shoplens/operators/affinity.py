"""Bought-together analysis: baskets, pair counts, rules and product groups.

Pairs are built inside each order's row with array functions, so the only
shuffle is the final count per pair, with map-side partial counts. Repeated
products in an order are first folded into a multiplicity, so a basket of k
distinct products yields k(k-1)/2 weighted pairs however many lines it has.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import sqltext as sql
from shoplens.sources.storage import shared_dir


def multi_product_baskets(orders: DataFrame) -> DataFrame:
    """Product ids of every order with more than one line, in line order."""
    return orders.where(F.size("items") > 1).select(
        "transaction_id", F.transform("items", lambda x: x["product_id"]).alias("products")
    )


def product_pairs(orders: DataFrame) -> DataFrame:
    """Per order, every two lines with product ids a < b count once for (a, b)."""
    ids = F.filter(F.transform("items", lambda x: x["product_id"]), lambda p: p.isNotNull())
    per_order = orders.select(ids.alias("_ids")).where(F.size("_ids") > 1)
    # Fold repeats: one (product, lines) entry per distinct product, ascending.
    counted = per_order.select(
        F.transform(
            F.array_sort(F.array_distinct("_ids")),
            lambda p: F.struct(
                p.alias("p"), F.size(F.filter("_ids", lambda q: q == p)).alias("n")
            ),
        ).alias("_c")
    )
    pairs = counted.select(
        F.explode(
            F.flatten(
                F.transform(
                    "_c",
                    lambda a, i: F.transform(
                        F.slice("_c", i + 2, F.greatest(F.size("_c") - i - 1, F.lit(0))),
                        lambda b: F.struct(
                            a["p"].alias("product_a"),
                            b["p"].alias("product_b"),
                            (a["n"] * b["n"]).alias("w"),
                        ),
                    ),
                )
            )
        ).alias("_pair")
    )
    return pairs.groupBy(
        F.col("_pair.product_a").alias("product_a"), F.col("_pair.product_b").alias("product_b")
    ).agg(F.sum("_pair.w").cast("long").alias("co_occurrence_count"))


def top_product_pairs(pairs: DataFrame, limit: int = 15) -> DataFrame:
    """The most frequent pairs, ties by product_a then product_b."""
    return pairs.orderBy(F.col("co_occurrence_count").desc(), "product_a", "product_b").limit(limit)


def also_bought(pairs: DataFrame, product_id: str = "prod_000001", limit: int = 5) -> DataFrame:
    """Products most often bought with ``product_id``, from either side of a pair."""
    p = F.lit(product_id)
    return (
        pairs.where((F.col("product_a") == p) | (F.col("product_b") == p))
        .select(
            F.when(F.col("product_a") == p, F.col("product_b")).otherwise(F.col("product_a")).alias("recommended_product"),
            "co_occurrence_count",
        )
        .orderBy(F.col("co_occurrence_count").desc(), "recommended_product")
        .limit(limit)
    )


def bundle_rules(orders: DataFrame, min_support: float = 0.001, min_confidence: float = 0.2) -> DataFrame:
    """Association rules ``antecedent -> consequent`` over order baskets.

    Frequent itemsets come from Spark's parallel FP-growth; support,
    confidence and lift are then recomputed from the itemset counts and the
    thresholds applied exactly (inclusive), so float rounding in the miner
    cannot drop or admit a borderline rule.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = orders.select(
        F.coalesce(
            F.array_distinct(F.filter(F.transform("items", lambda x: x["product_id"]), lambda p: p.isNotNull())),
            F.array().cast("array<string>"),
        ).alias("items")
    )
    n_orders = baskets.count()
    if n_orders == 0:
        return orders.sparkSession.createDataFrame(
            [], "antecedent array<string>, consequent string, support double, confidence double, lift double"
        )
    slack = 1e-9
    model = FPGrowth(
        itemsCol="items",
        minSupport=max(min_support - slack, 0.0),
        minConfidence=max(min_confidence - slack, 0.0),
    ).fit(baskets)
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("_set"), F.col("freq").alias("_freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.element_at("consequent", 1).alias("consequent")
    )
    conf = Fraction(str(min_confidence))
    supp = Fraction(str(min_support))
    union = itemsets.select(F.col("_set").alias("_u"), F.col("_freq").alias("_fu"))
    ante = itemsets.select(F.col("_set").alias("antecedent"), F.col("_freq").alias("_fa"))
    cons = itemsets.where(F.size("_set") == 1).select(F.element_at("_set", 1).alias("consequent"), F.col("_freq").alias("_fc"))
    joined = (
        rules.withColumn("_u", F.array_sort(F.concat("antecedent", F.array("consequent"))))
        .join(union, "_u")
        .join(ante, "antecedent")
        .join(cons, "consequent")
    )
    n = F.lit(n_orders)
    return joined.where(
        (F.col("_fu") * F.lit(supp.denominator) >= F.lit(supp.numerator) * n)
        & (F.col("_fu") * F.lit(conf.denominator) >= F.lit(conf.numerator) * F.col("_fa"))
    ).select(
        "antecedent",
        "consequent",
        (F.col("_fu") / n).alias("support"),
        (F.col("_fu") / F.col("_fa")).alias("confidence"),
        ((F.col("_fu") / F.col("_fa")) / (F.col("_fc") / n)).alias("lift"),
    )


def co_purchase_components(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Connected components of the graph of pairs bought together ``min_count`` times.

    Min-label propagation with pointer jumping: each round every product
    takes the smallest label among itself and its neighbours, then the label
    of its label, which halves label chains. Rounds run until no label
    changes (at most a few times the logarithm of the graph's diameter).
    Each round's labels are checkpointed, so lineage stays short and a lost
    executor repeats one round only.
    """
    shared_dir(pairs.sparkSession)
    edges = pairs.where(F.col("co_occurrence_count") >= min_count).select(
        F.col("product_a").alias("src"), F.col("product_b").alias("dst")
    )
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label").alias("offer")
        )
        propagated = labels.join(offers.groupBy("node").agg(F.min("offer").alias("offer")), "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        parents = propagated.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = (
            propagated.join(parents, "label", "left")
            .select("node", F.least("label", F.coalesce("_grand", "label")).alias("label"), "_old")
            .checkpoint()
        )
        changed = jumped.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("component_id"), "component_size"
    )


# Reference SQL (DuckDB, raw tables as views) stating what each report returns.

MULTI_PRODUCT_BASKETS_SQL = f"""
WITH {sql.ORDERS}
SELECT transaction_id, list_transform(items, lambda x: x.product_id) AS products FROM orders WHERE len(items) > 1
"""

PRODUCT_PAIRS_SQL = f"""
WITH {sql.ORDERS}, {sql.LINES},
l AS (SELECT transaction_id, position, product_id FROM lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_occurrence_count
FROM l a JOIN l b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY 1, 2
"""

TOP_PRODUCT_PAIRS_SQL = f"""{PRODUCT_PAIRS_SQL}
ORDER BY co_occurrence_count DESC, product_a, product_b LIMIT 15
"""

ALSO_BOUGHT_SQL = f"""
WITH p AS ({PRODUCT_PAIRS_SQL})
SELECT CASE WHEN product_a = 'prod_000001' THEN product_b ELSE product_a END AS recommended_product,
       co_occurrence_count
FROM p WHERE product_a = 'prod_000001' OR product_b = 'prod_000001'
ORDER BY co_occurrence_count DESC, recommended_product LIMIT 5
"""
