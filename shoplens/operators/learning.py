"""Learned models on Spark ML: conversion propensity, product recommendations
and spend clusters. Training, scoring and evaluation all run as distributed
Spark jobs; only model parameters and a few scalars reach the driver."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.canonical import latest_sessions, order_lines
from shoplens.operators.customers import customer_spend
from shoplens.operators.joins import broadcast_if_small
from shoplens.operators.ranking import with_global_position
from shoplens.sources.storage import shared_dir

# Page types of the site, each counted as a separate session feature.
PAGE_TYPES = ("home", "search", "category_listing", "product_detail", "cart", "checkout", "confirmation")


def holdout_fold(key: str, folds: int = 5):
    """Stable fold number of a key from its hash (fold 0 is held out)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds))


def _is_page(page: str):
    return lambda v: v["page_type"] == page


def session_features(web_sessions: DataFrame) -> DataFrame:
    """Per session: label, device, referrer, duration, page counts per type, products and cart size."""
    sessions = latest_sessions(web_sessions)
    status = F.col("conversion_status")
    cols = [
        "session_id",
        F.when(status == "converted", 1.0).when(status.isin("abandoned", "browsed"), 0.0).alias("label"),
        F.coalesce("device_profile.type", F.lit("unknown")).alias("device"),
        F.coalesce("device_profile.os", F.lit("unknown")).alias("os"),
        F.coalesce("referrer", F.lit("unknown")).alias("source"),
        F.coalesce("duration_seconds", F.lit(0)).cast("double").alias("duration"),
        F.col("duration_seconds").isNull().cast("double").alias("duration_missing"),
        F.coalesce(F.size("viewed_products"), F.lit(0)).cast("double").alias("products_seen"),
        F.coalesce(F.size("cart_contents"), F.lit(0)).cast("double").alias("cart_entries"),
        F.coalesce(F.size("page_views"), F.lit(0)).cast("double").alias("pages"),
    ]
    for page in PAGE_TYPES:
        cols.append(
            F.coalesce(F.size(F.filter("page_views", _is_page(page))), F.lit(0))
            .cast("double")
            .alias(f"views_{page}")
        )
    return sessions.select(*cols)


def conversion_propensity(web_sessions: DataFrame, model_path: str | None = None) -> DataFrame:
    """Score every session with a learned probability of converting.

    Logistic regression over device, traffic source, length, page counts
    per type, products seen and cart size (numeric features standardized). Training uses the labelled
    sessions outside the held-out fifth (by hash of ``session_id``).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    shared_dir(web_sessions.sparkSession)
    features = session_features(web_sessions).checkpoint()
    categorical = ["device", "os", "source"]
    numeric = ["duration", "duration_missing", "products_seen", "cart_entries", "pages"] + [f"views_{p}" for p in PAGE_TYPES]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + numeric, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, standardization=True),
        ]
    )
    train = features.where(F.col("label").isNotNull() & (holdout_fold("session_id") != 0))
    model = pipeline.fit(train)
    if model_path:
        model.save(model_path)
    scored = model.transform(features)
    return scored.select("session_id", vector_to_array("probability")[1].alias("probability"))


def held_out_auc(scores: DataFrame, web_sessions: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled fifth (runs a job)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    labels = session_features(web_sessions).select("session_id", "label")
    test = scores.join(labels, "session_id").where(F.col("label").isNotNull() & (holdout_fold("session_id") == 0))
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)


def split_latest_order(orders: DataFrame):
    """(training orders, held-out orders): each buyer's latest order is held out
    when the buyer has two or more orders (latest by timestamp, then id)."""
    buyers = orders.where(F.col("user_id").isNotNull())
    latest = buyers.groupBy("user_id").agg(
        F.max_by("transaction_id", F.struct("timestamp", "transaction_id")).alias("_latest"),
        F.count("*").alias("_orders"),
    )
    marked = buyers.join(latest, "user_id").withColumn(
        "_held", (F.col("_orders") >= 2) & (F.col("transaction_id") == F.col("_latest"))
    )
    return marked.where(~F.col("_held")).drop("_latest", "_orders", "_held"), marked.where(F.col("_held")).drop(
        "_latest", "_orders", "_held"
    )


def implicit_recommendations(orders: DataFrame, products: DataFrame, k: int = 10, affinity: float = 0.5) -> DataFrame:
    """Top-``k`` unbought products per buyer, learned from implicit feedback.

    The model has two parts fitted on all ``orders``: how many units of each
    product were bought, and each buyer's share of units per category. A product's score
    for a buyer is its normalized number of units times ``1 + affinity * share``
    of its category.

    Candidates are exact without scoring every product for every buyer:
    inside one category all products share the buyer's multiplier, so only
    the ``k + b`` best-selling products of a category the buyer bought in
    (``b`` = products bought there) can make the list, and from categories
    without share only the ``k + B`` best-selling products overall (``B`` =
    all products bought). Ranks come from distributed sorts; the candidate
    ranks are generated per buyer and equi-joined, so the work grows with
    each buyer's own history. Most buyers ask for the same few ranks, so the
    ranked products are broadcast where the catalog is small.
    """
    train = orders.where(F.col("user_id").isNotNull())
    catalog = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )
    lines = order_lines(train).where(F.col("product_id").isNotNull()).join(catalog, "product_id")
    lines = lines.withColumn("units", F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("long"))
    counts = lines.groupBy("product_id", "category_id").agg(F.sum("units").alias("units"))
    most = counts.agg(F.max("units")).first()[0]
    if not most:
        return orders.sparkSession.createDataFrame([], "user_id string, rank int, product_id string, score double")
    popularity = counts.withColumn("popularity", F.col("units") / F.lit(float(most)))
    overall = with_global_position(
        popularity, F.col("units").desc(), F.col("product_id"), name="overall_rank"
    )
    in_category = with_global_position(
        popularity.where(F.col("category_id").isNotNull()),
        F.col("category_id"), F.col("units").desc(), F.col("product_id"), name="_pos",
    )
    first_pos = in_category.groupBy("category_id").agg(F.min("_pos").alias("_first"))
    in_category = in_category.join(first_pos, "category_id").withColumn(
        "category_rank", F.col("_pos") - F.col("_first") + 1
    )
    bought = lines.select("user_id", "product_id", "category_id").distinct()
    per_category = lines.groupBy("user_id", "category_id").agg(
        F.sum("units").alias("_units"), F.count_distinct("product_id").alias("_bought")
    )
    taste = per_category.withColumn(
        "share", F.try_divide("_units", F.sum("_units").over(Window.partitionBy("user_id")))
    )
    per_user = (
        train.select("user_id")
        .distinct()
        .join(bought.groupBy("user_id").agg(F.count("*").alias("_bought")), "user_id", "left")
        .select("user_id", F.coalesce("_bought", F.lit(0)).alias("_bought"))
    )
    from_overall = per_user.select(
        "user_id", F.explode(F.sequence(F.lit(1), F.col("_bought") + k)).alias("overall_rank")
    ).join(broadcast_if_small(overall.select("overall_rank", "product_id")), "overall_rank")
    from_categories = taste.where(F.col("category_id").isNotNull()).select(
        "user_id", "category_id", F.explode(F.sequence(F.lit(1), F.col("_bought") + k)).alias("category_rank")
    ).join(
        broadcast_if_small(in_category.select("category_id", "category_rank", "product_id")), ["category_id", "category_rank"])
    candidates = (
        from_overall.select("user_id", "product_id")
        .unionByName(from_categories.select("user_id", "product_id"))
        .distinct()
        .join(bought.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
        .join(popularity.select("product_id", "category_id", "popularity"), "product_id")
        .join(taste.select("user_id", "category_id", "share"), ["user_id", "category_id"], "left")
    )
    scored = candidates.withColumn(
        "score", F.col("popularity") * (F.lit(1.0) + F.lit(affinity) * F.coalesce("share", F.lit(0.0)))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", F.col("score").cast("double"))
    )


def recommendation_hit_rate(recs: DataFrame, held: DataFrame) -> float:
    """Share of the orders ``held`` out that contain one of the buyer's recommended products."""
    lines = order_lines(held).select("transaction_id", "user_id", "product_id")
    hits = lines.join(recs.select("user_id", "product_id"), ["user_id", "product_id"]).select("transaction_id").distinct().count()
    n = held.count()
    return 0.0 if n == 0 else hits / n


def rfm_features(orders: DataFrame) -> DataFrame:
    """Per buyer: recency in days to the latest order overall, frequency, monetary,
    each standardized over buyers (population standard deviation)."""
    spend = customer_spend(orders)
    overall_latest = orders.agg(F.max("timestamp")).first()[0]
    raw = spend.select(
        "user_id",
        (F.timestamp_diff("MICROSECOND", F.col("last_purchase"), F.lit(overall_latest)).cast("double") / 86_400_000_000.0).alias("recency"),
        F.col("order_count").cast("double").alias("frequency"),
        F.col("total_spent").cast("double").alias("monetary"),
    )
    stats = raw.agg(*[f(c).alias(f"{c}_{n}") for c in ("recency", "frequency", "monetary") for n, f in (("mu", F.avg), ("sd", F.stddev_pop))]).first()
    out = raw
    for c in ("recency", "frequency", "monetary"):
        mu, sd = stats[f"{c}_mu"] or 0.0, stats[f"{c}_sd"] or 0.0
        out = out.withColumn(c, (F.col(c) - F.lit(mu)) / F.lit(sd if sd > 0 else 1.0))
    return out


def _nearest(centers):
    """Expression: index of the nearest of ``centers`` (first on ties)."""
    dist = [
        sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(("recency", "frequency", "monetary"), center))
        for center in centers
    ]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def spend_clusters(orders: DataFrame, k: int = 4, runs: int = 10) -> DataFrame:
    """Cluster buyers by standardized recency, frequency and spend with k-means.

    Ten seeded k-means|| runs; the lowest-cost model is refined with Lloyd
    rounds until assignments stop changing, so every buyer sits with its
    nearest centroid and every centroid is the mean of its members. Each
    round ships only ``k`` centroids to the executors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    feats = rfm_features(orders).checkpoint()
    vectors = (
        VectorAssembler(inputCols=["recency", "frequency", "monetary"], outputCol="features")
        .transform(feats)
        .select("features")
        .persist()  # else every run keeps a copy of its own
    )

    def fit(seed: int):
        model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-12, initMode="k-means||").fit(vectors)
        return model.summary.trainingCost, seed, [list(map(float, c)) for c in model.clusterCenters()]

    # The seeded runs are independent Spark jobs; submitting them together
    # lets the scheduler interleave their many small stages.
    with ThreadPoolExecutor(max_workers=runs) as pool:
        fitted = list(pool.map(fit, range(runs)))
    vectors.unpersist()
    centers = min(fitted)[2]
    assigned = feats.withColumn("cluster", _nearest(centers)).checkpoint()
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in ("recency", "frequency", "monetary")]).collect()
        if len(means) < len(centers):
            raise RuntimeError("a cluster lost all its members during refinement")
        centers = [[r["recency"], r["frequency"], r["monetary"]] for r in sorted(means, key=lambda r: r["cluster"])]
        moved = assigned.withColumn("_next", _nearest(centers)).checkpoint()
        changed = moved.where(F.col("_next") != F.col("cluster")).limit(1).count()
        assigned = moved.drop("cluster").withColumnRenamed("_next", "cluster")
        if changed == 0:
            break
    return assigned.select("user_id", F.col("cluster").cast("int").alias("cluster"))
