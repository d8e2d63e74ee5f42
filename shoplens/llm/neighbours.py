"""Nearest vectors by inner product, found through a hierarchical k-means tree.

The tree is fitted on a bounded sample and then holds every vector in its
leaves. A query goes through the tree best bin first: a priority queue hands out
the branch whose centre promises the largest product, and leaves are visited
in that order. How many leaves a search visits is calibrated: a fixed set of
queries is also answered exactly, and visits widen until those answers are
found at the wanted rate.

Neighbouring leaves are dealt to groups. A query is sent once to each group in which
it visits a leaf, however many leaves that are, and each group answers with its
best rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import read_corpus, staged
from shoplens.session import ship_library

BRANCHES = 12
#: Distinct vectors that a task compares with queries at once, and products that it holds.
ROWS_PER_GROUP, PRODUCTS_AT_ONCE = 65_536, 4_000_000


class KMeansTree:
    """Centres of all nodes; ``children[i]`` are the nodes below node i, none for a leaf, and ``parents[i]`` is the one above."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 7):
        self.random = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(axis=0)], [np.zeros(0, np.int64)]
        self._split(0, sample, max(2.0, len(sample) / max(1, leaves)))
        self.centres = np.array(self.centres)
        self.parents = np.zeros(len(self.centres), np.int64)
        for node, below in enumerate(self.children):
            self.parents[below] = node
        self.leaves = np.flatnonzero([not len(below) for below in self.children])
        del self.random

    def _split(self, node: int, rows: np.ndarray, leaf_size: float) -> None:
        wanted = int(min(BRANCHES, np.ceil(len(rows) / leaf_size)))
        if wanted < 2:
            return
        centres = rows[self.random.choice(len(rows), wanted, replace=False)]
        for _ in range(8):
            own = nearest(centres, rows)
            centres = np.array([rows[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(wanted)])
        own = nearest(centres, rows)
        parts = [rows[own == i] for i in range(wanted)]
        if max(map(len, parts)) == len(rows):
            return
        first = len(self.centres)
        self.children[node] = np.arange(first, first + wanted)
        self.centres += list(centres)
        self.children += [np.zeros(0, np.int64)] * wanted
        for i, part in enumerate(parts):
            self._split(first + i, part, leaf_size)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, by the nearest centre on every level."""
        at = np.zeros(len(rows), np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            below, own = self.children[node], np.flatnonzero(at == node)
            if len(below) and len(own):
                at[own] = below[nearest(self.centres[below], rows[own])]
                waiting += list(below)
        return at

    def promises(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """The least product of each query with a centre on the way to each leaf.

        A priority queue of branches hands out the leaves in falling order of it.
        """
        least = np.full((len(queries), len(leaves)), np.inf)
        nodes = leaves
        while nodes.any():
            of, place = np.unique(nodes, return_inverse=True)
            products = queries @ self.centres[of].T
            products[:, of == 0] = np.inf
            np.minimum(least, products[:, place], out=least)
            nodes = self.parents[nodes]
        return least


def nearest(centres: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, rows: np.ndarray, first_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows: query, row and product; ties go to the smaller id."""
    products = queries @ rows.T
    if len(rows) > k:
        # The k-th best of the maxima of short runs is no better than the k-th best row.
        run = max(1, min(64, len(rows) // (4 * k)))
        tops = np.maximum.reduceat(products, np.arange(0, len(rows), run), axis=1) if run > 1 else products
        least = np.partition(tops, tops.shape[1] - k, axis=1)[:, tops.shape[1] - k, None]
        query, row = np.divmod(np.flatnonzero(products >= least - 1e-12), len(rows))
    else:
        query, row = (x.ravel() for x in np.indices(products.shape))
    exact = np.einsum("ij,ij->i", rows[row], queries[query])
    order = np.lexsort((first_ids[row], -exact, query))
    query = query[order]
    first = np.searchsorted(query, np.arange(len(queries)))
    kept = np.arange(len(query)) - first[query] < k
    return query[kept], row[order][kept], exact[order][kept]


class Groups:
    """Leaves dealt to groups of about ``size`` rows each, in order; a leaf with more rows fills several groups."""

    def __init__(self, leaves: np.ndarray, rows: np.ndarray, size: int):
        self.leaves, self.parts = leaves, np.maximum(1, -(-rows // size))
        before = np.cumsum(rows) - rows
        alone = self.parts > 1
        # A new group begins with each full one before, and around leaves that fill groups of their own.
        new = np.diff(before // size, prepend=-1) > 0
        new |= alone | np.append(False, alone[:-1])
        self.first = np.cumsum(np.where(new, np.append(1, self.parts[:-1]), 0)) - 1

    def of_rows(self, leaf: np.ndarray, ids: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.leaves, leaf)
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[at] + (mixed % self.parts[at].astype(np.uint64)).astype(np.int64)

    def with_any(self, visited: np.ndarray) -> list[int]:
        """Groups that hold rows of the leaves marked in ``visited``."""
        first, parts = self.first[visited], self.parts[visited]
        return np.unique(np.repeat(first, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)).tolist()


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _calibrated(index: DataFrame, queries: np.ndarray, tree: KMeansTree, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the exact answers to ``queries`` are in them."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = batch.column("leaf").to_numpy(), pa.compute.list_element(batch.column("ids"), 0).to_numpy()
            query, row, score = _best(shared.value, _matrix(batch.column("vector")), ids, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(leaf[row]), pa.array(ids[row]), pa.array(score)], ["query", "leaf", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    truth = index.mapInArrow(search, "query long, leaf long, id long, score double").withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "leaf").collect()
    promises = tree.promises(queries, tree.leaves)
    place = {leaf: i for i, leaf in enumerate(tree.leaves.tolist())}
    needed = np.sort([(promises[row["query"]] >= promises[row["query"], place[row["leaf"]]]).sum() for row in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) if len(needed) else 1


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, leaf_rows: int = 256,
    sample_rows: int = 50_000, calibration_queries: int = 200,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query among all ``vectors`` (vec_id, embedding).

    Nearness is the inner product in double precision, ties go to the smaller
    id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. The
    tree is fitted on ``sample_rows`` vectors chosen by hash and indexes all.
    Equal vectors are searched as one and repeated rows count once. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do rows without id or of another
    length than most.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("check")]
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), *marks,
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = staged(usable.where(F.size("vector") == (length["n"] if length else 0)), "vectors")
    key = ["mark", "check"]
    places = Window.partitionBy(*key).orderBy("vec_id")
    distinct = staged(  # a query is never its own answer, so k + 1 of equal vectors are enough
        rows.withColumn("place", F.dense_rank().over(places)).where(F.col("place") <= k + 1).groupBy(*key)
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("vector").alias("vector")), "distinct_vectors")
    total = distinct.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    take = lambda df, n, seed: _matrix(df.orderBy(F.xxhash64("mark", F.lit(seed)), "check").limit(n).select("vector").toArrow()
                                       .column("vector").combine_chunks())
    sample = take(distinct, sample_rows, 1)
    tree = KMeansTree(sample, min(-(-total // leaf_rows), len(sample) // 8))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), batch.column("ids"), batch.column("vector")], ["leaf", "ids", "vector"])

    kind = dict(distinct.dtypes)["vector"]
    index = staged(distinct.select("ids", "vector").mapInArrow(place, f"leaf long, ids array<long>, vector {kind}"), "vector_index")
    asked = distinct.join(rows.where("asks").select(*key).distinct(), key, "left_semi").select(*key, "vector")
    asked = staged(asked.withColumn("query", F.monotonically_increasing_id()), "query_vectors")
    if asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    visits = _calibrated(index, take(asked, calibration_queries, 2), tree, k, recall)
    held, rows_in = np.zeros(len(tree.leaves), np.int64), np.zeros(len(tree.leaves), np.int64)  # the tree's size is bounded by the sample
    for row in index.groupBy("leaf").agg(F.sum(F.size("ids")).alias("held"), F.count("*").alias("rows")).collect():
        at = np.searchsorted(tree.leaves, row["leaf"])
        held[at], rows_in[at] = row["held"], row["rows"]
    size = min(ROWS_PER_GROUP, -(-total // (2 * spark.sparkContext.defaultParallelism)))
    groups = Groups(tree.leaves, rows_in, size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            group = groups.of_rows(leaf, pa.compute.list_element(batch.column("ids"), 0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(group), *batch.columns], ["group", *batch.schema.names])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's groups, and what a leaf must promise to be visited.

        Visited are the calibrated number of leaves, and more until they hold ``k`` vectors besides the query.
        """
        tree = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                vectors = _matrix(batch.column("vector"))
                promises = tree.promises(vectors, tree.leaves)
                order = np.argsort(-promises, axis=1)
                seen = np.cumsum(held[order], axis=1)
                last = np.minimum(np.maximum(visits, (seen <= k).sum(axis=1) + 1), len(held)) - 1
                least = np.take_along_axis(promises, np.take_along_axis(order, last[:, None], 1), 1) - 1e-9
                found = [groups.with_any(marks) for marks in (promises >= least) & (rows_in > 0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.list_(pa.int64())), pa.array(tree.leaf_of(vectors)), batch.column("query"), batch.column("vector"),
                     pa.array(least[:, 0])], ["groups", "leaf", "query", "vector", "least"])

    searches = asked.select("query", "vector").mapInArrow(visit, f"groups array<long>, leaf long, query long, vector {kind}, least double")
    together = index.mapInArrow(deal, f"group long, leaf long, ids array<long>, vector {kind}").unionByName(
        searches.select(F.explode("groups").alias("group"), "leaf", "query", "vector", "least"), allowMissingColumns=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each group the rows come first, then the queries, both by leaf."""
        tree = shared.value
        current, parts, block = None, [], None
        for batch in batches:
            group, asks = batch.column("group").to_numpy(), batch.column("query").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(group * 2 + asks)) + 1
            for start, stop in zip(np.append(0, cuts), np.append(cuts, len(group))):
                part = batch.slice(start, stop - start)
                if not asks[start]:
                    if group[start] != current:
                        current, parts = group[start], []
                    parts.append(part.select(["leaf", "ids", "vector"]))
                    block = None
                    continue
                if group[start] != current:  # a part of a crowded leaf may have stayed empty
                    continue
                if block is None:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    ids = table["ids"].combine_chunks()
                    leaves, at_leaf = np.unique(table["leaf"].to_numpy(), return_inverse=True)
                    block, parts = (_matrix(table["vector"].combine_chunks()), pa.compute.list_element(ids, 0).to_numpy()), []
                rows, first = block
                vectors, least = _matrix(part.column("vector")), part.column("least").to_numpy()
                step = max(16, PRODUCTS_AT_ONCE // len(rows))
                for at in range(0, len(vectors), step):
                    some = vectors[at:at + step]
                    visited = (tree.promises(some, leaves) >= least[at:at + step, None]).any(axis=0)
                    if not visited.any():
                        continue
                    own = slice(None) if visited.all() else np.flatnonzero(visited[at_leaf])
                    query, row, score = _best(some, rows[own], first[own], k + 1)
                    row = row if visited.all() else own[row]
                    ends = np.searchsorted(query, np.arange(len(some) + 1)).astype(np.int32)
                    lists = [pa.ListArray.from_arrays(pa.array(ends), x) for x in (ids.take(pa.array(row)), pa.array(score))]
                    yield pa.RecordBatch.from_arrays([part.column("query").slice(at, step), *lists], ["query", "ids", "scores"])

    found = together.repartition("group").sortWithinPartitions("group", F.col("query").isNotNull(), "leaf").select(
        "group", "leaf", "ids", "query", "vector", "least").mapInArrow(compare, "query long, ids array<array<long>>, scores array<double>")
    found = found.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("near")).select(
        "query", F.col("near.scores").alias("score"), F.col("near.ids").alias("ids"))
    closest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = found.select("query", "score", F.explode("ids").alias("vec_id")).withColumn(
        "place", F.row_number().over(closest)).where(F.col("place") <= k + 1).drop("place")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), *key).distinct()
    return (
        asking.join(asked.select("query", *key), key).join(answers, "query").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
