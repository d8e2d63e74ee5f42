"""Documents linked by the Jaccard similarity of their word shingles.

The join treats sets by size. For a small set every subset is listed that a
partner must share, so two sets with a subset in common are linked and need no
check. A large set is listed under its rarest shingles, one more than it can lack
in a linked set, so linked sets meet in an inverted list; it names the candidates,
whose intersection is then counted. The size at which lists become cheaper than
subsets follows from the cost of both.

How rare a shingle is comes from a table of counts by hash over all texts. Its
size is fixed: a passage that a certain share of all texts repeats stands out in
it however many texts there are. Any order of shingles finds the same links.

Only the connected groups are wanted, not every link inside them. Each list
therefore first compares its members with one of them; only members that are
still in different groups afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.staging import free_worker, read_corpus, staged, staged_from_texts
from shoplens.llm.text_lookup import from_texts
from shoplens.session import ship_library

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
#: Shingles are counted by this many leading bits of their hash.
COUNTED_BITS = 18
STAR_ROUNDS = 2
#: 64-bit words of a sketch. Long texts need that many cells to be told apart; whole lists carry a shorter fold of it.
SKETCH, BRIEF = 64, 8
U = np.uint64
BASE, MIX = U(0x9E3779B97F4A7C15 | 1), U(0xBF58476D1CE4E5B9)
INVERSE = U(pow(int(BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(31))) * MIX
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    grow = lambda by: np.concatenate((np.ones(1, U), np.cumprod(np.full(size, by, U))))
    return grow(BASE), grow(INVERSE)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of all words together, if fewer."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], SPACE[raw], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, U)
    up, down = _powers(1 << max(17, int(len(raw)).bit_length()))
    sums = np.concatenate((np.zeros(1, U), np.cumsum(_mixed(raw.astype(U) + U(1)) * up[: len(raw)])))
    hashes = _mixed((sums[ends] - sums[starts]) * down[starts])
    if len(hashes) < words:
        hashes, words = np.concatenate((hashes, np.full(words - len(hashes), len(hashes), U))), words
    count = len(hashes) - words + 1
    total = np.zeros(count, U)
    for i in range(words):
        total = _mixed(total + hashes[i : i + count])
    return np.unique(total)


class Plan:
    """Which keys a set of a given size is listed under, for links of at least ``percent`` per cent."""

    def __init__(self, percent: int):
        self.percent = percent
        self.small = 0
        while self.small < 200 and self._subset_cost(self.small + 1) <= self._list_cost(self.small + 1):
            self.small += 1

    def needed(self, a: int, b: int) -> int:
        """Least overlap of linked sets of sizes ``a`` and ``b``."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def partners(self, size: int) -> range:
        return range(-(-self.percent * size // 100), self.largest_partner(size) + 1)

    def _subset_cost(self, size: int) -> int:
        return sum(comb(size, c) for p in self.partners(size) if (c := self.needed(size, p)) <= min(size, p))

    def _list_cost(self, size: int) -> float:
        """Keys, and for a candidate the transfer and comparison of two sets, in keys."""
        return self.lists(size) + 16 + size / 4

    def lists(self, size: int) -> int:
        """One more than the most elements of a set that a linked one can lack."""
        return size - self.partners(size)[0] + 1

    def subset_keys(self, hashes: np.ndarray) -> list[tuple[int, bool]]:
        """(key, whether this set is of the smaller size) for all partners that are small as well."""
        size, keys = len(hashes), []
        if not 0 < size <= self.small:
            return keys
        values = [int(h) for h in hashes]
        whole = sum(values)
        for partner in self.partners(size):
            left_out = size - self.needed(size, partner)
            if left_out < 0 or partner == size == self.needed(size, size) or partner > self.small or self.needed(size, partner) > partner:
                continue
            pair = min(size, partner) * 1_000_003 + max(size, partner)
            parts = np.array([(whole - sum(x)) & 0xFFFFFFFFFFFFFFFF for x in combinations(values, left_out)], U)
            keys += [(int(k), size <= partner) for k in _mixed(parts + _mixed(np.array([pair], U))).view(np.int64)]
        return keys

    def list_keys(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The rarest elements by ``counts``, if a partner may be large."""
        if not len(hashes) or self.largest_partner(len(hashes)) <= self.small:
            return np.zeros(0, np.int64)
        return hashes[np.lexsort((hashes, counts[_cell(hashes)]))[: self.lists(len(hashes))]].view(np.int64)


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U(64 - COUNTED_BITS)).astype(np.int64)


def sketch(hashes: np.ndarray, length: int) -> np.ndarray:
    """Parity of the number of elements in each of 64 * length cells; sets differ in at least as many elements as cells."""
    cells = np.bincount((hashes >> U(7)).astype(np.int64) % (64 * length), minlength=64 * length) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def _mark(hashes: np.ndarray) -> bytes:
    return np.array([hashes.sum(dtype=U), _mixed(hashes ^ MIX).sum(dtype=U)], U).tobytes()


def _signed(documents: DataFrame, words: int) -> DataFrame:
    """A row for each document with ``mark``, which equal sets share, and ``size``; and rows with each task's ``n`` shingles in a ``cell``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        names, kind, counts = ["row", "id", "mark", "size", "cell", "n"], None, np.zeros(1 << COUNTED_BITS, np.int64)
        for whole in batches:
            kind = whole.schema.field("id").type
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingles(text.as_py(), words) for text in batch.column("text")]
                counts += np.bincount(_cell(np.concatenate(sets)), minlength=len(counts))
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), pa.array(map(_mark, sets), pa.binary()),
                     pa.array(map(len, sets), pa.int64()), none, none], names)
        cells = np.flatnonzero(counts)
        if len(cells):
            none = pa.nulls(len(cells), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, pa.nulls(len(cells), kind), pa.nulls(len(cells), pa.binary()), none, pa.array(cells), pa.array(counts[cells])], names)

    return documents.mapInArrow(sign, f"row long, id {dict(documents.dtypes)['id']}, mark binary, size long, cell long, n long")


def _counted(signed: DataFrame) -> np.ndarray:
    """How many shingles each cell has; a table of fixed size."""
    found = signed.where("cell is not null").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["cell"].to_numpy()] = found["n"].to_numpy()
    return counts


def _listed(documents: DataFrame, nodes: DataFrame, counts: np.ndarray, words: int, percent: int) -> DataFrame:
    """``node``, ``size``, the keys it is listed under and its sketch."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def list_(texts: pa.Array) -> list[pa.Array]:
        plan, sets = Plan(percent), [shingles(text.as_py(), words) for text in texts]
        subsets = [[{"key": k, "low": low} for k, low in plan.subset_keys(own)] for own in sets]
        return [
            pa.array(map(_mark, sets), pa.binary()), pa.array(map(len, sets), pa.int64()),
            pa.array([plan.list_keys(own, shared.value) for own in sets], pa.list_(pa.int64())),
            pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("low", pa.bool_())]))),
            pa.array([sketch(own, SKETCH) for own in sets], pa.list_(pa.int64()))]

    return from_texts(
        documents, nodes, list_, "size long, keys array<long>, subsets array<struct<key:long,low:boolean>>, cells array<long>")


def _sets(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node``, ``hashes`` of the given nodes."""

    def extract(texts: pa.Array) -> list[pa.Array]:
        sets = [shingles(text.as_py(), words) for text in texts]
        return [pa.array(map(_mark, sets), pa.binary()), pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64()))]

    return from_texts(documents, nodes, extract, "hashes array<long>")


def _differ_little(percent: int, length: int) -> Column:
    """A bound from sizes and sketches of ``length`` words that every link keeps."""
    cells = sum((F.bit_count(F.col(f"x.c{i}").bitwiseXOR(F.col(f"y.c{i}"))) for i in range(length)), F.lit(0))
    return ((100 + percent) * cells <= (100 - percent) * (F.col("x.size") + F.col("y.size"))) & (
        100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))


def _close(pairs: DataFrame, sketches: DataFrame, percent: int, length: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that sizes and sketches do not rule out."""
    return pairs.join(sketches.alias("x"), F.col("a") == F.col("x.node")).join(
        sketches.alias("y"), (F.col("b") == F.col("y.node")) & _differ_little(percent, length)).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    both = pairs.join(sets.toDF("a", "first"), "a").join(sets.toDF("b", "second"), "b")
    shared = F.size(F.array_intersect("first", "second"))
    return both.where(100 * shared >= percent * (F.size("first") + F.size("second") - shared)).select("a", "b")


def link_similar(documents: DataFrame, id_column: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar texts.

    Two texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` per cent in common; a text of fewer words is one shingle. Words
    stand between white space, A-Z in lower case. Returns one row per document:
    the id, ``n_shingles`` and ``component_id``, the smallest id in its group.
    Null, empty and blank texts are linked with nothing. Rows may repeat; a null
    id never names a group.
    """
    spark = documents.sparkSession
    ship_library(spark)
    documents = documents.select(
        F.xxhash64(id_column, "text").alias("row"), F.col(id_column).alias("id"), "text")
    signed = staged_from_texts(_signed(documents, words), "shingle_sets")
    rows = signed.where("mark is not null")
    nodes = staged(
        rows.where("size > 0").groupBy("mark")
        .agg(F.min("id").alias("id"), F.min("row").alias("row"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_sets")
    lists = staged_from_texts(_listed(documents, nodes, _counted(signed), words, percent), "listed_sets")
    known = lists.select("node", "size", *[F.col("cells")[i].alias(f"c{i}") for i in range(SKETCH)])
    brief = known.select("node", "size", *[
        reduce(Column.bitwiseXOR, [F.col(f"c{j}") for j in range(i, SKETCH, BRIEF)]).alias(f"c{i}")
        for i in range(BRIEF)])

    subsets = lists.where("size(subsets) > 0").select("node", F.explode("subsets").alias("s")).select("node", "s.*")
    heads = subsets.groupBy("key").agg(F.min(F.when(F.col("low"), F.col("node"))).alias("head"), F.count("*").alias("n"))
    sure = subsets.join(heads.where("n > 1 and head is not null"), "key").select(
        F.col("node").alias("a"), F.col("head").alias("b")).where("a != b").distinct()

    listed = lists.select("node", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = staged(listed.join(shared, "key"), "list_members")

    edges = staged(sure, "links")
    open_ = members.withColumn("component", F.col("node"))
    for k in range(STAR_ROUNDS + 1):
        if k < STAR_ROUNDS:  # each list compares its members with one of them: at first lists agree on it, later they differ
            turn = F.col("key") if k else F.lit(0)
            heads = open_.groupBy("key").agg(F.min_by(
                F.struct("node", "component"), F.struct(F.xxhash64("component", turn), F.xxhash64("node", turn))).alias("head"))
            pairs = open_.join(heads, "key").where("component != head.component").select(
                F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct()
            pairs = _close(pairs, brief, percent, BRIEF)
        else:  # what is left: members of one list in different groups
            full = open_.join(brief, "node")
            pairs = full.alias("x").join(full.alias("y"), (F.col("x.key") == F.col("y.key")) & (
                F.col("x.component") < F.col("y.component")) & _differ_little(percent, BRIEF)).select(
                F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        pairs = staged(_close(pairs, known, percent, SKETCH), "candidates")
        compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = staged_from_texts(_sets(documents, nodes.join(compared, "node", "left_semi"), words), "compared_sets")
        found = _linked(pairs, sets, percent)
        edges = staged(edges.unionByName(found), "links")
        groups = staged(connected_components(edges), "groups")
        if k < STAR_ROUNDS:
            placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
            mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"))
            open_ = staged(placed.join(mixed.where("least != most").select("key"), "key", "left_semi"), "open_members")
    named = nodes.select("node", "mark", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_mark = named.join(names, "component").select("mark", "component_id")
    return rows.select("id", "mark", "size").join(of_mark, "mark", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 per cent of their three-word shingles."""
    return link_similar(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), words=3, percent=90)
