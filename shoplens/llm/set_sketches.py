"""Near duplicates found by SetSketch registers.

A document's set of word shingles is summed up in 192 registers. Each keeps the
least of its hash values, taken as exponentially distributed numbers and cut to
exponentially spaced levels, so registers of parts merge into those of the whole by
taking the larger level. Registers of two sets agree about as often as the sets'
elements do.

Sets whose registers agree throughout a band become candidates. How many registers
are larger on either side, with the known set sizes, gives the likelihood of every
similarity; only pairs for which the wanted similarity is next to impossible are
dropped. Shared shingles of all others are counted on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.similarity_join import shingles, sketch
from shoplens.llm.staging import read_corpus, staged
from shoplens.llm.text_lookup import from_texts
from shoplens.session import ship_library

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
#: Levels lie this factor apart; elements have exponential values of this rate.
SPACING, RATE, HIGHEST = 1.001, 20.0, 65_535
#: Pairs are dropped when their registers are e^12 times likelier under too small a similarity.
MARGIN = 12.0
ROUNDS = 2
#: 64-bit words of the parity sketch, which bounds in how many elements two sets differ.
PARITY = 8
U = np.uint64
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, REGISTERS, U) * U(2) + U(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(U).max, U)
    for start in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[start : start + 2048, None] * FACTORS).min(axis=0), out=least)
    value = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(SPACING)), 0, HIGHEST).astype(np.uint16)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(first, second)


def plausible(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether rows of registers may belong to sets of these sizes and at least this Jaccard similarity."""
    u = (sizes / (sizes + other_sizes))[:, None]
    v = 1 - u
    largest = np.minimum(u / v, v / u)
    above, below = (first > second).sum(axis=1)[:, None], (first < second).sum(axis=1)[:, None]
    differ = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)

    def likelihood(jaccard: np.ndarray) -> np.ndarray:
        more, less = differ(u - v * jaccard), differ(v - u * jaccard)
        return (above * np.log(more) + below * np.log(less)
                + (REGISTERS - above - below) * np.log(np.clip(1 - more - less, 1e-9, 1))).max(axis=1)

    steps = np.linspace(0, 1, 41)[None, :]
    enough = likelihood(similarity + (largest - similarity) * steps)
    return (largest[:, 0] >= similarity) & (enough >= likelihood(largest * steps) - MARGIN)


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """``row``, ``id``, ``size`` of each document's set, its ``mark``, which equal sets share, its registers and parities."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingles(text.as_py(), words) for text in batch.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), pa.array(map(len, sets), pa.int64()),
                     pa.array(map(_mark, sets), pa.binary()),
                     pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                     pa.array([sketch(s, PARITY) for s in sets], pa.list_(pa.int64()))],
                    ["row", "id", "size", "mark", "registers", "parity"])

    kind = dict(documents.dtypes)["id"]
    return documents.mapInArrow(summarise, f"row long, id {kind}, size long, mark binary, registers binary, parity array<long>")


def _differ_little(percent: int) -> Column:
    """A bound from the sizes and parities of ``x`` and ``y`` that every link keeps."""
    cells = sum((F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(PARITY)), F.lit(0))
    return ((100 + percent) * cells <= (100 - percent) * (F.col("x.size") + F.col("y.size"))) & (
        100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))


def _plausible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that the registers don't rule out."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("x", "y"))
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("m", "n")]
                yield batch.select(["a", "b"]).filter(pa.array(plausible(x, y, *sizes, percent / 100)))

    own = nodes.select(F.col("node").alias("a"), F.col("size").alias("m"), F.col("registers").alias("x"))
    other = nodes.select(F.col("node").alias("b"), F.col("size").alias("n"), F.col("registers").alias("y"))
    return pairs.join(own, "a").join(other, "b").where(
        100 * F.least("m", "n") >= percent * F.greatest("m", "n")).mapInArrow(judge, "a long, b long")


def _mark(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


def _sets(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node``, ``hashes`` of ``nodes`` (node, row, mark)."""

    def extract(texts: pa.Array) -> list[pa.Array]:
        sets = [shingles(text.as_py(), words) for text in texts]
        return [pa.array(map(_mark, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]

    return from_texts(documents, nodes, extract, "hashes array<long>")


def _confirmed(documents: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = staged(_sets(documents, nodes.join(wanted, "node", "left_semi"), words), "candidate_sets")
    both = pairs.join(sets.toDF("a", "first"), "a").join(sets.toDF("b", "second"), "b")
    shared = F.size(F.array_intersect("first", "second"))
    return both.where(100 * shared >= percent * (F.size("first") + F.size("second") - shared)).select("a", "b")


def group_near_duplicates(documents: DataFrame, id_column: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by similar texts.

    Two texts are linked when their sets of ``words``-word shingles have at least
    ``percent`` per cent in common; a text of fewer words is one shingle. Words
    stand between white space, A-Z in lower case. Returns one row per document: the
    id, ``n_shingles``, ``component_id``, the smallest id in its group, and
    ``kept``, true for that document. Null, empty and blank texts are linked with
    nothing. Rows may repeat; a null id never names a group.

    Only groups are wanted, not all links in them: the sets of a band are first
    compared with the one that shares most bands, then once more across groups.
    Whatever is still apart is compared pair by pair, but for pairs whose parity
    sketches show too many differences; those never reach the join's result.
    """
    ship_library(documents.sparkSession)
    documents = documents.select(F.xxhash64(id_column, "text").alias("row"), F.col(id_column).alias("id"), "text")
    rows = staged(_sketched(documents, words), "set_sketches")
    nodes = staged(
        rows.where("size > 0").groupBy("mark").agg(
            F.min("id").alias("id"), F.min("row").alias("row"), F.first("size").alias("size"),
            F.first("registers").alias("registers"), F.first("parity").alias("parity"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_sets")

    band = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    banded = nodes.select("node", F.explode(band).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(banded.join(shared, "key"), "band_members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))

    links = tried = None
    open_ = members.join(weights, "node").select("key", "node", "weight", F.col("node").alias("component"))
    for k in range(ROUNDS + 1):
        if k < ROUNDS:
            first = F.struct("weight", "node") if k == 0 else F.struct(F.xxhash64("component", "key"), F.xxhash64("node", "key"))
            heads = open_.groupBy("key").agg(F.max_by(F.struct("node", "component"), first).alias("head"))
            pairs = open_.join(heads, "key").where("component != head.component").select(
                F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct()
        else:
            full = open_.join(nodes.select("node", "size", *[F.col("parity")[i].alias(f"p{i}") for i in range(PARITY)]), "node")
            pairs = full.alias("x").join(full.alias("y"), (F.col("x.key") == F.col("y.key")) & (
                F.col("x.component") < F.col("y.component")) & _differ_little(percent)).select(
                F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = staged(pairs, "band_pairs")
        tried = pairs if tried is None else tried.unionByName(pairs)
        found = _confirmed(documents, staged(_plausible_pairs(pairs, nodes, percent), "plausible_pairs"), nodes, words, percent)
        links = staged(found if links is None else links.unionByName(found), "links")
        groups = staged(connected_components(links), "groups")
        if k < ROUNDS:
            placed = members.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
            mixed = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"))
            open_ = staged(placed.join(mixed.where("least != most and n > 2").select("key"), "key", "left_semi"), "open_members")
    named = nodes.select("node", "mark", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_mark = named.join(names, "component").select("mark", "component_id")
    return rows.select("id", "mark", "size").join(of_mark, "mark", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return group_near_duplicates(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), words=3, percent=85)
