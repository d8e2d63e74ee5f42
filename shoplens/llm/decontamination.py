"""Benchmark text inside training documents, found by Wu-Manber search over words.

Every window of ``span`` consecutive words of a benchmark item is a pattern. The
search looks at a block of two words at the end of the current window: if no
pattern has that block, the window moves on by up to ``span - 1`` words without
looking at the words between. Where a pattern could end, the buckets of that
ending block name the candidates, a hash of their first block thins them out,
and a direct comparison of all words confirms an occurrence.

Words are runs of ASCII digits and letters and of all non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import lower_ascii, read_corpus, staged
from shoplens.session import ship_library

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Upper case to lower case, ASCII other than letters and digits to a space; bytes over 127 belong to words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

SCAN = "n_words long, n_hit long, items array<string>, hits array<struct<start:long,stop:long>>"


class Searcher:
    """Wu-Manber tables for patterns of ``length`` words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list[str]]):
        self.length, self.block = length, min(2, length)
        self.most = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[int, list]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.most), length - end)
            first = hash(words[: self.block])
            self.buckets.setdefault(words[-self.block :], {}).setdefault(first, []).append((words, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, list[str]]]:
        """(first word's position, item ids) of every occurrence, in order."""
        length, block, most, shift = self.length, self.block, self.most, self.shift.get
        end, n = length, len(words)
        while end <= n:
            key = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            skip = shift(key, most)
            if skip:
                end += skip
                continue
            start = end - length
            for found, items in self.buckets[key].get(hash(tuple(words[start : start + block])), ()):
                if found == tuple(words[start:end]):
                    yield start, items
            end += 1


def scan(text: str | None, searchers: list[Searcher]) -> tuple:
    """Words, words hit, items and merged hit ranges of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(TO_WORDS).split() if text else []
    found, items = [], set()
    for searcher in searchers:
        for start, ids in searcher.occurrences(words):
            found.append((start, start + searcher.length))
            items.update(ids)
    merged: list[list[int]] = []
    for start, stop in sorted(found):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return len(words), sum(b - a for a, b in merged), sorted(items), [{"start": a, "stop": b} for a, b in merged]


def benchmark_windows(benchmark: DataFrame, span: int) -> DataFrame:
    """Distinct word windows of the items: ``words``, and the ids of the items that have them."""
    words = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("words") - span + 1, F.lit(1))), lambda i: F.slice("words", i, span))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _scanner(spark: SparkSession, rows: list) -> object:
    by_length: dict[int, dict] = {}
    for row in rows:
        by_length.setdefault(len(row["words"]), {})[tuple(w.encode() for w in row["words"])] = row["items"]
    patterns = spark.sparkContext.broadcast(by_length)

    @F.pandas_udf(SCAN)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searchers = [Searcher(length, found) for length, found in patterns.value.items()]
        for batch in texts:
            yield pd.DataFrame(
                [scan(text, searchers) for text in batch], columns=["n_words", "n_hit", "items", "hits"])

    return find


def merge_ranges(ranges: Column) -> Column:
    """Number of positions that an array of (start, stop) ranges covers."""
    state = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(ranges), state, lambda s, r: F.struct(
        (s.covered + F.greatest(r.stop - F.greatest(s.upto, r.start), F.lit(0))).alias("covered"),
        F.greatest(s.upto, r.stop).alias("upto")), lambda s: s.covered)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, span: int = 13, min_share: int = 20, windows_at_once: int = 200_000
) -> DataFrame:
    """``documents`` with a struct column ``overlap``.

    Its fields: ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``items`` (ids of the items with such windows, as sorted strings) and
    ``contaminated`` (at least one word in ``min_share`` is hit). An item of
    fewer than ``span`` words is one window. Null and empty texts have no
    words; items without text or words are never found, an item without id
    counts towards the hits but is not named.

    At most ``windows_at_once`` windows are held in memory. A larger benchmark
    is searched in several passes, each over all documents. An input column
    ``overlap`` is replaced.
    """
    spark = documents.sparkSession
    ship_library(spark)
    windows = staged(benchmark_windows(benchmark, span), "benchmark_windows")
    passes = max(1, -(-windows.count() // windows_at_once))
    if passes == 1:
        scanned = documents.withColumn("overlap", _scanner(spark, windows.collect())("text"))
        hit, items = F.col("overlap.n_hit"), F.col("overlap.items")
    else:
        scanned = documents
        for k in range(passes):
            part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == k).collect()
            find = _scanner(spark, part)
            if k == 0:
                scanned = staged(scanned.withColumn("overlap", find("text")), "benchmark_overlap")
                continue
            more = scanned.withColumn("more_overlap", find("text"))
            scanned = staged(more.withColumn("overlap", F.struct(
                "overlap.n_words", "overlap.n_hit",
                F.array_union("overlap.items", "more_overlap.items").alias("items"),
                F.concat("overlap.hits", "more_overlap.hits").alias("hits"))).drop("more_overlap"), "benchmark_overlap")
        hit, items = merge_ranges(F.col("overlap.hits")), F.array_sort("overlap.items")
    return scanned.withColumn("overlap", F.struct(
        "overlap.n_words", hit.alias("n_hit"), items.alias("items"))).withColumn(
        "overlap", F.col("overlap").withField(
            "contaminated", (F.col("overlap.n_hit") > 0) & (min_share * F.col("overlap.n_hit") >= F.col("overlap.n_words"))))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether they make it contaminated."""
    found = find_benchmark_text(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), read_corpus(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), "overlap.contaminated")
