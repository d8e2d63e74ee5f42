"""Probability of texts under a probabilistic suffix tree over words.

The root of the tree is the smoothed frequency of every word. A longer context is
kept if the words after it differ, by a likelihood-ratio test, from those after
its own suffix. Each kept context holds discounted shares of the next words seen
at least twice and leaves the rest to its suffix, so a word is scored by the
longest kept suffix of what stands before it.

The tree is a table that grows with the corpus. The logarithm of a text's
probability is a sum over its n-grams: each kept context adds what it leaves to
its suffix, and each transition known to it corrects that. So a text is scored by
looking its n-grams up in the table. For counting and for looking up, n-grams are
dealt by their keys into buckets of bounded size and travel there as packed arrays.
Tasks hold only the commonest n-grams, which would crowd single buckets, and a
filter of fixed size that spares the others most n-grams the table does not have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import WorkingTables, few_texts_at_once, read_corpus, shuffles_freed
from shoplens.session import ship_library

END, RARE = 0, -1
#: Bits of the filter; with more n-grams it lets more pass, which costs time only.
FILTER_BITS = 26
#: Words of texts whose n-grams share a bucket, on average.
BUCKET_WORDS = 1_000_000
#: Parts of the buckets in which texts meet the tree one after another; only one part's shuffle is on disk.
LOOKUP_PARTS = 2
ROWS_AT_ONCE = 500
#: Rows of the tree packed at once.
HELD_ROWS = 300_000


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, few enough at once for arrays of all their words."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between white space, with A-Z in lower case, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    split = pc.ascii_split_whitespace(trimmed)
    words = split.flatten()
    filled = pc.greater(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    return words.filter(pc.greater(pc.binary_length(words), 0)).cast(pa.binary()), np.where(filled, pc.list_value_length(split), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``count`` over the column ``text``; the end of a text counts as the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = 0
        for batch in _slices(batches):
            ends += batch.num_rows
            found = tokens(batch.column("text"))[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "count"])
        yield pa.RecordBatch.from_arrays([pa.array([b""][:ends], pa.binary()), pa.array([ends][:ends], pa.int64())], ["word", "count"])

    return texts.select("text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _numbers(words: pa.Array, common: pa.Array) -> np.ndarray:
    """Numbers of common words from 1, and RARE for the others."""
    return pc.fill_null(pc.add(pc.index_in(words, value_set=common), 1), RARE).to_numpy(zero_copy_only=False)


def _packed(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two of ``stops``."""
    offsets = pa.py_buffer((stops * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, offsets, pa.py_buffer(values)])


def _unpacked(column: pa.Array | pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def number_words(documents: DataFrame, common: list[bytes]) -> DataFrame:
    """``documents`` (row, doc_id, learn, text) with common words as packed numbers from 1, the others by themselves."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.binary())
        for batch in _slices(batches):
            words, sizes = tokens(batch.column("text"))
            numbers = _numbers(words, known)
            stops = np.concatenate(([0], np.cumsum(sizes)))
            rare = np.concatenate(([0], np.cumsum(numbers == RARE)))[stops]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("learn"), pa.array(sizes + 1, pa.int64()),
                 _packed(np.insert(numbers, stops[1:], END).astype(np.int32), stops + np.arange(len(stops))),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), words.filter(pa.array(numbers == RARE)))],
                ["row", "doc_id", "learn", "n_tokens", "words", "rare"])

    schema = (f"row long, doc_id {dict(documents.dtypes)['doc_id']}, learn boolean, n_tokens long, words binary, "
              "rare array<binary>")
    return documents.mapInArrow(number, schema)


def _joined(prefix: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of all but their last and all but their first word."""
    x = prefix.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + suffix.astype(np.uint64) + np.uint64(1)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(32))).astype(np.int64)


def _word_keys(words: pa.Array) -> np.ndarray:
    """Keys of words that have no number."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False).astype(np.int64)


def _flat(batch: pa.RecordBatch) -> np.ndarray:
    return _unpacked(batch.column("words"), np.int32)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Keys of all words of a batch, an end after each text."""
    keys = _flat(batch).astype(np.int64)
    keys[keys == RARE] = _word_keys(batch.column("rare").flatten())
    return keys


def _longer(at: np.ndarray, keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Last places, prefixes and suffixes of the n-grams one word longer than those with ``keys``, which end ``at``."""
    follows = np.flatnonzero((np.diff(at) == 1) & (words[at[:-1]] != END))
    return at[follows + 1], keys[follows], keys[follows + 1]


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & ((1 << FILTER_BITS) - 1)
    return (bits[slots >> 5] >> (slots & 31)) & 1 == 1


def _seen(words: np.ndarray, filters: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Last places and keys of the n-grams of each size that pass its filter, as do all their parts."""
    at, keys = np.arange(len(words)), words
    for size, bits in enumerate(filters, 1):
        if size > 1:
            at, prefix, suffix = _longer(at, keys, words)
            keys = _joined(prefix, suffix)
        fits = _passes(bits.value, keys)
        at, keys = at[fits], keys[fits]
        yield at, keys


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for the lowest bits of each ``key``; at most 2^21 numbers whatever the corpus."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
        for batch in batches:
            slots = np.sort(batch.column("key").to_numpy() & ((1 << FILTER_BITS) - 1))
            blocks, starts = np.unique(slots >> 5, return_index=True)
            if len(blocks):
                bits[blocks] |= np.bitwise_or.reduceat(np.uint32(1) << (slots & 31).astype(np.uint32), starts)
        pieces = bits.reshape(-1, 2048)
        filled = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int32()), pa.array([pieces[i].tobytes() for i in filled], pa.binary())], ["piece", "bits"])

    def merge(piece: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce(_unpacked(piece["bits"], np.uint32).reshape(piece.num_rows, -1))
        return pa.table({"piece": piece["piece"][:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    schema = "piece int, bits binary"
    with shuffles_freed(keys.sparkSession):
        rows = keys.select("key").mapInArrow(mark, schema).groupBy("piece").applyInArrow(merge, schema).toArrow()
    bits = np.zeros((1 << (FILTER_BITS - 5 - 11), 2048), np.uint32)
    bits[rows["piece"].to_numpy()] = _unpacked(rows["bits"], np.uint32).reshape(rows.num_rows, 2048)
    return bits.ravel()


def _bucket_count(numbered: DataFrame) -> int:
    return 1 + (numbered.agg(F.sum("n_tokens")).first()[0] or 0) // BUCKET_WORDS


def _dealt(by: np.ndarray, buckets: int, **columns: np.ndarray | None) -> pa.RecordBatch:
    """A row for each bucket that the keys ``by`` fall into, with its share of every column as packed bytes."""
    mixed = by.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    bucket = (mixed * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    stops = np.append(starts, len(order))

    shares = [pa.nulls(len(present), pa.binary()) if values is None else _packed(values[order], stops) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), *shares], ["bucket", *columns])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts ``keys``, and where in it each distinct key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])


def count_ngrams(numbered: DataFrame, size: int, filters: list) -> DataFrame:
    """``key``, ``prefix``, ``suffix``, ``count`` of all n-grams of ``size`` words seen at least twice in training.

    ``filters`` are those of the shorter sizes from single words: an n-gram is seen twice only if its parts are.
    """
    buckets = _bucket_count(numbered)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = _keys(batch)
            *_, (at, keys) = _seen(words, filters)
            _, prefix, suffix = _longer(at, keys, words)
            keys = _joined(prefix, suffix)
            order, starts = _groups(keys)
            first = order[starts]
            yield _dealt(keys[first], buckets, prefix=prefix[first], suffix=suffix[first],
                         count=np.diff(np.append(starts, len(keys))).astype(np.int32))

    def total(bucket: pa.Table) -> pa.Table:
        prefix, suffix = _unpacked(bucket["prefix"]), _unpacked(bucket["suffix"])
        keys = _joined(prefix, suffix)
        order, starts = _groups(keys)
        counts = np.add.reduceat(_unpacked(bucket["count"], np.int32)[order].astype(np.int64), starts)
        first = order[starts][counts >= 2]
        return pa.table({"key": keys[first], "prefix": prefix[first], "suffix": suffix[first], "count": counts[counts >= 2]})

    found = numbered.where("learn").select("words", "rare").mapInArrow(count, "bucket int, prefix binary, suffix binary, count binary")
    return found.groupBy("bucket").applyInArrow(total, "key long, prefix long, suffix long, count long")


def word_chances(counted: DataFrame, common: list[bytes], scale: float) -> DataFrame:
    """``key``, ``count``, ``chance`` of every training word."""
    shared = counted.sparkSession.sparkContext.broadcast(common)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.binary())
        for batch in batches:
            words = batch.column("word")
            keys = _numbers(words, known).astype(np.int64)
            keys[keys == RARE] = _word_keys(words.filter(pa.array(keys == RARE)))
            keys[pc.equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)] = END
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("count")], ["key", "count"])

    return counted.select("word", "count").mapInArrow(keyed, "key long, count long").withColumn(
        "chance", (F.col("count") + 0.5) / F.lit(scale))


def fit_tree(numbered: DataFrame, words: DataFrame, tables: WorkingTables, depth: int = 3) -> tuple[DataFrame, list]:
    """The tree as ``key``, ``count``, ``value``: what each n-gram adds to the base-10 logarithm of a text's probability.

    An n-gram that is both a context and a transition has two rows, with the same count.
    With it come filters for its n-grams of each size, from single words.
    """
    context = numbered.sparkSession.sparkContext
    shorter, filters, parts = words, [context.broadcast(key_filter(words.where("count >= 2")))], []
    for size in range(2, depth + 2):
        with few_texts_at_once(numbered.sparkSession):
            grams = tables.stage(count_ngrams(numbered, size, filters), f"ngrams_{size}")
        if size <= depth:
            filters.append(context.broadcast(key_filter(grams)))
        expected = tables.stage(
            grams.join(shorter.select(F.col("key").alias("suffix"), F.col("chance").alias("expected")), "suffix").drop("suffix"),
            f"expected_{size}")
        tables.drop(f"ngrams_{size}")
        # The likelihood ratio of the next words against what the suffix says of them.
        tested = (
            expected.groupBy("prefix").agg(
                F.sum(F.col("count") * F.log(F.col("count") / F.col("expected"))).alias("fit"), F.sum("count").alias("seen"),
                F.sum("expected").alias("foreseen"), F.count("*").alias("kinds"))
            .join(shorter.select(F.col("key").alias("prefix"), F.col("count").alias("total")), "prefix")
            .withColumn("rest", F.greatest(1 - F.col("seen") / F.col("total"), F.lit(1e-9)))
            .withColumn("gain", 2 * (F.col("fit") - F.col("seen") * F.log("total") + F.col("total") * F.col("rest") * F.log(
                F.col("rest") / F.greatest(1 - F.col("foreseen"), F.lit(1e-9)))))
            .where(F.col("gain") > F.col("kinds") + 4 * F.sqrt(2 * F.col("kinds")))  # four deviations above chance
            .select("prefix", "total", (1 - (F.col("seen") - 0.5 * F.col("kinds")) / F.col("total")).alias("left"))
        )
        kept = tables.stage(tested, f"contexts_{size}")
        chance = F.col("left") * F.col("expected") + (F.col("count") - 0.5) / F.col("total")
        found = expected.join(kept, "prefix", "left" if size <= depth else "inner").select(
            "key", "count", F.coalesce(chance, "expected").alias("chance"),
            F.log10(chance / F.col("expected") / F.col("left")).alias("value"))
        if size > 2:  # of the level before, only what the tree holds is still needed
            parts.append(tables.stage(shorter.where("value is not null").select("key", "count", "value"), f"known_{size - 1}"))
        longer = tables.stage(found, f"transitions_{size}")
        tables.drop(f"expected_{size}", *([f"transitions_{size - 1}"] if size > 2 else []))
        shorter = longer
        parts.append(kept.select(F.col("prefix").alias("key"), F.col("total").alias("count"), F.log10("left").alias("value")))
    tree = shorter.where("value is not null").select("key", "count", "value")
    for part in parts:
        tree = tree.union(part)
    return tree, [*filters, context.broadcast(key_filter(shorter.where("value is not null")))]


def _common_slots(tree: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the commonest n-grams, each at the place that the lowest bits of its key name.

    Of those that share a place, the commonest has it.
    """
    with shuffles_freed(tree.sparkSession):
        sizes = tree.groupBy("count").agg(F.count("*").alias("rows")).toArrow().sort_by([("count", "descending")])
    fitting = sizes["count"].to_numpy()[np.cumsum(sizes["rows"].to_numpy()) <= most]
    rows = tree.where(F.col("count") >= int(fitting[-1])).toArrow() if len(fitting) else tree.limit(0).toArrow()
    order, starts = _groups(rows["key"].to_numpy())
    found, counts = rows["key"].to_numpy()[order[starts]], rows["count"].to_numpy()[order[starts]]
    sums = np.add.reduceat(rows["value"].to_numpy()[order], starts) if len(starts) else np.zeros(0)
    first = np.argsort(-counts, kind="stable")
    found, sums = found[first], sums[first]
    slots = 1 << (2 * most).bit_length()
    held, gains = np.arange(1, slots + 1), np.zeros(slots)  # no key belongs where its successor's place is
    place, first = np.unique(found & (slots - 1), return_index=True)
    held[place], gains[place] = found[first], sums[first]
    return held, gains


def tree_gains(numbered: DataFrame, tree: DataFrame, filters: list, common_ngrams: int, tables: WorkingTables) -> DataFrame:
    """``row``, ``gain``: what the tree adds to the base-10 logarithm of each text's probability."""
    buckets = _bucket_count(numbered)
    shared = numbered.sparkSession.sparkContext.broadcast(_common_slots(tree, common_ngrams))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, values = shared.value
        for batch in _slices(batches):
            words, rows = _keys(batch), batch.column("row").to_numpy()
            text = np.repeat(np.arange(len(rows)), batch.column("n_tokens").to_numpy())
            gains, places, others = np.zeros(len(rows)), [], []
            for at, keys in _seen(words, filters):
                slots = keys & (len(held) - 1)
                common = held[slots] == keys
                gains += np.bincount(text[at[common]], values[slots[common]], len(rows))
                places.append(at[~common])
                others.append(keys[~common])
            place, other = np.concatenate(places), np.concatenate(others)
            order = np.argsort(place, kind="stable")
            yield _dealt(other[order], buckets, rows=rows[text[place[order]]], keys=other[order], gains=None)
            yield _dealt(np.full(len(rows), rows[0]), buckets, rows=rows, keys=None, gains=gains)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= HELD_ROWS:
                yield dealt(held)
                held, rows = [], 0
        if held:
            yield dealt(held)

    def dealt(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        part = pa.Table.from_batches(held)
        keys = part["key"].to_numpy()
        return _dealt(keys, buckets, rows=None, keys=keys, gains=part["value"].to_numpy())

    def answer(bucket: pa.Table) -> pa.Table:
        asked, told = bucket.filter(pc.is_null(bucket["gains"])), bucket.filter(pc.is_null(bucket["rows"]))
        done = bucket.filter(pc.is_null(bucket["keys"]))
        rows, gains = [_unpacked(done["rows"])], [_unpacked(done["gains"], np.float64)]
        if told.num_rows and asked.num_rows:
            keys = _unpacked(told["keys"])
            order, starts = _groups(keys)
            values, keys = np.add.reduceat(_unpacked(told["gains"], np.float64)[order], starts), keys[order[starts]]
            wanted = _unpacked(asked["keys"])
            near = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[near] == wanted
            rows.append(_unpacked(asked["rows"])[found])
            gains.append(values[near[found]])
        row, place = np.unique(np.concatenate(rows), return_inverse=True)
        return pa.table({"row": row, "gain": np.bincount(place, np.concatenate(gains), len(row))})

    schema = "bucket int, rows binary, keys binary, gains binary"
    packed = numbered.select("row", "n_tokens", "words", "rare").mapInArrow(ask, schema).union(tree.select("key", "value").mapInArrow(tell, schema))
    steps = [f"gains_{part}" for part in range(LOOKUP_PARTS)]
    with few_texts_at_once(numbered.sparkSession):
        parts = [tables.stage(packed.where(F.col("bucket") % LOOKUP_PARTS == part).groupBy("bucket").applyInArrow(
            answer, "row long, gain double").groupBy("row").agg(F.sum("gain").alias("gain")), step) for part, step in enumerate(steps)]
    gains = parts[0]
    for part in parts[1:]:
        gains = gains.union(part)
    return tables.stage(gains.groupBy("row").agg(F.sum("gain").alias("gain")), "more_gains")


def score_texts(documents: DataFrame, learn: Column, common_words: int = 200_000, common_ngrams: int = 500_000,
                depth: int = 3) -> DataFrame:
    """Probabilities of the texts of ``documents`` (doc_id, text), learnt from the rows where ``learn`` holds.

    One row per document: ``doc_id``, ``learn``, ``n_tokens`` (words and one
    end), ``n_known`` (those seen in training), ``train_tokens``, and base-10
    logarithms of the text's probability by word frequency alone
    (``base_score``) and under the tree (``score``). Null texts are empty.
    ``common_words`` and ``common_ngrams`` are held by every task; they affect
    speed, not results.
    """
    spark = documents.sparkSession
    ship_library(spark)
    tables = WorkingTables(spark)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                            F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = tables.stage(count_words(rows.where("learn")), "word_counts")
    total, kinds = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (kinds + 1)
    top = counted.where("length(word) between 1 and 64").orderBy(F.desc("count"), "word").limit(common_words).toArrow()
    ends = counted.where("length(word) = 0").first()
    counts = np.concatenate(([ends["count"] if ends else 0], top["count"].to_numpy()))
    chances = (counts + 0.5) / scale
    with few_texts_at_once(spark):
        numbered = tables.stage(number_words(rows, top["word"].to_pylist()), "numbered_words")
    tree, filters = fit_tree(numbered, tables.stage(word_chances(counted, top["word"].to_pylist(), scale), "word_chances"), tables, depth)
    tables.drop("word_chances")
    shared = spark.sparkContext.broadcast((np.log10(chances), counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance, seen = shared.value
        base = np.append(chance, 0.0)  # the last one is for rare words
        known = np.append(seen > 0, False).astype(np.int64)
        for batch in _slices(batches):
            numbers = _flat(batch)
            starts = np.append(0, np.flatnonzero(numbers == END)[:-1] + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.add.reduceat(known[numbers], starts)), pa.array(np.add.reduceat(base[numbers], starts))],
                ["row", "doc_id", "learn", "n_tokens", "n_known", "base_score"])

    kind = dict(documents.dtypes)["doc_id"]
    scored = tables.stage(numbered.select("row", "doc_id", "learn", "n_tokens", "words").mapInArrow(
        score, f"row long, doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double"), "scored_texts")
    gained = tree_gains(numbered, tree, filters, common_ngrams, tables)
    for bits in filters:
        bits.destroy()
    tables.drop(*(tables.paths.keys() - {"word_counts", "numbered_words", "scored_texts", "more_gains"}))
    seen = F.coalesce("count", F.lit(0))
    rare = (
        numbered.select("row", F.explode("rare").alias("word")).join(counted, "word", "left").groupBy("row")
        .agg(F.sum(F.log10((seen + 0.5) / F.lit(scale))).alias("rare_score"), F.count_if(seen > 0).alias("rare_known"))
    )
    more = F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").join(gained, "row", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("base_score") + more + F.coalesce("gain", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document, learnt without the held-out fifth."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(documents, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
