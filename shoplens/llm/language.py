"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over characters within
words. Its tables are arrays sorted by n-gram hash: one row per n-gram or
context, one column per language. A text is given the language under which its
letters take the fewest bits each, and is rejected when even those are more than
real texts of that language take.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.staging import kept_by_worker, read_corpus
from shoplens.session import ship_library

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Words whose costs a worker remembers before it starts afresh.
REMEMBERED = 200_000
TEXTS_AT_ONCE = 500
RESULT = "language string, confidence double, bits double, accepted boolean"


def letters_of(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case. Signs such as ½ and ² are no letters."""
    found = LETTERS.findall(text.lower())
    if found and not "".join(found).isalpha():
        found = "".join([c if c.isalpha() else " " for c in " ".join(found)]).split()
    return found


def ngrams(words: list[str], order: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of all n-grams and of their contexts, for n = 1..order, and where each word starts.

    Words are padded so that every letter and the word's end is predicted once.
    """
    pad = "\0" * (order - 1)
    codes = np.frombuffer((pad + (" " + pad).join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    predicted = np.flatnonzero(codes)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    grams, contexts = [], []
    context = np.full(len(predicted), 7, np.uint64)
    for n in range(1, order + 1):
        contexts.append(context)
        grams.append(_mixed(context ^ (codes[predicted] * np.uint64(0x9E3779B97F4A7C15))))
        if n < order:
            context = _mixed(context * np.uint64(31) + codes[predicted - n] + np.uint64(n))
    return grams, contexts, starts


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@dataclass
class Level:
    """One order's tables: discounted shares by n-gram, back-off weights by context."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def _rows(keys: np.ndarray, table: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], table[at], missing)


def _kneser_ney(words: list[str], counts: np.ndarray, order: int) -> list[tuple]:
    """For each order: n-grams, their shares, contexts, their back-off weights."""
    grams, contexts, starts = ngrams(words, order)
    weight = np.repeat(counts, np.diff(np.append(starts, len(grams[0]))))
    levels = []
    for n in range(order):
        if n == order - 1:
            keys, first, place = np.unique(grams[n], return_index=True, return_inverse=True)
            seen = np.bincount(place, weight)
        else:  # lower orders count the distinct n-grams that continue them
            longer = np.unique(grams[n + 1], return_index=True)[1]
            keys, first, place = np.unique(grams[n][longer], return_index=True, return_inverse=True)
            first, seen = longer[first], np.bincount(place).astype(float)
        once, twice = (seen == 1).sum(), (seen == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        heads, head = np.unique(contexts[n][first], return_inverse=True)
        total = np.bincount(head, seen)
        kinds = np.bincount(head)
        levels.append((keys, np.maximum(seen - discount, 0) / total[head], heads, discount * kinds / total))
    return levels


class LanguageModels:
    """Models of several languages side by side."""

    def __init__(self, words: dict[str, tuple[list[str], np.ndarray]], order: int = 4):
        self.order, self.languages = order, sorted(words)
        fitted = [_kneser_ney(*words[language], order) for language in self.languages]
        self.levels = [Level(*self._merged([f[n][:2] for f in fitted], 0.0), *self._merged([f[n][2:] for f in fitted], 1.0))
                       for n in range(order if fitted else 0)]
        self.alphabet = len({c for known, _ in words.values() for word in known for c in word}) + 1
        self.limits = np.full(len(self.languages), np.inf)

    @staticmethod
    def _merged(tables: list[tuple], missing: float) -> tuple[np.ndarray, np.ndarray]:
        keys = np.unique(np.concatenate([t[0] for t in tables]))
        rows = np.full((len(keys), len(tables)), missing)
        for i, (own, values) in enumerate(tables):
            rows[np.searchsorted(keys, own), i] = values
        return keys, rows

    def costs(self, words: list[str]) -> np.ndarray:
        """Bits of each word under each language, and in the last column its letters."""
        grams, contexts, starts = ngrams(words, self.order)
        chance = np.full((len(grams[0]), len(self.languages)), 1 / (self.alphabet + 1000))
        for level, gram, context in zip(self.levels, grams, contexts):
            chance = _rows(level.grams, level.shares, gram, 0.0) + _rows(level.contexts, level.backoffs, context, 1.0) * chance
        sizes = np.diff(np.append(starts, len(chance)))
        return np.column_stack([np.add.reduceat(-np.log2(chance), starts), sizes])


class WordCosts(dict):
    """Numbers words as they come up and keeps their costs."""

    def __init__(self, models: LanguageModels):
        self.models, self.new = models, []
        self.table = np.zeros((0, len(models.languages) + 1))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def totals(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """For each text its bits under each language, and its letters; None if it has none."""
        numbers = [list(map(self.__getitem__, letters_of(text))) if text else [] for text in texts]
        if self.new:
            if len(self) > len(self.table):
                table = np.zeros((2 * len(self), self.table.shape[1]))
                table[: len(self.table)] = self.table
                self.table = table
            self.table[len(self) - len(self.new) : len(self)] = self.models.costs(self.new)
            self.new = []
        return [self.table[own].sum(axis=0) if own else None for own in numbers]


def identify(texts: list[str | None], costs: WordCosts) -> list[tuple]:
    """(language, confidence, bits per letter, accepted) of each text."""
    models, rows = costs.models, []
    for total in costs.totals(texts):
        if total is None or not models.languages:
            rows.append((UNKNOWN, 0.0, None, False))
            continue
        size = total[-1]
        bits = total[:-1] / size
        best = int(bits.argmin())
        # The evidence of long texts is damped: their letters are far from independent.
        odds = np.exp2(-(bits - bits[best]) * min(size, 200.0) / 4)
        rows.append((models.languages[best], float(1 / odds.sum()), float(bits[best]), bool(bits[best] <= models.limits[best])))
    return rows


def _identifier(spark: SparkSession, models: LanguageModels):
    ship_library(spark)
    shared, key = spark.sparkContext.broadcast(models), uuid.uuid4().hex

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        costs = kept_by_worker(key, lambda: WordCosts(shared.value))
        for batch in texts:
            rows, batch = [], list(batch)
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                if len(costs) > REMEMBERED:
                    costs.clear()
                rows += identify(batch[start : start + TEXTS_AT_ONCE], costs)
            yield pd.DataFrame(rows, columns=["language", "confidence", "bits", "accepted"])

    return F.pandas_udf(run, RESULT)


def fit_languages(labelled: DataFrame, per_language: int = 400, order: int = 4, slack: float = 2.0) -> LanguageModels:
    """Character models from labelled texts (``text``, ``lang``).

    Learns from a fixed sample of at most ``per_language`` different texts for each
    language, chosen by hash; a quarter of them is kept out of the models and sets
    the limit for acceptance: ``slack`` times the most bits per letter that a text
    of the language took. Rows without text or language are not used; without any
    others no text is ever given a language.
    """
    spark = labelled.sparkSession
    usable = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("pick"))
    # Copies of a text share its hash and take one place; only hashes are shuffled to choose.
    picked = (
        usable.select("lang", "pick").distinct()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("pick")))
        .where(F.col("place") <= per_language)
    )
    sample = (
        usable.join(F.broadcast(picked), ["lang", "pick"]).groupBy("lang", "place").agg(F.min("text").alias("text"))
        .orderBy("lang", "place").collect()
    )
    counts: dict[str, Counter] = {}
    for row in sample:
        if row["place"] % 4 or row["place"] < 4:
            counts.setdefault(row["lang"], Counter()).update(letters_of(row["text"]))
    models = LanguageModels({
        lang: (list(words), np.fromiter(words.values(), float, len(words))) for lang, words in counts.items() if words}, order)
    costs, most = WordCosts(models), {}
    for row in sample:
        if row["place"] % 4 == 0:
            language, _, bits, _ = identify([row["text"]], costs)[0]
            if language == row["lang"]:
                most[language] = max(most.get(language, 0.0), bits)
    models.limits = np.array([slack * most.get(language, np.inf) for language in models.languages])
    return models


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """``documents`` with a struct column ``identified``: ``language``, ``confidence`` (0 to 1), ``bits`` per letter, ``accepted``.

    An input column of that name is replaced. A text that is null or has no letter is ``und`` with confidence 0 and is not accepted.
    """
    return documents.withColumn("identified", _identifier(documents.sparkSession, models)("text"))


def fold(folds: int) -> Column:
    """A document's fold from its id alone; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt without the held-out fold."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    models = fit_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), models).select(
        "doc_id", held_out.alias("held_out"), F.col("identified.language").alias("lang_pred"),
        F.col("identified.confidence").alias("score"), "identified.bits", "identified.accepted")
