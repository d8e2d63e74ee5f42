"""Run detection against a plain search. All texts are made up for the tests."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import periodic_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            start, stop = i, end + period
            known = any(period % q == 0 and a <= start and stop <= a + length for a, length, q in found)
            if end > i and stop - start >= max(6, 4 * period) and not known:
                found.append((start, stop - start, period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    words, kinds = [], rng.choice([1, 2, 3, 5, 50])
    while len(words) < rng.randint(0, 120):
        phrase = [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        words += (phrase * rng.randint(1, 9))[: rng.randint(1, 60)]
        if rng.random() < 0.3:
            start = rng.randrange(len(words))
            words += words[start : start + 40]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 6))]
        want, begin = [], 0
        for text in texts:
            want += [[begin + a, begin + a + length, q] for a, length, q in plain_runs(text)]
            begin += len(text)
        assert periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.array(list(map(len, texts)))).tolist() == want


def test_texts_lose_repeats_only(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "same same", "word " * 400_000 + "end", "é b " * 7, "same same"]
    texts += [" \x0b".join("w%d" % w for w in repetitive_words(rng)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(table).withColumn(
        "best", periodic_runs.strongest("runs")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 400_000, 1)] if i == 5 else plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == runs
        dropped = {k for a, length, q in runs for k in range(a + q, a + length)}
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (got[i]["best"] and tuple(got[i]["best"])) == best
    assert periodic_runs.collapse_runs(table.limit(0)).count() == 0
