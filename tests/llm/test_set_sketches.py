"""Near-duplicate groups from set sketches against all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from shoplens.llm import set_sketches
from shoplens.llm.set_sketches import merge, plausible, registers


def shingle_set(text, size):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x20\x09-\x0d]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, size, percent):
    sets, group = [shingle_set(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "One", "two words", "same text here again", "same text here again", "word " * 30_000]
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 8, 40, 200]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 18))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append("  ".join(copy[rng.randint(0, 2) :]))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = set_sketches.group_near_duplicates(table, words=size, percent=percent).collect()
    want = plain_groups(texts, size, percent)
    assert sorted(tuple(r)[:3] for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert len({g for *_, g in want}) < len(texts) - 30


def test_null_ids_repeats_and_empty_tables(spark):
    table = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (7, "A b c d"), (None, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in set_sketches.group_near_duplicates(table).collect())
    assert got == [(0, 0), (0, 4), (4, 4), (4, 4), (7, 4)]
    assert set_sketches.group_near_duplicates(table.limit(0)).count() == 0


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(7)
    hashes = rng.integers(0, 1 << 64, 5000, np.uint64)
    assert (merge(registers(hashes[:3000]), registers(hashes[2000:])) == registers(hashes)).all()
    agree, kept = [], []
    for shared, only in ((900, 50), (600, 200)):
        for _ in range(40):
            hashes = rng.integers(0, 1 << 64, shared + 2 * only, np.uint64)
            pair = [registers(part)[None] for part in (hashes[:-only], np.concatenate((hashes[:shared], hashes[-only:])))]
            sizes = np.array([float(shared + only)])
            agree.append((pair[0] == pair[1]).mean() - shared / (shared + 2 * only))
            kept.append(bool(plausible(*pair, sizes, sizes, 0.85)[0]))
    assert abs(np.mean(agree)) < 0.01
    assert all(kept[:40]) and not any(kept[40:])
