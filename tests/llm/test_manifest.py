"""The manifest's trees and proofs against a plain implementation. All records are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(record):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in record])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        first = i // 16 * 16
        found.append(("".join(level[first:i]), "".join(level[i + 1 : first + 16])))
        i //= 16
    return found


def test_addresses_put_every_subtree_in_one_stretch():
    for levels in range(1, 5):
        at = {(d, i): manifest.address(d, i, levels) for d in range(levels) for i in range(16**d)}
        assert sorted(at.values()) == list(range(len(at)))
    below = [manifest.address(d, 3 * 16 ** (d - 2) + i, 4) for d in (2, 3) for i in range(16 ** (d - 2))]
    assert max(below) - min(below) == len(below) - 1


def test_proofs_equal_a_plain_tree(spark):
    records = [(i, "large", "en", i, f"Text {i}") for i in range(4500)]
    records += [(9000 + i, f"s{i:02}", None, None, None) for i in range(18)]
    records += [(20_000 + i, None, "de", 1, "É" * i) for i in range(17)]
    records += [(30_000, "Ünique", "", 0, ""), (None, "nulls", None, None, "x"), (1, "nulls", "en", 5, "A" * 300_000)]
    table = spark.createDataFrame(records, SCHEMA).repartition(5).withColumn("group", F.lit("clash")).withColumn(
        "now", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {(r["source"], r["doc_id"]): r for r in manifest.prove_records(table, found={"text": "now"}).join(
        spark.createDataFrame([(leaf(r), r[1]) for r in records], "leaf string, source string"), "leaf").collect()}
    groups = defaultdict(list)
    for record in records:
        groups[record[1]].append(record)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0]))
        trees[name] = tree([leaf(r) for r in groups[name]])
    top = tree([trees[name][-1][0] for name in names])
    assert len(got) == len(records)
    for j, name in enumerate(names):
        for i, record in enumerate(groups[name]):
            row, path = got[name, record[0]], siblings(trees[name], i) + siblings(top, j)
            assert [tuple(step) for step in row["proof"]] == path
            assert (row["leaf"], row["subroot"], row["root"]) == (trees[name][0][i], trees[name][-1][0], top[-1][0])
            changed = record[0] is not None and record[0] % 7 == 0 and (record[4] or "").lower() != (record[4] or "")
            assert row["verified"] is not changed


def test_repeated_rows_and_small_tables(spark):
    same = spark.createDataFrame([(1, "a", "en", 1, "x")] * 40, SCHEMA)
    rows = manifest.prove_records(same).collect()
    assert len(rows) == 40 and all(r["verified"] for r in rows) and len({tuple(map(tuple, r["proof"])) for r in rows}) > 1
    one = manifest.prove_records(same.limit(1)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert manifest.prove_records(same.limit(0)).count() == 0
    with pytest.raises(Exception, match="missing"):
        manifest.prove_records(same, fields=["missing"])
