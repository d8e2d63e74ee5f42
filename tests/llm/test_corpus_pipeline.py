"""All stages of the corpus pipeline on a small table. Texts and addresses are made up for the tests."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

ENGLISH = "the cat dog house river stone walks sleeps under over green small old table window morning and with from".split()
FRENCH = "le chat chien maison rivière pierre marche dort sous sur vert petit vieux table fenêtre matin et avec depuis".split()


def test_stages_keep_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    item = prose(ENGLISH, 20)
    copied = prose(ENGLISH, 60)
    rows = [(i, prose(ENGLISH, 40), "en") for i in range(40)] + [(100 + i, prose(FRENCH, 40), "fr") for i in range(40)]
    rows += [(200, None, "en"), (201, "", None), (202, "½ ² 123", "en"), (203, "ᚠᚢᚦ ᚨᚱᚲ ᚷᚹᚺ " * 20, None), (204, copied, "en"), (205, copied, "en"),
             (205, copied, "en"), (206, copied + " end", None), (207, item + " " + prose(ENGLISH, 10), "en"),
             (208, prose(ENGLISH, 30) + " write to someone@example.org", "en"), (None, prose(ENGLISH, 50), "en"), (209, "the cat and the dog " * 3000, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashes = ["identified", "overlap", "personal", "document", "_packed"]
    table.select("*", *[F.lit(name + "!").alias(name) for name in clashes], F.create_map(F.lit("a"), "doc_id").alias("extra")).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("b1", item), (None, None), ("b2", "")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept, columns = [], docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append([r["doc_id"] for r in docs.collect()])
        if name != "subword encoding":
            assert docs.columns == columns
            assert all(r[c] == c + "!" for r in docs.select(*clashes).collect() for c in clashes)
    plain = {*range(40), *range(100, 140), 208, None, 209}
    assert {200, 201, 202, 203}.isdisjoint(kept[0]) and plain | {204, 205, 206, 207} == set(kept[0]) and kept[0].count(205) == 2
    assert len(kept[1]) == len(plain) + 2 and len({204, 205, 206} & set(kept[1])) == 1
    assert set(kept[1]) - set(kept[2]) == {207} and kept[2:] == [kept[2]] * 3 or sorted(map(str, kept[3])) == sorted(map(str, kept[4]))
    masked = spark.read.parquet(str(tmp_path / "personal data")).where("doc_id = 208").first()["text"]
    assert masked.endswith("write to [EMAIL]")
    assert docs.where("decoded").count() == len(kept[4])
