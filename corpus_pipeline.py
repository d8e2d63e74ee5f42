"""A training corpus from raw documents, in stages that each write a table.

The stages keep the columns of ``documents``; the last one returns the encoded
corpus. A stage reads only what the stage before it wrote, so a failed run can
go on from the last complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import find_benchmark_text
from shoplens.llm.language import fit_languages, identify_languages
from shoplens.llm.personal_data import mask_personal_data
from shoplens.llm.similarity_join import link_similar
from shoplens.llm.staging import read_corpus, staged
from shoplens.llm.subwords import encode_texts


def _packed(docs: DataFrame) -> DataFrame:
    """Documents as one column, with the text beside it, so that no result can take the name of an input column."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters or unlike any language go."""
    return identify_languages(_packed(docs), fit_languages(docs)).where("identified.accepted").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows repeated in full count once."""
    plain = [name for name, kind in docs.dtypes if "map<" not in kind]
    keyed = docs.withColumn("_row_key", F.xxhash64(*plain))
    groups = link_similar(keyed, "_row_key", words=5, percent=80)
    kept = groups.where("_row_key = component_id").select("_row_key").distinct()
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that repeat benchmark items."""
    found = find_benchmark_text(_packed(docs), read_corpus(spark, data_dir, "benchmark"))
    return found.where(~F.col("overlap.contaminated")).select("document.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    masked = mask_personal_data(_packed(docs))
    return masked.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword ids of every document, with sampled segmentations."""
    return encode_texts(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_private_data),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
