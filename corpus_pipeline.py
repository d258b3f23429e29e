"""Preparation of a training corpus: rules, deduplication, mixing and tokens, stage by stage.

Every stage takes what the one before it kept, written as a Parquet table, so a lost executor
costs no more than the stage at work.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import (byte_pairs, components, near_duplicates, quality_rules, repeated_passages,
                          source_mixing)
from churnkit.llm.expressions import unused_name
from churnkit.session import work_dir


def _recounted(docs: DataFrame) -> DataFrame:
    """Character counts that follow the changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.apply_quality_rules(docs).where("kept").select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id in every class of near-duplicates.

    Rows are told apart by a hash of id and text, so rows that repeat an id or have none take
    part like all others, and of equal rows one stays.
    """
    row = unused_name(docs, "row_hash")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    classes = near_duplicates.near_duplicate_classes(rows, row).distinct()
    kept = rows.select(row, "doc_id").join(classes, row).groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("first")).select(f"first.{row}")
    return components.texts_of(rows, kept, row).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds already."""
    return _recounted(repeated_passages.remove_passages(docs, repeated_passages.repeated_passages(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _recounted(source_mixing.mix_documents(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a flag that they decode to the text again."""
    both = byte_pairs.encode_and_decode(docs, byte_pairs.read_definition())
    return both.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_class),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("byte-pair tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's table stays in a new folder of its run."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
