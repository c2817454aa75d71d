"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages to the documents table, one after the other.  Each
stage works on all that the one before it kept; what it returns is written to the session's shared
folder and read again, so a lost executor never repeats earlier stages.  All stages but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_duplicates, packing, passages, repetition
from tessera.llm.stored import stored
from tessera.llm.tokens import read_model


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.judge_texts(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = near_duplicates.group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; ``n_chars`` follows the text."""
    left = passages.remove_repeated(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(docs, model)


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
