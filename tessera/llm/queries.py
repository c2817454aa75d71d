"""Ready-made jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator of this package to a whole table and reduces its output to one small
row per document, page or piece: counts, and digests of the texts or ids.  Vocabulary files come
from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (alignment, byte_bpe, near_duplicates, packing, passages, repetition, search,
                         shards, token_files, toxicity, vector_codes, warc)
from tessera.llm.stored import stored
from tessera.llm.tokens import read_model
from tessera.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _model(name: str) -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded with the byte-level ranks and decoded again: the number of ids and
    the digests of the ids and of the decoded bytes."""
    ranks = _model("byte_bpe_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents")
    both = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("both"))
    return both.select("doc_id", F.expr("bigint(octet_length(both.ids) div 4)").alias("n_tokens"),
                       F.sha2("both.ids", 256).alias("ids_sha256"),
                       F.sha2("both.decoded", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdicts of each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = repetition.judge_texts(docs)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "repeated_words",
                         "longest_repeat")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), _model("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, of 64 shards."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars")
    return shards.place(docs, ["doc_id"], [f"shard-{n:02}" for n in range(64)])


def _number_in(record_id: str) -> Column:
    return F.substring_index(record_id, ":", -1).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written as web archives, repeated payloads as revisits, and read back."""
    warc.register(spark)
    pages = warc.mark_repeats(_table(spark, tables_dir, "pages"), "page_id", F.col("html"))
    page = "urn:page:"
    folder = scratch_path(spark, "archives")
    (pages.select(F.concat(F.lit(page), "page_id").alias("record_id"),
                  F.col("url").alias("target_uri"), "payload",
                  F.concat(F.lit(page), "repeats").alias("refers_to"))
     .write.format("warc").mode("append").save(folder))
    records = spark.read.format("warc").load(folder)
    return records.select(
        _number_in("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", _number_in("refers_to").alias("refers_to"))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.group_near_duplicates(_table(spark, tables_dir, "documents"))


def trimmed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without passages of earlier documents: word counts and the digest of the words
    that are left."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    left = passages.remove_repeated(docs)
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    words = F.regexp_replace(text, "[ \\t-\\r]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ids of each document lie in the token files of the whole table, read back."""
    files = token_files.write(_table(spark, tables_dir, "documents"), scratch_path(spark, "tokens"),
                              _model("byte_bpe_50k.json"))
    return token_files.read(files).select(
        F.col("id").alias("doc_id"), "start",
        F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by BM25 among all documents for each document whose id is divisible by
    50."""
    docs = _table(spark, tables_dir, "documents")
    return search.search(docs, docs.where("doc_id % 50 = 0"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors and those of their labels."""
    codes, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary belong together in each document."""
    aligned = alignment.align_texts(_table(spark, tables_dir, "documents"),
                                    _model("byte_bpe_50k.json"), _model("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"),
                          "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic.  A quarter of the labels, by a checksum of the key, is held out
    for judging the scores."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = toxicity.fit_tagger(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.tag_texts(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_passages")
