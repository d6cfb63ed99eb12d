"""Corpus queries: each applies one operator, with its production settings, to a whole table.

Every function takes ``(spark, folder)``, where the folder holds the corpus tables as Parquet.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm import (
    chat, decontamination, exact_dedup, licenses, pieces, quality, sharding, simhash, token_counts,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which document of the same text stays, and how many share the text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).drop("rows")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into eight shards of nearly equal byte sizes and list what each shard holds."""
    return sharding.byte_balanced_shards(_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (four-word shingles, four bits)."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(_table(spark, folder, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def quality_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the quality classifier, learned from the labelled documents not held out."""
    known = labels.where(~quality.held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.train(docs, known)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 0.3 or more counts as good. One document in five is held out
    of training, so that accuracy can be measured on it."""
    docs = _table(spark, folder, "documents")
    score = quality.scorer(spark, quality_weights(docs, _table(spark, folder, "labels")))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited, with the share of its words found."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences found in every document."""
    return licenses.scan(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: number and checksum of its pieces, whether the decoded
    text is the given one, and that text's length and checksum."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
        F.length("decoded").cast("long").alias("decoded_chars"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once from the view of each participant, with training masks."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"), speaker_col="role")
