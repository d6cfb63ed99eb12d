"""From raw documents to training input: keep good, distinct, uncontaminated texts and encode them.

Each stage is a function of ``(spark, docs, folder)`` that works on what the stage before it has
kept; ``folder`` holds the tables of labels and benchmark items. All but the last return the
columns of documents. Rows are told apart by id and text together, so that missing and repeated
ids are filtered like all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm import decontamination, exact_dedup, pieces, quality, queries, simhash
from parcelmart.session import new_run_token, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = quality.scorer(spark, queries.quality_weights(docs, labels))
    return docs.where(score(F.col("text")) >= 0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whole or edited."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every remaining document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(docs.select("doc_id", "text"), model).select("doc_id", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written before the next stage reads it."""
    docs, run_folder = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus", new_run_token())
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{run_folder}/{k}")
        docs = spark.read.parquet(path)
    return docs
