"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes a session, the documents that the stage before kept, and the
folder with the other tables (``labels``, ``benchmark``), and returns the
documents it keeps with the columns of ``documents``; the last returns token
ids. ``run`` writes every stage's result as Parquet and reads it back, so a lost
executor costs at most the stage it was working on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from patronage.llm import byte_bpe, contamination, line_dedup, near_duplicates, quality
from patronage.session import stage_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier scores 0.7 or more; all, if the labels don't show good and bad texts."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if not model.slope:
        return docs
    return quality.score_quality(docs, model, "_quality").where("_quality >= 0.7").drop("_quality")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen earlier. A document that loses all its words goes; ``n_chars`` is brought up to date."""
    found = line_dedup.drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\t-\r]")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return found.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    rest = near_duplicates.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with hashes of the ids and of what they decode to."""
    return byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
