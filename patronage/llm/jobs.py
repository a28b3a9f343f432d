"""The operators applied to the tables of a corpus folder.

Every function takes a session and a folder with ``documents.parquet`` and,
where named, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, reads its
whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patronage.llm import (byte_bpe, chat_template, contamination, divergence, html_text, language, line_dedup,
                           nearest, near_duplicates, periodic_runs, quality, repeats, reply_trees, secret_scan)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier line has, exactly or nearly."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Size and hash of each document without the 50-byte strings of earlier documents."""
    return repeats.drop_repeated_bytes(_table(spark, folder, "documents"), length=50, keep_text=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two of three folds; the third is held out."""
    docs = _table(spark, folder, "documents")
    found = language.predict_language(docs, _fold(3) != 1)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of three of four folds."""
    docs = _table(spark, folder, "documents")
    model = quality.learn_quality(docs, _table(spark, folder, "labels").where(_fold(4) != 2))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others, in units of 1/256 per component."""
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(usable).select(
        "vec_id", values.alias("vector"), (F.col("vec_id") % 50 == 0).alias("is_query"))
    return nearest.top_products(vectors, k=5)


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and hashes of each document under a byte-level vocabulary.

    ``ranks_path`` defaults to the 50,000-token vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(_table(spark, folder, "documents"), path, keep_ids=False)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each web page."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "tagged")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it they have."""
    return contamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number, longest one and digest of each document's periodic runs, and a digest of its text without repetitions.

    ``docs`` has ``doc_id`` and ``text``. The columns of the longest run (the
    first and then the shorter period among equals) are null without one.
    """
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Size and digests of every conversation as chat training text, read back from that text.

    ``conversations`` has ``conv_id, turn, role, text``; each turn answers the
    one before it. Rows without a turn number come first.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 62))
    earlier = Window.partitionBy("tree_id").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    messages = conversations.select(F.col("conv_id").alias("tree_id"), turn.alias("message_id"), "role", "text").withColumn(
        "parent_id", F.max("message_id").over(earlier)).withColumn("score", F.lit(0.0))
    chats = chat_template.read_conversations(chat_template.format_conversations(reply_trees.branch_turns(messages)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def source_word_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Distances in word use between the sources of each language, and the words that mark each source."""
    return divergence.source_divergence(_table(spark, folder, "documents"))
