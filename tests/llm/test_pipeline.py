"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.columns == docs.columns
        assert kept.join(docs, "doc_id", "left_anti").count() == 0 < kept.count()
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == docs.count()


def test_without_labels_of_both_kinds_no_document_is_rejected(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    for name, rows in (("none", labels.limit(0)), ("good", labels.where("quality = 1"))):
        rows.write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path / name)).count() == docs.count()
