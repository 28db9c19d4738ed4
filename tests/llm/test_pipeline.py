"""The corpus pipeline, stage by stage, on tables with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline
from scriptorium.llm.common import stored


def test_every_stage_keeps_the_document_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(150)
    docs = docs.union(docs.limit(3)).union(docs.selectExpr("doc_id", "null", "lang", "source", "n_chars").limit(2))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir), f"test-{name}")
    assert docs.count() > 0
    assert {"sequence", "doc_id"} <= set(docs.columns)
