"""Every pipeline stage leaves columns alone that have the names of its own helper columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ("score", "predicted", "fingerprint", "text_hash", "kept_id", "kept_hash", "leak_id", "leak_hash", "items",
         "n_hit", "spans", "strict_spans", "candidates", "content", "row", "others", "target", "copies", "taken",
         "source_size", "plan_source", "rank", "cut", "chance")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_foreign_columns(spark, data_root, name, stage):
    tables_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumns({c: F.lit("own") for c in NAMES})
    kept = stage(spark, docs, tables_dir)
    assert set(docs.columns) <= set(kept.columns)
    values = kept.select(F.array(*NAMES).alias("values")).distinct().collect()
    assert [set(r["values"]) for r in values] == [{"own"}]
