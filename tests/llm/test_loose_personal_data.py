"""Personal data in loose writing, learned from strictly written data alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.llm import pii

#: All addresses and numbers are made up for the test.
LOOSE = {
    "write to jane.roe [at] mail3.example [dot] com today": "write to [EMAIL] today",
    "the host 10[.]20[.]30[.]40 was seen": "the host [IP] was seen",
    "ring 1 (555) 123-4567 at noon": "ring [PHONE] at noon",
    "paid with 4111.1111.1111.1111 then": "paid with [CARD] then",
    "order 4111.1111.1111.1112 then": "order 4111.1111.1111.1112 then",
    "lunch @ 12.30 with 196 126 122 140 people": "lunch @ 12.30 with 196 126 122 140 people",
}


def test_loose_forms_are_found(spark, data_root):
    """Loosely written data that is common in the corpus must not count as evidence against itself."""
    corpus = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    common = [(10**9 + k, text) for k, text in enumerate(list(LOOSE) * 50)]
    detector = pii.fit(corpus.union(spark.createDataFrame(common, corpus.schema)))
    docs = spark.createDataFrame(list(enumerate(LOOSE)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.redact(docs, detector).collect()}
    assert [clean[k] for k in range(len(LOOSE))] == list(LOOSE.values())


def test_no_filter_searches_texts_for_strict_formats(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame([(1, "write to jane.roe@mail3.example"), (2, None), (3, "")], "doc_id long, text string")
    examples = pii.examples(docs, "text")
    filters = [line for line in examples._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter" in line]
    assert filters and not [line for line in filters if "regexp_extract_all" in line]
    assert {r.label for r in examples.collect()} == {1.0}


@pytest.mark.parametrize("ids", ["long", "string"])
@pytest.mark.parametrize("count", [0, 1, 7, 100])
def test_first_documents_by_hash(spark, ids, count):
    """Repeated ids count once and bring all their rows; rows without an id are left out, but take a place."""
    rows = [(k % 20 if k % 9 else None, f"text {k}") for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(ids))
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    found = pii.first_by_hash(docs, count)
    assert sorted(r.text for r in found.collect()) == sorted(r.text for r in docs.join(chosen, "doc_id").collect())
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert pii.first_by_hash(docs.limit(0), count).count() == 0


def test_texts_worth_a_search(spark):
    worth = ["lunch @ noon", "a [at] b", "a (at] b", "((at)", "1.2.3.4", "in 1984", "[1] (2) 3-4", "1 2 3x 1 2 3 4", "é 12 [34"]
    others = ["", None, "at", "(at", "at]", "[ at ]", "1 2 3", "1,234", "12:34", "[(.-)]"]
    texts = spark.createDataFrame([(text,) for text in worth + others], "text string")
    assert [r.text for r in texts.filter(F.col("text").rlike(pii.LOOSE_HINT)).collect()] == worth
