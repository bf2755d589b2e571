"""Quality rules, toxicity and the byte network: exact counts, held-out accuracy and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from vigil.llm import boosting, quality_cnn, quality_rules, toxicity
from vigil.llm.labels import held_out, training_rows
from vigil.llm.quality_rules import statistics

ODD = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "same line\nsame line\n\n \nsame line ",
       "é #ü | <x> $$ é", "word " * 30_000, "\x1c\x85 not spaces"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(1, "", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def plain_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_a_plain_reading(spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect()]
    for text in [*texts, *ODD]:
        assert tuple(statistics((text or "").encode())[0]) == plain_statistics(text or "")


def learnt(scored, labels, label):
    """(right share, share of label 1 found) on the held-out fold."""
    rows = scored.filter(held_out(scored.doc_id)).join(labels, "doc_id").select("hit", label).toPandas().dropna()
    return (rows.hit == rows[label]).mean(), rows[rows[label] == 1].hit.mean()


def test_held_out_accuracy(tables):
    docs, labels = tables
    judged = quality_rules.judge(docs, quality_rules.fit(docs, labels))
    right, kept = learnt(judged.selectExpr("doc_id", "int(quality >= 0.5) hit"), labels, "quality")
    assert right > 0.97 and kept > 0.98
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    right, found = learnt(scored.selectExpr("doc_id", "predicted hit"), labels, "toxic")
    assert right > 0.96 and found > 0.7
    scored = quality_cnn.score(docs, quality_cnn.fit(docs, labels))
    right, kept = learnt(scored.selectExpr("doc_id", "predicted hit"), labels, "quality")
    assert right > 0.94 and kept > 0.98


def test_training_rows_leave_out_the_held_out_fold(tables):
    docs, labels = tables
    rows = training_rows(docs, labels, "toxic", 500)
    assert rows.count() == 500
    assert rows.filter(held_out(rows.doc_id)).count() == 0


def test_odd_rows_and_clashing_columns(odd, tables):
    empty_labels = tables[1].limit(0)
    for scored in (toxicity.score(odd, toxicity.fit(odd, empty_labels)),
                   quality_cnn.score(odd, quality_cnn.fit(odd, empty_labels))):
        rows = scored.collect()
        assert len(rows) == len(ODD) + 2
        assert all(0 <= r.score <= 1 for r in rows)
        assert dict(scored.dtypes)["score"] == "double"
    judged = quality_rules.judge(odd, quality_rules.fit(odd, empty_labels))
    assert {r.doc_id for r in judged.filter("not base_failed").collect()} == set()
    nothing = odd.limit(0)
    assert toxicity.score(nothing, toxicity.fit(nothing, empty_labels)).count() == 0


def test_monotone_features_never_raise_the_score():
    random = np.random.default_rng(1)
    rows = random.random((600, 2))
    labels = ((rows[:, 0] + random.normal(0, 0.4, 600)) > 0.5).astype(float)
    trees = boosting.train(rows, labels, monotone=[1, -1], trees=30)
    grid = np.linspace(0, 1, 50)
    for other in (0.1, 0.5, 0.9):
        assert (np.diff(trees.scores(np.stack([grid, np.full(50, other)], 1))) >= -1e-12).all()
        assert (np.diff(trees.scores(np.stack([np.full(50, other), grid], 1))) <= 1e-12).all()
    assert trees.scores(np.array([[0.95, 0.5]])) > 0.8 > 0.2 > trees.scores(np.array([[0.05, 0.5]]))


def test_trees_as_sql_equal_the_node_arrays(spark):
    random = np.random.default_rng(2)
    rows = random.random((300, 3)).round(2)
    trees = boosting.train(rows, (rows[:, 0] > rows[:, 1]).astype(float), trees=10)
    table = spark.createDataFrame(rows.tolist(), "a double, b double, c double")
    got = table.select(trees.margin_column([table.a, table.b, table.c]).alias("m")).toPandas()["m"]
    assert np.allclose(got, trees.margins(rows))


def test_chunks_cover_every_byte():
    for length in (6, 7, 100, 195, 196, 5_000):
        starts = quality_cnn.chunks(b"x" * length)
        seen = np.zeros(length, bool)
        for k in range(quality_cnn.WIDTH):
            seen[starts.ravel() + k] = True
        assert seen.all()
