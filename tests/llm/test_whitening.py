"""Whitening against a plain eigenvalue decomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vigil.llm import whitening
from vigil.llm.queries import whitened_embeddings

SPECTRA = {
    "even": np.linspace(2, 1, 40),
    "nine powers of ten": np.logspace(3, -6, 40),
    "ties at the last wanted": np.repeat([5.0, 1.0], 20),
    "all equal": np.ones(12),
    "rank three": np.append([3.0, 2.0, 1.0], np.zeros(30)),
    "nothing": np.zeros(5),
    "single": np.array([2.0]),
    "narrow gap": np.append(np.linspace(2, 1, 16), np.linspace(0.9999, 0.5, 24)),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_contour_integration_finds_the_leading_eigenpairs(name):
    spectrum = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    low, high, inside = whitening.interval(matrix, 16)
    values, vectors = whitening.feast(matrix, low, high, inside)
    assert inside == len(values) >= min(16, len(spectrum))
    reach = max(spectrum.max(), 1e-300)
    assert np.allclose(values, spectrum[:inside], atol=1e-13 * reach)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * reach)
    assert np.allclose(vectors.T @ vectors, np.eye(inside), atol=1e-13)


def test_inertia_counts_eigenvalues():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for shift in (*((values[1:] + values[:-1]) / 2), values[0] - 1, values[-1] + 1, 0.0):
        assert whitening.count_above(*whitening.tridiagonal(matrix), shift) == (values > shift).sum()


ODD = [None, [], [1.0, None, 2.0], [math.nan, 1.0, 1.0], [math.inf, 0.0, 0.0], [1.0, 2.0]]


def test_rows_stay_and_odd_vectors_get_null(spark):
    vectors = np.random.default_rng(3).standard_normal((50, 3)) @ np.diag([3, 2, 1]) + 7
    rows = [(k, v.tolist(), "kept") for k, v in enumerate([*vectors, vectors[0], vectors[0]])]
    rows += [(100 + k, v, "kept") for k, v in enumerate(ODD)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>, Whitened string")
    model = whitening.fit(table, components=2)
    found = whitening.whiten(table, model)
    assert found.columns == ["id", "embedding", "whitened"]
    whitened = {r.id: r.whitened for r in found.collect()}
    assert all(whitened[100 + k] is None for k in range(len(ODD)))
    values, basis = np.linalg.eigh(np.cov(vectors.T, bias=True))
    want = (vectors - vectors.mean(axis=0)) @ basis[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs([whitened[k] for k in range(50)]), np.abs(want))
    assert whitened[0] == whitened[50] == whitened[51]
    assert model.count == 50 and model.identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]] * 3])
def test_without_variance_there_are_no_components(spark, rows):
    table = spark.createDataFrame([(r,) for r in rows], "embedding array<double>")
    assert all(r.whitened in (None, []) for r in whitening.whiten(table, whitening.fit(table)).collect())


def test_whitened_embeddings_of_odd_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    steps = {r.vec_id: [math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in table
             if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)}
    fitted = np.array(list({tuple(x) for x in steps.values()}))
    n, sums = len(fitted), fitted.sum(axis=0).tolist()
    values, basis = np.linalg.eigh(np.cov(fitted.T, bias=True))
    found = whitened_embeddings(spark, f"{data_root}/odd").collect()
    assert len(found) == 16 * len(steps)
    for r in found:
        x = steps[r.vec_id]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        want = (np.array(x) - fitted.mean(axis=0)) @ basis[:, -r.component] / values[-r.component] ** 0.5
        assert math.isclose(abs(r.whitened), abs(want), rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-10
