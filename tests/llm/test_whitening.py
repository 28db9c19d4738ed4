"""Whitened embeddings against a direct decomposition of their covariance, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from scriptorium.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, key int"


def _matrix(vectors):
    return np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(object) + 100_000


@pytest.mark.parametrize("size,n", [(1, 20), (5, 300), (40, 400), (12, 6)])
def test_updates_keep_the_scatter_matrix(size, n):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(size=(n, size)) * rng.random(size) * 1000)
    x[n // 2:n // 2 + 3] = x[0]
    one, two = whitening.Spectrum(size), whitening.Spectrum(size)
    for i, row in enumerate(x):
        (one if i % 3 else two).add(row)
    one.merge(two)
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert np.allclose(one.vectors * one.values @ one.vectors.T, scatter, atol=1e-11 * np.trace(scatter))
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(size), atol=1e-12)


def test_components_equal_a_direct_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) / 5).astype(np.float32).tolist()
    # Repeated rows and keys stay; unusable vectors go.
    good = [(None if i % 50 == 0 else i, v, "x", 1) for i, v in enumerate(vectors + vectors[:5])]
    bad = [(10_000, None, "x", 1), (10_001, [1.0] * 11 + [None], "x", 1), (10_002, [float("nan")] * 12, "x", 1),
           (10_003, [float("-inf")] + [0.0] * 11, "x", 1), (10_004, [], "x", 1)]
    rows = whitening.whiten(spark.createDataFrame(good + bad, SCHEMA).repartition(19)).toPandas()
    x = _matrix([r[1] for r in good])
    n = len(x)
    exact = x * n - x.sum(0)
    centred = exact.astype(float) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    expected = centred @ basis[:, :8] / np.sqrt(values[:8])
    assert len(rows) == 8 * n and set(rows.n) == {n} and rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9
    deviation = dict(zip([r[0] for r in good], (exact ** 2).sum(1)))
    known = rows[rows.key.notna() & (rows.key > 5)]
    assert all(deviation[k] == d for k, d in zip(known.key, known.deviation))
    for i in range(8):
        own = known[known.component == i + 1].set_index("key")
        assert np.allclose(own.explained, values[i] / values.sum(), rtol=1e-9)
        found = np.array([own.whitened[r[0]] for r in good[6:900] if r[0] is not None])
        wanted = np.array([e for r, e in zip(good[6:900], expected[6:900, i]) if r[0] is not None])
        assert min(np.abs(found - wanted).max(), np.abs(found + wanted).max()) < 1e-9


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25], None, None) for i in range(4)], SCHEMA)
    rows = whitening.whiten(same).collect()
    assert len(rows) == 8 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in rows)
    line = spark.createDataFrame([(i, [float(i), 1.0], None, None) for i in range(5)], SCHEMA)
    assert {r.component: r.explained for r in whitening.whiten(line).collect()} == pytest.approx({1: 1, 2: 0})
    assert whitening.whiten(same.limit(0)).count() == 0


def test_sums_of_squares_beyond_64_bits():
    exact = np.array([[3 * 10**9, 1], [2 * 10**9, 1]], np.int64)
    assert whitening._squares(exact) == [9 * 10**18 + 1, 4 * 10**18 + 1]
    assert whitening._squares(exact * 2) == [None, None]
