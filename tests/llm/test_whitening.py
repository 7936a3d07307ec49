"""Eigenpairs against a dense solver, whitened rows against a plain computation."""

import numpy as np
import pytest

from haulgeo.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whiten


def symmetric(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.r_[np.ones(10), 7, 7, 7, 9], np.r_[1e9, 1e9 - 1e-3, 5, 4, 3, 0, 0, 0], [3.0], [2.0, 2.0], np.zeros(5), 1e6 + 1e-4 * np.arange(12),
])
def test_eigenpairs(values):
    values = np.array(values, float)
    matrix = symmetric(values, 1)
    matrix = (matrix + matrix.T) / 2
    got, vectors = leading_eigenpairs(matrix, 8)
    scale = max(np.abs(values).max(), 1e-300)
    assert np.allclose(got, np.sort(values)[::-1][:8], rtol=0, atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-9)
    assert np.abs(matrix @ vectors.T - vectors.T * got).max(initial=0) <= 1e-12 * scale
    shifted = tridiagonal(matrix)
    for shift in (-1.0, scale * 0.5, scale * 2):
        if np.abs(values - shift).min() > 1e-9 * scale:
            assert count_above(*shifted, shift) == (values > shift).sum()


def test_rows_against_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    data = (rng.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(i, x.tolist(), "a") for i, x in enumerate(data)]
    odd = [(900, None, "a"), (901, [], "a"), (902, [float("nan")] * 12, "a"), (903, [None] + [0.5] * 11, "a"), (904, [float("inf")] * 12, "a"), (905, [1.0], "a"), (None, data[0].tolist(), "a")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string")
    got = whiten(vectors).toPandas().sort_values("vec_id", na_position="last")
    assert len(got) == 301 and got.n.eq(301).all()
    x = np.floor(1024 * np.vstack([data, data[:1]]).astype(float)).astype(int) + 100_000
    assert got.deviation.tolist() == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 301)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert np.allclose(np.abs(np.vstack(got.whitened)), np.abs(want), atol=1e-8)
    assert np.allclose(np.vstack(got.explained)[0], values[::-1][:8] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_degenerate_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [(2, 0, [None, None], [None, None], None)] * 2
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0]) for i in range(4)], schema)).collect()
    assert all(r["whitened"][0] is not None and r["whitened"][1] is None for r in line)
    far = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 0.1])], schema)).collect()
    assert all(r["deviation"] is None for r in far if r["vec_id"] < 3)
