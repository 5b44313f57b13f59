"""Whitening against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilecat.llm import whitening


def covariance(points):
    x = np.floor(np.array(points, float) * 1024).astype(np.int64) + 100_000
    centred = x - x.sum(0) / len(x)
    return x, centred, centred.T @ centred / len(x)


@pytest.mark.parametrize("length, wanted", [(3, 3), (64, 8), (250, 8)])
def test_solver_equals_dense_one(length, wanted):
    rng = np.random.default_rng(length)
    a = rng.normal(size=(4 * length, length))
    matrix = a.T @ a
    values, vectors = whitening.leading_pairs(lambda q: matrix @ q, length, wanted)
    dense, axes = np.linalg.eigh(matrix)
    assert np.allclose(values, dense[::-1][:wanted], rtol=1e-13)
    assert np.allclose(np.abs((axes[:, ::-1][:, :wanted] * vectors).sum(0)), 1, atol=1e-12)


def test_equal_and_vanishing_variances():
    matrix = np.diag([5.0, 5, 5, 2, 2, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0])
    values, vectors = whitening.leading_pairs(lambda q: matrix @ q, 16, 8)
    assert np.allclose(values, np.diag(matrix)[:8], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) / 10
    points[300:600] = points[0]  # a third of all rows are one vector
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, []),
           (1005, [1.0]), (1006, [1e300] * 12), (None, points[5].tolist()), (7, points[7].tolist())]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("Whitened", F.lit("old")).repartition(5)
    fitted, error = whitening.fit_whitening(df)
    kept = [*points, points[5], points[7]]
    x, centred, matrix = covariance(kept)
    values, axes = np.linalg.eigh(matrix)
    assert (fitted.n, fitted.sums) == (902, x.sum(0).tolist()) and error < 1e-12
    assert np.allclose(fitted.variances, values[::-1][:8], rtol=1e-12) and np.isclose(fitted.trace, np.trace(matrix))
    got = sorted(whitening.whiten(df, fitted).select("vec_id", "whitened", "deviation").collect(), key=lambda r: (r[0] is None, r[0] or 0))
    order = [*range(8), 7, *range(8, 900), 900]
    assert len(got) == 902
    w = np.abs(centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]))
    exact = [sum((902 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(0))) for row in x]
    for row, at in zip(got, order):
        assert np.allclose(np.abs(row.whitened), w[at], atol=1e-10) and row.deviation == exact[at]


def test_nothing_to_whiten(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(nothing) == (None, None) and whitening.whiten(nothing, None).count() == 0
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], nothing.schema)
    fitted, error = whitening.fit_whitening(same)
    assert error is None and [(r.whitened, r.deviation) for r in whitening.whiten(same, fitted).collect()] == [([], 0)] * 2
