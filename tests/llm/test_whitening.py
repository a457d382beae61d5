"""Whitened embeddings against NumPy on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.helpers import saved
from tremor.llm import eigen, whitening

ROWS = "vec_id long, embedding array<float>, n int, label int"


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 0]), np.ones((6, 6)), np.zeros((4, 4)), np.array([[2.5]]),
    np.array([[2.0, 1], [1, 2]]), np.kron(np.eye(3), [[2.0, 1], [1, 2]]),
    np.cov(np.random.default_rng(2).normal(size=(40, 300))) * 1e6])
def test_leading_eigenvectors(matrix):
    values, vectors = eigen.leading(matrix, 6)
    expected = np.linalg.eigvalsh(matrix)[::-1][:6]
    scale = max(np.abs(expected).max(), 1)
    assert np.allclose(values, expected, atol=1e-12 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * scale)


def test_whitening_against_numpy(spark, scratch_dir):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 3).astype("float32").tolist()
    good += [good[0], [1.0, 2.0]]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5]
    rows = [(i if i else None, v, 7, None) for i, v in enumerate(good + odd)]
    folder = saved(spark.createDataFrame(rows, ROWS).repartition(5), scratch_dir, "embeddings")
    got = whitening.whitened_embeddings(spark, folder).toPandas()
    x = np.array([v + [0.0] * (5 - len(v)) for v in good], "float32").astype(float)
    x = np.floor(64 * x).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 5 * n and (got.n == n).all() and (got.identity_error < 1e-9).all()
    for i in (0, 5, n - 1):
        mine = got[got.vec_id.isna() if i == 0 else got.vec_id == i].sort_values("component")
        assert (mine.deviation == ((n * x[i] - sums) ** 2).sum()).all()
        z = (x[i] - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])
        assert np.allclose(np.abs(mine.whitened), np.abs(z), atol=1e-9)
        assert np.allclose(mine.explained, values[::-1] / values.sum())


def test_deviation_stays_exact():
    large = np.array([[1 << 30, 0], [0, 0]])
    assert whitening.deviations(large, large.sum(0), 2) == [1 << 60, 1 << 60]
    beyond = np.array([[1 << 40, 0], [0, 0]])
    assert whitening.deviations(beyond, beyond.sum(0), 2) == [None, None]


@pytest.mark.parametrize("rows", [[], [(1, None, 0, 0)], [(1, [], 0, 0)],
                                  [(1, [1.0, 2.0], 0, 0), (2, [1.0, 2.0], 0, 0)]])
def test_tables_without_variance(spark, scratch_dir, rows):
    folder = saved(spark.createDataFrame(rows, ROWS), scratch_dir, "embeddings")
    assert whitening.whitened_embeddings(spark, folder).count() == 0
