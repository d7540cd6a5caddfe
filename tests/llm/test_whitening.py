"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from marshcount.llm import whitening as W


@pytest.mark.parametrize("kind", ["even", "repeated", "flat", "steep", "line"])
def test_leading_eigenpairs_equal_a_full_decomposition(kind):
    x = np.random.default_rng(4).standard_normal((900, 1 if kind == "line" else 30))
    if kind == "repeated":
        x[:, 1] = x[:, 0]
    elif kind == "flat":
        x = x[:, :3] @ np.random.default_rng(5).standard_normal((3, 30))
    elif kind == "steep":
        x *= 0.3 ** np.arange(30)
    matrix = np.atleast_2d(np.cov(x.T))
    low, high, count = W.leading_interval(matrix, min(6, len(matrix)))
    values, vectors = W.eigenpairs_between(matrix, low, high, count)
    every = np.linalg.eigvalsh(matrix)[::-1]
    assert count == (every > low).sum() >= min(6, len(matrix))
    assert np.allclose(values, every[:count], rtol=0, atol=1e-13 * every[0])
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * every[0])


def test_inertia_counts_eigenvalues():
    matrix = np.diag([1.0, 2.0, 2.0, 5.0])
    assert [W.eigenvalues_above(matrix, s) for s in (0, 1.5, 3, 6)] == [4, 3, 1, 0]


def _table(spark, vectors):
    rows = [(i, v, 1.0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")


def test_whitened_rows_are_uncorrelated_and_odd_vectors_stay_out(spark):
    rng = np.random.default_rng(6)
    good = (rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5))).astype(np.float32).tolist()
    odd = [None, [], [1.0, 2.0], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf"), 0.0, 0.0, 0.0, 0.0], [3e38] * 5]
    table = _table(spark, good + odd).repartition(7)
    model = W.fit_whitening(table, components=3)
    rows = {r.id: r for r in W.whiten(table, model).collect()}
    assert sorted(rows) == list(range(300)) and model.count == 300 and model.identity_error < 1e-10
    grid = [[int(np.floor(1024 * x)) + 100_000 for x in v] for v in good]
    sums = [sum(c) for c in zip(*grid)]
    assert all(rows[i].deviation == sum((300 * x - s) ** 2 for x, s in zip(v, sums)) for i, v in enumerate(grid))
    white = np.array([rows[i].whitened for i in range(300)])
    assert np.allclose(white.T @ white / 300, np.eye(3), atol=1e-9) and np.allclose(white.mean(axis=0), 0, atol=1e-9)


def test_nothing_to_whiten(spark):
    assert W.fit_whitening(_table(spark, [None, []])) is None
    assert W.fit_whitening(_table(spark, [[1.0, 2.0]] * 4)) is None
