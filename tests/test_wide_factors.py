"""Factorization at high ranks against NumPy, with rows whose cells are split into several runs."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import factorization as fz

FACTORS = "id bigint, features array<double>"


def factor_table(spark, vectors):
    return spark.createDataFrame([(i + 1, v.tolist()) for i, v in enumerate(vectors)], FACTORS)


@pytest.fixture(scope="module")
def ratings(spark):
    """A matrix of 30 x 200 whose first row is full, whose last has no cells, and its table of cells."""
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 10, (30, 200)) / 2 * (rng.random((30, 200)) < 0.2)
    matrix[0] = 1 + np.arange(200) % 5
    matrix[-1] = 0
    cells = [(int(i) + 1, int(j) + 1, float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    return matrix, spark.createDataFrame(cells, "row_id bigint, col_id bigint, value double").repartition(5)


def swept(matrix, p, q):
    """One sweep by the definition: every factor in turn, against what the others leave."""
    p = p.copy()
    for i, row in enumerate(matrix):
        own = row > 0
        for f in range(q.shape[1]):
            others = (np.delete(p[i], f) * np.delete(q[own], f, axis=1)).sum(axis=1)
            size = q[own, f] @ q[own, f]
            p[i, f] = q[own, f] @ (row[own] - others) / size if size else 0
    return p


def test_fits_of_rank_20_lower_their_error(spark, ratings):
    matrix, cells = ratings
    start = [factor_table(spark, np.random.default_rng(n).normal(size=(n, 20))) for n in matrix.shape]
    ridge = [error for _, error in fz.als_factorize(cells, 30, 200, 20, 2, init=tuple(start)).trace]
    assert ridge[1] < ridge[0] < np.sqrt(np.mean(matrix**2))
    descent = [error for _, error in fz.uv_factorize(cells, 30, 200, 20, 2).trace]
    assert descent[1] < descent[0]


def test_sums_of_an_empty_factor_table(spark):
    assert not fz._gram(spark.createDataFrame([], FACTORS), 30).any()
