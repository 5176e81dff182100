"""Whitening by the leading principal components, found by the Jacobi-Davidson method.

The covariance matrix is never formed. A search space is held on the driver, as small as the
vectors are wide, and the table is only read for products of the covariance with a few directions
at once: centred vectors are projected and summed where they lie. Every round takes the best
components within the space (Rayleigh-Ritz), locks those whose residual is down to the precision of
doubles, and widens the space by a correction for each of the others. The correction equation is
projected away from all components found and solved by MINRES, for all directions side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sums import summed_array
from quarry.session import cut_lineage, tidy

WHITENED = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)
PRECISION = 1e-13  # of residuals, relative to the largest eigenvalue
Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Directions that ``new`` adds to the orthonormal columns of ``basis``."""
    lengths = np.linalg.norm(new, axis=0)
    new = new[:, lengths > 0] / lengths[lengths > 0]
    for _ in range(2):  # the second pass removes what rounding left
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def minres(product: Product, right: np.ndarray, steps: int, tolerance: float = 1e-3) -> np.ndarray:
    """Columns ``x`` that make ``product(x) - right`` small, after at most ``steps`` products.

    ``product`` is symmetric and takes every column by an equation of its own.
    """
    size = np.linalg.norm(right, axis=0)
    old, new, beta = np.zeros_like(right), right / np.where(size > 0, size, 1), size
    found, way, way_before = (np.zeros_like(right) for _ in range(3))
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    left, beta_before = size.copy(), np.zeros_like(size)
    live = size > 0
    for _ in range(steps):
        image = product(new)
        alpha = (new * image).sum(axis=0)
        image = image - alpha * new - beta_before * old
        beta = np.linalg.norm(image, axis=0)
        # Plane rotations keep the tridiagonal matrix of the Krylov space triangular.
        far, near = sin_before * beta_before, cos_before * beta_before
        upper, diagonal = cos * near + sin * alpha, cos * alpha - sin * near
        length = np.hypot(diagonal, beta)
        live &= length > 1e-14 * np.abs(alpha).max(initial=0)
        length = np.where(live, length, 1)
        cos_before, sin_before, cos, sin = cos, sin, diagonal / length, beta / length
        way_before, way = way, (new - upper * way - far * way_before) / length
        found += np.where(live, cos * left * way, 0)
        left = left * -sin
        live &= np.abs(left) > tolerance * size
        old, new, beta_before = new, image / np.where(beta > 0, beta, 1), beta
        if not live.any():
            break
    return found


def leading_components(
    product: Product, width: int, count: int, rounds: int = 100, steps: int = 8
) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and their unit eigenvectors (columns), by Jacobi-Davidson.

    ``product`` multiplies columns by a symmetric ``width`` by ``width`` matrix without negative
    eigenvalues.
    """
    count = min(count, width)
    start = np.random.default_rng(0).normal(size=(width, min(width, count + 8)))
    basis = orthonormal(start, np.zeros((width, 0)))
    images = product(basis)
    for _ in range(rounds):
        values, inner = np.linalg.eigh(basis.T @ images)
        order = values.argsort()[::-1]
        values, inner = values[order], inner[:, order]
        vectors, residuals = basis @ inner[:, :count], images @ inner[:, :count]
        residuals = residuals - vectors * values[:count]
        scale = max(values[0], np.finfo(float).tiny)
        unsettled = np.linalg.norm(residuals, axis=0) > PRECISION * scale
        if not unsettled.any() or basis.shape[1] == width:
            return values[:count], vectors
        if basis.shape[1] > max(4 * count, 64):
            keep = inner[:, : 2 * count]
            basis, images = basis @ keep, images @ keep

        def away(columns: np.ndarray) -> np.ndarray:
            return columns - vectors @ (vectors.T @ columns)

        shifts = values[:count][unsettled]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = away(columns)
            return away(product(columns) - columns * shifts)

        corrections = minres(projected, -away(residuals[:, unsettled]), steps)
        new = orthonormal(np.hstack([corrections, residuals[:, unsettled]]), basis)
        new = new[:, : width - basis.shape[1]]
        if not new.shape[1]:
            return values[:count], vectors
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError(f"no {count} components to the precision of doubles within {rounds} rounds")


@tidy
def whitened_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project all rows of ``vectors`` (``vec_id``, ``vector array<long>``) on their principal components.

    Vectors hold whole numbers, such as scaled embeddings, so means and deviations are exact. Rows
    whose vector is null, empty or has a null are dropped; all others must be equally long. The
    covariance is that of all remaining rows, repeated ones included.

    Returns a row per vector and component, numbered from 1 by falling variance: ``vec_id``;
    ``component``; ``n``, the number of vectors; ``deviation decimal(38,0)``, the exact sum of
    ``(n * x - sum)^2`` over dimensions; ``whitened``, the centred vector along the component in units
    of its standard deviation; ``explained``, the component's share of the variance; and
    ``identity_error``, the largest difference between the covariance of all ``whitened`` and the
    identity. There are at most ``components``, and none without variance: equal vectors give no rows.
    """
    spark = vectors.sparkSession
    whole = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = cut_lineage(vectors.where(whole).select("vec_id", "vector"))
    # One row per dimension.
    sums = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("total"), F.count(F.lit(1)).alias("n")
    ).orderBy("at").collect()
    if len({row.n for row in sums}) > 1:
        raise ValueError("vectors differ in length")
    if not sums:
        return spark.createDataFrame([], WHITENED)
    n, width = sums[0].n, len(sums)
    totals = F.lit(np.array([row.total for row in sums], np.int64))

    def square(x: Column) -> Column:
        return x.cast("decimal(19,0)") * x.cast("decimal(19,0)")

    away = rows.select("vec_id", F.zip_with("vector", totals, lambda x, total: x * n - total).alias("away"))
    deviation = F.aggregate("away", F.lit(0).cast("decimal(38,0)"), lambda s, x: (s + square(x)).cast("decimal(38,0)"))
    centred = cut_lineage(
        away.select("vec_id", deviation.alias("deviation"), F.transform("away", lambda x: x / F.lit(float(n))).alias("x"))
    )

    def product(columns: np.ndarray) -> np.ndarray:
        return summed_array(centred.select("x"), lambda x: x.T @ (x @ columns), columns.shape) / n

    values, axes = leading_components(product, width, components)
    varied = values > 1e-12 * values[0]
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return spark.createDataFrame([], WHITENED)

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(list(np.vstack(x) @ axes / np.sqrt(values)) if len(x) else [])

    placed = cut_lineage(centred.select("vec_id", "deviation", project("x").alias("whitened")))

    def moments(w: np.ndarray) -> np.ndarray:
        return np.vstack([w.T @ w, w.sum(axis=0)])

    seen = summed_array(placed.select("whitened"), moments, (len(values) + 1, len(values))) / n
    error = np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(len(values))).max()
    variance = summed_array(centred.select("x"), lambda x: (x**2).sum(), (1,))[0] / n
    return placed.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(values / variance), F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
