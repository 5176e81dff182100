"""Low-rank factorization of sparse rating matrices.

A matrix is a table of cells ``(row_id, col_id, value)`` plus a shape ``(n_rows, n_cols)``; ids
run from 1. Factors are tables ``(id, features array<double>)``, one per side; an id missing
from a factor table has the zero vector. Two fits are offered and they minimize different
losses:

* ridge ALS treats every missing cell as an observed 0 and penalizes ``lambda * n_cols * |p|^2``
  for rows and ``lambda * n_rows * |q|^2`` for columns;
* UV decomposition fits observed positive cells only, without penalty, moving one coordinate
  at a time (cyclic coordinate descent).

Both fits keep only rank-sized state on the driver (Gram matrices and their inverses) and do
the per-row work as joins and grouped sums. Each iteration's factors are checkpointed so that
the plan stays flat over many iterations and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.wide_factors import coordinate_rows, gram_matrix, ridge_rows
from quarry.session import cut_lineage, tidy

WIDE = 12  # ranks from here on are summed in arrays instead of one column for each sum
ROW, COL, VALUE = "row_id", "col_id", "value"


class Fit(NamedTuple):
    """Result of a factorization: both factor tables and the error after each iteration."""

    rows: DataFrame
    cols: DataFrame
    trace: list[tuple[int, float | None]]

    def trace_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.trace, "iteration int, rmse double")


def latest_cells(events: DataFrame, row: str, col: str, value: str, order: list[str]) -> DataFrame:
    """One cell per (row, col): the value of the event latest by ``order``; null values skipped.

    Identical repeated events carry the same order key, so either copy gives the same value.
    """
    key = F.struct(*[F.col(c) for c in order])
    return (
        events.where(F.col(value).isNotNull())
        .groupBy(F.col(row).alias(ROW), F.col(col).alias(COL))
        .agg(F.max_by(F.col(value).cast("double"), key).alias(VALUE))
    )


def rating_matrix(cells: DataFrame, n_rows: int, n_cols: int) -> DataFrame:
    """Cells inside the shape; ids below 1 are an error, ids beyond the shape are dropped."""
    checked = cells.where(
        F.when(
            (F.col(ROW) < 1) | (F.col(COL) < 1), F.raise_error(F.lit("rating id below 1"))
        ).otherwise(F.lit(True))
    )
    return checked.where((F.col(ROW) <= n_rows) & (F.col(COL) <= n_cols)).select(ROW, COL, VALUE)


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select(F.col(COL).alias(ROW), F.col(ROW).alias(COL), VALUE)


def constant_factors(spark: SparkSession, n_ids: int, rank: int, value: float = 1.0) -> DataFrame:
    """Factors with every entry equal to ``value`` for ids 1..n_ids."""
    return spark.range(1, n_ids + 1).select(
        F.col("id"), F.array_repeat(F.lit(float(value)), rank).alias("features")
    )


def dense_factors(factors: DataFrame, n_ids: int, rank: int) -> DataFrame:
    """The factor table for every id 1..n_ids, zero vectors where an id is missing."""
    spark = factors.sparkSession
    zeros = F.array_repeat(F.lit(0.0), rank)
    return (
        spark.range(1, n_ids + 1)
        .join(factors.select("id", F.col("features").alias("_f")), "id", "left")
        .select("id", F.coalesce("_f", zeros).alias("features"))
    )


def _gram(factors: DataFrame, rank: int) -> np.ndarray:
    """``sum_j q_j q_j^T`` over a factor table, as a rank x rank array on the driver."""
    if rank >= WIDE:
        return gram_matrix(factors, rank)
    sums = [
        F.sum(F.col("features")[f] * F.col("features")[g]).alias(f"g{f}_{g}")
        for f in range(rank)
        for g in range(f, rank)
    ]
    row = factors.agg(*sums).first()
    gram = np.zeros((rank, rank))
    for f in range(rank):
        for g in range(f, rank):
            gram[f, g] = gram[g, f] = row[f"g{f}_{g}"] or 0.0
    return gram


def _right_hand_sides(cells: DataFrame, fixed: DataFrame, rank: int) -> DataFrame:
    """``b_i = sum_j M_ij q_j`` for every row with cells, as columns ``b0 .. b{rank-1}``."""
    q = fixed.select(F.col("id").alias(COL), "features")
    return (
        cells.join(q, COL)
        .groupBy(ROW)
        .agg(*[F.sum(F.col(VALUE) * F.col("features")[f]).alias(f"b{f}") for f in range(rank)])
    )


def ridge_step(
    cells: DataFrame, fixed: DataFrame, n_fixed: int, rank: int, reg: float = 0.01
) -> DataFrame:
    """Solve every row's vector against fixed column factors, missing cells counted as zeros.

    ``p_i = (Q'Q + reg * n_fixed * I)^-1 Q' M_i``. The matrix is the same for every row, so it
    is formed by one aggregation and inverted once on the driver (rank x rank); each row then
    needs only its sparse right-hand side. Rows without cells get zero vectors (omitted).
    """
    a = _gram(fixed, rank) + reg * n_fixed * np.eye(rank)
    if rank >= WIDE:
        return ridge_rows(cells, fixed, a)
    inv = np.linalg.inv(a)
    rhs = _right_hand_sides(cells, fixed, rank)
    features = F.array(
        *[
            reduce(
                lambda x, y: x + y,
                [F.lit(float(inv[f, g])) * F.col(f"b{g}") for g in range(rank)],
            )
            for f in range(rank)
        ]
    )
    return rhs.select(F.col(ROW).alias("id"), features.alias("features"))


def _scalar_half_step(cells: DataFrame, fixed: DataFrame | None, n_fixed: int, rank: int, reg: float):
    """One half-step of ALS from the all-ones start, where every vector has equal entries.

    With ``q_j = (v_j, ..., v_j)`` the ridge solution is ``p_i = (u_i, ..., u_i)`` with
    ``u_i = sum_j M_ij v_j / (rank * sum_j v_j^2 + reg * n_fixed)``. ``fixed`` holds
    ``(id, v)``; ``None`` means every ``v_j`` is 1.
    """
    if fixed is None:
        sum_sq = float(n_fixed)
        num = cells.groupBy(ROW).agg(F.sum(VALUE).alias("_num"))
    else:
        sum_sq = fixed.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0
        num = (
            cells.join(fixed.select(F.col("id").alias(COL), "v"), COL)
            .groupBy(ROW)
            .agg(F.sum(F.col(VALUE) * F.col("v")).alias("_num"))
        )
    denom = rank * sum_sq + reg * n_fixed
    return num.select(F.col(ROW).alias("id"), (F.col("_num") / F.lit(denom)).alias("v"))


def _scalar_sse(cells: DataFrame, p: DataFrame, q: DataFrame, rank: int) -> float:
    """Sum of squared errors over every cell of the matrix for the model ``rank * u_i * v_j``."""
    joined = cells.join(p.select(F.col("id").alias(ROW), F.col("v").alias("u")), ROW, "left").join(
        q.select(F.col("id").alias(COL), "v"), COL, "left"
    )
    pred = F.lit(float(rank)) * F.coalesce("u", F.lit(0.0)) * F.coalesce("v", F.lit(0.0))
    obs = joined.agg(
        F.sum(F.col(VALUE) * F.col(VALUE)).alias("ss"), F.sum(F.col(VALUE) * pred).alias("sp")
    ).first()
    pp = p.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0
    qq = q.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0
    # sum over all cells of pred^2 = rank^2 * (sum u^2) * (sum v^2)
    return (obs["ss"] or 0.0) - 2.0 * (obs["sp"] or 0.0) + rank * rank * pp * qq


@tidy
def als_ones(
    cells: DataFrame,
    n_rows: int,
    n_cols: int,
    rank: int,
    iterations: int,
    reg: float = 0.01,
    on_iteration=None,
    start: tuple[int, DataFrame, DataFrame] | None = None,
) -> Fit:
    """Ridge ALS over the zero-filled matrix from all-ones factors.

    From that start every factor vector keeps equal entries, so the fit is carried as one scalar
    per id and the result does not depend on the summation order of a general solver. The error
    is measured over all ``n_rows * n_cols`` cells without forming them.
    ``on_iteration(i, p, q, rmse)`` is called after each iteration (for saving progress);
    ``start = (i, p, q)`` resumes after iteration ``i`` from scalar tables ``(id, v)``.
    """
    cells = cut_lineage(cells.select(ROW, COL, VALUE))
    cols_first = transpose(cells)
    first, p, q = (0, None, None) if start is None else start
    trace = []
    for it in range(first + 1, iterations + 1):
        p = cut_lineage(_scalar_half_step(cells, q, n_cols, rank, reg))
        q = cut_lineage(_scalar_half_step(cols_first, p, n_rows, rank, reg))
        sse = _scalar_sse(cells, p, q, rank)
        rmse = float(np.sqrt(max(sse, 0.0) / (n_rows * n_cols)))
        trace.append((it, rmse))
        if on_iteration is not None:
            on_iteration(it, p, q, rmse)
    spark = cells.sparkSession
    if p is None:
        p_tab = constant_factors(spark, n_rows, rank)
        q_tab = constant_factors(spark, n_cols, rank)
    else:
        p_tab = dense_factors(p.select("id", F.array_repeat("v", rank).alias("features")), n_rows, rank)
        q_tab = dense_factors(q.select("id", F.array_repeat("v", rank).alias("features")), n_cols, rank)
    return Fit(p_tab, q_tab, trace)


def dense_sse(cells: DataFrame, rows: DataFrame, cols: DataFrame, rank: int) -> float:
    """Squared error over every cell of the matrix, missing cells counted as zeros.

    ``sum (M - PQ')^2 = sum_obs M^2 - 2 sum_obs M * pred + sum_{f,g} (P'P)_{fg} (Q'Q)_{fg}``,
    so no cell outside the sparse table is ever formed.
    """
    pred = predict_cells(cells, rows, cols, rank)
    obs = pred.agg(
        F.sum(F.col(VALUE) * F.col(VALUE)).alias("ss"),
        F.sum(F.col(VALUE) * F.col("prediction")).alias("sp"),
    ).first()
    cross = float(np.sum(_gram(rows, rank) * _gram(cols, rank)))
    return (obs["ss"] or 0.0) - 2.0 * (obs["sp"] or 0.0) + cross


def dense_rmse(cells: DataFrame, rows: DataFrame, cols: DataFrame, n_rows: int, n_cols: int, rank: int) -> float:
    """RMSE over all ``n_rows * n_cols`` cells, missing cells counted as zeros."""
    sse = dense_sse(cells, rows, cols, rank)
    return float(np.sqrt(max(sse, 0.0) / (n_rows * n_cols)))


@tidy
def als_factorize(
    cells: DataFrame,
    n_rows: int,
    n_cols: int,
    rank: int,
    iterations: int,
    reg: float = 0.01,
    init: tuple[DataFrame, DataFrame] | None = None,
) -> Fit:
    """Ridge ALS; ``init=None`` starts from all ones, else from the given (rows, cols) factors."""
    if init is None:
        return als_ones(cells, n_rows, n_cols, rank, iterations, reg)
    cells = cut_lineage(cells.select(ROW, COL, VALUE))
    cols_first = transpose(cells)
    p, q = init
    q = cut_lineage(q.select("id", "features"))
    trace = []
    for it in range(1, iterations + 1):
        p = cut_lineage(ridge_step(cells, q, n_cols, rank, reg))
        q = cut_lineage(ridge_step(cols_first, p, n_rows, rank, reg))
        trace.append((it, dense_rmse(cells, p, q, n_rows, n_cols, rank)))
    return Fit(dense_factors(p, n_rows, rank), dense_factors(q, n_cols, rank), trace)


def coordinate_step(cells: DataFrame, current: DataFrame | None, fixed: DataFrame, rank: int) -> DataFrame:
    """One cyclic coordinate-descent sweep over every row against fixed column factors.

    For each row and ``f = 0 .. rank-1`` in order,
    ``p[f] = (b[f] - sum_{g != f} G[f,g] p[g]) / G[f,f]`` with ``G = sum_j q_j q_j'`` and
    ``b = sum_j M_ij q_j`` over the row's cells, using the coordinates already updated; a zero
    denominator gives 0. ``current`` holds the rows' vectors before the sweep (``None`` means
    all ones). Rows without cells are omitted: their vectors are zero.
    """
    if rank >= WIDE:
        return coordinate_rows(cells, current, fixed, rank)
    q = fixed.select(F.col("id").alias(COL), "features")
    sums = [F.sum(F.col(VALUE) * F.col("features")[f]).alias(f"b{f}") for f in range(rank)]
    sums += [
        F.sum(F.col("features")[f] * F.col("features")[g]).alias(f"g{f}_{g}")
        for f in range(rank)
        for g in range(f, rank)
    ]
    stats = cells.join(q, COL).groupBy(ROW).agg(*sums)
    if current is None:
        stats = stats.withColumn("_cur", F.array_repeat(F.lit(1.0), rank))
    else:
        cur = current.select(F.col("id").alias(ROW), F.col("features").alias("_cur"))
        stats = stats.join(cur, ROW, "left").withColumn(
            "_cur", F.coalesce("_cur", F.array_repeat(F.lit(0.0), rank))
        )

    def gram(f: int, g: int) -> Column:
        return F.col(f"g{min(f, g)}_{max(f, g)}")

    for f in range(rank):
        others = [gram(f, g) * (F.col(f"p{g}") if g < f else F.col("_cur")[g]) for g in range(rank) if g != f]
        num = F.col(f"b{f}") - reduce(lambda x, y: x + y, others) if others else F.col(f"b{f}")
        stats = stats.withColumn(
            f"p{f}", F.coalesce(F.try_divide(num, gram(f, f)), F.lit(0.0))
        )
    return stats.select(
        F.col(ROW).alias("id"), F.array(*[F.col(f"p{f}") for f in range(rank)]).alias("features")
    )


def observed_error(cells: DataFrame, rows: DataFrame, cols: DataFrame, rank: int) -> DataFrame:
    """``(n_cells, rmse)`` over the positive cells; rmse is null without any."""
    pos = cells.where(F.col(VALUE) > 0)
    pred = predict_cells(pos, rows, cols, rank)
    err = pred.select(((F.col(VALUE) - F.col("prediction")) ** 2).alias("_e2"))
    return err.agg(
        F.count(F.lit(1)).alias("n_cells"), F.sqrt(F.avg("_e2")).alias("rmse")
    )


@tidy
def uv_factorize(
    cells: DataFrame, n_rows: int, n_cols: int, rank: int, iterations: int
) -> Fit:
    """UV decomposition of the positive cells by cyclic coordinate descent from all ones.

    Each iteration sweeps all rows against the current column factors, then all columns against
    the new row factors. Rows are independent within a sweep, so they run in parallel.
    """
    pos = cut_lineage(cells.where(F.col(VALUE) > 0).select(ROW, COL, VALUE))
    pos_t = transpose(pos)
    spark = pos.sparkSession
    p = None
    q = cut_lineage(constant_factors(spark, n_cols, rank))
    q_current = None
    trace = []
    for it in range(1, iterations + 1):
        p = cut_lineage(coordinate_step(pos, p, q, rank))
        q = cut_lineage(coordinate_step(pos_t, q_current, p, rank))
        q_current = q
        trace.append((it, observed_error(pos, p, q, rank).first()["rmse"]))
    return Fit(dense_factors(p, n_rows, rank), dense_factors(q, n_cols, rank), trace)


def predict_cells(pairs: DataFrame, rows: DataFrame, cols: DataFrame, rank: int) -> DataFrame:
    """Add ``prediction = p_i . q_j`` to every row of ``pairs`` (row_id, col_id); missing factors are zeros."""
    p = rows.select(F.col("id").alias(ROW), F.col("features").alias("_p"))
    q = cols.select(F.col("id").alias(COL), F.col("features").alias("_q"))
    joined = pairs.join(p, ROW, "left").join(q, COL, "left")
    zeros = F.array_repeat(F.lit(0.0), rank)
    dot = reduce(
        lambda x, y: x + y,
        [F.coalesce("_p", zeros)[f] * F.coalesce("_q", zeros)[f] for f in range(rank)],
    )
    return joined.select(*pairs.columns, dot.alias("prediction"))
