"""Factorization jobs over product ratings (``ratings``, ``catalog``) and rating files."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import factorization as fz
from quarry.operators.recommend import prediction_ranks, top_predictions
from quarry.operators.similarity import similar_columns
from quarry.sources.rating_files import accept_ratings, file_cells
from quarry.sources.sinks import write_rmse_trace
from quarry.sources.tables import read_table
from quarry.sources.text import read_delivered_files, read_lines_in_order
from quarry.session import completed_attempt, cut_lineage, tidy, work_path

# Events are ordered by when they were given, then ingested, then by id.
RATING_ORDER = ["rated_at", "ingested_at", "rating_id"]
# Cutoff between training and held-out ratings: 2026-06-01 00:00 UTC, in epoch microseconds.
HOLDOUT_CUTOFF_MICROS = int(datetime(2026, 6, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Latest score per (user, product); null scores are ignored."""
    return fz.latest_cells(ratings, "user_id", "product_id", "score", RATING_ORDER)


def matrix_shape(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """``(R, C)``: the largest user id among ratings and the largest catalog product id."""
    r = read_table(spark, data_dir, "ratings").agg(F.max("user_id")).first()[0] or 0
    c = read_table(spark, data_dir, "catalog").agg(F.max("product_id")).first()[0] or 0
    return int(r), int(c)


def matrix_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    n_rows, n_cols = matrix_shape(spark, data_dir)
    cells = fz.rating_matrix(rating_cells(read_table(spark, data_dir, "ratings")), n_rows, n_cols)
    return cells, n_rows, n_cols


def rating_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse rating matrix: latest rating per cell, ids beyond the shape dropped."""
    return matrix_cells(spark, data_dir)[0]


@tidy
def similar_products_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Write, for every rated product, the ``n`` products that users rate most alike."""
    cells, _, _ = matrix_cells(spark, data_dir)
    out = work_path(spark, "similar_products")
    similar_columns(cells, n).withColumnRenamed("col_id", "product_id").write.parquet(out)
    return spark.read.parquet(out)


def _sides(fit: fz.Fit) -> DataFrame:
    return fit.rows.select(F.lit("row").alias("side"), "id", "features").unionByName(
        fit.cols.select(F.lit("col").alias("side"), "id", "features")
    )


def als_factorize_job(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5, reg: float = 0.01
) -> DataFrame:
    """Ridge ALS from all-ones factors over the zero-filled matrix; both factor sides."""
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    return _sides(fz.als_factorize(cells, n_rows, n_cols, rank, iterations, reg))


def uv_factorize_job(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 3
) -> DataFrame:
    """UV decomposition of the positive cells by coordinate descent; both factor sides."""
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    return _sides(fz.uv_factorize(cells, n_rows, n_cols, rank, iterations))


@tidy
def rmse_trace_job(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5
) -> DataFrame:
    """Error after every iteration of both fits: ALS over all cells, UV over positive cells."""
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    als = fz.als_factorize(cells, n_rows, n_cols, rank, iterations).trace
    uv = fz.uv_factorize(cells, n_rows, n_cols, rank, iterations).trace
    rows = [("als", i, r) for i, r in als] + [("uv", i, r) for i, r in uv]
    return spark.createDataFrame(rows, "method string, iteration int, rmse double")


@tidy
def top_products_job(spark: SparkSession, data_dir: str, n: int = 10, rank: int = 2, iterations: int = 3) -> DataFrame:
    """The ``n`` products of highest predicted rating that each user hasn't rated."""
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    cells = cut_lineage(cells)
    fit = fz.uv_factorize(cells, n_rows, n_cols, rank, iterations)
    top = top_predictions(_rated_rows(fit, cells), fit.cols, cells, n, rank)
    return top.select(F.col("row_id").alias("user_id"), "rank", F.col("col_id").alias("product_id"), "prediction")


def _rated_rows(fit: fz.Fit, cells: DataFrame) -> DataFrame:
    """Factors of the rows with a positive cell; the others have nothing to predict from."""
    return fit.rows.join(cells.where(F.col("value") > 0).select(F.col("row_id").alias("id")), "id", "left_semi")


def _train_and_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int, int]:
    """Cells of the ratings before and after the cutoff, and the shape of both."""
    ratings = read_table(spark, data_dir, "ratings")
    n_rows, n_cols = matrix_shape(spark, data_dir)
    before = F.unix_micros("rated_at") < F.lit(HOLDOUT_CUTOFF_MICROS)
    train = fz.rating_matrix(rating_cells(ratings.where(before)), n_rows, n_cols)
    test = fz.rating_matrix(rating_cells(ratings.where(~before)), n_rows, n_cols)
    return train, test, n_rows, n_cols


@tidy
def heldout_ranks_job(spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5) -> DataFrame:
    """How high a model of earlier ratings ranks the products that each user rated later.

    Every product that the user hadn't rated by then competes.
    """
    train, test, n_rows, n_cols = _train_and_test(spark, data_dir)
    train = cut_lineage(train)
    fit = fz.uv_factorize(train, n_rows, n_cols, rank, iterations)
    known = _rated_rows(fit, train)
    asked = test.where(F.col("value") > 0).join(known.select(F.col("id").alias("row_id")), "row_id", "left_semi")
    return prediction_ranks(asked, known, fit.cols, train, rank).select(
        F.col("row_id").alias("user_id"), F.col("col_id").alias("product_id"), "prediction", "rank", "candidates"
    )


@tidy
def holdout_rmse_job(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5
) -> DataFrame:
    """Fit UV on ratings before the cutoff and measure its error on ratings given after it."""
    train, test, n_rows, n_cols = _train_and_test(spark, data_dir)
    train_pos = train.where(F.col("value") > 0)
    fit = fz.uv_factorize(train_pos, n_rows, n_cols, rank, iterations)
    err = fz.observed_error(test, fit.rows, fit.cols, rank)
    n_train = train_pos.count()
    return err.select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.col("n_cells").alias("n_test"),
        "rmse",
    )


@tidy
def ratings_factor_job(
    spark: SparkSession,
    data_dir: str,
    rank: int = 2,
    iterations: int = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit UV factors to the latest ratings; write row factors, column factors and the trace."""
    out_dir = out_dir or work_path(spark, "ratings_factors")
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    fit = fz.uv_factorize(cells, n_rows, n_cols, rank, iterations)
    fit.rows.write.parquet(f"{out_dir}/row_factors")
    fit.cols.write.parquet(f"{out_dir}/col_factors")
    fit.trace_frame(spark).write.parquet(f"{out_dir}/trace")
    rows = spark.read.parquet(f"{out_dir}/row_factors")
    cols = spark.read.parquet(f"{out_dir}/col_factors")
    return rows.select(F.lit("row").alias("side"), "id", "features").unionByName(
        cols.select(F.lit("col").alias("side"), "id", "features")
    )


class StopRequested(Exception):
    """Raised by a progress callback to stop a fit between iterations."""


def als_resumable(
    spark: SparkSession,
    cells: DataFrame,
    n_rows: int,
    n_cols: int,
    state_dir: str,
    rank: int = 2,
    iterations: int = 5,
    reg: float = 0.01,
    stop_after: int | None = None,
) -> DataFrame:
    """Ridge ALS from all ones that saves every completed iteration and resumes after the last.

    Iteration ``i`` is saved as ``state_dir/iter=<i>/<attempt>/{p,q,trace}``, each attempt in
    a new folder and the trace last, so the trace's commit marker says the attempt is complete.
    A restart continues after the last complete iteration; a partly written attempt is left
    aside and the iteration is computed again. Returns the trace ``(iteration, rmse)``.
    """

    def folder(i: int) -> str:
        return f"{state_dir}/iter={i:06d}"

    done = 0
    while done < iterations and completed_attempt(spark, folder(done + 1)):
        done += 1
    start = None
    if done > 0:
        last = completed_attempt(spark, folder(done))
        start = (done, spark.read.parquet(f"{last}/p"), spark.read.parquet(f"{last}/q"))

    def save(i, p, q, rmse):
        attempt = f"{folder(i)}/attempt-{uuid.uuid4().hex[:12]}"
        p.write.parquet(f"{attempt}/p")
        q.write.parquet(f"{attempt}/q")
        spark.createDataFrame([(i, rmse)], "iteration int, rmse double").write.parquet(
            f"{attempt}/trace"
        )
        if stop_after is not None and i >= stop_after:
            raise StopRequested(i)

    if done < iterations:
        fz.als_ones(cells, n_rows, n_cols, rank, iterations, reg, on_iteration=save, start=start)
    paths = [f"{completed_attempt(spark, folder(i))}/trace" for i in range(1, iterations + 1)]
    return spark.read.parquet(*paths)


def als_resume_job(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    rank: int = 2,
    iterations: int = 5,
    stop_after: int | None = None,
) -> DataFrame:
    """ALS trace that survives a stop: saved per iteration, resumed after the last complete one."""
    state_dir = state_dir or work_path(spark, "als_state")
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    return als_resumable(
        spark, cells, n_rows, n_cols, state_dir, rank, iterations, stop_after=stop_after
    )


@tidy
def write_rmse_trace_job(
    spark: SparkSession, data_dir: str, rank: int = 2, iterations: int = 5
) -> DataFrame:
    """Write the ALS trace as four-decimal text lines and read them back in order."""
    cells, n_rows, n_cols = matrix_cells(spark, data_dir)
    trace = fz.als_factorize(cells, n_rows, n_cols, rank, iterations).trace_frame(spark)
    path = work_path(spark, "rmse_trace")
    write_rmse_trace(trace, path)
    return read_lines_in_order(spark, path).select(
        F.col("line_no").cast("int").alias("iteration"), "line"
    )


def _file_matrix(
    lines: DataFrame, n_cols: int, n_rows: int | None, out_dir: str
) -> tuple[DataFrame, int, int]:
    """Cells of rating file lines within the shape; rejected lines go to ``out_dir/quarantine``.

    By default there are as many rows as the largest accepted row id.
    """
    ratings = accept_ratings(lines, f"{out_dir}/quarantine")
    if n_rows is None:
        n_rows = int(ratings.agg(F.max("row_id")).first()[0] or 0)
    cells = file_cells(ratings).where((F.col("row_id") <= n_rows) & (F.col("col_id") <= n_cols))
    return cells, n_rows, n_cols


def _delivered_matrix(
    spark: SparkSession, data_dir: str, shape: tuple[int, int] | None, out_dir: str
) -> tuple[DataFrame, int, int]:
    """Cells of the delivered rating files; by default the catalog says how many columns there are."""
    n_rows, n_cols = shape or (None, int(read_table(spark, data_dir, "catalog").agg(F.max("product_id")).first()[0] or 0))
    return _file_matrix(read_table(spark, data_dir, "rating_text"), n_cols, n_rows, out_dir)


def _write_als_trace(spark: SparkSession, matrix: tuple[DataFrame, int, int], rank: int, iterations: int, reg: float, out_dir: str) -> DataFrame:
    trace = fz.als_factorize(*matrix, rank, iterations, reg).trace_frame(spark)
    write_rmse_trace(trace, f"{out_dir}/trace")
    return trace


@tidy
def als_trace_job(
    spark: SparkSession,
    data_dir: str,
    rank: int = 2,
    iterations: int = 5,
    reg: float = 0.01,
    shape: tuple[int, int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rating files → matrix → ridge ALS from all ones; RMSE per iteration.

    Writes the trace as text and the rejected lines as a table under ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "als_trace")
    return _write_als_trace(spark, _delivered_matrix(spark, data_dir, shape, out_dir), rank, iterations, reg, out_dir)


@tidy
def factorize_rating_files(
    spark: SparkSession,
    paths: list[str],
    n_cols: int,
    out_dir: str,
    n_rows: int | None = None,
    rank: int = 2,
    iterations: int = 5,
    reg: float = 0.01,
) -> DataFrame:
    """Ridge ALS over the rating files at ``paths``, later ones newer; the first line of each is a header.

    Returns and writes the same as :func:`als_trace_job`.
    """
    lines = read_delivered_files(spark, paths, header=True)
    return _write_als_trace(spark, _file_matrix(lines, n_cols, n_rows, out_dir), rank, iterations, reg, out_dir)


@tidy
def uv_trace_job(
    spark: SparkSession,
    data_dir: str,
    rank: int = 2,
    iterations: int = 5,
    shape: tuple[int, int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rating files → positive cells → UV by coordinate descent; RMSE per iteration.

    Writes the trace as text and the rejected lines as a table under ``out_dir``.
    """
    out_dir = out_dir or work_path(spark, "uv_trace")
    cells, n_rows, n_cols = _delivered_matrix(spark, data_dir, shape, out_dir)
    trace = fz.uv_factorize(cells, n_rows, n_cols, rank, iterations).trace_frame(spark)
    write_rmse_trace(trace.where(F.col("rmse").isNotNull()), f"{out_dir}/trace")
    return trace


def merge_rating_cells_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the rating files into a stored cell table where later files and lines win."""
    from quarry.streaming.merges import merge_rating_lines

    store = store or work_path(spark, "rating_cell_store")
    return merge_rating_lines(spark, read_table(spark, data_dir, "rating_text"), store)
