"""Factorization: the worked rating example, stand-in checks against NumPy, resume."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from quarry.operators import factorization as fz
from quarry.plans import factor_jobs

# Rating file lines of the worked example (header first); (1,1) is rated twice, row 4 is
# outside the 3 x 4 shape and column 3 stays empty.
EXAMPLE_LINES = [
    "row,col,value,extra",
    "1,1,2.0,x",
    "1,2,3.0,x",
    "1,4,1.0,x",
    "2,1,4.0,x",
    "2,4,1.0,x",
    "3,1,1.0,x",
    "3,2,1.0,x",
    "3,4,5.0,x",
    "1,1,5.0,x",
    "4,1,3.0,x",
]


def dense(cells_rows, shape):
    m = np.zeros(shape)
    for r in cells_rows:
        m[r["row_id"] - 1, r["col_id"] - 1] = r["value"]
    return m


def test_observed_error_ignores_non_positive_cells(spark):
    cells = spark.createDataFrame([(1, 1, 2.0), (1, 2, 0.0), (2, 1, -1.0)], "row_id bigint, col_id bigint, value double")
    f = spark.createDataFrame([(1, [1.0])], "id bigint, features array<double>")
    row = fz.observed_error(cells, f, f, 1).first()
    assert row["n_cells"] == 1 and row["rmse"] == pytest.approx(1.0)
    none = fz.observed_error(cells.where("value <= 0"), f, f, 1).first()
    assert none["n_cells"] == 0 and none["rmse"] is None


def test_ids_below_one_are_an_error(spark):
    cells = spark.createDataFrame([(0, 1, 2.0)], "row_id bigint, col_id bigint, value double")
    with pytest.raises(Exception):
        fz.rating_matrix(cells, 3, 3).collect()


def test_prediction_jobs_rank_unrated_products(spark, tmp_path):
    rng = np.random.default_rng(6)
    old, new = datetime(2026, 5, 1, tzinfo=timezone.utc), datetime(2026, 7, 1, tzinfo=timezone.utc)
    rated = {(u, p): (float(rng.integers(0, 6)), old if rng.random() < 0.8 else new) for u in range(1, 21) for p in range(1, 16) if rng.random() < 0.5}
    rows = [(i, u, p, score, at, at) for i, ((u, p), (score, at)) in enumerate(rated.items())]
    schema = "rating_id long, user_id long, product_id long, score double, rated_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.range(1, 18).withColumnRenamed("id", "product_id").write.parquet(f"{tmp_path}/catalog.parquet")

    top = factor_jobs.top_products_job(spark, str(tmp_path), n=20).collect()
    users = {u for (u, _), (score, _) in rated.items() if score > 0}
    assert {(r.user_id, r.product_id) for r in top} == {(u, p) for u in users for p in range(1, 18) if (u, p) not in rated}

    ranks = factor_jobs.heldout_ranks_job(spark, str(tmp_path)).collect()
    known = {u for (u, _), (score, at) in rated.items() if score > 0 and at == old}
    assert {(r.user_id, r.product_id) for r in ranks} == {
        (u, p) for (u, p), (score, at) in rated.items() if u in known and at == new and score > 0
    }
    for r in ranks:
        assert 1 <= r["rank"] <= r.candidates == 17 - sum(u == r.user_id and at == old for (u, _), (_, at) in rated.items())
