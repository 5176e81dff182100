"""Top predictions and prediction ranks against brute force over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from quarry.operators import recommend
from quarry.operators.recommend import prediction_ranks, top_predictions
from quarry.session import cut_lineage


def predict(p, q):
    total = p[0] * q[0]
    for x, y in zip(p[1:], q[1:]):
        total += x * y
    return total


@pytest.fixture(scope="module", params=[2, 3])
def model(spark, request):
    """Vectors of both signs; many columns are all zeros or equal, and row 1 has taken nearly everything."""
    rank, rng = request.param, random.Random(request.param)
    rows = {i: [rng.gauss(1, 1) for _ in range(rank)] for i in range(1, 61)}
    rows[2] = [0.0] * rank
    cols = {j: [rng.gauss(0, 1) for _ in range(rank)] if j % 3 else [0.0] * rank for j in range(1, 151)}
    cols |= {j: cols[1] for j in range(100, 120)}
    taken = {(1, j) for j in range(1, 146)} | {(rng.randint(2, 60), rng.randint(1, 150)) for _ in range(400)}
    tables = [spark.createDataFrame(list(side.items()), "id long, features array<double>") for side in (rows, cols)]
    return rank, rows, cols, taken, *tables, spark.createDataFrame(sorted(taken), "row_id long, col_id long")


def test_top_predictions(model):
    rank, rows, cols, taken, row_table, col_table, taken_table = model
    found = defaultdict(dict)
    for r in top_predictions(row_table, col_table, taken_table, 7, rank, block=8).collect():
        found[r.row_id][r.rank] = (r.col_id, r.prediction)
    for i, p in rows.items():
        free = [(-predict(p, q), j) for j, q in cols.items() if (i, j) not in taken]
        assert found[i] == {at: (j, -score) for at, (score, j) in enumerate(sorted(free)[:7], 1)}
    assert len(found[1]) == 5


def test_prediction_ranks(model, spark):
    rank, rows, cols, taken, row_table, col_table, taken_table = model
    asked = [(i, j) for i in rows for j in range(i % 5 + 1, 151, 9)]
    table = spark.createDataFrame(asked, "row_id long, col_id long")
    found = {(r.row_id, r.col_id): r for r in prediction_ranks(table, row_table, col_table, taken_table, rank, block=8).collect()}
    assert set(found) == set(asked) - taken
    for (i, j), r in found.items():
        free = [predict(rows[i], q) for other, q in cols.items() if (i, other) not in taken]
        own = predict(rows[i], cols[j])
        assert (r.prediction, r.rank, r.candidates) == (own, 1 + sum(x > own for x in free), len(free))


def test_ranks_among_many_columns(spark, monkeypatch):
    """An asked pair is stored for few boxes only, however many columns it is compared with."""
    rng = np.random.default_rng(5)
    cols, rows = rng.normal(size=(100_000, 2)), rng.normal(size=(20, 2))
    tables = [
        spark.createDataFrame(pd.DataFrame({"id": np.arange(1, len(side) + 1), "features": side.tolist()})) for side in (cols, rows)
    ]
    asked = spark.range(1, 21).selectExpr("id as row_id", "explode(sequence(id, 100000, 9999)) as col_id")
    stored = []

    def count_stored(table):
        stored.append((table.columns, kept := cut_lineage(table)))
        return kept

    monkeypatch.setattr(recommend, "cut_lineage", count_stored)
    untidy = prediction_ranks.__wrapped__
    found = untidy(asked, tables[1], tables[0], asked.limit(0), 2, together=30).collect()
    for r in found:
        scores = rows[r.row_id - 1, 0] * cols[:, 0] + rows[r.row_id - 1, 1] * cols[:, 1]
        assert (r.rank, r.candidates) == (1 + (scores > r.prediction).sum(), len(cols))
    assert len(found) == asked.count()
    assert max(table.count() for columns, table in stored if "least" in columns) <= 4 * len(found)


def test_nothing_to_predict(spark, model):
    rank, _, _, _, row_table, col_table, taken_table = model
    none = row_table.limit(0)
    assert top_predictions(none, col_table, taken_table, 7, rank).isEmpty()
    assert top_predictions(row_table, none, taken_table, 7, rank).isEmpty()
    assert prediction_ranks(taken_table.limit(0), row_table, col_table, taken_table, rank).isEmpty()
