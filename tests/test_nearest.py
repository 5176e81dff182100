"""Nearest representatives through a tree, and range joins of two tables, against brute force."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from quarry.operators import clustering as cl
from quarry.plans.cluster_jobs import sample_gaps_job


def table(spark, coords):
    return spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(coords)], "point_id long, coords array<double>")


def squares(a, b):
    return sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1]))


def test_many_representatives_equal_brute_force(spark):
    """Places on a grid give many ties, and some places repeat under other labels."""
    rng = np.random.default_rng(1)
    places, points = rng.integers(0, 30, (3000, 2)) / 2, rng.integers(-4, 70, (2000, 2)) / 4
    labels = rng.integers(0, 500, 3000)
    found = cl.assign_to_representatives(table(spark, points), list(zip(labels.tolist(), places.tolist())), 2).collect()
    away = squares(points, places)
    least = away.min(axis=1)
    assert len(found) == 2000
    for row in found:
        assert row.distance == np.sqrt(least[row.point_id])
        assert row.cluster_id == labels[away[row.point_id] == least[row.point_id]].min()


def test_hundred_thousand_representatives(spark):
    rng = np.random.default_rng(2)
    places = rng.random((100_000, 3))
    picked = rng.integers(0, 100_000, 500)
    found = cl.assign_to_representatives(table(spark, places[picked]), list(enumerate(places.tolist())), 3)
    assert {(r.point_id, r.cluster_id, r.distance) for r in found.collect()} == {(i, int(p), 0.0) for i, p in enumerate(picked)}


@pytest.mark.parametrize("dim, r", [(32, 1.5), (2, 0.3), (2, 0.0)])
def test_range_join_of_two_tables(spark, dim, r):
    """Clustered points, with copies in both tables and some far away."""
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(12, dim)) * 5
    a, b = (centres[rng.integers(0, 12, n)] + rng.normal(size=(n, dim)) * 0.2 for n in (300, 400))
    a[:20], b[20:25] = b[:20], 1e6
    found = {(p.left_id, p.right_id): p.distance for p in cl.pairs_between(table(spark, a), table(spark, b), r, dim).collect()}
    away = squares(a, b)
    assert set(found) == {(int(i), int(j)) for i, j in zip(*np.nonzero(away <= r * r))}
    assert all(np.isclose(d, np.sqrt(away[pair])) for pair, d in found.items())
    apart = {p.point_id for p in cl.points_apart(table(spark, a), table(spark, b), r, dim).collect()}
    assert apart == {i for i in range(300) if (away[i] > r * r).all()}


def test_nothing_is_near_an_empty_table(spark):
    some, none = table(spark, np.zeros((2, 2))), table(spark, np.zeros((0, 2)))
    assert cl.pairs_between(some, none, 1, 2).count() == cl.pairs_between(none, some, 1, 2).count() == 0
    assert cl.points_apart(some, none, 1, 2).count() == 2


def test_gaps_in_the_sample(spark, tmp_path):
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    places = [(1, "bands", [0.0, 0.0], True), (2, "bands", [0.5, 0.0], False), (3, "bands", [9.0, 0.0], False)]
    places += [(4, "rings", [0.0, 0.0], False), (5, "rings", None, False), (6, "blobs3d", [1.0, 1.0, 1.0], True), (7, "blobs3d", [1.0, 1.0, 1.5], False)]
    rows = [(*p, at) for p in places]
    spark.createDataFrame(rows, "point_id long, dataset string, coords array<double>, in_sample boolean, seen_at timestamp").write.parquet(f"{tmp_path}/points.parquet")
    assert {r.point_id for r in sample_gaps_job(spark, str(tmp_path)).collect()} == {3, 4}
