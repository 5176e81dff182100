"""Groups linked by steps of bounded length, against links between all pairs of points."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import cell_links, clustering


def brute_force_groups(coords, r):
    """The smallest row number that steps of at most ``r`` reach from every row."""
    near = ((coords[:, None] - coords[None]) ** 2).sum(axis=-1) <= r * r
    group = np.arange(len(coords))
    while True:
        lower = np.where(near, group[None], len(coords)).min(axis=1)
        if (lower == group).all():
            return group.tolist()
        group = lower


@pytest.mark.parametrize("dim, r", [(1, 0.5), (2, 1.0), (3, 1.5)])
def test_groups_equal_links_between_all_pairs(spark, dim, r, monkeypatch):
    """Dense groups, thin chains between them, steps of exactly ``r`` and far outliers, all without the spanning tree."""
    monkeypatch.setattr(clustering, "minimum_spanning_tree", None)
    rng = np.random.default_rng(dim)
    line = np.zeros((12, dim))
    line[:, 0] = 20 + r * np.arange(12)
    parts = [rng.normal(size=(150, dim)), rng.random((150, dim)) * 12 + 3, line, rng.normal(size=(4, dim)) * 4000]
    coords = np.unique(np.round(np.concatenate(parts), 2), axis=0)
    expected = brute_force_groups(coords, r)
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(coords.tolist())], "point_id long, coords array<double>")
    found = {row.point_id: row.cluster_id for row in clustering.linkage_cut(rows, r, dim).collect()}
    numbers = {group: n for n, group in enumerate(sorted(set(expected)))}
    assert [found[i] for i in range(len(coords))] == [numbers[group] for group in expected]


def test_points_that_no_grid_holds_are_linked_by_the_tree(spark):
    rows = spark.createDataFrame([(1, [0.0, 0.0]), (2, [0.5, 0.0]), (3, [1e300, 0.0])], "point_id long, coords array<double>")
    assert not cell_links.fits_grid(rows, 1.0, 2)
    assert {r.point_id: r.cluster_id for r in clustering.linkage_cut(rows, 1.0, 2).collect()} == {1: 0, 2: 0, 3: 1}
