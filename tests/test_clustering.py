"""Clustering: the CURE worked example and single linkage against brute force."""

from __future__ import annotations

import math
import random

import pytest

from quarry.operators import clustering as cl
from quarry.plans.cluster_jobs import quarantined_points

SAMPLE = [(0, 0), (0, 2), (2, 0), (3, 3), (10, 10), (10, 12), (11, 12), (13, 10)]
FULL = [(1, 1), (6, 6), (6.45, 6.45), (7, 7)]


def points_df(spark, pts, start=0):
    return spark.createDataFrame(
        [(start + i, [float(v) for v in p]) for i, p in enumerate(pts)], "point_id bigint, coords array<double>"
    )


def test_cure_worked_example(spark):
    labels, picks, moved = cl.cure(points_df(spark, FULL, 100), points_df(spark, SAMPLE), 2, 3, 0.2, 2)
    got_picks = {(r["cluster_id"], r["rep_rank"]): tuple(r["coords"]) for r in picks.collect()}
    assert got_picks == {
        (0, 1): (0, 0), (0, 2): (3, 3), (0, 3): (0, 2),
        (1, 1): (10, 10), (1, 2): (13, 10), (1, 3): (11, 12),
    }
    got_moved = {(r["cluster_id"], r["rep_rank"]): r["coords"] for r in moved.collect()}
    assert got_moved[(0, 2)] == pytest.approx([2.65, 2.65])
    assert got_moved[(1, 3)] == pytest.approx([11, 11.8])
    got = {r["point_id"]: r["cluster_id"] for r in labels.collect()}
    assert [got[100 + i] for i in range(4)] == [0, 0, 1, 1]


def test_no_shrink_moves_the_third_point(spark):
    labels, _, _ = cl.cure(points_df(spark, FULL, 100), points_df(spark, SAMPLE), 2, 3, 0.0, 2)
    assert {r["point_id"]: r["cluster_id"] for r in labels.collect()}[102] == 0


def naive_single_linkage(pts, k):
    clusters = [{i} for i in range(len(pts))]

    def d(a, b):
        return min(math.dist(pts[i], pts[j]) for i in a for j in b)

    while len(clusters) > k:
        best = min(
            ((d(a, b), i, j) for i, a in enumerate(clusters) for j, b in enumerate(clusters) if i < j)
        )
        _, i, j = best
        clusters[i] |= clusters[j]
        del clusters[j]
    return {frozenset(c) for c in clusters}


def prim_heights(pts):
    n = len(pts)
    inside, heights = {0}, []
    best = {j: math.dist(pts[0], pts[j]) for j in range(1, n)}
    while best:
        j = min(best, key=best.get)
        heights.append(best.pop(j))
        for o in best:
            best[o] = min(best[o], math.dist(pts[j], pts[o]))
    return sorted(heights)


@pytest.mark.parametrize("seed", [1, 2])
def test_single_linkage_equals_naive_agglomeration(spark, seed):
    rng = random.Random(seed)
    pts = [(rng.uniform(0, 10), rng.uniform(0, 3)) for _ in range(25)]
    pts += [(rng.uniform(20, 24), rng.uniform(0, 3)) for _ in range(10)]
    pts += [(500.0, 500.0)]  # a far outlier
    got = cl.single_linkage(points_df(spark, pts), 3, 2).collect()
    groups = {}
    for r in got:
        groups.setdefault(r["cluster_id"], set()).add(r["point_id"])
    assert {frozenset(g) for g in groups.values()} == naive_single_linkage(pts, 3)
    heights = [r["height"] for r in cl.linkage_heights(points_df(spark, pts), 2).orderBy("merge_no").collect()]
    assert heights == pytest.approx(prim_heights(pts))


def test_duplicates_share_a_cluster_and_k_above_distinct(spark):
    pts = [(0, 0), (0, 0), (5, 5)]
    got = {r["point_id"]: r["cluster_id"] for r in cl.single_linkage(points_df(spark, pts), 5, 2).collect()}
    assert got == {0: 0, 1: 0, 2: 1}


def test_three_dimensions(spark):
    pts = [(0, 0, 0), (0, 0, 1), (9, 9, 9), (9, 9, 8)]
    got = {r["point_id"]: r["cluster_id"] for r in cl.single_linkage(points_df(spark, pts), 2, 3).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1}


def test_pairs_within_and_cut(spark):
    pts = [(0, 0), (0, 0), (0.05, 0), (1, 1), (1.5, 1)]
    df = points_df(spark, pts)
    got = {(r["left_id"], r["right_id"]) for r in cl.pairs_within(df, 0.1, 2).collect()}
    assert got == {(0, 1), (0, 2), (1, 2)}
    cut = {r["point_id"]: r["cluster_id"] for r in cl.linkage_cut(df, 0.6, 2).collect()}
    assert cut == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}


def test_cluster_distances_and_picks(spark):
    members = spark.createDataFrame(
        [(0, [0.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [4.0, 0.0], 1), (3, [9.0, 0.0], 2)],
        "point_id bigint, coords array<double>, cluster_id bigint",
    )
    got = {(r["cluster_a"], r["cluster_b"]): r["distance"] for r in cl.cluster_distances(members, 2).collect()}
    assert got == pytest.approx({(0, 1): 3.0, (0, 2): 8.0, (1, 2): 5.0})
    picks = cl.pick_representatives(members, 4, 2).collect()
    assert sorted((r["cluster_id"], r["rep_rank"]) for r in picks) == [(0, 1), (0, 2), (1, 1), (2, 1)]


def test_cluster_distances_equal_brute_force(spark):
    """Clusters of several blocks each, some far apart and two that overlap."""
    rng = random.Random(8)
    centres = [(0, 0), (1, 1), (40, 0), (0, 90)]
    points = [(i, [rng.gauss(x, 1) for x in centres[i % 4]], i % 4) for i in range(400)]
    members = spark.createDataFrame(points, "point_id long, coords array<double>, cluster_id long")
    found = {(r.cluster_a, r.cluster_b): r.distance for r in cl.cluster_distances(members, 2, block=20).collect()}
    assert len(found) == 6
    for (a, b), distance in found.items():
        closest = min(math.dist(p, q) for _, p, i in points if i == a for _, q, j in points if j == b)
        assert math.isclose(distance, closest, rel_tol=1e-12)


def test_points_that_are_not_finite_are_set_aside(spark):
    coords = [[1.0, 2.0], [float("nan"), 2.0], [float("inf"), 0.0], [1.0], None, [None, 1.0]]
    points = spark.createDataFrame([(i, "bands", c) for i, c in enumerate(coords)], "point_id long, dataset string, coords array<double>")
    assert {r.point_id for r in quarantined_points(points).collect()} == {1, 2, 3, 4, 5}
