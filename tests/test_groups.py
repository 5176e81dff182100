"""Density clusters and product families against brute force."""

from __future__ import annotations

import math
import random
from itertools import combinations

from quarry.operators.clustering import density_clusters
from quarry.plans import itemset_jobs


def components(ids, links):
    """The smallest member of every id's component."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_density_clusters(spark):
    rng = random.Random(3)
    centres = [(0, 0), (3, 1), (8, 8)]
    points = [[rng.gauss(x, 0.8), rng.gauss(y, 0.8)] for x, y in centres for _ in range(40)]
    points += [[rng.uniform(-5, 12), rng.uniform(-5, 12)] for _ in range(40)] + [points[0]] * 6 + [[50.0, 50.0]] * 5
    table = spark.createDataFrame(list(enumerate(points)), "point_id long, coords array<double>")
    near = {i: [j for j, q in enumerate(points) if math.dist(p, q) <= 0.7] for i, p in enumerate(points)}
    core = [i for i in near if len(near[i]) >= 5]
    order = sorted(core, key=lambda i: (points[i], i))
    place = {i: at for at, i in enumerate(order)}
    label = components(place.values(), [(place[i], place[j]) for i in core for j in near[i] if j in place])
    number = {first: at for at, first in enumerate(sorted(set(label.values())))}
    expected = {}
    for i, p in enumerate(points):
        best = i if i in place else min((j for j in near[i] if j in place), key=lambda j: (math.dist(p, points[j]), points[j]), default=None)
        expected[i] = (None if best is None else number[label[place[best]]], i in place)
    found = {r.point_id: (r.cluster_id, r.is_core) for r in density_clusters(table, 0.7, 5, 2).collect()}
    assert found == expected
    kinds = {(cluster is None, is_core) for cluster, is_core in expected.values()}
    assert kinds == {(True, False), (False, False), (False, True)} and len(number) > 2


def test_density_without_points(spark):
    assert density_clusters(spark.createDataFrame([], "point_id long, coords array<double>"), 1.0, 5, 2).isEmpty()


def test_product_families(spark, tmp_path):
    rng = random.Random(8)
    baskets = {i: {p for p in range(1, 31) if rng.random() < (0.5 if p % 6 == i % 6 else 0.08)} for i in range(200)}
    rows = [(i, p) for i, items in baskets.items() for p in [*items, None]]
    spark.createDataFrame(rows + rows[:50], "receipt_id long, product_id long").write.parquet(f"{tmp_path}/purchase_lines.parquet")
    links = []
    for a, b in combinations(range(1, 31), 2):
        both = sum({a, b} <= items for items in baskets.values())
        either = sum(bool({a, b} & items) for items in baskets.values())
        if both >= 4 and 5 * both >= either:
            links.append((a, b))
    expected = components({i for link in links for i in link}, links)
    found = {r.product_id: r.family_id for r in itemset_jobs.product_families_job(spark, str(tmp_path), s=0.02).collect()}
    assert found == expected and len(set(expected.values())) > 1
