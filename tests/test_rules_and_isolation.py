"""Association rules, basket suggestions and isolated points against brute force."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from quarry.plans import cluster_jobs, itemset_jobs


def test_rules_and_suggestions(spark, tmp_path):
    rng = random.Random(5)
    baskets = {i: {p for p in range(1, 7) if rng.random() < 0.5} | ({7, 8} if i % 3 else set()) for i in range(40)}
    rows = [(i, p) for i, items in baskets.items() for p in [*items, None]]
    spark.createDataFrame(rows + rows[:9], "receipt_id long, product_id long").write.parquet(f"{tmp_path}/purchase_lines.parquet")

    def support(items):
        return sum(set(items) <= b for b in baskets.values())

    expected = {}
    for size in range(2, 9):
        for items in combinations(range(1, 9), size):
            if support(items) >= 8:
                for y in items:
                    x = tuple(i for i in items if i != y)
                    confidence = support(items) / support(x)
                    if confidence >= 0.6:
                        expected[x, y] = (support(items), confidence, confidence / (support([y]) / 40))
    found = itemset_jobs.association_rules_job(spark, str(tmp_path), s=0.2, c=0.6).collect()
    assert len(found) == len(expected) > 10
    for r in found:
        assert (r.support, r.confidence, r.lift) == pytest.approx(expected[tuple(r.antecedent), r.consequent])

    likely = {}
    for (x, y), (_, confidence, _) in expected.items():
        for i, items in baskets.items():
            if set(x) <= items and y not in items:
                likely[i, y] = max(confidence, likely.get((i, y), 0))
    got = itemset_jobs.basket_suggestions_job(spark, str(tmp_path), s=0.2, c=0.6).collect()
    assert {(r.receipt_id, r.product_id): r.confidence for r in got} == pytest.approx(likely) and len(got) == len(likely)


def test_isolated_points(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for dataset, dim in cluster_jobs.DATASET_DIMS.items():
        for _ in range(60):
            rows.append((len(rows), dataset, [rng.uniform(-9, 9) for _ in range(dim)]))
        rows.append((len(rows), dataset, list(rows[-1][2])))
    odd = [None, [1.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]]
    bad = [(1000 + i, "rings", coords) for i, coords in enumerate(odd)]
    spark.createDataFrame(rows + bad, "point_id long, dataset string, coords array<double>").write.parquet(f"{tmp_path}/points.parquet")
    counts = {i: sum(d == e and i != j and math.dist(p, q) <= 2 for j, e, q in rows) for i, d, p in rows}
    expected = {i: n for i, n in counts.items() if n < 3}
    found = cluster_jobs.isolated_points_job(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()
    assert {r.point_id: r.neighbours for r in found} == expected and len(found) == len(expected)
    cleaned = spark.read.parquet(f"{tmp_path}/out/cleaned").collect()
    assert {r.point_id for r in cleaned} == set(counts) - set(expected)
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == len(odd)
