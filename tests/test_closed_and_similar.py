"""Closed itemsets and similar columns against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.operators import similarity
from quarry.operators.closed_itemsets import closed_itemsets
from quarry.operators.similarity import similar_columns
from quarry.session import cut_lineage


def closed_by_hand(baskets: list[set[int]], s: float) -> dict[tuple[int, ...], int]:
    """Every closed set is what some baskets have in common."""
    closed = set()
    for basket in baskets:
        closed |= {frozenset(basket)} | {c & basket for c in closed}
    supports = {tuple(sorted(c)): sum(c <= b for b in baskets) for c in closed if c}
    return {c: n for c, n in supports.items() if n >= max(1, int(s * len(baskets)))}


def test_closed_sets_of_every_group(spark):
    rng = random.Random(3)
    shops = {
        1: [{i for i in range(9) if rng.random() < 0.5} for _ in range(60)],
        2: [{4, 5, 6} | {i for i in range(7, 12) if rng.random() < 0.4} for _ in range(12)],
        3: [set(range(40))],
        4: [set()],
        5: [{1, 2}, {1, 2}, set()],
    }
    rows = [(shop, i, sorted(b)) for shop, baskets in shops.items() for i, b in enumerate(baskets)]
    table = spark.createDataFrame(rows, "shop_id long, basket_id long, items array<long>")
    found = closed_itemsets(table, 0.1, ["shop_id"]).collect()
    expected = {(shop, c): n for shop, baskets in shops.items() for c, n in closed_by_hand(baskets, 0.1).items()}
    assert {(r.shop_id, tuple(r["items"])): r.support for r in found} == expected and len(found) == len(expected)
    assert all(r.size == len(r["items"]) for r in found)

    alone = closed_itemsets(table.where("shop_id = 1").drop("shop_id"), 0.1).collect()
    assert {tuple(r["items"]): r.support for r in alone} == closed_by_hand(shops[1], 0.1)
    assert closed_itemsets(table.limit(0), 0.1, ["shop_id"]).count() == 0


def test_similar_columns_with_a_row_that_has_every_column(spark):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 6, (30, 25)) * (rng.random((30, 25)) < 0.2)
    matrix[0] = rng.integers(1, 6, 25)
    matrix[:, 7] = matrix[:, 3]
    rows = [(int(i), int(j), float(matrix[i, j])) for i in range(30) for j in range(25)]
    cells = spark.createDataFrame(rows + [(31, 99, 0.0)], "row_id long, col_id long, value double")
    unit = matrix / np.linalg.norm(matrix, axis=0)
    cosine = unit.T @ unit
    for block in (4, 1000):
        found = similar_columns(cells, 5, block).collect()
        assert len(found) == 25 * 5
        for r in found:
            others = sorted((-round(cosine[r.col_id, j], 12), j) for j in range(25) if j != r.col_id)
            assert r.similar_id == others[r["rank"] - 1][1]
            assert r.similarity == pytest.approx(cosine[r.col_id, r.similar_id])
    assert similar_columns(cells.limit(0), 5).count() == 0


def test_pairs_of_a_long_row_are_not_stored(spark, monkeypatch):
    stored = []

    def count_stored(table):
        stored.append(kept := cut_lineage(table))
        return kept

    monkeypatch.setattr(similarity, "cut_lineage", count_stored)
    cells = spark.range(1, 301).selectExpr("7L as row_id", "id as col_id", "cast(id as double) as value")
    found = similar_columns.__wrapped__(cells, 2, 64).collect()
    firsts = {1: [2, 3], 2: [1, 3]}
    assert {(r.col_id, r["rank"], r.similar_id) for r in found} == {
        (i, at, other) for i in range(1, 301) for at, other in enumerate(firsts.get(i, [1, 2]), 1)
    }
    assert max(table.count() for table in stored) <= 2 * 300
