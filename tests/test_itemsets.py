"""Frequent itemsets: worked examples, agreement of the methods, brute force on odd baskets."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from quarry.operators import itemsets as its

# The basket example: seven baskets of items 1..5.
EXAMPLE = [[1, 2, 3], [1, 2, 3, 4], [1, 2], [2, 3], [1, 3], [1, 2, 3, 5], [4, 5]]


def baskets_df(spark, baskets, item_type="bigint"):
    rows = [(i, sorted(set(b))) for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, f"basket_id bigint, items array<{item_type}>")


def brute_force(baskets, s, max_size=None):
    n = len(baskets)
    t = max(1, math.floor(float(s) * n))
    counts = {}
    for b in baskets:
        b = sorted(set(b))
        for k in range(1, len(b) + 1):
            if max_size is not None and k > max_size:
                break
            for combo in itertools.combinations(b, k):
                counts[combo] = counts.get(combo, 0) + 1
    return {c: v for c, v in counts.items() if v >= t}


def as_dict(df):
    return {tuple(r["items"]): r["support"] for r in df.collect()}


def test_worked_example_half(spark):
    got = as_dict(its.frequent_itemsets(baskets_df(spark, EXAMPLE), 0.5))
    assert got == {(1,): 5, (2,): 5, (3,): 5, (1, 2): 4, (1, 3): 4, (2, 3): 4, (1, 2, 3): 3}


def test_worked_example_lower_ratio_adds_items_four_and_five(spark):
    got = as_dict(its.frequent_itemsets(baskets_df(spark, EXAMPLE), 0.3))
    assert got[(4,)] == 2 and got[(5,)] == 2
    assert got == brute_force(EXAMPLE, 0.3)


def test_threshold_rounds_down_in_double(spark):
    df = baskets_df(spark, [[1]] * 100)
    row = its.support_threshold(df, 0.29).first()
    assert (row["n_baskets"], row["min_count"]) == (100, 28)


@pytest.mark.parametrize("method,chunks", [("apriori", 4), ("son", 1), ("son", 2), ("son", 5), ("fpgrowth", 4)])
def test_methods_agree_with_brute_force(spark, method, chunks):
    rng = random.Random(7)
    baskets = [rng.sample(range(1, 12), rng.randint(0, 7)) for _ in range(60)]
    baskets += [[], [], [150, 1000, 2]]  # empty baskets and ids of three and four digits
    got = as_dict(its.frequent_itemsets(baskets_df(spark, baskets), 0.1, method=method, chunks=chunks))
    assert got == brute_force(baskets, 0.1)


def test_bounded_equals_filtered_full(spark):
    rng = random.Random(3)
    baskets = [rng.sample(range(1, 8), rng.randint(3, 7)) for _ in range(30)]
    full = brute_force(baskets, 0.2)
    assert max(len(k) for k in full) > 4
    got = as_dict(its.bounded_itemsets(baskets_df(spark, baskets), 0.2, max_size=4))
    assert got == {k: v for k, v in full.items() if len(k) <= 4}


def test_string_items_sort_by_code_point(spark):
    baskets = [["b", "B", "é"], ["b", "B"], ["B", "é"], ["b", "é"]]
    got = as_dict(its.frequent_itemsets(baskets_df(spark, baskets, "string"), 0.5))
    assert got == brute_force(baskets, 0.5)
    assert ("B", "b") in got and ("b", "é") in got


def test_grouped_mining_uses_each_groups_threshold(spark):
    rows = [(0, 1, [1, 2]), (0, 2, [1, 2]), (0, 3, [3]), (1, 4, [1]), (1, 5, [2])]
    df = spark.createDataFrame(rows, "g bigint, basket_id bigint, items array<bigint>")
    got = {(r["g"], tuple(r["items"])): r["support"] for r in its.frequent_itemsets(df, 0.5, group_cols=["g"]).collect()}
    # group 0: 3 baskets, T = 1; group 1: 2 baskets, T = 1
    assert got == {(0, (1,)): 2, (0, (2,)): 2, (0, (1, 2)): 2, (0, (3,)): 1, (1, (1,)): 1, (1, (2,)): 1}


def test_prune_keeps_emptied_baskets(spark):
    df = baskets_df(spark, [[1, 2], [1, 3], [4], []])
    got = {r["basket_id"]: r["items"] for r in its.prune_baskets(df, 0.5).collect()}
    assert got == {0: [1], 1: [1], 2: [], 3: []}


def test_pairs_and_triples_count_every_subset(spark):
    baskets = [[1, 2, 3], [1, 2], [2, 3, 4]]
    pairs = as_dict(its.pair_counts(baskets_df(spark, baskets)))
    assert pairs == {(1, 2): 2, (1, 3): 1, (2, 3): 2, (2, 4): 1, (3, 4): 1}
    triples = as_dict(its.subset_counts(baskets_df(spark, baskets), 3))
    assert triples == {(1, 2, 3): 1, (2, 3, 4): 1}


def test_apriori_candidates_need_every_pair(spark):
    # Frequent pairs at T = 2: (1,2), (1,3), (2,3), (2,4); (1,2,3) qualifies, (1,2,4) lacks (1,4).
    baskets = [[1, 2], [1, 2], [1, 3], [1, 3], [2, 3], [2, 3], [2, 4], [2, 4]]
    got = {tuple(r["items"]) for r in its.apriori_candidates(baskets_df(spark, baskets), 0.25).collect()}
    assert got == {(1, 2, 3)}


def test_son_candidates_cover_frequent_sets(spark):
    rng = random.Random(11)
    baskets = [rng.sample(range(1, 10), rng.randint(1, 5)) for _ in range(40)]
    df = baskets_df(spark, baskets)
    cands = {tuple(r["items"]) for r in its.son_candidates(df, 0.15, 3).collect()}
    assert set(brute_force(baskets, 0.15)) <= cands
    support = as_dict(its.candidate_support(df, its.son_candidates(df, 0.15, 3)))
    every = brute_force(baskets, 1e-9)
    assert support == {c: every[c] for c in cands}


def test_order_and_top_pairs(spark):
    df = baskets_df(spark, [[2, 10], [2, 10], [10, 11], [10, 11], [1, 2]])
    ordered = its.order_itemsets(its.frequent_itemsets(df, 0.4)).orderBy("pos").collect()
    assert [tuple(r["items"]) for r in ordered] == [(2,), (10,), (11,), (2, 10), (10, 11)]
    assert [r["pos"] for r in ordered] == [1, 2, 3, 4, 5]
    top = its.top_pairs(df, 2).orderBy("rank").collect()
    assert [(r["rank"], tuple(r["items"]), r["support"]) for r in top] == [(1, (2, 10), 2), (2, (10, 11), 2)]


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([], "basket_id bigint, items array<bigint>")
    assert its.frequent_itemsets(df, 0.1).count() == 0


def test_support_of_any_given_sets(spark):
    rng = random.Random(11)
    baskets = [rng.sample(range(1, 25), rng.randint(0, 12)) for _ in range(200)] + [list(range(1, 400)), []]
    # Not closed under subsets, with repeats, the empty set and unknown items.
    given = [sorted(rng.sample(range(1, 25), rng.randint(1, 6))) for _ in range(150)]
    given += [given[0], [], [1, 999], [999], list(range(1, 300)), list(range(1, 401))]
    candidates = spark.createDataFrame([(g, 1) for g in given], "items array<bigint>, support int")
    rows = its.candidate_support(baskets_df(spark, baskets), candidates).collect()
    held = [set(b) for b in baskets]
    assert len(rows) == len({tuple(g) for g in given})
    assert {tuple(r["items"]): (r["size"], r["support"]) for r in rows} == {
        tuple(g): (len(g), sum(b.issuperset(g) for b in held)) for g in given
    }
    assert as_dict(its.candidate_support(baskets_df(spark, [[1, 2]] * 2), candidates.limit(0))) == {}


def test_equal_baskets_are_mined_once_and_counted_in_full(spark):
    baskets = [["a", "b", "c"]] * 5 + [["a", "b"]] * 3 + [["c"], [], ["b", "c", "rare"]]
    frame = baskets_df(spark, baskets, "string")
    merged = its.merge_equal_baskets(frame).collect()
    assert {tuple(r["items"]): r["_times"] for r in merged} == {
        ("a", "b", "c"): 5, ("a", "b"): 3, ("c",): 1, (): 1, ("b", "c", "rare"): 1
    }
    assert as_dict(its.frequent_itemsets(frame, 0.2)) == brute_force(baskets, 0.2)


def test_odd_baskets_are_mined_per_group(spark):
    rows = [("x", 1, [2, 1]), ("x", 2, [1, 2]), ("x", 3, [1, None, 2]), (None, 4, [1, 2]), ("y", None, [1, 2]), ("y", 5, None)]
    frame = spark.createDataFrame(rows, "shop string, basket_id bigint, items array<bigint>")
    found = its.frequent_itemsets(frame, 1.0, group_cols=["shop"]).where("size = 2").collect()
    assert [(r["shop"], r["items"], r["support"]) for r in found] == [("x", [1, 2], 3)]


def test_sample_that_misses_a_set_is_followed_by_full_mining(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(1, 9), rng.randint(1, 5)) for _ in range(300)]
    df = baskets_df(spark, baskets)
    # Without slack downwards, a small sample misses sets near the threshold.
    for slack in (0.5, 1.6):
        assert as_dict(its.sampled_frequent_itemsets(df, 0.1, 0.3, slack)) == brute_force(baskets, 0.1)
