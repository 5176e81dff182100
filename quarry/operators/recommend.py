"""Exact answers about the predictions of every (row, column) pair, without forming all pairs.

A prediction is the inner product of two factor vectors. Column factors, and row factors where they
are many, lie in trees of boxes. Two boxes bound all predictions between their vectors, so whole
groups of pairs are settled at once. The bounds add and round in the order in which predictions do,
and rounding keeps order, so they hold to the last digit.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.factorization import COL, ROW, predict_cells
from quarry.operators.nearest import Node, place_tree
from quarry.operators.spanning_tree import boxes_above, tile_points, tree_height
from quarry.session import cut_lineage, tidy

COL_TOTALS = (F.sum, "size"), (F.min, "first"), (F.max, "last")


def _tree(placed: DataFrame, level: int, rank: int, totals: tuple) -> DataFrame:
    """Boxes over the tiled factors at ``level``; ``totals`` are pairs (aggregate, column)."""
    return boxes_above(placed, level, rank, totals=tuple(f(c).alias(c) for f, c in totals))


def _leaves(placed: DataFrame, rank: int, totals: tuple) -> DataFrame:
    points = placed.withColumns({c: F.col("coords") for c in ("low", "high", "member")})
    return cut_lineage(_tree(points, 0, rank, totals).drop("up"))


def _placed_cols(cols: DataFrame, rank: int, block: int) -> DataFrame:
    """Column factors in blocks; ``size``, ``first`` and ``last`` are the totals of a box of one."""
    vectors = cols.select(F.col("id").alias(COL), F.col("features").alias("coords"))
    return tile_points(vectors, rank, block, ties=(COL,)).withColumns(
        {"size": F.lit(1), "first": F.col(COL), "last": F.col(COL)}
    )


def _extreme(pick, low: str, high: str, other_low: str, other_high: str, rank: int) -> Column:
    """The least or greatest inner product (``pick``) between the vectors of two boxes."""
    corners = [
        pick(*[F.col(a)[i] * F.col(b)[i] for a in (low, high) for b in (other_low, other_high)]) for i in range(rank)
    ]
    return reduce(lambda x, y: x + y, corners)


@tidy
def top_predictions(rows: DataFrame, cols: DataFrame, taken: DataFrame, n: int, rank: int, block: int = 1024) -> DataFrame:
    """``(row_id, rank, col_id, prediction)``: each row's ``n`` columns of highest prediction.

    ``rows`` and ``cols`` are factor tables with one vector per id. Columns that ``taken`` (``row_id``,
    ``col_id``) lists for a row are left out. Ties go to the smaller column.

    Blocks of similar rows go down the tree of columns together. Boxes are dropped once enough
    columns are sure to beat them, even for the row with the most taken columns of its block. What
    remains is scored block by block.
    """
    taken = taken.select(ROW, COL).distinct()
    vectors = rows.select(F.col("id").alias(ROW), F.col("features").alias("coords"))
    counts = taken.groupBy(ROW).agg(F.count(F.lit(1)).alias("spared"))
    asking = tile_points(vectors.join(counts, ROW, "left").fillna(0, ["spared"]), rank, block, ties=(ROW,))
    offered = _placed_cols(cols, rank, block)
    row_totals = ((F.max, "spared"),)
    row_leaves, col_leaves = _leaves(asking, rank, row_totals), _leaves(offered, rank, COL_TOTALS)

    pairs = None
    boxes = [F.col(c) for c in ("low_a", "high_a", "low", "high")]
    by_row = Window.partitionBy("place_a")
    surest = by_row.orderBy(F.desc("least"), "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(max(tree_height(row_leaves), tree_height(col_leaves)), -1, -1):
        own = _tree(row_leaves, level, rank, row_totals).drop("member")
        own = own.withColumnsRenamed({c: f"{c}_a" for c in ("place", "up", "low", "high")})
        other = _tree(col_leaves, level, rank, COL_TOTALS).drop("member").withColumnsRenamed({"place": "place_b", "up": "up_b"})
        if pairs is None:
            tried = own.join(other, own.up_a == other.up_b)  # one box holds all rows, another all columns
        else:
            tried = own.join(pairs.select(F.col("place_a").alias("up_a"), F.col("place_b").alias("up_b")), "up_a").join(other, "up_b")
        bounds = {name: _extreme(pick, "low_a", "high_a", "low", "high", rank) for name, pick in (("least", F.least), ("most", F.greatest))}
        tried = tried.withColumns(bounds).withColumn("enough", F.sum("size").over(surest) >= F.col("spared") + n)
        worst = F.struct(F.col("least").alias("score"), (-F.col("last")).alias("tie"))
        best = F.struct(F.col("most").alias("score"), (-F.col("first")).alias("tie"))
        tried = tried.withColumn("bound", F.max(F.when(F.col("enough"), worst)).over(by_row))
        pairs = cut_lineage(tried.where(F.col("bound").isNull() | (best >= F.col("bound"))).select("place_a", "place_b"))

    def score(asked: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        offers = offers.sort_values(COL)
        ids = offers[COL].to_numpy()
        p, q = (np.array(side["coords"].tolist()).reshape(-1, rank) for side in (asked, offers))
        scores = reduce(np.add, [np.multiply.outer(p[:, i], q[:, i]) for i in range(rank)])
        free = np.ones(scores.shape, bool)
        for at, own in enumerate(asked["own"]):
            if own is not None:
                free[at, np.searchsorted(ids, own)] = False
        order = np.argsort(np.where(free, -scores, np.inf), axis=1, kind="stable")[:, :n]
        at = np.repeat(np.arange(len(p)), order.shape[1])
        found = pd.DataFrame({ROW: asked[ROW].to_numpy()[at], COL: ids[order.ravel()], "prediction": scores[at, order.ravel()]})
        return found[free[at, order.ravel()]]

    places = offered.select(COL, F.col("place").alias("place_b"), "coords")
    own = taken.join(places.drop("coords"), COL).groupBy(ROW, "place_b").agg(F.collect_list(COL).alias("own"))
    asked = asking.select(ROW, "coords", F.col("place").alias("place_a")).join(pairs, "place_a").join(own, [ROW, "place_b"], "left")
    keys = ["place_a", "place_b"]
    scored = (
        asked.groupBy(*keys)
        .cogroup(places.join(pairs, "place_b").groupBy(*keys))
        .applyInPandas(score, f"{ROW} long, {COL} long, prediction double")
    )
    order = Window.partitionBy(ROW).orderBy(F.desc("prediction"), COL)
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return cut_lineage(top.select(ROW, "rank", COL, "prediction"))


def higher_counts(vectors: np.ndarray, predictions: np.ndarray, tree: Node) -> np.ndarray:
    """For each of ``vectors``, how many factors in ``tree`` predict more than its own of ``predictions``."""
    found = np.zeros(len(vectors), np.int64)
    axes = range(vectors.shape[1])

    def extreme(pick, rows: np.ndarray, node: Node) -> np.ndarray:
        return reduce(np.add, [pick(vectors[rows, i] * node.low[i], vectors[rows, i] * node.high[i]) for i in axes])

    open_nodes = [(tree, np.arange(len(vectors)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        rows = rows[extreme(np.maximum, rows, node) > predictions[rows]]
        above = extreme(np.minimum, rows, node) > predictions[rows]
        found[rows[above]] += node.size
        rows = rows[~above]
        if not len(rows):
            continue
        if node.places is None:
            open_nodes += [(node.below, rows), (node.above, rows)]
        else:
            scores = reduce(np.add, [np.multiply.outer(vectors[rows, i], node.places[:, i]) for i in axes])
            found[rows] += (scores > predictions[rows, None]).sum(axis=1)
    return found


@tidy
def prediction_ranks(
    asked: DataFrame, rows: DataFrame, cols: DataFrame, taken: DataFrame, rank: int, block: int = 1 << 16, together: int = 1 << 16
) -> DataFrame:
    """``(row_id, col_id, prediction, rank, candidates)`` for every pair of ``asked`` that isn't ``taken``.

    A row's candidates are all columns of ``cols`` that ``taken`` doesn't list for it. ``rank`` is 1
    plus the number of candidates with a higher prediction. Pairs are distinct in both tables.

    Each asked pair goes down the tree of columns. Boxes wholly above or below its prediction are
    counted or dropped as one. Spark jobs do so down to large blocks of columns. Inside a block, tasks
    go on with about ``together`` pairs each, so that the boxes a pair meets there are never stored.
    """
    pairs = asked.select(ROW, COL).join(taken.select(ROW, COL), [ROW, COL], "left_anti")
    scored = cut_lineage(predict_cells(pairs, rows, cols, rank))
    offered = _placed_cols(cols, rank, block)
    leaves = _leaves(offered, rank, COL_TOTALS)

    vectors = rows.select(F.col("id").alias(ROW), F.col("features").alias("p"))
    unsettled = scored.join(vectors, ROW).withColumn("up", F.array_repeat(F.lit(0).cast("long"), rank))
    above = None
    for level in range(tree_height(leaves), -1, -1):
        boxes = _tree(leaves, level, rank, COL_TOTALS).select("place", "up", "low", "high", "size")
        tried = unsettled.join(boxes, "up")
        tried = tried.withColumns({"least": _extreme(F.least, "p", "p", "low", "high", rank), "most": _extreme(F.greatest, "p", "p", "low", "high", rank)})
        tried = cut_lineage(tried.where(F.col("most") > F.col("prediction")))
        sure = tried.where(F.col("least") > F.col("prediction")).select(ROW, COL, F.col("size").alias("above"))
        above = sure if above is None else above.unionByName(sure)
        unsettled = tried.where(F.col("least") <= F.col("prediction")).select(
            ROW, COL, "prediction", "p", F.col("place").alias("up")
        )

    def count(asking: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        p, q = (np.array(side.tolist(), float).reshape(-1, rank) for side in (asking["p"], offers["coords"]))
        found = higher_counts(p, asking["prediction"].to_numpy(), place_tree(q, offers[COL].to_numpy())) if len(p) else []
        return asking[[ROW, COL]].assign(above=found)

    parts = unsettled.groupBy("up").agg(F.ceil(F.count(F.lit(1)) / together).alias("parts"))
    asking = unsettled.join(parts, "up").withColumn("part", F.pmod(F.xxhash64(ROW, COL), "parts")).drop("parts")
    offers = offered.select(F.col("place").alias("up"), COL, "coords").join(parts, "up")
    offers = offers.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    keys = ["up", "part"]
    # Few bytes make much work here, so the number of tasks follows the parts.
    tasks = max(1, int(parts.agg(F.sum("parts")).first()[0] or 0))
    counted = (
        asking.repartition(tasks, *keys).groupBy(*keys)
        .cogroup(offers.repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(count, f"{ROW} long, {COL} long, above long")
    )
    above = above.unionByName(counted).groupBy(ROW, COL).agg(F.sum("above").alias("above"))

    # Taken columns were counted too. A row has at most one of each, so sorting its own is bounded by the columns.
    known = predict_cells(taken.select(ROW, COL), rows, cols, rank).withColumn("known", F.lit(1))
    order = Window.partitionBy(ROW).orderBy(F.desc("prediction"), "known").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = scored.withColumn("known", F.lit(0)).unionByName(known).withColumn("beaten", F.sum("known").over(order))
    totals = taken.groupBy(ROW).agg(F.count(F.lit(1)).alias("spared"))
    n_cols = cols.count()
    return cut_lineage(
        both.where("known = 0")
        .join(above, [ROW, COL], "left")
        .join(totals, ROW, "left")
        .select(
            ROW, COL, "prediction",
            (F.coalesce("above", F.lit(0)) - F.col("beaten") + 1).alias("rank"),
            (F.lit(n_cols) - F.coalesce("spared", F.lit(0))).alias("candidates"),
        )
    )
