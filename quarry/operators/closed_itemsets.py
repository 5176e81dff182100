"""Closed frequent itemsets: all frequent sets and supports without listing every subset.

A set is closed when no further item is in all baskets that contain it. Every frequent set has
the support of the smallest closed set around it, so the closed ones tell everything.

Each closed set is reached once, from one smaller closed set: add an item above the last one
added and take what the baskets with both have in common. Where that brings in a new item below
the added one, the same set is reached by that item, and this path is given up. All closed sets
of all groups grow together, one added item per round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.itemsets import BASKET, ITEM, ITEMS, SUPPORT, explode_baskets, support_threshold
from quarry.session import cut_lineage, tidy


@tidy
def closed_itemsets(baskets: DataFrame, s: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., items, size, support)`` of every closed set in ``max(1, floor(s * N))`` baskets or more.

    With ``group_cols`` every group is mined on its own, with its own number of baskets ``N``.
    Empty baskets count in ``N``; no baskets give no rows.
    """
    g = list(group_cols)
    limits = cut_lineage(support_threshold(baskets, s, g).withColumn("_all", F.lit(True)))
    lines = explode_baskets(baskets, g).withColumn("_all", F.lit(True))
    g = [*g, "_all"]  # so that mining without groups joins like mining with some
    counts = lines.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias(SUPPORT)).join(limits, g)
    frequent = cut_lineage(counts.where(F.col(SUPPORT) >= F.col("min_count")))
    lines = cut_lineage(lines.join(frequent.select(*g, ITEM), [*g, ITEM], "left_semi"))

    # The first set of a group is what all its baskets share, often nothing.
    shared = (
        frequent.where(F.col(SUPPORT) == F.col("n_baskets"))
        .groupBy(*g)
        .agg(F.array_sort(F.collect_list(ITEM)).alias(ITEMS), F.max(SUPPORT).alias(SUPPORT))
    )
    found = cut_lineage(shared)
    nothing = F.array().cast(baskets.schema[ITEMS].dataType)
    holders = (
        lines.select(*g, BASKET).distinct().join(found, g, "left")
        .select(*g, BASKET, F.coalesce(ITEMS, nothing).alias(ITEMS), F.lit(None).cast(lines.schema[ITEM].dataType).alias("_last"))
    )
    levels = [found]
    while True:
        way = [*g, ITEMS, ITEM]  # a closed set and the item added to it
        grown = holders.join(lines, [*g, BASKET]).where(
            (F.col("_last").isNull() | (F.col(ITEM) > F.col("_last"))) & ~F.array_contains(ITEMS, F.col(ITEM))
        )
        enough = (
            grown.groupBy(*way).agg(F.count(F.lit(1)).alias(SUPPORT))
            .join(limits.select(*g, "min_count"), g).where(F.col(SUPPORT) >= F.col("min_count")).drop("min_count")
        )
        grown = cut_lineage(grown.select(*way, BASKET).join(enough, way))
        others = lines.select(*g, BASKET, F.col(ITEM).alias("_other"))
        common = (
            grown.join(others, [*g, BASKET])
            .groupBy(*way, SUPPORT, "_other").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == F.col(SUPPORT))
            .groupBy(*way, SUPPORT).agg(F.array_sort(F.collect_list("_other")).alias("_closed"))
        )
        below = [F.size(F.filter(c, lambda x: x < F.col(ITEM))) for c in ("_closed", ITEMS)]
        found = cut_lineage(common.where(below[0] == below[1]))
        if found.isEmpty():
            break
        levels.append(found.select(*g, F.col("_closed").alias(ITEMS), SUPPORT))
        holders = grown.drop(SUPPORT).join(found, way).select(
            *g, BASKET, F.col("_closed").alias(ITEMS), F.col(ITEM).alias("_last")
        )
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.select(*group_cols, ITEMS, F.size(ITEMS).cast("int").alias("size"), SUPPORT)
