"""Groups of points linked by steps of bounded length, found through a grid of cells.

Cells are so small that all points of one cell lie within a step of each other, so only cells
have to be linked. The outermost points of two cells settle most links. Points are compared only
for cells that are near each other and still in different groups after that.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import sq_distance
from quarry.operators.graph import connected_components
from quarry.operators.spanning_tree import joined_blocks
from quarry.session import cut_lineage

SLACK = 1e-6  # cells are smaller by this share, which covers rounding


def _side(r: float, dim: int) -> float:
    return float(r) / math.sqrt(dim) * (1 - SLACK)


def _bits(dim: int) -> int:
    """Bits for a cell's number along one axis; all axes share one long."""
    return 62 // dim


def fits_grid(points: DataFrame, r: float, dim: int) -> bool:
    """Whether :func:`linked_groups` can number the cells of all ``points``."""
    if dim > 3 or not _side(r, dim) > 0:
        return False
    farthest = points.agg(F.max(F.array_max(F.transform("coords", F.abs)))).first()[0] or 0.0
    # Beyond 2 ** 31 cells from the origin rounding could outgrow the slack.
    return farthest / _side(r, dim) < 2 ** min(31, _bits(dim) - 1) - 8


def _gap(low: Column, high: Column, other_low: Column, other_high: Column, dim: int) -> Column:
    """Squared distance of two boxes, rounded down."""
    apart = [F.greatest(F.lit(0.0), other_low[i] - high[i], low[i] - other_high[i]) for i in range(dim)]
    return sum(x * x for x in apart) * (1 - 1e-12)


def linked_groups(points: DataFrame, r: float, dim: int) -> DataFrame:
    """``points`` with ``component``, equal for points that steps of at most ``r`` connect.

    ``points`` has ``coords`` and must fit the grid; see :func:`fits_grid`.
    """
    side, bits, axes = _side(r, dim), _bits(dim), range(dim)
    within = float(r) * float(r)
    at = [F.floor(F.col("coords")[i] / side) + F.lit(1 << (bits - 1)) for i in axes]
    # Cells of one home are joined in one task; a home has 4096 cells at most.
    home = sum(F.shiftright(at[i], 12 // dim) * F.lit(1 << (bits * i)) for i in axes)
    placed = cut_lineage(
        points.withColumns({"cell": sum(at[i] * F.lit(1 << (bits * i)) for i in axes), "home": home})
    )

    x = [F.col("coords")[i] for i in axes]
    tips = [F.array(*[end(x[j], x[i]) for j in axes]) for i in axes for end in (F.min_by, F.max_by)]
    cells = cut_lineage(
        placed.groupBy("cell", "home").agg(
            F.array_distinct(F.array(*tips)).alias("tips"),
            F.array(*[F.min(c) for c in x]).alias("low"),
            F.array(*[F.max(c) for c in x]).alias("high"),
        )
    )
    reach = math.ceil(float(r) / side)
    ahead = [o for o in itertools.product(range(-reach, reach + 1), repeat=dim) if o > (0,) * dim]
    steps = F.array(*[F.lit(sum(o[i] << (bits * i) for i in axes)).cast("long") for o in ahead])
    a = cells.select(*[F.col(c).alias(f"{c}_a") for c in cells.columns], F.explode(steps).alias("step"))
    b = cells.select(*[F.col(c).alias(f"{c}_b") for c in cells.columns])
    meet = F.exists("tips_a", lambda p: F.exists("tips_b", lambda q: sq_distance(p, q, dim) <= within))
    boxes = [F.col(c) for c in ("low_a", "high_a", "low_b", "high_b")]
    near = cut_lineage(
        a.join(b, F.col("cell_a") + F.col("step") == F.col("cell_b"))
        .where(_gap(*boxes, dim) <= within)
        .select("cell_a", "cell_b", "home_a", "home_b", *boxes, meet.alias("linked"))
    )
    links = near.where("linked").select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b"), "home_a", "home_b")
    groups = cut_lineage(joined_blocks(cells.select(F.col("cell").alias("id")), links))

    def group_of(end: str) -> DataFrame:
        return groups.select(F.col("id").alias(f"cell_{end}"), F.col("component").alias(f"group_{end}"))

    apart = cut_lineage(
        near.where("not linked").join(group_of("a"), "cell_a").join(group_of("b"), "cell_b").where("group_a <> group_b")
    )
    if not apart.isEmpty():
        point = placed.select("cell", "coords")
        p = apart.join(point.select(F.col("cell").alias("cell_a"), F.col("coords").alias("p")), "cell_a").where(
            _gap(F.col("p"), F.col("p"), F.col("low_b"), F.col("high_b"), dim) <= within
        )
        q = apart.join(point.select(F.col("cell").alias("cell_b"), F.col("coords").alias("q")), "cell_b").where(
            _gap(F.col("q"), F.col("q"), F.col("low_a"), F.col("high_a"), dim) <= within
        )
        keys = ["cell_a", "cell_b"]
        met = (
            p.select(*keys, "group_a", "group_b", "p")
            .join(q.select(*keys, "q"), keys)
            .where(sq_distance("p", "q", dim) <= within)
        )
        met = cut_lineage(met.select(F.col("group_a").alias("src"), F.col("group_b").alias("dst")).distinct())
        ends = met.select(F.col("src").alias("id")).unionByName(met.select(F.col("dst").alias("id")))
        whole = connected_components(ends, met).select(F.col("id").alias("component"), F.col("component").alias("_whole"))
        groups = groups.join(whole, "component", "left").select("id", F.coalesce("_whole", "component").alias("component"))
    return placed.join(groups.withColumnRenamed("id", "cell"), "cell").drop("cell", "home")
