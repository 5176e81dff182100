"""CURE clustering: exact single linkage on a sample, scattered representatives, labelling.

Points are ``(point_id, coords array<double>)`` of one dimension ``dim``. Single linkage comes
from the Euclidean minimum spanning tree of the distinct coordinates: removing its ``k - 1``
longest edges leaves the single-linkage clusters.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectors import sq_distance
from quarry.operators.cell_links import fits_grid, linked_groups
from quarry.operators.nearest import nearest_labels
from quarry.operators.ordering import with_positions
from quarry.operators.spanning_tree import (
    boxes_above,
    joined_blocks,
    minimum_spanning_tree,
    point_boxes,
    tile_points,
    tree_height,
)
from quarry.session import cut_lineage, tidy


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per distinct coordinate vector, keeping the smallest ``point_id``."""
    return points.groupBy("coords").agg(F.min("point_id").alias("point_id")).select("point_id", "coords")


def _cells(coords: Column, h: Column, dim: int) -> list[Column]:
    return [F.floor(coords[d] / h).cast("bigint") for d in range(dim)]


def _offsets(dim: int) -> Column:
    """The 3^dim neighbour offsets as an array of arrays, exploded per point."""
    return F.array(
        *[F.array(*[F.lit(o) for o in off]) for off in itertools.product((-1, 0, 1), repeat=dim)]
    )


def cut_tree(points: DataFrame, tree: DataFrame, k: int) -> DataFrame:
    """Single-linkage clusters of distinct points: drop the ``k - 1`` longest tree edges.

    Returns ``(point_id, coords, cluster_id)`` with clusters numbered 0.. by their
    lexicographically smallest point.
    """
    kept = tree
    if k > 1:
        longest = tree.orderBy(F.col("key").desc()).limit(k - 1).select("a", "b")
        kept = tree.join(longest, ["a", "b"], "left_anti")
    comps = joined_blocks(points.select(F.col("point_id").alias("id")), kept)
    labelled = points.join(comps.select(F.col("id").alias("point_id"), "component"), "point_id")
    return number_clusters(labelled, "component")


def number_clusters(labelled: DataFrame, label: str) -> DataFrame:
    """Renumber clusters 0, 1, ... by their lexicographically smallest point."""
    firsts = labelled.groupBy(label).agg(F.min("coords").alias("_first"))
    # Far outliers can each be a cluster, so their number may grow with the points.
    numbered = with_positions(firsts, [F.col("_first")], "_pos").select(
        label, (F.col("_pos") - 1).cast("int").alias("cluster_id")
    )
    return labelled.join(numbered, label).drop(label)


@tidy
def single_linkage(points: DataFrame, k: int, dim: int) -> DataFrame:
    """``(point_id, cluster_id)`` for every row of ``points``; equal coordinates share a cluster."""
    distinct = cut_lineage(distinct_points(points))
    clusters = cut_tree(distinct, minimum_spanning_tree(distinct, dim), k)
    return points.select("point_id", "coords").join(
        clusters.select("coords", "cluster_id"), "coords"
    ).select("point_id", "cluster_id")


@tidy
def linkage_heights(points: DataFrame, dim: int) -> DataFrame:
    """Merge heights of single linkage: the EMST edge lengths ascending, ``merge_no`` from 1."""
    tree = minimum_spanning_tree(cut_lineage(distinct_points(points)), dim)
    return with_positions(tree, [F.col("key")], "merge_no").select(
        "merge_no", F.sqrt("d2").alias("height")
    )


def pairs_within(points: DataFrame, r: float, dim: int) -> DataFrame:
    """``(left_id, right_id, distance)`` for every pair of rows at most ``r`` apart, left < right."""
    cell = F.array(*_cells(F.col("coords"), F.lit(float(r)), dim))
    right = points.select(
        cell.alias("cell"), F.col("point_id").alias("right_id"), F.col("coords").alias("rc")
    )
    left = points.select(
        F.col("point_id").alias("left_id"),
        "coords",
        cell.alias("home"),
        F.explode(_offsets(dim)).alias("off"),
    ).select("left_id", "coords", F.zip_with("home", "off", lambda c, o: c + o).alias("cell"))
    d2 = sq_distance("coords", "rc", dim)
    return (
        left.join(right, "cell")
        .where((F.col("left_id") < F.col("right_id")) & (d2 <= float(r) * float(r)))
        .select("left_id", "right_id", F.sqrt(d2).alias("distance"))
    )


def _by_pivot_rings(left: DataFrame, right: DataFrame, r: float, dim: int, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Both tables keyed by ``(pivot, ring)``, so that rows at most ``r`` apart share exactly one key.

    A right row has one key: its nearest pivot, and the ring of width ``r`` around the pivot in which it
    lies. By the triangle inequality, a left row within ``r`` of it is at most ``2 * r`` farther from that
    pivot than from its own nearest one, and lies in the same ring or the next.
    """
    width = float(r) or 1.0
    picks = right.select("coords").distinct().orderBy(F.xxhash64("coords"), "coords").limit(pivots).collect()
    table = F.array(*[F.array(*[F.lit(float(x)) for x in p.coords]) for p in picks]).cast("array<array<double>>")

    def away(rows: DataFrame) -> DataFrame:
        """With the distance to every pivot, and the smallest."""
        # Spark may try this on rows that an earlier filter of ``rows`` drops, whose arrays can be shorter.
        at = F.array(*[F.get("coords", F.lit(i)) for i in range(dim)])
        placed = rows.withColumn("_away", F.transform(table, lambda p: F.sqrt(sq_distance(at, p, dim))))
        return placed.withColumn("_least", F.array_min("_away"))

    keyed_right = away(right.select("point_id", "coords")).select(
        F.col("point_id").alias("right_id"),
        F.col("coords").alias("right_coords"),
        (F.array_position("_away", F.col("_least")) - 1).cast("int").alias("pivot"),
        F.floor(F.col("_least") / width).alias("ring"),
    )
    slack = F.col("_d") * 1e-12 + float(r)  # distances are rounded
    keyed_left = (
        away(left.select("point_id", "coords"))
        .select(F.col("point_id").alias("left_id"), F.col("coords").alias("left_coords"), "_least", F.posexplode("_away").alias("pivot", "_d"))
        .where(F.col("_d") <= F.col("_least") + 2 * slack)
        .withColumn("ring", F.explode(F.sequence(F.floor((F.col("_d") - slack) / width), F.floor((F.col("_d") + slack) / width))))
        .drop("_least", "_d")
    )
    return keyed_left, keyed_right


def pairs_between(left: DataFrame, right: DataFrame, r: float, dim: int, pivots: int = 32) -> DataFrame:
    """``(left_id, right_id, distance)`` for every row of ``left`` and of ``right`` at most ``r`` apart.

    Made for any number of dimensions, where a grid has too many neighbouring cells.
    """
    a, b = _by_pivot_rings(left, right, r, dim, pivots)
    d2 = sq_distance("left_coords", "right_coords", dim)
    near = a.join(b, ["pivot", "ring"]).where(d2 <= float(r) * float(r))
    return near.select("left_id", "right_id", F.sqrt(d2).alias("distance"))


def points_apart(left: DataFrame, right: DataFrame, r: float, dim: int, pivots: int = 32) -> DataFrame:
    """The rows of ``left`` that have no row of ``right`` within ``r``. Their search ends at the first one."""
    a, b = _by_pivot_rings(left, right, r, dim, pivots)
    near = sq_distance(a["left_coords"], b["right_coords"], dim) <= float(r) * float(r)
    met = a.join(b, (a["pivot"] == b["pivot"]) & (a["ring"] == b["ring"]) & near, "left_semi")
    return left.join(met.select(F.col("left_id").alias("point_id")), "point_id", "left_anti")


def isolated_points(points: DataFrame, r: float, m: int, dim: int) -> DataFrame:
    """``(point_id, neighbours)`` for rows with fewer than ``m`` other rows at most ``r`` away.

    Rows of one cell lie within ``r`` of each other, so only those of cells with at most ``m``
    rows are compared with the cells around them.
    """
    side = float(r) / math.sqrt(dim) * (1 - 1e-12)
    reach = math.ceil(math.sqrt(dim))
    placed = cut_lineage(
        points.select(
            "point_id", "coords", F.array(*_cells(F.col("coords"), F.lit(side), dim)).alias("cell"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    sparse = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= m)
    offsets = F.array(
        *[F.array(*[F.lit(o) for o in off]) for off in itertools.product(range(-reach, reach + 1), repeat=dim)]
    )
    around = (
        placed.join(sparse, "cell")
        .select("point_id", "_row", F.col("coords").alias("_c"), "cell", F.explode(offsets).alias("_o"))
        .withColumn("cell", F.zip_with("cell", "_o", lambda c, o: c + o))
    )
    near = around.join(placed.select("cell", "coords"), "cell").where(
        sq_distance("_c", "coords", dim) <= float(r) * float(r)
    )
    # Every row finds itself.
    return (
        near.groupBy("point_id", "_row")
        .agg((F.count(F.lit(1)) - 1).cast("int").alias("neighbours"))
        .where(F.col("neighbours") < m)
        .drop("_row")
    )


@tidy
def linkage_cut(points: DataFrame, d: float, dim: int) -> DataFrame:
    """Clusters of the graph linking rows at most ``d`` apart, numbered by smallest point.

    A grid of cells links them. Where it doesn't suit the points, as in many dimensions, the minimum
    spanning tree does: points joined by steps of at most ``d`` are also joined by such edges of it.
    """
    distinct = cut_lineage(distinct_points(points))
    if fits_grid(distinct, d, dim):
        labelled = linked_groups(distinct, d, dim)
    else:
        short = minimum_spanning_tree(distinct, dim).where(F.col("d2") <= float(d) * float(d))
        comps = joined_blocks(distinct.select(F.col("point_id").alias("id")), short)
        labelled = distinct.join(comps.select(F.col("id").alias("point_id"), "component"), "point_id")
    clusters = number_clusters(labelled, "component")
    return points.select("point_id", "coords").join(
        clusters.select("coords", F.col("cluster_id").cast("bigint").alias("cluster_id")), "coords"
    ).select("point_id", "cluster_id")


@tidy
def density_clusters(points: DataFrame, r: float, m: int, dim: int) -> DataFrame:
    """``(point_id, cluster_id, is_core)``: clusters of dense places, without a given number of them.

    A core point has at least ``m`` rows within ``r``, itself included. Core points linked by steps of
    at most ``r`` form a cluster, numbered from 0 by their smallest point. Other points within ``r`` of
    a core point join the nearest one's cluster, ties to the smaller point; the rest have none.
    """
    points = cut_lineage(points.select("point_id", "coords"))
    sparse = cut_lineage(isolated_points(points, r, m - 1, dim).select("point_id"))
    core = cut_lineage(points.join(sparse, "point_id", "left_anti"))
    clusters = cut_lineage(
        linkage_cut(core, r, dim).join(core, "point_id").select("point_id", "coords", F.col("cluster_id").cast("int").alias("cluster_id"))
    )
    cell = F.array(*_cells(F.col("coords"), F.lit(float(r)), dim))
    around = points.join(sparse, "point_id").select(
        "point_id", F.col("coords").alias("_c"), F.explode(F.transform(_offsets(dim), lambda o: F.zip_with(cell, o, lambda c, x: c + x))).alias("cell")
    )
    dense = clusters.select("coords", "cluster_id", cell.alias("cell")).distinct()
    d2 = sq_distance("_c", "coords", dim)
    nearest = (
        around.join(dense, "cell")
        .where(d2 <= float(r) * float(r))
        .groupBy("point_id")
        .agg(F.min(F.struct(d2.alias("d2"), "coords", "cluster_id"))["cluster_id"].alias("cluster_id"))
    )
    others = sparse.join(nearest, "point_id", "left").select("point_id", "cluster_id", F.lit(False).alias("is_core"))
    return cut_lineage(clusters.select("point_id", "cluster_id", F.lit(True).alias("is_core")).unionByName(others))


def cluster_centroids(members: DataFrame, dim: int) -> DataFrame:
    """``(cluster_id, centroid, size)``: per-coordinate mean and member count."""
    return members.groupBy("cluster_id").agg(
        F.array(*[F.avg(F.col("coords")[d]) for d in range(dim)]).alias("centroid"),
        F.count(F.lit(1)).alias("size"),
    )


@tidy
def cluster_distances(members: DataFrame, dim: int, block: int = 256) -> DataFrame:
    """Single-linkage distance of every pair of clusters ``a < b``: their closest members.

    Every cluster has a tree of boxes over blocks of its points. All pairs of clusters go down their
    two trees together: a pair of boxes is dropped when its gap exceeds a distance known to occur
    between the two clusters. Points are compared at the bottom, where they may still be the closest.
    """
    placed = tile_points(members.select("cluster_id", "coords"), dim, block)
    leaves = cut_lineage(point_boxes(placed, dim, ("cluster_id",)))

    def side(boxes: DataFrame, name: str) -> DataFrame:
        columns = {"cluster_id": "cluster", "place": "place", "up": "up", "low": "low", "high": "high", "member": "member"}
        return boxes.select(*[F.col(old).alias(f"{new}_{name}") for old, new in columns.items()])

    def gap(low: str, high: str, other_low: str, other_high: str) -> Column:
        """Squared distance of two boxes."""
        apart = [
            F.greatest(F.lit(0.0), F.col(other_low)[i] - F.col(high)[i], F.col(low)[i] - F.col(other_high)[i])
            for i in range(dim)
        ]
        return sum(x * x for x in apart) * (1 - 1e-12)

    clusters = ["cluster_a", "cluster_b"]
    pairs = None
    for level in range(tree_height(leaves), -1, -1):
        boxes = cut_lineage(boxes_above(leaves, level, dim, ("cluster_id",)))
        a, b = side(boxes, "a"), side(boxes, "b")
        if pairs is None:
            tried = a.join(b, F.col("cluster_a") < F.col("cluster_b"))  # one row per pair to report
        else:
            above = pairs.select(*clusters, F.col("place_a").alias("up_a"), F.col("place_b").alias("up_b"))
            tried = a.join(above, ["cluster_a", "up_a"]).join(b, ["cluster_b", "up_b"])
        tried = cut_lineage(
            tried.withColumns({"least": gap("low_a", "high_a", "low_b", "high_b"), "seen": sq_distance("member_a", "member_b", dim)})
        )
        bound = tried.groupBy(*clusters).agg(F.min("seen").alias("bound"))
        pairs = cut_lineage(tried.join(bound, clusters).where(F.col("least") <= F.col("bound")))

    points = placed.select("cluster_id", "place", "coords")
    left = pairs.join(
        points.select(F.col("cluster_id").alias("cluster_a"), F.col("place").alias("place_a"), F.col("coords").alias("p")),
        ["cluster_a", "place_a"],
    ).where(gap("p", "p", "low_b", "high_b") <= F.col("bound"))
    right = pairs.select(*clusters, "place_a", "place_b", "low_a", "high_a", "bound").join(
        points.select(F.col("cluster_id").alias("cluster_b"), F.col("place").alias("place_b"), F.col("coords").alias("q")),
        ["cluster_b", "place_b"],
    ).where(gap("q", "q", "low_a", "high_a") <= F.col("bound"))
    keys = [*clusters, "place_a", "place_b"]
    closest = left.select(*keys, "p").join(right.select(*keys, "q"), keys).groupBy(*clusters).agg(
        F.min(sq_distance("p", "q", dim)).alias("d2")
    )
    return cut_lineage(closest.select(*clusters, F.sqrt("d2").alias("distance")))


@tidy
def pick_representatives(members: DataFrame, n: int, dim: int) -> DataFrame:
    """Farthest-point picks per cluster: the smallest member, then ``n - 1`` times the member
    farthest from its nearest pick (ties to the smaller point). All clusters advance together;
    a cluster with fewer than ``n`` members yields all of them.

    ``members``: ``(cluster_id, coords)`` with distinct coordinates per cluster.
    Returns ``(cluster_id, rep_rank, coords)``.
    """
    state = members.select("cluster_id", "coords")
    first = state.groupBy("cluster_id").agg(F.min("coords").alias("coords"))
    picks = [first.select("cluster_id", F.lit(1).alias("rep_rank"), "coords")]
    last = cut_lineage(first)
    state = state.join(last.select("cluster_id", F.col("coords").alias("_p")), "cluster_id").select(
        "cluster_id", "coords", sq_distance("coords", "_p", dim).alias("_d2")
    )
    state = cut_lineage(state)
    for rank in range(2, n + 1):
        cand = state.where(F.col("_d2") > 0)
        nxt = cand.groupBy("cluster_id").agg(
            F.min(F.struct((-F.col("_d2")).alias("nd"), F.col("coords").alias("c"))).alias("_best")
        ).select("cluster_id", F.col("_best.c").alias("coords"))
        nxt = cut_lineage(nxt)
        if nxt.count() == 0:
            break
        picks.append(nxt.select("cluster_id", F.lit(rank).alias("rep_rank"), "coords"))
        state = cut_lineage(
            state.join(nxt.select("cluster_id", F.col("coords").alias("_p")), "cluster_id", "left").select(
                "cluster_id",
                "coords",
                F.when(F.col("_p").isNull(), F.col("_d2"))
                .otherwise(F.least("_d2", sq_distance("coords", "_p", dim)))
                .alias("_d2"),
            )
        )
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out.select("cluster_id", F.col("rep_rank").cast("int"), "coords")


def shrink_representatives(reps: DataFrame, centroids: DataFrame, alpha: float) -> DataFrame:
    """Move each representative ``alpha`` of the way toward its cluster's centroid."""
    a = float(alpha)
    return reps.join(centroids.select("cluster_id", "centroid"), "cluster_id").select(
        "cluster_id",
        "rep_rank",
        F.zip_with("coords", "centroid", lambda p, c: p + F.lit(a) * (c - p)).alias("coords"),
    )


def assign_to_representatives(points: DataFrame, reps: list[tuple[int, list[float]]], dim: int) -> DataFrame:
    """``(point_id, cluster_id, distance)``: nearest representative, ties to the smaller cluster.

    The representatives number ``k * n`` (parameters, not data), so every task has them all and the
    points are labelled where they lie, without a shuffle. A few are compiled into the expression;
    many are searched through a k-d tree.
    """
    if not reps:
        raise ValueError("no representatives")
    if len(reps) > 64:
        return nearest_labels(points, reps, dim)
    table = F.array(
        *[F.struct(F.lit(int(cid)).alias("cid"), F.array(*[F.lit(float(v)) for v in p]).alias("p")) for cid, p in reps]
    )
    c = F.col("coords")
    best = F.array_min(
        F.transform(table, lambda r: F.struct(sq_distance(c, r["p"], dim).alias("d2"), r["cid"].alias("cid")))
    )
    return points.select("point_id", best.alias("_b")).select(
        "point_id", F.col("_b.cid").alias("cluster_id"), F.sqrt("_b.d2").alias("distance")
    )


def collect_representatives(reps: DataFrame) -> list[tuple[int, list[float]]]:
    """Bring the (parameter-bounded) representatives to the driver, ordered by cluster and rank."""
    rows = reps.orderBy("cluster_id", "rep_rank").collect()
    return [(r["cluster_id"], list(r["coords"])) for r in rows]


@tidy
def cure(full: DataFrame, sample: DataFrame, k: int, n: int, alpha: float, dim: int):
    """Cluster ``sample`` by single linkage, pick and shrink representatives, label ``full``.

    Returns ``(assignments, picks, moved)``: ``(point_id, cluster_id, distance)`` for every
    row of ``full``, the representatives before shrinking and after.
    """
    distinct = cut_lineage(distinct_points(sample))
    clusters = cut_lineage(cut_tree(distinct, minimum_spanning_tree(distinct, dim), k))
    centroids = cluster_centroids(clusters, dim)
    picks = cut_lineage(pick_representatives(clusters, n, dim))
    moved = cut_lineage(shrink_representatives(picks, centroids, alpha))
    labels = assign_to_representatives(full, collect_representatives(moved), dim)
    return labels, picks, moved
