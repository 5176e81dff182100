"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a cosine of ``c`` is a distance of ``sqrt(2 - 2 c)``, so near-duplicates are the
pairs within a fixed radius. Pivots cut the space into cells: a vector lives in the cell of its
nearest pivot. By the triangle inequality, a partner within radius ``r`` can only live in a cell
whose pivot is at most ``2 r`` farther than the vector's own, so the vector is also sent there as
a guest. Cells are then joined independently, and large ones in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, tidy


def unit_rows(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of length 1; those shorter than ``width`` end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def linked_groups(hit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Connected parts of a boolean matrix with a true cell in every row: their rows and columns."""
    rows_left, columns_left = np.ones(hit.shape[0], bool), np.ones(hit.shape[1], bool)
    while rows_left.any():
        new = np.array([rows_left.argmax()])
        rows, columns = [], []
        while len(new):
            rows_left[new] = False
            rows.append(new)
            reached = np.flatnonzero(hit[new].any(axis=0) & columns_left)
            columns_left[reached] = False
            columns.append(reached)
            new = np.flatnonzero(hit[:, reached].any(axis=1) & rows_left)
        yield np.concatenate(rows), np.concatenate(columns)


def link_counts(vectors: DataFrame, cosine: float, block: int, max_pivots: int) -> DataFrame:
    """``(id, links, near)`` for linked rows of ``vectors`` (``id, copies, embedding``; all distinct).

    A row comes once for every block that links it. ``links`` counts the other vectors it links
    to there, copies included, and ``near`` is an ``id`` connected to it.
    """
    spark = vectors.sparkSession
    total, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    found = "id long, links long, near long"
    if not total:
        return spark.createDataFrame([], found)
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(min(max_pivots, -(-total // block))).select("embedding")
    pivots = unit_rows(sample.toPandas()["embedding"], width)
    radius = float(np.sqrt(2 - 2 * cosine))

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        away = np.sqrt(np.maximum(0, 2 - 2 * unit_rows(embedding, width) @ pivots.T))
        home = away.argmin(axis=1)
        # A pair of two cells is found in the lower one, so guests only go down.
        near = away <= away.min(axis=1)[:, None] + 2 * radius + 1e-9
        return pd.Series([[h, *np.flatnonzero(n[:h])] for h, n in zip(home, near)])

    placed = cut_lineage(vectors.withColumn("cells", cells("embedding")))
    spots = placed.select("id", "copies", "embedding", F.posexplode("cells").alias("rank", "cell")).withColumn(
        "at_home", F.col("rank") == 0
    )
    # One row per pivot.
    sizes = spots.groupBy("cell").agg(
        F.ceil(F.count_if("at_home") / block).alias("home_blocks"), F.ceil(F.count(F.lit(1)) / block).alias("all_blocks")
    )
    spots = spots.join(F.broadcast(sizes), "cell").where("home_blocks > 0")
    own = F.xxhash64("id")
    columns = ["cell", "id", "copies", "embedding", "at_home"]
    hosts = spots.where("at_home").select(
        *columns, F.lit(True).alias("host"), F.pmod(own, "home_blocks").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("all_blocks") - 1)).alias("j"),
    )
    guests = spots.select(
        *columns, F.lit(False).alias("host"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("home_blocks") - 1)).alias("i"), F.pmod(own, "all_blocks").alias("j"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        host, guest = rows[rows["host"]], rows[~rows["host"]]
        a, b = unit_rows(host["embedding"], width), unit_rows(guest["embedding"], width)
        hit = np.concatenate([np.zeros((0, len(b)), bool), *(a[k : k + 512] @ b.T >= cosine for k in range(0, len(a), 512))])
        a_id, b_id = host["id"].to_numpy(), guest["id"].to_numpy()
        hit &= a_id[:, None] != b_id
        # Vectors at home here are hosts of another comparison, where their own links count.
        a_links = hit @ guest["copies"].to_numpy()
        b_links = (host["copies"].to_numpy() @ hit) * ~guest["at_home"].to_numpy()
        near = []
        linked_a, linked_b = np.flatnonzero(hit.any(axis=1)), np.flatnonzero(hit.any(axis=0))
        for r, c in linked_groups(hit[np.ix_(linked_a, linked_b)]):
            r, c = linked_a[r], linked_b[c]
            ids = np.concatenate([a_id[r], b_id[c]])
            near.append(pd.DataFrame({"id": ids, "links": np.concatenate([a_links[r], b_links[c]]), "near": ids.min()}))
        return pd.concat(near) if near else pd.DataFrame({"id": [], "links": [], "near": []}, dtype="int64")

    return hosts.unionByName(guests).groupBy("cell", "i", "j").applyInPandas(compare, found)


@tidy
def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.95, block: int = 4096, max_pivots: int = 1024
) -> DataFrame:
    """Link all rows of ``vectors`` (``vec_id``, ``embedding``) with a cosine of at least ``cosine``.

    Returns one row per input row: ``vec_id``; ``n_links``, the other vectors linked to it
    directly; ``component_id``, the smallest ``vec_id`` reachable by links; and ``kept``, whether
    that is its own. Rows without a ``vec_id`` are kept only where no row of their component has
    one. Null, empty and zero vectors and those with a null or non-finite component
    link with nothing. A shorter vector counts as ending in zeros. Equal vectors are compared
    once. Other columns are ignored.

    ``block`` bounds the vectors of either side that a task compares at once, and ``max_pivots``
    those held by the driver.
    """
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.select("vec_id", "embedding")
    # Vectors are told apart by an id of their own, as a vec_id can be null or shared.
    distinct = cut_lineage(
        rows.where(usable)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    links = cut_lineage(link_counts(distinct.drop("first_id"), cosine, block, max_pivots))
    groups = connected_components(
        links.select("id"), links.select(F.col("id").alias("src"), F.col("near").alias("dst"))
    )
    names = cut_lineage(
        groups.join(distinct.select("id", "first_id"), "id").groupBy("component").agg(F.min("first_id").alias("smallest"))
    )
    linked = links.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id").join(names, "component")
    found = distinct.join(linked, "id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("smallest", "first_id").alias("component_id"),
    )
    return rows.join(cut_lineage(found), "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce("component_id", "vec_id").eqNullSafe(F.col("vec_id")).alias("kept"),
    )
