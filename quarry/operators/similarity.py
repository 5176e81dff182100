"""Items that users rate alike, by the cosine of their rating columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.factorization import COL, ROW, VALUE
from quarry.operators.ordering import with_positions
from quarry.session import cut_lineage, tidy


def _nearest(sums: np.ndarray, ids: np.ndarray, others: np.ndarray, n: int) -> pd.DataFrame:
    """The ``n`` greatest of every row of ``sums`` above 0, ties to the earlier; names are ``ids`` and ``others``."""
    own, met = sums.any(axis=1), sums.any(axis=0)  # most blocks share few rows
    sums, ids, others = sums[np.ix_(own, met)], ids[own], others[met]
    if not sums.size:
        return pd.DataFrame({COL: ids, "similar_id": ids, "similarity": 0.0})
    # Sums differ in their last digits with the order of rows; that must not decide a tie.
    score = np.where(sums > 0, np.round(sums, 12), -1)
    last = max(0, score.shape[1] - n)
    least = np.partition(score, last, axis=1)[:, last, None]
    tied = score == least
    room = n - (score > least).sum(axis=1, keepdims=True)
    i, j = ((score >= 0) & ((score > least) | (tied & (tied.cumsum(axis=1) <= room)))).nonzero()
    return pd.DataFrame({COL: ids[i], "similar_id": others[j], "similarity": sums[i, j]})


@tidy
def similar_columns(cells: DataFrame, n: int, block: int = 2048) -> DataFrame:
    """``(col_id, rank, similar_id, similarity)``: the ``n`` columns most similar to each column.

    Similarity is the cosine over all rows, cells without a positive value counting as 0. Only
    columns that share a row are similar; ties go to the smaller id.

    Columns are dealt into blocks of ``block``, next to others with the same longest row. Each two blocks
    that share a row meet in a task, which sums the products of their cells and keeps the ``n`` best of
    every column. So a row's cells travel once for each block that it reaches, and its pairs not at all.
    """
    positive = cut_lineage(cells.where(F.col(VALUE) > 0).select(ROW, COL, VALUE))
    lengths = positive.groupBy(ROW).agg(F.count(F.lit(1)).alias("_cells"))
    columns = positive.join(lengths, ROW).groupBy(COL).agg(
        F.sqrt(F.sum(F.col(VALUE) * F.col(VALUE))).alias("_norm"), F.max(F.struct("_cells", ROW)).alias("_longest")
    )
    placed = with_positions(columns, [F.col("_longest"), F.col(COL)], "_pos").withColumn("tile", F.expr(f"(_pos - 1) div {block}"))
    in_tile = Window.partitionBy("tile").orderBy(COL)
    placed = cut_lineage(placed.select(COL, "_norm", "tile", (F.row_number().over(in_tile) - 1).alias("at")))
    parts = cut_lineage(
        positive.join(placed, COL)
        .groupBy(ROW, "tile")
        .agg(F.collect_list(F.struct("at", COL, (F.col(VALUE) / F.col("_norm")).alias("v"))).alias("c"))
        .select(ROW, "tile", "c.at", f"c.{COL}", "c.v")
    )
    a, b = (parts.select(ROW, *[F.col(x).alias(f"{x}_{end}") for x in ("tile", "at", COL, "v")]) for end in "ab")
    # A single cell has no pair in its own block.
    met = a.join(b, ROW).where("tile_a < tile_b or (tile_a = tile_b and size(at_a) > 1)").drop(ROW)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tiles, sums, ids = None, None, None

        def found() -> Iterator[pd.DataFrame]:
            if tiles is None:
                return
            if tiles[0] == tiles[1]:
                np.fill_diagonal(sums, 0)
            else:
                yield _nearest(sums.T, ids[1], ids[0], n)
            yield _nearest(sums, ids[0], ids[1], n)

        for batch in batches:
            for tile_a, at_a, ids_a, v_a, tile_b, at_b, ids_b, v_b in batch.itertuples(index=False):
                if tiles != (tile_a, tile_b):
                    yield from found()
                    tiles, sums, ids = (tile_a, tile_b), np.zeros((block, block)), np.zeros((2, block), np.int64)
                sums[at_a[:, None], at_b] += np.multiply.outer(v_a, v_b)
                ids[0, at_a], ids[1, at_b] = ids_a, ids_b
        yield from found()

    # Few bytes make much work here, so the number of tasks follows the blocks.
    tiles = int(placed.agg(F.max("tile")).first()[0] or 0) + 1
    tasks = min(tiles * (tiles + 1) // 2, max(4 * cells.sparkSession.sparkContext.defaultParallelism, tiles))
    keys = ["tile_a", "tile_b"]
    best = met.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInPandas(
        compare, f"{COL} long, similar_id long, similarity double"
    )
    order = Window.partitionBy(COL).orderBy(F.round("similarity", 12).desc(), "similar_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return cut_lineage(ranked.select(COL, "rank", "similar_id", "similarity"))
