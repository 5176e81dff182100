"""Connected components of an undirected graph held as DataFrames.

Labels start as the vertex ids. Each round every edge offers the smaller label of its two ends
to both ends, and then every vertex jumps to the label of its label (pointer jumping), which
halves chains instead of walking them one step per round. The loop ends when no label changes;
each round is checkpointed so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, tidy


@tidy
def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` where ``component`` is the smallest vertex id of the component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (both directions are
    implied). Isolated vertices are their own components.
    """
    labels = cut_lineage(vertices.select("id", F.col("id").alias("label")).distinct())
    e = cut_lineage(
        edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    )
    while True:
        ends = e.join(labels.select(F.col("id").alias("src"), F.col("label").alias("ls")), "src").join(
            labels.select(F.col("id").alias("dst"), F.col("label").alias("ld")), "dst"
        )
        low = F.least("ls", "ld")
        offers = ends.select(F.col("src").alias("id"), low.alias("offer")).unionByName(
            ends.select(F.col("dst").alias("id"), low.alias("offer"))
        )
        best = offers.groupBy("id").agg(F.min("offer").alias("offer"))
        moved = labels.join(best, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = moved.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        jumped = moved.join(parent, "label", "left").select(
            "id", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.select("id", F.col("label").alias("old")), "id")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))
