"""Global positions (1..n) in a sort order without funnelling rows through one task.

A window with no partition key would move every row into a single task. Instead the rows are
range-partitioned and sorted, each row records its partition and its place inside it, and a
small table of per-partition counts (one row per partition) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order_by: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n following ``order_by``; the order must have no ties."""
    tagged = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    # Freeze the ids: they depend on the partitioning of this particular evaluation.
    tagged = cut_lineage(tagged)
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this small window is cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_local") + 1)
        .drop("_mid", "_pid", "_local", "_off")
    )


def top_k(df: DataFrame, order_by: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k (fewer if fewer rows).

    ``orderBy().limit()`` keeps a top-k per partition before merging, so only k rows per
    partition travel; numbering then runs over at most k rows.
    """
    head = df.orderBy(*order_by).limit(int(k))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
