"""Running totals inside groups that may be far larger than one task should hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, group: str, order: list[str], amount: Column, name: str, buckets: int = 256
) -> DataFrame:
    """Add ``name``: the total of ``amount`` over the rows before this one in its group.

    A group is cut into ``buckets`` by a hash of ``order``, so a group with a third of all rows
    still spreads over many tasks. Rows follow each other by bucket and then by ``order``; the
    totals of earlier buckets come from a table with one row per group and bucket. ``rows`` is
    read twice and should be a stored table. ``group`` must not be null.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn("_amount", amount)
    keys = [group, "_bucket"]
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(*keys)
        .agg(F.sum("_amount").alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.withColumn("_inside", F.coalesce(F.sum("_amount").over(before), F.lit(0)))
        .join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_amount", "_inside", "_offset")
    )
