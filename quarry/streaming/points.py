"""Labelling points as they stream in, against fixed representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.clustering import assign_to_representatives
from quarry.streaming.receipts import _run


def assign_clusters_stream(
    points: DataFrame, reps: list[tuple[int, list[float]]], dataset: str, dim: int, out_dir: str
) -> DataFrame:
    """Label each arriving point of ``dataset`` with ``dim`` coordinates; count the others.

    Labels go to an exactly-once Parquet sink, so resuming after a stop labels no point twice.
    Rejected rows are counted by a running aggregate logged per batch.
    """
    valid = (F.col("dataset") == dataset) & F.col("coords").isNotNull() & (F.size("coords") == dim)
    labels = assign_to_representatives(points.where(valid), reps, dim)
    _run(
        labels.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/labels"),
        f"{out_dir}/_state/labels",
    )
    rejected = points.where(~valid | F.col("coords").isNull()).groupBy().agg(
        F.count(F.lit(1)).alias("rejected")
    )

    def log(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/rejected")

    _run(rejected.writeStream.outputMode("complete").foreachBatch(log), f"{out_dir}/_state/rejected")
    return points.sparkSession.read.parquet(f"{out_dir}/labels")
