"""Streaming upkeep of the latest rating per (user, product)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.streaming.receipts import _run


def rating_cells_stream(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Consume the stream and return the kept event per cell: the latest by
    (rated_at, ingested_at, rating_id) over everything seen.

    The state store holds the latest event key per cell; a late event with an older key never
    replaces it and a repeated delivery changes nothing. Updated cells are appended to a
    changelog with their batch id; reading keeps the greatest key per cell, so a replayed batch
    is harmless.
    """
    key = F.struct("rated_at", "ingested_at", "rating_id", F.col("score").cast("double").alias("score"))
    latest = (
        ratings.where(F.col("score").isNotNull())
        .groupBy(F.col("user_id").alias("row_id"), F.col("product_id").alias("col_id"))
        .agg(F.max(key).alias("kept"))
    )

    def log(df: DataFrame, batch_id: int) -> None:
        df.write.mode("append").parquet(f"{out_dir}/changelog")

    _run(latest.writeStream.outputMode("update").foreachBatch(log), f"{out_dir}/_state/cells")
    cells = ratings.sparkSession.read.parquet(f"{out_dir}/changelog")
    return cells.groupBy("row_id", "col_id").agg(F.max("kept").alias("k")).select(
        "row_id", "col_id", F.col("k.score").alias("value"), F.col("k.rated_at").alias("rated_at")
    )
