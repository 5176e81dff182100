"""Merges of arriving rows into stored tables that survive replays and restarts.

A store is a folder of versions, one per merge: ``<store>/v=<number>/<attempt>/...``. Every
attempt writes to a new folder, its main table last, so a version exists exactly when that table
carries its commit marker; an attempt cut short is ignored. Rows are compared with what is
stored, never skipped by name: merging rows again changes nothing, and rows that come late for
a day or file merged before still count. One merge takes any number of days or files at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import utc_date
from quarry.session import completed_attempt, cut_lineage
from quarry.sources.rating_files import judge_rating_lines


def committed_versions(spark: SparkSession, store: str, table: str) -> list[str]:
    """Folders of the store's versions in order; ``table`` is the one written last."""
    found: list[str] = []
    while done := completed_attempt(spark, _version(store, len(found) + 1), table):
        found.append(done)
    return found


def _version(store: str, number: int) -> str:
    return f"{store}/v={number:06d}"


def _attempt(store: str, prior: list[str]) -> str:
    return f"{_version(store, len(prior) + 1)}/attempt-{uuid.uuid4().hex[:12]}"


def merge_receipt_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Merge receipt lines into the per-product receipt counts; return the current table.

    Each (receipt, product) pair that no earlier version holds adds one to its product's
    ``support``. Pairs are stored with the UTC day they were first loaded.
    """
    prior = committed_versions(spark, store, "support")
    attempt = _attempt(store, prior)
    pairs = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("receipt_id", "product_id")
        .agg(utc_date(F.min("loaded_at")).alias("loaded_on"))
    )
    if prior:
        stored = spark.read.parquet(*[f"{v}/pairs" for v in prior])
        pairs = pairs.join(stored, ["receipt_id", "product_id"], "left_anti")
    pairs.write.parquet(f"{attempt}/pairs")
    support = spark.read.parquet(f"{attempt}/pairs").groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    if prior:
        both = support.unionByName(spark.read.parquet(f"{prior[-1]}/support"))
        support = both.groupBy("product_id").agg(F.sum("support").alias("support"))
    support.write.parquet(f"{attempt}/support")
    return spark.read.parquet(f"{attempt}/support")


def merge_rating_lines(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Upsert lines of rating files into the cell table; return the current cells.

    The line latest by (file_name, line_no) wins its cell, whichever merge brought it. Rejected
    lines go to the version's ``quarantine`` table and change nothing.
    """
    prior = committed_versions(spark, store, "cells")
    attempt = _attempt(store, prior)
    judged = cut_lineage(judge_rating_lines(lines))
    judged.where("reason is not null").select("file_name", "line_no", "line", "reason").write.parquet(
        f"{attempt}/quarantine"
    )
    cells = judged.where("reason is null").select("row_id", "col_id", "value", "file_name", "line_no")
    if prior:
        cells = cells.unionByName(spark.read.parquet(f"{prior[-1]}/cells"))
    latest = F.max(F.struct("file_name", "line_no", "value")).alias("w")
    cells.groupBy("row_id", "col_id").agg(latest).select(
        "row_id", "col_id", "w.value", "w.file_name", "w.line_no"
    ).write.parquet(f"{attempt}/cells")
    return spark.read.parquet(f"{attempt}/cells")
