"""Streaming jobs: final state equals the batch answer, and a restart resumes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.streaming import merges, ratings

LINE_SCHEMA = (
    "line_id bigint, receipt_id bigint, shop_id bigint, product_id bigint, quantity int, "
    "unit_price double, channel string, sold_at timestamp, loaded_at timestamp"
)
T0 = dt.datetime(2026, 1, 5, 10, 0)


def line(i, receipt, product, day=0, late_days=0):
    sold = T0 + dt.timedelta(days=day)
    return (i, receipt, 1001, product, 1, 1.0, "store", sold, sold + dt.timedelta(days=late_days, minutes=5))


# Lines of three made-up receipts: receipt 1 arrives in two batches and has a repeated
# delivery, receipt 3 has a line without a product.
BATCHES = [
    [line(1, 1, 10), line(2, 1, 11), line(3, 2, 10)],
    [line(4, 1, 12), line(1, 1, 10), line(5, 3, None), line(6, 3, 11, day=1)],
    [line(7, 2, 12, day=1), line(8, 2, 11, day=2, late_days=3), line(9, 3, 10, day=2)],
]


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))


def stream_of(spark, folder):
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def batch_baskets(spark, batches):
    rows = [r for b in batches for r in b]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    return df.groupBy(F.col("receipt_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("product_id")).alias("items")
    )


def as_set(df, *cols):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect()}


def test_rating_cells_stream_keeps_latest_event(spark):
    schema = "rating_id bigint, user_id bigint, product_id bigint, score double, rated_at timestamp, ingested_at timestamp, device string, review string"
    t = dt.datetime(2026, 2, 1)
    first = [(1, 1, 5, 4.0, t, t, None, None), (2, 1, 6, 3.0, t, t, None, None)]
    # A late event with an older rating time, a repeat, and a null score.
    second = [(3, 1, 5, 1.0, t - dt.timedelta(days=1), t, None, None), (2, 1, 6, 3.0, t, t, None, None),
              (4, 1, 6, None, t + dt.timedelta(days=1), t, None, None)]
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    got = as_set(ratings.rating_cells_stream(stream, out), "row_id", "col_id", "value")
    assert got == {(1, 5, 4.0), (1, 6, 3.0)}


def test_merging_again_adds_only_new_rows(spark):
    rows = [r for b in BATCHES for r in b]
    store = tempfile.mkdtemp()

    def merged(some):
        return as_set(merges.merge_receipt_lines(spark, spark.createDataFrame(some, LINE_SCHEMA), store), "product_id", "support")

    want = as_set(its.frequent_items(batch_baskets(spark, BATCHES), 1e-9), "item", "support")
    merged(rows[:3])
    assert merged(rows) == merged(rows) == want
    # One more receipt of a day that was merged before.
    assert dict(merged(rows + [line(10, 4, 10)]))[10] == dict(want)[10] + 1


def test_rating_merge_keeps_the_latest_line_in_any_order(spark):
    def merged(*rows):
        lines = spark.createDataFrame(list(rows), "line_id long, file_name string, line_no long, line string")
        return as_set(merges.merge_rating_lines(spark, lines, store), "row_id", "col_id", "value", "file_name", "line_no")

    store = tempfile.mkdtemp()
    later = [(1, "b.csv", 0, "row,col,value"), (2, "b.csv", 1, "1,1,3"), (3, "b.csv", 2, "\t1 ,\t1\t,4"), (4, "b.csv", 3, "x,1,1")]
    assert merged(*later) == {(1, 1, 4.0, "b.csv", 2)}
    # A file that sorts before the stored one, and a white-space line.
    first = [(5, "a.csv", 1, "1,1,5"), (6, "a.csv", 2, "2,1,5"), (7, "a.csv", 3, " \t ")]
    assert merged(*first) == merged(*later) == {(1, 1, 4.0, "b.csv", 2), (2, 1, 5.0, "a.csv", 2)}
    rejected = spark.read.parquet(f"{store}/v=000001/*/quarantine")
    assert as_set(rejected, "line", "reason") == {("x,1,1", "row_id")}
