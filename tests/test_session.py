"""Tables that jobs store on their way: what a result still reads stays, the rest goes."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.plans.file_jobs import cure_files
from quarry.session import checkpoint_dir, cut_lineage, tidy


def folders(spark) -> set[str]:
    return set(os.listdir(urlparse(checkpoint_dir(spark)).path))


def test_only_tables_that_the_result_reads_stay(spark):
    before = folders(spark)

    @tidy
    def inner():
        first = cut_lineage(spark.range(5))
        second = cut_lineage(first.select((F.col("id") * 2).alias("id")))
        return second.where("id > 2"), len(folders(spark) - before)

    @tidy
    def outer():
        found, stored = inner()
        assert stored == 2 and len(folders(spark) - before) == 1
        return cut_lineage(found)

    result = outer()
    assert len(folders(spark) - before) == 1
    assert sorted(r.id for r in result.collect()) == [4, 6, 8]


def test_storing_a_table_takes_one_job(spark):
    table = spark.range(5).select("id", F.array("id").alias("ids"))
    spark.sparkContext.setJobGroup("store", "store a table")
    try:
        stored = cut_lineage(table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("store")) == 1
    assert sorted(map(tuple, stored.collect())) == [(i, [i]) for i in range(5)]


def test_loops_leave_one_table(spark):
    before = folders(spark)
    chain = spark.range(30).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(31), chain)
    assert len(folders(spark) - before) == 1
    assert {r.component for r in found.collect()} == {0}


def test_clustering_files_leaves_its_outputs(spark, tmp_path):
    rows = [(f"points/{kind}-a.csv", i, f"{i % 5 + 100 * (i % 2)},{i}") for kind in ("sample", "full") for i in range(20)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    before = folders(spark)
    labelled = cure_files(spark, lines, 2, 2, 0.2, f"{tmp_path}/out")
    assert labelled.count() == 20 and len(folders(spark) - before) == 1
    assert sorted(os.listdir(tmp_path / "out")) == ["assignments", "quarantine", "representatives"]


def test_tables_behind_an_rdd_stay(spark):
    @tidy
    def job():
        return cut_lineage(spark.range(5)).rdd.map(lambda r: (r.id * 2,)).toDF(["id"])

    assert sorted(r.id for r in job().collect()) == [0, 2, 4, 6, 8]
