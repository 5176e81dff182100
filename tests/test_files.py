"""Text files read by path, their rejected lines, and the text outputs."""

from __future__ import annotations

import os
import tempfile

from quarry.operators import clustering as cl
from quarry.operators import itemsets as its
from quarry.plans import factor_jobs, file_jobs
from quarry.sources import  text


def write_files(**files: bytes) -> str:
    folder = tempfile.mkdtemp()
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    return folder


def test_lines_keep_their_file_and_position(spark):
    folder = write_files(a=b"1,2\r\n\n x\t\r\r\nlast", b="é z\n".encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5")
    try:
        found = {(os.path.basename(r.file_name), r.line_no, r.line) for r in text.read_text_lines(spark, folder).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {("a", 1, "1,2"), ("a", 2, ""), ("a", 3, " x\t\r"), ("a", 4, "last"), ("b", 1, "é z")}


def test_one_cluster_has_no_distances(spark):
    members = spark.createDataFrame([(1, [0.0, 0.0], 4), (2, [1.0, 0.0], 4)], "point_id long, coords array<double>, cluster_id long")
    assert cl.cluster_distances(members, 2).count() == 0


def test_linkage_cut_links_at_the_exact_distance(spark):
    # Made up: a chain with steps of exactly 1, then a step just over 1, and a repeated point.
    xs = [0.0, 1.0, 2.0, 3.0000001, 3.5, 3.5, -40.0]
    points = spark.createDataFrame([(i, [x, 0.0]) for i, x in enumerate(xs)], "point_id long, coords array<double>")
    found = {r.point_id: r.cluster_id for r in cl.linkage_cut(points, 1.0, 2).collect()}
    assert found == {6: 0, 0: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: 2}


def test_pruned_baskets_keep_emptied_ones(spark):
    baskets = spark.createDataFrame([(1, [1, 2]), (2, [2, 3]), (3, [4]), (4, [])], "basket_id long, items array<long>")
    found = {r.basket_id: r["items"] for r in its.prune_baskets(baskets, 0.5).collect()}
    assert found == {1: [2], 2: [2], 3: [], 4: []}


def test_programs_run_from_paths(spark, tmp_path):
    """Files named against the order of their delivery, each rating file with a header of its own."""

    def write(name: str, content: str) -> str:
        path = tmp_path / name
        path.write_bytes(content.encode())
        return str(path)

    baskets = [write("b 2.txt", "1,2,3\n2,1\n"), write("b%1.txt", "1, 2\n\n7")]
    found = file_jobs.mine_basket_files(spark, baskets, 0.6, f"{tmp_path}/son")
    assert {tuple(r["items"]): r["support"] for r in found.collect()} == {(1,): 3, (2,): 3, (1, 2): 3}
    assert [r.line for r in text.read_lines_in_order(spark, f"{tmp_path}/son/itemsets").orderBy("line_no").collect()] == ["1", "2", "(1,2)"]

    # The newest value of the only cell is 4. With one factor, reg 0.01 and a 1 x 1 matrix:
    # p = 4 / (1 + 0.01), then q = 4 p / (p^2 + 0.01).
    ratings = [write("z.csv", "1,1,9\n1,1,2\n"), write("a.csv", "row,col,value\n1,1,4\n1,5,3\n")]
    p = 4 / 1.01
    q = 4 * p / (p * p + 0.01)
    trace = factor_jobs.factorize_rating_files(spark, ratings, 1, f"{tmp_path}/als", rank=1, iterations=1).collect()
    assert [round(r.rmse, 9) for r in trace] == [round(abs(4 - p * q), 9)]

    sample = [write("s.csv", "0,0\r\n0,1\r\n9,9\r\n9,8")]
    full = [write("f2.csv", "8,8\nnan,1\n"), write("f1.csv", "1,1\n")]
    file_jobs.cluster_point_files(spark, sample, full, 2, 2, 0.5, f"{tmp_path}/cure")
    lines = text.read_lines_in_order(spark, f"{tmp_path}/cure/assignments").orderBy("line_no").collect()
    assert [r.line for r in lines] == ["8.000000,8.000000,1", "1.000000,1.000000,0"]
