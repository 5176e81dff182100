"""Jobs over raw text files delivered as line tables (basket, rating and point files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.operators import itemsets as its
from quarry.operators.ordering import with_positions
from quarry.sources import basket_files as bf
from quarry.sources import point_files as pf
from quarry.sources import rating_files as rf
from quarry.sources.sinks import write_assignments, write_itemsets, write_representatives
from quarry.sources.tables import read_table
from quarry.sources.text import read_delivered_files, read_lines_in_order
from quarry.session import cut_lineage, tidy, work_path


def _id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_text").where(F.startswith("file_name", F.lit("baskets/ids/")))


def _sku_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_text").where(F.startswith("file_name", F.lit("baskets/skus/")))


def read_id_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket row per line of the integer basket files, with its rejected-token count."""
    return bf.read_id_baskets(_id_lines(spark, data_dir)).drop("line_id")


def read_sku_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket row per line of the sku basket files."""
    return bf.read_sku_baskets(_sku_lines(spark, data_dir)).drop("line_id")


def quarantine_basket_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of the integer basket files that is not an item id."""
    return bf.quarantine_basket_tokens(_id_lines(spark, data_dir))


@tidy
def mine_basket_lines(lines: DataFrame, s: float, out_dir: str, chunks: int = 4) -> DataFrame:
    """Lines of integer basket files → SON two-pass mining at ratio ``s`` → ordered itemset text.

    Writes the itemsets and the rejected-token count under ``out_dir``.
    """
    parsed = cut_lineage(bf.read_id_baskets(lines))
    parsed.agg(F.sum("rejected").alias("rejected_tokens")).write.parquet(f"{out_dir}/rejected")
    found = its.frequent_itemsets(bf.as_baskets(parsed), s, method="son", chunks=chunks)
    found = cut_lineage(found)
    write_itemsets(found, f"{out_dir}/itemsets")
    return found


def son_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = 0.02, chunks: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Frequent itemsets of the delivered integer basket files; see :func:`mine_basket_lines`."""
    return mine_basket_lines(_id_lines(spark, data_dir), s, out_dir or work_path(spark, "son_itemsets"), chunks)


@tidy
def bounded_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = 0.02, max_size: int = 4, out_dir: str | None = None
) -> DataFrame:
    """Sku basket files → frequent itemsets of at most ``max_size`` items → itemset text."""
    out_dir = out_dir or work_path(spark, "bounded_itemsets")
    parsed = bf.read_sku_baskets(_sku_lines(spark, data_dir))
    found = cut_lineage(its.bounded_itemsets(bf.as_baskets(parsed), s, max_size))
    write_itemsets(found, f"{out_dir}/itemsets", ordered=False)
    return found


def read_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the rating files with their file order; writes the rejected lines."""
    return rf.accept_ratings(read_table(spark, data_dir, "rating_text"), work_path(spark, "rating_quarantine"))


def quarantine_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that cannot be used, with the reason."""
    return rf.quarantine_rating_lines(read_table(spark, data_dir, "rating_text"))


def read_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lines parsed into coordinate arrays; writes the rejected lines."""
    return pf.accept_points(read_table(spark, data_dir, "point_text"), work_path(spark, "point_quarantine"))


def quarantine_point_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point lines that cannot be read as points."""
    return pf.quarantine_point_lines(read_table(spark, data_dir, "point_text"))


@tidy
def cure_lines(
    spark: SparkSession, sample_lines: DataFrame, full_lines: DataFrame, k: int, n: int, alpha: float, out_dir: str
) -> DataFrame:
    """CURE over lines of point files: the sample is clustered, the full files are labelled.

    Lines with unusable fields or without two coordinates go to ``out_dir/quarantine``; the
    representatives (before shrinking) to ``out_dir/representatives``; the labelled full points
    as ``x,y,cluster`` text to ``out_dir/assignments``.
    """
    marked = [
        pf.judge_point_lines(lines).withColumn("sampled", F.lit(sampled))
        for lines, sampled in ((sample_lines, True), (full_lines, False))
    ]
    judged = cut_lineage(marked[0].unionByName(marked[1]))
    judged.where(F.col("coords").isNull() | (F.size("coords") != 2)).select(
        "file_name", "line_no", "line"
    ).write.parquet(f"{out_dir}/quarantine")
    good = judged.where(F.size("coords") == 2).select(
        "file_name", "line_no", "coords", "sampled"
    )
    # Point ids: positions in file order, unique and stable.
    numbered = cut_lineage(with_positions(good, [F.col("sampled"), F.col("file_name"), F.col("line_no")], "point_id"))
    sample = numbered.where("sampled").select("point_id", "coords")
    full = numbered.where("not sampled")
    labels, picks, _ = cl.cure(full.select("point_id", "coords"), sample, k, n, alpha, 2)
    write_representatives(picks, f"{out_dir}/representatives")
    labelled = cut_lineage(
        full.join(labels, "point_id").select(
            "file_name",
            "line_no",
            F.col("coords")[0].alias("x"),
            F.col("coords")[1].alias("y"),
            F.col("cluster_id").cast("int"),
        )
    )
    write_assignments(labelled, [F.col("file_name"), F.col("line_no")], f"{out_dir}/assignments")
    return labelled


def cure_files(spark: SparkSession, lines: DataFrame, k: int, n: int, alpha: float, out_dir: str) -> DataFrame:
    """:func:`cure_lines` where names tell sample files (``points/sample-…``) from full ones (``points/full-…``)."""
    sample, full = (lines.where(F.startswith("file_name", F.lit(f"points/{kind}-"))) for kind in ("sample", "full"))
    return cure_lines(spark, sample, full, k, n, alpha, out_dir)


def cure_job(
    spark: SparkSession, data_dir: str, k: int = 3, n: int = 4, alpha: float = 0.2
) -> DataFrame:
    """Whole CURE job over the point files; one row per valid full-file point."""
    out_dir = work_path(spark, "cure_files")
    return cure_files(spark, read_table(spark, data_dir, "point_text"), k, n, alpha, out_dir)


def write_assignments_job(
    spark: SparkSession, data_dir: str, k: int = 3, n: int = 4, alpha: float = 0.2
) -> DataFrame:
    """The written ``x,y,cluster`` lines of the CURE job, read back in order."""
    out_dir = work_path(spark, "cure_files")
    cure_files(spark, read_table(spark, data_dir, "point_text"), k, n, alpha, out_dir)
    return read_lines_in_order(spark, f"{out_dir}/assignments")


def mine_basket_files(spark: SparkSession, paths: list[str], s: float, out_dir: str) -> DataFrame:
    """Mine every frequent itemset of the integer basket files at ``paths``; see :func:`mine_basket_lines`."""
    return mine_basket_lines(read_delivered_files(spark, paths), s, out_dir)


def cluster_point_files(
    spark: SparkSession, sample_paths: list[str], full_paths: list[str], k: int, n: int, alpha: float, out_dir: str
) -> DataFrame:
    """Cluster the points of the sample files and label those of the full files; see :func:`cure_lines`."""
    sample, full = (read_delivered_files(spark, paths) for paths in (sample_paths, full_paths))
    return cure_lines(spark, sample, full, k, n, alpha, out_dir)
