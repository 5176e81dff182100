"""Itemset jobs over shop receipts (``purchase_lines``, ``catalog``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import itemsets as its
from quarry.operators.closed_itemsets import closed_itemsets
from quarry.operators.rules import association_rules, item_families, suggest_items
from quarry.sources.basket_files import read_id_baskets
from quarry.sources.purchases import (
    attribute_baskets,
    distinct_lines,
    product_baskets,
    receipt_baskets,
    shop_baskets,
    weekly_baskets,
)
from quarry.sources.sinks import write_itemsets
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines_in_order
from quarry.session import cut_lineage, tidy, work_path

# Support ratio of the receipt jobs: a set is frequent on at least 1% of receipts.
DEFAULT_S = 0.01


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_lines")


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_baskets(_lines(spark, data_dir))


def receipt_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket row per receipt with its distinct products and first sale time."""
    return receipt_baskets(_lines(spark, data_dir))


def support_threshold_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Number of receipts and the minimum basket count for ratio ``s``."""
    return its.support_threshold(_baskets(spark, data_dir), s)


def frequent_items_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Products on at least ``T`` receipts, with their receipt counts."""
    return its.frequent_items(_baskets(spark, data_dir), s)


def prune_baskets_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Every receipt reduced to its frequent products; emptied receipts are kept."""
    pruned = its.prune_baskets(_baskets(spark, data_dir), s)
    return pruned.select(F.col("basket_id").alias("receipt_id"), "items")


def pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt counts of every product pair bought together at least once."""
    return its.pair_counts(_baskets(spark, data_dir))


def itemset_counts_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, k: int = 3
) -> DataFrame:
    """Counts of every size-k set of frequent products found in a pruned receipt."""
    return its.itemset_counts(_baskets(spark, data_dir), s, k)


def apriori_candidates_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Product triples all of whose pairs are frequent."""
    return its.apriori_candidates(_baskets(spark, data_dir), s, 3)


def son_candidates_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, chunks: int = 4
) -> DataFrame:
    """First SON pass over receipt chunks ``receipt_id mod chunks``."""
    return its.son_candidates(_baskets(spark, data_dir), s, chunks)


def candidate_support_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, chunks: int = 4
) -> DataFrame:
    """Second SON pass: exact receipt support of every first-pass candidate."""
    baskets = _baskets(spark, data_dir)
    return its.candidate_support(baskets, its.son_candidates(baskets, s, chunks))


@tidy
def given_sets_support_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many receipts hold all products of each set that the integer basket files list.

    Buyers and promotions name sets of products in such files; the counts tell which of them
    customers really take together.
    """
    lines = read_table(spark, data_dir, "basket_text").where(F.startswith("file_name", F.lit("baskets/ids/")))
    given = read_id_baskets(lines).select("items")
    return its.candidate_support(_baskets(spark, data_dir), given)


def frequent_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, method: str = "fpgrowth"
) -> DataFrame:
    """Every frequent product set of every size over the receipts, with its support.

    MLlib's parallel FP-growth is the default; ``method="apriori"`` and ``"son"`` give the same
    rows.
    """
    return its.frequent_itemsets(_baskets(spark, data_dir), s, method=method)


def bounded_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, max_size: int = 4
) -> DataFrame:
    """Frequent product sets of at most ``max_size`` products."""
    return its.bounded_itemsets(_baskets(spark, data_dir), s, max_size)


def order_itemsets_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Frequent product sets with their output position (size, then items)."""
    return its.order_itemsets(frequent_itemsets_job(spark, data_dir, s))


def itemset_size_counts_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """How many frequent product sets there are of each size, and their highest support."""
    return its.itemset_size_counts(frequent_itemsets_job(spark, data_dir, s))


def top_product_pairs_job(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` product pairs bought together on the most receipts."""
    return its.top_pairs(_baskets(spark, data_dir), k)


def _attribute_itemsets(spark, data_dir, attribute, s):
    baskets = attribute_baskets(
        _lines(spark, data_dir), read_table(spark, data_dir, "catalog"), attribute
    )
    return its.frequent_itemsets(baskets, s)


def category_itemsets_job(spark: SparkSession, data_dir: str, s: float = 0.02) -> DataFrame:
    """Frequent sets of product categories bought together on receipts."""
    return _attribute_itemsets(spark, data_dir, "category", s)


def brand_itemsets_job(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Frequent sets of brands bought together on receipts."""
    return _attribute_itemsets(spark, data_dir, "brand", s)


def shop_itemsets_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """The closed frequent product sets of every shop, against the shop's own threshold.

    Shops with few receipts have threshold 1, where listing all frequent sets would list every
    subset of every receipt. Each frequent set lies within a closed one of the same support.
    """
    return closed_itemsets(shop_baskets(_lines(spark, data_dir)), s, ["shop_id"])


def weekly_itemsets_job(spark: SparkSession, data_dir: str, s: float = 0.05) -> DataFrame:
    """Frequent product sets of every ISO week of sale against the week's own threshold."""
    baskets = weekly_baskets(_lines(spark, data_dir))
    return its.frequent_itemsets(baskets, s, group_cols=["week_start"])


def clean_purchase_lines(
    spark: SparkSession, lines: DataFrame, out_path: str
) -> tuple[DataFrame, int]:
    """Write one row per ``line_id`` to ``out_path``; return the written table and the copies dropped.

    Their number is also written to ``<out_path>-dropped``.
    """
    clean = distinct_lines(lines)
    clean.write.mode("errorifexists").parquet(out_path)
    written = spark.read.parquet(out_path)
    dropped = lines.count() - written.count()
    spark.createDataFrame([(dropped,)], "dropped_copies long").write.parquet(f"{out_path}-dropped")
    return written, dropped


def distinct_purchase_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated deliveries of receipt lines and write the cleaned table."""
    written, _ = clean_purchase_lines(
        spark, _lines(spark, data_dir), work_path(spark, "distinct_purchase_lines")
    )
    return written


def product_itemsets_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Clean the receipt lines, mine every frequent product set and write them as a table."""
    written, _ = clean_purchase_lines(
        spark, _lines(spark, data_dir), work_path(spark, "purchase_lines_clean")
    )
    out = work_path(spark, "product_itemsets")
    its.frequent_itemsets(product_baskets(written), s, method="fpgrowth").write.parquet(out)
    return spark.read.parquet(out)


def _write_rules(baskets: DataFrame, s: float, c: float) -> DataFrame:
    out = work_path(baskets.sparkSession, "association_rules")
    found = cut_lineage(its.frequent_itemsets(baskets, s, method="fpgrowth"))
    association_rules(found, baskets.count(), c).write.parquet(out)
    return baskets.sparkSession.read.parquet(out)


@tidy
def association_rules_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S, c: float = 0.5) -> DataFrame:
    """Write the rules by which products of a receipt make another one likely, at confidence ``c`` or more."""
    return _write_rules(cut_lineage(_baskets(spark, data_dir)), s, c)


@tidy
def basket_suggestions_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S, c: float = 0.5) -> DataFrame:
    """Write, for every receipt, the products it lacks that its contents make likely."""
    baskets = cut_lineage(_baskets(spark, data_dir))
    out = work_path(spark, "basket_suggestions")
    suggest_items(baskets, _write_rules(baskets, s, c)).select(
        F.col("basket_id").alias("receipt_id"), F.col("item").alias("product_id"), "confidence"
    ).write.parquet(out)
    return spark.read.parquet(out)


@tidy
def product_families_job(spark: SparkSession, data_dir: str, s: float = 0.001, parts: int = 5) -> DataFrame:
    """Write the families of products that shoppers buy together, each named by its smallest product.

    Two products belong together when one in ``parts`` of the receipts with either has both, and these
    are frequent at ratio ``s``.
    """
    baskets = cut_lineage(_baskets(spark, data_dir))
    out = work_path(spark, "product_families")
    item_families(cut_lineage(its.bounded_itemsets(baskets, s, 2)), parts).select(
        F.col("item").alias("product_id"), F.col("family").alias("family_id")
    ).write.parquet(out)
    return spark.read.parquet(out)


def write_itemsets_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Write the frequent product sets as ordered text and read the lines back in order."""
    path = work_path(spark, "itemsets_text")
    write_itemsets(frequent_itemsets_job(spark, data_dir, s), path)
    return read_lines_in_order(spark, path)


def item_support_merge_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep per-product receipt counts current by merging the daily batches of arriving lines."""
    from quarry.streaming.merges import merge_receipt_lines

    return merge_receipt_lines(spark, _lines(spark, data_dir), store or work_path(spark, "item_support_store"))


def approx_frequent_items_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Frequent products with supports within 0.0005 * N of the truth (here exact)."""
    return its.approx_frequent_items(_baskets(spark, data_dir), s, 0.0005)


def approx_frequent_pairs_job(spark: SparkSession, data_dir: str, s: float = DEFAULT_S) -> DataFrame:
    """Frequent product pairs with supports within 0.0005 * N of the truth (here exact)."""
    return its.approx_frequent_pairs(_baskets(spark, data_dir), s, 0.0005)


def sampled_frequent_itemsets_job(
    spark: SparkSession, data_dir: str, s: float = DEFAULT_S, fraction: float = 0.1
) -> DataFrame:
    """Frequent product sets from a 10% receipt sample, verified by exact counts."""
    return its.sampled_frequent_itemsets(_baskets(spark, data_dir), s, fraction)
