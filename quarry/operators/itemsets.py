"""Frequent itemsets over baskets.

A basket table has one row per basket: ``basket_id`` and ``items``, an array of distinct items
(``bigint`` or ``string``), plus optional group columns. With ``N`` baskets in a group and a
support ratio ``s``, an itemset is frequent when at least ``T = max(1, floor(s * N))`` baskets
contain all of its items.

Mining is level-wise:

* level 1 counts single items and prunes every basket to its frequent items. Baskets that are then
  the same go on as one, with their number;
* level k grows each frequent (k-1)-set found in a basket by every later item of that basket. The
  later items travel with the set, so this takes no join. Sets with an infrequent (k-1)-subset are
  dropped (Apriori candidates, a semi-join), the others counted with a partial-then-final
  aggregation, and only occurrences of frequent sets are stored for the next level.

Group columns let one set of jobs mine every shop, week or SON chunk at once, each against its
own threshold, instead of looping over groups on the driver. Sets of one level are checkpointed
so the plan of level k does not contain all earlier levels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.thresholds import min_count_expr, min_count_value
from quarry.operators.ordering import top_k, with_positions
from quarry.session import cut_lineage, tidy

BASKET = "basket_id"
ITEM = "item"
ITEMS = "items"
SUPPORT = "support"
TIMES = "_times"


def explode_baskets(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per (group..., basket_id, item); empty baskets yield no row."""
    return baskets.select(*group_cols, BASKET, F.explode(ITEMS).alias(ITEM))


def support_threshold(baskets: DataFrame, s: float, group_cols: Sequence[str] = ()) -> DataFrame:
    """``n_baskets`` and ``min_count = max(1, floor(s * n_baskets))``, per group if any."""
    g = list(group_cols)
    counts = baskets.groupBy(*g).agg(F.count(F.lit(1)).alias("n_baskets"))
    return counts.select(*g, "n_baskets", min_count_expr(s, "n_baskets").alias("min_count"))


def _threshold(baskets: DataFrame, s: float, group_cols: Sequence[str]):
    """A driver-side integer without groups (so it folds into the plan), else a small table."""
    if not group_cols:
        n = baskets.count()
        return n, min_count_value(s, n)
    table = support_threshold(baskets, s, group_cols).select(*group_cols, "min_count")
    return None, cut_lineage(table)


def _keep_frequent(counts: DataFrame, threshold, group_cols: Sequence[str]) -> DataFrame:
    if isinstance(threshold, int):
        return counts.where(F.col(SUPPORT) >= F.lit(threshold))
    return (
        counts.join(threshold, list(group_cols))
        .where(F.col(SUPPORT) >= F.col("min_count"))
        .drop("min_count")
    )


def _singles(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every item of every basket as a set of one, with the basket's later items as ``_rest``."""
    sorted_items = baskets.select(*group_cols, F.array_sort(ITEMS).alias("_all"))
    return sorted_items.select(*group_cols, "_all", F.posexplode("_all").alias("_at", ITEM)).select(
        *group_cols, F.array(ITEM).alias(ITEMS), F.expr("slice(_all, _at + 2, size(_all))").alias("_rest")
    )


def _grown(occurrences: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Grow each set found in a basket by every later item of that basket."""
    return occurrences.select(*group_cols, ITEMS, "_rest", F.posexplode("_rest").alias("_at", "_next")).select(
        *group_cols,
        F.concat(ITEMS, F.array("_next")).alias(ITEMS),
        F.expr("slice(_rest, _at + 2, size(_rest))").alias("_rest"),
    )


def candidates_from(frequent: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Apriori candidates of size ``k`` from the frequent sets of size ``k - 1``.

    Two frequent sets sharing their first ``k - 2`` items are merged, and the merge is kept only
    if each of its other ``k - 2`` subsets of size ``k - 1`` is frequent too.
    """
    g = list(group_cols)
    prefix = F.slice(ITEMS, 1, k - 2)
    left = frequent.select(*g, prefix.alias("_prefix"), ITEMS)
    right = frequent.select(*g, prefix.alias("_prefix"), F.element_at(ITEMS, -1).alias("_last"))
    cands = (
        left.join(right, [*g, "_prefix"])
        .where(F.col("_last") > F.element_at(ITEMS, -1))
        .select(*g, F.concat(ITEMS, F.array("_last")).alias(ITEMS))
    )
    if k < 3:
        return cands
    # Each merge has k - 2 further subsets of size k - 1 (dropping position 0 .. k - 3); keep
    # it when all of them are frequent, found with one join and one count.
    drops = F.sequence(F.lit(1), F.lit(k - 2))
    subsets = F.transform(
        drops,
        lambda i: F.concat(F.slice(ITEMS, F.lit(1), i - 1), F.slice(ITEMS, i + 1, F.lit(k) - i)),
    )
    known = frequent.select(*g, F.col(ITEMS).alias("_sub"))
    return (
        cands.select(*g, ITEMS, F.explode(subsets).alias("_sub"))
        .join(known, [*g, "_sub"])
        .groupBy(*g, ITEMS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == k - 2)
        .select(*g, ITEMS)
    )


def _count_sets(occurrences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*group_cols, ITEMS).agg(F.count(F.lit(1)).alias(SUPPORT))


def _union_levels(levels: list[DataFrame], group_cols: Sequence[str], item_type) -> DataFrame:
    if not levels:
        raise ValueError("no levels")
    out = levels[0]
    for lk in levels[1:]:
        out = out.unionByName(lk)
    return out.select(*group_cols, ITEMS, F.size(ITEMS).cast("int").alias("size"), SUPPORT)


def _empty_itemsets(spark: SparkSession, group_fields, item_type) -> DataFrame:
    schema = T.StructType(
        list(group_fields)
        + [
            T.StructField(ITEMS, T.ArrayType(item_type, False), False),
            T.StructField("size", T.IntegerType(), False),
            T.StructField(SUPPORT, T.LongType(), False),
        ]
    )
    return spark.createDataFrame([], schema)


def merge_equal_baskets(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every different array of items once (per group), with the number of baskets that have it as ``_times``."""
    return baskets.groupBy(*group_cols, ITEMS).agg(F.count(F.lit(1)).alias(TIMES))


@tidy
def mine_levelwise(
    baskets: DataFrame,
    threshold,
    group_cols: Sequence[str] = (),
    max_size: int | None = None,
) -> DataFrame:
    """Every frequent set (up to ``max_size`` items) of the baskets, which should be a stored table.

    ``threshold`` is an ``int`` or a table ``(group..., min_count)``. Returns
    ``(group..., items, size, support)``.
    """
    g = list(group_cols)
    e = explode_baskets(baskets, g)
    item_type = e.schema[ITEM].dataType
    group_fields = [e.schema[c] for c in g]
    counts = e.groupBy(*g, ITEM).agg(F.count(F.lit(1)).alias(SUPPORT))
    level = cut_lineage(
        _keep_frequent(counts, threshold, g).select(*g, F.array(ITEM).alias(ITEMS), SUPPORT)
    )
    if level.isEmpty():
        return _empty_itemsets(e.sparkSession, group_fields, item_type)
    levels = [level]
    pruned = (
        e.join(level.select(*g, F.col(ITEMS)[0].alias(ITEM)), [*g, ITEM], "left_semi")
        .groupBy(*g, BASKET)
        .agg(F.sort_array(F.collect_list(ITEM)).alias(ITEMS))
        .where(F.size(ITEMS) > 1)
    )
    occurrences = _singles(cut_lineage(merge_equal_baskets(pruned, g)), [*g, TIMES])
    k = 2
    while max_size is None or k <= max_size:
        grown = _grown(occurrences, [*g, TIMES])
        if k >= 3:
            grown = grown.join(cut_lineage(candidates_from(level, k, g)), [*g, ITEMS], "left_semi")
        level = cut_lineage(_keep_frequent(grown.groupBy(*g, ITEMS).agg(F.sum(TIMES).alias(SUPPORT)), threshold, g))
        if level.isEmpty():
            break
        levels.append(level)
        if k != max_size:
            going = grown.where(F.size("_rest") > 0)
            occurrences = cut_lineage(going.join(level.select(*g, ITEMS), [*g, ITEMS], "left_semi"))
        k += 1
    return _union_levels(levels, g, item_type)


def frequent_items(baskets: DataFrame, s: float) -> DataFrame:
    """``(item, support)`` for every item contained in at least ``T`` baskets."""
    _, t = _threshold(baskets, s, ())
    counts = explode_baskets(baskets).groupBy(ITEM).agg(F.count(F.lit(1)).alias(SUPPORT))
    return counts.where(F.col(SUPPORT) >= F.lit(t))


def prune_baskets(baskets: DataFrame, s: float) -> DataFrame:
    """Every basket reduced to its frequent items; emptied baskets stay, so ``N`` is unchanged."""
    frequent = frequent_items(baskets, s).select(ITEM)
    kept = (
        explode_baskets(baskets)
        .join(frequent, ITEM, "left_semi")
        .groupBy(BASKET)
        .agg(F.array_sort(F.collect_list(ITEM)).alias("_kept"))
    )
    item_type = baskets.schema[ITEMS].dataType
    return baskets.select(BASKET).join(kept, BASKET, "left").select(
        BASKET, F.coalesce("_kept", F.array().cast(item_type)).alias(ITEMS)
    )


def subset_counts(baskets: DataFrame, k: int) -> DataFrame:
    """Every size-``k`` set contained in at least one basket, with its basket count."""
    occurrences = _singles(baskets)
    for _ in range(k - 1):
        occurrences = _grown(occurrences)
    return _count_sets(occurrences, ()).select(ITEMS, F.lit(k).alias("size"), SUPPORT)


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Every pair of distinct items that share a basket, with the number of such baskets."""
    return subset_counts(baskets, 2)


def itemset_counts(baskets: DataFrame, s: float, k: int) -> DataFrame:
    """Every size-``k`` set of frequent items occurring in a pruned basket, with its count."""
    return subset_counts(prune_baskets(baskets, s), k)


@tidy
def apriori_candidates(baskets: DataFrame, s: float, k: int = 3) -> DataFrame:
    """Size-``k`` sets whose every (k-1)-subset is frequent, occurring or not."""
    baskets = cut_lineage(baskets.select(BASKET, ITEMS))
    _, t = _threshold(baskets, s, ())
    below = mine_levelwise(baskets, t, (), max_size=k - 1)
    prev = below.where(F.col("size") == k - 1).select(ITEMS)
    return candidates_from(prev, k).select(ITEMS, F.lit(k).alias("size"))


def _chunk_thresholds(baskets: DataFrame, s: float, chunks: int) -> tuple[DataFrame, int]:
    """Per-chunk local minimum counts: m >= 1 and m * N >= T * n_j, in exact integers."""
    spark = baskets.sparkSession
    sizes = (
        baskets.groupBy(F.pmod(F.col(BASKET), F.lit(chunks)).alias("_chunk"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    n_total = sum(r["n"] for r in sizes)
    t = min_count_value(s, n_total)
    rows = [(r["_chunk"], max(1, -(-(t * r["n"]) // n_total))) for r in sizes]
    schema = "_chunk bigint, min_count bigint"
    return spark.createDataFrame(rows, schema), t


@tidy
def son_candidates(baskets: DataFrame, s: float, chunks: int = 4) -> DataFrame:
    """SON pass 1: sets frequent within some chunk ``basket_id mod chunks``, scaled to its size.

    A set that fails its scaled threshold in every chunk totals fewer than ``T`` baskets, so
    every globally frequent set is a candidate. All chunks are mined in the same jobs.
    """
    chunk = F.pmod(F.col(BASKET), F.lit(chunks)).alias("_chunk")
    with_chunk = cut_lineage(baskets.select(BASKET, ITEMS, chunk))
    thresholds, _ = _chunk_thresholds(with_chunk, s, chunks)
    local = mine_levelwise(with_chunk, thresholds, ["_chunk"])
    return local.select(ITEMS, "size").distinct()


def _signature(items: str) -> Column:
    """A bit per item, so that a set's bits are all among those of any basket that holds it."""
    bit = lambda x: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(x), F.lit(64)).cast("int"))
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda bits, x: bits.bitwiseOR(bit(x)))


@tidy
def candidate_support(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exact support over all baskets of every distinct set in ``candidates`` (``items``).

    An index leads from each candidate's rarest item to the candidate, so a basket is only compared
    with candidates whose rarest item it holds. Any sets may be given, with or without their
    subsets. Sets that no basket holds have support 0, and every basket holds the empty set.
    """
    baskets = cut_lineage(baskets.select(ITEMS))
    cands = cut_lineage(candidates.select(ITEMS).distinct().withColumn("_id", F.monotonically_increasing_id()))
    named = cands.select("_id", F.explode(ITEMS).alias(ITEM))
    uses = (
        baskets.select(F.explode(ITEMS).alias(ITEM))
        .join(named.select(ITEM).distinct(), ITEM, "left_semi")
        .groupBy(ITEM)
        .agg(F.count(F.lit(1)).alias("_uses"))
    )
    # A candidate with an item that no basket holds leads nowhere.
    rarest = named.join(uses, ITEM, "left").groupBy("_id").agg(
        F.min(F.struct(F.coalesce("_uses", F.lit(0)).alias("uses"), ITEM)).alias("_rarest")
    )
    index = cut_lineage(
        cands.join(rarest.where("_rarest.uses > 0"), "_id").select(
            F.col(f"_rarest.{ITEM}").alias(ITEM), "_id", F.col(ITEMS).alias("_set"), _signature(ITEMS).alias("_bits")
        )
    )
    found = (
        baskets.withColumn("_held", _signature(ITEMS))
        .select(ITEMS, "_held", F.explode(ITEMS).alias(ITEM))
        .join(index, ITEM)
        .where(F.col("_bits").bitwiseAND(F.col("_held")) == F.col("_bits"))
        .where(F.size(F.array_except("_set", ITEMS)) == 0)
    )
    counts = found.groupBy("_id").agg(F.count(F.lit(1)).alias(SUPPORT))
    none = F.when(F.size(ITEMS) == 0, F.lit(baskets.count())).otherwise(F.lit(0))
    return cut_lineage(
        cands.join(counts, "_id", "left").select(
            ITEMS, F.size(ITEMS).cast("int").alias("size"), F.coalesce(SUPPORT, none).cast("bigint").alias(SUPPORT)
        )
    )


def _fpgrowth(baskets: DataFrame, n: int, t: int) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    if n == 0 or t > n:
        return None
    # FP-growth keeps sets with count >= ceil(minSupport * n); (t - 0.5) / n makes that t.
    model = FPGrowth(itemsCol=ITEMS, minSupport=(t - 0.5) / n, minConfidence=1.0).fit(
        baskets.select(ITEMS)
    )
    # Every use of the model's table would mine again.
    return cut_lineage(
        model.freqItemsets.select(
            F.array_sort("items").alias(ITEMS),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("bigint").alias(SUPPORT),
        )
    )


@tidy
def frequent_itemsets(
    baskets: DataFrame,
    s: float,
    method: str = "apriori",
    chunks: int = 4,
    max_size: int | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Every frequent itemset (of at most ``max_size`` items), with its support.

    ``method`` is ``"apriori"`` (level-wise, the default; supports groups and a size cap),
    ``"son"`` (two passes over chunks) or ``"fpgrowth"`` (MLlib's parallel FP-growth). All three
    return the same rows. With ``group_cols`` every group is mined against its own threshold.
    """
    g = list(group_cols)
    item_type = baskets.schema[ITEMS].dataType.elementType
    group_fields = [baskets.schema[c] for c in g]
    if g and method != "apriori":
        raise ValueError("grouped mining uses method='apriori'")
    baskets = cut_lineage(baskets.select(*g, BASKET, ITEMS))
    n, t = _threshold(baskets, s, g)
    if method == "apriori":
        if n == 0:
            return _empty_itemsets(baskets.sparkSession, group_fields, item_type)
        return mine_levelwise(baskets, t, g, max_size=max_size)
    if method == "son":
        cands = son_candidates(baskets, s, chunks)
        if max_size is not None:
            cands = cands.where(F.col("size") <= max_size)
        return candidate_support(baskets, cands).where(F.col(SUPPORT) >= F.lit(t))
    if method == "fpgrowth":
        out = _fpgrowth(baskets, n, t)
        if out is None:
            return _empty_itemsets(baskets.sparkSession, group_fields, item_type)
        return out if max_size is None else out.where(F.col("size") <= max_size)
    raise ValueError(f"unknown method {method!r}")


def bounded_itemsets(baskets: DataFrame, s: float, max_size: int = 4) -> DataFrame:
    """Frequent itemsets of at most ``max_size`` items; larger sets are never counted."""
    return frequent_itemsets(baskets, s, method="apriori", max_size=max_size)


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Give each itemset its output position: by size, then element by element."""
    return with_positions(itemsets, [F.col("size"), F.col(ITEMS)], "pos").select(
        "pos", ITEMS, "size", SUPPORT
    )


def itemset_size_counts(itemsets: DataFrame) -> DataFrame:
    """Per size: how many itemsets there are and the highest support among them."""
    return itemsets.groupBy("size").agg(
        F.count(F.lit(1)).alias("n_itemsets"), F.max(SUPPORT).alias("max_support")
    )


def top_pairs(baskets: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs on the most baskets; ties to the smaller first, then second item."""
    pairs = pair_counts(baskets)
    return top_k(pairs, [F.col(SUPPORT).desc(), F.col(ITEMS)], k, "rank").select(
        "rank", ITEMS, SUPPORT
    )


def approx_frequent_items(baskets: DataFrame, s: float, eps: float = 0.0005) -> DataFrame:
    """Frequent items whose supports are within ``eps * N`` of the truth.

    One partial-then-final count per item is already the cheapest distributed plan, so the
    counts here are exact, which meets any error bound ``eps >= 0``.
    """
    if eps < 0:
        raise ValueError("eps must be >= 0")
    return frequent_items(baskets, s)


def approx_frequent_pairs(baskets: DataFrame, s: float, eps: float = 0.0005) -> DataFrame:
    """Frequent pairs whose supports are within ``eps * N`` of the truth (exact counts)."""
    if eps < 0:
        raise ValueError("eps must be >= 0")
    _, t = _threshold(baskets, s, ())
    # A frequent pair has two frequent items, so the others need not be paired.
    return pair_counts(prune_baskets(baskets, s)).where(F.col(SUPPORT) >= F.lit(t))


@tidy
def sampled_frequent_itemsets(
    baskets: DataFrame, s: float, fraction: float = 0.1, slack: float = 0.8
) -> DataFrame:
    """Frequent itemsets found on a sample of baskets, then verified on all of them.

    Baskets are sampled by a hash of their id. The sample is mined at ``slack`` times the
    scaled threshold; those sets and their negative border (sets not frequent in the sample
    whose every subset is) are counted exactly over all baskets. If no border set turns out
    frequent, every frequent set was among the candidates and the answer is exact; otherwise the
    full mining runs instead. Either way supports are exact.
    """
    n, t = _threshold(baskets, s, ())
    if n == 0:
        return _empty_itemsets(baskets.sparkSession, [], baskets.schema[ITEMS].dataType.elementType)
    baskets = cut_lineage(prune_baskets(baskets, s))
    scale = 1_000_000
    sample = baskets.where(F.pmod(F.xxhash64(BASKET), F.lit(scale)) < int(fraction * scale))
    n_s = sample.count()
    t_s = max(1, int(math.floor(slack * float(s) * n_s)))
    local = cut_lineage(mine_levelwise(sample, t_s).select(ITEMS, "size"))
    sizes = [r[0] for r in local.select("size").distinct().collect()]
    every_item = explode_baskets(baskets).select(ITEM).distinct()
    border = every_item.join(
        local.where(F.col("size") == 1).select(F.col(ITEMS)[0].alias(ITEM)), ITEM, "left_anti"
    ).select(F.array(ITEM).alias(ITEMS))
    for k in range(2, (max(sizes) if sizes else 1) + 2):
        below = local.where(F.col("size") == k - 1).select(ITEMS)
        at_k = local.where(F.col("size") == k).select(ITEMS)
        border = border.unionByName(candidates_from(below, k).join(at_k, ITEMS, "left_anti"))
    border = cut_lineage(border)
    counted = cut_lineage(candidate_support(baskets, local.select(ITEMS).unionByName(border)))
    missed = counted.join(border, ITEMS, "left_semi").where(F.col(SUPPORT) >= F.lit(t)).limit(1).count()
    if missed:
        return frequent_itemsets(baskets, s, method="fpgrowth")
    return counted.where(F.col(SUPPORT) >= F.lit(t))
