"""Association rules and item families from frequent itemsets, and what rules suggest for a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """``(antecedent, consequent, support, confidence, lift)`` from all frequent ``itemsets`` of a table.

    Every set of two or more items gives one rule per item: the others lead to it. ``itemsets``
    is a stored table of ``(items, support)`` with sorted items; all subsets of a set are in it.
    """
    known = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_before"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_alone")
    )
    confidence = F.col("support") / F.col("_before")
    return (
        itemsets.where(F.size("items") > 1)
        .select("items", "support", F.explode("items").alias("consequent"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(known, "antecedent")
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= min_confidence)
        .join(single, "consequent")
        .withColumn("lift", F.col("confidence") / (F.col("_alone") / F.lit(n_baskets)))
        .select("antecedent", "consequent", "support", "confidence", "lift")
    )


def suggest_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``(basket_id, item, confidence)``: items missing in a basket that some rule leads to from it.

    ``confidence`` is the highest of these rules. A basket meets a rule through one item of the
    antecedent, the one that the fewest rules share, and is then checked for the others.
    """
    shared = rules.select(F.explode("antecedent").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keyed = (
        rules.select("antecedent", "consequent", "confidence", F.explode("antecedent").alias("key"))
        .join(shared, "key")
        .groupBy("antecedent", "consequent", "confidence")
        .agg(F.min_by("key", F.struct("n", "key")).alias("key"))
    )
    return (
        baskets.select("basket_id", "items", F.explode("items").alias("key"))
        .join(keyed, "key")
        .where(~F.array_contains("items", F.col("consequent")))
        .where(F.size(F.array_except("antecedent", "items")) == 0)
        .groupBy("basket_id", F.col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
    )


def item_families(itemsets: DataFrame, parts: int) -> DataFrame:
    """``(item, family)``: items connected by strong pairs; a family is named by its smallest item.

    A pair is strong when at least one in ``parts`` of the baskets with either item hold both.
    ``itemsets`` is a stored table of ``(items, support)`` with frequent items and pairs.
    """
    single = itemsets.where(F.size("items") == 1)
    pairs = itemsets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("src"), F.col("items")[1].alias("dst"), F.col("support").alias("_both")
    )
    for end in ("src", "dst"):
        pairs = pairs.join(single.select(F.col("items")[0].alias(end), F.col("support").alias(f"_{end}")), end)
    strong = pairs.where(F.col("_both") * parts >= F.col("_src") + F.col("_dst") - F.col("_both")).select("src", "dst")
    linked = strong.select(F.explode(F.array("src", "dst")).alias("id"))
    return connected_components(linked, strong).select(F.col("id").alias("item"), F.col("component").alias("family"))
