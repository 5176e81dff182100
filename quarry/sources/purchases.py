"""Baskets from scanned receipt lines.

A receipt line table has one row per scanned line; some lines are delivered twice (identical
rows sharing ``line_id``), a product may be scanned on several lines of one receipt and a few
lines have no product. A basket is the set of distinct products of one receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.calendar import iso_week_monday, utc_date

LINE_COLUMNS = [
    "line_id",
    "receipt_id",
    "shop_id",
    "product_id",
    "quantity",
    "unit_price",
    "channel",
    "sold_at",
    "loaded_at",
]


def receipt_baskets(lines: DataFrame) -> DataFrame:
    """One row per receipt: its distinct products ascending, their number, its first sale time.

    Repeated deliveries and repeated products collapse in the set; returns and zero quantities
    still place the product in the basket; a receipt without any product is an empty basket.
    The aggregation is partial per input partition, then final per receipt.
    """
    return (
        lines.groupBy("receipt_id")
        .agg(
            F.array_sort(F.collect_set("product_id")).alias("items"),
            F.min("sold_at").alias("first_sold_at"),
        )
        .select(
            "receipt_id",
            "items",
            F.size("items").cast("int").alias("n_items"),
            "first_sold_at",
        )
    )


def product_baskets(lines: DataFrame) -> DataFrame:
    """``(basket_id, items)`` baskets of products, the input of the itemset operators."""
    return (
        lines.groupBy(F.col("receipt_id").alias("basket_id"))
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def attribute_baskets(lines: DataFrame, catalog: DataFrame, attribute: str) -> DataFrame:
    """Baskets of a product attribute such as ``category`` or ``brand``.

    Every receipt is a basket; lines without a product, and products whose attribute is null,
    add nothing to it.
    """
    attrs = catalog.select("product_id", F.col(attribute).alias("_attr"))
    # A left join keeps receipts whose products all lack the attribute as empty baskets.
    joined = lines.select("receipt_id", "product_id").join(attrs, "product_id", "left")
    return joined.groupBy(F.col("receipt_id").alias("basket_id")).agg(
        F.array_sort(F.collect_set("_attr")).alias("items")
    )


def shop_baskets(lines: DataFrame) -> DataFrame:
    """Baskets keyed by ``(shop_id, basket_id)``: a receipt belongs to the shop of each of its lines."""
    baskets = product_baskets(lines)
    shops = lines.select(F.col("receipt_id").alias("basket_id"), "shop_id").distinct()
    return shops.join(baskets, "basket_id").select("shop_id", "basket_id", "items")


def weekly_baskets(lines: DataFrame) -> DataFrame:
    """Baskets keyed by ``week_start``, the Monday (UTC) of the ISO week of the first sale."""
    return receipt_baskets(lines).select(
        iso_week_monday(utc_date("first_sold_at")).alias("week_start"),
        F.col("receipt_id").alias("basket_id"),
        "items",
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; repeated deliveries are identical, so any copy will do."""
    return lines.dropDuplicates(["line_id"]).select(*LINE_COLUMNS)
