"""Interleave sources by target weights with Pfair windows and earliest deadline first.

Each source's documents form a sequence of equal blocks. With a share of ``q`` slots in every
``P``, block ``b`` of a source is released at slot ``floor(b * P / q)`` and is due before slot
``ceil((b + 1) * P / q)``. Serving the released block with the earliest deadline meets every
deadline, so at any point each source is less than one block away from its share of the slots. The
pattern repeats after ``P`` slots, so one period places any number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.running import running_total
from quarry.session import cut_lineage, tidy


CHUNK = 256  # slots planned before they join the list of all


def slot_shares(sources: DataFrame, tried: int = 1024) -> DataFrame:
    """``sources`` (``key``, ``weight``; one row per source) with ``quota``, its slots in every period.

    Quotas are the weights in whole slots, 1 at least, and a period has as many slots as they sum to.
    Of ``tried`` lengths the one is taken that needs the least rounding, so weights that are simple
    fractions are met exactly.
    """
    # One row per source, then one for every length tried.
    count, total = sources.agg(F.count(F.lit(1)), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(total or 1))

    def quota(slots: Column) -> Column:
        return F.greatest(F.lit(1), F.round(share * slots)).cast("long")

    shortest = 1024 + 4 * count
    lengths = F.explode(F.sequence(F.lit(shortest), F.lit(shortest + tried - 1)))
    rounding = sources.select("weight", lengths.alias("slots")).groupBy("slots").agg(
        F.round(F.sum(F.abs(quota(F.col("slots")) - share * F.col("slots"))), 6).alias("lost")
    )
    best = rounding.orderBy("lost", "slots").first()
    return sources.withColumn("quota", quota(F.lit(best.slots if best else shortest)))


def edf_pattern(shares: DataFrame) -> DataFrame:
    """``(key, quota, period, nth, at)``: the slot of each source's ``nth`` block within one period."""
    one = shares.agg(
        F.sort_array(F.collect_list(F.struct("key", "quota"))).alias("sources"), F.sum("quota").alias("period")
    ).where("period > 0")

    def block(source: Column, quota: Column, nth: Column) -> Column:
        """A block with its window; the earliest deadline sorts first."""
        due = ((nth + 1) * F.col("period") + quota - 1) / quota
        return F.struct(
            F.floor(due).alias("deadline"), source.alias("source"), nth.alias("nth"),
            F.floor(nth * F.col("period") / quota).alias("release"), quota.alias("quota"),
        )

    def serve(state: Column, at: Column) -> Column:
        ready = F.filter(state["next"], lambda b: b["release"] <= at)
        # An array of one names the pick, so that it is looked for once.
        served = F.transform(
            F.array(F.array_min(ready)),
            lambda b: F.struct(
                F.when(b.isNull(), state["next"])
                .otherwise(F.array_append(F.array_remove(state["next"], b), block(b["source"], b["quota"], b["nth"] + 1)))
                .alias("next"),
                F.array_append(state["picks"], F.struct(b["source"].alias("source"), b["nth"].alias("nth"))).alias("picks"),
            ),
        )
        return F.get(served, F.lit(0))

    none = F.array().cast("array<struct<source:int,nth:bigint>>")

    def serve_chunk(state: Column, first: Column) -> Column:
        last = F.least(first + CHUNK, F.col("period")) - 1
        chunk = F.aggregate(F.sequence(first, last), F.struct(state["next"].alias("next"), none.alias("picks")), serve)
        return F.get(
            F.transform(F.array(chunk), lambda c: F.struct(c["next"].alias("next"), F.concat(state["picks"], c["picks"]).alias("picks"))),
            F.lit(0),
        )

    first_blocks = F.transform("sources", lambda s, i: block(i, s["quota"], F.lit(0).cast("long")))
    firsts = F.sequence(F.lit(0).cast("long"), F.col("period") - 1, F.lit(CHUNK).cast("long"))
    picks = F.aggregate(firsts, F.struct(first_blocks.alias("next"), none.alias("picks")), serve_chunk, lambda s: s["picks"])
    return (
        one.select("sources", "period", F.posexplode(picks).alias("at", "pick"))
        .where("pick.source is not null")
        .select(
            F.get("sources", F.col("pick.source"))["key"].alias("key"),
            F.get("sources", F.col("pick.source"))["quota"].alias("quota"),
            "period",
            F.col("pick.nth").alias("nth"),
            F.col("at").cast("long").alias("at"),
        )
    )


@tidy
def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    exponent: float = 0.5,
    block_bytes: int = 65536,
) -> DataFrame:
    """Give every row of ``docs`` its place in a stream that holds the sources' target weights.

    ``docs`` is a stored table with ``doc_id``, ``text``, ``source`` and any other columns.
    Targets are the given positive ``weights``; a source without one gets the smallest of them.
    By default a source weighs its bytes to the power ``exponent``. Rows without a source form
    a source of their own.

    Returns all rows and columns with ``mix_block`` (the block of its source in which the row
    begins), ``mix_slot`` (the block's place in the stream), ``mix_release`` and ``mix_deadline``
    (its window) and ``mix_offset`` (bytes of the source before the row). Ordering by
    ``mix_slot, mix_offset`` gives the stream. No row is dropped or repeated: when a source ends
    its slots stay free, and the others keep their proportions. A text longer than a block takes
    the slots of several.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    crc = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))
    # The row travels as one column, so none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "doc_id", crc.alias("crc"), size.alias("size"))
    sources = rows.groupBy("key").agg(F.sum("size").cast("double").alias("bytes"))
    if weights:
        table = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (f"={name}", float(w))])
        weight = F.coalesce(table[F.col("key")], F.lit(float(min(weights.values()))))
    else:
        weight = F.pow("bytes", F.lit(exponent))
    pattern = cut_lineage(edf_pattern(slot_shares(cut_lineage(sources.select("key", weight.alias("weight"))))))

    placed = running_total(rows, "key", ["doc_id", "crc"], F.col("size"), "mix_offset")
    placed = placed.withColumn("mix_block", F.expr(f"mix_offset div {block_bytes}"))
    # One row per source, and one per slot of a period: a fixed number for each source.
    quotas = pattern.where("nth = 0").select("key", "quota", "period")
    turns = pattern.select("key", "nth", "at")
    return (
        placed.join(F.broadcast(quotas), "key")
        .withColumn("nth", F.col("mix_block") % F.col("quota"))
        .join(F.broadcast(turns), ["key", "nth"])
        .withColumns(
            {
                "mix_slot": F.expr("mix_block div quota * period + at"),
                "mix_release": F.expr("mix_block * period div quota"),
                "mix_deadline": F.expr("((mix_block + 1) * period + quota - 1) div quota"),
            }
        )
        .select("row.*", "mix_block", "mix_slot", "mix_release", "mix_deadline", "mix_offset")
    )
