"""SimHash near-duplicates found through tables of distances to reference fingerprints.

The Hamming distances of two fingerprints to any reference differ by no more than the two
differ from each other. Distances are taken over bands of bits: fingerprints that differ in
``k`` bits agree in all but ``k`` bands, and there their distances to every reference are the
same. Equal rows of these tables are therefore the only places to look. Candidates whose
distances over all bits differ by more than ``k`` anywhere are dropped, and the rest is compared.

Only distinct fingerprints take part, so exact copies cost nothing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import cut_lineage, tidy

HASH_SEED = 42
_BITS = 64
_CHUNK = 255 * 256  # hashes whose bits are counted at a time


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. Every shingle votes with
    the bits of its XXH64, as often as it occurs, and a bit is set by more than half of the
    votes. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64, max(1, len(words) - shingle + 1)
    )
    votes = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8), bitorder="little").reshape(-1, _BITS)
        # Up to 255 votes fit a byte.
        votes += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`text_fingerprint` of every row."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def distances(code: Column, references: list[int], mask: int = (1 << _BITS) - 1) -> list[Column]:
    """Hamming distance of ``code`` to each reference over the bits of ``mask``."""
    return [F.bit_count(code.bitwiseXOR(F.lit(_signed(r))).bitwiseAND(F.lit(_signed(mask)))) for r in references]


def close_pairs(codes: DataFrame, max_bits: int, references: int = 12, crowd: int = 64) -> DataFrame:
    """``(src, dst)``: pairs of the distinct ``code`` values that connect all within ``max_bits``.

    Table rows shared by up to ``crowd`` fingerprints are compared pair by pair. Where more meet,
    as among thousands of near copies, comparing would cost the square of their number. There,
    two fingerprints link exactly if some value lies within ``max_bits / 2`` of both, so each
    lists the values around it and those that share one are chained.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    pivots = [random.Random(i).getrandbits(_BITS) for i in range(references)]
    edges = [_BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    bands = [F.struct(*distances(F.col("code"), pivots, (1 << b) - (1 << a))) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i), *pair) for i, pair in enumerate(combinations(bands, 2))])
    rows = cut_lineage(codes.select("code", F.explode(keys).alias("key")))
    meeting = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = cut_lineage(rows.join(meeting, "key"))

    few = rows.where(F.col("n") <= crowd).select("key", "code", F.array(*distances(F.col("code"), pivots)).alias("table"))
    left, right = few.alias("a"), few.alias("b")
    widest = F.greatest(*[F.abs(F.col("a.table")[i] - F.col("b.table")[i]) for i in range(references)])
    compared = left.join(
        right,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.code") < F.col("b.code"))
        & (widest <= max_bits)
        & (F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= max_bits),
    ).select(F.col("a.code").alias("src"), F.col("b.code").alias("dst"))

    flips = [sum(1 << i for i in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(_BITS), n)]
    around = F.transform(F.lit([_signed(f) for f in flips]), lambda f: F.col("code").bitwiseXOR(f))
    chained = (
        rows.where(F.col("n") > crowd)
        .select("code")
        .distinct()
        .select("code", F.explode(around).alias("between"))
        .groupBy("between")
        .agg(F.sort_array(F.collect_list("code")).alias("met"))  # at most one per flip
        .where(F.size("met") > 1)
        .select(F.col("met")[0].alias("src"), F.explode(F.slice("met", 2, len(flips))).alias("dst"))
    )
    return compared.unionByName(chained).distinct()


@tidy
def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose fingerprints link.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` reachable through links of at most ``max_bits`` differing bits, itself
    included. Equal fingerprints link, those of texts without words among them. Repeated rows
    are kept. Columns other than these two are ignored.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    codes = cut_lineage(marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")))
    pairs = cut_lineage(close_pairs(codes, max_bits))
    ends = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id")))
    groups = connected_components(ends, pairs).withColumnRenamed("id", "code")
    smallest = (
        groups.join(codes, "code").groupBy("component").agg(F.min("first_id").alias("group_id"))
    )
    named = codes.join(groups.join(smallest, "component").select("code", "group_id"), "code", "left").select(
        F.col("code").alias("fingerprint"), F.coalesce("group_id", "first_id").alias("component_id")
    )
    return marked.join(cut_lineage(named), "fingerprint").select("doc_id", "fingerprint", "component_id")
