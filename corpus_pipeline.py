"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. Each is a function of ``(spark, docs, data_dir)``: ``docs``
is the table that the stage before has left, ``documents`` at first. All stages but the last
return the columns of ``docs``. ``run`` stores every stage's result under ``spark.checkpoint.dir``
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, mixing, packing, quality, simhash
from quarry.session import cut_lineage, tidy
from quarry.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, such as empty ones, and fill in missing ``lang`` values.

    They stay null where no document has a ``lang`` to learn from.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    references = language.reference_texts(docs)
    if not references:
        return lettered
    judged = lettered.withColumn("_found", language.identify_language(F.col("text"), references))
    return judged.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass every rule for prose."""
    ledger = quality.quality_ledger(docs.select(F.struct("*").alias("_row"), "text"))
    return ledger.where(quality.passes("prose-1")).select("_row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates.

    Rows that share a ``doc_id`` but not their text are documents of their own, and so are rows
    without one; they stay only where no row of their group has a ``doc_id``.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    named = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in an order that interleaves the languages of every source by target weight."""
    kind = F.to_json(F.struct("source", "lang")).alias("source")
    mixed = mixing.mix_sources(docs.select(F.struct("*").alias("_row"), "doc_id", "text", kind))
    return mixed.orderBy("mix_slot", "mix_offset").select("_row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 1024 tokens, which follow the mixed order."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near_duplicates", distinct_texts),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


@tidy
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
