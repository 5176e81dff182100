"""The operators of this package applied to whole tables: ``job(spark, data_dir)``.

A data folder holds ``documents``, ``embeddings``, ``pages`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import embeddings, language, mixing, packing, page_text, quality, quality_model, sharding, simhash, token_counts
from quarry.session import cut_lineage, tidy
from quarry.sources.tables import read_table


def duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near-duplicate links (cosine 0.95 or more) and their component."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def _held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _held_out()
    references = language.reference_texts(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), references).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document's 3-word shingles and its group within 2 bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home",
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements and failure bits of every document, judged by two policies."""
    ledger = quality.quality_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("prose-1").alias("kept"), "failures",
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a stream that mixes sources by the square root of their size."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")).drop("text")


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 1024."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=1024)


def token_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, tokens and truncated tokens of the corpus for every context limit."""
    return token_counts.length_histogram(token_counts.token_lengths(read_table(spark, data_dir, "documents")))


@tidy
def quality_scores_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from, and ``predicted`` is 1 for scores
    of ``threshold`` or more.
    """
    docs = read_table(spark, data_dir, "documents")
    measured = cut_lineage(
        docs.select(
            "doc_id", _held_out().alias("held_out"), quality_model.document_statistics(F.col("text")).alias("statistics")
        )
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = cut_lineage(measured.where("not held_out").join(labels, "doc_id").select("statistics", "quality"))
    score = quality_model.fit_quality(labelled).score(F.col("statistics"))
    return cut_lineage(measured.select("doc_id", "held_out", score.alias("score"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
