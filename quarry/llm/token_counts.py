"""Token totals for every context limit from one exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, tokenizer_folder
from quarry.session import cut_lineage, tidy


def token_lengths(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``(n_tokens)`` for every row of ``docs``; a null or empty text has none."""
    folder = tokenizer_folder(folder)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(folder)
        for texts in batches:
            yield pd.Series([len(encode(t)) // 4 if t else 0 for t in texts], dtype="int64")

    return docs.select(count("text").alias("n_tokens"))


@tidy
def length_histogram(lengths: DataFrame, span: int = 256) -> DataFrame:
    """One row per encoded length, with what a context limit of that length would hold.

    ``lengths`` has ``n_tokens``. Returns ``n_tokens``; ``n_docs`` of that length;
    ``docs_at_least`` and ``tokens_at_least``: documents this long or longer and their tokens;
    ``truncated_tokens``: tokens left when every document is cut to this length; and
    ``quantile``: the share of documents of this length or less. A limit between two listed
    lengths ``a < limit < b`` keeps ``truncated_tokens(b) - (b - limit) * docs_at_least(b)``.
    Lengths are summed in spans, so no task holds all of them. No rows give no rows.
    """
    counts = cut_lineage(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))
    counts = counts.withColumns({"_tokens": F.col("n_tokens") * F.col("n_docs"), "_span": F.expr(f"n_tokens div {span}")})
    spans = counts.groupBy("_span").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    later = Window.orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select(
        "_span",
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_docs_later"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_tokens_later"),
        F.sum("_d").over(everything).alias("_docs"),
        F.sum("_t").over(everything).alias("_all_tokens"),
    )
    here = Window.partitionBy("_span").orderBy(F.desc("n_tokens"))
    docs_at_least = F.sum("n_docs").over(here) + F.col("_docs_later")
    tokens_at_least = F.sum("_tokens").over(here) + F.col("_tokens_later")
    return (
        counts.join(spans, "_span")
        .withColumns({"docs_at_least": docs_at_least, "tokens_at_least": tokens_at_least})
        .select(
            "n_tokens",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            (F.col("_all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias(
                "truncated_tokens"
            ),
            ((F.col("_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("_docs")).alias("quantile"),
        )
    )
