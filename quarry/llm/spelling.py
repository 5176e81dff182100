"""Spelling variants found by walking a trie of all words as a table.

Words are near when one inserted, deleted or replaced character turns one into the other. The trie
is a table of edges: each leads from a node, where words part or end, along the characters that
all words beyond share. Every word follows its own path for free. Where other words leave that
path, it may spend its one edit and goes on along their edge. These states ``(word, rest, node)``
are joined with the edges level by level until each has used up its word or found no way on. A
word that ends where a state does is a neighbour.

Two words one edit apart agree in their first or in their last half. Words are therefore spelled
forwards and backwards, edits are only spent in a spelling's second half, and the crowded top of
the trie is never searched.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, tidy

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every longest run of Latin letters in ``text``, A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), 0)).alias("word"))
    # Most words are in lower case already, which is quick to tell.
    small = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return runs.select("doc_id", small.alias("word"))


def word_counts(runs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` for words of ``min_length`` characters or more that occur ``min_count`` times."""
    long_enough = runs.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def trie_keys(spelled: str) -> list[int]:
    """Keys of the trie's nodes along the second half of a word, one before each character and its end."""
    half = (len(spelled) - 1) // 2
    digest = xxhash.xxh3_64(spelled[:half].encode())
    keys = [digest.intdigest()]
    for character in spelled[half:]:
        digest.update(character.encode())
        keys.append(digest.intdigest())
    return [key - (key >> 63 << 64) for key in keys]  # as signed longs


def _after(text: str, taken: Column) -> Column:
    return F.substring(text, taken.cast("int") + 1, F.char_length(text))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, n)``: every ordered pair of ``words`` one edit apart, with the count of ``near``.

    ``words`` has distinct ``word`` of two characters or more and ``n``.
    """

    @F.pandas_udf("array<long>")
    def node_keys(words: pd.Series) -> pd.Series:
        return words.map(trie_keys)

    # The mark keeps both directions apart in one trie.
    both = F.array(F.concat(F.lit("<"), "word"), F.concat(F.lit(">"), F.reverse("word")))
    spelled = cut_lineage(
        words.select("word", "n", F.explode(both).alias("spelled"))
        .withColumn("keys", node_keys("spelled"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    steps = spelled.select(
        "id", F.posexplode("keys").alias("at", "node"), F.char_length("spelled").alias("length"), "spelled"
    ).select(
        "id", "node", F.expr("at + (length - 1) div 2").alias("depth"),
        # 0 where the word ends
        F.expr("ascii(substring(spelled, cast(at + (length - 1) div 2 + 1 as int), 1))").alias("next"),
    )
    forks = steps.groupBy("node").agg(
        F.min("next").alias("_least"), F.max("next").alias("_most")
    ).where("_least = 0 or _least < _most")
    paths = (
        steps.join(forks.select("node"), "node")
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path"))
    )
    paths = cut_lineage(spelled.select("id", "word", "n", "spelled").join(paths, "id"))

    on_path = paths.select("word", "spelled", "path", F.posexplode("path").alias("i", "here"))
    there = F.get("path", F.col("i") + 1)
    edges = cut_lineage(
        on_path.where(F.col("i") + 1 < F.size("path"))
        .select(
            F.col("here.node").alias("node"),
            F.expr("substring(spelled, cast(here.depth + 1 as int), cast(path[i + 1].depth - here.depth as int))").alias("label"),
            there["node"].alias("target"),
        )
        .distinct()
        .withColumn("first", F.ascii("label"))
    )
    ends = paths.select(F.element_at("path", -1)["node"].alias("node"), F.col("word").alias("near"), "n")

    # Where the word's own path may be left: in the second half of its spelling.
    own = on_path.where(F.col("here.depth") > F.expr("(length(spelled) - 1) div 2")).select(
        "word", F.col("here.node").alias("node"), _after("spelled", F.col("here.depth")).alias("rest")
    )
    one = F.lit(1)
    left = own.join(edges, (own.node == edges.node) & (F.ascii("rest") != F.col("first"))).select(
        "word",
        "target",
        F.inline(
            F.array(
                F.struct(_after("rest", one).alias("rest"), _after("label", one).alias("label")),  # replaced
                F.struct("rest", _after("label", one).alias("label")),  # inserted
                F.struct(_after("rest", one).alias("rest"), "label"),  # deleted
            )
        ),
    )
    last_deleted = own.where(F.char_length("rest") == 1).select("word", "node", F.lit("").alias("rest"))

    def moved(states: DataFrame) -> DataFrame:
        fits = states.where(F.startswith("rest", "label"))
        return fits.select("word", F.col("target").alias("node"), _after("rest", F.char_length("label")).alias("rest"))

    states = cut_lineage(moved(left).unionByName(last_deleted))
    finished = states.where("rest = ''")
    while not (going := states.where("rest <> ''")).isEmpty():
        ahead = going.join(edges, (going.node == edges.node) & (F.ascii("rest") == F.col("first")))
        states = cut_lineage(moved(ahead.select("word", "rest", "label", "target")))
        finished = finished.unionByName(states.where("rest = ''"))
    # Two nodes could share a key, so the words themselves are compared in the end.
    found = finished.join(ends, "node").where(F.levenshtein("word", "near", 1) == 1)
    return found.select("word", "near", "n").distinct()


@tidy
def spelling_forms(runs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of every word that occurs often enough in ``runs`` (``word``, one row per occurrence).

    Returns one row per word with at least ``min_length`` characters and ``min_count`` occurrences:
    ``n``, its occurrences; ``n_near``, how many such words are one edit away; ``form``, the most
    frequent of these (the first in code-point order among equals) if it occurs at least ``ratio``
    times as often, with its count ``form_n``, else null; and ``root``, where following forms ends.
    ``ratio`` must exceed 1. Null words are left out, other columns are ignored, and without words
    there are no rows.
    """
    words = cut_lineage(word_counts(runs.select("word"), min_length, min_count))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "near")).alias("best")
    )
    usual = -F.col("best.rank") >= ratio * F.col("n")
    forms = cut_lineage(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        )
    )
    # Each round doubles the steps known; counts grow along them, so there is no way back.
    steps = cut_lineage(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        farther = steps.join(onward, "root", "left")
        if farther.where("_next is not null").isEmpty():
            break
        steps = cut_lineage(farther.select("word", F.coalesce("_next", "root").alias("root")))
    return cut_lineage(
        forms.join(steps, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
        )
    )
