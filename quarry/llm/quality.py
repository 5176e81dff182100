"""Text quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its result is one bit of ``failures``, stored beside
the measurements it used. Policies are named sets of rules and only compare bits, so a new
policy, or the question what a rule costs, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"

# Rule name -> condition under which a document fails. The order gives the bits and only grows.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

# Policy version -> its rules. Versions stay as they are once used.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words", "short_words"),
}


def policy_mask(policy: str) -> int:
    """The failure bits that a policy looks at."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more in ``words``.

    Each window's hash and position share one long: sorting those puts equal windows side by
    side in n log n steps. Neighbours that agree in the hash's upper bits are compared in full.
    """

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    def from_hashes(grams: Column) -> Column:
        bits = F.length(F.bin(F.size(grams)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def repeats(keys: Column, m: Column) -> Column:
            def same(key: Column, other: Column) -> Column:
                near = F.bitwise_not(m).bitwiseAND(key.bitwiseXOR(other)) == 0
                equal = F.get(grams, key.bitwiseAND(m).cast("int")) == F.get(grams, other.bitwiseAND(m).cast("int"))
                return F.coalesce(near & equal, F.lit(False))

            hits = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
            return F.sort_array(F.transform(hits, lambda k: k.bitwiseAND(m)))

        return _let(
            mask,
            lambda m: _let(
                F.sort_array(F.transform(grams, lambda g, i: g.bitwiseAND(F.bitwise_not(m)).bitwiseOR(i.cast("long")))),
                lambda keys: _let(repeats(keys, m), covered),
            ),
        )

    def grams(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, F.lit(1), F.size(hashes) - 2),
            lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        _let(hashed, lambda h: _let(grams(h), from_hashes))
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the measurements of ``text`` that the rules use.

    Words are runs without ASCII white space. ``n_words``; ``word_chars``: code points in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a word; ``n_dup_lines``:
    those equal to an earlier line; ``n_repeat_words``: see :func:`repeated_words`. All are 0 for
    a null text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A separator at either end of the text leaves an empty string, which is no word.
    of_words = _let(
        F.array_remove(F.split(text, WORD_GAP), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = _let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda lines: F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        ),
    )
    symbols = (F.size(F.split(text, r"[#*$%&|<>]", -1)) - 1).cast("long")
    found = docs.withColumns({"_words": of_words, "_lines": of_lines, "n_symbols": symbols})
    return found.withColumns(
        {
            **{c: F.col(f"_words.{c}") for c in ("n_words", "word_chars", "n_repeat_words")},
            **{c: F.col(f"_lines.{c}") for c in ("n_lines", "n_dup_lines")},
        }
    ).drop("_words", "_lines")


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` (any columns, one of them ``text``) with measurements and ``failures``.

    Bit ``i`` of ``failures`` (long) is set if the document fails the ``i``-th of ``RULES``.
    A null, empty or blank text has no words and fails ``few_words``. Repeated rows are judged
    alike and all kept. Columns of ``docs`` named like a measurement are replaced.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """``(rule, failed, failed_alone, kept_without)``: what each rule of ``policy`` costs.

    ``failed`` documents fail the rule, ``failed_alone`` fail no other rule of the policy, and
    ``kept_without`` would be kept if the policy lacked the rule. Documents are first counted
    by their failure bits, so the comparisons run over at most one row per combination.
    """
    names, mask = list(RULES), policy_mask(policy)
    combos = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]
    )
    seen = F.col("failures").bitwiseAND(F.lit(mask))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        combos.select("failures", "n", F.inline(rules))
        .groupBy("rule", "bit")
        .agg(
            total(seen.bitwiseAND(F.col("bit")) != 0).alias("failed"),
            total(seen == F.col("bit")).alias("failed_alone"),
            total(seen.bitwiseAND(F.bitwise_not(F.col("bit"))) == 0).alias("kept_without"),
        )
        .orderBy("bit")
        .drop("bit")
    )
