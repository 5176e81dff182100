"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import spelling


def one_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_forms_equal_brute_force(spark):
    rng = random.Random(5)
    # Few letters give words with many neighbours, repeated letters and shared beginnings and ends.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(500)}
    words |= {"a" * n for n in range(5, 30)}
    counts = {word: 3 + int(rng.paretovariate(0.8)) % 60 for word in sorted(words)}
    rare = ["zzzzz", "zzzzz", "abc", "abc", "abc", None]
    rows = [(w, i) for w, n in counts.items() for i in range(n)] + [(w, 0) for w in rare]
    found = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_forms(counts), key=str)


def test_very_long_words_need_no_more_rounds(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefgh") for _ in range(20_000))
    words = [long] * 9 + [long[:700] + long[701:]] * 4 + [long[:-3] + "z" + long[-2:]] * 3
    rows = spelling.spelling_forms(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {(r.n, r.n_near, r.form_n) for r in rows} == {(9, 2, None), (4, 1, 9), (3, 1, 9)}
    assert {r.root for r in rows} == {long}


def test_runs_of_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Été—ÉTÉ x2y"), (2, None), (3, "")], "doc_id long, text string")
    runs = spelling.letter_runs(docs)
    assert Counter(r.word for r in runs.collect()) == Counter(["don", "t", "stop", "Été", "ÉtÉ", "x", "y"])
    assert spelling.spelling_forms(runs.where(F.lit(False))).count() == 0
