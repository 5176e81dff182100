"""Language identification by cross-parsing entropy.

A text is parsed against a reference text of each language: the next phrase is always the
longest string that occurs in the reference. A text in the reference's own language needs the
fewest phrases. A suffix automaton of each reference knows all of its substrings, so one pass
over a text finds its phrases; many texts are parsed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SPACE, OTHER = 0, 1  # codes: everything but letters, and letters that no reference has
STRIDE = 8192  # longer texts are parsed in pieces of this many characters side by side


def reference_texts(labelled: DataFrame, texts: int = 64, characters: int = 32_000) -> list[tuple[str, str]]:
    """``(lang, reference)`` per language of ``labelled``, most frequent language first.

    A reference joins whole documents, picked by a hash, until they have ``characters`` or are
    ``texts``. Documents longer than ``characters`` only serve where a language has too few others.
    ``labelled`` has ``doc_id, text, lang``; rows without a language or text teach nothing.
    """
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("_h"))
    ranked = F.struct(F.greatest(F.lit(characters), F.length("text")).alias("over"), F.col("_h").alias("h"), F.length("text").alias("n"))
    picked = rows.groupBy("lang", F.pmod("_h", F.lit(texts)).alias("_part")).agg(F.min(ranked).alias("pick"), F.count(F.lit(1)).alias("docs"))
    # One row per language and part: bounded by the parameters and the number of languages.
    whole = Window.partitionBy("lang")
    before = whole.orderBy("pick").rowsBetween(Window.unboundedPreceding, -1)
    chosen = (
        picked.select("lang", "pick", F.sum("docs").over(whole).alias("docs"), F.coalesce(F.sum("pick.n").over(before), F.lit(0)).alias("so_far"))
        .where(F.col("so_far") < characters)
        .select("lang", F.col("pick.h").alias("_h"), "docs")
    )
    found = rows.join(F.broadcast(chosen), ["lang", "_h"]).dropDuplicates(["lang", "_h"]).orderBy(F.desc("docs"), "lang", "_h")
    references: dict[str, list[str]] = {}
    for row in found.collect():
        references.setdefault(row["lang"], []).append(row["text"])
    return [(lang, " ".join(held)) for lang, held in references.items()]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``codes`` from state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and code not in step[state]:
            step[state][code] = new
            state = link[state]
        if state >= 0:
            target = step[state][code]
            if length[target] > length[state] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and step[state].get(code) == target:
                    step[state][code] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return step


def packed_rows(rows: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows laid over each other in one line of cells: ``(begin, owner, value)``.

    Row ``r`` has ``value[begin[r] + column]`` where ``owner`` of that cell is ``r``, and nothing elsewhere.
    """
    begin = np.zeros(len(rows), np.int64)
    taken = bytearray(2 * width + sum(map(len, rows)))
    cells: list[tuple[int, int, int]] = []
    at = free = width
    # The fullest rows look for room first, and rows of one entry fill what is left.
    for r in sorted(range(len(rows)), key=lambda r: -len(rows[r])):
        columns = list(rows[r])
        if len(columns) == 1:
            while taken[free]:
                free += 1
            start = free - columns[0]
        else:
            while any(taken[at + column] for column in columns):
                at += 1
            start = at
        if max(at, free) + 2 * width > len(taken):
            taken.extend(bytes(len(taken)))
        begin[r] = start
        for column, value in rows[r].items():
            taken[start + column] = 1
            cells.append((start + column, r, value))
    size = max(at, free) + 2 * width
    owner, value = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    if cells:
        where, who, what = np.array(cells).T
        owner[where], value[where] = who, what
    return begin, owner, value


class CrossParser:
    """Counts the phrases of many texts against several references at once."""

    def __init__(self, references: list[str]) -> None:
        letters = sorted({c for text in references for c in text.lower() if c.isalpha()})
        self.codes = np.fromiter((OTHER * chr(i).isalpha() for i in range(0x110000)), np.int32, 0x110000)
        self.codes[[ord(c) for c in letters]] = np.arange(OTHER + 1, OTHER + 1 + len(letters))
        width = OTHER + 1 + len(letters)
        # States are numbered through all references; ``roots`` are where phrases begin.
        begins, owners, values, firsts, self.roots, self.bits = [], [], [], [], [], []
        states = cells = 0
        for text in references:
            codes = self.encode(text)
            steps = suffix_automaton(codes.tolist())
            begin, owner, value = packed_rows(steps, width)
            first = np.full(width, states, np.int32)
            first[list(steps[0])] = np.array(list(steps[0].values()), np.int32) + states
            begins.append(begin + cells)
            owners.append(np.where(owner < 0, owner, owner + states))
            values.append(value + states)
            firsts.append(first)
            self.roots.append(states)
            self.bits.append(np.log2(len(codes) + 1))
            states, cells = states + len(steps), cells + len(owner)
        none = [np.zeros(0, np.int32)]
        self.begin, self.owner, self.value = (np.concatenate(x or none) for x in (begins, owners, values))
        self.first = np.concatenate(firsts or none)
        self.first_at = np.arange(len(references))[:, None] * width

    def encode(self, text: str) -> np.ndarray:
        """Letter codes of ``text`` in lower case, each run of other characters as one space."""
        points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points]
        keep = codes != SPACE
        keep[1:] |= codes[:-1] != SPACE
        keep[0] = True
        return codes[keep]

    def parse(self, pieces: list[np.ndarray], state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases begun in each piece and the last state, from ``state``, by reference and piece.

        Pieces come in order of falling length.
        """
        sizes = np.array([len(p) for p in pieces])
        grid = np.zeros((int(sizes.max(initial=0)), len(pieces)), np.int32)
        for column, piece in enumerate(pieces):
            grid[: len(piece), column] = piece
        roots = np.array(self.roots)[:, None]
        state, begun = state.copy(), np.zeros(state.shape, np.int64)
        live = np.searchsorted(-sizes, -np.arange(len(grid)), side="left")
        for codes, n in zip(grid, live.tolist()):
            here, codes = state[:, :n], codes[:n]
            cell = self.begin.take(here) + codes
            goes_on = self.owner.take(cell) == here
            # A phrase begins at its reference's root, and where the last one can't go on.
            begun[:, :n] += ~goes_on | (here == roots)
            state[:, :n] = np.where(goes_on, self.value.take(cell), self.first.take(self.first_at + codes))
        return begun, state

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases needed, by reference and text."""
        pieces = [(i, at, t[at : at + STRIDE]) for i, t in enumerate(texts) for at in range(0, len(t), STRIDE)]
        owner, begins = (np.array([p[k] for p in pieces], np.int64) for k in (0, 1))
        shape = (len(self.roots), len(pieces))
        start = np.repeat(np.array(self.roots, np.int64).reshape(-1, 1), len(pieces), axis=1)
        begun, end = np.zeros(shape, np.int64), start.copy()
        todo = np.arange(len(pieces))
        while len(todo):
            todo = todo[np.argsort([-len(pieces[p][2]) for p in todo], kind="stable")]
            begun[:, todo], end[:, todo] = self.parse([pieces[p][2] for p in todo], start[:, todo])
            # A piece goes on where the one before it ended; most end alike however they started.
            later = np.flatnonzero(begins > 0)
            later = later[(start[:, later] != end[:, later - 1]).any(axis=0)]
            start[:, later] = end[:, later - 1]
            todo = later
        return np.stack([np.bincount(owner, b, len(texts)) for b in begun])


@lru_cache(maxsize=1)
def cross_parser(references: tuple[str, ...]) -> CrossParser:
    """This worker's parser of ``references``."""
    return CrossParser(list(references))


def identify_language(text: Column, references: list[tuple[str, str]], together: int = 8_000_000) -> Column:
    """A struct ``(lang, score)`` for every text.

    ``lang`` is the language whose reference needs the fewest bits, phrases times the logarithm
    of the reference's length; among equals the first in ``references``. ``score`` is its share
    when each language weighs 2 to the minus bits. A text without any letter, a null text and
    every text if there are no references get ``und`` and 0. Texts are read whole, and about
    ``together`` characters are parsed side by side.
    """
    langs = [lang for lang, _ in references]
    samples = tuple(sample for _, sample in references)

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parser = cross_parser(samples)

        def settle(codes: list[np.ndarray]) -> tuple[list[str], list[float]]:
            if not langs:
                return [UNKNOWN] * len(codes), [0.0] * len(codes)
            bits = parser.phrases(codes) * np.array(parser.bits)[:, None]
            best = bits.argmin(axis=0)
            score = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            lettered = [bool(c.any()) for c in codes]
            return (
                [langs[b] if ok else UNKNOWN for b, ok in zip(best, lettered)],
                [float(s) if ok else 0.0 for s, ok in zip(score, lettered)],
            )

        for texts in batches:
            found: tuple[list[str], list[float]] = ([], [])
            waiting: list[np.ndarray] = []
            size = 0
            for text in texts:
                waiting.append(parser.encode(text or ""))
                size += len(waiting[-1])
                if size >= together:
                    for all_, some in zip(found, settle(waiting)):
                        all_.extend(some)
                    waiting, size = [], 0
            for all_, some in zip(found, settle(waiting)):
                all_.extend(some)
            yield pd.DataFrame({"lang": found[0], "score": found[1]})

    # Else a filter on the result would judge every text a second time.
    return judge.asNondeterministic()(text)
