"""A quality classifier: ridge regression on random Fourier features of document statistics.

Cosines of random projections approximate a Gaussian kernel over the statistics, so a linear model
on them draws curved borders. Its normal equations are sums over documents, made partition by
partition. They are kept for each of a few folds: models that leave one fold out give its scores,
and isotonic regression turns these into the share of good documents at every score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sums import summed_array

STATISTICS = 11
_SYMBOL, _LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION = range(6)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""

    def kind(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character.isalpha():
            return _UPPER if character.isupper() else _LOWER
        if character.isdigit():
            return _DIGIT
        return _PUNCTUATION if character in ".,;:!?'\"()-" else _SYMBOL

    return np.fromiter((kind(chr(i)) for i in range(0x110000)), np.uint8, 0x110000)


def text_statistics(text: str | None) -> list[float]:
    """Length, kinds of characters, word length, repetition of words and lines; null counts as empty."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(character_kinds()[points], minlength=6).tolist()
    size = max(len(text), 1)
    uses = Counter(text.split())
    words = sum(uses.values())
    lines = Counter(line for line in text.split("\n") if line.strip())
    n_lines = sum(lines.values())
    return [
        math.log1p(words),
        (len(text) - kinds[_SPACE]) / max(words, 1),
        kinds[_SYMBOL] / size,
        kinds[_UPPER] / size,
        kinds[_DIGIT] / size,
        kinds[_PUNCTUATION] / size,
        len(uses) / max(words, 1),
        sum(n for n in uses.values() if n > 1) / max(words, 1),
        max(uses.values(), default=0) / max(words, 1),
        1 - len(lines) / max(n_lines, 1),
        math.log1p(20 * n_lines / max(words, 1)),
    ]


def document_statistics(text: Column) -> Column:
    """:func:`text_statistics` of every row."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(text_statistics)

    return measure(text)


@dataclass
class QualityModel:
    """Scores of document statistics: the expected share of good documents among those like it."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray  # a column per fold left out, the last for the model of all rows
    scores: np.ndarray  # rising ridge scores ...
    shares: np.ndarray  # ... and the share of good documents at each

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.centre) / self.spread @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(waves), 1))])

    def score(self, statistics: Column) -> Column:
        """A score from 0 to 1 for every row of :func:`document_statistics`."""

        @F.pandas_udf("double")
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                raw = self.features(np.vstack(rows)) @ self.weights[:, -1] if len(rows) else np.zeros(0)
                yield pd.Series(np.interp(raw, self.scores, self.shares))

        return judge(statistics)


def fit_quality(
    labelled: DataFrame, waves: int = 256, width: float = 1.5, ridge: float = 0.1, folds: int = 4, seed: int = 0
) -> QualityModel:
    """Fit a model to ``labelled``: a stored table of ``statistics`` (see above) and ``quality``, 0 or 1.

    ``width`` is the kernel's, in units of the typical distance of two documents, and ``ridge`` the
    penalty on weights. All rows count; those without a label are left out. Without any label every
    score is 0.5.
    """
    rows = labelled.where("quality is not null")
    # A row's statistics, label and fold in one array.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(folds))
    table = rows.select(F.concat("statistics", F.array(F.col("quality").cast("double"), fold.cast("double"))).alias("row"))

    def moments(batch: np.ndarray) -> np.ndarray:
        values = batch[:, :STATISTICS]
        return np.vstack([np.full(STATISTICS, len(batch)), values.sum(axis=0), (values**2).sum(axis=0)])

    count, total, squares = summed_array(table, moments, (3, STATISTICS))
    count = np.maximum(count, 1)
    centre = total / count
    spread = np.sqrt(np.maximum(squares / count - centre**2, 0))
    random = np.random.default_rng(seed)
    model = QualityModel(
        centre,
        np.where(spread > 1e-9, spread, 1),
        random.normal(size=(STATISTICS, waves)) / (width * np.sqrt(STATISTICS)),
        random.uniform(0, 2 * np.pi, waves),
        np.zeros((waves + 1, folds + 1)),
        np.zeros(1),
        np.full(1, 0.5),
    )

    def normal_equations(batch: np.ndarray) -> np.ndarray:
        features, label, part = model.features(batch[:, :STATISTICS]), batch[:, -2:-1], batch[:, -1]
        both = np.hstack([features, label])
        return np.stack([features[part == i].T @ both[part == i] for i in range(folds)])

    sums = summed_array(table, normal_equations, (folds, waves + 1, waves + 2))
    if not sums.any():
        return model
    penalty = ridge * np.eye(waves + 1)
    penalty[-1, -1] = 1e-9  # the constant is free
    for i, left_out in enumerate([*sums, 0]):
        kept = sums.sum(axis=0) - left_out
        model.weights[:, i] = np.linalg.solve(kept[:, :-1] + penalty, kept[:, -1])

    @F.pandas_udf("double")
    def unseen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            batch = np.vstack(found) if len(found) else np.zeros((0, STATISTICS + 2))
            features = model.features(batch[:, :STATISTICS])
            yield pd.Series((features * model.weights[:, batch[:, -1].astype(int)].T).sum(axis=1))

    # Thousandths of the range hold all there is to know of the order, in a table of bounded size.
    steps = table.select(
        F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), unseen("row"))), 3).alias("score"),
        F.element_at("row", -2).alias("label"),
    ).groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n").fit(steps)
    model.scores, model.shares = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
    return model
