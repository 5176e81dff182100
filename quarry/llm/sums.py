"""Arrays summed over all rows of a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of arrays of equal size, without nulls, as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed_array(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``measure(vectors)``, an array of doubles of ``shape``, over batches of all ``rows``.

    ``rows`` has one column, arrays of equal size. Every partition sends one array, and about the
    square root of that many tasks add these up, so no task and not the driver holds more than a few
    at a time. Without rows the sum is zero.
    """

    def total(parts: Iterable[np.ndarray]) -> pa.RecordBatch:
        held = np.zeros(math.prod(shape))
        for part in parts:
            held += np.ravel(part)
        return pa.RecordBatch.from_arrays([pa.array([held], pa.list_(pa.float64()))], ["part"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(measure(matrix(batch.column(0))) for batch in batches if batch.num_rows)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield total(part for batch in batches for part in matrix(batch.column(0)))

    parts = rows.mapInArrow(measured, "part array<double>")
    tasks = math.isqrt(rows.rdd.getNumPartitions())
    if tasks > 4:
        parts = parts.repartition(tasks).mapInArrow(added, "part array<double>")
    return sum((np.array(row.part) for row in parts.toLocalIterator()), np.zeros(math.prod(shape))).reshape(shape)
