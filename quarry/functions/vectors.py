"""Vector arithmetic on ``array<double>`` columns.

When the dimension is known the sums are unrolled into plain arithmetic, which stays inside
whole-stage code generation; otherwise they fall back to higher-order array functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Dot product of two equally long arrays."""
    a, b = _col(a), _col(b)
    if dim is not None:
        return reduce(lambda x, y: x + y, [a[i] * b[i] for i in range(dim)])
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def sq_distance(a: Column | str, b: Column | str, dim: int | None = None) -> Column:
    """Squared Euclidean distance between two equally long arrays."""
    a, b = _col(a), _col(b)
    if dim is not None:
        return reduce(lambda x, y: x + y, [(a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)])
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v
    )


def lex_less(a: Column | str, b: Column | str) -> Column:
    """True when array ``a`` sorts before ``b`` element by element (Spark's array ordering)."""
    return _col(a) < _col(b)
