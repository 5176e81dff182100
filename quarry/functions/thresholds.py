"""Support thresholds: a ratio ``s`` over ``n`` baskets becomes ``max(1, floor(s * n))``.

The product is taken in double precision and rounded down, so ``s = 0.29`` over 100 baskets
gives 28, not 29.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_count_value(s: float, n_baskets: int) -> int:
    """Minimum basket count for ratio ``s`` over ``n_baskets`` baskets, computed on the driver."""
    return max(1, int(math.floor(float(s) * float(n_baskets))))


def min_count_expr(s: float, n_baskets: Column | str) -> Column:
    """The same threshold as a column expression, for per-group basket counts."""
    n = F.col(n_baskets) if isinstance(n_baskets, str) else n_baskets
    return F.greatest(F.lit(1).cast("bigint"), F.floor(F.lit(float(s)) * n.cast("double")))
