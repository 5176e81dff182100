"""Comparison helpers for result rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(value, digits: int = 9):
    """A hashable, order-free-comparable form of a result value."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    return value


def rows_of(rows, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in rows), key=repr)
