"""Calendar expressions that ignore the session time zone.

Timestamps are instants; the day of an event is its UTC date whatever
``spark.sql.session.timeZone`` says, so days are computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def iso_week_monday(day: Column | str) -> Column:
    """Monday of the ISO week that contains ``day`` (a date)."""
    day = F.col(day) if isinstance(day, str) else day
    # dayofweek: 1 = Sunday ... 7 = Saturday, so (dow + 5) % 7 days back is Monday.
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))
