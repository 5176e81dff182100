"""Column expressions shared by the operators: vectors, support thresholds, UTC calendar."""

from quarry.functions.calendar import iso_week_monday, utc_date
from quarry.functions.thresholds import min_count_expr, min_count_value
from quarry.functions.vectors import dot, lex_less, sq_distance

__all__ = [
    "dot",
    "iso_week_monday",
    "lex_less",
    "min_count_expr",
    "min_count_value",
    "sq_distance",
    "utc_date",
]
