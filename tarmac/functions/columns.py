"""Column-level helpers. Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators. The standard split is on space, tab, line feed, carriage return and form feed
# (vertical tab stays inside tokens); the "blanks" variant splits on space, carriage return and line
# feed only, so tabs and form feeds stay inside tokens.
WHITESPACE_SPLIT = "[ \\t\\n\\r\\f]+"
BLANK_SPLIT = "[ \\r\\n]+"


def tokens(text: Column | str, pattern: str = WHITESPACE_SPLIT) -> Column:
    """Array of the non-empty tokens of ``text``; null or blank text gives an empty array."""
    col = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.coalesce(col, F.lit("")), pattern)
    return F.filter(parts, lambda t: t != F.lit(""))


def is_zero(flag: Column | str) -> Column:
    """True when a numeric flag is 0; null stays null, so a filter on it drops null flags."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return col == F.lit(0)


def nonzero(flag: Column | str) -> Column:
    """Boolean form of a numeric flag: true when non-zero, null when null."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return col != F.lit(0)


def round_half_up(value: Column) -> Column:
    """Round to a whole number, halves upwards, so that adding a whole number before or after the
    rounding gives the same (Spark's ``round`` takes negative halves away from zero)."""
    return F.floor(value + F.lit(0.5)).cast("double")


def row_key(carrier: str = "carrier", flight_date: str = "flight_date", flight_num: str = "flight_num",
            origin: str = "origin") -> Column:
    """``carrier$yyyy-MM-dd$flight_num$origin``; callers drop rows with a null component first."""
    return F.concat_ws(
        "$",
        F.col(carrier),
        F.date_format(F.col(flight_date), "yyyy-MM-dd"),
        F.col(flight_num),
        F.col(origin),
    )


def report_line(key: str, month_cols: list[str]) -> Column:
    """``KEY, (1, v), (2,vv), ... (12, v)`` with each value right-aligned to width two."""
    cells = [F.format_string(f"({i},%2d)", F.col(c)) for i, c in enumerate(month_cols, start=1)]
    return F.concat_ws(", ", F.col(key), *cells)
