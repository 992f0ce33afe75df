"""Per-key monthly mean delay pivoted to twelve columns, and its report line.

The pivot is written as twelve conditional averages in one aggregation: one shuffle, and partial
aggregation map-side (``groupBy().pivot()`` would add a second exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import report_line

MONTH_COLS = [f"m{m:02d}" for m in range(1, 13)]


def monthly_ceiling_report(df: DataFrame, key: str = "carrier", value: str = "arr_delay_minutes",
                           month: str = "month", fill: int | None = 0) -> DataFrame:
    """One row per ``key``: ``m01..m12`` = ceiling of the mean ``value`` of that month (``fill``
    when the month has no rows) and ``report_line``."""
    cells = [F.ceil(F.avg(F.when(F.col(month) == m, F.col(value)))).alias(c)
             for m, c in zip(range(1, 13), MONTH_COLS)]
    out = df.groupBy(key).agg(*cells)
    if fill is not None:
        out = out.fillna(fill, subset=MONTH_COLS)
    return out.select(key, *MONTH_COLS, report_line(key, MONTH_COLS).alias("report_line"))


def parse_report_lines(lines: DataFrame, key: str = "carrier", line_col: str = "value") -> DataFrame:
    """Inverse of the report line: ``KEY, (1, v), ..., (12, v)`` back to ``key, m01..m12, report_line``."""
    line = F.col(line_col)
    key_text = F.regexp_extract(line, r"(?s)^(.*), \(1,[ \-0-9]+\)", 1)
    rest = F.substring(line, F.length(key_text) + 1, F.length(line))
    values = F.regexp_extract_all(rest, F.lit(r"\((\d+), *(-?\d+)\)"), F.lit(2))
    return lines.select(
        key_text.alias(key),
        *[values.getItem(i).cast("bigint").alias(c) for i, c in enumerate(MONTH_COLS)],
        line.alias("report_line"),
    )
