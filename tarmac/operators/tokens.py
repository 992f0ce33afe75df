"""Tokenizing text columns and counting tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import WHITESPACE_SPLIT, tokens


def tokenize(df: DataFrame, text_col: str, pattern: str = WHITESPACE_SPLIT, keep: list[str] | None = None,
             position: bool = False) -> DataFrame:
    """One row per non-empty token (``word``), optionally with its 1-based ``position`` in the text.
    Case, punctuation and Unicode form are kept as they are."""
    keep = keep or []
    arr = tokens(text_col, pattern)
    if position:
        return df.select(*keep, F.posexplode(arr).alias("position", "word")).withColumn(
            "position", (F.col("position") + 1).cast("int"))
    return df.select(*keep, F.explode(arr).alias("word"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per key; Spark combines counts map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def by_initial(df: DataFrame, first: str = "m", last: str = "q", word: str = "word") -> DataFrame:
    """Keep tokens whose lower-cased first character lies in ``[first, last]`` and number the
    initials from 0 as ``bucket``; the token keeps its case."""
    initial = F.lower(F.substring(F.col(word), 1, 1))
    return df.where(initial.between(first, last) & (F.length(initial) == 1)).withColumn(
        "bucket", (F.ascii(initial) - F.lit(ord(first))).cast("int"))
