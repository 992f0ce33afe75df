"""Row filters of the flight jobs: completed flights, a travel period, required fields, leg split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TWO_LEG_START = "2007-06-01"
TWO_LEG_END = "2008-05-31"


def _not_set(df: DataFrame, name: str) -> Column:
    """False/0 flag test that works for boolean and numeric flag columns; null fails."""
    if isinstance(df.schema[name].dataType, T.BooleanType):
        return ~F.col(name)
    return F.col(name) == F.lit(0)


def completed(df: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a null flag drops the row."""
    return df.where(_not_set(df, "cancelled") & _not_set(df, "diverted"))


def in_period(df: DataFrame, start: str = TWO_LEG_START, end: str = TWO_LEG_END) -> DataFrame:
    """Flights whose ``flight_date`` lies in ``[start, end]``."""
    return df.where(F.col("flight_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def require(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.dropna(subset=list(cols))


def valid_month(df: DataFrame) -> DataFrame:
    return df.where(F.col("month").between(1, 12))


def first_legs(df: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Legs leaving ``origin`` for anywhere but ``dest``."""
    return df.where((F.col("origin") == origin) & (F.col("dest") != dest))


def second_legs(df: DataFrame, origin: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Legs reaching ``dest`` from anywhere but ``origin``."""
    return df.where((F.col("dest") == dest) & (F.col("origin") != origin))
