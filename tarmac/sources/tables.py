"""Readers for the Parquet tables a data folder holds (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ONTIME = "ontime"
ONTIME_LINES = "ontime_lines"
FLIGHT_CELLS = "flight_cells"
CORPUS_LINES = "corpus_lines"
DOCUMENTS = "documents"
AIRCRAFT_LEGS = "aircraft_legs"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filter pushdown reach the Parquet reader because every
    job only ever selects and filters on the returned frame."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, path: str, **equals) -> DataFrame:
    """Scan a (possibly partitioned) Parquet table keeping rows whose columns equal the given
    values; equality on a partition column prunes folders, on other columns it is pushed into the
    Parquet reader."""
    df = spark.read.parquet(path)
    if not equals:
        return df
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in equals.items()])
    return df.where(cond)
