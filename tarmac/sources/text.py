"""Plain text files as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob): ``file_name``
    and ``line``. Line breaks are not part of the line."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_name"),
                                        F.col("value").alias("line"))
