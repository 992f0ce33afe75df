"""Sinks: unquoted ``key<TAB>value`` text, per-bucket sorted text outputs and full-refresh tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, cols: list[str | Column], sep: str = "\t") -> None:
    """Write each row as one text line of ``cols`` joined by ``sep`` (no quoting or escaping)."""
    exprs = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    df.select(F.concat_ws(sep, *exprs).alias("value")).write.mode("overwrite").text(path)


def write_result(result: DataFrame, path: str) -> DataFrame:
    """Write a small result as tab-separated text lines (null as an empty field) and return it
    parsed back with the original column types."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in result.columns]
    write_lines(result, path, cols)
    parts = F.split(F.col("value"), "\t")
    return result.sparkSession.read.text(path).select(
        *[F.nullif(parts.getItem(i), F.lit("")).cast(result.schema[c].dataType).alias(c)
          for i, c in enumerate(result.columns)])


def write_grouped(df: DataFrame, path: str, by: str, order_by: list[str], cols: list[str],
                  sep: str = "\t") -> None:
    """One output folder per value of ``by`` (``<path>/<by>=<v>/``), its lines sorted by
    ``order_by``. Range partitioning on ``(by, *order_by)`` spreads a large bucket over many
    tasks; the part files of a bucket are numbered in range order, so reading them in name order
    gives the sorted output."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")
    (
        df.repartitionByRange(by, *order_by)
        .sortWithinPartitions(by, *order_by)
        .select(F.col(by), line)
        .write.mode("overwrite")
        .partitionBy(by)
        .text(path)
    )


def hadoop_path(spark: SparkSession, path: str, encoded: bool = False):
    """The Hadoop path with its scheme and authority, and its file system."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop.makeQualified(system.getUri(), system.getWorkingDirectory()), system


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` by the rows of ``df`` and return it read back.

    The rows are written beside the table and take its place once they are complete, so a failed write
    leaves the table as it was. The former table is kept as ``<path>.replaced-<id>``: this function only
    deletes what it has made itself, so dropping former tables is left to a retention job. A target that is one of the frame's own
    inputs, in whatever form its path is given, is refused.
    """
    spark = df.sparkSession
    target, system = hadoop_path(spark, path)
    for src in df.inputFiles():
        source = hadoop_path(spark, src, encoded=True)[0].toString()
        if source == target.toString() or source.startswith(target.toString() + "/"):
            raise ValueError(f"refusing to overwrite {path}: it is an input of the rows being written")
    run = uuid.uuid4().hex[:12]
    written, former = target.suffix(f".writing-{run}"), target.suffix(f".replaced-{run}")
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(written.toString())
    if system.exists(target) and not system.rename(target, former):
        raise OSError(f"cannot move the former table at {path}")
    if not system.rename(written, target):
        system.rename(former, target)
        raise OSError(f"cannot move the new table to {path}")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
