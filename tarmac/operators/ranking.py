"""Ranks and running totals over a whole table, without gathering it in one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import kept


def ranked(df: DataFrame, order: list[Column], amount: str) -> DataFrame:
    """``df`` with ``rank`` (from 1, in ``order``, which must leave no ties), ``running`` (``amount`` of this and
    all earlier rows) and ``total`` (of all rows).

    The rows are cut into ranges that follow one another. A first pass counts each range; its rows then
    need only the sums of the ranges before it."""
    parts = kept(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, not for each row of the table.
    sizes = parts.groupBy("range").agg(F.count("*").alias("n"), F.sum(amount).alias("sum"))
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                          F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("sum_before"), F.sum("sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("range").orderBy(*order)
    placed = parts.withColumn("place", F.row_number().over(inside)).withColumn("part_sum", F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    return placed.join(starts, "range").select(
        *df.columns, (F.col("rows_before") + F.col("place")).alias("rank"), (F.col("sum_before") + F.col("part_sum")).alias("running"), "total")
