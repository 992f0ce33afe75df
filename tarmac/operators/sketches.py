"""Frequent items: candidates from Spark's bounded-memory sketch, counted exactly in a second pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Items occurring at least ``min_share * N`` times (``N`` = non-null values), with their exact
    counts (``item, count``) and ``N`` (``total``).

    Pass 1 takes candidates from ``approx_top_k``; pass 2 counts every value once more, keyed by the
    candidate it equals (or null), which yields the exact candidate counts and ``N`` together.

    A sketch tracking ``t`` items errs by at most ``3.5 N / t`` and reports the items that surely
    exceed that error. With ``t = 8 / min_share`` the error stays below half of ``min_share * N``, so every
    qualifying item is reported, and fewer than ``2 / min_share`` items can have an estimate as large as
    one of them: that many candidates always suffice and are few enough to broadcast."""
    if not 8e-6 <= min_share <= 1:
        raise ValueError("min_share must be between 0.000008 (the sketch tracks at most a million items) and 1")
    values = df.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    top = F.expr(f"approx_top_k(item, {math.ceil(2 / min_share)}, {math.ceil(8 / min_share)})")
    candidates = values.agg(top.alias("top")).select(F.explode("top.item").alias("item"), F.lit(True).alias("_cand"))
    keyed = values.join(F.broadcast(candidates), "item", "left").select(
        F.when(F.col("_cand"), F.col("item")).alias("item"))
    counts = keyed.groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.select("item", "count", total.alias("total"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(min_share) * F.col("total"))))
