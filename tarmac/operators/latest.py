"""Latest-version-wins reduction per key.

``row_number() = 1`` lets Spark keep only the first row of each key in every task before the shuffle
(``WindowGroupLimit``), so a key holding a large share of the rows reaches its final task as one row
per input task, and columns that the caller doesn't use are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple (ties are identical
    copies). Rows with a null key are dropped; the output keeps ``df``'s column order."""
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return (df.dropna(subset=keys).withColumn("_version", F.row_number().over(newest_first))
            .where(F.col("_version") == 1).select(*df.columns))
