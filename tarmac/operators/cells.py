"""Cell-level state of the keyed flight table from its log of writes.

Every write sets some of the five cells of a row key; a cell's value at a moment is the one from the
latest write at or before that moment that set it. ``max_by`` with the write time as ordering (null
where the write left the cell unset) computes that per key in one aggregation, combined map-side, so
a heavily rewritten key is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = ["year", "month", "cancelled", "diverted", "delay"]
KEY_PARTS = ["carrier", "flight_date", "flight_num", "origin"]


def _latest_set(cell: str, ordering: Column, moment: Column | None = None) -> Column:
    cond = F.col(cell).isNotNull()
    if moment is not None:
        cond = cond & (F.col("written_at") <= moment)
    return F.max_by(F.col(cell), F.when(cond, ordering))


def cell_state(writes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per row_key: current (or ``as_of``) value of each cell and the latest write time."""
    src = writes
    if as_of is not None:
        src = src.where(F.col("written_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return src.groupBy("row_key").agg(
        *[_latest_set(c, F.col("written_at")).alias(c) for c in CELLS],
        F.max("written_at").alias("last_written_at"),
    )


def key_parts(row_key: str = "row_key") -> list[Column]:
    """The four ``$``-separated components of a row key."""
    return [F.split_part(F.col(row_key), F.lit("$"), F.lit(i + 1)).alias(p) for i, p in enumerate(KEY_PARTS)]


def carrier_of(row_key: str = "row_key") -> Column:
    """Text before the first ``$``."""
    return F.substring_index(F.col(row_key), "$", 1)


def changes_between(writes: DataFrame, t1: str, t2: str) -> DataFrame:
    """Cells whose state at ``t1`` differs from the state at ``t2`` (null differs from any text)."""
    m1, m2 = F.to_timestamp_ntz(F.lit(t1)), F.to_timestamp_ntz(F.lit(t2))
    src = writes.where(F.col("written_at") <= m2)
    both = src.groupBy("row_key").agg(
        *[_latest_set(c, F.col("written_at"), m1).alias(f"{c}__old") for c in CELLS],
        *[_latest_set(c, F.col("written_at"), m2).alias(f"{c}__new") for c in CELLS],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("cell"), F.col(f"{c}__old").alias("old_value"),
                               F.col(f"{c}__new").alias("new_value")) for c in CELLS])
    return (both.select("row_key", F.explode(pairs).alias("x"))
            .select("row_key", "x.cell", "x.old_value", "x.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def cell_history(writes: DataFrame) -> DataFrame:
    """``row_key, cell, value, valid_from, valid_to``: the longest periods in which a cell keeps one value
    (``valid_to`` is null while it holds). Writes that leave a cell unset or repeat its value begin no period."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("value")) for c in CELLS])).alias("x")
    by_time = Window.partitionBy("row_key", "cell").orderBy("written_at")
    written = writes.select("row_key", "written_at", cells).select("row_key", "written_at", "x.cell", "x.value").where(F.col("value").isNotNull())
    changes = written.withColumn("former", F.lag("value").over(by_time)).where(~F.col("value").eqNullSafe(F.col("former")))
    return changes.select("row_key", "cell", "value", F.col("written_at").alias("valid_from"), F.lead("written_at").over(by_time).alias("valid_to"))
