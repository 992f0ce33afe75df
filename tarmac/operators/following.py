"""The first event after a given moment: an as-of search forward in time.

Events and questions of a key are split into slots of time, so that a key with a large share of the rows
is spread over many tasks. A question is answered in its own slot, or else by the first event of the next
slot that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_after(asks: DataFrame, events: DataFrame, key: str, slot: int) -> DataFrame:
    """``asks`` with a column ``next``: the ``event`` of the same ``key`` with the smallest ``at`` later than the
    row's own ``at``; null if there is none.

    ``at`` is a whole number and never null, and ``event`` a struct that begins with it and goes on with what decides
    ties. ``slot`` is the length of a slot.
    """
    both = asks.withColumn("asks", F.lit(True)).unionByName(events.select(key, "at", "event"), allowMissingColumns=True)
    both = both.withColumn("slot", F.floor(F.col("at") / slot))
    # Latest first: the rows before a row in this order are those after it in time.
    later = Window.partitionBy(key, "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_slots = Window.partitionBy(key).orderBy(F.desc("slot")).rowsBetween(Window.unboundedPreceding, -1)
    slots = both.groupBy(key, "slot").agg(F.min("event").alias("first")).select(key, "slot", F.min("first").over(later_slots).alias("else"))
    answered = both.withColumn("next", F.min("event").over(later)).where("asks").join(slots, [key, "slot"], "left")
    return answered.select(*asks.columns, F.coalesce("next", "else").alias("next"))
