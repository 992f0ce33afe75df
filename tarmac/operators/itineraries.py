"""Same-day flight chains that no other chain beats in departure, arrival and number of flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import kept

KEYS = ["flight_date", "airport"]


def unbeaten_chains(legs: DataFrame, source: str, target: str) -> DataFrame:
    """``flight_date, departs, n_flights, arrives`` of the unbeaten chains from ``source`` to ``target`` over
    ``legs(flight_date, origin, dest, dep_time, arr_time)``, each of which must arrive after it departs.

    Round ``k`` extends the chains of ``k - 1`` flights that were unbeaten at the airport they reached; only
    their earliest arrivals count. A chain is dropped where one with no more flights departs no
    earlier and arrives no later. An airport so keeps at most one chain for each departure time
    from the source, however many chains there are. Chains that come back to the source or go on from the target are
    always beaten by their own later or earlier part."""
    hops = kept(legs.groupBy("flight_date", "origin", "dest", "dep_time").agg(F.min("arr_time").alias("arr_time")), "hops")
    onward = hops.where((F.col("origin") != source) & (F.col("origin") != target) & (F.col("dest") != source))
    onward = onward.withColumnRenamed("origin", "airport")
    new = hops.where((F.col("origin") == source) & (F.col("dest") != source)).select(
        "flight_date", F.col("dest").alias("airport"), F.col("dep_time").alias("departs"), F.col("arr_time").alias("arrives"))
    later = Window.partitionBy(*KEYS).orderBy(F.desc("departs"), F.desc("known")).rowsBetween(Window.unboundedPreceding, -1)
    rounds: list[DataFrame] = []
    while True:
        known = [r.select(*KEYS, "departs", "arrives", F.lit(1).alias("known")) for r in rounds]
        new = new.select(*KEYS, "departs", "arrives", F.lit(0).alias("known"))
        earliest = F.min("arrives").over(later)
        unbeaten = reduce(DataFrame.union, known, new).withColumn("earliest", earliest).where(
            (F.col("known") == 0) & (F.col("earliest").isNull() | (F.col("arrives") < F.col("earliest"))))
        rounds.append(kept(unbeaten.select(*KEYS, "departs", "arrives", F.lit(len(rounds) + 1).alias("n_flights")), "unbeaten-chains"))
        if rounds[-1].isEmpty():
            return reduce(DataFrame.union, rounds).where(F.col("airport") == target).select("flight_date", "departs", "n_flights", "arrives")
        new = rounds[-1].join(onward, KEYS).where(F.col("dep_time") > F.col("arrives")).groupBy(
            "flight_date", F.col("dest").alias("airport"), "departs").agg(F.min("arr_time").alias("arrives"))
