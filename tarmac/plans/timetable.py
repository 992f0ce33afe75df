"""What the timetable tells about time: how far the airports' local clocks are apart, and which flights
passengers can catch after midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import completed, require
from tarmac.operators.latest import latest_by_key
from tarmac.operators.potentials import spanning_offsets, wrapped
from tarmac.plans.flight_table import FLIGHT_KEY
from tarmac.session import kept
from tarmac.sources.tables import ONTIME, read_table

DAY = 1440


def _minute(clock: str) -> Column:
    """Minutes since midnight of an HHMM clock time."""
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each airport's clock is ahead of the first airport it is connected to, in minutes, and how
    many of its flights contradict that.

    A flight's scheduled times and duration state the difference between two clocks. The differences that
    most flights agree on are added up along the network; the others are the contradictions (wrong times,
    or clocks changed on different dates)."""
    valid = lambda clock: F.col(clock).between(1, 2400) & (F.col(clock) % 100 < 60)
    flights = read_table(spark, data_dir, ONTIME).where(
        (F.col("origin") != F.col("dest")) & valid("crs_dep_time") & valid("crs_arr_time") & (F.col("crs_elapsed") % 1 == 0)).select(
        "ingest_seq", "origin", "dest", wrapped(_minute("crs_arr_time") - _minute("crs_dep_time") - F.col("crs_elapsed")).alias("lead"))
    forth = F.col("origin") < F.col("dest")
    stated = kept(flights.distinct().groupBy(
        F.least("origin", "dest").alias("a"), F.greatest("origin", "dest").alias("b"),
        F.when(forth, F.col("lead")).otherwise(wrapped(-F.col("lead"))).alias("lead")).agg(F.count("*").alias("n")), "clock-differences")
    offsets = kept(spanning_offsets(stated), "clock-offsets")
    clock = lambda end: offsets.select(F.col("node").alias(end), F.col("offset").alias(f"{end}_offset"))
    against = F.col("lead") != wrapped(F.col("b_offset") - F.col("a_offset"))
    judged = stated.join(clock("a"), "a").join(clock("b"), "b").select("a", "b", "n", F.when(against, F.col("n")).otherwise(0).alias("wrong"))
    ends = judged.select(F.explode(F.array("a", "b")).alias("node"), "n", "wrong").groupBy("node").agg(
        F.sum("n").alias("n_flights"), F.sum("wrong").alias("n_contradicting"))
    return offsets.join(ends, "node").select(
        F.col("node").alias("airport"), "reference", F.col("offset").alias("offset_minutes"), "n_flights", "n_contradicting")


OVERNIGHT_CONNECTIONS_SQL = """
WITH latest AS (
  SELECT * FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1),
minutes AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arr
  FROM latest
  WHERE cancelled = 0 AND diverted = 0 AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
    AND crs_elapsed IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL),
moments AS (
  SELECT ingest_seq, flight_date, origin, dest,
         flight_date + to_microseconds(CAST(round((dep + dep_delay) * 60000000) AS BIGINT)) AS leaves,
         flight_date + to_microseconds(CAST(round(
           (arr + 1440 * ceil((dep + crs_elapsed - arr) / 1440 - 0.5) + arr_delay) * 60000000) AS BIGINT)) AS lands
  FROM minutes)
SELECT a.ingest_seq, a.dest AS airport, a.lands AS landed_at, count(b.leaves) AS n_onward, min(b.leaves) AS next_departure
FROM moments a LEFT JOIN moments b
  ON b.origin = a.dest AND b.leaves > a.lands AND b.leaves <= a.lands + INTERVAL 480 MINUTE
WHERE CAST(a.lands AS DATE) > a.flight_date
GROUP BY a.ingest_seq, a.dest, a.lands
"""


def moment(minutes: Column) -> Column:
    """Microseconds from 1970 to ``minutes`` after the midnight that begins the flight date."""
    return (F.unix_date("flight_date").cast("long") * (DAY * 60_000_000) + F.round(minutes * 60_000_000).cast("long")).cast("long")


def _timestamp(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)


def overnight_connections(spark: SparkSession, data_dir: str, max_layover: int = 480) -> DataFrame:
    """For every flight that lands on a later date than it was scheduled to leave: the flights that
    leave the airport within ``max_layover`` minutes, and the first of them.

    Times are moments, not clock times, so connections run across midnight. Departures are counted per airport and
    moment and put into bins as long as the layover; an arrival meets the two bins that its layover can
    reach, which makes the search an equi-join."""
    flights = latest_by_key(read_table(spark, data_dir, ONTIME), FLIGHT_KEY, ["ingest_seq"]).transform(completed).transform(
        require, ["dest", "crs_dep_time", "crs_arr_time", "crs_elapsed", "dep_delay", "arr_delay"])
    planned = _minute("crs_dep_time") + F.col("crs_elapsed")
    arrives = _minute("crs_arr_time")
    nights = F.ceil((planned - arrives) / DAY - 0.5)  # the nearest day on which the clock shows the arrival time
    moments = kept(flights.select("ingest_seq", "origin", "dest", "flight_date", moment(_minute("crs_dep_time") + F.col("dep_delay")).alias("leaves"),
                                          moment(arrives + nights * DAY + F.col("arr_delay")).alias("lands")), "flight-moments")
    reach = max_layover * 60_000_000
    slot = lambda at: F.floor(F.col(at) / reach)
    departures = moments.groupBy(F.col("origin").alias("airport"), "leaves").agg(F.count("*").alias("n")).withColumn("slot", slot("leaves"))
    late = moments.where(F.col("lands") >= (F.unix_date("flight_date").cast("long") + 1) * (DAY * 60_000_000))
    arrivals = late.select("ingest_seq", F.col("dest").alias("airport"), "lands", F.explode(F.array(slot("lands"), slot("lands") + 1)).alias("slot"))
    caught = F.col("leaves").between(F.col("lands") + 1, F.col("lands") + reach)
    found = arrivals.join(departures, ["airport", "slot"], "left").groupBy("ingest_seq", "airport", "lands").agg(
        F.sum(F.when(caught, F.col("n")).otherwise(0)).alias("n_onward"), F.min(F.when(caught, F.col("leaves"))).alias("next"))
    return found.select("ingest_seq", "airport", _timestamp("lands").alias("landed_at"), "n_onward", _timestamp("next").alias("next_departure"))
