"""Planned connections that fail, as the second flight was cancelled or had left before the first one arrived, and what
helps the travellers then."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import first_legs, in_period, second_legs
from tarmac.operators.following import first_after
from tarmac.operators.latest import latest_by_key
from tarmac.plans.flight_table import FLIGHT_KEY
from tarmac.plans.timetable import DAY, moment
from tarmac.session import kept
from tarmac.sources.tables import ONTIME, read_table

MISSED_CONNECTIONS_SQL = """
WITH latest AS (
  SELECT *, coalesce(cancelled <> 0, FALSE) OR coalesce(diverted <> 0, FALSE) AS disrupted,
         crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep_minute, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arr_minute
  FROM ontime
  WHERE carrier IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1),
pairs AS (
  SELECT a.dest AS hub, CAST((b.dep_minute - a.arr_minute) // 60 AS INTEGER) AS layover_hours,
         CASE WHEN a.disrupted OR b.disrupted THEN 'disrupted'
              WHEN a.cancelled IS NULL OR a.diverted IS NULL OR b.cancelled IS NULL OR b.diverted IS NULL
                OR a.arr_delay IS NULL OR b.dep_delay IS NULL THEN 'unknown'
              WHEN b.dep_minute + b.dep_delay <= a.arr_minute + a.arr_delay THEN 'missed' ELSE 'made' END AS outcome
  FROM latest a JOIN latest b ON a.flight_date = b.flight_date AND a.dest = b.origin
  WHERE a.origin = 'ORD' AND a.dest <> 'JFK' AND b.dest = 'JFK' AND b.origin <> 'ORD'
    AND a.crs_dep_time < a.crs_arr_time AND a.crs_arr_time < b.crs_dep_time)
SELECT hub, layover_hours, count(*) AS n_planned, count(*) FILTER (WHERE outcome = 'disrupted') AS n_disrupted,
       count(*) FILTER (WHERE outcome = 'unknown') AS n_unknown, count(*) FILTER (WHERE outcome = 'missed') AS n_missed,
       count(*) FILTER (WHERE outcome = 'made') AS n_made,
       count(*) FILTER (WHERE outcome = 'missed') / nullif(count(*) FILTER (WHERE outcome IN ('missed', 'made')), 0) AS miss_rate
FROM pairs GROUP BY hub, layover_hours
"""


def _minute(clock: str) -> Column:
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def _side(legs: DataFrame, hub: str, clock: str, delay: str, prefix: str) -> DataFrame:
    """Legs counted per day, hub, scheduled time and outcome: ``actual`` is the minute of the event, null
    if the leg was disrupted or something about it is unknown."""
    off = F.coalesce(F.col("cancelled") != 0, F.lit(False)) | F.coalesce(F.col("diverted") != 0, F.lit(False))
    actual = F.when((F.col("cancelled") == 0) & (F.col("diverted") == 0), _minute(clock) + F.col(delay))
    return legs.groupBy("flight_date", F.col(hub).alias("hub"), F.col(clock).alias(f"{prefix}_clock"), _minute(clock).alias(f"{prefix}_minute"),
                        off.alias(f"{prefix}_off"), actual.alias(f"{prefix}_actual")).agg(F.count("*").alias(f"{prefix}_n"))


def missed_connections(spark: SparkSession, data_dir: str, start: str = "ORD", end: str = "JFK") -> DataFrame:
    """How often planned same-day connections from ``start`` to ``end`` fail, per connecting airport and
    whole hours of the planned layover. Equal legs are counted before they are paired."""
    flights = latest_by_key(in_period(read_table(spark, data_dir, ONTIME)), FLIGHT_KEY, ["ingest_seq"])
    first = flights.where((F.col("origin") == start) & (F.col("dest") != end) & (F.col("crs_dep_time") < F.col("crs_arr_time")))
    second = flights.where((F.col("dest") == end) & (F.col("origin") != start))
    pairs = _side(first, "dest", "crs_arr_time", "arr_delay", "in").join(
        _side(second, "origin", "crs_dep_time", "dep_delay", "out"), ["flight_date", "hub"]).where(F.col("in_clock") < F.col("out_clock"))
    off = F.col("in_off") | F.col("out_off")
    missed = F.col("out_actual") <= F.col("in_actual")  # null if either is unknown
    count = lambda condition: F.sum(F.when(condition, F.col("in_n") * F.col("out_n")).otherwise(0))
    hours = F.floor((F.col("out_minute") - F.col("in_minute")) / 60).cast("int")
    return pairs.groupBy("hub", hours.alias("layover_hours")).agg(
        count(F.lit(True)).alias("n_planned"), count(off).alias("n_disrupted"), count(~off & missed.isNull()).alias("n_unknown"),
        count(~off & missed).alias("n_missed"), count(~off & ~missed).alias("n_made"),
    ).withColumn("miss_rate", F.col("n_missed") / F.nullif(F.col("n_missed") + F.col("n_made"), F.lit(0)))


MISSED_CONNECTION_RECOVERY_SQL = """
WITH latest AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS dep, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arr,
         coalesce(cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL, FALSE) AS flew
  FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1),
moments AS (
  SELECT *, flight_date + to_microseconds(CAST(dep AS BIGINT) * 60000000) AS planned,
         flight_date + to_microseconds(CAST(round((dep + dep_delay) * 60000000) AS BIGINT)) AS leaves,
         flight_date + to_microseconds(CAST(round((arr + arr_delay) * 60000000) AS BIGINT)) AS lands
  FROM latest),
failed AS (
  SELECT a.ingest_seq AS first_seq, b.ingest_seq AS second_seq, a.dest AS hub, b.planned, greatest(a.lands, b.planned) AS ready
  FROM moments a JOIN moments b ON a.flight_date = b.flight_date AND a.dest = b.origin
  WHERE a.origin = 'ORD' AND a.dest <> 'JFK' AND b.dest = 'JFK' AND b.origin <> 'ORD' AND a.flew
    AND a.flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND a.crs_dep_time < a.crs_arr_time AND a.crs_arr_time < b.crs_dep_time
    AND (b.cancelled <> 0 OR b.flew AND b.leaves <= a.lands))
SELECT f.first_seq, f.second_seq, f.hub, arg_min(r.ingest_seq, (r.leaves, r.ingest_seq)) AS rescue_seq,
       epoch_us(min(r.leaves) - f.planned) / 60000000 AS lost_minutes
FROM failed f LEFT JOIN moments r ON r.origin = f.hub AND r.dest = 'JFK' AND r.flew AND r.leaves > f.ready
GROUP BY f.first_seq, f.second_seq, f.hub, f.planned
"""


def missed_connection_recovery(spark: SparkSession, data_dir: str, start: str = "ORD", end: str = "JFK") -> DataFrame:
    """For every planned connection from ``start`` to ``end`` that failed: the next flight that still brings the
    travellers from the hub to ``end``, on whatever date, and how much later than planned they leave.

    That flight is the later one of the next after the landing and the next after the missed flight's planned
    departure. So each flight is looked up once, before flights are paired."""
    flights = latest_by_key(read_table(spark, data_dir, ONTIME), FLIGHT_KEY, ["ingest_seq"]).where((F.col("origin") == start) | (F.col("dest") == end))
    flew = (F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull()
    flights = kept(flights.select(
        "ingest_seq", "flight_date", "origin", "dest", "crs_dep_time", "crs_arr_time", F.coalesce(F.col("cancelled") != 0, F.lit(False)).alias("off"),
        moment(_minute("crs_dep_time")).alias("planned"), F.when(flew, moment(_minute("crs_dep_time") + F.col("dep_delay"))).alias("leaves"),
        F.when(flew, moment(_minute("crs_arr_time") + F.col("arr_delay"))).alias("lands")), "flights-from-and-to")
    to_end = flights.where((F.col("dest") == end) & F.col("leaves").isNotNull()).select(
        F.col("origin").alias("hub"), F.col("leaves").alias("at"), F.struct("leaves", "ingest_seq").alias("event"))
    landed = first_legs(in_period(flights), start, end).where((F.col("crs_dep_time") < F.col("crs_arr_time")) & F.col("lands").isNotNull())
    missable = second_legs(in_period(flights), start, end).where(F.col("planned").isNotNull() & (F.col("off") | F.col("leaves").isNotNull()))
    asks = landed.select(F.lit(True).alias("lands_here"), F.col("dest").alias("hub"), F.col("lands").alias("at"), "flight_date", "ingest_seq",
                         F.col("crs_arr_time").alias("clock"), "off", "leaves").unionByName(
        missable.select(F.lit(False).alias("lands_here"), F.col("origin").alias("hub"), F.col("planned").alias("at"), "flight_date", "ingest_seq",
                        F.col("crs_dep_time").alias("clock"), "off", "leaves"))
    answered = kept(first_after(asks, to_end, "hub", DAY * 60_000_000), "next-flights")
    side = lambda part, name: part.select("hub", "flight_date", *[F.col(c).alias(f"{name}_{c}") for c in ("ingest_seq", "clock", "at", "off", "leaves", "next")])
    pairs = side(answered.where("lands_here"), "first").join(side(answered.where("not lands_here"), "second"), ["hub", "flight_date"])
    failed = pairs.where((F.col("first_clock") < F.col("second_clock")) & (F.col("second_off") | (F.col("second_leaves") <= F.col("first_at"))))
    rescue = F.when(F.col("first_next").isNotNull() & F.col("second_next").isNotNull(), F.greatest("first_next", "second_next"))
    return failed.withColumn("rescue", rescue).select(
        F.col("first_ingest_seq").alias("first_seq"), F.col("second_ingest_seq").alias("second_seq"), "hub",
        F.col("rescue.ingest_seq").alias("rescue_seq"), ((F.col("rescue.leaves") - F.col("second_at")) / 60_000_000).alias("lost_minutes"))
