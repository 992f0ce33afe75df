"""Aircraft through the day and over night: delays that travel with them from a late arrival into the next
departure, and where they stand when the day's flights are over.

For delays, legs are ordered per aircraft and day, so every window holds the few flights that one aircraft
makes in a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tarmac.operators.filters import completed
from tarmac.operators.latest import latest_by_key
from tarmac.plans.flight_table import FLIGHT_KEY
from tarmac.session import kept
from tarmac.sources.tables import AIRCRAFT_LEGS, read_table

LATE_MINUTES = 15


def _day() -> WindowSpec:
    """One aircraft's legs of a day in their planned order."""
    return Window.partitionBy("tail_num", "flight_date").orderBy("crs_dep_time", "leg_seq")


_FLOWN_SQL = """
WITH latest AS (
  SELECT * FROM aircraft_legs
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY leg_seq DESC) = 1),
flown AS (
  SELECT *, lag(dest) OVER day AS from_airport, lag(arr_delay) OVER day AS delay_in
  FROM latest
  WHERE cancelled = 0 AND diverted = 0 AND tail_num IS NOT NULL AND crs_dep_time IS NOT NULL AND arr_delay IS NOT NULL {more}
  WINDOW day AS (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time, leg_seq))
"""


def flown_legs(legs: DataFrame, *required: str) -> DataFrame:
    """Completed legs in their latest version, with the destination and arrival delay of the leg that the
    aircraft flew before on that day (``from_airport``, ``delay_in``; null on its first)."""
    latest = latest_by_key(legs, FLIGHT_KEY, ["leg_seq"])
    flown = completed(latest).dropna(subset=["tail_num", "crs_dep_time", "arr_delay", *required])
    return flown.withColumns({"from_airport": F.lag("dest").over(_day()), "delay_in": F.lag("arr_delay").over(_day())})


DELAY_PROPAGATION_SQL = _FLOWN_SQL.format(more="AND dep_delay IS NOT NULL") + """
SELECT origin AS airport, count(*) AS n_turns,
       count(*) FILTER (WHERE delay_in >= 15) AS n_late_in, count(*) FILTER (WHERE dep_delay >= 15) AS n_late_out,
       count(*) FILTER (WHERE delay_in >= 15 AND dep_delay >= 15) AS n_late_both,
       sum(greatest(delay_in, 0)) AS minutes_in, sum(greatest(least(delay_in, dep_delay), 0)) AS minutes_carried,
       sum(greatest(least(delay_in, dep_delay), 0)) / nullif(sum(greatest(delay_in, 0)), 0) AS carried_share
FROM flown WHERE from_airport = origin GROUP BY origin
"""


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport, how much of the aircraft's late arrivals is carried into their next departures."""
    turns = flown_legs(read_table(spark, data_dir, AIRCRAFT_LEGS), "dep_delay").where(F.col("from_airport") == F.col("origin"))
    late_in, late_out = F.col("delay_in") >= LATE_MINUTES, F.col("dep_delay") >= LATE_MINUTES
    minutes_in = F.greatest("delay_in", F.lit(0.0))
    carried = F.greatest(F.least("delay_in", "dep_delay"), F.lit(0.0))
    return turns.groupBy(F.col("origin").alias("airport")).agg(
        F.count("*").alias("n_turns"), F.count_if(late_in).alias("n_late_in"), F.count_if(late_out).alias("n_late_out"),
        F.count_if(late_in & late_out).alias("n_late_both"), F.sum(minutes_in).alias("minutes_in"),
        F.sum(carried).alias("minutes_carried"),
    ).withColumn("carried_share", F.col("minutes_carried") / F.nullif(F.col("minutes_in"), F.lit(0.0)))


DELAY_CASCADES_SQL = _FLOWN_SQL.format(more="") + """,
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT coalesce(delay_in >= 15 AND from_airport = origin, FALSE))
              OVER (PARTITION BY tail_num, flight_date ORDER BY crs_dep_time, leg_seq ROWS UNBOUNDED PRECEDING) AS run
  FROM flown WHERE arr_delay >= 15)
SELECT arg_min(leg_seq, (crs_dep_time, leg_seq)) AS first_leg_seq, tail_num, flight_date,
       arg_min(origin, (crs_dep_time, leg_seq)) AS start_airport, arg_max(dest, (crs_dep_time, leg_seq)) AS end_airport,
       CAST(count(*) AS INTEGER) AS n_legs, arg_min(arr_delay, (crs_dep_time, leg_seq)) AS first_delay, sum(arr_delay) AS total_delay
FROM runs GROUP BY tail_num, flight_date, run HAVING count(*) > 1
"""


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of two or more late flights that one aircraft makes in a row, each from where the last
    one landed: where it began and ended, its first delay and the sum of its delays."""
    late = flown_legs(read_table(spark, data_dir, AIRCRAFT_LEGS)).where(F.col("arr_delay") >= LATE_MINUTES)
    goes_on = F.coalesce((F.col("delay_in") >= LATE_MINUTES) & (F.col("from_airport") == F.col("origin")), F.lit(False))
    runs = late.withColumn("run", F.count_if(~goes_on).over(_day().rowsBetween(Window.unboundedPreceding, 0)))
    leg = F.struct("crs_dep_time", "leg_seq", "origin", "dest", "arr_delay")
    cascades = runs.groupBy("tail_num", "flight_date", "run").agg(
        F.min(leg).alias("first"), F.max(leg).alias("last"), F.count("*").cast("int").alias("n_legs"),
        F.sum("arr_delay").alias("total_delay")).where(F.col("n_legs") > 1)
    return cascades.select(
        F.col("first.leg_seq").alias("first_leg_seq"), "tail_num", "flight_date", F.col("first.origin").alias("start_airport"),
        F.col("last.dest").alias("end_airport"), "n_legs", F.col("first.arr_delay").alias("first_delay"), "total_delay")


AIRCRAFT_OVERNIGHT_POSITIONS_SQL = """
WITH latest AS (
  SELECT * FROM aircraft_legs
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY leg_seq DESC) = 1),
stops AS (
  SELECT tail_num, flight_date, arg_max(dest, (crs_dep_time, leg_seq)) AS airport
  FROM latest WHERE cancelled = 0 AND diverted = 0 AND tail_num IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL
  GROUP BY tail_num, flight_date),
stays AS (SELECT *, lead(flight_date) OVER (PARTITION BY tail_num ORDER BY flight_date) AS leaves_on FROM stops),
nights AS (SELECT CAST(unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY)) AS DATE) AS night FROM stops)
SELECT night AS flight_date, airport, count(*) AS n_aircraft, count(*) FILTER (WHERE flight_date < night) AS n_idle
FROM stays JOIN nights ON night >= flight_date AND (leaves_on IS NULL OR night < leaves_on)
GROUP BY night, airport
"""


def aircraft_overnight_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many aircraft spend each night at each airport, and how many of them did not fly that day.

    An aircraft stays where its last flight took it, until the day of its next one; after its last flight it stays
    until the newest day in the table. Stays are counted as one arrival and one departure at the airport and summed
    up by date, so an aircraft that is idle for months makes no more rows than any other."""
    legs = latest_by_key(read_table(spark, data_dir, AIRCRAFT_LEGS), FLIGHT_KEY, ["leg_seq"])
    legs = completed(legs).dropna(subset=["tail_num", "dest", "crs_dep_time"])
    stops = legs.groupBy("tail_num", "flight_date").agg(F.max(F.struct("crs_dep_time", "leg_seq", "dest"))["dest"].alias("airport"))
    stays = stops.withColumn("leaves_on", F.lead("flight_date").over(Window.partitionBy("tail_num").orderBy("flight_date")))
    change = lambda day, come, gone: F.struct(F.col(day).alias("day"), F.lit(come).alias("come"), F.lit(gone).alias("gone"))
    changes = stays.select("airport", F.inline(F.array(change("flight_date", 1, 0), change("leaves_on", 0, 1)))).where(F.col("day").isNotNull())
    changes = kept(changes.groupBy("airport", "day").agg(F.sum("come").alias("come"), F.sum("gone").alias("gone")), "aircraft-changes")
    newest = changes.agg(F.max("day").alias("day")).first().day
    by_day = Window.partitionBy("airport").orderBy("day")
    counted = changes.withColumns({
        "n_aircraft": F.sum(F.col("come") - F.col("gone")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
        "until": F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(newest).cast("date"))}).where(F.col("n_aircraft") > 0)
    nights = counted.withColumn("flight_date", F.explode(F.sequence("day", "until")))
    landed = F.when(F.col("flight_date") == F.col("day"), F.col("come")).otherwise(0)
    return nights.select("flight_date", "airport", "n_aircraft", (F.col("n_aircraft") - landed).alias("n_idle"))
