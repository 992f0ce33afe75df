"""Delay and traffic statistics over the typed on-time records: monthly means in long and list
form, carrier ranks, route and origin means, disruption and cause totals, airport traffic,
overnight arrivals, exact delay quantiles and the on-time performance report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.filters import completed, require, valid_month
from tarmac.operators.latest import latest_by_key
from tarmac.sources.tables import ONTIME, read_table


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ONTIME)


def _completed_monthly(df: DataFrame, key: str) -> DataFrame:
    """Completed flights with the key, year and delay present and a month 1-12."""
    return (df.transform(require, [key, "year", "arr_delay_minutes"]).transform(valid_month)
            .transform(completed))


_COMPLETED_MONTHLY_WHERE = """
  WHERE {key} IS NOT NULL AND year IS NOT NULL AND arr_delay_minutes IS NOT NULL
    AND month BETWEEN 1 AND 12 AND cancelled = 0 AND diverted = 0"""

CARRIER_MONTH_MEAN_DELAY_SQL = """
SELECT carrier, year, month, count(*) AS n_flights, avg(arr_delay_minutes) AS avg_delay
FROM ontime""" + _COMPLETED_MONTHLY_WHERE.format(key="carrier") + """
GROUP BY carrier, year, month
"""


def carrier_month_means(df: DataFrame) -> DataFrame:
    return _completed_monthly(df, "carrier").groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay_minutes").alias("avg_delay"))


def carrier_month_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean delay and flight count per carrier, year and month of completed flights."""
    return carrier_month_means(_ontime(spark, data_dir))


CARRIER_MONTH_SERIES_SQL = """
SELECT carrier, year,
       list({'month': month, 'avg_delay': avg_delay} ORDER BY month) AS months
FROM (""" + CARRIER_MONTH_MEAN_DELAY_SQL + """)
GROUP BY carrier, year
"""


def carrier_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year, the monthly means as one list ordered by month (at most twelve
    elements per list, so the list is built from the already-aggregated rows)."""
    means = carrier_month_means(_ontime(spark, data_dir))
    return means.groupBy("carrier", "year").agg(
        F.array_sort(F.collect_list(F.struct(F.col("month"), F.col("avg_delay")))).alias("months"))


CARRIER_RANK_BY_MONTH_SQL = """
SELECT year, month, carrier, n_flights, avg_delay,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY avg_delay DESC) AS INTEGER) AS delay_rank
FROM (""" + CARRIER_MONTH_MEAN_DELAY_SQL + """)
"""


def carrier_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each (year, month) by mean delay, worst first (ties share a rank).
    The window runs over the aggregated rows: one row per carrier per month."""
    means = carrier_month_means(_ontime(spark, data_dir))
    w = Window.partitionBy("year", "month").orderBy(F.desc("avg_delay"))
    return means.select("year", "month", "carrier", "n_flights", "avg_delay",
                        F.rank().over(w).cast("int").alias("delay_rank"))


ROUTE_MEAN_DELAY_SQL = """
SELECT origin, dest, count(*) AS n_flights, avg(arr_delay_minutes) AS avg_delay,
       max(arr_delay_minutes) AS max_delay,
       count(*) FILTER (WHERE arr_delay_minutes >= 15) AS n_delayed_15
FROM ontime
WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay_minutes IS NOT NULL
  AND cancelled = 0 AND diverted = 0
GROUP BY origin, dest
"""


def route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, mean and largest delay, and flights at least 15 minutes late."""
    df = _ontime(spark, data_dir).transform(require, ["origin", "dest", "arr_delay_minutes"]).transform(completed)
    d = F.col("arr_delay_minutes")
    return df.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(d).alias("avg_delay"), F.max(d).alias("max_delay"),
        F.count(F.when(d >= 15, 1)).alias("n_delayed_15"))


ORIGIN_MONTH_MEAN_DELAY_SQL = """
SELECT origin, year, month, count(*) AS n_flights, avg(arr_delay_minutes) AS avg_delay
FROM ontime""" + _COMPLETED_MONTHLY_WHERE.format(key="origin") + """
GROUP BY origin, year, month
"""


def origin_month_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay of completed flights per departure airport, year and month."""
    return _completed_monthly(_ontime(spark, data_dir), "origin").groupBy("origin", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay_minutes").alias("avg_delay"))


CARRIER_DISRUPTION_RATE_SQL = """
SELECT carrier, year, month, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled <> 0) AS n_cancelled,
       count(*) FILTER (WHERE diverted <> 0) AS n_diverted,
       count(*) FILTER (WHERE cancelled IS NULL OR diverted IS NULL) AS n_unknown,
       count(*) FILTER (WHERE cancelled <> 0) / count(*) AS cancel_rate
FROM ontime
WHERE carrier IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY carrier, year, month
"""


def carrier_disruption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month: flights, cancellations, diversions, unknown status, cancel rate."""
    df = _ontime(spark, data_dir).transform(require, ["carrier", "year"]).transform(valid_month)
    agg = df.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") != 0, 1)).alias("n_cancelled"),
        F.count(F.when(F.col("diverted") != 0, 1)).alias("n_diverted"),
        F.count(F.when(F.col("cancelled").isNull() | F.col("diverted").isNull(), 1)).alias("n_unknown"))
    return agg.withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))


CAUSES = [("carrier_delay", "carrier_minutes"), ("weather_delay", "weather_minutes"),
          ("nas_delay", "nas_minutes"), ("security_delay", "security_minutes"),
          ("late_aircraft_delay", "late_aircraft_minutes")]

DELAY_CAUSE_TOTALS_SQL = """
SELECT carrier, year, """ + ", ".join(f"coalesce(sum({c}), 0) AS {o}" for c, o in CAUSES) + """,
       count(*) FILTER (WHERE """ + " OR ".join(f"{c} IS NOT NULL" for c, _ in CAUSES) + """) AS n_with_causes
FROM ontime WHERE carrier IS NOT NULL AND year IS NOT NULL GROUP BY carrier, year
"""


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes of each delay cause per carrier and year, and the rows carrying any cause."""
    df = _ontime(spark, data_dir).transform(require, ["carrier", "year"])
    any_cause: Column = F.lit(False)
    for c, _ in CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    return df.groupBy("carrier", "year").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(o) for c, o in CAUSES],
        F.count(F.when(any_cause, 1)).alias("n_with_causes"))


DAILY_AIRPORT_TRAFFIC_SQL = """
WITH e AS (
  SELECT flight_date, origin AS airport, 1 AS dep, 0 AS arr, CASE WHEN cancelled <> 0 THEN 1 ELSE 0 END AS canc
  FROM ontime WHERE flight_date IS NOT NULL AND origin IS NOT NULL
  UNION ALL
  SELECT flight_date, dest, 0, 1, 0 FROM ontime WHERE flight_date IS NOT NULL AND dest IS NOT NULL)
SELECT flight_date, airport, sum(dep)::BIGINT AS n_departures, sum(arr)::BIGINT AS n_arrivals,
       sum(canc)::BIGINT AS n_cancelled
FROM e GROUP BY flight_date, airport
"""


def daily_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and cancelled departures per airport and day. Each row is expanded
    into its two airport events and aggregated once (partial aggregation absorbs hub skew)."""
    df = _ontime(spark, data_dir).where(F.col("flight_date").isNotNull()).select(
        "flight_date", "origin", "dest", "cancelled")
    canc = F.when(F.col("cancelled") != 0, 1).otherwise(0)
    events = F.array(
        F.struct(F.col("origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr"), canc.alias("canc")),
        F.struct(F.col("dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr"), F.lit(0).alias("canc")))
    ev = df.select("flight_date", F.explode(events).alias("e")).where(F.col("e.airport").isNotNull())
    return ev.groupBy("flight_date", F.col("e.airport").alias("airport")).agg(
        F.sum("e.dep").cast("bigint").alias("n_departures"), F.sum("e.arr").cast("bigint").alias("n_arrivals"),
        F.sum("e.canc").cast("bigint").alias("n_cancelled"))


OVERNIGHT_ARRIVAL_COUNTS_SQL = """
SELECT carrier, year, month, count(*) AS n_flights,
       count(*) FILTER (WHERE arr_time < dep_time) AS n_overnight
FROM ontime
WHERE carrier IS NOT NULL AND year IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL
  AND month BETWEEN 1 AND 12 AND cancelled = 0 AND diverted = 0
GROUP BY carrier, year, month
"""


def overnight_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and month: completed flights, and those arriving at a smaller clock time than
    they left (after midnight), which the connection rule compares without a day rollover."""
    df = (_ontime(spark, data_dir).transform(require, ["carrier", "year", "dep_time", "arr_time"])
          .transform(valid_month).transform(completed))
    return df.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("arr_time") < F.col("dep_time"), 1)).alias("n_overnight"))


CARRIER_DELAY_QUANTILES_EXACT_SQL = """
WITH r AS (
  SELECT carrier, arr_delay_minutes AS d,
         row_number() OVER (PARTITION BY carrier ORDER BY arr_delay_minutes) AS pos,
         count(*) OVER (PARTITION BY carrier) AS n
  FROM ontime
  WHERE carrier IS NOT NULL AND arr_delay_minutes IS NOT NULL AND cancelled = 0 AND diverted = 0)
SELECT carrier, max(n) AS n_flights,
       max(d) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       max(d) FILTER (WHERE pos = ceil(0.9 * n)) AS p90,
       max(d) FILTER (WHERE pos = ceil(0.99 * n)) AS p99
FROM r GROUP BY carrier
"""

QUANTILES = [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]


def nearest_rank_quantiles(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact nearest-rank quantiles per ``key`` without sorting any key's rows in one task.

    Values are first counted per (key, value) -- a map-side-combined aggregation, so a carrier with
    a third of all rows shrinks to its distinct values. A running sum of those counts in value
    order gives each distinct value's last position; the q-quantile is the smallest value whose
    last position reaches ``ceil(q * n)``.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wn = Window.partitionBy(key)
    run = counts.select(key, value, F.sum("c").over(w).alias("upto"), F.sum("c").over(wn).alias("n"))
    return run.groupBy(key).agg(
        F.first("n").alias("n_flights"),
        *[F.min(F.when(F.col("upto") >= F.ceil(F.lit(q).cast("decimal(6,4)") * F.col("n")), F.col(value))).alias(name)
          for q, name in QUANTILES])


def carrier_delay_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile delay per carrier (completed flights)."""
    df = _ontime(spark, data_dir).transform(require, ["carrier", "arr_delay_minutes"]).transform(completed)
    return nearest_rank_quantiles(df, "carrier", "arr_delay_minutes")


CARRIER_DELAY_TREND_SQL = """
WITH m AS (""" + CARRIER_MONTH_MEAN_DELAY_SQL + """),
s AS (
  SELECT *, year * 12 + month AS idx,
         lag(year * 12 + month) OVER (PARTITION BY carrier ORDER BY year, month) AS prev_idx,
         lag(avg_delay) OVER (PARTITION BY carrier ORDER BY year, month) AS prev_delay
  FROM m)
SELECT carrier, year, month, n_flights, avg_delay,
       CASE WHEN prev_idx = idx - 1 THEN prev_delay END AS prev_month_avg_delay,
       CASE WHEN prev_idx = idx - 1 THEN avg_delay - prev_delay END AS change
FROM s
"""


def carrier_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each carrier's mean arrival delay (completed flights): the
    month's mean, the previous calendar month's mean (null when that month had no flights) and the
    difference. The lag runs over the aggregated carrier-month rows, a handful per carrier."""
    means = carrier_month_means(_ontime(spark, data_dir))
    w = Window.partitionBy("carrier").orderBy("year", "month")
    idx = F.col("year") * 12 + F.col("month")
    prev_ok = F.lag(idx).over(w) == idx - 1
    prev = F.when(prev_ok, F.lag("avg_delay").over(w))
    return means.select("carrier", "year", "month", "n_flights", "avg_delay",
                        prev.alias("prev_month_avg_delay"),
                        F.when(prev_ok, F.col("avg_delay") - F.lag("avg_delay").over(w)).alias("change"))


DELAY_BY_DEPARTURE_HOUR_SQL = """
SELECT origin, CAST(floor(crs_dep_time / 100) AS INTEGER) AS dep_hour, count(*) AS n_flights,
       avg(arr_delay_minutes) AS avg_delay,
       count(*) FILTER (WHERE arr_delay_minutes >= 15) / count(*) AS delayed_15_rate
FROM ontime
WHERE origin IS NOT NULL AND crs_dep_time IS NOT NULL AND arr_delay_minutes IS NOT NULL
  AND cancelled = 0 AND diverted = 0
GROUP BY 1, 2
"""


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay and share of flights at least 15 minutes late per departure airport and
    scheduled departure hour (completed flights), the pattern the delay models learn from."""
    df = (_ontime(spark, data_dir).transform(require, ["origin", "crs_dep_time", "arr_delay_minutes"])
          .transform(completed))
    d = F.col("arr_delay_minutes")
    agg = df.groupBy("origin", F.floor(F.col("crs_dep_time") / 100).cast("int").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("n_flights"), F.avg(d).alias("avg_delay"),
        F.count(F.when(d >= 15, 1)).alias("_late"))
    return agg.select("origin", "dep_hour", "n_flights", "avg_delay",
                      (F.col("_late") / F.col("n_flights")).alias("delayed_15_rate"))


ON_TIME_MINUTES = 15
FLIGHT_KEY = ["carrier", "flight_date", "flight_num", "origin"]

CARRIER_ON_TIME_PERFORMANCE_SQL = """
WITH k AS (
  SELECT * FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin
                             ORDER BY ingest_seq DESC) = 1)
SELECT carrier, year, month, count(*) AS n_flights,
       count(*) FILTER (WHERE cancelled <> 0) AS n_cancelled,
       count(*) FILTER (WHERE cancelled = 0 AND diverted <> 0) AS n_diverted,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay_minutes < 15) AS n_on_time,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay_minutes >= 15) AS n_late,
       count(*) FILTER (WHERE cancelled = 0 AND diverted = 0 AND arr_delay_minutes < 15) / count(*)
         AS on_time_share
FROM k
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND cancelled IS NOT NULL AND diverted IS NOT NULL
GROUP BY carrier, year, month
"""


def carrier_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The on-time report per carrier, year and month over each flight's final status.

    Every flight key counts once, with its latest delivered record (re-sent copies and superseded
    corrections drop out), and the flight's status must be known (both flags present). A flight
    is on time when it completed and arrived less than 15 minutes late; cancelled and diverted
    flights count against the share, as in published on-time statistics. A completed flight
    without an arrival delay is neither on time nor late. Both steps are map-side-combined
    aggregations: the latest version per key, then the counts per carrier-month.
    """
    cols = FLIGHT_KEY + ["ingest_seq", "year", "month", "cancelled", "diverted", "arr_delay_minutes"]
    latest = latest_by_key(_ontime(spark, data_dir).select(*cols), FLIGHT_KEY, ["ingest_seq"])
    known = latest.transform(require, ["year", "cancelled", "diverted"]).transform(valid_month)
    ok = (F.col("cancelled") == 0) & (F.col("diverted") == 0)
    d = F.col("arr_delay_minutes")
    agg = known.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("cancelled") != 0, 1)).alias("n_cancelled"),
        F.count(F.when((F.col("cancelled") == 0) & (F.col("diverted") != 0), 1)).alias("n_diverted"),
        F.count(F.when(ok & (d < ON_TIME_MINUTES), 1)).alias("n_on_time"),
        F.count(F.when(ok & (d >= ON_TIME_MINUTES), 1)).alias("n_late"))
    return agg.withColumn("on_time_share", F.col("n_on_time") / F.col("n_flights"))


DELAY_CUBE_SQL = """
SELECT carrier, origin, month, count(*) AS n_flights, avg(arr_delay_minutes) AS avg_delay,
       avg(CAST(arr_delay_minutes >= 15 AS INTEGER)) AS late_share
FROM ontime
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND arr_delay_minutes IS NOT NULL
  AND month BETWEEN 1 AND 12 AND cancelled = 0 AND diverted = 0
GROUP BY CUBE (carrier, origin, month) HAVING count(*) >= 30
"""


def delay_cube(spark: SparkSession, data_dir: str, min_flights: int = 30) -> DataFrame:
    """Flights, mean arrival delay and share of late flights for every combination of carrier, origin and month
    and all subtotals (null: all). Groups of fewer than ``min_flights`` flights are left out but count in the subtotals.

    The finest groups are summed first, so only they, and not the flights, are multiplied by the eight groupings."""
    flights = _ontime(spark, data_dir).transform(require, ["carrier", "origin", "arr_delay_minutes"]).transform(valid_month).transform(completed)
    late = F.when(F.col("arr_delay_minutes") >= 15, 1).otherwise(0)
    finest = flights.groupBy("carrier", "origin", "month").agg(
        F.count("*").alias("n"), F.sum("arr_delay_minutes").alias("delay"), F.sum(late).alias("late"))
    return finest.cube("carrier", "origin", "month").agg(
        F.sum("n").alias("n_flights"), (F.sum("delay") / F.sum("n")).alias("avg_delay"), (F.sum("late") / F.sum("n")).alias("late_share")
    ).where(F.col("n_flights") >= min_flights)
