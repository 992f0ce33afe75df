"""Two- and three-leg same-day connections from ORD to JFK (and between every airport pair).

A first leg leaves ORD for a hub other than JFK; a second leg reaches JFK from a hub other than
ORD; they connect when they fly on the same day, the hub matches and the second departs strictly
after the first arrives (HHMM integers, no day rollover). The pair total is the sum of both arrival
delays rounded half up. All mean/count jobs use the pre-aggregated running-sum plan of
:mod:`tarmac.operators.connections`; only the jobs whose output *is* the pairs build them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_up
from tarmac.operators.connections import leg_groups, mean_of_totals, overall_mean, pair_totals, whole_keys
from tarmac.operators.filters import completed, first_legs, in_period, require, second_legs
from tarmac.operators.latest import latest_by_key
from tarmac.plans.ingest import FLIGHT_CSV_FIELDS_SQL
from tarmac.sources.flight_csv import flight_records
from tarmac.sources.sinks import write_result
from tarmac.sources.tables import ONTIME, ONTIME_LINES, read_table
from tarmac.session import run_output

REQUIRED = ["dep_time", "arr_time", "arr_delay_minutes"]
PAIR_KEYS = ["flight_date", "hub"]


def qualifying(flights: DataFrame, strict: bool = True) -> DataFrame:
    """Completed flights of June 2007 - May 2008; ``strict`` also requires both times and the delay."""
    q = flights.transform(completed).transform(in_period)
    return q.transform(require, REQUIRED) if strict else q


def leg_rows(flights: DataFrame, origin: str = "ORD", dest: str = "JFK", keep: tuple[str, ...] = ()) -> DataFrame:
    """First and second legs from one filtered scan: ``flight_date, hub, t, side, delay`` (plus
    ``keep``) with ``side`` 1 for a first leg (``t`` = its arrival) and 0 for a second leg (``t`` =
    its departure)."""
    is_first = (F.col("origin") == origin) & (F.col("dest") != dest)
    is_second = (F.col("dest") == dest) & (F.col("origin") != origin)
    return flights.where(is_first | is_second).select(
        "flight_date",
        F.when(is_first, F.col("dest")).otherwise(F.col("origin")).alias("hub"),
        F.when(is_first, F.col("arr_time")).otherwise(F.col("dep_time")).alias("t"),
        F.when(is_first, F.lit(1)).otherwise(F.lit(0)).alias("side"),
        F.col("arr_delay_minutes").alias("delay"),
        *keep)


def two_leg_totals(flights: DataFrame, rounded: bool = True) -> DataFrame:
    """Per (flight_date, hub): number of connecting pairs and the sum of their pair totals."""
    legs = leg_rows(flights)
    if not rounded:
        legs = legs.where(F.col("t").isNotNull() & F.col("delay").isNotNull())
    groups = leg_groups(legs, PAIR_KEYS + ["side"], "t", "delay", rounded)
    return pair_totals(groups, PAIR_KEYS)


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ONTIME)


# --- over the typed records -------------------------------------------------------------------

ONTIME_TWO_LEG_AVG_DELAY_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD'),
p AS (SELECT round(f.arr_delay_minutes + s.arr_delay_minutes) AS total
      FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin
                   AND s.dep_time > f.arr_time)
SELECT avg(total) AS avg_delay, count(*) AS n_itineraries FROM p
"""


def ontime_two_leg_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rounded total delay and count of ORD -> X -> JFK same-day connections."""
    return overall_mean(two_leg_totals(qualifying(_ontime(spark, data_dir))))


ONTIME_TWO_LEG_AVG_DELAY_LENIENT_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT avg(f.arr_delay_minutes + s.arr_delay_minutes) AS avg_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
"""


def lenient_mean(totals: DataFrame) -> DataFrame:
    return overall_mean(totals).select("avg_delay")


def ontime_two_leg_avg_delay_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lenient rules: only flags and period filter the legs; totals are not rounded and a
    pair with a missing delay is left out of the mean."""
    return lenient_mean(two_leg_totals(qualifying(_ontime(spark, data_dir), strict=False), rounded=False))


TWO_LEG_DELAY_BY_HUB_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT f.dest AS hub, count(*) AS n_itineraries,
       avg(round(f.arr_delay_minutes + s.arr_delay_minutes)) AS avg_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
GROUP BY f.dest
"""


def two_leg_delay_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rounded total of the connections through each hub."""
    return mean_of_totals(two_leg_totals(qualifying(_ontime(spark, data_dir))), ["hub"]).select(
        "hub", "n_itineraries", "avg_delay")


TWO_LEG_DELAY_BY_MONTH_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT CAST(date_trunc('month', f.flight_date) AS DATE) AS flight_month, count(*) AS n_itineraries,
       avg(round(f.arr_delay_minutes + s.arr_delay_minutes)) AS avg_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
GROUP BY 1
"""


def two_leg_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rounded total of the connections per calendar month of travel."""
    totals = two_leg_totals(qualifying(_ontime(spark, data_dir))).withColumn(
        "flight_month", F.trunc("flight_date", "month"))
    return mean_of_totals(totals, ["flight_month"]).select("flight_month", "n_itineraries", "avg_delay")


TWO_LEG_AVG_DELAY_LATEST_SQL = """
WITH k AS (
  SELECT * FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL
    AND origin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin
                             ORDER BY ingest_seq DESC) = 1),
q AS (
  SELECT * FROM k
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD'),
p AS (SELECT round(f.arr_delay_minutes + s.arr_delay_minutes) AS total
      FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin
                   AND s.dep_time > f.arr_time)
SELECT avg(total) AS avg_delay, count(*) AS n_itineraries FROM p
"""

FLIGHT_KEY = ["carrier", "flight_date", "flight_num", "origin"]


def two_leg_avg_delay_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-leg mean after reducing the records to the latest version of each flight key."""
    cols = FLIGHT_KEY + ["ingest_seq", "dest", "dep_time", "arr_time", "arr_delay_minutes",
                         "cancelled", "diverted"]
    latest = latest_by_key(_ontime(spark, data_dir).select(*cols), FLIGHT_KEY, ["ingest_seq"])
    return overall_mean(two_leg_totals(qualifying(latest)))


# --- the pairs themselves ---------------------------------------------------------------------

TWO_LEG_CONNECTIONS_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT f.ingest_seq AS first_seq, s.ingest_seq AS second_seq, f.flight_date, f.dest AS hub,
       f.arr_time AS first_arr_time, s.dep_time AS second_dep_time,
       round(f.arr_delay_minutes + s.arr_delay_minutes) AS total_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
"""


def connection_pairs(flights: DataFrame, first_filter=None, second_filter=None) -> DataFrame:
    """Every (first, second) leg pair: an equi-join on (date, hub) with the time test as residual.
    Adaptive execution splits a skewed (date, hub) partition across tasks. Optional filters prune
    either side before the join (they see ``first_seq``/``_a`` and ``second_seq``/``_b``)."""
    f = first_legs(flights).select(
        F.col("ingest_seq").alias("first_seq"), "flight_date", F.col("dest").alias("hub"),
        F.col("arr_time").alias("first_arr_time"), F.col("arr_delay_minutes").alias("_a"))
    s = second_legs(flights).select(
        F.col("ingest_seq").alias("second_seq"), F.col("flight_date").alias("_d"),
        F.col("origin").alias("_h"), F.col("dep_time").alias("second_dep_time"),
        F.col("arr_delay_minutes").alias("_b"))
    if first_filter is not None:
        f = f.where(first_filter)
    if second_filter is not None:
        s = s.where(second_filter)
    cond = ((f.flight_date == s._d) & (f.hub == s._h) & (s.second_dep_time > f.first_arr_time))
    return f.join(s, cond, "inner").select(
        "first_seq", "second_seq", "flight_date", "hub", "first_arr_time", "second_dep_time",
        round_half_up(F.col("_a") + F.col("_b")).alias("total_delay"))


def two_leg_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ORD -> X -> JFK same-day connection with its rounded total delay."""
    return connection_pairs(qualifying(_ontime(spark, data_dir)))


TWO_LEG_TOP_CONNECTIONS_SQL = """
WITH p AS (""" + TWO_LEG_CONNECTIONS_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, first_seq, second_seq) AS INTEGER) AS rank,
       first_seq, second_seq, flight_date, hub, total_delay
FROM p QUALIFY rank <= 100
"""


def two_leg_top_connections(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` connections with the largest total delay (ties by first_seq, then second_seq).

    Only candidates that can reach the top ``k`` are paired. Per (day, hub, clock time) the best
    arrival (largest delay, then smallest seq) and the best departure are kept; a running max over
    clock time gives every departure group its best earlier arrival. Those are real pairs, so the
    ``k``-th best of them in the output order bounds the ``k``-th best pair overall. Legs that
    cannot reach the bound's total (given the largest delay on the other side), and arrivals that
    could only tie it with a larger seq, are dropped before the join; the join then keeps pairs
    at or above the bound and a top-``k`` picks the result.
    """
    q = qualifying(_ontime(spark, data_dir))
    legs = leg_rows(q, keep=("ingest_seq",)).withColumnRenamed("ingest_seq", "seq")
    best = legs.groupBy(*PAIR_KEYS, "t", "side").agg(
        F.max(F.struct(F.col("delay"), (-F.col("seq")).alias("neg_seq"))).alias("m"),
        F.max("delay").alias("top"))
    w = Window.partitionBy(*PAIR_KEYS).orderBy("t", "side").rowsBetween(Window.unboundedPreceding, 0)
    run = best.select("side", "m", "top", F.max(F.when(F.col("side") == 1, F.col("m"))).over(w).alias("a"))
    cands = run.where((F.col("side") == 0) & F.col("a").isNotNull()).select(
        round_half_up(F.col("a.delay") + F.col("m.delay")).alias("total"),
        (-F.col("a.neg_seq")).alias("first_seq"), (-F.col("m.neg_seq")).alias("second_seq"))
    bound = cands.orderBy(F.desc("total"), "first_seq", "second_seq").limit(k).collect()
    pairs = connection_pairs(q)
    if len(bound) == k:
        t, f, sq = bound[-1]["total"], bound[-1]["first_seq"], bound[-1]["second_seq"]
        tops = best.groupBy("side").agg(F.max("top").alias("top")).collect()
        max_a = next((r["top"] for r in tops if r["side"] == 1), None)
        max_b = next((r["top"] for r in tops if r["side"] == 0), None)
        reach_a = round_half_up(F.col("_a") + F.lit(max_b))
        reach_b = round_half_up(F.lit(max_a) + F.col("_b"))
        pairs = connection_pairs(
            q, first_filter=(reach_a > t) | ((reach_a == t) & (F.col("first_seq") <= f)),
            second_filter=reach_b >= t,
        ).where((F.col("total_delay") > t)
                | ((F.col("total_delay") == t)
                   & ((F.col("first_seq") < f) | ((F.col("first_seq") == f) & (F.col("second_seq") <= sq)))))
    ranked = pairs.orderBy(F.desc("total_delay"), "first_seq", "second_seq").limit(k)
    w2 = Window.orderBy(F.desc("total_delay"), "first_seq", "second_seq")
    return ranked.select(F.row_number().over(w2).cast("int").alias("rank"), "first_seq", "second_seq",
                         "flight_date", "hub", "total_delay")


# --- every airport pair -----------------------------------------------------------------------

TWO_LEG_DELAY_ALL_ROUTES_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND origin IS NOT NULL AND dest IS NOT NULL
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL)
SELECT f.origin AS from_airport, g.dest AS to_airport, count(*) AS n_itineraries,
       avg(round(f.arr_delay_minutes + g.arr_delay_minutes)) AS avg_delay
FROM q f JOIN q g ON f.flight_date = g.flight_date AND f.dest = g.origin
  AND g.dep_time > f.arr_time AND f.origin <> g.dest AND f.dest <> g.dest AND g.origin <> f.origin
GROUP BY 1, 2
"""


def two_leg_delay_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rounded total of same-day two-leg connections for every (from, to) pair.

    Every qualifying flight is an arrival at its destination and a departure from its origin; both
    rows come from one scan and are pre-aggregated per (day, hub, other airport, side, clock time).
    The running sums of each (day, hub), kept per from-airport, then count the pairs per (from, to)
    without building them, and no departure is repeated for each from-airport.
    """
    q = qualifying(_ontime(spark, data_dir)).transform(require, ["origin", "dest"])
    sides = F.array(
        F.struct(F.col("dest").alias("hub"), F.col("origin").alias("other"), F.col("arr_time").alias("t"),
                 F.lit(1).alias("side")),
        F.struct(F.col("origin").alias("hub"), F.col("dest").alias("other"), F.col("dep_time").alias("t"),
                 F.lit(0).alias("side")))
    legs = (q.select("flight_date", "arr_delay_minutes", F.explode(sides).alias("x"))
            .select("flight_date", "x.*", "arr_delay_minutes")
            .where(F.col("hub") != F.col("other")))
    groups = leg_groups(legs, ["flight_date", "hub", "other", "side"], "t", "arr_delay_minutes")
    totals = pair_totals(groups, PAIR_KEYS, out_keys=["from_airport", "to_airport"], end="other")
    return mean_of_totals(totals, ["from_airport", "to_airport"]).select(
        "from_airport", "to_airport", "n_itineraries", "avg_delay")


# --- three legs -------------------------------------------------------------------------------

THREE_LEG_AVG_DELAY_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND origin IS NOT NULL AND dest IS NOT NULL
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
t AS (
  SELECT round(a.arr_delay_minutes + b.arr_delay_minutes + c.arr_delay_minutes) AS total
  FROM q a JOIN q b ON a.flight_date = b.flight_date AND b.origin = a.dest AND b.dep_time > a.arr_time
           JOIN q c ON c.flight_date = b.flight_date AND c.origin = b.dest AND c.dep_time > b.arr_time
  WHERE a.origin = 'ORD' AND a.dest <> 'JFK' AND b.dest NOT IN ('ORD', 'JFK') AND c.dest = 'JFK')
SELECT avg(total) AS avg_delay, count(*) AS n_itineraries FROM t
"""


def three_leg_avg_delay(spark: SparkSession, data_dir: str, origin: str = "ORD",
                        dest: str = "JFK") -> DataFrame:
    """Mean rounded total of ORD -> X -> Y -> JFK same-day itineraries, without building them.

    One scan gives each flight its roles -- first leg (out of ORD), middle leg, last leg (into
    JFK) -- pre-aggregated per role, airports, clock times and fractional delay. Two running
    windows then give every middle-leg group the first legs reaching its origin before it departs
    (per day and airport, ordered by time) and the last legs leaving its destination after it
    arrives (the same, in reverse time order). Itinerary count and delay sum follow as products of
    those sums. Rounding is exact: with whole first and last delays the total is
    ``a + c + round(b)``; fractional first or last delays are carried as short lists of
    (value, count) and rounded per combination.
    """
    q = qualifying(_ontime(spark, data_dir)).transform(require, ["origin", "dest"])
    d = F.col("arr_delay_minutes")
    roles = F.array(
        F.when((F.col("origin") == origin) & (F.col("dest") != dest),
               F.struct(F.lit("a").alias("role"), F.col("dest").alias("lk"), F.lit(None).cast("string").alias("rk"),
                        F.col("arr_time").alias("tl"), F.lit(None).cast("int").alias("tr"))),
        F.when(~F.col("dest").isin(origin, dest),
               F.struct(F.lit("b").alias("role"), F.col("origin").alias("lk"), F.col("dest").alias("rk"),
                        F.col("dep_time").alias("tl"), F.col("arr_time").alias("tr"))),
        F.when(F.col("dest") == dest,
               F.struct(F.lit("c").alias("role"), F.lit(None).cast("string").alias("lk"), F.col("origin").alias("rk"),
                        F.lit(None).cast("int").alias("tl"), F.col("dep_time").alias("tr"))))
    rows = (q.select("flight_date", d.alias("delay"), F.explode(F.array_compact(roles)).alias("x"))
            .select("flight_date", "x.*", "delay"))
    frac = F.when(F.col("delay") != F.floor(F.col("delay")), F.col("delay"))
    g = rows.groupBy("flight_date", "role", "lk", "rk", "tl", "tr", frac.alias("fd")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("delay").alias("s"))

    is_a, is_b, is_c = (F.col("role") == r for r in ("a", "b", "c"))
    whole = F.col("fd").isNull()
    pair = F.struct(F.col("fd").alias("v"), F.col("c").alias("c"))
    left = (Window.partitionBy("flight_date", "lk").orderBy(F.asc("tl"), F.desc("role"))
            .rowsBetween(Window.unboundedPreceding, 0))
    right = (Window.partitionBy("flight_date", "rk").orderBy(F.desc("tr"), F.asc("role"))
             .rowsBetween(Window.unboundedPreceding, 0))
    step = g.select(
        "role", "fd", "c", "s",
        F.sum(F.when(is_a & whole, F.col("c")).otherwise(0)).over(left).alias("lc"),
        F.sum(F.when(is_a & whole, F.col("s")).otherwise(0.0)).over(left).alias("ls"),
        F.collect_list(F.when(is_a & ~whole, pair)).over(left).alias("la"),
        "flight_date", "rk", "tr")
    mids = step.select(
        "*",
        F.sum(F.when(is_c & whole, F.col("c")).otherwise(0)).over(right).alias("rc"),
        F.sum(F.when(is_c & whole, F.col("s")).otherwise(0.0)).over(right).alias("rs"),
        F.collect_list(F.when(is_c & ~whole, pair)).over(right).alias("ra"),
    ).where(is_b)

    nb, fb, sb = F.col("c"), F.col("fd"), F.col("s")
    rb = F.when(fb.isNull(), sb).otherwise(nb * round_half_up(fb))

    def g_sum(v):
        """Sum over the group's middle legs of round(v + b)."""
        return F.when(fb.isNull(), sb + nb * round_half_up(v)).otherwise(nb * round_half_up(v + fb))

    def count_of(arr: str):
        return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x["c"])

    lc, ls, rc, rs = F.col("lc"), F.col("ls"), F.col("rc"), F.col("rs")
    lac, rac = count_of("la"), count_of("ra")
    total = (
        ls * nb * rc + lc * rb * rc + lc * nb * rs
        + lac * nb * rs + rc * F.aggregate("la", F.lit(0.0), lambda acc, x: acc + x["c"] * g_sum(x["v"]))
        + rac * nb * ls + lc * F.aggregate("ra", F.lit(0.0), lambda acc, y: acc + y["c"] * g_sum(y["v"]))
        + F.aggregate("la", F.lit(0.0), lambda acc, x: acc + x["c"] * F.aggregate(
            "ra", F.lit(0.0), lambda acc2, y: acc2 + y["c"] * g_sum(x["v"] + y["v"])))
    )
    totals = mids.select(((lc + lac) * nb * (rc + rac)).alias("n_pairs"), total.alias("total"))
    return overall_mean(totals)


# --- connections offered at every hub -----------------------------------------------------------

HUB_CONNECTION_COUNTS_SQL = """
WITH q AS (
  SELECT * FROM ontime
  WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL)
SELECT f.flight_date, f.dest AS hub, count(*) AS n_connections,
       count(DISTINCT f.ingest_seq) AS n_arrivals, count(DISTINCT g.ingest_seq) AS n_departures
FROM q f JOIN q g ON f.flight_date = g.flight_date AND f.dest = g.origin
  AND g.dep_time > f.arr_time AND g.dest <> f.origin
GROUP BY 1, 2
"""


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, hub): connections offered, and the distinct arriving and departing flights in them.

    One scan gives every flight an arrival row at its destination and a departure row at its
    origin. The rows of each (day, hub) are counted together in one pass, so a task sorts its rows
    once and holds little more than one airport's day beside them.
    """
    q = (_ontime(spark, data_dir).transform(completed)
         .transform(require, ["flight_date", "origin", "dest", "dep_time", "arr_time"]))
    sides = F.array(
        F.struct(F.col("dest").alias("hub"), F.col("origin").alias("other"), F.col("arr_time").alias("t"),
                 F.lit(1).alias("side")),
        F.struct(F.col("origin").alias("hub"), F.col("dest").alias("other"), F.col("dep_time").alias("t"),
                 F.lit(0).alias("side")))
    rows = q.select("flight_date", "ingest_seq", F.explode(sides).alias("x")).select(
        "flight_date", "ingest_seq", "x.*")
    return rows.repartition(*PAIR_KEYS).sortWithinPartitions(*PAIR_KEYS).mapInArrow(
        _connections_of_hubs, "flight_date date, hub string, n_connections long, n_arrivals long, n_departures long")


def _connections_of_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the connections of each (day, hub) in rows sorted by them.

    A flight's partners are those on the right side of its clock time at the hub, less those from or to
    its own other airport; both counts are distances in sorted lists."""
    for rows, starts in whole_keys(batches, PAIR_KEYS):
        arrival, seq = rows["side"].to_numpy() == 1, rows["ingest_seq"].to_numpy()
        hub = np.repeat(np.arange(len(starts)), np.diff([*starts, rows.num_rows]))
        others = rows["other"].combine_chunks().dictionary_encode()
        same_other = hub * len(others.dictionary) + others.indices.to_numpy()
        times, time = np.unique(rows["t"].to_numpy(), return_inverse=True)
        flights, flight = np.unique(seq, return_inverse=True)

        def before(group: np.ndarray) -> np.ndarray:
            at = group * len(times) + time
            arrivals = np.sort(at[arrival])
            return np.searchsorted(arrivals, at) - np.searchsorted(arrivals, at - time)

        def after(group: np.ndarray) -> np.ndarray:
            at = group * len(times) + time
            departures = np.sort(at[~arrival])
            return np.searchsorted(departures, at - time + len(times)) - np.searchsorted(departures, at, "right")

        def distinct(part: np.ndarray) -> np.ndarray:
            return np.bincount(np.unique(hub[part] * len(flights) + flight[part]) // len(flights), minlength=len(starts))

        arrivals_before = before(hub) - before(same_other)
        departures_after = after(hub) - after(same_other)
        connections = np.add.reduceat(np.where(arrival, 0, arrivals_before), starts)
        counts = [connections, distinct(arrival & (departures_after > 0)), distinct(~arrival & (arrivals_before > 0))]
        found = np.flatnonzero(connections)
        yield from pa.table([rows[key].take(pa.array(starts[found])) for key in PAIR_KEYS] + [pa.array(x[found]) for x in counts],
                            [*PAIR_KEYS, "n_connections", "n_arrivals", "n_departures"]).to_batches()


# --- from the raw CSV lines -------------------------------------------------------------------

TWO_LEG_AVG_DELAY_SQL = FLIGHT_CSV_FIELDS_SQL + """,
q AS (
  SELECT * FROM v
  WHERE cancelled_num = 0 AND diverted_num = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
    AND dep_time IS NOT NULL AND arr_time IS NOT NULL AND arr_delay_minutes IS NOT NULL),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD'),
t AS (SELECT round(f.arr_delay_minutes + s.arr_delay_minutes) AS total
      FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin
                   AND s.dep_time > f.arr_time)
SELECT avg(total) AS avg_delay, count(*) AS n_itineraries FROM t
"""

TWO_LEG_AVG_DELAY_LENIENT_SQL = FLIGHT_CSV_FIELDS_SQL + """,
q AS (
  SELECT * FROM v
  WHERE cancelled_num = 0 AND diverted_num = 0
    AND flight_date BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'),
f AS (SELECT * FROM q WHERE origin = 'ORD' AND dest <> 'JFK'),
s AS (SELECT * FROM q WHERE dest = 'JFK' AND origin <> 'ORD')
SELECT avg(f.arr_delay_minutes + s.arr_delay_minutes) AS avg_delay
FROM f JOIN s ON f.flight_date = s.flight_date AND f.dest = s.origin AND s.dep_time > f.arr_time
"""


def two_leg_avg_delay(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The two-leg mean and count from the raw CSV lines; written as ``avg<TAB>count`` text."""
    result = overall_mean(two_leg_totals(qualifying(flight_records(read_table(spark, data_dir, ONTIME_LINES)))))
    return write_result(result, output or run_output(spark, "two_leg_avg_delay"))


def two_leg_avg_delay_lenient(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The lenient two-leg mean from the raw CSV lines; written as text."""
    result = lenient_mean(two_leg_totals(qualifying(flight_records(read_table(spark, data_dir, ONTIME_LINES)), strict=False), rounded=False))
    return write_result(result, output or run_output(spark, "two_leg_avg_delay_lenient"))
