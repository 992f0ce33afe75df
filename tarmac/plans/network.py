"""The route network: hops from a hub, connected parts, airport importance, same-day
reachability with the earliest arrival, each day's best itineraries, and the airports that hold the network together."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.cut_points import cut_points
from tarmac.operators.filters import completed, require
from tarmac.operators.graph import bfs_hops, connected_components, earliest_arrivals, pagerank
from tarmac.operators.itineraries import unbeaten_chains
from tarmac.sources.tables import ONTIME, read_table


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ONTIME)


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights with both airports known: one directed edge each."""
    return _ontime(spark, data_dir).transform(require, ["origin", "dest"]).transform(completed).select(
        "origin", "dest")


HOPS_FROM_HUB_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT origin AS a, dest AS b FROM ontime
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND cancelled = 0 AND diverted = 0),
n AS (SELECT count(*) AS k FROM (SELECT a FROM e UNION SELECT b FROM e)),
walk(airport, hops) AS (
  SELECT 'ORD', 0
  UNION
  SELECT e.b, walk.hops + 1 FROM walk JOIN e ON e.a = walk.airport WHERE walk.hops < (SELECT k FROM n))
SELECT airport, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY airport
"""


def hops_from_hub(spark: SparkSession, data_dir: str, hub: str = "ORD") -> DataFrame:
    """Fewest flights from ``hub`` to every airport reachable over the route network (dates and
    times ignored); the hub itself has 0."""
    edges = _routes(spark, data_dir).select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
    return bfs_hops(edges, hub).select(F.col("node").alias("airport"), F.col("hops").cast("int"))


ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT origin AS a, dest AS b FROM ontime WHERE origin IS NOT NULL AND dest IS NOT NULL),
e AS (SELECT a, b FROM l UNION SELECT b, a FROM l),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
walk(node, start) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, walk.start FROM walk JOIN e ON e.a = walk.node),
comp AS (SELECT node, min(start) AS component FROM walk GROUP BY node)
SELECT node AS airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into connected parts of the undirected route network (any status or
    date), each part named by its smallest airport code, with its size."""
    links = _ontime(spark, data_dir).transform(require, ["origin", "dest"]).select(
        F.col("origin").alias("a"), F.col("dest").alias("b"))
    labels = connected_components(links)
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "comp").select(F.col("node").alias("airport"), F.col("comp").alias("component"),
                                             "component_size")


def route_pagerank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Airport importance: PageRank over the route network with routes weighted by flight count."""
    weights = _routes(spark, data_dir).groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    return pagerank(weights, damping).select(F.col("node").alias("airport"), F.col("r").alias("rank"))


def _chain_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_ontime(spark, data_dir).transform(completed)
            .transform(require, ["flight_date", "origin", "dest", "dep_time", "arr_time"])
            .select("flight_date", "origin", "dest", "dep_time", "arr_time"))


AIRPORT_REACHABILITY_SQL = """
WITH RECURSIVE q AS (
  SELECT DISTINCT flight_date, origin, dest, dep_time, arr_time FROM ontime
  WHERE cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND origin IS NOT NULL
    AND dest IS NOT NULL AND dep_time IS NOT NULL AND arr_time IS NOT NULL),
r(flight_date, airport, t, k, it) USING KEY (flight_date, airport) AS (
  SELECT flight_date, dest, min(arr_time), 1, 1 FROM q WHERE origin = 'ORD' AND dest <> 'ORD' GROUP BY 1, 2
  UNION
  SELECT c.flight_date, c.airport, c.t, coalesce(old.k, c.it), c.it
  FROM (SELECT q.flight_date, q.dest AS airport, min(q.arr_time) AS t, max(r.it) + 1 AS it
        FROM r JOIN q ON q.flight_date = r.flight_date AND q.origin = r.airport AND q.dep_time > r.t
        WHERE q.dest <> 'ORD' GROUP BY 1, 2) c
  LEFT JOIN recurring.r old ON old.flight_date = c.flight_date AND old.airport = c.airport
  WHERE old.t IS NULL OR c.t < old.t)
SELECT flight_date, airport, CAST(k AS INTEGER) AS min_legs, CAST(t AS INTEGER) AS earliest_arrival FROM r
"""


def airport_reachability(spark: SparkSession, data_dir: str, source: str = "ORD") -> DataFrame:
    """Per day, every airport reachable from ``source`` by a same-day chain of connecting flights
    (each departure strictly after the previous arrival), with the fewest flights and the earliest
    arrival (the two may come from different chains)."""
    best = earliest_arrivals(_chain_legs(spark, data_dir), source)
    return best.select("flight_date", "airport", F.col("legs").cast("int").alias("min_legs"),
                       F.col("best").cast("int").alias("earliest_arrival"))


EARLIEST_ARRIVAL_ORD_JFK_SQL = """
WITH r AS (""" + AIRPORT_REACHABILITY_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """)
SELECT flight_date, earliest_arrival, min_legs FROM r WHERE airport = 'JFK'
"""


def earliest_arrival_ord_jfk(spark: SparkSession, data_dir: str, source: str = "ORD",
                             dest: str = "JFK") -> DataFrame:
    """Per day, the earliest arrival at ``dest`` from ``source`` over any same-day chain, and the
    fewest flights of a chain reaching it."""
    best = earliest_arrivals(_chain_legs(spark, data_dir), source)
    return best.where(F.col("airport") == dest).select(
        "flight_date", F.col("best").cast("int").alias("earliest_arrival"),
        F.col("legs").cast("int").alias("min_legs"))


def best_itineraries_ord_jfk(spark: SparkSession, data_dir: str, source: str = "ORD", dest: str = "JFK") -> DataFrame:
    """Each day's worthwhile ways from ``source`` to ``dest``, with any number of flights: those that no other beats in
    departure, arrival and number of flights."""
    legs = _chain_legs(spark, data_dir).where(F.col("dep_time") < F.col("arr_time"))
    return unbeaten_chains(legs, source, dest)


def _critical(links: pd.DataFrame) -> pd.DataFrame:
    found = cut_points(list(zip(links["a"], links["b"])))
    out = pd.DataFrame(found, columns=["airport", "n_parts", "n_cut_off"])
    out.insert(0, "flight_date", links["flight_date"].iloc[0])
    return out


def critical_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day the airports whose closing would split the network of completed flights, with the number of
    parts and of airports cut off from the largest.

    The days are searched in parallel. A day's links are distinct pairs of airports, so a group doesn't grow
    with the number of flights."""
    flown = _ontime(spark, data_dir).transform(completed).transform(require, ["flight_date", "origin", "dest"])
    links = flown.select("flight_date", F.least("origin", "dest").alias("a"), F.greatest("origin", "dest").alias("b")).distinct()
    return links.groupBy("flight_date").applyInPandas(_critical, "flight_date date, airport string, n_parts long, n_cut_off long")
