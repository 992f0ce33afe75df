"""Iterative graph algorithms on DataFrames: breadth-first hops, connected components, weighted
PageRank and earliest arrival over time-respecting same-day flight chains.

Every loop keeps its state as a DataFrame and cuts the lineage with a reliable ``checkpoint()``
under the session's checkpoint folder, so a lost executor recomputes at most one step and the plan
does not grow with the number of iterations. Loops end when a step changes nothing; none collects
graph data to the driver (only counts and scalar sums cross it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bfs_hops(edges: DataFrame, source: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Least number of edges from ``source`` to every reachable node (``node, hops``); ``source``
    itself has 0, also if no edge touches it."""
    e = _checkpoint(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    visited = _checkpoint(e.sparkSession.range(1).select(F.lit(source).alias("node"), F.lit(0).alias("hops")))
    frontier = visited
    level = 0
    while True:
        level += 1
        step = (frontier.join(e, frontier.node == e.src).select(F.col("dst").alias("node")).distinct()
                .join(visited, "node", "left_anti").withColumn("hops", F.lit(level)))
        step = _checkpoint(step)
        if step.isEmpty():
            return visited
        visited = _checkpoint(visited.unionByName(step))
        frontier = step


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    Each round takes the minimum label over a node's neighbours, then shortcuts every label to its
    own label's label (pointer jumping), which shortens long chains in few rounds."""
    und = edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
    adj = _checkpoint(und.union(und.select(F.col("v").alias("u"), F.col("u").alias("v")))
                      .where(F.col("u") != F.col("v")).distinct())
    labels = _checkpoint(und.select(F.col("u").alias("node")).union(und.select(F.col("v").alias("node")))
                         .distinct().withColumn("comp", F.col("node")))
    while True:
        offered = labels.join(adj, labels.node == adj.u).groupBy(F.col("v").alias("node")).agg(
            F.min("comp").alias("offer"))
        hooked = labels.join(offered, "node", "left").select(
            "node", F.least(F.col("comp"), F.coalesce(F.col("offer"), F.col("comp"))).alias("comp"))
        parent = hooked.select(F.col("node").alias("p"), F.col("comp").alias("pc"))
        jumped = hooked.join(parent, hooked.comp == parent.p, "left").select(
            "node", F.least(F.col("comp"), F.coalesce(F.col("pc"), F.col("comp"))).alias("comp"))
        jumped = _checkpoint(jumped)
        changed = jumped.alias("n").join(labels.alias("o"), "node").where(
            F.col("n.comp") != F.col("o.comp")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def pagerank(weights: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5, max_iter: int = 1000,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank over ``weights(src, dst, w)`` (``w`` = number of parallel edges).

    ``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + sum_{W(a)=0} r(a)/N)``; the mass of nodes
    without out-edges is spread evenly. Power iteration until the L1 change over ``check_every``
    steps is small enough that every rank is within ``rel_tol`` (relative) of the exact solution:
    the distance to the fixed point is at most ``d / (1 - d)`` times the last step's L1 change, and
    every rank is at least ``(1 - d) / N``. The state is checkpointed at each check. Ranks that are not
    that close after ``max_iter`` steps are an error.
    """
    nodes = weights.select(F.col("src").alias("node")).union(weights.select(F.col("dst").alias("node"))).distinct()
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("r"))
    out = weights.groupBy("src").agg(F.sum("w").alias("w_out"))
    trans = _checkpoint(weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")))
    sinks = _checkpoint(nodes.join(out, nodes.node == out.src, "left_anti").select(F.col("node").alias("sink")))
    ranks = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("r")))
    base = (1.0 - damping) / n
    cached: list[DataFrame] = []
    for it in range(1, max_iter + 1):
        contrib = ranks.join(trans, ranks.node == trans.src).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("r") * F.col("p")).alias("c"))
        dangling = ranks.join(sinks, ranks.node == sinks.sink).agg(
            F.coalesce(F.sum("r"), F.lit(0.0)).alias("dm"), F.lit(1).alias("_k"))
        nxt = (nodes.join(contrib, "node", "left").withColumn("_k", F.lit(1))
               .join(F.broadcast(dangling), "_k")
               .select("node", (F.lit(base) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0))
                                                                 + F.col("dm") / F.lit(n))).alias("r")))
        if it % check_every == 0:
            nxt = _checkpoint(nxt)
            delta = nxt.alias("x").join(ranks.alias("y"), "node").agg(
                F.sum(F.abs(F.col("x.r") - F.col("y.r")))).first()[0]
            ranks = nxt
            for c in cached:
                c.unpersist()
            cached = []
            if delta * damping / (1.0 - damping) <= rel_tol * (1.0 - damping) / n:
                return ranks
        else:
            ranks = nxt.persist()
            cached.append(ranks)
    for c in cached:
        c.unpersist()
    raise RuntimeError(f"PageRank has not converged after {max_iter} steps")


def earliest_arrivals(legs: DataFrame, source: str) -> DataFrame:
    """Per (flight_date, airport): fewest flights and earliest arrival over same-day chains that
    start at ``source`` with each next departure strictly after the previous arrival.

    ``E_k(x)`` = earliest arrival at ``x`` using at most ``k`` flights satisfies
    ``E_{k+1}(x) = min(E_k(x), min{arr(f) : f from y to x, dep(f) > E_k(y)})`` (any departure from
    the source qualifies), so only airports whose arrival improved in the last round need expanding.
    The first round in which an airport gets a finite arrival is its fewest-flights count. Legs are
    first reduced to the earliest arrival per (day, origin, dest, departure time).
    """
    base = (legs.groupBy("flight_date", "origin", "dest", "dep_time").agg(F.min("arr_time").alias("arr_time"))
            .repartition("flight_date", "origin"))
    base = _checkpoint(base)  # hash-partitioned on the expansion key: each round shuffles only its frontier
    first = (base.where(F.col("origin") == source).groupBy("flight_date", F.col("dest").alias("airport"))
             .agg(F.min("arr_time").alias("best")).where(F.col("airport") != source))
    # Every round's improvements are kept as one checkpointed piece; the state is their union,
    # reduced per (day, airport), and the pieces are merged into one every few rounds.
    pieces = [_checkpoint(first.withColumn("legs", F.lit(1)))]

    def state() -> DataFrame:
        return reduce(DataFrame.unionByName, pieces).groupBy("flight_date", "airport").agg(
            F.min("best").alias("best"), F.min("legs").alias("legs"))

    def as_frontier(df: DataFrame) -> DataFrame:
        return df.select(F.col("flight_date").alias("f_date"), F.col("airport").alias("f_airport"),
                         F.col("best").alias("f_best"))

    frontier = as_frontier(pieces[0])
    k = 1
    while True:
        k += 1
        cand = (frontier.join(base, (F.col("f_date") == F.col("flight_date")) & (F.col("f_airport") == F.col("origin"))
                              & (F.col("dep_time") > F.col("f_best")))
                .groupBy("flight_date", F.col("dest").alias("airport"))
                .agg(F.min("arr_time").alias("cand"))
                .where(F.col("airport") != source))
        known = state().select("flight_date", "airport", F.col("best").alias("known"))
        improved = _checkpoint(
            cand.join(known, ["flight_date", "airport"], "left")
            .where(F.col("known").isNull() | (F.col("cand") < F.col("known")))
            .select("flight_date", "airport", F.col("cand").alias("best"), F.lit(k).alias("legs")))
        if improved.isEmpty():
            return state()
        pieces.append(improved)
        if len(pieces) >= 8:
            pieces = [_checkpoint(state())]
        frontier = as_frontier(improved)
