"""Graph operators against brute force on small made-up graphs."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque

import numpy as np
import pytest

from tarmac.operators.graph import bfs_hops, connected_components, earliest_arrivals, pagerank


def _edges(seed, n_nodes=9, n_edges=16):
    rng = random.Random(seed)
    nodes = [f"N{i}" for i in range(n_nodes)]
    return [tuple(rng.sample(nodes, 2)) for _ in range(n_edges)]


@pytest.mark.parametrize("seed", [1, 2])
def test_bfs(spark, seed):
    edges = _edges(seed)
    adj: dict = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    src = edges[0][0]
    dist = {src: 0}
    todo = deque([src])
    while todo:
        x = todo.popleft()
        for y in adj.get(x, ()):
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    df = spark.createDataFrame(edges, "src string, dst string")
    assert {r.node: r.hops for r in bfs_hops(df, src).collect()} == dist


@pytest.mark.parametrize("seed", [3, 4])
def test_components(spark, seed):
    edges = _edges(seed, 14, 9) + [("Z9", "Z1"), ("Z1", "Z5"), ("Z5", "Z3")]  # a chain named by Z1
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for n in parent}
    df = spark.createDataFrame(edges, "a string, b string")
    assert {r.node: r.comp for r in connected_components(df).collect()} == want


def test_pagerank_exact(spark):
    edges = _edges(5, 8, 20) + [("N0", "SINK")]
    nodes = sorted({x for e in edges for x in e})
    ix = {n: i for i, n in enumerate(nodes)}
    w: dict = {}
    for a, b in edges:
        w[(a, b)] = w.get((a, b), 0) + 1
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[ix[b], ix[a]] += c
    out = m.sum(axis=0)
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p, np.full(n, 0.15 / n))
    df = spark.createDataFrame([(a, b, float(c)) for (a, b), c in w.items()], "src string, dst string, w double")
    got = {r.node: r.r for r in pagerank(df).collect()}
    for node in nodes:
        assert got[node] == pytest.approx(exact[ix[node]], rel=1e-4)
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(df, max_iter=5)


def test_earliest_arrivals(spark):
    rng = random.Random(9)
    airports = ["ORD", "A", "B", "C", "JFK"]
    days = [dt.date(2008, 1, 1), dt.date(2008, 1, 2)]
    legs = []
    for _ in range(40):
        o, d = rng.sample(airports, 2)
        dep = rng.randrange(500, 2000, 50)
        legs.append((rng.choice(days), o, d, dep, dep + rng.randrange(50, 400, 50)))
    legs.append((days[0], "A", "B", 100, 2350))  # arrives late, after everything
    want: dict = {}
    for day in days:
        todays = [x for x in legs if x[0] == day]
        frontier = [(leg, 1) for leg in todays if leg[1] == "ORD"]
        while frontier:
            nxt = []
            for leg, k in frontier:
                if leg[2] != "ORD":
                    key = (day, leg[2])
                    best = want.get(key, (99, 99999))
                    want[key] = (min(best[0], k), min(best[1], leg[4]))
                if k < 8:
                    nxt += [(g, k + 1) for g in todays if g[1] == leg[2] and g[3] > leg[4]]
            frontier = nxt
    df = spark.createDataFrame(legs, "flight_date date, origin string, dest string, dep_time int, arr_time int")
    got = {(r.flight_date, r.airport): (r.legs, r.best) for r in earliest_arrivals(df, "ORD").collect()}
    assert got == want


def test_empty_graphs(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    assert [tuple(r) for r in bfs_hops(edges, "ORD").collect()] == [("ORD", 0)]
    assert pagerank(spark.createDataFrame([], "src string, dst string, w double")).count() == 0
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
