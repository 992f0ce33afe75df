"""Searches in the network of flights against plain Python versions: clock offsets, unbeaten itineraries and
critical airports."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tarmac.operators.cut_points import cut_points
from tarmac.operators.potentials import spanning_offsets
from tarmac.plans import network, timetable
from tests.conftest import duck, spark_rows

FLOWN = "cancelled = 0 AND diverted = 0 AND flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL"


def _wrapped(minutes) -> int:
    return (int(minutes) + 719) % 1440 - 719


def _offsets(groups: dict) -> dict:
    """The strongest differences first, as long as they join two parts."""
    part = {node: {node: 0} for a, b, _ in groups for node in (a, b)}
    for (a, b, lead), _ in sorted(groups.items(), key=lambda g: (-g[1], g[0])):
        left, right = part[a], part[b]
        if left is not right:
            shift = left[a] + lead - right[b]
            for node, at in right.items():
                left[node] = at + shift
                part[node] = left
    return part


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clock_offsets(spark, data_root, scale):
    minute = "({0} // 100 * 60 + {0} % 100)"
    valid = "{0} BETWEEN 1 AND 2400 AND {0} % 100 < 60"
    rows = duck(f"{data_root}/{scale}").sql(f"""
        SELECT origin, dest, {minute.format('crs_arr_time')} - {minute.format('crs_dep_time')} - crs_elapsed
        FROM (SELECT DISTINCT ingest_seq, origin, dest, crs_dep_time, crs_arr_time, crs_elapsed FROM ontime)
        WHERE origin <> dest AND {valid.format('crs_dep_time')} AND {valid.format('crs_arr_time')} AND crs_elapsed = floor(crs_elapsed)""").fetchall()
    groups = Counter((a, b, _wrapped(lead)) if a < b else (b, a, _wrapped(-_wrapped(lead))) for a, b, lead in rows)
    part, flights, wrong = _offsets(groups), Counter(), Counter()
    for (a, b, lead), n in groups.items():
        for end in (a, b):
            flights[end] += n
            wrong[end] += n * (_wrapped(part[b][b] - part[b][a]) != lead)
    want = sorted(((x, min(p), _wrapped(p[x] - p[min(p)]), flights[x], wrong[x]) for x, p in part.items()), key=repr)
    assert spark_rows(timetable.airport_clock_offsets(spark, f"{data_root}/{scale}")) == want


def test_offsets_of_a_chain_with_contradictions_and_ties(spark):
    rng = random.Random(5)
    names = [f"{k:03d}" for k in range(40)]
    groups = {}
    for k in range(39):  # a long chain, so that parts have to be joined over several rounds
        groups[names[k], names[k + 1], rng.randrange(-719, 721)] = 1 + k % 3
    for _ in range(30):
        a, b = sorted(rng.sample(names, 2))
        groups[a, b, rng.randrange(-719, 721)] = rng.randint(1, 3)
    groups["x", "y", 720] = 1
    part = _offsets(groups)
    edges = spark.createDataFrame([(*key, n) for key, n in groups.items()], "a string, b string, lead int, n long")
    assert spark_rows(spanning_offsets(edges)) == sorted(((x, min(p), _wrapped(p[x] - p[min(p)])) for x, p in part.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unbeaten_itineraries(spark, data_root, scale):
    days = defaultdict(lambda: defaultdict(list))
    for day, origin, *leg in duck(f"{data_root}/{scale}").sql(
            f"SELECT DISTINCT flight_date, origin, dest, dep_time, arr_time FROM ontime WHERE {FLOWN} AND dep_time < arr_time").fetchall():
        days[day][origin].append(leg)
    want = []
    for day, legs in days.items():
        chains, reached, n = set(legs["ORD"] and map(tuple, legs["ORD"])), set(), 1
        while chains:
            reached |= {(departs, n, arrives) for airport, departs, arrives in chains if airport == "JFK"}
            chains = {(dest, departs, arr) for airport, departs, arrives in chains for dest, dep, arr in legs[airport] if dep > arrives}
            n += 1
        beats = lambda x, y: x != y and x[0] >= y[0] and x[1] <= y[1] and x[2] <= y[2]
        want += [(day, *c) for c in reached if not any(beats(other, c) for other in reached)]
    assert spark_rows(network.best_itineraries_ord_jfk(spark, f"{data_root}/{scale}")) == sorted(want, key=repr)


def _cut_by_removal(links) -> list:
    near = defaultdict(set)
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)

    def parts(nodes):
        left, out = set(nodes), []
        while left:
            part, todo = set(), [left.pop()]
            while todo:
                part.add(node := todo.pop())
                todo += near[node] & left
                left -= near[node]
            out.append(part)
        return out

    found = []
    for part in parts(near):
        for node in part:
            sizes = [len(p) for p in parts(part - {node})]
            if len(sizes) > 1:
                found.append((node, len(sizes), sum(sizes) - max(sizes)))
    return sorted(found)


def test_critical_airports(spark, data_root):
    days = defaultdict(list)
    for day, a, b in duck(f"{data_root}/odd").sql(f"SELECT flight_date, origin, dest FROM ontime WHERE {FLOWN}").fetchall():
        days[day].append((a, b))
    want = sorted(((day, *row) for day, links in days.items() for row in _cut_by_removal(links)), key=repr)
    assert spark_rows(network.critical_airports(spark, f"{data_root}/odd")) == want


def test_cut_points_of_random_graphs():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(2, 12)
        links = [(str(rng.randrange(n)), str(rng.randrange(n))) for _ in range(rng.randint(1, 16))]
        assert sorted(cut_points(links)) == _cut_by_removal(links)
    assert cut_points([]) == []
    assert len(cut_points([(str(k), str(k + 1)) for k in range(5_000)])) == 4_999  # deeper than Python's stack
