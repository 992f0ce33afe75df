"""Connection jobs against brute-force pair enumeration on small made-up flight tables, including
fractional delays (which take the explicit pairing path), equal clock times, copies and nulls."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from tarmac.plans import two_leg

D1, D2 = dt.date(2007, 7, 1), dt.date(2008, 1, 2)


def _table(spark, data_root, tmp_path, rows):
    """Write made-up flights as an ontime table (full schema, unused columns null)."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in schema.fields}
        base.update({"ingest_seq": i, "src_file": "made-up", "loaded_at": dt.datetime(2009, 1, 1),
                     "cancelled": 0.0, "diverted": 0.0})
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.fields))
    path = tmp_path / "ontime.parquet"
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(str(path))
    return str(tmp_path)


def _random_flights(seed: int, n: int, fractional: bool):
    rng = random.Random(seed)
    airports = ["ORD", "JFK", "AAA", "BBB", "CCC"]
    rows = []
    for _ in range(n):
        o, d = rng.sample(airports, 2)
        delay = rng.choice([0.0, 3.0, 15.0, 40.0])
        if fractional and rng.random() < 0.5:
            delay += rng.choice([0.25, 0.5, 0.75])
        rows.append({"flight_date": rng.choice([D1, D2]), "origin": o, "dest": d,
                     "dep_time": rng.choice([600, 900, 1200, 1500]), "arr_time": rng.choice([900, 1200, 1500, 1800]),
                     "arr_delay_minutes": delay})
    rows.append(dict(rows[0]))   # an identical copy multiplies pairs
    rows.append({**rows[1], "arr_delay_minutes": None})
    rows.append({**rows[2], "cancelled": None})
    return rows


def _half_up(x: float) -> float:
    return float(math.floor(x + 0.5))


def _ok(r, need=("dep_time", "arr_time", "arr_delay_minutes")):
    return (r.get("cancelled", 0.0) == 0.0 and r.get("diverted", 0.0) == 0.0
            and dt.date(2007, 6, 1) <= r["flight_date"] <= dt.date(2008, 5, 31)
            and all(r.get(k) is not None for k in need))


def _brute_two_leg(rows):
    q = [r for r in rows if _ok(r)]
    tot = [_half_up(f["arr_delay_minutes"] + g["arr_delay_minutes"])
           for f in q if f["origin"] == "ORD" and f["dest"] != "JFK"
           for g in q if g["dest"] == "JFK" and g["origin"] != "ORD"
           and f["flight_date"] == g["flight_date"] and f["dest"] == g["origin"] and g["dep_time"] > f["arr_time"]]
    return (sum(tot) / len(tot) if tot else None), len(tot)


@pytest.mark.parametrize("fractional", [False, True])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_two_leg_mean(spark, data_root, tmp_path, seed, fractional):
    rows = _random_flights(seed, 60, fractional)
    got = two_leg.ontime_two_leg_avg_delay(spark, _table(spark, data_root, tmp_path, rows)).first()
    avg, n = _brute_two_leg(rows)
    assert got.n_itineraries == n
    assert (got.avg_delay is None and avg is None) or got.avg_delay == pytest.approx(avg)


def test_two_leg_empty_gives_one_row(spark, data_root, tmp_path):
    rows = [{"flight_date": D1, "origin": "ORD", "dest": "JFK", "dep_time": 600, "arr_time": 900,
             "arr_delay_minutes": 1.0}]
    got = two_leg.ontime_two_leg_avg_delay(spark, _table(spark, data_root, tmp_path, rows)).collect()
    assert [(r.avg_delay, r.n_itineraries) for r in got] == [(None, 0)]


def test_equal_times_do_not_connect(spark, data_root, tmp_path):
    rows = [{"flight_date": D1, "origin": "ORD", "dest": "AAA", "dep_time": 600, "arr_time": 900,
             "arr_delay_minutes": 1.0},
            {"flight_date": D1, "origin": "AAA", "dest": "JFK", "dep_time": 900, "arr_time": 1100,
             "arr_delay_minutes": 1.0},
            {"flight_date": D1, "origin": "AAA", "dest": "JFK", "dep_time": 901, "arr_time": 1100,
             "arr_delay_minutes": 2.5}]
    got = two_leg.ontime_two_leg_avg_delay(spark, _table(spark, data_root, tmp_path, rows)).first()
    assert (got.avg_delay, got.n_itineraries) == (4.0, 1)


@pytest.mark.parametrize("fractional", [False, True])
def test_three_leg_mean(spark, data_root, tmp_path, fractional):
    rows = _random_flights(11, 80, fractional)
    q = [r for r in rows if _ok(r, ("origin", "dest", "dep_time", "arr_time", "arr_delay_minutes"))]
    tot = []
    for a, b, c in itertools.product(q, q, q):
        if (a["origin"] == "ORD" and a["dest"] != "JFK" and b["origin"] == a["dest"] and b["dest"] == c["origin"]
                and b["dest"] not in ("ORD", "JFK") and c["dest"] == "JFK"
                and a["flight_date"] == b["flight_date"] == c["flight_date"]
                and b["dep_time"] > a["arr_time"] and c["dep_time"] > b["arr_time"]):
            tot.append(_half_up(a["arr_delay_minutes"] + b["arr_delay_minutes"] + c["arr_delay_minutes"]))
    got = two_leg.three_leg_avg_delay(spark, _table(spark, data_root, tmp_path, rows)).first()
    assert got.n_itineraries == len(tot)
    if tot:
        assert got.avg_delay == pytest.approx(sum(tot) / len(tot))


@pytest.mark.parametrize("fractional", [False, True])
def test_all_routes(spark, data_root, tmp_path, fractional):
    rows = _random_flights(5, 70, fractional)
    q = [r for r in rows if _ok(r, ("origin", "dest", "dep_time", "arr_time", "arr_delay_minutes"))]
    acc: dict = {}
    for f, g in itertools.product(q, q):
        if (f["flight_date"] == g["flight_date"] and f["dest"] == g["origin"] and f["origin"] != g["dest"]
                and g["dep_time"] > f["arr_time"]):
            k = (f["origin"], g["dest"])
            acc.setdefault(k, []).append(_half_up(f["arr_delay_minutes"] + g["arr_delay_minutes"]))
    got = {(r.from_airport, r.to_airport): (r.n_itineraries, r.avg_delay)
           for r in two_leg.two_leg_delay_all_routes(spark, _table(spark, data_root, tmp_path, rows)).collect()}
    assert set(got) == set(acc)
    for k, v in acc.items():
        assert got[k][0] == len(v) and got[k][1] == pytest.approx(sum(v) / len(v))


def test_all_routes_with_hubs_that_span_batches(spark, data_root, tmp_path):
    sf = _table(spark, data_root, tmp_path, _random_flights(6, 90, True))
    want = sorted(two_leg.two_leg_delay_all_routes(spark, sf).collect())
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        got = sorted(two_leg.two_leg_delay_all_routes(spark, sf).collect())
    finally:
        spark.conf.set(size, before)
    assert want and [r[:3] for r in got] == [r[:3] for r in want]
    assert [r.avg_delay for r in got] == pytest.approx([r.avg_delay for r in want])


def test_hub_connection_counts(spark, data_root, tmp_path):
    rows = _random_flights(8, 60, False)
    for i, r in enumerate(rows):
        r["ingest_seq"] = i
    rows.append(dict(rows[3]))  # a copy shares ingest_seq
    q = [r for r in rows if r.get("cancelled", 0.0) == 0.0 and r.get("diverted", 0.0) == 0.0
         and all(r.get(k) is not None for k in ("flight_date", "origin", "dest", "dep_time", "arr_time"))]
    acc: dict = {}
    for f, g in itertools.product(q, q):
        if (f["flight_date"] == g["flight_date"] and f["dest"] == g["origin"] and g["dep_time"] > f["arr_time"]
                and g["dest"] != f["origin"]):
            e = acc.setdefault((f["flight_date"], f["dest"]), [0, set(), set()])
            e[0] += 1
            e[1].add(f["ingest_seq"])
            e[2].add(g["ingest_seq"])
    got = {(r.flight_date, r.hub): (r.n_connections, r.n_arrivals, r.n_departures)
           for r in two_leg.hub_connection_counts(spark, _table(spark, data_root, tmp_path, rows)).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in acc.items()}


def test_top_connections_order(spark, data_root, tmp_path):
    rows = _random_flights(4, 120, False)
    got = two_leg.two_leg_top_connections(spark, _table(spark, data_root, tmp_path, rows), k=5).collect()
    allp = two_leg.two_leg_connections(spark, str(tmp_path)).collect()
    want = sorted(allp, key=lambda r: (-r.total_delay, r.first_seq, r.second_seq))[:5]
    assert [(r.rank, r.first_seq, r.second_seq, r.total_delay) for r in got] == [
        (i + 1, r.first_seq, r.second_seq, r.total_delay) for i, r in enumerate(want)]


def test_top_connections_with_all_totals_tied(spark, data_root, tmp_path):
    rows = _random_flights(21, 150, False)
    for r in rows:
        if r.get("arr_delay_minutes") is not None:
            r["arr_delay_minutes"] = 0.0
    got = two_leg.two_leg_top_connections(spark, _table(spark, data_root, tmp_path, rows), k=7).collect()
    allp = two_leg.two_leg_connections(spark, str(tmp_path)).collect()
    want = sorted(allp, key=lambda r: (-r.total_delay, r.first_seq, r.second_seq))[:7]
    assert [(r.first_seq, r.second_seq) for r in got] == [(r.first_seq, r.second_seq) for r in want]


def test_pair_moments_match_enumerated_pairs(spark):
    """Made-up legs on two keys with equal clock times across sides, repeated times and fractional
    delays: every sum of pair_moments equals the same sum over enumerated pairs."""
    from tarmac.operators.connections import leg_groups, pair_moments

    rng = random.Random(11)
    legs = [(D1 if rng.random() < 0.5 else D2, rng.choice(["DEN", "ATL"]), rng.randrange(5, 20), rng.randrange(2),
             rng.choice([0.0, 3.0, 7.5, 12.25, 40.0])) for _ in range(60)]
    df = spark.createDataFrame(legs, "flight_date date, hub string, t int, side int, delay double")
    groups = leg_groups(df, ["flight_date", "hub", "side"], "t", "delay", squares=True)
    got = pair_moments(groups, ["flight_date", "hub"]).first()

    pairs = [(i, j) for i, a in enumerate(legs) for j, b in enumerate(legs)
             if a[3] == 1 and b[3] == 0 and a[:2] == b[:2] and b[2] > a[2]]
    z = {(i, j): legs[i][4] + legs[j][4] for i, j in pairs}
    assert got.n_pairs == len(pairs)
    assert got.z1 == pytest.approx(sum(z.values()))
    assert got.z2 == pytest.approx(sum(v * v for v in z.values()))
    for r in (0.0, 1.0, 17.5):
        per_leg: dict = {}
        for (i, j), v in z.items():
            for leg in (i, j):
                per_leg[leg] = per_leg.get(leg, 0.0) + v - r
        assert got.k0 - 2 * r * got.k1 + r * r * got.k2 == pytest.approx(sum(v * v for v in per_leg.values()))
    degree: dict = {}
    for i, j in pairs:
        degree[i] = degree.get(i, 0) + 1
        degree[j] = degree.get(j, 0) + 1
    assert got.k2 == sum(v * v for v in degree.values())
