"""The on-time performance report on hand-built rows (all made up for the test), checked against a
plain-Python count of the same rows: re-sent copies, a later correction that cancels a flight, an
unknown flag, a missing key part, a month out of range, a completed flight without a delay, the
15-minute boundary, and carrier codes that differ only in case or a trailing blank."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tarmac.plans import delay_stats

# seq, carrier, flight_date, flight_num, origin, year, month, cancelled, diverted, arr_delay_minutes
ROWS = [
    (1, "AA", "2008-01-02", "1", "ORD", 2008, 1, 0.0, 0.0, 0.0),
    (1, "AA", "2008-01-02", "1", "ORD", 2008, 1, 0.0, 0.0, 0.0),      # re-sent copy
    (2, "AA", "2008-01-02", "2", "ORD", 2008, 1, 0.0, 0.0, 14.99),
    (3, "AA", "2008-01-02", "3", "ORD", 2008, 1, 0.0, 0.0, 15.0),
    (4, "AA", "2008-01-03", "4", "DEN", 2008, 1, 0.0, 0.0, 40.0),
    (9, "AA", "2008-01-03", "4", "DEN", 2008, 1, 1.0, 0.0, None),     # correction: cancelled
    (5, "AA", "2008-01-03", "5", "DEN", 2008, 1, 0.0, 1.0, None),
    (6, "AA", "2008-01-03", "6", "DEN", 2008, 1, 0.0, 0.0, None),     # completed, delay unknown
    (7, "AA", "2008-01-03", "7", "DEN", 2008, 1, None, 0.0, 5.0),     # status unknown
    (8, "AA", "2008-01-04", "8", None, 2008, 1, 0.0, 0.0, 5.0),       # no origin: no flight key
    (10, "AA", "2008-01-04", "10", "ORD", 2008, 13, 0.0, 0.0, 5.0),   # month out of range
    (11, "aa", "2008-02-01", "1", "ORD", 2008, 2, 0.0, 0.0, 30.0),
    (12, "AA ", "2008-02-01", "1", "ORD", 2008, 2, 0.0, 0.0, 3.0),
    (13, "UA", "2008-02-01", "1", "ORD", 2008, 2, 1.0, 1.0, None),
    (14, "UA", "2008-02-01", "2", "ORD", 2008, 2, 0.0, 0.0, 2.0),
    (15, "UA", "2008-02-01", "2", "ORD", 2008, 2, 0.0, 0.0, 90.0),    # correction: late
]
COLS = ["ingest_seq", "carrier", "flight_date", "flight_num", "origin", "year", "month", "cancelled",
        "diverted", "arr_delay_minutes"]


def _brute_force():
    latest = {}
    for r in ROWS:
        rec = dict(zip(COLS, r))
        key = (rec["carrier"], rec["flight_date"], rec["flight_num"], rec["origin"])
        if None in key:
            continue
        if key not in latest or rec["ingest_seq"] > latest[key]["ingest_seq"]:
            latest[key] = rec
    out = defaultdict(lambda: [0, 0, 0, 0, 0])
    for rec in latest.values():
        if rec["cancelled"] is None or rec["diverted"] is None or not 1 <= rec["month"] <= 12:
            continue
        c = out[(rec["carrier"], rec["year"], rec["month"])]
        c[0] += 1
        if rec["cancelled"] != 0:
            c[1] += 1
        elif rec["diverted"] != 0:
            c[2] += 1
        elif rec["arr_delay_minutes"] is not None:
            c[3 if rec["arr_delay_minutes"] < 15 else 4] += 1
    return {k: (*v, v[3] / v[0]) for k, v in out.items()}


def test_on_time_performance_matches_brute_force(spark, data_root, tmp_path):
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    rows = []
    for r in ROWS:
        row = dict.fromkeys(schema.fieldNames())
        row.update(dict(zip(COLS, r)))
        row["flight_date"] = dt.date.fromisoformat(row["flight_date"])
        row.update(src_file="made_up", loaded_at=dt.datetime(2009, 1, 1))
        rows.append(tuple(row[n] for n in schema.fieldNames()))
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "ontime.parquet"))

    got = {(r.carrier, r.year, r.month): (r.n_flights, r.n_cancelled, r.n_diverted, r.n_on_time, r.n_late,
                                          r.on_time_share)
           for r in delay_stats.carrier_on_time_performance(spark, str(tmp_path)).collect()}
    want = _brute_force()
    assert got == want
    assert want[("AA", 2008, 1)] == (6, 1, 1, 2, 1, 2 / 6)
    assert set(want) == {("AA", 2008, 1), ("aa", 2008, 2), ("AA ", 2008, 2), ("UA", 2008, 2)}
