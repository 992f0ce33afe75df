"""Hand-built edge rows with known answers (all made up for the test): date bounds, equal times,
overnight arrivals, diverted and cancelled flights, duplicate keys, late corrections, a missing
departure time; and text with tabs, vertical tabs, quotes and line breaks."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.plans import flight_table, monthly, text, two_leg
from tests.test_flight_csv import N_FIELDS

# seq, year, month, flight_date, carrier, flight_num, origin, dest, dep_time, arr_time,
# arr_delay_minutes, cancelled, diverted
ROWS = """\
1,2008,1,2008-01-15,AA,1,ORD,DEN,0800,1000,10.00,0.00,0.00
2,2008,1,2008-01-15,UA,2,DEN,JFK,1001,1600,5.00,0.00,0.00
3,2008,1,2008-01-15,UA,3,DEN,JFK,1000,1600,7.00,0.00,0.00
4,2008,1,2008-01-15,AA,4,ORD,JFK,0900,1200,3.00,0.00,0.00
5,2008,1,2008-01-15,AA,5,ORD,DEN,2300,0100,21.00,0.00,0.00
6,2008,1,2008-01-15,UA,6,DEN,JFK,1200,1800,100.00,0.00,1.00
7,2008,1,2008-01-15,UA,7,DEN,JFK,,,,1.00,0.00
8,2008,1,2008-01-16,UA,8,DEN,JFK,1200,1800,1.00,0.00,0.00
9,2007,6,2007-06-01,DL,9,ORD,ATL,0600,0900,0.00,0.00,0.00
10,2007,6,2007-06-01,DL,10,ATL,JFK,1000,1200,4.00,0.00,0.00
11,2008,5,2008-05-31,DL,11,ORD,ATL,0600,0900,2.00,0.00,0.00
12,2008,5,2008-05-31,DL,12,ATL,JFK,2400,0200,3.00,0.00,0.00
13,2008,6,2008-06-01,DL,13,ORD,ATL,0600,0900,50.00,0.00,0.00
14,2008,6,2008-06-01,DL,14,ATL,JFK,1000,1200,50.00,0.00,0.00
15,2007,5,2007-05-31,DL,15,ORD,ATL,0600,0900,60.00,0.00,0.00
16,2007,5,2007-05-31,DL,16,ATL,JFK,1000,1200,60.00,0.00,0.00
17,2008,2,2008-02-01,WN,17,MDW,BWI,0700,0900,8.00,0.00,0.00
18,2008,2,2008-02-01,WN,17,MDW,BWI,0700,0900,20.00,0.00,0.00
19,2008,2,2008-02-01,WN,17,MDW,BWI,0700,0900,,0.00,0.00
20,2008,3,2008-03-01,WN,20,MDW,BWI,0700,0900,9.00,0.00,0.00
21,2008,3,2008-03-01,WN,20,MDW,BWI,0700,0900,30.00,1.00,0.00
22,2007,6,2007-06-01,DL,22,ORD,ATL,,0930,6.00,0.00,0.00"""

POS = {"year": 0, "month": 2, "flight_date": 5, "carrier": 6, "flight_num": 10, "origin": 11, "dest": 17,
       "dep_time": 24, "arr_time": 35, "arr_delay_minutes": 37, "cancelled": 41, "diverted": 43}
NAMES = ["seq", "year", "month", "flight_date", "carrier", "flight_num", "origin", "dest", "dep_time",
         "arr_time", "arr_delay_minutes", "cancelled", "diverted"]


def _records():
    return [dict(zip(NAMES, line.split(","))) for line in ROWS.splitlines()]


def _csv_line(rec) -> str:
    fields = [""] * N_FIELDS
    fields[12] = '"Somewhere, ST"'
    for name, pos in POS.items():
        fields[pos] = rec[name]
    return ",".join(fields)


@pytest.fixture(scope="module")
def csv_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixture_csv")
    rows = [("made_up.csv", int(r["seq"]), dt.datetime(2009, 1, 1), _csv_line(r)) for r in _records()]
    spark.createDataFrame(rows, "file_name string, line_no long, delivered_at timestamp_ntz, line string") \
        .write.parquet(str(path / "ontime_lines.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def ontime_dir(spark, data_root, tmp_path_factory):
    path = tmp_path_factory.mktemp("fixture_ontime")
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    out = []
    for r in _records():
        row = dict.fromkeys(schema.fieldNames())
        def num(v, t):
            return t(v) if v != "" else None

        row.update({"ingest_seq": int(r["seq"]), "src_file": "made_up", "loaded_at": dt.datetime(2009, 1, 1),
                    "year": int(r["year"]), "month": int(r["month"]),
                    "flight_date": dt.date.fromisoformat(r["flight_date"]), "carrier": r["carrier"],
                    "flight_num": r["flight_num"], "origin": r["origin"], "dest": r["dest"],
                    "dep_time": num(r["dep_time"], int), "arr_time": num(r["arr_time"], int),
                    "arr_delay_minutes": num(r["arr_delay_minutes"], float),
                    "cancelled": float(r["cancelled"]), "diverted": float(r["diverted"])})
        out.append(tuple(row[n] for n in schema.fieldNames()))
    spark.createDataFrame(out, schema).write.parquet(str(path / "ontime.parquet"))
    return str(path)


def test_two_leg_from_csv(spark, csv_dir):
    got = two_leg.two_leg_avg_delay(spark, csv_dir, output=f"{csv_dir}/out_q3").first()
    assert (got.avg_delay, got.n_itineraries) == (15.6, 5)
    lenient = two_leg.two_leg_avg_delay_lenient(spark, csv_dir, output=f"{csv_dir}/out_q4").first()
    assert lenient.avg_delay == 14.666666666666666


def test_two_leg_from_records(spark, ontime_dir):
    got = two_leg.ontime_two_leg_avg_delay(spark, ontime_dir).first()
    assert (got.avg_delay, got.n_itineraries) == (15.6, 5)
    assert two_leg.ontime_two_leg_avg_delay_lenient(spark, ontime_dir).first().avg_delay == 14.666666666666666
    pairs = sorted((r.first_seq, r.second_seq, r.total_delay) for r in two_leg.two_leg_connections(spark, ontime_dir).collect())
    assert pairs == [(1, 2, 15.0), (5, 2, 26.0), (5, 3, 28.0), (9, 10, 4.0), (11, 12, 5.0)]


EXPECTED_REPORT = {"AA": {1: 12}, "DL": {5: 3, 6: 50}, "UA": {1: 5}, "WN": {2: 14, 3: 9}}


def _cells(row):
    return {m: row[f"m{m:02d}"] for m in range(1, 13) if row[f"m{m:02d}"] != 0}


def test_monthly_report(spark, csv_dir, ontime_dir):
    for rep in (monthly.monthly_carrier_delay(spark, csv_dir, output=f"{csv_dir}/out_q5").collect(),
                monthly.ontime_monthly_carrier_delay(spark, ontime_dir).collect()):
        assert {r.carrier: _cells(r) for r in rep} == EXPECTED_REPORT
        dl = next(r for r in rep if r.carrier == "DL")
        assert dl.report_line == ("DL, (1, 0), (2, 0), (3, 0), (4, 0), (5, 3), (6,50), (7, 0), (8, 0), "
                                  "(9, 0), (10, 0), (11, 0), (12, 0)")


def test_table_load_and_latest_report(spark, csv_dir, ontime_dir):
    loaded = flight_table.load_flight_table(spark, csv_dir, target=f"{csv_dir}/table").collect()
    assert len(loaded) == 18
    wn = {r.row_key: (r.arr_delay_minutes, r.cancelled) for r in loaded if r.carrier == "WN"}
    assert wn == {"WN$2008-02-01$17$MDW": (20.0, False), "WN$2008-03-01$20$MDW": (30.0, True)}
    rep = monthly.ontime_monthly_carrier_delay_latest(spark, ontime_dir).collect()
    assert {r.carrier: _cells(r) for r in rep} == {**EXPECTED_REPORT, "WN": {2: 20}}


LINES = ["map Map map, map", "  note\tnote  open", "", None, "plan\nquery\r\nQuery", '"quoted lamp rock émile', "m\x0bn"]


def _lines_dir(spark, tmp_path):
    rows = [("made_up.txt", i + 1, line) for i, line in enumerate(LINES)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        str(tmp_path / "corpus_lines.parquet"))
    return str(tmp_path)


def test_text_fixture(spark, tmp_path):
    d = _lines_dir(spark, tmp_path)
    by = {r.word: r["count"] for r in text.word_count_by_initial(spark, d, output=f"{d}/o1").collect()}
    want = {"map": 2, "note": 2, "Map": 1, "Query": 1, "m\x0bn": 1, "map,": 1, "open": 1, "plan": 1, "query": 1}
    assert by == want
    spaces = {r.word: r["count"] for r in text.word_count_by_initial_spaces(spark, d, output=f"{d}/o2").collect()}
    assert spaces == {**{k: v for k, v in want.items() if k != "note"}, "note\tnote": 1}
    allw = {r.word: r["count"] for r in text.word_count(spark, d, output=f"{d}/o3").collect()}
    assert allw == {**want, '"quoted': 1, "lamp": 1, "rock": 1, "émile": 1}
