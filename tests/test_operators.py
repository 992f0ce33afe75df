"""Small operators on hand-built rows (all made up for the test): latest-by-key, cell state,
monthly report formatting and parsing, tokenizing and initials, quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions.columns import BLANK_SPLIT
from tarmac.operators.cells import cell_state, changes_between
from tarmac.operators.latest import latest_by_key
from tarmac.operators.monthly import MONTH_COLS, monthly_ceiling_report, parse_report_lines
from tarmac.operators.tokens import by_initial, tokenize
from tarmac.plans.delay_stats import nearest_rank_quantiles


def test_latest_by_key_trims_a_frequent_key_before_the_shuffle(spark):
    df = spark.range(20000).selectExpr("if(id % 10 = 0, id, -1) AS k", "id AS seq", "id AS unused")
    latest = latest_by_key(df, ["k"], ["seq"]).select("k", "seq")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "unused" not in plan
    assert latest.count() == 2001 and latest.where("k = -1").first().seq == 19999


def test_latest_by_key_keeps_greatest_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("k1", 1, "old"), ("k1", 3, "new"), ("k1", 3, "new"), ("k2", 2, "only"), (None, 9, "nokey")],
        "k string, seq long, v string")
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], ["seq"]).collect())
    assert got == [("k1", 3, "new"), ("k2", 2, "only")]


def test_cell_state_latest_non_null_per_cell(spark):
    def t(h: int) -> dt.datetime:
        return dt.datetime(2008, 1, 1, h)

    rows = [("K", "2008", "1", None, None, "5.00", t(1)),
            ("K", None, "2", "0.00", None, None, t(2)),
            ("K", "2007", None, None, None, None, t(3))]
    df = spark.createDataFrame(rows, "row_key string, year string, month string, cancelled string, "
                                     "diverted string, delay string, written_at timestamp_ntz")
    cur = cell_state(df).first()
    assert (cur.year, cur.month, cur.cancelled, cur.diverted, cur.delay) == ("2007", "2", "0.00", None, "5.00")
    past = cell_state(df, as_of="2008-01-01 01:30:00").first()
    assert (past.year, past.month, past.cancelled) == ("2008", "1", None)
    diff = {(r.cell, r.old_value, r.new_value)
            for r in changes_between(df, "2008-01-01 01:30:00", "2008-01-01 05:00:00").collect()}
    assert diff == {("year", "2008", "2007"), ("month", "1", "2"), ("cancelled", None, "0.00")}


def test_monthly_report_format_and_round_trip(spark):
    rows = [("XX", 1, 4.2), ("XX", 1, 5.0), ("XX", 2, 13.5), ("XX", 12, 123.0), ("Y ", 3, -2.5)]
    df = spark.createDataFrame(rows, "carrier string, month int, arr_delay_minutes double")
    rep = {r.carrier: r for r in monthly_ceiling_report(df).collect()}
    assert rep["XX"].report_line == ("XX, (1, 5), (2,14), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, 0), "
                                     "(9, 0), (10, 0), (11, 0), (12,123)")
    assert rep["Y "].m03 == -2
    back = {r.carrier: r for r in parse_report_lines(
        monthly_ceiling_report(df).select(F.col("report_line").alias("value"))).collect()}
    for key, row in rep.items():
        assert [back[key][c] for c in MONTH_COLS] == [row[c] for c in MONTH_COLS]


def test_tokenize_separators(spark):
    df = spark.createDataFrame([("  a\tb\x0bc\fd\r\ne  ",), ("",), (None,)], "line string")
    assert [r.word for r in tokenize(df, "line").collect()] == ["a", "b\x0bc", "d", "e"]
    assert [r.word for r in tokenize(df, "line", BLANK_SPLIT).collect()] == ["a\tb\x0bc\fd", "e"]
    pos = [(r.position, r.word) for r in tokenize(df, "line", position=True).collect()]
    assert pos == [(1, "a"), (2, "b\x0bc"), (3, "d"), (4, "e")]


def test_by_initial(spark):
    words = ["map", "Map", "never", "Only", "pear", "Quiet", "lemon", "rain", '"quoted', "ñand", "m"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.bucket for r in by_initial(df).collect()}
    assert got == {"map": 0, "Map": 0, "never": 1, "Only": 2, "pear": 3, "Quiet": 4, "m": 0}


def test_nearest_rank_quantiles(spark):
    vals = [5.0, 1.0, 3.0, 3.0, 9.0, 7.0, 2.0, 8.0, 4.0, 6.0]
    df = spark.createDataFrame([("A", v) for v in vals] + [("B", 2.0)], "k string, v double")
    got = {r.k: (r.n_flights, r.p50, r.p90, r.p99) for r in nearest_rank_quantiles(df, "k", "v").collect()}
    s = sorted(vals)
    assert got["A"] == (10, s[4], s[8], s[9])
    assert got["B"] == (1, 2.0, 2.0, 2.0)
