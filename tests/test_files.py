"""The file-based jobs on small made-up text and CSV files in a temporary folder."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tarmac.plans import files
from tests.test_flight_csv import BASE, _line


def _write(path, lines, mtime=None):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    if mtime:
        os.utime(path, (mtime, mtime))


def test_word_count_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    _write(src / "a.txt", ["the cat", "", "\tThe  cat\fsat"])
    _write(src / "b.txt", ["cat"])
    got = {r.word: r["count"] for r in files.word_count_files(spark, str(src), str(tmp_path / "out")).collect()}
    assert got == {"the": 1, "The": 1, "cat": 3, "sat": 1}
    by = files.word_count_by_initial_files(spark, str(src), str(tmp_path / "out2")).collect()
    assert by == []


def _flight(over=None):
    return _line({**BASE, **(over or {})})


def test_flight_files_jobs(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # made-up flights: ORD->DEN then DEN->JFK, the second file later re-sends the first leg's key
    first = _flight({5: "2008-01-15", 11: "ORD", 17: "DEN", 24: "0800", 35: "1000", 37: "10.00"})
    second = _flight({5: "2008-01-15", 10: "13", 11: "DEN", 17: "JFK", 24: "1001", 35: "1600", 37: "5.00"})
    _write(src / "f1.csv", [first, second, ""], mtime=1_000_000)
    corrected = _flight({5: "2008-01-15", 11: "ORD", 17: "DEN", 24: "0800", 35: "1000", 37: "20.00"})
    _write(src / "f2.csv", [corrected], mtime=2_000_000)
    two = files.two_leg_avg_delay_files(spark, str(src), str(tmp_path / "two")).first()
    assert (two.avg_delay, two.n_itineraries) == (20.0, 2)
    rep = files.monthly_carrier_delay_files(spark, str(src), str(tmp_path / "rep")).first()
    assert rep.carrier == "AA" and rep.m06 == 12  # month comes from its own field (6)
    table = str(tmp_path / "table")
    loaded = {r.row_key: r.arr_delay_minutes for r in files.load_flight_table_files(spark, str(src), table).collect()}
    assert loaded == {"AA$2008-01-15$12$ORD": 20.0, "AA$2008-01-15$13$DEN": 5.0}
    rep2 = files.monthly_carrier_delay_from_table_path(spark, table, str(tmp_path / "rep2")).first()
    assert rep2.m06 == 13


def test_malformed_line_fails_or_drops(spark, tmp_path):
    src = tmp_path / "bad"
    src.mkdir()
    _write(src / "f.csv", [_flight(), _flight()[:50]])
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.two_leg_avg_delay_files(spark, str(src), str(tmp_path / "o1")).collect()
    got = files.two_leg_avg_delay_files(spark, str(src), str(tmp_path / "o2"), on_malformed="drop").first()
    assert got.n_itineraries == 0
