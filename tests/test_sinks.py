"""Sinks: text round trips, sorted per-bucket outputs, table replacement and its input guard."""

from __future__ import annotations

import glob
import os

import pytest

from tarmac.plans import flight_table, ingest
from tarmac.session import warehouse_table
from tarmac.sources.sinks import replace_table, write_grouped, write_lines
from tarmac.plans.text import read_word_counts


def test_word_count_text_round_trip(spark, tmp_path):
    rows = [("plain", 3), ("with\x0bvt", 1), ('"quoted', 2), ("tab\tinside", 4)]
    df = spark.createDataFrame(rows, "word string, count long")
    path = str(tmp_path / "wc")
    write_lines(df, path, ["word", "count"])
    assert sorted(tuple(r) for r in read_word_counts(spark, path).collect()) == sorted(rows)


def test_grouped_outputs_sorted(spark, tmp_path):
    words = [(i % 5, f"w{(i * 7919) % 1000:04d}", i) for i in range(500)]
    df = spark.createDataFrame(words, "bucket int, word string, count long").repartition(7)
    path = str(tmp_path / "grouped")
    write_grouped(df, path, "bucket", ["word"], ["word", "count"])
    dirs = sorted(glob.glob(os.path.join(path, "bucket=*")))
    assert [os.path.basename(d) for d in dirs] == [f"bucket={b}" for b in range(5)]
    for d in dirs:
        lines = []
        for f in sorted(glob.glob(os.path.join(d, "part-*"))):
            with open(f, encoding="utf-8") as fh:
                lines += [line.rstrip("\n").split("\t")[0] for line in fh]
        assert lines == sorted(lines)
        assert len(lines) == 100


def test_replace_table_overwrites_and_refuses_own_input(spark, tmp_path):
    target = str(tmp_path / "table")
    first = spark.createDataFrame([(1, 2008), (2, 2007)], "k int, year int")
    assert sorted(tuple(r) for r in replace_table(first, target, ["year"]).collect()) == [(1, 2008), (2, 2007)]
    second = spark.createDataFrame([(3, 2008)], "k int, year int")
    assert [tuple(r) for r in replace_table(second, target, ["year"]).collect()] == [(3, 2008)]
    again = spark.read.parquet(target)
    with pytest.raises(ValueError):
        replace_table(again, target, ["year"])
    assert [tuple(r) for r in spark.read.parquet(target).select("k", "year").collect()] == [(3, 2008)]


def test_loads_replace_the_table_of_the_run_before(spark, data_root):
    """Without a target of their own, two runs leave one current table in the warehouse."""
    for load, name in ((flight_table.load_flight_table, "flight_table"), (flight_table.ontime_load_flight_table, "ontime_flight_table"),
                       (ingest.ingest_flight_csv, "flight_records")):
        load(spark, f"{data_root}/odd")
        rows = load(spark, f"{data_root}/sf0.001").count()
        assert spark.read.parquet(warehouse_table(spark, name)).count() == rows
