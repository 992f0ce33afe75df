"""Unusual input made up for these tests: very wide lines, odd characters in tokens, failing writes,
half minutes of negative delay, and tables without anything to learn from."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions import round_half_up
from tarmac.operators.graph import bfs_hops
from tarmac.plans import models, text
from tarmac.sources.flight_csv import flight_records, quarantine_lines
from tarmac.sources.sinks import replace_table


def test_very_wide_lines_are_quarantined_and_the_others_load(spark):
    good = ",".join(["2008", "1", "5", "3", "", "2008-05-03", "AA", "", "", "", "7", "ORD", *[""] * 44])
    quoted = good.replace(",AA,", ',"' + "A," * 100 + '",')
    rows = [("f", k, dt.datetime(2008, 6, 1), line) for k, line in enumerate([good, "," * 21_000, "2008" + "," * 56, quoted])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, delivered_at timestamp_ntz, line string")
    assert [(r.line_no, r.reason) for r in quarantine_lines(lines).orderBy("line_no").collect()] == [(1, "field_count"), (2, "field_count")]
    assert sorted(r.line_no for r in flight_records(lines).collect()) == [0, 3]


def test_word_counts_keep_tokens_with_unusual_line_breaks(spark, tmp_path):
    for n, (job, split) in enumerate([(text.word_count, True), (text.word_count_by_initial, False)]):
        rows = [("a", 1, "m x n\u0085 o o m x")]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/{n}/corpus_lines.parquet")
        found = {r.word: r["count"] for r in job(spark, f"{tmp_path}/{n}").collect()}
        assert found == {"m x": 2, "n\u0085": 1, "o o": 1}


def test_replacing_a_table_is_safe(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "a table")
    replace_table(spark.range(5), target)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(3).select(F.when(F.col("id") > 1, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id")), target)
    assert spark.read.parquet(target).count() == 5
    for form in (target, "file:" + target, "file://" + target, str(tmp_path / "x" / ".." / "a table")):
        with pytest.raises(ValueError):
            replace_table(spark.read.parquet(target), form)
    assert replace_table(spark.range(2), target).count() == 2


def test_halves_round_upwards(spark):
    values = [2.5, -2.5, -0.5, 0.5, -1.2, 3.0]
    found = spark.createDataFrame([(v,) for v in values], "v double").select(round_half_up(F.col("v")), round_half_up(F.col("v") + 5) - 5).collect()
    assert [tuple(r) for r in found] == [(v, v) for v in (3.0, -2.0, 0.0, 1.0, -1.0, 3.0)]


def test_hub_without_flights_has_no_hops(spark):
    edges = spark.createDataFrame([("A", "B")], "src string, dst string")
    assert [tuple(r) for r in bfs_hops(edges, "ORD").collect()] == [("ORD", 0)]


def test_models_score_all_flights_without_earlier_ones(spark, data_root, tmp_path):
    late = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").where(F.col("flight_date") >= models.SPLIT_DATE)
    late.write.parquet(f"{tmp_path}/ontime.parquet")
    due = models.model_rows(spark, str(tmp_path)).count()
    assert due > 0
    assert models.delay_classifier(spark, str(tmp_path)).where("p_delayed = 0.5").count() == due
    assert models.delay_regression(spark, str(tmp_path)).where("predicted_delay = 0").count() == due
