"""Streaming jobs: stop and restart from the checkpoint, replayed batches, and equality with the
batch jobs over the same rows. Inputs are small made-up files laid out in a temporary folder."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import types as T

from tarmac.plans.monthly import ontime_monthly_carrier_delay_latest
from tarmac.plans.text import word_counts
from tarmac.streaming import jobs
from tarmac.streaming.common import run


def _deliver(spark, rows, schema, landing, stamp):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
    for name in os.listdir(landing):
        path = os.path.join(landing, name)
        if name.endswith(".parquet") and os.path.getmtime(path) > stamp[0]:
            stamp[0] += 1
            os.utime(path, (stamp[0], stamp[0]))


def test_word_count_resumes_without_loss_or_double_count(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stamp = [time.time() - 1000]
    batch1 = [("a.txt", 1, "the cat  sat"), ("a.txt", 2, "\tthe\fmat")]
    batch2 = [("b.txt", 1, "The cat"), ("b.txt", 2, "   ")]
    _deliver(spark, batch1, jobs.LINES_SCHEMA, landing, stamp)
    run(jobs.start_word_count(spark, landing, out, ck))
    run(jobs.start_word_count(spark, landing, out, ck))  # restart with nothing new
    _deliver(spark, batch2, jobs.LINES_SCHEMA, landing, stamp)
    run(jobs.start_word_count(spark, landing, out, ck))
    got = sorted(tuple(r) for r in jobs.read_word_count(spark, out).collect())
    all_lines = spark.createDataFrame(batch1 + batch2, jobs.LINES_SCHEMA)
    assert got == sorted(tuple(r) for r in word_counts(all_lines).collect())
    assert dict(got)["the"] == 2 and dict(got)["cat"] == 2


def test_flight_table_upsert_is_order_free(spark, data_root, tmp_path):
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    names = [f.name for f in schema.fields]

    def rec(seq, delay, cancelled=0.0):
        base = dict.fromkeys(names)
        base.update({"ingest_seq": seq, "src_file": "made-up", "loaded_at": dt.datetime(2008, 1, 1),
                     "carrier": "AA", "flight_date": dt.date(2008, 1, 5), "flight_num": "7", "origin": "ORD",
                     "year": 2008, "month": 1, "cancelled": cancelled, "diverted": 0.0,
                     "arr_delay_minutes": delay})
        return tuple(base[n] for n in names)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stamp = [time.time() - 1000]
    _deliver(spark, [rec(5, 30.0)], schema, landing, stamp)
    run(jobs.start_flight_table_upsert(spark, landing, schema, out, ck))
    _deliver(spark, [rec(3, 10.0), rec(5, 30.0)], schema, landing, stamp)  # an older version and a copy
    run(jobs.start_flight_table_upsert(spark, landing, schema, out, ck))
    rows = jobs.read_flight_table(spark, out).collect()
    assert [(r.row_key, r.arr_delay_minutes, r.ingest_seq) for r in rows] == [("AA$2008-01-05$7$ORD", 30.0, 5)]
    compacted = jobs.compact(jobs.read_flight_table(spark, out), str(tmp_path / "compact"), ["year"]).collect()
    assert [(r.row_key, r.ingest_seq, r.year) for r in compacted] == [("AA$2008-01-05$7$ORD", 5, 2008)]


def test_replayed_batch_leaves_log_unchanged(spark, tmp_path):
    from tarmac.streaming.common import epoch_writer, read_log
    path = str(tmp_path / "log")
    sink = epoch_writer(path)
    batch = spark.createDataFrame([("w", 2)], "word string, count long")
    sink(batch, 0)
    sink(batch, 0)  # the same micro-batch replayed after a restart
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    assert [tuple(r) for r in read_log(spark, path, schema).collect()] == [("w", 2, 0)]


def test_keyed_table_holds_each_key_once_after_merges(spark, tmp_path):
    """Five made-up batches merged every second one: reading takes the newest full copy and the batches
    after it, and a replayed batch changes nothing."""
    from tarmac.streaming.common import KeyedTable
    table = KeyedTable(T.StructType.fromDDL("k string, v long, year int"), ("k",), ("v",), ("year",))
    path = str(tmp_path / "table")
    write = table.writer(path, merge_every=2)
    assert table.read(spark, path).collect() == []
    batches = [[("a", 1, 2007)], [("a", 3, 2008), ("b", 1, None)], [("a", 2, 2007)], [("b", 5, 2008)], [("c", 1, 2008)]]
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, table.schema), n)
    want = [("a", 3, 2008), ("b", 5, 2008), ("c", 1, 2008)]
    assert sorted(tuple(r) for r in table.read(spark, path).collect()) == want
    read = {f.split("/table/")[1].split("/")[0] for f in table.read(spark, path).inputFiles()}
    assert read == {"merged=3", "epoch=4"}
    assert sorted(r.k for r in spark.read.parquet(f"{path}/merged=3").collect()) == ["a", "b"]
    write(spark.createDataFrame(batches[3], table.schema), 3)
    write(spark.createDataFrame(batches[4], table.schema), 4)
    assert sorted(tuple(r) for r in table.read(spark, path).collect()) == want


def test_watermarked_daily_delay_closes_days(spark, data_root, tmp_path):
    """Made-up records over six days in one file: days ending at or before the final watermark
    (latest day minus the lateness) are reported with their exact means; later days stay open."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    names = [f.name for f in schema.fields]
    recs = []
    for day in range(1, 7):
        for i, delay in enumerate([day * 1.0, day * 3.0]):
            base = dict.fromkeys(names)
            base.update({"ingest_seq": day * 10 + i, "src_file": "made-up", "loaded_at": dt.datetime(2008, 2, 1),
                         "flight_date": dt.date(2008, 1, day), "origin": "ORD", "cancelled": 0.0,
                         "diverted": 0.0, "arr_delay_minutes": delay})
            recs.append(tuple(base[n] for n in names))
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _deliver(spark, recs, schema, landing, [time.time() - 1000])
    run(jobs.start_daily_delay_watermarked(spark, landing, schema, out, ck, lateness="2 days"))
    got = {(r.flight_date, r.origin): (r.n_flights, r.avg_delay)
           for r in spark.read.parquet(out).collect()}
    # watermark = Jan 6 00:00 - 2 days = Jan 4 00:00: windows ending by then are Jan 1-3
    assert got == {(dt.date(2008, 1, d), "ORD"): (2, d * 2.0) for d in (1, 2, 3)}


def test_watermarked_daily_delay_discards_records_for_closed_days(spark, data_root, tmp_path):
    """Two made-up deliveries with a restart between them. The first covers Jan 1-6 (watermark
    Jan 4, so Jan 1-3 close). The second brings a record for the closed Jan 2, which must be
    discarded, one for the still open Jan 5, which must count, and Jan 8, which moves the watermark
    to Jan 6 and closes Jan 4 and 5."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    names = [f.name for f in schema.fields]

    def rec(seq, day, delay):
        base = dict.fromkeys(names)
        base.update({"ingest_seq": seq, "src_file": "made-up", "loaded_at": dt.datetime(2008, 2, 1),
                     "flight_date": dt.date(2008, 1, day), "origin": "ORD", "cancelled": 0.0,
                     "diverted": 0.0, "arr_delay_minutes": delay})
        return tuple(base[n] for n in names)

    first = [rec(day * 10 + i, day, d) for day in range(1, 7) for i, d in enumerate([day * 1.0, day * 3.0])]
    # A wrong date, later than the record's loading: it must not close the days before it.
    wrong = dict(zip(names, rec(999, 6, 7.0))) | {"flight_date": dt.date(2080, 1, 1)}
    first += [tuple(wrong[n] for n in names), tuple((wrong | {"loaded_at": None})[n] for n in names)]
    second = [rec(1000, 2, 500.0), rec(1001, 5, 50.0), rec(1002, 8, 1.0)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stamp = [time.time() - 1000]
    _deliver(spark, first, schema, landing, stamp)
    run(jobs.start_daily_delay_watermarked(spark, landing, schema, out, ck, lateness="2 days"))
    _deliver(spark, second, schema, landing, stamp)
    run(jobs.start_daily_delay_watermarked(spark, landing, schema, out, ck, lateness="2 days"))
    got = {(r.flight_date, r.origin): (r.n_flights, r.avg_delay) for r in spark.read.parquet(out).collect()}
    want = {(dt.date(2008, 1, d), "ORD"): (2, d * 2.0) for d in (1, 2, 3, 4)}
    want[(dt.date(2008, 1, 5), "ORD")] = (3, (5.0 + 15.0 + 50.0) / 3)
    assert got == want


def test_two_leg_stream_either_leg_first(spark, data_root, tmp_path):
    """Second legs arrive in the first delivery, first legs months later in the second (made up)."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    names = [f.name for f in schema.fields]

    def rec(seq, day, origin, dest, dep, arr, delay):
        base = dict.fromkeys(names)
        base.update({"ingest_seq": seq, "src_file": "made-up", "loaded_at": dt.datetime(2008, 9, 1),
                     "flight_date": day, "origin": origin, "dest": dest, "dep_time": dep, "arr_time": arr,
                     "arr_delay_minutes": delay, "cancelled": 0.0, "diverted": 0.0})
        return tuple(base[n] for n in names)
    d1, d2 = dt.date(2007, 8, 1), dt.date(2008, 2, 1)
    seconds = [rec(1, d1, "ATL", "JFK", 1000, 1200, 4.0), rec(2, d2, "DEN", "JFK", 1300, 1500, 2.5),
               rec(3, d1, "ATL", "JFK", 700, 900, 1.0)]
    firsts = [rec(4, d1, "ORD", "ATL", 600, 800, 10.0), rec(5, d2, "ORD", "DEN", 900, 1100, 0.5),
              rec(6, d2, "ORD", "DEN", 900, 1100, 0.5)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stamp = [time.time() - 1000]
    _deliver(spark, seconds, schema, landing, stamp)
    run(jobs.start_two_leg_avg_delay(spark, landing, schema, out, ck))
    _deliver(spark, firsts, schema, landing, stamp)
    run(jobs.start_two_leg_avg_delay(spark, landing, schema, out, ck))
    got = jobs.read_two_leg_avg_delay(spark, out).first()
    # pairs: (4,1) = 14; (5,2) = round(3.0) = 3; (6,2) = 3
    assert (got.n_itineraries, got.avg_delay) == (3, pytest.approx(20.0 / 3))


def test_incremental_load_matches_full_load_in_any_order(spark, tmp_path):
    """Made-up CSV deliveries applied newest first, then an older one and a re-send: the merged
    table equals a full load of all lines."""
    from tarmac.plans.flight_table import load_flight_table
    from tests.test_flight_csv import BASE, _line

    def line(flight, delay, cancelled="0.00"):
        return _line({**BASE, 10: flight, 37: delay, 41: cancelled})
    files = [
        ("f_new.csv", dt.datetime(2008, 3, 1), [line("1", "30.00"), line("2", "5.00", "1.00")]),
        ("f_old.csv", dt.datetime(2008, 2, 1), [line("1", "10.00"), line("3", "7.00"), "garbage"]),
        ("f_old_resend.csv", dt.datetime(2008, 2, 2), [line("1", "10.00"), line("3", "7.00"), "garbage"]),
    ]
    rows = [(name, i + 1, at, text) for name, at, lines in files for i, text in enumerate(lines)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    stamp = [time.time() - 1000]
    for name, at, lines in files:
        batch = [(name, i + 1, at, text) for i, text in enumerate(lines)]
        _deliver(spark, batch, jobs.CSV_LINES_SCHEMA, landing, stamp)
        run(jobs.start_load_flight_table(spark, landing, out, ck))
    got = sorted(tuple(r) for r in jobs.read_loaded_flight_table(spark, out).collect())
    table_dir = tmp_path / "tables"
    spark.createDataFrame(rows, jobs.CSV_LINES_SCHEMA).write.parquet(str(table_dir / "ontime_lines.parquet"))
    want = sorted(tuple(r) for r in load_flight_table(spark, str(table_dir), target=str(tmp_path / "full")).collect())
    assert got == want
    assert {r[0]: r[-1] for r in got} == {"AA$2008-06-01$1$ORD": 30.0, "AA$2008-06-01$2$ORD": 5.0,
                                          "AA$2008-06-01$3$ORD": 7.0}


def test_monthly_report_follows_corrections(spark, data_root, tmp_path):
    """After every batch the report equals the batch job's, also when a batch runs again after a failure."""
    schema = spark.read.parquet(f"{data_root}/sf0.001/ontime.parquet").schema
    rng, seq = random.Random(4), iter(range(1_000))

    def rec():
        flight = rng.randrange(12)
        values = {"ingest_seq": next(seq), "src_file": "made-up", "loaded_at": dt.datetime(2008, 1, 1), "carrier": "AB"[flight % 2],
                  "flight_date": dt.date(2008, 1 + flight % 3, 5), "flight_num": str(flight), "origin": "ORD", "year": rng.choice([2008, 2008, 2007]),
                  "month": rng.choice([1 + flight % 3, 12, 13, None]), "cancelled": rng.choice([0.0, 0.0, 0.0, 1.0]), "diverted": 0.0,
                  "arr_delay_minutes": rng.choice([0.1, 0.2, 0.7, 15.0, None])}
        return tuple(values.get(f.name) for f in schema.fields)

    landing, out, ck, stamp = str(tmp_path / "ontime.parquet"), str(tmp_path / "out"), str(tmp_path / "ck"), [time.time() - 1000]
    update = lambda: run(jobs.start_monthly_carrier_delay_latest(spark, landing, schema, out, ck))
    report = lambda: sorted(tuple(r) for r in jobs.read_monthly_carrier_delay_latest(spark, out).collect())
    sent = []
    for size in (9, 14, 20):
        new = [rec() for _ in range(size)]
        rng.shuffle(new)
        _deliver(spark, new + sent[-3:], schema, landing, stamp)  # some records come again
        sent += new
        update()
        assert report() == sorted(tuple(r) for r in ontime_monthly_carrier_delay_latest(spark, str(tmp_path)).collect())
    last = report()
    for name in ("2", ".2.crc"):  # as if the last batch had been written but not committed
        os.remove(os.path.join(ck, "commits", name))
    update()
    assert report() == last
