"""Reports on aircraft, missed connections, deliveries and restatements, on a few flights made up for
the tests, with the expected rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from tarmac.plans import aircraft, audits, missed, text

DAY = date(2008, 1, 5)
LEG = "leg_seq long, tail_num string, carrier string, flight_num string, flight_date date, origin string, dest string, " \
      "crs_dep_time int, dep_delay double, arr_delay double, cancelled double, diverted double"
FLIGHT = "ingest_seq long, loaded_at timestamp_ntz, year int, month int, carrier string, flight_num string, flight_date date, " \
         "origin string, dest string, crs_dep_time int, crs_arr_time int, dep_delay double, arr_delay double, arr_delay_minutes double, " \
         "cancelled double, diverted double"


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _legs(spark, folder):
    leg = lambda seq, number, origin, dest, clock, out, late, off=0.0: (
        seq, "N1", "AA", number, DAY, origin, dest, clock, out, late, off, 0.0)
    return _table(spark, folder, "aircraft_legs", [
        leg(1, "1", "ORD", "DEN", 600, 0.0, 2.0),     # replaced by the next row
        leg(9, "1", "ORD", "DEN", 600, 20.0, 40.0),
        leg(2, "2", "DEN", "SFO", 900, 30.0, 25.0),
        leg(3, "3", "SFO", "LAX", 1200, 5.0, -5.0),
        leg(4, "4", "LAX", "SEA", 1500, 16.0, 20.0),
        leg(5, "5", "BOS", "JFK", 1800, 18.0, 15.0),  # not from where the last one landed
        leg(6, "6", "JFK", "MIA", 2000, None, 50.0),
        leg(7, "7", "MIA", "ATL", 2200, 9.0, 90.0, 1.0),
    ], LEG)


def test_delays_carried_into_the_next_departure(spark, tmp_path):
    assert _rows(aircraft.delay_propagation(spark, _legs(spark, tmp_path))) == [
        ("DEN", 1, 1, 1, 1, 40.0, 30.0, 0.75), ("LAX", 1, 0, 1, 0, 0.0, 0.0, None), ("SFO", 1, 1, 0, 0, 25.0, 5.0, 0.2)]


def test_cascades_end_at_a_punctual_flight_and_at_a_broken_turn(spark, tmp_path):
    assert _rows(aircraft.delay_cascades(spark, _legs(spark, tmp_path))) == [
        (5, "N1", DAY, "BOS", "MIA", 2, 15.0, 65.0), (9, "N1", DAY, "ORD", "SFO", 2, 40.0, 65.0)]


def _flight(seq, number, origin, dest, dep, arr, out=0.0, late=0.0, off=0.0, loaded=datetime(2008, 1, 6), month=1):
    minutes = None if late is None else max(late, 0.0)
    return (seq, loaded, 2008, month, "AA", number, date(2008, month, 5), origin, dest, dep, arr, out, late, minutes, off, 0.0)


def test_connections_missed_by_the_minute(spark, tmp_path):
    folder = _table(spark, tmp_path, "ontime", [
        _flight(1, "1", "ORD", "DEN", 800, 950, late=20.0),    # lands at 10:10
        _flight(2, "2", "ORD", "DEN", 700, 950, late=None),
        _flight(3, "3", "DEN", "JFK", 1005, 1400, out=5.0),    # leaves at 10:10: missed
        _flight(4, "4", "DEN", "JFK", 1006, 1400, out=5.0),    # 10:11: made
        _flight(5, "5", "DEN", "JFK", 1050, 1400, off=1.0),
        _flight(6, "6", "DEN", "JFK", 950, 1400),              # no layover: not planned
    ], FLIGHT)
    assert _rows(missed.missed_connections(spark, folder)) == [("DEN", 0, 4, 0, 2, 1, 1, 0.5), ("DEN", 1, 2, 2, 0, 0, 0, None)]


def test_the_next_flight_after_a_missed_connection(spark, tmp_path):
    next_day = (12, datetime(2008, 1, 7), 2008, 1, "AA", "12", date(2008, 1, 6), "DEN", "JFK", 600, 1200, 30.0, 0.0, 0.0, 0.0, 0.0)
    folder = _table(spark, tmp_path, "ontime", [
        _flight(1, "1", "ORD", "DEN", 800, 950, late=20.0),    # lands at 10:10
        _flight(2, "2", "ORD", "DEN", 800, 950),               # 9:50
        _flight(3, "3", "DEN", "JFK", 1005, 1400, out=5.0),    # leaves at 10:10: missed by the first only
        _flight(4, "4", "DEN", "JFK", 1030, 1400, off=1.0),
        _flight(5, "5", "DEN", "JFK", 1100, 1400), _flight(6, "6", "DEN", "JFK", 1050, 1400, out=10.0),  # both at 11:00
        _flight(7, "7", "DEN", "JFK", 2300, 2350, off=1.0),    # nothing more until the next morning
        next_day,
        _flight(8, "8", "ORD", "SFO", 800, 950), _flight(9, "9", "SFO", "JFK", 1000, 1800, off=1.0),     # no other flight
    ], FLIGHT)
    assert _rows(missed.missed_connection_recovery(spark, folder)) == [
        (1, 3, "DEN", 5, 55.0), (1, 4, "DEN", 5, 30.0), (1, 7, "DEN", 12, 450.0), (2, 4, "DEN", 5, 30.0), (2, 7, "DEN", 12, 450.0),
        (8, 9, "SFO", None, None)]


def test_where_aircraft_stand_at_night(spark, tmp_path):
    leg = lambda seq, tail, day, dest, clock, off=0.0: (seq, tail, "AA", str(seq), date(2008, 1, day), "ORD", dest, clock, 0.0, 0.0, off, 0.0)
    folder = _table(spark, tmp_path, "aircraft_legs", [
        leg(1, "N1", 1, "DEN", 600), leg(2, "N1", 1, "SFO", 900), leg(3, "N1", 2, "JFK", 900, 1.0), leg(4, "N1", 4, "DEN", 700),
        leg(5, "N2", 2, "SFO", 600), leg(6, None, 5, "SFO", 600),
    ], LEG)
    day = lambda k: date(2008, 1, k)
    assert _rows(aircraft.aircraft_overnight_positions(spark, folder)) == [
        (day(1), "SFO", 1, 0), (day(2), "SFO", 2, 1), (day(3), "SFO", 2, 2), (day(4), "DEN", 1, 0), (day(4), "SFO", 1, 1)]


def test_restated_months(spark, tmp_path):
    late = datetime(2008, 4, 1)  # the first of February plus 60 days
    folder = _table(spark, tmp_path, "ontime", [
        _flight(1, "1", "ORD", "DEN", 800, 950, late=10.0), _flight(1, "1", "ORD", "DEN", 800, 950, late=10.0),
        _flight(2, "1", "ORD", "DEN", 800, 950, late=30.5, loaded=late),                      # a correction after publication
        _flight(3, "2", "ORD", "DEN", 800, 950, late=7.0, month=2),
        _flight(4, "2", "ORD", "DEN", 800, 950, late=7.0, month=2, off=1.0, loaded=late),     # in time for February
        _flight(5, "3", "ORD", "DEN", 800, 950, late=3.0, month=3, loaded=datetime(2009, 1, 1)),
    ], FLIGHT)
    assert _rows(audits.monthly_report_restatements(spark, folder)) == [("AA", 1, 1, 1, 10, 31, True), ("AA", 3, 0, 1, None, 3, True)]


def test_reconciliation_names_the_cells(spark, tmp_path):
    _table(spark, tmp_path, "ontime", [_flight(k, str(k), "ORD", "DEN", 800, 950) for k in (1, 2, 3)], FLIGHT)
    write = lambda number, delay, hour, month="1": (f"AA$2008-01-05${number}$ORD", "2008", month, "0.00", "0", delay, datetime(2008, 1, 6, hour))
    folder = _table(spark, tmp_path, "flight_cells", [
        write(1, "5.00", 1), write(1, "0", 2), write(2, "late", 1), write(2, None, 2, "2"), write(4, "0", 1),
    ], "row_key string, year string, month string, cancelled string, diverted string, delay string, written_at timestamp_ntz")
    assert _rows(audits.flight_table_reconciliation(spark, folder)) == [
        ("AA$2008-01-05$2$ORD", "different", ["month", "delay"]), ("AA$2008-01-05$3$ORD", "missing_in_table", []),
        ("AA$2008-01-05$4$ORD", "missing_in_records", [])]


def test_what_each_file_changed(spark, tmp_path):
    def line(number, delay, year="2008"):
        fields = {0: year, 2: "1", 5: "2008-1-5", 6: "AA", 10: number, 11: "ORD", 17: "DEN", 37: delay, 41: "0.00", 43: "0.00"}
        return ",".join(fields.get(i, "") for i in range(56))

    first, second = datetime(2008, 2, 1), datetime(2008, 3, 1)
    folder = _table(spark, tmp_path, "ontime_lines", [
        ("b.csv", 1, first, line("1", "5.00")), ("b.csv", 2, first, line("1", "6.00")), ("b.csv", 3, first, line("2", "0.00", "")),
        ("b.csv", 4, first, "cut,short"), ("b.csv", 5, first, line("3", "NA")),
        ("a.csv", 1, second, line("1", "6")), ("a.csv", 2, second, line("2", "1.00", "")), ("a.csv", 3, second, line("4", "1.00")),
        ("c.csv", 1, second, ""),
    ], "file_name string, line_no long, delivered_at timestamp_ntz, line string")
    table, bad = str(tmp_path / "table"), str(tmp_path / "bad")
    assert _rows(audits.audited_flight_load(spark, folder, table, bad)) == [
        ("a.csv", 3, 0, 0, 1, 1, 1), ("b.csv", 5, 2, 1, 2, 0, 0), ("c.csv", 1, 1, 0, 0, 0, 0)]
    assert sorted((r.flight_num, r.arr_delay_minutes) for r in spark.read.parquet(table).collect()) == [("1", 6.0), ("2", 1.0), ("4", 1.0)]
    assert sorted((r.file_name, r.line_no, r.reason) for r in spark.read.parquet(bad).collect()) == [
        ("b.csv", 4, "field_count"), ("b.csv", 5, "missing_field"), ("c.csv", 1, "empty")]


def test_words_that_set_a_file_apart(spark, tmp_path):
    folder = _table(spark, tmp_path, "corpus_lines", [("a", 1, "the wing the wing"), ("b", 1, "the tail"), ("c", 1, " ")],
                    "file_name string, line_no long, line string")
    assert _rows(text.distinctive_words(spark, folder)) == [
        ("a", 1, "wing", 2, 1, 2.197225), ("a", 2, "the", 2, 2, 0.81093), ("b", 1, "tail", 1, 1, 1.098612), ("b", 2, "the", 1, 2, 0.405465)]
