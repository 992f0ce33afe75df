"""CSV line parsing against Python's csv module on hand-built lines (all made up for the test)."""

from __future__ import annotations

import csv
import datetime as dt

from tarmac.sources.flight_csv import N_FIELDS, parse_fields, parse_flight_lines, quarantine_lines


def _line(values: dict[int, str], quote_text: bool = False) -> str:
    fields = [""] * N_FIELDS
    fields[12] = "Somewhere City, ST"
    for i, v in values.items():
        fields[i] = v
    out = []
    for i, f in enumerate(fields):
        if i == 12 or (quote_text and f and not f.replace(".", "").isdigit()):
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


BASE = {0: "2008", 2: "6", 5: "2008-06-01", 6: "AA", 10: "12", 11: "ORD", 17: "DEN", 24: "0607",
        35: "0815", 37: "12.00", 41: "0.00", 43: "0.00"}

LINES = [
    _line(BASE),
    _line(BASE, quote_text=True),
    _line({**BASE, 5: "2008-6-1"}),
    _line({**BASE, 5: "2008-02-30"}),
    _line({**BASE, 37: "NA", 41: "1.00"}),
    _line({**BASE, 6: '""'}),
    _line({**BASE, 2: "13"}),
    _line({**BASE, 0: "Year"}),
    _line(BASE)[:40],
    _line(BASE) + ",extra",
    "",
    "   ",
    _line({**BASE, 0: "2008", 11: 'OR"D'}),
]


def _python_fields(line: str):
    if line.strip(" \t\r") == "":
        return "empty", None
    row = next(csv.reader([line]))
    if len(row) != N_FIELDS:
        return "field_count", None
    try:
        int(row[0])
    except ValueError:
        return "bad_year", row
    return None, row


def test_reasons_match_python_csv(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string")
    got = {r.line_no: r._reason for r in parse_fields(df).select("line_no", "_reason").collect()}
    want = {i: _python_fields(line)[0] for i, line in enumerate(LINES)}
    assert got == want


def test_typed_values(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in parse_flight_lines(df).collect()}
    assert set(rows) == {0, 1, 2, 3, 4, 5, 6, 12}
    r0 = rows[0]
    assert (r0.year, r0.month, r0.flight_date, r0.carrier, r0.flight_num) == (2008, 6, dt.date(2008, 6, 1), "AA", "12")
    assert (r0.dep_time, r0.arr_time, r0.arr_delay_minutes, r0.cancelled, r0.diverted) == (607, 815, 12.0, False, False)
    assert rows[1].asDict() == {**r0.asDict(), "line_no": 1}
    assert rows[2].flight_date == dt.date(2008, 6, 1)
    assert rows[3].flight_date is None
    assert rows[4].arr_delay_minutes is None and rows[4].cancelled is True
    assert rows[5].carrier is None
    assert rows[6].month is None
    assert rows[12].origin == 'OR"D'


def test_quarantine_keeps_line(spark):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(LINES)], "file_name string, line_no long, line string")
    q = {r.line_no: (r.reason, r.line) for r in quarantine_lines(df).collect()}
    assert q == {7: ("bad_year", LINES[7]), 8: ("field_count", LINES[8]), 9: ("field_count", LINES[9]),
                 10: ("empty", ""), 11: ("empty", "   ")}


def test_a_quote_that_is_never_closed_is_set_aside(spark):
    """Also in the last field, where the number of fields is right."""
    whole = _line(BASE)
    ends = ["", '"abc"', '"a ""b"""', 'a"b', '"abc', '"', '"a ""b"" ', '"abc,']
    df = spark.createDataFrame([(i, whole + end) for i, end in enumerate(ends)], "line_no long, line string")
    assert [r._reason for r in parse_fields(df).orderBy("line_no").collect()] == [None] * 4 + ["field_count"] * 4


def test_lines_wider_than_the_parser_takes(spark):
    long_field = _line({**BASE, 12: "a, " * 30_000})
    df = spark.createDataFrame([(0, "2008" + "," * 30_000), (1, long_field)], "line_no long, line string")
    assert [r._reason for r in parse_fields(df).orderBy("line_no").collect()] == ["field_count", None]
