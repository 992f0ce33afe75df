"""Parsing of delivered flight CSV lines (56 comma-separated fields, optional double quotes).

The lines arrive as rows of a table (``file_name, line_no, delivered_at, line``) or as plain text
files. Each line is parsed once with Spark's CSV parser (``from_csv``) against a 56-string-field
schema; a line whose field count differs is caught by the parser's corrupt-record column. Only the
twelve fields the flight jobs use are typed; casting is ``try_cast`` so a bad value becomes null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_FIELDS = 56
_CORRUPT = "_malformed"

# Field positions of the on-time layout used by the jobs.
YEAR, MONTH, FLIGHT_DATE, CARRIER, FLIGHT_NUM, ORIGIN, DEST = 0, 2, 5, 6, 10, 11, 17
DEP_TIME, ARR_TIME, ARR_DELAY_MINUTES, CANCELLED, DIVERTED = 24, 35, 37, 41, 43

_RAW_SCHEMA = T.StructType(
    [T.StructField(f"f{i}", T.StringType()) for i in range(N_FIELDS)]
    + [T.StructField(_CORRUPT, T.StringType())]
)
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "quote": '"',
    "escape": '"',
}

TYPED_COLUMNS = [
    "year", "month", "flight_date", "carrier", "flight_num", "origin", "dest",
    "dep_time", "arr_time", "arr_delay_minutes", "cancelled", "diverted",
]


def _text(raw: Column) -> Column:
    return F.nullif(raw, F.lit(""))


def _int(raw: Column) -> Column:
    return raw.try_cast("int")


def _double(raw: Column) -> Column:
    return raw.try_cast("double")


def _too_wide(line: Column) -> Column:
    """True for a very long line with more separators outside quotes than a record has. The parser stops
    the job at lines with more than 20,480 columns, so it isn't given these; shorter lines it rejects itself."""
    outside = F.regexp_replace(line, '"[^"]*("|$)', "")
    commas = F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit("")))
    return F.coalesce(F.when(F.length(line) > 20_000, commas >= N_FIELDS), F.lit(False))


#: Whole fields, then one whose quote is never closed.
_OPEN_QUOTE = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+"[^"]*+(?:""[^"]*+)*+$'


def _unclosed(line: Column) -> Column:
    """True for a line that ends inside quotes. The parser closes them itself, so a last field without its
    closing quote looks whole. Lines with paired quotes and an empty last field need no pattern."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return F.when((quotes % 2 == 1) | ~F.endswith(line, F.lit(",")), line.rlike(_OPEN_QUOTE)).otherwise(False)


def parse_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_f`` (the 56 raw fields) and ``_reason`` (null for a well-formed line, else
    ``empty``, ``field_count`` or ``bad_year``) to every input row."""
    parsed = F.from_csv(F.when(~_too_wide(F.col(line_col)), F.col(line_col)), _RAW_SCHEMA.simpleString(), _CSV_OPTIONS)
    # The parse result enters the plan through a generator, so later filters on typed fields are
    # not rewritten into repeated from_csv calls (each line is parsed exactly once).
    out = lines.select("*", F.explode(F.array(parsed)).alias("_f"))
    reason = (
        F.when(F.col(line_col).rlike("^[ \\t\\r]*$"), F.lit("empty"))
        .when(_too_wide(F.col(line_col)) | F.col("_f").getField(_CORRUPT).isNotNull() | _unclosed(F.col(line_col)), F.lit("field_count"))
        .when(F.col("_f").getField("f0").try_cast("int").isNull(), F.lit("bad_year"))
    )
    return out.withColumn("_reason", reason)


def typed_flight_columns(fields: str = "_f") -> list[Column]:
    """Typed columns of the fields the flight jobs use, named as in the ``ontime`` table."""
    def f(i: int) -> Column:
        return F.col(fields).getField(f"f{i}")

    month = _int(f(MONTH))
    return [
        _int(f(YEAR)).alias("year"),
        F.when(month.between(1, 12), month).alias("month"),
        F.try_to_date(_text(f(FLIGHT_DATE)), "yyyy-M-d").alias("flight_date"),
        _text(f(CARRIER)).alias("carrier"),
        _text(f(FLIGHT_NUM)).alias("flight_num"),
        _text(f(ORIGIN)).alias("origin"),
        _text(f(DEST)).alias("dest"),
        _int(f(DEP_TIME)).alias("dep_time"),
        _int(f(ARR_TIME)).alias("arr_time"),
        _double(f(ARR_DELAY_MINUTES)).alias("arr_delay_minutes"),
        (_double(f(CANCELLED)) != 0).alias("cancelled"),
        (_double(f(DIVERTED)) != 0).alias("diverted"),
    ]


def parse_flight_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                       line_col: str = "line") -> DataFrame:
    """Typed flights of the well-formed lines (56 fields and an integer year), duplicates kept."""
    parsed = parse_fields(lines, line_col)
    return parsed.where(F.col("_reason").isNull()).select(*keep, *typed_flight_columns())


def flight_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed flights of the lines that have exactly 56 fields, whether or not the year parses
    (``file_name``, ``line_no`` and ``delivered_at`` carried along)."""
    parsed = parse_fields(lines, line_col)
    ok = parsed.where(F.col("_reason").isNull() | (F.col("_reason") == "bad_year"))
    return ok.select("file_name", "line_no", "delivered_at", *typed_flight_columns())


def quarantine_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"),
                     line_col: str = "line") -> DataFrame:
    """The lines that cannot be ingested, with the reason, the line unchanged."""
    parsed = parse_fields(lines, line_col)
    return parsed.where(F.col("_reason").isNotNull()).select(
        *keep, F.col("_reason").alias("reason"), F.col(line_col).alias("line")
    )


def read_flight_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless flight CSV files read as text, one row per line: the file (``file_name``), a
    position that keeps each file's line order (``line_no``; increasing, not consecutive) and the
    line. ``delivered_at`` is the file's modification time, so a later delivery of a key wins."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        F.col("value").alias("line"),
    )


def read_flights(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Typed flights from headerless 56-field CSV files.

    ``on_malformed``: ``"fail"`` stops the job at the first line that is not empty and does not
    have exactly 56 fields with an integer year (the error names the line); ``"drop"`` skips such
    lines. Empty lines are always skipped; bad values inside a well-formed line become null."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    parsed = parse_fields(read_flight_text(spark, path))
    if on_malformed == "fail":
        bad = F.col("_reason").isNotNull() & (F.col("_reason") != "empty")
        parsed = parsed.withColumn("_check", F.when(bad, F.raise_error(
            F.concat(F.lit("malformed flight line ("), F.col("_reason"), F.lit("): "), F.col("line")))))
        parsed = parsed.where(F.col("_check").isNull())
    return parsed.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", "delivered_at", *typed_flight_columns())
