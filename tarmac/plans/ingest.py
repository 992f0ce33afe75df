"""Ingest of delivered flight CSV lines: typed records, quarantined lines and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import warehouse_table
from tarmac.sources.flight_csv import parse_flight_lines, quarantine_lines
from tarmac.sources.sinks import replace_table
from tarmac.sources.tables import ONTIME_LINES, read_table

INGEST_COLUMNS = [
    "file_name", "line_no", "year", "month", "flight_date", "carrier", "flight_num", "origin", "dest",
    "dep_time", "arr_time", "arr_delay_minutes", "cancelled", "diverted",
]

# The 56 CSV fields of every delivered line, in SQL: a line is split only when it is a full sequence
# of plain or double-quoted fields; quoted fields lose their quotes and empty fields become null.
FLIGHT_CSV_FIELDS_SQL = """
WITH p AS (
  SELECT file_name, line_no, delivered_at, line,
         trim(line) = '' AS is_empty,
         regexp_full_match(line || ',', '(("(?:[^"]|"")*"|[^,"]*),)*') AS is_csv,
         list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM ontime_lines),
c AS (
  SELECT *, CASE WHEN is_empty THEN 'empty'
                 WHEN NOT is_csv OR len(f) <> 56 THEN 'field_count'
                 WHEN TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_year' END AS reason
  FROM p),
v AS (
  SELECT file_name, line_no, delivered_at, reason,
         TRY_CAST(f[1] AS INTEGER) AS year,
         CASE WHEN TRY_CAST(f[3] AS INTEGER) BETWEEN 1 AND 12 THEN TRY_CAST(f[3] AS INTEGER) END AS month,
         try_strptime(f[6], '%Y-%-m-%-d')::DATE AS flight_date,
         f[7] AS carrier, f[11] AS flight_num, f[12] AS origin, f[18] AS dest,
         TRY_CAST(f[25] AS INTEGER) AS dep_time, TRY_CAST(f[36] AS INTEGER) AS arr_time,
         TRY_CAST(f[38] AS DOUBLE) AS arr_delay_minutes,
         TRY_CAST(f[42] AS DOUBLE) AS cancelled_num, TRY_CAST(f[44] AS DOUBLE) AS diverted_num,
         TRY_CAST(f[42] AS DOUBLE) <> 0 AS cancelled, TRY_CAST(f[44] AS DOUBLE) <> 0 AS diverted
  FROM c WHERE reason IS NULL OR reason = 'bad_year')
"""

INGEST_FLIGHT_CSV_SQL = FLIGHT_CSV_FIELDS_SQL + """
SELECT file_name, line_no, year, month, flight_date, carrier, flight_num, origin, dest,
       dep_time, arr_time, arr_delay_minutes, cancelled, diverted
FROM v WHERE reason IS NULL
"""

FLIGHT_CSV_QUARANTINE_SQL = FLIGHT_CSV_FIELDS_SQL.split("v AS (")[0].rstrip().rstrip(",") + """
SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
"""


def ingest_flight_csv(spark: SparkSession, data_dir: str, output: str | None = None,
                      quarantine_output: str | None = None) -> DataFrame:
    """Parse the delivered lines into typed records (duplicates kept), write them as a table
    partitioned by year and the malformed lines to a quarantine table; both are replaced on every
    run. Returns the written records read back."""
    lines = read_table(spark, data_dir, ONTIME_LINES)
    records = parse_flight_lines(lines)
    replace_table(quarantine_lines(lines), quarantine_output or warehouse_table(spark, "flight_csv_quarantine"))
    return replace_table(records, output or warehouse_table(spark, "flight_records"), partition_by=["year"]).select(
        *INGEST_COLUMNS)


def flight_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines that cannot be ingested, with the reason: ``empty``, ``field_count``
    (not exactly 56 fields, an unclosed quote included) or ``bad_year`` (as on a header line)."""
    return quarantine_lines(read_table(spark, data_dir, ONTIME_LINES))


CSV_RESENT_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(delivered_at) AS delivered_at, count(*) AS n_lines,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM ontime_lines GROUP BY file_name),
ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY n_lines, content
                                         ORDER BY delivered_at, file_name) AS original
  FROM files)
SELECT file_name, original, n_lines FROM ranked WHERE file_name <> original
"""


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose lines repeat an earlier delivered file line for line.

    Each file gets an order-independent fingerprint (line count plus two sums of 64-bit hashes of
    ``(line_no, line)``), so no file's lines are ever gathered in one place. Files sharing a
    fingerprint are candidates; each candidate is then checked line by line against the group's
    first delivery with an equi-join on ``line_no``, which makes the answer exact.
    """
    lines = read_table(spark, data_dir, ONTIME_LINES).select("file_name", "line_no", "line", "delivered_at")
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("fingerprint"))
    files = lines.groupBy("file_name").agg(
        F.min("delivered_at").alias("delivered_at"), F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"), F.sum(h2.cast("decimal(38,0)")).alias("h2"))
    w = Window.partitionBy("n_lines", "h1", "h2").orderBy("delivered_at", "file_name")
    cand = (files.withColumn("original", F.first("file_name").over(w))
            .where(F.col("file_name") != F.col("original"))
            .select("file_name", "original", "n_lines"))
    mine = lines.select("file_name", "line_no", F.col("line").alias("l1"))
    theirs = lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("l2"))
    matched = (cand.join(mine, "file_name").join(theirs, ["original", "line_no"])
               .where(F.col("l1") == F.col("l2"))
               .groupBy("file_name", "original", "n_lines").agg(F.count(F.lit(1)).alias("same")))
    return matched.where(F.col("same") == F.col("n_lines")).select("file_name", "original", "n_lines")
