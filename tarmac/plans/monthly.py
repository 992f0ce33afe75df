"""Monthly carrier delay reports: the 2008 report with rounded-up monthly means, from the typed
records, from the raw CSV lines, and from the latest version of each flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.filters import completed, require, valid_month
from tarmac.operators.latest import latest_by_key
from tarmac.operators.monthly import monthly_ceiling_report, parse_report_lines
from tarmac.plans.ingest import FLIGHT_CSV_FIELDS_SQL
from tarmac.session import run_output
from tarmac.sources.flight_csv import parse_fields, typed_flight_columns
from tarmac.sources.sinks import write_lines
from tarmac.sources.tables import ONTIME, ONTIME_LINES, read_table

REPORT_YEAR = 2008
FLIGHT_KEY = ["carrier", "flight_date", "flight_num", "origin"]


def _report_sql(source: str, flag_test: str) -> str:
    cells = ",\n  ".join(
        f"coalesce(CAST(ceil(avg(CASE WHEN month = {m} THEN arr_delay_minutes END)) AS BIGINT), 0) AS m{m:02d}"
        for m in range(1, 13))
    line = " || ', ' || ".join(
        f"printf('({m},%2d)', coalesce(CAST(ceil(avg(CASE WHEN month = {m} THEN arr_delay_minutes END)) AS BIGINT), 0))"
        for m in range(1, 13))
    return f"""
{source}
SELECT carrier,
  {cells},
  carrier || ', ' || {line} AS report_line
FROM src
WHERE year = 2008 AND month BETWEEN 1 AND 12 AND carrier IS NOT NULL AND arr_delay_minutes IS NOT NULL
  AND {flag_test}
GROUP BY carrier
"""


ONTIME_MONTHLY_CARRIER_DELAY_SQL = _report_sql("WITH src AS (SELECT * FROM ontime)",
                                               "cancelled = 0 AND diverted = 0")


def report_rows(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rows that enter the report: the year, a month 1-12, a carrier and a delay, not cancelled
    or diverted. Year and month come from their own fields, never from the date."""
    return (flights.where(F.col("year") == year).transform(valid_month)
            .transform(require, ["carrier", "arr_delay_minutes"]).transform(completed))


def ontime_monthly_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the rounded-up mean arrival delay of each month of 2008 and the report line."""
    src = read_table(spark, data_dir, ONTIME).select(
        "year", "month", "carrier", "arr_delay_minutes", "cancelled", "diverted")
    return monthly_ceiling_report(report_rows(src))


ONTIME_MONTHLY_CARRIER_DELAY_LATEST_SQL = _report_sql(
    """WITH src AS (
  SELECT * FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
    AND month IS NOT NULL AND cancelled IS NOT NULL AND diverted IS NOT NULL
    AND arr_delay_minutes IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin
                             ORDER BY ingest_seq DESC) = 1)""",
    "cancelled = 0 AND diverted = 0")


def ontime_monthly_carrier_delay_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2008 report after reducing the records to the latest version of each flight key (the
    status filter comes after the reduction, so a later cancelled version removes the flight)."""
    src = read_table(spark, data_dir, ONTIME).select(
        "ingest_seq", *FLIGHT_KEY, "year", "month", "arr_delay_minutes", "cancelled", "diverted")
    kept = src.transform(require, FLIGHT_KEY + ["month", "cancelled", "diverted", "arr_delay_minutes"])
    latest = latest_by_key(kept, FLIGHT_KEY, ["ingest_seq"])
    return monthly_ceiling_report(report_rows(latest))


MONTHLY_CARRIER_DELAY_SQL = _report_sql(
    FLIGHT_CSV_FIELDS_SQL + ", src AS (SELECT * FROM v)", "cancelled_num = 0 AND diverted_num = 0")


def write_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write one report line per carrier as text and return the report parsed back from it."""
    write_lines(report, path, ["report_line"])
    return parse_report_lines(spark.read.text(path))


def monthly_carrier_delay(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The 2008 report from the raw CSV lines (56-field lines only; every line counts, repeats
    too), written as text lines and returned as read back."""
    parsed = parse_fields(read_table(spark, data_dir, ONTIME_LINES))
    flights = parsed.where(F.col("_reason").isNull()).select(*typed_flight_columns())
    report = monthly_ceiling_report(report_rows(flights))
    return write_report(spark, report, output or run_output(spark, "monthly_carrier_delay"))
