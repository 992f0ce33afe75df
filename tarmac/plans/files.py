"""The jobs over raw input files, input path in and output path out: text files for the word
counts and headerless 56-field flight CSV files for the flight jobs. They compose the same
operators as the table-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import BLANK_SPLIT, WHITESPACE_SPLIT, row_key
from tarmac.operators.connections import overall_mean
from tarmac.operators.latest import latest_by_key
from tarmac.operators.monthly import monthly_ceiling_report
from tarmac.plans.flight_table import LOAD_REQUIRED, TABLE_COLUMNS
from tarmac.plans.monthly import report_rows, write_report
from tarmac.plans.text import write_by_initial, initial_word_counts, read_word_counts, word_counts
from tarmac.plans.two_leg import lenient_mean, qualifying, two_leg_totals
from tarmac.sources.flight_csv import read_flights
from tarmac.sources.sinks import replace_table, write_lines, write_result
from tarmac.sources.text import read_lines


def word_count_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Token counts of text files, written as ``word<TAB>count`` lines."""
    write_lines(word_counts(read_lines(spark, input_path)), output, ["word", "count"])
    return read_word_counts(spark, output)


def word_count_by_initial_files(spark: SparkSession, input_path: str, output: str,
                                blanks_only: bool = False) -> DataFrame:
    """m-q token counts of text files, one sorted output folder per initial."""
    pattern = BLANK_SPLIT if blanks_only else WHITESPACE_SPLIT
    return write_by_initial(spark, initial_word_counts(read_lines(spark, input_path), pattern), output)


def two_leg_avg_delay_files(spark: SparkSession, input_path: str, output: str, lenient: bool = False,
                            on_malformed: str = "fail") -> DataFrame:
    """Two-leg ORD -> X -> JFK mean delay (and count) of flight CSV files, written as text."""
    flights = read_flights(spark, input_path, on_malformed)
    if lenient:
        result = lenient_mean(two_leg_totals(qualifying(flights, strict=False), rounded=False))
    else:
        result = overall_mean(two_leg_totals(qualifying(flights)))
    return write_result(result, output)


def monthly_carrier_delay_files(spark: SparkSession, input_path: str, output: str, year: int = 2008,
                                on_malformed: str = "fail") -> DataFrame:
    """The monthly carrier delay report of flight CSV files, one text line per carrier."""
    report = monthly_ceiling_report(report_rows(read_flights(spark, input_path, on_malformed), year))
    return write_report(spark, report, output)


def load_flight_table_files(spark: SparkSession, input_path: str, target: str,
                            on_malformed: str = "fail") -> DataFrame:
    """Full-refresh load of flight CSV files into the keyed table at ``target`` (partitioned by
    year); a later-modified file wins for a repeated row key, then the later line."""
    flights = read_flights(spark, input_path, on_malformed).dropna(subset=LOAD_REQUIRED)
    keyed = flights.withColumn("row_key", row_key())
    latest = latest_by_key(keyed.select("row_key", "delivered_at", "file_name", "line_no", *TABLE_COLUMNS[1:]),
                           ["row_key"], ["delivered_at", "file_name", "line_no"])
    return replace_table(latest.select(*TABLE_COLUMNS), target, partition_by=["year"])


def monthly_carrier_delay_from_table_path(spark: SparkSession, table: str, output: str,
                                          year: int = 2008) -> DataFrame:
    """The monthly report from a keyed table written by :func:`load_flight_table_files`: the
    scan filters on year (partition pruning) and both flags (pushed into the reader)."""
    rows = (spark.read.parquet(table)
            .where((F.col("year") == year) & (F.col("cancelled") == F.lit(False))
                   & (F.col("diverted") == F.lit(False))))
    return write_report(spark, monthly_ceiling_report(report_rows(rows, year)), output)
