"""The keyed flight table: one row per ``carrier$date$flight_num$origin`` row key.

Loads are full refreshes (drop and recreate, partitioned by year) where the last written record of
each key wins; the table's write log (``flight_cells``) can be replayed to its current state, to
its state at any moment, or diffed between two moments; new records can be merged into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import nonzero, row_key
from tarmac.operators.cells import CELLS, carrier_of, cell_history, cell_state, changes_between, key_parts
from tarmac.operators.latest import latest_by_key
from tarmac.operators.monthly import monthly_ceiling_report
from tarmac.plans.ingest import FLIGHT_CSV_FIELDS_SQL
from tarmac.plans.monthly import write_report
from tarmac.session import run_output, scratch_path, warehouse_table
from tarmac.sources.sinks import replace_table
from tarmac.sources.flight_csv import flight_records
from tarmac.sources.tables import FLIGHT_CELLS, ONTIME, ONTIME_LINES, read_table

FLIGHT_KEY = ["carrier", "flight_date", "flight_num", "origin"]
LOAD_REQUIRED = FLIGHT_KEY + ["month", "cancelled", "diverted", "arr_delay_minutes"]
TABLE_COLUMNS = ["row_key", "carrier", "flight_date", "flight_num", "origin", "year", "month",
                 "cancelled", "diverted", "arr_delay_minutes"]


# --- full-refresh loads -----------------------------------------------------------------------

LOAD_FLIGHT_TABLE_SQL = FLIGHT_CSV_FIELDS_SQL + """
SELECT carrier || '$' || strftime(flight_date, '%Y-%m-%d') || '$' || flight_num || '$' || origin AS row_key,
       carrier, flight_date, flight_num, origin, year, month, cancelled, diverted, arr_delay_minutes
FROM v
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  AND month IS NOT NULL AND cancelled IS NOT NULL AND diverted IS NOT NULL AND arr_delay_minutes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
"""


def load_flight_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw CSV lines into the keyed table (every run replaces it). Lines missing any of the
    key, month, flags or delay are skipped (year may be missing); lines sharing a row key collapse
    to the last written one: greatest ``delivered_at``, then ``file_name``, then ``line_no``."""
    flights = flight_records(read_table(spark, data_dir, ONTIME_LINES)).dropna(subset=LOAD_REQUIRED)
    keyed = flights.withColumn("row_key", row_key())
    latest = latest_by_key(keyed.select("row_key", "delivered_at", "file_name", "line_no",
                                        *TABLE_COLUMNS[1:]),
                           ["row_key"], ["delivered_at", "file_name", "line_no"])
    table = latest.select(*TABLE_COLUMNS)
    return replace_table(table, target or warehouse_table(spark, "flight_table"), partition_by=["year"])


ONTIME_LOAD_FLIGHT_TABLE_SQL = """
SELECT carrier || '$' || strftime(flight_date, '%Y-%m-%d') || '$' || flight_num || '$' || origin AS row_key,
       carrier, flight_date, flight_num, origin, year, month,
       cancelled <> 0 AS cancelled, diverted <> 0 AS diverted, arr_delay_minutes, ingest_seq
FROM ontime
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
  AND month IS NOT NULL AND cancelled IS NOT NULL AND diverted IS NOT NULL AND arr_delay_minutes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ingest_seq DESC) = 1
"""


def ontime_load_flight_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Full-refresh load of the typed records into the keyed table, the greatest ``ingest_seq`` of
    each row key winning; cancelled and diverted flights stay."""
    src = read_table(spark, data_dir, ONTIME).select(
        "ingest_seq", "year", "month", *FLIGHT_KEY, "cancelled", "diverted", "arr_delay_minutes")
    keyed = src.dropna(subset=LOAD_REQUIRED).withColumn("row_key", row_key())
    latest = latest_by_key(keyed, ["row_key"], ["ingest_seq"])
    table = latest.select(*TABLE_COLUMNS[:7], nonzero("cancelled").alias("cancelled"),
                          nonzero("diverted").alias("diverted"), "arr_delay_minutes", "ingest_seq")
    return replace_table(table, target or warehouse_table(spark, "ontime_flight_table"), partition_by=["year"])


ONTIME_LATEST_BY_KEY_SQL = """
SELECT ingest_seq, carrier, flight_date, flight_num, origin, dest, month, year, dep_time, arr_time,
       arr_delay_minutes, cancelled, diverted, loaded_at
FROM ontime
WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1
"""

LATEST_COLUMNS = ["ingest_seq", "carrier", "flight_date", "flight_num", "origin", "dest", "month", "year",
                  "dep_time", "arr_time", "arr_delay_minutes", "cancelled", "diverted", "loaded_at"]


def ontime_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered record of each flight key (re-sent copies and superseded versions
    dropped); the kept row's columns are carried through unchanged."""
    src = read_table(spark, data_dir, ONTIME)
    return latest_by_key(src, FLIGHT_KEY, ["ingest_seq"]).select(*LATEST_COLUMNS)


# --- the write log ----------------------------------------------------------------------------

def _latest_cell_sql(cell: str, cond: str = "TRUE") -> str:
    return f"arg_max({cell}, written_at) FILTER (WHERE {cell} IS NOT NULL AND {cond}) AS {cell}"


FLIGHT_TABLE_CURRENT_SQL = """
SELECT row_key, split_part(row_key, '$', 1) AS carrier, split_part(row_key, '$', 2) AS flight_date,
       split_part(row_key, '$', 3) AS flight_num, split_part(row_key, '$', 4) AS origin,
       """ + ",\n       ".join(_latest_cell_sql(c) for c in CELLS) + """,
       max(written_at) AS last_written_at
FROM flight_cells GROUP BY row_key
"""


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every cell, per row key, with the key's components."""
    state = cell_state(read_table(spark, data_dir, FLIGHT_CELLS))
    return state.select("row_key", *key_parts(), *CELLS, "last_written_at")


def flight_table_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current state of the keyed table from its log of writes."""
    return current_table(spark, data_dir)


_SCAN_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("carrier", T.StringType()),
    T.StructField("month", T.StringType()), T.StructField("delay", T.StringType()),
    T.StructField("cancelled", T.StringType()), T.StructField("diverted", T.StringType()),
    T.StructField("is_cancelled", T.BooleanType()), T.StructField("is_diverted", T.BooleanType()),
    T.StructField("year", T.StringType()),
])


def materialize_current(spark: SparkSession, data_dir: str, target: str | None = None) -> str:
    """Write the current state as a table partitioned by year, with parsed flag columns beside the
    text cells so that scans can filter on them in the Parquet reader. Returns its path (a fresh
    folder under the checkpoint root unless ``target`` is given)."""
    path = target or scratch_path(spark, "flight_table_current")
    cur = current_table(spark, data_dir).select(
        "row_key", "carrier", "month", "delay", "cancelled", "diverted",
        nonzero(F.col("cancelled").try_cast("double")).alias("is_cancelled"),
        nonzero(F.col("diverted").try_cast("double")).alias("is_diverted"), "year")
    replace_table(cur, path, partition_by=["year"])
    return path


def scan_current(spark: SparkSession, path: str, year: str = "2008") -> DataFrame:
    """Equality scan of the materialized table: ``year`` prunes partitions; both flag tests are
    pushed into the Parquet reader."""
    return (spark.read.schema(_SCAN_SCHEMA).parquet(path)
            .where((F.col("year") == year) & (F.col("is_cancelled") == F.lit(False))
                   & (F.col("is_diverted") == F.lit(False))))


FLIGHT_TABLE_SCAN_SQL = """
WITH cur AS (
  SELECT row_key, """ + ", ".join(_latest_cell_sql(c) for c in CELLS) + """
  FROM flight_cells GROUP BY row_key)
SELECT row_key, split_part(row_key, '$', 1) AS carrier, year, month, delay
FROM cur
WHERE year = '2008' AND TRY_CAST(cancelled AS DOUBLE) = 0 AND TRY_CAST(diverted AS DOUBLE) = 0
"""


def flight_table_scan(spark: SparkSession, data_dir: str, year: str = "2008") -> DataFrame:
    """Current rows of the keyed table for ``year`` whose flags both parse to zero."""
    path = materialize_current(spark, data_dir)
    return scan_current(spark, path, year).select("row_key", "carrier", "year", "month", "delay")


MONTHLY_CARRIER_DELAY_FROM_TABLE_SQL = """
WITH cur AS (
  SELECT row_key, """ + ", ".join(_latest_cell_sql(c) for c in CELLS) + """
  FROM flight_cells GROUP BY row_key),
src AS (
  SELECT split_part(row_key, '$', 1) AS carrier, TRY_CAST(month AS INTEGER) AS month,
         TRY_CAST(delay AS DOUBLE) AS arr_delay_minutes
  FROM cur
  WHERE year = '2008' AND TRY_CAST(cancelled AS DOUBLE) = 0 AND TRY_CAST(diverted AS DOUBLE) = 0
    AND TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12 AND TRY_CAST(delay AS DOUBLE) IS NOT NULL)
SELECT carrier, """ + ",\n  ".join(
    f"coalesce(CAST(ceil(avg(CASE WHEN month = {m} THEN arr_delay_minutes END)) AS BIGINT), 0) AS m{m:02d}"
    for m in range(1, 13)) + """,
  carrier || ', ' || """ + " || ', ' || ".join(
    f"printf('({m},%2d)', coalesce(CAST(ceil(avg(CASE WHEN month = {m} THEN arr_delay_minutes END)) AS BIGINT), 0))"
    for m in range(1, 13)) + """ AS report_line
FROM src GROUP BY carrier
"""


def monthly_carrier_delay_from_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The 2008 monthly report from the keyed table's current values: scan with the year and flag
    filters at the scan, one count per row key, carrier from the row key; report lines are written
    as text and returned as read back."""
    path = materialize_current(spark, data_dir)
    rows = scan_current(spark, path).select(
        carrier_of().alias("carrier"),
        F.col("month").try_cast("int").alias("month"),
        F.col("delay").try_cast("double").alias("arr_delay_minutes"),
    ).where(F.col("month").between(1, 12) & F.col("arr_delay_minutes").isNotNull())
    report = monthly_ceiling_report(rows)
    return write_report(spark, report, output or run_output(spark, "monthly_carrier_delay_from_table"))


FLIGHT_TABLE_AS_OF_SQL = """
SELECT row_key, """ + ", ".join(_latest_cell_sql(c) for c in CELLS) + """
FROM flight_cells WHERE written_at <= TIMESTAMP '2008-07-01 00:00:00' GROUP BY row_key
"""


def flight_table_as_of(spark: SparkSession, data_dir: str, as_of: str = "2008-07-01 00:00:00") -> DataFrame:
    """The keyed table as it stood at ``as_of``: only writes at or before it count."""
    state = cell_state(read_table(spark, data_dir, FLIGHT_CELLS), as_of=as_of)
    return state.select("row_key", *CELLS)


FLIGHT_TABLE_CHANGES_BETWEEN_SQL = """
WITH s AS (
  SELECT row_key,
    """ + ",\n    ".join(
    _latest_cell_sql(c, "written_at <= TIMESTAMP '2008-01-01 00:00:00'").replace(f" AS {c}", f" AS {c}_old")
    for c in CELLS) + """,
    """ + ",\n    ".join(
    _latest_cell_sql(c, "written_at <= TIMESTAMP '2009-01-01 00:00:00'").replace(f" AS {c}", f" AS {c}_new")
    for c in CELLS) + """
  FROM flight_cells GROUP BY row_key),
u AS (""" + "\n  UNION ALL ".join(
    f"SELECT row_key, '{c}' AS cell, {c}_old AS old_value, {c}_new AS new_value FROM s" for c in CELLS) + """)
SELECT * FROM u WHERE old_value IS DISTINCT FROM new_value
"""


def flight_table_changes_between(spark: SparkSession, data_dir: str, t1: str = "2008-01-01 00:00:00",
                                 t2: str = "2009-01-01 00:00:00") -> DataFrame:
    """Cells whose value at ``t1`` differs from their value at ``t2``."""
    return changes_between(read_table(spark, data_dir, FLIGHT_CELLS), t1, t2)


FLIGHT_CELL_HISTORY_SQL = """
WITH w AS (""" + "\n  UNION ALL ".join(
    f"SELECT row_key, '{c}' AS cell, {c} AS value, written_at FROM flight_cells WHERE {c} IS NOT NULL" for c in CELLS) + """),
changes AS (
  SELECT * FROM w QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY row_key, cell ORDER BY written_at))
SELECT row_key, cell, value, written_at AS valid_from, lead(written_at) OVER (PARTITION BY row_key, cell ORDER BY written_at) AS valid_to
FROM changes
"""


def flight_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that a cell of the keyed table has had, with the period in which it held. The periods that
    contain a moment give the table as it stood then."""
    return cell_history(read_table(spark, data_dir, FLIGHT_CELLS))


# --- merging new records ----------------------------------------------------------------------

UPSERT_FLIGHT_TABLE_SQL = """
WITH w AS (
  SELECT row_key, year, month, cancelled, diverted, delay, 0 AS pri, written_at, NULL::BIGINT AS seq
  FROM flight_cells
  UNION ALL
  SELECT carrier || '$' || strftime(flight_date, '%Y-%m-%d') || '$' || flight_num || '$' || origin,
         CAST(year AS VARCHAR), CAST(month AS VARCHAR), printf('%.2f', cancelled), printf('%.2f', diverted),
         printf('%.2f', arr_delay_minutes), 1, NULL, ingest_seq
  FROM ontime
  WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND flight_num IS NOT NULL AND origin IS NOT NULL
    AND month IS NOT NULL AND cancelled IS NOT NULL AND diverted IS NOT NULL AND arr_delay_minutes IS NOT NULL)
SELECT row_key, """ + ", ".join(
    f"arg_max({c}, (pri, written_at, seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in CELLS) + """
FROM w GROUP BY row_key
"""


def merge_writes(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Merge typed records into the table's write log: per row key and cell the latest write that
    set it wins, new records counting as later than every existing write and applying in
    ``ingest_seq`` order. One aggregation over both inputs; idempotent for repeated records."""
    new = records.dropna(subset=LOAD_REQUIRED).select(
        row_key().alias("row_key"),
        F.col("year").cast("string").alias("year"),
        F.col("month").cast("string").alias("month"),
        F.format_string("%.2f", F.col("cancelled")).alias("cancelled"),
        F.format_string("%.2f", F.col("diverted")).alias("diverted"),
        F.format_string("%.2f", F.col("arr_delay_minutes")).alias("delay"),
        F.struct(F.lit(1).alias("pri"), F.lit(None).cast("timestamp_ntz").alias("ts"),
                 F.col("ingest_seq").alias("seq")).alias("_order"))
    old = existing.select(
        "row_key", *CELLS,
        F.struct(F.lit(0).alias("pri"), F.col("written_at").alias("ts"),
                 F.lit(None).cast("bigint").alias("seq")).alias("_order"))
    both = old.unionByName(new)
    return both.groupBy("row_key").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in CELLS])


def upsert_flight_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the typed records into the keyed table and write the result as a new table (the
    inputs are never overwritten, so a rerun with the same records gives the same table)."""
    merged = merge_writes(read_table(spark, data_dir, FLIGHT_CELLS), read_table(spark, data_dir, ONTIME))
    return replace_table(merged, target or warehouse_table(spark, "flight_table_merged"))
