"""Audits of the flight data: what each delivered file changed, where the keyed table and the records
disagree, and which published figures were restated."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import row_key
from tarmac.operators.cells import CELLS, cell_state
from tarmac.operators.filters import completed
from tarmac.operators.latest import latest_by_key
from tarmac.plans.flight_table import FLIGHT_KEY, LOAD_REQUIRED, TABLE_COLUMNS
from tarmac.plans.ingest import FLIGHT_CSV_FIELDS_SQL
from tarmac.session import scratch_path, warehouse_table
from tarmac.sources.flight_csv import parse_fields, typed_flight_columns
from tarmac.sources.sinks import replace_table
from tarmac.sources.tables import FLIGHT_CELLS, ONTIME, ONTIME_LINES, read_table

_REQUIRED_SQL = " AND ".join(f"{c} IS NOT NULL" for c in LOAD_REQUIRED)
_VALUES = ["year", "month", "arr_delay_minutes", "cancelled", "diverted"]

AUDITED_FLIGHT_LOAD_SQL = FLIGHT_CSV_FIELDS_SQL + f""",
good AS (SELECT * FROM v WHERE {_REQUIRED_SQL}),
kept AS (
  SELECT *, {{'a': year, 'b': month, 'c': arr_delay_minutes, 'd': cancelled, 'e': diverted}} AS now FROM good
  QUALIFY row_number() OVER (PARTITION BY file_name, carrier, flight_date, flight_num, origin ORDER BY line_no DESC) = 1),
compared AS (
  SELECT *, row_number() OVER k AS delivery, lag(now) OVER k AS before FROM kept
  WINDOW k AS (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY delivered_at, file_name)),
per_file AS (
  SELECT file_name, count(*) AS n_kept, count(*) FILTER (WHERE delivery = 1) AS n_new,
         count(*) FILTER (WHERE delivery > 1 AND now IS DISTINCT FROM before) AS n_changed
  FROM compared GROUP BY file_name),
accepted AS (SELECT file_name, count(*) AS n FROM good GROUP BY file_name),
lines AS (SELECT file_name, count(*) AS n_lines FROM ontime_lines GROUP BY file_name)
SELECT file_name, n_lines, n_lines - coalesce(n, 0) AS n_rejected, coalesce(n - n_kept, 0) AS n_superseded,
       coalesce(n_new, 0) AS n_new, coalesce(n_changed, 0) AS n_changed, coalesce(n_kept - n_new - n_changed, 0) AS n_unchanged
FROM lines LEFT JOIN accepted USING (file_name) LEFT JOIN per_file USING (file_name)
"""


def audited_flight_load(spark: SparkSession, data_dir: str, target: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load all delivered files, in order of delivery, into the keyed table and the rejected lines into a
    quarantine table; report per file how many lines were rejected, superseded within the file, new,
    changed and unchanged. Lines are parsed once, into a staged table that all three results read."""
    parsed = parse_fields(read_table(spark, data_dir, ONTIME_LINES))
    typed = parsed.select("file_name", "line_no", "delivered_at", "line", "_reason", *typed_flight_columns())
    incomplete = F.when(F.greatest(*[F.col(c).isNull() for c in LOAD_REQUIRED]), F.lit("missing_field"))
    reason = F.when(F.col("_reason").isin("empty", "field_count"), F.col("_reason")).otherwise(incomplete)
    staged_path = scratch_path(spark, "audited-lines")
    typed = typed.withColumn("reason", reason).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).drop("_reason", "dest", "dep_time", "arr_time")
    typed.write.parquet(staged_path)
    staged = spark.read.schema(typed.schema).parquet(staged_path)

    replace_table(staged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"),
                  quarantine or warehouse_table(spark, "audited_load_quarantine"))
    good = staged.where(F.col("reason").isNull())
    per_file = latest_by_key(good.select("file_name", "line_no", "delivered_at", *FLIGHT_KEY, *_VALUES), ["file_name", *FLIGHT_KEY], ["line_no"])
    table = latest_by_key(good.withColumn("row_key", row_key()), ["row_key"], ["delivered_at", "file_name", "line_no"]).select(*TABLE_COLUMNS)
    replace_table(table, target or warehouse_table(spark, "audited_flight_table"), partition_by=["year"])

    deliveries = Window.partitionBy(*FLIGHT_KEY).orderBy("delivered_at", "file_name")
    before, now = F.col("before"), F.struct(*_VALUES)
    changes = per_file.withColumn("before", F.lag(now).over(deliveries)).groupBy("file_name").agg(
        F.count_if(before.isNull()).alias("n_new"), F.count_if(before.isNotNull() & ~before.eqNullSafe(now)).alias("n_changed"),
        F.count_if(before.isNotNull() & before.eqNullSafe(now)).alias("n_unchanged"))
    files = staged.groupBy("file_name").agg(F.count("*").alias("n_lines"), F.count("reason").alias("n_rejected"))
    counts = files.join(changes, "file_name", "left").na.fill(0, ["n_new", "n_changed", "n_unchanged"])
    superseded = F.col("n_lines") - F.col("n_rejected") - F.col("n_new") - F.col("n_changed") - F.col("n_unchanged")
    return counts.select("file_name", "n_lines", "n_rejected", superseded.alias("n_superseded"), "n_new", "n_changed", "n_unchanged")


FLIGHT_TABLE_RECONCILIATION_SQL = """
WITH t AS (
  SELECT row_key, TRUE AS there, """ + ", ".join(f"arg_max({c}, written_at) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in CELLS) + f"""
  FROM flight_cells GROUP BY row_key),
r AS (
  SELECT carrier || '$' || strftime(flight_date, '%Y-%m-%d') || '$' || flight_num || '$' || origin AS row_key, TRUE AS there,
         year, month, cancelled, diverted, arr_delay_minutes AS delay
  FROM ontime WHERE {_REQUIRED_SQL}
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ingest_seq DESC) = 1),
d AS (
  SELECT row_key, CASE WHEN t.there IS NULL THEN 'missing_in_table' WHEN r.there IS NULL THEN 'missing_in_records' ELSE 'different' END AS status,
         CASE WHEN t.there AND r.there THEN list_filter([""" + ", ".join(
    f"CASE WHEN NOT coalesce(TRY_CAST(t.{c} AS DOUBLE) = r.{c}, t.{c} IS NULL AND r.{c} IS NULL) THEN '{c}' END" for c in CELLS) + """],
                                                          lambda c: c IS NOT NULL) ELSE [] END AS cells
  FROM t FULL JOIN r USING (row_key))
SELECT * FROM d WHERE status <> 'different' OR len(cells) > 0
"""


def flight_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that only the keyed table or only the records have, and those whose cells differ. Cells
    compare as numbers; a text that is no number differs from everything."""
    table = cell_state(read_table(spark, data_dir, FLIGHT_CELLS)).select("row_key", F.struct(*CELLS).alias("t"))
    flights = read_table(spark, data_dir, ONTIME).dropna(subset=LOAD_REQUIRED).withColumn("row_key", row_key())
    records = latest_by_key(flights, ["row_key"], ["ingest_seq"]).select(
        "row_key", F.struct(*CELLS[:-1], F.col("arr_delay_minutes").alias("delay")).alias("r"))

    def differs(cell: str):
        written, recorded = F.col(f"t.{cell}"), F.col(f"r.{cell}")
        return ~F.coalesce(written.try_cast("double") == recorded, written.isNull() & recorded.isNull())

    status = (F.when(F.col("t").isNull(), F.lit("missing_in_table")).when(F.col("r").isNull(), F.lit("missing_in_records"))
              .otherwise(F.lit("different")))
    cells = F.array_compact(F.array(*[F.when(F.col("t").isNotNull() & F.col("r").isNotNull() & differs(c), F.lit(c)) for c in CELLS]))
    both = table.join(records, "row_key", "full").select("row_key", status.alias("status"), cells.alias("cells"))
    return both.where((F.col("status") != "different") | (F.size("cells") > 0))


MONTHLY_REPORT_RESTATEMENTS_SQL = f"""
WITH src AS (SELECT * FROM ontime WHERE {_REQUIRED_SQL}),
months AS (SELECT unnest(range(1, 13)) AS report),
first AS (
  SELECT report, src.* FROM months JOIN src ON loaded_at < make_date(2008, 1, 1) + to_months(CAST(report AS INTEGER)) + INTERVAL 60 DAY
  QUALIFY row_number() OVER (PARTITION BY report, carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1),
final AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY carrier, flight_date, flight_num, origin ORDER BY ingest_seq DESC) = 1),
kept AS (
  SELECT carrier, month, arr_delay_minutes AS first_minutes, NULL AS final_minutes FROM first
  WHERE month = report AND year = 2008 AND cancelled = 0 AND diverted = 0
  UNION ALL
  SELECT carrier, month, NULL, arr_delay_minutes FROM final
  WHERE month BETWEEN 1 AND 12 AND year = 2008 AND cancelled = 0 AND diverted = 0)
SELECT carrier, month, count(first_minutes) AS first_flights, count(final_minutes) AS final_flights,
       CAST(ceil(avg(first_minutes)) AS BIGINT) AS first_delay, CAST(ceil(avg(final_minutes)) AS BIGINT) AS final_delay,
       ceil(avg(first_minutes)) IS DISTINCT FROM ceil(avg(final_minutes)) AS restated
FROM kept GROUP BY carrier, month
"""


def monthly_report_restatements(spark: SparkSession, data_dir: str, publish_days: int = 60, year: int = 2008) -> DataFrame:
    """The monthly carrier delay report as first published, ``publish_days`` after each month, beside its
    final figures.

    ``unseen`` counts the year's reports that were published before a record was loaded. Only the latest
    record of each flight and such count matters, at most 13 of a flight; a record is in its month's first
    report if it was loaded by then and all later versions were not."""
    flights = read_table(spark, data_dir, ONTIME).dropna(subset=LOAD_REQUIRED)
    published = [date(year + m // 12, m % 12 + 1, 1) + timedelta(days=publish_days) for m in range(1, 13)]
    unseen = sum((F.col("loaded_at") >= F.to_timestamp_ntz(F.lit(f"{day} 00:00:00"))).cast("int") for day in published)
    columns = ["ingest_seq", *FLIGHT_KEY, *_VALUES]
    versions = latest_by_key(flights.select(*columns, unseen.alias("unseen")), [*FLIGHT_KEY, "unseen"], ["ingest_seq"])
    later = Window.partitionBy(*FLIGHT_KEY).orderBy(F.desc("ingest_seq")).rowsBetween(Window.unboundedPreceding, -1)
    versions = versions.withColumn("later_unseen", F.min("unseen").over(later))
    final = F.col("later_unseen").isNull()
    first = (F.col("unseen") < F.col("month")) & (final | (F.col("later_unseen") >= F.col("month")))
    kept = completed(versions).where((F.col("year") == year) & F.col("month").between(1, 12) & (first | final))
    minutes = F.col("arr_delay_minutes")
    report = kept.groupBy("carrier", "month").agg(
        F.count_if(first).alias("first_flights"), F.count_if(final).alias("final_flights"),
        F.ceil(F.avg(F.when(first, minutes))).alias("first_delay"), F.ceil(F.avg(F.when(final, minutes))).alias("final_delay"))
    return report.withColumn("restated", ~F.col("first_delay").eqNullSafe(F.col("final_delay")))
