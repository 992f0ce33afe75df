"""The streaming jobs: running word counts, running carrier-month delay, continuous keyed-table
upserts, the monthly carrier report under corrections, a running two-leg mean, watermarked daily delay,
and incremental CSV ingest and table load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import nonzero, row_key
from tarmac.operators.connections import leg_groups, overall_mean, pair_totals, with_side
from tarmac.operators.filters import completed, require, valid_month
from tarmac.operators.latest import latest_by_key
from tarmac.operators.monthly import monthly_ceiling_report
from tarmac.operators.tokens import tokenize
from tarmac.plans.monthly import report_rows
from tarmac.plans.two_leg import PAIR_KEYS, leg_rows, qualifying
from tarmac.sources.flight_csv import parse_fields, quarantine_lines, typed_flight_columns
from tarmac.sources.sinks import replace_table
from tarmac.streaming.common import KeyedTable, complete_batches, epoch_writer, file_stream, read_log

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("line", T.StringType()),
])
FLIGHT_KEY = ["carrier", "flight_date", "flight_num", "origin"]


def _start(df: DataFrame, checkpoint: str, sink, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.foreachBatch(sink).start()


# --- running word count -------------------------------------------------------------------------

WORD_COUNTS = KeyedTable(T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]),
                         keys=("word",), order_by=("epoch",))


def start_word_count(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running count per token over text lines arriving as Parquet files (``file_name, line_no,
    line``). Counts are kept in the state store; each batch writes the new totals of the tokens it
    touched."""
    lines = file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    counts = tokenize(lines, "line").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, WORD_COUNTS.writer(table), "update", available_now)


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    """Current count of every token: its total from the latest batch that touched it."""
    return WORD_COUNTS.read(spark, table)


# --- running carrier-month delay ----------------------------------------------------------------

CARRIER_MONTHS = KeyedTable(
    T.StructType([
        T.StructField("carrier", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("n_flights", T.LongType()),
        T.StructField("sum_delay", T.DoubleType())]),
    keys=("carrier", "year", "month"), order_by=("epoch",))


def start_carrier_month_delay(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Running flight count and delay sum per (carrier, year, month) of completed flights. Late
    records of any past month are counted (no watermark: the state is one row per carrier-month)."""
    src = file_stream(spark, source, schema, max_files_per_trigger)
    rows = (src.transform(require, ["carrier", "year", "arr_delay_minutes"]).transform(valid_month)
            .transform(completed))
    agg = rows.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("arr_delay_minutes").alias("sum_delay"))
    return _start(agg, checkpoint, CARRIER_MONTHS.writer(table), "update", available_now)


def read_carrier_month_delay(spark: SparkSession, table: str) -> DataFrame:
    return CARRIER_MONTHS.read(spark, table).select("carrier", "year", "month", "n_flights",
                                                    (F.col("sum_delay") / F.col("n_flights")).alias("avg_delay"))


# --- continuous keyed-table upsert --------------------------------------------------------------

FLIGHTS = KeyedTable(T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("cancelled", T.BooleanType()),
    T.StructField("diverted", T.BooleanType()), T.StructField("arr_delay_minutes", T.DoubleType()),
    T.StructField("ingest_seq", T.LongType()),
]), keys=("row_key",), order_by=("ingest_seq",))


def start_flight_table_upsert(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Apply arriving on-time records to the keyed table: each batch is reduced to its latest record
    per row key and merged by row key (the greatest ``ingest_seq`` wins, whatever the batch order)."""
    src = file_stream(spark, source, schema, max_files_per_trigger)
    sink = FLIGHTS.writer(table)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        keyed = (batch.dropna(subset=FLIGHT_KEY + ["month", "cancelled", "diverted", "arr_delay_minutes"])
                 .select(row_key().alias("row_key"), "year", "month", nonzero("cancelled").alias("cancelled"),
                         nonzero("diverted").alias("diverted"), "arr_delay_minutes", "ingest_seq"))
        sink(latest_by_key(keyed, ["row_key"], ["ingest_seq"]), epoch_id)

    return _start(src, checkpoint, merge, "append", available_now)


def read_flight_table(spark: SparkSession, table: str) -> DataFrame:
    return FLIGHTS.read(spark, table)


# --- monthly carrier report under corrections --------------------------------------------------------

REPORTED_FLIGHTS = KeyedTable(T.StructType([
    T.StructField("carrier", T.StringType()), T.StructField("flight_date", T.DateType()),
    T.StructField("flight_num", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("cancelled", T.DoubleType()), T.StructField("diverted", T.DoubleType()),
    T.StructField("arr_delay_minutes", T.DoubleType()), T.StructField("ingest_seq", T.LongType()),
    T.StructField("flight_month", T.DateType()),
]), keys=("flight_month", *FLIGHT_KEY), order_by=("ingest_seq",), partition_by=("flight_month",))
_MONTH_TOTALS = T.StructType([
    T.StructField("carrier", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.DecimalType(38, 6)),
])


def _month_totals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The totals that the newest batch (below ``before``) left."""
    newest = complete_batches(spark, path, before=before)[-1:]
    return spark.read.schema(_MONTH_TOTALS).parquet(f"{path}/epoch={newest[0]}") if newest else spark.createDataFrame([], _MONTH_TOTALS)


def start_monthly_carrier_delay_latest(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                                       max_files_per_trigger: int | None = None,
                                       available_now: bool = True) -> StreamingQuery:
    """Keeps the 2008 monthly carrier report current while records and their corrections arrive.

    ``<checkpoint>/flights`` holds the latest record of each flight. A batch's newer records add their share
    to the totals per carrier and month, and the records that they replace take theirs out again, whether the
    correction changes the delay, cancels the flight or moves it to another month. The totals, a few rows for
    each carrier, are written to ``<table>/epoch=N`` after every batch. Batch ``N`` reads only what the batches before it
    left, so running it again after a failure gives the same totals. Sums are decimal: what is taken out is exactly what was added."""
    src = file_stream(spark, source, schema, max_files_per_trigger)
    flights = f"{checkpoint}/flights"
    keep_flights, keep_totals = REPORTED_FLIGHTS.writer(flights), epoch_writer(table)

    def update(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.transform(require, FLIGHT_KEY + ["month", "cancelled", "diverted", "arr_delay_minutes"]).withColumn(
            "flight_month", F.trunc("flight_date", "month"))
        keys, columns = list(REPORTED_FLIGHTS.keys), REPORTED_FLIGHTS.schema.fieldNames()
        keep_flights(latest_by_key(valid.select(*columns), keys, ["ingest_seq"]), epoch_id)
        new = spark.read.schema(REPORTED_FLIGHTS.schema).option("basePath", f"{flights}/epoch={epoch_id}").parquet(f"{flights}/epoch={epoch_id}")
        # Only the months of flights that this batch touches are read back.
        months = [row[0] for row in new.select("flight_month").distinct().collect()]
        old = REPORTED_FLIGHTS.read(spark, flights, before=epoch_id).where(F.col("flight_month").isin(months))
        newer = new.join(old.select(*keys, F.col("ingest_seq").alias("known")), keys, "left").where(
            F.col("known").isNull() | (F.col("ingest_seq") > F.col("known"))).select(*columns)
        replaced = old.join(newer.select(*keys), keys, "left_semi")

        def share(rows: DataFrame, sign: int) -> DataFrame:
            return report_rows(rows).select("carrier", "month", F.lit(sign).cast("long").alias("n"),
                                            (F.col("arr_delay_minutes").cast("decimal(20,6)") * sign).cast("decimal(38,6)").alias("total"))

        changed = _month_totals(spark, table, epoch_id).union(share(newer, 1)).union(share(replaced, -1))
        totals = changed.groupBy("carrier", "month").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,6)").alias("total"))
        keep_totals(totals.where(F.col("n") > 0), epoch_id)

    return _start(src, checkpoint, update, "append", available_now)


def read_monthly_carrier_delay_latest(spark: SparkSession, table: str) -> DataFrame:
    """The report as the newest batch left it."""
    means = _month_totals(spark, table).select("carrier", "month", (F.col("total").cast("double") / F.col("n")).alias("arr_delay_minutes"))
    return monthly_ceiling_report(means)


# --- running two-leg mean -------------------------------------------------------------------------

_LEG_GROUPS = T.StructType([
    T.StructField("side", T.StringType()), T.StructField("flight_date", T.DateType()),
    T.StructField("hub", T.StringType()), T.StructField("t", T.IntegerType()),
    T.StructField("fd", T.DoubleType()), T.StructField("c", T.LongType()), T.StructField("s", T.DoubleType()),
    T.StructField("flight_month", T.DateType()),
])
_PAIRS = T.StructType([
    T.StructField("flight_date", T.DateType()), T.StructField("hub", T.StringType()),
    T.StructField("n_pairs", T.LongType()), T.StructField("total", T.DoubleType()),
])


def start_two_leg_avg_delay(spark: SparkSession, source: str, schema: T.StructType, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Running ORD -> X -> JFK two-leg pair count and delay total while records arrive in any order.

    The join state is the set of legs seen so far, kept pre-aggregated per (day, hub, clock time)
    under ``<table>/legs`` and partitioned by flight month, so a batch reads only the months it
    touches. Batch ``N`` adds the pairs (new first legs x all second legs) +
    (earlier first legs x new second legs) to ``<table>/pairs/epoch=N``, counted with the same
    running-sum plan as the batch job; replaying batch ``N`` rewrites both folders identically.
    """
    src = file_stream(spark, source, schema, max_files_per_trigger)
    legs_path, pairs_path = f"{table}/legs", f"{table}/pairs"

    def step(batch: DataFrame, epoch_id: int) -> None:
        new = (leg_groups(leg_rows(qualifying(batch)), PAIR_KEYS + ["side"], "t", "delay")
               .withColumn("side", F.when(F.col("side") == 1, F.lit("first")).otherwise(F.lit("second")))
               .withColumn("flight_month", F.trunc("flight_date", "month")))
        new.write.mode("overwrite").partitionBy("flight_month").parquet(f"{legs_path}/epoch={epoch_id}")
        # Only the months this batch touched can gain pairs; the log is pruned to those folders.
        months = [r[0] for r in spark.read.schema(_LEG_GROUPS).parquet(f"{legs_path}/epoch={epoch_id}")
                  .select("flight_month").distinct().collect()]
        groups = (read_log(spark, legs_path, _LEG_GROUPS)
                  .where((F.col("epoch") <= epoch_id) & F.col("flight_month").isin(months)))
        cols = [*PAIR_KEYS, "t", "fd", "c", "s"]
        first_new = groups.where((F.col("side") == "first") & (F.col("epoch") == epoch_id)).select(*cols)
        first_old = groups.where((F.col("side") == "first") & (F.col("epoch") < epoch_id)).select(*cols)
        second_new = groups.where((F.col("side") == "second") & (F.col("epoch") == epoch_id)).select(*cols)
        # Only days and hubs that received new legs can gain pairs.
        second_all = groups.where(F.col("side") == "second").select(*cols).join(
            first_new.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
        first_old = first_old.join(second_new.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
        added = pair_totals(with_side(first_new, second_all), PAIR_KEYS).unionByName(
            pair_totals(with_side(first_old, second_new), PAIR_KEYS))
        added.write.mode("overwrite").parquet(f"{pairs_path}/epoch={epoch_id}")

    return _start(src, checkpoint, step, "append", available_now)


def read_two_leg_avg_delay(spark: SparkSession, table: str) -> DataFrame:
    return overall_mean(read_log(spark, f"{table}/pairs", _PAIRS))


# --- watermarked daily delay -------------------------------------------------------------------

def start_daily_delay_watermarked(spark: SparkSession, source: str, schema: T.StructType, output: str,
                                  checkpoint: str, lateness: str = "3 days",
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True) -> StreamingQuery:
    """Daily mean arrival delay per origin. A day closes once the watermark (latest flight date
    seen minus ``lateness``) passes its end; its row is then appended to ``output`` (Parquet file
    sink, exactly once) and records for closed days are discarded.

    A record dated after the day it was loaded (or after today, if its loading time is missing) has a
    wrong date: it is left out, since it would close every day before it."""
    src = file_stream(spark, source, schema, max_files_per_trigger)
    loaded_on = F.coalesce(F.to_date("loaded_at"), F.current_date())
    rows = (src.transform(require, ["flight_date", "origin", "arr_delay_minutes"]).transform(completed)
            .where(F.col("flight_date") <= loaded_on)
            # the day's UTC midnight as an instant, so days close the same way in any session zone
            .withColumn("event_time", F.timestamp_seconds(F.unix_date("flight_date").cast("bigint") * 86400)))
    daily = (rows.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day"), "origin")
             .agg(F.count(F.lit(1)).alias("n_flights"), F.avg("arr_delay_minutes").alias("avg_delay"))
             .select(F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
                     .alias("flight_date"), "origin", "n_flights", "avg_delay"))
    writer = daily.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


# --- incremental CSV ingest and keyed-table load ------------------------------------------------

def start_ingest_flight_csv(spark: SparkSession, source: str, records: str, quarantine: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest delivered CSV files exactly once: typed records appended to ``records`` (partitioned
    by year) and malformed lines with their reason to ``quarantine``. Both are Parquet file sinks,
    whose commit log makes every file count exactly once across stops and restarts."""
    lines = file_stream(spark, source, CSV_LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_fields(lines)
    good = parsed.where(F.col("_reason").isNull()).select("file_name", "line_no", *typed_flight_columns())
    bad = quarantine_lines(lines)
    trig = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    q1 = (good.writeStream.format("parquet").partitionBy("year").option("checkpointLocation", f"{checkpoint}/records")
          .trigger(**trig).start(records))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(**trig).start(quarantine))
    return q1, q2


LOADED_FLIGHTS = KeyedTable(T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("carrier", T.StringType()),
    T.StructField("flight_date", T.DateType()), T.StructField("flight_num", T.StringType()),
    T.StructField("origin", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("cancelled", T.BooleanType()), T.StructField("diverted", T.BooleanType()),
    T.StructField("arr_delay_minutes", T.DoubleType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("year", T.IntegerType()),
]), keys=("row_key",), order_by=("delivered_at", "file_name", "line_no"), partition_by=("year",))


def start_load_flight_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Merge each newly delivered CSV file into the keyed table by row key instead of reloading
    everything. Each batch's last-written line per row key is written (partitioned by year) under
    its batch folder; the current table keeps, per row key, the line with the greatest
    (delivered_at, file_name, line_no), so files processed out of order or twice change nothing."""
    lines = file_stream(spark, source, CSV_LINES_SCHEMA, max_files_per_trigger)
    sink = LOADED_FLIGHTS.writer(table)
    required = FLIGHT_KEY + ["month", "cancelled", "diverted", "arr_delay_minutes"]

    def merge(batch: DataFrame, epoch_id: int) -> None:
        parsed = parse_fields(batch)
        flights = parsed.where(F.col("_reason").isNull() | (F.col("_reason") == "bad_year")).select(
            "file_name", "line_no", "delivered_at", *typed_flight_columns())
        keyed = flights.dropna(subset=required).withColumn("row_key", row_key())
        winners = latest_by_key(keyed.select(*LOADED_FLIGHTS.schema.fieldNames()), ["row_key"],
                                ["delivered_at", "file_name", "line_no"])
        sink(winners, epoch_id)

    return _start(lines, checkpoint, merge, "append", available_now)


def read_loaded_flight_table(spark: SparkSession, table: str) -> DataFrame:
    return LOADED_FLIGHTS.read(spark, table).select(
        "row_key", "carrier", "flight_date", "flight_num", "origin", "year", "month",
        "cancelled", "diverted", "arr_delay_minutes")


def compact(current: DataFrame, target: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write the merged current state of a log-kept table (one of the ``read_*`` results) as a
    plain Parquet table at ``target``, e.g. on a schedule, so readers that only need the current
    rows skip the merge. ``target`` must not be the log folder itself."""
    return replace_table(current, target, partition_by)
