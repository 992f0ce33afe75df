"""Physical-plan checks: no Python evaluation in the hot paths, no pair-producing joins in the
aggregate connection jobs, filters and column pruning reaching the Parquet scans, partition
pruning on the keyed table, and a single shuffle for the monthly report."""

from __future__ import annotations

import re

from tarmac.plans import flight_table, monthly, text, two_leg


def _plan(df) -> str:
    """The formatted physical plan (scan details in full)."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _count(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}", plan, flags=re.M))


def test_two_leg_mean_plan(spark, data_root):
    plan = _plan(two_leg.ontime_two_leg_avg_delay(spark, f"{data_root}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert _count(plan, "Scan parquet") == 1
    assert "EqualTo(cancelled,0.0)" in plan and "GreaterThanOrEqual(flight_date,2007-06-01)" in plan
    assert "Or(And(EqualTo(origin,ORD),Not(EqualTo(dest,JFK))),And(EqualTo(dest,JFK),Not(EqualTo(origin,ORD))))" in plan
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all("tail_num" not in r and "loaded_at" not in r for r in read)


def test_connection_jobs_read_once(spark, data_root):
    sf = f"{data_root}/sf0.01"
    for job in (two_leg.three_leg_avg_delay, two_leg.hub_connection_counts, two_leg.two_leg_delay_all_routes):
        plan = _plan(job(spark, sf))
        assert _count(plan, "Scan parquet") == 1 and "NestedLoop" not in plan and "Cartesian" not in plan


def test_all_routes_repeat_no_departure_per_origin(spark, data_root):
    """Each flight becomes one arrival and one departure, and nothing multiplies them afterwards."""
    plan = _plan(two_leg.two_leg_delay_all_routes(spark, f"{data_root}/sf0.01"))
    assert _count(plan, "Generate") == 1 and "collect_set" not in plan


def test_hub_connections_sort_once(spark, data_root):
    """Each further sort or hash table in a task holds its rows once more in memory."""
    plan = _plan(two_leg.hub_connection_counts(spark, f"{data_root}/sf0.01"))
    assert _count(plan, "Exchange") == 1 and _count(plan, "Sort") == 1 and _count(plan, "HashAggregate") == 0


def test_monthly_report_single_shuffle(spark, data_root):
    plan = _plan(monthly.ontime_monthly_carrier_delay(spark, f"{data_root}/sf0.01"))
    assert _count(plan, "Exchange") == 1
    assert "EqualTo(year,2008)" in plan


def test_word_count_stays_in_jvm(spark, data_root):
    plan = _plan(text.word_counts(spark.read.parquet(f"{data_root}/sf0.01/corpus_lines.parquet")))
    assert "Python" not in plan
    assert "partial_count" in plan


def test_table_scan_prunes_partitions_and_pushes_flags(spark, data_root):
    path = flight_table.materialize_current(spark, f"{data_root}/sf0.01")
    plan = _plan(flight_table.scan_current(spark, path))
    assert re.search(r"PartitionFilters: \[isnotnull\(year#\d+\), \(year#\d+ = 2008\)\]", plan)
    assert "EqualTo(is_cancelled,true)" in plan and "EqualTo(is_diverted,true)" in plan
