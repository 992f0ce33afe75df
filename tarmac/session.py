"""Session helpers: a tuned SparkSession builder and the shared checkpoint / output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tarmac", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide; the shuffle partition count
    should then be sized to the data (AQE coalesces small partitions at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Iterative jobs cut their lineage there, and streaming jobs keep their progress there. When the
    session names none, a ``_checkpoints`` folder inside the session's warehouse is used -- the
    warehouse is the shared table location every executor already writes to, never a folder local
    to one machine on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(output_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back: later steps neither compute it
    again nor depend on the executors that made it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables and text outputs when no path is given: the warehouse."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def warehouse_table(spark: SparkSession, name: str) -> str:
    """The folder in the warehouse of a table that every load replaces."""
    return f"{output_root(spark)}/{name}"


def run_output(spark: SparkSession, name: str) -> str:
    """A new folder in the warehouse for the output of one run, so that the results of earlier runs
    stay readable."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
