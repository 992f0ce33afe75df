"""Shared streaming plumbing: the file source, triggers, a per-batch log sink and keyed tables.

The log sink writes micro-batch ``N`` to ``<path>/epoch=N`` with overwrite, so replaying a batch
after a restart rewrites the same folder with the same rows. A :class:`KeyedTable` is such a log whose
batches are merged by key into a full copy of the table every few batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators.latest import latest_by_key
from tarmac.sources.sinks import hadoop_path


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                ) -> DataFrame:
    """Parquet files arriving in ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def epoch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to its own ``epoch=N`` folder (idempotent)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/epoch={epoch_id}")
    return write


def run(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input (and surface its failure, if any)."""
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by :func:`epoch_writer`, with their ``epoch`` column."""
    return spark.read.schema(_with_epoch(schema)).parquet(path)


def complete_batches(spark: SparkSession, path: str, prefix: str = "epoch", before: int | None = None) -> list[int]:
    """The numbers ``N`` (below ``before``) of the completely written folders ``<path>/<prefix>=N``."""
    root, system = hadoop_path(spark, path)
    if not system.exists(root):
        return []
    folders = [f.getPath() for f in system.listStatus(root) if f.getPath().getName().startswith(f"{prefix}=")]
    numbers = sorted(int(f.getName().split("=")[1]) for f in folders if system.exists(f.suffix("/_SUCCESS")))
    return [n for n in numbers if before is None or n < before]


@dataclass(frozen=True)
class KeyedTable:
    """A table that holds, per ``keys``, the row with the greatest ``order_by`` tuple of all batches
    (``epoch``, the batch number, may be one of its columns).

    Batch ``N`` goes to ``<path>/epoch=N``. After every ``merge_every`` batches the table is written in
    full, one row per key, to ``<path>/merged=N``. Readers take the newest full copy and the fewer than
    ``merge_every`` batches after it, so reading costs the same however many batches there were. Folders
    up to the newest full copy are no longer read; a retention job may remove them.
    """

    schema: T.StructType
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def writer(self, path: str, merge_every: int = 10) -> Callable[[DataFrame, int], None]:
        """foreachBatch function; a replayed batch leaves the table as it was."""
        write_batch = epoch_writer(path, list(self.partition_by))

        def write(batch: DataFrame, epoch_id: int) -> None:
            write_batch(batch, epoch_id)
            spark = batch.sparkSession
            if (epoch_id + 1) % merge_every == 0 and epoch_id not in complete_batches(spark, path, "merged"):
                full = self._versions(spark, path).hint("rebalance", *self.partition_by)
                full.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{path}/merged={epoch_id}")
        return write

    def read(self, spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
        """The current table, or as it was before batch ``before`` (empty before the first batch)."""
        return self._versions(spark, path, before).select(*self.schema.fieldNames())

    def _versions(self, spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
        schema = _with_epoch(self.schema)
        merged = complete_batches(spark, path, "merged", before)[-1:]
        later = [n for n in complete_batches(spark, path, "epoch", before) if not merged or n > merged[0]]
        rows = spark.createDataFrame([], schema)
        if merged:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", f"{path}/merged={merged[0]}")
                                    .parquet(f"{path}/merged={merged[0]}"))
        if later:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", path)
                                    .parquet(*[f"{path}/epoch={n}" for n in later]))
        return latest_by_key(rows, list(self.keys), list(self.order_by))
