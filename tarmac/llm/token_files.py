"""Token-id files for training: all documents' ids in ascending order of document id.

Documents are range-partitioned by id and sorted, so every task writes one file that follows the file
of the task before. A file is a row of segments (see ``token_blocks``) of whole documents; a table
beside the files says for each segment where it lies, which documents it holds and how many ids each
has. Readers fetch single segments by range and need no other state.

Rules: each document ends with ``end_id``; a null or empty text has that id alone. Rows without a
document id come first. Rows that share an id are ordered by text. An empty table gives no files and
an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm import token_blocks
from tarmac.llm.batches import by_size
from tarmac.llm.storage import new_file, resolve, shared_folder
from tarmac.llm.tokens import encoder

#: Ids a segment holds before the next one begins; a longer document has a segment to itself.
SEGMENT_IDS = 1 << 20
#: Bytes of the files that one task reads back.
READ_BYTES = 16 << 20
INDEX = ("shard int, segment int, file string, at long, size long, n_ids long, doc_ids array<long>, lengths array<long>")


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, end, encode = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), encoder(tokenizer).encode
        out, uri, at, segment = None, None, 0, 0
        held, docs, lengths = [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal out, uri, at, segment, held, docs, lengths
            if out is None:
                uri, system, path = new_file(folder, ".ids")
                out = system.open_output_stream(path)
            data = token_blocks.encode(np.frombuffer(b"".join(held), "<u4"))
            out.write(data)
            row = pa.record_batch([
                pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([uri]), pa.array([at], pa.int64()),
                pa.array([len(data)], pa.int64()), pa.array([sum(lengths)], pa.int64()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64()))],
                names=["shard", "segment", "file", "at", "size", "n_ids", "doc_ids", "lengths"])
            at, segment, held, docs, lengths = at + len(data), segment + 1, [], [], []
            return row

        try:
            size = 0
            for batch in by_size(batches, "text"):
                for doc, ids in zip(batch["doc"].to_pylist(), encode(batch["text"].to_pylist())):
                    if held and size + len(ids) // 4 >= SEGMENT_IDS:
                        yield flush()
                        size = 0
                    held.append(ids + end)
                    docs.append(doc)
                    lengths.append(len(ids) // 4 + 1)
                    size += lengths[-1]
            if held:
                yield flush()
        finally:
            if out is not None:
                out.close()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      folder: str | None = None) -> str:
    """Writes the files and their index table below ``folder`` (default: a new shared folder), which
    is returned."""
    folder = folder or shared_folder(docs.sparkSession, "token-files")
    # Sampling for the ranges reads the ids alone when the text is joined to no other step.
    ordered = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).repartitionByRange(
        "doc").sortWithinPartitions("doc", "text")
    ordered.mapInArrow(_write(folder + "/data", tokenizer, end_id), INDEX).write.parquet(folder + "/index")
    return folder


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, path = resolve(row["file"])
            with system.open_input_file(path) as f:
                f.seek(row["at"])
                ids = token_blocks.decode(f.read(row["size"])).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"], pa.int64()),
                                   pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes the files and returns for each document ``doc_id, start`` (ids before it), ``n_tokens``
    and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    index = spark.read.schema(INDEX).parquet(folder + "/index")
    # One row for each file that a task wrote, then the segments inside each file.
    before = index.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select(
        "shard", (F.sum("ids").over(W.orderBy("shard")) - F.col("ids")).alias("before"))
    inside = F.sum("n_ids").over(W.partitionBy("shard").orderBy("segment")) - F.col("n_ids")
    placed = index.withColumn("inside", inside).join(before, "shard").select(
        "file", "at", "size", "doc_ids", "lengths", (F.col("before") + F.col("inside")).alias("first"))
    # Index rows are small whatever the files hold, so the number of tasks is taken from the files' size.
    size = index.agg(F.sum("size")).first()[0] or 0
    return placed.repartition(1 + size // READ_BYTES, "file", "at").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")
