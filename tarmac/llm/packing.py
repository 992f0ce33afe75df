"""Packing tokenised documents into training sequences of a fixed length.

Documents become pieces; only those longer than a sequence are cut. How to fill the sequences depends
on the pieces' lengths alone, so Spark counts the pieces of each length (at most ``capacity`` rows),
``bin_completion`` plans the fillings on these counts, and every piece finds its place from its number
among the pieces of its length. Nothing is shuffled but counts.

Rules: a document ends with ``end_id``; a null or empty text is that id alone. Pieces have ``capacity``
ids, except that a document's first piece may be shorter. Rows that repeat a document are packed as
often. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.batches import by_size
from tarmac.llm.bin_completion import complete_bins
from tarmac.llm.storage import stored
from tarmac.llm.tokens import encoder

#: Distinct text pieces that a worker remembers. Packing comes last in a pipeline, when executors have the least memory left.
KNOWN_PIECES = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, end, encode = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes(), encoder(tokenizer, KNOWN_PIECES).encode
        seen: Counter[int] = Counter()
        for batch in by_size(batches, "text"):
            rows, parts = [], []
            for doc, ids in zip(batch["doc"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                n = len(ids) // 4
                a, b = 0, (n - 1) % capacity + 1
                piece = 0
                while a < n:
                    part = ids[4 * a:4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(part), seen[b - a]))
                    seen[b - a] += 1
                    if with_ids:
                        parts.append(part)
                    a, b, piece = b, b + capacity, piece + 1
            doc, piece, start, length, crc, nth = zip(*rows)
            columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc, nth)),
                       pa.array([task] * len(rows), pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4")))
                names.append("ids")
            yield pa.record_batch(columns, names=names)

    return run


def _places(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of equal pieces, sorted: ``length << 42 | first number``, first sequence, offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in complete_bins(counts, capacity):
        offset = 0
        for length in lengths:
            rows.append((length << 42 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(x, np.int64) for x in zip(*sorted(rows)))


def _place(places: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Sequence and offset by length and number. Only these two columns go to Python; token ids stay where they are."""
    starts, sequences, offsets = places

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy() << 42) | number.to_numpy()
        at = np.searchsorted(starts, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - starts[at], "offset": offsets[at]})

    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` and, with
    ``with_ids``, the piece's ``ids``. The pieces of a sequence fill it from offset 0 without gaps."""
    made = PIECES + ", nth long, task int" + ", ids array<int>" * with_ids
    pieces = stored(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _cut(tokenizer, end_id, capacity, with_ids), made), "pieces")
    tally = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r.length: r.n for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    result = PIECES + ", sequence_id long, offset long" + ", ids array<int>" * with_ids
    if not counts:
        return docs.sparkSession.createDataFrame([], result)
    before = tally.select("length", "task", (F.sum("n").over(W.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("nth"))
    place = _place(_places(counts, capacity))
    return numbered.withColumn("place", place("length", "number")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *["ids"] * with_ids)
