"""Removal of lines that many documents share (menus, licences, disclaimers).

The distinct keys of long lines are counted with one aggregation over 128-bit hashes. Those found in
enough documents go into shards of a minimal perfect hash, each with arrays for the fingerprint, the
number of documents and the document that keeps the line. Documents then stream past these arrays:
a task loads the shards it needs from shared storage and decides on its lines alone, so no line and
no text is ever shuffled for the removal, however often one line occurs.

Rules: a line's key is the line without ASCII white space at its ends and with A-Z in lower case. The
document with the largest id keeps its lines, also the repeated ones. A null text counts as one empty
line and comes back as an empty text. Rows that repeat a document id count as one document. Rows without an id
are not counted and keep no shared line. An empty table gives an empty table.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import perfect_hash
from tarmac.llm.batches import by_size
from tarmac.llm.storage import new_file, resolve, shared_folder, stored
from tarmac.llm.worker_memory import hold

WHITE = " \t\n\x0b\f\r"
#: Keys a shard: a shard's arrays take about 6 MB.
SHARD_KEYS = 250_000


def line_hashes(lines: list[str], min_chars: int) -> tuple[list[int], np.ndarray]:
    """Positions of the lines whose key has ``min_chars`` code points, and the keys' two hash words."""
    import xxhash

    at, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars and len(key := line.strip(WHITE)) >= min_chars:
            at.append(i)
            digests.append(xxhash.xxh3_128_digest(key.encode().lower()))  # bytes: only A-Z change
    return at, np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _distinct_lines(min_chars: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            ids, hashes = [], []
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist()):
                if text and doc is not None:
                    _, h = line_hashes(text.split("\n"), min_chars)
                    h = np.unique(h, axis=0) if len(h) > 1 else h
                    hashes.append(h)
                    ids += [doc] * len(h)
            if ids:
                both = np.concatenate(hashes).view(np.int64)
                yield pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(ids, pa.int64())],
                                      names=["a", "b", "doc"])

    return run


def _write_shard(folder: str) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        a, b = (rows[c].to_numpy().view(np.uint64) for c in ("a", "b"))
        index = perfect_hash.build(a, b)
        order = np.argsort(perfect_hash.slots(index, a, b))
        out = io.BytesIO()
        np.savez(out, sizes=index[0], words=index[1], ranks=index[2], fingerprint=(a ^ b)[order], check=b[order],
                 documents=rows["documents"].to_numpy()[order], keeper=rows["keeper"].to_numpy()[order])
        uri, system, path = new_file(folder, ".npz")
        with system.open_output_stream(path) as f:
            f.write(out.getbuffer())
        return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int64()), "file": [uri]})

    return run


@lru_cache(maxsize=16)
def _shard(uri: str) -> dict[str, np.ndarray]:
    system, path = resolve(uri)
    with system.open_input_file(path) as f:
        return dict(np.load(io.BytesIO(f.read())))


def _keepers(files: list[str], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line: is it shared, and the document that keeps it."""
    shared, keeper = np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
    if not files:
        return shared, keeper
    hold(_shard, _shard.cache_clear)
    shard_of = hashes[:, 0] % np.uint64(len(files))
    for k in np.unique(shard_of).tolist():
        rows = np.flatnonzero(shard_of == k)
        arrays, a, b = _shard(files[k]), hashes[rows, 0], hashes[rows, 1]
        slot = perfect_hash.slots((arrays["sizes"], arrays["words"], arrays["ranks"]), a, b)
        hit = slot >= 0
        hit[hit] = (arrays["fingerprint"][slot[hit]] == (a ^ b)[hit]) & (arrays["check"][slot[hit]] == b[hit])
        shared[rows[hit]], keeper[rows[hit]] = True, arrays["keeper"][slot[hit]]
    return shared, keeper


def shared_line_index(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_documents: int) -> list[str]:
    """Builds the shards; returns their files in order (one name per 250,000 shared lines)."""
    lines = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(
        _distinct_lines(min_chars), "a long, b long, doc long")
    shared = stored(lines.groupBy("a", "b").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("keeper"))
                    .where(F.col("documents") >= min_documents), "shared-lines")
    n = -(-shared.count() // SHARD_KEYS)
    if not n:
        return []
    folder = shared_folder(docs.sparkSession, "line-index")
    # The remainder of the unsigned hash, as the probing side takes it.
    shard = F.expr(f"pmod(pmod(shiftrightunsigned(a, 1), {n}L) * 2 + (a & 1), {n}L)")
    written = shared.withColumn("shard", shard).groupBy("shard").applyInArrow(_write_shard(folder), "shard long, file string")
    files = {r.shard: r.file for r in written.collect()}
    return [files.get(k, next(iter(files.values()))) for k in range(n)]


def _without_shared(files: list[str], min_chars: int, text_col: str, report: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            split = [(text or "").split("\n") for text in batch.column(at).to_pylist()]
            found = [line_hashes(lines, min_chars) for lines in split]
            shared, keeper = _keepers(files, np.concatenate([h for _, h in found]))
            ids, first, dropped = batch.column(batch.num_columns - 1).to_pylist(), 0, []
            for i, (places, _) in enumerate(found):
                last = first + len(places)
                lost = shared[first:last] & ((keeper[first:last] != ids[i]) if ids[i] is not None else True)
                if lost.any():
                    gone = {places[k] for k in np.flatnonzero(lost).tolist()}
                    split[i] = [line for k, line in enumerate(split[i]) if k not in gone]
                dropped.append(int(lost.sum()))
                first = last
            texts = pa.array(["\n".join(lines) for lines in split], pa.string())
            if report:
                n_lines = [len(lines) + lost for lines, lost in zip(split, dropped)]
                yield pa.record_batch([batch.column(batch.num_columns - 1), pa.array(n_lines, pa.int64()),
                                       pa.array(dropped, pa.int64()), texts], names=["doc_id", "n_lines", "n_dropped", "text"])
            else:
                yield batch.set_column(at, batch.schema.field(at).with_type(pa.string()), texts).select(
                    list(range(batch.num_columns - 1)))

    return run


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_documents: int = 5, report: bool = False) -> DataFrame:
    """``docs`` without the lines of at least ``min_chars`` code points that at least
    ``min_documents`` documents hold, except in the document with the largest id.

    ``report=True`` returns ``doc_id, n_lines, n_dropped, text`` instead of the columns of ``docs``.
    """
    files = shared_line_index(docs, id_col, text_col, min_chars, min_documents)
    taken = {c.lower() for c in docs.columns}
    key = next(name for k in range(len(taken) + 1) if (name := f"line_owner_{k}") not in taken)
    source = docs.select(text_col, F.col(id_col).cast("long").alias(key)) if report else docs.withColumn(
        key, F.col(id_col).cast("long"))
    schema = "doc_id long, n_lines long, n_dropped long, text string" if report else docs.schema
    return source.mapInArrow(_without_shared(files, min_chars, text_col, report), schema)
