"""Nearest neighbours by inner product, over shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert curves with different
projections and shifts. Spark range-partitions each ordering; a query is compared with the vectors in its
window of the curve, and the windows of all orderings are merged and ranked. That gives each query its
near candidates and a score that any other must reach.

A second pass makes the result exact. Vectors that follow each other on the curve form blocks with a
centre and a radius, which bound every score in the block; a block is searched for a query only if the
bound reaches the query's score. Clustered vectors rule out most blocks, vectors without structure none.

Rules: vectors that are null, zero or hold a null or non-finite component take no part, nor do rows
without an id. Vectors are compared with those of their own length, which have curves and blocks of their own. An id with several rows has its
smallest vector. Ties go to the smaller id. With few vectors a query gets all others. An empty table
gives an empty result.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.hilbert import hilbert_keys
from tarmac.llm.storage import new_file, resolve, shared_folder, stored

CURVES, AXES, BITS = 4, 8, 7
#: Vectors of a curve that are searched together; a window is a block and its two neighbours.
BLOCK = 1024
FOUND = "query_id long, vec_id long, score double"


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows in their order, but apart by the length of their vectors, short ones first."""
    for batch in batches:
        sizes = pc.list_value_length(batch["vector"])
        for n in sorted(pc.unique(sizes).to_pylist()):
            yield batch.filter(pc.equal(sizes, n))


def _keys(seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            x = _matrix(batch["vector"])
            x = x / np.linalg.norm(x, axis=1, keepdims=True) * np.sqrt(x.shape[1])
            for curve in range(CURVES):
                rng = np.random.default_rng([seed, curve])
                plane = rng.normal(size=(x.shape[1], AXES)) / np.sqrt(x.shape[1])
                at = (x @ plane + rng.uniform(0, 1, AXES) + 4) / 9 * (1 << BITS)
                key = hilbert_keys(np.clip(at, 0, (1 << BITS) - 1).astype(np.int64), BITS)
                yield pa.record_batch([pa.array(np.full(len(x), curve, np.int32)), pa.array(key), *batch.columns],
                                      names=["curve", "key", *batch.schema.names])

    return run


def best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's ``k`` best of ``x`` that reach its ``least`` score, itself left out."""
    rough = queries @ x.T
    rough[query_ids[:, None] == ids] = -np.inf
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.linalg.norm(x, axis=1).max(initial=0)
    if len(ids) > k:
        least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
    q, v = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    # Equal vectors need equal scores, which a matrix product doesn't promise.
    score = np.concatenate([np.zeros(0), *((queries[q[i:i + 50_000]] * x[v[i:i + 50_000]]).sum(axis=1) for i in range(0, len(q), 50_000))])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    top = rank < k
    return pa.record_batch([pa.array(query_ids[q[top]]), pa.array(ids[v[top]]), pa.array(score[top])], names=["query_id", "vec_id", "score"])


def _windows(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]] = []

        def search(at: int) -> pa.RecordBatch:
            curve, ids, asks, x = held[at]
            near = [b for b in held if b[0] == curve and b[3].shape[1] == x.shape[1]]
            return best(x[asks], ids[asks], np.concatenate([b[3] for b in near]), np.concatenate([b[1] for b in near]),
                        np.full(int(asks.sum()), -np.inf), k)

        for batch in _by_length(batches):
            curves = batch["curve"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(curves)) + 1).tolist(), len(curves)]
            for a, b in ((i, min(i + BLOCK, end)) for start, end in zip(cuts, cuts[1:]) for i in range(start, end, BLOCK)):
                part = batch.slice(a, b - a)
                held.append((int(curves[a]), part["vec_id"].to_numpy(), part["asks"].to_numpy(zero_copy_only=False), _matrix(part["vector"])))
                if len(held) > 1:
                    yield search(len(held) - 2)
                held = held[-2:]
        if held:
            yield search(len(held) - 1)

    return run


def _write_queries(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            for i in range(0, batch.num_rows, 2 * BLOCK):
                part, out = batch.slice(i, 2 * BLOCK), io.BytesIO()
                np.savez(out, ids=part["vec_id"].to_numpy(), least=part["least"].to_numpy(), x=_matrix(part["vector"]))
                uri, system, path = new_file(folder, ".npz")
                with system.open_output_stream(path) as f:
                    f.write(out.getbuffer())
                yield pa.record_batch([pa.array([uri])], names=["file"])

    return run


@lru_cache(maxsize=16)
def _queries(uri: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    system, path = resolve(uri)
    with system.open_input_file(path) as f:
        arrays = np.load(io.BytesIO(f.read()))
        return arrays["ids"], arrays["least"], arrays["x"]


def _blocks(files: list[str], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            parts = [batch.slice(i, BLOCK) for i in range(0, batch.num_rows, BLOCK)]
            blocks = [(p["vec_id"].to_numpy(), _matrix(p["vector"])) for p in parts]
            bounds = [(c := x.mean(axis=0), np.linalg.norm(x - c, axis=1).max()) for _, x in blocks]
            for uri in files:
                query_ids, least, queries = _queries(uri)
                if queries.shape[1] != blocks[0][1].shape[1]:
                    continue
                size = np.linalg.norm(queries, axis=1)
                for (ids, x), (centre, radius) in zip(blocks, bounds):
                    may = queries @ centre + size * radius >= least - 1e-9 * size * (radius + np.linalg.norm(centre))
                    if may.any():
                        yield best(queries[may], query_ids[may], x, ids, least[may], k)

    return run


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 20, seed: int = 11, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest others of each row for which ``asks``, a
    condition on ``vec_id``, holds."""
    v = F.col("vector")
    usable = v.isNotNull() & ~F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable)
    one = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    keyed = one.withColumn("asks", F.coalesce(asks, F.lit(False)))
    schema = "curve int, key long, vec_id long, vector array<double>, asks boolean"
    order = [F.size("vector"), "curve", "key", "vec_id"]  # the id spreads equal vectors over partitions
    curves = stored(keyed.mapInArrow(_keys(seed), schema), "curve-keys").repartitionByRange(*order).sortWithinPartitions(*order)
    near = stored(curves.mapInArrow(_windows(k), FOUND).distinct(), "curve-neighbours")
    top = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    least = near.withColumn("rank", F.row_number().over(top)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))

    first = stored(curves.where(F.col("curve") == 0).select("vec_id", "vector", "asks"), "curve-blocks")
    queries = first.where("asks").join(least, "vec_id", "left").select("vec_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    written = queries.mapInArrow(_write_queries(shared_folder(vectors.sparkSession, "queries") + "/data"), "file string")
    files = [r.file for r in written.collect()]  # one name for up to 2,048 queries
    rest = first.select("vec_id", "vector").mapInArrow(_blocks(files, k), FOUND)
    return near.union(rest).distinct().withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
