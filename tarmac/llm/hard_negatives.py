"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

An inverted multi-index finds them. Vectors are cut into two halves, each half has a codebook, and a pair of codewords is
a cell. Spark sorts the rows by cell into files that tasks read by range. The score of a half can't exceed its score with
the codeword plus the half's length times the codeword's radius, so the sum of both halves' bounds limits every
score in a cell. A heap visits the cells in the order of these sums (the multi-sequence walk), and the search ends once no cell left can
reach the scores already found. Nothing is approximate: the codebooks only decide how early the search can end.

Anchors that lie in the same cells are searched for together, so a cell is read once for a block of them. First their positives are found,
then for each positive the best rows of other labels whose score lies in the positive's window.

Rules: components are multiplied by ``scale`` and rounded down, so scores are whole numbers and ties are real; the smaller id
comes first. Vectors that are null, empty or hold a null or non-finite component take no part, nor do rows without an id or a label
and vectors with a component beyond 2**28 after scaling. Vectors of different lengths are not compared. An id with several rows has
its smallest vector. An anchor without positives, or whose windows are empty, has no rows. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.llm.storage import new_file, resolve, shared_folder, stored

#: Rows of each vector length that the codebooks are fitted on, taken by hash of their id.
SAMPLE = 20_000
#: Rows of a cell that are read together, and anchors that are searched for together.
CHUNK, BLOCK = 2048, 128
LARGEST = 1 << 28
CELLS = "dims int, first int, second int, file string, at long, n long, radius_1 double, radius_2 double"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)


def _codebook(x: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Codewords of half vectors by k-means."""
    centres = x[np.random.default_rng(7).permutation(len(x))[:size]]
    for _ in range(rounds):
        code = _nearest(x, centres)
        counts = np.bincount(code, minlength=len(centres))
        sums = np.stack([np.bincount(code, column, len(centres)) for column in x.T], axis=1) if x.shape[1] else centres
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _fit(size: int):
    def run(rows: pa.Table) -> pa.Table:
        x = _matrix(rows["vector"].combine_chunks()).astype(float)
        cut = x.shape[1] // 2
        books = [_codebook(half, size) for half in (x[:, :cut], x[:, cut:])]
        return pa.table({"dims": pa.array([x.shape[1]] * 2, pa.int32()), "half": pa.array([0, 1], pa.int32()), "width": pa.array([b.shape[1] for b in books], pa.int32()),
                         "book": pa.array([b.reshape(-1).tolist() for b in books], pa.list_(pa.float64()))})

    return run


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["dims"].to_numpy()
    for d in np.unique(dims).tolist():
        yield d, batch.filter(pa.array(dims == d))


def _assign(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, part in _by_length(batch):
                x = _matrix(part["vector"]).astype(float)
                codes = [pa.array(_nearest(half, book).astype(np.int32)) for half, book in zip((x[:, :d // 2], x[:, d // 2:]), books[d])]
                yield pa.record_batch([part["dims"], *codes, *part.columns[1:]], names=["dims", "first", "second", *part.schema.names[1:]])

    return run


def _write_cells(folder: str, books: Codebooks):
    """Writes the sorted rows to one file for each task; returns where the chunks of each cell lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, at = None, None, 0
        try:
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    uri, system, path = new_file(folder, ".cells")
                    out = system.open_output_stream(path)
                cell = np.stack([batch[c].to_numpy() for c in ("dims", "first", "second")], axis=1)
                cuts = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1).tolist(), len(cell)]
                rows = []
                for a, b in ((i, min(i + CHUNK, end)) for start, end in zip(cuts, cuts[1:]) for i in range(start, end, CHUNK)):
                    part, (d, first, second) = batch.slice(a, b - a), cell[a].tolist()
                    x = _matrix(part["vector"])
                    radii = [float(np.linalg.norm(half - book[code], axis=1).max()) for half, book, code in
                             zip((x[:, :d // 2], x[:, d // 2:]), books[d], (first, second))]
                    data = np.column_stack([part["vec_id"].to_numpy(), part["label"].to_numpy(), x]).astype("<i8").tobytes()
                    out.write(data)
                    rows.append((d, first, second, uri, at, b - a, *radii))
                    at += len(data)
                types = [pa.int32()] * 3 + [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["dims", "first", "second", "file", "at", "n", "radius_1", "radius_2"])
        finally:
            if out is not None:
                out.close()

    return run


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codewords in descending order of the sum of their bounds."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(a[i]), int(b[j])
        # Each pair is entered once: from the left, or from above in the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class Best:
    """The ``k`` best scores of each of ``n`` searches; ties go to the smaller id."""

    def __init__(self, n: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.astype(float)
        self.search, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(search):
            return
        s, v, i = (np.concatenate(pair) for pair in ((self.search, search), (self.score, score), (self.id, ids)))
        order = np.lexsort((i, -v, s))
        s, v, i = s[order], v[order], i[order]
        rank = np.arange(len(s)) - np.searchsorted(s, s)
        top, last = rank < self.k, rank == self.k - 1
        self.least[s[last]] = np.maximum(self.least[s[last]], v[last])
        self.search, self.score, self.id = s[top], v[top], i[top]


class Index:
    """The cells of the vectors of one length."""

    def __init__(self, folder: str, dims: int, books: tuple[np.ndarray, np.ndarray]):
        system, path = resolve(folder)
        rows = pq.read_table(path, filesystem=system, filters=[("dims", "=", dims)]).to_pylist()
        self.books, self.dims, self.chunks = books, dims, {}
        self.radii = tuple(np.full(len(book), -np.inf) for book in books)
        for r in rows:
            self.chunks.setdefault((r["first"], r["second"]), []).append((r["file"], r["at"], r["n"]))
            for radii, code, radius in zip(self.radii, (r["first"], r["second"]), (r["radius_1"], r["radius_2"])):
                radii[code] = max(radii[code], radius)

    def bounds(self, x: np.ndarray) -> list[np.ndarray]:
        """For each anchor and codeword of a half, the most that the half can add to a score."""
        halves, out = (x[:, :self.dims // 2].astype(float), x[:, self.dims // 2:].astype(float)), []
        for half, book, radii in zip(halves, self.books, self.radii):
            size = np.linalg.norm(half, axis=1)[:, None]
            used = np.maximum(radii, 0)
            rounding = 1e-9 * size * (np.linalg.norm(book, axis=1) + used) + 1e-3
            out.append(np.where(radii >= 0, half @ book.T + size * used + rounding, -np.inf))
        return out

    def rows(self, cell: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, labels and vectors of a cell, chunk by chunk."""
        for uri, at, n in self.chunks.get(cell, ()):
            system, path = resolve(uri)
            with system.open_input_file(path) as f:
                f.seek(at)
                data = np.frombuffer(f.read(n * (self.dims + 2) * 8), "<i8").reshape(n, -1)
            yield data[:, 0], data[:, 1], data[:, 2:]


def _scores(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point, which is much faster, as long as it holds them exactly."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(x).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(float) @ x.T.astype(float)).astype(np.int64)
    return a @ x.T


def _search(index: Index, x: np.ndarray, best: Best, per_anchor: int, may: callable) -> None:
    """Visits the cells until no search can improve. ``per_anchor`` searches belong to each anchor; ``may`` returns which of them
    a row can enter, given the anchors, scores, ids and labels."""
    first, second = index.bounds(x)
    for bound, i, j in cells_by_bound(first.max(axis=0), second.max(axis=0)):
        least = best.least.reshape(-1, per_anchor).min(axis=1)
        if bound < least.min():
            break
        anchors = np.flatnonzero(first[:, i] + second[:, j] >= least)
        if not len(anchors):
            continue
        for ids, labels, rows in index.rows((i, j)):
            score = _scores(x[anchors], rows)
            for slot in range(per_anchor):
                a, r = np.nonzero(may(anchors, slot, score, ids, labels) & (score >= best.least[anchors * per_anchor + slot][:, None]))
                best.add(anchors[a] * per_anchor + slot, score[a, r], ids[r])


def mine(index: Index, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, positives: int, negatives: int, window: tuple[int, int]) -> pa.RecordBatch:
    """The hard negatives of a block of anchors."""
    near = Best(len(ids), positives, np.full(len(ids), -np.inf))
    _search(index, x, near, 1, lambda a, _, score, i, kind: (kind == labels[a][:, None]) & (i != ids[a][:, None]))
    slot = np.arange(len(near.search)) - np.searchsorted(near.search, near.search)
    pair = near.search * positives + slot
    low, high = np.full(len(ids) * positives, np.inf), np.full(len(ids) * positives, -np.inf)
    # Whole scores n with window[0] * p <= 100 * n <= window[1] * p.
    low[pair], high[pair] = -(-window[0] * near.score // 100), window[1] * near.score // 100
    low[low > high] = np.inf  # nothing to look for
    hard = Best(len(low), negatives, low)
    _search(index, x, hard, positives, lambda a, s, score, i, kind: (kind != labels[a][:, None]) & (score <= high[a * positives + s][:, None]))
    of = np.zeros(len(low), np.int64)
    of[pair] = np.arange(len(pair))
    positive = of[hard.search]
    rank = np.arange(len(hard.search)) - np.searchsorted(hard.search, hard.search) + 1
    return pa.record_batch([pa.array(ids[hard.search // positives]), pa.array(near.id[positive]), pa.array(rank.astype(np.int32)), pa.array(hard.id),
                            pa.array(near.score[positive]), pa.array(hard.score)],
                           names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


@lru_cache(maxsize=2)
def _index(folder: str, dims: int, book: bytes, other: bytes) -> Index:
    halves = np.frombuffer(book).reshape(-1, dims // 2) if dims > 1 else np.zeros((1, 0)), np.frombuffer(other).reshape(-1, dims - dims // 2)
    return Index(folder, dims, halves)


def _mine_blocks(folder: str, books: Codebooks, positives: int, negatives: int, window: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, part in _by_length(batch):
                index = _index(folder, d, *(b.tobytes() for b in books[d]))
                for i in range(0, part.num_rows, BLOCK):
                    anchors = part.slice(i, BLOCK)
                    yield mine(index, anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"]), positives, negatives, window)

    return run


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each row for which ``anchors``, a condition on ``vec_id``, holds and each of its ``positives`` best rows of the same label: the
    ``negatives`` best rows of other labels whose score is between ``window[0]`` and ``window[1]`` percent of the positive's.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score, negative_score``."""
    raw = F.col(vector_col).cast("array<double>")
    whole = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), raw.alias("raw")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("raw") > 0)
        & F.forall("raw", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale <= LARGEST)))
    scaled = whole.select("vec_id", "label", F.transform("raw", lambda c: F.floor(c * scale)).alias("vector"))
    one = scaled.groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("v")).select(
        F.size("v.vector").alias("dims"), "vec_id", "v.label", "v.vector")
    rows = stored(one, "scaled-vectors")
    # About a thousand rows for each cell, within limits.
    size = int(min(256, max(4, (rows.count() / 1000) ** 0.5)))
    drawn = rows.withColumn("draw", F.row_number().over(W.partitionBy("dims").orderBy(F.xxhash64("vec_id"), "vec_id"))).where(F.col("draw") <= SAMPLE)
    fitted = drawn.select("dims", "vector").groupBy("dims").applyInArrow(_fit(size), "dims int, half int, width int, book array<double>").collect()
    books: dict = {}
    for r in sorted(fitted, key=lambda r: (r.dims, r.half)):  # two codebooks for each vector length
        books.setdefault(r.dims, []).append(np.array(r.book, float).reshape(-1, r.width) if r.width else np.zeros((1, 0)))
    order = ["dims", "first", "second", "vec_id"]
    celled = lambda part: part.mapInArrow(_assign(books), "dims int, first int, second int, vec_id long, label long, vector array<long>")
    folder = shared_folder(vectors.sparkSession, "cells")
    celled(rows).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_write_cells(folder + "/data", books), CELLS).write.parquet(folder + "/index")
    asks = rows.where(F.coalesce(anchors, F.lit(False)))
    blocks = celled(asks).repartitionByRange(1 + asks.count() // BLOCK, *order).sortWithinPartitions(*order)
    return blocks.mapInArrow(_mine_blocks(folder + "/index", books, positives, negatives, window), FOUND)
