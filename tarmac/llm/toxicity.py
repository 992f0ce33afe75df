"""Toxicity scores from a logistic regression fitted with FTRL-proximal.

Features are hashed: single words, their first letters (for inflected forms), pairs of neighbouring
words and pairs with one word between. The per-coordinate rates let rare words learn as fast as common
ones, and the L1 term keeps all weights at zero that carry no clear signal, so the model is a short list
of weights that every task holds. It is fitted in one task on a bounded sample of the labelled texts;
scoring streams over all texts.

Rules: a null or empty text has no features and gets the score of the bias alone. Labels of a document
that disagree count as toxic. If all labelled texts at hand are of one kind, every text is scored as that
kind; without any, as not toxic. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import by_size
from tarmac.llm.perfect_hash import mix
from tarmac.llm.words import WordTable, hash64, windows

BITS = 22
STEM = 5
#: Labelled texts of each kind that the model is fitted on, taken by hash of their id.
SAMPLE = 8_000
_MARKS = b".,;:!?\"'()[]{}<>*#$%&|-_"


def word_and_stem(word: bytes) -> int:
    """Hashes of the lower-case word without marks around it, and of its first letters."""
    plain = word.decode(errors="replace").lower().encode().strip(_MARKS) or word
    return (hash64(plain) >> 32 << 32) | (hash64(b"stem " + plain.decode(errors="replace")[:STEM].encode()) >> 32)


_words = WordTable(word_and_stem)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts in one array, and the text that each belongs to."""
    both, sizes = _words.flat(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    word, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pair, at = windows(word, owner, 2)
    with np.errstate(over="ignore"):
        skip = mix(mix(word[:-2] + np.uint64(7)) + word[2:]) if len(word) > 2 else word[:0]
        near = owner[:len(skip)] == owner[len(owner) - len(skip):]
        hashed = [mix(word + np.uint64(1)), mix(stem + (np.uint64(1) << np.uint64(40))), pair, skip[near]]
    cut = np.uint64((1 << BITS) - 1)
    return (np.concatenate(hashed) & cut).astype(np.int64), np.concatenate([owner, owner, owner[at], owner[:len(skip)][near]])


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, alpha: float = 0.3, beta: float = 1.0, l1: float = 5.0,
             l2: float = 1.0, epochs: int = 3, seed: int = 5) -> tuple[np.ndarray, np.ndarray, float]:
    """``(features, weights, bias)``: the weights that are not zero. An example is the array of the
    features it has; the bias is learned like a feature, without the L1 term."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias, rng = 1 << BITS, np.random.default_rng(seed)
    penalty = np.full((1 << BITS) + 1, l1)
    penalty[bias] = 0.0

    def weights(zi: np.ndarray, ni: np.ndarray, p: np.ndarray | float) -> np.ndarray:
        return -np.sign(zi) * np.maximum(np.abs(zi) - p, 0) / ((beta + np.sqrt(ni)) / alpha + l2)

    for _ in range(epochs):
        for k in rng.permutation(len(examples)).tolist():
            at = np.append(examples[k], bias)
            zi, ni = z[at], n[at]
            w = weights(zi, ni, penalty[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            more = ni + g * g
            z[at] = zi + g - (np.sqrt(more) - np.sqrt(ni)) / alpha * w
            n[at] = more
    w = weights(z, n, penalty)
    kept = np.flatnonzero(w[:bias])
    return kept, w[kept], float(w[bias])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in by_size(batches, "text"):
        found, owner = features(batch["text"].to_pylist())
        pairs = np.unique(owner << BITS | found)
        ends = np.searchsorted(pairs, np.arange(1, batch.num_rows) << BITS)
        examples += [x.astype(np.int32) for x in np.split(pairs & ((1 << BITS) - 1), ends)]
        labels += batch["toxic"].to_pylist()
    y = np.array(labels, float)
    if len(y) and 0 < y.sum() < len(y):
        at, w, bias = fit_ftrl(examples, y)
    else:
        at, w, bias = np.zeros(0, np.int64), np.zeros(0), 35.0 if y.sum() > 0 else -35.0
    yield pa.record_batch([pa.array(np.append(at, -1)), pa.array(np.append(w, bias))], names=["feature", "weight"])


Model = tuple[np.ndarray, np.ndarray, float]


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id: never learned from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample: int = SAMPLE) -> Model:
    """The model of at most ``sample`` labelled documents of each kind, without those held out."""
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("doc"))
             .agg((F.max(label_col) > 0).cast("int").alias("toxic")).where(~is_held_out(F.col("doc")))
             .withColumn("draw", F.xxhash64(F.lit(3), F.col("doc").cast("string"))))
    drawn = [known.where(F.col("toxic") == kind).orderBy("draw", "doc").limit(sample) for kind in (0, 1)]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn[0].union(drawn[1])), "doc")  # at most 2 * sample rows
    once = texts.groupBy("draw", "doc", "toxic").agg(F.min("text").alias("text"))  # an id may have several rows
    weights = once.repartition(1).sortWithinPartitions("draw", "doc").select("text", "toxic").mapInArrow(
        _fit, "feature long, weight double").toPandas()
    bias = weights["feature"] < 0
    return weights["feature"][~bias].to_numpy(), weights["weight"][~bias].to_numpy(), float(weights["weight"][bias].sum())


def score_texts(texts: list[str | None], weights: np.ndarray, bias: float) -> np.ndarray:
    """Scores between 0 and 1 from a dense array of weights."""
    found, owner = features(texts)
    told = np.flatnonzero(weights[found])  # few: most weights are zero
    pairs = np.unique(owner[told] << BITS | found[told])
    total = np.bincount(pairs >> BITS, weights[pairs & ((1 << BITS) - 1)], len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def _with_score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, bias = model
        weights = np.zeros(1 << BITS, np.float32)
        weights[at] = values
        for batch in by_size(batches, "text"):
            yield pa.record_batch([batch["doc_id"], pa.array(score_texts(batch["text"].to_pylist(), weights, bias))], names=["doc_id", "score"])

    return run


def _below(model: Model, text_col: str, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, bias = model
        weights = np.zeros(1 << BITS, np.float32)
        weights[at] = values
        for batch in by_size(batches, text_col):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array(score_texts(texts, weights, bias) < threshold))

    return run


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _with_score(model), "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.mapInArrow(_below(model, text_col, threshold), docs.schema)
