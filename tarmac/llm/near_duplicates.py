"""Groups of near-duplicate documents: BagMinHash signatures, banding, and exact checks.

A document is the multiset of its five-word shingles, so a passage that a page repeats counts each
time. Texts with the same words are one text from the first step on. Signatures of the distinct texts are
cut into bands; texts that agree in a band share a bucket. The links are looked for in two passes, so that
a bucket of thousands of near copies costs little:

1. every text is compared with its bucket's most connected text, which is mostly what the others are
   copies of;
2. in buckets that still hold texts of several groups, the texts outside the leader's group are compared
   with all texts of other groups. Tasks get both sides in blocks and pass on the links alone, so no row
   is made for a pair.

So every pair that shares a bucket is compared unless both texts are in one group already. A comparison
computes the weighted Jaccard similarity of the two texts; groups are the connected components of the
links.

Rules: a text without words is like no other. Texts under five words are only like texts with the same
words. Two texts of similarity 0.8 share no band with a probability of 0.00007. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bag_min_hash import signatures
from tarmac.llm.batches import by_size
from tarmac.llm.perfect_hash import mix
from tarmac.llm.storage import stored
from tarmac.llm.words import WordTable, windows
from tarmac.operators.graph import connected_components

SHINGLE, BANDS, ROWS = 5, 24, 5
#: Texts that a task compares with as many others at a time.
BLOCK = 128

_words = WordTable()


def text_key(text: str | None) -> bytes | None:
    """A hash of the text's words; null if it has none."""
    import xxhash

    words = (text or "").encode().split()
    return xxhash.xxh3_128_digest(b" ".join(words)) if words else None


def _shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, how often each occurs, and the text they belong to."""
    words, sizes = _words.flat(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    value, at = windows(words, owner, SHINGLE)
    with np.errstate(over="ignore"):
        tagged = value + mix(owner[at].astype(np.uint64) + np.uint64(1))
    _, first, times = np.unique(tagged, return_index=True, return_counts=True)
    order = np.argsort(first)
    return value[first[order]], times[order], owner[at[first[order]]]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        texts = batch["text"].to_pylist()
        keys = [text_key(t) for t in texts]
        elements, times, owner = _shingles(texts)
        signs = signatures(elements, times, owner, len(texts), BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
        with np.errstate(over="ignore"):
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), signs.shape[:2])
            for k in range(ROWS):
                band = mix(band) + signs[:, :, k]
            band = mix(band).view(np.int64)
        long_enough = np.bincount(owner, minlength=len(texts)) > 0
        ends = np.concatenate([[0], np.cumsum(long_enough * BANDS)]).astype(np.int32)
        yield pa.record_batch([batch["doc_id"], pa.array(keys, pa.binary()), pa.ListArray.from_arrays(ends, band[long_enough].reshape(-1))],
                              names=["doc_id", "key", "bands"])


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    n, sides = len(left), []
    for texts in (left, right):
        value, times, owner = _shingles(texts)
        with np.errstate(over="ignore"):
            sides.append((value + mix(owner.astype(np.uint64) + np.uint64(1)), times, owner))
    (a, a_times, a_owner), (b, b_times, b_owner) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.bincount(a_owner[i], np.minimum(a_times[i], b_times[j]), n)
    return both / np.maximum(np.bincount(a_owner, a_times, n) + np.bincount(b_owner, b_times, n) - both, 1)


def _alike(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "a_text"):
            alike = similarities(batch["a_text"].to_pylist(), batch["b_text"].to_pylist()) >= threshold
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return run


def _block_similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Weighted Jaccard similarity of every text on the left to every one on the right."""
    (a, a_times, a_owner), (b, b_times, b_owner) = _shingles(left), _shingles(right)
    shared = np.intersect1d(a, b)
    counts = np.zeros((len(right), len(shared)), np.int32)
    of = np.searchsorted(shared, b)
    there = of < len(shared)
    there[there] = shared[of[there]] == b[there]
    counts[b_owner[there], of[there]] = b_times[there]
    both = np.zeros((len(left), len(right)))
    at = np.searchsorted(shared, a)
    there = at < len(shared)
    there[there] = shared[at[there]] == a[there]
    for i in range(len(left)):
        own = there & (a_owner == i)
        both[i] = np.minimum(a_times[own], counts[:, at[own]]).sum(axis=1)
    total = np.bincount(a_owner, a_times, len(left))[:, None] + np.bincount(b_owner, b_times, len(right))
    return both / np.maximum(total - both, 1)


def _link_blocks(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                left, right = row["left"], row["right"]
                alike = _block_similarities([x["text"] for x in left], [x["text"] for x in right]) >= threshold
                links = {}  # one for each text and group that it joins
                for i, j in np.argwhere(alike).tolist():
                    if left[i]["comp"] != right[j]["comp"]:
                        links.setdefault((left[i]["key"], right[j]["comp"]), right[j]["key"])
                if links:
                    yield pa.record_batch([pa.array([a for a, _ in links], pa.binary()), pa.array(list(links.values()), pa.binary())], names=["a", "b"])

    return run


def _texts_of(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """``key, text`` for the distinct ``keys``."""
    return texts.mapInArrow(_keyed, "key binary, text string").join(keys, "key", "left_semi").groupBy("key").agg(F.min("text").alias("text"))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        yield pa.record_batch([pa.array([text_key(t) for t in batch["text"].to_pylist()], pa.binary()), batch["text"]], names=["key", "text"])


def _links(pairs: DataFrame, held: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` of keys whose texts, in ``held(key, text)``, are alike."""
    pairs = stored(pairs.distinct(), "candidates")
    side = lambda name: held.select(F.col("key").alias(name), F.col("text").alias(f"{name}_text"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_alike(threshold), "a binary, b binary"), "links")


def near_duplicate_keys(docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, key, class`` for every row: the hash of its words and that of its group."""
    texts = docs.select(F.col(text_col).alias("text"))
    signed = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _sign, "doc_id long, key binary, bands array<long>"), "signatures")
    distinct = signed.where(F.size("bands") > 0).dropDuplicates(["key"])
    rows = distinct.select("key", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    rows = stored(rows.join(sizes, "band"), "buckets")
    degree = rows.groupBy("key").agg(F.sum("n").alias("degree"))
    leaders = rows.join(degree, "key").groupBy("band").agg(F.max(F.struct("degree", "key"))["key"].alias("leader"))
    led = stored(rows.select("band", "key").join(leaders, "band"), "led-buckets")
    # Both passes compare texts of these buckets only, so the documents are read for them once.
    held = stored(_texts_of(led.select("key").distinct(), texts), "bucket-texts")
    first = _links(led.where(F.col("key") != F.col("leader")).select(F.col("leader").alias("a"), F.col("key").alias("b")), held, threshold)

    groups = connected_components(first).withColumnRenamed("node", "key")
    grouped = led.join(groups, "key", "left").withColumn("comp", F.coalesce("comp", "key"))
    heads = groups.select(F.col("key").alias("leader"), F.col("comp").alias("head"))
    grouped = stored(grouped.join(heads, "leader", "left").withColumn("head", F.coalesce("head", "leader")), "grouped-buckets")
    mixed = grouped.groupBy("band").agg(F.count("*").alias("n"), F.max(F.col("comp") != F.col("head")).alias("several")).where("several")
    rows = grouped.join(mixed.select("band", "n"), "band")
    salt = F.pmod(F.xxhash64("key"), F.ceil(F.col("n") / BLOCK))
    items = rows.join(held, "key").select("band", salt.alias("salt"), (F.col("comp") != F.col("head")).alias("outside"),
                                          F.struct("key", "comp", "text").alias("item"))
    block = lambda part, name: part.groupBy("band", "salt").agg(F.collect_list("item").alias(name)).drop("salt")
    second = stored(block(items.where("outside"), "left").join(block(items, "right"), "band").select("left", "right").mapInArrow(
        _link_blocks(threshold), "a binary, b binary"), "more-links")
    if not second.isEmpty():
        groups = connected_components(first.union(second)).withColumnRenamed("node", "key")
    return signed.select("doc_id", "key").join(groups, "key", "left").select("doc_id", "key", F.coalesce("comp", "key").alias("class"))


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, class_id`` for every row; the class is the smallest document id of the group."""
    keys = stored(near_duplicate_keys(docs, threshold, id_col, text_col), "near-duplicates")
    names = keys.where(F.col("key").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return keys.join(names, "class", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))


def _with_key(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col):
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            last = batch.num_columns - 1
            yield batch.set_column(last, batch.schema.field(last), pa.array([text_key(t) for t in texts], pa.binary()))

    return run


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group, that with the smallest id, and all rows without words."""
    keys = near_duplicate_keys(docs, threshold, id_col, text_col).where(F.col("key").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key"))
    # Names that no column of the table begins with.
    own = next(p for k in range(len(docs.columns) + 1) if not any(c.lower().startswith(p := f"near_{k}_") for c in docs.columns))
    key, kept_id, kept_key = own + "key", own + "kept_id", own + "kept_key"
    kept = stored(keys.groupBy("class").agg(first.alias("k")).select(F.col("k.doc_id").alias(kept_id), F.col("k.key").alias(kept_key)), "kept-documents")
    keyed = docs.withColumn(key, F.lit(None).cast("binary"))
    keyed = keyed.mapInArrow(_with_key(text_col), keyed.schema)
    chosen = keyed.join(kept, (F.col(key) == F.col(kept_key)) & F.col(id_col).cast("long").eqNullSafe(F.col(kept_id))).drop(kept_id, kept_key)
    return chosen.dropDuplicates([key]).union(keyed.where(F.col(key).isNull())).drop(key)
