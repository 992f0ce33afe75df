"""Test questions and answers that turn up in training texts.

Texts and test items are reduced to lower-case words. Every run of ten words of an item (a shorter item
as a whole) is a key of one Aho-Corasick automaton over word numbers, so a text is scanned once, however
many items there are, and all its matches are found. Matched words are mapped back to their place in the
original text.

An automaton takes about 80 bytes for each of its nodes, and a node is needed for nearly every word of every
key. Test items of more than ``PART_WORDS`` words in all are therefore spread over several automatons: a task then holds a
larger stretch of texts and scans it with one after the other, so its memory is bounded whatever the size
of the test set.

Rules: a null text or one without words holds nothing and is never contaminated. Items that are null or without words are
never found. Rows that repeat an item's id are parts of one item; items without an id share the empty id. An
empty table of texts gives an empty result; without items no text is contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import SLICE_BYTES, by_size
from tarmac.llm.storage import new_file, resolve, shared_folder

WINDOW = 10
PART_WORDS = 100_000
#: Text that a task scans with one automaton before it loads the next.
STRETCH_BYTES = 64 << 20
FOUND = "doc_id long, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"

_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def plain(text: str | None) -> bytes:
    """The text's words in lower case (A-Z only), with blanks for everything between them."""
    return (text or "").encode().translate(_WORD_BYTES)


def _write_items(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, parts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            uri, system, path = new_file(folder, ".arrow")
            table = pa.table({"item": pa.array(items, pa.string()), "words": pa.array(parts, pa.binary())})
            with system.open_output_stream(path) as f, pa.ipc.new_file(f, table.schema) as out:
                out.write_table(table)
            return pa.record_batch([pa.array([uri])], names=["file"])

        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
                words = plain(text).split()
                # Neighbouring parts share nine words, so that each window lies in one of them.
                for first in range(0, max(len(words) - WINDOW + 1, min(len(words), 1)), PART_WORDS):
                    part = words[first:first + PART_WORDS + WINDOW - 1]
                    if size and size + len(part) > PART_WORDS + WINDOW:
                        yield flush()
                        items, parts, size = [], [], 0
                    items.append(item)
                    parts.append(b" ".join(part))
                    size += len(part)
        if items:
            yield flush()

    return run


class Finder:
    """The automaton of one file of test items."""

    def __init__(self, items: list[str], texts: list[bytes]):
        import ahocorasick

        self._numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item, text in zip(items, texts):
            words = tuple(self._numbers.setdefault(w, len(self._numbers) + 1) for w in text.split())
            for k in range(max(len(words) - WINDOW, 0) + 1):
                windows.setdefault(words[k:k + WINDOW], set()).add(item)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for k, key in enumerate(windows):
            self._automaton.add_word(key, k)
        self._automaton.make_automaton()
        self._lengths = np.array([len(key) for key in windows], np.int64)
        self._items = list(windows.values())

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, set[str]]:
        """First and last word of every match, and the items they belong to."""
        matches = list(self._automaton.iter(tuple(map(self._numbers.get, text.split(), repeat(0)))))
        if not matches:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), set()
        last, key = np.array(matches, np.int64).T
        return last - self._lengths[key] + 1, last, set().union(*(self._items[k] for k in set(key.tolist())))


@lru_cache(maxsize=1)
def _finder(uri: str) -> Finder:
    system, path = resolve(uri)
    with system.open_input_file(path) as f:
        table = pa.ipc.open_file(f).read_all()
    return Finder(table["item"].to_pylist(), table["words"].to_pylist())


def _spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Where runs of matched words lie in the original text, in code points."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    ends = [m.span() for m in _WORD.finditer(text)]
    return [{"start": ends[a][0], "end": ends[b - 1][1]} for a, b in edges.reshape(-1, 2).tolist()]


def _scan(files: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", SLICE_BYTES if len(files) < 2 else STRETCH_BYTES):
            original = batch["text"].to_pylist()
            texts = [plain(text) for text in original]
            hits: dict[int, list] = {}
            for uri in files:
                finder = _finder(uri)
                for i, text in enumerate(texts):
                    first, last, items = finder.find(text)
                    if items:
                        hits.setdefault(i, []).append((first, last, items))
            n_words, n_hit, spans, items = [len(text.split()) for text in texts], [0] * len(texts), [[]] * len(texts), [[]] * len(texts)
            for i, found in hits.items():
                open_matches = np.zeros(n_words[i] + 1, np.int64)
                for first, last, _ in found:
                    np.add.at(open_matches, first, 1)
                    np.add.at(open_matches, last + 1, -1)
                hit = (np.cumsum(open_matches[:-1]) > 0).astype(np.int8)
                n_hit[i], spans[i], items[i] = int(hit.sum()), _spans(original[i], hit), sorted(set().union(*(f[2] for f in found)))
            yield pa.record_batch([batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(items, pa.list_(pa.string()))], names=["doc_id", "n_words", "n_hit", "spans", "items"])

    return run


def find_test_items(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words``, the number of words inside matches (``n_hit``), the matched
    ``spans`` of the text, and the ids of the ``items`` found, sorted as text."""
    items = tests.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")).distinct()
    # The number of tasks follows the text, so that small test sets make one automaton.
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = items.repartition(1 + size // (6 * PART_WORDS), "item", "text")
    written = parts.mapInArrow(_write_items(shared_folder(docs.sparkSession, "test-items")), "file string")
    files = [row.file for row in written.collect()]  # one name for up to 100,000 words
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scan(files), FOUND)
