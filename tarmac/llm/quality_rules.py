"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few signals of junk (marks for words, capitals, repeated lines and phrases, and so
on). For each language and signal, candidate cutoffs are tested from the most lenient to the strictest:
a cutoff passes if the exact binomial (Clopper-Pearson) upper bound on the share of good documents it
rejects stays within the rule's allowance. Testing stops at the first one that fails, which needs no
correction along the sequence; across languages and signals the error level is divided by their number.
Of the cutoffs that pass, the rule takes the one that separates bad labelled documents from good ones best.
So with confidence ``1 - error`` no language loses more than ``max_loss`` of its good documents.

Rules: a null or empty text has no words and fails the base rules. A language with too few good labelled
documents to certify a cutoff gets none, and keeps all that pass the base rules. Documents labelled both
ways count as bad. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.batches import by_size
from tarmac.llm.perfect_hash import mix
from tarmac.llm.storage import stored
from tarmac.llm.words import WordTable, windows

WHITE, SYMBOLS, CAPITALS = b" \t\n\x0b\f\r", b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines", "n_distinct_words"]
#: Signals of junk as shares between 0 and 1, from the counts.
SIGNALS = {
    "symbols": ("n_symbols", "word_chars"), "repeated_phrases": ("n_repeat_words", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"), "marks": ("n_marks", "n_words"), "few_words": ("n_same_words", "n_words"),
}
#: Candidate cutoffs split the range of a signal into so many steps.
STEPS = 50

_words = WordTable()


def text_counts(texts: list[str | None]) -> dict[str, np.ndarray]:
    words, sizes = _words.flat(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), sizes)
    with np.errstate(over="ignore"):
        own = mix(owner.astype(np.uint64) + np.uint64(1))
    value, at = windows(words, owner, 3)
    value = value ^ own[at]
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(order) else at
    held = np.zeros(len(words), bool)
    for k in range(3):
        held[twice + k] = True
    distinct = np.bincount(owner[np.unique(words ^ own, return_index=True)[1]], minlength=n)
    rows = []
    for text in texts:
        data, seen, again = (text or "").encode(), set(), 0
        lines = (text or "").split("\n")
        for line in lines:
            if line in seen:
                again += bool(line.strip(" \t\n\x0b\f\r"))
            else:
                seen.add(line)
        left = [len(data) - len(data.translate(None, kind)) for kind in (WHITE, SYMBOLS, CAPITALS, b"!?")]
        rows.append((len(text or "") - left[0], left[1], again, left[2], left[3], len(lines)))
    chars, symbols, dup, capitals, marks, lines = (np.array(x, np.int64) for x in zip(*rows))
    return dict(zip(COUNTS, [sizes, chars, symbols, dup, np.bincount(owner[held], minlength=n), capitals, marks, lines, distinct]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        counts = text_counts(batch["text"].to_pylist())
        yield pa.record_batch([batch["doc_id"], batch["stratum"], *(pa.array(counts[c]) for c in COUNTS)], names=["doc_id", "stratum", *COUNTS])


def loss_bound(rejected: int, good: int, error: float) -> float:
    """Upper Clopper-Pearson bound: the largest rate at which at most ``rejected`` of ``good`` would
    still happen with probability ``error``."""
    if rejected >= good:
        return 1.0

    def at_most(p: float) -> float:
        terms = (math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(p) + (good - k) * math.log1p(-p)
                 for k in range(rejected, -1, -1))
        total = 0.0
        for term in terms:
            total += (x := math.exp(term))
            if x < total * 1e-17:
                break
        return total

    low, high = rejected / good, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if at_most(middle) > error else (low, middle)
    return high


def step(signal: str) -> Column:
    """The step of the signal's range that a document lies in."""
    part, whole = SIGNALS[signal]
    top = F.col("n_words") - F.col("n_distinct_words") if part == "n_same_words" else F.col(part)
    return F.least(F.lit(STEPS), F.ceil(F.lit(STEPS) * top / F.greatest(F.col(whole), F.lit(1)))).cast("int")


def certified_cutoffs(labelled: DataFrame, max_loss: float, error: float) -> list[tuple[str | None, str, int]]:
    """``(stratum, signal, last step that passes)`` from the counts of documents labelled ``good`` or not."""
    allowance = max_loss / len(SIGNALS)
    least = math.log(len(SIGNALS) / error) / allowance / 2  # with fewer, no cutoff could pass
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), step(s).alias("step")) for s in SIGNALS]))
    table = labelled.select("stratum", "good", steps.alias("s")).groupBy("stratum", "good", "s.signal", "s.step").agg(F.count("*").alias("n"))
    large = labelled.where("good").groupBy("stratum").agg(F.count("*").alias("size")).where(F.col("size") >= least).select(F.col("stratum").alias("t"))
    found: dict[tuple[str | None, str], tuple[list[int], list[int]]] = {}
    for r in table.join(large, F.col("stratum").eqNullSafe(F.col("t"))).collect():  # few rows for each large stratum
        found.setdefault((r.stratum, r.signal), ([0] * (STEPS + 1), [0] * (STEPS + 1)))[r.good][r.step] = r.n
    cutoffs = []
    for (stratum, signal), (bad, good) in found.items():
        lost = caught = gain = 0
        last = None
        for k in range(STEPS - 1, -1, -1):
            lost, caught = lost + good[k + 1], caught + bad[k + 1]
            if loss_bound(lost, sum(good), error / len(found)) > allowance:
                break
            if caught - lost > gain:
                last, gain = k, caught - lost
        if last is not None:
            cutoffs.append((stratum, signal, last))
    return cutoffs


def judge_documents(docs: DataFrame, labels: DataFrame, max_loss: float = 0.05, error: float = 0.05, id_col: str = "doc_id",
                    text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` (under 50 words, or over half of them in repeated
    phrases) and ``kept`` for every row; ``failed`` lists the signals over their cutoffs."""
    counts = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                                F.col(stratum_col).cast("string").alias("stratum")).mapInArrow(
        _count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in COUNTS)), "text-counts")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("doc_id"))
             .agg((F.min(label_col) > 0).alias("good")))
    cutoffs = certified_cutoffs(counts.where(~base).join(known, "doc_id"), max_loss, error)
    judged = counts.withColumn("base_failed", base)
    if not cutoffs:
        return judged.withColumn("failed", F.array().cast("array<string>")).withColumn("kept", ~F.col("base_failed"))
    spark = docs.sparkSession
    rules = spark.createDataFrame(cutoffs, "t string, signal string, last int").groupBy("t").agg(
        F.map_from_entries(F.collect_list(F.struct("signal", "last"))).alias("last"))
    over = [F.when(step(s) > F.col("last")[s], F.lit(s)) for s in SIGNALS]
    return (judged.join(F.broadcast(rules), F.col("stratum").eqNullSafe(F.col("t")), "left")  # one row a certified language
            .withColumn("failed", F.array_compact(F.array(*over))).drop("t", "last")
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))
