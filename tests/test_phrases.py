"""The word index and the phrase searches on a few lines made up for the tests."""

from __future__ import annotations

import pytest

from tarmac.operators import frequent_phrases as levels
from tarmac.operators.frequent_phrases import frequent_phrases
from tarmac.operators.ranking import ranked
from tarmac.operators.word_index import find_phrases, write_word_index
from pyspark.sql import functions as F

LINES = [("f", 1, "a a a b"), ("f", 2, "b\ta  a"), ("g", 1, " a b "), ("g", 999, "c a b c a b"), ("g", 1001, ""), ("g", 5000, "x y z w v")]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def _found(spark, index, *phrases):
    return sorted(tuple(r) for r in find_phrases(spark, index, [p.split() for p in phrases]).collect())


def test_phrases_of_any_length(spark, lines, tmp_path):
    index = write_word_index(lines, str(tmp_path / "index"))
    assert _found(spark, index, "a a") == [("a a", "f", 1, 2, 1), ("a a", "f", 2, 1, 2)]
    assert _found(spark, index, "a b c a b", "x y z w v", "b c") == [
        ("a b c a b", "g", 999, 1, 2), ("b c", "g", 999, 1, 3), ("x y z w v", "g", 5000, 1, 1)]
    assert _found(spark, index, "a") == [("a", "f", 1, 3, 1), ("a", "f", 2, 2, 2), ("a", "g", 1, 1, 1), ("a", "g", 999, 2, 2)]
    assert _found(spark, index, "a c", "nowhere", "b b") == []
    assert _found(spark, index) == []
    with pytest.raises(ValueError):
        find_phrases(spark, index, [[]])


def test_a_frequent_word_spans_several_rows(spark, tmp_path):
    many = spark.range(5_000).select(F.lit("f").alias("file_name"), F.col("id").alias("line_no"), F.lit("same word").alias("line"))
    index = write_word_index(many, str(tmp_path / "index"))
    rows = spark.read.parquet(index).where("word = 'same'").select(F.size("lines").alias("n")).collect()
    assert [r.n for r in rows] == [1_000] * 5
    assert find_phrases(spark, index, [["same", "word"]]).count() == 5_000


def test_many_phrases_shuffle_each_place_once(spark, lines, tmp_path):
    """However many phrases a word stands in, its places are brought together by line in one shuffle."""
    index = write_word_index(lines, str(tmp_path / "index"))
    found = find_phrases(spark, index, [[x, y] for x in "abc" for y in "abc"] + [["a b", "c"]])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(tuple(r) for r in found.where("file_name = 'g'").collect()) == [
        ("a b", "g", 1, 1, 1), ("a b", "g", 999, 2, 2), ("b c", "g", 999, 1, 3), ("c a", "g", 999, 2, 1)]


def test_lines_that_come_twice_count_once(spark, lines, tmp_path):
    index = write_word_index(lines.union(lines), str(tmp_path / "index"))
    assert _found(spark, index, "a a", "b") == [("a a", "f", 1, 2, 1), ("a a", "f", 2, 1, 2), ("b", "f", 1, 1, 4), ("b", "f", 2, 1, 1),
                                                ("b", "g", 1, 1, 2), ("b", "g", 999, 2, 3)]


def test_long_phrases_are_found_whole(spark):
    text = " ".join(f"w{k}" for k in range(12))
    rows = spark.createDataFrame([(text,), (f"start {text}",), (f"{text} end",), ("w0 w1",), (None,)], "line string")
    got = {r.phrase: (r.n_words, r["count"]) for r in frequent_phrases(rows, 3).collect()}
    words = text.split()
    want = {" ".join(words[i:j]): (j - i, 4 if (i, j) == (0, 2) else 3) for i in range(12) for j in range(i + 2, 13)}
    assert got == want


def test_phrases_of_repeated_blank_and_missing_lines(spark):
    rows = spark.createDataFrame([("a a a",), ("a\ta  a ",), ("a",), ("",), (" \t",), (None,), ("b a",)], "line string")
    assert sorted(tuple(r) for r in frequent_phrases(rows, 2).collect()) == [("a a", 2, 4), ("a a a", 3, 2)]
    assert frequent_phrases(rows.where("line is null"), 1).collect() == []


def test_counting_phrases_shuffles_only_counts(spark, monkeypatch):
    """The places of a line are brought together once for each length, and not again to count the phrases."""
    plans, write = {}, levels.kept

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(levels, "kept", kept)
    rows = spark.createDataFrame([("a b c d",)] * 3, "line string")
    assert frequent_phrases(rows, 3).count() == 6
    counted = [plan for name, plan in plans.items() if name.startswith("phrases-of-")]
    assert len(counted) == 4 and not any("Window" in plan for plan in counted)


def test_ranks_run_on_across_partitions(spark):
    rows = spark.range(10_000).select((F.col("id") * 7919 % 10_007).alias("key"), (F.col("id") % 5).alias("n"))
    got = ranked(rows, [F.desc("key")], "n").orderBy("rank").collect()
    total = 0
    for k, (row, key) in enumerate(zip(got, sorted((r.key for r in rows.collect()), reverse=True)), 1):
        total += row.n
        assert (row.rank, row.key, row.running, row.total) == (k, key, total, 20_000)
