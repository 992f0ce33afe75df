"""A word index of text lines, and phrase search in it.

The index holds, for each word, the lines it stands in and its positions there. A word's lines are cut
into stretches of 1,000 line numbers of one file, so a frequent word is spread over many rows, and the
rows are sorted by word, so a search reads only the parts of the files that can hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.tokens import tokenize

STRETCH = 1000


def write_word_index(lines: DataFrame, path: str, text_col: str = "line") -> str:
    """Writes the index of ``lines(file_name, line_no, <text_col>)`` to the new folder ``path``: one row per
    ``word``, ``file_name`` and ``stretch``, with ``lines`` (``line_no`` and the sorted ``positions``)."""
    order = ["word", "file_name", "stretch"]
    # Dealt out in the order of the index before grouping, the words are shuffled only once.
    words = tokenize(lines, text_col, keep=["file_name", "line_no"], position=True).withColumn(
        "stretch", F.floor(F.col("line_no") / STRETCH)).repartitionByRange(*order)
    found = F.collect_list("position")
    places = words.groupBy(*order, "line_no").agg(
        F.when(F.size(found) > 1, F.array_sort(F.array_distinct(found))).otherwise(found).alias("positions"))
    rows = places.groupBy(*order).agg(F.array_sort(F.collect_list(F.struct("line_no", "positions"))).alias("lines"))
    rows.sortWithinPartitions(*order).write.parquet(path)
    return path


def find_phrases(spark: SparkSession, index: str, phrases: list[list[str]]) -> DataFrame:
    """``phrase, file_name, line_no, n_hits, first_position`` for every line that holds a phrase, a list of words
    that follow one another directly. Occurrences may overlap.

    The places of all words that stand in some phrase are brought together by line, once however many
    phrases a word stands in. In each line, as many of them as a phrase has words are read from every place
    on; if no other word lies between them, they are looked up among the phrases."""
    if not all(phrases):
        raise ValueError("a phrase needs at least one word")
    # Words of a text hold no blank, so a phrase with a blank inside a word is nowhere.
    wanted = [p for p in phrases if not any(" " in word for word in p)]
    terms = spark.createDataFrame([(phrase,) for phrase in sorted({" ".join(p) for p in wanted})], "phrase string")
    rows = spark.read.parquet(index).where(F.col("word").isin(sorted({word for p in wanted for word in p})))
    places = rows.select("word", "file_name", F.explode("lines").alias("at")).select(
        "word", "file_name", "at.line_no", F.explode("at.positions").alias("position"))
    line = Window.partitionBy("file_name", "line_no").orderBy("position")

    def phrase_of(n: int) -> Column:
        last = F.lead("position", n - 1).over(line)
        return F.when(last == F.col("position") + n - 1, F.concat_ws(" ", F.collect_list("word").over(line.rowsBetween(0, n - 1))))

    read = places.select("file_name", "line_no", "position", F.array(*[phrase_of(n) for n in sorted({len(p) for p in wanted})]).cast("array<string>").alias("read"))
    found = read.select("file_name", "line_no", "position", F.explode("read").alias("phrase")).join(F.broadcast(terms), "phrase")
    return found.groupBy("phrase", "file_name", "line_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"), F.min("position").alias("first_position"))
