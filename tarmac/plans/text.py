"""Word counts over text lines: overall, per file, per initial, top tokens, token positions and
per-initial totals; plus the same count over the shared document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import BLANK_SPLIT, WHITESPACE_SPLIT
from tarmac.operators.ranking import ranked
from tarmac.operators.tokens import by_initial, count_by, tokenize
from tarmac.session import run_output
from tarmac.sources.sinks import write_grouped, write_lines
from tarmac.sources.tables import CORPUS_LINES, DOCUMENTS, read_table

# Tokens as DuckDB sees them: split on space, tab, LF, CR and FF; empty pieces dropped.
_TOKENS_SQL = "unnest(list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> ''))"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS_LINES)


def _word_and_count(line: Column) -> list[Column]:
    """The parts before and after the last tab; a token may hold any other character."""
    count = F.substring_index(line, "\t", -1)
    return [F.left(line, F.length(line) - F.length(count) - 1).alias("word"), count.cast("bigint").alias("count")]


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>count`` lines (the count is after the last tab)."""
    return spark.read.text(path).select(*_word_and_count(F.col("value")))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT {_TOKENS_SQL} AS word FROM corpus_lines) GROUP BY word
"""


def word_counts(lines: DataFrame, text_col: str = "line", pattern: str = WHITESPACE_SPLIT) -> DataFrame:
    return count_by(tokenize(lines, text_col, pattern), "word")


def word_count(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Occurrences of every token across all lines, written as ``word<TAB>count`` text and returned
    as read back."""
    path = output or run_output(spark, "word_count")
    write_lines(word_counts(_lines(spark, data_dir)), path, ["word", "count"])
    return read_word_counts(spark, path)


def _initial_sql(pattern: str) -> str:
    return f"""
WITH t AS (
  SELECT unnest(list_filter(regexp_split_to_array(line, '{pattern}'), lambda t: t <> '')) AS word
  FROM corpus_lines)
SELECT CAST(ascii(lower(word[1])) - ascii('m') AS INTEGER) AS bucket, word, count(*) AS count
FROM t WHERE lower(word[1]) IN ('m', 'n', 'o', 'p', 'q') GROUP BY word
"""


WORD_COUNT_BY_INITIAL_SQL = _initial_sql("[ \\t\\n\\r\\f]+")
WORD_COUNT_BY_INITIAL_SPACES_SQL = _initial_sql("[ \\r\\n]+")


def initial_word_counts(lines: DataFrame, pattern: str = WHITESPACE_SPLIT, first: str = "m",
                        last: str = "q") -> DataFrame:
    return count_by(by_initial(tokenize(lines, "line", pattern), first, last), "bucket", "word")


def write_by_initial(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write per-initial counts as one sorted ``word<TAB>count`` output per bucket; read back."""
    write_grouped(counts, path, "bucket", ["word"], ["word", "count"])
    back = spark.read.text(path)
    if "bucket" not in back.columns:  # no token kept: no bucket folder was written
        back = back.withColumn("bucket", F.lit(None).cast("int"))
    return back.select(
        F.col("bucket").cast("int").alias("bucket"),
        *_word_and_count(F.col("value")))


def word_count_by_initial(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tokens starting with m-q (either case), counted and written as five outputs, one folder per
    initial, each sorted by word in binary order; returned as read back."""
    counts = initial_word_counts(_lines(spark, data_dir))
    return write_by_initial(spark, counts, output or run_output(spark, "word_count_by_initial"))


def word_count_by_initial_spaces(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """As :func:`word_count_by_initial`, splitting only on blanks and line breaks (tabs and form
    feeds stay inside tokens)."""
    counts = initial_word_counts(_lines(spark, data_dir), BLANK_SPLIT)
    return write_by_initial(spark, counts, output or run_output(spark, "word_count_by_initial_spaces"))


DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT {_TOKENS_SQL.replace('line', 'text')} AS word FROM documents)
GROUP BY word
"""


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token across the document collection (repeated documents each count)."""
    return word_counts(read_table(spark, data_dir, DOCUMENTS), "text")


TOKEN_POSITIONS_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS word
FROM (SELECT file_name, line_no,
             list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS t
      FROM corpus_lines)
"""


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its file, line and 1-based position in the line."""
    return tokenize(_lines(spark, data_dir), "line", keep=["file_name", "line_no"], position=True).select(
        "file_name", "line_no", "position", "word")


WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, {_TOKENS_SQL} AS word FROM corpus_lines) GROUP BY file_name, word
"""


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token per file (a copy under another name is another file)."""
    return count_by(tokenize(_lines(spark, data_dir), "line", keep=["file_name"]), "file_name", "word")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM (SELECT {_TOKENS_SQL} AS word FROM corpus_lines) GROUP BY word)
QUALIFY rank <= 100
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by word in code point order. The final ordering runs as
    a per-partition top-k merged on one node (``TakeOrderedAndProject``), never a full sort."""
    top = word_counts(_lines(spark, data_dir)).orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


INITIAL_COUNTS_SQL = f"""
SELECT lower(word[1]) AS initial, count(*) AS n_tokens, count(DISTINCT word) AS n_words
FROM (SELECT {_TOKENS_SQL} AS word FROM corpus_lines) GROUP BY 1
"""


def initial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences and distinct tokens per lower-cased initial character.

    Distinct tokens are counted from the per-word counts (one shuffle by word, then a small one by
    initial) rather than with a distinct aggregate over every occurrence."""
    per_word = word_counts(_lines(spark, data_dir))
    # Simple (one code point) lower-case mapping: the first code point of the full mapping.
    initial = F.substring(F.lower(F.substring("word", 1, 1)), 1, 1)
    return per_word.groupBy(initial.alias("initial")).agg(
        F.sum("count").alias("n_tokens"), F.count(F.lit(1)).alias("n_words"))


DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_FILE_SQL}),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts),
ranked AS (
  SELECT file_name, word, count, n_files,
         round(count * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / n_files), 6) AS score
  FROM scored)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, count, n_files, score
FROM ranked QUALIFY rank <= 10
"""


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: frequent in it and found in few others (count times the
    logarithm of all files over those with the word)."""
    n_files = _lines(spark, data_dir).select("file_name").distinct().count()
    counts = word_count_per_file(spark, data_dir)
    spread = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    score = F.round(F.col("count") * F.log(F.lit(float(n_files)) / F.col("n_files")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "count", "n_files", "score")


VOCABULARY_COVERAGE_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count,
       sum(count) OVER (ORDER BY count DESC, word ROWS UNBOUNDED PRECEDING) / sum(count) OVER () AS coverage
FROM ({WORD_COUNT_SQL})
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every word with its rank by frequency and the share of the text that it and all more frequent words
    make up. The rows are written as files in rank order, within and across files, and read back."""
    path = output or run_output(spark, "vocabulary_coverage")
    words = ranked(word_counts(_lines(spark, data_dir)), [F.desc("count"), F.asc("word")], "count")
    table = words.select("rank", "word", "count", (F.col("running") / F.col("total")).alias("coverage"))
    table.repartitionByRange("rank").sortWithinPartitions("rank").write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
