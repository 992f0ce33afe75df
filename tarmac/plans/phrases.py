"""Phrases in the text files: searched for in a word index, and found by their frequency."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import frequent_phrases as levels
from tarmac.operators.word_index import find_phrases, write_word_index
from tarmac.plans.text import TOKEN_POSITIONS_SQL, TOP_WORDS_SQL, top_words
from tarmac.session import run_output
from tarmac.sources.tables import CORPUS_LINES, read_table

PHRASE_SEARCH_SQL = f"""
WITH positions AS ({TOKEN_POSITIONS_SQL}), top AS (SELECT word FROM ({TOP_WORDS_SQL}) WHERE rank <= 10)
SELECT a.word || ' ' || b.word AS phrase, file_name, line_no, CAST(count(*) AS INTEGER) AS n_hits, min(a.position) AS first_position
FROM positions a JOIN positions b USING (file_name, line_no)
WHERE b.position = a.position + 1 AND a.word IN (FROM top) AND b.word IN (FROM top)
GROUP BY a.word, b.word, file_name, line_no
"""


def phrase_search(spark: SparkSession, data_dir: str, phrases: list[list[str]] | None = None, index: str | None = None) -> DataFrame:
    """Writes a word index of the text lines and finds every line that holds one of ``phrases`` (default: all pairs of
    the ten most frequent words)."""
    if phrases is None:
        top = [row.word for row in top_words(spark, data_dir, 10).collect()]
        phrases = [list(pair) for pair in product(top, repeat=2)]
    path = write_word_index(read_table(spark, data_dir, CORPUS_LINES), index or run_output(spark, "word_index"))
    return find_phrases(spark, path, phrases)


FREQUENT_PHRASES_SQL = """
WITH RECURSIVE lines AS (
  SELECT row_number() OVER () AS id, list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS t FROM corpus_lines),
places AS (SELECT id, t, unnest(range(1, len(t))) AS pos FROM lines),
level(n, id, pos, phrase, count) AS (
  SELECT * FROM (SELECT 2, id, pos, array_to_string(t[pos:pos + 1], ' ') AS phrase, count(*) OVER (PARTITION BY t[pos:pos + 1]) AS c FROM places) WHERE c >= 50
  UNION ALL
  SELECT * FROM (
    SELECT l.n + 1, l.id, l.pos, array_to_string(p.t[l.pos:l.pos + l.n], ' ') AS phrase, count(*) OVER (PARTITION BY p.t[l.pos:l.pos + l.n]) AS c
    FROM level l JOIN lines p USING (id) WHERE l.pos + l.n <= len(p.t)) WHERE c >= 50)
SELECT DISTINCT phrase, n AS n_words, count FROM level
"""


def frequent_phrases(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """All phrases of two or more words that the text files use at least ``min_count`` times; copied files
    count too."""
    return levels.frequent_phrases(read_table(spark, data_dir, CORPUS_LINES), min_count)
