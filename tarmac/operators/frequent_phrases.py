"""Phrases of any length that occur often, level by level.

A phrase can only be frequent if the phrases without its first and without its last word are. So each
level looks only at the places where two frequent phrases of the level before overlap, and the table of places
shrinks from level to level. Frequent phrases are numbered, not hashed, so no two are taken for one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import tokens
from tarmac.session import kept


def frequent_phrases(lines: DataFrame, min_count: int, text_col: str = "line") -> DataFrame:
    """``phrase, n_words, count`` of all phrases of two or more words with at least ``min_count`` occurrences in the
    lines. Occurrences may overlap; no phrase goes across two lines."""
    texts = kept(lines.select(F.monotonically_increasing_id().alias("text"), tokens(text_col).alias("words")), "phrase-lines")
    # Each place with the two parts of its phrase: at first two words, which a line itself holds side by side.
    both = F.arrays_zip(F.col("words").alias("id"), F.slice("words", 2, F.size("words")).alias("next"))
    pairs = texts.select("text", F.posexplode(both).alias("at", "pair")).select("text", "at", "pair.*").where(F.col("next").isNotNull())
    levels, n_words = [], 2
    following = Window.partitionBy("text").orderBy("at")
    while True:
        counts = pairs.groupBy("id", "next").agg(F.count("*").alias("count")).where(F.col("count") >= min_count)
        if levels:
            parts = levels[-1]
            counts = counts.join(parts.select(F.col("number").alias("id"), F.col("phrase").alias("start")), "id").join(
                parts.select(F.col("number").alias("next"), "last"), "next")
        else:
            counts = counts.withColumns({"start": F.col("id"), "last": F.col("next")})
        found = kept(counts.select("id", "next", F.monotonically_increasing_id().alias("number"), F.concat_ws(" ", "start", "last").alias("phrase"),
                                   "last", F.lit(n_words).alias("n_words"), "count"), f"phrases-of-{n_words}")
        levels.append(found)
        if found.isEmpty():
            break
        places = pairs.join(found.select("id", "next", "number"), ["id", "next"]).select("text", "at", F.col("number").alias("id"))
        pairs = kept(places.withColumns({"next": F.lead("id").over(following), "next_at": F.lead("at").over(following)})
                     .where(F.col("next_at") == F.col("at") + 1).drop("next_at"), "phrase-places")
        n_words += 1
    return reduce(DataFrame.union, [found.select("phrase", "n_words", "count") for found in levels])
