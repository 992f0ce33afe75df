"""The operators of this package over their tables: ``fn(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality_rules,
    token_files,
    toxicity,
    web_archives,
)
from tarmac.llm.tokens import tokenizer_path
from tarmac.sources.tables import read_table


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to packed files and reads them back: where each document starts,
    its number of ids and their checksum."""
    folder = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_path(), end_id=2)
    return token_files.read_token_digest(spark, folder)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, those dropped as shared, and the hash of the text that is left."""
    kept = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"), report=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_mixed_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), report=True)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest others, by inner product, of every vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, from a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(docs, toxicity.fit(docs, read_table(spark, data_dir, "labels")))
    held_out = F.coalesce(toxicity.is_held_out(F.col("doc_id")), F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of personal data in each document: numbers by kind, and where they lie."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    base = personal_data.span_list(*personal_data.PATTERNS)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.span_list(*personal_data.PATTERNS, "term").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to packaged web archives and reads the records back."""
    return web_archives.read_archives(spark, web_archives.write_archives(read_table(spark, data_dir, "pages")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of test items: words, matched words and the items found."""
    found = decontamination.find_test_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
