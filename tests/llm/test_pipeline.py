"""The corpus pipeline, as a whole and stage by stage, on a small corpus made up for the tests that holds nulls, empty
texts, repeated rows and columns of its own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

MENU = "Home | Products | Contact us | Terms of use | Imprint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    say = lambda *extra: " ".join([*rng.choices(words, k=60), *extra, *rng.choices(words, k=10)]) + "."
    texts = [say("vile", "slurword", "vile") if k % 5 == 0 else f"{say()}\n{MENU}" if k % 5 == 1 else say() for k in range(150)]
    texts += [texts[2], texts[3].replace(".", " again."), None, "", " \n"]
    rows = [(k, text, "en", ["a", "b", None][k % 3], len(text or ""), k, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7], (None, say(), None, "a", 1, 1, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept_key int, size string")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_stages_one_after_another(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "line dedup", "near-duplicate removal", "source mixing", "sequence packing"]
    clean = stages["toxicity"](spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert {k for k in range(155) if k % 5 or k >= 150} | {None} == ids and clean.columns == docs.columns

    lines = stages["line dedup"](spark, clean, folder)
    assert sum(MENU in (r.text or "") for r in lines.collect()) == 1 and lines.count() == clean.count()
    assert all(r.n_chars == len(r.text) for r in lines.collect()) and lines.columns == docs.columns

    single = stages["near-duplicate removal"](spark, lines, folder)
    left = [r.doc_id for r in single.collect()]
    assert left.count(7) == 1 and 2 in left and 150 not in left and 151 not in left and {152, 153, 154} <= set(left)

    mixed = stages["source mixing"](spark, single, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0
    packed = stages["sequence packing"](spark, mixed, folder).collect()
    fill: dict = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert fill.get(r.sequence_id, 0) == r.offset and len(r.ids) == r.length
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 1024


def test_run_and_an_empty_corpus(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).count() > 0
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
