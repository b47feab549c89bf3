"""The stages of the corpus pipeline, each on documents with columns whose names
the stages use themselves. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from tickhouse.session import fresh_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality string, spans int, masked string"


def table(spark, rows):
    """rows: (doc_id, text)."""
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or ""), "mine", i, "own") for i, t in rows], COLUMNS)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["plain", "word", "text", "other"]) + str(rng.randrange(500)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Labels and a benchmark."""
    path = fresh_path(spark, "pipeline-test")
    labels = [(i, int(i % 3 > 0), 0) for i in range(0, 600, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(999, 20))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run(spark, stage, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert all((r["quality"], r.spans, r.masked) == ("mine", r.doc_id, "own") for r in rows)
    return {r.doc_id: r.text for r in rows} if len({r.doc_id for r in rows}) == len(rows) else rows


def test_keep_good(spark, folder):
    texts = {i: prose(i) if i % 3 else "junk junk " * 20 + str(i) for i in range(600)}
    kept = run(spark, pipeline.keep_good, table(spark, texts.items()), folder)
    assert kept == {i: t for i, t in texts.items() if i % 3}


def test_keep_one_of_each(spark, folder):
    text, other = prose(1), prose(2)
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (7, other), (7, other), (7, prose(3)), (8, None), (9, None)]
    kept = pipeline.keep_one_of_each(spark, table(spark, rows), folder).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(3, text + " end"), (7, other), (7, prose(3)), (8, ""), (9, "")])
    assert run(spark, pipeline.keep_one_of_each, table(spark, rows[:2]), folder) == {3: text + " end"}


def test_drop_benchmark_leaks(spark, folder):
    texts = {1: prose(1), 2: prose(2) + " " + prose(999, 20), 3: None}
    assert run(spark, pipeline.drop_benchmark_leaks, table(spark, texts.items()), folder) == {1: texts[1], 3: None}


def test_mask_secrets(spark, folder):
    docs = table(spark, [(1, "password = abcdefgh12 end"), (2, "none"), (3, None)])
    assert run(spark, pipeline.mask_secrets, docs, folder) == {1: "<assign> end", 2: "none", 3: None}
    assert {r.doc_id: r.n_chars for r in pipeline.mask_secrets(spark, docs, folder).collect()} == {1: 12, 2: 4, 3: 0}


def test_mix_to_weights(spark, folder):
    mix = pipeline.mix_to_weights(spark, table(spark, [(i, prose(i)) for i in range(40)]), folder).toPandas()
    assert sorted(mix.doc_id) == list(range(40)) and set(mix.columns) >= {"taken", "target"}


def test_empty_documents(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).isEmpty()
