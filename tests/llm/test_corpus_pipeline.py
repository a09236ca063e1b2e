"""The stages over small made-up documents: what each one must catch, and what must stay."""

from __future__ import annotations

import random
import uuid
from pathlib import Path

import pytest

import corpus_pipeline
from textlake.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(8)
    prose = lambda n=60: " ".join("".join(rng.choices(["ra", "lo", "mi", "ten", "so", "ver"], k=rng.randint(1, 4))) for _ in range(n))
    item = prose(30)
    texts = {i: prose() for i in range(200)} | {i: f"{prose(30)} nitwit {prose(30)}" for i in range(200, 260)}
    texts |= {300: texts[5], 301: texts[6] + " so", 302: f"{prose(20)} {item} {prose(20)}", 303: f"{prose(20)} password=abcdefghijkl9 x", 304: None, 305: ""}
    path = f"{work_dir(spark, 'pipeline-test')}/{uuid.uuid4().hex}"
    rows = [(i, t, "en" if i % 3 else "de", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int(i >= 200)) for i in range(255)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_catches_its_cases_and_keeps_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    gone = {"toxicity": set(range(200, 260)), "near duplicates": {300, 301}, "benchmark decontamination": {302}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        left -= gone[name]
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), DOCUMENTS)
        assert {r.doc_id for r in docs.collect()} == left, name
    masked = docs.where("doc_id = 303").first()
    assert "[assign] x" in masked.text and masked.n_chars == len(masked.text)


def test_run_returns_the_texts_that_are_left_with_their_rates(spark, folder):
    root = Path(work_dir(spark, "any").removeprefix("file:")).parent
    tables = lambda: {str(p.parent) for p in root.rglob("_SUCCESS")}
    before = tables()
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "rate", "copies"]
    rows = {r.doc_id: r for r in result.collect()}
    assert rows.keys() == {*range(200), 303, 304, 305}
    assert all(r.rate >= 0 for r in rows.values())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.text == texts[i] for i, r in rows.items() if i != 303)
    left = tables() - before  # the result's texts, and what finding groups keeps of its links
    assert len([p for p in left if "/pipeline-" in p]) == 1 and len([p for p in left if "components" not in p]) == 1


def made_tables(spark, documents) -> str:
    path = f"{work_dir(spark, 'pipeline-test')}/{uuid.uuid4().hex}"
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_odd_tables_go_through(spark):
    schema = f"{DOCUMENTS}, `a.b` string, toxicity int, _toxicity int, rate int"
    text = "one row that was delivered twice and must stay once " * 2
    rows = [(1, text, "en", "s", 104, "x", 5, 6, 7)] * 2 + [(None, None, None, None, None, None, None, None, None), (2, "", "de", "s", 0, "y", 1, 2, 3)]
    documents = spark.createDataFrame(rows, schema)
    result = corpus_pipeline.run(spark, made_tables(spark, documents))
    assert result.columns == [*documents.columns, "rate_", "copies"]
    got = [tuple(r) for r in result.collect()]
    assert len(got) == 3 and {r[0] for r in got} == {1, 2, None}
    assert rows[0] in [r[:9] for r in got]
    assert corpus_pipeline.run(spark, made_tables(spark, documents.limit(0))).count() == 0
