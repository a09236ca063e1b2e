"""Domain posteriors and fitted rates on small texts."""

from __future__ import annotations

import logging
import random

import pytest
from pyspark.sql import functions as F

from textlake.llm.source_mixing import fit_rates, mix_documents, rate_documents

VOCABULARY = {"a": "sun moon star sky cloud rain wind".split(), "b": "loan bank rate bond fund cash debt".split()}


def texts(n: int, domain: str, rng: random.Random) -> list[str]:
    return [" ".join(rng.choices(VOCABULARY[domain], k=rng.randint(5, 60))) for _ in range(n)]


def test_expected_tokens_meet_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, t, "x") for i, t in enumerate([*texts(300, "a", rng), *texts(60, "b", rng), None, "", "sun bank " * 9])]
    labelled = [(t, d) for d in "ab" for t in texts(40, d, rng)] + [(None, "a"), ("sun", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    got = mix_documents(documents, spark.createDataFrame(labelled, "text string, domain string"), {"a": 0.3, "b": 0.7, "unseen": 5.0}).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    total = sum(r.n_tokens for r in got)
    for domain, share in (("a", 0.3), ("b", 0.7)):
        assert sum(r.n_tokens * r.rate * r.domains[domain] for r in got) / total == pytest.approx(share, abs=0.001)
        assert sum(r.n_tokens * r.copies * r.domains[domain] for r in got) / total == pytest.approx(share, abs=0.06)
    of = {r.doc_id: r for r in got}
    assert of[0].domains["a"] > 0.95 and of[300].domains["b"] > 0.95 and 0.1 < of[362].domains["a"] < 0.9
    assert of[360].n_tokens == of[361].n_tokens == 0


def test_empty_documents_and_missing_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labelled = spark.createDataFrame([("sun moon", "a")], "text string, domain string")
    assert mix_documents(empty, labelled, {"a": 1.0}).count() == 0
    documents = spark.createDataFrame([(1, "sun moon"), (2, None)], "doc_id long, text string")
    for rows in (labelled, labelled.limit(0)):  # nothing teaches domain b
        got = mix_documents(documents, rows, {"b": 1.0}).collect()
        assert sorted((r.n_tokens, r.rate, r.copies) for r in got) == [(0, 1.0, 1), (2, 1.0, 1)]


def shares(weighted, targets):
    rated = weighted.withColumn("rate", fit_rates(weighted, targets))
    tokens = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("p")[d]) / F.sum("n_tokens") for d in range(len(targets))]
    return list(rated.agg(*tokens).first())


def test_targets_are_met_when_one_domain_has_nearly_all_documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        others = [rng.random() * 0.047 for _ in range(3)]
        p = [1 - sum(others), *others]
        if i % 170 == 0:
            d = 1 + i // 170 % 3
            p[0], p[d] = p[d], p[0]
        rows.append((rng.randint(20, 800), p))
    weighted = spark.createDataFrame(rows, "n_tokens long, p array<double>").cache()
    assert shares(weighted, [0.55, 0.15, 0.15, 0.15]) == pytest.approx([0.55, 0.15, 0.15, 0.15], abs=0.0002)


def test_targets_out_of_reach_are_reported(spark, caplog):
    weighted = spark.createDataFrame([(10, [0.7, 0.3])] * 5, "n_tokens long, p array<double>")
    with caplog.at_level(logging.WARNING, "textlake"):
        got = shares(weighted, [0.2, 0.8])
    assert "off its target" in caplog.text and got[0] / got[1] == pytest.approx(7 / 3)


def test_rated_documents_keep_their_columns(spark):
    rng = random.Random(6)
    rows = [(i, t, "old", i, -1.0) for i, t in enumerate([*texts(90, "a", rng), *texts(30, "b", rng), None])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, rate string, `a.b` int, p double")
    labelled = spark.createDataFrame([(t, d) for d in "ab" for t in texts(40, d, rng)], "text string, domain string")
    targets = {"a": 0.5, "b": 0.5}
    got = rate_documents(documents, labelled, targets)
    assert got.columns == [*documents.columns, "rate_", "copies"]
    want = {r.doc_id: (r.rate, r.copies) for r in mix_documents(documents, labelled, targets).collect()}
    for r in got.collect():
        assert tuple(r)[:5] == rows[r.doc_id]
        assert (r["rate_"], r.copies) == (pytest.approx(want[r.doc_id][0]), want[r.doc_id][1])


def test_a_few_documents_are_not_read_without_end(spark, caplog):
    rows = [(100, [0.99, 0.01])] * 999 + [(100, [0.01, 0.99])]
    weighted = spark.createDataFrame(rows, "n_tokens long, p array<double>")
    with caplog.at_level(logging.WARNING, "textlake"):
        rates = weighted.withColumn("rate", fit_rates(weighted, [0.5, 0.5], max_rate=8)).agg(F.max("rate")).first()[0]
    assert rates == pytest.approx(8) and "off its target" in caplog.text
