"""Hashed term frequencies, IDF, unit vectors and cosine scores against NumPy."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
import text_models as M
from hash_model import bucket

from textlake.operators import features as FT
from textlake.plans import models as P

N = 20


def lines(folder, both=False):
    cond = "query IS NOT NULL" + (" AND keyword IS NOT NULL" if both else "")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT line_id, epoch_us(loaded_at), query, keyword FROM '{folder}/query_reports.parquet' WHERE {cond}"
    ).fetchall()
    return {(r[0], r[1]): (r[2], r[3]) for r in rows}


def counts(text, n=N):
    v = np.zeros(n)
    for t in M.tokenize(text):
        v[bucket(t, n)] += 1
    return v


def idf_of(matrix):
    docs = (matrix > 0).sum(axis=0)
    return np.log((len(matrix) + 1) / (docs + 1)), docs


def unit(v):
    norm = np.linalg.norm(v)
    return v / norm if norm > 0 else v


def key(r):
    return (r[0], int(r[1].timestamp() * 1_000_000))


def test_tokens_follow_tokenizer_rules(spark):
    values = [" A  b ", "a\tb\n", "  ", "", "X", None]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(FT.tokens("q")).collect()]
    assert got == [M.tokenize(v) for v in values]
    assert got[0] == ["", "a", "", "b"]


@pytest.fixture(scope="module")
def data(sf001):
    src = lines(sf001)
    keys = sorted(src)
    mat = np.array([counts(src[k][0]) for k in keys])
    return src, keys, mat


def test_hashed_term_frequencies(spark, sf001, data):
    src, keys, mat = data
    got = {key(r): r[2] for r in P.hashed_term_frequencies(spark, sf001).collect()}
    assert len(got) == len(keys)
    for i, k in enumerate(keys):
        assert np.array_equal(np.array(got[k]), mat[i]), src[k]
        assert sum(got[k]) == len(M.tokenize(src[k][0]))


def test_bucket_idf(spark, sf001, data):
    _, _, mat = data
    idf, docs = idf_of(mat)
    got = sorted(P.bucket_idf(spark, sf001).collect())
    assert [r.bucket for r in got] == list(range(N))
    assert [r.docs for r in got] == list(docs)
    assert np.allclose([r.idf for r in got], idf, rtol=0, atol=1e-12)


def test_tfidf_unit_vectors(spark, sf001, data):
    _, keys, mat = data
    idf, _ = idf_of(mat)
    got = {key(r): np.array(r[2]) for r in P.tfidf_unit_vectors(spark, sf001).collect()}
    for i, k in enumerate(keys):
        assert np.allclose(got[k], unit(mat[i] * idf), atol=1e-12)
        assert abs(np.linalg.norm(got[k]) - 1) < 1e-9 or np.linalg.norm(got[k]) == 0


@pytest.mark.parametrize("shared", [False, True])
def test_query_keyword_similarity(spark, sf001, shared):
    src = lines(sf001, both=True)
    keys = sorted(src)
    q = np.array([counts(src[k][0]) for k in keys])
    kw = np.array([counts(src[k][1]) for k in keys])
    if shared:
        idf_q, _ = idf_of(np.vstack([q, kw]))
        idf_k = idf_q
        df = P.query_keyword_similarity_shared_idf(spark, sf001)
    else:
        idf_q, _ = idf_of(q)
        idf_k, _ = idf_of(kw)
        df = P.query_keyword_similarity(spark, sf001)
    got = {key(r): r[2] for r in df.collect()}
    assert len(got) == len(keys)
    for i, k in enumerate(keys):
        expected = float(np.dot(unit(q[i] * idf_q), unit(kw[i] * idf_k)))
        assert abs(got[k] - min(max(expected, 0.0), 1.0)) < 1e-9
        assert 0.0 <= got[k] <= 1.0


def test_identical_texts_score_one_only_with_shared_idf(spark):
    rows = [("cheap flights madrid", "cheap flights madrid"), ("hotel deals", "hotel rome"), ("tiny", "")]
    df = spark.createDataFrame(rows * 3 + [("other words here", "some keyword")], "query string, keyword string")
    shared = FT.column_similarity(df, "query", "keyword", shared_idf=True).collect()
    assert abs(shared[0].similarity - 1.0) < 1e-12
    separate = FT.column_similarity(df, "query", "keyword").collect()
    assert all(0.0 <= r.similarity <= 1.0 for r in separate)


def test_scoring_plan_has_no_join_or_python(spark, sf001):
    plan = P.query_keyword_similarity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_term_counts_law(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([""],)], "t array<string>")
    got = {r.term: (r.total, r.docs, r.rank) for r in FT.term_counts(df, "t", top=2).collect()}
    assert got == {"a": (3, 2, 0), "": (1, 1, 1)}


def test_category_similarity_summary_aggregates_the_row_scores(spark, sf001):
    from collections import defaultdict

    from pyspark.sql import functions as F

    from textlake.plans.text import report_lines

    lines = report_lines(spark, sf001, "query", "keyword", "category").where(
        F.col("query").isNotNull() & F.col("keyword").isNotNull() & F.col("category").isNotNull()
    )
    scored = FT.column_similarity(lines, "query", "keyword").collect()
    groups = defaultdict(list)
    for r in scored:
        groups[r.category.strip(" ").lower()].append(r.similarity)
    got = {r.category: r for r in P.category_similarity_summary(spark, sf001).collect()}
    assert set(got) == set(groups)
    for category, sims in groups.items():
        r = got[category]
        assert r.lines == len(sims)
        assert r.mean_similarity == pytest.approx(sum(sims) / len(sims))
        assert r.share_unmatched == pytest.approx(sum(1 for s in sims if s == 0.0) / len(sims))
    assert any(0 < r.share_unmatched < 1 for r in got.values())


def test_tfidf_pipeline_equals_unit_vectors(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from textlake.plans.text import report_lines

    lines = report_lines(spark, sf001, "query").where(F.col("query").isNotNull())
    model = FT.fit_tfidf(lines, "query", out="v")
    got = {
        (r.line_id, r.loaded_at): r.v
        for r in model.transform(lines).select("line_id", "loaded_at", vector_to_array("v").alias("v")).collect()
    }
    expected = {(r.line_id, r.loaded_at): r.vector for r in P.tfidf_unit_vectors(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert np.allclose(got[k], v, atol=1e-12)


def test_split_tables_join_back_to_the_row_scores(spark, sf001):
    from pyspark.sql import functions as F

    from textlake.plans.text import report_lines

    lines = report_lines(spark, sf001, "query", "keyword").where(F.col("query").isNotNull() & F.col("keyword").isNotNull())
    key = ["line_id", "loaded_at"]
    wq, wk = FT.fit_pair_idf(lines, "query", "keyword")
    left = FT.counts_array(lines.select(*key, FT.tokens("query").alias("_t")), "_t", "qc").select(*key, FT.unit_tfidf(F.col("qc"), wq).alias("qv"))
    right = FT.counts_array(lines.select(*key, FT.tokens("keyword").alias("_t")), "_t", "kc").select(*key, FT.unit_tfidf(F.col("kc"), wk).alias("kv"))
    scores = FT.align_features(left, right, key).select(*key, FT.dot(F.col("qv"), F.col("kv")).alias("s"))
    joined = FT.attach_scores(scores, FT.column_similarity(lines, "query", "keyword"), key).collect()
    assert len(joined) == lines.count()
    for r in joined:
        assert r.s == pytest.approx(r.similarity, abs=1e-12)
