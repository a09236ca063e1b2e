"""Scoring later deliveries from a stored model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textlake.operators.features import fit_pair_idf, score_pair
from textlake.operators.stored_model import ModelStore
from textlake.plans import deliveries, job
from textlake.session import checkpoint_root
from textlake.sources import tables as T
from textlake.sources.lexicons import load_contraction_map, load_slang_map

SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return deliveries.score_new_deliveries(spark, sf001).collect()


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    rows = T.query_reports(spark, sf001).select(*T.REPORT_KEY, "category", "query", "keyword")
    return rows.where(F.col("loaded_at") < F.lit(SINCE)), rows.where(F.col("loaded_at") >= F.lit(SINCE))


def test_scores_equal_the_jobs_texts_and_the_old_weights(spark, sf001, scored, split_rows):
    old, new = split_rows
    lists = load_contraction_map(spark, sf001), load_slang_map(spark, sf001)
    weights = fit_pair_idf(job.prepare(old, *lists), "query", "keyword")
    want = score_pair(deliveries.final_texts(new, *lists), "query", "keyword", *weights)
    want = {(r.line_id, r.loaded_at): r for r in want.collect()}
    assert len(scored) == len(want) > 100
    for r in scored:
        w = want[r.line_id, r.loaded_at]
        assert (r.category, r.query, r.keyword) == (w.category, w.query, w.keyword)
        assert r.similarity == pytest.approx(w.similarity, abs=1e-12)


def test_predictions_are_old_categories_and_better_than_the_most_frequent_one(scored, split_rows):
    known = {r.category for r in split_rows[0].select("category").distinct().collect()}
    assert {r.predicted_category for r in scored} <= known
    labelled = [r for r in scored if r.category is not None]
    counts: dict = {}
    for r in labelled:
        counts[r.category] = counts.get(r.category, 0) + 1
    right = sum(r.category == r.predicted_category for r in labelled)
    assert right > max(counts.values())


def test_a_second_run_learns_nothing_and_changes_nothing(spark, sf001, scored, monkeypatch):
    monkeypatch.setattr(deliveries, "learn_scoring_model", lambda *_: pytest.fail("learned again"))
    writes = []
    monkeypatch.setattr(deliveries.VersionedTable, "replace", lambda *_: writes.append(1))
    assert sorted(deliveries.score_new_deliveries(spark, sf001).collect()) == sorted(scored)
    assert not writes


def test_deliveries_one_by_one_give_the_scores_of_all_at_once(spark, sf001, scored, split_rows):
    lists = load_contraction_map(spark, sf001), load_slang_map(spark, sf001)
    work = deliveries.work_dir(spark, "score_new_deliveries", sf001, "2026-06-01 00:00:00+00:00")
    model = ModelStore(spark, f"{work}/models").load()  # as a later session would
    table = deliveries.DeliveryScores(spark, f"{checkpoint_root(spark)}/test-deliveries")
    for part in (0, 1, 0):
        rows = split_rows[1].where(F.col("line_id") % 2 == part)
        table.add(model.score(deliveries.final_texts(rows, *lists)))
    assert sorted(map(str, table.read().collect())) == sorted(map(str, scored))


def test_an_unfinished_model_is_not_used(spark):
    store = ModelStore(spark, f"{checkpoint_root(spark)}/test-models")
    assert store.newest() is None
    spark.range(1).write.parquet(f"{store.path}/model=0/labels")
    assert store.newest() is None
    with pytest.raises(ValueError, match="no finished model"):
        store.load()
