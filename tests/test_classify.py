"""Classifier quality floors and the laws tying its outputs together."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textlake.operators import classify
from textlake.plans import models as P
from textlake.plans.reports import landing_page_text
from textlake.sources import tables as T


def majority_share(rows):
    labels = [r.label for r in rows]
    return max(labels.count(x) for x in set(labels)) / len(labels)


@pytest.fixture(scope="module")
def predictions(spark, sf001):
    return P.classify_query_categories(spark, sf001).collect()


def test_predictions_cover_every_row_and_beat_the_floor(spark, sf001, predictions):
    lines = T.query_reports(spark, sf001).where("query IS NOT NULL").select("line_id", "loaded_at").distinct().count()
    assert len(predictions) == lines
    labels = {r.label for r in P.index_category_labels(spark, sf001).collect()}
    assert all(r.prediction in labels for r in predictions)
    test = [r for r in predictions if r.is_test and r.label is not None]
    accuracy = sum(r.prediction == r.label for r in test) / len(test)
    assert accuracy >= 0.6
    assert accuracy > majority_share(test)


def test_accuracy_confusion_and_recall_agree(spark, sf001, predictions):
    acc = P.classifier_accuracy(spark, sf001).first()
    test = [r for r in predictions if r.is_test and r.label is not None]
    assert acc.test_rows == len(test)
    assert acc.correct == sum(r.prediction == r.label for r in test)
    confusion = P.category_confusion_counts(spark, sf001).collect()
    assert sum(r.rows for r in confusion) == acc.test_rows
    pr = P.category_precision_recall(spark, sf001).collect()
    weighted = sum(r.support * r.recall for r in pr if r.recall is not None) / sum(r.support for r in pr)
    assert abs(weighted - acc.accuracy) < 1e-12
    for r in pr:
        if r.precision is not None and r.recall is not None and r.precision + r.recall > 0:
            assert abs(r.f1 - 2 * r.precision * r.recall / (r.precision + r.recall)) < 1e-12


@pytest.mark.parametrize("query, floor", [("classify_categories_forest", 0.0), ("classify_categories_tfidf", 0.55)])
def test_dormant_variants_beat_the_majority(spark, sf001, query, floor):
    rows = getattr(P, query)(spark, sf001).collect()
    test = [r for r in rows if r.is_test and r.label is not None]
    accuracy = sum(r.prediction == r.label for r in test) / len(test)
    assert accuracy > max(floor, majority_share(test))


def test_unlabelled_rows_get_a_known_category(spark, sf001):
    got = P.predict_unlabelled_categories(spark, sf001).collect()
    reports = T.query_reports(spark, sf001)
    expected = reports.where("category IS NULL AND query IS NOT NULL").select("line_id", "loaded_at").distinct().count()
    assert len(got) == expected > 0
    known = {r.category for r in reports.where("category IS NOT NULL").select("category").distinct().collect()}
    assert all(r.predicted_category in known for r in got)


def test_landing_pages_agree_with_their_keyword_category(spark, sf001):
    got = P.classify_landing_pages(spark, sf001)
    pages = T.landing_pages(spark, sf001).select("page_id", "keyword_id")
    truth = T.ad_keywords(spark, sf001).where("category IS NOT NULL").select("keyword_id", "category")
    joined = got.join(pages, "page_id").join(truth, "keyword_id").collect()
    assert joined
    agree = sum(r.predicted_category == r.category for r in joined) / len(joined)
    cats = [r.category for r in joined]
    assert agree > max(cats.count(c) for c in set(cats)) / len(cats)
    with_text = landing_page_text(spark, sf001).where((F.col("text").isNotNull()) & (F.col("text") != "")).count()
    assert got.count() == with_text


def test_drift_shares_sum_to_one_and_accuracy_beats_the_majority(spark, sf001, predictions):
    rows = P.classifier_drift_by_month(spark, sf001).collect()
    months = sorted({r.month for r in rows})
    categories = {r.category for r in rows}
    assert len(rows) == len(months) * len(categories) == len({(r.month, r.category) for r in rows})
    right = total = 0
    for i, month in enumerate(months):
        own = [r for r in rows if r.month == month]
        assert {(r.older, r.accuracy, r.test_rows) for r in own} == {(i < (len(months) + 1) // 2, own[0].accuracy, own[0].test_rows)}
        assert abs(sum(r.label_share for r in own) - 1) < 1e-9
        assert abs(sum(r.predicted_share for r in own) - 1) < 1e-9
        right, total = right + own[0].accuracy * own[0].test_rows, total + own[0].test_rows
    test = [r for r in predictions if r.is_test and r.label is not None]
    assert total == len(test)
    assert right / total > max(0.6, majority_share(test))


def test_terms_beyond_a_full_vocabulary_are_learned(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(classify, "VOCABULARY_SIZE", 2)
    rare = {"travel": ["flight", "hotel", "cruise"], "garden": ["spade", "seeds", "hedge"]}
    rows = [(f"buy cheap {word}", category) for category, words in rare.items() for word in words for _ in range(5)]
    df = spark.createDataFrame(rows, "query string, category string")
    labels = classify.index_labels(df)
    model = classify.train(classify.attach_labels(df, labels), labels)
    assert set(model.model.stages[0].vocabulary) == {"buy", "cheap"}
    got = model.predict_category(df)
    assert set(got.columns) == {*df.columns, "prediction", "predicted_category"}
    assert all(r.category == r.predicted_category for r in got.collect())
    # The features are stored and loaded with the model.
    model.model.save(str(tmp_path / "model"))
    model.model = type(model.model).load(str(tmp_path / "model"))
    assert all(r.category == r.predicted_category for r in model.predict_category(df).collect())


def test_a_large_model_is_fitted_without_the_optimiser_on_the_driver(spark, monkeypatch, tmp_path):
    """It must predict what the regression fitted on the driver predicts, also when loaded again."""
    words = {"travel": ["flight", "hotel", "cruise"], "garden": ["spade", "seeds", "hedge"], "music": ["guitar", "drum"]}
    # Made-up queries, some without any word that tells the category.
    rows = [(f"{a} {b}", c) for c, own in words.items() for a in ["buy", "cheap", *own] for b in own] + [("buy", "music"), ("", "travel")]
    df = spark.createDataFrame(rows, "query string, category string")
    labels = classify.index_labels(df)
    data = classify.attach_labels(df, labels)
    small = classify.train(data, labels)
    monkeypatch.setattr(classify, "DRIVER_CELLS", 0)
    monkeypatch.setattr(classify, "LogisticRegression", None)
    monkeypatch.setattr(classify.softmax, "BLOCK_CELLS", 9)  # several blocks of features
    large = classify.train(data, labels)

    def predicted(model):
        return sorted((r.query, r.predicted_category) for r in model.predict_category(df).collect())

    expected = predicted(small)
    assert predicted(large) == expected
    large.model.save(str(tmp_path / "model"))
    large.model = type(large.model).load(str(tmp_path / "model"))
    assert predicted(large) == expected


def test_a_large_model_passes_through_the_driver_in_blocks_only(spark, monkeypatch):
    whole = []
    broadcast = type(spark.sparkContext).broadcast

    def watched(context, value):
        whole.append(getattr(value, "size", 0) if getattr(value, "ndim", 0) == 2 else 0)
        return broadcast(context, value)

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", watched)
    monkeypatch.setattr(classify.softmax, "BLOCK_CELLS", 9)
    # A feature for each of three classes, and one that every vector holds more than 16 times in all.
    rows = [(Vectors.sparse(12, {i % 3: 1, 5 + i % 2: 1, 11: 1 + i % 4}), float(i % 3)) for i in range(60)]
    data = spark.createDataFrame(rows, ["_features", "label"]).repartition(2)
    model = classify.softmax.fit(data, classes=3, max_iter=4, penalty=0.001)
    assert model.transform(data).where("prediction <> label").count() == 0
    assert 0 < max(whole) <= 9
