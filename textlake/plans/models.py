"""Feature, similarity and classification jobs over the report queries.

Each public function takes a Spark session and the folder holding the tables. Jobs that
train a model fit it once, then return per-row predictions as a projection of the
fitted pipeline over the report lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators import classify as C
from textlake.operators import features as FT
from textlake.operators.rows import split_flag
from textlake.plans.reports import landing_page_text
from textlake.plans.text import report_lines
from textlake.sources import tables as T

log = logging.getLogger("textlake")


def index_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Categories numbered by frequency, most frequent first."""
    return C.index_labels(T.query_reports(spark, folder)).select("category", "rows", "label")


def tokenize_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of each report query."""
    return report_lines(spark, folder, "query").select(*T.REPORT_KEY, FT.tokens("query").alias("tokens"))


def _query_lines(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    return report_lines(spark, folder, "query", *extra).where(F.col("query").isNotNull())


def query_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The query vocabulary: per term, occurrences, rows and rank (top 262,144)."""
    toks = _query_lines(spark, folder).select(FT.tokens("query").alias("tokens"))
    return FT.term_counts(toks, "tokens", top=C.VOCABULARY_SIZE).select("term", "total", "docs", "rank")


def hashed_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each query in 20 hashed buckets."""
    lines = _query_lines(spark, folder).withColumn("_tok", FT.tokens("query"))
    return FT.counts_array(lines, "_tok", "counts").select(*T.REPORT_KEY, "counts")


def _query_idf(spark: SparkSession, folder: str):
    lines = _query_lines(spark, folder).withColumn("_tok", FT.tokens("query"))
    hashed = FT.hashed_counts(lines, "_tok", "_tf")
    return lines, FT.fit_idf(hashed.select("_tf"), "_tf")


def bucket_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of each of the 20 hashed buckets."""
    _, model = _query_idf(spark, folder)
    docs = [int(x) for x in model.docFreq]
    idf = FT.idf_array(model)
    buckets = spark.range(len(idf)).select(F.col("id").cast("int").alias("bucket"))
    return buckets.select(
        "bucket",
        F.element_at(F.lit(docs).cast("array<bigint>"), F.col("bucket") + 1).alias("docs"),
        F.element_at(F.lit(idf).cast("array<double>"), F.col("bucket") + 1).alias("idf"),
    )


def tfidf_unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's unit-length TF-IDF vector over 20 hashed buckets."""
    lines, model = _query_idf(spark, folder)
    counted = FT.counts_array(lines, "_tok", "_counts")
    return counted.select(*T.REPORT_KEY, FT.unit_tfidf(F.col("_counts"), FT.idf_array(model)).alias("vector"))


def _similarity(spark: SparkSession, folder: str, shared: bool) -> DataFrame:
    lines = report_lines(spark, folder, "query", "keyword").where(
        F.col("query").isNotNull() & F.col("keyword").isNotNull()
    )
    scored = FT.column_similarity(lines, "query", "keyword", shared_idf=shared)
    return scored.select(*T.REPORT_KEY, "similarity")


def query_keyword_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Query-to-keyword cosine, each column with its own IDF over 20 buckets."""
    return _similarity(spark, folder, shared=False)


def query_keyword_similarity_shared_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Query-to-keyword cosine with one IDF over both columns."""
    return _similarity(spark, folder, shared=True)


def category_similarity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How well search queries match their keywords, per category.

    The query-to-keyword similarity of every line (each column with its own IDF over 20
    hashed buckets, as in ``query_keyword_similarity``), summarised per category
    (compared without case and edge spaces): ``lines``, ``mean_similarity``, and
    ``share_unmatched``, the share of lines whose query shares no weighted bucket with
    its keyword (similarity 0). Categories with many unmatched lines are candidates for
    new keywords or exclusions. One aggregation over the scored lines; scoring itself
    needs no join.
    """
    lines = report_lines(spark, folder, "query", "keyword", "category").where(
        F.col("query").isNotNull() & F.col("keyword").isNotNull() & F.col("category").isNotNull()
    )
    scored = FT.column_similarity(lines, "query", "keyword")
    return scored.groupBy(F.lower(F.trim(F.col("category"))).alias("category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("similarity").alias("mean_similarity"),
        F.avg((F.col("similarity") == 0.0).cast("double")).alias("share_unmatched"),
    )


# --- classification ---------------------------------------------------------------


def _classify(spark: SparkSession, folder: str, features: str = "counts", model: str = "logistic"):
    reports = T.query_reports(spark, folder)
    labels = C.index_labels(reports).cache()
    rows = _query_lines(spark, folder, "category")
    clf, predicted = C.split_train_predict(rows, labels, features=features, model=model)
    return clf, labels, predicted


def _log_accuracy(predicted: DataFrame, name: str) -> DataFrame:
    acc = C.accuracy_table(predicted)
    row = acc.first()
    log.info("%s hold-out accuracy %s on %s rows", name, row["accuracy"], row["test_rows"])
    return acc


def _prediction_rows(predicted: DataFrame) -> DataFrame:
    return predicted.select(*T.REPORT_KEY, "label", "prediction", "is_test")


def classify_query_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category predicted from query words by logistic regression on term counts."""
    _, _, predicted = _classify(spark, folder)
    predicted = predicted.cache()
    _log_accuracy(predicted, "logistic regression on term counts")
    return _prediction_rows(predicted)


def classify_categories_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Category predicted from hashed TF-IDF features of the query."""
    _, _, predicted = _classify(spark, folder, features="tfidf")
    predicted = predicted.cache()
    _log_accuracy(predicted, "logistic regression on hashed TF-IDF")
    return _prediction_rows(predicted)


def classify_categories_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Category predicted from query term counts by a random forest."""
    _, _, predicted = _classify(spark, folder, model="forest")
    predicted = predicted.cache()
    _log_accuracy(predicted, "random forest on term counts")
    return _prediction_rows(predicted)


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the query classifier."""
    _, _, predicted = _classify(spark, folder)
    return C.accuracy_table(predicted)


def category_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows per (true, predicted) category."""
    _, labels, predicted = _classify(spark, folder)
    return C.confusion_counts(predicted, labels)


def category_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per-category precision, recall and F1 on hold-out rows."""
    _, labels, predicted = _classify(spark, folder)
    return C.precision_recall(C.confusion_counts(predicted, labels).cache(), labels)


def classifier_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a classifier that learned on older months still fits newer ones.

    It learns from the training lines of the earlier half of the months and predicts the
    held-out lines of all. Per month and category: the hold-out ``accuracy`` of the month, and
    the category's share of the true and of the predicted categories. Each share sums to 1 in
    every month.
    """
    rows = _query_lines(spark, folder, "category", "report_date").where("category is not null and report_date is not null")
    rows = rows.withColumn("month", F.trunc("report_date", "month")).withColumn("is_test", split_flag("line_id")).cache()
    months = sorted(r.month for r in rows.select("month").distinct().collect())  # calendar months
    older = F.col("month").isin(months[: (len(months) + 1) // 2])
    learning = rows.where(older & ~F.col("is_test"))
    labels = C.index_labels(learning).cache()
    clf = C.train(C.attach_labels(learning, labels), labels)
    predicted = clf.predict_category(rows.where("is_test")).groupBy("month", "category", "predicted_category").agg(F.count(F.lit(1)).alias("n"))
    predicted = predicted.cache()  # a row per month and pair of categories
    totals = predicted.groupBy("month").agg(
        F.sum("n").alias("test_rows"), F.sum(F.when(F.col("category") == F.col("predicted_category"), F.col("n")).otherwise(0)).alias("right")
    )
    side = lambda name, count: predicted.groupBy("month", F.col(name).alias("category")).agg(F.sum("n").alias(count))
    pairs = rows.select("category").distinct().withColumn("month", F.explode(F.lit(months).cast("array<date>")))
    share = lambda count: F.coalesce(F.col(count) / F.col("test_rows"), F.lit(0.0))
    counted = pairs.join(side("category", "true"), ["month", "category"], "left")
    counted = counted.join(side("predicted_category", "guessed"), ["month", "category"], "left").join(totals, "month")
    return counted.select(
        "month",
        "category",
        older.alias("older"),
        "test_rows",
        (F.col("right") / F.col("test_rows")).alias("accuracy"),
        share("true").alias("label_share"),
        share("guessed").alias("predicted_share"),
    )


def _train_on_all_labelled(spark: SparkSession, folder: str) -> C.Classifier:
    reports = T.query_reports(spark, folder)
    labels = C.index_labels(reports).cache()
    rows = C.attach_labels(_query_lines(spark, folder, "category"), labels)
    return C.train(rows.where(F.col("label").isNotNull()), labels)


def predict_unlabelled_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The missing category of report lines, from a model of all labelled lines."""
    clf = _train_on_all_labelled(spark, folder)
    unlabelled = _query_lines(spark, folder, "category").where(F.col("category").isNull())
    return clf.predict_category(unlabelled).select(*T.REPORT_KEY, "predicted_category")


def classify_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A category for each landing page from its visible text."""
    clf = _train_on_all_labelled(spark, folder)
    pages = landing_page_text(spark, folder).where(F.col("text").isNotNull() & (F.col("text") != ""))
    return clf.predict_category(pages, text="text").select("page_id", "predicted_category")



# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names. Tests run
# each one and compare it with the query of the same name above. Hashed buckets need
# MurmurHash3, which DuckDB lacks, so the bucket and model queries are checked in Python.

_TOKENS = r"""CASE WHEN query IS NULL THEN NULL
     WHEN regexp_full_match(query, '[ \t\n\r\f\v]+') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(query), '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]') END"""

INDEX_CATEGORY_LABELS_SQL = """
SELECT category, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS DOUBLE) AS label
FROM query_reports WHERE category IS NOT NULL GROUP BY category
"""

TOKENIZE_QUERIES_SQL = f"SELECT DISTINCT line_id, loaded_at, {_TOKENS} AS tokens FROM query_reports"

QUERY_TERM_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, loaded_at, query FROM query_reports WHERE query IS NOT NULL),
terms AS (SELECT line_id, loaded_at, unnest({_TOKENS}) AS term FROM lines),
stats AS (
    SELECT term, count(*) AS total, count(DISTINCT (line_id, loaded_at)) AS docs FROM terms GROUP BY term
)
SELECT term, total, docs, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (ORDER BY total DESC, term) - 1 AS rank FROM stats
) WHERE rank < 262144
"""
