"""Category classification of search queries with Spark ML.

* Labels: categories numbered by frequency (most frequent first, ties by category in
  code-point order), exact text compared (``Travel`` and ``travel`` differ). The label
  table has one row per category, so it is small by construction.
* Split: a hash bucket of ``line_id`` (``textlake.operators.rows.split_flag``), so every
  run and every cluster puts a line, its copies and its corrections on the same side.
* Features: term counts of the query's tokens (``CountVectorizer``), or hashed TF-IDF. When the
  vocabulary is full, every term also counts in one of ``SHARED_BUCKETS`` hashed buckets: terms
  beyond the vocabulary are learned through these, and the model stays bounded.
* Model: L2-regularised multinomial logistic regression (30 iterations, strength
  0.001), or a random forest (over term counts: ``textlake.operators.forest``). A regression of
  more than ``DRIVER_CELLS`` coefficients is fitted with its optimiser's history on the executors
  (``textlake.operators.softmax``).

Training reads only the labelled training rows; prediction is a per-row projection of
the fitted pipeline, so every row (training, test and unlabelled) is scored without a
join back to the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizer, HashingTF, VarianceThresholdSelector, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlake.operators import forest, softmax
from textlake.operators.features import tokens
from textlake.operators.rows import split_flag
from textlake.session import join_bounded

VOCABULARY_SIZE = 262_144
SHARED_BUCKETS = 65_536
TFIDF_FEATURES = 262_144
MAX_ITERATIONS = 30
REGULARISATION = 0.001
DRIVER_CELLS = 2_000_000
ROWS_PER_PARTITION = 1_000_000


def index_labels(df: DataFrame, category: str = "category") -> DataFrame:
    """One row per non-null category: ``rows`` (every row counts) and ``label``
    (position from 0 by rows descending, then category ascending).

    The numbering runs over the aggregated categories only: one row per class.
    """
    counts = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col(category).asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def attach_labels(df: DataFrame, labels: DataFrame, category: str = "category") -> DataFrame:
    """Add ``label`` (null for a null or unknown category) by joining the label table."""
    return join_bounded(df, labels.select(category, "label"), category, "left")


@dataclass
class Classifier:
    """A fitted feature-and-model pipeline and the label table it predicts into."""

    model: PipelineModel
    labels: DataFrame
    query: str

    def predict(self, df: DataFrame, text: str | None = None) -> DataFrame:
        """Add ``prediction`` (a label index) to every row; ``text`` names the column to
        read (the training query column by default)."""
        out = self.model.transform(df.withColumn("_tokens", tokens(text or self.query)))
        return out.drop("_tokens", "_features", "_counts", "_shared", "_tf", "_idf", "rawPrediction", "probability")

    def predict_category(
        self, df: DataFrame, text: str | None = None, out: str = "predicted_category"
    ) -> DataFrame:
        """Add the category text whose label is the prediction."""
        names = self.labels.select(F.col("label").alias("prediction"), F.col("category").alias(out))
        return join_bounded(self.predict(df, text), names, "prediction", "left")


def _count_features(data: DataFrame) -> list:
    counts = CountVectorizer(inputCol="_tokens", outputCol="_features", vocabSize=VOCABULARY_SIZE, minDF=1.0).fit(data)
    if len(counts.vocabulary) < VOCABULARY_SIZE:
        return [counts]
    shared = HashingTF(inputCol="_tokens", outputCol="_shared", numFeatures=SHARED_BUCKETS)
    both = VectorAssembler(inputCols=["_counts", "_shared"], outputCol="_features")
    return [counts.setOutputCol("_counts"), shared, both]


def _feature_stages(data: DataFrame, features: str) -> list:
    if features == "counts":
        feat = _count_features(data)
    elif features == "tfidf":
        # Buckets that never vary over the training rows (most of the 262,144 are never
        # hit) carry a zero coefficient in the model, so dropping them before the fit
        # gives the same model and predictions while every optimiser round aggregates
        # a gradient over the used buckets only.
        feat = [
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TFIDF_FEATURES),
            IDF(inputCol="_tf", outputCol="_idf"),
            VarianceThresholdSelector(featuresCol="_idf", outputCol="_features", varianceThreshold=0.0),
        ]
    else:
        raise ValueError(f"unknown features {features!r}; expected counts or tfidf")
    return feat


def _fit_model(data: DataFrame, model: str, seed: int, features: str = "counts"):
    """The model fitted on ``_features`` and ``label``."""
    first = data.first()
    classes = int(data.agg(F.max("label")).first()[0]) + 1 if first else 0
    if model == "forest" and features == "counts" and first:
        return forest.fit(data, classes, first["_features"].size, trees=60, depth=15, seed=seed)
    if model == "forest":
        return RandomForestClassifier(
            featuresCol="_features", labelCol="label", numTrees=60, maxDepth=15, seed=seed,
            featureSubsetStrategy="sqrt", subsamplingRate=1.0,
        ).fit(data)
    if model != "logistic":
        raise ValueError(f"unknown model {model!r}; expected logistic or forest")
    if first and classes * first["_features"].size > DRIVER_CELLS:
        return softmax.fit(data, classes, MAX_ITERATIONS, REGULARISATION)
    fitted = LogisticRegression(
        featuresCol="_features",
        labelCol="label",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        elasticNetParam=0.0,
        family="multinomial",
    ).fit(data)
    # With two categories the summary of the training holds the session, which can't be
    # sent to tasks along with the model.
    fitted._java_obj.setSummary(data.sparkSession._jvm.scala.Option.empty())
    return fitted


def train(
    train_rows: DataFrame,
    labels: DataFrame,
    query: str = "query",
    features: str = "counts",
    model: str = "logistic",
    seed: int = 42,
) -> Classifier:
    """Fit the pipeline on ``train_rows`` (which must carry ``label``, non-null).

    Only tokens and labels are kept, spread round robin over one partition per core of
    the cluster, or more where a partition would exceed ``ROWS_PER_PARTITION``, and
    persisted: every optimiser round is one task per partition, so a training set that
    arrives in a few large partitions (or very many small ones) would leave cores idle or
    pay scheduling cost in each of the rounds.
    """
    data = train_rows.withColumn("_tokens", tokens(query)).select("_tokens", "label")
    rows = labels.agg(F.sum("rows")).first()[0] or 0
    data = data.repartition(max(data.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION)))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    prepared = Pipeline(stages=_feature_stages(data, features)).fit(data)
    fitted = _fit_model(prepared.transform(data), model, seed, features)
    data.unpersist()
    return Classifier(PipelineModel([*prepared.stages, fitted]), labels, query)


def split_train_predict(
    rows: DataFrame,
    labels: DataFrame,
    query: str = "query",
    key: str = "line_id",
    features: str = "counts",
    model: str = "logistic",
) -> tuple[Classifier, DataFrame]:
    """Label rows, split them by hash of ``key``, fit on labelled training rows and
    predict every row. Returns the classifier and rows with ``label``, ``prediction``
    and ``is_test``."""
    labelled = attach_labels(rows, labels).withColumn("is_test", split_flag(key))
    clf = train(labelled.where(~F.col("is_test") & F.col("label").isNotNull()), labels, query, features, model)
    return clf, clf.predict(labelled)


def accuracy_table(predictions: DataFrame) -> DataFrame:
    """One row: test rows with a label, how many are predicted right, and the share."""
    test = predictions.where(F.col("is_test") & F.col("label").isNotNull())
    agg = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"),
    )
    return agg.select(
        "test_rows",
        F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")).alias("accuracy"),
    )


def confusion_counts(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Test rows per (true category, predicted category)."""
    test = predictions.where(F.col("is_test") & F.col("label").isNotNull())
    pairs = test.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    names = labels.select("label", "category")
    pred_names = labels.select(F.col("label").alias("prediction"), F.col("category").alias("predicted_category"))
    return join_bounded(join_bounded(pairs, names, "label"), pred_names, "prediction").select(
        "category", "predicted_category", "rows"
    )


def precision_recall(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled category: support, precision, recall and F1 from confusion counts."""
    support = confusion.groupBy("category").agg(F.sum("rows").alias("support"))
    predicted = confusion.groupBy(F.col("predicted_category").alias("category")).agg(F.sum("rows").alias("predicted"))
    correct = (
        confusion.where(F.col("category") == F.col("predicted_category"))
        .groupBy("category")
        .agg(F.sum("rows").alias("correct"))
    )
    out = (
        labels.select("category")
        .join(support, "category", "left")
        .join(predicted, "category", "left")
        .join(correct, "category", "left")
    )
    support_c = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    correct_c = F.coalesce(F.col("correct"), F.lit(0)).cast("double")
    precision = F.when(F.coalesce(F.col("predicted"), F.lit(0)) > 0, correct_c / F.col("predicted"))
    recall = F.when(support_c > 0, correct_c / support_c)
    f1 = F.when(
        precision.isNotNull() & recall.isNotNull(),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0)),
    )
    return out.select(
        "category",
        support_c.alias("support"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
    )
