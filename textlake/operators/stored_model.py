"""A learned model for scoring search terms, kept on shared storage between sessions.

The model holds a category classifier and the word weights of the query and keyword columns.
Each one that is learned goes to a new numbered folder, and its weights, which are
written last, make it valid: readers take the newest finished model, so one that is learned
meanwhile, or a stop halfway, never disturbs them.

* ``model=N/classifier`` -- the fitted features and model,
* ``model=N/labels`` -- the category behind each label,
* ``model=N/weights`` -- the inverse document frequencies of both columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators.classify import Classifier
from textlake.operators.features import score_pair
from textlake.session import matching_paths

LABELS = "category string, rows long, label double"
WEIGHTS = "query array<double>, keyword array<double>"


@dataclass
class ScoringModel:
    classifier: Classifier
    query_weights: list[float]
    keyword_weights: list[float]

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``query`` and ``keyword``) with ``similarity`` and
        ``predicted_category``. Each row is scored on its own."""
        predicted = self.classifier.predict_category(rows, text="query").drop("prediction")
        return score_pair(predicted, "query", "keyword", self.query_weights, self.keyword_weights)


class ModelStore:
    """The models kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, finished: str) -> list[int]:
        found = matching_paths(self.spark, f"{self.path}/model=*{finished}")
        return [int(p.removesuffix(finished).rsplit("model=", 1)[1]) for p in found]

    def newest(self) -> int | None:
        """The number of the newest finished model; ``None`` before the first."""
        return max(self._numbers("/weights/_SUCCESS"), default=None)

    def save(self, model: ScoringModel) -> int:
        """Keep ``model`` and return its number. Unfinished folders are left alone."""
        number = max(self._numbers(""), default=-1) + 1
        folder = f"{self.path}/model={number}"
        model.classifier.model.write().save(f"{folder}/classifier")
        model.classifier.labels.select("category", "rows", "label").coalesce(1).write.parquet(f"{folder}/labels")
        weights = [(model.query_weights, model.keyword_weights)]
        self.spark.createDataFrame(weights, WEIGHTS).coalesce(1).write.parquet(f"{folder}/weights")
        return number

    def load(self, number: int | None = None) -> ScoringModel:
        """Model ``number``, or the newest one."""
        number = self.newest() if number is None else number
        if number is None:
            raise ValueError(f"{self.path} holds no finished model")
        folder = f"{self.path}/model={number}"
        labels = self.spark.read.schema(LABELS).parquet(f"{folder}/labels")
        weights = self.spark.read.schema(WEIGHTS).parquet(f"{folder}/weights").select(*map(F.col, ("query", "keyword"))).first()
        return ScoringModel(Classifier(PipelineModel.load(f"{folder}/classifier"), labels, "query"), weights.query, weights.keyword)
