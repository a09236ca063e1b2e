"""Scoring of arriving search events with models learned beforehand on the reports.

Each event is scored once, at its first arrival (the event store decides what is new).
The category comes from the query classifier; the similarity between the event's text
and its keyword's catalogue text uses the report query column's IDF for the event text
and the report keyword column's IDF for the keyword text. Keyword texts are joined from
the catalogue (broadcast only when its size is proven small). Scores of batch ``b`` are
written to that batch's own folder, replaced if the batch runs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.operators.classify import Classifier
from textlake.operators.features import score_pair
from textlake.session import join_bounded


class EventScorer:
    def __init__(
        self,
        classifier: Classifier,
        keywords: DataFrame,
        query_idf: Sequence[float],
        keyword_idf: Sequence[float],
        out_path: str,
    ):
        self.classifier = classifier
        self.keywords = keywords.select("keyword_id", F.col("keyword_text").alias("_keyword_text"))
        self.query_idf = list(query_idf)
        self.keyword_idf = list(keyword_idf)
        self.out_path = out_path.rstrip("/")

    def score(self, events: DataFrame) -> DataFrame:
        """``event_id``, ``predicted_category`` and ``similarity`` of events with text."""
        rows = events.where(F.col("query_text").isNotNull()).select("event_id", "keyword_id", "query_text")
        predicted = self.classifier.predict_category(rows, text="query_text")
        with_keyword = join_bounded(predicted, self.keywords, "keyword_id", "left")
        scored = score_pair(
            with_keyword.withColumn("_kt", F.coalesce("_keyword_text", F.lit(""))),
            "query_text",
            "_kt",
            self.query_idf,
            self.keyword_idf,
        )
        similarity = F.when(F.col("_keyword_text").isNotNull(), F.col("similarity"))
        return scored.select("event_id", "predicted_category", similarity.alias("similarity"))

    def __call__(self, new_events: DataFrame, batch_id: int) -> None:
        self.score(new_events).write.mode("overwrite").parquet(f"{self.out_path}/batch_id={batch_id}")
