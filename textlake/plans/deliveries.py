"""Score deliveries of report lines as they come, with a model learned once beforehand.

The search-term job learns its model anew in every run. Here its preparation, classifier and
word weights are learned from the lines of a first period and stored; each later delivery is
scored from the stored model alone, so a line's values never depend on what came with it.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators import classify as C
from textlake.operators import features as FT
from textlake.operators import rows as R
from textlake.operators.stored_model import ModelStore, ScoringModel
from textlake.plans.job import prepare
from textlake.plans.text import apply_steps, clean_steps, preprocess_steps
from textlake.session import materialize, spread, work_dir
from textlake.sources import tables as T
from textlake.sources.lexicons import load_contraction_map, load_slang_map
from textlake.sources.versions import VersionedTable

log = logging.getLogger("textlake")

SCORES = """line_id long, loaded_at timestamp, category string, query string, keyword string,
    similarity double, predicted_category string, loaded_on date"""


def learn_scoring_model(rows: DataFrame, contractions: dict[str, str], slang: dict[str, str], work: str) -> ScoringModel:
    """Learn from the lines that the search-term job would keep of ``rows``; ``work`` is a
    folder for the prepared lines."""
    started = time.monotonic()
    prepared = spread(materialize(prepare(rows, contractions, slang), f"{work}/prepared")).persist()
    labels = C.index_labels(prepared).cache()
    classifier, predicted = C.split_train_predict(prepared, labels)
    accuracy = C.accuracy_table(predicted).first()
    model = ScoringModel(classifier, *FT.fit_pair_idf(prepared, "query", "keyword"))
    prepared.unpersist()
    log.info("scoring model: hold-out accuracy %s, learned in %.1f s", accuracy["accuracy"], time.monotonic() - started)
    return model


def final_texts(rows: DataFrame, contractions: dict[str, str], slang: dict[str, str]) -> DataFrame:
    """Lines with the query and keyword texts that the search-term job would score. Lines
    without a keyword or a visible query are left out; those that repeat a query stay."""
    lines = R.drop_nulls(R.distinct_by_key(rows), ["query", "keyword"])
    lines = apply_steps(apply_steps(lines, "query", preprocess_steps()), "keyword", preprocess_steps())
    return apply_steps(R.drop_blank(lines, "query"), "query", clean_steps(contractions, slang))


class DeliveryScores:
    """The scores of all deliveries so far, one row per line and delivery time, by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SCORES, "loaded_on")

    def add(self, scored: DataFrame) -> None:
        """Add the rows of ``scored`` whose keys are not there yet. Only days with such rows
        are written, so a delivery that comes again changes nothing."""
        held = self.table.read()
        scored = scored.withColumn("loaded_on", F.to_date("loaded_at"))
        new = scored.join(held.select(*T.REPORT_KEY), T.REPORT_KEY, "left_anti").persist()
        days = new.select("loaded_on").distinct()
        if not new.isEmpty():
            old = held.join(F.broadcast(days), "loaded_on", "left_semi")  # calendar days
            self.table.replace(new.unionByName(old), days)
        new.unpersist()

    def read(self) -> DataFrame:
        return self.table.read().drop("loaded_on")


def score_new_deliveries(spark: SparkSession, folder: str, since: str = "2026-06-01 00:00:00+00:00") -> DataFrame:
    """Category and similarity of all report lines delivered from ``since`` on, by a model of
    the lines delivered before. The model is learned in the first run only."""
    work = work_dir(spark, "score_new_deliveries", folder, since)
    lists = load_contraction_map(spark, folder), load_slang_map(spark, folder)
    rows = T.query_reports(spark, folder).select(*T.REPORT_KEY, "category", "query", "keyword")
    later = F.col("loaded_at") >= F.lit(since).cast("timestamp")
    models = ModelStore(spark, f"{work}/models")
    if models.newest() is None:
        models.save(learn_scoring_model(rows.where(~later), *lists, work))
    scores = DeliveryScores(spark, f"{work}/scores")
    scores.add(models.load().score(final_texts(rows.where(later), *lists)))
    return scores.read()
