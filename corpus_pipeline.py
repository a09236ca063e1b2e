"""Prepare a document table for training a language model.

Each stage takes the documents that its predecessor kept and reads its own side tables from
``sf_dir``. Between stages the documents are written as Parquet and read again, so a stage
never repeats earlier work and a lost executor costs only the running stage's tasks. What a
stage read is removed once its own result is written.

Rows without an id or text stay, a row that came more than once stays once, and empty tables
give an empty result or, as labels or benchmark, reject nothing. Documents may have further
columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.columns import all_columns, unused_name
from textlake.llm.decontamination import remove_contaminated
from textlake.llm.ngram_join import keep_one_per_group
from textlake.llm.secrets import redact_secrets
from textlake.llm.source_mixing import mix_languages
from textlake.llm.stored import new_folder, temporary_tables, written
from textlake.llm.toxicity import score_toxicity, train_on_labels


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    score = unused_name(docs, "toxicity")
    scored = score_toxicity(docs, train_on_labels(docs, sf_dir), output=score)
    return scored.where(F.col(score) < 0.5).select(*all_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind and ``n_chars`` brought in line."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ``rate`` at which to read each, so that languages reach their
    target shares, and the rate in whole ``copies``."""
    return mix_languages(docs, sf_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table after all stages: what is left to train on, and how often to read it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before: list[str] = []
    for name, stage in STAGES[:-1]:
        with temporary_tables(spark) as done:
            done += before
            before = [new_folder(spark, f"pipeline-{name.replace(' ', '-')}")]
            docs = written(stage(spark, docs, sf_dir), before[0])
    return STAGES[-1][1](spark, docs, sf_dir)
