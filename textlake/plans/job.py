"""The search-term job: normalise, de-duplicate and clean report queries, learn and
predict each row's category, score query against keyword, write tab-separated output.

``run_search_term_job`` is the entry point a scheduler calls with an input path, a
separator and the names of the query, keyword and category columns. The prepared table
(cleaned texts, one row per surviving line) is written once as parquet to a work folder
under the cluster's shared checkpoint folder and read back. That cuts the long text
lineage in a single pass before the label count, the model fit, the IDF fit and the
final scoring reuse it, and lets a lost executor be replaced without redoing the
cleaning.

Two step orders exist:

* ``normalize_first`` (default): null drop, normalisation of both texts, the row
  filter (one row per query text, blank queries dropped), then the cleaning chain on the
  query. Normalisation removes case and punctuation first, so several cleaners find
  nothing left to clean.
* ``clean_first``: HTML and addresses stripped first, then the rest of the cleaning
  chain, then normalisation and the row filter; the cleaners see the raw text.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.functions import lexicon
from textlake.functions import text as tx
from textlake.operators import classify as C
from textlake.operators import features as FT
from textlake.operators import rows as R
from textlake.plans.text import (
    CLEAN_CHARACTERS,
    CLEAN_HTML_TOKENS,
    CLEAN_PHRASES,
    CLEAN_WORDS,
    apply_steps,
    clean_steps,
    preprocess_steps,
)
from textlake.session import checkpoint_root, materialize, spread, work_dir
from textlake.sources import delimited as D
from textlake.sources import tables as TB
from textlake.sources.lexicons import load_contraction_map, load_slang_map

log = logging.getLogger("textlake")

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


# With rows that the job numbers itself, ``id`` stands for the delivered key.
NUMBERED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *OUTPUT_SCHEMA.fields[2:]])


@dataclass
class JobResult:
    output_path: str
    rows_read: int
    test_rows: int
    accuracy: float | None
    rows_rejected: int = 0


def clean_first_steps(contractions: dict[str, str], slang: dict[str, str]) -> list:
    """HTML and addresses first, then the rest of the cleaning chain in its order."""
    return [
        lambda c: tx.strip_html(c, CLEAN_HTML_TOKENS),
        tx.remove_urls,
        lexicon.resolve_ambiguous_contractions,
        lambda c: lexicon.replace_words(c, contractions),
        tx.split_camel_case,
        lambda c: tx.remove_characters(c, CLEAN_CHARACTERS),
        lambda c: tx.blank_words(c, CLEAN_WORDS),
        tx.remove_non_ascii,
        lambda c: tx.remove_phrases(c, CLEAN_PHRASES),
        tx.strip_edge_quotes,
        lambda c: lexicon.replace_words(c, slang),
    ]


def prepare(
    rows: DataFrame, contractions: dict[str, str], slang: dict[str, str], order: str = "normalize_first"
) -> DataFrame:
    """Surviving rows with their final query and keyword texts.

    ``rows`` has ``line_id``, ``loaded_at``, ``category``, ``query`` and ``keyword``.
    """
    lines = R.drop_nulls(R.distinct_by_key(rows), ["query", "keyword"])
    if order == "normalize_first":
        norm = apply_steps(apply_steps(lines, "query", preprocess_steps()), "keyword", preprocess_steps())
        kept = R.drop_blank(R.dedup_keep_one(norm, "query"), "query")
        return apply_steps(kept, "query", clean_steps(contractions, slang))
    if order == "clean_first":
        cleaned = apply_steps(lines, "query", clean_first_steps(contractions, slang))
        norm = apply_steps(apply_steps(cleaned, "query", preprocess_steps()), "keyword", preprocess_steps())
        return R.drop_blank(R.dedup_keep_one(norm, "query"), "query")
    raise ValueError(f"unknown step order {order!r}; expected normalize_first or clean_first")


def score(prepared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels, predictions and similarity for prepared rows.

    Returns the output rows and a one-row hold-out accuracy table.
    """
    labels = C.index_labels(prepared).cache()
    clf, predicted = C.split_train_predict(prepared, labels)
    accuracy = C.accuracy_table(predicted)
    scored = FT.column_similarity(predicted, "query", "keyword")
    out = scored.select(*[F.col(f.name).cast(f.dataType) for f in OUTPUT_SCHEMA.fields])
    return out, accuracy


def run_search_term_job(
    spark: SparkSession,
    input_path: str,
    sep: str,
    query: str,
    keyword: str,
    category: str,
    output_path: str,
    lexicon_folder: str | None = None,
    order: str = "normalize_first",
    input_format: str = "csv",
    contractions: DataFrame | None = None,
    slang: DataFrame | None = None,
    single_file: bool = False,
    number_rows: bool = False,
) -> JobResult:
    """Run the whole job and write ``output_path`` (tab-separated, with a header).

    The input is delimited text (``csv``, with ``sep`` and a header) or parquet. ``query``,
    ``keyword`` and ``category`` name the role columns; ``line_id`` and ``loaded_at`` identify
    a row; other columns are not read. With ``number_rows``, a delimited file needs only the
    role columns: each record gets an ``id`` that rises along its file, and of records with
    one query the first stays. The contraction and slang lists come from
    ``lexicon_folder``, or from ``contractions`` and ``slang``: tables of a key and a value
    column, such as ``read_delimited_lexicon`` gives. The output folder is replaced as a
    whole; ``single_file`` gathers it into one file, which one task then writes.
    """
    started = time.monotonic()
    checkpoint_root(spark)
    lists = [
        load(spark, lexicon_folder) if table is None else lexicon.collect_lookup(table, *table.columns)
        for table, load in ((contractions, load_contraction_map), (slang, load_slang_map))
    ]
    if number_rows and input_format != "csv":
        raise ValueError("only rows of delimited files can be numbered")
    if input_format == "csv":
        roles = [T.StructField(name, T.StringType()) for name in dict.fromkeys((query, keyword, category))]
        keys = [] if number_rows else [TB.REPORT_SCHEMA[name] for name in TB.REPORT_KEY]
        schema = T.StructType([*keys, *roles])
        read = D.read_delimited(spark, input_path, schema, sep=sep)
        raw, rows_rejected = read.rows, read.rejected_count()
        if rows_rejected:
            log.warning("search-term job: %s rows of %s did not parse and are left out", rows_rejected, input_path)
        if number_rows:
            raw = R.with_row_id(raw, "line_id").withColumn("loaded_at", F.lit(None).cast("timestamp"))
    elif input_format == "parquet":
        raw, rows_rejected = spark.read.schema(TB.REPORT_SCHEMA).parquet(input_path), 0
    else:
        raise ValueError(f"unknown input format {input_format!r}")
    counter = Observation("rows_read")
    rows = raw.select(
        *TB.REPORT_KEY,
        F.col(category).alias("category"),
        F.col(query).alias("query"),
        F.col(keyword).alias("keyword"),
    ).observe(counter, F.count(F.lit(1)).alias("rows"))
    work = work_dir(spark, "search_term_job", input_path, output_path, order)
    prepared = prepare(rows, *lists, order)
    prepared = spread(materialize(prepared, work + "/prepared")).persist(StorageLevel.MEMORY_AND_DISK)
    rows_read = int(counter.get["rows"])
    log.info("search-term job: %s rows read", rows_read)
    training = time.monotonic()
    out, accuracy = score(prepared)
    log.info("search-term job: classifier trained in %.1f s", time.monotonic() - training)
    acc = accuracy.first()
    log.info("search-term job: hold-out accuracy %s on %s rows", acc["accuracy"], acc["test_rows"])
    if number_rows:
        out = out.withColumnRenamed("line_id", "id").drop("loaded_at")
    D.write_delimited(out, output_path, sep="\t", single_file=single_file)
    prepared.unpersist()
    log.info("search-term job: done in %.1f s", time.monotonic() - started)
    return JobResult(output_path, rows_read, int(acc["test_rows"]), acc["accuracy"], rows_rejected)


def _job_query(spark: SparkSession, folder: str, order: str, name: str) -> DataFrame:
    out = work_dir(spark, name, folder) + "/output"
    run_search_term_job(
        spark,
        TB.table_path(folder, "query_reports"),
        "\t",
        "query",
        "keyword",
        "category",
        out,
        lexicon_folder=folder,
        order=order,
        input_format="parquet",
    )
    return D.read_written(spark, out, OUTPUT_SCHEMA)


def score_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job over the report table, normalisation first; returns the output."""
    return _job_query(spark, folder, "normalize_first", "score_search_terms")


def score_search_terms_clean_first(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with the cleaners before normalisation; returns the output."""
    return _job_query(spark, folder, "clean_first", "score_search_terms_clean_first")


def export_scores_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Scored report lines written as one tab-separated folder, read back.

    Text values lose leading and trailing spaces, and a text that is empty then becomes null.
    """
    lines = R.distinct_by_key(
        TB.query_reports(spark, folder).select(*TB.REPORT_KEY, "category", "query", "keyword")
    ).where(F.col("query").isNotNull() & F.col("keyword").isNotNull())
    scored = FT.column_similarity(lines, "query", "keyword").select(
        *TB.REPORT_KEY, "similarity", *[F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("category", "query", "keyword")]
    )
    out = work_dir(spark, "export_scores_tsv", folder) + "/output"
    D.write_delimited(scored, out, sep="\t")
    schema = T.StructType([f for f in OUTPUT_SCHEMA.fields if f.name not in ("label", "prediction")])
    return D.read_written(spark, out, schema)


def load_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every report row into a named table with the declared schema."""
    from textlake.sources.staging import stage_table

    path = work_dir(spark, "load_report_table", folder) + "/query_reports_staged"
    return stage_table(TB.query_reports(spark, folder), "query_reports_staged", path, TB.REPORT_SCHEMA)


def incremental_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered report files into a line-keyed table, upserting corrections."""
    from textlake.sources.staging import IncrementalReportLoad

    loader = IncrementalReportLoad(spark, work_dir(spark, "incremental_report_load", folder))
    loader.run_all(TB.query_reports(spark, folder))
    return loader.current().select("line_id", "loaded_at", "keyword_id", "query", "clicks", "cost")


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names; tests
# compare each with the job of the same name.

LOAD_REPORT_TABLE_SQL = "SELECT * FROM query_reports"

INCREMENTAL_REPORT_LOAD_SQL = """
SELECT line_id, loaded_at, keyword_id, query, clicks, cost FROM query_reports
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
"""
