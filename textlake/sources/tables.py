"""Readers for the paid-search tables and their declared schemas.

Every table lives as ``<folder>/<name>.parquet``. Reads go through the DataFrame API, so
column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the search-term report (one row per delivered report line).
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("ad_group_id", T.LongType()),
        T.StructField("keyword_id", T.LongType()),
        T.StructField("query", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.DoubleType()),
        T.StructField("max_cpc", T.DoubleType()),
        T.StructField("avg_cpc", T.DoubleType()),
        T.StructField("avg_position", T.DoubleType()),
        T.StructField("cost_keyword", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("net_revenue", T.DoubleType()),
        T.StructField("unit_profit", T.DoubleType()),
        T.StructField("roi", T.DoubleType()),
        T.StructField("user_latitude", T.DoubleType()),
        T.StructField("user_longitude", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Key of a report row: rows equal in these columns are copies of one delivery.
REPORT_KEY = ["line_id", "loaded_at"]

KEYWORD_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("keyword_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("keyword_text", T.StringType()),
        T.StructField("match_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("max_cpc", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

SEARCH_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("keyword_id", T.LongType()),
        T.StructField("landing_url", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("user_latitude", T.DoubleType()),
        T.StructField("user_longitude", T.DoubleType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def query_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_reports")


def ad_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_keywords")


def keyword_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyword_changes")


def search_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_events")


def landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_pages")


def campaign_markets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_markets")


def contractions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contractions")


def slang_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "slang_terms")
