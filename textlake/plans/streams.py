"""Streaming jobs over the search event stream and the keyword change feed.

Each public function runs its stream over every file available in the table folder
(``availableNow``), keeps its progress and tables under a work folder in the shared
checkpoint folder, and returns the resulting table. Running it again resumes from the
saved progress: files already consumed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators import features as FT
from textlake.plans.models import _train_on_all_labelled
from textlake.plans import reports
from textlake.plans.text import _URL_RE2
from textlake.plans.text import report_lines
from textlake.session import work_dir
from textlake.sources import tables as T
from textlake.streaming.catalogue import CatalogueStream, read_change_stream
from textlake.streaming.events import EventStream, read_event_stream
from textlake.streaming.scoring import EventScorer


def _event_stream(spark: SparkSession, folder: str, job: str, derived=(), sinks=()) -> EventStream:
    stream = EventStream(spark, work_dir(spark, job, folder), derived=derived, sinks=sinks)
    stream.run(read_event_stream(spark, folder, "search_events.parquet"))
    return stream


def stream_ingest_search_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each search event once (its first arrival) with its query text cleaned."""
    return _event_stream(spark, folder, "stream_ingest_search_events").table("events")


def stream_hourly_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Searches and distinct users per keyword per event-time hour."""
    stream = _event_stream(spark, folder, "stream_hourly_keyword_counts", derived=["hourly_keyword_counts"])
    return stream.table("hourly_keyword_counts").select("hour", "keyword_id", "searches", "users")


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each user, split by 30 minutes of inactivity."""
    stream = _event_stream(spark, folder, "stream_user_sessions", derived=["user_sessions"])
    return stream.table("user_sessions").select("user_id", "session_start", "session_end", "searches", "keywords")


def approx_distinct_users_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct searching users per keyword per day."""
    stream = _event_stream(
        spark, folder, "approx_distinct_users_per_keyword", derived=["distinct_users_per_keyword_day"]
    )
    return stream.table("distinct_users_per_keyword_day").select("day", "keyword_id", "users")


def hot_terms_by_hour_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five most searched terms of each event-time hour."""
    stream = _event_stream(spark, folder, "hot_terms_by_hour_stream", derived=["hot_terms_by_hour"])
    return stream.table("hot_terms_by_hour").select("hour", "rank", "term", "searches_estimate")


def stream_keyword_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword catalogue kept current by applying the change feed as it arrives."""
    stream = CatalogueStream(spark, work_dir(spark, "stream_keyword_changes_upsert", folder), T.ad_keywords(spark, folder))
    stream.run(read_change_stream(spark, folder, "keyword_changes.parquet"))
    return stream.current()


def score_search_events_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving search events scored with a category and their keyword similarity."""
    classifier = _train_on_all_labelled(spark, folder)
    lines = report_lines(spark, folder, "query", "keyword").where(
        F.col("query").isNotNull() & F.col("keyword").isNotNull()
    )
    query_idf, keyword_idf = FT.fit_pair_idf(lines, "query", "keyword")
    state = work_dir(spark, "score_search_events_stream", folder)
    scorer = EventScorer(classifier, T.ad_keywords(spark, folder), query_idf, keyword_idf, state + "/scored")
    stream = EventStream(spark, state, sinks=[scorer])
    stream.run(read_event_stream(spark, folder, "search_events.parquet"))
    return spark.read.parquet(state + "/scored").select("event_id", "predicted_category", "similarity")


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names; tests
# compare each with the stream job of the same name after it has consumed every file.

_FIRST_ARRIVALS = rf"""
WITH first AS (
    SELECT * FROM search_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
no_tags AS (
    SELECT *, regexp_replace(query_text, '<[^>\n\r\x{{85}}\x{{2028}}\x{{2029}}]*>', '', 'g') AS t1 FROM first
),
no_urls AS (
    SELECT *, array_to_string(list_transform(string_split(rtrim(t1, ' '), ' '),
        lambda w: CASE WHEN regexp_full_match(w, '{_URL_RE2}') THEN '' ELSE w END), ' ') AS t2
    FROM no_tags
),
events AS (
    SELECT event_id, user_id, event_time, received_at, keyword_id,
           regexp_replace(trim(lower(t2), ' '), '[ \t\n\r\f\v]{{2,}}', ' ', 'g') AS query
    FROM no_urls
)
"""

STREAM_INGEST_SEARCH_EVENTS_SQL = _FIRST_ARRIVALS + "SELECT * FROM events"

STREAM_HOURLY_KEYWORD_COUNTS_SQL = _FIRST_ARRIVALS + """
SELECT date_trunc('hour', event_time) AS hour, keyword_id, count(*) AS searches, count(DISTINCT user_id) AS users
FROM events WHERE keyword_id IS NOT NULL GROUP BY ALL
"""

STREAM_USER_SESSIONS_SQL = _FIRST_ARRIVALS + """,
gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
    FROM events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM gaps
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS searches, count(DISTINCT keyword_id) AS keywords
FROM numbered GROUP BY user_id, session_no
"""

STREAM_KEYWORD_CHANGES_UPSERT_SQL = reports.MERGE_KEYWORD_CHANGES_SQL
