"""Report figures by what was in force on each line's day: the market and language of its
campaign, the text and bid of its keyword.

Each public function takes a Spark session and the folder holding the tables. Figures are
summed per campaign or keyword and day first, so a lookup meets one row for each of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators import features as FT
from textlake.operators.versions_in_force import version_in_force
from textlake.plans.reports import current_lines, keyword_history
from textlake.plans.text import clean_chain, report_lines
from textlake.sources import tables as T
from textlake.sources.lexicons import load_contraction_map, load_slang_map

# Cleaners that rest on English words or delete letters that other languages need.
ENGLISH_CLEANERS = ["expand_contractions", "remove_characters", "blank_listed_words", "remove_non_ascii", "remove_phrases"]
COUNTS = ["impressions", "clicks"]
AMOUNTS = ["cost", "conversions", "net_revenue"]


def _sums(*extra: Column) -> list[Column]:
    """Lines and figures added up; missing figures are 0."""
    known = lambda name: F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS]
    return [F.sum("lines").cast("long").alias("lines"), *extra, *counts, *(F.sum(known(c)).alias(c) for c in AMOUNTS)]


def with_market(pairs: DataFrame, settings: DataFrame) -> DataFrame:
    """``pairs`` of ``campaign_id`` and ``report_date`` with the campaign's ``market`` and
    ``language`` on that day; of several settings for one day the greatest id counts."""
    found = version_in_force(pairs, settings, "campaign_id", "report_date", "valid_from", ties=["setting_id"])
    market, language = F.upper(F.trim("version.market")), F.lower(F.trim("version.language"))
    return found.withColumns({"market": market, "language": language}).drop("version")


def market_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures and mean query-to-keyword similarity per market and language."""
    texts = report_lines(spark, folder, "query", "keyword").where("query is not null and keyword is not null")
    weights = FT.fit_pair_idf(texts, "query", "keyword")
    lines = current_lines(spark, folder, "campaign_id", "report_date", "query", "keyword", *COUNTS, *AMOUNTS)
    lines = lines.withColumns({"lines": F.lit(1), "comparable": F.col("query").isNotNull() & F.col("keyword").isNotNull()})
    lines = FT.score_pair(lines.na.fill("", ["query", "keyword"]), "query", "keyword", *weights)
    similarity = F.when(F.col("comparable"), F.col("similarity"))
    days = lines.groupBy("campaign_id", "report_date").agg(*_sums(F.sum(similarity).alias("similar"), F.count(similarity).alias("scored")))
    months = with_market(days, T.campaign_markets(spark, folder)).withColumn("month", F.trunc("report_date", "month"))
    mean = F.try_divide(F.sum("similar"), F.sum("scored")).alias("mean_similarity")
    sums = months.groupBy("month", "market", "language").agg(*_sums(), mean)
    return sums.select("month", "market", "language", "lines", *COUNTS, *AMOUNTS, "mean_similarity")


def keyword_version_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Figures per version of each keyword: a line counts for the text and bid in force at the
    end of its day, or for none if the keyword was unknown or deleted then."""
    lines = current_lines(spark, folder, "keyword_id", "report_date", *COUNTS, *AMOUNTS).where("keyword_id is not null")
    days = lines.withColumn("lines", F.lit(1)).groupBy("keyword_id", "report_date").agg(*_sums())
    midnight = F.make_timestamp(*(part(F.date_add("report_date", 1)) for part in (F.year, F.month, F.day)), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    history = keyword_history(spark, folder).select("keyword_id", "version_no", "keyword_text", "max_cpc", "valid_from", "valid_to")
    found = version_in_force(days.withColumn("midnight", midnight), history, "keyword_id", "midnight", "valid_from", ["version_no"], "valid_to")
    found = found.select("*", "version.version_no", "version.keyword_text", "version.max_cpc")
    text = [F.first("keyword_text").alias("keyword_text"), F.first("max_cpc").alias("max_cpc"), F.count("*").alias("days")]
    sums = found.groupBy("keyword_id", "version_no").agg(*_sums(*text))
    return sums.select("keyword_id", "version_no", "keyword_text", "max_cpc", "days", "lines", *COUNTS, *AMOUNTS)


def clean_queries_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each report query through the cleaning chain; where its campaign serves another language
    than English, without the cleaners that rest on English."""
    lines = report_lines(spark, folder, "campaign_id", "report_date", "query")
    pairs = with_market(lines.select("campaign_id", "report_date").distinct(), T.campaign_markets(spark, folder))
    pairs = pairs.select(F.col("campaign_id").alias("_campaign"), F.col("report_date").alias("_day"), "language")
    same = (F.col("campaign_id") == F.col("_campaign")) & (F.col("report_date") == F.col("_day"))
    lines = lines.join(pairs, same, "left").select(*T.REPORT_KEY, "language", "query")
    foreign = F.coalesce(F.col("language") != "en", F.lit(False))
    for name, steps in clean_chain(load_contraction_map(spark, folder), load_slang_map(spark, folder)).items():
        for step in steps:
            cleaned = step(F.col("query"))
            lines = lines.withColumn("query", F.when(foreign, F.col("query")).otherwise(cleaned) if name in ENGLISH_CLEANERS else cleaned)
    return lines


# --- reference SQL ------------------------------------------------------------------
# For DuckDB over the tables registered as views under their own names; each line looks
# for its version by itself.

KEYWORD_VERSION_PERFORMANCE_SQL = """
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM keyword_changes),
ordered AS (SELECT *, lead(changed_at) OVER (PARTITION BY keyword_id ORDER BY changed_at, change_id) AS valid_to FROM changes),
versions AS (
    SELECT keyword_id, CAST(row_number() OVER (PARTITION BY keyword_id ORDER BY changed_at, change_id) AS INTEGER) AS version_no,
           keyword_text, max_cpc, changed_at AS valid_from, valid_to FROM ordered WHERE op <> 'D'
    UNION ALL
    SELECT k.keyword_id, 0, k.keyword_text, k.max_cpc, k.created_at, (SELECT min(changed_at) FROM changes c WHERE c.keyword_id = k.keyword_id)
    FROM ad_keywords k
),
lines AS (
    SELECT * FROM query_reports QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
),
met AS (
    SELECT l.*, v.version_no, v.keyword_text, v.max_cpc AS bid FROM lines l
    LEFT JOIN versions v ON v.keyword_id = l.keyword_id AND v.valid_from <= CAST(l.report_date + 1 AS TIMESTAMP)
         AND (v.valid_to IS NULL OR v.valid_to > CAST(l.report_date + 1 AS TIMESTAMP))
    WHERE l.keyword_id IS NOT NULL
)
SELECT keyword_id, version_no, any_value(keyword_text) AS keyword_text, any_value(bid) AS max_cpc, count(DISTINCT report_date) AS days,
       count(*) AS lines, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions, CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
       round(sum(CASE WHEN isnan(cost) THEN 0 ELSE coalesce(cost, 0) END), 6) AS cost,
       round(sum(CASE WHEN isnan(conversions) THEN 0 ELSE coalesce(conversions, 0) END), 6) AS conversions,
       round(sum(CASE WHEN isnan(net_revenue) THEN 0 ELSE coalesce(net_revenue, 0) END), 6) AS net_revenue
FROM met GROUP BY keyword_id, version_no
"""
