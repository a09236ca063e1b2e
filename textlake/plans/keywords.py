"""Keyword upkeep: search terms worth adding to the catalogue, and exported keyword texts that
differ from it.

Each public function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators import catalogue as cat
from textlake.plans.reports import _CURRENT_CATALOGUE, _LATEST_LINES, _TERM, current_lines, search_term
from textlake.sources import tables as T

FIGURES = ["clicks", "cost", "conversions", "net_revenue"]


def new_keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms that brought conversions but are no catalogue keyword yet.

    ``ad_group_id`` is the ad group to add the term to: the one whose lines with it have the
    most conversions, ties by smaller id. Lines are summed per term and ad group before
    anything else, so a frequent term meets the catalogue as one row. Missing figures count as 0.
    """
    lines = current_lines(spark, folder, "query", "ad_group_id", *FIGURES).where(F.col("query").isNotNull())
    lines = lines.withColumn("term", search_term()).where("term != ''")
    present = [F.sum(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FIGURES[1:]]
    groups = lines.groupBy("term", "ad_group_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("clicks").alias("clicks"), *present)
    best = F.max_by("ad_group_id", F.struct("conversions", -F.col("ad_group_id")))
    terms = groups.groupBy("term").agg(
        best.alias("ad_group_id"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        *[F.sum(c).alias(c) for c in FIGURES[1:]],
    )
    catalogue = cat.merge_keyword_changes(T.ad_keywords(spark, folder), T.keyword_changes(spark, folder))
    known = catalogue.select(search_term(F.translate("keyword_text", '[]"+', "")).alias("term"))
    return terms.where("conversions > 0").join(known, "term", "left_anti")


def bare_keyword(text: Column) -> Column:
    """A keyword without edge spaces, match-type marks (``[..]``, ``".."``, ``+word``) and case."""
    edges = r"^\s+|\s+\z"
    text = F.regexp_replace(text, edges, "")
    text = F.regexp_replace(text, r'(?s)^(?:\[(.*)\]|"(.*)")\z', "$1$2")
    text = F.regexp_replace(text, r"(?<!\S)\+", "")
    return F.lower(F.regexp_replace(text, edges, ""))


def keyword_text_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords whose exported text differs from the catalogue's beyond case, edge spaces and
    match-type marks, with the report lines that carry each such text.

    Lines are counted per keyword and exported text first; only those counts meet the catalogue.
    """
    exported = T.query_reports(spark, folder).where(F.col("keyword_id").isNotNull() & F.col("keyword").rlike(r"\S"))
    exported = exported.select("keyword_id", "line_id", bare_keyword(F.col("keyword")).alias("report_text"))
    counts = exported.groupBy("keyword_id", "report_text").agg(F.countDistinct("line_id").alias("lines"))
    texts = T.ad_keywords(spark, folder).select("keyword_id", bare_keyword(F.col("keyword_text")).alias("catalogue_text"))
    found = counts.join(texts, "keyword_id").where("report_text != catalogue_text")
    return found.select("keyword_id", "report_text", "catalogue_text", "lines")


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names; tests compare
# each with the function of the same name.

NEW_KEYWORD_CANDIDATES_SQL = (
    _LATEST_LINES
    + ", "
    + _CURRENT_CATALOGUE.strip().removeprefix("WITH ")
    + rf"""
, figures AS (
    SELECT {_TERM} AS term, ad_group_id, coalesce(clicks, 0) AS clicks,
           CASE WHEN isnan(cost) THEN 0 ELSE coalesce(cost, 0) END AS cost,
           CASE WHEN isnan(conversions) THEN 0 ELSE coalesce(conversions, 0) END AS conversions,
           CASE WHEN isnan(net_revenue) THEN 0 ELSE coalesce(net_revenue, 0) END AS net_revenue
    FROM latest WHERE query IS NOT NULL AND {_TERM} <> ''
), places AS (
    SELECT DISTINCT ON (term) term, ad_group_id FROM (
        SELECT term, ad_group_id, sum(conversions) AS n FROM figures GROUP BY ALL
    ) ORDER BY term, n DESC, ad_group_id
)
SELECT term, any_value(places.ad_group_id) AS ad_group_id, count(*) AS lines, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(cost) AS cost, sum(conversions) AS conversions, sum(net_revenue) AS net_revenue
FROM figures JOIN places USING (term)
WHERE term NOT IN (
    SELECT {_TERM.replace("query", "translate(keyword_text, '[]" + chr(34) + "+', '')")} FROM current WHERE keyword_text IS NOT NULL
)
GROUP BY term HAVING sum(conversions) > 0
"""
)

_BARE = r"""lower(trim(regexp_replace(regexp_replace(trim({0}, {1}), '(?s)^(?:\[(.*)\]|"(.*)")$', '\1\2'),
    '(^|[ \t\n\r\f\v])\+', '\1', 'g'), {1}))"""
_SPACES = r"E' \t\n\r\f\x0b'"

KEYWORD_TEXT_CONFORMANCE_SQL = f"""
WITH exported AS (
    SELECT keyword_id, line_id, {_BARE.format("keyword", _SPACES)} AS report_text FROM query_reports
    WHERE trim(keyword, {_SPACES}) <> ''
)
SELECT keyword_id, report_text, {_BARE.format("keyword_text", _SPACES)} AS catalogue_text, count(DISTINCT line_id) AS lines
FROM exported JOIN ad_keywords USING (keyword_id)
WHERE report_text <> catalogue_text
GROUP BY ALL
"""
