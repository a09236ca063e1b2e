"""What the wording of searches, keywords and landing pages is worth.

Each public function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions import text as tx
from textlake.operators.features import tokens
from textlake.operators.relevance import exact_cosine
from textlake.plans.reports import current_lines, landing_page_text, search_term
from textlake.sources import tables as T


def _phrases(term: Column, longest: int) -> Column:
    """The different phrases of one to ``longest`` words in a term, with their word counts."""

    def of_length(words: Column, n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.array_join(F.slice(words, i, n), " ").alias("phrase"), F.lit(n).alias("words")))

    # The lambda names the words, so that the term is cut once.
    found = F.transform(F.array(F.split(term, " ")), lambda words: F.concat(*(of_length(words, n) for n in range(1, longest + 1))))
    return F.array_distinct(found[0])


def search_phrase_performance(spark: SparkSession, folder: str, longest: int = 3) -> DataFrame:
    """Figures per word and phrase of up to ``longest`` words inside search terms.

    Lines are summed per term first, so a term's phrases are cut once, however many lines it
    has, and a phrase counts once for each line even if its term repeats it.
    """
    lines = current_lines(spark, folder, "query", "clicks", "cost", "conversions").where("query is not null")
    known = lambda name: F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))
    terms = lines.withColumn("term", search_term()).where("term != ''").groupBy("term")
    terms = terms.agg(F.count("*").alias("lines"), F.sum("clicks").alias("clicks"), *(F.sum(known(c)).alias(c) for c in ("cost", "conversions")))
    found = terms.select(F.inline(_phrases(F.col("term"), longest)), "lines", "clicks", "cost", "conversions")
    return found.groupBy("phrase", "words").agg(
        F.count("*").alias("terms"),
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("long").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
    )


def landing_page_keyword_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """How much each landing page's visible text has to do with the catalogue text of the
    keyword that leads to it, from 0 to 1."""
    words = lambda text: F.filter(tokens(tx.punctuation_to_space(F.col(text))), lambda w: w != "")
    keywords = T.ad_keywords(spark, folder).select("keyword_id", words("keyword_text").alias("keyword_words"))
    pages = T.landing_pages(spark, folder).where("html is not null and keyword_id is not null").select("page_id", "keyword_id")
    texts = landing_page_text(spark, folder).select("page_id", words("text").alias("page_words"))
    pages = pages.join(texts, "page_id").join(keywords, "keyword_id")
    found = exact_cosine(pages, "page_id", "page_words", "keyword_words", keywords.select("keyword_words"))
    return pages.select("page_id", "keyword_id").join(found, "page_id")


# --- reference SQL ------------------------------------------------------------------
# For DuckDB over the tables registered as views under their own names.

SEARCH_PHRASE_PERFORMANCE_SQL = r"""
WITH lines AS (
    SELECT * FROM query_reports QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
),
cut AS (
    SELECT line_id, clicks, cost, conversions, string_split(term, ' ') AS w, term
    FROM (SELECT *, trim(regexp_replace(lower(query), '[ \t\n\r\f\v]+', ' ', 'g')) AS term FROM lines WHERE query IS NOT NULL)
    WHERE term <> ''
),
starts AS (SELECT *, unnest(range(1, len(w) + 1)) AS i FROM cut),
phrases AS (
    SELECT DISTINCT line_id, term, clicks, cost, conversions, array_to_string(w[i:i + n - 1], ' ') AS phrase, n AS words
    FROM starts, (VALUES (1), (2), (3)) AS lengths(n) WHERE i + n - 1 <= len(w)
)
SELECT phrase, words, count(DISTINCT term) AS terms, count(*) AS lines, CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
       sum(CASE WHEN isnan(cost) THEN 0 ELSE coalesce(cost, 0) END) AS cost,
       sum(CASE WHEN isnan(conversions) THEN 0 ELSE coalesce(conversions, 0) END) AS conversions
FROM phrases GROUP BY phrase, words
"""
