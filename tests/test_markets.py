"""Figures and cleaning by the market setting in force, against plain searches."""

from __future__ import annotations

import random

import pytest
from compare import duck, rows_of_duck
from pyspark.sql import functions as F

from textlake.functions import text as tx
from textlake.functions.lexicon import replace_words
from textlake.operators.versions_in_force import version_in_force
from textlake.plans import markets, models
from textlake.plans.text import apply_steps, clean_report_queries, cleaning_step_effect, report_lines
from textlake.sources.lexicons import load_slang_map

MARKET_SQL = """
WITH lines AS (
    SELECT * FROM query_reports QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1
),
met AS (
    SELECT l.*, (SELECT {'m': upper(trim(market)), 'l': lower(trim(language))} FROM campaign_markets c
                 WHERE c.campaign_id = l.campaign_id AND c.valid_from <= l.report_date
                 ORDER BY valid_from DESC, setting_id DESC LIMIT 1) AS s FROM lines l
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, s.m AS market, s.l AS language, count(*) AS lines,
       sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
       sum(CASE WHEN isnan(cost) THEN 0 ELSE coalesce(cost, 0) END) AS cost,
       sum(CASE WHEN isnan(conversions) THEN 0 ELSE coalesce(conversions, 0) END) AS conversions,
       sum(CASE WHEN isnan(net_revenue) THEN 0 ELSE coalesce(net_revenue, 0) END) AS net_revenue,
       avg(similarity) AS mean_similarity
FROM met LEFT JOIN similarities USING (line_id, loaded_at) GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_market_figures_equal_a_search_line_by_line(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    similarities = models.query_keyword_similarity(spark, folder).toPandas()
    con.register("similarities", similarities)
    columns, want = rows_of_duck(con, MARKET_SQL)
    got = markets.market_performance(spark, folder)
    assert got.columns == columns
    want = {r[:3]: r[3:] for r in want}
    rows = got.collect()
    assert len(rows) == len(want) > 10
    for r in rows:
        assert tuple(r)[3:] == pytest.approx(want[tuple(r)[:3]], rel=1e-9, abs=1e-9)


def test_the_version_in_force_equals_a_plain_search(spark):
    rng = random.Random(4)
    versions = [(rng.choice([1, 2, None]), rng.randrange(20), rng.choice([None, *range(25)]), i) for i in range(60)]
    versions += [(1, None, None, 99)]
    pairs = [(k, at) for k in (1, 2, 3, None) for at in [None, *range(-1, 25)]]
    df = spark.createDataFrame(versions, "k int, since int, until int, n int")
    asked = spark.createDataFrame(pairs, "k int, at int")
    for until in (None, "until"):
        for row in version_in_force(asked, df, "k", "at", "since", ["n"], until).collect():
            fit = [v for v in versions if None not in (row.k, row.at, v[1]) and v[0] == row.k and v[1] <= row.at]
            if until:
                fit = [v for v in fit if v[2] is None or v[2] > v[1]]
            want = max(fit, key=lambda v: (v[1], v[3]), default=None)
            if until and want and want[2] is not None and want[2] <= row.at:
                want = None
            assert (tuple(row.version) if row.version else None) == want, row


def test_a_busy_key_looks_up_one_row_a_day(spark, sf001):
    """The lookup's table holds days, not lines, however many lines one campaign has."""
    lines = report_lines(spark, sf001, "campaign_id", "report_date")
    lines = lines.withColumn("campaign_id", F.lit(7)).select("campaign_id", "report_date")
    settings = spark.sql("SELECT 7L campaign_id, date'2026-03-01' valid_from, 1L setting_id, ' xa ' market, 'EN' language")
    found = markets.with_market(lines.distinct(), settings).collect()
    assert len(found) <= 181
    assert {(r.market, r.language) for r in found if r.report_date.month >= 3} == {("XA", "en")}
    assert {(r.market, r.language) for r in found if r.report_date.month < 3} == {(None, None)}


def test_cleaning_follows_the_language(spark, sf001):
    got = {(r.line_id, r.loaded_at): r for r in markets.clean_queries_by_language(spark, sf001).collect()}
    english = {(r.line_id, r.loaded_at): r.query for r in clean_report_queries(spark, sf001).collect()}
    slang = load_slang_map(spark, sf001)
    steps = [tx.split_camel_case, lambda c: tx.strip_html(c, ["&bnsp;"]), tx.strip_edge_quotes, lambda c: replace_words(c, slang), tx.remove_urls]
    other = {(r.line_id, r.loaded_at): r.query for r in apply_steps(report_lines(spark, sf001, "query"), "query", steps).collect()}
    assert got.keys() == english.keys()
    assert {None, "en", "es", "pt"} == {r.language for r in got.values()}
    for key, r in got.items():
        assert r.query == (english if r.language in (None, "en") else other)[key]


def made_reports(spark, folder: str, queries: list[str]) -> None:
    """One made-up report line for each query, of campaign 1 (Spanish) and 2 (English)."""
    rows = [(i * 2 + c, c, q, "k") for i, q in enumerate(queries) for c in (1, 2)]
    df = spark.createDataFrame(rows, "line_id long, campaign_id long, query string, keyword string")
    df = df.withColumns({"loaded_at": F.lit("2026-05-02").cast("timestamp"), "report_date": F.lit("2026-05-01").cast("date")})
    df.write.mode("overwrite").parquet(f"{folder}/query_reports.parquet")
    settings = "VALUES (1L, 1L, date'2026-01-01', 'xa', 'es'), (2L, 2L, date'2026-01-01', 'xb', 'EN') AS t(setting_id, campaign_id, valid_from, market, language)"
    spark.sql(f"SELECT * FROM {settings}").write.mode("overwrite").parquet(f"{folder}/campaign_markets.parquet")
    spark.sql("SELECT 1 entry_no, \"can't\" original, 'cannot' replacement").write.mode("overwrite").parquet(f"{folder}/contractions.parquet")
    spark.sql("SELECT 1 entry_no, 'thx' slang, 'thanks' meaning").write.mode("overwrite").parquet(f"{folder}/slang_terms.parquet")


def test_spanish_letters_and_words_stay(spark, tmp_path):
    made_reports(spark, str(tmp_path), ["niño good sale"])
    got = {r.language: r.query for r in markets.clean_queries_by_language(spark, str(tmp_path)).collect()}
    assert got == {"es": "niño good sale", "en": "nio  sale"}


def test_each_cleaner_reports_the_lines_it_changes(spark, tmp_path):
    queries = ["GoodBye", "can't stop", "niño", "good  thing", "<b>bold</b>", "'quoted'", "thx a lot", "see www.shop.com now", "plain words"]
    made_reports(spark, str(tmp_path), queries)
    got = {r.step: (r.default_lines, r.clean_first_lines) for r in cleaning_step_effect(spark, str(tmp_path)).collect()}
    assert list(got) == [
        "expand_contractions", "split_camel_case", "remove_characters", "blank_listed_words", "remove_non_ascii",
        "remove_phrases", "strip_html", "strip_edge_quotes", "expand_slang", "remove_urls",
    ]
    # Normalisation drops short words, case and punctuation, so only letters and words are left to clean.
    assert {name: n for name, (n, _) in got.items() if n} == {"remove_characters": 2, "blank_listed_words": 2}
    raw = {name: n for name, (_, n) in got.items() if n}
    assert raw == {
        "expand_contractions": 2, "split_camel_case": 2, "remove_characters": 2, "blank_listed_words": 2,
        "strip_html": 2, "strip_edge_quotes": 2, "expand_slang": 2, "remove_urls": 2,
    }
