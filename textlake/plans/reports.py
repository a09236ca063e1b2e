"""Report jobs: row selection and de-duplication, current lines, reporting totals,
delivery audit, validation, and keyword catalogue views.

Each public function takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.functions import text as tx
from textlake.operators import catalogue as cat
from textlake.operators import rows as R
from textlake.plans.text import _preprocess, apply_steps, preprocess_steps, report_lines
from textlake.session import join_bounded, materialize, work_dir
from textlake.sources import tables as T
from textlake.sources.lexicons import contraction_table, slang_table
from textlake.sources.staging import DeliveredFiles, file_name
from textlake.sources.versions import VersionedTable
from textlake.streaming.catalogue import KeywordCatalogue

log = logging.getLogger("textlake")

METRIC_COLUMNS = [
    "max_cpc",
    "user_latitude",
    "user_longitude",
    "avg_cpc",
    "avg_position",
    "cost_keyword",
    "cost",
    "net_revenue",
    "unit_profit",
    "roi",
]
LATE_AFTER_SECONDS = 7 * 24 * 3600


def normalised_category(col="category") -> Column:
    """Category compared without edge spaces and case (Travel, 'travel ', TRAVEL)."""
    return F.lower(F.trim(F.col(col)))


def search_term(col="query") -> Column:
    """A search term: lower-cased, whitespace runs made one space, edges trimmed."""
    text = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


# --- rows ----------------------------------------------------------------------


def select_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Row key and the role columns of every report row."""
    return R.select_roles(T.query_reports(spark, folder), T.REPORT_KEY, "category", "query", "keyword")


def drop_null_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose query and keyword are both present."""
    df = T.query_reports(spark, folder).select(*T.REPORT_KEY, "query", "keyword")
    return R.drop_nulls(df, ["query", "keyword"])


def drop_blank_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows whose query has visible text."""
    return R.drop_blank(T.query_reports(spark, folder).select(*T.REPORT_KEY, "query"), "query")


def dedup_queries_keep_one(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct query text (the smallest line key) with the group size."""
    df = T.query_reports(spark, folder).select("query", *T.REPORT_KEY)
    return R.dedup_keep_one(df, "query", count_as="rows")


def dedup_queries_drop_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose query text occurs exactly once."""
    return R.dedup_drop_all(T.query_reports(spark, folder).select("query", *T.REPORT_KEY), "query")


def filter_report_queries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per query text, then blank queries dropped."""
    return R.filter_rows(T.query_reports(spark, folder).select("query", *T.REPORT_KEY), "query")


def filter_queries_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Only queries that occur once, then blank queries dropped."""
    return R.drop_blank(dedup_queries_drop_all(spark, folder), "query")


def report_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of report rows read."""
    return T.query_reports(spark, folder).agg(F.count(F.lit(1)).alias("rows"))


def assign_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with a unique 64-bit ``id``."""
    return R.with_row_id(T.query_reports(spark, folder)).select("id", *T.REPORT_KEY)


def latest_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per report line, with its number of deliveries."""
    latest = current_lines(spark, folder, "keyword_id", "query", "clicks", "cost")
    return latest.select("line_id", "loaded_at", "versions", "keyword_id", "query", "clicks", "cost")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 80/20 split of report lines by a hash of ``line_id``."""
    lines = report_lines(spark, folder)
    return lines.select(
        *T.REPORT_KEY,
        R.hash_bucket("line_id", 10).alias("bucket"),
        R.split_flag("line_id").alias("is_test"),
    )


def sample_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 30% sample of report rows, whole lines at a time."""
    return R.hash_sample(T.query_reports(spark, folder), "line_id", 0.3).select(*T.REPORT_KEY, "query")


def decimal_comma_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The ten money and position figures as text with a decimal comma."""
    lines = report_lines(spark, folder, *METRIC_COLUMNS)
    return lines.select(
        *T.REPORT_KEY,
        *[F.translate(F.col(c).cast("string"), ".", ",").alias(c) for c in METRIC_COLUMNS],
    )


def load_contraction_map(spark: SparkSession, folder: str) -> DataFrame:
    """The contraction lookup, earliest entry winning."""
    return contraction_table(spark, folder)


def load_slang_map(spark: SparkSession, folder: str) -> DataFrame:
    """The slang lookup, earliest entry winning."""
    return slang_table(spark, folder)


# --- reporting over current lines ------------------------------------------------


def current_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The current version of every report line, with only ``columns`` (all when none
    are named) besides the line key. Naming the columns lets the scan read only them:
    the latest version is picked inside one aggregate, which carries every column it
    is given."""
    reports = T.query_reports(spark, folder)
    if columns:
        reports = reports.select(*T.REPORT_KEY, *[c for c in columns if c not in T.REPORT_KEY])
    return R.latest_report_lines(reports)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per category over the current report lines."""
    lines = current_lines(
        spark, folder, "category", "impressions", "clicks", "cost", "conversions", "net_revenue"
    ).withColumn("category", normalised_category())
    out = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    return out.withColumn(
        "ctr", F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions"))
    )


DAILY_COLUMNS = """report_date date, keyword_id long, lines long, impressions long, clicks long, cost double,
    conversions double, net_revenue double"""


def daily_keyword_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per keyword over the current report lines, kept as a stored table."""
    state = work_dir(spark, "daily_keyword_performance", folder)
    return refresh_daily_totals(spark, T.query_reports(spark, folder), state)


def refresh_daily_totals(spark: SparkSession, reports: DataFrame, state_dir: str) -> DataFrame:
    """Bring the stored daily totals up to date with the delivered ``reports``; return them.

    Only days that lines of newly delivered files touch are rewritten. A correction may
    move a line to another day, so every day that any version of such a line names counts
    as touched. File names are recorded last: a stopped run is simply done again.
    """
    days = VersionedTable(spark, f"{state_dir}/days", DAILY_COLUMNS, "report_date")
    files = DeliveredFiles(spark, f"{state_dir}/files")
    new_files = files.new(reports).persist()
    if not new_files.isEmpty():
        measures = ["keyword_id", "impressions", "clicks", "cost", "conversions", "net_revenue"]
        totals = daily_totals(R.latest_report_lines(reports.select(*T.REPORT_KEY, "report_date", *measures)))
        touched = None
        if days.version() is not None:
            names = new_files.select(F.col("source_file").alias("_file"))
            new_lines = join_bounded(reports, names, file_name() == F.col("_file"), "left_semi").select("line_id")
            touched = reports.select("line_id", "report_date").join(new_lines, "line_id", "left_semi")
            touched = touched.select("report_date").distinct().persist()
            same_day = totals["report_date"].eqNullSafe(touched["report_date"])
            totals = totals.join(F.broadcast(touched), same_day, "left_semi")  # calendar days
        days.replace(totals, touched)
        files.record(new_files)
        if touched is not None:
            touched.unpersist()
    new_files.unpersist()
    return days.read()


def daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("report_date", "keyword_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.sum("conversions").alias("conversions"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def top_search_terms_per_category(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` search terms by clicks in each category.

    Terms are summed per (category, term) first; the per-category ranking then keeps
    ``top`` rows per category, which Spark trims on the map side before the shuffle.
    """
    lines = current_lines(spark, folder, "category", "query", "clicks").where(
        F.col("category").isNotNull() & F.col("query").isNotNull()
    )
    terms = lines.select(normalised_category().alias("category"), search_term().alias("term"), "clicks")
    sums = terms.where(F.col("term") != "").groupBy("category", "term").agg(F.sum("clicks").cast("long").alias("clicks"))
    order = Window.partitionBy("category").orderBy(F.col("clicks").desc(), F.col("term").asc())
    ranked = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "term", "clicks")


def wasted_spend_terms(spark: SparkSession, folder: str, min_clicks: int = 20) -> DataFrame:
    """Search terms with cost and clicks but no conversion, per keyword."""
    lines = current_lines(spark, folder, "keyword_id", "query", "clicks", "cost", "conversions").where(
        F.col("keyword_id").isNotNull() & F.col("query").isNotNull()
    )
    terms = lines.select("keyword_id", search_term().alias("term"), "clicks", "cost", "conversions")
    sums = terms.where(F.col("term") != "").groupBy("keyword_id", "term").agg(
        F.sum("clicks").cast("long").alias("clicks"),
        F.sum("cost").alias("cost"),
        F.coalesce(F.sum("conversions"), F.lit(0.0)).alias("conversions"),
    )
    return sums.where(
        (F.col("clicks") >= min_clicks) & (F.col("conversions") == 0) & (F.col("cost") > 0)
    ).select("keyword_id", "term", "clicks", "cost")


def match_relation(query: Column, keyword: Column) -> Column:
    """equal, phrase, all_words, partial or none for normalised texts."""
    qw = F.split(query, " ")
    kw = F.split(keyword, " ")
    phrase = F.concat(F.lit(" "), query, F.lit(" ")).contains(F.concat(F.lit(" "), keyword, F.lit(" ")))
    return (
        F.when(keyword == "", F.lit("none"))
        .when(query == keyword, F.lit("equal"))
        .when(phrase, F.lit("phrase"))
        .when(F.forall(kw, lambda w: F.array_contains(qw, w)), F.lit("all_words"))
        .when(F.exists(kw, lambda w: F.array_contains(qw, w)), F.lit("partial"))
        .otherwise(F.lit("none"))
    )


def match_type_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """How often each match type's search terms equal, contain or share the keyword."""
    lines = report_lines(spark, folder, "query", "keyword", "match_type").where(
        F.col("query").isNotNull() & F.col("keyword").isNotNull()
    )
    rel = lines.select(
        "match_type", match_relation(search_term("query"), search_term("keyword")).alias("relation")
    )
    return rel.groupBy("match_type", "relation").agg(F.count(F.lit(1)).alias("rows"))


def query_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw search terms grouped by their normalised text."""
    lines = R.drop_nulls(report_lines(spark, folder, "query", "keyword"), ["query", "keyword"])
    norm = apply_steps(lines.withColumn("normalised", F.col("query")), "normalised", preprocess_steps())
    return norm.groupBy("normalised").agg(
        F.countDistinct("query").alias("variants"), F.count(F.lit(1)).alias("rows")
    )


def geo_cost_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and clicks per one-degree cell of usable user locations."""
    lat, lon = F.col("user_latitude"), F.col("user_longitude")
    usable = (
        lat.isNotNull()
        & lon.isNotNull()
        & ~((lat == 0) & (lon == 0))
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )
    lines = current_lines(spark, folder, "user_latitude", "user_longitude", "clicks", "cost").where(usable)
    cells = lines.select(
        F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_lon"), "clicks", "cost"
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("clicks").cast("long").alias("clicks"), F.sum("cost").alias("cost")
    )


def report_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, exact repeats, corrections and late lines.

    The data is partitioned once by ``line_id``: the per-delivery collapse and the
    earliest delivery of each line are both computed inside that partitioning.
    """
    reports = T.query_reports(spark, folder).select("source_file", "line_id", "loaded_at", "report_date")
    deliveries = (
        reports.repartition("line_id")
        .groupBy("source_file", "line_id", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("report_date").alias("report_date"))
    )
    first = F.min("loaded_at").over(Window.partitionBy("line_id"))
    deadline = (F.unix_date("report_date").cast("long") * 86400 + LATE_AFTER_SECONDS) * 1_000_000
    flagged = deliveries.select(
        "source_file",
        "copies",
        (F.col("loaded_at") > first).alias("is_correction"),
        (F.unix_micros("loaded_at") > deadline).alias("is_late"),
    )
    return flagged.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated"),
        F.sum(F.col("is_correction").cast("long")).alias("corrections"),
        F.sum(F.col("is_late").cast("long")).alias("late"),
    )


# --- validation ------------------------------------------------------------------

CHECKS = [
    "query_missing",
    "keyword_missing",
    "category_missing",
    "clicks_over_impressions",
    "negative_cost",
    "nan_metric",
    "bad_location",
]


def check_conditions() -> dict[str, Column]:
    lat, lon = F.col("user_latitude"), F.col("user_longitude")
    return {
        "query_missing": ~R.has_visible_text("query"),
        "keyword_missing": F.col("keyword").isNull() | (F.trim(F.col("keyword")) == ""),
        "category_missing": F.col("category").isNull(),
        "clicks_over_impressions": F.coalesce(F.col("clicks") > F.col("impressions"), F.lit(False)),
        "negative_cost": F.coalesce(F.col("cost") < 0, F.lit(False)),
        "nan_metric": F.coalesce(F.isnan("avg_position"), F.lit(False)) | F.coalesce(F.isnan("cost_keyword"), F.lit(False)),
        "bad_location": lat.isNull()
        | lon.isNull()
        | ((lat == 0) & (lon == 0))
        | ~lat.between(-90, 90)
        | ~lon.between(-180, 180),
    }


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: names of the failed checks, in check order."""
    conds = check_conditions()
    flags = F.array(*[F.when(conds[name], F.lit(name)) for name in CHECKS])
    return df.withColumn("reasons", F.filter(flags, lambda x: x.isNotNull()))


def validate_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines that fail at least one check, with the failed checks; also stores the
    lines that pass for later jobs to read."""
    return split_valid_rows(T.query_reports(spark, folder), work_dir(spark, "validate_report_rows", folder))


def split_valid_rows(reports: DataFrame, out_dir: str) -> DataFrame:
    """Check report rows and write three tables under ``out_dir``, replaced on a rerun:

    * ``validated``: each line that passes every check, once, with all its columns,
    * ``quarantine``: key and ``reasons`` of each line that fails (also returned),
    * ``reason_counts``: the lines that fail each check.
    """
    checked = with_reasons(reports)
    passing = R.distinct_by_key(checked.where(F.size("reasons") == 0).drop("reasons"))
    failing = R.distinct_by_key(checked.where(F.size("reasons") > 0).select(*T.REPORT_KEY, "reasons"))
    passing.write.mode("overwrite").parquet(f"{out_dir}/validated")
    quarantine = materialize(failing, f"{out_dir}/quarantine")
    counts = quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    counts = materialize(counts, f"{out_dir}/reason_counts")
    for row in counts.collect():  # one row per check
        log.info("report validation: %s lines fail %s", row.lines, row.reason)
    return quarantine


# --- keyword catalogue -----------------------------------------------------------


def merge_keyword_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored keyword catalogue with the change feed merged into it; a change merged
    before has no further effect."""
    path = work_dir(spark, "merge_keyword_changes", folder) + "/catalogue"
    stored = KeywordCatalogue(spark, path, T.ad_keywords(spark, folder))
    stored.merge(T.keyword_changes(spark, folder))
    return stored.current()


def keyword_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every keyword with its validity span."""
    return cat.keyword_history(T.ad_keywords(spark, folder), T.keyword_changes(spark, folder))


def orphan_report_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword ids of report rows that the current catalogue does not hold.

    Report rows are first reduced to one row per keyword id (map-side combined), so
    the anti-join against the catalogue works on keywords, not on report rows.
    """
    per_keyword = (
        T.query_reports(spark, folder)
        .where(F.col("keyword_id").isNotNull())
        .groupBy("keyword_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line_id").alias("lines"))
    )
    current = cat.merge_keyword_changes(T.ad_keywords(spark, folder), T.keyword_changes(spark, folder))
    return per_keyword.join(current.select("keyword_id"), "keyword_id", "left_anti")


# --- pages, domains and events ----------------------------------------------------


def landing_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each landing page: tags removed, whitespace squeezed."""
    pages = T.landing_pages(spark, folder).select("page_id", F.col("html").alias("text"))
    return apply_steps(pages, "text", [tx.strip_html, tx.squeeze_whitespace])


def landing_page_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Main domain of each landing page address and pages per domain."""
    pages = T.landing_pages(spark, folder).select(
        "url", F.when(tx.is_url_word(F.col("url")), tx.url_domain(F.col("url"))).alias("domain")
    )
    return pages.groupBy("domain").agg(F.count(F.lit(1)).alias("pages"), F.countDistinct("url").alias("urls"))


def query_domain_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Web domains typed into searches: address words per domain and lines with them."""
    lines = report_lines(spark, folder, "query").where(F.instr("query", ".") > 0)
    found = lines.select(
        *T.REPORT_KEY,
        F.explode(
            F.transform(F.filter(tx.words("query"), lambda w: tx.is_url_word(w)), lambda w: tx.url_domain(w))
        ).alias("domain"),
    )
    return found.groupBy("domain").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct(*T.REPORT_KEY).alias("rows")
    )


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event id: the copy with the smallest ``received_at``."""
    rest = [c for c in events.columns if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("_f")
    return events.groupBy("event_id").agg(first).select(
        "event_id", F.col("_f.received_at").alias("received_at"), *[F.col("_f." + c).alias(c) for c in rest]
    )


def late_event_report(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    """Events first received more than ``late_seconds`` after they happened."""
    events = first_arrivals(T.search_events(spark, folder).select("event_id", "event_time", "received_at"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return events.where(delay_us > late_seconds * 1_000_000).select(
        "event_id", "event_time", "received_at", F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds")
    )


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names. Tests run
# each one and compare it with the query of the same name above.

_BLANKLESS = r"regexp_matches(query, '[^ \t\n\r\f\v]')"
_LATEST_LINES = """
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
        FROM query_reports
    ), versions AS (
        SELECT line_id, count(DISTINCT loaded_at) AS versions FROM query_reports GROUP BY line_id
    ), latest AS (
        SELECT ranked.* EXCLUDE (rn), versions.versions
        FROM ranked JOIN versions USING (line_id) WHERE rn = 1
    )
"""
_TERM = r"trim(regexp_replace(lower(query), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')"

SELECT_ROLES_SQL = "SELECT line_id, loaded_at, category, query, keyword FROM query_reports"

DROP_NULL_ROLES_SQL = """
SELECT line_id, loaded_at, query, keyword FROM query_reports
WHERE query IS NOT NULL AND keyword IS NOT NULL
"""

DROP_BLANK_QUERIES_SQL = f"SELECT line_id, loaded_at, query FROM query_reports WHERE {_BLANKLESS}"

DEDUP_QUERIES_KEEP_ONE_SQL = """
SELECT query, line_id, loaded_at, rows FROM (
    SELECT query, line_id, loaded_at,
           count(*) OVER (PARTITION BY query) AS rows,
           row_number() OVER (PARTITION BY query ORDER BY line_id, loaded_at) AS rn
    FROM query_reports
) WHERE rn = 1
"""

DEDUP_QUERIES_DROP_ALL_SQL = """
SELECT query, line_id, loaded_at FROM (
    SELECT query, line_id, loaded_at, count(*) OVER (PARTITION BY query) AS n FROM query_reports
) WHERE n = 1
"""

FILTER_REPORT_QUERIES_SQL = f"""
SELECT query, line_id, loaded_at FROM (
    SELECT query, line_id, loaded_at,
           row_number() OVER (PARTITION BY query ORDER BY line_id, loaded_at) AS rn
    FROM query_reports
) WHERE rn = 1 AND {_BLANKLESS}
"""

FILTER_QUERIES_STRICT_SQL = f"""
SELECT query, line_id, loaded_at FROM (
    SELECT query, line_id, loaded_at, count(*) OVER (PARTITION BY query) AS n FROM query_reports
) WHERE n = 1 AND {_BLANKLESS}
"""

REPORT_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM query_reports"

LATEST_REPORT_LINES_SQL = (
    _LATEST_LINES + "SELECT line_id, loaded_at, versions, keyword_id, query, clicks, cost FROM latest"
)

TRAIN_TEST_SPLIT_SQL = """
SELECT DISTINCT line_id, loaded_at,
       CAST(('0x' || substr(md5(CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 10 AS INTEGER) AS bucket,
       ('0x' || substr(md5(CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 10 IN (8, 9) AS is_test
FROM query_reports
"""

SAMPLE_REPORT_ROWS_SQL = """
SELECT line_id, loaded_at, query FROM query_reports
WHERE ('0x' || substr(md5(CAST(line_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 30
"""

LOAD_CONTRACTION_MAP_SQL = """
SELECT original, arg_min(replacement, entry_no) AS replacement FROM contractions
WHERE original IS NOT NULL AND original <> '' GROUP BY original
"""

LOAD_SLANG_MAP_SQL = """
SELECT slang, arg_min(meaning, entry_no) AS meaning FROM slang_terms
WHERE slang IS NOT NULL AND slang <> '' GROUP BY slang
"""

CATEGORY_PERFORMANCE_SQL = (
    _LATEST_LINES
    + """
SELECT lower(trim(category, ' ')) AS category, count(*) AS lines,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(cost) AS cost, sum(conversions) AS conversions, sum(net_revenue) AS net_revenue,
       CASE WHEN sum(impressions) <> 0 THEN sum(clicks) / sum(impressions) END AS ctr
FROM latest GROUP BY 1
"""
)

DAILY_KEYWORD_PERFORMANCE_SQL = (
    _LATEST_LINES
    + """
SELECT report_date, keyword_id, count(*) AS lines,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(cost) AS cost, sum(conversions) AS conversions, sum(net_revenue) AS net_revenue
FROM latest GROUP BY report_date, keyword_id
"""
)

TOP_SEARCH_TERMS_PER_CATEGORY_SQL = (
    _LATEST_LINES
    + f"""
, sums AS (
    SELECT lower(trim(category, ' ')) AS category, {_TERM} AS term, CAST(sum(clicks) AS BIGINT) AS clicks
    FROM latest WHERE category IS NOT NULL AND query IS NOT NULL AND {_TERM} <> ''
    GROUP BY 1, 2
)
SELECT category, CAST(rank AS INTEGER) AS rank, term, clicks FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY clicks DESC, term) AS rank FROM sums
) WHERE rank <= 10
"""
)

WASTED_SPEND_TERMS_SQL = (
    _LATEST_LINES
    + f"""
SELECT keyword_id, {_TERM} AS term, CAST(sum(clicks) AS BIGINT) AS clicks, sum(cost) AS cost
FROM latest WHERE keyword_id IS NOT NULL AND query IS NOT NULL AND {_TERM} <> ''
GROUP BY 1, 2
HAVING sum(clicks) >= 20 AND coalesce(sum(conversions), 0) = 0 AND sum(cost) > 0
"""
)

MATCH_TYPE_CONFORMANCE_SQL = f"""
WITH lines AS (
    SELECT DISTINCT line_id, loaded_at, match_type,
           {_TERM} AS q,
           trim(regexp_replace(lower(keyword), '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ') AS k
    FROM query_reports WHERE query IS NOT NULL AND keyword IS NOT NULL
), rel AS (
    SELECT match_type,
           CASE WHEN k = '' THEN 'none'
                WHEN q = k THEN 'equal'
                WHEN contains(' ' || q || ' ', ' ' || k || ' ') THEN 'phrase'
                WHEN list_has_all(string_split(q, ' '), string_split(k, ' ')) THEN 'all_words'
                WHEN list_has_any(string_split(q, ' '), string_split(k, ' ')) THEN 'partial'
                ELSE 'none' END AS relation
    FROM lines
)
SELECT match_type, relation, count(*) AS rows FROM rel GROUP BY ALL
"""

GEO_COST_CELLS_SQL = (
    _LATEST_LINES
    + """
SELECT CAST(floor(user_latitude) AS INTEGER) AS cell_lat, CAST(floor(user_longitude) AS INTEGER) AS cell_lon,
       count(*) AS lines, CAST(sum(clicks) AS BIGINT) AS clicks, sum(cost) AS cost
FROM latest
WHERE user_latitude IS NOT NULL AND user_longitude IS NOT NULL
  AND NOT (user_latitude = 0 AND user_longitude = 0)
  AND user_latitude BETWEEN -90 AND 90 AND user_longitude BETWEEN -180 AND 180
GROUP BY 1, 2
"""
)

REPORT_DELIVERY_AUDIT_SQL = """
WITH d AS (
    SELECT source_file, line_id, loaded_at, count(*) AS copies, min(report_date) AS report_date
    FROM query_reports GROUP BY ALL
), f AS (
    SELECT line_id, min(loaded_at) AS first_loaded FROM query_reports GROUP BY line_id
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       CAST(sum(CASE WHEN d.loaded_at > f.first_loaded THEN 1 ELSE 0 END) AS BIGINT) AS corrections,
       CAST(sum(CASE WHEN epoch_us(d.loaded_at) > (epoch(CAST(report_date AS TIMESTAMP)) + 604800) * 1000000
                THEN 1 ELSE 0 END) AS BIGINT) AS late
FROM d JOIN f USING (line_id) GROUP BY source_file
"""

VALIDATE_REPORT_ROWS_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id, loaded_at) * FROM query_reports),
flagged AS (
    SELECT line_id, loaded_at, list_filter([
        CASE WHEN query IS NULL OR NOT regexp_matches(query, '[^ \\t\\n\\r\\f\\v]') THEN 'query_missing' END,
        CASE WHEN keyword IS NULL OR trim(keyword, ' ') = '' THEN 'keyword_missing' END,
        CASE WHEN category IS NULL THEN 'category_missing' END,
        CASE WHEN clicks > impressions THEN 'clicks_over_impressions' END,
        CASE WHEN cost < 0 THEN 'negative_cost' END,
        CASE WHEN lower(CAST(avg_position AS VARCHAR)) = 'nan' OR lower(CAST(cost_keyword AS VARCHAR)) = 'nan'
                  THEN 'nan_metric' END,
        CASE WHEN user_latitude IS NULL OR user_longitude IS NULL
                  OR (user_latitude = 0 AND user_longitude = 0)
                  OR NOT (user_latitude BETWEEN -90 AND 90)
                  OR NOT (user_longitude BETWEEN -180 AND 180) THEN 'bad_location' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM lines
)
SELECT line_id, loaded_at, reasons FROM flagged WHERE len(reasons) > 0
"""

_CURRENT_CATALOGUE = """
    WITH last AS (
        SELECT keyword_id,
               arg_max(struct_pack(op := op, keyword_text := keyword_text, match_type := match_type,
                                   category := category, max_cpc := max_cpc, status := status,
                                   changed_at := changed_at),
                       struct_pack(a := changed_at, b := change_id)) AS c
        FROM keyword_changes GROUP BY keyword_id
    ), current AS (
        SELECT coalesce(k.keyword_id, l.keyword_id) AS keyword_id, k.ad_group_id, k.campaign_id, k.account_id,
               CASE WHEN l.c IS NULL THEN k.keyword_text ELSE l.c.keyword_text END AS keyword_text,
               CASE WHEN l.c IS NULL THEN k.match_type ELSE l.c.match_type END AS match_type,
               CASE WHEN l.c IS NULL THEN k.category ELSE l.c.category END AS category,
               CASE WHEN l.c IS NULL THEN k.max_cpc ELSE l.c.max_cpc END AS max_cpc,
               CASE WHEN l.c IS NULL THEN k.status ELSE l.c.status END AS status,
               CASE WHEN l.c IS NULL THEN k.updated_at ELSE l.c.changed_at END AS updated_at
        FROM ad_keywords k FULL OUTER JOIN last l ON k.keyword_id = l.keyword_id
        WHERE l.c IS NULL OR l.c.op <> 'D'
    )
"""

MERGE_KEYWORD_CHANGES_SQL = _CURRENT_CATALOGUE + "SELECT * FROM current"

ORPHAN_REPORT_KEYWORDS_SQL = (
    _CURRENT_CATALOGUE
    + """
SELECT keyword_id, count(*) AS rows, count(DISTINCT line_id) AS lines
FROM query_reports WHERE keyword_id IS NOT NULL
  AND keyword_id NOT IN (SELECT keyword_id FROM current)
GROUP BY keyword_id
"""
)

KEYWORD_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM keyword_changes),
ordered AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY keyword_id ORDER BY changed_at, change_id) AS valid_to FROM ch
),
versions AS (
    SELECT keyword_id,
           CAST(row_number() OVER (PARTITION BY keyword_id ORDER BY changed_at, change_id) AS INTEGER) AS version_no,
           keyword_text, category, max_cpc, status, changed_at AS valid_from, valid_to
    FROM ordered WHERE op <> 'D'
),
first_change AS (SELECT keyword_id, min(changed_at) AS valid_to FROM ch GROUP BY keyword_id)
SELECT k.keyword_id, 0 AS version_no, k.keyword_text, k.category, k.max_cpc, k.status,
       k.created_at AS valid_from, f.valid_to
FROM ad_keywords k LEFT JOIN first_change f USING (keyword_id)
UNION ALL
SELECT * FROM versions
"""

_URL_RE2 = (
    r"(https?://|site:)?[a-z0-9]+([-.][a-z0-9]+){0,126}\.[a-z]{2,5}(:[0-9]{1,5})?(/[^\n\r\x{85}\x{2028}\x{2029}]*)?"
)
_DOMAIN = """
    CASE WHEN len(labels) < 3 THEN labels[1]
         WHEN labels[len(labels) - 1] = 'co' THEN labels[len(labels) - 2]
         ELSE labels[len(labels) - 1] END
"""

LANDING_PAGE_TEXT_SQL = r"""
SELECT page_id,
       regexp_replace(trim(regexp_replace(html, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g'), ' '),
                      '[ \t\n\r\f\v]{2,}', ' ', 'g') AS text
FROM landing_pages
"""

LANDING_PAGE_DOMAINS_SQL = f"""
WITH p AS (
    SELECT url, CASE WHEN regexp_full_match(url, '{_URL_RE2}')
                     THEN string_split(regexp_extract(url, '^(?:https?://|site:)?([a-z0-9.-]+)', 1), '.') END AS labels
    FROM landing_pages
)
SELECT CASE WHEN labels IS NOT NULL THEN {_DOMAIN} END AS domain, count(*) AS pages, count(DISTINCT url) AS urls
FROM p GROUP BY 1
"""

QUERY_DOMAIN_MENTIONS_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, loaded_at, query FROM query_reports WHERE query IS NOT NULL),
words AS (
    SELECT line_id, loaded_at, unnest(string_split(rtrim(query, ' '), ' ')) AS w FROM lines
),
urls AS (
    SELECT line_id, loaded_at,
           string_split(regexp_extract(w, '^(?:https?://|site:)?([a-z0-9.-]+)', 1), '.') AS labels
    FROM words WHERE regexp_full_match(w, '{_URL_RE2}')
)
SELECT {_DOMAIN} AS domain, count(*) AS mentions, count(DISTINCT (line_id, loaded_at)) AS rows
FROM urls GROUP BY 1
"""

LATE_EVENT_REPORT_SQL = """
WITH first AS (
    SELECT event_id, min(received_at) AS received_at, arg_min(event_time, received_at) AS event_time
    FROM search_events GROUP BY event_id
)
SELECT event_id, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM first WHERE epoch_us(received_at) - epoch_us(event_time) > CAST(3600 AS BIGINT) * 1000000
"""

QUERY_VARIANT_GROUPS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT line_id, loaded_at, query, keyword FROM query_reports
    WHERE query IS NOT NULL AND keyword IS NOT NULL
)
SELECT {_preprocess('query')} AS normalised, count(DISTINCT query) AS variants, count(*) AS rows
FROM lines GROUP BY 1
"""
