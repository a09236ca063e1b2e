"""Text jobs over the report queries: the normalisation and cleaning chains and the
single-step operators they are made of.

Each public function takes a Spark session and the folder holding the tables and
returns one row per report line (``line_id``, ``loaded_at``) with the transformed text.
Copies of a line are collapsed before the text work, so each distinct line is
transformed once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions import lexicon
from textlake.functions import text as tx
from textlake.operators.rows import distinct_by_key, drop_nulls
from textlake.session import join_bounded
from textlake.sources.lexicons import contraction_table, load_contraction_map, load_slang_map, slang_table
from textlake.sources.tables import REPORT_KEY, query_reports

Step = Callable[[Column], Column]

# Parameters of the job's cleaning chain.
CLEAN_CHARACTERS = ["ç", "ñ"]
CLEAN_WORDS = ["good", "bad"]
CLEAN_PHRASES = ["good bye", "bad", "friend"]
CLEAN_HTML_TOKENS = ["&bnsp;"]
SHORT_WORD_LENGTH = 3


def apply_steps(df: DataFrame, column: str, steps: Sequence[Step]) -> DataFrame:
    """Apply text steps to ``column`` one projection at a time.

    Each step reads the previous step's output column, so an expression that mentions
    its input twice never duplicates the whole chain before it.
    """
    for step in steps:
        df = df.withColumn(column, step(F.col(column)))
    return df


def preprocess_steps(short_words: int = SHORT_WORD_LENGTH) -> list[Step]:
    """Normalisation: lower-case, drop short words, strip leading digits, delete digits,
    blank digit words, punctuation to spaces, squeeze whitespace.

    Digit words are blanked after every digit was deleted, so that step can only remove
    trailing spaces; it is kept as ``rtrim``, which is exactly what it does there.
    """
    return [
        tx.lowercase,
        lambda c: tx.drop_short_words(c, short_words),
        tx.strip_leading_digits,
        tx.replace_digits,
        F.rtrim,
        tx.punctuation_to_space,
        tx.squeeze_whitespace,
    ]


def clean_chain(
    contractions: dict[str, str],
    slang: dict[str, str],
    characters: Sequence[str] = CLEAN_CHARACTERS,
    word_list: Sequence[str] = CLEAN_WORDS,
    phrases: Sequence[str] = CLEAN_PHRASES,
    html_tokens: Sequence[str] = CLEAN_HTML_TOKENS,
    url_mode: str = "OFF",
) -> dict[str, list[Step]]:
    """The ten cleaners of the chain by name, in their order."""
    return {
        "expand_contractions": [lexicon.resolve_ambiguous_contractions, lambda c: lexicon.replace_words(c, contractions)],
        "split_camel_case": [tx.split_camel_case],
        "remove_characters": [lambda c: tx.remove_characters(c, characters)],
        "blank_listed_words": [lambda c: tx.blank_words(c, word_list)],
        "remove_non_ascii": [tx.remove_non_ascii],
        "remove_phrases": [lambda c: tx.remove_phrases(c, phrases)],
        "strip_html": [lambda c: tx.strip_html(c, html_tokens)],
        "strip_edge_quotes": [tx.strip_edge_quotes],
        "expand_slang": [lambda c: lexicon.replace_words(c, slang)],
        "remove_urls": [lambda c: tx.url_mode(c, url_mode)],
    }


def clean_steps(contractions: dict[str, str], slang: dict[str, str], **parameters) -> list[Step]:
    """The cleaning chain: contractions, camel case, characters, words, non-ASCII,
    phrases, HTML, edge quotes, slang, addresses. ``parameters`` are those of ``clean_chain``."""
    return [step for steps in clean_chain(contractions, slang, **parameters).values() for step in steps]


def report_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Distinct report lines with the requested columns."""
    return distinct_by_key(query_reports(spark, folder).select(*REPORT_KEY, *columns))


def _query_step(spark: SparkSession, folder: str, step: Step) -> DataFrame:
    return apply_steps(report_lines(spark, folder, "query"), "query", [step])


def lowercase_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Each report query lower-cased."""
    return _query_step(spark, folder, tx.lowercase)


def squeeze_query_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Edge spaces trimmed and whitespace runs made one space."""
    return _query_step(spark, folder, tx.squeeze_whitespace)


def drop_short_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of three characters or fewer removed with their spaces."""
    return _query_step(spark, folder, lambda c: tx.drop_short_words(c, SHORT_WORD_LENGTH))


def strip_leading_digits(spark: SparkSession, folder: str) -> DataFrame:
    """A run of digits at the start of the query removed."""
    return _query_step(spark, folder, tx.strip_leading_digits)


def replace_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of ASCII digits deleted."""
    return _query_step(spark, folder, tx.replace_digits)


def blank_digit_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding a digit blanked, spaces kept."""
    return _query_step(spark, folder, tx.blank_digit_words)


def punctuation_to_space(spark: SparkSession, folder: str) -> DataFrame:
    """ASCII punctuation turned into spaces."""
    return _query_step(spark, folder, tx.punctuation_to_space)


def split_camel_case(spark: SparkSession, folder: str) -> DataFrame:
    """Run-together capitalised words split."""
    return _query_step(spark, folder, tx.split_camel_case)


def remove_characters(spark: SparkSession, folder: str) -> DataFrame:
    """The job's characters (ç, ñ) deleted."""
    return _query_step(spark, folder, lambda c: tx.remove_characters(c, CLEAN_CHARACTERS))


def blank_listed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The job's words (good, bad) blanked."""
    return _query_step(spark, folder, lambda c: tx.blank_words(c, CLEAN_WORDS))


def remove_non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Characters outside ASCII deleted."""
    return _query_step(spark, folder, tx.remove_non_ascii)


def remove_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The job's phrases (good bye, bad, friend) deleted, inside words too."""
    return _query_step(spark, folder, lambda c: tx.remove_phrases(c, CLEAN_PHRASES))


def strip_html(spark: SparkSession, folder: str) -> DataFrame:
    """HTML tags and the job's extra token deleted."""
    return _query_step(spark, folder, lambda c: tx.strip_html(c, CLEAN_HTML_TOKENS))


def strip_edge_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """One apostrophe removed at each end."""
    return _query_step(spark, folder, tx.strip_edge_quotes)


def remove_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Address words blanked."""
    return _query_step(spark, folder, tx.remove_urls)


def urls_to_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Address words replaced by their main domain label."""
    return _query_step(spark, folder, tx.urls_to_domain)


def urls_to_domain_capitalized(spark: SparkSession, folder: str) -> DataFrame:
    """Address words replaced by their capitalised main domain label."""
    return _query_step(spark, folder, lambda c: tx.urls_to_domain(c, capitalize=True))


def resolve_ambiguous_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """'s and 'd endings resolved by context."""
    return _query_step(spark, folder, lexicon.resolve_ambiguous_contractions)


def expand_known_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Listed contractions expanded word by word."""
    mapping = load_contraction_map(spark, folder)
    return _query_step(spark, folder, lambda c: lexicon.replace_words(c, mapping))


def expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    """Ambiguous endings resolved, then listed contractions expanded."""
    mapping = load_contraction_map(spark, folder)
    return apply_steps(
        report_lines(spark, folder, "query"),
        "query",
        [lexicon.resolve_ambiguous_contractions, lambda c: lexicon.replace_words(c, mapping)],
    )


def expand_slang(spark: SparkSession, folder: str) -> DataFrame:
    """Listed slang tokens replaced by their meaning."""
    mapping = load_slang_map(spark, folder)
    return _query_step(spark, folder, lambda c: lexicon.replace_words(c, mapping))


def preprocess_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """Query and keyword normalised, for lines where both are present."""
    lines = drop_nulls(report_lines(spark, folder, "query", "keyword"), ["query", "keyword"])
    steps = preprocess_steps()
    return apply_steps(apply_steps(lines, "query", steps), "keyword", steps)


def clean_report_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The raw query run through the whole cleaning chain."""
    steps = clean_steps(load_contraction_map(spark, folder), load_slang_map(spark, folder))
    return apply_steps(report_lines(spark, folder, "query"), "query", steps)


def cleaning_step_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaner, the report lines whose query it changes: after normalisation, as the job
    runs by default, and on the stored query with HTML and addresses first.

    Only a changed sequence of words counts, not lost or doubled spaces. Both orders are
    run side by side on each row, and a line's rows are combined before lines are counted.
    """
    chain = clean_chain(load_contraction_map(spark, folder), load_slang_map(spark, folder))
    raw_first = ["strip_html", "remove_urls"]
    orders = {"default_lines": [*chain], "clean_first_lines": [*raw_first, *(name for name in chain if name not in raw_first)]}
    rows = drop_nulls(report_lines(spark, folder, "query", "keyword"), ["query", "keyword"])
    rows = rows.select("line_id", F.col("query").alias("default_lines"), F.col("query").alias("clean_first_lines"))
    rows = apply_steps(rows, "default_lines", preprocess_steps())
    words = lambda text: F.trim(F.regexp_replace(text, r"\s+", " "))
    flags = []
    for order, names in orders.items():
        for name in names:
            flag = f"{order}_{name}"
            rows = apply_steps(rows.withColumn(flag, F.col(order)), order, chain[name])
            rows = rows.withColumn(flag, (words(F.col(flag)) != words(F.col(order))).cast("long"))
            flags.append(flag)
    lines = rows.groupBy("line_id").agg(*(F.max(flag).alias(flag) for flag in flags))
    totals = lines.agg(*(F.coalesce(F.sum(flag), F.lit(0)).alias(flag) for flag in flags))
    effects = [F.struct(F.lit(name).alias("step"), *(F.col(f"{order}_{name}").alias(order) for order in orders)) for name in chain]
    return totals.select(F.inline(F.array(*effects)))


def lexicon_word_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each contraction and slang entry occurs as a word of a report query.

    Shows which entries the cleaners actually act on. Per entry (``lexicon`` is
    ``contraction`` or ``slang``): ``lines``, the distinct report lines whose query holds
    it as a word, and ``occurrences``, its word count over those lines. Words are cut as
    the word operators cut them and compared exactly. The lists are small by
    construction (checked before broadcasting); the count is an aggregation with
    map-side combining, so a very common word costs one partial row per task.
    """
    entries = contraction_table(spark, folder).select(
        F.lit("contraction").alias("lexicon"), F.col("original").alias("entry")
    ).unionByName(slang_table(spark, folder).select(F.lit("slang").alias("lexicon"), F.col("slang").alias("entry")))
    rows = query_reports(spark, folder).where(F.col("query").isNotNull()).select(*REPORT_KEY, tx.words("query").alias("_words"))
    words = rows.withColumn("entry", F.explode(F.array_distinct("_words"))).where(F.col("entry") != "")
    # Few rows hold a listed word: only these are grouped by line, where copies of a line fall together.
    n = F.size(F.filter("_words", lambda word: word == F.col("entry")))
    hits = join_bounded(words, entries, "entry").groupBy(*REPORT_KEY, "lexicon", "entry").agg(F.max(n).alias("n"))
    return hits.groupBy("lexicon", "entry").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").cast("long").alias("occurrences")
    )


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements over the tables registered as views under their own names. Tests run
# each one and compare it with the query of the same name above. Words are split at
# single spaces after trailing spaces are removed, as the operators define them.

_WORDS = "string_split(rtrim(query, ' '), ' ')"
_URL_RE2 = (
    r"(https?://|site:)?[a-z0-9]+([-.][a-z0-9]+){0,126}\.[a-z]{2,5}(:[0-9]{1,5})?(/(?s:.*))?"
)
_LABELS = "string_split(regexp_extract(w, '^(?:https?://|site:)?([a-z0-9.-]+)', 1), '.')"
_DOMAIN = f"""CASE WHEN len({_LABELS}) < 3 THEN {_LABELS}[1]
         WHEN {_LABELS}[len({_LABELS}) - 1] = 'co' THEN {_LABELS}[len({_LABELS}) - 2]
         ELSE {_LABELS}[len({_LABELS}) - 1] END"""


def _per_line(expr: str) -> str:
    return f"SELECT DISTINCT line_id, loaded_at, {expr} AS query FROM query_reports"


def _map_words(word_expr: str) -> str:
    return f"array_to_string(list_transform({_WORDS}, lambda w: {word_expr}), ' ')"


def _lookup_sql(table: str, key: str, value: str) -> str:
    return f"""
WITH lines AS (SELECT DISTINCT line_id, loaded_at, query FROM query_reports),
lookup AS (
    SELECT {key} AS k, arg_min({value}, entry_no) AS v FROM {table}
    WHERE {key} IS NOT NULL AND {key} <> '' GROUP BY {key}
),
words AS (
    SELECT line_id, loaded_at, unnest({_WORDS}) AS w, generate_subscripts({_WORDS}, 1) AS pos
    FROM lines WHERE query IS NOT NULL
),
replaced AS (
    SELECT line_id, loaded_at, string_agg(CASE WHEN w <> '' THEN coalesce(v, w) ELSE w END, ' ' ORDER BY pos) AS query
    FROM words LEFT JOIN lookup ON w = k GROUP BY line_id, loaded_at
)
SELECT l.line_id, l.loaded_at, r.query FROM lines l LEFT JOIN replaced r USING (line_id, loaded_at)
"""


LOWERCASE_QUERIES_SQL = _per_line("lower(query)")
SQUEEZE_QUERY_WHITESPACE_SQL = _per_line(r"regexp_replace(trim(query, ' '), '[ \t\n\r\f\v]{2,}', ' ', 'g')")
DROP_SHORT_WORDS_SQL = _per_line(f"array_to_string(list_filter({_WORDS}, lambda w: length(w) > 3), ' ')")
STRIP_LEADING_DIGITS_SQL = _per_line("regexp_replace(query, '^[0-9]+', '')")
REPLACE_DIGITS_SQL = _per_line("regexp_replace(query, '[0-9]+', '', 'g')")
BLANK_DIGIT_WORDS_SQL = _per_line(_map_words("CASE WHEN regexp_matches(w, '[0-9]') THEN '' ELSE w END"))
_PUNCT_SQL = tx.ASCII_PUNCTUATION.replace("'", "''")
_SPACES_SQL = " " * len(tx.ASCII_PUNCTUATION)
PUNCTUATION_TO_SPACE_SQL = _per_line(f"translate(query, '{_PUNCT_SQL}', '{_SPACES_SQL}')")
SPLIT_CAMEL_CASE_SQL = _per_line(
    _map_words(
        "CASE WHEN regexp_matches(w, '[A-Z][^A-Z]') "
        "THEN array_to_string(regexp_extract_all(w, '[A-Z][^A-Z]+'), ' ') ELSE w END"
    )
)
REMOVE_CHARACTERS_SQL = _per_line("translate(query, 'çñ', '')")
BLANK_LISTED_WORDS_SQL = _per_line(_map_words("CASE WHEN w IN ('good', 'bad') THEN '' ELSE w END"))
REMOVE_NON_ASCII_SQL = _per_line(r"regexp_replace(query, '[^\x00-\x7F]+', '', 'g')")
REMOVE_PHRASES_SQL = _per_line("regexp_replace(query, 'good bye|bad|friend', '', 'g')")
STRIP_HTML_SQL = _per_line(r"regexp_replace(query, '&bnsp;|<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g')")
STRIP_EDGE_QUOTES_SQL = _per_line("regexp_replace(query, '^''|''$', '', 'g')")
REMOVE_URLS_SQL = _per_line(_map_words(f"CASE WHEN regexp_full_match(w, '{_URL_RE2}') THEN '' ELSE w END"))
URLS_TO_DOMAIN_SQL = _per_line(_map_words(f"CASE WHEN regexp_full_match(w, '{_URL_RE2}') THEN {_DOMAIN} ELSE w END"))
URLS_TO_DOMAIN_CAPITALIZED_SQL = _per_line(
    _map_words(
        f"CASE WHEN regexp_full_match(w, '{_URL_RE2}') "
        f"THEN upper(left({_DOMAIN}, 1)) || substr({_DOMAIN}, 2) ELSE w END"
    )
)
EXPAND_KNOWN_CONTRACTIONS_SQL = _lookup_sql("contractions", "original", "replacement")
EXPAND_SLANG_SQL = _lookup_sql("slang_terms", "slang", "meaning")


def _preprocess(col: str) -> str:
    steps = [
        f"lower({col})",
        "array_to_string(list_filter(string_split(rtrim(x, ' '), ' '), lambda w: length(w) > 3), ' ')",
        "regexp_replace(x, '^[0-9]+', '')",
        "regexp_replace(x, '[0-9]+', '', 'g')",
        "array_to_string(list_transform(string_split(rtrim(x, ' '), ' '),"
        " lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '' ELSE w END), ' ')",
        f"translate(x, '{_PUNCT_SQL}', '{_SPACES_SQL}')",
        r"regexp_replace(trim(x, ' '), '[ \t\n\r\f\v]{2,}', ' ', 'g')",
    ]
    expr = steps[0]
    for step in steps[1:]:
        expr = step.replace("x", f"({expr})", 1) if step.count("x") == 1 else step.replace("(x", f"(({expr})", 1)
    return expr


PREPROCESS_REPORT_TEXT_SQL = f"""
SELECT DISTINCT line_id, loaded_at, {_preprocess('query')} AS query, {_preprocess('keyword')} AS keyword
FROM query_reports WHERE query IS NOT NULL AND keyword IS NOT NULL
"""

LEXICON_WORD_USAGE_SQL = f"""
WITH entries AS (
    SELECT DISTINCT 'contraction' AS lexicon, original AS entry FROM contractions WHERE original <> ''
    UNION ALL
    SELECT DISTINCT 'slang', slang FROM slang_terms WHERE slang <> ''
),
lines AS (SELECT DISTINCT line_id, loaded_at, query FROM query_reports WHERE query IS NOT NULL),
words AS (SELECT line_id, loaded_at, unnest({_WORDS}) AS entry FROM lines),
per_line AS (SELECT line_id, loaded_at, entry, count(*) AS n FROM words WHERE entry <> '' GROUP BY ALL)
SELECT e.lexicon, e.entry, count(*) AS lines, CAST(sum(n) AS BIGINT) AS occurrences
FROM per_line p JOIN entries e USING (entry) GROUP BY e.lexicon, e.entry
"""
