"""Text operators: documented examples, edge cases, and whole tables against Python models."""

from __future__ import annotations

import duckdb
import pytest
import text_models as M
from pyspark.sql import functions as F

from textlake.functions import lexicon
from textlake.functions import text as tx
from textlake.plans import text as P

CONTRACTIONS = {"don't": "do not", "can't": "cannot", "you're": "you are", "He'll": "He will", "let's": "let us"}


def apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r[0] for r in df.select(fn(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "fn, values, expected",
    [
        (tx.lowercase, ["HOLA", "JuaN", None], ["hola", "juan", None]),
        (tx.squeeze_whitespace, ["hola ", "P    ePe", "   Ma  ma  ", "a\tb", "  "], ["hola", "P ePe", "Ma ma", "a\tb", ""]),
        (lambda c: tx.drop_short_words(c, 4), [" a aa aaaaaa", "a aa aaa aaaa"], ["aaaaaa", ""]),
        (lambda c: tx.drop_short_words(c, 2), ["a aa aaa aaaa", "😀😀😀 ab"], ["aaa aaaa", "😀😀😀"]),
        (lambda c: tx.strip_prefix(c, "[^A-Za-z0-9]+"), [" - hola", "    -hola1  -  ", "   112334r"], ["hola", "hola1  -  ", "112334r"]),
        (lambda c: tx.replace_pattern(c, "[0-9]+", "xxx"), ["12341234 www.google.es hola123"], ["xxx www.google.es holaxxx"]),
        (lambda c: tx.blank_matching_words(c, "[0-9]+$"), ["12341234 www.google.es hola123"], [" www.google.es "]),
        (tx.blank_digit_words, ["12341234 www.site.test hola123", "481"], [" www.site.test ", ""]),
        (tx.punctuation_to_space, ['hola.% ho\\\\la ho"la', "    -hola1  -  "], ["hola   ho  la ho la", "     hola1     "]),
        (tx.split_camel_case, ["GoodBye my friend", "GoodBye my FRIEND", "iPhone NASA XMLParser"], ["Good Bye my friend", "Good Bye my FRIEND", "Phone NASA Parser"]),
        (lambda c: tx.remove_characters(c, ["ç", "ñ"]), ["çhola", "byñe", "ÇÑ"], ["hola", "bye", "ÇÑ"]),
        (lambda c: tx.remove_characters(c, []), ["çhola"], ["çhola"]),
        (lambda c: tx.blank_words(c, ["good", "bad"]), ["holabad", "good bye", "Good, bad,"], ["holabad", " bye", "Good, bad,"]),
        (lambda c: tx.blank_words(c, ["a.b", "(x)"]), ["a.b axb (x)"], [" axb "]),
        (tx.remove_non_ascii, ["hola 編", "adiós 😀"], ["hola ", "adis "]),
        (lambda c: tx.remove_phrases(c, ["good bye", "bad", "friend"]), ["good bye my friend", "badminton friendly"], [" my ", "minton ly"]),
        (lambda c: tx.remove_phrases(c, ["a.b", "*"]), ["a.b axb *"], [" axb "]),
        (lambda c: tx.strip_html(c, ["&bnsp;"]), ["<html>&bnsp;hola</html>", "<b>x</b> &amp; <a\nb>"], ["hola", "x &amp; <a\nb>"]),
        (tx.strip_edge_quotes, ["'hola'", "'ho'l'a'", "'", "'a ' ", "’a’"], ["hola", "ho'l'a", "", "a ' ", "’a’"]),
        (tx.remove_urls, ["http://aaa.com https://bbb.com:8080 www.google.es hola"], ["   hola"]),
        (tx.remove_urls, ["a.txt A.COM a.com, a.com?q site:x.com x.com:80 a.com/x.html"], [" A.COM a.com, a.com?q   "]),
        (tx.remove_urls, ["a.com/x\ny b a.com\nx"], [" b a.com\nx"]),
        (tx.urls_to_domain, ["b.com/x\r\ny z"], ["b z"]),
        (tx.urls_to_domain, ["www.gplan.co.uk https://subdominio.bbb.com:8080 clogau.co.uk hola"], ["gplan bbb clogau hola"]),
        (tx.urls_to_domain, ["shop.com.au site:x.com x.com:80 a.com/x.html"], ["com x x a"]),
        (lambda c: tx.urls_to_domain(c, capitalize=True), ["http://aaa.com https://subdominio.bbb.com:8080 hola"], ["Aaa Bbb hola"]),
    ],
)
def test_documented_examples(spark, fn, values, expected):
    assert apply(spark, values, fn) == expected


def test_long_hyphenated_word_is_not_an_address(spark):
    word = "a-" * 20000 + "a.com"
    assert apply(spark, [word, "x " + word], tx.remove_urls) == [word, "x " + word]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("I'd like to ride a bike", "I would like to ride a bike"),
        ("She'd liked to ride a bike", "She had liked to ride a bike"),
        ("They can't ride a bike", "They cannot ride a bike"),
        ("you're riding a bike", "you are riding a bike"),
        ("He'll ride a bike", "He will ride a bike"),
        ("That bike is Pedro's", "That bike is Pedro"),
        ("It's the bike I don't want to ride", "It is the bike I do not want to ride"),
        ("This is Pedro's bike", "This is Pedro bike"),
        ("let's go", "let us go"),
        ("it's  parked", "it has  parked"),
        ("I'd", "I would"),
        (None, None),
    ],
)
def test_contraction_sentences(spark, text, expected):
    out = apply(spark, [text], lambda c: lexicon.expand_contractions(c, CONTRACTIONS))
    assert out == [expected]


def test_slang_is_one_pass_and_case_sensitive(spark):
    mapping = {"AFAIK": "As Far As I Know", "u": "you", "you": "YOU"}
    out = apply(spark, ["AFAIK", "AFAIK, u", "Afaik hola caracola", ""], lambda c: lexicon.replace_words(c, mapping))
    assert out == ["As Far As I Know", "AFAIK, you", "Afaik hola caracola", ""]


def test_every_operator_keeps_null_and_empty(spark):
    ops = [
        tx.lowercase, tx.squeeze_whitespace, tx.drop_short_words, tx.strip_leading_digits, tx.replace_digits,
        tx.blank_digit_words, tx.punctuation_to_space, tx.split_camel_case, tx.remove_non_ascii, tx.strip_edge_quotes,
        tx.remove_urls, tx.urls_to_domain, lexicon.resolve_ambiguous_contractions,
        lambda c: tx.strip_html(c, ["&bnsp;"]), lambda c: lexicon.replace_words(c, CONTRACTIONS),
    ]
    for op in ops:
        assert apply(spark, [None, ""], op) == [None, ""]


def _source(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT line_id, epoch_us(loaded_at), query FROM '{folder}/query_reports.parquet'"
    ).fetchall()
    cmap = M.first_entries(con.execute(f"SELECT entry_no, original, replacement FROM '{folder}/contractions.parquet'").fetchall())
    smap = M.first_entries(con.execute(f"SELECT entry_no, slang, meaning FROM '{folder}/slang_terms.parquet'").fetchall())
    return {(r[0], r[1]): r[2] for r in rows}, cmap, smap


MODEL_CASES = {
    "resolve_ambiguous_contractions": lambda s, c, sl: M.resolve_contractions(s),
    "expand_contractions": lambda s, c, sl: M.replace_words(M.resolve_contractions(s), c),
    "expand_known_contractions": lambda s, c, sl: M.replace_words(s, c),
    "expand_slang": lambda s, c, sl: M.replace_words(s, sl),
    "split_camel_case": lambda s, c, sl: M.split_camel(s),
    "remove_urls": lambda s, c, sl: M.remove_urls(s),
    "urls_to_domain": lambda s, c, sl: M.urls_to_domain(s),
    "strip_html": lambda s, c, sl: M.strip_html(s),
    "remove_phrases": lambda s, c, sl: M.remove_phrases(s),
    "clean_report_queries": lambda s, c, sl: M.clean(s, c, sl),
}


@pytest.mark.parametrize("name", sorted(MODEL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whole_table_matches_python_model(spark, request, which, name):
    folder = request.getfixturevalue(which)
    src, cmap, smap = _source(folder)
    df = getattr(P, name)(spark, folder)
    got = {(r[0], int(r[1].timestamp() * 1_000_000)): r[2] for r in df.collect()}
    assert len(got) == len(src)
    fn = MODEL_CASES[name]
    bad = [(q, fn(q, cmap, smap), got[k]) for k, q in src.items() if got[k] != fn(q, cmap, smap)]
    assert not bad, bad[:3]
    changed = sum(1 for q in src.values() if fn(q, cmap, smap) != q)
    assert changed > 0, "the input should trigger the operator"


def test_row_filter_equals_the_report_filters(spark, sf001):
    from textlake.operators import rows as R
    from textlake.plans import reports
    from textlake.sources import tables as T

    df = T.query_reports(spark, sf001).select("query", "line_id", "loaded_at")
    assert sorted(R.filter_rows(df, "query").collect()) == sorted(reports.filter_report_queries(spark, sf001).collect())
    assert sorted(R.filter_rows(df, "query", strict=True).collect()) == sorted(
        reports.filter_queries_strict(spark, sf001).collect()
    )


def test_only_listed_words_are_counted_per_line(spark, tiny):
    plan = P.lexicon_word_usage(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Join") : plan.index("Generate")]


def test_only_lines_with_listed_words_are_grouped(spark, tiny):
    """Grouping every line first holds all queries in memory."""
    from textlake.plans.text import lexicon_word_usage

    plan = lexicon_word_usage(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    by_line = [line for line in plan.splitlines() if "Aggregate [line_id" in line]
    assert len(by_line) == 1 and "entry" in by_line[0]
