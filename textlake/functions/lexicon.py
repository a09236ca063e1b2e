"""Word lookups (contraction and slang lists) and the ambiguous-contraction rules.

A lookup list is a small, fixed-size table of ``key -> replacement``. It is loaded with
the earliest entry winning for repeated keys, its size is checked, and it is then
embedded in the plan as a literal map, so each executor looks words up locally with no
join and no shuffle. Lists above ``MAX_LITERAL_ENTRIES`` are refused here; use
``textlake.operators.words.replace_words_by_join`` for those.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import WORD_END, WORD_START, _c, map_words, quote_regex

MAX_LITERAL_ENTRIES = 100_000

# Pronouns and wh-words after which 's reads as "is".
IS_STEMS = ["it", "he", "she", "that", "what", "where", "who", "how", "there", "here"]


def first_entry_per_key(table: DataFrame, key: str, value: str, order: str = "entry_no") -> DataFrame:
    """One row per distinct non-empty ``key``: the value of the row with the smallest
    ``order``. Keys compare exactly (case, apostrophe form and spaces count)."""
    best = F.min(F.struct(F.col(order), F.col(value))).alias("best")
    return (
        table.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(best)
        .select(key, F.col("best." + value).alias(value))
    )


def collect_lookup(table: DataFrame, key: str, value: str) -> dict[str, str]:
    """Bring a de-duplicated lookup list to the driver after checking its size."""
    n = table.limit(MAX_LITERAL_ENTRIES + 1).count()
    if n > MAX_LITERAL_ENTRIES:
        raise ValueError(
            f"lookup list has more than {MAX_LITERAL_ENTRIES} entries; "
            "replace words with a join instead"
        )
    return {r[0]: r[1] for r in table.select(key, value).collect()}


def lookup_map(mapping: Mapping[str, str]) -> Column:
    """A literal ``map<string,string>`` column holding ``mapping``."""
    keys = list(mapping.keys())
    return F.map_from_arrays(
        F.lit(keys).cast("array<string>"),
        F.lit([mapping[k] for k in keys]).cast("array<string>"),
    )


def replace_words(col, mapping: Mapping[str, str]) -> Column:
    """Replace each word equal to a key (case-sensitive) by its value, in one pass.

    Words are split at single spaces after trailing spaces are removed; others stay.
    Rows with no listed word skip the per-word work.
    """
    c = _c(col)
    keys = [k for k in mapping if k and " " not in k]
    if not keys:
        return F.rtrim(c)
    table = lookup_map({k: mapping[k] for k in keys})
    replaced = map_words(c, lambda w: F.coalesce(F.try_element_at(table, w), w))
    if len(keys) > 2000:
        return replaced
    has_key = c.rlike(WORD_START + "(?:" + "|".join(quote_regex(k) for k in keys) + ")" + WORD_END)
    return F.when(has_key, replaced).otherwise(F.rtrim(c))


def _resolve_word(word: Column, following: Column) -> Column:
    lw = F.lower(word)
    stem = F.left(word, F.length(word) - 2)
    next_past = F.coalesce(F.lower(following).endswith("ed"), F.lit(False))
    ends_d = lw.endswith("'d")
    ends_s = lw.endswith("'s") & (lw != "let's")
    return (
        F.when(ends_d, F.concat(stem, F.when(next_past, F.lit(" had")).otherwise(F.lit(" would"))))
        .when(
            ends_s,
            F.when(next_past, F.concat(stem, F.lit(" has")))
            .when(F.lower(stem).isin(IS_STEMS), F.concat(stem, F.lit(" is")))
            .otherwise(stem),
        )
        .otherwise(word)
    )


def resolve_ambiguous_contractions(col) -> Column:
    """Resolve ``'d`` and ``'s`` endings by context, without a part-of-speech tagger.

    ``X'd`` becomes ``X had`` when the next non-empty word ends in ``ed``, else
    ``X would``. ``X's`` (not ``let's``) becomes ``X has`` before an ``-ed`` word,
    ``X is`` after a pronoun or wh-word, and ``X`` otherwise (possessive). Endings
    compare case-insensitively. This is a rule-based approximation of a tagger.

    The spacing is kept: the text is taken apart into non-empty words and the runs of
    spaces between them, so each word sees the next one by index and the text is put
    back together in one linear pass.
    """
    c = F.rtrim(_c(col))
    lead = F.regexp_extract(c, "^ *", 0)
    body = F.ltrim(c)
    tokens = F.regexp_extract_all(body, F.lit("[^ ]+"), 0)
    gaps = F.regexp_extract_all(body, F.lit(" +"), 0)
    resolved = F.transform(tokens, lambda w, i: _resolve_word(w, F.get(tokens, i + 1)))
    rebuilt = F.concat(
        lead,
        F.array_join(F.zip_with(resolved, gaps, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""),
    )
    return F.when(c.rlike(r"'[dDsS](?= |\z)"), rebuilt).otherwise(c)


def expand_contractions(col, mapping: Mapping[str, str]) -> Column:
    """Resolve ambiguous endings, then expand listed contractions."""
    return replace_words(resolve_ambiguous_contractions(col), mapping)

