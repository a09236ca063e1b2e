"""Text normalisation and cleaning as Spark SQL column expressions.

Every function maps a string column to a string column, keeps null as null, and runs in
the JVM (regular expressions, ``translate`` and array functions; no Python UDFs).

A *word* is the text between single spaces after trailing spaces are removed: tabs and
newlines do not split words, and repeated spaces give empty words. Operators that
"blank" a word replace it by the empty string and keep the spaces around it. Where a
word rule can be stated as one regular expression over the whole text, it is written
that way (``(?:^|(?<= ))`` marks a word start, ``(?= |\\z)`` a word end); that keeps the
work inside generated code instead of building an array per row.

Patterns follow Java regular expressions: ``\\s`` is space, tab, newline, carriage
return, form feed and vertical tab; ``.`` does not match line terminators; ``\\z`` is
the very end of the text.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = string.punctuation

WORD_START = r"(?:^|(?<= ))"
WORD_END = r"(?= |\z)"

# A web address word: optional scheme or ``site:``, lower-case host labels joined by
# ``.`` or ``-`` ending in a 2-5 letter suffix, optional port, optional path. The label
# repeat is bounded, which keeps matching a very long hyphenated word cheap.
_URL_HEAD = r"(?:https?://|site:)?[a-z0-9]+(?:[-.][a-z0-9]+){0,126}\.[a-z]{2,5}(?::[0-9]{1,5})?"
URL_WORD_PATTERN = "^" + _URL_HEAD + r"(?:/(?s:.*))?\z"
# The same address inside a text: the path runs to the end of the word, line breaks included.
_URL_IN_TEXT = _URL_HEAD + r"(?:/[^ ]*)?"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quote_regex(text: str) -> str:
    """Escape ``text`` so a Java regular expression matches it literally."""
    return "".join("\\" + ch if ch in ASCII_PUNCTUATION else ch for ch in text)


def quote_replacement(text: str) -> str:
    """Escape ``text`` for use as a literal regex replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def words(col) -> Column:
    """The words of a text: split at single spaces after removing trailing spaces."""
    return F.split(F.rtrim(_c(col)), " ")


def map_words(col, fn) -> Column:
    """Apply ``fn`` (Column -> Column) to each word and join the words with one space."""
    return F.array_join(F.transform(words(col), fn), " ")


# --- normalisation ---------------------------------------------------------------


def lowercase(col) -> Column:
    """Lower-case every letter (Unicode default case mapping)."""
    return F.lower(_c(col))


def squeeze_whitespace(col) -> Column:
    """Trim edge spaces, then turn each run of two or more whitespace characters into one
    space. A lone tab or newline stays."""
    return F.regexp_replace(F.trim(_c(col)), r"\s{2,}", " ")


def drop_short_words(col, n: int = 3) -> Column:
    """Remove words of ``n`` characters (code points) or fewer, with their spaces.

    The kept words are the runs of more than ``n`` non-space characters, joined by one
    space; empty words always go.
    """
    return F.array_join(F.regexp_extract_all(_c(col), F.lit("[^ ]{%d,}" % (n + 1)), 0), " ")


def strip_prefix(col, pattern: str) -> Column:
    """Remove a match of ``pattern`` at the very start of the text."""
    return F.regexp_replace(_c(col), "^(?:" + pattern + ")", "")


def replace_pattern(col, pattern: str, replacement: str = "") -> Column:
    """Replace every match of ``pattern`` by the literal ``replacement``."""
    return F.regexp_replace(_c(col), pattern, quote_replacement(replacement))


def strip_leading_digits(col) -> Column:
    """Remove a run of ASCII digits at the start of the text."""
    return strip_prefix(col, "[0-9]+")


def replace_digits(col, replacement: str = "") -> Column:
    """Replace every run of ASCII digits."""
    return replace_pattern(col, "[0-9]+", replacement)


def blank_matching_words(col, pattern: str) -> Column:
    """Blank every word that contains a match of ``pattern``; anchors apply per word."""
    return map_words(col, lambda w: F.when(w.rlike(pattern), F.lit("")).otherwise(w))


def blank_digit_words(col) -> Column:
    """Blank every word that contains an ASCII digit, keeping the spaces around it."""
    return F.regexp_replace(F.rtrim(_c(col)), WORD_START + r"[^ ]*[0-9][^ ]*", "")


def punctuation_to_space(col) -> Column:
    """Turn each ASCII punctuation character into one space."""
    return F.translate(_c(col), ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


# --- cleaning ----------------------------------------------------------------------


def split_camel_case(col) -> Column:
    """Replace a word by its pieces of one capital A-Z followed by non-capitals.

    Words with no such piece stay. Text before the first piece and lone capitals are
    lost (``GoodBye`` -> ``Good Bye``, ``iPhone`` -> ``Phone``, ``NASA`` stays).
    """
    c = _c(col)
    split = map_words(
        c,
        lambda w: F.when(
            w.rlike("[A-Z][^A-Z]"),
            F.array_join(F.regexp_extract_all(w, F.lit("[A-Z][^A-Z]+"), 0), " "),
        ).otherwise(w),
    )
    return F.when(c.rlike("[A-Z][^A-Z]"), split).otherwise(F.rtrim(c))


def remove_characters(col, chars: Iterable[str]) -> Column:
    """Delete every occurrence of the listed characters, taken literally."""
    chars = "".join(dict.fromkeys("".join(chars)))
    if not chars:
        return _c(col)
    return F.translate(_c(col), chars, "")


def blank_words(col, word_list: Iterable[str]) -> Column:
    """Blank words equal to a listed word (case-sensitive), keeping their spaces."""
    listed = [w for w in dict.fromkeys(word_list) if w and " " not in w]
    if not listed:
        return F.rtrim(_c(col))
    alternation = "|".join(quote_regex(w) for w in listed)
    return F.regexp_replace(F.rtrim(_c(col)), WORD_START + "(?:" + alternation + ")" + WORD_END, "")


def remove_non_ascii(col) -> Column:
    """Delete every character above U+007F, without transliteration."""
    return F.regexp_replace(_c(col), r"[^\x00-\x7F]+", "")


def remove_phrases(col, phrases: Iterable[str]) -> Column:
    """Delete listed phrases anywhere, even inside words; earlier entries win ties."""
    listed = [p for p in dict.fromkeys(phrases) if p]
    if not listed:
        return _c(col)
    return F.regexp_replace(_c(col), "|".join(quote_regex(p) for p in listed), "")


def strip_html(col, extra_tokens: Iterable[str] = ()) -> Column:
    """Delete listed tokens and HTML tags (``<`` to the nearest ``>`` on the same line).

    Tags that span lines, entities other than the listed tokens, and text between tags
    stay.
    """
    listed = [quote_regex(t) for t in dict.fromkeys(extra_tokens) if t]
    return F.regexp_replace(_c(col), "|".join(listed + ["<.*?>"]), "")


def strip_edge_quotes(col) -> Column:
    """Delete one ASCII apostrophe at the start and one at the end of the text."""
    return F.regexp_replace(_c(col), r"^'|'\z", "")


def remove_urls(col) -> Column:
    """Blank every word that is a web address, keeping the spaces around it."""
    return F.regexp_replace(F.rtrim(_c(col)), WORD_START + _URL_IN_TEXT + WORD_END, "")


def url_domain(word) -> Column:
    """The main domain label of an address word.

    The host is split at dots: with fewer than three labels the first is taken; when the
    second-to-last is ``co`` the third-to-last; otherwise the second-to-last.
    """
    host = F.regexp_extract(_c(word), r"^(?:https?://|site:)?([a-z0-9.-]+)", 1)
    labels = F.split(host, r"\.")
    n = F.size(labels)
    return (
        F.when(n < 3, F.get(labels, 0))
        .when(F.get(labels, n - 2) == "co", F.get(labels, n - 3))
        .otherwise(F.get(labels, n - 2))
    )


def is_url_word(word) -> Column:
    return _c(word).rlike(URL_WORD_PATTERN)


def _capitalize_first(label: Column) -> Column:
    return F.concat(F.upper(F.left(label, F.lit(1))), F.substring(label, 2, 1 << 30))


def urls_to_domain(col, capitalize: bool = False) -> Column:
    """Replace each address word by its main domain label (optionally capitalised)."""
    c = _c(col)

    def per_word(w: Column) -> Column:
        label = url_domain(w)
        if capitalize:
            label = _capitalize_first(label)
        return F.when(is_url_word(w), label).otherwise(w)

    return F.when(F.instr(c, ".") > 0, map_words(c, per_word)).otherwise(F.rtrim(c))


def url_mode(col, mode: str) -> Column:
    """Address handling by mode: ``OFF`` blanks addresses, ``ON`` keeps the domain,
    ``CAPITALIZED`` keeps the domain with a capital first letter."""
    mode = mode.upper()
    if mode == "OFF":
        return remove_urls(col)
    if mode == "ON":
        return urls_to_domain(col)
    if mode == "CAPITALIZED":
        return urls_to_domain(col, capitalize=True)
    raise ValueError(f"unknown URL mode {mode!r}; expected OFF, ON or CAPITALIZED")
