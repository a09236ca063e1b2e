"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the whole text, so documents never leave the
JVM and nothing is shuffled. Words are runs of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.

Null and empty texts have no words; all their measures are 0 and they are not kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine im ist mit nicht sich sie und von zu "
    "au avec ce dans des du est et il la le les pour que qui sur un une "
    "como con del el en es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; an absent bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


# What every corpus needs: enough words, and not mostly repeated passages.
BASE_RULES = (Rule("n_words", low=20), Rule("repeat_words_pct", high=30))

# Bounds of running prose, wide enough for any of the four languages.
PROSE_RULES = (
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_ratio", low=0.02),
    Rule("dup_line_ratio", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` words that the text holds at least twice.

    A hash set tells whether any window repeats; only such texts pay for the sort that
    brings equal windows together.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))
        repeated = _let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: (F.get(s, i - 1)["w"] == x["w"]).eqNullSafe(True)
                | (F.get(s, i + 1)["w"] == x["w"]).eqNullSafe(True),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        spans = _let(
            starts,
            lambda s: F.transform(
                s, lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW_WORDS)))
            ),
        )
        return F.aggregate(spans, F.lit(0).cast("long"), lambda total, n: total + n)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]),
    )
    counted = _let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))
    )
    return F.when(F.size(hashes) <= WINDOW_WORDS, F.lit(0).cast("long")).otherwise(counted)


def text_measures(text: Column) -> Column:
    """A struct of counts and ratios of ``text``, as one built-in expression."""
    text = F.coalesce(text, F.lit(""))
    stop_words = [F.xxhash64(F.lit(w)) for word in STOP_WORDS for w in (word, word.capitalize())]

    def counts(words: Column, hashes: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size(lines).alias("n_lines"),
            _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeated_words(hashes).alias("n_repeat_words"),
            F.size(F.filter(hashes, lambda h: h.isin(*stop_words))).alias("n_stop_words"),
        )

    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    hashed = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    return _let(words, lambda words: _let(hashed(words), lambda hashes: counts(words, hashes)))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def _passes(rules: Iterable[Rule], measures: dict[str, Column]) -> Column:
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= measures[rule.measure] >= rule.low
        if rule.high is not None:
            verdict &= measures[rule.measure] <= rule.high
    return verdict


def apply_quality_rules(
    df: DataFrame, text: str = "text", rules: Iterable[Rule] = PROSE_RULES, output: str = "quality"
) -> DataFrame:
    """``df`` with a struct column ``output`` (replacing one of that name): the measures,
    ``base_failed`` (a basic rule is broken) and ``kept`` (all rules hold)."""
    measured = df.withColumn(output, text_measures(df[text]))
    of = {n: measured[output][n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")}
    of |= {
        "repeat_words_pct": _ratio(100 * of["n_repeat_words"], of["n_words"]),
        "mean_word_chars": _ratio(of["word_chars"], of["n_words"]),
        "symbols_per_word": _ratio(of["n_symbols"], of["n_words"]),
        "stop_word_ratio": _ratio(of["n_stop_words"], of["n_words"]),
        "dup_line_ratio": _ratio(of["n_dup_lines"], of["n_lines"]),
    }
    base = _passes(BASE_RULES, of)
    fields = [column.alias(name) for name, column in of.items()]
    return measured.withColumn(
        output, F.struct(*fields, (~base).alias("base_failed"), (base & _passes(rules, of)).alias("kept"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    q = apply_quality_rules(documents)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return q.select("doc_id", *[q["quality"][n].alias(n) for n in names])
