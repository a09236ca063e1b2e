"""Quality measures against a plain Python count of small and odd texts."""

from __future__ import annotations

import re

from textlake.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The cat sat on the mat and it was glad of the sun that came in from the east with a light wind."
TEXTS = [
    None,
    "",
    " \n\t ",
    PROSE,
    "one two three four five six seven eight " * 3,
    "a b c d e f g h x a b c d e f g h i j k l m n o p",
    "\n".join(["same line", "other", "same line", "", "", "same line "]),
    "# $5 & 10% <b> | é\x0b漢字 \x85 x",
    "w " * 5000,
    " ".join(str(n) for n in range(20000)),
]


def expected(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen: dict[tuple, int] = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def test_measures_equal_a_plain_count(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, quality string")
    for row in apply_quality_rules(df).collect():
        want = expected(TEXTS[row.doc_id])
        assert {k: row.quality[k] for k in want} == want, row.doc_id


def test_running_prose_is_kept_and_junk_is_not(spark):
    junk = " ".join(f"{w}$$$ |" for w in PROSE.split())
    df = spark.createDataFrame([(PROSE,), (junk,), (None,)], "text string")
    assert [r.quality.kept for r in apply_quality_rules(df).collect()] == [True, False, False]


def test_an_empty_table_gives_an_empty_result(spark):
    assert apply_quality_rules(spark.createDataFrame([], "text string")).count() == 0
