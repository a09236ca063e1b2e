"""Periodic runs against a plain search over small, odd and looped texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from textlake.llm.periodic_runs import Grammar, collapse_runs, report_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            if length >= max(12, 2 * p):
                found.setdefault((start, length), p)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words: list[str], runs) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "x\x0b" * 3000, "é a\x1cb \x85 漢 " * 4, "one two three " * 4 + "end"]
    for _ in range(300):
        words = [str(rng.randrange(rng.choice([2, 3, 30]))) for _ in range(rng.choice([12, 40, 200]))]
        a, p = rng.randrange(len(words)), rng.randint(1, 20)
        looped = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n", "  "]).join(looped))
    return texts + texts[:9]  # repeated rows


def test_runs_equal_those_of_a_plain_search(spark):
    texts = made_texts()
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    total = 0
    for row in collapse_runs(df).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        want = plain_runs(words)
        total += len(want)
        assert row.repeats.n_words == len(words)
        assert [tuple(r) for r in row.repeats.runs] == want, row.doc_id
        assert row.repeats.collapsed == plain_collapsed(words, want)
    assert total > 100


def test_a_very_long_text_that_repeats_as_a_whole(spark):
    half = [str(random.Random(1).random() * i) for i in range(40_000)]
    df = spark.createDataFrame([(" ".join(half * 2),)], "text string")
    found = collapse_runs(df).first().repeats
    assert [tuple(r) for r in found.runs] == [(0, 80_000, 40_000)]
    assert found.collapsed == " ".join(half)


def test_the_grammar_measures_agreement_on_both_sides():
    rng = np.random.default_rng(2)
    symbols = np.concatenate([[9], rng.integers(0, 2, 400), [8]])
    walls = np.isin(symbols, [8, 9])
    i, j = np.triu_indices(401, 1)
    i, j = i[i > 0], j[i > 0]
    text = "".join(map(str, symbols))
    grammar = Grammar(symbols, walls)
    for back in (False, True):
        for a, b, got in list(zip(i, j, grammar.agreement(i, j, back)))[::37]:
            x, y = (text[:a][::-1], text[:b][::-1]) if back else (text[a:], text[b:])
            want = next((k for k, (c, d) in enumerate(zip(x, y)) if c != d), min(len(x), len(y)))
            assert got == want, (a, b, back)


def test_the_report_names_the_longest_run(spark):
    text = "p q " + "a b c d " * 4 + "z " + "k " * 16
    df = spark.createDataFrame([(1, text), (2, None), (None, "a b")], "doc_id long, text string")
    rows = {r.doc_id: r for r in report_runs(df).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 2, 16, 4, 4000, sha("2,16,4\n19,16,1\n"), sha("p q a b c d z k"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[None]) == (None, 0, None, None, None, None, sha(""), sha("a b"))


def test_an_empty_table_gives_an_empty_result(spark):
    assert report_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
