"""Relevance of landing pages against a cosine in NumPy, and laws of phrase figures."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlake.operators.relevance import exact_cosine
from textlake.plans import wording
from textlake.plans.reports import landing_page_text
from textlake.sources import tables as T


def words(text: str) -> list[str]:
    text = text.lower().translate(str.maketrans(string.punctuation, " " * len(string.punctuation)))
    return [w for w in re.split(r"[ \t\n\x0b\f\r]", text) if w]


def plain_cosines(pages: dict, keywords: dict) -> dict:
    """Dense vectors over the whole vocabulary; ``pages`` has keyword id and text by page."""
    texts = [words(t) for _, t in pages.values()]
    documents = texts + [words(t) for t in keywords.values()]
    vocabulary = {w: i for i, w in enumerate(sorted({w for d in documents for w in d}))}
    df = Counter(w for d in documents for w in set(d))
    idf = np.array([np.log((len(documents) + 1) / (df[w] + 1)) for w in vocabulary])

    def vector(text: list[str]) -> np.ndarray:
        v = np.zeros(len(vocabulary))
        np.add.at(v, [vocabulary[w] for w in text], 1)
        return v * idf

    out = {}
    for (page, (keyword, _)), text in zip(pages.items(), texts):
        a, b = vector(text), vector(words(keywords[keyword]))
        length = np.linalg.norm(a) * np.linalg.norm(b)
        out[page] = a @ b / length if length else 0.0
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_relevance_equals_a_dense_cosine(spark, request, which):
    folder = request.getfixturevalue(which)
    keywords = {r.keyword_id: r.keyword_text for r in T.ad_keywords(spark, folder).collect()}
    text = {r.page_id: r.text for r in landing_page_text(spark, folder).collect()}
    pages = {r.page_id: (r.keyword_id, text[r.page_id]) for r in T.landing_pages(spark, folder).collect() if r.html is not None and r.keyword_id in keywords}
    want = plain_cosines(pages, keywords)
    got = wording.landing_page_keyword_relevance(spark, folder).collect()
    assert len(got) == len(want) > 5
    for r in got:
        assert r.keyword_id == pages[r.page_id][0]
        assert r.similarity == pytest.approx(want[r.page_id], abs=1e-9)
    assert any(r.similarity > 0 for r in got)


def test_rows_without_common_or_any_words_score_nothing(spark):
    rows = [(1, ["a", "b", "b"], ["b", "a", "b"]), (2, ["a"], ["c"]), (3, [], ["a"]), (4, None, ["a"])]
    df = spark.createDataFrame(rows, "id int, x array<string>, y array<string>")
    got = {r.id: r.similarity for r in exact_cosine(df, "id", "x", "y", df.select("y")).collect()}
    assert got == {1: pytest.approx(1), 2: 0, 3: 0, 4: 0}


def test_a_phrase_never_has_more_lines_than_one_inside_it(spark, tiny):
    rows = wording.search_phrase_performance(spark, tiny)
    lines = {r.phrase: r.lines for r in rows.select("phrase", "lines").collect()}
    for phrase, n in lines.items():
        cut = phrase.split(" ")
        if len(cut) > 1:
            assert n <= min(lines[" ".join(cut[1:])], lines[" ".join(cut[:-1])])
    assert rows.agg(F.max("words")).first()[0] == 3
