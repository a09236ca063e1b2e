"""Language identification: held-out texts of made-up languages, and a plain naive Bayes."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from textlake.llm import language_id as L

SYLLABLES = {"xa": ["ka", "to", "mi", "ruk"], "xb": ["ße", "lö", "ngu", "to"], "xc": ["жи", "ва", "то"]}


def made_text(language: str, seed: int, words: int = 12) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def labelled(spark):
    rows = [(made_text(x, i), x, "clash") for x in SYLLABLES for i in range(30)]
    rows += [(None, "xa", None), ("", "xb", ""), ("kato", None, None), ("kato", None, None)]
    return spark.createDataFrame(rows, "text string, lang string, language string")


def plain_scores(rows: list[tuple[str, str]], text: str) -> dict[str, float]:
    """Log probabilities by textbook formula; n-grams keep their names instead of buckets."""

    def ngrams(t: str) -> list[str]:
        t = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in t.lower()).split())} ".replace("  ", " ")
        return [t[i : i + n] for n in L.SIZES for i in range(len(t) - n + 1)]

    scores = {}
    for x in SYLLABLES:
        own = [t for t, language in rows if language == x]
        seen = Counter(g for t in own for g in ngrams(t))
        total = sum(seen.values()) + L.SMOOTHING * L.BUCKETS
        fit = sum(math.log((seen[g] + L.SMOOTHING) / total) for g in ngrams(text)) / len(L.SIZES)
        scores[x] = fit + math.log(len(own) / len(rows))
    return scores


def test_unseen_texts_are_told_apart(spark):
    model = L.train_language_model(labelled(spark))
    tests = spark.createDataFrame([(made_text(x, i, 3), x) for x in SYLLABLES for i in range(100, 140)], "text string, want string")
    found = L.identify_language(tests, model).collect()
    assert all(r.language.name == r.want and 0.34 < r.language.score <= 1 for r in found)


def test_scores_equal_those_of_the_formula(spark):
    rows = [(r.text, r.lang) for r in labelled(spark).where("text is not null and lang is not null").collect()]
    model = L.train_language_model(labelled(spark))
    for text in ("to", "KA, to 12 mi!", "tö", "то", "\tkaße", "ruk" * 50_000):
        want = plain_scores(rows, text)
        names, scores = model.predict(pa.array([text]))
        best = max(want, key=want.get)
        assert names == [best]
        assert scores[0] == pytest.approx(1 / sum(math.exp(v - want[best]) for v in want.values()), abs=1e-6)


def test_texts_in_one_batch_do_not_touch(spark):
    model = L.train_language_model(labelled(spark))
    texts = [made_text(x, i, i % 3) for i in range(9) for x in SYLLABLES] + [None, "", "7 %", "k"]
    names, scores = model.predict(pa.array(texts))
    alone = [model.predict(pa.array([t], pa.string())) for t in texts]
    assert names == [n for one, _ in alone for n in one]
    assert scores == pytest.approx([s for _, one in alone for s in one])


def test_texts_without_letters_are_undetermined(spark):
    df = spark.createDataFrame([(None,), ("",), (" \n",), ("12 + ½ = _",)], "text string")
    for training in (labelled(spark), labelled(spark).limit(0)):
        found = L.identify_language(df, L.train_language_model(training)).collect()
        assert {(r.language.name, r.language.score) for r in found} == {("und", 0.0)}


def test_nothing_to_learn_from_and_nothing_to_predict(spark):
    model = L.train_language_model(labelled(spark).where("lang is null"))
    assert model.predict(pa.array(["kato"])) == (["und"], pytest.approx([0.0]))
    assert L.identify_language(labelled(spark).limit(0), model).count() == 0


def test_a_column_of_other_things_than_languages_is_refused(spark):
    df = spark.range(L.MAX_LANGUAGES + 1).selectExpr("'a' text", "cast(id as string) lang")
    with pytest.raises(ValueError, match="different values"):
        L.train_language_model(df)
