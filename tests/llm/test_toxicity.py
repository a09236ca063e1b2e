"""Toxicity model on made-up sentences, with held-out and disguised insults."""

from __future__ import annotations

import logging
import random

import pytest

from textlake.llm.toxicity import score_toxicity, train_toxicity

INSULTS = ["blockhead", "nitwit", "dimwit"]


def sentences(n: int, rng: random.Random, insult: bool) -> list[str]:
    syllables = ["ra", "lo", "mi", "ten", "so", "ver", "da", "ku"]
    out = []
    for _ in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(25)]
        out.append(" ".join(words[:9] + [rng.choice(INSULTS)] * insult + words[9:]))
    return out


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(t, k) for k in (0, 1) for t in sentences(120, rng, bool(k))]
    return train_toxicity(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))


def test_held_out_and_disguised_insults(spark, model):
    rng = random.Random(9)
    clean, toxic = sentences(60, rng, False), sentences(60, rng, True)
    disguised = [f"{clean[0]} {w} {clean[1]}" for w in ("n.i.t.w.i.t", "N I T W I T", "blockxhead", "Dimwits!")]
    rows = [(t, k) for k, group in ((0, clean + [None, "", "7 %"]), (1, toxic + disguised)) for t in group]
    scored = score_toxicity(spark.createDataFrame(rows, "text string, toxicity int"), model).collect()
    assert all(0 <= r.toxicity <= 1 for r in scored)
    assert [r.toxicity >= 0.5 for r in scored] == [bool(k) for _, k in rows]


def test_one_word_decides_in_a_long_text(spark, model):
    text = " ".join(sentences(8000, random.Random(3), False))
    scored = score_toxicity(spark.createDataFrame([(text,), (text + " nitwit",)], "text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in scored] == [False, True]


def test_without_labels_nothing_is_toxic(spark):
    none = train_toxicity(spark.createDataFrame([("x y z", 0)], "text string, toxic int"))
    assert score_toxicity(spark.createDataFrame([("x",)], "text string"), none).first().toxicity < 0.5
    assert score_toxicity(spark.createDataFrame([], "text string"), none).count() == 0


def test_few_toxic_texts_are_enough(spark):
    rng = random.Random(2)
    rows = [(t, 0) for t in sentences(60, rng, False)]
    rows += [(f"{t} {INSULTS[i % 3]}", 1) for i, t in enumerate(sentences(12, rng, False))]
    few = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    clean, toxic = sentences(300, rng, False), [f"{t} nitwit" for t in sentences(20, rng, False)]
    scored = score_toxicity(spark.createDataFrame([(t,) for t in clean + toxic], "text string"), few).collect()
    rejected = [r.toxicity >= 0.5 for r in scored]
    assert all(rejected[300:]) and sum(rejected[:300]) <= 3


def test_labels_that_teach_nothing_are_reported(spark, caplog):
    rows = [("sun moon", 0), ("star sky", 0), ("rain wind", 1)]
    with caplog.at_level(logging.WARNING, "textlake"):
        none = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert "no toxicity model" in caplog.text
    assert score_toxicity(spark.createDataFrame([("rain",)], "text string"), none).first().toxicity < 0.5
