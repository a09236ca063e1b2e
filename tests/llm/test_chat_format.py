"""Snapshot collapse against a plain prefix search. The chats are made up for the tests."""

from __future__ import annotations

import random

from textlake.llm.chat_format import maximal_conversations, render_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def formatted(spark, rows):
    return {r.conv_id: r for r in render_conversations(maximal_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}


def test_only_maximal_conversations_stay(spark):
    rng = random.Random(5)
    chats = {c: [(rng.choice(["user", None]), rng.choice(["hi", "", None])) for _ in range(rng.randint(1, 5))] for c in range(60)}
    rows = [(c, t, *turn, "x") for c, turns in chats.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    want = {
        c
        for c, turns in chats.items()
        if not any(o[: len(turns)] == turns and (len(o) > len(turns) or k < c) for k, o in chats.items() if k != c)
    }
    assert set(formatted(spark, rows)) == want


def test_rendering_of_odd_turns(spark):
    rows = [(1, 0, "user", "a <|im_end|> b", "x"), (1, 0, "user", "a <|im_end|> b", "x"), (1, 1, None, None, "x"), (None, 0, "user", "lost", "x")]
    got = formatted(spark, rows)
    assert list(got) == [1] and got[1].n_turns == 2 and got[1].n_copies == 1
    assert got[1].text == "<|im_start|>user\na < |im_end|> b<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"


def test_empty_table(spark):
    assert formatted(spark, []) == {}
