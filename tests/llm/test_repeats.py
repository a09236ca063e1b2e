"""Passage and byte-string removal against plain searches over all windows."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from textlake.llm.byte_dedup import STRINGS, remove_repeated_strings
from textlake.llm.passage_dedup import PASSAGES, remove_repeated_passages


def corpus(seed: int, n: int = 70) -> dict[int, str | None]:
    """Random texts that share, repeat and edit passages, with odd ones among them."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 8)))
    shared = [[word() for _ in range(rng.randint(30, 160))] for _ in range(6)]
    texts: dict[int, str | None] = {900: None, 901: "", 902: " \n ", 903: "a" * 700, 904: "a" * 350, 905: "x " * 300, 906: "x " * 60, 907: "x\t" * 60}
    for i in rng.sample(range(800), n):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 90))]
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = word()
            parts += passage
        texts[i] = rng.choice([" ", " ", "\n"]).join(parts)
        if rng.random() < 0.2:
            texts[i + 1000] = texts[i]
    return texts


def without_repeated_words(texts):
    first, out = {}, {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for p in range(len(words) - 49):
            if first.setdefault(tuple(words[p : p + 50]), i) < i:
                gone.update(range(p, p + 50))
        out[i] = (len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode())
    return out


def without_repeated_bytes(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        out[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), bytes(b for p, b in enumerate(data) if p not in gone))
    return out


@pytest.fixture(params=[(1, {}), (2, {"block_bytes": 3_000, "frequent": 4})], ids=["one block", "small blocks, frequent anchors"])
def case(request):
    return corpus(request.param[0]), request.param[1]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ranges string").repartition(5)


def test_passages(spark, case):
    texts, limits = case
    rows = remove_repeated_passages(table(spark, texts), replace(PASSAGES, **limits)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == without_repeated_words(texts)


def test_byte_strings(spark, case):
    texts, limits = case
    rows = remove_repeated_strings(table(spark, texts), replace(STRINGS, **limits)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeated_bytes(texts)


def test_no_task_gets_a_passage_of_every_document(spark):
    """All 2,400 documents hold one passage, some of them often; 8 tasks share its rows."""
    passage = " ".join(f"w{i}" for i in range(55))
    texts = {i: " ".join([f"start{i}", *[passage] * (1 + 3 * (i % 400 == 7)), f"end{i}"]) for i in range(2_400)}

    def few_rows(found):
        bodies = found["body"].to_pylist()
        assert max(map(bodies.count, set(bodies))) < 600
        return PASSAGES.compare(found)

    search = replace(PASSAGES, compare=few_rows, frequent=50, block_bytes=1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # would join tasks this small
    spark.conf.set(coalesce, "false")
    try:
        rows = remove_repeated_passages(table(spark, texts), search).collect()
    finally:
        spark.conf.unset(coalesce)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == without_repeated_words(texts)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_missing_ids_and_empty_tables(spark, remove):
    rows = spark.createDataFrame([(None, "a " * 200), (None, "a " * 200), (1, "b " * 10)], "doc_id long, text string")
    got = defaultdict(list)
    for r in remove(rows).collect():
        got[r.doc_id].append(r.n_removed)
    assert got == {None: [0, 0], 1: [0]}
    assert remove(rows.where("false")).count() == 0


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_a_row_that_comes_twice_is_one_document(spark, remove):
    text = " ".join(map(str, range(300)))
    rows = [(1, text), (1, text), (2, "short"), (3, text + " more"), (None, "x"), (None, "x")]
    got = remove(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(0, False), (0, False), (1, False), (2, False), (3, True)]
