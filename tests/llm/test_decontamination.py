"""Approximate search against a plain edit-distance table."""

from __future__ import annotations

import random

from textlake.llm import decontamination as d

ITEM = "which planet of the solar system has the longest day measured from one sunrise to the next sunrise"


def least_distance(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        previous, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (90, 60))
        assert d.nearest_distance(d.letter_masks(item), len(item), text) == least_distance(item, text)


def test_edited_items_are_found_and_others_are_not(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join("".join(rng.choices("etaoin", k=rng.randint(2, 7))) for _ in range(n))
    words = ITEM.split()
    edited = ITEM.replace("planet", "planets").replace("longest", "longst").upper().replace(" ", ",\n")
    half = " ".join(words[: len(words) // 2])
    texts = [None, "", ITEM, f"{noise(40)} {edited} {noise(900)}", f"{noise(30)} {half} {noise(30)}", noise(20000), "Yes!", "yesterday"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = [(1, ITEM), (1, ITEM), (1, "yes"), (2, None), (3, " .\n"), (None, "yesterday")]
    found = d.find_benchmark_items(documents, spark.createDataFrame(items, "item_id long, text string"), min_words=1)
    assert {tuple(r) for r in found.collect()} == {(2, 1, 0), (3, 1, 2), (6, 1, 0)}
    kept = d.remove_contaminated(documents, spark.createDataFrame(items, "item_id long, text string"), min_words=1)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {0, 1, 4, 5, 7}


def test_an_item_of_a_few_words_removes_nothing(spark):
    documents = spark.createDataFrame([(1, "Yes, of course!", 1), (2, ITEM, 2)], "doc_id long, text string, `a.b` int")
    items = spark.createDataFrame([(1, "yes"), (2, ITEM)], "item_id long, text string")
    kept = d.remove_contaminated(documents, items)
    assert [tuple(r) for r in kept.collect()] == [(1, "Yes, of course!", 1)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert d.find_benchmark_items(documents, nothing).count() == 0
    assert d.remove_contaminated(documents, nothing).count() == 1
