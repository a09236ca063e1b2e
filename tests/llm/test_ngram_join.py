"""Near-duplicate groups against all pairs of small texts."""

from __future__ import annotations

import random
import re

import numpy as np

from textlake.llm import ngram_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: grams(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[b] > group[a]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def corpus(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefÉ", k=rng.randint(1, 7)))
    shared = [word() for _ in range(50)]
    texts: dict[int, str | None] = {i: t for i, t in enumerate([None, "", " \t", "one two", "ONE  two", "one two three", "É a b c d e", "é a b c d e"])}
    while len(texts) < 130:
        base = [word() for _ in range(rng.randint(5, 300))] + shared * rng.randint(0, 1)
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = word()
            texts[rng.randrange(10, 10**6)] = " ".join(copy)
    return texts


def test_groups_equal_all_pairs(spark):
    texts = corpus(3)
    df = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (None, "x")]], "doc_id long, text string, bands string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(df).collect()}
    assert got == expected(texts)
    kept = ngram_join.keep_one_per_group(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {g for _, g in got.values()} | {None}


def test_few_texts_without_candidates_are_moved(spark):
    df = spark.range(-5000, 5000).selectExpr("id as doc_id", "'x' as text")
    wanted = df.where("doc_id % 100 = 0")
    left = {r.doc_id for r in ngram_join.among(df, wanted.select("doc_id")).collect()}
    assert left >= set(range(-5000, 5000, 100)) and len(left) < 400
    assert ngram_join.among(df, wanted.limit(0)).isEmpty()


def test_large_clusters_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 5)
    texts = corpus(4)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(df).collect()}
    assert got == expected(texts)


def test_long_texts_are_joined_in_smaller_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 900)
    texts = corpus(6)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_groups(df).collect()}
    assert got == expected(texts)


def test_work_on_one_large_cluster_grows_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    seen = []
    links = ngram_join._links
    monkeypatch.setattr(ngram_join, "_links", lambda d, tasks, p: seen.append(tasks.count()) or links(d, tasks, p))
    sent = []
    for copies in (200, 800):
        rows = [(i, " ".join(f"w{j}" if j != i % 397 else f"x{i}" for j in range(400))) for i in range(copies)]
        seen.clear()
        got = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.component_id for r in got} == {0} and len(got) == copies
        sent.append(sum(seen))
    assert sent[1] < 5 * sent[0]


def test_tree_of_few_common_grams_stays_small():
    rng = np.random.default_rng(2)
    pairs = [np.unique(rng.integers(0, 2**60, 4000).astype(np.uint64)) for _ in range(100)]
    tree = ngram_join.PrefixTree([s for pair in pairs for s in (pair, pair[5:])])
    assert tree.member.nbytes + tree.holders.nbytes <= 20 * tree.size.sum()
    assert {frozenset(others.tolist()) for _, others in tree.links(80)} == {frozenset((i, i + 1)) for i in range(0, 200, 2)}


def test_tree_finds_every_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 60, (6, 40))
    sets = [np.unique(np.where(rng.random(40) < 0.1, rng.integers(0, 60, 40), base[i % 6])).astype(np.uint64) for i in range(90)]
    linked = lambda a, b: 180 * len(np.intersect1d(a, b)) >= 80 * (len(a) + len(b))
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if linked(a, b)}
    assert {(i, j) for i, others in ngram_join.PrefixTree(sets).links(80) for j in others.tolist()} == want


def test_empty_table(spark):
    assert ngram_join.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
