"""Merkle proofs against a plain tree over the same rows, built in Python."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from textlake.llm.manifest import build_manifest, folded, path_digest, prove, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_siblings(levels: list[list[str]], place: int) -> str:
    out = ""
    for level in levels[:-1]:
        start = place // 16 * 16
        out += "".join(level[start:place]) + "".join(level[place + 1 : start + 16])
        place //= 16
    return out


def made_rows() -> list[tuple]:
    """Trees of 1, 16, 17, 257 and 4,100 leaves, with nulls and a row that comes twice."""
    sizes = {None: 17, "": 1, "é": 16, "big": 4100, "z": 257}
    rows = [(i, source, f"text {i}", i, None) for source, n in sizes.items() for i in range(n)]
    return [*rows, (None, "z", None, None, "x"), (5, "z", "text 5", 5, None)]


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def test_proofs_equal_those_of_a_plain_tree(spark):
    rows = made_rows()
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    levels = {s: plain_levels([plain_leaf(r) for r in trees[s]]) for s in names}
    top = plain_levels([levels[s][-1][0] for s in names])
    want = sorted(
        (plain_leaf(row), levels[s][-1][0], top[-1][0], sha(plain_siblings(levels[s], i) + plain_siblings(top, k)))
        for k, s in enumerate(names)
        for i, row in enumerate(trees[s])
    )
    leaf = row_digest(F.col("doc_id"), F.col("source"), F.col("node"))
    df = spark.createDataFrame(rows, "doc_id long, source string, node string, place long, `a.b` string").repartition(7)
    found = prove(build_manifest(df.withColumn("leaf", leaf), "source", ["doc_id", "leaf"])).cache()
    assert found.columns == ["doc_id", "source", "node", "place", "a.b", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", path_digest(F.col("path")))
    assert sorted(map(tuple, got.collect())) == want
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("another text"), 256)).otherwise(F.col("leaf"))
    honest = found.select("doc_id", (folded(changed, F.col("path")) == F.col("root")).alias("same"))
    assert honest.where("same").count() == len(rows) - 4
    assert [r.doc_id for r in honest.where("not same").distinct().collect()] == [3]


def test_a_single_row_is_its_own_root(spark):
    df = spark.createDataFrame([(1, "only")], "doc_id long, leaf string").withColumn("source", F.lit("a"))
    row = prove(build_manifest(df, "source", ["doc_id"])).first()
    assert (row.subroot, row.root, row.path) == ("only", "only", [])


def test_an_empty_table_has_no_proofs(spark):
    df = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert prove(build_manifest(df, "source", ["doc_id"])).count() == 0


def test_length_marks_keep_rows_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("abc", None), ("abc", "-"), ("abc", "")], "a string, b string")
    assert df.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 5
