"""Connected components by alternating stars.

Each round first hangs every node's larger neighbours on its smallest neighbour, then every
node's smaller neighbours likewise. Edges turn into stars around the smallest node of each
component in a number of rounds that grows with the logarithm of the longest chain, so any
chain ends. Smallest neighbours are found by aggregation with map-side combining; a node
with very many neighbours costs one partial row per task.

Every round's edges are written to the shared checkpoint folder and read back, so plans stay
short and a lost executor costs only its own tasks. A round's edges are removed once the next
ones are written.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.session import discard, materialize, work_dir

log = logging.getLogger("textlake")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from larger to smaller nodes."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` between columns ``a``
    and ``b`` of one type; the component is its smallest node. Nulls link nothing."""
    spark = edges.sparkSession
    folder = f"{work_dir(spark, 'components')}/{uuid.uuid4().hex}"
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    alone = edges.where("a = b").select("a", "b").distinct()
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges.union(alone), f"{folder}/0")
    nodes, edges = edges, edges.where("a != b")
    state, round_no = None, 0
    content = (F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    while (now := edges.agg(*content).first()) != state:
        state, round_no = now, round_no + 1
        edges = materialize(_small_star(_large_star(edges)), f"{folder}/{round_no}")
        if round_no > 1:  # the first ones name all nodes
            discard(spark, f"{folder}/{round_no - 1}")
        log.info("components round %s: %s edges", round_no, now[0])
    everyone = nodes.select("a").union(nodes.select("b")).distinct()
    return everyone.join(edges, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every ``left`` node that shares ``right`` nodes with others, directly or
    through a chain: ``(left, group_id)``, the smallest left id.

    Left nodes with a common right node are linked through the smallest of them.
    """
    edges = edges.select(left, right)
    first = edges.groupBy(right).agg(F.min(left).alias("_first"))
    links = edges.join(first, right).select(left, "_first").distinct()
    return connected_components(links, left, "_first").toDF(left, "group_id")
