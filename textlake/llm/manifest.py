"""A Merkle manifest: digests that prove which rows a dataset holds.

The digest of a row is a leaf. The leaves of one tree (say, a source) stand in a fixed
order; 16 neighbours at a time become their common digest until a single node, the subroot,
is left. The subroots of all trees make the root in the same way.

Only every few levels are stored. To prove rows, the levels between two stored ones are
computed again within each aligned subtree, whose nodes fit in one row of a table, and
forgotten once every node below has its siblings. No task ever holds a whole tree.

Leaves that share all order values may stand in any order, which changes nothing if they are
equal; add the digest to the order where they may differ. Nulls come first in every order and
are a tree of their own. A table without rows has neither root nor proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlake.llm.stored import stored
from textlake.session import join_bounded

FANOUT = 16
# Levels between two stored ones: a subtree holds FANOUT**LEVELS nodes.
LEVELS = 2
SUBTREE = FANOUT**LEVELS


def row_digest(*values: Column) -> Column:
    """SHA-256 over ``values`` in order, each with its length in bytes, so that no two rows
    give the same input; null differs from every text."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


@dataclass(frozen=True)
class Manifest:
    """Stored levels, leaves first: of the trees, and of the tree over their subroots."""

    trees: list[DataFrame]
    top: list[DataFrame]


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (with ``tree``) with ``place``, their number in their tree, and ``width``, the
    tree's size. Sorted in ranges, so a tree may span any number of tasks."""
    keys = ["tree", *(c for c in order if c != "tree")]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(rows.withColumns({"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "manifest-order")
    counts = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    placed = join_bounded(rows, counts, ["tree", "task"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _width(level: int) -> Column:
    """How many nodes the tree has ``level`` levels above the stored one."""
    return F.ceil(F.col("width") / FANOUT**level)


def _levels(nodes: Column) -> list[Column]:
    """The nodes of a subtree and those of the levels above, its own top last."""
    levels = [nodes]
    for level in range(LEVELS):
        levels.append(F.when(_width(level) > 1, _parents(levels[-1])).otherwise(levels[-1]))
    return levels


def _subtrees(nodes: DataFrame, *others: str) -> DataFrame:
    held = F.array_sort(F.collect_list(F.struct("place", "node", *others))).alias("nodes")
    return nodes.groupBy("tree", F.floor(F.col("place") / SUBTREE).alias("subtree")).agg(held, F.first("width").alias("width"))


def _climbed(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the stored levels above them; the last one holds each tree's subroot."""
    stages = [leaves]
    widest = leaves.agg(F.max("width")).first()[0] or 1
    while widest > 1:
        top = _levels(F.col("nodes.node"))[-1][0]
        above = _subtrees(stages[-1].select("tree", "place", "node", "width"))
        above = above.select("tree", F.col("subtree").alias("place"), top.alias("node"), _width(LEVELS).alias("width"))
        stages.append(stored(above, "manifest-level"))
        widest = -(-widest // SUBTREE)
    return stages


def build_manifest(rows: DataFrame, tree: str, order: list[str], digest: str = "leaf") -> Manifest:
    """Hash ``rows`` up to one root. Each value of ``tree`` has its own tree, whose leaves,
    the values of ``digest``, stand in the ``order`` of these columns."""
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # null first
    held = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("held")
    keys = [F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)]
    leaves = stored(rows.select(name.alias("tree"), F.col(digest).alias("node"), *keys, held), "manifest-leaves")
    trees = _climbed(_numbered(leaves, *(f"order{i}" for i in range(len(order)))).select("tree", "place", "width", "node", "held"))
    subroots = trees[-1].select(F.lit("").alias("tree"), "node", F.col("tree").alias("name"))
    return Manifest(trees, _climbed(_numbered(subroots, "name")))


def _with_siblings(nodes: DataFrame, above: DataFrame, *others: str) -> DataFrame:
    """Add ``path`` to ``nodes``: the siblings beside them and beside each node above them."""

    def beside(level: Column, at: Column) -> Column:
        start = F.floor(at / FANOUT).cast("int") * FANOUT
        left = F.array_join(F.slice(level, start + 1, at - start), "")
        return F.struct(left.alias("left"), F.array_join(F.slice(level, at + 2, start + FANOUT - 1 - at), "").alias("right"))

    def paths(tree: Column) -> Column:
        def path(node: Column, at: Column) -> Column:
            steps = [F.when(tree[f"wide{i}"], beside(tree[f"level{i}"], F.floor(at / FANOUT**i).cast("int"))) for i in range(LEVELS)]
            own = F.filter(F.array(*steps), lambda step: step.isNotNull())
            return F.struct(node.alias("node"), F.concat(own, tree["path"]).alias("path"))

        return F.transform(tree["nodes"], path)

    subtrees = _subtrees(nodes, *others).join(above.withColumnRenamed("place", "subtree"), ["tree", "subtree"])
    levels = [level.alias(f"level{i}") for i, level in enumerate(_levels(F.col("nodes.node"))[:LEVELS])]
    wide = [(_width(i) > 1).alias(f"wide{i}") for i in range(LEVELS)]
    # The levels are named by a lambda's argument, so that each is computed once a subtree.
    found = F.flatten(F.transform(F.array(F.struct("nodes", "path", *levels, *wide)), paths))
    kept = [c for c in above.columns if c not in ("tree", "place", "path")]
    return subtrees.select("tree", *kept, F.inline(found)).select("tree", *kept, "node.*", "path")


def _descended(stages: list[DataFrame], above: DataFrame, *others: str) -> DataFrame:
    """From the ``path`` of each tree's top to that of every leaf."""
    for stage in stages[-2:0:-1]:
        above = _with_siblings(stage, above).drop("node")
    if len(stages) > 1:
        return _with_siblings(stages[0], above, *others)
    return stages[0].drop("width").join(above, ["tree", "place"])


def prove(manifest: Manifest) -> DataFrame:
    """The columns of the manifest's rows with ``subroot``, ``root`` and ``path``: the digests
    ``left`` and ``right`` of the row's node on each level, from the leaf upwards."""
    steps = "array<struct<left:string,right:string>>"
    root = manifest.top[-1].select("tree", "place", F.col("node").alias("root"), F.array().cast(steps).alias("path"))
    subroots = _descended(manifest.top, root, "name")
    tops = subroots.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "path")
    return _descended(manifest.trees, tops, "held").select("held.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to. It is the manifest's only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a proof, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def verify_rows(rows: DataFrame, tree: str, order: list[str], leaf: str = "leaf", received: str = "received") -> DataFrame:
    """``rows`` with their proofs in the manifest of column ``leaf``, and whether the digest
    ``received`` later still leads to its root."""
    proofs = prove(build_manifest(rows, tree, order, leaf))
    kept = [F.col(f"`{c}`") for c in rows.columns]
    proofs = proofs.select(*kept, "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), folded(F.col(received), F.col("path")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
