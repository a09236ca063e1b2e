"""Chat formatting: logged conversations that another one continues are left out, the rest
are rendered as training text.

Chat services log a conversation again after every turn. A running hash over its turns
names each prefix; a conversation whose whole hash is the prefix of a longer one is
removed by an anti-join, and of equal conversations the one with the smallest id stays.

Turns are ordered by number, then role, then text; exact repeats of a turn count once.
Rows without a conversation id belong to no conversation. A missing role is rendered as
``unknown``, a missing text as empty. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    """``text`` in which no turn marker can be read."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no other conversation continues or repeats, with
    ``place`` (1 for the first turn) and ``n_copies`` (equal conversations logged)."""
    turns = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    content = lambda seed: F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    turns = (
        turns.withColumn("place", F.row_number().over(ordered))
        .withColumn("last", F.lead("place").over(ordered).isNull())
        .withColumn("prefix", F.struct("place", F.bit_xor(content(1)).over(so_far).alias("a"), F.bit_xor(content(2)).over(so_far).alias("b")))
    )
    whole = turns.where("last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = turns.where("not last").select("prefix").distinct()
    kept = whole.join(continued, "prefix", "left_anti").select("conv_id", "n_copies")
    return turns.drop("last", "prefix").join(kept, "conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``n_copies`` and its ``text``."""
    turn = F.concat(
        F.lit(TURN_START), _escaped(F.coalesce("role", F.lit("unknown"))), F.lit("\n"), _escaped(F.coalesce("text", F.lit(""))), F.lit(f"{TURN_END}\n")
    )
    gathered = F.sort_array(F.collect_list(F.struct("place", turn.alias("turn"))))
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.first("n_copies").alias("n_copies"),
        F.concat_ws("", F.transform(gathered, lambda t: t["turn"])).alias("text"),
    )


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every logged conversation that no longer one contains."""
    return render_conversations(maximal_conversations(spark.read.parquet(f"{folder}/conversations.parquet")))
