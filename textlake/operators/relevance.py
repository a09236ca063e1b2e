"""The TF-IDF cosine of two texts over the exact vocabulary.

Texts stay lists of words: nothing is hashed into buckets, and no vector as wide as the
vocabulary exists. Each word of a row meets its weight in a join, and the row's sums give the
cosine. Words that stand in many texts are rows of many tasks, which the planner splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.session import join_bounded


def exact_cosine(rows: DataFrame, key: str, left: str, right: str, more: DataFrame) -> DataFrame:
    """``key`` and ``similarity`` for each row of ``rows``: the cosine of its word lists ``left``
    and ``right``, 0 if either has no weight.

    A word's weight is ln((N + 1) / (df + 1)) over N documents: the ``left`` texts, and the word
    lists in the only column of ``more``, to which the right texts belong.
    """
    counted = rows.select(key, F.explode(left).alias("word"), F.lit(1).alias("a"), F.lit(0).alias("b"))
    counted = counted.unionByName(rows.select(key, F.explode(right).alias("word"), F.lit(0).alias("a"), F.lit(1).alias("b")))
    counted = counted.groupBy(key, "word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    n = rows.count() + more.count()
    held = counted.where("a > 0").select("word").unionByName(more.select(F.explode(F.array_distinct(more.columns[0])).alias("word")))
    weights = held.groupBy("word").agg(F.log((n + 1) / (F.count("*") + 1)).alias("weight"))
    weighted = join_bounded(counted, weights, "word")
    x, y = F.col("a") * F.col("weight"), F.col("b") * F.col("weight")
    sums = weighted.groupBy(key).agg(F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"), F.sum(y * y).alias("yy"))
    cosine = F.least(F.col("xy") / F.sqrt("xx") / F.sqrt("yy"), F.lit(1.0))
    sums = sums.select(key, F.when((F.col("xx") > 0) & (F.col("yy") > 0), cosine).otherwise(0.0).alias("similarity"))
    return rows.select(key).join(sums, key, "left").na.fill(0.0, ["similarity"])
