"""Word lookups through a join, for lookup tables too large to embed in the plan.

``textlake.functions.lexicon.replace_words`` embeds a small list as a literal map. When
the list grows beyond what every executor should hold in its plan, this operator does
the same replacement with DataFrame operations: each text is cut into (position, word)
rows, the words are joined with the table, and each text is put back together in word
order.

* The join broadcasts the table only when a bounded count proves it small; otherwise it
  is a shuffle join, and adaptive execution splits a partition that a very common word
  makes large.
* Regrouping is by the row key, so one group holds the words of one text only.
* The key must identify a row and be deterministic (a column of the data, not a
  generated id), because the words and the rest of the row meet again by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.text import words
from textlake.session import join_bounded


def replace_words_by_join(
    df: DataFrame,
    column: str,
    table: DataFrame,
    key_columns: Sequence[str],
    table_key: str = "key",
    table_value: str = "value",
) -> DataFrame:
    """Replace each word of ``column`` equal to a ``table_key`` by its ``table_value``.

    Gives the same text as ``replace_words`` with the table as a map: words are split at
    single spaces after trailing spaces are removed, matched exactly, and joined with one
    space; null stays null. ``table`` must hold one row per key. ``key_columns`` must be
    unique per row of ``df``.
    """
    keys = list(key_columns)
    lookup = table.where(F.col(table_key).isNotNull() & (F.col(table_key) != "")).select(
        F.col(table_key).alias("_w"), F.col(table_value).alias("_v")
    )
    exploded = df.where(F.col(column).isNotNull()).select(
        *keys, F.posexplode(words(column)).alias("_pos", "_w")
    )
    joined = join_bounded(exploded, lookup, "_w", "left")
    rebuilt = joined.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", F.coalesce(F.col("_v"), F.col("_w")).alias("_t")))).alias("_ws")
    )
    text = F.array_join(F.transform(F.col("_ws"), lambda x: x["_t"]), " ")
    rebuilt = rebuilt.select(*keys, text.alias("_text"))
    out = df.join(rebuilt, keys, "left")
    return out.withColumn(column, F.col("_text")).drop("_text").select(*df.columns)
