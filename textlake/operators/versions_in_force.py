"""Give each row the version of its key that was in force at the row's time.

Many rows share a key and a day. So each different pair of key and day looks up its version
once, in a table that holds one row per pair, and the rows fetch the result by an equality
join, or are summed per pair before. A key that carries a large part of all rows has no
more pairs than there are days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_in_force(
    pairs: DataFrame, versions: DataFrame, key: str, at: str, since: str, ties: Sequence[str] = (), until: str | None = None
) -> DataFrame:
    """``pairs`` with ``version``: a struct of the latest row of ``versions`` with the same
    ``key`` that began (``since``) at or before ``at``; of several, that with the greatest
    ``ties``. With ``until``, it must not have ended by then. Null if there is none, or if the
    key or time is null.
    """
    if until is not None:  # versions that end as they begin were never in force
        versions = versions.where(F.col(until).isNull() | (F.col(until) > F.col(since)))
    held = F.struct(*versions.columns)
    begun = versions.where(F.col(since).isNotNull())
    begun = begun.select(key, F.col(since).alias("_at"), held.alias("_version"), F.struct(F.lit(0), *ties).alias("_rank"))
    asked = pairs.select(key, F.col(at).alias("_at"), F.struct(*pairs.columns).alias("_pair"))
    line = begun.unionByName(asked, allowMissingColumns=True)
    # Versions come before the rows of the same time: a null rank would sort first.
    order = Window.partitionBy(key).orderBy("_at", F.col("_rank").asc_nulls_last())
    latest = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = line.withColumn("version", latest).where("_pair is not null").select("_pair.*", "version")
    valid = F.col(key).isNotNull() & F.col(at).isNotNull()
    if until is not None:
        valid &= F.col(f"version.{until}").isNull() | (F.col(f"version.{until}") > F.col(at))
    return found.withColumn("version", F.when(valid, F.col("version")))
