"""Keyword catalogue maintenance from its change feed.

A change carries the full new image of a keyword (deletes carry only ``status``). The
feed repeats changes and delivers some late and out of order, so changes are ordered per
keyword by ``(changed_at, change_id)``; arrival order never matters. Everything is an
aggregation or a per-keyword window over that keyword's own changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = [
    "keyword_id",
    "ad_group_id",
    "campaign_id",
    "account_id",
    "keyword_text",
    "match_type",
    "category",
    "max_cpc",
    "status",
    "updated_at",
]
IMAGE_COLUMNS = ["keyword_text", "match_type", "category", "max_cpc", "status"]


def last_change_per_keyword(changes: DataFrame) -> DataFrame:
    """The latest change of each keyword by (changed_at, change_id); repeats collapse."""
    last = F.max(F.struct("changed_at", "change_id", "op", *IMAGE_COLUMNS)).alias("c")
    return changes.groupBy("keyword_id").agg(last).select(
        "keyword_id",
        F.col("c.changed_at").alias("changed_at"),
        F.col("c.change_id").alias("change_id"),
        F.col("c.op").alias("op"),
        *[F.col("c." + c).alias(c) for c in IMAGE_COLUMNS],
    )


def apply_changes(catalogue: DataFrame, last_changes: DataFrame) -> DataFrame:
    """Apply one (latest) change per keyword to a catalogue.

    ``D`` removes the keyword; ``I``/``U`` set the image and ``updated_at``. Keywords
    without a change keep their row; keywords only inserted by the feed have null ids of
    ad group, campaign and account.
    """
    cat = catalogue.select(*CATALOGUE_COLUMNS)
    ch = last_changes.select(
        "keyword_id",
        F.col("op").alias("_op"),
        F.col("changed_at").alias("_changed_at"),
        *[F.col(c).alias("_" + c) for c in IMAGE_COLUMNS],
    )
    both = cat.join(ch, "keyword_id", "full_outer")
    changed = F.col("_op").isNotNull()
    out = both.where(~changed | (F.col("_op") != "D")).select(
        "keyword_id",
        "ad_group_id",
        "campaign_id",
        "account_id",
        *[F.when(changed, F.col("_" + c)).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS],
        F.when(changed, F.col("_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return out.select(*CATALOGUE_COLUMNS)


def merge_keyword_changes(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """The current catalogue after the whole change feed."""
    return apply_changes(catalogue, last_change_per_keyword(changes))


def keyword_history(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every keyword with the span it was valid.

    Version 0 is the catalogue row (from ``created_at``); each insert or update adds the
    next version from its ``changed_at``; a delete ends a version without adding one.
    ``valid_to`` is the time of the keyword's next change of any kind.
    """
    distinct = changes.dropDuplicates(["change_id"])
    by_time = Window.partitionBy("keyword_id").orderBy("changed_at", "change_id")
    ordered = distinct.withColumn("valid_to", F.lead("changed_at").over(by_time))
    versions = ordered.where(F.col("op") != "D").withColumn(
        "version_no", F.row_number().over(by_time).cast("int")
    )
    from_changes = versions.select(
        "keyword_id",
        "version_no",
        "keyword_text",
        "category",
        "max_cpc",
        "status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    first_change = distinct.groupBy("keyword_id").agg(F.min("changed_at").alias("valid_to"))
    from_catalogue = catalogue.join(first_change, "keyword_id", "left").select(
        "keyword_id",
        F.lit(0).alias("version_no"),
        "keyword_text",
        "category",
        "max_cpc",
        "status",
        F.col("created_at").alias("valid_from"),
        "valid_to",
    )
    return from_catalogue.unionByName(from_changes)
