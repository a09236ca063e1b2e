"""The keyword catalogue kept current from its change feed, as a stream.

State is a table with one row per keyword ever seen: the current image, the
``(changed_at, change_id)`` of the last applied change, and a ``deleted`` flag. Deleted
keywords stay as tombstones, so an older change arriving late cannot bring a keyword
back. Each micro-batch reduces its changes to the latest per keyword and applies one
only when it is later than the keyword's last applied change; repeats and older
changes do nothing.

Versions are numbered by batch: batch ``b`` builds version ``b + 1`` on version ``b``. A
batch replayed after a failure finds its version finished, or builds it again on the same
base, so nothing is applied twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.operators.catalogue import CATALOGUE_COLUMNS, IMAGE_COLUMNS, last_change_per_keyword
from textlake.sources.tables import KEYWORD_CHANGE_SCHEMA
from textlake.sources.versions import VersionedTable

log = logging.getLogger("textlake")


def read_change_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(KEYWORD_CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces the path is a glob, which may name single files as well as folders.
    return reader.parquet(f"{folder}/{{{pattern}}}")


def apply_if_later(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each keyword's latest change of ``changes`` when it is later than the
    keyword's last applied change (by changed_at, then change_id)."""
    last = last_change_per_keyword(changes).select(
        "keyword_id",
        F.col("changed_at").alias("_at"),
        F.col("change_id").alias("_id"),
        F.col("op").alias("_op"),
        *[F.col(c).alias("_" + c) for c in IMAGE_COLUMNS],
    )
    both = state.join(last, "keyword_id", "full_outer")
    newer = F.col("_op").isNotNull() & (
        F.col("applied_at").isNull()
        | (F.col("_at") > F.col("applied_at"))
        | ((F.col("_at") == F.col("applied_at")) & (F.col("_id") > F.col("applied_id")))
    )
    is_delete = F.col("_op") == "D"
    return both.select(
        "keyword_id",
        "ad_group_id",
        "campaign_id",
        "account_id",
        *[F.when(newer & ~is_delete, F.col("_" + c)).when(newer, F.lit(None)).otherwise(F.col(c)).alias(c) for c in IMAGE_COLUMNS],
        F.when(newer, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(newer, F.col("_at")).otherwise(F.col("applied_at")).alias("applied_at"),
        F.when(newer, F.col("_id")).otherwise(F.col("applied_id")).alias("applied_id"),
        F.when(newer, is_delete).otherwise(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"),
    )


class KeywordCatalogue:
    """The keyword catalogue as a stored table that changes are merged into.

    The table starts as a copy of ``catalogue`` and is cut into ``buckets`` by a hash of
    ``keyword_id``; a merge rewrites only the buckets its changes touch. Choose as many as
    keep a bucket at a few GB.
    """

    def __init__(self, spark: SparkSession, path: str, catalogue: DataFrame, buckets: int = 64):
        self.bucket = F.pmod(F.xxhash64("keyword_id"), F.lit(buckets)).cast("int")
        initial = catalogue.select(*CATALOGUE_COLUMNS).select(
            "*",
            F.lit(None).cast("timestamp").alias("applied_at"),
            F.lit(None).cast("long").alias("applied_id"),
            F.lit(False).alias("deleted"),
            self.bucket.alias("bucket"),
        )
        self.table = VersionedTable(spark, path, initial.schema, "bucket")
        if self.table.version() is None:
            self.table.replace(initial, version=0)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Apply ``changes``; ``version`` numbers the merge, so that a replayed one does nothing."""
        changes = changes.withColumn("bucket", self.bucket)
        touched = changes.select("bucket").distinct()
        stored = self.table.read(upto=None if version is None else version - 1)
        base = stored.join(F.broadcast(touched), "bucket", "left_semi").drop("bucket")
        merged = apply_if_later(base, changes.drop("bucket")).withColumn("bucket", self.bucket)
        self.table.replace(merged, touched, version)

    def current(self) -> DataFrame:
        """The live catalogue, without the rows kept for deleted keywords."""
        return self.table.read().where(~F.col("deleted")).select(*CATALOGUE_COLUMNS)


class CatalogueStream:
    """Merges the change stream into a ``KeywordCatalogue`` under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, catalogue: DataFrame, buckets: int = 64):
        self.state_dir = state_dir.rstrip("/")
        self.catalogue = KeywordCatalogue(spark, f"{self.state_dir}/state", catalogue, buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.catalogue.merge(batch, version=batch_id + 1)
        log.info("keyword change stream: batch %s applied", batch_id)

    def run(self, source: DataFrame) -> None:
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        return self.catalogue.current()
