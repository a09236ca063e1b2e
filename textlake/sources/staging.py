"""Staged tables and incremental, line-keyed loads of delivered report files.

``stage_table`` writes a named table with a declared schema, replacing it on rerun.

``IncrementalReportLoad`` merges delivered files into a table keyed by ``line_id``:
a row replaces the stored row only when its ``loaded_at`` is later, so exact copies and
older corrections change nothing. The rule is associative and commutative, which is why
the result does not depend on how files are grouped into runs, and loading a file again
is a no-op.

A run merges its rows into a versioned table first and records its file names last. A run
stopped before the table's change is complete leaves the table as it was; one stopped
after it merges the same files once more, which changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.operators.rows import latest_per_key
from textlake.session import join_bounded, read_parquet_if_exists
from textlake.sources.tables import REPORT_SCHEMA
from textlake.sources.versions import VersionedTable

log = logging.getLogger("textlake")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s column names, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_table(df: DataFrame, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as table ``name`` stored at ``path`` with the declared ``schema``.

    ``overwrite`` replaces the table's data on rerun; rows are never appended twice.
    """
    conform(df, schema).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


class DeliveredFiles:
    """The names of the delivered files that a job has dealt with."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> DataFrame:
        stored = read_parquet_if_exists(self.spark, self.path)
        return self.spark.createDataFrame([], "source_file string") if stored is None else stored

    def new(self, delivered: DataFrame) -> DataFrame:
        """Names in ``delivered`` not recorded yet; rows without a name count as one file ''."""
        return delivered.select(file_name().alias("source_file")).distinct().join(self.names(), "source_file", "left_anti")

    def record(self, files: DataFrame) -> None:
        files.write.mode("append").parquet(self.path)


def file_name() -> Column:
    return F.coalesce("source_file", F.lit(""))


class IncrementalReportLoad:
    """Merge delivered report files into a ``line_id``-keyed table, one run at a time.

    The table is cut into ``buckets`` by a hash of the key, and a run reads and rewrites
    only the buckets its rows fall into. Choose as many as keep a bucket at a few GB.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        schema: T.StructType = REPORT_SCHEMA,
        key: str = "line_id",
        order: str = "loaded_at",
        buckets: int = 64,
    ):
        self.columns = schema.names
        self.key = key
        self.order = order
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        self.files = DeliveredFiles(spark, f"{state_dir.rstrip('/')}/files")
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])
        self.lines = VersionedTable(spark, f"{state_dir.rstrip('/')}/lines", stored, "bucket")

    def current(self) -> DataFrame:
        return self.lines.read().select(*self.columns)

    def run(self, delivered: DataFrame, max_files: int | None = None) -> int:
        """Merge files of ``delivered`` not loaded yet (the ``max_files`` smallest names
        when set). Returns the number of files merged."""
        new_files = self.files.new(delivered)
        if max_files is not None:
            new_files = new_files.orderBy("source_file").limit(max_files)
        new_files = new_files.persist()
        n_new = new_files.count()
        if n_new > 0:
            names = new_files.select(F.col("source_file").alias("_file"))
            batch = join_bounded(delivered.select(*self.columns), names, file_name() == F.col("_file"), "left_semi")
            batch = batch.withColumn("bucket", self.bucket)
            touched = batch.select("bucket").distinct()
            stored = self.lines.read().join(F.broadcast(touched), "bucket", "left_semi")
            merged = latest_per_key(stored.unionByName(batch), self.key, self.order)
            self.lines.replace(merged, touched)
            self.files.record(new_files)
            log.info("incremental load: merged %s files", n_new)
        new_files.unpersist()
        return n_new

    def run_all(self, delivered: DataFrame, max_files: int | None = None) -> int:
        """Run until every delivered file is merged; returns the number of runs."""
        runs = 0
        while self.run(delivered, max_files) > 0:
            runs += 1
        return runs
