"""Partitioned tables whose partitions are replaced all at once, or not at all.

Overwriting partitions in place can be stopped between two of them, and a job that reads
the table it writes then finds half of each state. Here every change writes its
partitions to a new version folder, and then, as the last step, a list that names the
current version of each partition:

* ``data/version=N/<partition>=<value>`` -- the partitions that change ``N`` wrote,
* ``current/version=N`` -- folder and version of every partition after change ``N``.

Readers follow the newest finished list only. A stopped change leaves no list, so the
table still reads as before and the change can simply run again. Old versions stay on
disk, for readers that started before a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.session import matching_paths

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table under ``path`` cut by ``partition``, a date or integer column of ``schema``.

    The driver handles one list entry per partition, never rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, partition: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition

    def version(self, upto: int | None = None) -> int | None:
        """The newest finished version, not above ``upto`` if given; ``None`` before the first."""
        done = matching_paths(self.spark, f"{self.path}/current/version=*/_SUCCESS")
        numbers = [int(p.split("/")[-2].removeprefix("version=")) for p in done]
        return max((n for n in numbers if upto is None or n <= upto), default=None)

    def _folders(self, version: int | None) -> dict[str, int]:
        """The version that holds each partition folder, as of ``version``."""
        if version is None:
            return {}
        listed = self.spark.read.schema("folder string, held_by long").parquet(f"{self.path}/current/version={version}")
        return {r.folder: r.held_by for r in listed.collect()}

    def read(self, upto: int | None = None) -> DataFrame:
        """The table's rows as of its newest finished version, not above ``upto`` if given."""
        folders = self._folders(self.version(upto))
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/version={v}/{folder}" for folder, v in sorted(folders.items())]
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, touched: DataFrame | None = None, version: int | None = None) -> None:
        """Make ``rows`` the whole contents of the ``touched`` partitions.

        ``touched`` holds partition values in its only column; without it the whole table
        is replaced. A touched partition without rows becomes empty. ``version`` numbers
        the change (the next free number by default); it builds on the version before it,
        and a number that is finished already is left alone, so a replayed change does
        nothing.
        """
        newest = self.version()
        if version is None:
            version = 0 if newest is None else newest + 1
        elif newest is not None and self.version(version) == version:
            return
        folders = {}
        if touched is not None:
            folders = self._folders(self.version(version - 1))
            for (value,) in touched.distinct().collect():
                folders.pop(f"{self.partition}={NULL_PARTITION if value is None else value}", None)
        data = f"{self.path}/data/version={version}"
        # Rebalancing brings a partition's rows together and splits one that is too large
        # for a task.
        (
            rows.select(*self.schema.names)
            .hint("rebalance", F.col(self.partition))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(self.partition)
            .parquet(data)
        )
        written = matching_paths(self.spark, f"{data}/{self.partition}=*")
        folders |= {p.split("/")[-1]: version for p in written}
        listed = self.spark.createDataFrame(sorted(folders.items()), "folder string, held_by long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/current/version={version}")
