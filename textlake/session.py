"""Session helpers: shared work folders and size-checked broadcasts.

Jobs that must write (staged tables, streaming checkpoints, exported folders) place their
files under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). Nothing here invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold to be broadcast by ``join_bounded``.
DEFAULT_BROADCAST_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises ``RuntimeError`` when the session names none: jobs that write need a folder
    every executor can reach, and guessing a local one would break on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable work folder for ``job`` under the checkpoint folder.

    The folder name includes a short digest of the input locations, so the same job over
    different inputs never shares state, while a rerun over the same input resumes.
    """
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/textlake/{safe}-{digest}"


def bounded_count(df: DataFrame, limit: int) -> int:
    """Count rows of ``df``, stopping once more than ``limit`` rows are seen.

    Returns a number above ``limit`` when the frame is larger; only ``limit + 1`` rows
    are ever counted, so the check stays cheap on a large side.
    """
    return df.limit(limit + 1).count()


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its row count is proven to be bounded.

    Beyond ``max_rows`` the join is left to the planner (sort-merge or shuffled hash,
    with adaptive skew handling), so a side that grows with the data is never forced
    into executor memory.
    """
    if bounded_count(small, max_rows) <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` (replacing it) and return the table read back.

    This cuts the lineage in one pass: the plan runs once, the rows land in shared
    storage, and later stages (and retries after a lost executor) read the files instead
    of recomputing the plan. ``path`` should lie under ``work_dir``.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote itself and no longer reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def beside(path: str) -> str:
    """Where versions of the folder ``path`` stand that are not finished or no longer valid: hidden
    from reads of the folders around it, also from those by a pattern."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_versions/_{name}"


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Put the finished folder ``new``, written ``beside`` it, in the place of ``path``.

    What stood there is moved aside first, to a name that ends in a rising number, and stays:
    ``standing_folder`` finds it if the job stops before the second move.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(jvm.org.apache.hadoop.fs.Path(new), target)]
    if fs.exists(target):
        moves.insert(0, (target, jvm.org.apache.hadoop.fs.Path(f"{beside(path)}.{time.time_ns()}")))
    for source, to in moves:
        if not fs.rename(source, to):
            raise OSError(f"{source} can't be moved to {to}")
    spark.catalog.refreshByPath(path)  # the session may have cached what stood there


def standing_folder(spark: SparkSession, path: str) -> str:
    """``path``, or what stood there last if a job stopped while it replaced the folder."""
    if path_exists(spark, path):
        return path
    return max(matching_paths(spark, f"{beside(path)}.[0-9]*"), default=path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (the cluster's default
    parallelism when not given).

    Iterative work, such as fitting a model, runs one task per partition in every
    round; a small or freshly written table can arrive in fewer partitions than the
    cluster has cores. Only then is it redistributed (round robin); a table that already
    has enough partitions is returned unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (HDFS, object
    store or local), without starting a read that would fail."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, asked of the file system that holds them."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or ``None`` when no file of it was finished yet: the
    folder is missing, or holds only what a stopped or an empty write left."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
