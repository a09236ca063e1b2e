"""Intermediate tables of these operators, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from textlake.session import discard, work_dir

_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark, name)}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back, so that what follows reads
    finished files, also after an executor is lost."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder, which ``temporary_tables`` removes."""
    path = new_folder(df.sparkSession, name)
    if (made := _temporary.get()) is not None:
        made.append(path)
    return written(df, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that are stored within this block when it ends, and further folders of
    this run that are added to the list."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield made
    finally:
        _temporary.reset(token)
        for path in made:
            discard(spark, path)
