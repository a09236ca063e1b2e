"""Help with tables whose columns these operators don't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, also those with dots in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_repeated_rows(documents: DataFrame) -> DataFrame:
    """``documents`` with rows that came more than once, equal in ``doc_id`` and ``text``, only
    once. Rows without an id stay.

    Ids alone are counted first: where none repeats, no text has to move.
    """
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return documents
    once = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(repeated, "doc_id", "left_anti").select(*all_columns(documents)).union(once.select(*all_columns(documents)))
