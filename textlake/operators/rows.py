"""Row operators: role selection, null and blank filters, de-duplication, current lines.

Every grouping here is an aggregation, never a window over a whole group: Spark
combines partial results on the map side before the shuffle, so a search term that
carries a large share of all rows costs one partial row per task instead of sending all
its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlake.sources.tables import REPORT_KEY

# Whitespace as Java regular expressions define it: space, tab, newline, carriage return,
# form feed and vertical tab.
VISIBLE_TEXT = r"\S"


def select_roles(df: DataFrame, key: Sequence[str], category: str, query: str, keyword: str) -> DataFrame:
    """Keep the row key and the three role columns, in that order."""
    return df.select(*key, category, query, keyword)


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null (NaN too for numeric columns)."""
    return df.na.drop(how="any", subset=list(columns))


def has_visible_text(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(VISIBLE_TEXT), F.lit(False))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return df.where(has_visible_text(column))


def distinct_by_key(df: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are copies."""
    return df.dropDuplicates(list(key))


def dedup_keep_one(
    df: DataFrame,
    column: str,
    order: Sequence[str] = REPORT_KEY,
    count_as: str | None = None,
) -> DataFrame:
    """One row per distinct value of ``column`` (null is one value): the row with the
    smallest ``order`` tuple, optionally with the group's size."""
    keep = [c for c in df.columns if c != column]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order]))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(column).agg(*aggs)
    cols = [column] + [F.col("_best." + c).alias(c) for c in order] + [
        F.col("_best." + c).alias(c) for c in keep if c not in order
    ]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def dedup_drop_all(df: DataFrame, column: str, order: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Keep only rows whose ``column`` value occurs exactly once (null is one value;
    repeated copies count separately)."""
    keep = [c for c in df.columns if c != column]
    out = df.groupBy(column).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in keep if c not in order])).alias("_row"),
    )
    return out.where("_n = 1").select(
        column, *[F.col("_row." + c).alias(c) for c in order], *[F.col("_row." + c).alias(c) for c in keep if c not in order]
    )


def filter_rows(df: DataFrame, column: str, strict: bool = False, order: Sequence[str] = REPORT_KEY) -> DataFrame:
    """The row filter of the job: one row per distinct text (or, with ``strict``, only
    texts that occur once), then rows with blank text dropped."""
    kept = dedup_drop_all(df, column, order) if strict else dedup_keep_one(df, column, order)
    return drop_blank(kept, column)


def latest_per_key(df: DataFrame, key: str, order: str, versions_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, all columns kept.

    Rows equal in (key, order) must be copies. ``versions_as`` adds the number of
    distinct ``order`` values of the key; a key has few versions, so the set is small.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_last")]
    if versions_as:
        aggs.append(F.size(F.collect_set(order)).cast("long").alias(versions_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key), F.col("_last." + order).alias(order)]
    if versions_as:
        cols.append(F.col(versions_as))
    cols += [F.col("_last." + c).alias(c) for c in rest]
    return out.select(*cols)


def latest_report_lines(reports: DataFrame) -> DataFrame:
    """The current version of every report line: copies collapse and the latest
    correction (greatest ``loaded_at``) wins; ``versions`` counts distinct deliveries."""
    return latest_per_key(reports, "line_id", "loaded_at", versions_as="versions")


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique 64-bit id without a shuffle (partition index in the upper bits)."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def hash_bucket(col, buckets: int) -> Column:
    """A portable bucket of a value: the first 8 hex digits of the MD5 of its decimal
    text, read as an unsigned number, modulo ``buckets``. Every engine and every run
    gives the same bucket."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(F.md5(c.cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % F.lit(buckets)).cast("int")


def split_flag(col, test_buckets: Sequence[int] = (8, 9), buckets: int = 10) -> Column:
    """True for rows whose hash bucket of ``col`` is a test bucket (20% by default)."""
    return hash_bucket(col, buckets).isin(list(test_buckets))


def hash_sample(df: DataFrame, col: str, fraction: float) -> DataFrame:
    """A reproducible sample: rows whose bucket (of 100) of ``col`` is below
    ``fraction * 100``; all rows sharing a value are kept or dropped together."""
    cut = int(round(fraction * 100))
    return df.where(hash_bucket(col, 100) < cut)
