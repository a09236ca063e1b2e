"""Delimited text in and out.

Columns are found by the file's header, whatever their order; the types come from a declared
schema (no inference pass). Rows that do not fit it are kept apart in a corrupt-record
column, counted and returned separately, never dropped in silence. Writing produces a folder
of part files with a header line. It is written beside the target and takes its place as the
last step, so a stop at any point leaves the old output or the new one, whole.

Text keeps its edge spaces, and the empty text stays distinct from null (the empty text is
written as ``""``, null as ``\\N``; an empty field without quotes is read as null too), so a folder reads back to the same values.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.session import beside, replace_folder, standing_folder

log = logging.getLogger("textlake")

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
CORRUPT = "_corrupt_record"
NULL_MARKER = "\\N"


@dataclass
class DelimitedRead:
    """Rows that parsed, and rows that did not (raw text kept)."""

    rows: DataFrame
    rejected: DataFrame

    def rejected_count(self) -> int:
        return self.rejected.count()


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "timestampFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Null is written as the conventional \N marker, so an empty text (written as
        # "") reads back as the empty text rather than as null.
        "nullValue": NULL_MARKER,
    }


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", multiline: bool = True
) -> DelimitedRead:
    """Read the columns of ``schema`` from delimited files, by the names in their header.

    Other columns are ignored; a missing one raises ``ValueError``. All files of ``path``
    must share one header, else the read fails. ``multiline`` allows quoted values that hold
    line breaks; each file is then parsed by one task, so deliveries should come as many
    files rather than one huge one.
    """
    reader = spark.read.options(**_options(sep)).option("recursiveFileLookup", "true").option("multiLine", multiline)
    header = reader.csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(header) or 'none'}")
    fields = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header]
    reader = reader.schema(T.StructType([*fields, T.StructField(CORRUPT, T.StringType())])).option("enforceSchema", "false")
    raw = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    # One parse serves both sides; only the columns asked for are kept.
    parsed = raw.select(*schema.names, CORRUPT).persist(StorageLevel.DISK_ONLY)
    good = parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    return DelimitedRead(good, parsed.where(F.col(CORRUPT).isNotNull()).select(CORRUPT))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False) -> None:
    """Write ``df`` as delimited text with a header, replacing the folder ``path``. The one that
    stood there stays in a hidden folder beside it (see ``replace_folder``).

    ``single_file`` gathers the output into one part file: the rows are computed in parallel, and
    one final task only writes them. By default every partition writes its own file in parallel.
    """
    if single_file:
        df = df.repartition(1)
    new = f"{beside(path)}.new-{uuid.uuid4().hex}"
    df.write.options(**_options(sep)).csv(new)
    replace_folder(df.sparkSession, new, path)


def read_written(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read back a folder written by ``write_delimited`` with the same settings."""
    read = read_delimited(spark, standing_folder(spark, path), schema, sep=sep)
    n = read.rejected_count()
    if n:
        log.warning("%s rows of %s did not parse", n, path)
    return read.rows
