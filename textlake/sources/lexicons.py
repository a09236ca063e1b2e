"""Lookup lists: contractions and slang.

Lists are read as tables (parquet, or delimited text with a header), de-duplicated with
the earliest entry winning, and returned either as a DataFrame or, after a size check,
as a Python mapping to embed in text expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from textlake.functions.lexicon import collect_lookup, first_entry_per_key
from textlake.sources.delimited import read_delimited
from textlake.sources.tables import contractions, slang_terms


def contraction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Contraction -> expansion, the earliest entry per contraction."""
    return first_entry_per_key(contractions(spark, folder), "original", "replacement")


def slang_table(spark: SparkSession, folder: str) -> DataFrame:
    """Slang token -> meaning, the earliest entry per token; empty tokens ignored."""
    return first_entry_per_key(slang_terms(spark, folder), "slang", "meaning")


def load_contraction_map(spark: SparkSession, folder: str) -> dict[str, str]:
    return collect_lookup(contraction_table(spark, folder), "original", "replacement")


def load_slang_map(spark: SparkSession, folder: str) -> dict[str, str]:
    return collect_lookup(slang_table(spark, folder), "slang", "meaning")


def read_delimited_lexicon(
    spark: SparkSession, path: str, sep: str, key: str, value: str
) -> DataFrame:
    """Read the columns ``key`` and ``value`` of a lookup file by the names in its header (e.g.
    ``original,replace`` or a backtick-separated ``Slang`Meaning``) and keep the first entry
    per key, in the order of the file. Quoted values may hold separators and line breaks.
    """
    schema = StructType([StructField(name, StringType()) for name in (key, value)])
    numbered = read_delimited(spark, path, schema, sep=sep).rows.withColumn("entry_no", F.monotonically_increasing_id())
    return first_entry_per_key(numbered, key, value)
