"""Text features: tokens, term counts, hashed term frequencies, IDF and cosine scores.

Hashing uses ``pyspark.ml.feature.HashingTF`` (32-bit MurmurHash3, seed 42, over the
UTF-8 bytes of a token; bucket = non-negative remainder). IDF is
``ln((N + 1) / (df + 1))`` as in ``pyspark.ml.feature.IDF``. Fitting an IDF is one
aggregation pass that returns ``num_features`` document frequencies to the driver, so
the model size is fixed by the bucket count, not by the data.

The similarity of two texts of the same row is computed on that row: both vectors are
built side by side and multiplied, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, IDFModel, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIMILARITY_FEATURES = 20


def tokens(col) -> Column:
    """Lower-case, then cut at every single whitespace character.

    Empty pieces from adjacent or leading whitespace are kept, empty pieces at the end
    are dropped, whitespace-only text gives no tokens and the empty text one empty
    token (the behaviour of ``pyspark.ml.feature.Tokenizer``).
    """
    c = F.col(col) if isinstance(col, str) else col
    low = F.lower(c)
    cut = F.split(F.regexp_replace(low, r"\s+\z", ""), r"\s")
    return F.when(low.rlike(r"^\s+\z"), F.array().cast("array<string>")).otherwise(cut)


def term_counts(df: DataFrame, tokens_col: str, top: int | None = None) -> DataFrame:
    """Vocabulary statistics: per term, ``total`` occurrences and ``docs`` rows holding it.

    Each row contributes one record per distinct term with its count in that row, so the
    shuffle is by term with map-side combining. With ``top`` set, only the ``top`` terms
    by (total desc, term asc) are kept and ``rank`` (from 0) is added; that cut is a
    bounded top-k, like the vocabulary a count vectoriser keeps.
    """
    per_row = df.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("term"), F.col(tokens_col).alias("_t"))
    per_row = per_row.select(
        "term", (F.size("_t") - F.size(F.array_remove("_t", F.col("term")))).alias("n")
    )
    stats = per_row.groupBy("term").agg(F.sum("n").cast("long").alias("total"), F.count(F.lit(1)).alias("docs"))
    if top is None:
        return stats
    best = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(top)
    from pyspark.sql import Window

    order = Window.orderBy(F.col("total").desc(), F.col("term").asc())
    return best.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))


def hashed_counts(df: DataFrame, tokens_col: str, out: str, num_features: int = SIMILARITY_FEATURES) -> DataFrame:
    """Add ``out``: a sparse vector of token counts in ``num_features`` hashed buckets."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)


def fit_idf(df: DataFrame, counts_col: str) -> IDFModel:
    """Fit IDF over the rows of ``df``."""
    return IDF(inputCol=counts_col, outputCol=counts_col + "_idf").fit(df)


def idf_array(model: IDFModel) -> list[float]:
    return [float(x) for x in model.idf.toArray()]


def weighted_counts(counts: Column, idf: Sequence[float]) -> Column:
    """Each bucket's count times its weight, as ``array<double>``."""
    weights = F.lit([float(x) for x in idf]).cast("array<double>")
    return F.zip_with(counts, weights, lambda c, w: c * w)


def unit_tfidf(counts: Column, idf: Sequence[float]) -> Column:
    """counts * idf scaled to unit length, as ``array<double>``; a zero vector stays zero.

    ``idf`` is a short literal array (one weight per bucket) taken from a fitted model.
    """
    weighted = weighted_counts(counts, idf)
    norm = F.sqrt(F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(weighted, lambda x: x / norm)).otherwise(weighted)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long ``array<double>`` columns."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equally long ``array<double>`` columns; 0 where either is all zeros.

    The dot product is divided by both lengths once, instead of scaling every element.
    """
    lengths = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(lengths > 0, dot(a, b) / lengths).otherwise(F.when(lengths.isNotNull(), F.lit(0.0)))


def counts_array(df: DataFrame, tokens_col: str, out: str, num_features: int = SIMILARITY_FEATURES) -> DataFrame:
    """Add ``out``: dense ``array<double>`` of hashed token counts."""
    tmp = out + "_vec"
    return hashed_counts(df, tokens_col, tmp, num_features).withColumn(out, vector_to_array(F.col(tmp))).drop(tmp)


def column_similarity(
    df: DataFrame,
    left: str,
    right: str,
    out: str = "similarity",
    num_features: int = SIMILARITY_FEATURES,
    shared_idf: bool = False,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Cosine of the TF-IDF vectors of two text columns of the same row.

    By default each column has its own IDF, fitted over the rows of ``fit_on`` (``df``
    when not given), so identical texts need not score 1. With ``shared_idf`` one IDF is
    fitted over both columns together (2N documents), and equal non-blank texts score 1.
    The score is clamped to [0, 1] against rounding.
    """
    fit_on = df if fit_on is None else fit_on
    idf_left, idf_right = fit_pair_idf(fit_on, left, right, num_features, shared_idf)
    return score_pair(df, left, right, idf_left, idf_right, out, num_features)


def fit_pair_idf(
    df: DataFrame, left: str, right: str, num_features: int = SIMILARITY_FEATURES, shared_idf: bool = False
) -> tuple[list[float], list[float]]:
    """Fit the IDF weights of two text columns (separately, or shared over both).

    Both columns' document frequencies come from one aggregation pass: per bucket, the
    rows whose text has a token in it. Each row adds ``2 * num_features + 1`` flags,
    summed per position with map-side combining, so only that many numbers reach the
    driver. ``idf = ln((N + 1) / (df + 1))`` as ``pyspark.ml.feature.IDF`` defines it;
    with ``shared_idf`` the two columns count as ``2N`` documents.
    """
    both = df.select(tokens(left).alias("_lt"), tokens(right).alias("_rt"))
    counted = counts_array(counts_array(both, "_lt", "_lc", num_features), "_rt", "_rc", num_features)
    # Position 0 counts rows; 1..n flag the left column's buckets, n+1..2n the right's.
    flags = F.concat(
        F.array(F.lit(1)),
        F.transform("_lc", lambda x: (x > 0).cast("int")),
        F.transform("_rc", lambda x: (x > 0).cast("int")),
    )
    exploded = counted.select(F.posexplode(flags).alias("_pos", "_flag"))
    sums = {r[0]: int(r[1]) for r in exploded.groupBy("_pos").agg(F.sum("_flag")).collect()}
    n = sums.get(0, 0)
    dl = [sums.get(i, 0) for i in range(1, num_features + 1)]
    dr = [sums.get(i, 0) for i in range(num_features + 1, 2 * num_features + 1)]
    if shared_idf:
        weights = [math.log((2 * n + 1.0) / (a + b + 1.0)) for a, b in zip(dl, dr)]
        return weights, weights
    return [math.log((n + 1.0) / (d + 1.0)) for d in dl], [math.log((n + 1.0) / (d + 1.0)) for d in dr]


def score_pair(
    df: DataFrame,
    left: str,
    right: str,
    idf_left: Sequence[float],
    idf_right: Sequence[float],
    out: str = "similarity",
    num_features: int = SIMILARITY_FEATURES,
) -> DataFrame:
    """Add ``out``: cosine of the two columns' unit TF-IDF vectors under given weights."""
    scored = df.withColumn("_lt", tokens(left)).withColumn("_rt", tokens(right))
    scored = counts_array(scored, "_lt", "_lc", num_features)
    scored = counts_array(scored, "_rt", "_rc", num_features)
    scored = scored.withColumn("_lv", weighted_counts(F.col("_lc"), idf_left)).withColumn(
        "_rv", weighted_counts(F.col("_rc"), idf_right)
    )
    sim = F.least(F.greatest(cosine(F.col("_lv"), F.col("_rv")), F.lit(0.0)), F.lit(1.0))
    return scored.withColumn(out, sim).drop("_lt", "_rt", "_lc", "_rc", "_lv", "_rv")


def l2_normalize(df: DataFrame, vector_col: str, out: str) -> DataFrame:
    """Scale an ML vector column to unit length (a zero vector stays zero)."""
    return Normalizer(inputCol=vector_col, outputCol=out, p=2.0).transform(df)


def fit_tfidf(df: DataFrame, column: str, out: str = "tfidf", num_features: int = SIMILARITY_FEATURES) -> PipelineModel:
    """Fit tokens -> hashed counts -> IDF -> unit length on one text column.

    The fitted model adds ``out`` (a unit-length sparse vector) to any frame that has
    ``column``. Fitting is one pass that returns ``num_features`` document frequencies.
    """
    tokenizer = SQLTransformer(statement=f"SELECT *, {_tokens_sql(column)} AS _tok FROM __THIS__")
    stages = [
        tokenizer,
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_w"),
        Normalizer(inputCol="_w", outputCol=out, p=2.0),
        SQLTransformer(statement="SELECT * EXCEPT (_tok, _tf, _w) FROM __THIS__"),
    ]
    return Pipeline(stages=stages).fit(df)


def _tokens_sql(column: str) -> str:
    """``tokens`` written as SQL, for pipeline stages that take a statement."""
    c = f"lower(`{column}`)"
    return (
        f"CASE WHEN {c} RLIKE '^\\\\s+\\\\z' THEN CAST(array() AS array<string>) "
        f"ELSE split(regexp_replace({c}, '\\\\s+\\\\z', ''), '\\\\s') END"
    )


def align_features(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Pair the rows of two feature tables that share ``key`` (inner equi-join).

    Needed only when two columns' vectors were computed in separate tables;
    ``column_similarity`` builds both on the same row and needs no join.
    """
    return left.join(right, key, "inner")


def attach_scores(scores: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Put scores computed in a separate table back on their rows (inner equi-join)."""
    return scores.join(rows, key, "inner")
