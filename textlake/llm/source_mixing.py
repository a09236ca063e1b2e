"""Mix documents to target shares of domains they belong to only in part.

1. A word-bucket classifier learned from labelled rows gives each document a probability
   for every domain. Its table of log-likelihoods is a few thousand numbers.
2. Document rates ``x >= 0`` are fitted by projected gradient so that the expected tokens
   of each domain, ``sum(tokens * x * probability)``, match the target shares of all tokens.
   Each step aggregates the documents into one residual per domain; a document's rate
   follows from those residuals, so no step writes or shuffles documents.

All work on documents is done by built-in functions. Null and empty texts have no tokens:
they take the labelled shares as probabilities and do not affect the fit. Targets of domains
without labelled rows can't be met; they are left out and the others scaled up to one. Without
any, every document has a rate of one.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.columns import all_columns, unused_name
from textlake.llm.stored import stored, temporary_tables

log = logging.getLogger("textlake")

SPACES = " \t\n\x0b\f\r"
BUCKETS = 2048
# Words of one text depend on each other; together they count as at most this many.
EVIDENCE_WORDS = 25
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
# No document is read more often than this to fill its language's share.
MAX_RATE = 20.0


def word_buckets(text: Column) -> Column:
    """Each word's bucket, from 0 to ``BUCKETS - 1``."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w).bitwiseAND(BUCKETS - 1).cast("int"))


def fit_domains(labelled: DataFrame) -> tuple[dict[str, float], dict[str, list[float]]]:
    """Share and bucket log-likelihoods of each domain, from columns ``text`` and ``domain``."""
    labelled = labelled.select("text", "domain").where("domain is not null and text is not null")
    counts: dict[str, list[float]] = {}
    rows: dict[str, int] = {}
    exploded = labelled.select("domain", F.explode(F.concat(F.array(F.lit(-1)), word_buckets(F.col("text")))).alias("bucket"))
    for domain, bucket, n in exploded.groupBy("domain", "bucket").count().collect():
        if bucket < 0:  # every row has one of these
            rows[domain] = n
        else:
            counts.setdefault(domain, [0.5] * BUCKETS)[bucket] += n
    shares = {d: n / sum(rows.values()) for d, n in sorted(rows.items())}
    logs = {}
    for d in shares:
        c = counts.get(d, [1.0] * BUCKETS)
        logs[d] = [math.log(n / sum(c)) for n in c] if sum(c) else c
    return shares, logs


def _numbers(values: list[float]) -> Column:
    """A constant array; one literal, however long."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def domain_posteriors(text: Column, shares: dict[str, float], logs: dict[str, list[float]]) -> Column:
    """A struct of ``n_tokens`` and ``p``, the array of domain probabilities of ``text``."""

    def scores(buckets: Column) -> Column:
        n = F.size(buckets)
        weight = F.least(n, F.lit(EVIDENCE_WORDS)) / F.greatest(n, F.lit(1))
        likelihood = lambda d: F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(_numbers(logs[d]), b))
        return F.struct(n.cast("long").alias("n"), F.array(*[math.log(shares[d]) + weight * likelihood(d) for d in shares]).alias("s"))

    def softmax(scored: Column) -> Column:
        raised = F.transform(scored["s"], lambda s: F.exp(s - F.array_max(scored["s"])))
        total = F.aggregate(raised, F.lit(0.0), lambda a, b: a + b)
        return F.struct(scored["n"].alias("n_tokens"), F.transform(raised, lambda e: e / total).alias("p"))

    scored = F.transform(F.array(word_buckets(text)), scores)
    return F.transform(scored, softmax)[0]


def fit_rates(
    weighted: DataFrame, targets: list[float], tolerance: float = 1e-4, least_gain: float = 1e-3, max_rate: float | None = None
) -> Column:
    """The rate of each row of ``weighted`` (``n_tokens`` and ``p``), as an expression.

    Minimises the squared distance between expected and target tokens of each domain,
    starting from a rate of one, until every domain is within ``tolerance`` of all tokens.
    Targets that can't be met end the fit once a step lowers the distance by less than its
    ``least_gain``; the distance left is logged. So it is where ``max_rate`` keeps a few
    documents from filling a large share.
    """
    k = range(len(targets))
    p = [F.get("p", F.lit(d)) for d in k]
    products = [F.sum(F.col("n_tokens") * p[a] * p[b]) for a in k for b in k]
    total, *flat = weighted.agg(F.sum("n_tokens"), *products).first()
    if not total:
        return F.lit(1.0)
    gram = [flat[len(targets) * d : len(targets) * (d + 1)] for d in k]
    scale = [max(gram[d][d], 1e-9 * total) for d in k]
    # No eigenvalue of the scaled product exceeds its largest row sum.
    step = 1 / max(sum(gram[a][b] / math.sqrt(scale[a] * scale[b]) for b in k) for a in k)
    moves: list[list[float]] = []
    momentum: list[float] = []

    def reached() -> Column:
        """The rate ``x`` after all moves, and the point ``ahead`` that the next one starts from."""
        start = F.struct(F.lit(1.0).alias("x"), F.lit(1.0).alias("ahead"))
        if not moves:
            return start
        taken = F.transform(
            F.sequence(F.lit(0), F.lit(len(moves) - 1)),
            lambda i: F.struct(
                sum((p[d] * F.get(_numbers([m[d] for m in moves]), i) for d in k), F.lit(0.0)).alias("by"),
                F.get(_numbers(momentum), i).alias("momentum"),
            ),
        )

        def follow(at: Column, move: Column) -> Column:
            x = F.greatest(F.lit(0.0), at["ahead"] - move["by"])
            if max_rate is not None:
                x = F.least(x, F.lit(float(max_rate)))
            return F.struct(x.alias("x"), (x + move["momentum"] * (x - at["x"])).alias("ahead"))

        return F.aggregate(taken, start, follow)

    before, run = math.inf, 0
    while True:
        at = weighted.select("n_tokens", "p", reached().alias("at"))
        sums = at.agg(*[F.sum(F.col("n_tokens") * F.col(f"at.{point}") * p[d]) for point in ("x", "ahead") for d in k]).first()
        off, ahead = ([sums[start + d] - targets[d] * total for d in k] for start in (0, len(targets)))
        if max(map(abs, off)) <= tolerance * total:
            break
        distance = sum(off[d] ** 2 / scale[d] for d in k)
        if distance <= before * (1 - least_gain):
            run += 1
        elif run:  # the momentum led astray: go on from the rate itself
            run, ahead, momentum[-1] = 0, off, 0.0
        else:
            log.warning("mixing: after %d steps a domain is still off its target by %.2g of all tokens", len(moves), max(map(abs, off)) / total)
            break
        before = distance
        moves.append([step * ahead[d] / scale[d] for d in k])
        momentum.append(run / (run + 3))
    return reached()["x"]


@dataclass(frozen=True)
class Mixture:
    """Fitted rates. ``weighted`` holds each document's ``key`` and what ``belongs`` gives for its
    text; ``rate`` follows from these columns."""

    domains: list[str]
    belongs: Column
    weighted: DataFrame
    rate: Column


def fit_mixture(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", max_rate: float | None = None) -> Mixture:
    """Learn the domains from ``labelled`` and fit rates of ``documents`` to ``targets``."""
    shares, logs = fit_domains(labelled.where(F.col("domain").isin(list(targets))))
    if shares:
        belongs = domain_posteriors(F.col("text"), shares, logs)
    else:
        log.warning("mixing: no labelled row belongs to a target domain; every document has a rate of one")
        belongs = F.struct(F.size(word_buckets(F.col("text"))).cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("p"))
    weighted = stored(documents.select(documents[key].alias("key"), belongs.alias("b")).select("key", "b.*"), "source-mixing")
    total = sum(targets[d] for d in shares)
    rate = fit_rates(weighted, [targets[d] / total for d in shares], max_rate=max_rate) if total else F.lit(1.0)
    return Mixture(list(shares), belongs, weighted, rate)


def _copies(rate: Column, key: Column) -> Column:
    """``rate`` rounded up or down by a hash of the key, so that totals hold."""
    return F.floor(rate + F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003)


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", max_rate: float | None = None) -> DataFrame:
    """One row per document: its key, ``n_tokens``, ``domains`` (probability by name),
    ``rate`` (how often it should be read) and ``copies``, the rate as a whole number."""
    mixture = fit_mixture(documents, labelled, targets, key, max_rate)
    domains = F.array(*map(F.lit, mixture.domains)).cast("array<string>")
    return mixture.weighted.withColumn("rate", mixture.rate).select(
        F.col("key").alias(key), "n_tokens", F.map_from_arrays(domains, "p").alias("domains"), "rate", _copies(F.col("rate"), F.col("key")).alias("copies")
    )


def rate_documents(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], key: str = "doc_id", max_rate: float | None = None) -> DataFrame:
    """``documents`` with columns ``rate`` and ``copies``, as in ``mix_documents``; underscores are
    added to names that they have already.

    Each text's probabilities are computed again, which is cheaper than moving all texts to
    join them with their rates.
    """
    with temporary_tables(documents.sparkSession):
        mixture = fit_mixture(documents, labelled, targets, key, max_rate)
    belongs = unused_name(documents, "belongs")
    rated = documents.withColumn(belongs, mixture.belongs)
    # The rate reads n_tokens and p, so columns of these names stay apart.
    rows = rated.select(F.struct(*all_columns(documents)).alias("row"), f"{belongs}.*").withColumn("rate", mixture.rate)
    names = {name: unused_name(documents, name) for name in ("rate", "copies")}
    return rows.select("row.*", F.col("rate").alias(names["rate"]), _copies(F.col("rate"), F.col("row")[key]).alias(names["copies"]))


def _languages(documents: DataFrame, folder: str, max_labelled: int) -> DataFrame:
    """Texts and languages of documents that the ``labels`` table rates as good; at most
    ``max_labelled`` of them, picked by a hash of the key, so that finding their texts needs
    no shuffle."""
    good = documents.sparkSession.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    picked = F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return documents.join(picked, "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def mix_languages(documents: DataFrame, folder: str, max_labelled: int = 5_000, max_rate: float = MAX_RATE) -> DataFrame:
    """``documents`` with the ``rate`` at which to read each so that languages reach fixed shares."""
    return rate_documents(documents, _languages(documents, folder, max_labelled), LANGUAGE_SHARES, max_rate=max_rate)


def document_rates(spark: SparkSession, folder: str, max_labelled: int = 5_000) -> DataFrame:
    """Reading rate of every document that brings all languages to their target shares."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_documents(documents, _languages(documents, folder, max_labelled), LANGUAGE_SHARES, max_rate=MAX_RATE)
