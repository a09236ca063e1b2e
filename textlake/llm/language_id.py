"""Tell the language of a text by naive Bayes over its character n-grams.

Training counts the n-grams of one to three letters of every labelled text, hashed into a
fixed number of buckets, per language. The logarithms of their shares form one matrix of
buckets by languages, which goes to all tasks. A task turns its texts into a sparse matrix
of texts by buckets and multiplies the two.

Case, digits, punctuation and the length of gaps between words don't matter. Texts without a
letter, null and empty ones among them, are ``und`` (undetermined) with a score of 0, as is
every text if nothing was there to learn from. Of languages that fit equally well, the
first in alphabetical order is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
# Added to every count, so that an unseen n-gram doesn't rule a language out.
SMOOTHING = 0.5
# Bounds the matrix to 128 MB.
MAX_LANGUAGES = 250
BLOCK_CHARACTERS = 1_000_000
UNDETERMINED = "und"


def _letter_table() -> np.ndarray:
    """The lower-case letter of each character of the first two planes; 32 for other signs."""
    signs = map(chr, range(1 << 17))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in signs], np.uint32)


LETTERS = _letter_table()


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` cut after about every ``BLOCK_CHARACTERS``."""
    block = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0)) // BLOCK_CHARACTERS
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts.slice(start, end - start)


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size a sparse matrix of ones: the bucket of the n-gram that starts at each
    letter, text by text, and where each text starts, with the end of the last one. N-grams
    that would leave their text are in bucket ``BUCKETS``. Texts without a letter have one."""
    padded = pc.binary_join_element_wise("", pc.fill_null(texts.cast(pa.string()), ""), "", " ")
    ends = np.cumsum(pc.utf8_length(padded))
    letters = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    letters = np.where(letters < len(LETTERS), LETTERS.take(letters, mode="clip"), letters)
    # One space stays before and after each word.
    gap = letters == 32
    kept = np.ones(len(letters), bool)
    kept[:-1] = ~(gap[:-1] & gap[1:])
    kept[ends - 1] = True
    starts = np.concatenate([[0], np.cumsum(kept)[ends - 1]])
    letters = np.concatenate([letters[kept], np.zeros(max(SIZES), np.uint32)])
    n = starts[-1]
    key = np.zeros(n, np.uint32)
    for size in range(1, max(SIZES) + 1):
        key = (key ^ letters[size - 1 : size - 1 + n]) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        if size in SIZES:
            buckets = (key % np.uint32(BUCKETS)).astype(np.intp)
            for beyond in range(1, size):
                buckets[np.maximum(starts[1:] - beyond, starts[:-1])] = BUCKETS
            yield buckets, starts


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: per language the logarithm of each bucket's share; ``priors``: that of the
    language's share of the texts."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        names, scores = [], []
        for block in _blocks(texts):
            fit = np.tile(self.priors[:, None], len(block))
            for buckets, starts in ngram_buckets(block):
                for i, weights in enumerate(self.weights):
                    # The n-grams of one place overlap, so together they count as one.
                    fit[i] += np.add.reduceat(weights[buckets], starts[:-1]) / len(SIZES)
            known = (np.diff(starts) > 1) & bool(self.languages)
            if not known.any():
                names += [UNDETERMINED] * len(block)
                scores.append(np.zeros(len(block)))
                continue
            best = fit.argmax(axis=0)
            names += [self.languages[i] if k else UNDETERMINED for i, k in zip(best, known)]
            scores.append(known / np.exp(fit - fit.max(axis=0)).sum(axis=0))
        return names, np.concatenate([*scores, np.empty(0)])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per language and bucket, summed over as many texts as memory allows; bucket
    ``BUCKETS`` has the number of texts."""

    def summed() -> Iterator[pa.RecordBatch]:
        for language, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(seen[used])], ["language", "bucket", "n"])
        totals.clear()

    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["language"].to_pylist()
        for block in _blocks(batch["text"]):
            own, labels = np.array(labels[: len(block)], object), labels[len(block) :]
            for language in dict.fromkeys(own):
                totals.setdefault(language, np.zeros(BUCKETS + 1, np.int64))[-1] += (own == language).sum()
            for buckets, starts in ngram_buckets(block):
                for language in dict.fromkeys(own):
                    held = buckets[np.repeat(own == language, np.diff(starts))]
                    totals[language][:-1] += np.bincount(held, minlength=BUCKETS + 1)[:-1]
            if len(totals) > MAX_LANGUAGES:
                yield from summed()
    yield from summed()


def train_language_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language.

    The driver gets one number for each language and bucket. More than ``MAX_LANGUAGES``
    different labels raise ``ValueError``: the column holds something else than languages.
    """
    labelled = labelled.select(labelled[text].alias("text"), labelled[language].cast("string").alias("language"))
    labelled = labelled.where("text is not null and language is not null")
    counts = labelled.mapInArrow(_counts, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("language").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("n"))
    found = sorted(counts.limit(MAX_LANGUAGES + 1).toArrow().to_pylist(), key=lambda row: row["language"])
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"{language} has more than {MAX_LANGUAGES} different values")
    seen = np.zeros((len(found), BUCKETS + 1))
    for i, row in enumerate(found):
        seen[i, row["buckets"]] = row["n"]
    texts = seen[:, -1].copy()
    shares = seen + SMOOTHING
    shares[:, -1] = 0
    shares /= shares.sum(axis=1, keepdims=True)
    shares[:, -1] = 1  # n-grams beyond a text's end say nothing
    return LanguageModel([row["language"] for row in found], np.log(shares), np.log(texts / max(1, texts.sum())))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """``df`` with column ``output``: the ``name`` of each text's language and its ``score``, the
    probability from 0 to 1."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["name", "score"])

    return df.withColumn(output, F.arrow_udf(predict, "name string, score double")(df[text]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a fourth of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_language_model(documents.where(~held_out))
    found = identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score")
