"""Toxicity scores from a gap-tolerant string kernel.

The kernel counts the sequences of four letters that two words have in the same order, each
skipped letter weakening a sequence, so ``idxiot`` and ``i.d.i.o.t`` stay close to ``idiot``.
Both ends of a word count as letters. A linear support vector machine is trained on
Nyström features: kernel values between a word and a few hundred landmark words. As both the
features and the machine are linear in the sequences, the trained model folds into one
weight per sequence, and a text is scored by looking up its sequences, whatever the number
of landmarks.

Only whole texts are labelled. Words that the texts marked as toxic hold far more often than
others are the positive examples; the machine's worst mistakes on words of clean texts
come back as negative ones. A text is as toxic as its worst word.

Words are compared without case, digits and punctuation; single letters in a row form one
word. Null and empty texts score like texts without any suspicious word.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.llm.stored import stored

log = logging.getLogger("textlake")

SPACES = b" \t\n\x0b\f\r"
GAP_WEIGHT = 0.7
# Places of a sequence's later letters after its first one: at most one letter skipped, or
# one between each two.
STEPS = [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (2, 4, 6)]
SEQUENCES = 32**4
NO_WORD = -5.0
IGNORED = 255
BLOCK_BYTES = 4_000_000
# Toxic texts that must hold a word before it can count as toxic, where there are plenty.
ENOUGH_TEXTS = 6


def _letter_codes() -> np.ndarray:
    """Code of each UTF-8 byte: 0 ends a word, 1 to 31 are letters, the rest is skipped."""
    codes = np.full(256, IGNORED, np.uint8)
    codes[list(SPACES)] = 0
    for i in range(26):
        codes[[ord("a") + i, ord("A") + i]] = i + 1
    for b in range(0x80, 0xC0):  # last byte of a letter; the upper case differs by 32
        codes[b] = 27 + (b & 31) % 5
    return codes


CODES = _letter_codes()


def letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of UTF-8 ``data``, each word closed by a 0, and the byte each came from."""
    codes = CODES[data]
    at = np.flatnonzero(codes != IGNORED)
    codes = codes[at]
    ends = np.flatnonzero(codes == 0)
    single = np.diff(ends) == 2  # the word after this end is one letter long
    joined = ends[1:-1][single[:-1] & single[1:]]
    keep = np.ones(len(codes), bool)
    keep[joined] = False
    return codes[keep], at[keep]


def sequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: where a sequence starts (one place after it, so that the 0 before
    a word belongs to the word), the sequences, their weight."""
    wide = np.concatenate([[0], codes]).astype(np.int32)
    ends = np.flatnonzero(wide == 0)
    left = np.repeat(ends[1:], np.diff(ends)) - np.arange(ends[-1])
    for a, b, c in STEPS:
        start = np.flatnonzero(left >= c)
        found = wide[start] << 15 | wide[start + a] << 10 | wide[start + b] << 5 | wide[start + c]
        yield start, found, GAP_WEIGHT ** (c - 3)


def words_as_bytes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(f"{w} " for w in words).encode(), np.uint8)


def kernel_features(words: list[str], columns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sequence counts of each word, scaled to unit length, so that products are the kernel;
    and the sequences counted. Given ``columns``, only those are returned."""
    codes, _ = letters(words_as_bytes(words))
    word = np.cumsum(codes == 0) - (codes == 0)
    found = [(word[start], seq, np.full(len(seq), weight)) for start, seq, weight in sequences(codes)]
    row, seq, weight = map(np.concatenate, zip(*found))
    cell, inverse = np.unique(row * SEQUENCES + seq, return_inverse=True)
    value = np.bincount(inverse, weight, len(cell))
    row, seq = cell // SEQUENCES, cell % SEQUENCES
    length = np.sqrt(np.bincount(row, value**2, len(words)))
    columns = np.unique(seq) if columns is None else columns
    place = np.minimum(np.searchsorted(columns, seq), len(columns) - 1)
    known = columns[place] == seq
    out = np.zeros((len(words), len(columns)), np.float32)
    out[row[known], place[known]] = (value / length[row])[known]
    return out, columns


@dataclass
class ToxicityModel:
    """Weight of each sequence, and the line that turns a text's worst word into log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def worst_words(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Highest word score in each text; ``data`` holds the texts, each closed by a space
        whose place is in ``ends``."""
        codes, at = letters(data)
        score = np.zeros(len(codes), np.float32)
        for start, found, weight in sequences(codes):
            score[start] += self.weights[found] * np.float32(weight)
        stops = np.flatnonzero(codes == 0)
        totals = np.add.reduceat(score, np.concatenate([[0], stops[:-1] + 1])) if len(stops) else score
        worst = np.full(len(ends), NO_WORD)
        np.maximum.at(worst, np.searchsorted(ends, at[stops]), totals)
        return worst

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        worst = [self.worst_words(*block) for block in _blocks(texts)]
        odds = self.slope * np.concatenate([*worst, np.empty(0)]) + self.offset
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _blocks(texts: pa.Array):
    """Texts joined by spaces, about ``BLOCK_BYTES`` at a time, and where each one ends."""
    data, ends, size = [], [], 0
    for text in texts:
        data.append((text.as_py() or "").encode())
        size += len(data[-1]) + 1
        ends.append(size - 1)
        if size > BLOCK_BYTES:
            yield np.frombuffer(b" ".join(data) + b" ", np.uint8), np.array(ends)
            data, ends, size = [], [], 0
    if data:
        yield np.frombuffer(b" ".join(data) + b" ", np.uint8), np.array(ends)


def train_word_machine(toxic: list[str], clean: list[str], landmarks: int = 512, rounds: int = 5) -> ToxicityModel:
    """Fit the machine on example words; ``clean`` may be long, its hardest words are used."""
    rng = np.random.default_rng(7)
    hard = list(rng.permutation(clean)[: 4 * len(toxic) + 200])
    model = ToxicityModel(np.zeros(SEQUENCES, np.float32))
    data = words_as_bytes(clean)
    ends = np.flatnonzero(data == 32)
    for _ in range(rounds):
        words = toxic + hard
        y = np.r_[np.ones(len(toxic)), -np.ones(len(hard))]
        marks, columns = kernel_features(toxic[: landmarks // 2] + hard[-landmarks // 2 :])
        values, vectors = np.linalg.eigh(marks @ marks.T)
        used = values > 1e-4
        root = vectors[:, used] / np.sqrt(values[used])
        x = np.c_[kernel_features(words, columns)[0] @ marks.T @ root, np.ones(len(words))]
        cost = np.where(y > 0, len(y) / (2 * len(toxic)), len(y) / (2 * len(hard)))
        w = np.zeros(x.shape[1])
        for _ in range(25):  # squared hinge loss: least squares over the examples within the margin
            short = y * (x @ w) < 1
            near = x[short] * cost[short, None]
            w = 0.3 * w + 0.7 * np.linalg.solve(near.T @ x[short] + 0.02 * np.eye(len(w)), near.T @ y[short])
        model.weights[:] = 0
        model.weights[columns] = (root @ w[:-1]) @ marks
        worst = model.worst_words(data, ends)
        hard = list(dict.fromkeys([*hard, *(clean[i] for i in np.argsort(-worst)[: 2 * len(toxic) + 100])]))
    return model


def _fit_line(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a balanced logistic regression on one value."""
    mean, spread = worst.mean(), worst.std() or 1.0
    x = np.c_[(worst - mean) / spread, np.ones(len(worst))]
    cost = np.where(toxic > 0, 0.5 / max(toxic.sum(), 1), 0.5 / max((1 - toxic).sum(), 1))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (cost * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        w -= np.linalg.solve(bend, x.T @ (cost * (p - toxic)) + 1e-4 * w)
    return w[0] / spread, w[1] - w[0] * mean / spread


def least_texts(toxic: int) -> int:
    """How many of ``toxic`` different toxic texts must hold a word before it can count as
    toxic. The more texts there are, the more words several of them share by chance."""
    return min(ENOUGH_TEXTS, max(3, (toxic - 1).bit_length()))


def train_toxicity(labelled: DataFrame, max_words: int = 50_000, max_texts: int = 5_000) -> ToxicityModel:
    """Learn from columns ``text`` and ``toxic`` (0 or 1).

    The driver gets at most ``max_words`` words with their counts, and one number for each
    of at most ``max_texts`` texts. Where no word tells toxic texts from clean ones, the
    model calls nothing toxic, and a warning is logged.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)")
    different = F.count_distinct(F.when(F.col("toxic") == 1, F.xxhash64("text")))
    total = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic")), different).first()
    none = ToxicityModel(np.zeros(SEQUENCES, np.float32), 0.0, -1.0)
    if not total[0] or not total[1]:
        return none
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}\d]+"))).alias("word")
    held = labelled.select(F.xxhash64("text").alias("copy"), "toxic", word).where("length(word) between 3 and 40").distinct()
    counts = held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = counts.withColumn("lift", (F.col("toxic") / total[0]) / ((F.col("clean") + 1) / total[1]))
    counts = stored(counts, "toxicity-words")
    # Copies of one toxic text share all their rare words. So each text has one vote, split
    # among its candidate words in favour of those that many toxic texts hold.
    least = least_texts(total[2])
    # A word in few toxic texts may be there by chance if clean texts hold it too.
    sure = F.lit(least == ENOUGH_TEXTS) | (F.col("clean") == 0) | (F.col("lift") > 8)
    candidates = counts.where((F.col("toxic") >= least) & (F.col("lift") > 4) & sure).orderBy(F.desc("toxic"), "word").limit(max_words)
    candidates = candidates.select("word", (F.col("toxic") * F.col("toxic")).alias("weight"))
    votes = held.where("toxic = 1").join(F.broadcast(candidates), "word").groupBy("copy")
    votes = votes.agg(F.collect_list(F.struct("word", "weight")).alias("words"), F.sum("weight").alias("all"))
    votes = votes.select("all", F.inline("words")).groupBy("word").agg(F.sum(F.col("weight") / F.col("all")).alias("votes"))
    telling = [r.word for r in votes.where(F.col("votes") >= max(0.6, 0.0015 * total[0])).orderBy(F.desc("votes"), "word").limit(400).collect()]
    plain = [r.word for r in counts.where("clean >= 1 and lift < 3").orderBy(F.xxhash64("word"), "word").limit(max_words).collect()]
    if not telling or not plain:
        log.warning("no toxicity model: no word tells the %d toxic texts from the %d clean ones", total[0], total[1])
        return none
    model = train_word_machine(telling, plain)
    if least < ENOUGH_TEXTS:
        # Few labels leave many insults unknown. Toxic texts with only such words look clean
        # and would draw the line down among clean texts.
        known = held.where((F.col("toxic") == 1) & F.col("word").isin(telling)).select("copy").distinct()
        labelled = labelled.where((F.col("toxic") == 0) | F.xxhash64("text").isin([r.copy for r in known.collect()]))
    worst = labelled.select("toxic", F.xxhash64("text").alias("order"), text_scorer(lambda: model, raw=True)("text").alias("worst"))
    worst = worst.orderBy("order").limit(max_texts).select("toxic", "worst")
    toxic, values = np.array(worst.collect(), float).T
    model.slope, model.offset = _fit_line(values, toxic)
    return model


def text_scorer(model: Callable[[], ToxicityModel], raw: bool = False):
    """A column function that scores texts; ``raw`` gives the worst word's value instead."""

    def score(texts: pa.Array) -> pa.Array:
        if raw:
            return pa.array(np.concatenate([model().worst_words(*b) for b in _blocks(texts)] + [np.empty(0)]))
        return pa.array(model().score(texts))

    return F.arrow_udf(score, T.DoubleType())


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``df`` with the probability that each text is toxic in column ``output``."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    return df.withColumn(output, text_scorer(lambda: shared.value)(df[text]))


def _held_out(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_on_labels(documents: DataFrame, folder: str, max_labelled: int = 8_000) -> ToxicityModel:
    """Learn from at most ``max_labelled`` documents of the ``labels`` table, half of each
    label where there are enough, without the fifth held out for tests."""
    labels = documents.sparkSession.read.parquet(f"{folder}/labels.parquet")
    labels = labels.where(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    pick = lambda label: labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
    picked = F.broadcast(pick(0).union(pick(1)))
    return train_toxicity(documents.select("doc_id", "text").join(picked, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, train_on_labels(documents, folder), output="score")
    verdict = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", verdict)
