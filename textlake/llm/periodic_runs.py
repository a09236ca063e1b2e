"""Find and collapse stretches of text that repeat with a period, such as looped boilerplate.

A run is a stretch of words in which words one period apart are equal, at least ``MIN_WORDS``
long and at least two periods, that no neighbouring word extends.

For each period p the places 0, p, 2p, ... form a grid, and every run with that period has a
place on it at which the run can be extended to its whole length. The run agrees with itself
one period on in at least six words there, so in three on one side: places where neither
side agrees are no candidates. How far a candidate extends is exact and comes from a grammar:
the text is shortened by turns, replacing blocks of one repeated symbol and then pairs of
different symbols, until one symbol is left. Equal stretches are shortened equally but for
their edges, so two places are compared by climbing to large symbols and back.

Null and empty texts and those of fewer than ``MIN_WORDS`` words have no runs. One text is
handled in one task, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
BLOCK_WORDS = 300_000
CANDIDATES = 500_000
RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Level:
    """One string of the grammar. ``begins``: where the next level's symbols begin in it, with
    its end; ``inside``: the next level's symbol that holds each place. ``blocks``: whether
    these symbols are blocks of one symbol, else single symbols and pairs."""

    symbols: np.ndarray
    begins: np.ndarray
    inside: np.ndarray
    blocks: bool

    def aligned(self, *places: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([self.begins[self.inside[x]] == x for x in places])

    def passed(self, x: np.ndarray, y: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """Both places moved beyond the next symbol if it is the same, or beyond as much of its
        block as both have ahead."""
        ahead = 1
        if self.blocks and back:
            ahead = np.minimum(x - self.begins[self.inside[x - 1]], y - self.begins[self.inside[y - 1]])
        elif self.blocks:
            ahead = np.minimum(self.begins[self.inside[x] + 1] - x, self.begins[self.inside[y] + 1] - y)
        ahead = np.where(self.symbols[x - back] == self.symbols[y - back], ahead, 0)
        return (x - ahead, y - ahead) if back else (x + ahead, y + ahead)


def _renamed(symbols: np.ndarray, first: np.ndarray, joined: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The next level: ``symbols`` at ``first``; where ``joined``, new names for each different
    combination with ``other``."""
    out = symbols[first]
    top = int(symbols.max()) + 1
    _, names = np.unique(out[joined] * (int(other.max(initial=0)) + 1) + other[joined], return_inverse=True)
    out[joined] = top + names
    return out


class Grammar:
    """Compares stretches of ``symbols``. ``walls`` are symbols that occur once: the first, the
    last and those between texts. They are never joined with others."""

    def __init__(self, symbols: np.ndarray, walls: np.ndarray):
        self.levels: list[Level] = []
        symbols = symbols.astype(np.int64)
        turn = 0
        while (free := ~walls[1:] & ~walls[:-1]).any():
            cut = np.concatenate([[True], symbols[1:] != symbols[:-1]])
            if not cut.all():
                symbols, walls = self._add(symbols, walls, cut, blocks=True)
                continue
            turn += 1
            # Pairs never overlap: their first symbols are of one half, the second of the other.
            half = ((symbols + turn) * 0x9E3779B97F4A7C1 >> 29 + turn % 8) & 1
            pairs = max((free & (half[:-1] == left) & (half[1:] != left) for left in (0, 1)), key=np.count_nonzero)
            if pairs.any():
                symbols, walls = self._add(symbols, walls, np.concatenate([[True], ~pairs]), blocks=False)

    def _add(self, symbols: np.ndarray, walls: np.ndarray, cut: np.ndarray, blocks: bool) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(cut)
        begins = np.append(first, len(symbols))
        self.levels.append(Level(symbols, begins, np.append(np.cumsum(cut) - 1, len(first)), blocks))
        sizes = np.diff(begins)
        other = sizes if blocks else symbols[np.minimum(first + 1, len(symbols) - 1)]
        return _renamed(symbols, first, sizes > 1, other), walls[first]

    def agreement(self, i: np.ndarray, j: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols are equal from the places ``i`` and ``j`` on, or before them. A pair of
        places must be different and in the same text."""
        x, y = i.copy(), j.copy()
        height = np.full(len(i), len(self.levels))
        climbing = np.arange(len(i))
        for h, level in enumerate(self.levels):
            a, b = x[climbing], y[climbing]
            off = ~level.aligned(a, b)
            a[off], b[off] = level.passed(a[off], b[off], back)
            up = level.aligned(a, b)
            x[climbing] = np.where(up, level.inside[a], a)
            y[climbing] = np.where(up, level.inside[b], b)
            height[climbing[~up]] = h
            climbing = climbing[up]
            if not len(climbing):
                break
        # The next symbols differ now. They may still begin alike one level below.
        for h in range(height.max(initial=0) - 1, -1, -1):
            down = np.flatnonzero(height > h)
            level = self.levels[h]
            x[down], y[down] = level.passed(level.begins[x[down]], level.begins[y[down]], back)
        return np.abs(x - i)


def _candidates(words: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places on the grid of each period, with the period, where three words on one side agree
    with those one period on."""
    n = len(words)
    padded = np.concatenate([words, [-1, -2]]).astype(np.uint32)
    three = (padded[:n] * np.uint32(0x9E3779B1) + padded[1 : n + 1]) * np.uint32(0x85EBCA6B) + padded[2:]
    three ^= three >> np.uint32(15)
    before = np.concatenate([np.arange(3, dtype=np.uint32), three])
    places, periods, size = [], [], 0
    for p in range(1, longest // 2 + 1):
        found = np.flatnonzero((three[: n - p : p] == three[p::p]) | (before[: n - p : p] == before[p:n:p])) * p
        if len(found):
            found = found[text[found] == text[found + p]]
            places.append(found)
            periods.append(np.full(len(found), p))
            size += len(found)
        if size > CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if size:
        yield np.concatenate(places), np.concatenate(periods)


def _walled(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts of ``sizes`` words with a symbol of its own before each text and at the end; where
    each text begins; the text of each place."""
    begins = np.cumsum(sizes + 1) - sizes
    text = np.repeat(np.arange(len(sizes) + 1), np.append(sizes + 1, 1))
    out = np.empty(len(text), np.int64)
    wall = np.append(begins - 1, len(text) - 1)
    out[wall] = words.max(initial=0) + 1 + np.arange(len(wall))
    inside = np.ones(len(text), bool)
    inside[wall] = False
    out[inside] = words
    return out, begins, text


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period), sorted, of all runs in texts of ``sizes`` words that
    stand one after the other in ``words``, given as numbers."""
    none = np.zeros((0, 4), np.int64)
    if not sizes.max(initial=0) >= MIN_WORDS:
        return none
    symbols, _, text = _walled(words, sizes)
    hit = [np.unique(text[places]) for places, _ in _candidates(symbols, text, sizes.max())]
    if not hit:
        return none
    # Only texts with candidates need a grammar.
    hit = np.unique(np.concatenate(hit))
    chosen = np.zeros(len(sizes), bool)
    chosen[hit] = True
    symbols, begins, text = _walled(words[np.repeat(chosen, sizes)], sizes[hit])
    walls = np.zeros(len(symbols), bool)
    walls[np.append(begins - 1, len(symbols) - 1)] = True
    grammar = Grammar(symbols, walls)
    found = none[:, 1:]
    for place, period in _candidates(symbols, text, sizes[hit].max()):
        start = place - grammar.agreement(place, place + period, back=True)
        end = place + period + grammar.agreement(place, place + period)
        long = end - start >= np.maximum(MIN_WORDS, 2 * period)
        found = np.concatenate([found, np.stack([start, end - start, period], axis=1)[long]])
        # A run is also found with multiples of its period; the smallest one counts.
        found = found[np.lexsort(found.T[[2, 1, 0]])]
        found = found[np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1)])[: len(found)]]
    own = text[found[:, 0]]
    found = np.column_stack([hit[own], found[:, 0] - begins[own], found[:, 1:]])
    return found[np.lexsort(found.T[[3, 1, 0]])]


def _collapsed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For a batch of texts: the number of words, the runs, and the words that are left."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.not_equal(words, "")
    words, text = words.filter(filled), text[filled.to_numpy(zero_copy_only=False)]
    sizes = np.bincount(text, minlength=len(texts))
    begins = np.cumsum(sizes) - sizes
    numbers = words.dictionary_encode().indices.to_numpy()
    # Texts of like length together: the longest one sets the periods to try.
    order = np.argsort(sizes, kind="stable")
    found = []
    for group in np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // BLOCK_WORDS)) + 1):
        own = np.concatenate([np.arange(b, b + n) for b, n in zip(begins[group], sizes[group])] or [np.zeros(0, int)])
        runs = find_runs(numbers[own], sizes[group])
        runs[:, 0] = group[runs[:, 0]]
        found.append(runs)
    runs = np.concatenate(found)
    runs = runs[np.argsort(runs[:, 0], kind="stable")]
    start = begins[runs[:, 0]] + runs[:, 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + runs[:, 3], 1)
    np.add.at(change, start + runs[:, 2], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.append(0, np.cumsum(np.bincount(text[kept], minlength=len(texts))))
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
    return sizes, runs, pc.binary_join(left, " ")


def collapse_runs(df: DataFrame, text: str = "text", output: str = "repeats") -> DataFrame:
    """``df`` with column ``output``: ``n_words``; ``runs``, each with its first word's number,
    its length and its smallest period, by start and period; and ``collapsed``, the words that
    are left, joined by single spaces, when each run keeps only its first period."""

    def collapse(texts: pa.Array) -> pa.Array:
        sizes, runs, left = _collapsed(texts)
        fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], ["start", "length", "period"])
        ends = np.append(0, np.cumsum(np.bincount(runs[:, 0], minlength=len(texts))))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)
        return pa.StructArray.from_arrays([pa.array(sizes), lists, left], ["n_words", "runs", "collapsed"])

    return df.withColumn(output, F.arrow_udf(collapse, f"n_words long, runs {RUNS}, collapsed string")(df[text]))


def report_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equally long ones the first, then
    that with the smallest period; nulls without runs), how often its period fits in it, in
    thousandths, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text")).select("doc_id", "repeats.*")
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.select("doc_id", "runs", "collapsed", F.array_max(ranked).alias("top"), F.array_join(lines, "").alias("lines")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
