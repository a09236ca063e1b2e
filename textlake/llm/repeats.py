"""Find passages that repeat across documents without moving whole corpora.

A window of ``length`` units (bytes or words) is named by its anchor: of the ``gram``-unit
pieces inside it, the one with the smallest hash. Equal windows have equal anchors, and
neighbouring windows mostly share one, so there is one anchor for many units.

1. Equal texts meet by their SHA-256: all but the first repeat as a whole.
2. Count anchors over the others. Only those seen twice can belong to a repeated window.
3. Neighbouring windows that share such an anchor travel as one string to the anchor's
   task. Within a task's block of documents equal strings (by two 64-bit hashes) are sent
   once; the later ones are known to repeat, or share the fate of the first if only other
   documents count. Windows of very frequent anchors travel one by one, spread by their own
   content, so that no anchor gathers in one task.
4. Each operator compares the windows that met, and the repeated ranges return to their
   documents. One frequent window may stand in every document, so its rows first meet in
   ``SPREAD`` groups, and what each group has left meets again: no task gets them all.

Documents without an id have no place in the order of documents and keep all their text. A row
that came more than once, equal in id and text, is one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlake.llm.columns import without_repeated_rows

GROUP_BYTES = 4_000_000
SPREAD = 1_000
# ``again`` lists further places of the same string in the same text. ``part`` is 0, or the group
# of a frequent window. Without a ``body``, the windows are known to repeat.
PIECES = pa.schema(
    [
        ("key", pa.int64()),
        ("part", pa.int32()),
        ("doc_id", pa.int64()),
        ("first", pa.int32()),
        ("windows", pa.int32()),
        ("lead", pa.int32()),
        ("again", pa.list_(pa.int32())),
        ("body", pa.binary()),
    ]
)
PIECE_COLUMNS = "key long, part int, doc_id long, first int, windows int, lead int, again array<int>, body binary"
WHOLE = 2**31 - 1

# An odd multiplier and its inverse make any range's hash a difference of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHashes:
    """Polynomial hashes of any range of ``values``, each in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(INVERSE, n), dtype=np.uint64)])
        self.powers = _powers(BASE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.powers[start]

    def windows(self, length: int) -> np.ndarray:
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.powers[:n])


@dataclass
class Units:
    """The comparable units of some texts: hash, byte range, and where each text ends."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_ends: np.ndarray


def byte_units(data: np.ndarray, text_ends: np.ndarray) -> Units:
    at = np.arange(len(data) + 1)
    return Units(BYTE_VALUES[data], at[:-1], at[1:], text_ends)


def word_units(data: np.ndarray, text_ends: np.ndarray) -> Units:
    """Words are runs of bytes other than ASCII white space; none crosses texts."""
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edge = inside[1:] != inside[:-1]
    cuts = text_ends[(text_ends > 0) & (text_ends < len(data))]
    joined = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
    places = np.flatnonzero(edge)
    starts = np.union1d(places[::2], joined)
    ends = np.union1d(places[1::2], joined)
    values = mixed(RangeHashes(BYTE_VALUES[data]).of(starts, ends))
    return Units(values, starts, ends, np.searchsorted(starts, text_ends))


def _sliding_minimum(v: np.ndarray, size: int) -> np.ndarray:
    reach, out = 1, v
    while reach * 2 <= size:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    return np.minimum(out[: len(out) - (size - reach)], out[size - reach :])


def text_of(units: Units) -> np.ndarray:
    """Index of the text that each unit belongs to."""
    return np.repeat(np.arange(len(units.text_ends)), np.diff(units.text_ends, prepend=0))


def anchored_runs(units: Units, hashes: RangeHashes, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: the first window's place, the number of
    windows, the anchor's place, its hash, and the text."""
    n = len(units.values)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.int64))
    grams = hashes.windows(gram)
    bits = np.uint64(n.bit_length())
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_sliding_minimum(ranked, length - gram + 1) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    text = text_of(units)
    whole = text[: n - length + 1] == text[length - 1 :]
    first = np.flatnonzero(whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~whole[:-1]]))
    stops = np.flatnonzero(whole & np.concatenate([(anchor[1:] != anchor[:-1]) | ~whole[1:], [True]]))
    return first, stops - first + 1, anchor[first], grams[anchor[first]], text[first]


def blocks(batch: pa.RecordBatch, size: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, data, ends) of ``batch`` in the order of ``doc_id``: joined texts of about
    ``size`` bytes and where each one ends."""
    order = np.argsort(batch["doc_id"].to_numpy(zero_copy_only=False), kind="stable")
    texts = batch["text"]
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)[order]
    cut = np.cumsum(sizes) // size
    for rows in np.split(order, np.flatnonzero(np.diff(cut)) + 1) if len(order) else []:
        encoded = [(texts[int(i)].as_py() or "").encode() for i in rows]
        yield rows, np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([len(e) for e in encoded])


@dataclass(frozen=True)
class Search:
    """What counts as a repeat. ``within_text``: also a window seen earlier in its own text.
    ``compare`` gets the windows that met and returns those that repeat an earlier one.
    Anchors seen more than ``frequent`` times have their windows spread."""

    units: Callable[[np.ndarray, np.ndarray], Units]
    length: int
    gram: int
    within_text: bool
    compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    frequent: int = 2_000
    block_bytes: int = 2_000_000


def _anchor_counts(search: Search):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, data, ends in blocks(batch, search.block_bytes):
                units = search.units(data, ends)
                _, _, place, key, text = anchored_runs(units, RangeHashes(units.values), search.length, search.gram)
                _, one = np.unique(place, return_index=True)
                key, text = key[one], text[one]
                order = np.lexsort((key, text))
                key, text = key[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])[: len(key)])
                seen = np.diff(new, append=len(key)) if search.within_text else np.ones(len(new))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[new].view(np.int64)), pa.array(ids[rows][text[new]]), pa.array(seen.astype(np.int32))], ["key", "doc_id", "seen"]
                )

    return count


def _pieces(search: Search):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, data, ends in blocks(batch, search.block_bytes):
                units = search.units(data, ends)
                hashes = RangeHashes(units.values)
                first, windows, place, key, text = anchored_runs(units, hashes, search.length, search.gram)
                lead = place - first
                salt = np.arange(len(rows), dtype=np.uint64) * np.uint64(BASE)
                marks = {}
                for name in ("repeated", "frequent"):
                    lists = batch[name].take(pa.array(rows))
                    of = np.repeat(salt, pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                    marks[name] = np.isin(key ^ salt[text], lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ of)
                # Windows of frequent anchors go one by one.
                alone = np.flatnonzero(marks["frequent"])
                step = np.arange(windows[alone].sum()) - np.repeat(np.cumsum(windows[alone]) - windows[alone], windows[alone])
                alone = np.repeat(alone, windows[alone])
                some = np.flatnonzero(marks["repeated"] & ~marks["frequent"])
                joined = lambda x, y: np.concatenate([x[some], y])
                ones = np.ones(len(alone), np.int64)
                text, lead = joined(text, text[alone]), joined(lead, lead[alone] - step)
                first, windows = joined(first, first[alone] + step), joined(windows, ones)
                last = first + windows + search.length - 1
                content = mixed(hashes.of(first, last)) ^ windows.astype(np.uint64)
                other = RangeHashes(mixed(units.values)).of(first, last)
                key = np.concatenate([key[some], content[len(some) :]])
                often = np.arange(len(key)) >= len(some)
                order = np.lexsort((first, other, content))
                differ = (content[order][1:] != content[order][:-1]) | (other[order][1:] != other[order][:-1])
                new = np.concatenate([[True], differ])[: len(order)]
                earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
                known = np.zeros(len(order), bool)
                known[order] = ~new if search.within_text else text[order] != text[earliest]
                begin = np.concatenate([[0], units.text_ends[:-1]])
                follows = ~new & ~known[order]
                follower, leader = order[follows], earliest[follows]
                again = first[follower] - begin[text[follower]]
                # Neighbouring strings that are known to repeat are one range.
                order = np.lexsort((first, known))
                order = order[~np.isin(order, follower)]
                n_again = np.bincount(leader, minlength=len(known))
                text, first, windows, lead, key, known, often, n_again = (
                    x[order] for x in (text, first, windows, lead, key, known, often, n_again)
                )
                place = np.zeros(len(differ) + 1, np.int64)
                place[order] = np.arange(len(order))
                again = again[np.argsort(place[leader], kind="stable")]
                joins = known[1:] & known[:-1] & (text[1:] == text[:-1]) & (first[1:] == first[:-1] + windows[:-1])
                new = np.flatnonzero(np.concatenate([[True], ~joins])[: len(order)])
                windows = np.add.reduceat(windows, new) if len(new) else windows
                text, first, lead, key, known, often, n_again = (x[new] for x in (text, first, lead, key, known, often, n_again))
                last = first + windows + search.length - 1
                whole = memoryview(data)
                body = [None if k else bytes(whole[a:b]) for k, a, b in zip(known, units.starts[first], units.ends[last - 1])] if len(new) else []
                doc = ids[rows][text]
                first = first - begin[text]
                key = np.where(known, _scattered(doc, first), key.view(np.int64))
                part = np.where(often & ~known, 1 + mixed(doc.view(np.uint64)) % np.uint64(SPREAD), 0)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_again)]).astype(np.int32)), pa.array(again.astype(np.int32)))
                numbers = [x.astype(np.int32) for x in (first, windows, lead)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, (key, part.astype(np.int32), doc, *numbers)), lists, pa.array(body, pa.binary())], schema=PIECES
                )

    return cut


def _scattered(doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys for windows with nothing left to compare: they go anywhere."""
    return mixed(doc.view(np.uint64) * np.uint64(BASE) + first.astype(np.uint64)).view(np.int64)


def _known(doc: np.ndarray, first: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Windows that are known to repeat, as pieces without a body."""
    n = len(doc)
    zeros = np.zeros(n, np.int32)
    numbers = [zeros, doc, first.astype(np.int32), windows.astype(np.int32), zeros]
    return pa.RecordBatch.from_arrays([*map(pa.array, (_scattered(doc, first), *numbers)), pa.nulls(n, PIECES.field("again").type), pa.nulls(n, pa.binary())], schema=PIECES)


def _compared(search: Search):
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Whole keys, about ``GROUP_BYTES`` at a time; rows arrive in the order of keys."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            if held and size > GROUP_BYTES:
                same = int(np.searchsorted(keys, held[-1]["key"][-1].as_py(), "right"))
                held.append(batch.slice(0, same))
                batch = batch.slice(same)
                if len(batch):
                    yield pa.Table.from_batches(held)
                    held, size = [], 0
            if len(batch):
                held.append(batch)
                size += batch["body"].nbytes
        if held:
            yield pa.Table.from_batches(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            yield from table.filter(pc.is_null(table["body"])).cast(PIECES).to_batches()
            table = table.filter(pc.is_valid(table["body"])).cast(PIECES).combine_chunks()
            if len(table):
                row, offset = search.compare(table)
                order = np.lexsort((offset, row))
                row, offset = row[order], offset[order]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)])[: len(row)])
                windows = np.diff(new, append=len(row))
                row, offset = row[new], offset[new]
                doc = table["doc_id"].to_numpy()[row]
                yield _known(doc, table["first"].to_numpy()[row] + offset, windows)
                again = table["again"].combine_chunks().take(pa.array(row))
                n = pc.list_value_length(again).to_numpy(zero_copy_only=False)
                yield _known(np.repeat(doc, n), again.flatten().to_numpy(zero_copy_only=False) + np.repeat(offset, n), np.repeat(windows, n))
                left = table["part"].to_numpy() > 0
                left[row] = False
                yield from table.filter(pa.array(left)).to_batches()

    return compare


def window_owner(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For every window in ``table``: its row, and its place among the row's windows."""
    windows = table["windows"].to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(windows)), windows)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)


def joined_bodies(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    bodies = table["body"].to_pylist()
    return np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([len(b) for b in bodies])


def repeated_ranges(documents: DataFrame, search: Search) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) with ``ranges``: the unit ranges (first, last) that
    repeated windows cover, in any order and possibly overlapping; null where there are none."""
    if documents.schema["doc_id"].dataType != T.LongType():
        documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    documents = without_repeated_rows(documents.select("doc_id", "text"))
    # Every join below is a merge join on the id, so that one shuffle of the texts serves all.
    placed = documents.where("doc_id is not null")
    names = documents.where("doc_id is not null and text is not null")
    names = names.select("doc_id", F.sha2("text", 256).alias("digest"))
    firsts = names.groupBy("digest").agg(F.min("doc_id").alias("original"))
    copies = names.join(firsts, "digest").where("doc_id != original").select("doc_id")
    originals = placed.join(copies.hint("merge"), "doc_id", "left_anti")

    anchors = originals.mapInArrow(_anchor_counts(search), "key long, doc_id long, seen int")
    counts = anchors.groupBy("key").agg(F.sum("seen").alias("n")).where("n > 1")
    marked = anchors.join(counts, "key").groupBy("doc_id")
    marked = marked.agg(F.collect_list("key").alias("repeated"), F.collect_list(F.when(F.col("n") > search.frequent, F.col("key"))).alias("frequent"))
    pieces = originals.join(marked.hint("merge"), "doc_id").mapInArrow(_pieces(search), PIECE_COLUMNS)
    for keys in (["key", "part"], ["key"]):
        pieces = pieces.repartition(*keys).sortWithinPartitions("key").mapInArrow(_compared(search), PIECE_COLUMNS)
    met = pieces.where("body is null").select("doc_id", "first", (F.col("first") + F.col("windows") + search.length - 1).alias("last"))
    met = met.union(copies.select("doc_id", F.lit(0).alias("first"), F.lit(WHOLE).alias("last")))
    ranges = met.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    unplaced = documents.where("doc_id is null").withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    return placed.join(ranges.hint("merge"), "doc_id", "left").union(unplaced)


def covered(ranges, n: int, length: int) -> np.ndarray:
    """Which of a text's ``n`` units the ``ranges`` of ``length``-unit windows cover."""
    change = np.zeros(n + 1, np.int64)
    if ranges is not None and n >= length:
        np.add.at(change, [r["first"] for r in ranges], 1)
        np.add.at(change, [min(n, r["last"]) for r in ranges], -1)
    return np.cumsum(change)[:n] > 0
