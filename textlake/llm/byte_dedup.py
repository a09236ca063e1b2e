"""Remove every byte that a 100-byte string seen earlier covers.

Strings that may repeat meet in tasks, where their suffixes are put in order by a merge
sort. Two suffixes are compared through running polynomial hashes: a binary search finds
how far they agree, and the next byte decides, so a comparison takes logarithmic time
however long the common part. Neighbours that agree in full are checked byte by byte, which
rules out hash collisions between them. Before that, equal strings of one block are known by
two 64-bit hashes and equal texts by their SHA-256.

Texts are compared as UTF-8 bytes and judged as given; a string may repeat within its own
document. Null and empty texts have no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textlake.llm.repeats import BYTE_VALUES, RangeHashes, Search, byte_units, covered, joined_bodies, repeated_ranges, window_owner

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
CHECKED_AT_ONCE = 50_000


class Suffixes:
    """Suffixes of ``data``, each given by where it starts and how far it counts."""

    def __init__(self, data: np.ndarray):
        self.data = np.concatenate([data, np.zeros(1, np.uint8)])
        self.hashes = RangeHashes(BYTE_VALUES[data])

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes ``a`` and ``b``, up to ``most``."""
        agreed = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=1)).bit_length() - 1
        while step:
            there = agreed + step
            try_ = np.flatnonzero(there <= most)
            x, y, far = a[try_], b[try_], there[try_]
            agreed[try_[self.hashes.of(x, x + far) == self.hashes.of(y, y + far)]] += step
            step >>= 1
        return agreed

    def before(self, a, a_length, b, b_length, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``, or may also equal it."""
        most = np.minimum(a_length, b_length)
        at = self.common(a, b, most)
        by_length = (a_length < b_length) | (or_equal & (a_length == b_length))
        return np.where(at == most, by_length, self.data[a + at] < self.data[b + at])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the bytes of ``a`` and ``b`` agree over ``length``."""
        out = np.ones(len(a), bool)
        for i in range(0, len(a), CHECKED_AT_ONCE):
            part = slice(i, i + CHECKED_AT_ONCE)
            n = length[part]
            begins = np.cumsum(n) - n
            step = np.arange(n.sum()) - np.repeat(begins, n)
            same = self.data[np.repeat(a[part], n) + step] == self.data[np.repeat(b[part], n) + step]
            out[part] = np.logical_and.reduceat(same, begins)
        return out

    def repeated(self, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which suffixes equal an earlier one of their group: sorts each group by merging
        runs of doubling size, all groups at once, equal suffixes staying in order."""
        order = np.argsort(group, kind="stable")
        start, length, group = start[order], length[order], group[order]
        n = len(order)
        head = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])[:n])
        size = np.diff(head, append=n)
        run = 1
        while run < size.max(initial=0):
            busy = size > run
            begin = np.repeat(head[busy], size[busy])
            place = np.arange(len(begin)) - np.repeat(np.cumsum(size[busy]) - size[busy], size[busy])
            end = begin + np.repeat(size[busy], size[busy])
            at = begin + place
            right = place // run % 2 == 1
            pair = begin + place // (2 * run) * 2 * run
            other = np.minimum(np.where(right, pair, pair + run), end)
            low, high = other.copy(), np.minimum(other + run, end)
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                me = at[open_]
                ahead = self.before(start[middle], length[middle], start[me], length[me], right[open_])
                low[open_[ahead]] = middle[ahead] + 1
                high[open_[~ahead]] = middle[~ahead]
            own = place % run
            to = pair + own + low - other
            for values in (start, length, order):
                values[to] = values[at]
            run *= 2
        near = np.flatnonzero((group[1:] == group[:-1]) & (length[1:] == length[:-1]))
        near = near[self.common(start[near], start[near + 1], length[near]) == length[near]]
        near = near[self.equal(start[near], start[near + 1], length[near])]
        out = np.zeros(n, bool)
        out[order[near + 1]] = True
        return out


def repeated_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the windows that also start earlier.

    Whole strings are compared first. Of each only the earliest is left, and where different
    strings share an anchor, their windows are compared.
    """
    data, ends = joined_bodies(table)
    suffixes = Suffixes(data)
    key, doc, first, windows, lead = (table[c].to_numpy().astype(np.int64) for c in ("key", "doc_id", "first", "windows", "lead"))
    rows = np.lexsort((first, doc))
    length = np.diff(ends, prepend=0)
    begin = ends - length
    _, anchor = np.unique(key, return_inverse=True)
    aligned = lambda at: anchor[at] * 2 * WINDOW_BYTES

    again = suffixes.repeated(begin[rows], length[rows], aligned(rows) + lead[rows])
    whole, rows = rows[again], rows[~again]
    rows = rows[np.bincount(anchor[rows], minlength=1)[anchor[rows]] > 1]

    row, offset = window_owner(table)
    wanted = np.zeros(len(key), bool)
    wanted[whole] = True
    all_of = np.flatnonzero(wanted[row])
    place = np.concatenate([[0], np.cumsum(windows)[:-1]])
    n = windows[rows]
    each = np.repeat(rows, n)
    step = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
    again = suffixes.repeated(begin[each] + step, np.full(len(each), WINDOW_BYTES), aligned(each) + lead[each] - step)
    found = np.concatenate([all_of, (place[each] + step)[again]])
    return row[found], offset[found]


STRINGS = Search(byte_units, WINDOW_BYTES, ANCHOR_BYTES, within_text=True, compare=repeated_windows)


def remove_repeated_strings(documents: DataFrame, search: Search = STRINGS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes
    that are left. Reads ``doc_id`` and ``text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                data = (text or "").encode()
                if ranges is None:
                    out.append((len(data), 0, 0, data))
                    continue
                gone = covered(ranges, len(data), search.length)
                runs = np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))
                out.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            cut = pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield cut.assign(doc_id=batch["doc_id"].astype("Int64"))

    return repeated_ranges(documents, search).mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings seen earlier, as a digest."""
    left = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept_sha256")
