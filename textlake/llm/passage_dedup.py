"""Remove passages of 50 or more words that an earlier document already holds.

Consecutive 50-word windows with the same minimiser travel as one packed string to the
minimiser's task, where sorting brings equal windows together; each window then knows the
first document that holds it. Windows are judged on the texts as given, and a word goes if
any repeated window covers it.

Null and empty texts have no words. Repeats within one document stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textlake.llm.repeats import RangeHashes, Search, covered, joined_bodies, mixed, repeated_ranges, window_owner, word_units

WINDOW_WORDS = 50
MINIMISER_WORDS = 10


def repeated_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the windows whose words also stand in a smaller document."""
    units = word_units(*joined_bodies(table))
    row, offset = window_owner(table)
    start = np.concatenate([[0], units.text_ends[:-1]])[row] + offset
    doc = table["doc_id"].to_numpy()[row]
    names = [RangeHashes(v).of(start, start + WINDOW_WORDS) for v in (units.values, mixed(units.values))]
    order = np.lexsort((doc, names[1], names[0]))
    a, b = names[0][order], names[1][order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    earliest = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = order[doc[order] > earliest]
    return row[again], offset[again]


PASSAGES = Search(word_units, WINDOW_WORDS, MINIMISER_WORDS, within_text=False, compare=repeated_windows)


def remove_repeated_passages(documents: DataFrame, search: Search = PASSAGES) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left, its words joined by
    single spaces. Reads ``doc_id`` and ``text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                words = (text or "").encode().split()
                gone = covered(ranges, len(words), search.length) if ranges is not None else np.zeros(0, bool)
                kept = [w for w, g in zip(words, gone) if not g] if gone.any() else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            cut = pd.DataFrame(out, columns=["n_words", "n_removed", "text"])
            yield cut.assign(doc_id=batch["doc_id"].astype("Int64"))

    return repeated_ranges(documents, search).mapInPandas(cut, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) kept_sha256")
