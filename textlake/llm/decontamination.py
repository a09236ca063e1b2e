"""Find benchmark items quoted in documents, with up to one edit in twenty characters.

An item with an error budget of e edits is cut into e + 1 pieces; a text within the budget
must hold one piece unchanged. An automaton finds all pieces in one pass over each whole
text, and Myers' bit-parallel edit distance decides around the hits.

Texts are compared as lower-case words with one space between and around them, so case,
punctuation and line breaks don't matter. Items of fewer than ``MIN_ITEM_WORDS`` words, such as
"yes", stand in many texts that never saw a benchmark, so they match nothing, nor do null and
empty ones. Items under 20 characters must match exactly. Items are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.columns import all_columns

BETWEEN_WORDS = re.compile(r"[\W_]+")
CHARS_PER_EDIT = 20
BLOCK_CHARS = 4_000_000
MIN_ITEM_WORDS = 8
MATCHES = "doc_id long, item_id long, distance int"


def normalized(text: str | None) -> str:
    return BETWEEN_WORDS.sub(" ", f" {text or ''} ".lower())


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece) of ``item`` cut into one piece more than its error budget."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def nearest_distance(masks: dict[str, int], length: int, text: str) -> int:
    """Least edit distance between the item with these ``masks`` and any part of ``text``."""
    full, last = (1 << length) - 1, 1 << length - 1
    up, down, distance, best = full, 0, length, length
    for c in text:
        equal = masks.get(c, 0)
        same = ((((equal & up) + up) ^ up) | equal | down) & full
        rises, falls = down | ~(same | up) & full, up & same
        if rises & last:
            distance += 1
        elif falls & last:
            distance -= 1
            best = min(best, distance)
        rises, falls = rises << 1 & full, falls << 1 & full  # a match may start anywhere
        up, down = falls | ~(same | rises) & full, rises & same
    return best


class ItemBlock:
    """Searches one text for a block of items."""

    def __init__(self, items: dict[int, str]):
        import ahocorasick

        self.items = {i: (len(t), letter_masks(t)) for i, t in items.items()}
        of_piece: dict[str, list[tuple[int, int]]] = {}
        for i, item in items.items():
            for offset, piece in pieces(item):
                of_piece.setdefault(piece, []).append((i, offset + len(piece) - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, places in of_piece.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """(item, distance) of each item that ``text``, already normalized, holds."""
        starts: dict[int, set[int]] = {}
        for end, places in self.automaton.iter(text):
            for item, offset in places:
                starts.setdefault(item, set()).add(end - offset)
        for item, found in starts.items():
            length, masks = self.items[item]
            budget = length // CHARS_PER_EDIT
            regions: list[list[int]] = []
            for start in sorted(found):
                a, b = max(0, start - budget), start + length + budget
                if regions and a <= regions[-1][1]:
                    regions[-1][1] = b
                else:
                    regions.append([a, b])
            best = min(nearest_distance(masks, length, text[a:b]) for a, b in regions)
            if best <= budget:
                yield item, best


def _blocks(items: DataFrame, min_words: int) -> Iterator[dict[int, str]]:
    block: dict[int, str] = {}
    size = 0
    for item_id, text in items.where("item_id is not null").distinct().toLocalIterator():
        text = normalized(text).strip()
        if text and text.count(" ") + 1 >= min_words:
            if item_id in block or size > BLOCK_CHARS:
                yield block
                block, size = {}, 0
            block[item_id] = f" {text} "
            size += len(text)
    if block:
        yield block


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """A row for each document and benchmark item that it quotes: ``doc_id``, ``item_id`` and
    the edit ``distance``. Items of fewer than ``min_words`` words are left out. Reads
    ``doc_id`` and ``text``; ``item_id`` and ``text``."""
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("text is not null")
    found = spark.createDataFrame([], MATCHES)
    for block in _blocks(benchmark.select("item_id", "text"), min_words):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = ItemBlock(shared.value)
            for batch in batches:
                rows = [(d, i, n) for d, text in zip(batch["doc_id"], batch["text"]) for i, n in items.matches(normalized(text))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance"])

        found = found.union(texts.mapInPandas(search, MATCHES))
    return found.groupBy("doc_id", "item_id").agg(F.min("distance").alias("distance"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """``documents`` without those that quote a benchmark item."""
    found = find_benchmark_items(documents, benchmark, min_words).select("doc_id")
    return documents.join(found, "doc_id", "left_anti").select(*all_columns(documents))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it quotes."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
