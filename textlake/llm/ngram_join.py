"""Link documents whose sets of word 5-grams overlap by 80 % or more.

1. Equal sets meet by fingerprint; one document stands for each set from then on.
2. Documents that agree in a band of minimum hashes are candidates; bands are so many that
   a pair at the threshold is missed about twice in ten million times.
3. Candidates connected with each other form a cluster. In its task, the cluster's sets are
   kept in a prefix tree, their n-grams in one global order. All sets walk the tree at once:
   those below a node share its part of the overlap, and a set leaves a subtree when the
   n-grams that remain can't reach the threshold any more.
4. A large cluster is cut into blocks, each joined in a task of its own together with a few
   documents that have the most candidates in the cluster. That connects most copies of a text
   in work that grows with their number. What is still apart then meets block by block; blocks
   whose documents are all connected already never do.
5. Only links that connect something new leave a task, so groups never turn into pairs.

A task holds two blocks, each of about ``BLOCK_GRAMS`` n-grams, or of one text if that has more.
The tree takes at most some 50 bytes for each of them.

Letters A to Z count as a to z; words are divided by ASCII white space. A text with fewer than
five words is one n-gram; null and empty texts have none and link with nothing. Documents
without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm.repeats import RangeHashes, blocks, mixed, text_of, word_units
from textlake.llm.columns import all_columns, without_repeated_rows
from textlake.llm.stored import stored
from textlake.operators.graph import connected_components

GRAM_WORDS = 5
BANDS, BAND_HASHES = 50, 6
BLOCK_SETS, BLOCK_GRAMS = 500, 2_000_000
HUBS = 8
MOST_FLAGS = 1 << 27
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ORDERS = np.random.default_rng(5).integers(1, 2**31, (2, BANDS * BAND_HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def gram_sets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, ascending, and where each text's set ends."""
    units = word_units(LOWER[data], ends)
    hashes = RangeHashes(units.values)
    words = np.diff(units.text_ends, prepend=0)
    text = text_of(units)
    grams = hashes.windows(GRAM_WORDS)
    whole = text[: len(grams)] == text[GRAM_WORDS - 1 :] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((words > 0) & (words < GRAM_WORDS))
    last = units.text_ends[short]
    values = np.concatenate([grams[whole], mixed(hashes.of(last - words[short], last) + words[short].astype(np.uint64))])
    text = np.concatenate([text[: len(grams)][whole], short])
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.concatenate([[True], (values[1:] != values[:-1]) | (text[1:] != text[:-1])])[: len(order)]
    return values[new], np.cumsum(np.bincount(text[new], minlength=len(ends)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for rows, data, ends in blocks(batch):
            values, stops = gram_sets(data, ends)
            size = np.diff(stops, prepend=0)
            some = np.flatnonzero(size)
            begins = (stops - size)[some]
            names = np.zeros((2, len(rows)), np.uint64)
            bands = np.zeros((len(rows), BANDS), np.uint64)
            if len(some):
                for name, v in zip(names, (mixed(values), mixed(values * np.uint64(3)))):
                    name[some] = np.add.reduceat(v, begins)
                low = (values >> np.uint64(32)).astype(np.uint32)
                for i, (times, plus) in enumerate(ORDERS.T):
                    least = np.minimum.reduceat(low * times + plus, begins)
                    band = i // BAND_HASHES
                    bands[some, band] = mixed(bands[some, band] * np.uint64(31) + least + np.uint64(i))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[rows]),
                    pa.array(size),
                    pa.array(names[0].view(np.int64)),
                    pa.array(names[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, BANDS * len(rows) + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()),
                ],
                ["doc_id", "n_shingles", "a", "b", "bands"],
            )


class PrefixTree:
    """Sets of n-grams as paths from a common root, frequent n-grams first."""

    def __init__(self, sets: list[np.ndarray]):
        grams, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        frequent = np.lexsort((grams, -count))
        rank = np.empty(len(grams), np.int64)
        rank[frequent] = np.arange(len(grams))
        ranks, self.count = rank[gram], count[frequent]
        self.size = np.array([len(s) for s in sets])
        self.paths = [np.sort(path) for path in np.split(ranks, np.cumsum(self.size)[:-1])]
        self.order = sorted(range(len(sets)), key=lambda i: self.paths[i].astype(">u4").tobytes())
        # N-grams in at least one of 16 sets have a row of flags, the others a list of their sets;
        # those of a single set overlap with nothing and need neither.
        self.columns = int((count > 1).sum())
        self.flagged = int((count > max(1, len(sets) // 16)).sum())
        self.member = np.zeros((self.flagged, len(sets)), np.uint8)
        for i, path in enumerate(self.paths):
            self.member[path[path < self.flagged], i] = 1
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.size)
        listed = np.flatnonzero((ranks >= self.flagged) & (ranks < self.columns))
        self.holders = owner[listed[np.argsort(ranks[listed], kind="stable")]]
        self.begins = np.cumsum(self.count) - self.count - self.count[: self.flagged].sum()
        paths = [self.paths[i] for i in self.order]
        self.shared = np.array([0, *(self._agreed(x, y) for x, y in zip(paths, paths[1:])), 0])

    @staticmethod
    def _agreed(x: np.ndarray, y: np.ndarray) -> int:
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        return int(differ[0]) if len(differ) else n

    def _held(self, step: np.ndarray, active: np.ndarray) -> np.ndarray:
        """How many of the n-grams ``step`` each ``active`` set holds."""
        flagged, listed = np.split(step, [np.searchsorted(step, self.flagged)])
        held = self.member[np.ix_(flagged, active)].sum(0, dtype=np.int64)
        listed = listed[: np.searchsorted(listed, self.columns)]
        if len(listed):
            count = self.count[listed]
            place = np.repeat(self.begins[listed] - np.cumsum(count) + count, count) + np.arange(count.sum())
            held += np.bincount(self.holders[place], minlength=len(self.paths))[active]
        return held

    def links(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each set and the sets whose intersection is ``percent`` of the union or more."""
        everyone = np.arange(len(self.paths))
        todo = [(0, len(self.order), 0, everyone, np.zeros(len(everyone), np.int64))]
        while todo:
            low, high, depth, active, overlap = todo.pop()
            below = self.shared[low + 1 : high]
            path = self.paths[self.order[low]]
            end = int(below.min()) if len(below) else len(path)
            overlap = overlap + self._held(path[depth:end], active)
            sizes = self.size[self.order[low:high]]
            left = np.minimum(sizes.max() - end, self.size[active] - overlap)
            possible = (100 + percent) * (overlap + left) >= percent * (self.size[active] + sizes.min())
            active, overlap = active[possible], overlap[possible]
            if not len(active):
                continue
            if high - low == 1:
                yield self.order[low], active
                continue
            cuts = [low, *(low + 1 + np.flatnonzero(below == end)), high]
            todo += [(a, b, end, active, overlap) for a, b in zip(cuts, cuts[1:])]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect everything which links of ``percent`` overlap connect."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    found = []
    for one, others in PrefixTree(sets).links(percent):
        for other in others.tolist():
            a, b = find(one), find(other)
            if a != b:
                root[a] = b
                found.append((one, other))
    return found


def _joined_clusters(percent: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def flush():
            pairs = spanning_links(sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["x", "y"])

        for batch in batches:
            for k, doc, text in zip(batch["task"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                if k != key:
                    yield flush()
                    key, ids, sets = k, [], []
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                ids.append(doc)
                sets.append(gram_sets(data, np.array([len(data)]))[0])
        yield flush()

    return join


def among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without nearly all whose ``doc_id`` isn't in ``ids``, so that a join with these
    moves few other texts. Each id sets one of at most ``MOST_FLAGS`` bits (16 MB), which all
    tasks get; documents that share a bit with an id stay too."""
    flags = min(MOST_FLAGS, 64 * ids.count() + 1)
    flag = F.pmod(F.xxhash64("doc_id"), F.lit(flags))
    chunk, bit = F.bitmap_bucket_number(flag), F.bitmap_bit_position(flag)
    chunks = ids.groupBy(chunk.alias("_chunk")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = documents.join(F.broadcast(chunks), chunk == F.col("_chunk")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return marked.select(*all_columns(documents))


def _links(documents: DataFrame, tasks: DataFrame, percent: int) -> DataFrame:
    """Links found in each task of ``tasks`` (``doc_id``, ``task``). Two tasks may share a number
    by chance; they then run as one."""
    gathered = documents.join(tasks, "doc_id").repartition("task").sortWithinPartitions("task")
    return stored(gathered.mapInArrow(_joined_clusters(percent), "x long, y long"), "ngram-links")


def _blocks() -> Column:
    """How many blocks a group of rows with ``n_shingles`` makes."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_GRAMS)).cast("int")


def _numbers(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _first_tasks(clusters: DataFrame) -> DataFrame:
    """Each block of a cluster, with the cluster's documents that have the most candidates."""
    hub = F.max_by(F.struct("doc_id", "part"), F.struct("candidates", "doc_id")).alias("hub")
    hubs = clusters.where("parts > 1").groupBy("cluster", "parts", F.pmod(F.hash("doc_id"), F.lit(HUBS))).agg(hub)
    hubs = hubs.select("hub.doc_id", "cluster", "hub.part", _numbers("parts").alias("other")).where("part != other")
    tasks = clusters.select("doc_id", "cluster", "part").union(hubs.select("doc_id", "cluster", "other"))
    return tasks.select("doc_id", F.xxhash64("cluster", "part").alias("task"))


def _later_tasks(clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks between the connected ``groups`` of each cluster. A group that fills a
    block has its own blocks, which needn't meet each other; the small ones share blocks."""
    grouped = clusters.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.select("doc_id", "cluster", "n_shingles", F.coalesce("component", "doc_id").alias("group"))
    sizes = grouped.groupBy("cluster", "group").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("grams"))
    large = sizes.where((F.col("sets") >= BLOCK_SETS) | (F.col("grams") >= BLOCK_GRAMS))
    large = large.select("cluster", "group", F.col("group").cast("string").alias("team"))
    teamed = grouped.join(large, ["cluster", "group"], "left").withColumn("team", F.coalesce("team", F.lit("")))
    teams = teamed.groupBy("cluster", "team").agg(_blocks().alias("parts"))
    one, two = (teams.select("cluster", F.col("team").alias(t), F.col("parts").alias(f"{t}_parts")) for t in ("one", "two"))
    meetings = one.join(two, "cluster").where("one < two or (one = '' and two = '')")

    placed = teamed.join(teams, ["cluster", "team"])
    placed = placed.select("doc_id", "cluster", "team", F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"))
    left = placed.withColumnRenamed("team", "one").join(meetings, ["cluster", "one"]).withColumn("other", _numbers("two_parts"))
    right = placed.withColumnRenamed("team", "two").join(meetings.where("one != two"), ["cluster", "two"])
    right = right.withColumn("other", _numbers("one_parts"))
    same = F.col("one") == F.col("two")
    i = F.when(same, F.least("part", "other")).otherwise(F.col("part"))
    j = F.when(same, F.greatest("part", "other")).otherwise(F.col("other"))
    left = left.select("doc_id", F.xxhash64("cluster", "one", "two", i, j).alias("task"))
    return left.union(right.select("doc_id", F.xxhash64("cluster", "one", "two", "other", "part")))


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document that links reach.
    Reads ``doc_id`` and ``text``."""
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    schema = "doc_id long, n_shingles long, a long, b long, bands array<long>"
    sketches = stored(documents.mapInArrow(_sketches, schema), "ngram-sketches")
    # A set's first document stands for it; an empty set stands for itself.
    same = ["a", "b", "n_shingles"]
    firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("s"))
    bands = firsts.select("s.doc_id", "n_shingles", F.posexplode("s.bands").alias("band", "value"))
    met = bands.groupBy("band", "value").agg(F.min("doc_id").alias("first"), F.count("*").alias("candidates")).where("candidates > 1")
    met = bands.join(met, ["band", "value"]).groupBy("doc_id", "n_shingles", "first").agg(F.sum("candidates").alias("candidates"))
    met = stored(met, "ngram-candidates")
    clusters = connected_components(met.where("doc_id != first"), "doc_id", "first").toDF("doc_id", "cluster")
    clusters = clusters.join(met.groupBy("doc_id", "n_shingles").agg(F.sum("candidates").alias("candidates")), "doc_id")
    clusters = clusters.join(clusters.groupBy("cluster").agg(_blocks().alias("parts")), "cluster")
    clusters = stored(clusters.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")), "ngram-clusters")

    documents = among(documents, clusters)
    groups = connected_components(_links(documents, _first_tasks(clusters), percent), "x", "y")
    cut = clusters.where("parts > 1")
    if not cut.isEmpty():
        groups = stored(groups, "ngram-groups")
        links = _links(documents, _later_tasks(cut, groups), percent)
        groups = connected_components(links.union(groups), "x", "y")

    firsts = firsts.select(*same, F.col("s.doc_id").alias("node")).join(groups, "node", "left")
    firsts = firsts.select(*same, F.coalesce("component", "node").alias("component_id"))
    grouped = sketches.drop("bands").join(firsts, same, "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with the smallest ``doc_id`` of each near-duplicate group, and once if its
    row came more than once; rows without an id stay."""
    documents = without_repeated_rows(documents)
    copies = near_duplicate_groups(documents).where("component_id != doc_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*all_columns(documents))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
