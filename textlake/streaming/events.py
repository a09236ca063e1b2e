"""Structured Streaming over the search event stream.

Events arrive at least once and partly late. The stream is read from a folder of
delivered files; every micro-batch goes through ``foreachBatch``:

1. Within the batch, each ``event_id`` keeps its first arrival (smallest
   ``received_at``); copies carry the same content.
2. Events already stored are dropped. Copies share ``event_time``, so the check joins on
   ``(event_day, event_id)`` and dynamic partition pruning reads only the days the batch
   touches.
3. New events are appended to the event table, partitioned by ``event_day``. An event
   whose ``event_time`` is more than the allowed lateness behind the latest event time
   stored before the batch is marked ``too_late``; aggregates skip it and it is listed
   in the late-event table.
4. Derived tables are recomputed for the days that the batch's accepted events touch;
   days reached only by events too late are left alone.

Each step is idempotent for a given batch: a batch replayed after a failure replaces its
own events and rebuilds the same partitions from them. Sessions build on the stored
sessions, so they are kept as a versioned table, in which a stopped change has no
effect. Progress (the files consumed)
lives in the streaming checkpoint, so a restarted run resumes where the last one
committed, losing and repeating nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlake.functions import text as tx
from textlake.operators import sketches
from textlake.plans.text import apply_steps
from textlake.session import join_bounded, read_parquet_if_exists
from textlake.sources.tables import SEARCH_EVENT_SCHEMA
from textlake.sources.versions import VersionedTable

log = logging.getLogger("textlake")

LATENESS_SECONDS = 4 * 24 * 3600
SESSION_GAP_SECONDS = 30 * 60
EVENT_COLUMNS = ["event_id", "user_id", "event_time", "received_at", "keyword_id", "query"]
STORED_EVENT = """event_id long, user_id long, event_time timestamp, received_at timestamp, keyword_id long,
    query string, query_text string, too_late boolean, batch_id long, event_day date"""
SESSION = """user_id long, session_start timestamp, session_end timestamp, searches long, keywords long,
    end_day date"""


def event_day(ts: str = "event_time"):
    """UTC day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def event_hour(ts: str = "event_time"):
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def clean_event_query(df: DataFrame, source: str = "query_text", out: str = "query") -> DataFrame:
    """Search text made comparable: tags and addresses removed, lower-cased, squeezed."""
    steps = [tx.strip_html, tx.remove_urls, tx.lowercase, tx.squeeze_whitespace]
    return apply_steps(df.withColumn(out, F.col(source)), out, steps)


def read_event_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The search events of ``folder`` as a stream: every entry matching ``pattern``, be it one
    file or a folder of part files."""
    reader = spark.readStream.schema(SEARCH_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces the path is a glob, which may name single files as well as folders.
    return reader.parquet(f"{folder}/{{{pattern}}}")


class EventStore:
    """The table of accepted events (one row per event id) and its derived tables."""

    def __init__(self, spark: SparkSession, state_dir: str, lateness_seconds: int = LATENESS_SECONDS):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.lateness_seconds = lateness_seconds

    def path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def events(self, before_batch: int | None = None) -> DataFrame:
        """Stored events, optionally only those stored by batches before ``before_batch``."""
        stored = read_parquet_if_exists(self.spark, self.path("events"))
        if stored is None:
            return self.spark.createDataFrame([], STORED_EVENT)
        if before_batch is not None:
            stored = stored.where(F.col("batch_id") < before_batch)
        return stored

    def latest_event_us(self, before_batch: int) -> int | None:
        """The latest event time (microseconds) stored by batches before ``before_batch``.

        Each batch records its high mark in a one-row table of its own, so this reads as
        many rows as there were batches instead of scanning the stored events.
        """
        marks = read_parquet_if_exists(self.spark, self.path("latest"))
        if marks is None:
            row = self.events(before_batch).agg(F.max(F.unix_micros("event_time"))).first()
        else:
            row = marks.where(F.col("batch_id") < before_batch).agg(F.max("max_event_us")).first()
        return None if row[0] is None else int(row[0])

    def ingest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's first arrivals not stored by earlier batches; return them.

        Copies of an event share its event time, so only the stored days that the
        batch's events fall on are read to find events already stored. The rows go to
        the batch's own folder, replaced if the batch runs again.
        """
        cols = [c for c in batch.columns if c not in ("event_id", "received_at")]
        first = batch.groupBy("event_id").agg(F.min(F.struct("received_at", *cols)).alias("_f"))
        first = first.select("event_id", "_f.*")
        first = clean_event_query(first).withColumn("event_day", event_day())
        first = first.persist()
        latest_us = self.latest_event_us(batch_id)
        # Calendar days of one batch: a short list.
        days = [r[0] for r in first.select("event_day").distinct().collect()]
        prior = self.events(before_batch=batch_id).where(F.col("event_day").isin(days)).select("event_day", "event_id")
        fresh = first.join(prior, ["event_day", "event_id"], "left_anti")
        if latest_us is None:
            too_late = F.lit(False)
        else:
            too_late = F.unix_micros("event_time") < F.lit(latest_us - self.lateness_seconds * 1_000_000)
        new = fresh.withColumn("too_late", too_late)
        new = new.select(*EVENT_COLUMNS, "query_text", "event_day", "too_late").cache()
        pieces = file_pieces(new.count())
        path = f"{self.path('events')}/batch_id={batch_id}"
        by_partition(new, "event_day", pieces, "event_id").write.mode("overwrite").partitionBy("event_day").parquet(path)
        batch_max = new.agg(F.max(F.unix_micros("event_time"))).first()[0]
        marks = [x for x in (latest_us, batch_max) if x is not None]
        if marks:
            mark = self.spark.createDataFrame([(max(marks),)], "max_event_us long")
            mark.write.mode("overwrite").parquet(f"{self.path('latest')}/batch_id={batch_id}")
        first.unpersist()
        return new


# Rows per written file that a batch aims at; a partition value with more rows in one
# batch is split over several files (and tasks).
ROWS_PER_FILE = 1_000_000


def file_pieces(rows: int) -> int:
    """How many pieces to cut each partition value into for a batch of ``rows`` rows."""
    return max(1, -(-rows // ROWS_PER_FILE))


def by_partition(df: DataFrame, partition: str, pieces: int, spread_by: str) -> DataFrame:
    """Rows grouped by ``partition`` value before a partitioned write, so each value is
    written as a few files rather than one file per task. A value is cut into
    ``pieces`` by a hash of ``spread_by``, so a busy day never lands in a single task."""
    if pieces <= 1:
        return df.repartition(partition)
    return df.repartition(partition, F.pmod(F.xxhash64(spread_by), F.lit(pieces)))


def _overwrite_partitions(df: DataFrame, path: str, partition: str, pieces: int, spread_by: str) -> None:
    (
        by_partition(df, partition, pieces, spread_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def hourly_keyword_counts(events: DataFrame) -> DataFrame:
    """Searches and distinct users per (hour, keyword) from accepted events."""
    ok = events.where(~F.col("too_late") & F.col("keyword_id").isNotNull())
    return ok.groupBy(event_hour().alias("hour"), "keyword_id").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users")
    )


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions of each user: a gap of more than ``gap_seconds`` starts a new one.

    No window ever holds all events of one user (an automated user may send a large
    share of the stream). Events are windowed per (user, hour): each event finds the
    previous event of its hour, and the first event of an hour finds the last event of
    the user's previous active hour from a per-hour summary (one row per user and hour,
    so the per-user window there is small). Session starts are marked from those gaps;
    an hour without a start continues the session carried from earlier hours. Events
    are then aggregated by (user, session start).
    """
    ok = events.where(~F.col("too_late")).select("user_id", "event_time", "event_id", "keyword_id")
    ok = ok.withColumn("_chunk", F.floor(F.unix_seconds("event_time") / chunk_seconds))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy("event_time", "event_id")
    by_chunk = Window.partitionBy("user_id").orderBy("_chunk")
    ok = ok.withColumn("_prev", F.lag("event_time").over(in_chunk))
    chunks = ok.groupBy("user_id", "_chunk").agg(F.max("event_time").alias("_last"))
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(by_chunk))
    ev = ok.join(chunks.select("user_id", "_chunk", "_prev_last"), ["user_id", "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    gap = F.unix_micros("event_time") - F.unix_micros(prev)
    ev = ev.withColumn("_start", F.when(prev.isNull() | (gap > gap_seconds * 1_000_000), F.col("event_time")))
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_local", F.last("_start", ignorenulls=True).over(upto))
    starts = ev.groupBy("user_id", "_chunk").agg(F.max("_start").alias("_chunk_start"))
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.withColumn("_carry", F.last("_chunk_start", ignorenulls=True).over(before))
    ev = ev.join(starts.select("user_id", "_chunk", "_carry"), ["user_id", "_chunk"])
    ev = ev.withColumn("session_start", F.coalesce(F.col("_local"), F.col("_carry")))
    return ev.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("searches"),
        F.countDistinct("keyword_id").alias("keywords"),
    )


def distinct_users_per_keyword_day(events: DataFrame) -> DataFrame:
    """Estimated distinct users per (day, keyword); small groups counted exactly."""
    ok = events.where(~F.col("too_late") & F.col("keyword_id").isNotNull())
    keyed = ok.select(F.struct(F.col("event_day").alias("day"), "keyword_id").alias("_g"), "user_id")
    est = sketches.distinct_per_group(keyed, "_g", "user_id", out="users")
    return est.select(F.col("_g.day").alias("day"), F.col("_g.keyword_id").alias("keyword_id"), "users")


def hot_terms_by_hour(events: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most searched terms of each hour, with their counts."""
    ok = events.where(~F.col("too_late") & F.col("query").isNotNull() & (F.col("query") != ""))
    counts = ok.groupBy(event_hour().alias("hour"), F.col("query").alias("term")).agg(
        F.count(F.lit(1)).alias("searches_estimate")
    )
    order = Window.partitionBy("hour").orderBy(F.col("searches_estimate").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "term", "searches_estimate")


# Derived tables, partitioned by event day: how each is computed from the stored events of
# whole days, the column that tells a row's day, and the one whose hash cuts a busy day
# into pieces.
DERIVED: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]] = {
    "hourly_keyword_counts": (hourly_keyword_counts, "hour", "keyword_id"),
    "distinct_users_per_keyword_day": (distinct_users_per_keyword_day, "day", "keyword_id"),
    "hot_terms_by_hour": (hot_terms_by_hour, "hour", "term"),
}


# Margin on day bounds taken from driver-side timestamps, which Python renders in the
# local time zone rather than UTC.
ONE_DAY = dt.timedelta(days=1)


class SessionTable:
    """User sessions kept current batch by batch, with work that follows the batch.

    A new event can only change the sessions of its own user that lie within the gap of
    it. Per user of the batch, the *envelope* runs from its earliest new event minus the
    gap to its latest plus the gap; the stored sessions that overlap it are *affected*.
    The affected sessions and the new events span a window that no other session reaches
    into, so the sessions inside it are recomputed from the stored events of the window
    (read with pruning by event day) and replace the affected ones.

    The table is partitioned by the day a session ends. Affected sessions end no earlier
    than the envelope starts, and a new event is never more than the allowed lateness
    behind the stream, so only the last few day partitions are read and rewritten, a day
    whose last session moved on to the next day included. Batch ``b`` makes version
    ``b + 1`` of the table from the versions before it, also when it is replayed.

    While no session is stored yet (the first batch, or a table added to a running
    stream), the sessions are computed once from all stored events.

    A user who never pauses for the gap has one session that keeps growing; its window
    then covers the whole session, whose events are read again in each batch that
    extends it.
    """

    def __init__(self, store: EventStore, gap_seconds: int = SESSION_GAP_SECONDS):
        self.store = store
        self.gap_seconds = gap_seconds
        self.table = VersionedTable(store.spark, store.path("user_sessions"), SESSION, "end_day")

    def sessions(self) -> DataFrame:
        return self.table.read()

    def refresh(self, new: DataFrame, batch_id: int) -> None:
        if self.table.version(batch_id) is None:
            # No session stored yet: every stored event is new to the table.
            recomputed = user_sessions(self.store.events(), self.gap_seconds)
            self.table.replace(recomputed.withColumn("end_day", event_day("session_end")), version=batch_id + 1)
            return
        stored = self.table.read(upto=batch_id)
        gap = F.expr(f"INTERVAL {self.gap_seconds} SECONDS")
        fresh = new.where(~F.col("too_late"))
        envelope = fresh.groupBy("user_id").agg(
            (F.min("event_time") - gap).alias("_lo"), (F.max("event_time") + gap).alias("_hi")
        )
        envelope = envelope.persist()
        first_lo = envelope.agg(F.min("_lo")).first()[0]
        if first_lo is None:
            envelope.unpersist()
            return
        keys = ["user_id", "session_start"]
        recent = stored.where(F.col("end_day") >= F.lit(first_lo.date() - ONE_DAY))
        affected = join_bounded(recent, envelope, "user_id").where(
            (F.col("session_end") >= F.col("_lo")) & (F.col("session_start") <= F.col("_hi"))
        ).select(*keys, "session_end", "end_day").persist()
        spans = envelope.select("user_id", (F.col("_lo") + gap).alias("_from"), (F.col("_hi") - gap).alias("_to"))
        spans = spans.unionByName(
            affected.select("user_id", F.col("session_start").alias("_from"), F.col("session_end").alias("_to"))
        )
        window = spans.groupBy("user_id").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")).persist()
        bounds = window.agg(F.min("_from"), F.max("_to")).first()
        events = self.store.events().where(
            F.col("event_day").between(F.lit(bounds[0].date() - ONE_DAY), F.lit(bounds[1].date() + ONE_DAY))
        )
        events = join_bounded(events, window, "user_id").where(
            F.col("event_time").between(F.col("_from"), F.col("_to"))
        )
        recomputed = user_sessions(events, self.gap_seconds).withColumn("end_day", event_day("session_end")).persist()
        days = affected.select("end_day").unionByName(recomputed.select("end_day")).distinct()
        kept = stored.join(F.broadcast(days), "end_day", "left_semi").join(affected.select(*keys), keys, "left_anti")
        contents = kept.unionByName(recomputed.select(*kept.columns))
        self.table.replace(contents, days, version=batch_id + 1)
        for frame in (envelope, window, affected, recomputed):
            frame.unpersist()


class EventStream:
    """Runs the event stream into an ``EventStore`` and keeps derived tables current."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        derived: Sequence[str] = (),
        sinks: Sequence[Callable[[DataFrame, int], None]] = (),
    ):
        self.store = EventStore(spark, state_dir)
        self.sessions = SessionTable(self.store) if "user_sessions" in derived else None
        self.derived = [name for name in derived if name != "user_sessions"]
        self.sinks = list(sinks)

    def _refresh(self, days: DataFrame) -> None:
        part = self.store.events().join(F.broadcast(days), "event_day", "left_semi")
        pieces = file_pieces(part.count())
        for name in self.derived:
            compute, time, spread_by = DERIVED[name]
            result = compute(part).withColumn("event_day", event_day(time) if time == "hour" else F.col(time))
            _overwrite_partitions(result, self.store.path(name), "event_day", pieces, spread_by)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = self.store.ingest(batch, batch_id)
        n = new.count()
        late = new.where("too_late").select(*EVENT_COLUMNS)
        late.write.mode("overwrite").parquet(f"{self.store.path('too_late')}/batch_id={batch_id}")
        for sink in self.sinks:
            sink(new, batch_id)
        days = new.where("NOT too_late").select("event_day").distinct().persist()
        if self.derived and not days.isEmpty():
            self._refresh(days)
        if self.sessions is not None:
            self.sessions.refresh(new, batch_id)
        log.info("event stream batch %s: %s new events", batch_id, n)
        new.unpersist()
        days.unpersist()

    def run(self, source: DataFrame) -> None:
        """Process every available file, then stop (resumable from the checkpoint)."""
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.store.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def table(self, name: str) -> DataFrame:
        if name == "events":
            return self.store.events().select(*EVENT_COLUMNS)
        if name == "too_late":
            return self.store.events().where("too_late").select(*EVENT_COLUMNS)
        if name == "user_sessions":
            return SessionTable(self.store).sessions().drop("end_day")
        stored = read_parquet_if_exists(self.store.spark, self.store.path(name))
        if stored is None:  # no accepted event yet
            return DERIVED[name][0](self.store.events())
        return stored.drop("event_day")
