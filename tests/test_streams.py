"""Streaming jobs checked against batch computations over the same events, and against
restarts: files delivered in two steps give the same tables as one delivery, and a rerun
reads nothing twice."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from textlake.plans import reports, streams
from textlake.session import checkpoint_root
from textlake.sources import tables as T
from textlake.streaming.catalogue import CatalogueStream, read_change_stream
from textlake.streaming.events import EventStream, clean_event_query, read_event_stream


def first_arrivals(spark, folder):
    """One row per event id (its smallest received_at), with the cleaned query."""
    events = T.search_events(spark, folder)
    rows = sorted(events.collect(), key=lambda r: (r.event_id, r.received_at))
    first = {}
    for r in rows:
        first.setdefault(r.event_id, r)
    df = spark.createDataFrame(list(first.values()), events.schema)
    return {r.event_id: r for r in clean_event_query(df).collect()}


@pytest.fixture(scope="module")
def events(spark, sf001):
    return first_arrivals(spark, sf001)


def hour_of(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def test_ingest_keeps_each_event_once_from_its_first_arrival(spark, sf001, events):
    got = streams.stream_ingest_search_events(spark, sf001).collect()
    assert len(got) == len({r.event_id for r in got}) == len(events)
    for r in got:
        e = events[r.event_id]
        assert (r.user_id, r.event_time, r.received_at, r.keyword_id, r.query) == (
            e.user_id,
            e.event_time,
            e.received_at,
            e.keyword_id,
            e.query,
        )
    again = streams.stream_ingest_search_events(spark, sf001).count()
    assert again == len(events)


def test_hourly_keyword_counts_equal_batch_counts(spark, sf001, events):
    searches, users = Counter(), defaultdict(set)
    for e in events.values():
        if e.keyword_id is not None:
            k = (hour_of(e.event_time), e.keyword_id)
            searches[k] += 1
            users[k].add(e.user_id)
    got = {(r.hour, r.keyword_id): (r.searches, r.users) for r in streams.stream_hourly_keyword_counts(spark, sf001).collect()}
    assert got == {k: (searches[k], len(users[k])) for k in searches}


def sequential_sessions(events):
    """Sessions by walking each user's events in time order."""
    per_user = defaultdict(list)
    for e in events.values():
        per_user[e.user_id].append(e)
    expected = {}
    gap = dt.timedelta(minutes=30)
    for user, evs in per_user.items():
        evs.sort(key=lambda e: (e.event_time, e.event_id))
        start, prev, members = None, None, []
        for e in evs + [None]:
            if e is None or (prev is not None and e.event_time - prev > gap):
                kws = {m.keyword_id for m in members if m.keyword_id is not None}
                expected[(user, start)] = (prev, len(members), len(kws))
                if e is None:
                    break
                start, members = None, []
            if start is None:
                start = e.event_time
            members.append(e)
            prev = e.event_time
    return expected


def test_sessions_equal_a_sequential_scan(spark, sf001, events):
    expected = sequential_sessions(events)
    got = {
        (r.user_id, r.session_start): (r.session_end, r.searches, r.keywords)
        for r in streams.stream_user_sessions(spark, sf001).collect()
    }
    assert got == expected


def test_hot_terms_meet_the_error_bounds(spark, sf001, events):
    per_hour = defaultdict(Counter)
    for e in events.values():
        if e.query:
            per_hour[hour_of(e.event_time)][e.query] += 1
    got = defaultdict(dict)
    for r in streams.hot_terms_by_hour_stream(spark, sf001).collect():
        got[r.hour][r.rank] = (r.term, r.searches_estimate)
    assert set(got) == set(per_hour)
    for hour, counts in per_hour.items():
        h = sum(counts.values())
        exact_top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        assert sorted(got[hour]) == list(range(1, len(exact_top) + 1))
        for rank, (term, estimate) in got[hour].items():
            assert abs(estimate - counts[term]) <= 0.01 * h
            assert abs(counts[term] - exact_top[rank - 1][1]) <= 0.02 * h


def test_distinct_users_per_keyword_day(spark, sf001, events):
    users = defaultdict(set)
    for e in events.values():
        if e.keyword_id is not None:
            users[(e.event_time.date(), e.keyword_id)].add(e.user_id)
    got = {(r.day, r.keyword_id): r.users for r in streams.approx_distinct_users_per_keyword(spark, sf001).collect()}
    assert set(got) == set(users)
    for k, us in users.items():
        assert abs(got[k] - len(us)) <= (0 if len(us) < 100 else 0.05 * len(us))


def test_catalogue_stream_equals_batch_merge(spark, sf001):
    got = streams.stream_keyword_changes_upsert(spark, sf001).collect()
    expected = reports.merge_keyword_changes(spark, sf001).collect()
    assert sorted(got) == sorted(expected)


def test_scored_events_once_each_with_known_categories(spark, sf001, events):
    got = streams.score_search_events_stream(spark, sf001).collect()
    with_text = {k for k, e in events.items() if e.query_text is not None}
    assert sorted(r.event_id for r in got) == sorted(with_text)
    categories = {r.category for r in T.query_reports(spark, sf001).select("category").distinct().collect()}
    known = {r.keyword_id for r in T.ad_keywords(spark, sf001).select("keyword_id").collect()}
    for r in got:
        assert r.predicted_category in categories
        kid = events[r.event_id].keyword_id
        assert (r.similarity is None) == (kid is None or kid not in known)
        assert r.similarity is None or 0.0 <= r.similarity <= 1.0


def _deliver_in_two_steps(spark, table, name):
    """Cut ``table`` at its middle arrival time into two files, written to a fresh
    folder of the session's checkpoint folder. Returns the stream folder and a callable
    that delivers step 1 (the earlier arrivals) or step 2 (the rest) into it."""
    root = f"{checkpoint_root(spark)}/test-deliveries/{name}"
    times = sorted(r.received_at for r in table.select("received_at").collect())
    cut = times[len(times) // 2]
    table.where(F.col("received_at") <= F.lit(cut)).coalesce(1).write.parquet(root + "/step1")
    table.where(F.col("received_at") > F.lit(cut)).coalesce(1).write.parquet(root + "/step2")
    stream_dir = root + "/stream"

    def deliver(step):
        spark.read.parquet(f"{root}/{step}").coalesce(1).write.mode("append").parquet(stream_dir)

    return stream_dir, deliver


def test_event_stream_restart_gives_the_one_delivery_result(spark, odd):
    events = T.search_events(spark, odd)
    src, deliver = _deliver_in_two_steps(spark, events, "events")
    state = f"{checkpoint_root(spark)}/test-state/events-two-steps"
    deliver("step1")
    derived = ["hourly_keyword_counts", "user_sessions"]
    EventStream(spark, state, derived=derived).run(read_event_stream(spark, src))
    deliver("step2")
    stream = EventStream(spark, state, derived=derived)
    stream.run(read_event_stream(spark, src))
    stream.run(read_event_stream(spark, src))
    got = stream.table("events").collect()
    expected = first_arrivals(spark, odd)
    assert sorted(r.event_id for r in got) == sorted(expected)
    for r in got:
        assert r.received_at == expected[r.event_id].received_at
    counts = Counter()
    for e in expected.values():
        if e.keyword_id is not None:
            counts[(hour_of(e.event_time), e.keyword_id)] += 1
    hourly = {(r.hour, r.keyword_id): r.searches for r in stream.table("hourly_keyword_counts").collect()}
    assert hourly == dict(counts)
    sessions = {
        (r.user_id, r.session_start): (r.session_end, r.searches, r.keywords)
        for r in stream.table("user_sessions").collect()
    }
    assert sessions == sequential_sessions(expected)


def test_catalogue_stream_restart_gives_the_batch_merge(spark, odd):
    changes = T.keyword_changes(spark, odd)
    src, deliver = _deliver_in_two_steps(spark, changes, "changes")
    state = f"{checkpoint_root(spark)}/test-state/changes-two-steps"
    catalogue = T.ad_keywords(spark, odd)
    deliver("step1")
    CatalogueStream(spark, state, catalogue).run(read_change_stream(spark, src))
    deliver("step2")
    stream = CatalogueStream(spark, state, catalogue)
    stream.run(read_change_stream(spark, src))
    stream.run(read_change_stream(spark, src))
    expected = reports.merge_keyword_changes(spark, odd).collect()
    assert sorted(stream.current().collect()) == sorted(expected)


def test_streams_read_tables_stored_as_part_files(spark, tiny, tmp_path):
    from textlake.plans import streams

    for name in ("search_events", "keyword_changes", "ad_keywords"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.stream_ingest_search_events, streams.stream_keyword_changes_upsert):
        one, parts = job(spark, tiny), job(spark, str(tmp_path))
        assert one.count() == parts.count() > 0
        assert one.exceptAll(parts.select(*one.columns)).count() == 0


def test_a_folder_without_finished_files_counts_as_not_written(spark, tmp_path):
    from textlake.session import read_parquet_if_exists

    (tmp_path / "table" / "_temporary" / "0").mkdir(parents=True)
    assert read_parquet_if_exists(spark, str(tmp_path / "table")) is None
