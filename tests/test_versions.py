"""Stored tables that change all at once, and the jobs that keep their state in them, also
when a run is stopped midway."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textlake.plans import reports
from textlake.session import work_dir
from textlake.sources import tables as T
from textlake.sources.staging import IncrementalReportLoad
from textlake.sources.versions import VersionedTable
from textlake.streaming.events import EventStream, SessionTable

SCHEMA = "day date, n long"
MONDAY, TUESDAY = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


def contents(table, **upto):
    return sorted(map(tuple, table.read(**upto).collect()), key=str)


def test_only_touched_partitions_change_and_can_become_empty(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    assert contents(table) == []
    table.replace(frame(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.replace(frame(spark, (TUESDAY, 4)), frame(spark, (TUESDAY, 0), (MONDAY, 0)).select("day"))
    assert contents(table) == sorted([(TUESDAY, 4), (None, 3)], key=str)
    table.replace(frame(spark), frame(spark, (None, 0)).select("day"))
    assert contents(table) == [(TUESDAY, 4)]
    assert len(contents(table, upto=0)) == 3


def test_a_finished_version_is_not_written_again(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    table.replace(frame(spark, (MONDAY, 1)), version=1)
    table.replace(frame(spark, (MONDAY, 2)), version=1)
    assert contents(table) == [(MONDAY, 1)]


def test_a_change_stopped_before_its_list_has_no_effect(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, f"{tmp_path}/t", SCHEMA, "day")
    table.replace(frame(spark, (MONDAY, 1), (TUESDAY, 2)))
    with monkeypatch.context() as stopped:
        stopped.setattr("textlake.sources.versions.matching_paths", _stop_after_data)
        with pytest.raises(InterruptedError):
            table.replace(frame(spark, (MONDAY, 5)), frame(spark, (MONDAY, 0)).select("day"))
    assert contents(table) == [(MONDAY, 1), (TUESDAY, 2)]
    table.replace(frame(spark, (TUESDAY, 6)), frame(spark, (TUESDAY, 0)).select("day"))
    assert contents(table) == [(MONDAY, 1), (TUESDAY, 6)]


def _stop_after_data(spark, pattern):
    """Stands in for a run that ends once the new partitions are written."""
    from textlake.session import matching_paths

    if "/data/" in pattern:
        raise InterruptedError
    return matching_paths(spark, pattern)


def events_at(spark, *times):
    """Events of one user, invented for the test."""
    rows = [(i, 1, t, t, "shoes", 7, None, None, None, None) for i, t in times]
    return spark.createDataFrame(rows, T.SEARCH_EVENT_SCHEMA)


LATE_EVENING, AFTER_MIDNIGHT = dt.datetime(2026, 1, 5, 23, 50), dt.datetime(2026, 1, 6, 0, 10)


def sessions(stream):
    return [(r.session_start, r.session_end, r.searches) for r in stream.table("user_sessions").collect()]


def test_a_session_across_midnight_in_two_batches_is_one_row(spark, tmp_path, monkeypatch):
    stream = EventStream(spark, f"{tmp_path}/s", derived=["user_sessions"])
    stream.process(events_at(spark, (1, LATE_EVENING)), 0)
    second = events_at(spark, (2, AFTER_MIDNIGHT))
    with monkeypatch.context() as stopped:
        stopped.setattr("textlake.sources.versions.matching_paths", _stop_after_data)
        with pytest.raises(InterruptedError):
            stream.process(second, 1)
    for _ in range(2):  # the stopped batch again, then the same batch once more
        stream.process(second, 1)
        assert sessions(stream) == [(LATE_EVENING, AFTER_MIDNIGHT, 2)]


def test_an_empty_first_delivery_leaves_empty_tables(spark, tmp_path):
    names = ["user_sessions", "hourly_keyword_counts", "distinct_users_per_keyword_day", "hot_terms_by_hour"]
    stream = EventStream(spark, f"{tmp_path}/s", derived=names)
    stream.process(events_at(spark), 0)
    assert [stream.table(n).count() for n in ["events", "too_late", *names]] == [0] * 6
    stream.process(events_at(spark, (1, LATE_EVENING)), 1)
    assert [stream.table(n).count() for n in ["events", "too_late", *names]] == [1, 0, 1, 1, 1, 1]
    assert isinstance(stream.sessions, SessionTable)


def test_a_stopped_load_is_resumed(spark, odd, tmp_path, monkeypatch):
    delivered = T.query_reports(spark, odd)
    load = IncrementalReportLoad(spark, f"{tmp_path}/load", buckets=4)
    load.run(delivered, max_files=2)
    before = load.current().count()
    with monkeypatch.context() as stopped:
        stopped.setattr("textlake.sources.versions.matching_paths", _stop_after_data)
        with pytest.raises(InterruptedError):
            load.run(delivered, max_files=2)
    assert load.current().count() == before
    load.run_all(delivered)
    keys = ["line_id", "loaded_at", "clicks"]
    assert sorted(load.current().select(*keys).collect()) == sorted(
        reports.latest_report_lines(spark, odd).select(*keys).collect()
    )


def test_daily_totals_rewrite_only_the_days_of_new_files(spark, odd, tmp_path):
    delivered = T.query_reports(spark, odd).where("report_date is not null")
    last_day = delivered.agg(F.max("report_date")).first()[0]
    extra = delivered.where(F.col("report_date") == F.lit(last_day)).limit(1)
    extra = extra.withColumn("line_id", F.lit(-1).cast("long")).withColumn("source_file", F.lit("later file"))
    state = f"{tmp_path}/daily"
    first = reports.refresh_daily_totals(spark, delivered, state).agg(F.sum("lines")).first()[0]
    for _ in range(2):
        again = reports.refresh_daily_totals(spark, delivered.unionByName(extra), state)
        assert again.agg(F.sum("lines")).first()[0] == first + 1
    table = VersionedTable(spark, f"{state}/days", reports.DAILY_COLUMNS, "report_date")
    assert table.version() == 1
    assert [f for f, v in table._folders(1).items() if v == 1] == [f"report_date={last_day}"]


def test_validation_stores_passing_and_failing_lines_and_counts(spark, odd):
    for _ in range(2):
        failing = reports.validate_report_rows(spark, odd)
        out = work_dir(spark, "validate_report_rows", odd)
        passing = spark.read.parquet(f"{out}/validated")
        assert passing.count() + failing.count() == T.query_reports(spark, odd).select(*T.REPORT_KEY).distinct().count()
        counts = {r.reason: r.lines for r in spark.read.parquet(f"{out}/reason_counts").collect()}
        expected = failing.select(F.explode("reasons").alias("r")).groupBy("r").count().collect()
        assert counts == {r["r"]: r["count"] for r in expected}
    assert set(passing.columns) == set(T.REPORT_SCHEMA.names)


def test_merging_the_same_changes_again_changes_nothing(spark, odd):
    once = reports.merge_keyword_changes(spark, odd).collect()
    again = reports.merge_keyword_changes(spark, odd).collect()
    assert sorted(once, key=str) == sorted(again, key=str)
