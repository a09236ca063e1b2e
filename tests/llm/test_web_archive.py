"""Archive round trips over small pages, with copies, nulls and clashing columns."""

from __future__ import annotations

import base64
import hashlib
import uuid

import pytest

from textlake.llm import web_archive
from textlake.session import work_dir

PAGES = [
    (1, "http://a.example/", "<p>one</p>", "x"),
    (2, "http://b.example/\r\nX: y", "<p>one</p>", "x"),
    (3, None, None, "x"),
    (4, "http://c.example/", "", "x"),
    (5, "http://d.example/", "é漢" * 50_000, "x"),
]


@pytest.fixture()
def path(spark):
    return f"{work_dir(spark, 'archive-test')}/{uuid.uuid4().hex}"


def test_round_trip(spark, path):
    web_archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string"), path)
    records = web_archive.read_archive(spark, path)
    rows = {r.page_id: r for r in records.select("*", web_archive.record_bytes(records).alias("record")).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for page_id, _, html, _ in PAGES:
        payload, row = (html or "").encode(), rows[page_id]
        assert bytes(row.payload) == payload and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("revisit" if row.refers_to else "response")
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        assert f"Content-Length: {len(block) - 4}".encode() in head
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_small_payloads_can_all_be_responses(spark, path):
    web_archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string"), path, min_revisit_bytes=1)
    assert {r.page_id for r in web_archive.read_archive(spark, path).where("record_type = 'revisit'").collect()} == {1}


def test_empty_table(spark, path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_archive(spark, path).count() == 0


def test_a_page_without_an_id_is_a_response(spark):
    path = f"{work_dir(spark, 'archive-test')}/{uuid.uuid4().hex}"
    rows = [(None, "u", "same"), (None, "v", "alone"), (3, "w", "same"), (2, "x", "same")]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {(r.url, r.page_id, r.record_type, r.refers_to, bytes(r.payload)) for r in web_archive.read_archive(spark, path).collect()}
    assert got == {
        ("u", None, "response", None, b"same"), ("v", None, "response", None, b"alone"),
        ("w", 3, "response", None, b"same"), ("x", 2, "revisit", 3, b"same"),
    }
