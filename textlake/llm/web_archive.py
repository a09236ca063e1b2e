"""Content-addressed web archive: WARC record headers and payloads stored apart.

Every payload is stored once under its SHA-256 digest; every record keeps its exact header
bytes and the digest of its payload. Joining the two gives the original records back.
Copies meet as digests: only one payload per digest and task is shuffled.

A null payload counts as empty. Of records with equal payloads the one with the largest id
is the response; the others are revisits of it. Payloads below ``min_revisit_bytes`` are
always stored as responses.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.session import work_dir

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base 32: five hexadecimal digits hold four of it."""
    digest = F.sha1(data)
    groups = [F.conv(F.substring(digest, 5 * g + 1, 5), 16, 10).cast("int") for g in range(8)]
    digits = [F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)]
    return F.concat(*digits)


def _header(kind: Column, record: Column, url: Column, digest: Column, refers_to: Column, length: Column) -> Column:
    """The exact header bytes of a record, with the HTTP header that opens its block."""
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))
    one_line = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", "")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.lit("<urn:page:"), record, F.lit(">")),
        line("WARC-Target-URI", one_line),
        line("WARC-Payload-Digest", F.lit("sha1:"), digest),
        F.when(refers_to.isNotNull(), line("WARC-Refers-To", F.lit("<urn:page:"), refers_to, F.lit(">"))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (length + len(HTTP_HEADER)).cast("string")),
        F.lit(CRLF + HTTP_HEADER),
    ).cast("binary")


def write_archive(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", min_revisit_bytes: int = 0
) -> None:
    """Store each row of ``pages`` as one record in a new archive at ``path``.

    Ids must be unique; a record without one is a response of its own. Other columns are not read.
    """
    body = F.coalesce(pages[payload].cast("binary"), F.lit(b""))
    pages = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), body.alias("payload"))
    address = F.sha2("payload", 256).alias("address")

    stored = pages.groupBy(address).agg(F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")

    keys = pages.select("page_id", "url", address, base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("length"))
    latest = keys.groupBy("address").agg(F.max("page_id").alias("response_id"))
    keys = keys.join(latest, "address")
    revisit = (F.col("page_id") != F.col("response_id")) & (F.col("length") >= min_revisit_bytes)
    header = _header(
        F.when(revisit, "revisit").otherwise("response"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.col("url"),
        F.col("digest"),
        F.when(revisit, F.col("response_id").cast("string")),
        F.when(revisit, 0).otherwise(F.col("length")),
    )
    keys.select(header.alias("header"), "address").write.option("compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: fields parsed from the headers, the exact ``header``, the
    ``payload`` and ``payload_bytes``. A payload that no longer matches its digest stops
    the read with an error."""
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("address")
    payloads = payloads.select(
        "address",
        "payload",
        F.when(sound, F.octet_length("payload").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("long"))
        .alias("payload_bytes"),
    )
    head = F.col("header").cast("string")
    field = lambda pattern: F.nullif(F.regexp_extract(head, rf"\r\n{pattern}\r\n", 1), F.lit(""))
    headers = spark.read.parquet(f"{path}/headers").select(
        "header",
        "address",
        field("WARC-Record-ID: <urn:page:([^>]*)>").cast("long").alias("page_id"),
        field("WARC-Type: (.*)").alias("record_type"),
        field("WARC-Target-URI: (.*)").alias("url"),
        field("WARC-Payload-Digest: sha1:(.*)").alias("payload_digest"),
        field("WARC-Refers-To: <urn:page:([^>]*)>").cast("long").alias("refers_to"),
    )
    return headers.join(payloads, "address")


def record_bytes(records: DataFrame) -> Column:
    """The complete record as it stands in a WARC file; a revisit has no payload."""
    body = F.when(records["record_type"] == "response", records["payload"]).otherwise(F.lit(b""))
    return F.concat(records["header"], body, F.lit((CRLF * 2).encode()))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every fetched page to a new archive, read it back and describe each record."""
    path = f"{work_dir(spark, 'web-archive', folder)}/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
