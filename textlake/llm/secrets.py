"""Secret scan: a keyword automaton finds where a secret may start, an anchored pattern
decides there, and kinds that carry a checksum must have a valid one.

The automaton reads each text once, however many kinds there are. Long hexadecimal runs
have no keyword, so one plain pattern looks for them. Texts are scanned whole, in Arrow
batches next to the data; there is no shuffle. Positions count code points; ends are
exclusive. Null and empty texts hold no secrets.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checked_token", "private_key")
SPANS_TYPE = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

HEX_RUN = re.compile(r"[0-9a-f]{16,}")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Prefix, 30 random characters and their CRC-32 in six base-62 digits.
CHECKED_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----")

# Keyword (in lower case) and the kind whose pattern starts with it.
KEYWORDS = {
    "password": "assign",
    "passwd": "assign",
    "secret": "assign",
    "token": "assign",
    "api_key": "assign",
    "apikey": "assign",
    "akia": "access",
    "ghp_": "checked_token",
    "gho_": "checked_token",
    "ghu_": "checked_token",
    "ghs_": "checked_token",
    "ghr_": "checked_token",
    "npm_": "checked_token",
    "-----begin ": "private_key",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked_token": CHECKED_TOKEN, "private_key": PRIVATE_KEY}

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def token_checksum(body: str) -> str:
    """The six base-62 digits that close a checked token with this ``body``."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    if kind == "checked_token":
        return token_checksum(match[1]) == match[2]
    return True


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def scan_text(text: str | None) -> list[tuple[str, int, int]]:
    """The secrets of one text as (kind, start, end), by start and then kind."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters grow in lower case and would shift positions
        lowered = text.translate(ASCII_LOWER)
    spans = [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    starts = sorted((end - length + 1, kind) for end, (length, kind) in _automaton().iter(lowered))
    taken = dict.fromkeys(PATTERNS, 0)
    for start, kind in starts:
        if start >= taken[kind] and (match := PATTERNS[kind].match(text, start)):
            taken[kind] = match.end()  # a match that fails its check still uses up its characters
            if _is_secret(kind, match):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS_TYPE)
def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in scan_text(text)])


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``df`` with the secrets of each text in column ``output`` (replacing one of that
    name), an array of kind, start and end."""
    return df.withColumn(output, secret_spans(F.coalesce(df[text], F.lit(""))))


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    def redact(text: str | None) -> str | None:
        kept, at = [], 0
        for kind, start, end in scan_text(text):
            if start >= at:
                kept += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join([*kept, text[at:]]) if at else text

    return texts.map(redact)


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with each secret in ``text`` replaced by its kind in brackets; overlapping
    secrets become one. Texts without secrets, and nulls, stay as they are."""
    return df.withColumn(text, _redacted(df[text]))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets found by kind, a digest of the basic kinds' spans, all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents).select("doc_id", "secrets")
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(of_kind, BASE_KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans")
    )
