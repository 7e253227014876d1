"""Secrets in texts: strong patterns, and weak parts that only count together.

Strong findings stand alone: a long value assigned to a password-like name, an access key
id, a long hexadecimal number. A short password, a user name or an endpoint is everyday
text by itself. Such weak parts are joined by position, each with the parts of the other
kinds within reach in the same paragraph, and are reported only if they complete a login:
an identifier with a secret, and an endpoint with both.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Strong kinds, in the order in which spans with the same start are listed.
STRONG = ("assign", "access", "hex")
#: Code points between two parts of one login at most.
REACH = 200

_SECRET_NAME = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""({_SECRET_NAME})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]{3,})""", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"""\b(?:https?|ftp|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{3,}(?::\d+)?""", re.IGNORECASE | re.ASCII)
_SECRET_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

Span = tuple[int, int, str]


def _near(part: Span, others: list[Span], text: str) -> bool:
    """Whether one of `others` (sorted by start) lies within reach of a part, in the same paragraph."""
    at = bisect_left(others, (part[0], part[1], ""))
    for other in others[max(0, at - 1) : at + 1]:
        first, second = sorted((part, other))
        gap = second[0] - first[1]
        if gap <= REACH and "\n\n" not in text[first[1] : max(first[1], second[0])]:
            return True
    return False


def secret_spans(text: str) -> list[Span]:
    """(start, end, kind) of all findings, by start and then by kind; code points, end exclusive."""
    lower, spans, secrets, identifiers = text.lower(), [], [], []
    if any(word in lower for word in _SECRET_WORDS):
        for match in _ASSIGN.finditer(text):
            strong = len(match[2]) >= 12
            (spans if strong else secrets).append((*match.span(), "assign" if strong else "weak_secret"))
    if "AKIA" in text:
        for match in _ACCESS.finditer(text):
            strong = len(match[0]) >= 18
            (spans if strong else identifiers).append((*match.span(), "access" if strong else "weak_identifier"))
    all_secrets = sorted(secrets + [s for s in spans if s[2] == "assign"])
    spans += [(*match.span(), "hex") for match in _HEX.finditer(text)]
    if all_secrets:
        identifiers += [(*match.span(), "weak_identifier") for match in _IDENTIFIER.finditer(text)]
        all_identifiers = sorted(identifiers + [s for s in spans if s[2] == "access"])
        spans += [part for part in secrets if _near(part, all_identifiers, text)]
        spans += [part for part in identifiers if _near(part, all_secrets, text)]
        if all_identifiers:
            for match in _ENDPOINT.finditer(text):
                part = (*match.span(), "weak_endpoint")
                if _near(part, all_secrets, text) and _near(part, all_identifiers, text):
                    spans.append(part)
    order = {kind: k for k, kind in enumerate((*STRONG, "weak_identifier", "weak_secret", "weak_endpoint"))}
    return sorted(spans, key=lambda s: (s[0], order[s[2]], s[1]))


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `secrets`, the findings of each text: array of (kind, start, end) in code points, end exclusive.

    Kinds: assign, access, hex, and for parts of a login weak_identifier, weak_secret and
    weak_endpoint. Null and empty texts have an empty array. All rows and columns stay; an
    existing column `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    at = docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text.as_py() or "")] for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])

    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("secrets array<struct<kind: string, start: long, end: long>>")])
    return docs.mapInArrow(scan, schema)


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the findings of `find_secrets` in the texts by a mark; overlapping findings share one.

    Texts without findings stay as they are, null texts too.
    """
    text = F.col(text_col)

    def put(done, span):
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        new = F.struct(F.concat(done["text"], kept, F.lit(mark)).alias("text"), span["end"].alias("at"))
        longer = F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))
        return F.when(span["start"] < done["at"], longer).otherwise(new)

    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    clean = F.aggregate("secrets", start, put, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size("secrets") > 0, clean).otherwise(text))
