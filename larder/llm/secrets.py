"""Secret scans: credentials in texts, also those whose parts are only telling together.

Three patterns report on their own: assignments to names such as ``password``, access keys, and long
hexadecimal strings. Weaker parts are common in harmless text: names given as an account or client,
random-looking strings, and service addresses. They are joined by their positions: parts
belong together if they stand in the same paragraph, at most ``REACH`` characters apart. A
random-looking string is reported only next to an access key, or next to both an account name and an
address; the account names and addresses that complete a reported secret are reported as well.

The join sorts a document's parts and looks only at the nearest complementary part on either side, so
a text with thousands of parts costs no more than sorting them. Positions are code points, ends
exclusive.

* A null or empty text has no spans. Equal rows give equal results; an empty table an empty one.
* A part that overlaps a span of the three first patterns is not reported again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

REACH = 300
KINDS = ("assign", "access", "hex", "secret", "account", "endpoint")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
ACCOUNT = re.compile(
    r"""(?:client|account|access|user|login)(?:[_-]?(?:name|key|id)){0,2}["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""",
    re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(
    r"""(?:[a-z][a-z0-9+]{1,11}://|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9._:@/-]{4,}""",
    re.ASCII)
PARAGRAPH_END = re.compile(r"\n[\x20\t]*\n")
MIXED = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))

Span = tuple[int, int, str]


def plain_spans(text: str) -> list[Span]:
    """Spans that count on their own."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text)
             if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def _nearest(spans: list[Span], starts: list[int], part: Span, breaks: list[int]) -> Span | None:
    """The closest span within reach and in the same paragraph (spans are sorted, apart)."""
    at = bisect_left(starts, part[0])
    best, least = None, REACH + 1
    for other in spans[max(0, at - 1):at + 1]:
        gap = max(other[0] - part[1], part[0] - other[1], 0)
        low, high = min(other[1], part[1]), max(other[0], part[0])
        if gap < least and bisect_left(breaks, low) == bisect_left(breaks, high):
            best, least = other, gap
    return best


def linked_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans of weak parts that complete each other."""
    taken = sorted(plain)
    ends = [s[0] for s in taken]

    def free(start: int, end: int) -> bool:
        at = bisect_left(ends, end)
        return all(s[1] <= start for s in taken[max(0, at - 3):at])

    secrets = [(m.start(), m.end(), "secret") for m in RANDOM.finditer(text)
               if all(p.search(m[0]) for p in MIXED) and free(m.start(), m.end())]
    if not secrets:
        return []
    accounts = [(m.start(), m.end(), "account") for m in ACCOUNT.finditer(text)]
    endpoints = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    keys = sorted(s for s in plain if s[2] == "access")
    breaks = [m.start() for m in PARAGRAPH_END.finditer(text)]
    starts = {id(x): [s[0] for s in x] for x in (accounts, endpoints, keys)}
    found: set[Span] = set()
    for secret in secrets:
        if any(s[0] < secret[1] and secret[0] < s[1] for s in endpoints[
                max(0, bisect_left(starts[id(endpoints)], secret[1]) - 1):][:1]):
            continue
        key = _nearest(keys, starts[id(keys)], secret, breaks)
        account = _nearest(accounts, starts[id(accounts)], secret, breaks)
        endpoint = _nearest(endpoints, starts[id(endpoints)], secret, breaks)
        if key or (account and endpoint):
            found.add(secret)
            found.update(s for s in (account, endpoint) if s and free(s[0], s[1]))
    return list(found)


def _listed(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document.

    Columns: doc_id; n_assign, n_access, n_hex (spans of the plain patterns); base_sha256 (hash
    of their list); spans (``kind:start:end`` of all spans by start, comma-joined);
    n_linked (spans found only by linking parts).
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, "
              "base_sha256 string, spans string, n_linked bigint")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for value in batch.column("text"):
                text = value.as_py() or ""
                plain = plain_spans(text)
                linked = linked_spans(text, plain)
                kinds = [s[2] for s in plain]
                row = (*(kinds.count(k) for k in KINDS[:3]),
                       hashlib.sha256(_listed(plain).encode()).hexdigest(),
                       _listed(plain + linked), len(linked))
                for column, cell in zip(columns, row):
                    column.append(cell)
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                       "n_linked"])

    return documents.select("doc_id", "text").mapInArrow(scanned, schema)
