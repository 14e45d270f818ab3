"""Secrets in texts, with the parts of one credential linked to each other.

Some spans give themselves away: assignments to names such as ``password``,
access key ids and long hexadecimal numbers. Others are weak on their own: a
short password, a user name, the address of a server. They are reported only
beside a part that completes them. Scopes are the paragraphs of a text; an
interval join over the sorted places of both kinds finds the complements that
lie in the same scope within ``REACH`` characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

REACH = 200
MIN_VALUE, MIN_ACCESS, MIN_HEX = 12, 18, 16
#: kinds in the order in which equal places are listed
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
#: what each weak kind needs beside it
COMPLEMENTS = {
    "secret": ("access", "identifier", "endpoint"),
    "identifier": ("assign", "secret"),
    "endpoint": ("assign", "secret"),
}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(rf"AKIA[A-Z0-9]{{{MIN_ACCESS - 4},}}")
_HEX = re.compile(rf"[0-9a-f]{{{MIN_HEX},}}")
_SCOPE_END = re.compile(r"\n[ \t\r]*\n")
_NAMED = re.compile(
    r"""(?<![A-Za-z0-9])(?:(?P<secret>password|passwd|pwd|passphrase|secret|token|api_?key|(?:client|aws)_secret(?:_access_key)?|private_key)"""
    r"""|(?P<identifier>user(?:_?name)?|login|account(?:_id)?|client_id|access_key(?:_id)?)"""
    r"""|(?P<endpoint>host(?:_?name)?|endpoint|server|database_url))["']?\x20*[:=]\x20*["']?[^\s"',;<>]{3,}""", re.I | re.A)
_NAMED_WORDS = ("pass", "pwd", "secret", "token", "api", "key", "user", "login", "account", "client", "host", "endpoint", "server", "database")
_URL = re.compile(r"\b[a-z][a-z0-9+.-]{1,19}://[^\s\"'<>]+", re.A)
#: 40 characters as in secret access keys, of capitals, small letters and digits
_MIXED = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])")


class Span(NamedTuple):
    start: int
    rank: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def _spans(kind: str, found: Iterable[tuple[int, int]]) -> list[Span]:
    return [Span(a, KINDS.index(kind), b) for a, b in found]


def strong_spans(text: str) -> list[Span]:
    """Assigned values of 12 and more characters with their names, access key
    ids and long runs of hexadecimal digits, in text order."""
    lowered = text.lower()
    found = _spans("hex", (m.span() for m in _HEX.finditer(text)))
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += _spans("assign", (m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE))
    if "AKIA" in text:
        found += _spans("access", (m.span() for m in _ACCESS.finditer(text)))
    return sorted(found)


def _weak_candidates(text: str) -> dict[str, list[Span]]:
    found: dict[str, list[tuple[int, int]]] = {"secret": [], "identifier": [], "endpoint": []}
    lowered = text.lower()
    if any(w in lowered for w in _NAMED_WORDS):
        for m in _NAMED.finditer(text):
            found[next(k for k in found if m[k])].append(m.span())
    if "://" in text:
        found["endpoint"] += (m.span() for m in _URL.finditer(text))
    if found["identifier"] or found["endpoint"] or "AKIA" in text:
        found["secret"] += (m.span() for m in _MIXED.finditer(text))
    return {kind: sorted(_spans(kind, places)) for kind, places in found.items()}


def _parts(text: str, strong: list[Span]) -> dict[str, list[Span]]:
    """The weak parts of each kind: from left to right, those that overlap
    neither a strong span nor an earlier part."""
    starts, ends = [], []
    for span in strong:
        if ends and span.start < ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)
    parts: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    free_from = 0
    for span in sorted(s for spans in _weak_candidates(text).values() for s in spans):
        before = bisect_left(starts, span.end) - 1
        if span.start >= free_from and (before < 0 or ends[before] <= span.start):
            parts[KINDS[span.rank]].append(span)
            free_from = span.end
    return parts


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak parts with a complement in their scope, at most ``reach`` characters
    away. Parts that overlap a strong span belong to it and are left out."""
    parts = _parts(text, strong)
    if not any(parts.values()):
        return []
    for span in strong:
        parts[KINDS[span.rank]].append(span)
    edges = [m.start() for m in _SCOPE_END.finditer(text)]
    found = []
    for kind, needs in COMPLEMENTS.items():
        others = [(parts[n], [s.start for s in parts[n]]) for n in needs]
        for span in parts[kind]:
            scope = bisect_right(edges, span.start)
            low = max(span.start - reach, edges[scope - 1] if scope else 0)
            high = min(span.end + reach, edges[scope] if scope < len(edges) else len(text))
            for spans, at in others:
                # no span overlaps one of another kind here, so the nearest on each side decide
                place = bisect_left(at, span.start)
                if any(s.end > low and s.start < high for s in spans[max(place - 1, 0):place + 1]):
                    found.append(span)
                    break
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """(id_col, strong, spans) for every row of ``docs``.

    ``strong`` lists the spans that count on their own, ``spans`` those and the
    weak parts of linked credentials, both as structs (kind, start, end) by
    start, then kind. Places are in code points, the end exclusive. Null and
    empty texts have none; repeated rows are searched one by one. Time grows with
    the text's length and the logarithm of its number of parts.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in spans]

    def search(batches):
        for batch in batches:
            strong, every = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = strong_spans(text)
                strong.append(rows(own))
                every.append(rows(sorted(own + linked_spans(text, own, reach))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strong, span), pa.array(every, span)], [id_col, "strong", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(docs[id_col], docs[text_col].alias("_text")).mapInArrow(search, f"`{id_col}` {kind}, strong {spans}, spans {spans}")
