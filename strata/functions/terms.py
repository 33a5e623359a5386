"""Thousands of literal terms at once, found by one Aho-Corasick automaton per worker.

A match is a run of present bytes that equals a term in UTF-8, ASCII case ignored, with no
ASCII letter or digit directly before or after it. Overlapping matches all count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import GAP

# Terms of one automaton, in bytes; an automaton takes some 50 times that in each worker.
AUTOMATON_BYTES = 2_000_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = frozenset(string.ascii_lowercase + string.digits)
_HIT = pa.struct([("byte_offset", pa.int64()), ("artifact", pa.string()), ("artifact_class", pa.string())])
_HITS_DDL = "array<struct<byte_offset:bigint,artifact:string,artifact_class:string>>"


def term_groups(terms: DataFrame, column: str = "term", limit: int = AUTOMATON_BYTES) -> Iterator[tuple[Broadcast, int]]:
    """The distinct terms, ASCII letters lower-cased, in broadcast groups of about ``limit`` bytes, with the longest one's length.

    The size of the list is measured first; a longer list gives more groups, each searched
    for in a pass of its own. Null and empty terms are left out.
    """
    lower = F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    distinct = terms.select(lower.alias("term")).where("term != ''").distinct()
    total, longest = distinct.agg(F.sum(F.octet_length("term")), F.max(F.octet_length("term"))).first()
    groups = -(-(total or 0) // limit)
    for group in range(groups):
        rows = distinct.where(F.pmod(F.xxhash64("term"), F.lit(groups)) == group).collect()
        yield terms.sparkSession.sparkContext.broadcast(sorted(r.term for r in rows)), longest


_WORKER: dict = {}


def _automaton(terms: list[str]):
    """The worker's automaton for a broadcast list, kept between tasks."""
    import ahocorasick

    if _WORKER.get("terms") is not terms:
        found = ahocorasick.Automaton()
        for term in terms:
            spelled = term.encode().decode("latin-1")
            found.add_word(spelled, (term, len(spelled)))
        found.make_automaton()
        _WORKER.update(terms=terms, automaton=found)
    return _WORKER["automaton"]


def matches(text: str, terms: list[str]) -> list[tuple[int, str]]:
    """Place and term of every match in ISO-8859-1 text with U+0100 for absent bytes."""
    if not terms:
        return []
    plain = text.encode("latin-1", "replace").translate(_LOWER).decode("latin-1")
    absent, found = GAP in text, []
    for last, (term, size) in _automaton(terms).iter(plain):
        start, end = last + 1 - size, last + 1
        if (start and plain[start - 1] in _WORD) or (end < len(plain) and plain[end] in _WORD):
            continue
        if not (absent and GAP in text[start:end]):
            found.append((start, term))
    return found


def term_hits(terms: Broadcast, text: Column, data_start: Column, own_start: Column, own_end: Column) -> Column:
    """Matches whose first byte lies in ``[own_start, own_end)``, as findings of class ``term``."""

    @F.arrow_udf(_HITS_DDL)
    def find(text: pa.Array, data_start: pa.Array, own_start: pa.Array, own_end: pa.Array) -> pa.Array:
        rows = []
        for value, base, low, high in zip(text, data_start.to_pylist(), own_start.to_pylist(), own_end.to_pylist()):
            hits = matches(value.as_py() or "", terms.value)
            rows.append([(base + at, term, "term") for at, term in hits if low <= base + at < high])
        return pa.array([[dict(zip(("byte_offset", "artifact", "artifact_class"), h)) for h in hits] for hits in rows], pa.list_(_HIT))

    return find(text, data_start, own_start, own_end)
