"""The email address rule, as native Spark expressions.

An address is anchored on its ``@`` byte, so the result never depends on where a
scan started or how the bytes were chunked:

* each ``@`` yields at most one address, and case is kept;
* the local part is the longest run of ``[A-Za-z0-9._%+-]``, 1 to 64 bytes,
  ending at the ``@``;
* the domain is ``(?:[A-Za-z0-9-]{1,63}\\.){1,8}[A-Za-z]{2,24}`` matched right
  after the ``@``;
* only ASCII addresses match, and the offset is that of the local part's first
  byte.

Bytes are scanned as ISO-8859-1 text, which maps every byte to exactly one
character, so character positions are byte positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import materialize, with_delimiter_positions

# Character classes of the address rule.
LOCAL_CLASS = "[A-Za-z0-9._%+-]"
DOMAIN_PATTERN = r"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
MAX_LOCAL = 64
# Longest possible domain: eight 63-byte labels with their dots and a 24-letter label.
MAX_DOMAIN = 8 * 64 + 24

# The '@' that anchors an address: preceded by a local-part byte, followed by a domain.
ANCHOR_SPLIT = "@(?<=" + LOCAL_CLASS + "@)(?=" + DOMAIN_PATTERN + ")"
_LOCAL_REVERSED = "^" + LOCAL_CLASS + "+"
_DOMAIN_AT_START = "^" + DOMAIN_PATTERN


def latin1(content: Column) -> Column:
    """Binary column as text with one character per byte."""
    return F.decode(content, "ISO-8859-1")


def with_email_hits(
    df: DataFrame,
    text: Column,
    data_start: Column,
    own_start: Column,
    own_end: Column,
    out: str = "hits",
) -> DataFrame:
    """Add ``out``: the addresses of ``text`` whose ``@`` lies in ``[own_start, own_end)``.

    ``data_start`` is the absolute offset of the text's first character. The new
    column is ``array<struct<byte_offset:bigint, artifact:string>>`` in offset order.
    """
    tag = f"_{out}"
    pieces, positions = f"{tag}_pieces", f"{tag}_positions"
    # Bounds become columns first: an expression used inside a lambda is evaluated per element.
    bounds = {f"{tag}_ds": data_start, f"{tag}_os": own_start, f"{tag}_oe": own_end}
    df = materialize(df, **bounds)
    data_start, own_start, own_end = (F.col(c) for c in bounds)
    df = with_delimiter_positions(df, text, ANCHOR_SPLIT, tag)

    def one(at: Column, k: Column) -> Column:
        before = F.element_at(F.col(pieces), k + 1)
        after = F.element_at(F.col(pieces), k + 2)
        local_len = F.length(F.regexp_extract(F.reverse(F.substring(before, -MAX_LOCAL, MAX_LOCAL)), _LOCAL_REVERSED, 0))
        local = F.substring(before, -local_len, local_len)
        domain = F.regexp_extract(F.substring(after, 1, MAX_DOMAIN), _DOMAIN_AT_START, 0)
        return F.struct(
            (data_start + at - local_len).alias("byte_offset"),
            (data_start + at).alias("anchor"),
            F.concat(local, F.lit("@"), domain).alias("artifact"),
        )

    raw = f"{tag}_raw"
    owned = F.filter(F.transform(positions, one), lambda h: (h["anchor"] >= own_start) & (h["anchor"] < own_end))
    df = materialize(df, **{raw: owned}).drop(pieces, positions)
    hits = F.transform(raw, lambda h: F.struct(h["byte_offset"].alias("byte_offset"), h["artifact"].alias("artifact")))
    return materialize(df, **{out: hits}).drop(raw, *bounds)
