"""Further artifact types as named regular expressions, found by native expressions.

A scanner is a name and a Java regular expression over ISO-8859-1 text; its
matches are taken left to right without overlap, a match over absent bytes is none, and a match belongs to the
buffer that owns its first byte. Values have any length: one that reaches the end of a
buffer while more bytes follow is marked, to be read again in a longer buffer. Positions
are rebuilt from the pieces between matches and the matches themselves, as for addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .positions import GAP, materialize, with_prefix_sums

# Built-in scanners beyond email, gzip and zip, selected by name. Each but the last begins with
# a look at the next characters, which rules out most places at once.
BUILTIN = {
    "url": r"(?=[Hh])(?i:https?)://[A-Za-z0-9._~%!$&'()*+,;=:@/?#\[\]-]+",
    "ipv4": r"(?=[0-9])(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9.])",
    "ether": r"(?=[0-9A-Fa-f]{2}:)(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}(?![0-9A-Fa-f:])",
    "rfc822": r"(?m)^(?:From|To|Cc|Subject|Date|Message-ID): [^\x00-\x08\x0A-\x1F\x7F\u0100]+",
}


# A literal every match of a built-in scanner contains; buffers without it are skipped.
GATES = {"url": "://", "ipv4": ".", "ether": ":", "rfc822": ": "}


def resolve(scanners) -> dict[str, str]:
    """Scanner names or a name-to-pattern mapping, as a mapping."""
    if scanners is None:
        return {}
    if isinstance(scanners, dict):
        return dict(scanners)
    unknown = [s for s in scanners if s not in BUILTIN]
    if unknown:
        raise ValueError(f"unknown scanners {unknown}; built in: {sorted(BUILTIN)}")
    return {s: BUILTIN[s] for s in scanners}


def with_pattern_hits(
    df: DataFrame, text: Column, name: str, regex: str, data_start: Column, own_start: Column, own_end: Column, out: str, more: Column | None = None
) -> DataFrame:
    """Add ``out``: owned matches of ``regex`` as ``array<struct<byte_offset, artifact, artifact_class>>``.

    A match that ends with the text has the class ``unresolved`` where ``more`` is true.
    """
    tag = f"_{out}"
    pieces, matches, lens, starts = f"{tag}_p", f"{tag}_m", f"{tag}_l", f"{tag}_s"
    open_end = F.when(more, data_start + F.length(text)) if more is not None else F.lit(None)
    bounds = {f"{tag}_ds": data_start, f"{tag}_os": own_start, f"{tag}_oe": own_end, f"{tag}_more": open_end.cast("bigint")}
    df = materialize(df, **bounds)
    data_start, own_start, own_end, open_end = (F.col(c) for c in bounds)
    gate = GATES.get(name) if BUILTIN.get(name) == regex else None
    if gate is not None:
        text = F.when(text.contains(gate), text)
    df = materialize(df, **{pieces: F.coalesce(F.split(text, regex, -1), F.array().cast("array<string>"))})
    # A text in one piece has no match, so it is not searched again.
    found = F.when(F.size(pieces) > 1, F.regexp_extract_all(text, F.lit(regex), 0))
    df = materialize(df, **{matches: F.coalesce(found, F.array().cast("array<string>"))})
    interleaved = F.transform(
        F.sequence(F.lit(0), F.size(pieces) + F.size(matches) - 1),
        lambda j: F.when(j % 2 == 0, F.length(F.element_at(F.col(pieces), (j / 2).cast("int") + 1)))
        .otherwise(F.length(F.element_at(F.col(matches), (j / 2).cast("int") + 1)))
        .cast("bigint"),
    )
    df = materialize(df, **{lens: F.when(F.size(matches) > 0, interleaved).otherwise(F.array().cast("array<bigint>"))})
    df = with_prefix_sums(df, lens, starts)

    def hit(match: Column, k: Column) -> Column:
        at = data_start + F.element_at(F.col(starts), k * 2 + 2)
        kind = F.when(at + F.length(match) == open_end, F.lit("unresolved")).otherwise(F.lit(name))
        return F.struct(at.alias("byte_offset"), match.alias("artifact"), kind.alias("artifact_class"))

    hits = F.transform(matches, hit)
    hits = F.filter(hits, lambda h: (h["byte_offset"] >= own_start) & (h["byte_offset"] < own_end) & ~h["artifact"].contains(GAP))
    return materialize(df, **{out: hits}).drop(pieces, matches, lens, starts, *bounds)


def without_inner(found: DataFrame, keys: list[str], names) -> DataFrame:
    """Findings without those values of the scanners ``names`` that lie inside an earlier one.

    A value longer than a buffer's overlap can hold what looks like a new value to the next
    buffer, such as an address within the query of another.
    """
    own = F.col("artifact_class").isin(list(names))
    before = Window.partitionBy(*keys, "recursion_prefix", "artifact_class").orderBy("byte_offset").rowsBetween(Window.unboundedPreceding, -1)
    values = found.where(own).withColumn("_reached", F.max(F.col("byte_offset") + F.length("artifact")).over(before))
    values = values.where(F.col("_reached").isNull() | (F.col("_reached") <= F.col("byte_offset"))).drop("_reached")
    return found.where(~own).unionByName(values)
