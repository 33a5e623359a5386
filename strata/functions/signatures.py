"""Container signatures found by native expressions on ISO-8859-1 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import materialize, with_delimiter_positions

# gzip: 1F 8B 08, then a flag byte below 0x20. zip local file header: 50 4B 03 04.
# The first byte is consumed and the rest is a look-ahead, so a header at offset 0
# is found and overlapping headers are all reported.
GZIP_SPLIT = r"\x1f(?=\x8b\x08[\x00-\x1f])"
ZIP_SPLIT = r"P(?=K\x03\x04)"
SPLITS = {"gzip": GZIP_SPLIT, "zip": ZIP_SPLIT}


def with_signature_offsets(
    df: DataFrame, text: Column, data_start: Column, own_start: Column, own_end: Column, artifact_class: str, out: str
) -> DataFrame:
    """Add ``out``: absolute offsets of owned signatures of one class, ascending."""
    tag = f"_{out}"
    bounds = {f"{tag}_ds": data_start, f"{tag}_os": own_start, f"{tag}_oe": own_end}
    df = materialize(df, **bounds)
    data_start, own_start, own_end = (F.col(c) for c in bounds)
    df = with_delimiter_positions(df, text, SPLITS[artifact_class], tag)
    offsets = F.filter(
        F.transform(f"{tag}_positions", lambda p: p + data_start),
        lambda o: (o >= own_start) & (o < own_end),
    )
    return materialize(df, **{out: offsets}).drop(f"{tag}_pieces", f"{tag}_positions", *bounds)


def le16_at(text: Column, data_start: Column, offset: Column, gap: str) -> Column:
    """Little-endian 16-bit value of the two bytes at ``offset``, null if any is absent."""
    rel = (offset - data_start + 1).cast("int")
    two = F.substring(text, rel, 2)
    lo = F.ascii(F.substring(two, 1, 1))
    hi = F.ascii(F.substring(two, 2, 1))
    ok = (F.length(two) == 2) & ~two.contains(gap)
    return F.when(ok, (lo + hi * 256).cast("bigint"))
