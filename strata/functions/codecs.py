"""Carving and inflation of one gzip member or zip local entry.

These are the per-container helpers that run inside Arrow-batched tasks. They
work on ``bytes`` with the standard ``zlib`` module, bound the inflated size by
a budget, and describe every failure with one of the statuses below. Nothing
here touches Spark.
"""

from __future__ import annotations

import hashlib
import struct
import zlib

# Failure statuses of a container; None means success.
TRUNCATED = "truncated"
CORRUPT = "corrupt"
ENCRYPTED = "encrypted"
UNSUPPORTED = "unsupported_method"
SIZE_LIMIT = "size_limit"
STATUSES = (TRUNCATED, CORRUPT, ENCRYPTED, UNSUPPORTED, SIZE_LIMIT)

# Signatures: gzip ID1 ID2 CM=deflate, then a flag byte below 0x20; zip local file header.
GZIP_MAGIC = b"\x1f\x8b\x08"
ZIP_MAGIC = b"PK\x03\x04"

DEFAULT_BUDGET = 64 * 1024 * 1024
# Compressed input is fed to zlib in fixed slices counted from the container's start,
# so partial output after a failure does not depend on how the bytes were chunked.
FEED = 16 * 1024


class Inflated:
    """Outcome of carving one container."""

    __slots__ = ("status", "data", "ran_out")

    def __init__(self, status: str | None, data: bytes, ran_out: bool = False):
        self.status = status
        self.data = data
        # True when the input ended before the container did; a longer buffer
        # could change the outcome.
        self.ran_out = ran_out

    @property
    def md5(self) -> str:
        return hashlib.md5(self.data).hexdigest()


def gzip_header_at(buf: bytes, pos: int) -> bool:
    return buf.startswith(GZIP_MAGIC, pos) and pos + 3 < len(buf) and buf[pos + 3] < 0x20


def signature_positions(buf: bytes, start: int, end: int, classes: tuple[str, ...]) -> list[tuple[int, str]]:
    """Offsets in ``[start, end)`` where a container of an enabled class begins."""
    found: list[tuple[int, str]] = []
    if "gzip" in classes:
        i = buf.find(GZIP_MAGIC, start, end + 3)
        while 0 <= i < end:
            if gzip_header_at(buf, i):
                found.append((i, "gzip"))
            i = buf.find(GZIP_MAGIC, i + 1, end + 3)
    if "zip" in classes:
        i = buf.find(ZIP_MAGIC, start, end + 4)
        while 0 <= i < end:
            found.append((i, "zip"))
            i = buf.find(ZIP_MAGIC, i + 1, end + 4)
    found.sort()
    return found


def _raw_inflate(buf: bytes, start: int, budget: int, n: int) -> tuple[str | None, bytes, int, bool]:
    """Inflate a raw deflate stream at ``start``.

    Returns (status, output, index just past the stream, ran_out).
    """
    d = zlib.decompressobj(-15)
    out = bytearray()
    pos = start
    while True:
        if pos >= n and not d.unconsumed_tail:
            return TRUNCATED, bytes(out), n, True
        piece = d.unconsumed_tail or buf[pos : min(pos + FEED, n)]
        if not d.unconsumed_tail:
            pos += len(piece)
        try:
            chunk = d.decompress(piece, budget + 1 - len(out))
        except zlib.error:
            return CORRUPT, bytes(out), pos, False
        out += chunk
        if len(out) > budget:
            return SIZE_LIMIT, bytes(out[:budget]), pos, False
        if d.eof:
            end = pos - len(d.unused_data)
            return None, bytes(out), end, False


def inflate_gzip(buf: bytes, pos: int, budget: int = DEFAULT_BUDGET, limit: int | None = None) -> Inflated:
    """One gzip member (RFC 1952) starting at ``pos``, using bytes before ``limit``."""
    n = len(buf) if limit is None else limit
    if pos + 10 > n:
        return Inflated(TRUNCATED, b"", True)
    flags = buf[pos + 3]
    i = pos + 10
    if flags & 0x04:
        if i + 2 > n:
            return Inflated(TRUNCATED, b"", True)
        xlen = buf[i] | (buf[i + 1] << 8)
        i += 2 + xlen
        if i > n:
            return Inflated(TRUNCATED, b"", True)
    for bit in (0x08, 0x10):
        if flags & bit:
            z = buf.find(b"\x00", i, n)
            if z < 0:
                return Inflated(TRUNCATED, b"", True)
            i = z + 1
    if flags & 0x02:
        i += 2
        if i > n:
            return Inflated(TRUNCATED, b"", True)
    status, data, end, ran_out = _raw_inflate(buf, i, budget, n)
    if status is not None:
        return Inflated(status, data, ran_out)
    if end + 8 > n:
        return Inflated(TRUNCATED, data, True)
    crc, isize = struct.unpack_from("<II", buf, end)
    if crc != (zlib.crc32(data) & 0xFFFFFFFF) or isize != (len(data) & 0xFFFFFFFF):
        return Inflated(CORRUPT, data)
    return Inflated(None, data)


def _zip64_sizes(extra: bytes) -> tuple[int, ...] | None:
    """The 64-bit sizes in a local header's extra fields, or None if it has no zip64 field."""
    at = 0
    while at + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, at)
        if tag == 1:
            return struct.unpack_from(f"<{min(size, len(extra) - at - 4) // 8}Q", extra, at + 4)
        at += 4 + size
    return None


def inflate_zip(buf: bytes, pos: int, budget: int = DEFAULT_BUDGET, limit: int | None = None) -> Inflated:
    """The entry of the zip local file header at ``pos``; the central directory is not used."""
    n = len(buf) if limit is None else limit
    if pos + 30 > n:
        return Inflated(TRUNCATED, b"", True)
    (_, _, flags, method, _, _, crc, csize, usize, name_len, extra_len) = struct.unpack_from("<IHHHHHIIIHH", buf, pos)
    if flags & 0x01:
        return Inflated(ENCRYPTED, b"")
    if method not in (0, 8):
        return Inflated(UNSUPPORTED, b"")
    data_at = pos + 30 + name_len + extra_len
    if data_at > n:
        return Inflated(TRUNCATED, b"", True)
    descriptor = bool(flags & 0x08)
    long_sizes = _zip64_sizes(buf[data_at - extra_len : data_at])
    if long_sizes:
        sizes = list(long_sizes)
        usize = sizes.pop(0) if usize == 0xFFFFFFFF else usize
        csize = sizes.pop(0) if csize == 0xFFFFFFFF and sizes else csize
    if method == 0:
        if csize > budget:
            avail = buf[data_at : min(data_at + budget, n)]
            if len(avail) < budget:
                return Inflated(TRUNCATED, avail, True)
            return Inflated(SIZE_LIMIT, avail)
        data = buf[data_at : min(data_at + csize, n)]
        if len(data) < csize:
            return Inflated(TRUNCATED, data, True)
        end = data_at + csize
    else:
        status, data, end, ran_out = _raw_inflate(buf, data_at, budget, n)
        if status is not None:
            return Inflated(status, data, ran_out)
    if descriptor:
        # The sizes and CRC follow the data, with or without their own signature.
        j = end + 4 if buf.startswith(b"PK\x07\x08", end) else end
        form = "<III" if long_sizes is None else "<IQQ"
        if j + struct.calcsize(form) > n:
            return Inflated(TRUNCATED, data, True)
        crc, _, usize = struct.unpack_from(form, buf, j)
    actual_crc = zlib.crc32(data) & 0xFFFFFFFF
    if crc != actual_crc or usize & 0xFFFFFFFF != len(data) & 0xFFFFFFFF:
        return Inflated(CORRUPT, data)
    return Inflated(None, data)


def inflate(buf: bytes, pos: int, artifact_class: str, budget: int = DEFAULT_BUDGET, limit: int | None = None) -> Inflated:
    if artifact_class == "gzip":
        return inflate_gzip(buf, pos, budget, limit)
    return inflate_zip(buf, pos, budget, limit)
