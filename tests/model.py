"""Plain-Python statements of the rules, used as brute-force references in tests."""

import re
import zlib

LOCAL = set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}")


def emails(data: bytes):
    """(offset, address) for every '@' with a local part before it and a domain after it."""
    out = []
    for at in range(len(data)):
        if data[at] != 0x40:
            continue
        i = at
        while i > 0 and at - i < 64 and data[i - 1] in LOCAL:
            i -= 1
        if i == at:
            continue
        m = DOMAIN.match(data, at + 1)
        if not m:
            continue
        out.append((i, (data[i:at] + b"@" + m.group(0)).decode("ascii")))
    return out


def gzip_headers(data: bytes):
    return [i for i in range(len(data) - 3) if data[i:i + 3] == b"\x1f\x8b\x08" and data[i + 3] < 0x20]


def zip_headers(data: bytes):
    return [i for i in range(len(data) - 3) if data[i:i + 4] == b"PK\x03\x04"]


def gzip_bytes(payload: bytes, level: int = 6) -> bytes:
    """A gzip member with mtime 0 and no name."""
    c = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = c.compress(payload) + c.flush()
    header = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
    trailer = (zlib.crc32(payload) & 0xFFFFFFFF).to_bytes(4, "little") + (len(payload) & 0xFFFFFFFF).to_bytes(4, "little")
    return header + body + trailer


def zip_entry(payload: bytes, flags: int = 0, method: int = 8, name: bytes = b"m") -> bytes:
    """One zip local file header with its data; no central directory."""
    import struct

    if method == 8:
        c = zlib.compressobj(6, zlib.DEFLATED, -15)
        data = c.compress(payload) + c.flush()
    else:
        data = payload
    crc = zlib.crc32(payload) & 0xFFFFFFFF
    head = struct.pack("<IHHHHHIIIHH", 0x04034B50, 20, flags, method, 0, 0x21, crc, len(data), len(payload), len(name), 0)
    return head + name + data


def recursive_scan(data: bytes, max_depth: int = 8, budget: int = 64 << 20, classes=("email", "gzip", "zip")):
    """(prefix, offset, class, artifact, depth) for every finding of one buffer, by plain recursion."""
    from strata.functions import codecs

    out = []

    def walk(buf, lineage, depth, limit=None):
        end = len(buf) if limit is None else limit
        if "email" in classes:
            for off, addr in emails(buf[:end]):
                out.append(("-".join(lineage), off, "email", addr, depth))
        found = []
        if "gzip" in classes:
            found += [(o, "gzip") for o in gzip_headers(buf[:end])]
        if "zip" in classes:
            found += [(o, "zip") for o in zip_headers(buf[:end])]
        for off, cls in sorted(found):
            res = codecs.inflate(buf, off, cls, budget, end)
            if res.status is None and not res.data:
                continue
            label = res.status or res.md5
            out.append(("-".join(lineage), off, cls, label, depth))
            if depth < max_depth and res.data:
                walk(res.data, lineage + [f"{off}-{cls.upper()}"], depth + 1)

    walk(data, [], 0)
    return out
