import io
import zipfile
import zlib

from model import gzip_bytes, zip_entry
from strata.functions import codecs

T = b"to: alice@example.com " + b"a" * 40
H = "068187cde65bfad927296b52cee12d2e"
G = bytes.fromhex("1f8b08000000000000ff2bc9b75248ccc94c4e7548ad48cc2dc849d54bcecf5548241200005aa7537b3e000000")
E = bytes.fromhex("1f8b08000000000000ff03000000000000000000")


def test_known_digest():
    assert codecs.inflate(G, 0, "gzip").md5 == H


def test_zip_entry():
    z = zip_entry(T)
    r = codecs.inflate(z, 0, "zip")
    assert r.status is None and r.md5 == H


def test_empty_member_succeeds_with_no_bytes():
    r = codecs.inflate(E, 0, "gzip")
    assert r.status is None and r.data == b""


def test_truncated_and_corrupt():
    assert codecs.inflate(G[:-8], 0, "gzip").status == codecs.TRUNCATED
    assert codecs.inflate(G[:10] + b"\x07" * 9, 0, "gzip").status == codecs.CORRUPT
    assert codecs.inflate(E[:6], 0, "gzip").status == codecs.TRUNCATED


def test_wrong_crc_is_corrupt_with_bytes():
    bad = bytearray(G)
    bad[-8] ^= 0xFF
    r = codecs.inflate(bytes(bad), 0, "gzip")
    assert r.status == codecs.CORRUPT and r.data == T


def test_zip_flags_and_methods():
    assert codecs.inflate(zip_entry(T, flags=1), 0, "zip").status == codecs.ENCRYPTED
    assert codecs.inflate(zip_entry(T, method=12), 0, "zip").status == codecs.UNSUPPORTED
    stored = codecs.inflate(zip_entry(T, method=0), 0, "zip")
    assert stored.status is None and stored.data == T


def test_size_limit_bounds_output():
    bomb = gzip_bytes(b"\x00" * (4 << 20))
    r = codecs.inflate(bomb, 0, "gzip", budget=1 << 20)
    assert r.status == codecs.SIZE_LIMIT and len(r.data) == 1 << 20


def test_limit_ends_input():
    r = codecs.inflate(G + G, 0, "gzip", limit=20)
    assert r.status == codecs.TRUNCATED and r.ran_out


def test_signatures_overlap_and_offset_zero():
    data = b"\x1f\x8b\x08\x1f\x8b\x08\x00" + b"PK\x03\x04"
    assert codecs.signature_positions(data, 0, len(data), ("gzip", "zip")) == [(0, "gzip"), (3, "gzip"), (7, "zip")]


def test_level0_exposes_text():
    stored = gzip_bytes(T, level=0)
    assert T in stored and zlib.decompress(stored, 31) == T


class _Pipe(io.RawIOBase):
    """A target that cannot seek, so that sizes follow the data."""

    def __init__(self):
        self.data = b""

    def writable(self):
        return True

    def write(self, data):
        self.data += bytes(data)
        return len(data)


def test_zip64_entries():
    seekable, pipe = io.BytesIO(), _Pipe()
    for target in (seekable, pipe):
        for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED)[: 2 if target is seekable else 1]:
            start = len(seekable.getvalue() if target is seekable else pipe.data)
            with zipfile.ZipFile(target, "a" if target is seekable and start else "w", method) as z:
                with z.open(f"entry{method}", "w", force_zip64=True) as f:
                    f.write(T)
    for data in (seekable.getvalue(), pipe.data):
        places = [p for p, _ in codecs.signature_positions(data, 0, len(data), ("zip",))]
        assert places
        for place in places:
            found = codecs.inflate(data, place, "zip")
            assert found.status is None and found.md5 == H
