"""Values of any length and lists of terms, at any chunk size and depth."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from model import gzip_bytes, zip_entry
from strata.functions import terms
from strata.plans.scans import scan_blobs, scan_images, search_images

URL = "https://Example.com:8080/search?q=" + "long%20words+" * 230 + "#end"  # 3,026 characters
HEADER = "Subject: " + "re: " * 1250 + "done"


def blocks_of(spark, images, size=4096, absent=()):
    rows = []
    for image, data in images.items():
        for at in range(0, len(data), size):
            if (image, at) not in absent:
                rows.append((image, at, bytearray(data[at : at + size]), None, datetime(2026, 1, 1), datetime(2026, 1, 1)))
    return spark.createDataFrame(rows, "image_id bigint, block_offset bigint, content binary, read_error string, captured_at timestamp, received_at timestamp")


@pytest.mark.parametrize("chunk", [4096, 1 << 20])
def test_long_values_come_out_whole(spark, chunk):
    inner = f"x {URL} and http://b.org/?u=http://c.org/ \n{HEADER}\r\n".encode()
    data = b"\0" * 3000 + inner + b"\0" * 3000 + gzip_bytes(b"." * 100 + inner) + b"\0" * 50
    blocks = blocks_of(spark, {1: data})
    found = scan_images(blocks, scanners=("url", "rfc822"), chunk_size=chunk, tail=600).where(F.col("artifact_class").isin("url", "rfc822", "unresolved"))
    got = sorted((r.recursion_prefix, r.byte_offset, r.artifact) for r in found.collect())
    at = data.index(b"\x1f\x8b\x08")
    want = [(prefix, start + inner.index(v.encode()), v) for prefix, start in (("", 3000), (f"{at}-GZIP", 100)) for v in (URL, "http://b.org/?u=http://c.org/", HEADER)]
    assert got == sorted(want)


def test_values_continue_over_pieces_of_an_inflated_buffer(spark):
    start = (1 << 20) - 500
    text = b"a b " * (start // 4) + b"http://a.org/" + b"x" * 3000 + b"?u=http://b.org/y "
    docs = spark.createDataFrame([(1, bytearray(gzip_bytes(text)))], "item_id bigint, content binary")
    got = scan_blobs(docs, scanners=("url",)).where("artifact_class = 'url'").collect()
    assert [(r.byte_offset, len(r.artifact)) for r in got] == [(start, 3030)]


def plain_matches(data, names):
    """(offset, term) by one regular expression for each term."""
    lower = lambda b: re.sub(rb"[A-Z]+", lambda m: m.group().lower(), b)
    found = set()
    for name in names:
        term = lower(name.encode())
        found |= {(m.start(), term.decode()) for m in re.finditer(rb"(?<![a-z0-9])(?=%s(?![a-z0-9]))" % re.escape(term), lower(data))} if term else set()
    return found


def test_terms_equal_a_plain_search_at_every_depth(spark):
    names = ["Bob", "bob.smith", "smith", "Zoë", "a?b", "PK", "x y", "", "b" * 700]
    text = ("bob BOB.Smith bobby _bob_ zoË Zoë, a?b x y smith2 smith\0PK " + "b" * 700 + " end.").encode()
    nested = zip_entry(b"-" * 9 + gzip_bytes(text + b" bob"))
    data = b"." * 4090 + text + b"." * 5000 + nested + b" bob"
    gap = b"bob " + b"." * 4089 + b"bob" + b"." * 4096 + b"bob."
    blocks = blocks_of(spark, {1: data}).unionByName(blocks_of(spark, {2: gap}, absent={(2, 4096)})).unionByName(blocks_of(spark, {3: b"a?b"}, 1, absent={(3, 1)}))
    table = spark.createDataFrame([(n,) for n in [*names, None, "BOB"]], "term string")
    got = [tuple(r) for r in search_images(blocks, table, chunk_size=4096, tail=600).collect()]
    outer = data.index(b"PK\x03\x04")
    inner = f"{outer}-ZIP-9-GZIP"
    want = {(1, "", at, t, 0) for at, t in plain_matches(data, names)} | {(1, inner, at, t, 2) for at, t in plain_matches(text + b" bob", names)}
    want |= {(2, "", at, "bob", 0) for at in (0, 4093, 8192)}
    assert len(got) == len(set(got)) and set(got) == want

    groups = list(terms.term_groups(table, limit=100))
    assert len(groups) > 1 and sorted(t for g, _ in groups for t in g.value) == sorted({n.lower() for n in names if n})
    assert search_images(blocks, table.limit(0)).count() == 0
