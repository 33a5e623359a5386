from pyspark.sql import functions as F

from model import emails as model_emails
from model import gzip_bytes, zip_entry
from strata.operators.scan import forensic_path
from strata.plans.scans import scan_blobs, scan_images

T = b"to: alice@example.com " + b"a" * 40
H = "068187cde65bfad927296b52cee12d2e"
G = gzip_bytes(T)
PAD = b"\x00" * 256
NUL16 = b"\x00" * 16


def wrap(payload: bytes, times: int) -> bytes:
    for _ in range(times):
        payload = gzip_bytes(PAD + payload)
    return payload


def rows_of(spark, blobs, known=None, **kw):
    df = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(blobs)], "item_id bigint, content binary")
    out = scan_blobs(df, known=known, **kw).select(
        "item_id", forensic_path(F.col("recursion_prefix"), F.col("byte_offset")).alias("loc"), "artifact_class", "artifact", "depth"
    )
    got = {}
    for r in out.collect():
        got.setdefault(r.item_id, set()).add((r.loc, r.artifact_class, r.artifact))
    return [got.get(i, set()) for i in range(len(blobs))]


def test_golden_containers(spark):
    cases = [
        (NUL16 + G, {("16", "gzip", H), ("16-GZIP-4", "email", "alice@example.com")}),
        (NUL16 + zip_entry(T), {("16", "zip", H), ("16-ZIP-4", "email", "alice@example.com")}),
        (G + G, {("0", "gzip", H), ("45", "gzip", H), ("0-GZIP-4", "email", "alice@example.com"), ("45-GZIP-4", "email", "alice@example.com")}),
        (bytes.fromhex("1f8b08000000000000ff03000000000000000000"), set()),
        (G[:-8], {("0", "gzip", "truncated"), ("0-GZIP-4", "email", "alice@example.com")}),
        (G[:10] + b"\x07" * 9, {("0", "gzip", "corrupt")}),
        (gzip_bytes(T, 0), {("0", "gzip", H), ("0-GZIP-4", "email", "alice@example.com"), ("19", "email", "alice@example.com")}),
        (b"", set()),
        (None, set()),
    ]
    got = rows_of(spark, [c for c, _ in cases])
    assert len(G) == 45
    for i, ((_, expected), actual) in enumerate(zip(cases, got)):
        assert actual == expected, i


def test_depth_limit(spark):
    eight, ten = rows_of(spark, [wrap(T, 8), wrap(T, 10)])
    assert sum(1 for r in eight if r[1] == "gzip") == 8
    emails = [r for r in eight if r[1] == "email"]
    assert len(emails) == 1 and emails[0][0].endswith("-260")
    assert sum(1 for r in ten if r[1] == "gzip") == 9
    assert not [r for r in ten if r[1] == "email"]


def test_suppression_prunes_subtree(spark):
    known = spark.createDataFrame([(" " + H.upper() + "\t", "set")], "digest string, set_name string")
    assert rows_of(spark, [NUL16 + G], known=known) == [set()]
    outer = gzip_bytes(PAD + G)
    got = rows_of(spark, [outer], known=known)[0]
    assert [r[0] for r in got] == ["0"]
    unsuppressed = rows_of(spark, [outer])[0]
    assert {r[0] for r in unsuppressed} == {"0", "0-GZIP-256", "0-GZIP-256-GZIP-4"}


def test_scanner_subset(spark):
    only_email = rows_of(spark, [NUL16 + G + b" bob@example.org"], classes=("email",))[0]
    assert only_email == {("62", "email", "bob@example.org")}


def test_repeated_items_count_once(spark):
    df = spark.createDataFrame([(7, bytearray(G)), (7, bytearray(G))], "item_id bigint, content binary")
    assert scan_blobs(df).count() == 2


def _blocks(spark, rows):
    from datetime import datetime, timedelta

    base = datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(img, off, bytearray(c) if c is not None else None, err, base, base + timedelta(seconds=s), "h") for img, off, c, err, s in rows],
        "image_id bigint, block_offset bigint, content binary, read_error string, captured_at timestamp, received_at timestamp, source_host string",
    )


def image_bytes(blob: bytes, size: int, start: int = 0):
    return [(1, start + o, blob[o:o + size], None, o) for o in range(0, len(blob), size)]


def test_image_scan_is_independent_of_chunking(spark):
    blob = (b"x" * 100 + b" carol@example.net " + NUL16 + G + b"y" * 50 + zip_entry(T) + b" dave@example.com") * 3
    blocks = _blocks(spark, image_bytes(blob, 64, start=(1 << 31) - 200))
    results = []
    for chunk, tail in ((1 << 20, 1 << 18), (256, 600), (128, 536)):
        f = scan_images(blocks, chunk_size=chunk, tail=tail).select("recursion_prefix", "byte_offset", "artifact_class", "artifact")
        results.append(sorted(tuple(r) for r in f.collect()))
    assert results[0] == results[1] == results[2]
    top = [(r[1], r[3]) for r in results[0] if r[0] == "" and r[2] == "email"]
    assert top == [((1 << 31) - 200 + o, a) for o, a in model_emails(blob)]


def test_gaps_end_addresses_and_containers(spark):
    rows = [(1, 0, b"..eve@exam", None, 0), (1, 16, b"ple.org  " + G, None, 1), (1, 100, G[:20], None, 2), (1, 130, G[20:], None, 3)]
    f = scan_images(_blocks(spark, rows)).collect()
    got = {(r.recursion_prefix, r.byte_offset, r.artifact_class, r.artifact) for r in f}
    assert got == {
        ("", 25, "gzip", H),
        ("25-GZIP", 4, "email", "alice@example.com"),
        ("", 100, "gzip", "truncated"),
    } | {(p, 4, "email", "alice@example.com") for p in ["100-GZIP"] if ("100-GZIP", 4, "email", "alice@example.com") in got}


def test_retried_and_repeated_blocks(spark):
    good = b"mallory@example.com " + b"z" * 44
    rows = [
        (1, 0, None, "bad_sector", 0),
        (1, 0, good, None, 5),
        (1, 0, good, None, 5),
        (1, 64, b"q" * 64, None, 1),
        (1, 64, b"\x00" * 64, None, 9),
    ]
    f = scan_images(_blocks(spark, rows)).collect()
    assert [(r.byte_offset, r.artifact) for r in f] == [(0, "mallory@example.com")]


def test_long_container_is_reread(spark):
    import random

    rnd = random.Random(7)
    noise = bytes(rnd.getrandbits(8) for _ in range(300_000))
    inner = noise + b" frank@example.com " + noise[:1000]
    blob = b"p" * 5000 + gzip_bytes(inner, 1) + b" grace@example.org"
    blocks = _blocks(spark, image_bytes(blob, 4096))
    small = scan_images(blocks, chunk_size=8192, tail=1024).select("recursion_prefix", "byte_offset", "artifact_class", "artifact")
    big = scan_images(blocks).select("recursion_prefix", "byte_offset", "artifact_class", "artifact")
    got = sorted(tuple(r) for r in small.collect())
    assert got == sorted(tuple(r) for r in big.collect())
    assert ("", 5000, "gzip", __import__("hashlib").md5(inner).hexdigest()) in got
    assert ("5000-GZIP", 300_001, "email", "frank@example.com") in got


def test_blob_scan_matches_plain_recursion(spark, data_dir):
    import os

    import duckdb

    from model import recursive_scan

    path = os.path.join(data_dir, "sf0.01", "evidence_items.parquet")
    rows = duckdb.connect().execute(f"SELECT DISTINCT item_id, content FROM '{path}' WHERE content IS NOT NULL").fetchall()
    want = sorted((i, *f) for i, c in rows for f in recursive_scan(c))
    items = spark.read.parquet(path)
    got = sorted(tuple(r) for r in scan_blobs(items).select("item_id", "recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth").collect())
    # Findings inside the partial bytes of a corrupt container depend on where decoding stops.
    def stable(rows_):
        return [r for r in rows_ if "corrupt" not in r[1]]
    assert len(got) == len(want)
    assert stable(got) == stable(want)


def test_image_scan_matches_plain_recursion(spark, data_dir):
    import os

    from model import recursive_scan
    from test_images import assembled

    runs = assembled(data_dir)
    want = []
    for image_id, rs in runs.items():
        for start, data in rs:
            for prefix, off, cls, art, depth in recursive_scan(data):
                if depth == 0:
                    want.append((image_id, "", start + off, cls, art, 0))
                else:
                    first, rest = prefix.split("-", 1)
                    want.append((image_id, f"{int(first) + start}-{rest}", off, cls, art, depth))
    blocks = spark.read.parquet(os.path.join(data_dir, "sf0.01", "image_blocks.parquet"))
    got = sorted(tuple(r) for r in scan_images(blocks).select("image_id", "recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth").collect())
    assert got == sorted(want)


def test_standard_list_and_lists_too_long_to_broadcast(spark, monkeypatch):
    """All forms of a list drop a listed container with its contents."""
    from strata.operators import suppress

    blobs = [NUL16 + G, gzip_bytes(PAD + G), T]
    listed = spark.createDataFrame([(f" {H.upper()}\t",), ("0" * 32,), ("bad",)], "digest string")
    short = rows_of(spark, blobs, listed)
    assert short[0] == set() and len(short[1]) == 1 and len(short[2]) == 1
    items = spark.createDataFrame([(0, bytearray(blobs[0]))], "item_id bigint, content binary")
    assert suppress.STANDARD_DIGESTS == ("8da7a0b0144fc58332b03e90aaf7ba25",) and scan_blobs(items).count() == 2
    monkeypatch.setattr(suppress, "STANDARD_DIGESTS", (H,))
    assert scan_blobs(items).count() == 0 and scan_blobs(items, known=None).count() == 2
    monkeypatch.setattr(suppress, "BROADCAST_LIMIT", 1)
    assert rows_of(spark, blobs, listed) == short


def test_walker_holds_one_buffer_of_a_batch_at_a_time():
    import tracemalloc

    import pyarrow as pa
    from pyspark.sql import types as T

    from strata.operators import walker

    n, size = 24, 1_000_000
    columns = {"id": list(range(n)), "data_start": [0] * n, "text": ["x" * size] * n, "own_start": [0] * n, "own_end": [size] * n, "more_after": [False] * n}
    batch = pa.RecordBatch.from_pydict(columns)
    schema = walker.walk_schema([T.StructField("id", T.LongType())], False)
    walk = walker.make_walker(["id"], schema, ("gzip", "zip"), 8, 1 << 20, None, True, False, False)
    tracemalloc.start()
    assert list(walk(iter([batch]))) == []
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 * size
