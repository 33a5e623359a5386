import datetime
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from model import emails as model_emails
from model import gzip_headers, zip_headers
from strata.plans import images as P
from strata.sources import images as img


def assembled(data_dir, sf="sf0.01"):
    """Image bytes per image as runs of present bytes, built in plain Python."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT image_id, block_offset, content, received_at FROM '{os.path.join(data_dir, sf, 'image_blocks.parquet')}' WHERE content IS NOT NULL"
    ).fetchall()
    best = {}
    for image_id, off, content, recv in rows:
        rank = (-recv.timestamp(), content)
        k = (image_id, off)
        if k not in best or rank < best[k]:
            best[k] = rank
    runs = {}
    for (image_id, off), (_, content) in sorted(best.items()):
        if not content:
            continue
        r = runs.setdefault(image_id, [])
        if r and r[-1][0] + len(r[-1][1]) == off:
            r[-1] = (r[-1][0], r[-1][1] + content)
        else:
            r.append((off, content))
    return runs


def test_find_emails_matches_model(spark, data_dir):
    runs = assembled(data_dir)
    expected = sorted((i, s + o, a) for i, rs in runs.items() for s, b in rs for o, a in model_emails(b))
    blocks = spark.read.parquet(os.path.join(data_dir, "sf0.01", "image_blocks.parquet"))
    got = sorted(tuple(r) for r in P.find_emails(blocks).collect())
    assert got == expected and len(got) > 100


def test_find_signatures_match_model(spark, data_dir):
    runs = assembled(data_dir)
    blocks = spark.read.parquet(os.path.join(data_dir, "sf0.01", "image_blocks.parquet"))
    gz = sorted((i, s + o) for i, rs in runs.items() for s, b in rs for o in gzip_headers(b))
    zp = sorted((i, s + o) for i, rs in runs.items() for s, b in rs for o in zip_headers(b))
    assert sorted(tuple(r) for r in P.find_signatures(blocks, "gzip").collect()) == gz
    assert sorted((r.image_id, r.byte_offset) for r in P.find_signatures(blocks, "zip").collect()) == zp


def test_offsets_verify(spark, data_dir):
    blocks = spark.read.parquet(os.path.join(data_dir, "sf0.01", "image_blocks.parquet"))
    found = P.scan_image_blocks(blocks).where(F.col("depth") == 0)
    v = P.assert_verified(P.offset_verification(blocks, found))
    assert v.count() == found.count()


def test_dedupe_and_errors(spark):
    from datetime import datetime

    def t(s):
        return datetime(2026, 1, 1, 0, 0, s)

    rows = [
        (1, 0, None, "timeout", t(0), t(1)),
        (1, 0, bytearray(b"bb"), None, t(0), t(2)),
        (1, 0, bytearray(b"aa"), None, t(0), t(2)),
        (1, 0, None, "bad_sector", t(0), t(9)),
        (1, 512, None, "timeout", t(0), t(3)),
        (1, 512, None, "bad_sector", t(0), t(3)),
    ]
    blocks = spark.createDataFrame(rows, "image_id bigint, block_offset bigint, content binary, read_error string, captured_at timestamp, received_at timestamp")
    kept = {r.block_offset: r for r in img.dedupe_blocks(blocks).collect()}
    assert bytes(kept[0].content) == b"aa" and kept[0].copies == 4
    assert kept[512].content is None and kept[512].read_error == "bad_sector"
    errs = img.scan_errors(blocks).collect()
    assert [(e.byte_offset, e.status) for e in errs] == [(512, "read_error: bad_sector")]


def test_block_gaps(spark, workdir):
    from datetime import datetime

    t = datetime(2026, 1, 1)
    rows = [(1, 4096, b"x" * 4096, None), (1, 8192, b"x" * 100, None), (1, 12288, None, "timeout"), (1, 16384, b"y" * 10, None), (1, 16384, b"y" * 10, None)]
    blocks = spark.createDataFrame([(a, b, bytearray(c) if c else None, d, t, t) for a, b, c, d in rows],
                                   "image_id bigint, block_offset bigint, content binary, read_error string, captured_at timestamp, received_at timestamp")
    ends = spark.createDataFrame([(2, 0, bytearray(b"z" * 4096), None, t, t), (2, 8192, bytearray(), None, t, t), (3, 4096, bytearray(), None, t, t)], blocks.schema)
    assert sorted(tuple(r) for r in P.block_gaps(ends).collect()) == [(2, 4096, 8192, 4096, 0), (3, 0, 4096, 4096, 0)]
    files = {r.image_id: r for r in P.export_image_files(ends, workdir).collect()}
    assert [(files[i].file_length, files[i].bytes_written, files[i].holes) for i in (2, 3)] == [(8192, 4096, 1), (4096, 0, 1)]
    assert open(f"{workdir}/2.img", "rb").read() == b"z" * 4096 + b"\0" * 4096
    gaps = sorted(tuple(r) for r in P.block_gaps(blocks).collect())
    assert gaps == [(1, 0, 4096, 4096, 0), (1, 8292, 16384, 8092, 1)]


def test_each_image_is_written_whole_when_its_blocks_come_from_many_tasks(spark, workdir):
    t = datetime.datetime(2026, 1, 1)
    rows = [(i % 5, 512 * (i // 5), bytearray([i % 251]) * 512, None, t, t) for i in range(400)]
    schema = "image_id long, block_offset long, content binary, read_error string, captured_at timestamp, received_at timestamp"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{workdir}/blocks")
    # Tables are found to be small only while the query runs, and small partitions stay apart.
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    kept = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        files = P.export_image_files(spark.read.parquet(f"{workdir}/blocks"), f"{workdir}/out").collect()
    finally:
        for name, value in kept.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((r.image_id, r.bytes_written) for r in files) == [(i, 40960) for i in range(5)]
    for i in range(5):
        with open(f"{workdir}/out/{i}.img", "rb") as file:
            assert file.read() == b"".join(bytes(r[2]) for r in rows if r[0] == i)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_quarantine_reasons_are_valid(spark, data_dir, sf):
    blocks = spark.read.parquet(os.path.join(data_dir, sf, "image_blocks.parquet"))
    media = spark.read.parquet(os.path.join(data_dir, sf, "media_images.parquet"))
    reasons = {r.reason for r in P.quarantine_blocks(blocks, media).collect()}
    assert reasons <= {"orphan", "unreadable", "empty", "misaligned", "oversize", "conflict"}


def test_buffers_match_plain_bytes_for_overlaps_versions_and_gaps(spark):
    """Random blocks that overlap, repeat with other lengths, are empty or missing."""
    rng = random.Random(5)
    rows = []
    for image in range(12):
        at = 0
        while at < 30_000:
            size = rng.choice([0, 1, 700, 3000, 4096, 9000])
            for version in range(rng.choice([1, 1, 2, 3])):
                length = size if rng.random() < 0.5 else rng.randrange(size + 1)
                received = datetime.datetime(2026, 1, 1 + rng.randrange(20), tzinfo=datetime.timezone.utc)
                rows.append((image, at, rng.randbytes(length), None, received, received))
            at += rng.choice([size, size, size // 2, size + 50]) + 1
    schema = "image_id long, block_offset long, content binary, read_error string, captured_at timestamp, received_at timestamp"
    blocks = spark.createDataFrame(rows, schema).repartition(3)

    best = {}
    for image, at, content, _, _, received in rows:
        rank = (-received.timestamp(), content)
        best[image, at] = min(best.get((image, at), rank), rank)
    present = {}
    for (image, at), (_, content) in sorted(best.items()):
        for i, byte in enumerate(content):
            present.setdefault((image, at + i), byte)

    for chunk in (4096, 10_000, 1 << 20):
        seen = {}
        for r in img.image_buffers(blocks, chunk, tail=600).collect():
            for i, letter in enumerate(r.text):
                if r.own_start <= r.data_start + i < r.own_end and letter != img.GAP:
                    seen[r.image_id, r.data_start + i] = ord(letter)
        assert seen == present

    starts = [(image, at + len(c) - 1) for (image, at), (_, c) in best.items() if c and present[image, at + len(c) - 1] == c[-1]]
    wanted = spark.createDataFrame(starts[::7], "image_id long, byte_offset long")
    found = img.container_buffers(blocks, wanted, span=5000, chunk_size=4096).collect()
    assert len(found) == len(starts[::7])
    for r in found:
        expected = [present.get((r.image_id, r.own_start + i), 256) for i in range(len(r.text))]
        assert r.data_start == r.own_start and [ord(x) for x in r.text] == expected


def test_a_short_version_replaces_a_long_one_in_every_chunk(spark):
    day = datetime.datetime(2024, 1, 1)
    rows = [("a", 60_000, b"x" * 60_000, None, day, day), ("a", 60_000, b"y" * 100, None, day, day + datetime.timedelta(1))]
    blocks = spark.createDataFrame(rows, "image_id string, block_offset long, content binary, read_error string, captured_at timestamp, received_at timestamp")
    got = img.image_buffers(blocks, chunk_size=100_000, tail=536).select("chunk_start", "text").collect()
    assert [tuple(r) for r in got] == [(0, "y" * 100)]
    inside = spark.createDataFrame([("a", 110_000)], "image_id string, byte_offset long")
    assert img.container_buffers(blocks, inside, 50, chunk_size=100_000).count() == 0
