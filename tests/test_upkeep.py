"""Standing findings under a changing list, and the audit of bytes read, against whole scans."""

import gzip
import hashlib
import os

from strata.operators import suppress
from strata.plans import corpus, rescans
from strata.plans.scans import scan_images

COLUMNS = ["image_id", "recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth"]


def _rows(df, columns=COLUMNS):
    return sorted(tuple(r) for r in df.where("artifact_class != 'known'").select(columns).collect())


def _lists(spark, *digests):
    return spark.createDataFrame([(d,) for d in digests], "digest string")


def test_new_list_leaves_the_findings_of_a_full_scan(spark, tmp_path, monkeypatch):
    inner = b"inner@example.com"
    outer = b"outer@example.com " + gzip.compress(inner, mtime=0)
    other = b"other@example.com"
    data = {1: gzip.compress(outer, mtime=0), 2: gzip.compress(other, mtime=0), 3: b"plain@example.com", 4: gzip.compress(inner, mtime=0)}
    blocks = spark.createDataFrame(
        [(i, 0, bytearray(c), None, None, None, None) for i, c in data.items()],
        "image_id long, block_offset long, content binary, read_error string, captured_at timestamp, received_at timestamp, source_host string",
    )
    digest = {name: hashlib.md5(c).hexdigest() for name, c in (("inner", inner), ("outer", outer), ("other", other))}
    cases = [("outer", "inner"), ("other",), (), ("outer",), ("outer",)]
    for limit in (suppress.BROADCAST_LIMIT, 0):
        monkeypatch.setattr(suppress, "BROADCAST_LIMIT", limit)
        table = str(tmp_path / f"standing-{limit}")
        first = rescans.scan_for_upkeep(blocks, _lists(spark, digest["inner"])).checkpoint()
        rescans.write_rescan(first, first, table)
        before = _rows(scan_images(blocks, _lists(spark, digest["inner"])))
        for names in cases if limit else cases[:2]:
            known = _lists(spark, *(digest[n] for n in names))
            after = _rows(scan_images(blocks, known))
            changes = rescans.apply_known_list_change(spark, blocks, table, known)
            expected = sorted([("removed", *r) for r in set(before) - set(after)] + [("added", *r) for r in set(after) - set(before)])
            assert _rows(changes, ["change", *COLUMNS]) == expected
            assert _rows(rescans.standing_findings(spark, table)) == after
            before = after


def test_only_images_with_released_containers_are_scanned_again(spark, tmp_path, monkeypatch):
    packed = {1: b"first@example.com", 2: b"second@example.com"}
    blocks = spark.createDataFrame(
        [(i, 0, bytearray(gzip.compress(c)), None, None, None, None) for i, c in packed.items()],
        "image_id long, block_offset long, content binary, read_error string, captured_at timestamp, received_at timestamp, source_host string",
    )
    table, digests = str(tmp_path / "standing"), [hashlib.md5(c).hexdigest() for c in packed.values()]
    first = rescans.scan_for_upkeep(blocks, _lists(spark, digests[0])).checkpoint()
    rescans.write_rescan(first, first, table)
    scanned, scan = [], rescans.scan_for_upkeep
    monkeypatch.setattr(rescans, "scan_for_upkeep", lambda b, k: scanned.append({r.image_id for r in b.collect()}) or scan(b, k))
    rescans.apply_known_list_change(spark, blocks, table, _lists(spark, *digests))
    assert scanned == []
    rescans.apply_known_list_change(spark, blocks, table, _lists(spark, digests[1]))
    assert scanned == [{1}]


def test_audit_counts_each_byte_read_once(spark, tmp_path):
    root = tmp_path / "files"
    root.mkdir()
    random = os.urandom(60_000)
    text = b"early@example.com " + gzip.compress(random + b" packed@example.com") + b" late@example.com"
    files = {"whole": text, "short": text, "grown": text, "zeros": bytes(50_000), "empty": b"", "unlisted": b"a@example.com"}
    for name, content in files.items():
        (root / name).write_bytes(content)
    # random bytes are stored as they are, so an address after them may be seen in the packed bytes too
    n, inside = len(text), text.count(b"@example.com") + 2
    listed = {"whole": n, "short": n + 40_000, "grown": 100, "zeros": 50_000, "empty": 0, "unlisted": 0, "lost": 500, "lost-empty": 0}
    manifest = spark.createDataFrame(list(listed.items()), "path string, length long")
    expected = {
        "whole": (n, "complete", inside), "short": (n, "short", inside), "grown": (100, "grown", 2), "zeros": (50_000, "complete", 0),
        "empty": (0, "complete", 0), "unlisted": (0, "grown", 0), "lost": (0, "missing", 0), "lost-empty": (0, "missing", 0),
    }
    for chunk in (4096, 1 << 20):
        out = str(tmp_path / f"out-{chunk}")
        total = corpus.run_scan_corpus(spark, str(root), out, files=manifest, chunk_size=chunk, tail=2048)
        found = {r.path: (r.read_bytes, r.state, r.findings) for r in corpus.findings_per_file(spark, out).collect()}
        assert found == expected
        assert total == {"files": 6, "bytes": 2 * n + 50_100}
