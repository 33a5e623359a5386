"""Jobs over findings against plain models on small inputs, which are made up for the test."""

import random
from collections import Counter, defaultdict

from model import gzip_bytes, zip_entry
from strata.plans import evidence, findings


def test_contacts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for source, buffers in (("image", 4), ("item", 3)):
        for k in range(buffers):
            at = 0
            for _ in range(300 if k == 0 else 40):  # the first buffer is very dense
                at += rng.randrange(7, 15 if k == 0 else 200)
                rows.append((source, k // 2, f"{k}-ZIP", at, "email", rng.choice(["A@x.org", "a@x.org", "b@x.org", "c@x.org", "d@x.org"]), 1))
    found = spark.createDataFrame(rows, "source string, source_id bigint, recursion_prefix string, byte_offset bigint, artifact_class string, artifact string, depth bigint")
    meetings, places = Counter(), defaultdict(set)
    for i, a in enumerate(rows):
        for b in rows[:i]:
            pair = tuple(sorted((a[5].lower(), b[5].lower())))
            if a[:3] == b[:3] and abs(a[3] - b[3]) <= 128 and pair[0] != pair[1]:
                meetings[pair] += 1
                places[pair].add(a[:2])
    want = {(*pair, n, *(sum(s == kind for s, _ in places[pair]) for kind in ("image", "item"))) for pair, n in meetings.items()}
    assert {tuple(r) for r in findings.address_contacts(found).collect()} == want

    rows[0] = ("image", 0, "", 5, "gzip", "truncated", 0)
    by_depth = {tuple(r) for r in findings.findings_by_depth(spark.createDataFrame(rows, found.schema)).collect()}
    emails = Counter(r[0] for r in rows if r[4] == "email")
    assert by_depth == {("image", 0, 0, 1, 0, 0), ("image", 1, emails["image"], 0, 0, 4), ("item", 1, emails["item"], 0, 0, 4)}


def test_tree_sizes(spark):
    inner = gzip_bytes(b"a" * 1000)
    mid = zip_entry(b"." * 10 + inner + inner)
    blobs = [b"--" + gzip_bytes(mid) + b"--" + inner, gzip_bytes(b"b" * 5000)[:-8], inner[:10] + b"\x07" * 9, gzip_bytes(b"c" * 9000), b"", None]
    items = spark.createDataFrame([(i, bytearray(b) if b is not None else None) for i, b in enumerate(blobs + blobs[:1]) if i < 6] + [(0, bytearray(blobs[0]))], "item_id bigint, content binary")
    got = {tuple(r) for r in evidence.container_tree_sizes(items, budget=8000).collect()}
    second = 4 + len(gzip_bytes(mid))
    assert got == {
        (0, 2, "gzip", 3, len(mid) + 10 + 2 * len(inner) + 2000, False), (0, second, "gzip", 0, 1000, False),
        (1, 0, "gzip", 0, 5000, False), (2, 0, "gzip", 0, 0, False), (3, 0, "gzip", 0, 8000, True),
    }


def test_addresses_outside_exports(spark):
    columns = "artifact_class string, artifact string, depth bigint"
    images = spark.createDataFrame([(1, "email", "A@x.org", 2), (1, "email", "a@x.org", 1), (1, "email", "b@x.org", 0), (2, "email", "b@x.org", 0), (1, "gzip", "x", 0)], "image_id bigint, " + columns)
    files = spark.createDataFrame([(7, "email", "B@x.org", 0), (8, "email", "a@x.org", 0)], "item_id bigint, " + columns)
    items = spark.createDataFrame([(7, 1), (7, 1), (8, None)], "item_id bigint, image_id bigint")
    assert {tuple(r) for r in findings.addresses_outside_exports(images, files, items).collect()} == {(1, "a@x.org", 2, 1), (2, "b@x.org", 1, 0)}


def test_web_searches(spark):
    long = "word+" * 800
    page = f"HTTPS://Find.org:80?x=1&q={long}&query=caf%C3%A9%20%zz#q=no http://b.org/a?Q=1&q=&q=%E9t%E9 http://c.org/?u=http://find.org/?q=in&qq=1&q=++ "
    regions = [(1, 5, page.encode()), (1, 5, page.encode()), (2, 5, b"\0" + gzip_bytes(page.encode())), (3, 6, None), (4, 6, b"http://a.org#?q=1 ")]
    table = spark.createDataFrame([(r, c, bytearray(b) if b else None) for r, c, b in regions], "region_id bigint, capture_id bigint, content binary")
    got = {tuple(r) for r in findings.web_searches(table).collect()}
    assert got == {(5, "find.org:80", long.replace("+", " ").strip(), 2), (5, "find.org:80", "café %zz", 2), (5, "b.org", "été", 2)}
