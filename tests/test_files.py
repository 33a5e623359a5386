import hashlib
import os


def make_tree(root):
    # Made-up file names that exercise hidden, blank, percent, hash and non-ASCII names.
    names = ["a/_x", "a/.x", "b c/a%20b", "a#b/résumé.txt", "deep/1/2/3/f", "empty"]
    for i, n in enumerate(names):
        p = os.path.join(root, n)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(b"" if n == "empty" else bytes([i]) * (100 * (i + 1)))
    return names


def test_offset_past_2gib(spark, workdir):
    path = os.path.join(workdir, "sparse.img")
    with open(path, "wb") as fh:
        fh.seek((1 << 31) + 1000)
        fh.write(b" zed@example.com ")
    from strata.plans.corpus import scan_path

    found = [(r.path, r.byte_offset, r.artifact) for r in scan_path(spark, workdir, chunk_size=1 << 24).collect()]
    assert found == [("sparse.img", (1 << 31) + 1001, "zed@example.com")]


def test_long_container_in_file_is_reread(spark, workdir):
    import random

    from model import gzip_bytes
    from strata.plans.corpus import scan_path

    rnd = random.Random(3)
    inner = bytes(rnd.getrandbits(8) for _ in range(200_000)) + b" heidi@example.net "
    with open(os.path.join(workdir, "disk.img"), "wb") as fh:
        fh.write(b"\x00" * 70_000 + gzip_bytes(inner, 1))
    small = scan_path(spark, workdir, chunk_size=16384, tail=2048).select("path", "recursion_prefix", "byte_offset", "artifact_class", "artifact")
    big = scan_path(spark, workdir).select("path", "recursion_prefix", "byte_offset", "artifact_class", "artifact")
    got = sorted(tuple(r) for r in small.collect())
    assert got == sorted(tuple(r) for r in big.collect())
    assert ("disk.img", "70000-GZIP", 200_001, "email", "heidi@example.net") in got
