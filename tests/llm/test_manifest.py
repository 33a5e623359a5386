"""The dataset manifest against a plain recursive tree."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import manifest


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over hexadecimal digests, and for each the digests beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            start = k // 8 * 8
            beside[i] += [(k - start, nodes[start:k] + nodes[k + 1 : start + 8])]
            at[i] = k // 8
        nodes = [hashed(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_proofs(rows):
    """{id: (leaf, subroot, root, proof, folded root)} of (group, id, digest, claim) rows."""
    groups = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted((r for r in rows if r[0] == g), key=lambda r: r[1]) for g in groups}
    trees = {g: plain_tree([r[2] for r in members[g]]) for g in groups}
    root, ways = plain_tree([trees[g][0] for g in groups])
    found = {}
    for g, way in zip(groups, ways):
        for row, own in zip(members[g], trees[g][1]):
            end = row[3]
            for place, others in own + way:
                end = hashed(*others[:place], end, *others[place:])
            found[row[1]] = (row[2], trees[g][0], root, hashed(*(d for _, others in own + way for d in others)), end)
    return found


def records(spark, rows):
    table = spark.createDataFrame(rows, "group string, id long, digest string, claim string")
    return table.select("group", "id", F.unhex("digest").alias("digest"), F.unhex("claim").alias("claim"))


def test_addresses_put_each_subtree_in_one_stretch():
    where = manifest.addresses(5)
    assert sorted(np.concatenate(where).tolist()) == list(range((8**5 - 1) // 7))
    assert [w.tolist() for w in manifest.addresses(2)] == [[0], list(range(1, 9))]
    assert where[2][0] == 9 and where[3][:2].tolist() == [10, 19] and where[4][:8].tolist() == list(range(11, 19))
    low = np.concatenate([w[: 8**d] for d, w in enumerate(where[2:])])  # the first subtree below the upper half
    assert sorted(low.tolist()) == list(range(9, 9 + 73))


@pytest.mark.parametrize("height", [4, 1])
def test_proofs_equal_a_plain_tree(spark, height):
    sizes = {"en": 700 if height == 1 else 4700, None: 3, "de": 1, "": 8, "fr": 9, "é": 65, "z": 64}
    rows = [(g, 7 * i + 1000 * k, hashed(f"{g}{i}"), hashed(f"{g}{i}", "x" * (i % 3 == 0))) for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    got = {r.id: r for r in manifest.prove_records(records(spark, rows), height).collect()}
    want = plain_proofs(rows)
    assert {i: tuple(r)[1:6] for i, r in got.items()} == want
    assert all(got[r[1]].verified == (r[2] == r[3]) for r in rows)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    rows = [("en", i, hashed(d), hashed(d)) for i, d in ((None, "a"), (None, "b"), (5, "c"), (5, "c"), (6, "d"))]
    got = manifest.prove_records(records(spark, rows)).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert manifest.prove_records(records(spark, rows).limit(0)).collect() == []


def test_record_digest_tells_null_from_text(spark):
    docs = spark.createDataFrame([(1, None, "-"), (2, "é:", None), (3, "", "x" * 300_000)], "id long, a string, b string")
    got = [r.d.hex() for r in docs.orderBy("id").select(manifest.record_digest("id", "a", "b").alias("d")).collect()]
    assert got == [hashed("1:1", "-", "1:-"), hashed("1:2", "3:é:", "-"), hashed("1:3", "0:", "300000:", "x" * 300_000)]
