from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from model import emails as model_emails
from strata.functions.emails import latin1, with_email_hits


def hits_of(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "id bigint, content binary")
    df = df.select("id", latin1(F.col("content")).alias("text"))
    out = with_email_hits(df, F.col("text"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.length("text").cast("bigint"))
    got = {}
    for r in out.select("id", F.inline("hits")).collect():
        got.setdefault(r.id, []).append((r.byte_offset, r.artifact))
    return [sorted(got.get(i, [])) for i in range(len(blobs))]


def test_golden_addresses(spark):
    cases = [
        (b"\x00\xffa@example.com\x00", [(2, "a@example.com")]),
        ("é bob@example.org.".encode("utf-8"), [(3, "bob@example.org")]),
        (b"Bob@Example.COM", [(0, "Bob@Example.COM")]),
        (b"a@b.cc@d.ee", [(0, "a@b.cc"), (2, "b.cc@d.ee")]),
        (b"x" * 70 + b"@example.com", [(6, "x" * 64 + "@example.com")]),
        (b"@example.com a@b a@b.c", []),
        (b"a\n@example.com", []),
        (b"", []),
    ]
    got = hits_of(spark, [c for c, _ in cases])
    for (content, expected), actual in zip(cases, got):
        assert actual == expected, content


_alphabet = st.sampled_from(list(b"ab.-_@Z9 \n\x00\xff") + [0x40, 0x2E])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=80) | st.lists(_alphabet, max_size=60).map(bytes), min_size=1, max_size=8))
def test_matches_brute_force(spark, blobs):
    assert hits_of(spark, blobs) == [sorted(model_emails(b)) for b in blobs]


def test_dense_input_is_exact(spark):
    # Made-up dense text: thousands of addresses in one buffer exercise the blocked running sums.
    blob = b" ".join(b"u%d@h%d.example.org" % (i, i % 7) for i in range(3000))
    assert hits_of(spark, [blob])[0] == sorted(model_emails(blob))
