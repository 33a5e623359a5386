"""Phrase counts and scores against a plain count."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import phrases


def plain_counts(rows):
    """{lang: Counter of word tuples} of (lang, text) rows."""
    found = defaultdict(Counter)
    for lang, text in rows:
        small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", small):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return found


def plain_collocations(rows, least, top):
    result = []
    for lang, counts in plain_counts(rows).items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if c >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            longer = (q for q, c in frequent.items() if len(q) > len(p) and c >= a)
            if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(result)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 2**40 - 1), min_size=1, max_size=300), st.integers(40, 64), st.randoms(use_true_random=False))
def test_filters_keep_every_key_and_count(keys, bits, rng):
    keys = np.array(sorted(keys), "uint64")
    counts = np.array([rng.choice([1, 2, 254, 255, 256, 10**12]) for _ in keys])
    mixed = phrases.permute(keys, bits)
    assert (phrases.restore(mixed, bits) == keys).all() and len(np.unique(mixed)) == len(keys) and (bits == 64 or (mixed < 2**bits).all())
    order = np.argsort(mixed)
    got, found = phrases.unpack_filter(phrases.pack_filter(mixed[order], counts[order], bits))
    assert (got == mixed[order]).all() and (found == counts[order]).all()


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = [*"abcdefgh", "É", "ü", "x\xa0y", "'"]
    text = lambda n: "".join(rng.choice(words) * (rng.random() < 0.95) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(n))
    rows = [(rng.choice(["en", "en", "de", None, "und"]), text(rng.randrange(80)) + rng.choice([" New York City is", ""])) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .. "), ("xx", "rare words"), ("en", "a " * 5000)]
    docs = spark.createDataFrame([(lang, text, i % 3) for i, (lang, text) in enumerate(rows)], "lang string, text string, n long").repartition(5)
    got = phrases.collocations(docs, least=8, top=40).collect()
    want = plain_collocations(rows, 8, 40)
    assert len(want) > 80 and sorted(tuple(r) for r in got) == want


def test_tables_without_frequent_words(spark):
    docs = spark.createDataFrame([("en", "few words")], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_words_are_numbered_without_a_row_for_each_word_of_each_part():
    shards = [(7, [b"a", b"b", b"c"], [60, 5, 99]), (8, [b"c", b"a"], [1, 40])]
    rows = [{"shard": s, "lang": "en", "codes": b"", "words": w, "counts": c} for s, w, c in shards]
    dealt = list(phrases._deal_words(0, iter([pa.RecordBatch.from_pylist(rows, phrases._SHARD)])))
    assert [len(batch) for batch in dealt] == [1, 1]
    found, *parts = phrases._number_words(0, 100, pa.Table.from_batches(dealt)).to_pylist()
    ids = {entry["word"]: entry["id"] for entry in found["found"]}
    assert {entry["word"]: entry["n"] for entry in found["found"]} == {b"a": 100, b"c": 100}
    got = {part["shard"]: dict(zip(*(phrases._unpacked(part[c]).tolist() for c in ("at", "ids")))) for part in parts}
    assert got == {7: {2: ids[b"a"], 4: ids[b"c"]}, 8: {2: ids[b"c"], 3: ids[b"a"]}}
