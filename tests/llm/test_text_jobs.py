"""Document jobs on small tables with null, empty, repeated and very long texts."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import languages, mixing, packing, token_files, toxicity
from strata.session import saved, scratch_path


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]


def table(spark, texts, **more):
    """Documents with the given texts and a column that no job asks for."""
    rows = [(i, t, "en", more.get("source", lambda i: "a")(i), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long")


def encoded(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_languages_of_held_out_texts(spark):
    english = "the cat and the dog are in the house with their friend "
    german = "der hund und die katze sind mit ihrem freund in dem haus "
    rows = [(i, (english if i % 2 else german) * (1 + i % 3), "en" if i % 2 else "de") for i in range(80)]
    rows += [(80, None, "en"), (81, "", None), (82, "123 !?", "de"), (83, "the dog is with the cat", None)]
    got = {r.doc_id: r for r in languages.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == ("en" if i % 2 else "de") and 0 <= got[i].score <= 1 for i in range(80))
    assert [got[i].lang_pred for i in range(80, 84)] == ["und", "und", "und", "en"]
    assert got[5].held_out == (crc32(b"5") % 4 == 2)


def test_stems_are_counted_in_portions():
    model = np.zeros((592, 592), "float32")
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(a + b + c + d for c in letters for d in letters) for a in letters for b in letters[:6]]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [i % 2 for i in range(len(texts))]})
    portions = [p.to_pydict() for p in toxicity._count_stems(model, iter([batch]))]
    assert len(portions) > 1 and max(len(p["stem"]) for p in portions) < 60_000
    totals = {}
    for p in portions:
        for stem, n, bad in zip(p["stem"], p["n"], p["bad"]):
            before = totals.get(stem, (0, 0))
            totals[stem] = before[0] + n, before[1] + bad
    assert totals.pop("") == (len(texts), len(texts) // 2)
    assert len(totals) == 2 * len(texts) * 26**2 and set(totals.values()) == {(1, 0), (1, 1)}


def test_toxicity_sees_through_disguise(spark, words):
    # Insults made up for the test, as labels would mark them.
    rows = [(i, " ".join(words(30) + (["you", "idiot"] if i % 4 == 0 else ["you", "friend"]) + words(5)), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, "you 1d10t"), (901, "you i d i o t"), (902, "you idiooot"), (903, None), (904, "my friend")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(903, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.document_toxicity(docs, labels).collect()}
    assert all(got[i] == toxic for i, _, toxic in rows)
    assert [got[i] for i in range(900, 905)] == [1, 1, 1, 0, 0]


def test_disguises_of_any_length_and_spacing_are_read():
    # Insults made up for the test.
    model = np.full((592, 592), -3.0, "float32")
    stems = toxicity.Stems(model, frozenset({"stupid", "idiot"}))
    spaced = " ".join("whatasurprisingly" + "verylongsentenceforyou" + "idiot")
    texts = ["such a s t u p i d man", spaced, "id107", "x" * 60 + "-1d10t", "5tup1d!", "a b c d e", "my friend!"]
    assert [sorted(stems.of_text(t)) for t in texts] == [["stupid"], ["idiot"], ["idiot"], ["idiot"], ["stupid"], [], []]
    assert toxicity.restore("9" * 5_000 + "a", model).endswith("a")


def test_packing_covers_every_token_once(spark, words):
    texts = [None, "", "Short.", "It's ODD: é, ß, 日本 x y"] + [" ".join(words(n)) for n in (3, 40, 300, 300, 300, 700, 900, 5_000)]
    pieces = packing.packed_documents(table(spark, texts)).toPandas().sort_values(["doc_id", "start"])
    for doc, own in pieces.groupby("doc_id"):
        ids = np.array([*encoded(texts[doc]), 1], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    assert pieces.doc_id.nunique() == len(texts)


@pytest.mark.parametrize("seed", range(4))
def test_sequence_patterns_meet_demand(seed):
    demand = np.random.default_rng(seed).integers(0, [3, 50, 2000, 2][seed], 64)
    plan = packing.sequence_patterns(demand, 64)
    assert (sum(n * counts for n, counts in plan) == demand).all()
    assert all(counts @ np.arange(1, 65) <= 64 for _, counts in plan)
    size = np.arange(1, 65)

    def bound(small):
        """Pieces over half need a sequence each; smaller ones from ``small`` on fill what those leave."""
        alone, half = size > 64 - small, (size > 32) & (size <= 64 - small)
        rest = (size >= small) & (size <= 32)
        return demand[alone | half].sum() + max(0, (demand * size)[rest].sum() - (demand * (64 - size))[half].sum()) / 64

    assert sum(n for n, _ in plan) <= 1.01 * max(map(bound, range(1, 33))) + 20


def test_sequences_keep_the_stored_order(spark):
    lengths = [2048, 700, 1300, 90, 2048, 400, 1900, 610]
    rows = [(i, 0, lengths[i * 5 % 8]) for i in range(1600)]
    packed = packing.pack_pieces(saved(spark.createDataFrame(rows, "order long, start long, length long"), "pieces")).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048 and len(packed) == len(rows)
    sequences = packed.groupby("sequence_id")["order"].agg(["min", "max"])
    assert list(sequences.index) == list(range(len(sequences))) and sequences["min"].is_monotonic_increasing
    assert (sequences["max"] - sequences["min"]).quantile(0.95) < 50


def test_token_files_round_trip(spark, words):
    texts = [" ".join(words(50)), None, "", "a b", " ".join(words(9_000))]
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(table(spark, texts), path)
    got, start = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}, 0
    for i, text in enumerate(texts):
        ids = np.array([*encoded(text), 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


def test_any_token_is_addressable():
    ids = np.random.default_rng(2).choice([0, 5, 255, 256, 65_535, 65_536, 2**32 - 1], 3_000).astype("<u4")
    file = token_files.TokenFile(token_files.encode_file((0, 0), [4, 9], [ids[:10].tobytes(), ids[10:].tobytes()]) + b"\n")
    assert (file.all_tokens() == ids).all()
    assert [file.token(i) for i in range(0, 3_000, 37)] == ids[::37].tolist()


@pytest.mark.parametrize("weights", [[5, 2.5, 1, 0.0001], [3_000, 1_000, *[1] * 3_000], [1 / (i + 1) for i in range(2_000)]])
def test_schedule_stays_within_a_block(weights):
    slots = 20_000
    target, done = np.array(weights) / sum(weights), np.zeros(len(weights), int)
    schedule = mixing.block_schedule(weights, [slots] * len(weights))
    for slot, (source, block) in zip(range(1, slots + 1), schedule):
        assert block == done[source]
        done[source] += 1
        assert (abs(done - slot * target) < 1).all()


def test_schedule_ends_with_every_block():
    blocks = [3, 0, 500, 40, 1]
    got = list(mixing.block_schedule([8, 1, 1, 0, 1e-9], blocks))
    assert sorted(got) == [(s, i) for s, n in enumerate(blocks) for i in range(n)]


def test_small_sources_follow_their_weights(spark):
    sources = ["big"] * 3_000 + ["small"] * 2 + ["tiny"]
    docs = table(spark, ["x" * mixing.BLOCK_CHARS] * len(sources), source=lambda i: sources[i])
    got = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0, "tiny": 1.0}).where("slot < 6").groupBy("stream").count()
    assert dict(got.collect()) == {"big": 3, "small": 2, "tiny": 1}


def test_mixing_keeps_every_document(spark):
    docs = table(spark, [None, "", *["x" * 50_000] * 60], source=lambda i: [None, "hot", "hot", "b"][i % 4])
    got = mixing.mix_sources(docs)
    assert got.count() == got.select("doc_id").distinct().count() == 62
    slots = got.groupBy("slot").agg(F.countDistinct("stream").alias("n")).agg(F.max("n")).first()[0]
    assert slots == 1
