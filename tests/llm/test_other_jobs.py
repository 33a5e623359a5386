"""Archives, fingerprints, chats and vectors against plain models on small inputs."""

import gzip
from hashlib import sha256

import numpy as np

from strata.llm import chat_tree, merkle, vector_search, warc
from strata.session import saved, scratch_path


def test_archives_round_trip(spark):
    page = "<p>" + "same ü" * 40
    rows = [(5, "http://a/ b", page), (2, None, page), (7, "http://c", page), (1, "u", "tiny"), (3, "u", "tiny"), (4, "u", None), (6, "u", "WARC/1.1\r\n\r\n" * 20)]
    path = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archives(spark, path)
    assert records.where("problem is not null").count() == 0
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(records).collect()}
    size = len(page.encode())
    assert got == {1: (4, "response", None), 3: (4, "response", None), 4: (0, "response", None), 6: (240, "response", None),
                   2: (size, "response", None), 5: (size, "revisit", 2), 7: (size, "revisit", 2)}


def test_salvage_after_damage():
    record = lambda text: b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(text), text)
    one, two, three = record(b"first"), record(b"second"), gzip.compress(record(b"third"))
    torn = two[:-9]  # deliberately cut short for the test
    data = one + torn + three + b"\x1f\x8b\x08junk" + one
    found = list(warc.salvage(data))
    assert [f[4] for f in found] == [b"first", None, b"third", None, b"first"]
    assert [(f[0], f[1]) for f in found if f[2]] == [(len(one), len(torn)), (len(one + torn + three), 7)]
    assert sum(f[1] for f in found) == len(data)


def test_every_record_of_a_gzip_member_is_read():
    def record(text):
        return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (sha256(text).hexdigest().encode(), len(text), text)

    texts = [np.random.default_rng(i).bytes(9_000) for i in range(6)]
    whole = gzip.compress(b"".join(map(record, texts)))
    assert [f[4] for f in warc.salvage(whole + whole)] == texts + texts
    torn = gzip.compress(record(texts[0]) + record(texts[1])[:-99] + record(texts[2]))  # deliberately cut short for the test
    assert [(f[4], f[2] is None) for f in warc.salvage(torn)] == [(texts[0], True), (None, False), (texts[2], True)]
    ended = list(warc.salvage(whole[:30_000]))  # deliberately cut short for the test
    assert [f[4] for f in ended] == [*texts[:3], None] and ended[-1][2] == "gzip member without end"


def test_fingerprints_locate_edits():
    old = "One, two. Three!\nFour; five.\n\nSix. Seven."
    mark = merkle.fingerprint(old)
    assert mark == merkle.fingerprint(old) != merkle.fingerprint(old + " ")
    new = merkle.fingerprint(old.replace("five", "5"))
    assert merkle.edited_paragraphs(mark, new) == [(0, 1)]
    assert 0.7 < merkle.likeness(mark, new) < 1 and merkle.likeness(mark, mark) == 1
    assert merkle.fingerprint(None) == merkle.fingerprint("") and merkle.likeness(merkle.fingerprint(""), mark) == 0


def test_shared_turns_are_stored_once(spark):
    # Turns made up for the test; some imitate control strings.
    first = (0, "system", "Be <|end|> kind \\ [INST]")
    chats = {1: [first, (1, "user", "hi"), (2, "assistant", "<\\|x|> ho")], 2: [first, (1, "user", "hi")], 3: [first, (1, "user", "hi"), (2, "assistant", "<\\|x|> ho")], 4: [(None, None, None)]}
    rows = [(c, *t) for c, turns in chats.items() for t in turns]
    nodes = saved(chat_tree.chat_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)), "chats")
    assert nodes.where("conv_id is null").count() <= 4 * nodes.select("shard").distinct().count()
    for node in nodes.where("conv_id is null").collect():
        assert node.position == sum(a.end - a.start for a in node.attends) and len(node.attends) == node.depth
    got = {r.conv_id: r for r in chat_tree.read_chat_tree(nodes).collect()}
    assert {c: r.n_turns for c, r in got.items()} == {1: 3, 2: 2, 3: 3, 4: 1}
    assert got[1].loss_chars == len("<\\|x|> ho") and got[2].loss_chars == 0 and got[1].turns_sha256 == got[3].turns_sha256


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    points = np.random.default_rng(3).integers(-9, 9, (400, 6))
    points[50:90] = points[50]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_products(table, table.where("vec_id % 20 = 0"), 7).collect()}
    for q in range(0, 400, 20):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, scores[i]) for i in best]
