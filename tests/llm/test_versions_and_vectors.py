"""Versions of texts and vectors of any size, against plain models."""

import random

from strata.llm import merkle, vector_search


def test_one_inserted_line_is_one_edit():
    old = "title\n\nfirst line\nsecond line\nthird line\n\nlast section\nsame\nsame"
    lines = {
        "new\n" + old: [(0, 0)],
        old.replace("second", "new\nsecond"): [(1, 1)],
        old.replace("second", "changed"): [(1, 1)],
        old + "\nsame": [(2, 3)],
        old + "\n\nadded": [(3, 0)],
        old.replace("second line\n", ""): [],
    }
    for new, edits in lines.items():
        assert merkle.edited_paragraphs(merkle.fingerprint(old), merkle.fingerprint(new)) == edits


def test_versions_are_compared_row_by_row(spark):
    long = "one sentence. " * 50_000
    rows = [(1, "a\nb", "a\nc", "x"), (2, None, "", "x"), (3, long, long + "end", "x"), (4, "a\nb", None, "x"), (4, "a\nb", None, "x")]
    table = spark.createDataFrame(rows, "id long, old string, new string, new_edited string")
    out = merkle.compare_versions(table, "old", ["new"])
    assert out.columns == ["id", "old_fingerprint", "new_fingerprint", "new_likeness", "new_edited"]
    found = sorted(tuple(r) for r in out.collect())
    expected = []
    for key, old, new, _ in rows:
        marks = merkle.fingerprint(old), merkle.fingerprint(new)
        expected.append((key, *marks, merkle.likeness(*marks), [f"{i}:{k}" for i, k in merkle.edited_paragraphs(*marks)]))
    assert found == sorted(expected)
    assert found[0][4] == ["0:1"] and found[1][3] == 1 and 0.99 < found[2][3] < 1
    assert merkle.compare_versions(table.limit(0), "old", ["new"]).count() == 0


def test_products_are_exact_at_any_size(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    draw = random.Random(5)
    vectors = [[draw.uniform(-2, 2) for _ in range(6)] for _ in range(180)]
    vectors += [[1e8, -1e8, 3.0, 1e8, 0.5, 1.0], [1e8 + 1, -1e8, 3.0, 1e8, 0.5, 1.0], [1e30] * 6, [-1e30] * 6, [], [1.5], [1.0, None], None, [float("nan")] * 6, [1.0, float("inf")]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, raw array<double>")
    table = table.select("vec_id", vector_search.whole_numbers(table.raw).alias("vector"))
    whole = {r.vec_id: r.vector for r in table.collect() if r.vector is not None}
    assert len(whole) == 186 and whole[180][0] == 6_400_000_000
    asked = table.where("vec_id % 9 = 0 OR vec_id >= 180")
    expected = {}
    for q in (i for i in whole if i % 9 == 0 or i >= 180):
        scores = [(max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q]
        for rank, (score, i) in enumerate(sorted(scores, key=lambda s: (-s[0], s[1]))[:5], 1):
            expected[q, rank] = i, score
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(table, asked, 5).collect()} == expected
    assert vector_search.top_products(table.limit(0), asked.limit(0), 5).count() == 0


def test_queries_sent_to_shards_are_not_broadcast(spark):
    sent = spark.sql("SELECT id AS shard, array(1L) AS q_ids, array(array(2L)) AS q_vectors, array(0L) AS bars FROM range(3)")
    shards = spark.sql("SELECT id AS shard, array(7L) AS ids, array(array(3L)) AS vectors FROM range(3)")
    met = vector_search.meetings(sent, shards, 4)
    assert met.count() == 3
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
