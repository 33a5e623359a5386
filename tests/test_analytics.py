import math

from strata.plans import analytics as A
from strata.plans.evidence import nearest_rank


def test_connected_components(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    edges = spark.createDataFrame([(5, 2), (2, 7), (3, 4), (8, 6), (6, 3)], "src bigint, dst bigint")
    got = {r.id: r.label for r in A.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 5: 2, 7: 2, 3: 3, 4: 3, 6: 3, 8: 3}


def test_long_chain_is_one_component(spark):
    nodes = spark.range(200).select("id")
    edges = spark.range(199).selectExpr("id as src", "id + 1 as dst")
    assert {r.label for r in A.connected_components(nodes, edges).collect()} == {0}


def test_nearest_rank_percentiles(spark):
    values = [5, 1, 9, 9, 3, 7, 2, 8, 8, 4, 10]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v bigint")
    got = nearest_rank(df, "g", "v", {"p50": 0.5, "p90": 0.9}).first()
    s = sorted(values)
    assert got.p50 == s[math.ceil(0.5 * len(s)) - 1] and got.p90 == s[math.ceil(0.9 * len(s)) - 1]


def test_top_emails_and_links(spark):
    rows = [(1, "email", "A@x.org"), (1, "email", "a@x.org"), (1, "email", "b@x.org"), (2, "email", "a@X.org"), (3, "email", "b@x.org"), (3, "gzip", "00")]
    f = spark.createDataFrame(rows, "image_id bigint, artifact_class string, artifact string")
    top = [tuple(r) for r in A.top_emails_per_image(f).orderBy("image_id", "place").collect()]
    assert top[:2] == [(1, 1, "a@x.org", 2), (1, 2, "b@x.org", 1)]
    links = sorted(tuple(r) for r in A.image_address_links(f).collect())
    assert links == [(1, 2, 1, "a@x.org"), (1, 3, 1, "b@x.org")]
