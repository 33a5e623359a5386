from datetime import datetime

from strata.plans import listings as L

T = datetime(2026, 2, 1)


def table(spark, rows):
    return spark.createDataFrame(
        [(s, T, r, p, d, n, T, i) for s, r, p, d, n, i in rows],
        "snapshot_id bigint, listed_at timestamp, root string, path string, is_dir boolean, length bigint, modified_at timestamp, item_id bigint",
    )


ROWS = [
    (1, "/r", "/r/", True, None, None),
    (1, "/r", "/r/a", False, 1, 10),
    (1, "/r", "/r/b ", False, 2, 20),
    (1, "/r", "/r/b", False, 2, 21),
    (2, "/r", "/r/a", False, 1, 10),
    (2, "/r", "/r/b", False, 3, 22),
    (2, "/r", "/r/c", False, 4, 30),
    (3, "/r", "/r/c", False, 4, 30),
    (3, "/r", "/r/d", False, 5, None),
]


def test_listing_changes(spark):
    got = sorted(tuple(r) for r in L.listing_changes(table(spark, ROWS)).collect())
    assert got == [
        ("/r", 1, "/r/a", "added", 10),
        ("/r", 1, "/r/b", "added", 21),
        ("/r", 2, "/r/b", "modified", 22),
        ("/r", 2, "/r/c", "added", 30),
        ("/r", 3, "/r/a", "removed", 10),
        ("/r", 3, "/r/b", "removed", 22),
    ]


def test_current_manifest_and_upsert_order(spark):
    full = {r.path: r for r in L.current_manifest(table(spark, ROWS)).collect()}
    assert full["/r/a"].deleted and full["/r/a"].last_snapshot == 2 and not full["/r/c"].deleted
    assert full["/r/d"].item_id is None and full["/r/b"].item_id == 22
    first = L.upsert_manifest(None, table(spark, [r for r in ROWS if r[0] == 3]))
    merged = L.upsert_manifest(first, table(spark, [r for r in ROWS if r[0] < 3]))
    again = L.upsert_manifest(merged, table(spark, [r for r in ROWS if r[0] == 2]))

    def key(df):
        return sorted(tuple(r) for r in df.collect())

    assert key(merged) == key(again) == key(L.current_manifest(table(spark, ROWS)).select(*merged.columns))


def test_unreadable_manifest_is_not_taken_for_a_new_one(spark, workdir):
    import os

    import pytest

    L.write_manifest(table(spark, ROWS), f"{workdir}/manifest")
    kept = spark.read.parquet(f"{workdir}/manifest/current").first()[0]
    with open(f"{workdir}/manifest/latest/part-broken.parquet", "w") as file:
        file.write("not Parquet")  # deliberately corrupt, made up for the test
    with pytest.raises(Exception):
        L.write_manifest(table(spark, ROWS), f"{workdir}/manifest")
    assert spark.read.parquet(f"{workdir}/manifest/current").first()[0] == kept
    assert os.path.exists(f"{workdir}/manifest/versions/{kept}")
