import gzip
import os

import pyarrow as pa
import pytest

from strata.operators import walker
from strata.plans.rescans import standing_findings, write_rescan


def test_rescan_without_findings_empties_an_image(spark, tmp_path):
    table, schema = str(tmp_path / "findings"), "image_id long, artifact_class string, artifact string"
    old = spark.createDataFrame([(1, "email", "a@example.com"), (2, "email", "b@example.com"), (3, "email", "c@example.com")], schema)
    write_rescan(old, old, table)
    for _ in range(2):
        new = spark.createDataFrame([(2, "email", "new@example.com")], schema)
        write_rescan(new, spark.createDataFrame([(1,), (2,)], "image_id long"), table)
    assert sorted(r.artifact for r in standing_findings(spark, table).collect()) == ["c@example.com", "new@example.com"]


def test_batches_stay_bounded_on_a_nested_bomb():
    from pyspark.sql import types as T

    inner = gzip.compress(bytes(40 << 20))
    data = gzip.compress(inner * 6)
    keys = [T.StructField("id", T.LongType())]
    walk = walker.make_walker(["id"], walker.walk_schema(keys, False), ("gzip",), 8, 64 << 20, None, True, False, False)
    row = {"id": 1, "data_start": 0, "text": data.decode("latin-1"), "own_start": 0, "own_end": len(data), "more_after": False}
    sizes = [b.nbytes for b in walk(iter([pa.RecordBatch.from_pylist([row])]))]
    assert sum(sizes) > 240 << 20 and max(sizes) < walker.BATCH_BYTES + 2 * walker.LAYER_PIECE
