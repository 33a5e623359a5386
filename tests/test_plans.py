from pyspark.sql import functions as F

from strata.plans.scans import blob_buffers, scan_blobs
from strata.plans.text_tables import text_email_hits


def plan_text(df):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_table_email_scan_has_no_python(spark, workdir):
    spark.createDataFrame([(1, "x a@b.org y")], "doc_id bigint, text string").write.parquet(f"{workdir}/docs")
    plan = plan_text(text_email_hits(spark.read.parquet(f"{workdir}/docs"), "text", ["doc_id"]))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_blob_scan_never_shuffles_content(spark):
    items = spark.createDataFrame([(1, bytearray(b"hi a@b.org"))], "item_id bigint, content binary")
    found = scan_blobs(items)
    plan = plan_text(found)
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    before_walk = plan_text(blob_buffers(items))
    assert "Exchange" not in before_walk


def test_blobs_are_not_opened_again_for_further_scanners(spark):
    items = spark.createDataFrame([(1, bytearray(b"see http://b.org/x now"))], "item_id bigint, content binary")
    found = scan_blobs(items, scanners=("url",))
    assert plan_text(found).count("MapInArrow") == 0
    assert [(r.byte_offset, r.artifact) for r in found.collect()] == [(4, "http://b.org/x")]


def test_filters_reach_the_scan(spark, data_dir):
    import os

    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where(F.col("doc_id") < 10)
    plan = plan_text(text_email_hits(docs, "text", ["doc_id"]))
    assert "PushedFilters: [IsNotNull(doc_id), LessThan(doc_id,10)" in plan or "LessThan(doc_id,10)" in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
