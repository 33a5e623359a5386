import os
from datetime import datetime, timedelta

from strata.sources.images import dedupe_blocks
from strata.streaming import jobs

SCHEMA = "image_id bigint, block_offset bigint, content binary, read_error string, captured_at timestamp, received_at timestamp, source_host string"


def rows():
    t = datetime(2026, 5, 1)
    out = []
    for i in range(40):
        img, off = i % 3, (i % 7) * 512
        content = None if i % 5 == 0 else bytearray(bytes([i]) * 512)
        err = "timeout" if content is None else None
        out.append((img, off, content, err, t + timedelta(hours=i % 4), t + timedelta(minutes=i), "h"))
    return out


def replay(spark, workdir, run, parts=4):
    data = rows()
    landing = os.path.join(workdir, "landing")
    step = len(data) // parts
    for k in range(parts):
        spark.createDataFrame(data[k * step:(k + 1) * step], SCHEMA).write.parquet(f"{landing}/slice={k:04d}")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/slice=*")
        run(stream).awaitTermination()
    return spark.createDataFrame(data, SCHEMA)


def test_block_upsert_equals_batch_after_restarts(spark, workdir):
    table, ckpt = f"{workdir}/blocks", f"{workdir}/ckpt"
    full = replay(spark, workdir, lambda s: jobs.block_upsert(s, table, ckpt))
    got = sorted(tuple(r) for r in jobs.read_blocks(spark, table).collect())
    want = sorted(tuple(r) for r in dedupe_blocks(full).collect())
    assert got == want


def test_hourly_intake_counts_kept_rows(spark, workdir):
    from pyspark.sql import functions as F

    kept, hourly, ckpt = f"{workdir}/kept", f"{workdir}/hourly", f"{workdir}/ckpt"
    full = replay(spark, workdir, lambda s: jobs.hourly_intake(s, kept, hourly, ckpt))
    k = dedupe_blocks(full).withColumn("window_start", F.date_trunc("hour", "captured_at"))
    want = k.groupBy("image_id", "window_start").agg(
        F.count(F.when(F.col("content").isNotNull(), 1)).alias("blocks"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("content").isNull(), 1)).alias("unreadable"),
    )
    got = jobs.read_hourly(spark, hourly).select(*want.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_old_landed_files_are_scanned_once(spark, workdir):
    landing, out, ckpt = f"{workdir}/in", f"{workdir}/found", f"{workdir}/ckpt"
    os.makedirs(landing)
    for k, age in enumerate([0, 40, 400]):
        path = f"{landing}/file{k}.txt"
        with open(path, "w") as file:
            file.write(f"to user{k}@example.org now")
        stamp = datetime(2026, 5, 1).timestamp() - age * 86400
        os.utime(path, (stamp, stamp))
        jobs.landing_scan(landing, out, ckpt, spark=spark).awaitTermination()
    found = jobs.read_landed(spark, out).where("artifact_class = 'email'")
    assert sorted(r.path for r in found.collect()) == ["file0.txt", "file1.txt", "file2.txt"]


def test_containers_that_arrive_over_batches_give_the_batch_scan(spark, workdir):
    """A long member comes in pieces far behind its chunk, with a late, a repeated and a corrected block."""
    import random

    from model import gzip_bytes
    from strata.plans.scans import FINDING_COLUMNS, scan_images

    noise = random.Random(6).randbytes(30_000)
    data = b"first@example.org " + b"." * 500 + gzip_bytes(noise + b" inner@example.org ") + b" last@example.org"
    t = datetime(2026, 5, 1)
    block = lambda at, minute, content=None: (1, at, bytearray(content or data[at : at + 512]), None, t, t + timedelta(minutes=minute), "h")
    offsets = list(range(0, len(data), 512))
    wrong = block(offsets[40], 1, b"?" * 512)
    batches = [[block(o, 2) for o in offsets[:30]] + [wrong], [block(o, 3) for o in offsets[30:] if o not in (offsets[40], offsets[45])],
               [block(offsets[45], 5), block(offsets[0], 2), block(offsets[40], 6)]]
    table, seen = f"{workdir}/found", {}
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/landing/slice={k:04d}")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/landing/slice=*")
        jobs.block_scan(stream, f"{workdir}/kept", table, f"{workdir}/ckpt", chunk_size=8192, tail=600).awaitTermination()
        for row in jobs.read_findings(spark, table).collect():
            seen.setdefault(tuple(row)[:-1], set()).add(row.emitted_at)
    full = spark.createDataFrame([r for rows in batches for r in rows], SCHEMA)
    want = sorted(tuple(r) for r in scan_images(full).select("image_id", *FINDING_COLUMNS).collect())
    assert sorted(tuple(r)[:-1] for r in jobs.read_findings(spark, table).collect()) == want
    assert any(r[3] == "email" and r[5] == 1 for r in want)
    assert all(len(times) == 1 for times in seen.values())


def test_landed_files_are_looked_up_by_a_bounded_number_of_tasks(spark, workdir):
    landing = f"{workdir}/many"
    os.makedirs(landing)
    for i in range(150):
        with open(f"{landing}/{i}.bin", "wb") as file:
            file.write(b"a@b.com")
    query = jobs.landing_scan(landing, f"{workdir}/found", f"{workdir}/many-ckpt", None, spark=spark)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) <= 64
    assert jobs.read_landed(spark, f"{workdir}/found").count() == 150
