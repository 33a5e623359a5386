"""Structured Streaming jobs over arriving blocks, listings and landed files.

Every job is ``readStream`` → transformations → ``writeStream.foreachBatch`` with
a checkpoint location. Each micro-batch writes its output under its own batch
id, overwriting on replay, into a keyed table (see :mod:`.keyed`), so a stop and
restart neither loses nor repeats rows. ``trigger`` defaults to ``availableNow``
(process what has arrived, then stop); pass ``processingTime`` for a service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.codecs import DEFAULT_BUDGET
from ..operators.suppress import STANDARD
from ..plans.listings import listing_changes_between, snapshots
from ..plans.scans import FINDING_COLUMNS, long_span, scan_blobs, scan_images
from ..session import prepare
from ..sources.images import DEFAULT_CHUNK, DEFAULT_TAIL, HEAD, _choice_key
from . import keyed

BLOCK_KEYS = ["image_id", "block_offset"]
CHUNK_KEYS = ["image_id", "chunk_start"]


def _start(stream_df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = stream_df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _upsert_blocks(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Bring the kept blocks in ``table`` up to date with a batch; returns the rows of its offsets.

    The blocks' bytes are in the table alone and never in a state store. Only rows of earlier
    batches count, so a repeated batch gives the same rows.
    """
    columns = [*BLOCK_KEYS, "content", "read_error", "captured_at", "received_at"]
    rows = batch.select(*columns, F.lit(1).cast("bigint").alias("copies"))
    if keyed.exists(table):
        offsets = batch.select(*BLOCK_KEYS).distinct()
        earlier = keyed.read_latest(batch.sparkSession, table, BLOCK_KEYS, before=batch_id)
        rows = rows.unionByName(earlier.join(offsets, BLOCK_KEYS, "left_semi").select(rows.columns))
    keyed.write_batch(_kept(rows), table, batch_id, BLOCK_KEYS)
    return batch.sparkSession.read.parquet(f"{table}/batch={batch_id}").drop(keyed.TOMBSTONE)


def _kept(rows: DataFrame) -> DataFrame:
    """The authoritative row of every block offset, with all its copies."""
    agg = rows.groupBy(*BLOCK_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(_choice_key().alias("k"), F.col("received_at").alias("received_at"))).alias("w"),
    )
    return agg.select(
        *BLOCK_KEYS,
        F.col("w.k.content").alias("content"),
        F.col("w.k.read_error").alias("read_error"),
        F.col("w.k.captured_at").alias("captured_at"),
        F.col("w.received_at").alias("received_at"),
        "copies",
    )


def block_upsert(blocks: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` at one authoritative block per image offset as blocks arrive."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        _upsert_blocks(batch, batch_id, table)

    return _start(blocks, merge, checkpoint, trigger)


def read_blocks(spark, table: str) -> DataFrame:
    return keyed.read_latest(spark, table, BLOCK_KEYS)


def _hour(col):
    return F.date_trunc("hour", col)


def hourly_intake(blocks: DataFrame, kept_table: str, hourly_table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per image and capture hour: readable blocks, their bytes and unreadable blocks, by kept rows.

    A late or retried block moves its offset to the hour of the new kept row, so
    each batch recomputes the hours of both the old and the new kept rows of the
    offsets it changed, and replaces exactly those windows.
    """
    spark = blocks.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = _upsert_blocks(batch, batch_id, kept_table)
        old = keyed.read_latest(spark, kept_table, BLOCK_KEYS, before=batch_id).join(new.select(*BLOCK_KEYS), BLOCK_KEYS, "left_semi")
        hour = _hour(F.col("captured_at")).alias("window_start")
        new_hours = new.select("image_id", hour).unionByName(old.select("image_id", hour))
        hours_path = f"{hourly_table}_windows/batch={batch_id}"
        new_hours.distinct().write.mode("overwrite").parquet(hours_path)
        hours = spark.read.parquet(hours_path)
        kept = read_blocks(spark, kept_table).withColumn("window_start", _hour(F.col("captured_at")))
        kept = kept.join(hours, ["image_id", "window_start"], "left_semi")
        windows = kept.groupBy("image_id", "window_start").agg(
            F.count(F.when(F.col("content").isNotNull(), 1)).alias("blocks"),
            F.coalesce(F.sum(F.length("content")), F.lit(0)).cast("bigint").alias("bytes"),
            F.count(F.when(F.col("content").isNull(), 1)).alias("unreadable"),
        )
        keyed.write_batch(windows, hourly_table, batch_id, ["image_id", "window_start"], touched=hours)

    return _start(blocks, merge, checkpoint, trigger)


def read_hourly(spark, table: str) -> DataFrame:
    return keyed.read_latest(spark, table, ["image_id", "window_start"])


def listing_change_stream(listings: DataFrame, store: str, changes: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Emit file changes per (root, snapshot) as listing rows stream in.

    Arrived rows are kept in ``store``. A batch recomputes the changes of the
    snapshots it touched and of the snapshot after each of them (late rows can
    change both), reading only those snapshots and their predecessors.
    """
    spark = listings.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")
        rows = spark.read.option("basePath", store).parquet(f"{store}/batch=*").drop("batch")
        snaps = snapshots(rows).checkpoint()
        touched = spark.read.parquet(f"{store}/batch={batch_id}").select("root", "snapshot_id").distinct()
        nexts = snaps.join(touched.withColumnRenamed("snapshot_id", "prev_snapshot"), ["root", "prev_snapshot"]).select("root", "snapshot_id")
        affected = touched.unionByName(nexts).distinct().checkpoint()
        needed = affected.unionByName(
            snaps.join(affected, ["root", "snapshot_id"]).where(F.col("prev_snapshot").isNotNull()).select(
                "root", F.col("prev_snapshot").alias("snapshot_id"))
        ).distinct()
        subset = rows.join(needed, ["root", "snapshot_id"], "left_semi")
        ch = listing_changes_between(subset, snaps).join(affected, ["root", "snapshot_id"], "left_semi")
        keyed.write_batch(ch, changes, batch_id, ["root", "snapshot_id"], touched=affected)

    return _start(listings, merge, checkpoint, trigger)


def read_changes(spark, table: str) -> DataFrame:
    return keyed.read_latest(spark, table, ["root", "snapshot_id"])


def block_scan(
    blocks: DataFrame,
    kept_table: str,
    findings: str,
    checkpoint: str,
    known: DataFrame | str | None = STANDARD,
    chunk_size: int = DEFAULT_CHUNK,
    tail: int = DEFAULT_TAIL,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Scan images as blocks arrive; findings are kept per owning chunk.

    A batch rescans only the chunks whose buffers the changed blocks fall in, so
    a block that fills a gap yields findings that span the former gap. Containers longer
    than a buffer are remembered with their chunk, which is scanned again when a block
    arrives as far behind as they may reach. A finding keeps the time of the batch that
    first gave it.
    """
    spark = blocks.sparkSession
    prepare(spark)
    c, long_table = chunk_size, f"{findings}_long"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = _upsert_blocks(batch, batch_id, kept_table)
        length = F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
        lo = F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("block_offset") - tail) / c))
        hi = F.floor((F.col("block_offset") + F.greatest(length, F.lit(1)) + (HEAD - 1)) / c)
        starts = F.transform(F.sequence(lo, hi), lambda k: (k * c).cast("bigint"))
        touched_path = f"{findings}_chunks/batch={batch_id}"
        wanted = batch.select("image_id", F.explode(starts).alias("chunk_start"))
        if keyed.exists(long_table):
            reach = F.sequence(F.floor(F.col("byte_offset") / c), F.floor((F.col("byte_offset") + long_span(DEFAULT_BUDGET)) / c))
            spans = keyed.read_latest(spark, long_table, CHUNK_KEYS, before=batch_id).select(*CHUNK_KEYS, F.explode(reach).alias("chunk"))
            changed = batch.select("image_id", F.floor(F.col("block_offset") / c).alias("chunk")).distinct()
            wanted = wanted.unionByName(spans.join(changed, ["image_id", "chunk"], "left_semi").select(*CHUNK_KEYS))
        wanted.distinct().write.mode("overwrite").parquet(touched_path)
        touched = spark.read.parquet(touched_path)
        kept = read_blocks(spark, kept_table)
        found = scan_images(kept, known, chunk_size=c, tail=tail, chunks=touched, on_long=lambda long: keyed.write_batch(long, long_table, batch_id, CHUNK_KEYS, touched=touched))
        out = found.select(*CHUNK_KEYS, *FINDING_COLUMNS)
        now = F.current_timestamp()
        if keyed.exists(findings):
            same = [*CHUNK_KEYS, *FINDING_COLUMNS]
            before = keyed.read_latest(spark, findings, CHUNK_KEYS, before=batch_id).select(*same, F.col("emitted_at").alias("first_at"))
            out = out.join(before, same, "left").select(*same, F.coalesce("first_at", now).alias("emitted_at"))
        else:
            out = out.withColumn("emitted_at", now)
        keyed.write_batch(out, findings, batch_id, CHUNK_KEYS, touched=touched)

    return _start(blocks, merge, checkpoint, trigger)


def read_findings(spark, table: str) -> DataFrame:
    return keyed.read_latest(spark, table, ["image_id", "chunk_start"]).drop("chunk_start")


def landing_scan(landing: str, findings: str, checkpoint: str, known: DataFrame | str | None = STANDARD,
                 trigger: dict | None = None, spark=None) -> StreamingQuery:
    """Scan each file that lands in ``landing`` exactly once; findings are appended per batch.

    The file source records processed paths in the checkpoint, so a file is
    never scanned twice, also across restarts and when it lands again. Copies of
    evidence keep their old times, so no file is too old.
    """
    prepare(spark)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.format("binaryFile").schema(schema).option("maxFileAge", "36500d").load(landing)

    def merge(batch: DataFrame, batch_id: int) -> None:
        items = batch.select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
        found = scan_blobs(items, "path", "content", known).select("path", *FINDING_COLUMNS)
        found.write.mode("overwrite").parquet(f"{findings}/batch={batch_id}")

    return _start(files, merge, checkpoint, trigger)


def read_landed(spark, table: str) -> DataFrame:
    return spark.read.option("basePath", table).parquet(f"{table}/batch=*").drop("batch")
