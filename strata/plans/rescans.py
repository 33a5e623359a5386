"""Partial rescans: resuming a stopped image scan, replacing images, rescanning changed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.digests import known_digest_list
from ..operators.suppress import broadcast_known, mark_known, suppressed_rows
from ..session import path_exists, prepare, saved
from ..sources.images import DEFAULT_CHUNK, DEFAULT_TAIL, image_buffers
from ..sources.tables import read_table
from .ledger import finished_ranges
from .scans import FINDING_COLUMNS, scan_image_buffers, scan_images

_IV = "array<struct<s:bigint,e:bigint>>"


def unfinished_buffers(bufs: DataFrame, finished: DataFrame, chunk_size: int) -> DataFrame:
    """Split each buffer's owned range around finished ranges; fully finished buffers vanish.

    ``finished`` has ``image_id``, ``start`` and ``end``. Ranges meet buffers in an
    equi-join on the chunks they touch.
    """
    c = chunk_size
    per_chunk = finished.select(
        "image_id",
        F.struct(F.col("start").alias("s"), F.col("end").alias("e")).alias("iv"),
        F.explode(F.transform(F.sequence(F.floor(F.col("start") / c), F.floor((F.col("end") - 1) / c)), lambda k: (k * c).cast("bigint"))).alias("chunk_start"),
    ).groupBy("image_id", "chunk_start").agg(F.array_sort(F.collect_list("iv")).alias("done"))
    j = bufs.join(per_chunk, ["image_id", "chunk_start"], "left").withColumn("done", F.coalesce("done", F.array().cast(_IV)))

    def step(acc, iv):
        gap = F.struct(acc["cur"].alias("s"), F.least(iv["s"], F.col("own_end")).alias("e"))
        segs = F.when(iv["s"] > acc["cur"], F.concat(acc["segs"], F.array(gap))).otherwise(acc["segs"])
        return F.struct(F.greatest(acc["cur"], iv["e"]).alias("cur"), segs.alias("segs"))

    init = F.struct(F.col("own_start").alias("cur"), F.array().cast(_IV).alias("segs"))
    folded = F.aggregate("done", init, step)
    last = F.when(folded["cur"] < F.col("own_end"), F.array(F.struct(folded["cur"].alias("s"), F.col("own_end").alias("e")))).otherwise(F.array().cast(_IV))
    segs = F.filter(F.concat(folded["segs"], last), lambda x: x["e"] > x["s"])
    out = j.select("*", F.explode(segs).alias("seg"))
    return out.withColumn("own_start", F.col("seg.s")).withColumn("own_end", F.col("seg.e")).drop("seg", "done")


def resume_stopped_scan(
    blocks: DataFrame, known: DataFrame | None, progress: DataFrame, chunk_size: int = DEFAULT_CHUNK, tail: int = DEFAULT_TAIL
) -> DataFrame:
    """Findings whose anchor lies outside every finished chunk of the ledger, scanning only those bytes."""
    bk, big = broadcast_known(known)
    bufs = unfinished_buffers(image_buffers(blocks, chunk_size, tail), finished_ranges(progress), chunk_size)
    found = scan_image_buffers(bufs, blocks, bk, big, chunk_size=chunk_size)
    return found.select("image_id", *FINDING_COLUMNS)


def append_resumed(spark: SparkSession, new: DataFrame, artifacts: str, ledger: str, progress: DataFrame, run_id: int, worker: str = "resume") -> None:
    """Append new findings not yet in ``artifacts`` and log the resumed ranges as done in ``ledger``."""
    key = ["image_id", "recursion_prefix", "byte_offset", "artifact_class"]
    new = new.checkpoint()
    fresh = new
    if path_exists(spark, artifacts):
        fresh = new.join(spark.read.parquet(artifacts).select(*key), key, "left_anti")
    fresh.write.mode("append").parquet(artifacts)
    pending = progress.groupBy("run_id", "image_id", "chunk_start").agg(
        F.max(F.col("state") == "done").alias("done"), F.max("chunk_length").alias("chunk_length")
    ).where(~F.col("done"))
    pending.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "image_id", "chunk_start", "chunk_length",
        F.lit("done").alias("state"), F.current_timestamp().alias("logged_at"), F.lit(worker).alias("worker"),
    ).write.mode("append").parquet(ledger)


def resume_stopped_scan_query(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return resume_stopped_scan(
        read_table(spark, root, "image_blocks"), read_table(spark, root, "known_digests"), read_table(spark, root, "scan_progress")
    )


def write_rescan(rescan: DataFrame, images: DataFrame, table: str) -> None:
    """Replace the findings of all rescanned ``images`` in ``table``, leaving other images untouched.

    The table is partitioned by ``image_id`` and dynamic partition overwrite swaps exactly the
    partitions that are written, so applying it twice is the same. Each rescanned image gets
    a row without an artifact class, which empties the partition of an image without findings.
    Read the table with :func:`standing_findings`.
    """
    rows = rescan.unionByName(images.select("image_id").distinct(), allowMissingColumns=True)
    rows.write.partitionBy("image_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def standing_findings(spark: SparkSession, table: str) -> DataFrame:
    """The findings that ``table`` holds after any number of rescans."""
    return spark.read.parquet(table).where(F.col("artifact_class").isNotNull())


def scan_for_upkeep(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """An image scan to keep as a standing table that :func:`apply_known_list_change` can update.

    Next to the findings and their ``lineage`` it has a row of class ``known`` for each container
    that the list left out, so a later list shows which images need another look.
    """
    return scan_images(blocks, known, keep_known=True).select("image_id", *FINDING_COLUMNS, "lineage")


def apply_known_list_change(spark: SparkSession, blocks: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """Bring the standing findings in ``table`` up to date with a new list of known content.

    ``table`` was written by :func:`write_rescan` from :func:`scan_for_upkeep`. Containers that
    the new list adds are dropped by a join with the stored lineage. Only images that hold a
    container no longer listed are scanned again, and only images that change are written.
    Returns the findings that vanished (``removed``) and came back (``added``) in ``change``.
    Applying the same list again changes nothing.
    """
    prepare(spark)
    digests = known_digest_list(known)
    standing = standing_findings(spark, table).withColumn("image_id", F.col("image_id").cast("bigint"))
    marks = standing.where("artifact_class = 'known'").withColumnRenamed("artifact", "digest")
    released = saved(marks.join(digests, "digest", "left_anti").select("image_id").distinct(), "released-images")
    rest = standing.join(released, "image_id", "left_anti")
    listed = suppressed_rows(rest.where("artifact_class != 'known'"), digests, ["image_id"]).select("image_id").distinct()
    listed = saved(listed, "newly-listed-images")

    now = mark_known(rest.join(listed, "image_id", "left_semi"), digests, ["image_id"]).select(standing.columns)
    if not released.isEmpty():
        again = scan_for_upkeep(blocks.join(released, "image_id", "left_semi"), known)
        now = now.unionByName(again)
    now = saved(now, "updated-findings")
    touched = released.unionByName(listed)
    before = standing.join(touched, "image_id", "left_semi")
    columns = ["image_id", *FINDING_COLUMNS]
    old, new = (t.where("artifact_class != 'known'").select(columns) for t in (before, now))
    key = ["image_id", "recursion_prefix", "byte_offset", "artifact_class"]
    removed = old.join(new, key, "left_anti").select(F.lit("removed").alias("change"), *columns)
    added = new.join(old, key, "left_anti").select(F.lit("added").alias("change"), *columns)
    changes = saved(removed.unionByName(added), "finding-changes")
    if not touched.isEmpty():
        write_rescan(now, touched, table)
    return changes
