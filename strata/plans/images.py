"""Jobs over block-delivered disk images: scans, hits, context, audits and intake checks.

Each ``*_query(spark, root)`` reads the tables under ``root`` and returns a
DataFrame; the underlying functions take DataFrames and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.emails import with_email_hits
from ..functions.signatures import le16_at, with_signature_offsets
from ..operators.suppress import STANDARD
from ..session import prepare
from ..sources import images as img
from ..sources.tables import read_table
from .scans import FINDING_COLUMNS, scan_images, search_images

CONTEXT = 16


# ---------------------------------------------------------------- full scans


def scan_image_blocks(blocks: DataFrame, known: DataFrame | str | None = STANDARD, **options) -> DataFrame:
    """Findings of every image: image_id, recursion_prefix, byte_offset, artifact_class, artifact, depth."""
    return scan_images(blocks, known, **options).select("image_id", *FINDING_COLUMNS)


def write_image_scan(spark: SparkSession, blocks: DataFrame, known: DataFrame | None, out: str) -> dict:
    """Run the image scan and write Parquet tables under ``out``; return what was scanned.

    ``findings`` holds one row per finding; ``errors`` one row per unreadable
    block; ``gaps`` one row per missing or unreadable byte range.
    """
    prepare(spark)
    found = scan_images(blocks, known)
    found.select("image_id", *FINDING_COLUMNS).write.mode("overwrite").parquet(f"{out}/findings")
    img.scan_errors(blocks).write.mode("overwrite").parquet(f"{out}/errors")
    block_gaps(blocks).write.mode("overwrite").parquet(f"{out}/gaps")
    stats = img.dedupe_blocks(blocks).agg(
        F.countDistinct("image_id").alias("images"),
        F.count(F.lit(1)).alias("blocks"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("bytes"),
    ).first()
    return {"images": stats["images"], "blocks": stats["blocks"], "bytes": stats["bytes"]}


def scan_image_blocks_query(spark: SparkSession, root: str) -> DataFrame:
    from ..session import scratch_path

    out = scratch_path(spark, "image-scan")
    write_image_scan(spark, read_table(spark, root, "image_blocks"), read_table(spark, root, "known_digests"), out)
    return spark.read.parquet(f"{out}/findings")


def scan_errors_query(spark: SparkSession, root: str) -> DataFrame:
    return img.scan_errors(read_table(spark, root, "image_blocks"))


def dedupe_blocks_query(spark: SparkSession, root: str) -> DataFrame:
    return img.dedupe_blocks(read_table(spark, root, "image_blocks"))


# ---------------------------------------------------------------- top-level hits


def find_emails(blocks: DataFrame, chunk_size: int = img.DEFAULT_CHUNK) -> DataFrame:
    """Top-level addresses of the image bytes, no inflation: image_id, byte_offset, artifact."""
    bufs = img.image_buffers(blocks, chunk_size, tail=1024)
    hits = with_email_hits(bufs, F.col("text"), F.col("data_start"), F.col("own_start"), F.col("own_end"))
    return hits.select("image_id", F.inline("hits"))


def find_signatures(blocks: DataFrame, artifact_class: str, chunk_size: int = img.DEFAULT_CHUNK) -> DataFrame:
    bufs = img.image_buffers(blocks, chunk_size, tail=1024)
    found = with_signature_offsets(
        bufs, F.col("text"), F.col("data_start"), F.col("own_start"), F.col("own_end"), artifact_class, "offsets"
    )
    out = found.select("image_id", "data_start", "text", F.explode("offsets").alias("byte_offset"))
    if artifact_class == "zip":
        return out.select("image_id", "byte_offset", le16_at(F.col("text"), F.col("data_start"), F.col("byte_offset") + 8, img.GAP).alias("zip_method"))
    return out.select("image_id", "byte_offset")


def find_emails_query(spark: SparkSession, root: str) -> DataFrame:
    return find_emails(read_table(spark, root, "image_blocks"))


def find_gzip_query(spark: SparkSession, root: str) -> DataFrame:
    return find_signatures(read_table(spark, root, "image_blocks"), "gzip")


def find_zip_query(spark: SparkSession, root: str) -> DataFrame:
    return find_signatures(read_table(spark, root, "image_blocks"), "zip")


def email_context(blocks: DataFrame, width: int = CONTEXT, chunk_size: int = img.DEFAULT_CHUNK) -> DataFrame:
    """Each top-level address with up to ``width`` bytes before and after, stopping at absent bytes."""
    bufs = img.image_buffers(blocks, chunk_size, tail=1024, head=img.HEAD + width)
    hits = with_email_hits(bufs, F.col("text"), F.col("data_start"), F.col("own_start"), F.col("own_end"))
    rows = hits.select("image_id", "data_start", "text", F.inline("hits"))
    rel = (F.col("byte_offset") - F.col("data_start")).cast("int")
    start = F.greatest(rel - width, F.lit(0))
    before = F.substring(F.col("text"), start + 1, rel - start)
    after = F.substring(F.col("text"), rel + F.length("artifact") + 1, width)
    not_gap = f"[^{img.GAP}]*"
    return rows.select(
        "image_id",
        "byte_offset",
        "artifact",
        F.encode(F.regexp_extract(before, not_gap + r"\z", 0), "ISO-8859-1").alias("context_before"),
        F.encode(F.regexp_extract(after, "^" + not_gap, 0), "ISO-8859-1").alias("context_after"),
    )


def email_context_query(spark: SparkSession, root: str) -> DataFrame:
    return email_context(read_table(spark, root, "image_blocks"))


def offset_verification(blocks: DataFrame, findings: DataFrame, chunk_size: int = img.DEFAULT_CHUNK) -> DataFrame:
    """Check each depth-0 finding against the image bytes at its offset."""
    c = chunk_size
    top = findings.where(F.col("depth") == 0).select("image_id", "byte_offset", "artifact_class", "artifact")
    top = top.withColumn("chunk_start", (F.floor(F.col("byte_offset") / c) * c).cast("bigint"))
    bufs = img.image_buffers(blocks, chunk_size, tail=1024).select("image_id", "chunk_start", "data_start", "text")
    joined = top.join(bufs, ["image_id", "chunk_start"], "left")
    rel = (F.col("byte_offset") - F.col("data_start") + 1).cast("int")
    email_ok = F.substring("text", rel, F.length("artifact")) == F.col("artifact")
    gzip_ok = (F.substring("text", rel, 3) == "\x1f\x8b\x08") & (F.ascii(F.substring("text", rel + 3, 1)) < 0x20) & (
        F.length(F.substring("text", rel, 4)) == 4
    )
    zip_ok = F.substring("text", rel, 4) == "PK\x03\x04"
    cls = F.col("artifact_class")
    verified = F.coalesce(
        F.when(cls == "email", email_ok).when(cls == "gzip", gzip_ok).when(cls == "zip", zip_ok), F.lit(False)
    )
    return joined.select("image_id", "byte_offset", "artifact_class", verified.alias("verified"))


def assert_verified(verification: DataFrame) -> DataFrame:
    """Fail the job when any finding does not point at its own bytes."""
    bad = verification.where(~F.col("verified")).limit(1).count()
    if bad:
        raise ValueError("offset verification failed: a finding does not match the image bytes")
    return verification


def offset_verification_query(spark: SparkSession, root: str) -> DataFrame:
    blocks = read_table(spark, root, "image_blocks")
    found = scan_image_blocks(blocks, read_table(spark, root, "known_digests")).checkpoint()
    return assert_verified(offset_verification(blocks, found).checkpoint())


# ---------------------------------------------------------------- intake checks


def image_extents(blocks: DataFrame, media: DataFrame) -> DataFrame:
    kept = img.dedupe_blocks(blocks)
    readable = F.col("content").isNotNull()
    per = kept.groupBy("image_id").agg(
        F.count(F.when(readable, 1)).alias("blocks_readable"),
        F.count(F.when(~readable, 1)).alias("blocks_unreadable"),
        F.coalesce(F.sum(F.when(readable, F.length("content"))), F.lit(0)).cast("bigint").alias("bytes_present"),
    )
    times = blocks.groupBy("image_id").agg(
        F.min("captured_at").alias("first_captured"),
        F.max("received_at").alias("last_received"),
        F.max(F.when(readable, F.col("block_offset") + F.length("content"))).cast("bigint").alias("extent_end"),
    )
    declared = media.groupBy("image_id").agg(F.max("declared_size").alias("declared_size"))
    out = per.join(times, "image_id").join(declared, "image_id", "left")
    mismatch = F.when(
        F.col("declared_size").isNotNull() & F.col("extent_end").isNotNull(), F.col("declared_size") != F.col("extent_end")
    )
    return out.select(
        "image_id", "blocks_readable", "blocks_unreadable", "bytes_present", "extent_end", "declared_size",
        mismatch.alias("size_mismatch"), "first_captured", "last_received",
    )


def image_extents_query(spark: SparkSession, root: str) -> DataFrame:
    return image_extents(read_table(spark, root, "image_blocks"), read_table(spark, root, "media_images"))


BUCKET = 1 << 24


def covered_ranges(blocks: DataFrame) -> DataFrame:
    """Maximal ranges covered by readable rows per image: image_id, range_start, range_end.

    Blocks are merged inside 16 MiB buckets first, so the per-image window only
    sees a few intervals per bucket even for one huge image.
    """
    readable = blocks.where(F.col("content").isNotNull() & (F.length("content") > 0))
    iv = readable.select(
        "image_id",
        F.floor(F.col("block_offset") / BUCKET).alias("bucket"),
        F.struct(F.col("block_offset").alias("s"), (F.col("block_offset") + F.length("content")).alias("e")).alias("iv"),
    )
    merged = iv.groupBy("image_id", "bucket").agg(F.array_sort(F.collect_list("iv")).alias("ivs"))
    empty = F.array().cast("array<struct<s:bigint,e:bigint>>")

    def step(acc, x):
        last = F.element_at(acc, -1)
        joined = F.when((F.size(acc) > 0) & (x["s"] <= last["e"]),
                        F.concat(F.slice(acc, F.lit(1), F.size(acc) - 1),
                                 F.array(F.struct(last["s"].alias("s"), F.greatest(last["e"], x["e"]).alias("e")))))
        return F.coalesce(joined, F.concat(acc, F.array(x)))

    local = merged.select("image_id", F.inline(F.aggregate("ivs", empty, step)))
    w = Window.partitionBy("image_id").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    flagged = local.withColumn("prev_end", F.max("e").over(w))
    starts = flagged.withColumn("new", F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end")))
    grp = starts.withColumn("g", F.sum(F.col("new").cast("int")).over(Window.partitionBy("image_id").orderBy("s", "e")))
    return grp.groupBy("image_id", "g").agg(F.min("s").alias("range_start"), F.max("e").alias("range_end")).drop("g")


def block_gaps(blocks: DataFrame) -> DataFrame:
    """Ranges inside [0, extent end) that no readable block covers, with unreadable offsets inside."""
    end = F.max(F.col("block_offset") + F.length("content")).cast("bigint")  # an empty readable block counts too
    ends = blocks.where(F.col("content").isNotNull()).groupBy("image_id").agg(end.alias("range_start"))
    ranges = covered_ranges(blocks).unionByName(ends.withColumn("range_end", F.col("range_start")))
    w = Window.partitionBy("image_id").orderBy("range_start")
    gaps = ranges.select(
        "image_id",
        F.coalesce(F.lag("range_end").over(w), F.lit(0).cast("bigint")).alias("gap_start"),
        F.col("range_start").alias("gap_end"),
    ).where(F.col("gap_end") > F.col("gap_start"))
    kept = img.dedupe_blocks(blocks)
    unreadable = kept.where(F.col("content").isNull()).select("image_id", F.col("block_offset").alias("pos"))
    # Attach each unreadable offset to the last gap starting at or before it.
    marks = gaps.select("image_id", F.col("gap_start").alias("pos"), "gap_start", "gap_end", F.lit(0).alias("kind")).unionByName(
        unreadable.select("image_id", "pos", F.lit(None).cast("bigint").alias("gap_start"),
                          F.lit(None).cast("bigint").alias("gap_end"), F.lit(1).alias("kind"))
    )
    ww = Window.partitionBy("image_id").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    tagged = marks.select(
        "image_id", "pos", "kind",
        F.last("gap_start", ignorenulls=True).over(ww).alias("g_start"),
        F.last("gap_end", ignorenulls=True).over(ww).alias("g_end"),
    )
    counts = tagged.where((F.col("kind") == 1) & (F.col("pos") < F.col("g_end"))).groupBy(
        "image_id", F.col("g_start").alias("gap_start")
    ).agg(F.countDistinct("pos").alias("unreadable_offsets"))
    return gaps.join(counts, ["image_id", "gap_start"], "left").select(
        "image_id", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap_bytes"),
        F.coalesce("unreadable_offsets", F.lit(0)).cast("bigint").alias("unreadable_offsets"),
    )


def block_gaps_query(spark: SparkSession, root: str) -> DataFrame:
    return block_gaps(read_table(spark, root, "image_blocks"))


MAX_BLOCK = 65536


def classify_blocks(blocks: DataFrame, media: DataFrame) -> DataFrame:
    """Every distinct block row with ``reason`` (null for sound rows)."""
    images = media.select("image_id").distinct().withColumn("_known", F.lit(True))
    distinct = blocks.dropDuplicates()
    readable = F.col("content").isNotNull()
    conflicts = (
        blocks.where(readable)
        .groupBy("image_id", "block_offset")
        .agg(F.countDistinct(F.md5("content")).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select("image_id", "block_offset", F.lit(True).alias("_conflict"))
    )
    j = distinct.join(images, "image_id", "left").join(conflicts, ["image_id", "block_offset"], "left")
    reason = (
        F.when(F.col("_known").isNull(), "orphan")
        .when(F.col("content").isNull(), "unreadable")
        .when(F.length("content") == 0, "empty")
        .when((F.col("block_offset") < 0) | (F.col("block_offset") % 512 != 0), "misaligned")
        .when(F.length("content") > MAX_BLOCK, "oversize")
        .when(F.col("_conflict").isNotNull(), "conflict")
    )
    return j.withColumn("reason", reason).drop("_known", "_conflict")


def quarantine_blocks(blocks: DataFrame, media: DataFrame) -> DataFrame:
    bad = classify_blocks(blocks, media).where(F.col("reason").isNotNull())
    return bad.select(
        "image_id", "block_offset", "read_error", "captured_at", "received_at",
        F.length("content").cast("bigint").alias("content_length"), "reason",
    )


def write_quarantine(blocks: DataFrame, media: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write sound rows to ``clean_path`` and bad rows with their reason to ``quarantine_path``.

    Returns the counts per reason, read back from the written quarantine table.
    """
    spark = blocks.sparkSession
    classified = classify_blocks(blocks, media).checkpoint()
    classified.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path).groupBy("reason").count()


def quarantine_blocks_query(spark: SparkSession, root: str) -> DataFrame:
    from ..session import scratch_path

    base = scratch_path(spark, "quarantine")
    write_quarantine(read_table(spark, root, "image_blocks"), read_table(spark, root, "media_images"), f"{base}/clean", f"{base}/bad")
    return spark.read.parquet(f"{base}/bad").select(
        "image_id", "block_offset", "read_error", "captured_at", "received_at",
        F.length("content").cast("bigint").alias("content_length"), "reason",
    )


# ---------------------------------------------------------------- raw image files


def _write_images(out: str):
    def write(batches):
        import os

        import pyarrow as pa
        from pyarrow import fs

        from ..sources.files import _filesystem

        filesystem, top = _filesystem(out)
        local = isinstance(filesystem, fs.LocalFileSystem)
        if local:
            os.makedirs(top, exist_ok=True)
        state = {"id": None}
        done = {"image_id": [], "bytes_written": [], "file_length": []}

        def finish():
            if state["id"] is None:
                return
            if state["want"] >= state["pos"]:  # the last blocks may be missing or empty
                if local:
                    state["fh"].truncate(state["want"])
                else:
                    gap = state["want"] - state["pos"]
                    while gap:
                        step = min(gap, 1 << 20)
                        state["fh"].write(b"\x00" * step)
                        gap -= step
                state["end"] = state["want"]
            state["fh"].close()
            final = f"{top}/{state['id']}.img"
            filesystem.move(state["partial"], final)
            done["image_id"].append(state["id"]), done["bytes_written"].append(state["bytes"]), done["file_length"].append(state["end"])

        for batch in batches:
            ids = batch.column(0).to_pylist()
            offs = batch.column(1).to_pylist()
            datas = batch.column(2).to_pylist()
            wants = batch.column(3).to_pylist()
            for image_id, off, data, want in zip(ids, offs, datas, wants):
                if image_id != state["id"]:
                    finish()
                    partial = f"{top}/{image_id}.img.partial"
                    fh = open(partial, "wb") if local else filesystem.open_output_stream(partial)
                    state.update(id=image_id, fh=fh, partial=partial, pos=0, bytes=0, end=0, want=want)
                fh = state["fh"]
                if off < state["pos"]:
                    data = data[state["pos"] - off:]
                    off = state["pos"]
                if off > state["pos"]:
                    if local:
                        fh.seek(off)
                    else:
                        gap = off - state["pos"]
                        while gap:
                            step = min(gap, 1 << 20)
                            fh.write(b"\x00" * step)
                            gap -= step
                if data:
                    fh.write(data)
                state["pos"] = off + len(data)
                state["bytes"] += len(data)
                state["end"] = max(state["end"], state["pos"])
        finish()
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema(
            [("image_id", pa.int64()), ("bytes_written", pa.int64()), ("file_length", pa.int64())]))

    return write


def export_image_files(blocks: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/<image_id>.img`` per image: kept readable blocks at their offsets, zeros elsewhere.

    Files are sparse on local file systems. Each file is written under a
    ``.partial`` name and renamed when complete. One image is written by one
    task, in offset order, streaming block by block with bounded memory.

    The ends, one row for each image, are broadcast: a shuffle for their join would already
    deal blocks by image, and Spark may then read it in other parts than whole images.
    """
    prepare(blocks.sparkSession)
    kept = img.dedupe_blocks(blocks).where(F.col("content").isNotNull())
    ends = blocks.where(F.col("content").isNotNull()).groupBy("image_id").agg(
        F.max(F.col("block_offset") + F.length("content")).cast("bigint").alias("_end"))
    ordered = (kept.select("image_id", "block_offset", "content").join(F.broadcast(ends), "image_id")
               .repartition("image_id").sortWithinPartitions("image_id", "block_offset"))
    written = ordered.mapInArrow(_write_images(out), "image_id bigint, bytes_written bigint, file_length bigint")
    holes = block_gaps(blocks).groupBy("image_id").agg(F.count(F.lit(1)).alias("holes"))
    return written.join(holes, "image_id", "left").select(
        "image_id", F.concat(F.col("image_id").cast("string"), F.lit(".img")).alias("path"), "file_length",
        "bytes_written", F.coalesce("holes", F.lit(0)).cast("bigint").alias("holes"),
    )


def export_image_files_query(spark: SparkSession, root: str) -> DataFrame:
    from ..session import scratch_path

    return export_image_files(read_table(spark, root, "image_blocks"), scratch_path(spark, "images")).checkpoint()


def custom_artifact_scan(blocks: DataFrame, known: DataFrame | None, scanners=("url", "ipv4", "ether", "rfc822")) -> DataFrame:
    """The image scan with further artifact types plugged in by name, at every depth."""
    return scan_images(blocks, known, scanners=scanners).select("image_id", *FINDING_COLUMNS)


def custom_artifact_scanners_query(spark: SparkSession, root: str) -> DataFrame:
    """Further artifact types over both acquired images and exported files, as one result."""
    from .evidence import custom_artifact_scan as items_scan

    prepare(spark)
    known = read_table(spark, root, "known_digests")
    a = custom_artifact_scan(read_table(spark, root, "image_blocks"), known).select(
        F.lit("image").alias("source"), F.col("image_id").alias("source_id"), *FINDING_COLUMNS)
    b = items_scan(read_table(spark, root, "evidence_items"), known).select(
        F.lit("item").alias("source"), F.col("item_id").alias("source_id"), *FINDING_COLUMNS)
    return a.unionByName(b).where(~F.col("artifact_class").isin("email", "gzip", "zip"))


# ---------------------------------------------------------------- term search


def account_names(items: DataFrame) -> DataFrame:
    """The folder names directly below ``/users/`` in the paths of exported files, as ``term``."""
    return items.select(F.regexp_extract("path", "/users/([^/]*)/", 1).alias("term"))


def search_account_names_query(spark: SparkSession, root: str) -> DataFrame:
    """Where account names seen in exported files occur on any image, compressed content included."""
    prepare(spark)
    names = account_names(read_table(spark, root, "evidence_items"))
    return search_images(read_table(spark, root, "image_blocks"), names, read_table(spark, root, "known_digests"))
