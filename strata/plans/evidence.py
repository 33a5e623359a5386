"""Jobs over exported files stored as blobs (``evidence_items``).

Each ``*_query(spark, root)`` reads the tables under ``root``; the functions
below it take DataFrames and parameters. Repeated rows of one ``item_id`` are
copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions.digests import known_digest_list, normalize_digest, is_valid_digest
from ..functions.emails import latin1, with_email_hits
from ..operators import reports
from ..operators.scan import ALL_CLASSES, forensic_path, recursion_prefix
from ..operators.suppress import suppressed_rows
from ..operators.walker import HEAD, TAIL, walk_buffers
from ..session import prepare, scratch_path
from ..sources.tables import read_table
from .scans import FINDING_COLUMNS, blob_buffers, scan_blobs

DEFAULT_CHUNK = 1024 * 1024
STATUSES = list(codecs.STATUSES)


def _items(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "evidence_items")


def _known(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_digests")


# ---------------------------------------------------------------- scans


def scan_evidence_items(items: DataFrame, known: DataFrame | None, classes=ALL_CLASSES) -> DataFrame:
    return scan_blobs(items, "item_id", "content", known, classes).select("item_id", *FINDING_COLUMNS)


def write_evidence_scan(items: DataFrame, known: DataFrame | None, out: str) -> DataFrame:
    """Scan and write the findings as a Parquet table; returns the written table."""
    scan_evidence_items(items, known).write.mode("overwrite").parquet(out)
    return items.sparkSession.read.parquet(out)


def scan_evidence_items_query(spark, root):
    return write_evidence_scan(_items(spark, root), _known(spark, root), scratch_path(spark, "evidence-scan"))


def recursive_scan(items: DataFrame) -> DataFrame:
    """Unsuppressed scan with lineage."""
    return scan_blobs(items, "item_id", "content", None).select("item_id", *FINDING_COLUMNS, "lineage")


def recursive_scan_query(spark, root):
    return recursive_scan(_items(spark, root))


def forensic_path_query(spark, root):
    f = recursive_scan(_items(spark, root))
    return f.select(
        "item_id", forensic_path(F.col("recursion_prefix"), F.col("byte_offset")).alias("forensic_path"),
        "artifact_class", "artifact",
    )


def depth_limit_hits(found: DataFrame, max_depth: int = 8) -> DataFrame:
    return found.where(F.col("artifact_class").isin("gzip", "zip") & (F.col("depth") == max_depth)).select(
        "item_id", "recursion_prefix", "byte_offset", "artifact_class", "artifact"
    )


def depth_limit_hits_query(spark, root):
    return depth_limit_hits(recursive_scan(_items(spark, root)))


def damaged_containers(found: DataFrame) -> DataFrame:
    failed = found.where(F.col("artifact_class").isin("gzip", "zip") & F.col("artifact").isin(*STATUSES))
    clean_lineage = ~F.exists("lineage", lambda x: x["md5"] == "corrupt")
    return failed.where(clean_lineage).select(
        "item_id", "recursion_prefix", "byte_offset", "artifact_class", F.col("artifact").alias("status")
    )


def damaged_containers_query(spark, root):
    return damaged_containers(recursive_scan(_items(spark, root)))


def suppress_known(found: DataFrame, known: DataFrame) -> DataFrame:
    return suppressed_rows(found, known_digest_list(known), ["item_id"]).select(
        "item_id", *FINDING_COLUMNS, "suppressed_by"
    )


def suppress_known_query(spark, root):
    return suppress_known(recursive_scan(_items(spark, root)), _known(spark, root))


SELECTED = ("email", "gzip")


def select_scanners(items: DataFrame, known: DataFrame | None, scanners=SELECTED) -> DataFrame:
    scanners = tuple(scanners)
    if not scanners or any(s not in ALL_CLASSES for s in scanners):
        raise ValueError(f"scanners must be a non-empty subset of {ALL_CLASSES}")
    return scan_evidence_items(items, known, scanners)


def select_scanners_query(spark, root):
    return select_scanners(_items(spark, root), _known(spark, root))


# ---------------------------------------------------------------- top-level containers


def inflate_containers(items: DataFrame, budget: int = codecs.DEFAULT_BUDGET) -> DataFrame:
    """Every top-level gzip member and zip entry of each blob, with status and fingerprint."""
    walked = walk_buffers(
        blob_buffers(items), ["item_id"], ("gzip", "zip"), max_depth=0, budget=budget, emit_layers=False, emit_empty=True
    )
    rows = walked.where(F.col("kind") == "container").select(
        "item_id", "byte_offset", "artifact_class", "status", "inflated_length", "md5"
    )
    return rows.dropDuplicates(["item_id", "byte_offset", "artifact_class"])


def drop_empty_containers(inflated: DataFrame) -> DataFrame:
    return inflated.where(F.col("status").isNotNull() | (F.col("inflated_length") > 0))


def container_fingerprints(kept: DataFrame) -> DataFrame:
    return kept.select("item_id", "byte_offset", "artifact_class", F.coalesce("status", "md5").alias("artifact"))


def inflate_containers_query(spark, root):
    return inflate_containers(_items(spark, root))


def drop_empty_containers_query(spark, root):
    return drop_empty_containers(inflate_containers(_items(spark, root)))


def container_fingerprints_query(spark, root):
    return container_fingerprints(drop_empty_containers(inflate_containers(_items(spark, root))))


def nearest_rank(values: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ceil(q n).

    Values are counted per (group, value) and range-partitioned; running counts
    are taken inside each range and offset by the totals of the ranges before
    it, so no task holds all values of a group.
    """
    spark = values.sparkSession
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange(n_parts, group, value).withColumn("_p", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(group, "_p").agg(F.sum("c").alias("_t"))
    before = Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        group, "_p",
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_base"),
        F.sum("_t").over(Window.partitionBy(group)).alias("n"),
    )
    local = ranged.withColumn(
        "upto", F.sum("c").over(Window.partitionBy(group, "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    )
    cum = local.join(F.broadcast(bases), [group, "_p"]).withColumn("upto", F.col("upto") + F.col("_base"))
    aggs = [
        F.min(F.when(F.col("upto") >= F.ceil(F.col("n") * q), F.col(value))).alias(name) for name, q in quantiles.items()
    ]
    return cum.groupBy(group).agg(*aggs)


def container_size_profile(kept: DataFrame) -> DataFrame:
    ok = kept.where(F.col("status").isNull())
    stats = ok.groupBy("artifact_class").agg(
        F.count(F.lit(1)).alias("containers"),
        F.min("inflated_length").alias("min_length"),
        F.max("inflated_length").alias("max_length"),
        F.avg("inflated_length").alias("mean_length"),
    )
    ranks = nearest_rank(ok, "artifact_class", "inflated_length", {"p50": 0.5, "p90": 0.9})
    return stats.join(ranks, "artifact_class")


def container_size_profile_query(spark, root):
    return container_size_profile(drop_empty_containers(inflate_containers(_items(spark, root))))


def approx_inflated_size_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles (rank error about 1/accuracy) in bounded memory."""
    ok = kept.where(F.col("status").isNull())
    q = F.percentile_approx("inflated_length", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("artifact_class").agg(q.alias("q")).select(
        "artifact_class",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_inflated_size_quantiles_query(spark, root):
    return approx_inflated_size_quantiles(drop_empty_containers(inflate_containers(_items(spark, root))))


# ---------------------------------------------------------------- whole-file digests


def known_file_filter(items: DataFrame, known: DataFrame) -> DataFrame:
    files = items.where(F.col("content").isNotNull()).dropDuplicates(["item_id"]).select(
        "item_id", "path", F.md5("content").alias("digest")
    )
    listed = known.select(normalize_digest(F.col("digest")).alias("digest"), "set_name").where(is_valid_digest(F.col("digest")))
    sets = listed.groupBy("digest").agg(F.array_sort(F.collect_set("set_name")).alias("set_names"))
    return files.join(sets, "digest").select("item_id", "path", "digest", "set_names")


def known_file_filter_query(spark, root):
    return known_file_filter(_items(spark, root), _known(spark, root))


# ---------------------------------------------------------------- chunked top-level scans


def chunk_blobs(items: DataFrame, chunk_size: int = DEFAULT_CHUNK, id_col: str = "item_id", col: str = "content") -> DataFrame:
    """Fixed-size chunks of each distinct blob with the address overlap at both edges."""
    c = chunk_size
    length = F.length(col).cast("bigint")
    distinct = items.where(F.col(col).isNotNull() & (F.length(col) > 0)).dropDuplicates([id_col])
    plan = distinct.select(id_col, col, length.alias("_len"), F.explode(F.sequence(F.lit(0).cast("bigint"), length - 1, F.lit(c).cast("bigint"))).alias("chunk_start"))
    data_start = F.greatest(F.col("chunk_start") - HEAD, F.lit(0))
    data_end = F.least(F.col("_len"), F.col("chunk_start") + c + TAIL)
    return plan.select(
        id_col,
        "chunk_start",
        F.least(F.lit(c).cast("bigint"), F.col("_len") - F.col("chunk_start")).alias("chunk_length"),
        data_start.alias("data_start"),
        F.substring(F.col(col), (data_start + 1).cast("int"), (data_end - data_start).cast("int")).alias("content"),
    )


def chunk_blobs_query(spark, root):
    return chunk_blobs(_items(spark, root))


def chunked_email_scan(items: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    chunks = chunk_blobs(items, chunk_size)
    hits = with_email_hits(
        chunks, latin1(F.col("content")), F.col("data_start"), F.col("chunk_start"), F.col("chunk_start") + F.col("chunk_length")
    )
    return hits.select("item_id", "chunk_start", F.inline("hits")).select("item_id", "byte_offset", "chunk_start", "artifact")


def chunked_email_scan_query(spark, root):
    return chunked_email_scan(_items(spark, root))


# ---------------------------------------------------------------- feature lines and reports


def evidence_lines(items: DataFrame, known: DataFrame | None) -> DataFrame:
    found = scan_blobs(items, "item_id", "content", known)
    return reports.artifact_lines(found, "item_id")


def artifact_lines_query(spark, root):
    lines = evidence_lines(_items(spark, root), _known(spark, root)).checkpoint()
    reports.write_lines(lines, scratch_path(spark, "artifact_lines"))
    return lines.select("item_id", "location", "artifact_class", "line")


def chunk_report_query(spark, root):
    items = _items(spark, root)
    lines = evidence_lines(items, _known(spark, root))
    return reports.chunk_report(chunk_blobs(items, DEFAULT_CHUNK), lines, "item_id", DEFAULT_CHUNK)


def write_feature_files_query(spark, root):
    lines = evidence_lines(_items(spark, root), _known(spark, root))
    return reports.write_feature_files(lines, scratch_path(spark, "feature_files"), "item_id")


# ---------------------------------------------------------------- carved payloads


def carved_payloads(items: DataFrame, known: DataFrame | None) -> DataFrame:
    """Every kept container at any depth with its inflated bytes: item_id, location, digest, payload."""
    from ..operators.suppress import apply_suppression, broadcast_known
    from ..operators.scan import recursion_prefix

    bk, big = broadcast_known(known)
    walked = walk_buffers(blob_buffers(items), ["item_id"], ("gzip", "zip"), known=bk, emit_layers=False, emit_payloads=True)
    rows = walked.where((F.col("kind") == "container") & F.col("status").isNull()).select(
        "item_id",
        recursion_prefix(F.col("lineage")).alias("recursion_prefix"),
        "byte_offset",
        "artifact_class",
        F.col("md5").alias("artifact"),
        F.size("lineage").cast("bigint").alias("depth"),
        "lineage",
        "inflated_length",
        F.encode(F.col("text"), "ISO-8859-1").alias("payload"),
    ).dropDuplicates(["item_id", "recursion_prefix", "byte_offset", "artifact_class"])
    if big is not None:
        rows = apply_suppression(rows, big, ["item_id"])
    return rows


def _save_payloads(folder: str):
    def save(batches):
        import hashlib

        import pyarrow as pa

        from ..sources.files import _filesystem

        filesystem, top = _filesystem(folder)
        filesystem.create_dir(top, recursive=True)
        from pyarrow import fs

        done = {"digest": [], "saved": []}
        for batch in batches:
            for digest, payload in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                target = f"{top}/{digest}"
                if filesystem.get_file_info(target).type == fs.FileType.File:
                    done["digest"].append(digest), done["saved"].append(False)
                    continue
                if hashlib.md5(payload).hexdigest() != digest:
                    raise ValueError(f"payload does not match its digest {digest}")
                partial = f"{target}.partial"
                with filesystem.open_output_stream(partial) as out:
                    out.write(payload)
                filesystem.move(partial, target)
                done["digest"].append(digest), done["saved"].append(True)
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([("digest", pa.string()), ("saved", pa.bool_())]))

    return save


def carve_payloads(items: DataFrame, known: DataFrame | None, folder: str) -> DataFrame:
    """Save each distinct inflated payload once as ``<folder>/<md5>``; list what was found.

    One payload per digest is chosen with a map-side ``first`` aggregation, so no
    group holds more than one copy; files already present are skipped.
    """
    rows = carved_payloads(items, known).checkpoint()
    location = forensic_path(F.col("recursion_prefix"), F.col("byte_offset"))
    listing = rows.groupBy(F.col("artifact").alias("digest")).agg(
        F.max("inflated_length").alias("inflated_length"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min(F.struct("item_id", location.cast("binary").alias("loc"))).alias("first"),
    ).select("digest", "inflated_length", "occurrences", F.col("first.item_id").alias("first_item"),
             F.col("first.loc").cast("string").alias("first_location"))
    one = rows.groupBy(F.col("artifact").alias("digest")).agg(F.first("payload").alias("payload"))
    one.mapInArrow(_save_payloads(folder), "digest string, saved boolean").count()
    return listing


def carve_payloads_query(spark, root):
    return carve_payloads(_items(spark, root), _known(spark, root), scratch_path(spark, "payloads")).checkpoint()


# ---------------------------------------------------------------- container trees


def container_tree_sizes(items: DataFrame, budget: int = codecs.DEFAULT_BUDGET) -> DataFrame:
    """Nested containers and inflated bytes of the whole tree below each top-level container.

    A failed container counts the bytes that it yields; a corrupt one counts none, and what
    lies inside it is left out. ``over_limit`` tells that a container of the tree was cut
    at ``budget`` bytes, so its sum is a lower bound.
    """
    walked = walk_buffers(blob_buffers(items), ["item_id"], ("gzip", "zip"), budget=budget, emit_layers=False).where("kind = 'container'")
    label = F.coalesce("status", "md5")
    own = F.struct("byte_offset", "artifact_class", label.alias("md5"))
    top = F.when(F.size("lineage") > 0, F.element_at("lineage", 1)).otherwise(own)
    rows = walked.where(~F.exists("lineage", lambda x: x["md5"] == "corrupt")).select(
        "item_id", recursion_prefix(F.col("lineage")).alias("recursion_prefix"), "byte_offset", "artifact_class", top.alias("top"),
        F.size("lineage").alias("depth"), F.when(label == "corrupt", 0).otherwise(F.col("own_end")).alias("bytes"), (label == "size_limit").alias("cut"),
    )
    rows = rows.dropDuplicates(["item_id", "recursion_prefix", "byte_offset", "artifact_class"])
    return rows.groupBy("item_id", F.col("top.byte_offset").alias("byte_offset"), F.col("top.artifact_class").alias("artifact_class")).agg(
        F.count(F.when(F.col("depth") > 0, 1)).alias("nested_containers"), F.sum("bytes").alias("tree_bytes"), F.max("cut").alias("over_limit"))


def container_tree_sizes_query(spark, root):
    return container_tree_sizes(_items(spark, root))


def select_scanners_email_zip_query(spark, root):
    """The scan with gzip data left unopened."""
    return select_scanners(_items(spark, root), _known(spark, root), ("email", "zip"))


# ---------------------------------------------------------------- further artifact types


CUSTOM_SCANNERS = ("url", "ipv4", "ether", "rfc822")


def custom_artifact_scan(items: DataFrame, known: DataFrame | None, scanners=CUSTOM_SCANNERS) -> DataFrame:
    """The recursive scan with further artifact types plugged in by name, at every depth."""
    return scan_blobs(items, "item_id", "content", known, scanners=scanners).select("item_id", *FINDING_COLUMNS)
