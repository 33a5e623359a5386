"""End-to-end scan of a folder of raw files such as disk images.

List every file (hidden names included), cut each into byte ranges, read the
ranges with overlap inside tasks, scan recursively, and write findings with exact
64-bit file offsets. Containers that outrun their range's read are re-read once
with a span bounded by the inflation budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions.emails import latin1
from ..functions.patterns import resolve, without_inner
from ..operators import reports
from ..operators.scan import ALL_CLASSES, scan_buffers
from ..operators.suppress import STANDARD, apply_suppression, broadcast_known
from ..session import prepare
from ..sources import files as fs_src
from .scans import FINDING_COLUMNS

DEFAULT_TAIL = 256 * 1024


def _buffers(reads: DataFrame, log_reads: bool = False) -> DataFrame:
    """Buffers to scan; notes carry read errors and, with ``log_reads``, what was read of each range."""
    end = F.col("data_start") + F.length("content")
    note = "struct<byte_offset:bigint,artifact:string,artifact_class:string>"
    error = F.when(F.col("error").isNotNull(), F.struct("chunk_start", "error", F.lit("error")).cast(note))
    amount = F.concat_ws("/", F.col("bytes_read").cast("string"), F.col("real_length").cast("string"))
    notes = [error, F.struct("chunk_start", amount, F.lit("read")).cast(note)] if log_reads else [error]
    return reads.select(
        "path",
        "data_start",
        latin1(F.col("content")).alias("text"),
        F.col("chunk_start").alias("own_start"),
        (F.col("chunk_start") + F.col("chunk_length")).alias("own_end"),
        (end < F.least("file_length", "real_length")).alias("more_after"),
        F.filter(F.array(*notes), lambda n: n.isNotNull()).alias("notes"),
    )


def audited_scan(
    spark: SparkSession,
    root: str,
    known: DataFrame | str | None = STANDARD,
    chunk_size: int = fs_src.DEFAULT_CHUNK,
    tail: int = DEFAULT_TAIL,
    classes=ALL_CLASSES,
    budget: int = codecs.DEFAULT_BUDGET,
    scanners=None,
    files: DataFrame | None = None,
    fail_on_error: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Findings of every file under ``root``, and what was really read of each file.

    Findings have path, recursion_prefix, byte_offset, artifact_class, artifact, depth and
    lineage; for the second table see :func:`read_audit`. Its figures are stored with the
    findings of each range, so they take no second pass and a repeated task cannot count twice.

    ``files`` is a manifest from :func:`strata.sources.files.list_files`, perhaps limited; by
    default every file is scanned. A range that cannot be read gives a row of class
    ``error`` at its start, or fails the job with ``fail_on_error``.
    """
    prepare(spark)
    bk, big = broadcast_known(known)
    files = fs_src.list_files(spark, root) if files is None else files
    files = files.select("path", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"))
    unplanned = files.where("length <= 0").selectExpr("path", "0L AS file_length", "0L AS chunk_start", "0L AS chunk_length")
    plan = fs_src.plan_chunks(files, chunk_size).unionByName(unplanned)

    def read(ranges: DataFrame, head: int, tail: int, **options) -> DataFrame:
        reads = fs_src.read_ranges(ranges, root, head, tail, **options)
        if fail_on_error:
            failure = F.raise_error(F.concat_ws(": ", "path", "error")).cast("string")
            reads = reads.withColumn("error", F.when(F.col("error").isNotNull(), failure))
        return reads

    reads = read(plan, fs_src.HEAD, tail, skip_zero=not scanners)
    first = scan_buffers(_buffers(reads, log_reads=True), ["path"], classes, budget=budget, known=bk, keep_unresolved=True,
                         scanners=scanners).checkpoint()
    found = first.where(~F.col("artifact_class").isin("unresolved", "read"))
    pending = first.where(F.col("artifact_class") == "unresolved").select("path", "byte_offset").distinct()
    if not pending.isEmpty():
        span = budget + budget // 1024 + (1 << 20)
        long_plan = pending.join(files.withColumnRenamed("length", "file_length"), "path").select(
            "path", "file_length", F.col("byte_offset").alias("chunk_start"), F.lit(1).cast("bigint").alias("chunk_length")
        )
        long_reads = read(long_plan, 0, span)
        long_bufs = _buffers(long_reads).withColumn("more_after", F.lit(False))
        found = found.unionByName(scan_buffers(long_bufs, ["path"], classes, budget=budget, known=bk, scanners=scanners))
    if scanners:
        found = without_inner(found, ["path"], resolve(scanners))
    if big is not None:
        found = apply_suppression(found, big, ["path"])
    return found, read_audit(files, first.where(F.col("artifact_class") == "read"))


def read_audit(files: DataFrame, reads: DataFrame) -> DataFrame:
    """One row per listed file: path, listed_bytes, read_bytes and state.

    ``state`` is ``missing`` (could not be opened), ``short`` (fewer bytes than listed were
    read), ``grown`` (the file goes on after its listed length) or ``complete``. A byte counts
    once, however often ranges overlap or containers are read again.
    """
    amount = F.split("artifact", "/")
    read = reads.groupBy("path").agg(
        F.sum(amount.getItem(0).cast("bigint")).alias("read_bytes"), F.max(F.get(amount, F.lit(1)).cast("bigint")).alias("real")
    )
    state = (
        F.when(F.col("real").isNull(), "missing")
        .when(F.col("read_bytes") < F.col("listed_bytes"), "short")
        .when(F.col("real") > F.col("listed_bytes"), "grown")
        .otherwise("complete")
    )
    listed = files.select("path", F.greatest("length", F.lit(0)).cast("bigint").alias("listed_bytes"))
    return listed.join(read, "path").select("path", "listed_bytes", "read_bytes", state.alias("state"))


def scan_path(spark: SparkSession, root: str, known: DataFrame | str | None = STANDARD, **options) -> DataFrame:
    """The findings of :func:`audited_scan` alone."""
    return audited_scan(spark, root, known, **options)[0]


def run_scan_corpus(spark: SparkSession, root: str, out: str, known: DataFrame | str | None = STANDARD, **options) -> dict:
    """Scan ``root``; write findings and the read audit as Parquet and feature lines as text.

    Returns how many ``files`` were read and how many ``bytes`` of them.
    """
    found, audit = audited_scan(spark, root, known, **options)
    corrupt = F.exists("lineage", lambda x: x["md5"] == "corrupt").alias("in_corrupt")
    found.select("path", *FINDING_COLUMNS, corrupt).write.mode("overwrite").parquet(f"{out}/findings")
    written = spark.read.parquet(f"{out}/findings")
    reports.write_lines(reports.artifact_lines(written, "path"), f"{out}/lines")
    audit.write.mode("overwrite").parquet(f"{out}/reads")
    total = spark.read.parquet(f"{out}/reads").agg(
        F.count(F.when(F.col("state") != "missing", 1)).alias("files"), F.coalesce(F.sum("read_bytes"), F.lit(0)).alias("bytes")
    )
    return total.first().asDict()


def findings_per_file(spark: SparkSession, out: str) -> DataFrame:
    """The read audit of a scan written by :func:`run_scan_corpus`, with each file's number of findings.

    Read errors are no findings, and what lies inside corrupt containers is not counted.
    """
    found = spark.read.parquet(f"{out}/findings").where("artifact_class != 'error' AND NOT in_corrupt")
    counts = found.groupBy("path").agg(F.count(F.lit(1)).alias("findings"))
    audit = spark.read.parquet(f"{out}/reads").join(counts, "path", "left")
    return audit.select("path", "listed_bytes", "read_bytes", "state", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"))
