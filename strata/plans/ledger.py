"""Scan bookkeeping: the known-digest list and the progress ledger of a stopped run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.digests import normalize_known_digests
from ..session import scratch_path
from ..sources.tables import read_table


def write_normalized_digests(known: DataFrame, out: str, quarantine: str) -> DataFrame:
    """Write the cleaned list to ``out`` and malformed entries to ``quarantine``."""
    good, bad = normalize_known_digests(known)
    good.write.mode("overwrite").parquet(out)
    bad.write.mode("overwrite").parquet(quarantine)
    return known.sparkSession.read.parquet(out)


def normalize_known_digests_query(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "known_digests")
    return write_normalized_digests(read_table(spark, root, "known_digests"), f"{base}/digests", f"{base}/quarantine")


def chunk_states(progress: DataFrame) -> DataFrame:
    """One row per logged chunk: whether it is done, its length and its failures."""
    return progress.groupBy("run_id", "image_id", "chunk_start").agg(
        F.max(F.col("state") == "done").alias("done"),
        F.max("chunk_length").alias("chunk_length"),
        F.count(F.when(F.col("state") == "failed", 1)).alias("failures"),
        F.max("logged_at").alias("last_logged"),
    )


def scan_progress_status(progress: DataFrame) -> DataFrame:
    c = chunk_states(progress)
    return c.groupBy("run_id", "image_id").agg(
        F.count(F.when(F.col("done"), 1)).alias("chunks_done"),
        F.count(F.when(~F.col("done"), 1)).alias("chunks_in_flight"),
        F.sum("failures").cast("bigint").alias("failures"),
        F.coalesce(F.sum(F.when(F.col("done"), F.col("chunk_length"))), F.lit(0)).cast("bigint").alias("bytes_done"),
        F.max("last_logged").alias("last_logged"),
    )


def scan_progress_status_query(spark: SparkSession, root: str) -> DataFrame:
    return scan_progress_status(read_table(spark, root, "scan_progress"))


def finished_ranges(progress: DataFrame) -> DataFrame:
    """Byte ranges ``[start, end)`` of chunks with at least one ``done`` row."""
    done = progress.where(F.col("state") == "done").select(
        "image_id", F.col("chunk_start").alias("start"), (F.col("chunk_start") + F.col("chunk_length")).alias("end")
    )
    return done.distinct()
