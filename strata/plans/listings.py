"""Directory listings of evidence shares: changes between snapshots and a current manifest.

Paths are compared without trailing blanks. Snapshots of a root are ordered by
``snapshot_id``; a snapshot's files are its non-directory rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import path_exists, prepare
from ..sources.tables import read_table
from .analytics import ascii_lower
from .evidence import scan_evidence_items


def clean_path(col):
    return F.rtrim(col)


def snapshot_files(listings: DataFrame, require_item: bool = True) -> DataFrame:
    """One row per (root, snapshot_id, path): the row with the greatest item_id, nulls last."""
    files = listings.where(~F.col("is_dir")).withColumn("path", clean_path(F.col("path")))
    if require_item:
        files = files.where(F.col("item_id").isNotNull())
    best = files.groupBy("root", "snapshot_id", "path").agg(
        F.max_by(F.struct("item_id", "length", "modified_at"), F.coalesce(F.col("item_id"), F.lit(-(2**63)))).alias("r")
    )
    return best.select("root", "snapshot_id", "path", "r.item_id", "r.length", "r.modified_at")


def snapshots(listings: DataFrame) -> DataFrame:
    """Every snapshot of every root with the one before it (null for the first)."""
    s = listings.select("root", "snapshot_id").distinct()
    w = Window.partitionBy("root").orderBy("snapshot_id")
    return s.withColumn("prev_snapshot", F.lag("snapshot_id").over(w))


def listing_changes(listings: DataFrame) -> DataFrame:
    return listing_changes_between(listings, snapshots(listings))


def listing_changes_between(listings: DataFrame, snaps: DataFrame) -> DataFrame:
    """Changes of each snapshot in ``snaps`` (root, snapshot_id, prev_snapshot) against its predecessor."""
    files = snapshot_files(listings).select("root", "snapshot_id", "path", "item_id")
    cur = files.join(snaps, ["root", "snapshot_id"])
    before = files.select(
        "root", F.col("snapshot_id").alias("prev_snapshot"), "path", F.col("item_id").alias("old_item")
    ).join(snaps, ["root", "prev_snapshot"])
    j = cur.select("root", "snapshot_id", "path", "item_id").join(
        before.select("root", "snapshot_id", "path", "old_item"), ["root", "snapshot_id", "path"], "full_outer"
    )
    change = (
        F.when(F.col("old_item").isNull(), "added")
        .when(F.col("item_id").isNull(), "removed")
        .when(F.col("item_id") != F.col("old_item"), "modified")
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "root", "snapshot_id", "path", "change", F.coalesce("item_id", "old_item").alias("item_id")
    )


def listing_changes_query(spark: SparkSession, root: str) -> DataFrame:
    return listing_changes(read_table(spark, root, "dir_listings"))


def manifest_rows(listings: DataFrame) -> DataFrame:
    """Per (root, path): first and last snapshot and the values of the last one.

    The result of merging listings is the same in any order or repetition, so it
    can be recomputed from an existing manifest plus new snapshots.
    """
    files = snapshot_files(listings, require_item=False)
    return files.groupBy("root", "path").agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.max("snapshot_id").alias("last_snapshot"),
        F.max_by(F.struct("item_id", "length", "modified_at"), "snapshot_id").alias("r"),
    ).select("root", "path", "r.item_id", "r.length", "r.modified_at", "first_snapshot", "last_snapshot")


def current_manifest(listings: DataFrame) -> DataFrame:
    rows = manifest_rows(listings)
    latest = listings.groupBy("root").agg(F.max("snapshot_id").alias("latest"))
    return rows.join(latest, "root").select(
        "root", "path", "item_id", "length", "modified_at", "first_snapshot", "last_snapshot",
        (F.col("last_snapshot") != F.col("latest")).alias("deleted"),
    )


def upsert_manifest(manifest: DataFrame | None, listings: DataFrame, latest_by_root: DataFrame | None = None) -> DataFrame:
    """Merge new snapshots into a manifest keyed by (root, path).

    First and last snapshot merge by min and max, and the row of the greater last
    snapshot wins, so applying snapshots in any order or twice gives one table.
    """
    new = manifest_rows(listings)
    if manifest is not None:
        new = new.unionByName(manifest.select(*new.columns))
    merged = new.groupBy("root", "path").agg(
        F.min("first_snapshot").alias("first_snapshot"),
        F.max("last_snapshot").alias("last_snapshot"),
        F.max_by(F.struct("item_id", "length", "modified_at"), "last_snapshot").alias("r"),
    )
    latest = listings.groupBy("root").agg(F.max("snapshot_id").alias("latest"))
    if manifest is not None:
        latest = latest.unionByName(manifest.groupBy("root").agg(F.max("last_snapshot").alias("latest")))
    if latest_by_root is not None:
        latest = latest.unionByName(latest_by_root)
    latest = latest.groupBy("root").agg(F.max("latest").alias("latest"))
    return merged.join(latest, "root").select(
        "root", "path", "r.item_id", "r.length", "r.modified_at", "first_snapshot", "last_snapshot",
        (F.col("last_snapshot") != F.col("latest")).alias("deleted"),
    )


def write_manifest(listings: DataFrame, table: str) -> DataFrame:
    """Upsert ``listings`` into the manifest table at ``table`` (a new version folder per call)."""
    import uuid

    spark = listings.sparkSession
    versions = f"{table}/versions"
    base, latest = None, None
    if path_exists(spark, f"{table}/current"):
        current = spark.read.parquet(f"{table}/current")
        latest = spark.read.parquet(f"{table}/latest")
        base = spark.read.parquet(f"{versions}/{current.first()[0]}")
    merged = upsert_manifest(base, listings, latest)
    name = uuid.uuid4().hex
    merged.write.parquet(f"{versions}/{name}")
    written = spark.read.parquet(f"{versions}/{name}")
    seen = written.groupBy("root").agg(F.max("last_snapshot").alias("latest")).unionByName(
        listings.groupBy("root").agg(F.max("snapshot_id").alias("latest"))
    )
    if latest is not None:
        seen = seen.unionByName(latest)
    seen.groupBy("root").agg(F.max("latest").alias("latest")).checkpoint().write.mode("overwrite").parquet(f"{table}/latest")
    spark.createDataFrame([(name,)], "version string").write.mode("overwrite").parquet(f"{table}/current")
    return written


def current_manifest_query(spark: SparkSession, root: str) -> DataFrame:
    """Apply the listing snapshots to a manifest table in two upserts, newest half first."""
    from ..session import scratch_path

    dl = read_table(spark, root, "dir_listings")
    table = scratch_path(spark, "manifest")
    cut = dl.agg(F.percentile_approx("snapshot_id", 0.5)).first()[0]
    write_manifest(dl.where(F.col("snapshot_id") > cut), table)
    return write_manifest(dl.where(F.col("snapshot_id") <= cut), table)


def new_addresses_by_snapshot(listings: DataFrame, item_findings: DataFrame) -> DataFrame:
    listed = listings.where(~F.col("is_dir") & F.col("item_id").isNotNull()).select(
        "root", "snapshot_id", clean_path(F.col("path")).alias("path"), "item_id"
    ).distinct()
    addrs = item_findings.where(F.col("artifact_class") == "email").select(
        "item_id", ascii_lower(F.col("artifact")).alias("address")
    ).distinct()
    seen = listed.join(addrs, "item_id")
    first = seen.groupBy("root", "address").agg(F.min("snapshot_id").alias("first"))
    fresh = seen.join(first, ["root", "address"]).where(F.col("snapshot_id") == F.col("first"))
    return fresh.groupBy("root", "snapshot_id", "address").agg(F.countDistinct("path").alias("files"))


def new_addresses_by_snapshot_query(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    found = scan_evidence_items(read_table(spark, root, "evidence_items"), read_table(spark, root, "known_digests"))
    return new_addresses_by_snapshot(read_table(spark, root, "dir_listings"), found)


def latest_two(listings: DataFrame) -> DataFrame:
    """Per root: the latest snapshot and the one before it."""
    snaps = snapshots(listings)
    latest = snaps.groupBy("root").agg(F.max("snapshot_id").alias("snapshot_id"))
    return latest.join(snaps, ["root", "snapshot_id"]).select("root", F.col("snapshot_id").alias("latest"), F.col("prev_snapshot").alias("previous"))


def incremental_share_scan(listings: DataFrame, items: DataFrame, known: DataFrame | None, standing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rescan new or changed files of each root's latest snapshot and merge into ``standing``.

    ``standing`` holds the findings of the previous snapshot's files with the
    columns of the result. Returns (merged findings, processed snapshots).
    """
    files = snapshot_files(listings).select("root", "snapshot_id", "path", "item_id")
    lt = latest_two(listings)
    now = files.join(lt, "root").where(F.col("snapshot_id") == F.col("latest")).select("root", "path", "item_id")
    before = files.join(lt, "root").where(F.col("snapshot_id") == F.col("previous")).select(
        "root", "path", F.col("item_id").alias("old_item")
    )
    plan = now.join(before, ["root", "path"], "left")
    todo = plan.where(F.col("old_item").isNull() | (F.col("old_item") != F.col("item_id")))
    keep = plan.where(F.col("old_item") == F.col("item_id")).select("root", "path", "item_id")
    wanted = items.join(todo.select("item_id").distinct(), "item_id", "left_semi")
    fresh = scan_evidence_items(wanted, known)
    cols = ["root", "path", "item_id", "recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth"]
    new_rows = todo.select("root", "path", "item_id").join(fresh, "item_id").select(*cols)
    kept_rows = standing.join(keep, ["root", "path", "item_id"], "left_semi").select(*cols)
    processed = lt.select("root", F.col("latest").alias("snapshot_id"))
    return kept_rows.unionByName(new_rows), processed
