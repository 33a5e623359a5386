"""A keyed table updated by micro-batches, exactly once under replays and restarts.

Each micro-batch writes the new rows of the keys (groups) it touched to its own
folder ``<path>/batch=<id>``, overwriting that folder if the batch is replayed
after a failure. Reading takes, for every group key, the rows of the latest
batch that wrote that group, so a group's rows are replaced as a whole and a
group emptied by a later batch is written as a tombstone row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOMBSTONE = "_tombstone"


def write_batch(df: DataFrame, path: str, batch_id: int, group_keys: list[str], touched: DataFrame | None = None) -> None:
    """Replace the rows of every group in ``touched`` (default: the groups of ``df``) with ``df``'s rows."""
    rows = df.withColumn(TOMBSTONE, F.lit(False))
    if touched is not None:
        empty = touched.select(*group_keys).distinct().join(df.select(*group_keys).distinct(), group_keys, "left_anti")
        filler = empty
        for f in df.schema.fields:
            if f.name not in group_keys:
                filler = filler.withColumn(f.name, F.lit(None).cast(f.dataType))
        rows = rows.unionByName(filler.select(*df.columns).withColumn(TOMBSTONE, F.lit(True)))
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_latest(spark: SparkSession, path: str, group_keys: list[str], before: int | None = None) -> DataFrame:
    """Current rows: per group, the rows written by the latest batch that touched it (and came before batch ``before``)."""
    all_rows = spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    if before is not None:
        all_rows = all_rows.where(F.col("batch") < before)
    latest = all_rows.groupBy(*group_keys).agg(F.max("batch").alias("_latest"))
    current = all_rows.join(latest, group_keys).where(F.col("batch") == F.col("_latest"))
    return current.where(~F.col(TOMBSTONE)).drop(TOMBSTONE, "_latest", "batch")


def exists(path: str) -> bool:
    """True when at least one batch has been written under ``path``."""
    from pyarrow import fs

    from ..sources.files import _filesystem

    filesystem, top = _filesystem(path)
    info = filesystem.get_file_info(top)
    if info.type != fs.FileType.Directory:
        return False
    return any(i.base_name.startswith("batch=") for i in filesystem.get_file_info(fs.FileSelector(top)))
