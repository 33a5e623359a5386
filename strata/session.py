"""Session helpers: ship the package to Python workers and pick settings.

Jobs call :func:`prepare` once; it is idempotent per ``SparkContext``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Arrow batches to Python workers: buffers can be a few MiB each, so batches are
# bounded by bytes as well as rows. A worker holds a batch in several forms at once. Only applied where the session leaves them unset.
_DEFAULTS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024),
    # Landed files are looked up by this many tasks at most, not by one task each, whose reports all go to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def _package_dir() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make ``strata`` importable in Python workers of this context."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = _package_dir()
    root = os.path.dirname(pkg)
    out_dir = tempfile.mkdtemp(prefix="strata-pkg-")
    path = os.path.join(out_dir, "strata.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only when neither is set, a folder under the session's warehouse
    location is used, which on a cluster is shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        conf = warehouse.rstrip("/") + "/_strata_checkpoints"
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def prepare(spark: SparkSession) -> SparkSession:
    """Ship the package and apply batch-size defaults that the session leaves unset."""
    ship_package(spark)
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/strata-out/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system; any failure to tell is raised."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(conf).exists(where)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts lineage like ``checkpoint()`` but computes ``df`` once, keeps columns
    prunable and survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
