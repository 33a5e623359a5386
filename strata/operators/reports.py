"""Feature-line output: one tab-separated line per finding, per-chunk reports and per-class files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scan import forensic_path


def escape_field(col: Column) -> Column:
    """Backslash, tab and newline become ``\\\\``, ``\\t`` and ``\\n``; nothing else changes."""
    c = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    return F.replace(c, F.lit("\n"), F.lit("\\n"))


def sort_key(lineage: Column, byte_offset: Column) -> Column:
    """Lineage offsets, outermost first, then the offset: depth-first order as an array."""
    return F.concat(F.transform(lineage, lambda x: x["byte_offset"]), F.array(byte_offset))


def artifact_lines(findings: DataFrame, id_col: str) -> DataFrame:
    """Adds ``location`` and ``line``: id, location, class and artifact joined by tabs."""
    location = forensic_path(F.col("recursion_prefix"), F.col("byte_offset"))
    line = F.concat_ws(
        "\t",
        escape_field(F.col(id_col).cast("string")),
        escape_field(location),
        escape_field(F.col("artifact_class")),
        escape_field(F.col("artifact")),
    )
    return findings.withColumn("location", location).withColumn("line", line)


def write_lines(lines: DataFrame, path: str) -> None:
    lines.select("line").write.mode("overwrite").text(path)


def anchor(findings: DataFrame) -> Column:
    """Byte that places a finding in a chunk: the ``@`` or first signature byte at
    top level, else the first byte of the outermost container."""
    at = F.col("byte_offset") + F.instr(F.col("artifact"), "@") - 1
    top = F.when(F.col("artifact_class") == "email", at).otherwise(F.col("byte_offset"))
    return F.when(F.col("depth") == 0, top).otherwise(F.element_at("lineage", 1)["byte_offset"])


def chunk_report(chunks: DataFrame, lines: DataFrame, id_col: str, chunk_size: int) -> DataFrame:
    """One report per planned chunk: its findings' lines in depth-first order, '' when none."""
    owned = lines.withColumn("chunk_start", (F.floor(anchor(lines) / chunk_size) * chunk_size).cast("bigint"))
    grouped = owned.groupBy(id_col, "chunk_start").agg(
        F.count(F.lit(1)).alias("finding_count"),
        F.array_sort(F.collect_list(F.struct(sort_key(F.col("lineage"), F.col("byte_offset")).alias("k"), F.col("line").alias("line")))).alias("ls"),
    )
    reports = grouped.select(
        id_col, "chunk_start", "finding_count",
        F.array_join(F.transform("ls", lambda x: F.concat(x["line"], F.lit("\n"))), "").alias("report"),
    )
    plan = chunks.select(id_col, "chunk_start").distinct()
    return plan.join(reports, [id_col, "chunk_start"], "left").select(
        id_col, "chunk_start",
        F.coalesce("finding_count", F.lit(0).cast("bigint")).alias("finding_count"),
        F.coalesce("report", F.lit("")).alias("report"),
    )


def write_feature_files(lines: DataFrame, out: str, id_col: str) -> DataFrame:
    """Write ``<out>/<class>`` text outputs in (id, depth-first) order; report line and byte counts.

    Each class is globally sorted and written by range partitions, so part files
    concatenated in name order hold the lines in order.
    """
    keyed = lines.select(
        id_col, "artifact_class", "line", sort_key(F.col("lineage"), F.col("byte_offset")).alias("k")
    ).checkpoint()
    classes = [r[0] for r in keyed.select("artifact_class").distinct().collect()]
    for cls in sorted(classes):
        (keyed.where(F.col("artifact_class") == cls).orderBy(id_col, "k").select("line")
         .write.mode("overwrite").text(f"{out}/{cls}"))
    return keyed.groupBy("artifact_class").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("byte_count"),
    )
