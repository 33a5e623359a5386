"""Address scans of text columns of ordinary tables (documents, pages, conversations).

Strings are scanned as their UTF-8 bytes, so offsets are byte offsets. The scan
is built only from native expressions: no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.emails import latin1, with_email_hits
from ..sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan input that has fewer partitions than the cluster has cores.

    Large tables arrive as many splits and are left alone; a table stored as a
    handful of row groups would otherwise scan in a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def text_email_hits(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """Rows ``keys..., byte_offset, artifact`` for every address in ``text_col``."""
    raw = F.encode(F.col(text_col), "UTF-8")
    src = spread(df.where(F.col(text_col).contains("@")).select(*keys, latin1(raw).alias("_t")))
    hits = with_email_hits(src, F.col("_t"), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.length("_t").cast("bigint"))
    return hits.select(*keys, F.inline("hits"))


def scan_documents_emails(documents: DataFrame) -> DataFrame:
    return text_email_hits(documents, "text", ["doc_id"])


def scan_documents_emails_query(spark: SparkSession, root: str) -> DataFrame:
    return scan_documents_emails(read_table(spark, root, "documents"))


def shared_text_email_scan(documents: DataFrame, pages: DataFrame, conversations: DataFrame) -> DataFrame:
    def tag(df: DataFrame, name: str, id_col: str, turn) -> DataFrame:
        return df.select(
            F.lit(name).alias("source_table"), F.col(id_col).alias("row_id"), turn.alias("turn"), "byte_offset", "artifact"
        )

    d = tag(text_email_hits(documents, "text", ["doc_id"]), "documents", "doc_id", F.lit(None).cast("bigint"))
    p = tag(text_email_hits(pages, "html", ["page_id"]), "pages", "page_id", F.lit(None).cast("bigint"))
    c = tag(text_email_hits(conversations, "text", ["conv_id", "turn"]), "conversations", "conv_id", F.col("turn"))
    return d.unionByName(p).unionByName(c)


def shared_text_email_scan_query(spark: SparkSession, root: str) -> DataFrame:
    return shared_text_email_scan(
        read_table(spark, root, "documents"), read_table(spark, root, "pages"), read_table(spark, root, "conversations")
    )
