"""Known-content digest lists: normalisation and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A digest as entered may carry blanks or tabs around it and any letter case.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"
_VALID = r"^[0-9a-f]{32}$"


def normalize_digest(col: Column) -> Column:
    """Trim blanks and tabs at both ends and lower-case."""
    return F.lower(F.regexp_replace(col, _EDGE_BLANKS, ""))


def is_valid_digest(col: Column) -> Column:
    return F.coalesce(col.rlike(_VALID), F.lit(False))


def known_digest_list(known: DataFrame) -> DataFrame:
    """Distinct valid normalised digests, one column ``digest``."""
    d = normalize_digest(F.col("digest"))
    return known.select(d.alias("digest")).where(is_valid_digest(F.col("digest"))).distinct()


def normalize_known_digests(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): one row per valid digest with its sets, and the malformed rows.

    Valid rows: ``digest``, ``set_names`` (sorted, distinct), ``entries`` (input
    rows, repeats included) and ``first_added`` (least non-null ``added_at``).
    Quarantined rows keep every input column plus the normalised form and a reason.
    """
    norm = known.withColumn("normalized", normalize_digest(F.col("digest")))
    valid = norm.where(is_valid_digest(F.col("normalized")))
    good = valid.groupBy(F.col("normalized").alias("digest")).agg(
        F.array_sort(F.collect_set("set_name")).alias("set_names"),
        F.count(F.lit(1)).alias("entries"),
        F.min("added_at").alias("first_added"),
    )
    bad = norm.where(~is_valid_digest(F.col("normalized"))).withColumn(
        "reason",
        F.when(F.col("digest").isNull(), F.lit("missing")).otherwise(F.lit("not 32 hex digits")),
    )
    return good, bad
