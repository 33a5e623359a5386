"""Known-content suppression: drop containers whose digest is listed, with all they hold.

Two strategies give the same rows:

* a list with a proven small size is broadcast to the tree walker, which prunes
  known containers before descending into them (no wasted inflation);
* any larger list is applied afterwards with joins: each finding's chain of
  enclosing digests (and its own, for containers) is exploded and joined with
  the list, so nothing is collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.digests import known_digest_list

# Digest lists up to this many entries (about 33 bytes each) are broadcast.
BROADCAST_LIMIT = 1_000_000

# The list that scans use unless they are given one: content met everywhere and of no interest.
STANDARD = "standard"
STANDARD_DIGESTS = ("8da7a0b0144fc58332b03e90aaf7ba25",)


class Digests(NamedTuple):
    """A short list that tasks carry themselves, read like a broadcast one."""

    value: frozenset[str]


def broadcast_known(known: DataFrame | str | None, limit: int | None = None):
    """The normalised list for the tasks, or None when it is too large or absent.

    ``known`` is a table, :data:`STANDARD` or None for no list. Returns (list for the tasks
    or None, list DataFrame or None). When the first is None and the second is not, the
    caller must apply :func:`suppressed_rows` afterwards.
    """
    if known is None:
        return None, None
    if isinstance(known, str):
        return Digests(frozenset(STANDARD_DIGESTS)), None
    limit = BROADCAST_LIMIT if limit is None else limit
    digests = known_digest_list(known)
    if digests.limit(limit + 1).count() > limit:
        return None, digests
    values = frozenset(r.digest for r in digests.collect())
    return known.sparkSession.sparkContext.broadcast(values), None


def suppressed_rows(findings: DataFrame, digests: DataFrame, keys: list[str]) -> DataFrame:
    """Findings removed by suppression, with ``suppressed_by``: the outermost listed digest.

    ``findings`` needs ``lineage`` and the finding columns. Only containers and
    nested rows can be suppressed, so top-level addresses never enter the join.
    """
    row_key = keys + ["recursion_prefix", "byte_offset", "artifact_class"]
    cand = findings.where((F.col("depth") > 0) | (F.col("artifact_class") != "email"))
    chain = cand.select(
        *row_key,
        F.posexplode(
            F.concat(
                F.transform("lineage", lambda x: x["md5"]),
                F.when(F.col("artifact_class") != "email", F.array("artifact")).otherwise(F.array().cast("array<string>")),
            )
        ).alias("pos", "digest"),
    )
    matched = chain.join(digests, "digest")
    first = matched.groupBy(*row_key).agg(F.min_by("digest", "pos").alias("suppressed_by"))
    return cand.join(first, row_key)


def apply_suppression(findings: DataFrame, digests: DataFrame, keys: list[str]) -> DataFrame:
    """Findings minus :func:`suppressed_rows`."""
    row_key = keys + ["recursion_prefix", "byte_offset", "artifact_class"]
    gone = suppressed_rows(findings, digests, keys).select(*row_key)
    return findings.join(gone, row_key, "left_anti")


def mark_known(findings: DataFrame, digests: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`apply_suppression`, with one row of class ``known`` for each outermost container dropped.

    Such rows may already be among ``findings``; those whose digest is listed stay as they are.
    """
    by = F.col("suppressed_by")
    outermost = (F.col("artifact") == by) & ~F.exists("lineage", lambda x: x["md5"] == by)
    marks = suppressed_rows(findings, digests, keys).where(outermost).withColumn("artifact_class", F.lit("known"))
    return apply_suppression(findings, digests, keys).unionByName(marks.select(*findings.columns))
