"""Jobs over the findings of images and exported files together."""

from __future__ import annotations

import string
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, saved
from ..sources.tables import read_table
from .scans import scan_blobs, scan_images

MEETING_BYTES = 128
SEARCH_PARAMETERS = ("q", "query")


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sound(found: DataFrame) -> DataFrame:
    """Findings that lie in no corrupt container, whose contents depend on where decoding stopped."""
    return found.where(~F.exists("lineage", lambda x: x["md5"] == "corrupt"))


def case_findings(blocks: DataFrame, items: DataFrame, known: DataFrame | None) -> DataFrame:
    """Sound findings of both sources: ``source`` (image or item), ``source_id`` and the columns of a finding."""
    columns = ["recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth"]
    images = sound(scan_images(blocks, known)).select(F.lit("image").alias("source"), F.col("image_id").alias("source_id"), *columns)
    files = sound(scan_blobs(items, known=known)).select(F.lit("item").alias("source"), F.col("item_id").alias("source_id"), *columns)
    return images.unionByName(files)


def _case(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    tables = (read_table(spark, root, name) for name in ("image_blocks", "evidence_items", "known_digests"))
    return case_findings(*tables)


def address_contacts(found: DataFrame, reach: int = MEETING_BYTES) -> DataFrame:
    """Pairs of different addresses that stand at most ``reach`` bytes apart in one buffer.

    ``meetings`` counts pairs of occurrences, ``images`` and ``items`` the sources where they
    meet. Offsets are cut into bands as wide as the reach, and an occurrence is compared
    with those of its own band and the next; as addresses take room, a band holds few.
    """
    buffer = ["source", "source_id", "recursion_prefix"]
    rows = found.where("artifact_class = 'email'").select(*buffer, "byte_offset", lower_ascii("artifact").alias("address"))
    rows = saved(rows.withColumn("band", F.floor(F.col("byte_offset") / (reach + 1))), "addresses")
    later = rows.select(*buffer, F.col("byte_offset").alias("later_offset"), F.col("address").alias("later"), F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    near = rows.join(later, [*buffer, "band"]).where((F.col("later_offset") > F.col("byte_offset")) & (F.col("later_offset") - F.col("byte_offset") <= reach))
    pairs = near.where("address != later").select("source", "source_id", F.least("address", "later").alias("address_a"), F.greatest("address", "later").alias("address_b"))
    counted = pairs.groupBy("address_a", "address_b", "source", "source_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("address_a", "address_b").agg(
        F.sum("n").alias("meetings"), F.count(F.when(F.col("source") == "image", 1)).alias("images"), F.count(F.when(F.col("source") == "item", 1)).alias("items"))


def address_contacts_query(spark: SparkSession, root: str) -> DataFrame:
    return address_contacts(_case(spark, root))


def findings_by_depth(found: DataFrame) -> DataFrame:
    """Findings of each class per source and depth, and the addresses that no smaller depth has."""
    rows = saved(found.select("source", "depth", "artifact_class", F.when(F.col("artifact_class") == "email", lower_ascii("artifact")).alias("address")), "findings")
    kinds = [F.count(F.when(F.col("artifact_class") == kind, 1)).alias(f"{kind}s") for kind in ("email", "gzip", "zip")]
    first = rows.where("address is not null").groupBy("source", "address").agg(F.min("depth").alias("depth"))
    new = first.groupBy("source", "depth").agg(F.count(F.lit(1)).alias("new_addresses"))
    return rows.groupBy("source", "depth").agg(*kinds).join(new, ["source", "depth"], "left").fillna(0, ["new_addresses"])


def findings_by_depth_query(spark: SparkSession, root: str) -> DataFrame:
    return findings_by_depth(_case(spark, root))


def addresses_outside_exports(images: DataFrame, files: DataFrame, items: DataFrame) -> DataFrame:
    """Addresses on an image that no file exported from it holds, from the findings of both.

    Known content explains an address too, so ``files`` should come from a scan without suppression.
    """
    own = images.where("artifact_class = 'email'").groupBy("image_id", lower_ascii("artifact").alias("address")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("depth").alias("min_depth"))
    origin = items.where("image_id is not null").select("item_id", "image_id").distinct()
    exported = files.where("artifact_class = 'email'").select("item_id", lower_ascii("artifact").alias("address")).distinct().join(origin, "item_id")
    return own.join(exported.select("image_id", "address"), ["image_id", "address"], "left_anti")


def addresses_outside_exports_query(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    items = read_table(spark, root, "evidence_items")
    images = scan_images(read_table(spark, root, "image_blocks"), read_table(spark, root, "known_digests"))
    return addresses_outside_exports(sound(images), sound(scan_blobs(items, known=None)), items)


def search_term(value: str) -> str:
    """A query parameter as typed: ``+`` is a blank, ``%XX`` a byte, and other ``%`` stay."""
    data = unquote_to_bytes(value.replace("+", " "))
    try:
        return data.decode().strip(" ")
    except UnicodeDecodeError:
        return data.decode("latin-1").strip(" ")


def web_searches(regions: DataFrame, parameters: tuple[str, ...] = SEARCH_PARAMETERS) -> DataFrame:
    """What was searched for per ``capture_id`` and site, from web addresses in memory.

    ``regions`` has ``region_id``, ``capture_id`` and ``content``; repeated rows count once.
    Addresses of any length are read, also in compressed content.
    """
    decode = F.pandas_udf(_search_terms, "string")
    found = sound(scan_blobs(regions, "region_id", known=None, scanners=("url",))).where("artifact_class = 'url'")
    cut = found.select("region_id", F.substring_index("artifact", "#", 1).alias("url")).where(F.contains("url", F.lit("?")))
    site = F.lower(F.regexp_extract("url", "//([^/?]*)", 1))
    query = F.expr("substring(url, instr(url, '?') + 1)")
    values = cut.select("region_id", site.alias("site"), F.explode(F.split(query, "&")).alias("part"))
    named = values.where(F.substring_index("part", "=", 1).isin(*parameters) & F.contains("part", F.lit("=")))
    terms = named.select("region_id", "site", decode(F.expr("substring(part, instr(part, '=') + 1)")).alias("term")).where("term != ''")
    captures = regions.select("region_id", "capture_id").distinct()
    return terms.join(captures, "region_id").groupBy("capture_id", "site", "term").agg(F.count(F.lit(1)).alias("searches"))


def _search_terms(values: pd.Series) -> pd.Series:
    return values.map(search_term)


def web_searches_query(spark: SparkSession, root: str) -> DataFrame:
    return web_searches(read_table(prepare(spark), root, "process_memory"))
