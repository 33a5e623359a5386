"""Examiner reports over scan findings: histograms, cross-drive links, clusters, digests.

All of them are aggregations and joins over the findings table; none collects a
group to the driver. Addresses are compared after ASCII lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.digests import known_digest_list, normalize_digest, is_valid_digest
from ..operators.components import connected_components
from ..session import prepare
from ..sources.tables import read_table
from .images import scan_image_blocks
from .scans import scan_images

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
MD5_HEX = "^[0-9a-f]{32}$"
LINK_MIN_IMAGES = 2
LINK_MAX_IMAGES = 20


def ascii_lower(col):
    """Lower-case ASCII letters only; other characters are unchanged."""
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def emails(findings: DataFrame) -> DataFrame:
    return findings.where(F.col("artifact_class") == "email").withColumn("address", ascii_lower(F.col("artifact")))


def email_histogram(findings: DataFrame) -> DataFrame:
    return emails(findings).groupBy("address").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("image_id").alias("images")
    )


def domain_histogram(findings: DataFrame) -> DataFrame:
    e = emails(findings).withColumn("mail_domain", F.substring_index("address", "@", -1))
    return e.groupBy("mail_domain").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("address").alias("addresses"),
        F.countDistinct("image_id").alias("images"),
    )


TOPK_SALTS = 64


def top_emails_per_image(findings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent addresses per image, ties by address in byte order.

    Exact in two steps, so one image with most of the addresses is not ranked in
    one task: the top ``k`` within each (image, hash bucket of the address), then
    the top ``k`` of those at most ``64 k`` candidates per image.
    """
    counts = emails(findings).groupBy("image_id", "address").agg(F.count(F.lit(1)).alias("occurrences"))
    order = [F.desc("occurrences"), F.col("address").cast("binary")]
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64("address"), F.lit(TOPK_SALTS)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy("image_id", "_salt").orderBy(*order)))
    ranked = local.where(F.col("_r") <= k).withColumn(
        "place", F.row_number().over(Window.partitionBy("image_id").orderBy(*order)).cast("bigint")
    )
    return ranked.where(F.col("place") <= k).select("image_id", "place", "address", "occurrences")


def cross_image_addresses(findings: DataFrame) -> DataFrame:
    g = emails(findings).groupBy("address").agg(
        F.countDistinct("image_id").alias("images"),
        F.array_sort(F.collect_set("image_id")).alias("image_ids"),
        F.count(F.lit(1)).alias("occurrences"),
    )
    return g.where(F.col("images") >= 2)


def linking_addresses(findings: DataFrame, lo: int = LINK_MIN_IMAGES, hi: int = LINK_MAX_IMAGES) -> DataFrame:
    """(address, image_id) pairs of addresses found on ``lo`` to ``hi`` distinct images."""
    pairs = emails(findings).select("address", "image_id").distinct()
    spread = pairs.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(spread.where((F.col("n") >= lo) & (F.col("n") <= hi)), "address").drop("n")


def image_address_links(findings: DataFrame) -> DataFrame:
    """Image pairs sharing linking addresses. Pairs per address are bounded by the
    20-image cap, so the self-join emits at most 190 pairs per address."""
    la = linking_addresses(findings)
    a = la.select("address", F.col("image_id").alias("image_a"))
    b = la.select("address", F.col("image_id").alias("image_b"))
    pairs = a.join(b, "address").where(F.col("image_a") < F.col("image_b"))
    return pairs.groupBy("image_a", "image_b").agg(
        F.countDistinct("address").alias("shared"),
        F.min(F.col("address").cast("binary")).cast("string").alias("example"),
    )


def image_clusters(findings: DataFrame) -> DataFrame:
    nodes = emails(findings).select(F.col("image_id").alias("id")).distinct()
    links = image_address_links(findings).select(F.col("image_a").alias("src"), F.col("image_b").alias("dst"))
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("image_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def digest_rows(findings: DataFrame) -> DataFrame:
    return findings.where(F.col("artifact_class").isin("gzip", "zip") & F.col("artifact").rlike(MD5_HEX))


def duplicate_payloads(image_findings: DataFrame, item_findings: DataFrame) -> DataFrame:
    a = digest_rows(image_findings).select(F.col("artifact").alias("digest"), "image_id", F.lit(None).cast("bigint").alias("item_id"))
    b = digest_rows(item_findings).select(F.col("artifact").alias("digest"), F.lit(None).cast("bigint").alias("image_id"), "item_id")
    g = a.unionByName(b).groupBy("digest").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("image_id").alias("images"),
        F.countDistinct("item_id").alias("items"),
    )
    return g.where(F.col("occurrences") >= 2)


def known_content_hits(unsuppressed: DataFrame, known: DataFrame) -> DataFrame:
    listed = known.select(normalize_digest(F.col("digest")).alias("digest"), "set_name").where(
        is_valid_digest(F.col("digest"))
    ).distinct()
    rows = digest_rows(unsuppressed).select("image_id", F.col("artifact").alias("digest"))
    m = rows.join(listed, "digest")
    return m.groupBy("image_id", "set_name").agg(
        F.count(F.lit(1)).alias("containers"), F.countDistinct("digest").alias("digests")
    )


def unknown_payload_digests(findings: DataFrame, known: DataFrame) -> DataFrame:
    rows = digest_rows(findings).select(F.col("artifact").alias("digest"), "image_id", "depth")
    rows = rows.join(known_digest_list(known), "digest", "left_anti")
    return rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("image_id").alias("images"),
        F.min("image_id").alias("first_image"),
        F.max("depth").alias("max_depth"),
    )


def top_position(findings: DataFrame) -> DataFrame:
    """Adds ``position``: the offset at depth 0, else the outermost container's offset."""
    outer = F.split(F.col("recursion_prefix"), "-").getItem(0).cast("bigint")
    return findings.withColumn("position", F.when(F.col("depth") == 0, F.col("byte_offset")).otherwise(outer))


def artifact_density_map(findings: DataFrame, region: int = 1 << 20) -> DataFrame:
    f = top_position(findings).withColumn("region_start", (F.floor(F.col("position") / region) * region).cast("bigint"))
    cls = F.col("artifact_class")
    return f.groupBy("image_id", "region_start").agg(
        F.count(F.when(cls == "email", 1)).alias("emails"),
        F.count(F.when(cls.isin("gzip", "zip"), 1)).alias("containers"),
        F.count(F.when(F.col("depth") > 0, 1)).alias("nested"),
    )


def case_refs(media: DataFrame) -> DataFrame:
    return media.select("image_id", F.upper(F.trim(F.col("case_ref"))).alias("case_ref")).distinct()


def image_findings_summary(findings: DataFrame, errors: DataFrame, media: DataFrame) -> DataFrame:
    cls = F.col("artifact_class")
    per = findings.groupBy("image_id").agg(
        F.count(F.when(cls == "email", 1)).alias("emails"),
        F.countDistinct(F.when(cls == "email", ascii_lower(F.col("artifact")))).alias("distinct_emails"),
        F.count(F.when(cls.isin("gzip", "zip") & F.col("artifact").rlike(MD5_HEX), 1)).alias("containers_ok"),
        F.count(F.when(cls.isin("gzip", "zip") & ~F.col("artifact").rlike(MD5_HEX), 1)).alias("containers_failed"),
        F.max("depth").alias("max_depth"),
    )
    errs = errors.groupBy("image_id").agg(F.count(F.lit(1)).alias("unreadable_blocks"))
    ids = per.select("image_id").unionByName(errs.select("image_id")).distinct()
    out = ids.join(per, "image_id", "left").join(errs, "image_id", "left").join(case_refs(media), "image_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "image_id", "case_ref",
        F.coalesce("emails", z).alias("emails"), F.coalesce("distinct_emails", z).alias("distinct_emails"),
        F.coalesce("containers_ok", z).alias("containers_ok"), F.coalesce("containers_failed", z).alias("containers_failed"),
        "max_depth", F.coalesce("unreadable_blocks", z).alias("unreadable_blocks"),
    )


def case_address_summary(findings: DataFrame, media: DataFrame) -> DataFrame:
    cases = case_refs(media)
    e = emails(findings).join(cases, "image_id")
    per_case = e.groupBy("case_ref").agg(
        F.countDistinct("image_id").alias("images_with_emails"),
        F.count(F.lit(1)).alias("email_rows"),
        F.countDistinct("address").alias("distinct_addresses"),
    )
    images = cases.groupBy("case_ref").agg(F.countDistinct("image_id").alias("images"))
    z = F.lit(0).cast("bigint")
    return images.join(per_case, "case_ref", "left").select(
        "case_ref", "images",
        F.coalesce("images_with_emails", z).alias("images_with_emails"),
        F.coalesce("email_rows", z).alias("email_rows"),
        F.coalesce("distinct_addresses", z).alias("distinct_addresses"),
    )


def image_pair_address_diff(findings: DataFrame, image_a: int, image_b: int) -> DataFrame:
    e = emails(findings)
    on_a = e.where(F.col("image_id") == image_a).groupBy("address").agg(F.count(F.lit(1)).alias("occurrences_a"))
    on_b = e.where(F.col("image_id") == image_b).select("address").distinct()
    return on_a.join(on_b, "address", "left_anti")


def default_pair(findings: DataFrame, image_a: int = 7300000001):
    """The pair used by the standing report: a fixed first image and the least other image with an address."""
    other = emails(findings).where(F.col("image_id") != image_a).agg(F.min("image_id")).first()[0]
    return image_a, other if other is not None else image_a


ANCHOR_BUCKET = 1 << 16


def address_first_seen(findings: DataFrame, blocks: DataFrame) -> DataFrame:
    """Earliest capture time of each address, through the kept block holding its anchor.

    Anchors and blocks meet in an equi-join on 64 KiB buckets (a block is listed
    under every bucket it overlaps), followed by the exact range test.
    """
    from ..sources.images import dedupe_blocks

    b = ANCHOR_BUCKET
    kept = dedupe_blocks(blocks).where(F.col("content").isNotNull() & (F.length("content") > 0)).select(
        "image_id", "block_offset", F.length("content").cast("bigint").alias("len"), "captured_at"
    )
    kept = kept.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("block_offset") / b), F.floor((F.col("block_offset") + F.col("len") - 1) / b)))
    )
    f = top_position(emails(findings)).select(
        "image_id", "address", "byte_offset", "position", F.floor(F.col("position") / b).alias("bucket")
    )
    j = f.join(kept, ["image_id", "bucket"]).where(
        (F.col("position") >= F.col("block_offset")) & (F.col("position") < F.col("block_offset") + F.col("len"))
    )
    best = j.groupBy("address").agg(F.min(F.struct("captured_at", "image_id", "byte_offset")).alias("m"))
    return best.select(
        "address", F.col("m.captured_at").alias("first_captured"), F.col("m.image_id").alias("image_id"),
        F.col("m.byte_offset").alias("byte_offset"),
    )


def addresses_only_compressed(findings: DataFrame) -> DataFrame:
    e = emails(findings)
    g = e.groupBy("image_id", "address").agg(
        F.count(F.when(F.col("depth") > 0, 1)).alias("nested_occurrences"),
        F.count(F.when(F.col("depth") == 0, 1)).alias("plain"),
        F.max(F.when(F.col("depth") > 0, F.col("depth"))).alias("max_depth"),
    )
    return g.where((F.col("plain") == 0) & (F.col("nested_occurrences") > 0)).drop("plain")


def approx_distinct_addresses_per_image(findings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per image; at 1% relative error the small-cardinality regime is exact-sparse."""
    return emails(findings).groupBy("image_id").agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("distinct_estimate")
    )


def approx_top_domains(findings: DataFrame, support: float = 0.0075) -> DataFrame:
    """Heavy-hitter domains: those with at least ``support`` of all address rows.

    Counts come from one distributed aggregation with map-side combining, so each
    task holds only the domains of its own partition; the total is computed in
    the checkpointed counts; only that one number reaches the driver.
    """
    e = emails(findings).withColumn("mail_domain", F.substring_index("address", "@", -1))
    counts = e.groupBy("mail_domain").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return counts.where(F.col("n") >= F.lit(float(total) * support)).select(
        "mail_domain", F.col("n").cast("double").alias("count_estimate")
    )


# ---------------------------------------------------------------- query entry points


def _image_findings(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return scan_image_blocks(read_table(spark, root, "image_blocks"), read_table(spark, root, "known_digests")).checkpoint()


def email_histogram_query(spark, root):
    return email_histogram(_image_findings(spark, root))


def domain_histogram_query(spark, root):
    return domain_histogram(_image_findings(spark, root))


def top_emails_per_image_query(spark, root):
    return top_emails_per_image(_image_findings(spark, root))


def cross_image_addresses_query(spark, root):
    return cross_image_addresses(_image_findings(spark, root))


def image_address_links_query(spark, root):
    return image_address_links(_image_findings(spark, root))


def image_clusters_query(spark, root):
    return image_clusters(_image_findings(spark, root))


def known_content_hits_query(spark, root):
    prepare(spark)
    raw = scan_images(read_table(spark, root, "image_blocks"), None).checkpoint()
    return known_content_hits(raw, read_table(spark, root, "known_digests"))


def unknown_payload_digests_query(spark, root):
    return unknown_payload_digests(_image_findings(spark, root), read_table(spark, root, "known_digests"))


def artifact_density_map_query(spark, root):
    return artifact_density_map(_image_findings(spark, root))


def image_findings_summary_query(spark, root):
    from ..sources.images import scan_errors

    blocks = read_table(spark, root, "image_blocks")
    return image_findings_summary(_image_findings(spark, root), scan_errors(blocks), read_table(spark, root, "media_images"))


def case_address_summary_query(spark, root):
    return case_address_summary(_image_findings(spark, root), read_table(spark, root, "media_images"))


def image_pair_address_diff_query(spark, root):
    f = _image_findings(spark, root)
    a, b = default_pair(f)
    return image_pair_address_diff(f, a, b)


def address_first_seen_query(spark, root):
    return address_first_seen(_image_findings(spark, root), read_table(spark, root, "image_blocks"))


def addresses_only_compressed_query(spark, root):
    return addresses_only_compressed(_image_findings(spark, root))


def approx_distinct_addresses_per_image_query(spark, root):
    return approx_distinct_addresses_per_image(_image_findings(spark, root))


def approx_top_domains_query(spark, root):
    return approx_top_domains(_image_findings(spark, root))


def duplicate_payloads_query(spark, root):
    from .evidence import scan_evidence_items

    items = read_table(spark, root, "evidence_items")
    known = read_table(spark, root, "known_digests")
    return duplicate_payloads(_image_findings(spark, root), scan_evidence_items(items, known))
