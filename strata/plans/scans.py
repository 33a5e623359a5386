"""End-to-end recursive scans of blob tables and of block-delivered images.

Both return findings with the key column(s), ``recursion_prefix``,
``byte_offset``, ``artifact_class``, ``artifact``, ``depth`` and ``lineage``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codecs
from ..functions.emails import latin1
from ..functions.patterns import resolve, without_inner
from ..functions.terms import term_groups
from ..operators.scan import ALL_CLASSES, scan_buffers
from ..operators.suppress import STANDARD, apply_suppression, broadcast_known, mark_known
from ..operators.walker import DEFAULT_MAX_DEPTH
from ..session import saved
from ..sources.images import DEFAULT_CHUNK, DEFAULT_TAIL, container_buffers, image_buffers

FINDING_COLUMNS = ["recursion_prefix", "byte_offset", "artifact_class", "artifact", "depth"]


def blob_buffers(items: DataFrame, id_col: str = "item_id", content_col: str = "content") -> DataFrame:
    """One buffer per blob, owning all of its bytes. Null and empty blobs give none."""
    length = F.length(content_col).cast("bigint")
    return items.where(F.col(content_col).isNotNull() & (length > 0)).select(
        id_col,
        F.lit(0).cast("bigint").alias("data_start"),
        latin1(F.col(content_col)).alias("text"),
        F.lit(0).cast("bigint").alias("own_start"),
        length.alias("own_end"),
        F.lit(False).alias("more_after"),
    )


def scan_blobs(
    items: DataFrame,
    id_col: str = "item_id",
    content_col: str = "content",
    known: DataFrame | str | None = STANDARD,
    classes=ALL_CLASSES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    budget: int = codecs.DEFAULT_BUDGET,
    scanners: dict | None = None,
) -> DataFrame:
    """Recursive scan of a table with one blob per row.

    Rows repeated under one id are copies: they scan to identical findings, which
    are collapsed by key, so the content itself is never shuffled. Containers whose digest is
    in ``known`` are dropped with all they hold; None drops nothing.
    """
    bk, big = broadcast_known(known)
    found = scan_buffers(blob_buffers(items, id_col, content_col), [id_col], classes, max_depth, budget, bk, scanners=scanners)
    found = found.dropDuplicates([id_col, "recursion_prefix", "byte_offset", "artifact_class"])
    if scanners:  # saved, since the findings are read twice
        found = without_inner(saved(found, "blob-findings"), [id_col], resolve(scanners))
    if big is not None:
        found = apply_suppression(found, big, [id_col])
    return found


def long_span(budget: int) -> int:
    """How many bytes a container that inflates to ``budget`` bytes can take."""
    return budget + budget // 1024 + (1 << 20)


def scan_image_buffers(
    bufs: DataFrame,
    blocks: DataFrame,
    bk,
    big: DataFrame | None,
    classes=ALL_CLASSES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    budget: int = codecs.DEFAULT_BUDGET,
    chunk_size: int = DEFAULT_CHUNK,
    scanners: dict | None = None,
    terms=None,
    longest_term: int = 0,
    on_long: Callable[[DataFrame], None] | None = None,
    keep_known: bool = False,
) -> DataFrame:
    """Scan image chunk buffers; containers and values that outrun a buffer are re-read from ``blocks``.

    The first pass is checkpointed so that the tree walk runs once. A container or value
    that needs more bytes than its chunk's buffer holds is re-read once with a
    buffer as long as the inflation budget allows, by a join through the chunks
    it spans.
    """
    keys = ["image_id", "chunk_start"]
    options = {"scanners": scanners, "terms": terms, "longest_term": longest_term, "keep_known": keep_known}
    first = scan_buffers(bufs, keys, classes, max_depth, budget, bk, keep_unresolved=True, **options).checkpoint()
    found = first.where(F.col("artifact_class") != "unresolved")
    pending = first.where(F.col("artifact_class") == "unresolved").select(*keys, "byte_offset").distinct()
    if on_long is not None:
        on_long(pending)
    if not pending.isEmpty():
        long = container_buffers(blocks, pending, long_span(budget), chunk_size)
        found = found.unionByName(scan_buffers(long, keys, classes, max_depth, budget, bk, top_terms=False, **options))
    if scanners:
        found = without_inner(found, ["image_id"], resolve(scanners))
    if big is not None:
        found = (mark_known if keep_known else apply_suppression)(found, big, keys)
    return found


def scan_images(
    blocks: DataFrame,
    known: DataFrame | str | None = STANDARD,
    classes=ALL_CLASSES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    budget: int = codecs.DEFAULT_BUDGET,
    chunk_size: int = DEFAULT_CHUNK,
    tail: int = DEFAULT_TAIL,
    chunks: DataFrame | None = None,
    scanners: dict | None = None,
    on_long: Callable[[DataFrame], None] | None = None,
    keep_known: bool = False,
) -> DataFrame:
    """Recursive scan of block-delivered images, with image-absolute top-level offsets.

    Each chunk buffer carries ``tail`` bytes past its end. With ``chunks``
    (``image_id``, ``chunk_start``) only those chunks are scanned. The result
    keeps ``chunk_start``, the chunk that owns each finding. ``on_long`` is called with the
    containers (``image_id``, ``chunk_start``, ``byte_offset``) that outran their buffer.
    With ``keep_known`` each container dropped for its digest leaves one row of class ``known``.
    """
    bk, big = broadcast_known(known)
    bufs = image_buffers(blocks, chunk_size, tail, chunks=chunks)
    return scan_image_buffers(bufs, blocks, bk, big, classes, max_depth, budget, chunk_size, scanners, on_long=on_long, keep_known=keep_known)


def search_images(blocks: DataFrame, terms: DataFrame, known: DataFrame | str | None = STANDARD, column: str = "term", chunk_size: int = DEFAULT_CHUNK, tail: int = DEFAULT_TAIL) -> DataFrame:
    """Every occurrence of a list of terms on the images, in plain and in compressed bytes.

    Returns ``image_id``, ``recursion_prefix``, ``byte_offset``, ``term`` and ``depth``. The
    containers opened are those of :func:`scan_images`. A list too long for one automaton is
    searched for in several passes.
    """
    bk, big = broadcast_known(known)
    found = None
    for group, longest in term_groups(terms, column):
        bufs = image_buffers(blocks, chunk_size, max(tail, longest + 1))
        hits = scan_image_buffers(bufs, blocks, bk, big, ("gzip", "zip"), chunk_size=chunk_size, terms=group, longest_term=longest)
        hits = hits.where("artifact_class = 'term'").select("image_id", "recursion_prefix", "byte_offset", F.col("artifact").alias("term"), "depth")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        empty = "image_id bigint, recursion_prefix string, byte_offset bigint, term string, depth bigint"
        return blocks.sparkSession.createDataFrame([], empty)
    return found
