"""Acquired media delivered as blocks: collapse repeats, validate, and cut into scan buffers.

``image_blocks`` rows arrive in arrival order with resends, retries and gaps.
The image's bytes are the readable blocks placed at their offsets; among
readable rows of one offset the latest ``received_at`` wins; offsets without a
readable row are absent, and no finding spans an absent byte.

Scan buffers are built with a single shuffle: every raw block row is sent to the
chunk windows it touches (its own chunk and, at the edges, its neighbours for the
overlap), and the winner of each offset is chosen inside the group. One huge
image spreads over many chunks, so it never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.positions import GAP, materialize

DEFAULT_CHUNK = 1024 * 1024
HEAD = 64
# Bytes past the chunk end that a chunk's buffer carries; addresses need 536, and
# containers that need more are re-read by the caller with a longer buffer.
DEFAULT_TAIL = 256 * 1024


def _choice_key() -> Column:
    """Ordering of competing rows of one offset: the first one wins."""
    return F.struct(
        F.col("content").isNull().alias("unreadable"),
        (-F.unix_micros("received_at")).alias("latest"),
        F.col("content").alias("content"),
        F.col("read_error").alias("read_error"),
        F.col("captured_at").alias("captured_at"),
    )


def dedupe_blocks(blocks: DataFrame) -> DataFrame:
    """One authoritative row per (image_id, block_offset), with the number of copies.

    A readable row beats any unreadable one; then the latest ``received_at``
    wins; ties go to the smaller content, the smaller error and the earlier
    capture. This is a plain aggregation with map-side partial aggregation.
    """
    best = blocks.groupBy("image_id", "block_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(_choice_key().alias("k"), F.col("received_at").alias("received_at"))).alias("w"),
    )
    return best.select(
        "image_id",
        "block_offset",
        F.col("w.k.content").alias("content"),
        F.col("w.k.read_error").alias("read_error"),
        F.col("w.k.captured_at").alias("captured_at"),
        F.col("w.received_at").alias("received_at"),
        "copies",
    )


def scan_errors(blocks: DataFrame) -> DataFrame:
    """Typed error rows for offsets that have rows but none with content."""
    kept = dedupe_blocks(blocks)
    return kept.where(F.col("content").isNull()).select(
        "image_id",
        F.col("block_offset").alias("byte_offset"),
        F.lit("error").alias("artifact_class"),
        F.concat(F.lit("read_error: "), F.col("read_error")).alias("status"),
    )


def _assemble(grouped: DataFrame, keys: list[str], ws: Column, we: Column, own_lo: Column, own_hi: Column) -> DataFrame:
    """Buffer rows from groups of block structs ``b = (o, k)`` collected in ``all``.

    The window ``[ws, we)`` is clipped from the blocks; absent bytes inside it
    become U+0100, so character positions stay byte positions.
    """
    df = materialize(
        grouped,
        blocks=F.filter(
            "all", lambda b, i: (i == 0) | (b["o"] != F.element_at(F.col("all"), F.greatest(i, F.lit(1)))["o"])
        ),
        ws=ws.cast("bigint"),
        we=we.cast("bigint"),
        own_lo=own_lo.cast("bigint"),
        own_hi=own_hi.cast("bigint"),
    ).drop("all")
    df = materialize(
        df,
        spans=F.filter(
            F.transform(
                "blocks",
                lambda b: F.struct(
                    F.greatest(b["o"], F.col("ws")).alias("s"),
                    F.least(b["o"] + F.length(b["k"]["content"]), F.col("we")).alias("e"),
                    b["o"].alias("o"),
                    b["k"]["content"].alias("content"),
                ),
            ),
            lambda x: x["e"] > x["s"],
        ),
    ).drop("blocks")
    # Where blocks overlap, the earlier block keeps the shared bytes. Ends rise unless blocks
    # overlap, so only then is the greatest end so far searched for.
    df = materialize(
        df,
        ends=F.transform("spans", lambda x: x["e"]),
        overlap=F.exists(
            F.transform("spans", lambda x, i: (i > 0) & (x["s"] < F.element_at(F.col("spans"), F.greatest(i, F.lit(1)))["e"])),
            lambda x: x,
        ),
    )
    before = lambda i: F.when(F.col("overlap"), F.array_max(F.slice("ends", F.lit(1), i))).otherwise(F.element_at(F.col("ends"), i))
    df = materialize(df, reached=F.transform("spans", lambda x, i: F.when(i == 0, x["s"]).otherwise(before(F.greatest(i, F.lit(1))))))
    df = materialize(
        df,
        cut=F.filter(
            F.transform(
                "spans",
                lambda x, i: F.struct(
                    F.greatest(x["s"], F.col("reached")[i]).alias("from"),
                    F.greatest(x["s"] - F.col("reached")[i], F.lit(0)).cast("int").alias("gap"),
                    x["e"].alias("e"),
                    x["o"].alias("o"),
                    x["content"].alias("content"),
                ),
            ),
            lambda x: x["e"] > x["from"],
        ),
    ).drop("spans", "ends", "overlap", "reached")
    built = df.where(F.size("cut") > 0).select(
        *keys,
        F.element_at("cut", 1)["from"].alias("data_start"),
        F.array_join(
            F.transform(
                "cut",
                lambda x: F.concat(
                    F.repeat(F.lit(GAP), x["gap"]),
                    F.substring(
                        F.decode(x["content"], "ISO-8859-1"),
                        (x["from"] - x["o"] + 1).cast("int"),
                        (x["e"] - x["from"]).cast("int"),
                    ),
                ),
            ),
            "",
        ).alias("text"),
        F.col("own_lo").alias("own_start"),
        F.col("own_hi").alias("own_end"),
        (F.element_at("cut", -1)["e"] >= F.col("we")).alias("more_after"),
        F.exists("cut", lambda x: (x["e"] > F.col("own_lo")) & (x["from"] < F.col("own_hi"))).alias("_owns"),
    )
    return built.where("_owns").drop("_owns")


def _block_struct() -> Column:
    return F.struct(F.col("block_offset").alias("o"), _choice_key().alias("k")).alias("b")


def _with_reach(blocks: DataFrame) -> DataFrame:
    """Readable blocks with ``reach``, the length of the longest version of each.

    Every version is sent wherever the longest has bytes, so that they compete there too.
    Only lengths are grouped, and only offsets whose versions differ in length are joined.
    """
    readable, length = blocks.where(F.col("content").isNotNull()), F.length("content").cast("bigint")
    offsets = readable.groupBy("image_id", "block_offset").agg(F.max(length).alias("_longest"), F.min(length).alias("_shortest"))
    uneven = offsets.where("_longest > _shortest").drop("_shortest")
    joined = readable.join(F.broadcast(uneven), ["image_id", "block_offset"], "left")
    return joined.withColumn("reach", F.coalesce("_longest", length)).drop("_longest")


def image_buffers(
    blocks: DataFrame,
    chunk_size: int = DEFAULT_CHUNK,
    tail: int = DEFAULT_TAIL,
    head: int = HEAD,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Scan buffers of every image: one row per chunk that holds readable bytes.

    Columns: ``image_id``, ``chunk_start``, ``data_start``, ``text`` (ISO-8859-1
    text, U+0100 for absent bytes), ``own_start``, ``own_end``, ``more_after``.
    ``tail`` must be at least 536, the longest domain plus its ``@``. With
    ``chunks`` (``image_id``, ``chunk_start``) only those chunks are built.
    """
    c = chunk_size
    lo = F.greatest(F.lit(0).cast("bigint"), F.floor((F.col("block_offset") - tail) / c))
    hi = F.floor((F.col("block_offset") + F.col("reach") + (head - 1)) / c)
    rows = _with_reach(blocks).select("image_id", F.explode(F.sequence(lo, hi)).alias("chunk"), _block_struct())
    if chunks is not None:
        wanted = chunks.select("image_id", (F.col("chunk_start") / c).cast("bigint").alias("chunk")).distinct()
        rows = rows.join(wanted, ["image_id", "chunk"], "left_semi")
    grouped = rows.groupBy("image_id", "chunk").agg(F.array_sort(F.collect_list("b")).alias("all"))
    start = F.col("chunk") * c
    out = _assemble(
        grouped.withColumn("chunk_start", start.cast("bigint")),
        ["image_id", "chunk_start"],
        F.greatest(start - head, F.lit(0)),
        start + c + tail,
        start,
        start + c,
    )
    return out


def container_buffers(blocks: DataFrame, containers: DataFrame, span: int, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Long buffers for single containers that outran their chunk's buffer.

    ``containers`` has ``image_id`` and ``byte_offset``. Each gets the image bytes
    ``[byte_offset, byte_offset + span)``, absent bytes as U+0100, and owns only
    its first byte. Blocks are joined through the chunks that the span touches,
    so the work per container is bounded by ``span``.
    """
    c = chunk_size
    wanted = containers.select(
        "image_id",
        F.col("byte_offset").alias("p"),
        F.explode(F.sequence(F.floor(F.col("byte_offset") / c), F.floor((F.col("byte_offset") + span - 1) / c))).alias("chunk"),
    )
    end = F.col("block_offset") + F.greatest("reach", F.lit(1))
    touched = F.sequence(F.floor(F.col("block_offset") / c), F.floor((end - 1) / c))
    readable = _with_reach(blocks).select("image_id", F.explode(touched).alias("chunk"), _block_struct(), "reach")
    joined = wanted.join(readable, ["image_id", "chunk"]).where(
        (F.col("b.o") + F.col("reach") > F.col("p")) & (F.col("b.o") < F.col("p") + span)
    )
    grouped = joined.groupBy("image_id", "p").agg(F.array_sort(F.collect_list("b")).alias("all"))
    out = _assemble(
        grouped.withColumn("chunk_start", (F.floor(F.col("p") / c) * c).cast("bigint")),
        ["image_id", "chunk_start"],
        F.col("p"),
        F.col("p") + span,
        F.col("p"),
        F.col("p") + 1,
    )
    return out.withColumn("more_after", F.lit(False))
