"""Interleaving sources to target weights with a proportionally fair schedule.

A source's text is cut into blocks of equal size. With weight w, its i-th block (from 0)
may go out from slot i/w on and is due before slot (i+1)/w. Taking the released block with
the earliest deadline keeps every source within one block of its target at every slot,
however many sources there are and however small they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import prepare, saved
from .ordering import running_total

BLOCK_CHARS = 65_536
EVENNESS = 0.7
REST = "(other)"
_BATCH_ROWS = 50_000


def block_schedule(weights: list[float], blocks: list[int]) -> Iterator[tuple[int, int]]:
    """(source, its block) for each slot, earliest deadline first, until all ``blocks`` are out.

    When a source has run out, the others go on in proportion. Weights are turned into whole
    shares without rounding; one of zero counts as a share too small to matter.
    """
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((d for _, d in ratios), default=1)  # a power of two, like all of them
    shares = [max(1, (n * (unit // d)) << 60) for n, d in ratios]
    whole, slot, released = sum(shares), 0, []
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(i + 1) * whole // shares[s]), s, i))
        _, s, i = heapq.heappop(released)
        yield s, i
        slot += 1
        if i + 1 < blocks[s]:
            heapq.heappush(waiting, ((i + 1) * whole // shares[s], s, i + 1))


def _schedule_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    streams = sorted(row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("stream", "weight", "blocks"))))
    names, rows = [s[0] for s in streams], []

    def batch(first: int) -> pa.RecordBatch:
        columns = [pa.array([names[s] for s, _ in rows], pa.string()), pa.array([i for _, i in rows], pa.int64()), pa.array(range(first, first + len(rows)), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["stream", "block", "slot"])

    slot = 0
    for row in block_schedule([s[1] for s in streams], [s[2] for s in streams]):
        rows.append(row)
        if len(rows) == _BATCH_ROWS:
            yield batch(slot)
            slot, rows = slot + len(rows), []
    if rows:
        yield batch(slot)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``stream``, ``block``, ``slot`` and ``chars_before`` (in its stream) of every document.

    Ordered by ``slot`` and ``chars_before``, the documents follow the target weights until
    a source runs out; the others then go on in proportion. Without ``weights`` a source
    weighs its share of all characters to the power ``EVENNESS``, which lifts small sources.
    Null sources, and those that given ``weights`` leave out, share the stream ``(other)``,
    which weighs as much as without ``weights`` if it is left out too. A block holds
    ``BLOCK_CHARS`` characters and belongs with the document that it starts in. No document
    is dropped or repeated. One task makes the schedule: it reads a row for each stream and
    takes a step for each block, not for each document.
    """
    spark = prepare(docs.sparkSession)
    size = F.greatest(F.coalesce(F.char_length(text_col), F.lit(0)), F.lit(1)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("stream"), size.alias("chars"))
    if weights is not None:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "stream string, given double")
        sized = sized.join(F.broadcast(given.select("stream", F.lit(True).alias("listed"))), "stream", "left")
        sized = sized.select("id", F.when(F.col("listed"), F.col("stream")).alias("stream"), "chars")
    sized = saved(sized.withColumn("stream", F.coalesce("stream", F.lit(REST))), "sizes")

    totals = saved(sized.groupBy("stream").agg(F.sum("chars").alias("chars")), "streams")
    every = totals.agg(F.sum("chars")).first()[0] or 1
    weight = F.pow(F.col("chars") / every, F.lit(EVENNESS))
    if weights is not None:
        totals, weight = totals.join(F.broadcast(given), "stream", "left"), F.coalesce("given", weight)
    streams = totals.select("stream", weight.alias("weight"), F.ceil(F.col("chars") / BLOCK_CHARS).alias("blocks"))
    schedule = saved(streams.coalesce(1).mapInArrow(_schedule_batches, "stream string, block long, slot long"), "schedule")

    placed = running_total(sized, ["stream"], "id", F.col("chars"), "chars_before").withColumn("block", F.floor(F.col("chars_before") / BLOCK_CHARS))
    return placed.join(schedule, ["stream", "block"]).select(F.col("id").alias(id_col), "stream", "block", "slot", "chars_before")


def mixing_query(spark, root: str) -> DataFrame:
    """Place of every document in a mix of all sources."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
