"""Packing documents into fixed-length training sequences as a cutting-stock problem.

A document's tokens are cut into pieces of one sequence each and a shorter last piece.
Last pieces are counted by length class. A linear program chooses how often to use each
pattern of classes that fits a sequence; its columns are generated when needed by a
knapsack over the current prices. Rounded down, the patterns take most pieces, and the few
left over are packed first-fit. Pieces are ranked in their class, and all patterns are used
up evenly along the ranks, so pieces that share a sequence come from about the same part of
the corpus. The assignment is arithmetic on ranks and no pieces are collected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import prepare, saved
from .ordering import running_total
from .tokens import vocabulary, word_ids

CAPACITY = 2048
CLASS_TOKENS = 8
END_ID = 1
_GAP = 0.0005
_MAX_COLUMNS = 1000
_TICKS = 1 << 32


def best_pattern(prices: np.ndarray, room: int) -> np.ndarray:
    """Counts of classes 1, 2, ... (class c takes c units) of the greatest total price within ``room`` units."""
    worth, took = np.zeros(room + 1), np.zeros(room + 1, int)
    for units in range(1, room + 1):
        gains = prices[:units] + worth[units - 1 :: -1][: len(prices)]
        took[units] = gains.argmax()
        worth[units] = gains[took[units]]
        if worth[units - 1] >= worth[units]:
            worth[units], took[units] = worth[units - 1], -1
    counts, units = np.zeros(len(prices)), room
    while units > 0:
        c = took[units]
        if c >= 0:
            counts[c] += 1
        units -= c + 1 if c >= 0 else 1
    return counts


def _longest_first(left: np.ndarray, room: int) -> np.ndarray:
    """Counts of a sequence filled with the longest pieces that are left and fit."""
    counts, free = np.zeros(len(left)), room
    for c in np.flatnonzero(left > 1e-9)[::-1]:
        counts[c] = min(np.ceil(left[c] - 1e-9), free // (c + 1))
        free -= counts[c] * (c + 1)
    return counts


def _swap(inverse: np.ndarray, pattern: np.ndarray, out: int) -> None:
    """Updates a basis inverse for ``pattern`` in place of column ``out``."""
    change = (inverse * pattern).sum(axis=1)
    row = inverse[out] / change[out]
    inverse -= change[:, None] * row
    inverse[out] = row


def _relaxed(demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Fractional (times, patterns as columns) that meet ``demand`` with nearly the fewest sequences.

    Starts from longest-first patterns, each in place of the one-class pattern of a class
    that it uses up. A pattern worth more than one sequence at the current prices then
    replaces another, until the sequences are within ``_GAP`` of a lower bound. Every basis
    is a whole plan, so ending after ``_MAX_COLUMNS`` costs padding only.
    """
    used = np.flatnonzero(demand)
    need, left = demand[used].astype(float), demand.astype(float)
    single = room // (used + 1)
    basis, inverse = np.diag(single.astype(float)), np.diag(1.0 / single)
    while (left > 1e-9).any():
        counts = _longest_first(left, room)
        ratios = np.where(counts > 0, left / np.maximum(counts, 1), np.inf)
        left -= ratios.min() * counts
        left[ratios.argmin()] = 0
        out = np.searchsorted(used, ratios.argmin())
        basis[:, out] = counts[used]
        _swap(inverse, counts[used], out)
    floor = (need * (used + 1)).sum() / room
    for _ in range(_MAX_COLUMNS):
        times, prices = (inverse * need).sum(axis=1), np.full(room, -1.0)
        prices[used] = inverse.sum(axis=0)
        pattern = best_pattern(prices, room)[used]
        worth = max(1.0, (pattern * prices[used]).sum())
        if times.sum() <= (1 + _GAP) * max(floor, times.sum() / worth):
            break
        change = (inverse * pattern).sum(axis=1)
        out = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf).argmin()
        basis[:, out] = pattern
        _swap(inverse, pattern, out)
    patterns = np.zeros((len(demand), len(used)), int)
    patterns[used] = basis.round()
    return (inverse * need).sum(axis=1), patterns


def sequence_patterns(demand: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """(times, counts of each class) that together take exactly ``demand`` pieces of each class."""
    plan, left = [], demand.astype(int).copy()

    def take(counts: np.ndarray, times: float) -> None:
        filled = counts > 0
        copies = min(int(times), int((left[filled] // counts[filled]).min()))
        if copies > 0:
            plan.append((copies, counts))
            left[:] -= copies * counts

    if left.any():
        times, patterns = _relaxed(demand, room)
        for i in range(len(times)):
            take(patterns[:, i], times[i] + 1e-6)
    while left.any():
        take(_longest_first(left, room).astype(int), left.sum())
    return plan


def spread_copies(ranks: np.ndarray, copies: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pattern, copy of it) that takes each of a class's pieces, given by rank.

    Pattern p has ``copies[p]`` copies that take ``counts[p]`` pieces each. The copies of
    each pattern are spread evenly over ``_TICKS`` ticks and take pieces in that order.
    """

    def made(ticks: np.ndarray) -> np.ndarray:
        return (copies * ticks[:, None] + _TICKS // 2) // _TICKS

    low, high = np.zeros(len(ranks), "int64"), np.full(len(ranks), _TICKS)
    while (high - low > 1).any():
        middle = (low + high) // 2
        past = (made(middle) * counts).sum(axis=1) > ranks
        low, high = np.where(past, low, middle), np.where(past, middle, high)
    before = made(low)
    taken = ((made(high) - before) * counts).cumsum(axis=1)
    pattern = (taken > (ranks - (before * counts).sum(axis=1))[:, None]).argmax(axis=1)
    return pattern, before[np.arange(len(ranks)), pattern]


def token_pieces(docs: DataFrame, order: Column | None = None, capacity: int = CAPACITY, vocabulary_path: str | None = None) -> DataFrame:
    """Token ids and an end id of each ``text``, cut into pieces of at most ``capacity``.

    Columns: ``doc_id``, ``order`` (a long; by default the id), ``start``, ``length``,
    ``doc_tokens`` and ``ids``, the piece's ids as little-endian unsigned 32-bit integers.
    A null text is only the end id.
    """
    prepare(docs.sparkSession)
    source = vocabulary(docs.sparkSession, vocabulary_path)
    kinds = {"doc_id": pa.int64(), "order": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(source)
        for batch in batches:
            rows = []
            for doc, place, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "order", "text"))):
                ids = words.of_text(text) + END_ID.to_bytes(4, "little")
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc, place, at // 4, len(piece) // 4, len(ids) // 4, piece))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))

    place = F.col("doc_id") if order is None else order
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), place.cast("long").alias("order"), "text")
    return rows.mapInArrow(cut, "doc_id long, order long, start long, length long, doc_tokens long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``order``, ``start`` and ``length``.

    Pieces of a length class go to sequences by ``order`` and ``start``, and sequences are
    numbered by their first piece in that order, so reading them by number keeps the order
    of the corpus. ``pieces`` is read several times and should be a stored table. Classes are
    ``CLASS_TOKENS`` wide, so the driver holds a histogram of a few hundred counts and as
    many patterns, whatever the number of pieces. A piece of full length is a sequence.
    """
    room = capacity // CLASS_TOKENS
    size = F.when(F.col("length") < capacity, F.ceil(F.col("length") / CLASS_TOKENS)).otherwise(0)
    classed = pieces.withColumn("_class", size.cast("int"))
    demand, alone = np.zeros(room, int), 0
    for c, n in classed.groupBy("_class").count().collect():
        if c:
            demand[c - 1] = n
        else:
            alone = n
    uses, first = {0: [(alone, 1, 0)]}, alone  # by class: copies of a pattern, pieces in each, first sequence
    for copies, counts in sequence_patterns(demand, room):
        for c in np.flatnonzero(counts):
            uses.setdefault(int(c) + 1, []).append((copies, int(counts[c]), first))
        first += copies
    table = {c: np.array(u, "int64").T for c, u in uses.items()}

    @F.pandas_udf("long")
    def sequence(classes: pd.Series, ranks: pd.Series) -> pd.Series:
        kinds, rank = classes.to_numpy(), ranks.to_numpy()
        found = np.zeros(len(rank), "int64")
        for c in np.unique(kinds):
            own = kinds == c
            copies, counts, firsts = table[c]
            pattern, copy = spread_copies(rank[own], copies, counts)
            found[own] = firsts[pattern] + copy
        return pd.Series(found)

    ranked = running_total(classed, ["_class"], "order", F.lit(1), "_rank", ties=("start",))
    placed = saved(ranked.withColumn("_sequence", sequence("_class", "_rank")), "placed")
    firsts = placed.groupBy("_sequence").agg(F.min(F.struct("order", "start")).alias("first")).select("_sequence", "first.*")
    numbers = running_total(saved(firsts, "sequences"), [], "order", F.lit(1), "sequence_id", ties=("start", "_sequence"))
    before = Window.partitionBy("_sequence").orderBy(F.desc("_class"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    numbered = placed.join(numbers.select("_sequence", "sequence_id"), "_sequence")
    return numbered.withColumn("offset", offset).drop("_class", "_rank", "_sequence")


def packed_documents(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids instead of the ids."""
    checked = token_pieces(docs, order).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(saved(checked.drop("ids"), "pieces"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packing_query(spark, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"))
