"""Phrases whose words keep company more often than chance, from exact counts.

Words are numbered, and phrases of growing length are counted: a phrase of k words can
only be frequent if the k-1 words it starts with and those it ends with are. Each longer
phrase is packed into one integer, the number of its beginning before that of its last
word.

Counts are held in counting quotient filters. A filter permutes the packed integers
invertibly, so that they spread evenly, and cuts each into a quotient, which says where
it is kept, and a remainder, which is stored in full; nothing is lost. Filters are sorted,
so those of all parts of the corpus merge like sorted lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, saved

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
SHARD_BYTES = 24_000_000
_RANGE_WORDS = 2_000_000
_LEAST_RANGE_BITS = 6
_ODD = 0x9E3779B97F4A7C15

# Capitals become small letters, punctuation and line ends cut pieces, and tabs are blanks.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(10 if c in _BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


class Codes(dict):
    """Numbers words as they come; 0 is no word and 1 ends a piece."""

    def __init__(self):
        super().__init__({b"": 0, b"\n": 1})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code

    def of_text(self, text: str | None) -> np.ndarray:
        """The words' codes, with a 1 after each piece."""
        words = ((text or "").encode() + b"\n").translate(_LETTERS).replace(b"\n", b" \n ").split(b" ")
        codes = np.fromiter(map(self.__getitem__, words), "<u4", len(words))
        return codes[codes > 0]


def _packed(values: np.ndarray) -> bytes:
    """Integers by byte planes, compressed: high bytes are mostly zero."""
    return zstandard.compress(values.astype("<u8").view("u1").reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "u1").reshape(8, -1).T.copy().view("<u8").ravel()


def permute(keys: np.ndarray, bits: int) -> np.ndarray:
    """An invertible mix of integers below ``2**bits``."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for _ in range(2):
        keys = (keys * np.uint64(_ODD)) & mask
        keys = keys ^ (keys >> shift)
    return keys


def restore(mixed: np.ndarray, bits: int) -> np.ndarray:
    """The integers that :func:`permute` mixed."""
    mask, shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    back = np.uint64(pow(_ODD, -1, 1 << 64))
    for _ in range(2):
        mixed = mixed ^ (mixed >> shift)
        mixed = (mixed * back) & mask
    return mixed


def pack_filter(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of rising, different integers below ``2**bits`` and their counts.

    The low bytes of a key are its remainder and the rest its quotient, with fewer than two
    quotients to a key. One bit for each quotient
    tells whether it occurs, and one for each key whether it is the last of its quotient.
    Counts from 255 on are kept apart.
    """
    size = max(0, -(-(bits - len(keys).bit_length()) // 8))
    low = np.uint64(8 * size)
    quotients = keys >> low if size < 8 else np.zeros_like(keys)
    occurs = np.zeros(1 << max(0, bits - 8 * size), bool)
    occurs[quotients] = True
    last = np.append(quotients[1:] != quotients[:-1], True)
    remainders = keys.astype("<u8").view("u1").reshape(-1, 8)[:, :size]
    many = counts >= 255
    head = np.array([len(keys), size, len(occurs), many.sum()], "<u8")
    parts = head, np.packbits(occurs), np.packbits(last), remainders.T, np.where(many, 255, counts).astype("u1"), counts[many].astype("<u8")
    return b"".join(part.tobytes() for part in parts)


def unpack_filter(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of a filter."""
    n, size, room, many = np.frombuffer(data, "<u8", 4).tolist()
    at = 32

    def take(kind: str, length: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, length, at)
        at += found.nbytes
        return found

    quotients = np.flatnonzero(np.unpackbits(take("u1", -(-room // 8)), count=room))
    last = np.unpackbits(take("u1", -(-n // 8)), count=n)
    keys = np.zeros((n, 8), "u1")
    keys[:, :size] = take("u1", n * size).reshape(size, n).T
    counts = take("u1", n).astype("int64")
    counts[counts == 255] = take("<u8", many)
    high = quotients[np.cumsum(last) - last].astype("uint64")
    return keys.view("<u8").ravel() | (high << np.uint64(8 * size) if size < 8 else np.uint64(0)), counts


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as codes, with the words behind them, a few megabytes at a time."""
    held: dict[str, tuple[Codes, list[np.ndarray]]] = {}
    sizes: dict[str, int] = {}
    made = 0

    def shard(lang: str) -> pa.RecordBatch:
        nonlocal made
        codes, texts = held.pop(lang)
        del sizes[lang]
        stream = np.concatenate(texts)
        counts = np.bincount(stream, minlength=len(codes))
        name = (TaskContext.get().partitionId() << 32) + made
        made += 1
        row = {"shard": name, "lang": lang, "codes": _packed(stream), "words": list(codes)[2:], "counts": counts[2:]}
        return pa.RecordBatch.from_pylist([row], _SHARD)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            codes, texts = held.setdefault(lang, (Codes(), []))
            texts.append(codes.of_text(text.as_py()))
            sizes[lang] = sizes.get(lang, 0) + 6 * len(texts[-1])
            if sum(sizes.values()) >= SHARD_BYTES:
                yield shard(max(sizes, key=sizes.get))
    for lang in list(held):
        yield shard(lang)


_SHARD = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("codes", pa.binary()), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])


class Layout(NamedTuple):
    """How phrases of one length are packed: bits of a key, of a word's number, and of the range that comes first."""

    size: int
    bits: int
    word_bits: int
    range_bits: int

    def keys(self, words: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """At each place the packed phrase that begins there, or 0 where one of its two shorter parts is rare."""
        n = max(0, len(words) - self.size + 1)
        begin, rest, last = heads[:n], heads[1 : n + 1], words[self.size - 1 :]
        keys = np.zeros(len(words), "uint64")
        keys[:n] = np.where((begin > 0) & (rest > 0) & (last > 0), begin << np.uint64(self.word_bits) | last, 0)
        return keys

    def filters(self, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The counts of packed phrases, as one filter for each range of permuted keys."""
        keys, counts = np.unique(permute(keys[keys > 0], self.bits), return_counts=True)
        width = self.bits - self.range_bits
        ranges = keys >> np.uint64(width) if self.range_bits else np.zeros_like(keys)
        cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])).tolist() if len(keys) else []
        keys &= np.uint64((1 << width) - 1)
        for start, end in zip(cuts, [*cuts[1:], len(keys)]):
            yield int(ranges[start]), pack_filter(keys[start:end], counts[start:end], width)


_COUNTED = "shard long, lang string, range long, data binary, heads binary"
_MERGED = "shard long, lang string, keys binary, ids binary, found array<struct<id:long,head:long,word:long,n:long>>"


def _rows(shard: int, lang: str, layout: Layout, words: np.ndarray, heads: np.ndarray | None = None) -> pa.RecordBatch:
    """A shard's filters, and the shard itself for the next length; a single word is its own head."""
    keys = layout.keys(words, words if heads is None else heads)
    rows = [(shard, lang, part, data, None) for part, data in layout.filters(keys)]
    rows.append((shard, lang, None, _packed(words), None if heads is None else _packed(heads)))
    kinds = pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["shard", "lang", "range", "data", "heads"])


def _deal_words(range_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's words with their codes and counts, as one row for each range of the words' hashes."""
    for batch in batches:
        for shard, lang, words, counts in zip(*(batch[c] for c in ("shard", "lang", "words", "counts"))):
            ranges = np.fromiter(map(zlib.crc32, words.values.to_pylist()), "int64", len(words)) & ((1 << range_bits) - 1)
            order = np.argsort(ranges, kind="stable")
            found, cuts = np.unique(ranges[order], return_index=True)
            cuts = pa.array(np.append(cuts, len(order)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, values) for values in (words.values.take(pa.array(order)), pa.array(order + 2), counts.values.take(pa.array(order)))]
            same = [pa.repeat(value, len(found)) for value in (shard, lang)]
            yield pa.RecordBatch.from_arrays([*same, pa.array(found), *lists], ["shard", "lang", "range", "words", "at", "counts"])


def _number_words(range_bits: int, least: int, table: pa.Table) -> pa.Table:
    """Numbers the frequent words of one range and tells each shard which of its codes they are."""
    words, at, counts = (pa.concat_arrays([c.flatten() for c in table[name].chunks]) for name in ("words", "at", "counts"))
    coded = words.dictionary_encode()
    codes, at = coded.indices.to_numpy(), at.to_numpy()
    totals = np.zeros(len(coded.dictionary), "int64")
    np.add.at(totals, codes, counts.to_numpy())
    kept = np.flatnonzero(totals >= least)
    lang, place = table["lang"][0].as_py(), table["range"][0].as_py()
    ids = np.zeros(len(totals), "int64")
    ids[kept] = (np.arange(len(kept)) << range_bits | place) + 1
    entries = zip(coded.dictionary.take(pa.array(kept)).to_pylist(), totals[kept].tolist(), ids[kept].tolist())
    rows = [{"lang": lang, "found": [dict(zip(("word", "n", "id"), x)) for x in entries]}]
    ends = np.cumsum([len(x) for x in table["words"]])
    for shard, own, numbers in zip(table["shard"].to_pylist(), np.split(at, ends), np.split(ids[codes], ends)):
        if numbers.any():
            rows.append({"shard": shard, "lang": lang, "at": _packed(own[numbers > 0]), "ids": _packed(numbers[numbers > 0])})
    return pa.Table.from_pylist(rows, _NUMBERED_ARROW)


_DEALT = "shard long, lang string, range long, words array<binary>, at array<long>, counts array<long>"
_NUMBERED = "shard long, lang string, at binary, ids binary, found array<struct<word:binary,n:long,id:long>>"
_WORD = pa.struct([("word", pa.binary()), ("n", pa.int64()), ("id", pa.int64())])
_NUMBERED_ARROW = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("at", pa.binary()), ("ids", pa.binary()), ("found", pa.list_(_WORD))])


def _numberer(range_bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    def number(table: pa.Table) -> pa.Table:
        return _number_words(range_bits, least, table)

    return number


def _count_pairs(layout: Layout, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts pairs of frequent words in shards of codes; other words become 0."""
    for batch in batches:
        for row in batch.to_pylist():
            codes = _unpacked(row["codes"]).astype("int64")
            numbers = np.zeros(codes.max(initial=0) + 1, "uint64")
            at, ids = (np.concatenate([_unpacked(x) for x in row[c]]) for c in ("at", "ids"))
            numbers[at] = ids
            words = numbers[codes]
            yield _rows(row["shard"], row["lang"], layout, words)


def _count_longer(before: Layout, layout: Layout, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts phrases one word longer than those of ``before`` whose frequent keys are given."""
    for batch in batches:
        for row in batch.to_pylist():
            known, ids = (np.concatenate([_unpacked(x) for x in row[c]]) for c in ("keys", "ids"))
            order = np.argsort(known)
            known, ids = known[order], ids[order]
            words = _unpacked(row["data"])
            heads = _unpacked(row["heads"]) if row["heads"] else words
            keys = before.keys(words, heads)
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            heads = np.where(known[at] == keys, ids[at], 0)
            covered = np.convolve(heads > 0, np.ones(before.size, int))[: len(words)] > 0
            kept = covered | np.append(False, covered[:-1])  # and one 0 after each stretch
            yield _rows(row["shard"], row["lang"], layout, np.where(covered, words, 0)[kept], heads[kept])


def _merge(layout: Layout, least: int, table: pa.Table) -> pa.Table:
    """Adds up the filters of one range and tells each shard which of its phrases are frequent."""
    parts = [unpack_filter(data) for data in table["data"].to_pylist()]
    lang, place = table["lang"][0].as_py(), table["range"][0].as_py()
    keys, counts = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
    totals = np.add.reduceat(counts[order], starts)
    kept = totals >= least
    keys, totals = keys[order][starts][kept], totals[kept]
    whole = restore(keys | np.uint64(place << (layout.bits - layout.range_bits)), layout.bits)
    ids = np.arange(len(keys), dtype="uint64") << np.uint64(layout.range_bits) | np.uint64(place)
    ids += np.uint64(1)
    heads, words = whole >> np.uint64(layout.word_bits), whole & np.uint64((1 << layout.word_bits) - 1)
    names = "id", "head", "word", "n"
    rows = [{"lang": lang, "found": [dict(zip(names, x)) for x in zip(*(c.tolist() for c in (ids, heads, words, totals)))]}]
    for shard, (own, _) in zip(table["shard"].to_pylist(), parts):
        mine = np.isin(keys, own, assume_unique=True)
        if mine.any():
            rows.append({"shard": shard, "lang": lang, "keys": _packed(whole[mine]), "ids": _packed(ids[mine])})
    return pa.Table.from_pylist(rows, _MERGED_ARROW)


def _merger(layout: Layout, least: int) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        return _merge(layout, least, table)

    return merge


_ENTRY = pa.struct([(name, pa.int64()) for name in ("id", "head", "word", "n")])
_MERGED_ARROW = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("keys", pa.binary()), ("ids", pa.binary()), ("found", pa.list_(_ENTRY))])


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language, and each language's words in all.

    Returns (``lang``, ``phrase``, ``size``, ``n``) with exact counts, overlapping
    occurrences included, and (``lang``, ``n``). A null language is ``und``. Null and empty
    texts hold no words. Capitals A to Z count as small letters; a phrase does not go
    beyond ``.,;:!?`` or a line end.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    shards = saved(texts.mapInArrow(_shards, "shard long, lang string, codes binary, words array<binary>, counts array<long>"), "shards")
    totals = shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    all_words, listed = totals.agg(F.sum("n")).first()[0] or 0, shards.agg(F.sum(F.size("words"))).first()[0] or 0

    deal_bits = max(_LEAST_RANGE_BITS, (listed // _RANGE_WORDS).bit_length())
    dealt = shards.select("shard", "lang", "words", "counts").mapInArrow(partial(_deal_words, deal_bits), _DEALT)
    numbered = saved(dealt.groupBy("lang", "range").applyInArrow(_numberer(deal_bits, least), _NUMBERED), "words")
    words = numbered.where("shard is null").select("lang", F.explode("found").alias("f")).select("lang", "f.*")
    top = words.agg(F.max("id")).first()[0]
    if top is None:
        empty = words.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), "n")
        return empty, totals

    range_bits = (all_words // _RANGE_WORDS).bit_length()
    word_bits = top.bit_length()
    known = numbered.where("shard is not null").groupBy("shard").agg(F.collect_list("at").alias("at"), F.collect_list("ids").alias("ids"))
    stream = shards.select("shard", "lang", "codes").join(known, "shard")
    named = words.select("lang", "id", F.col("word").cast("string").alias("phrase"), "n")
    levels, before, single = [named.withColumn("size", F.lit(1))], None, named.select("lang", F.col("id").alias("word"), F.col("phrase").alias("last"))
    for size in range(2, longest + 1):
        bits = top.bit_length() + word_bits
        if bits > 64:
            raise ValueError(f"phrases of {size} words need {bits} bits; raise the least count")
        layout = Layout(size, bits, word_bits, min(range_bits, bits - 1))
        count = partial(_count_pairs, layout) if before is None else partial(_count_longer, before, layout)
        counted = saved(stream.mapInArrow(count, _COUNTED), "counted")
        merged = counted.where("range is not null").select("lang", "range", "shard", "data").groupBy("lang", "range").applyInArrow(_merger(layout, least), _MERGED)
        merged = saved(merged, "merged")
        found = merged.where("shard is null").select("lang", F.explode("found").alias("f")).select("lang", "f.*")
        top = found.agg(F.max("id")).first()[0]
        if top is None:
            break
        heads = levels[-1].select("lang", F.col("id").alias("head"), "phrase")
        phrase = F.concat("phrase", F.lit(" "), "last")
        level = found.join(heads, ["lang", "head"]).join(single, ["lang", "word"]).select("lang", "id", phrase.alias("phrase"), "n", F.lit(size).alias("size"))
        levels.append(saved(level, "phrases"))
        frequent = merged.where("shard is not null").groupBy("shard").agg(F.collect_list("keys").alias("keys"), F.collect_list("ids").alias("ids"))
        stream = counted.where("range is null").select("shard", "lang", "data", "heads").join(frequent, "shard")
        before = layout
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases.select("lang", "phrase", "size", "n"), totals


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """For each language the ``top`` phrases that occur together most beyond chance.

    A phrase of two words or more is cut in two where its parts explain it best: the score
    is the least, over all cuts, of ``1000 * a * n / (l * r)`` rounded down, for ``a``
    occurrences of the phrase, ``l`` and ``r`` of its parts and ``n`` words in all; among
    equal scores the first cut counts. A phrase is left out if a longer one that holds it is
    as frequent. Equal scores are ranked by frequency and then by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(docs, lang_col, text_col, least)
    phrases = saved(phrases, "phrases")
    spread = phrases.where("size > 1").withColumnRenamed("n", "a")
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    covered = spread.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").distinct()
    cuts = spread.join(covered, ["lang", "phrase", "a"], "left_anti").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    scored = scored.withColumn("score", F.expr(f"(1000 * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*")

    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    few = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
