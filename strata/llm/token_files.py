"""Token files with directly addressable codes.

An id is split into bytes, lowest first, and leading zero bytes are dropped. Level 0 holds
the first byte of every id, level 1 the second byte of those ids that have one, and so on.
A bitmap for each level marks the ids that go on, and a rank directory counts the marks
before every 512th place, so any single token is read with a few look-ups and no decoding.

A file is: ``DAC1``; as little-endian 64-bit integers its range, its part, the documents,
tokens and levels; the document ids and where each starts; then for each level its length,
bytes, bitmap and directory. Files in order of (range, part) hold the documents in
ascending order of id. Bytes after the last level are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import prepare, saved, scratch_path
from .ordering import range_of, range_starts
from .tokens import vocabulary, word_ids

MAGIC = b"DAC1"
FILE_TOKENS = 4_000_000
END_ID = 2
_BLOCK = 512


def encode_file(place: tuple[int, int], docs: list[int], ids: list[bytes]) -> bytes:
    """One file of documents whose ids are given as little-endian unsigned 32-bit integers."""
    rest = np.frombuffer(b"".join(ids), "<u4")
    starts = np.cumsum([0] + [len(i) // 4 for i in ids])
    levels = []
    while len(rest) or not levels:
        more = rest > 255
        marks = np.add.reduceat(more, np.arange(0, len(more), _BLOCK)) if len(more) else np.zeros(0, int)
        ranks = np.cumsum(marks) - marks
        levels += [np.array([len(rest)], "<i8").tobytes(), rest.astype("u1").tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.astype("<u4").tobytes()]
        rest = rest[more] >> 8
    head = np.array([*place, len(docs), starts[-1], len(levels) // 4], "<i8")
    return b"".join([MAGIC, head.tobytes(), np.array(docs, "<i8").tobytes(), starts.astype("<i8").tobytes(), *levels])


class TokenFile:
    """A token file in memory, or mapped into it."""

    def __init__(self, data: bytes):
        if bytes(data[:4]) != MAGIC:
            raise ValueError("not a token file")
        self.at, self.data = 4, data
        *place, docs, self.tokens, levels = self._take("<i8", 5).tolist()
        self.place = tuple(place)
        self.docs, self.starts = self._take("<i8", docs), self._take("<i8", docs + 1)
        self.levels = []
        for _ in range(levels):
            n = int(self._take("<i8", 1)[0])
            self.levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u4", -(-n // _BLOCK))))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def token(self, i: int) -> int:
        """The ``i``-th id of the file."""
        value = 0
        for level, (codes, more, ranks) in enumerate(self.levels):
            value |= int(codes[i]) << 8 * level
            if not more[i // 8] >> i % 8 & 1:
                break
            start = i // _BLOCK * _BLOCK
            bits = np.unpackbits(more[start // 8 : i // 8 + 1], bitorder="little")[: i - start]
            i = int(ranks[i // _BLOCK]) + int(bits.sum())
        return value

    def all_tokens(self) -> np.ndarray:
        """Every id of the file."""
        values = np.zeros(self.tokens, "<u4")
        where = np.arange(self.tokens)
        for level, (codes, more, _) in enumerate(self.levels):
            values[where] |= codes.astype("u4") << np.uint32(8 * level)
            where = where[np.unpackbits(more, count=len(codes), bitorder="little").astype(bool)]
        return values


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None) -> None:
    """Writes the ids of every text, each with an end id, under a new folder ``path``.

    A null text is only the end id. Documents are sorted within key ranges, and a task
    holds one file of about ``FILE_TOKENS`` ids at a time.
    """
    spark = prepare(docs.sparkSession)
    source = vocabulary(spark, vocabulary_path)
    starts = range_starts(docs, id_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("range", range_of(F.col("id"), starts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, last, ids, texts, held = word_ids(source), 0, None, [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([encode_file((last, part), ids, texts)], pa.binary())], ["file"])

        for batch in batches:
            for doc, text, place in zip(*(batch[c].to_pylist() for c in ("id", "text", "range"))):
                if ids and (place != last or held >= 4 * FILE_TOKENS):
                    yield file()
                    part, ids, texts, held = part + 1, [], [], 0
                last = place
                ids.append(doc)
                texts.append(words.of_text(text) + END_ID.to_bytes(4, "little"))
                held += len(texts[-1])
        if ids:
            yield file()

    files = rows.repartitionById(max(1, len(starts)), F.col("range")).sortWithinPartitions("range", "id").mapInArrow(encode, "file binary")
    # A text row is written as its bytes and a line end, so one row to a file gives binary files on any file system.
    files.select(F.col("file").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files under ``path``: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    prepare(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer())
                data, at = memoryview(file.all_tokens().tobytes()), file.starts
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1], at[1:])]
                places = [np.full(len(sums), p) for p in file.place]
                columns = [*places, np.full(len(sums), file.tokens), file.docs, at[:-1], np.diff(at), np.array(sums, "int64")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["range", "part", "tokens", "doc_id", "local", "n_tokens", "ids_crc32"])

    found = spark.read.format("binaryFile").load(path).select("content")
    found = saved(found.mapInArrow(read, "range long, part long, tokens long, doc_id long, local long, n_tokens long, ids_crc32 long"), "token-files")
    files = found.groupBy("range", "part").agg(F.first("tokens").alias("tokens"))
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("range", "part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    joined = found.join(bases, ["range", "part"])
    return joined.select("doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents as written to token files and read back."""
    path = scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_token_files(spark, path)
