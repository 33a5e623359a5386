"""SentencePiece ids of whole texts by vectorised merge rounds, and texts from ids.

The result is that of the library for a model of merged pieces with byte fallback and no
rewriting of characters. A text is cut where no piece spans the two characters, which
happens before every blank, so words are encoded apart. New words are encoded together:
their characters lie in one flat array, each round finds the best pair of every word and
merges its occurrences from left to right, and words without a pair leave the array. Each
Python worker keeps the ids of words it has met.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import prepare

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
KEPT_WORDS = 400_000
PORTION_BYTES = 4_000_000

_WORD = re.compile(" +[^ ]*")
_NONE = np.iinfo("int64").max
_CODES = 0x110000


def _equal_runs(flags: np.ndarray) -> np.ndarray:
    """For each set flag, how many set flags lie directly before it."""
    at = np.arange(len(flags))
    return at - np.maximum.accumulate(np.where(flags, -1, at)) - 1


class Table:
    """Rows of integers found by their keys, many at once."""

    def __init__(self, keys: list[int], rows: list[tuple[int, ...]], missing: tuple[int, ...]):
        self.bits = max(4, (8 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1)
        self.columns = [np.full(1 << self.bits, m) for m in missing]
        rest, values, slots = np.array(keys, "int64"), np.array(rows, "int64").reshape(len(keys), -1), self._slots(np.array(keys, "int64"))
        while len(rest):
            free = np.flatnonzero(self.keys[slots] < 0)
            won = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[won]] = rest[won]
            for column, found in zip(self.columns, values[won].T):
                column[slots[won]] = found
            rest, values, slots = (np.delete(x, won, 0) for x in (rest, values, slots))
            slots = (slots + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view("int64")

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The columns' values for each key."""
        slots = self._slots(keys)
        found = self.keys[slots]
        again = np.flatnonzero((found != keys) & (found >= 0))
        while len(again):
            slots[again] = (slots[again] + 1) % len(self.keys)
            found = self.keys[slots[again]]
            again = again[(found != keys[again]) & (found >= 0)]
        return [column[slots] for column in self.columns]


class Pieces:
    """A model's pieces and the order in which pairs of them merge."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        n = library.get_piece_size()
        kept = [i for i in range(n) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in kept}
        self.bytes = {int(library.id_to_piece(i)[3:5], 16): i for i in range(n) if library.is_byte(i)}
        if len(self.bytes) < 256 or any(library.is_unused(i) for i in kept):
            raise ValueError("the model needs a piece for every byte, and none that are unused")
        self.ends = library.bos_id(), library.eos_id()
        self.single = np.arange(n, n + _CODES)  # characters that are no piece have symbols of their own
        self.size = n
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = i

        symbol = lambda part: self.ids.get(part) if len(part) > 1 else int(self.single[ord(part)])
        ranks = {s: r for r, s in enumerate(sorted({library.get_score(i) for i in kept}, reverse=True))}
        pairs, spanned = {}, set()
        self.early = np.zeros(n, bool)  # pieces that are part of one that merges no later
        for piece, i in self.ids.items():
            rank = ranks[library.get_score(i)]
            spanned.update(ord(a) * _CODES + ord(b) for a, b in zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * (n + _CODES) + right] = (rank, i)
                    for part in (left, right):
                        if part < n and rank <= ranks[library.get_score(part)]:
                            self.early[part] = True
        self.spanned = Table(sorted(spanned), [(1,)] * len(spanned), (0,))
        self.pairs = Table(list(pairs), list(pairs.values()), (_NONE, 0))
        self.texts = [self._text(i) for i in range(n)]

    def _text(self, i: int) -> bytes:
        if self.library.is_control(i):
            return b""
        if self.library.is_byte(i):
            return bytes([int(self.library.id_to_piece(i)[3:5], 16)])
        return self.library.decode([i]).encode() if self.library.is_unknown(i) else self.library.id_to_piece(i).replace(BLANK, " ").encode()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, the best being 0, and the piece that it makes."""
        return self.pairs.find(left * (self.size + _CODES) + right)

    def _merge(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges until no word has a pair left; ``words`` numbers each symbol's word in rising order."""
        done = []
        ranks, made = self._pairs(symbols, np.append(symbols[1:], 0))
        ranks[np.append(words[1:] != words[:-1], True)] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(words))))
            more = best < _NONE
            done.append((symbols[~more], words[~more]))
            symbols, words, ranks, made, best = (x[more] for x in (symbols, words, ranks, made, best))
            hits = ranks == best
            hits &= _equal_runs(hits) % 2 == 0  # of overlapping pairs the leftmost merges
            at = np.flatnonzero(hits)
            # A merge can make a still better pair with a neighbour, which then comes before the later merges.
            risky = at[self.early[made[at]]]
            if len(risky):
                before, after = np.maximum(risky - 1, 0), np.minimum(risky + 2, len(symbols) - 1)
                left = np.where((risky > 1) & hits[risky - 2], made[risky - 2], symbols[before])
                better = (self._pairs(left, made[risky])[0] <= best[risky]) & (words[before] == words[risky]) & (risky > 0)
                better |= (self._pairs(made[risky], symbols[after])[0] <= best[risky]) & (words[after] == words[risky]) & (risky + 2 < len(symbols))
                stops = np.zeros(len(symbols), "int64")
                stops[risky[better]] = 1
                earlier = (np.cumsum(stops) - stops)[at]
                fresh = np.append(True, words[at][1:] != words[at][:-1])
                at = at[earlier == np.maximum.accumulate(np.where(fresh, earlier, 0))]
            symbols[at] = made[at]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            at = at - np.arange(len(at))
            symbols, words, ranks, made = (x[kept] for x in (symbols, words, ranks, made))
            changed = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed], made[changed] = self._pairs(symbols[changed], symbols[after])
            ranks[changed[(words[after] != words[changed]) | (after == changed)]] = _NONE
        symbols, words = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(words, kind="stable")
        return symbols[order], words[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers; words are not empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype("int64")
        codes[codes == ord(" ")] = ord(BLANK)
        sizes = np.fromiter(map(len, words), "int64", len(words))
        owners = np.repeat(np.arange(len(words)), sizes)
        keys = codes[:-1] * _CODES + codes[1:]
        near = self.spanned.find(keys)[0]
        parts = np.cumsum(np.append(True, (near == 0) | (owners[1:] != owners[:-1])))
        owner_of = owners[np.append(True, parts[1:] != parts[:-1])]
        symbols, parts = self._merge(self.single[codes], parts)
        owners = owner_of[parts - 1]
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            spelled = [[self.bytes[b] for b in chr(s - self.size).encode()] for s in symbols[strange].tolist()]
            counts = np.ones(len(symbols), "int64")
            counts[strange] = [len(s) for s in spelled]
            owners, symbols, is_strange = (np.repeat(x, counts) for x in (owners, symbols, symbols >= self.size))
            symbols[is_strange] = [i for s in spelled for i in s]
        data = symbols.astype("<u4").tobytes()
        ends = np.searchsorted(owners, np.arange(len(words) + 1)) * 4
        return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids, as the library gives it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        try:
            text = b"".join(map(self.texts.__getitem__, numbers)).decode()
        except UnicodeDecodeError:
            return self.library.decode(numbers)
        first = next((i for i in numbers if not self.library.is_control(i)), None)
        return text[1:] if first is not None and self.library.id_to_piece(first).startswith(BLANK) else text


class Encoder:
    """Encodes texts with the ids of known words kept."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}
        self.start, self.end = (i.to_bytes(4, "little") for i in pieces.ends)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text between the begin and end ids; a null text is an empty one."""
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        split = [_WORD.findall(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
        fresh = list(set().union(*split) - self.known.keys())
        if fresh:
            self.known.update(zip(fresh, self.pieces.encode_words(fresh)))
        for words in split:
            yield b"".join([self.start, *map(self.known.__getitem__, words), self.end])


_WORKER: dict[int, Encoder] = {}


def encoder(model: Broadcast) -> Encoder:
    """The worker's encoder for a broadcast model, kept between tasks."""
    key = hash(model.value)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Encoder(Pieces(model.value))
    return _WORKER[key]


def piece_model(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The model file at ``path`` for the tasks; about 0.5 MB. By default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold few megabytes each, or one longer value."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_path: str | None = None, decoded: bool = False) -> DataFrame:
    """``id_col`` and ``ids`` of every text, as little-endian unsigned 32-bit integers.

    With ``decoded`` a column of that name holds the text that the ids give back. Every
    row gives a row, also those with null or repeated ids. Null and empty texts have only
    the begin and end ids. Other columns are left out.
    """
    model = piece_model(prepare(docs.sparkSession), model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(model)
        for batch in batches:
            for part in _portions(batch, "text"):
                ids = list(words.encode(part["text"].to_pylist()))
                columns = {"id": part["id"], "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["decoded"] = pa.array(map(words.pieces.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary" + ", decoded string" * decoded
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(model: Broadcast) -> Callable[[Column], Column]:
    """A column function from ``ids`` to text; null ids give null."""

    def decode(ids: pd.Series) -> pd.Series:
        give = encoder(model).pieces.decode
        return ids.map(give, na_action="ignore")

    return F.pandas_udf(decode, "string")


def pieces_query(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    found = encode_texts(spark.read.parquet(f"{root}/documents.parquet"), decoded=True)
    n_tokens = F.octet_length("ids").cast("long") / 4
    return found.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
