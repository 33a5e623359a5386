"""Toxicity of texts whose insults may be disguised, by a noisy-channel model.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are taken as plain words that went
through a channel which swaps letters for look-alikes, puts marks between letters and
repeats letters. A lattice of what each character may stand for is decoded with Viterbi's
algorithm under a character model of the whole corpus. The restored text is scored by word
stems that labelled toxic documents have and others lack.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import prepare, saved
from .languages import held_out, letter_table

LABELLED_ROWS = 8_000
STEM_LETTERS = (4, 5, 6, 8)
LEAST_SHARE = 0.01
LEAST_PRECISION = 0.95

_ALPHABET = 592  # Latin letters and their accented forms; other characters count as a word end
_END = 32
# What a character may stand for besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SWAP, _REPEAT, _KEEP = -1.0, -0.5, -6.0  # log-probabilities of the channel

_WORD = re.compile(r"[^\W\d_]+")
_APART = re.compile(r"(?<!\w)[^\W_](?:[ .\-_*][^\W_]){3,}(?!\w)")  # letters set apart
_LOOKALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_KEPT_WORDS = 200_000
_KEPT_WHOLE = 20_000
_COUNTED_STEMS = 50_000
_NONE: frozenset[str] = frozenset()
_SEPARATORS = " .-_*"


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of each letter after each letter, counted over all texts."""
    prepare(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_ALPHABET * _ALPHABET, "int64")
        letter = np.append(letter_table()[:_ALPHABET], False)
        for batch in batches:
            text = "\n".join(t for t in batch["text"].to_pylist() if t).lower()
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
            codes = np.where(letter[np.minimum(codes, _ALPHABET)], codes, _END).astype("int64")
            total += np.bincount(codes[:-1] * _ALPHABET + codes[1:], minlength=len(total)) if len(codes) else 0
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = np.full(_ALPHABET * _ALPHABET, 0.01)
    for pair, n in counted.collect():  # at most one row for each pair of letters
        table[pair] += n
    table = table.reshape(_ALPHABET, _ALPHABET)
    table[_END, _END] = 0.01
    return np.log(table / table.sum(axis=1, keepdims=True)).astype("float32")


def restore(noisy: str, model: np.ndarray) -> str:
    """The likeliest plain letters behind a disguised text (lower case), with a blank for each separator.

    A separator may stand inside a word or between two, which the letters alone can't tell.
    """
    done: list[str] = []
    best: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}  # by last letter; texts as (text before, character)
    for char in noisy:
        options = [(char, 0.0 if char.isalpha() else _KEEP)] + [(c, _SWAP) for c in LOOKALIKES.get(char, "")]
        step: dict[str, tuple[float, tuple | None]] = {}

        def reach(last: str, score: float, text: tuple | None) -> None:
            if last not in step or step[last][0] < score:
                step[last] = (score, text)

        for last, (score, text) in best.items():
            before = ord(last) if ord(last) < _ALPHABET and last.isalpha() else _END
            if char in _SEPARATORS:
                reach(last, score + _REPEAT, (text, " "))
                continue
            if char == last:
                reach(last, score + _REPEAT, text)
            for plain, cost in options:
                code = ord(plain) if ord(plain) < _ALPHABET and plain.isalpha() else _END
                reach(plain, score + cost + float(model[before, code]), (text, plain))
        best = step
        if len(best) == 1:  # all likely texts agree up to here
            [(last, (score, text))] = best.items()
            done += _characters(text)
            best = {last: (score, None)}
    ends = [(score + float(model[ord(c) if c.isalpha() and ord(c) < _ALPHABET else _END, _END]), c) for c, (score, _) in best.items()]
    return "".join(done + _characters(best[max(ends)[1]][1]))


def _characters(text: tuple | None) -> list[str]:
    found = []
    while text is not None:
        text, char = text
        found.append(char)
    return found[::-1]


def _stems(word: str) -> set[str]:
    return {word + "$"} | {word[:n] for n in STEM_LETTERS if len(word) >= n}


def _inner_stems(restored: str) -> set[str]:
    """Stems of the words that may start after each blank of a restored text."""
    parts, at, found = restored.split(" "), 0, set()
    joined, longest = "".join(parts), max(STEM_LETTERS)
    for part in parts[:-1]:
        at += len(part)
        word = _WORD.match(joined[at : at + longest + 1])
        if word:
            found |= _stems(word[0]) if len(word[0]) <= longest else {word[0][:n] for n in STEM_LETTERS}
    return found


class Stems(dict):
    """The stems of words by word as written, disguised words restored; only those in ``known`` if given."""

    def __init__(self, model: np.ndarray, known: frozenset[str] | None = None):
        super().__init__()
        self.model, self.known = model, known
        self.room = _KEPT_WORDS if known is not None else _KEPT_WHOLE  # a word's stems take more than those known

    def _find(self, token: str) -> frozenset[str]:
        words = _WORD.findall(token)
        inner: set[str] = set()
        if _TRIPLE.search(token) or (words and _LOOKALIKE.search(token)) or " " in token:
            restored = restore(token, self.model)
            words += _WORD.findall(restored.replace(" ", ""))
            inner = _inner_stems(restored) if self.known else inner  # too many chance stems to learn from
        stems = inner.union(*map(_stems, words))
        return frozenset(stems if self.known is None else stems & self.known)

    def __missing__(self, token: str) -> frozenset[str]:
        found = self._find(token)
        if len(self) < self.room:
            self[token] = found or _NONE
        return found

    def of_text(self, text: str | None) -> frozenset[str]:
        text = (text or "").lower()
        apart = [self._find(m[0]) for m in _APART.finditer(text)]
        return _NONE.union(*set(map(self.__getitem__, text.split())), *apart)


def _count_stems(model: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have each stem, and how many toxic ones; a stem may come again in a later batch."""
    reader, all_docs, toxic = Stems(model), Counter(), Counter()

    def counted() -> pa.RecordBatch:
        columns = [pa.array(list(all_docs), pa.string()), pa.array(list(all_docs.values()), pa.int64()), pa.array([toxic[s] for s in all_docs], pa.int64())]
        all_docs.clear(), toxic.clear()
        return pa.RecordBatch.from_arrays(columns, ["stem", "n", "bad"])

    for batch in batches:
        for text, bad in zip(batch["text"], batch["toxic"].to_pylist()):
            stems = reader.of_text(text.as_py()) | {""}
            all_docs.update(stems)
            if bad:
                toxic.update(stems)
            if len(all_docs) >= _COUNTED_STEMS:
                yield counted()
    yield counted()


def toxic_stems(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[dict[str, float], float]:
    """Stems with the share of toxic documents among those that have them, and the chance without any.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; about
    ``LABELLED_ROWS`` labelled documents are read, drawn by a hash of the id. A stem counts
    if at least one toxic document in a hundred has it, and too many for chance. Equal
    texts count once.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic")
    n = known.count()
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int((1 << 30) * min(1.0, LABELLED_ROWS / max(n, 1)))))

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")  # LABELLED_ROWS short rows
    rows = rows.dropDuplicates()
    counted = saved(rows.mapInArrow(partial(_count_stems, model), "stem string, n long, bad long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), "stems")
    total = counted.where("stem = ''").first()
    if total is None or not total["bad"]:
        return {}, 0.0
    rate = min(0.9, total["bad"] / total["n"])
    chance = math.log(counted.count()) / -math.log(rate) + 1  # fewer could all be toxic by luck for one stem in the list
    least = max(chance, LEAST_SHARE * total["bad"])
    kept = counted.where((F.col("stem") != "") & (F.col("bad") >= least) & (F.col("bad") >= LEAST_PRECISION * F.col("n"))).collect()
    return {r["stem"]: (r["bad"] + 0.5) / (r["n"] + 1.0) for r in kept}, 0.1 * total["bad"] / total["n"]


def score_toxicity(docs: DataFrame, stems: dict[str, float], base: float, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every whole text.

    The score joins the evidence of the stems found; a text with none, an empty one or a
    null has the base score.
    """
    prepare(docs.sparkSession)
    known = frozenset(stems)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Stems(model, known)
        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                found = reader.of_text(text)
                odds = max((stems[s] for s in found), default=base)
                scores.append(odds + (1 - odds) * (1 - math.exp(-0.1 * len(found))))
            predicted = [int(s >= 0.5) for s in scores]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores, pa.float64()), pa.array(predicted, pa.int32())], ["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double, predicted int").withColumnRenamed("id", id_col)


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    out = held_out(F.col("doc_id"), 5, 0)
    model = character_model(docs)
    stems, base = toxic_stems(docs, labels.where(~out), model)
    return score_toxicity(docs, stems, base, model).select("doc_id", out.alias("held_out"), "score", "predicted")


def toxicity_query(spark, root: str) -> DataFrame:
    return document_toxicity(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
