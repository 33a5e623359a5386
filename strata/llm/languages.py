"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent one- to three-letter n-grams in order. The distance of a
text to a language is the sum, over the text's own most frequent n-grams, of how far each
is out of place in the language's profile. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import prepare

PROFILE_GRAMS = 400
SAMPLE_DOCS = 4_000
UNKNOWN = "und"

_BITS = np.uint64(21)
_LETTER: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _LETTER:
        _LETTER.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _LETTER[0]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text with their counts; anything but letters is one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(letter_table()[codes], codes, 32)
    codes = np.concatenate([[32], codes, [32]]).astype("uint64")
    blank = codes == 32
    codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes != 32], pairs, triples]), return_counts=True) if len(codes) > 1 else (codes[:0], codes[:0])


def _top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return grams[np.argsort(-counts.astype("int64"), kind="stable")[:PROFILE_GRAMS]]


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The most frequent n-grams of each language, in order.

    About ``SAMPLE_DOCS`` documents of each language are counted, drawn by a hash of the
    text. Rows without language or text are left out.
    """
    prepare(docs.sparkSession)
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count()
    drawn = known.join(sizes, "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(SAMPLE_DOCS << 30)) / F.col("count"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                grams, counts = gram_counts(text)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype("int64")), pa.array(counts.astype("int64"))], ["lang", "gram", "n"])

    counted = drawn.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= PROFILE_GRAMS).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text.

    The score is how much nearer the best profile is than the next, from 0 to 1. Null texts,
    texts without letters and all texts if there are no profiles are ``und`` with score 0.
    """
    prepare(docs.sparkSession)
    names = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], "uint64"))
    places = np.full((len(names), len(grams)), PROFILE_GRAMS)
    for row, name in enumerate(names):
        places[row, np.searchsorted(grams, np.array(profiles[name], "uint64"))] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = _top(*gram_counts(text)) if text and names else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        known = grams[at] == own
        off = np.abs(places[:, at[known]] - np.flatnonzero(known))
        far = (np.where(places[:, at[known]] == PROFILE_GRAMS, PROFILE_GRAMS, off).sum(axis=1) + PROFILE_GRAMS * (~known).sum()) / (PROFILE_GRAMS * len(own))
        best = int(far.argmin())
        others = np.delete(far, best)
        return names[best], float(1 - far[best] / others.min()) if len(others) and others.min() > 0 else float(1 - far[best])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(t) for t in batch["text"].to_pylist()]
            columns = [batch["id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double").withColumnRenamed("id", id_col)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for rows that a model of ``folds`` parts isn't fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, from profiles of three quarters of the documents."""
    out = held_out(F.col("doc_id"), 4, 2)
    found = predict_language(docs, language_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def languages_query(spark, root: str) -> DataFrame:
    return document_languages(spark.read.parquet(f"{root}/documents.parquet"))
