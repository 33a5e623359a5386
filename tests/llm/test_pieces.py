"""Piece ids against the library that defines them."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import pieces


@pytest.fixture(scope="module")
def words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), "rb") as file:
        return pieces.Encoder(pieces.Pieces(file.read()))


def expected(words, text):
    return words.pieces.library.encode(text or "", add_bos=True, add_eos=True)


def check(words, texts):
    for text, ids in zip(texts, words.encode(texts)):
        want = expected(words, text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert words.pieces.decode(ids) == words.pieces.library.decode(want), text


def test_odd_texts(words):
    check(words, [None, "", " ", "  ", "a ", " a", "a  b   c", "\n\n x\t", "▁a ▁", "<s></s><0x0A><unk>", "x\0y", "日本語 \U0001f600\U0001f468‍", "﻿é́", "aaaaaaaaaaaaa", "1" * 50, "the" * 40])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n▁thenaios.,0123"))), min_size=1, max_size=5))
def test_any_text(words, texts):
    check(words, texts)


def test_random_words_without_blanks_and_very_long_ones(words):
    rng = random.Random(3)
    common = [p.strip(pieces.BLANK) for p in list(words.pieces.ids)[:3000]]
    texts = ["".join(rng.choices(common, k=rng.randrange(1, 12))) for _ in range(3000)]
    check(words, [*texts, "".join(texts), " ".join(texts) * 3, "ab" * 40_000])


@given(st.lists(st.integers(0, 31_999), max_size=12))
@settings(max_examples=300, deadline=None)
def test_any_ids_decode_as_in_the_library(words, ids):
    assert words.pieces.decode(np.array(ids, "<u4").tobytes()) == words.pieces.library.decode(ids)


def test_table_with_null_and_repeated_rows_and_clashing_names(spark, words):
    rows = [(1, "Hello there", "x", b"y"), (1, "Hello there", None, None), (None, None, "x", None), (3, "", "", b"")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, ids binary")
    got = pieces.encode_texts(docs, decoded=True).collect()
    want = [np.array(expected(words, r[1]), "<u4").tobytes() for r in rows]
    assert sorted((r.doc_id or 0, bytes(r.ids), r.decoded) for r in got) == sorted((r[0] or 0, ids, r[1] or "") for r, ids in zip(rows, want))
    again = pieces.encode_texts(docs).select(pieces.decode_ids(pieces.piece_model(spark))("ids").alias("text"))
    assert sorted(r.text for r in again.collect()) == ["", "", "Hello there", "Hello there"]
    assert pieces.encode_texts(docs.limit(0)).count() == 0


def test_documents_table(spark, words, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.doc_id: r for r in pieces.pieces_query(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    assert len(docs) == len(got)
    for doc in docs:
        ids = expected(words, doc.text)
        text = words.pieces.library.decode(ids)
        want = (doc.doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
        assert tuple(got[doc.doc_id]) == want
