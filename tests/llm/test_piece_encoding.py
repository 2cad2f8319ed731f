"""Chunk-wise encoding against the library's own encoding of whole texts."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from capstan.llm.piece_encoding import MODEL_NAME, PieceTable, default_model_file, encode_texts

ODD = ["", " ", "  ", "a", " a", "a ", "a  b   c\n\n d", "▁x ▁ y", "<s> </s> <unk> <0x41>",
       "tab\tand\r\nline", "\x00 nul", "emoji 😀😀 ümläut ﬁ Ａ", "⁇ ▁▁", "é" * 3000,
       " " * 70 + "x" + " " * 33, "0123 456", "� bad ﻿ mark", "a　b\xa0c​d"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_file())


@pytest.fixture(scope="module")
def table():
    with open(default_model_file(), "rb") as file:
        return PieceTable(file.read(), max_chunks=50)


def _same(library, table, text):
    ids = library.encode(text, add_bos=True, add_eos=True)
    packed, decoded = table.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert decoded == library.decode(ids)


def test_odd_texts(library, table):
    draw = random.Random(4)
    for text in ODD + ["".join(draw.choice(ODD) for _ in range(8)) for _ in range(100)]:
        _same(library, table, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("  ▁\n\tabethé"), st.characters(
    exclude_categories=["Cs"])), max_size=60))
def test_any_text(library, table, text):
    _same(library, table, text)


def test_rows_keep_their_columns(spark, library):
    rows = [(i, t, 1.5, "own") for i, t in enumerate([*ODD, None, "long " * 50_000])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids double, lang string")
    found = encode_texts(frame, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME))
    assert found.columns == ["doc_id", "lang", "n_tokens", "ids", "decoded"]
    for row in found.collect():
        ids = library.encode(rows[row.doc_id][1] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids) and row.lang == "own"
    assert encode_texts(frame.filter("false"), default_model_file()).count() == 0
