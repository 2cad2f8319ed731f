"""Token counts by pre-tokens against the library's own encoding of whole texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capstan.llm.token_counts import (TokenCounter, count_tokens, default_tokenizer_file,
                                      encoded_length, load_tokenizer, whole_tokens)

PARTS = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "\t", "\xa0", "　", "a", "B",
         "é", "中", "1", "٣", "²", "!", "_", "<|endoftext|>", "<|", "́", "😀", "\x85", "\x00",
         "'S", "՘", "\U0010ffff", "word", "Ġ"]


@pytest.fixture(scope="module")
def definition():
    with open(default_tokenizer_file(), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(definition):
    return load_tokenizer(definition)


@pytest.fixture(scope="module")
def counter(definition, library):
    return TokenCounter(definition, whole_tokens(library), max_merged=50)


def _same(library, counter, texts):
    expected = [encoded_length(library, t or "") for t in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == expected


def test_random_texts(library, counter):
    draw = random.Random(11)
    for _ in range(20):
        _same(library, counter, ["".join(draw.choices(PARTS, k=draw.randint(0, 25)))
                                 for _ in range(200)] + [None, ""])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from("  '\nstredlm1!"), st.characters(
    exclude_categories=["Cs"])), max_size=40), max_size=4))
def test_any_text(library, counter, texts):
    _same(library, counter, texts)


def test_rows_keep_their_columns(spark, library):
    rows = [(i, t, 1.5, "own") for i, t in enumerate(
        ["two words", "two words", None, "", "'s", "long text " * 50_000, "x" * 100_000])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens double, lang string")
    found = count_tokens(frame, default_tokenizer_file())
    assert found.columns == ["doc_id", "lang", "n_bytes", "n_tokens"]
    for row in found.collect():
        text = rows[row.doc_id][1] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text), encoded_length(library, text))
    assert count_tokens(frame.filter("false"), default_tokenizer_file()).count() == 0


def test_other_kinds_of_tokenizers_are_refused(definition):
    with pytest.raises(ValueError):
        load_tokenizer(definition.replace('"add_prefix_space": false', '"add_prefix_space": true', 1)
                       .replace('"add_prefix_space":false', '"add_prefix_space":true', 1))
