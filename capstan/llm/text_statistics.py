"""Counts that describe texts, worked out for whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from capstan.llm.words import WHITE_SPACE, mix, slices, split_words, text_bytes

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_digits", "n_marks", "n_beyond_ascii", "n_distinct_words"]


def _flags(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


IS_WHITE, IS_SYMBOL, IS_MARK = _flags(WHITE_SPACE), _flags(SYMBOLS), _flags(b".,;:!?\"'()-")


def repeated_window_words(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many words lie in a window of five words that occurs twice in it.

    ``text`` is the place of each word's text.
    """
    count = len(hashes) - WINDOW + 1
    if count < 2:
        return np.zeros(texts, np.int64)
    code = mix(text[:count].astype(np.uint64))
    for k in range(WINDOW):
        code = mix(code * np.uint64(31) + hashes[k:k + count])
    starts = np.flatnonzero(text[:count] == text[WINDOW - 1:])
    order = np.argsort(code[starts])
    same = np.diff(code[starts][order]) == 0
    again = starts[order[np.r_[False, same][:len(order)] | np.r_[same, False][:len(order)]]]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + WINDOW, -1)
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=texts)


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for every text; a null text has none of anything.

    ``word_chars`` are characters in words, ``n_symbols`` those of SYMBOLS, ``n_dup_lines``
    lines with a word that equal an earlier line of their text, ``n_repeat_words`` words in
    five-word windows found at least twice in it.
    """
    data, rows = text_bytes(column)
    words = split_words(column, lower=False)
    texts = len(column)

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int32 if len(flags) < 1 << 31 else np.int64)
        np.cumsum(flags, out=total[1:])
        return (total[rows[1:]] - total[rows[:-1]]).astype(np.int64)

    text = np.repeat(np.arange(texts), np.diff(words.first))
    codes = mix(text.astype(np.uint64)) + words.hashes
    order = np.argsort(codes)
    new = np.r_[True, np.diff(codes[order]) != 0][:len(order)]
    lines = [[x for x in (t or "").split("\n") if x.strip(" \t\v\f\r")]
             for t in column.to_pylist()]
    n_lines = np.array([len(x) for x in lines], np.int64)
    return dict(zip(COUNTS, [
        np.diff(words.first), per_text(((data & 0xC0) != 0x80) & ~IS_WHITE[data]),
        per_text(IS_SYMBOL[data]), n_lines - np.array([len(set(x)) for x in lines], np.int64),
        repeated_window_words(words.hashes, text, texts), n_lines,
        per_text((data >= 65) & (data <= 90)), per_text((data >= 48) & (data <= 57)),
        per_text(IS_MARK[data]), per_text(data >= 0xC0),
        np.bincount(text[order][new], minlength=texts)], strict=True))


def with_text_counts(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the counts named in COUNTS (long)."""
    kept = [c for c in texts.columns if c != "text" and c not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_bytes=2 << 20):
                counts = text_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), *map(pa.array, counts.values())],
                    [*kept, *counts])

    rows = texts.select(*kept, "text")
    schema = rows.drop("text").schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(count, schema)
