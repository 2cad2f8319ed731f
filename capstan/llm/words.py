"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters. Words are told
apart by a 64-bit hash, so a batch of texts becomes a few numpy arrays and no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
SEGMENT_BYTES = 1 << 20


class Words(NamedTuple):
    """The words of a column, in order. ``first`` has one more entry than the column has
    rows: row i owns the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[rows[0]:rows[-1]], rows - rows[0]


@cache
def _byte_values(lower: bool) -> np.ndarray:
    """A random odd number for each byte, 0 for white space; A-Z as a-z if ``lower``."""
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * 2 + 1
    if lower:
        values[65:91] = values[97:123]
    values[list(WHITE_SPACE)] = 0
    return values


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64, 2^bits of each."""
    base = 0x9E3779B97F4A7C15
    inverse = pow(base, -1, 1 << 64)
    tables = []
    for factor in (base, inverse):
        table = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            step = np.uint64(pow(factor, 1 << k, 1 << 64))
            table[1 << k:2 << k] = table[:1 << k] * step
        tables.append(table)
    return tables[0], tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Words:
    """Split every text into words and hash each word's bytes."""
    data, rows = text_bytes(column)
    values = _byte_values(lower)
    inside = values[data] != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    row_starts = rows[:-1][rows[:-1] < rows[1:]]
    opens[row_starts] = inside[row_starts]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    ends = np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        begin = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, begin + SEGMENT_BYTES, "right")))
        piece = data[begin:ends[upto - 1]]
        powers, inverses = _powers(max(20, int(len(piece) - 1).bit_length()))
        local = starts[at:upto] - begin
        sums = np.add.reduceat(values[piece] * powers[:len(piece)], local)
        hashes[at:upto] = mix(sums * inverses[local])
        at = upto
    return Words(hashes, starts, ends, np.searchsorted(starts, rows))


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 12 << 20,
           max_rows: int = 60_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most so much text; one longer text is a run
    of its own."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = int(np.searchsorted(ends, before + max_bytes, "right"))
        upto = min(max(upto, at + 1), at + max_rows, batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto
