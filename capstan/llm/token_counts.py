"""Token counts of texts under a byte-level BPE tokenizer, without encoding whole texts.

The tokenizer first splits a text into pre-tokens (a word with its leading space, a run of
digits, of signs or of white space) and then merges the bytes of each on its own. So a
text's count is the sum over its pre-tokens. Most pre-tokens stand in the vocabulary as they
are. That alone proves nothing, as the merges may never reach an entry: each entry is
encoded alone beforehand, and those that give one token count as one from then on. Only the
distinct rest of a block of texts goes through the merges.

Texts are split with arrays, a block at a time. Which characters are letters, digits or
white space is asked of the tokenizer itself, once for each character that occurs, so the
split can't drift from the tokenizer's edition of Unicode.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capstan.llm.words import slices, text_bytes
from capstan.sources.tables import read_table

TOKENIZER_NAME = "byte_bpe_50k.json"
UNSEEN, LETTER, DIGIT, SIGN, SPACE = range(5)
# English endings that are pre-tokens of their own after a word.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, without truncation or padding; one whose texts can't
    be counted by pre-tokens raises a ValueError."""
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    if (split.get("type") != "ByteLevel" or not split.get("use_regex", True)
            or split["add_prefix_space"] or parts["normalizer"] or parts["model"]["type"] != "BPE"):
        raise ValueError("counts need a byte-level BPE tokenizer that leaves texts as they are")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_length(tokenizer: Tokenizer, text: str) -> int:
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary's strings that encode alone as one token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    strings = [s for i in ids if "�" not in (s := tokenizer.decode([i])) and s]
    return [s for s in strings if encoded_length(tokenizer, s) == 1]


def _byte_letters() -> np.ndarray:
    """The characters that byte-level vocabularies write for bytes: a visible Latin-1 character
    for itself, the others in order from U+0100 on."""
    points = np.arange(256, dtype="<u2")
    hidden = (points < 33) | ((points > 126) & (points < 161)) | (points == 173)
    points[hidden] = 256 + np.arange(hidden.sum())
    return points


class TokenCounter:
    """Counts the tokens of blocks of texts.

    ``max_merged`` bounds the table of merged pre-tokens: a full table is started anew, which
    repeats work but changes no count.
    """

    def __init__(self, definition: str, whole: list[str], max_merged: int = 1_000_000):
        self.tokenizer = load_tokenizer(definition)
        self.whole = pa.array(whole, pa.large_string())
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.zeros(0x110000, np.uint8)
        self.letters = _byte_letters()
        self.merged: dict[str, int] = {}
        self.max_merged = max_merged

    def _learn(self, points: np.ndarray) -> None:
        """Find the kinds of new characters from what the tokenizer joins them with."""
        for point in np.unique(points).tolist():
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"!{chr(point)}a{chr(point)}1")
            cuts = {end for _, (_, end) in pieces}
            self.kinds[point] = (SIGN if 1 not in cuts else LETTER if 3 not in cuts
                                 else DIGIT if 4 not in cuts and point != 32 else SPACE)

    def _starts(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether a pre-token starts at each character; ``rows`` are the texts' first ones."""
        kind = self.kinds[points]
        if not kind.all():
            self._learn(points[kind == UNSEEN])
            kind = self.kinds[points]
        opens = np.zeros(len(points) + 1, bool)
        opens[rows] = opens[-1] = True
        space, blank = kind == SPACE, points == 32
        start = opens[:-1].copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands apart from the rest, and a blank joins
        # the word.
        last = np.flatnonzero(space[:-1] & ~space[1:] & ~opens[1:-1])
        start[last] = True
        start[last[blank[last]] + 1] = False
        # An ending follows an apostrophe that no blank or sign precedes.
        mark = np.flatnonzero((points == 39) & start)
        for ending in ENDINGS:
            at = mark[mark + len(ending) < len(points)]
            for k, letter in enumerate(ending, 1):
                at = at[(points[at + k] == ord(letter)) & ~opens[at + k]]
            start[at + 1] = False
            after = at + len(ending) + 1
            start[after[after < len(points)]] = True
        return start

    def _lengths(self, tokens: pa.Array) -> np.ndarray:
        """The number of tokens of each distinct pre-token."""
        out = np.ones(len(tokens), np.int64)
        rest = np.flatnonzero(pc.is_null(pc.index_in(tokens, self.whole)))
        data, ends = text_bytes(tokens.take(pa.array(rest)))
        letters = self.letters[data].tobytes().decode("utf-16-le")
        texts = [letters[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        if len(self.merged) + len(texts) > self.max_merged:
            self.merged = {}
        merge, merged = self.tokenizer.model.tokenize, self.merged
        for text in texts:
            if text not in merged:
                merged[text] = len(merge(text))
        out[rest] = [merged[t] for t in texts]
        return out

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a null is an empty text."""
        special = np.zeros(len(column), bool)
        for string in self.special:
            found = pc.fill_null(pc.match_substring(column, string), False)
            special |= found.to_numpy(zero_copy_only=False)
        data, rows = text_bytes(column)
        out = np.zeros(len(column), np.int64)
        if len(data):
            leads = np.flatnonzero((data & 0xC0) != 0x80)
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            filled = np.flatnonzero(rows[:-1] < rows[1:])
            starts = leads[self._starts(points, np.searchsorted(leads, rows[:-1][filled]))]
            offsets = pa.py_buffer(np.r_[starts, len(data)])
            tokens = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))
            coded = tokens.dictionary_encode()
            lengths = self._lengths(coded.dictionary)[coded.indices.to_numpy()]
            out[filled] = np.add.reduceat(lengths, np.searchsorted(starts, rows[:-1][filled]))
        # The strings of special tokens are single tokens wherever they stand.
        for row in np.flatnonzero(special).tolist():
            out[row] = encoded_length(self.tokenizer, column[row].as_py())
        return out


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(definition, list(whole))


def count_tokens(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, both long, to every row.

    Reads the column ``text``, which is left out of the result; all other columns stay, but
    for any of the two new names. Begin and end tokens aren't counted. A null or empty text has
    no tokens. Repeated rows are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = tuple(whole_tokens(load_tokenizer(definition)))
    kept = [c for c in texts.columns if c not in ("text", "n_bytes", "n_tokens")]
    rows = texts.select(*(texts[c] for c in kept), texts["text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition, whole)
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), sizes, pa.array(counter.count(column))],
                    [*kept, "n_bytes", "n_tokens"])

    schema = texts.select(*(texts[c] for c in kept)).schema.add("n_bytes", "long")
    return rows.mapInArrow(count, schema.add("n_tokens", "long"))


def default_tokenizer_file() -> str:
    """The tokenizer with 50k tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def document_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens long."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, default_tokenizer_file()).withColumn(
        "over_limit", F.col("n_tokens") > 1024)
