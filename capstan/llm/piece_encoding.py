"""SentencePiece encoding and decoding with a table of distinct chunks.

SentencePiece marks white space and then splits the marked text into pieces. When no piece
of a model reaches from a character over to a following marker, a text can be cut before
every run of markers, and each chunk is split as it would be within the text. Texts repeat
their words, so each distinct chunk is encoded and decoded once and kept in a table, from
which the ids of a text are joined by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from capstan.llm.words import slices
from capstan.sources.tables import read_table

MARKER = "▁"
MODEL_NAME = "piece_bpe_32k.model"
CHUNK = re.compile(" +[^ ]*")
# The columns that take the place of ``text``.
ENCODED = {"n_tokens": "long", "ids": "binary", "decoded": "string"}


class PieceTable:
    """The ids and the decoded text of distinct chunks, for one model.

    ``max_chunks`` bounds the table's memory: a full table is started anew, which repeats
    work but changes no result.
    """

    def __init__(self, model: bytes, max_chunks: int = 400_000):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARKER in p.lstrip(MARKER) for p in pieces):
            raise ValueError("the model has pieces that cross white-space markers")
        self.opens = np.array([p.startswith(MARKER) for p in pieces])
        self.max_chunks = max_chunks
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}
        self.first, self.last = (self._packed([i]) for i in
                                 (self.model.bos_id(), self.model.eos_id()))
        lone = self.model.encode("a ")[len(self.model.encode("a")):]
        self.marker = self._packed(lone), " " + self.model.decode(lone)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _add(self, chunks: set[str]) -> None:
        if len(self.ids) + len(chunks) > self.max_chunks:
            self.ids, self.texts = {}, {}
        new = [c for c in chunks if c not in self.ids and c != " "]
        plain = [c for c in new if c[1] != " "]
        # Chunks with one space are encoded end to end: each begins with the only piece of
        # its own that begins with a marker. The model puts the first marker itself.
        text = "".join(plain)
        ids = self.model.encode(text[1:])
        cuts = np.flatnonzero(self.opens[np.array(ids, np.int64)]) * 4
        packed = self._packed(ids)
        for chunk, a, b in zip(plain, cuts.tolist(), [*cuts.tolist(), None][1:], strict=True):
            self.ids[chunk] = packed[a:b]
        for chunk in new if len(plain) < len(new) else ():
            if chunk[1] == " ":
                self.ids[chunk] = self._packed(self.model.encode(chunk[1:]))
        if len(plain) < len(new) or " " + self.model.decode(ids) != text:
            for chunk in new:
                decoded = " " + self.model.decode(np.frombuffer(self.ids[chunk], "<u4").tolist())
                if decoded != chunk:
                    self.texts[chunk] = decoded
        if " " in chunks:
            self.ids[" "], self.texts[" "] = self.marker

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a text, as 32-bit little-endian numbers with those that mark begin
        and end, and the text that they decode to."""
        if not text:
            return self.first + self.last, ""
        chunks = CHUNK.findall(" " + text.replace(MARKER, " "))
        missing = set(chunks).difference(self.ids)
        if missing:
            self._add(set(chunks) if len(self.ids) + len(missing) > self.max_chunks else missing)
        decoded = "".join(map(self.texts.get, chunks, chunks)) if self.texts else "".join(chunks)
        return b"".join([self.first, *map(self.ids.__getitem__, chunks), self.last]), decoded[1:]


@lru_cache(maxsize=1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


def encode_texts(texts: DataFrame, model_file: str) -> DataFrame:
    """Encode the column ``text`` of every row and decode it again.

    Replaces ``text`` by ``n_tokens`` (long), ``ids`` (binary: 32-bit little-endian
    numbers, begin and end included) and ``decoded`` (string); all other columns stay, but
    for any of these names. A null text is empty and has the two outer ids alone. Repeated
    rows are encoded each.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    kept = [c for c in texts.columns if c not in ("text", *ENCODED)]
    rows = texts.select(*(texts[c] for c in kept), texts["text"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            for part in slices(batch, "text", max_bytes=4 << 20):
                found = [table.encode(t or "") for t in part.column("text").to_pylist()]
                ids = [i for i, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array([len(i) // 4 for i in ids]),
                     pa.array(ids, pa.binary()), pa.array([t for _, t in found], pa.string())],
                    [*kept, *ENCODED])

    schema = texts.select(*(texts[c] for c in kept)).schema
    for name, kind in ENCODED.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(encode, schema)


def default_model_file() -> str:
    """The 32k-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def document_pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and checksums of every document's piece ids and decoded text."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(documents, default_model_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
