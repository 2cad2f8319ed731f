"""Finding secrets in texts, with a random forest that removes false positives.

Candidates are long runs of letters, digits and a few signs, shorter values that are assigned to
a name for secrets, passwords within addresses, and private keys. Most are words, paths, numbers
or checksums. A random forest tells them apart by length, by how often letters and digits take
turns, by how much of the candidate a dictionary of the corpus covers, by whether it is a part of
a path, and by its neighbouring words.

It learns from labelled findings. Where nobody has reviewed any, findings of the corpus are
labelled by what is known of credentials: their published forms, and the names that they are
assigned to. A corpus may hold few of them or only one kind, so made-up keys of many shapes and
harmless strings of the same lengths are always learned besides.

The dictionary counts the triples of letters within all words of the corpus, so that it
also covers compounds and words of every language, in a table of fixed size.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.flat_trees import FlatTrees, train
from capstan.llm.words import slices, text_bytes
from capstan.session import materialize
from capstan.sources.tables import read_table

# Equals signs end a candidate as padding, but not if a value follows them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}(?:={1,2}(?![\w+/.=-]))?")
ASSIGNMENT = re.compile(r"[=:]>?\s*")
# An assigned value of four characters or more; in quotes it may hold any sign but white space.
VALUE = re.compile(r"[\"'`]([^\s\"'`]{4,})|(?![=:])([^\s\"'`&;,<>()\[\]{}]{4,})")
# Names of variables and headers that hold secrets.
SECRET_NAME = re.compile(r"(?:token|secret|passw(?:or)?d|pwd|credential|bearer|auth|api[_-]?key"
                         r"|access[_-]?key|private[_-]?key)\W*$", re.IGNORECASE)
ASSIGNED = re.compile(r"[\w-][\"'`]?\s*(?:=|:|=>)\s*[\"'`]?$")
# Published forms of keys: cloud and code-hosting keys, and signed web tokens.
KNOWN_KEY = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36,}|AIza[\w-]{35}"
                       r"|eyJ[\w-]{10,}\.eyJ[\w-]+\.[\w-]+")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?:[^-]|-(?!----))*"
                       r"-----END [A-Z ]*PRIVATE KEY[A-Z ]*-----")
# The password in scheme://user:password@host.
LOGIN = re.compile(r"://[^\s/:@]*:([^\s/@]+)(?=@)")
# Checksums and identifiers in hexadecimal digits, or with the name of their hash in front.
CHECKSUM = re.compile(r"[0-9a-f-]+|[0-9A-F-]+|(?:sha|md)\d+[-_.].+")
LETTERS = re.compile(r"[A-Za-z]{3,}")
CONTEXT = 40
EXAMPLES = 3000
TRIPLES = 32 ** 3
MARK = "[secret]"
FEATURES = ["length", "turns", "kinds", "digits", "capitals", "coverage", "path", "quoted",
            "named", "assigned", "word_before", "spoken", "checksum", "sealed"]
FINDING = "doc_id long, start long, length int, known boolean, features array<double>"


def _letters(data: np.ndarray) -> np.ndarray:
    """1 to 26 for the letters A-Z in either case, else 0."""
    low = data | 0x20
    return np.where((low >= 97) & (low <= 122), low - 96, 0).astype(np.int64)


def _triples(data: np.ndarray) -> np.ndarray:
    """The code of each run of three letters; others are left out."""
    x = _letters(data)
    a, b, c = x[:-2], x[1:-1], x[2:]
    return (a * 1024 + b * 32 + c)[(a > 0) & (b > 0) & (c > 0)]


def build_dictionary(texts: DataFrame) -> np.ndarray:
    """Which triples of letters are usual: those seen at least as often as one in 20,000."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TRIPLES, np.int64)
        for batch in batches:
            for part in slices(batch, "text", max_bytes=2 << 20):
                total += np.bincount(_triples(text_bytes(part.column("text"))[0]),
                                     minlength=TRIPLES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = (texts.select("text").mapInArrow(count, "triple long, n long")
              .groupBy("triple").agg(F.sum("n").alias("n")).toArrow())
    n = np.zeros(TRIPLES, np.int64)
    n[counts.column("triple").to_numpy()] = counts.column("n").to_numpy()
    return n * 20_000 >= max(1, n.sum())


def _features(start: int, end: int, text: str, usual: np.ndarray) -> list[float]:
    value = text[start:end]
    before = text[max(0, start - CONTEXT):start]
    after = text[end:end + 1]
    data = np.frombuffer(value.encode(), np.uint8)
    kind = (np.where((data >= 48) & (data <= 57), 1, 0) + np.where((data >= 65) & (data <= 90), 2, 0)
            + np.where((data >= 97) & (data <= 122), 3, 0))
    triples = _triples(data)
    spoken = sum(len(run) for run in LETTERS.findall(value)
                 if usual[_triples(np.frombuffer(run.encode(), np.uint8))].mean() >= 0.75)
    words = before.split()
    return [float(len(value)), float(np.mean(kind[1:] != kind[:-1])), float(len(np.unique(kind))),
            float(np.mean(kind == 1)), float(np.mean(kind == 2)),
            float(usual[triples].sum() / max(1, len(data) - 2)),
            float(value.count("/") + value.count(".") + before.endswith((":", "@", "~"))),
            float(before[-1:] in ("'", '"', "`") and before[-1:] == after),
            float(bool(SECRET_NAME.search(before))), float(bool(ASSIGNED.search(before))),
            float(len(words[-1]) if words else 0), float(spoken / max(1, np.count_nonzero(kind))),
            float(bool(CHECKSUM.fullmatch(value))), float(_sealed(start, end, text))]


def _sealed(start: int, end: int, text: str) -> bool:
    """Whether a candidate is a private key or the password of an address."""
    return text.startswith("-----BEGIN", start) or (
        text[end:end + 1] == "@" and bool(re.search(r"://[^\s/:@]*:$", text[max(0, start - 200):start])))


def _spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate in order; none overlap. Private keys and passwords of
    addresses go before named values, and these before all runs in them."""
    named = []
    for sign in ASSIGNMENT.finditer(text):
        if (SECRET_NAME.search(text, max(0, sign.start() - CONTEXT), sign.start())
                and (value := VALUE.match(text, sign.end()))):
            start, end = value.span(value.lastindex)
            if named and start < named[-1][1]:
                named.pop()
            named.append((start, end))
    sealed = [m.span() for m in KEY_BLOCK.finditer(text)] if "-----BEGIN" in text else []
    if "://" in text:
        sealed = _apart(sealed, [m.span(1) for m in LOGIN.finditer(text)])
    return _apart(_apart(sealed, named), [m.span() for m in CANDIDATE.finditer(text)])


def _apart(first: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``first`` and those of ``others`` that overlap none of them; all lists are in order."""
    kept, at = [], 0
    for start, end in others:
        while at < len(first) and first[at][1] <= start:
            at += 1
        if at == len(first) or end <= first[at][0]:
            kept.append((start, end))
    return sorted(first + kept)


def candidates(text: str, usual: np.ndarray) -> Iterator[tuple[int, int, bool, list[float]]]:
    """Start and length of each candidate in characters, whether it has a known form of
    credentials, and its features."""
    for start, end in _spans(text):
        features = _features(start, end, text, usual)
        known = bool(features[-1]) or bool(KNOWN_KEY.fullmatch(text, start, end))
        yield start, end - start, known, features


def find_candidates(texts: DataFrame, usual: np.ndarray) -> DataFrame:
    """A row for each candidate of ``texts`` (doc_id, text): doc_id, start (from 0), length,
    known (whether it has a known form of credentials) and features."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [{"doc_id": i, "start": a, "length": n, "known": k, "features": x}
                        for i, t in zip(part.column("doc_id").to_pylist(),
                                        part.column("text").to_pylist(), strict=True)
                        for a, n, k, x in candidates(t or "", usual)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int32()),
                        ("known", pa.bool_()), ("features", pa.list_(pa.float64()))])
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, FINDING)


def label_findings(found: DataFrame) -> DataFrame:
    """Labelled findings from the corpus itself, where no reviewed ones are at hand.

    Candidates of a known form, and those that are assigned to a name for secrets and mix
    digits with letters other than words, are labelled 1. Of the others, words, plain numbers
    and unnamed checksums are labelled 0. Doubtful ones get no label.
    """
    feature = {n: F.get("features", F.lit(i)) for i, n in enumerate(FEATURES)}
    mixed = (feature["digits"] > 0) & (feature["kinds"] > 1) & (feature["spoken"] < 0.5)
    word = (feature["spoken"] >= 0.7) & (feature["digits"] < 0.2)
    unnamed = feature["named"] == 0
    label = (F.when(F.col("known"), 1)
             .when((feature["named"] + feature["assigned"] == 2) & mixed, 1)
             .when(word | (unnamed & ((feature["checksum"] == 1) | (feature["digits"] >= 0.9))), 0))
    return found.withColumn("label", label).filter("label is not null")


def _word(draw: random.Random, usual: np.ndarray, length: int) -> str:
    """A made-up word whose triples of letters are usual, or any letters where none are."""
    table = usual.reshape(32, 32, 32)
    starts = np.argwhere(table)
    letters = list(starts[draw.randrange(len(starts))]) if len(starts) else [1, 2, 3]
    while len(letters) < length:
        after = np.flatnonzero(table[letters[-2], letters[-1]])
        if not len(after):
            break
        letters.append(after[draw.randrange(len(after))])
    return "".join(chr(96 + x) for x in letters)


def example_findings(usual: np.ndarray) -> list[tuple[list[float], int]]:
    """Features and labels of made-up keys and of harmless strings, in plain surroundings."""
    draw = random.Random(1)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits,
                 string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "_-",
                 string.ascii_letters + string.digits + "+/"]

    def key() -> str:
        alphabet, size = draw.choice(alphabets), draw.choice([16, 20, 24, 32, 36, 40, 43, 64, 86])
        part = lambda n: "".join(draw.choices(alphabet, k=n))
        before = "".join(draw.choices(string.ascii_letters, k=draw.randint(2, 5)))
        return draw.choice([part(size), before + draw.choice("_-.") + part(size), before + part(size),
                            ".".join(part(draw.randint(16, 90)) for _ in range(draw.randint(2, 3))),
                            "-".join([before, *(part(draw.randint(10, 24)) for _ in range(3))])])

    def harmless() -> str:
        words = [_word(draw, usual, draw.randint(3, 12)) for _ in range(draw.randint(3, 7))]
        number = str(draw.randrange(10 ** draw.randint(1, 5)))
        digest = f"{draw.getrandbits(256):064x}"[:draw.choice([16, 32, 40, 64])]
        return draw.choice([
            "/".join(words), "/" + "/".join([*words, number]), "_".join(words), "-".join(words),
            ".".join(words), "".join(words), "".join(w.title() for w in words),
            "-".join([*words, number]), "/".join(words) + f"-{number}.{words[0][:3]}",
            "_".join(words).upper(), digest, digest.upper(), str(uuid.UUID(int=draw.getrandbits(128))),
            str(draw.randrange(10**15, 10**19)), "2024-01-02T03:04:05.000".replace(":", "."),
            f"sha512-{''.join(draw.choices(alphabets[-1], k=86))}"])

    found = []
    for number in range(EXAMPLES):
        value = key() if number % 2 else harmless()
        near = [_word(draw, usual, draw.randint(2, 9)) for _ in range(3)]
        form = draw.choice(["{} {} {v} {}", "{} {} {v}. {}", '{} {} "{v}" {}', "{} {} = {v} {}",
                            "{}\n{}: {v}\n{}", "{} {} ({v}) {}"])
        found += [(features, number % 2) for *_, features in candidates(form.format(*near, v=value), usual)]
    return found


def train_forest(labelled: DataFrame,
                 examples: list[tuple[list[float], int]] | None = None) -> FlatTrees:
    """Fit the forest to findings with ``features`` and ``label`` (1: a secret).

    The sample that it learns from is bounded. Draws are spread over as many numbers as their
    label has findings, so each label fills half of the sample, or less if it has no more.
    ``examples`` (features and label) are learned in any case.
    """
    size = F.lit(1)
    for row in labelled.groupBy("label").count().collect():
        size = F.when(F.col("label") == row["label"], row["count"]).otherwise(size)
    share = F.shiftrightunsigned(F.xxhash64("doc_id", "start"), 1) / F.lit(2.0 ** 63)
    drawn = labelled.select((share * size).alias("draw"), "features", "label")
    if examples:
        drawn = drawn.union(labelled.sparkSession.createDataFrame(
            [(-1.0, features, label) for features, label in examples],
            "draw double, features array<double>, label int"))
    return train(drawn, boosted=False)


def scan_secrets(texts: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of ``texts`` with the probability that they are secrets.

    ``texts`` has doc_id (whole number) and text; other columns are left out. ``labelled``
    are findings as :func:`find_candidates` returns them, with a ``label``; without them
    :func:`label_findings` and :func:`example_findings` give some. Null and empty texts have no candidates; repeated rows
    are scanned each. Returns doc_id, start (in characters, from 0), length, probability and
    is_secret.
    """
    usual = build_dictionary(texts)
    found = materialize(find_candidates(texts, usual), "candidates")
    forest = (train_forest(label_findings(found), example_findings(usual)) if labelled is None
              else train_forest(labelled))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length")), pa.array(forest.probability(features))],
                ["doc_id", "start", "length", "probability"])

    judged = found.mapInArrow(judge, "doc_id long, start long, length int, probability double")
    return judged.withColumn("is_secret", F.col("probability") >= 0.5)


def redact_secrets(documents: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Put MARK in place of every secret in the column ``text``; all else stays.

    Null and empty texts stay as they are, and repeated rows are changed alike. ``labelled`` is
    as for :func:`scan_secrets`.
    """
    usual, examples = build_dictionary(documents), None
    if labelled is None:
        keyed = documents.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text")
        labelled = materialize(label_findings(find_candidates(keyed, usual)), "findings")
        examples = example_findings(usual)
    forest = train_forest(labelled, examples)

    def redact(text: str | None) -> str | None:
        found = list(candidates(text or "", usual))
        if found:
            secret = forest.probability(np.array([x for *_, x in found])) >= 0.5
            for at in np.flatnonzero(secret)[::-1]:
                start, length, *_ = found[at]
                text = text[:start] + MARK + text[start + length:]
        return text

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for part in slices(batch, "text"):
                texts = pa.array(map(redact, part.column("text").to_pylist()), pa.string())
                yield part.set_column(place, batch.schema.field(place), texts)

    return documents.mapInArrow(rewrite, documents.schema)


def document_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All candidates for secrets in the documents, and which of them are secrets."""
    return scan_secrets(read_table(spark, source_dir, "documents"))
