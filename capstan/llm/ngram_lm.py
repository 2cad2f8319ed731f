"""Language-model scores from n-grams of up to three words kept in Elias-Fano tries.

The model merges counts: after the words u v, the word w has the probability

    (n(u v w) + b * (n(v w) + s * p(w))) / (n(u v) + b * (n(v) + s))

where n counts training texts, p is the smoothed share of single words, and b and s weigh the
shorter contexts. This sums to one over all words, and its logarithm falls into two parts: the
first needs n-grams that end in w, the second n-grams that end in v. So each word's shard of
the n-grams that end in it holds all that is to know there, and text crosses the network once.

The texts are read twice. The first pass counts words. The second sends each block of
texts' n-grams, packed in arrays, to shards by last word; a shard counts its training n-grams,
builds its trie, looks up all n-grams in it and returns its share of each text's score, packed
again for groups of texts, where the shares are added up. The number of shards follows the
number of words, so that a shard keeps its size. A word frequent enough to burden one shard
has its n-grams dealt out by the word before it, frequent pairs by the word before these, and
frequent triples by text. A short pass counts such pairs and triples beforehand.

A shard's trie has three levels: last words, the words before them, and the words before
those. Each entry has the quantised logarithm of its merged count and a pointer to its range in
the next level. Levels and pointers are rising sequences in Elias-Fano code, mapped from
temporary files. An entry is stored relative to the end of the range before its own, so a
word is found by searching a successor from the start of its context's range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.elias_fano import EliasFano, mapped
from capstan.llm.words import mix, slices, split_words
from capstan.sources.tables import read_table

TEXT_START, TEXT_END = np.uint64(1), np.uint64(2)
UNKNOWN_SHARE = 0.1
LEVELS = 1 << 16
MOST_FREQUENT = 1_000_000
HALF = np.uint64(32)
BATCH = 1 << 17
SUMS = {"n_tokens": np.uint32, "n_known": np.uint32, "base": np.float64, "score": np.float32}
PACKED = ("shard int, words binary, before binary, second binary, opens binary, "
          "places binary, docs binary, training binary")


class Level:
    """Entries of one depth of a trie: ids that rise within each parent's range."""

    def __init__(self, parents: np.ndarray, n_parents: int, ids: np.ndarray, values: np.ndarray):
        """The entries come sorted by parent, then by id, without repeats."""
        ends = np.searchsorted(parents, np.arange(n_parents), "right")
        self.pointers = EliasFano(np.r_[0, ends])
        steps = ids.astype(np.int64) + 1
        last = np.r_[0, ends][1:][np.diff(np.r_[0, ends]) > 0] - 1
        bases = np.zeros(len(ids) + 1, np.int64)
        bases[last + 1] = steps[last]
        self.entries = EliasFano(steps + np.cumsum(bases)[:-1])
        low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
        self.low, self.step = low, max((high - low) / (LEVELS - 1), 1e-12)
        self.values = mapped(np.rint((values - low) / self.step).astype(np.uint16))

    def find(self, parents: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each id's place within the range of its parent, or -1, and the values of those found.
        A parent of -1 has no range."""
        places = np.full(len(ids), -1)
        for at in range(0, len(ids) if self.entries.size else 0, BATCH):
            asked = at + np.flatnonzero(parents[at:at + BATCH] >= 0)
            start, stop = self.pointers[parents[asked]], self.pointers[parents[asked] + 1]
            start, stop = start.astype(np.int64), stop.astype(np.int64)
            base = np.where(start > 0, self.entries[np.maximum(start - 1, 0)], 0)
            place, equal = self.entries.successor(base + ids[asked].astype(np.uint64) + np.uint64(1))
            equal &= (place >= start) & (place < stop)
            places[asked[equal]] = place[equal]
        return places, self.low + self.values[places[places >= 0]] * self.step


class Grams(NamedTuple):
    """Distinct n-grams in order: words, pairs as (place of the last word, word before) and
    triples as (place of the pair, word before it), two halves of a number each."""

    words: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A hash of each word, pair and triple."""
        pairs = longer(self.words[self.pairs >> HALF], self.pairs)
        return self.words, pairs, longer(pairs[self.triples >> HALF], self.triples)


class Frequent(NamedTuple):
    """Hashes of frequent n-grams in order, and how often they occur in all training texts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Frequent:
        keys = np.array([x.key for x in rows], np.int64).view(np.uint64)
        order = np.argsort(keys)
        return cls(keys[order], np.array([x.n for x in rows], np.int64)[order])

    def has(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def put_in(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The counts, with those of frequent n-grams replaced by their counts everywhere."""
        known = self.has(keys)
        counts = counts.astype(np.int64)
        counts[known] = self.counts[np.searchsorted(self.keys, keys[known])]
        return counts


def longer(key: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The hash of an n-gram with one more word before it, given by its lower 32 bits."""
    return mix(key + mix((before & np.uint64(0xFFFFFFFF)) + np.uint64(3)))


def _ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and each value's place among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(values)]
    places = np.empty(len(values), np.uint64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def word_counts(texts: DataFrame) -> DataFrame:
    """Counts of the hashed words of all training texts, their ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, n = np.unique(split_words(part.column("text")).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[found, TEXT_END].view(np.int64)),
                     pa.array(np.r_[n, part.num_rows])], ["key", "n"])

    return (texts.filter("training").select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text, its word, the word before it and the one before that."""
    words = split_words(part.column("text"))
    sizes = np.diff(words.first) + 1
    ends = np.cumsum(sizes) - 1
    word = np.full(sizes.sum(), TEXT_END)
    inner = np.ones(len(word), bool)
    inner[ends] = False
    word[inner] = words.hashes
    before = np.r_[TEXT_START, word[:-1]]
    before[ends - sizes + 1] = TEXT_START
    second = np.r_[TEXT_START, before[:-1]]
    second[ends - sizes + 1] = TEXT_START
    return np.repeat(np.arange(part.num_rows), sizes), word, before, second


def frequent_grams(texts: DataFrame, words: Frequent, least: int) -> DataFrame:
    """Pairs and triples that occur more than ``least`` times in the training texts. ``words``
    holds all words that do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, word, before, second = _tokens(part)
                often = words.has(word)
                before_often = np.r_[True, often[:-1]] | (before == TEXT_START)
                second_often = np.r_[True, before_often[:-1]] | (second == TEXT_START)
                pairs = often & before_often
                keys = longer(word[pairs], before[pairs] >> HALF)
                triples = second_often[pairs]
                found, n = np.unique(np.r_[keys, longer(keys[triples], second[pairs][triples] >> HALF)],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)],
                                                 ["key", "n"])

    return (texts.filter("training").select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") > least))


def _grams(words: np.ndarray, before: np.ndarray, second: np.ndarray,
           pair_word: np.ndarray | None = None,
           triple_pair: np.ndarray | None = None) -> tuple[Grams, np.ndarray]:
    """The distinct n-grams of words and the 32-bit ids of the words before them, and the place
    of each triple. ``pair_word`` and ``triple_pair`` say what each id stands before, if the
    arrays have different lengths."""
    listed, place = _ranks(words)
    pairs, place = _ranks((place if pair_word is None else place[pair_word]) << HALF | before)
    triples, place = _ranks((place if triple_pair is None else place[triple_pair]) << HALF | second)
    return Grams(listed, pairs, triples), place.astype(np.int64)


def _pack(part: pa.RecordBatch, shards: int, frequent: Frequent) -> Iterator[dict]:
    """The n-grams of some texts as arrays, a row for each shard."""
    row, word, before, second = _tokens(part)
    grams, triple = _grams(word, before >> HALF, second >> HALF)
    word_keys, pair_keys, triple_keys = grams.keys()
    pair_of = (grams.triples >> HALF).astype(np.int64)
    word_of = (grams.pairs >> HALF).astype(np.int64)[pair_of]
    dealt_by = np.where(frequent.has(word_keys)[word_of], pair_keys[pair_of], word_keys[word_of])
    dealt_by = np.where(frequent.has(pair_keys)[pair_of], triple_keys, dealt_by)
    doc_ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    training = part.column("training").to_numpy(zero_copy_only=False)
    shard = (dealt_by % np.uint64(shards)).astype(np.int64)[triple]
    spread = frequent.has(triple_keys)[triple]
    by_text = mix(doc_ids.view(np.uint64)[row[spread]] + triple_keys[triple[spread]])
    shard[spread] = by_text % np.uint64(shards)

    order = np.argsort(triple)
    order = order[np.argsort(shard[order], kind="stable")]
    shard, triple, row = shard[order], triple[order], row[order]
    new_shard = np.r_[True, shard[1:] != shard[:-1]]
    opens = np.array([new_shard | np.r_[True, ids[1:] != ids[:-1]]
                      for ids in (word_of[triple], pair_of[triple], triple)])
    cuts = np.flatnonzero(new_shard)
    for a, b in zip(cuts, np.r_[cuts[1:], len(shard)], strict=True):
        new_word, new_pair, new_triple = (triple[a:b][x] for x in opens[:, a:b])
        used = np.zeros(part.num_rows, bool)
        used[row[a:b]] = True
        yield {"shard": int(shard[a]), "words": grams.words[word_of[new_word]].tobytes(),
               "before": grams.pairs[pair_of[new_pair]].astype(np.uint32).tobytes(),
               "second": grams.triples[new_triple].astype(np.uint32).tobytes(),
               "opens": np.packbits(opens[:, a:b]).tobytes(),
               "places": (np.cumsum(used) - 1)[row[a:b]].astype(np.uint16).tobytes(),
               "docs": doc_ids[used].tobytes(), "training": training[used].tobytes()}


def _joined(shard: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """A packed column of all blocks in one array, and each block's length."""
    blocks = [np.frombuffer(x.as_buffer(), kind) for x in shard.column(column)]
    return np.concatenate(blocks), np.array([len(x) for x in blocks])


def _merged_counts(grams: Grams, seen: tuple[np.ndarray, ...], weights: tuple[float, ...],
                   unknown: float) -> np.ndarray:
    """The logarithm of each triple's merged count, looked up in a trie of the n-grams seen.
    ``weights`` says what a word, pair and triple count for, ``unknown`` what an unknown word does."""
    place, value = np.zeros(1, np.int64), np.full(1, np.log10(unknown))
    merged, size = np.full(1, -weights[0] * UNKNOWN_SHARE), 1
    for depth, (numbers, n, weight) in enumerate(zip(grams, seen, weights, strict=True)):
        if depth:
            above, ids = (numbers >> HALF).astype(np.int32), numbers.astype(np.uint32)
        else:
            above, ids = np.zeros(len(numbers), np.int32), numbers >> np.uint64(1)
        merged, value, parents = weight * n + merged[above], value[above], place[above]
        known = n > 0
        level = Level(parents[known], size, ids[known], np.log10(merged[known]))
        place, found = level.find(parents, ids)
        value[place >= 0] = found
        size = int(known.sum())
    return value


def _score_shard(shard: pa.Table, total: int, distinct: int, pair_weight: float, word_weight: float,
                 frequent: Frequent) -> tuple[np.ndarray, list[np.ndarray]]:
    """The texts with words in a shard, and each text's SUMS over these words."""
    places, tokens = _joined(shard, "places", np.uint16)
    docs, present = _joined(shard, "docs", np.int64)
    training, _ = _joined(shard, "training", bool)
    text = places + np.repeat(np.cumsum(present) - present, tokens)
    opens = np.concatenate([
        np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=3 * n).reshape(3, n)
        for x, n in zip(shard.column("opens"), tokens, strict=True)], axis=1).astype(bool)
    new_word, new_pair, new_triple = opens
    grams, place = _grams(
        _joined(shard, "words", np.uint64)[0], _joined(shard, "before", np.uint32)[0],
        _joined(shard, "second", np.uint32)[0],
        np.cumsum(new_word)[new_pair] - 1, np.cumsum(new_pair)[new_triple] - 1)
    triple = place[np.cumsum(new_triple) - 1]
    text, triple = text.astype(np.int32), triple.astype(np.int32)
    del opens, new_word, new_pair, new_triple, place, places

    word_of, pair_of = ((x >> HALF).astype(np.int32) for x in (grams.pairs, grams.triples))
    triples = np.bincount(triple[training[text]], minlength=len(grams.triples))
    pairs = np.bincount(pair_of, triples, len(grams.pairs))
    words = np.bincount(word_of, pairs, len(grams.words))
    if len(frequent.keys):
        words, pairs, triples = (frequent.put_in(keys, n) for keys, n in
                                 zip(grams.keys(), (words, pairs, triples), strict=True))

    # Unknown words share the mass taken off the known ones, as one further word.
    scale = pair_weight * word_weight / max(total, 1)
    value = _merged_counts(grams, (words, pairs, triples), (scale, pair_weight, 1.0),
                           scale * UNKNOWN_SHARE * max(distinct, 1))
    after = np.log10(pairs + pair_weight * (words[word_of] + word_weight))
    value -= np.where(grams.words[word_of] == TEXT_END, 0.0, after)[pair_of]

    ids, text_of = np.unique(docs, return_inverse=True)
    text, last = text_of[text], word_of[pair_of]
    per_triple = (x[last] for x in (np.ones(len(words)), words > 0, np.log10(words + 0.1)))
    return ids, [np.bincount(text, x[triple], len(ids)) for x in chain(per_triple, [value])]


def _add_up(parts: pa.Table) -> pa.Table:
    """The sums of each text over all shards, for one group of texts."""
    ids, place = np.unique(_joined(parts, "docs", np.int64)[0], return_inverse=True)
    return pa.table([ids, *(np.bincount(place, _joined(parts, name, kind)[0], len(ids))
                            for name, kind in SUMS.items())], ["row_key", *SUMS])


def score_texts(texts: DataFrame, pair_weight: float = 0.002, word_weight: float = 1000.0,
                shard_tokens: int = 2_000_000) -> DataFrame:
    """Score every text with a model of the word triples, pairs and words of the training texts.

    ``texts`` has doc_id (whole number), text and training (boolean); other columns are
    left out. A null text is empty and has its end as its only token; a null training flag
    counts as false. Without training texts every word is unknown. Returns a row for each
    row, also for those without doc_id or with a repeated one (rows are told apart by a 64-bit
    hash): doc_id, n_tokens, n_known, train_tokens, base_score (single words) and score
    (the model), both as log10 of the text's probability. ``pair_weight`` is what a pair
    counts for beside a triple, ``word_weight`` the number of pairs that the single-word
    probability counts for. ``shard_tokens`` bounds what one task holds.
    """
    texts = texts.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    row_key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")), "training")
    counts = word_counts(texts)
    sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct"),
                       F.coalesce(F.max(F.when(F.col("key") == int(TEXT_END), F.col("n"))), F.lit(0))
                       .alias("texts"),
                       F.collect_list(F.when(F.col("n") > shard_tokens // 8, F.struct("key", "n")))
                       .alias("often")).first()
    total, distinct = sizes.total, sizes.distinct
    shards = -(-max(1, total) // shard_tokens)
    # At most MOST_FREQUENT words, pairs and triples each.
    least = max(shard_tokens // 8, total // MOST_FREQUENT)
    often = [x for x in sizes.often if x.n > least]
    heavy = Frequent.of([x for x in often if x.n > 4 * least])
    if len(heavy.keys):
        often += frequent_grams(texts, heavy, 4 * least).collect()
    frequent = Frequent.of(often)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                for row in _pack(part, shards, frequent):
                    yield pa.RecordBatch.from_pylist([row], schema)

    def score(shard: pa.Table) -> pa.Table:
        docs, sums = _score_shard(shard, total, distinct, pair_weight, word_weight, frequent)
        group = mix(docs.view(np.uint64)) % np.uint64(shards)
        order = np.argsort(group)
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        return pa.table([[int(group[p[0]]) for p in parts], [docs[p].tobytes() for p in parts],
                         *([x[p].astype(kind).tobytes() for p in parts]
                           for x, kind in zip(sums, SUMS.values(), strict=True))],
                        ["part", "docs", *SUMS])

    schema = pa.schema([("shard", pa.int32())] + [(x.split()[0], pa.binary())
                                                  for x in PACKED.split(", ")[1:]])
    per_key = (texts.select(row_key.alias("doc_id"), "text", "training").mapInArrow(pack, PACKED)
               .groupBy("shard").applyInArrow(score, "part long, docs binary, " + ", ".join(
                   f"{name} binary" for name in SUMS))
               .groupBy("part").applyInArrow(_add_up, "row_key long, " + ", ".join(
                   f"{name} double" for name in SUMS)))
    rows = texts.groupBy(row_key.alias("row_key"), "doc_id").agg(F.count("*").alias("copies"))
    normal = float(np.log10(total + 0.1 * (distinct + 1)))
    start = float(np.log10(sizes.texts + pair_weight * (sizes.texts + word_weight)))
    n_tokens, n_known, base, score_sum = (F.col(name) / F.col("copies") for name in SUMS)
    return (per_key.join(rows, "row_key")
            .select("doc_id", F.round(n_tokens).cast("long").alias("n_tokens"),
                    F.round(n_known).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (base - n_tokens * F.lit(normal)).alias("base_score"),
                    (score_sum - F.lit(start)).alias("score"),
                    F.explode(F.expr("sequence(1, copies)")).alias("copy")).drop("copy"))


def document_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them; ``held_out`` marks the
    tenth, picked by a checksum of doc_id, that the model has not seen."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scores = score_texts(documents.withColumn("training", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
