"""Phrases whose words keep company, found by sorting suffixes of the corpus.

Every word position of a corpus starts a suffix, of which the first few words matter. Sorted
suffixes put all occurrences of a phrase side by side. The sort is a multikey three-way
quicksort of pointers: it parts the suffixes by one word into less, equal and greater, and
goes on to the next word within the equal part alone. The size of an equal part is the count
of its phrase, so nothing is counted afterwards, and a part smaller than the least count is
abandoned unsorted.

Suffixes are first routed to shards by their leading word, so a phrase is counted whole in one
place. Where a word leads too many suffixes for one shard, those are routed by two words, or
three, or all of them. The shorter phrases that this parts are counted in each shard and added
up. Which prefixes are that frequent is judged from a sample of the texts. It decides where
work is done and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.llm.words import mix, slices, split_words, text_bytes
from capstan.session import materialize
from capstan.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20
SAMPLED_SHARE = 1 / 16
# Parts of each language that are ranked on their own before its best phrases meet.
RANKING_PARTS = 64
BLANK, END = 1, 2
ROUTED = "lang string, shard int, depth int, words string, keys binary, weights binary"
COUNTED = "lang string, phrase string, words int, n long"


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[list(b" \t")] = BLANK
    kinds[list(b".,;:!?\n\v\f\r")] = END
    return kinds


KINDS = _byte_kinds()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Suffixes:
    """The suffixes of a block of texts, up to ``longest`` words each.

    ``keys[k]`` holds the word k places after each suffix's start as its place in
    ``vocabulary`` plus one, and zero past the end of a piece of text.
    """

    def __init__(self, column: pa.Array, longest: int):
        data, rows = text_bytes(column)
        kind = KINDS[data]
        breaks = (kind == END).astype(np.int32)
        breaks[rows[:-1][rows[:-1] < rows[1:]]] += 1
        pieces = np.cumsum(breaks, dtype=np.int32)
        inside = kind == 0
        starts = np.flatnonzero(inside & (~np.r_[False, inside[:-1]] | (breaks > 0)))
        lengths = np.cumsum(inside, dtype=np.int32)
        offsets = np.r_[lengths[starts] - 1, inside.sum()].astype(np.int64)
        letters = LOWER[data[inside]]
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        self.rows = np.searchsorted(rows, starts, "right") - 1
        self.vocabulary = words.dictionary
        codes, pieces = words.indices.to_numpy() + 1, pieces[starts]
        self.keys = np.zeros((longest, len(codes)), np.int32)
        for k in range(min(longest, len(codes))):
            upto = len(codes) - k
            self.keys[k, :upto] = np.where(pieces[k:] == pieces[:upto], codes[k:], 0)

    def prefixes(self) -> Iterator[np.ndarray]:
        """Hashes of the suffixes' first word, first two words and so on."""
        hashes = np.r_[np.uint64(0), split_words(self.vocabulary, lower=False).hashes]
        found = np.zeros(self.keys.shape[1], np.uint64)
        for key in self.keys:
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) + hashes[key] + np.uint64(1))
            yield found


def frequent_prefixes(keys: np.ndarray, least: int, weights: np.ndarray | None = None,
                      whole_from: int = 1) -> Iterator[tuple[tuple[int, ...], int]]:
    """Each prefix of the suffixes with its count, by multikey three-way quicksort.

    Prefixes of ``whole_from`` words or more come only with ``least`` occurrences or more;
    shorter ones, whose other occurrences are elsewhere, come always. ``weights`` says how
    often each suffix counts.
    """
    def size(pointers: np.ndarray) -> int:
        return len(pointers) if weights is None else int(weights[pointers].sum())

    parts = [(np.arange(keys.shape[1], dtype=np.int32), 0, ())]
    while parts:
        pointers, level, prefix = parts.pop()
        if not len(pointers) or (level + 1 >= whole_from and size(pointers) < least):
            continue
        key = keys[level][pointers]
        pivot = key[len(key) // 2]
        less, equal = key < pivot, key == pivot
        parts.append((pointers[less], level, prefix))
        parts.append((pointers[~(less | equal)], level, prefix))
        if pivot:
            inner, phrase = pointers[equal], (*prefix, int(pivot))
            count = size(inner)
            if count >= least or level + 1 < whole_from:
                yield phrase, count
                if level + 1 < len(keys):
                    parts.append((inner, level + 1, phrase))


def _crowded_prefixes(texts: DataFrame, longest: int, shards: int) -> list[np.ndarray]:
    """For each length but the last, buckets of prefixes that would fill much of a shard."""
    buckets = 64 * shards

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_bytes=BLOCK_BYTES):
                prefixes = Suffixes(part.column("text"), longest - 1).prefixes()
                for length, hashes in enumerate(prefixes):
                    sizes = np.bincount((hashes % np.uint64(buckets)).astype(np.int64))
                    filled = np.flatnonzero(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(filled), length)), pa.array(filled),
                         pa.array(sizes[filled])], ["length", "bucket", "n"])

    found = (texts.select("text").sample(SAMPLED_SHARE, seed=1)
             .mapInArrow(measure, "length long, bucket long, n long")
             .groupBy("length", "bucket").agg(F.sum("n").alias("n")))
    found = materialize(found, "prefix sizes")
    total = found.filter("length = 0").agg(F.sum("n")).first()[0] or 0
    crowded = found.filter(F.col("n") * 4 * shards > total).collect()
    return [np.array([r.bucket for r in crowded if r.length == k], np.uint64)
            for k in range(longest - 1)]


def _code_type(words: int) -> np.dtype:
    """The smallest type that numbers so many words from 1."""
    return np.min_scalar_type(int(words))


def _route(texts: DataFrame, longest: int, shards: int) -> DataFrame:
    """The suffixes of all texts, packed for each language and shard."""
    crowded = _crowded_prefixes(texts, longest, shards)

    def pack(suffixes: Suffixes, langs: pa.DictionaryArray) -> Iterator[tuple]:
        count = suffixes.keys.shape[1]
        depth, place = np.zeros(count, np.int64), np.zeros(count, np.uint64)
        for length, hashes in enumerate(suffixes.prefixes(), 1):
            light = depth == 0
            if length < longest:
                buckets = hashes % np.uint64(64 * shards)
                light &= ~np.isin(buckets, crowded[length - 1])
            depth[light], place[light] = length, hashes[light]
        shard = (mix(place) % np.uint64(shards)).astype(np.int64)
        lang = langs.indices.to_numpy()[suffixes.rows].astype(np.int64)
        group = (lang * (longest + 1) + depth) * shards + shard
        order = np.argsort(group, kind="stable")
        cuts = np.r_[np.flatnonzero(np.diff(group[order], prepend=-1)), count]
        local = np.zeros(len(suffixes.vocabulary) + 1, np.int64)
        used = np.zeros(len(local), bool)
        for a, b in pairwise(cuts.tolist()):
            own, first = suffixes.keys[:, order[a:b]], order[a]
            weights = b""
            if depth[first] == longest:
                # These may be copies of one passage: send each suffix once.
                own, copies = np.unique(own, axis=1, return_counts=True)
                weights = copies.astype(np.int64).tobytes()
            used[own] = True
            used[0] = False
            words = np.flatnonzero(used)
            used[words] = False
            local[words] = np.arange(1, len(words) + 1)
            yield (langs.dictionary[int(lang[first])].as_py(), int(shard[first]), int(depth[first]),
                   "\n".join(suffixes.vocabulary.take(pa.array(words - 1)).to_pylist()),
                   local[own].astype(_code_type(len(words))).tobytes(), weights)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "shard", "depth", "words", "keys", "weights"]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
        for batch in batches:
            for part in slices(batch, "text", max_bytes=BLOCK_BYTES):
                packed = list(pack(Suffixes(part.column("text"), longest),
                                   part.column("lang").dictionary_encode()))
                if packed:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*packed), kinds, strict=True)], names)

    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    return texts.select(lang, "text").mapInArrow(route, ROUTED)


def count_phrases(texts: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Count the phrases of each language that occur ``least`` times or more.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and
    tabs, with A-Z in lower case. Returns lang, phrase (space-joined), words (1 to
    ``longest``) and n; the row with an empty phrase and no words has the number of all words
    of its language. A null lang counts as ``und``; a null text is empty.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def count(key: tuple, table: pa.Table) -> pa.Table:
        lang, _, depth = (k.as_py() for k in key)
        lists = pc.split_pattern(table.column("words").combine_chunks(), "\n")
        words = lists.flatten().dictionary_encode()
        codes, ends = words.indices.to_numpy() + 1, lists.offsets.to_numpy()
        keys = [np.r_[np.int32(0), codes[a:b]][np.frombuffer(k.as_py(), _code_type(b - a))]
                .reshape(longest, -1)
                for a, b, k in zip(ends[:-1], ends[1:], table.column("keys"), strict=True)]
        keys = np.hstack(keys)
        weights = (np.frombuffer(b"".join(table.column("weights").to_pylist()), np.int64)
                   if depth == longest else None)
        vocabulary = words.dictionary.to_pylist()
        total = keys.shape[1] if weights is None else int(weights.sum())
        found = [("", 0, total)]
        for phrase, n in frequent_prefixes(keys, least, weights, depth):
            found.append((" ".join(vocabulary[w - 1] for w in phrase), len(phrase), n))
        phrases, lengths, counts = zip(*found, strict=True)
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                         "phrase": pa.array(phrases, pa.string()),
                         "words": pa.array(lengths, pa.int32()), "n": pa.array(counts, pa.int64())})

    routed = _route(texts, longest, shards)
    counted = routed.groupBy("lang", "shard", "depth").applyInArrow(count, COUNTED)
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("words") == 0)))


def _exact(count: Column | str) -> Column:
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)")


def _words(first: Column, count: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(texts: DataFrame, least: int = 30, longest: int = 4, best: int = 2000,
                 contained_percent: int = 80) -> DataFrame:
    """The phrases of each language whose parts occur together rather than apart.

    A phrase of ``a`` occurrences, cut in two parts of ``l`` and ``r``, scores
    ``2000000 * a / (l + r)``, rounded down, at the cut with the lowest score (of equal ones
    the first). Phrases within a longer one that has ``contained_percent`` of their
    occurrences or more are left out. Reads text and lang; see :func:`count_phrases` for how
    texts are split and nulls are taken. Repeated rows count each.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for the
    ``best`` phrases of each language, ties to the more frequent and then to the phrase that
    comes first. A table without phrases gives an empty result.
    """
    counts = materialize(count_phrases(texts, least, longest), "phrase counts")
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    cut, left = F.col("part.cut"), F.col("part.left")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("cut"), F.lit(True).alias("left"), _words(F.lit(1), k).alias("phrase")),
        F.struct(k.alias("cut"), F.lit(False).alias("left"),
                 _words(k + 1, F.col("words") - k).alias("phrase"))))
    parts = (phrases.select("lang", "phrase", "a", F.explode(F.flatten(cuts)).alias("part"))
             .join(counts.select("lang", F.col("phrase").alias("own"), "n").alias("parts"),
                   (F.col("parts.lang") == phrases["lang"]) & (F.col("own") == F.col("part.phrase")))
             .select(phrases["lang"], phrases["phrase"], "a", "part", "n"))
    sides = [F.max(F.when((cut == k) & (left == side), F.col("n"))).alias(f"{name}{k}")
             for k in range(1, longest) for name, side in (("l", True), ("r", False))]
    score = "CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l{0} AS DECIMAL(20,0)) + r{0})"
    scored = parts.groupBy("lang", "phrase", "a").agg(*sides).withColumn("cut", F.array_min(F.array(*(
        F.when(F.col(f"l{k}").isNotNull(), F.struct(
            F.expr(score.format(k)).alias("score"),
            F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in range(1, longest)))))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda at: _words(at, length))))
    longer = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    apart = F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * contained_percent)
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(apart).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score",
        F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)).alias("ranking"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for groups in (["lang", "ranking"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        kept = kept.withColumn("rank", rank).filter(F.col("rank") <= best)
    totals = counts.filter("words = 0").select("lang", "n")
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in the documents of each language."""
    return collocations(read_table(spark, source_dir, "documents"))
