"""Collocations against a plain version that counts every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from capstan.llm import collocations as C

WORDS = ["the", "of", "The", "one", "way", "é", "a|b", "x\xa0y", "İ", "red"]


def _phrase_counts(rows, longest):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    return counts, totals


def _plain(rows, least, longest, best, percent):
    found = []
    counts, totals = _phrase_counts(rows, longest)
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        within = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if 100 * a >= percent * phrases[p[i:i + k]]}
        ranked = []
        for phrase in phrases.keys() - within:
            a = phrases[phrase]
            score, k = min((2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), own[phrase[:k]], own[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found)


@pytest.fixture
def rows():
    draw = random.Random(7)
    texts = [("".join(w + draw.choice("  \t .\n") for w in draw.choices(WORDS, range(10, 0, -1),
                                                                         k=draw.randint(0, 60))),
              draw.choice(["en", "fr", None, "und"])) for _ in range(300)]
    passage = "one way of the red word"
    return texts + [(passage, "en")] * 200 + [(None, "en"), ("", None), (". !", "de"),
                                              ("the of " * 20_000, "fr")]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5000])
def test_same_as_with_every_phrase_counted(spark, rows, monkeypatch, shard_bytes):
    """Small shards part frequent words, pairs and passages."""
    monkeypatch.setattr(C, "SHARD_BYTES", shard_bytes)
    frame = spark.createDataFrame([(*r, 1, "own") for r in rows],
                                  "text string, lang string, n long, phrase string").repartition(4)
    found = sorted(map(tuple, C.collocations(frame, 5, 4, 40, 80).collect()))
    assert found == _plain(rows, 5, 4, 40, 80)


def test_tables_without_phrases(spark):
    frame = spark.createDataFrame([(None, "en"), ("once only", "en")], "text string, lang string")
    assert C.collocations(frame).count() == 0
    assert C.collocations(frame.filter("false")).count() == 0


def test_sort_counts_every_prefix():
    draw = np.random.default_rng(2)
    keys = draw.integers(0, 4, (3, 500)).astype(np.int32)
    weights = draw.integers(1, 3, 500)
    expected = Counter()
    for column, weight in zip(keys.T.tolist(), weights.tolist(), strict=True):
        for k in range(1, 4):
            if 0 in column[:k]:
                break
            expected[tuple(column[:k])] += weight
    found = dict(C.frequent_prefixes(keys, 20, weights))
    assert found == {p: n for p, n in expected.items() if n >= 20}
    parted = dict(C.frequent_prefixes(keys, 20, weights, whole_from=3))
    assert parted == {p: n for p, n in expected.items() if n >= 20 or len(p) < 3}
