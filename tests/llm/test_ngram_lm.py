"""Language-model scores against a plain count over the same texts."""

import math
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from capstan.llm.elias_fano import EliasFano
from capstan.llm.ngram_lm import Level, score_texts
from capstan.llm.words import split_words

SCHEMA = "doc_id long, text string, training boolean, n_tokens string"
TEXTS = ["the cat sat on the mat", "The CAT sat\ton the\vhat", "", None, "ünï   cødé the cat",
         "x" * 300_000 + " the cat", "the cat " * 5_000, " \n ", "a", "unheard words"]


def test_elias_fano_finds_successors():
    draw = np.random.default_rng(5)
    for top in (1, 50, 10**4, 10**9, 1 << 62):
        values = np.unique(draw.integers(0, top, 2_000))
        wanted = np.r_[values, draw.integers(0, top, 2_000)]
        coded = EliasFano(values)
        place, equal = coded.successor(wanted)
        assert (place == np.searchsorted(values, wanted)).all()
        assert (equal == np.isin(wanted, values)).all()
        assert (coded[np.arange(len(values))] == values).all()


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\v\f\rabAZé  \x1c", max_size=30), max_size=6))
def test_words_split_like_bytes(texts):
    import pyarrow as pa

    words = split_words(pa.array(texts, pa.string()))
    plain = [w for t in texts for w in t.encode().lower().split()]
    assert np.diff(words.first).tolist() == [len(t.encode().split()) for t in texts]
    assert len(words.hashes) == len(plain)
    assert len(set(words.hashes.tolist())) == len(set(plain))
    assert len(set(zip(words.hashes.tolist(), plain, strict=True))) == len(set(plain))


def _plain_scores(texts, pair_weight=0.002, word_weight=1000.0):
    """The same model by dictionaries; ``texts`` are (text, training)."""
    tokens = [[0, 0, *(t or "").encode().lower().split(), 1] for t, _ in texts]
    known = [x for x, (_, training) in zip(tokens, texts, strict=True) if training]
    counts = Counter(tuple(x[i - n:i]) for x in known for n in (1, 2, 3)
                     for i in range(3, len(x) + 1))
    counts[0,] = counts[0, 0] = len(known)
    single = {w: n for (w, *more), n in counts.items() if not more and w != 0}
    total = sum(single.values())
    for x in tokens:
        base = score = 0.0
        for second, before, word in zip(x, x[1:], x[2:], strict=False):
            n = single.get(word, 0)
            base += math.log10((n + 0.1) / (total + 0.1 * (len(single) + 1)))
            share = (n - 0.1 if n else 0.1 * max(len(single), 1)) / max(total, 1)
            pairs = counts[before, word] + word_weight * share
            score += math.log10(
                (counts[second, before, word] + pair_weight * pairs)
                / (counts[second, before] + pair_weight * (counts[before,] + word_weight)))
        yield len(x) - 2, sum(w in single for w in x[2:]), total, base, score


def _check(spark, texts, **options):
    rows = [(i, t, training, "other column") for i, (t, training) in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    found = {r.doc_id: r for r in found.collect()}
    options.pop("shard_tokens", None)
    assert len(found) == len(texts)
    for i, (n, known, total, base, score) in enumerate(_plain_scores(texts, **options)):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (n, known, total)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(found[i].score, score, rel_tol=1e-4, abs_tol=1e-4 * n)


def test_scores_match_plain_counts(spark):
    _check(spark, [(t, i != 4 and i != 9) for i, t in enumerate(TEXTS)], pair_weight=0.3,
           word_weight=7.0)


def test_many_shards_and_frequent_words(spark):
    _check(spark, [(t, i % 4 > 0) for i, t in enumerate(TEXTS * 2)], shard_tokens=400)


def test_without_training_texts(spark):
    _check(spark, [("a b", False), (None, False)])


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_row_is_scored(spark):
    rows = [(1, "a b", True, ""), (1, "a b", True, ""), (1, "a c", True, ""), (None, "a b", None, ""),
            (None, None, None, ""), (2, "", False, "")]
    found = score_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    plain = list(_plain_scores([(t, bool(training)) for _, t, training, _ in rows]))
    got = sorted((r.doc_id or 0, r.n_tokens, round(r.base_score, 6), round(r.score, 3)) for r in found)
    assert got == sorted((row[0] or 0, n, round(base, 6), round(score, 3))
                         for row, (n, _, _, base, score) in zip(rows, plain, strict=True))


def test_levels_find_ids_only_below_their_parent():
    draw = np.random.default_rng(3)
    keys = np.unique(draw.integers(0, 1 << 12, 1_500))
    parents, ids = keys >> 6, (keys & 63).astype(np.uint64)
    values = draw.random(len(keys))
    level = Level(parents, 70, ids, values)
    asked = np.arange(70 << 6)
    places, found = level.find(np.r_[asked >> 6, -1], np.r_[asked & 63, 0].astype(np.uint64))
    assert (places >= 0).tolist() == [*np.isin(asked, keys).tolist(), False]
    assert np.abs(found - values).max() < 1e-4


def test_triples_predict_unseen_texts_better_than_pairs(spark):
    """Made-up texts in which a word follows from the two before it, not from one."""
    draw = np.random.default_rng(11)
    texts = []
    for _ in range(400):
        x = list(draw.integers(0, 12, 2))
        for _ in range(60):
            x.append((5 * x[-1] + 7 * x[-2] + int(draw.random() < 0.1)) % 12)
        texts.append(" ".join(f"w{i}" for i in x))
    rows = [(i, t, i % 5 > 0, "") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    triples, pairs = (
        score_texts(table, pair_weight=w).filter("doc_id % 5 = 0").agg({"score": "sum"}).first()[0]
        for w in (0.002, 1e6))
    assert triples > 0.6 * pairs
