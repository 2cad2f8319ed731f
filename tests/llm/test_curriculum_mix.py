"""Targets against repeated sharing, and the mix against its promises."""

import random

import pytest
from pyspark.sql import functions as F

from capstan.llm.curriculum_mix import mix_documents, mixed_corpus, source_targets

SCHEMA = "doc_id long, text string, source string, size string, draw int"


def _shared(sizes, weights):
    """Share by weight, cut at three times the size, and share the excess again."""
    target = dict.fromkeys(sizes, 0.0)
    excess = float(sum(sizes.values()))
    while excess > 1e-9:
        open_ = [s for s in sizes if target[s] < 3 * sizes[s] - 1e-9]
        if not open_:
            break
        whole = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += excess * weights[s] / whole
        excess = sum(max(0, target[s] - 3 * sizes[s]) for s in open_)
        target.update({s: min(target[s], 3 * sizes[s]) for s in open_})
    return target


def test_targets(spark):
    draw = random.Random(7)
    for case in range(6):
        sizes = {f"s{i}": draw.choice([0, 1, 10, 500, 90_000]) for i in range(draw.randint(1, 9))}
        weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(sizes)}
        frame = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()],
                                      "source string, source_size long, weight double")
        found = {r.source: r.target for r in source_targets(frame).collect()}
        assert found == pytest.approx(_shared(sizes, weights), abs=1e-3), case


def _documents(spark):
    draw = random.Random(8)
    rows = [(i, "wörd\t" * draw.randint(1, 60), draw.choice(["b", "b", "b", "b", "a", "c", None]), "x", 1)
            for i in range(1500)]
    rows += [(2000, None, "a", "x", 1), (2001, " ", "empty", "x", 1), (None, "no id", "c", "x", 1),
             (2003, "twice", "c", "x", 1), (2003, "twice", "c", "x", 1)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_mix_meets_its_targets(spark):
    rows, frame = _documents(spark)
    found = mix_documents(frame).collect()
    source = {r[0]: r[2] for r in rows}
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted(
        (i or -1, len((t or "").split())) for i, t, *_ in rows)
    sizes, targets, taken, positions = {}, {}, {}, {}
    for r in found:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        targets[s] = r.target
        taken[s] = taken.get(s, 0) + r.taken
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
        positions.setdefault(s, []).extend(r.positions)
    order = ["a", "b", "c", "empty", None]
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(order)}
    assert targets == pytest.approx(_shared(sizes, weights), abs=1e-3)
    assert all(abs(taken[s] - targets[s]) <= 30 for s in order)
    assert sum(positions["a"]) / len(positions["a"]) < 0.47  # weighs less and less
    assert sum(positions["c"]) / len(positions["c"]) > 0.53
    again = mix_documents(frame.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_corpus_is_in_training_order(spark):
    _, frame = _documents(spark)
    uses = {(r.doc_id, r.size): r.positions for r in mix_documents(frame).collect()}
    mixed = mixed_corpus(frame)
    assert mixed.columns == frame.columns
    rows = [(r.doc_id, len(r.text.split())) for r in mixed.collect()]
    once = [k for k in rows if k[0] != 2003]
    assert once == [k for _, k in sorted((p, k) for k, v in uses.items() if k[0] != 2003 for p in v)]
    assert mixed_corpus(frame.filter("false")).count() == 0
    assert mix_documents(frame.filter("doc_id = 2001")).first().taken == 0


def test_documents_without_id_meet_their_targets(spark):
    """Texts of equal length in two sources, none with a doc_id."""
    rows = [(None, f"{i:04} " * 4, source) for source, count in (("a", 100), ("b", 300)) for i in range(count)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {r.source_size: r.target for r in mix_documents(documents).collect()}
    taken = {r.source: r.n * 4 for r in mixed_corpus(documents).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(taken["a"] - targets[400]) <= 4 and abs(taken["b"] - targets[1200]) <= 4
