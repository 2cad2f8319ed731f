"""Top-k search against all inner products."""

import numpy as np

from capstan.llm.segment_search import segment_statistics, top_k

SCHEMA = "vec_id long, vector array<long>, score string"


def _plain(rows, queries, k):
    out = set()
    pad = lambda v, n: v + [0] * (n - len(v))
    width = max((len(v) for _, v in rows + queries), default=0)
    for q, own in queries:
        scores = sorted((-int(np.dot(pad(own, width), pad(v, width))), i) for i, v in rows if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def test_statistics_bound_the_inner_product():
    draw = np.random.default_rng(2)
    a, b = draw.normal(size=(40, 13)), draw.normal(size=(50, 13))
    for n in (1, 2, 5, 13, 20):
        assert (segment_statistics(a, n) @ segment_statistics(b, n).T >= a @ b.T - 1e-9).all()


def test_matches_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.integers(-900, 900, (5, 16))
    rows = [(i, (centres[i % 5] + draw.integers(-80, 80, 16)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(2000, [5]), (2001, []), (2002, [0] * 16)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    odd = spark.createDataFrame([(None, [1], "x"), (3000, None, "x"), (3001, [1, None], "x")], SCHEMA)
    queries = [r for r in rows if r[0] % 50 == 0]
    for options in ({}, {"chunk_rows": 7, "block_rows": 5, "levels": (1, 2, 16)}):
        found = top_k(frame.union(odd), frame.union(odd).filter("vec_id % 50 = 0"), 10, **options)
        found = [tuple(r) for r in found.collect()]
        assert len(found) == len(set(found)) and set(found) == _plain(rows, queries, 10)


def test_few_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    two = spark.createDataFrame([(1, [3], ""), (2, [4], "")], SCHEMA)
    assert top_k(empty, empty).count() == top_k(empty, two).count() == top_k(two, empty).count() == 0
    assert {tuple(r) for r in top_k(two, two).collect()} == {(1, 1, 2, 12), (2, 1, 1, 12)}
