"""SimHash groups against all pairs of fingerprints."""

import random
import time

import xxhash

from capstan.llm.simhash_dedup import (BKTree, drop_near_duplicates, link_fingerprints,
                                       near_duplicate_groups, shard_links)

SCHEMA = "doc_id long, text string, fingerprint int"


def _plain_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, radius):
    """The smallest key reachable from each key over values within the radius."""
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_tree_finds_all_within_the_radius():
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(5)]
    values = {draw.choice(centres) ^ sum(1 << draw.randrange(64) for _ in range(4)) & (1 << 64) - 1
              for _ in range(300)}
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in list(values)[:50]:
        assert sorted(tree.search(v, 4)) == sorted(x for x in values if (x ^ v).bit_count() <= 4)


def test_groups_match_all_pairs(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("aeiklmnorstü") for _ in range(draw.randint(2, 6)))
    texts = []
    for _ in range(12):
        words = [word() for _ in range(draw.choice([3, 40, 400]))]
        texts.append(" ".join(words))
        for _ in range(5):
            words[draw.randrange(len(words))] = word()
            texts.append("\n".join(words).upper())
    texts += ["", None, " \t", "one", "one", "y" * 100_000, "again and " * 9_000]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    values = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    label = _groups(values, 4)
    found = {r.doc_id: (r.fingerprint, r.component_id)
             for r in near_duplicate_groups(frame).collect()}
    assert found == {i: (f"{values[i]:016x}", label[i]) for i in values}
    assert len(set(label.values())) < len(label)

    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_more_blocks_lose_no_link(spark):
    draw = random.Random(3)
    centre = draw.getrandbits(63)
    values = {i: v for i, v in enumerate({centre ^ sum({1 << draw.randrange(63) for _ in range(5)})
                                          for _ in range(150)})}
    frame = spark.createDataFrame([(v,) for v in values.values()], "fingerprint long")
    links = [tuple(r) for r in link_fingerprints(frame, 4, company=1).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    wanted = _groups(values, 4)
    label = {v: v for v in values.values()}
    for _ in values:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(set(label.values())) == len(set(wanted.values()))


def test_null_ids_and_empty_table(spark):
    frame = spark.createDataFrame([(None, "a b c d e", 1), (4, "a b c d e", 1), (None, "z", 1)], SCHEMA)
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert found == {(None, 4), (4, 4), (None, None)}
    assert {(r.doc_id, r.text) for r in drop_near_duplicates(frame).collect()} == {(4, "a b c d e"), (None, "z")}
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    """Repeated rows, copies without doc_id and different texts under one doc_id."""
    one, two, three = "the old house by the river", "seven boats sail at night", "nobody knows this song"
    rows = [(1, one, 1)] * 3 + [(2, one, 1), (2, two, 1)] + [(None, three, 1)] * 4 + [(None, one, 1)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, three), (1, one), (2, two)]


def _joined(values, links):
    label = {v: v for v in values}

    def head(v):
        while label[v] != v:
            v = label[v]
        return v
    for a, b in links:
        label[head(a)] = head(b)
    return {frozenset(g) for g in _by(values, head).values()}


def _by(values, key):
    groups = {}
    for v in values:
        groups.setdefault(key(v), set()).add(v)
    return groups


def test_shards_are_joined_as_by_all_pairs():
    draw = random.Random(6)
    for bits in (3, 6, 12):
        centres = [draw.getrandbits(64) for _ in range(4)]
        values = list({draw.choice(centres) ^ sum({1 << draw.randrange(64) for _ in range(bits)})
                       for _ in range(400)})
        pairs = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
        links = list(shard_links(values, 4))
        assert len(links) < len(values) and all((a ^ b).bit_count() <= 4 for a, b in links)
        assert _joined(values, links) == _joined(values, pairs)


def test_dense_groups_take_no_quadratic_time():
    draw = random.Random(7)
    centre = draw.getrandbits(64)
    values = list({centre ^ sum({1 << draw.randrange(64) for _ in range(4)}) for _ in range(50_000)})
    began = time.process_time()
    assert len(list(shard_links(values, 4))) == len(values) - 1
    assert time.process_time() - began < 60
