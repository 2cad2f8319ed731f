"""Hierarchy walk, level spreading and tree filtering: hand-derived cases and a
comparison of the walk with a plain depth-first search."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from capstan.operators import hierarchy as H
from capstan.operators.components import connected_components
from capstan.operators.keyed_tables import store_by_key
from capstan.operators.tables import ensure_database
from capstan.plans import equipment as EQ
from capstan.plans.refresh import merge_hierarchy_changes
from tests.conftest import rows_of_spark

NODES = "equnr string, parent string, node_desc string"


def _node(i, parent, text):
    return (str(i), None if parent is None else str(parent),
            None if text is None else f"{i} {text}")


def forest_rows():
    rows = [_node(1, None, "Spare Part Products"), _node(2, 1, "Pump"), _node(3, 2, "Seal"),
            _node(10, None, "Spare Part Products"), _node(11, 10, "Valve"),
            _node(20, None, "Spare Part Products Eiffel"), _node(21, 20, "a"), _node(22, 20, "b"),
            _node(30, None, "spare part products"), _node(31, 30, "a"), _node(32, 30, "b"),
            _node(40, 99, "Orphan"), _node(50, 51, "Loop"), _node(51, 50, "Loop"),
            _node(4, 1, "In/Out"), (str(5), "1", None), _node(6, 5, "Bolt")]
    # A qualifying chain of 18 nodes.
    rows.append(_node(100, None, "Spare Part Products chain"))
    rows += [_node(100 + i, 100 + i - 1, f"n{i}") for i in range(1, 18)]
    return rows


@pytest.fixture(scope="module")
def walk(spark):
    return EQ.hierarchy_walk(spark.createDataFrame(forest_rows(), NODES))


def test_paths_and_levels(spark, walk):
    paths = {r.equnr: r for r in EQ.hierarchy_paths(walk).collect()}
    assert paths["3"].path == "/1 Spare Part Products/2 Pump/3 Seal"
    assert paths["3"].depth == 3 and paths["3"].root_equnr == "1"
    assert not {"40", "50", "51"} & set(paths)
    levels = {r.equnr: r for r in EQ.hierarchy_levels(walk).collect()}
    assert levels["3"].level4 is None
    assert (levels["4"].level2, levels["4"].level3) == ("4 In", "Out")
    assert (levels["6"].level2, levels["6"].level3) == ("", "6 Bolt")
    assert levels["117"].level16 == levels["115"].level16 == "115 n15"


def test_tree_filter_and_structure(spark, walk):
    trees = {r.level1: (r.nodes_in_tree, r.qualifies)
             for r in EQ.tree_filter(EQ.hierarchy_levels(walk)).collect()}
    assert trees["1 Spare Part Products"] == (6, True)
    assert trees["10 Spare Part Products"] == (2, False)
    assert trees["20 Spare Part Products Eiffel"] == (3, False)
    assert trees["30 spare part products"] == (3, False)
    assert trees["100 Spare Part Products chain"] == (18, True)


def test_overflow_and_elements(spark, walk):
    elements = H.path_elements(walk, "equnr").filter(F.col("equnr") == "117").collect()
    assert len(elements) == 18 and max(r.position for r in elements) == 18


def test_descendants_and_unreachable(spark, walk):
    desc = {r.equnr: (r.n_descendants, r.height)
            for r in H.descendant_counts(walk, "equnr").collect()}
    assert desc["1"] == (5, 2) and desc["3"] == (0, 0) and desc["100"] == (17, 17)
    nodes = spark.createDataFrame(forest_rows(), NODES).select("equnr", "parent")
    lost = {r.equnr: (r.reason, r.first_missing)
            for r in H.unreachable_nodes(nodes, walk, "equnr", "parent").collect()}
    assert lost == {"40": ("missing_parent", "99"), "50": ("cycle", None), "51": ("cycle", None)}


def test_walk_raises_past_depth_limit(spark):
    rows = [_node(0, None, "root")] + [_node(i, i - 1, "x") for i in range(1, 8)]
    with pytest.raises(H.HierarchyTooDeep):
        H.walk_forest(spark.createDataFrame(rows, NODES), "equnr", "parent", "node_desc",
                      max_depth=5).count()


def dfs_paths(rows):
    children = {}
    for i, p, label in rows:
        children.setdefault(p, []).append((i, label))
    out = {}
    stack = [(i, label, 1, "/" + (label or "")) for i, p, label in rows if p is None]
    while stack:
        i, label, depth, path = stack.pop()
        out[i] = (depth, path)
        for c, lab in children.get(i, []):
            stack.append((c, lab, depth + 1, path + "/" + (lab or "")))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_walk_matches_depth_first_search(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, 300):
        parent = None if rnd.random() < 0.05 else str(rnd.randrange(0, i + 40))
        rows.append((str(i), parent, None if rnd.random() < 0.1 else f"n{i}"))
    got = {r.equnr: (r.depth, r.path) for r in H.walk_forest(
        spark.createDataFrame(rows, NODES), "equnr", "parent", "node_desc").collect()}
    assert got == dfs_paths(rows)


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [str(i) for i in range(200)]
    edges = [(str(rnd.randrange(200)), str(rnd.randrange(200))) for _ in range(150)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.id: (r.component, r.component_size) for r in got.collect()} == want


def test_model_family_cases(spark):
    df = spark.createDataFrame([("SGT 800 B1",), ("",), ("X1",), (None,), ("sgt 800",)], "typbz string")
    got = [r.m for r in df.select(EQ.model_family("typbz").alias("m")).collect()]
    assert got == ["SGT800B", "", "Other", "Other", "Other"]


def classify_by_walking_up(rows):
    """Reference: follow parents upward from every node no root reaches."""
    parent = {i: p for i, p, _ in rows}
    reached = set(dfs_paths(rows))
    out = {}
    for i, p, _ in rows:
        if i in reached:
            continue
        seen, cur = {i}, p
        while True:
            if cur not in parent:
                out[i] = ("missing_parent", cur)
                break
            if cur in seen:
                out[i] = ("cycle", None)
                break
            seen.add(cur)
            cur = parent[cur]
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_unreachable_matches_walking_up(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(1, 250):
        r = rnd.random()
        parent = None if r < 0.05 else str(rnd.randrange(1, 320))
        rows.append((str(i), parent, f"n{i}"))
    nodes = spark.createDataFrame(rows, NODES)
    walk = H.walk_forest(nodes, "equnr", "parent", "node_desc")
    got = {r.equnr: (r.reason, r.first_missing) for r in H.unreachable_nodes(
        nodes.select("equnr", "parent"), walk, "equnr", "parent").collect()}
    assert got == classify_by_walking_up(rows)


@pytest.mark.parametrize("seed", [6, 7])
def test_descendants_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = [(str(i), None if i < 4 or rnd.random() < 0.03 else str(rnd.randrange(0, i)), f"n{i}")
            for i in range(0, 200)]
    walk = H.walk_forest(spark.createDataFrame(rows, NODES), "equnr", "parent", "node_desc")
    got = {r.equnr: (r.n_descendants, r.height) for r in H.descendant_counts(walk, "equnr").collect()}
    children = {}
    for i, p, _ in rows:
        children.setdefault(p, []).append(i)

    def below(i):
        n, h = 0, 0
        for c in children.get(i, []):
            cn, ch = below(c)
            n, h = n + cn + 1, max(h, ch + 1)
        return n, h
    assert got == {i: below(i) for i in got}
    assert set(got) == set(dfs_paths(rows))


def test_level_columns_equal_explode_and_pivot(spark):
    rnd = random.Random(8)
    paths = []
    for i in range(120):
        parts = ["".join(rnd.choice("ab /") for _ in range(rnd.randrange(0, 4)))
                 for _ in range(rnd.randrange(1, 20))]
        paths.append((str(i), "/" + "/".join(parts)))
    df = spark.createDataFrame(paths, "equnr string, path string")
    spread = H.level_columns(df, n=16)
    pivoted = (df.select("equnr", F.posexplode(F.split("path", "/")).alias("pos", "v"))
               .filter((F.col("pos") >= 1) & (F.col("pos") <= 16))
               .groupBy("equnr").pivot("pos", list(range(1, 17))).agg(F.first("v")))
    a = {r.equnr: tuple(r[f"level{i}"] for i in range(1, 17)) for r in spread.collect()}
    b = {r.equnr: tuple(r[str(i)] for i in range(1, 17)) for r in pivoted.collect()}
    assert a == b


@pytest.mark.parametrize("seed", range(3))
def test_changed_subtrees_walked_again_equal_a_full_walk(spark, seed):
    """Random moves, new, lost and relabelled nodes, with orphans, cycles and double rows."""
    draw = random.Random(seed)
    schema = "equnr string, parent string, node_desc string"
    ids = [f"n{i}" for i in range(60)]
    label = lambda n: draw.choice([None, f"{n} a", f"{n} b/c"])
    forest = {n: [(n, draw.choice([None, *ids[:i], "nowhere"]), label(n))] for i, n in enumerate(ids)}
    forest["n5"] *= 2
    forest["n7"].append(("n7", forest["n7"][0][1], "second label"))
    frame = lambda: spark.createDataFrame([r for rows in forest.values() for r in set(rows)], schema)
    db = f"walk_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.walk"
    store_by_key(EQ.hierarchy_walk(frame()), target, ["equnr"])
    for _ in range(3):
        changed = draw.sample([*ids, "new1", "new2"], 4)
        for n in changed:
            forest[n] = [] if draw.random() < 0.2 else [(n, draw.choice([None, *ids]), label(n))]
        merge_hierarchy_changes(spark, target, frame(), spark.createDataFrame([(n,) for n in changed], "equnr string"))
        wanted = EQ.hierarchy_walk(frame())
        assert rows_of_spark(spark.table(target).select(*wanted.columns)) == rows_of_spark(wanted)


def test_untouched_trees_are_not_walked_again(spark):
    nodes = spark.range(1000).selectExpr("cast(id as string) equnr", "cast(if(id < 10, null, id % 10) as string) parent",
                                         "'x' node_desc")
    moved = nodes.withColumn("parent", F.when(F.col("equnr") == "3", "4").otherwise(F.col("parent")))
    changed = nodes.filter("equnr = '3'").select("equnr")
    rows, again = H.walk_again(EQ.hierarchy_walk(nodes), moved, changed, "equnr", "parent", "node_desc")
    assert again.count() == rows.count() == 100
    assert {r.root for r in rows.select("root").collect()} == {"4"}


def test_descendants_of_a_deep_chain(spark):
    nodes = spark.range(300).selectExpr("id", "if(id = 0, null, id - 1) parent")
    found = H.descendant_counts(H.walk_forest(nodes, "id", "parent"), "id").collect()
    assert {(r.id, r.n_descendants, r.height) for r in found} == {(i, 299 - i, 299 - i) for i in range(300)}
