"""Keyed merges of change batches equal a full rebuild and are idempotent."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from capstan.operators import keyed_tables
from capstan.operators.keyed_tables import refresh_keys, store_by_key, stored_layers
from capstan.operators.tables import RETENTION, ensure_database
from capstan.plans import bom as B
from capstan.plans import equipment as EQ
from capstan.plans import refresh
from capstan.plans.refresh import (
    BOM_UPSERT_KEYS,
    MASTER_UPSERT_COLUMNS,
    export_partitioned,
    merge_bom_changes,
    merge_equipment_changes,
)
from capstan.sources.tables import DECLARED_SCHEMAS
from tests.conftest import data_dir, rows_of_spark

CUT = "2025-07-01 00:00:00"


def _before(df, cut=CUT):
    return df.filter(F.col("recordstamp") < F.lit(cut).cast("timestamp_ntz"))


def _after(df, cut=CUT):
    return df.filter(F.col("recordstamp") >= F.lit(cut).cast("timestamp_ntz"))


def test_equipment_merge_equals_rebuild_and_is_idempotent(spark):
    src = data_dir("odd")
    equz, eqkt, equi = (spark.read.parquet(f"{src}/{t}.parquet") for t in ("equz", "eqkt", "equi"))
    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.equipment_master"
    base, late = _before(equz), _after(equz)
    store_by_key(EQ.equipment_master(base, eqkt, equi).select(*MASTER_UPSERT_COLUMNS), target,
                 ["equnr"])
    merge_equipment_changes(spark, target, equz, eqkt, equi, late)
    once = rows_of_spark(spark.table(target))
    merge_equipment_changes(spark, target, equz, eqkt, equi, late)
    assert rows_of_spark(spark.table(target)) == once
    assert once == rows_of_spark(EQ.equipment_master(equz, eqkt, equi).select(*MASTER_UPSERT_COLUMNS))


def test_bom_merge_equals_rebuild_and_is_idempotent(spark):
    _merge_boms_twice(spark, CUT)


def test_bom_merge_of_many_late_changes_equals_rebuild(spark):
    late = _merge_boms_twice(spark, "2024-10-01 00:00:00")
    assert all(rows.count() > 1000 for rows in late)


def _merge_boms_twice(spark, cut):
    sp = B.SpareParts(spark, data_dir("odd"))
    structure = sp.structure()
    tables = {n: getattr(sp, n) for n in ("eqst", "a909", "konp", "inob", "ausp", "mbew", "stpo", "stas")}
    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.bom_items"

    def items(stpo, stas):
        return B.bom_items(B.bom_links(tables["eqst"], structure), B.latest_bom_items(stpo),
                           B.live_bom_status(stas), tables["a909"], tables["konp"],
                           tables["inob"], tables["ausp"], tables["mbew"])
    early = [_before(tables[t], cut) for t in ("stpo", "stas")]
    late = [_after(tables[t], cut) for t in ("stpo", "stas")]
    store_by_key(items(*early), target, BOM_UPSERT_KEYS)
    changes = dict(zip(("stpo", "stas"), late, strict=True))
    merge_bom_changes(spark, target, structure, tables, changes)
    once = rows_of_spark(spark.table(target))
    merge_bom_changes(spark, target, structure, tables, changes)
    assert rows_of_spark(spark.table(target)) == once
    assert once == rows_of_spark(items(tables["stpo"], tables["stas"]))
    return late


@pytest.mark.parametrize("name, column", [("a909", "datab"), ("konp", "kbetr"), ("inob", "cuobj"),
                                          ("ausp", "atflv"), ("mbew", "stprs"), ("eqst", "stlnr")])
def test_changes_to_lookups_reach_the_stored_items(spark, name, column):
    """Every third row is changed or gone; the stored items equal a rebuild."""
    sp = B.SpareParts(spark, data_dir("odd"))
    structure = sp.structure()
    before = {n: getattr(sp, n) for n in ("eqst", "a909", "konp", "inob", "ausp", "mbew", "stpo", "stas")}
    share = F.pmod(F.xxhash64(*before[name].columns), F.lit(6))
    kind = before[name].schema[column].dataType
    other = F.lit("7").cast(kind) if column != "stlnr" else F.lit(before["stpo"].first()["stlnr"])
    changed = before[name].filter(share == 0).withColumn(column, other)
    after = before | {name: before[name].filter(share > 1).unionByName(changed)}

    def items(tables):
        return B.bom_items(B.bom_links(tables["eqst"], structure), B.latest_bom_items(tables["stpo"]),
                           B.live_bom_status(tables["stas"]), *(
                               tables[t] for t in ("a909", "konp", "inob", "ausp", "mbew")))
    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.bom_items"
    store_by_key(items(before), target, BOM_UPSERT_KEYS)
    old = rows_of_spark(spark.table(target))
    merge_bom_changes(spark, target, structure, after,
                      {name: before[name].filter(share <= 1).unionByName(changed)})
    now = rows_of_spark(spark.table(target))
    assert now == rows_of_spark(items(after)) and now != old


@pytest.mark.parametrize("few", [0, 100])
def test_only_items_of_linked_boms_are_merged(spark, monkeypatch, few):
    """Changes to a BOM without links store nothing; those to a linked one come with its rows,
    whether the affected items are few or many."""
    monkeypatch.setattr(refresh, "FEW_ITEMS", few)

    def table(name, *rows):
        schema = DECLARED_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)

    def item(bom, node, version, material):
        return {"stlty": "E", "stlnr": bom, "stlkn": node, "stpoz": version, "postp": "L",
                "idnrk": material, "clszu": ""}

    def status(bom, node, version, flag):
        return {"stlty": "E", "stlnr": bom, "stlal": "01", "stlkn": node, "stasz": version,
                "lkenz": flag}
    structure = spark.createDataFrame([("Q1", "tree")], "equip_limiter string, level1 string")
    tables = {n: table(n) for n in ("a909", "konp", "inob", "ausp", "mbew")} | {
        "eqst": table("eqst", {"equnr": "Q1", "stlan": "4", "stlnr": "linked"},
                      {"equnr": "Q2", "stlan": "4", "stlnr": "other"}),
        "stpo": table("stpo", *(item(b, n, "1", "old") for b in ("linked", "other") for n in "123")),
        "stas": table("stas", *(status(b, n, "1", "") for b in ("linked", "other") for n in "123"))}
    links = B.bom_links(tables["eqst"], structure)
    db = f"merge_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.bom_items"
    latest, live = B.linked_items_and_status(links, tables["stpo"], tables["stas"])
    store_by_key(B.bom_items(links, latest, live, *(
        tables[t] for t in ("a909", "konp", "inob", "ausp", "mbew"))), target, BOM_UPSERT_KEYS)

    def merge(**changes):
        tables.update({name: tables[name].unionByName(rows) for name, rows in changes.items()})
        merge_bom_changes(spark, target, structure, tables, changes)
        return sorted(map(tuple, spark.table(target).select("bom_item_node_number", "material").collect()))
    before = stored_layers(spark, target)
    assert merge(stpo=table("stpo", item("other", "1", "2", "new"))) == [
        ("1", "old"), ("2", "old"), ("3", "old")]
    assert stored_layers(spark, target) == before
    assert merge(stpo=table("stpo", *(item(b, "1", "3", "new") for b in ("linked", "other"))),
                 stas=table("stas", *(status(b, "2", "2", "X") for b in ("linked", "other")))) == [
        ("1", "new"), ("3", "old")]
    keys = spark.table(f"{before.name}_keys").select("bill_of_material", "bom_item_node_number")
    assert sorted(map(tuple, keys.collect())) == [("linked", "1"), ("linked", "2")]


def test_export_replaces_rows_and_keeps_plant_codes(spark, tmp_path):
    db = f"export_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    root, results = tmp_path / "items", []
    exports = [("a", "0110"), ("b", None)], [("c", "0110"), ("c", "0110"), ("d", None)]
    for rows in exports:
        results.append(export_partitioned(spark.createDataFrame(rows, "item string, plant string"),
                                          str(root), f"{db}.items", "plant"))
        current = root / (root / "CURRENT").read_text()
        assert spark.read.parquet(str(current)).count() == len(rows)
    for got, rows in zip(results, exports, strict=True):
        assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    spark.conf.set(RETENTION, "0")
    try:
        export_partitioned(results[1], str(root), f"{db}.items", "plant")
    finally:
        spark.conf.unset(RETENTION)
    tables = [t.name for t in spark.catalog.listTables(db)
              if t.tableType != "VIEW" and not t.isTemporary]
    assert len([p for p in root.iterdir() if p.is_dir()]) == len(tables) == 2


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "k string, v int")


def _bytes(spark, frame):
    return sum(os.path.getsize(unquote(urlparse(f).path)) for f in frame.inputFiles())


def test_merges_write_what_changed_and_earlier_results_stay(spark):
    db = f"keyed_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.stored"
    rows = spark.range(200_000).selectExpr("cast(id as string) k", "xxhash64(id) v")
    stored = store_by_key(rows, target, ["k"])
    files = set(stored.inputFiles())
    spread = rows.filter("pmod(xxhash64(k), 100) = 0").selectExpr("k", "1L v")
    merged = refresh_keys(spark, target, spread, spread.select("k"))
    new = [f for f in merged.inputFiles() if f not in files]
    assert files < set(merged.inputFiles())
    assert sum(os.path.getsize(urlparse(f).path) for f in new) < 0.05 * _bytes(spark, stored)
    assert merged.filter("v = 1").count() == spread.count() > 1000 and merged.count() == 200_000
    refresh_keys(spark, target, spread.limit(0), rows.select("k"))
    assert spark.table(target).count() == 0
    assert stored.filter("v = 1").count() == 0 and stored.count() == merged.count() == 200_000


def test_any_order_of_merges_equals_a_plain_table(spark):
    """Layers are folded on the way; nothing expired stays."""
    db = f"keyed_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target, draw = f"{db}.stored", random.Random(3)
    plain = {str(k): [k] for k in range(30)} | {None: [-1, -1]}
    spark.conf.set(RETENTION, "0")
    try:
        store_by_key(_keyed(spark, [(k, v) for k, vs in plain.items() for v in vs]), target, ["k"])
        for step in range(12):
            keys = draw.sample([None, *map(str, range(40))], draw.choice([1, 1, 2, 9]))
            change = {k: [step] * draw.choice([0, 1, 2]) for k in keys}
            plain |= change
            refresh_keys(spark, target, _keyed(spark, [(k, v) for k, vs in change.items() for v in vs]
                                               + [("elsewhere", 0)]),
                         _keyed(spark, [(k, 0) for k in keys]).select("k"))
            found = Counter(map(tuple, spark.table(target).collect()))
            assert found == Counter((k, v) for k, vs in plain.items() for v in vs)
    finally:
        spark.conf.unset(RETENTION)
    layers = keyed_tables.stored_layers(spark, target)
    sizes = [layers.sizes[n] for n in sorted(layers.sizes)]
    assert all(sizes[i] > sum(sizes[i + 1:]) for i in range(len(sizes))) and len(sizes) < 6
    place = spark.catalog.getDatabase(db).locationUri.removeprefix("file:")
    assert len(os.listdir(place)) <= len(sizes) + 3


@pytest.mark.parametrize("step", ["_add_layer", "_publish"])
def test_a_stopped_merge_leaves_the_old_rows(spark, monkeypatch, step):
    db = f"keyed_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.stored"
    store_by_key(_keyed(spark, [("a", 1), ("b", 2)]), target, ["k"])
    change = _keyed(spark, [("a", 10)])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(keyed_tables, step, stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_keys(spark, target, change, change)
    assert sorted(map(tuple, spark.table(target).collect())) == [("a", 1), ("b", 2)]
    refresh_keys(spark, target, change, change)
    assert sorted(map(tuple, spark.table(target).collect())) == [("a", 10), ("b", 2)]
