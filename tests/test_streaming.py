"""Streams over change files: any batching, restarts, late rows."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capstan.operators.keyed_tables import store_by_key
from capstan.operators.tables import ensure_database
from capstan.plans import bom as B
from capstan.sources.tables import DECLARED_SCHEMAS
from capstan.streaming import changes
from tests.conftest import data_dir, rows_of_spark


def _split_files(table: str, parts: int) -> str:
    """Copy a landing table into ``parts`` files, rows shuffled across them."""
    folder = tempfile.mkdtemp(prefix="changes-")
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    data = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    order = sorted(range(data.num_rows), key=lambda i: (i * 7919) % data.num_rows)
    data = data.take(order)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step),
                       os.path.join(folder, f"{table}.parquet", f"part-{i}.parquet"))
    return folder


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_latest_items_stream_equals_batch(spark, per_trigger):
    folder = _split_files("stpo", 5)
    db = f"s_{uuid.uuid4().hex[:8]}"
    got = changes.stream_latest_bom_items(spark, folder, db, per_trigger)
    want = B.latest_bom_items(spark.read.parquet(os.path.join(folder, "stpo.parquet")))
    assert rows_of_spark(got) == rows_of_spark(want.select(*changes.LATEST_ITEM_COLUMNS))


def test_live_status_stream_resumes_after_stop(spark):
    folder = _split_files("stas", 4)
    db = f"s_{uuid.uuid4().hex[:8]}"
    moved = os.path.join(folder, "held")
    os.makedirs(moved)
    files = sorted(os.listdir(os.path.join(folder, "stas.parquet")))
    for name in files[2:]:
        os.rename(os.path.join(folder, "stas.parquet", name), os.path.join(moved, name))
    changes.stream_live_bom_status(spark, folder, db, 1)
    for name in files[2:]:
        os.rename(os.path.join(moved, name), os.path.join(folder, "stas.parquet", name))
    got = changes.stream_live_bom_status(spark, folder, db, 1)
    want = B.live_bom_status(spark.read.parquet(os.path.join(folder, "stas.parquet")))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_equipment_and_day_counts(spark):
    folder = _split_files("equz", 3)
    db = f"s_{uuid.uuid4().hex[:8]}"
    got = changes.stream_equipment_current(spark, folder, db, 1)
    want = spark.read.parquet(os.path.join(folder, "equz.parquet")).filter(
        "datbi = '99991231'").distinct()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_day_counts_survive_restart_without_doubling(spark):
    folder = _split_files("stpo", 4)
    stas = _split_files("stas", 2)
    os.rename(os.path.join(stas, "stas.parquet"), os.path.join(folder, "stas.parquet"))
    db = f"s_{uuid.uuid4().hex[:8]}"
    held = os.path.join(folder, "held")
    os.makedirs(held)
    files = sorted(os.listdir(os.path.join(folder, "stpo.parquet")))
    for name in files[1:]:
        os.rename(os.path.join(folder, "stpo.parquet", name), os.path.join(held, name))
    changes.change_volume_by_day(spark, folder, db, 1)
    for name in files[1:]:
        os.rename(os.path.join(held, name), os.path.join(folder, "stpo.parquet", name))
    got = changes.change_volume_by_day(spark, folder, db, 1)
    want = None
    for table in ("stpo", "stas"):
        df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
        one = (df.groupBy(F.to_date("recordstamp").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.countDistinct("stlty", "stlnr", "stlkn").alias("n_items"))
               .select(F.lit(table).alias("source"), "day", "n_rows", "n_items"))
        want = one if want is None else want.unionByName(one)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_replayed_batch_changes_nothing(spark):
    """A batch that is merged again, after a stop before its progress was saved, adds nothing."""
    db = f"s_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db)
    target = f"{db}.counts"
    rows = lambda *found: spark.createDataFrame(found, "day string, n_rows long")
    add_up = lambda df: df.groupBy("day").agg(F.sum("n_rows").alias("n_rows"))
    store_by_key(rows(), target, ["day"], batch=-1)
    for number, batch in [(0, rows(("mon", 2), (None, 1))), (0, rows(("mon", 2), (None, 1))),
                          (1, rows(("mon", 1), ("tue", 4))), (1, rows(("mon", 1), ("tue", 4)))]:
        changes.merge_batch(batch, number, target, ["day"], add_up)
    assert {tuple(r) for r in spark.table(target).collect()} == {("mon", 3), ("tue", 4), (None, 1)}


def test_items_that_differ_only_in_position_both_stay(spark):
    folder = tempfile.mkdtemp(prefix="changes-")
    rows = [("E", "B1", "1", "01", "20240101", "M1", "L", position, None, "ST", "", "007", "t",
             None) for position in ("0010", "0020")]
    spark.createDataFrame(rows, DECLARED_SCHEMAS["stpo"]).write.parquet(
        os.path.join(folder, "stpo.parquet"))
    got = changes.stream_latest_bom_items(spark, folder, f"s_{uuid.uuid4().hex[:8]}")
    assert got.count() == 2


def test_segments_merge_to_one_row_per_equipment(spark):
    rows = [("A", "2024-01-01", "old"), ("A", "2024-02-01", "new"), ("B", None, "x"), ("B", None, "x")]
    segments = spark.createDataFrame(rows, "equnr string, recordstamp string, tidnr string")
    got = sorted(map(tuple, changes.merge_segments(segments).collect()))
    assert got == [("A", "2024-02-01", "new"), ("B", None, "x")]


def test_running_stream_keeps_its_product_current(spark):
    folder = _split_files("equz", 4)
    db = f"s_{uuid.uuid4().hex[:8]}"
    query = changes.stream_equipment_current(spark, folder, db, max_files_per_trigger=1,
                                             interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.table(f"{db}.equipment_current")
    want = spark.read.parquet(os.path.join(folder, "equz.parquet")).filter(
        "datbi = '99991231'").distinct()
    assert rows_of_spark(got) == rows_of_spark(want)
