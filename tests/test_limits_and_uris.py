"""Folders given as URIs, deep chains, time zones and values that don't fit."""

from __future__ import annotations

import datetime as dt

import pytest

from capstan.operators.hierarchy import HierarchyTooDeep
from capstan.operators.tables import reload_table
from capstan.plans import equipment, quality
from capstan.sources.landing import ingest_landing
from capstan.streaming import changes
from tests.conftest import data_dir, rows_of_spark


def test_streams_and_ingest_read_uris(spark):
    plain = data_dir("sf0.001")
    one = rows_of_spark(changes.stream_equipment_current(spark, plain, "plain_feed"))
    other = rows_of_spark(changes.stream_equipment_current(spark, f"file://{plain}", "uri_feed"))
    assert one == other and sum(one.values()) > 0
    loaded = ingest_landing(spark, f"file://{plain}", "uri_landing", ["equi"]).first()
    assert loaded.n_files == 1
    assert loaded.n_rows == spark.read.parquet(f"{plain}/equi.parquet").count()


def test_only_the_structure_limits_depth(spark):
    chain = [(f"{i:03}", f"{i - 1:03}" if i else None, f"n{i}") for i in range(120)]
    master = spark.createDataFrame(chain, "equnr string, parent string, node_desc string")
    paths = equipment.hierarchy_paths(equipment.hierarchy_walk(master))
    assert paths.agg({"depth": "max"}).first()[0] - paths.agg({"depth": "min"}).first()[0] == 119
    with pytest.raises(HierarchyTooDeep):
        equipment.hierarchy_walk(master, equipment.MAX_DEPTH).count()


def test_lag_ignores_the_session_time_zone(spark):
    clock_change = [("1", dt.datetime(2024, 3, 31, 4)), ("2", dt.datetime(2024, 3, 31, 1))]
    rows = spark.createDataFrame([("M", "b", "n", c, t) for c, t in clock_change],
                                 "stlty string, stlnr string, stlkn string, stpoz string, "
                                 "recordstamp timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r.lag_seconds for r in quality.late_changes(rows).collect()] == [10_800]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reload_fails_on_bad_values_without_ansi(spark):
    spark.createDataFrame([(1,)], "n int").write.mode("overwrite").saveAsTable("reload_strict")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="can't hold x"):
            reload_table(spark.createDataFrame([("2",), ("x",)], "v string"), "reload_strict")
        assert [r.n for r in spark.table("reload_strict").collect()] == [1]
        reload_table(spark.createDataFrame([("2",), (None,)], "v string"), "reload_strict")
        assert {r.n for r in spark.table("reload_strict").collect()} == {2, None}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
