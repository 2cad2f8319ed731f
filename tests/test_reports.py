"""Report publishing and staged reloads in a fresh database."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import types as T

from capstan.operators import tables
from capstan.operators.tables import (RETENTION, ensure_database, quote, reload_table,
                                      replace_table, unused_folders)
from capstan.plans.reports import NO_MATCH, publish_reports, report_sync_status


@pytest.fixture()
def db(spark):
    name = f"reports_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, name)
    replace_table(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string"),
                  f"{name}.base")
    base = quote(f"{name}.base")
    for view, body in {"VW_ESG_A": f"SELECT * FROM {base}",
                       "VW_ESG_B": f"SELECT k * 10 AS k FROM {base}",
                       "VW_OPS_A": f"SELECT v FROM {base}",
                       "VWXESG_C": f"SELECT v FROM {base}"}.items():
        spark.sql(f"CREATE VIEW {quote(f'{name}.{view}')} AS {body}")
    return name


def _status(df):
    return {r.view_name: (r.report_table, r.read_view, r.status, r.n_rows) for r in df.collect()}


def test_first_publish_and_refresh(spark, db):
    got = _status(publish_reports(spark, db, "ESG"))
    assert got == {"vw_esg_a": ("rpt_esg_a", "mv_esg_a", "ok", 3),
                   "vw_esg_b": ("rpt_esg_b", "mv_esg_b", "ok", 3)}
    spark.sql(f"INSERT INTO {quote(f'{db}.base')} VALUES (4, 'd')")
    assert spark.table(f"{db}.rpt_esg_a").count() == 3  # unchanged until published
    publish_reports(spark, db, "ESG").collect()
    assert spark.table(f"{db}.rpt_esg_a").count() == 4  # replaced, not appended
    assert spark.table(f"{db}.mv_esg_a").count() == 4
    assert all(r.rows_match and r.read_view_ok for r in report_sync_status(spark, db, "ESG").collect())


def test_no_match_writes_nothing(spark, db):
    rows = publish_reports(spark, db, "NONE").collect()
    assert [(r.view_name, r.status) for r in rows] == [(None, NO_MATCH)]
    assert not spark.catalog.tableExists(f"{db}.rpt_none")


def test_failing_view_keeps_old_report_and_stops(spark, db):
    publish_reports(spark, db, "ESG").collect()
    spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{db}.VW_ESG_A')} AS "
              f"SELECT k, v, assert_true(k < 0) AS x FROM {quote(f'{db}.base')}")
    got = _status(publish_reports(spark, db, "ESG"))
    assert got["vw_esg_a"][2].startswith("error: ")
    assert got["vw_esg_b"][2] == "not_run"
    assert spark.table(f"{db}.rpt_esg_a").count() == 3


def test_reload_casts_by_position_and_rejects_wrong_width(spark, db):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    target = f"{db}.report"
    replace_table(spark.createDataFrame([(9, "old")], schema), target)
    reload_table(spark.createDataFrame([(1, "x"), (1, "x")], "p int, q string"), target)
    assert sorted(map(tuple, spark.table(target).collect())) == [(1, "x"), (1, "x")]
    assert spark.table(target).columns == ["a", "b"]
    with pytest.raises(ValueError):
        reload_table(spark.createDataFrame([(1,)], "p int"), target)
    assert spark.table(target).count() == 2
    with pytest.raises(Exception):
        reload_table(spark.createDataFrame([("not a number", "y")], "p string, q string"), target)
    assert sorted(map(tuple, spark.table(target).collect())) == [(1, "x"), (1, "x")]


def test_view_that_gains_a_column_fails_and_keeps_report(spark, db):
    publish_reports(spark, db, "ESG").collect()
    spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{db}.VW_ESG_B')} AS "
              f"SELECT k * 10 AS k, v FROM {quote(f'{db}.base')}")
    got = _status(publish_reports(spark, db, "ESG"))
    assert got["vw_esg_a"][2] == "ok"
    assert got["vw_esg_b"][2].startswith("error: ")
    assert spark.table(f"{db}.rpt_esg_b").columns == ["k"]
    assert spark.table(f"{db}.rpt_esg_b").count() == 3


def test_failed_replace_keeps_previous_table(spark, db):
    from pyspark.sql import functions as F
    target = f"{db}.kept"
    replace_table(spark.createDataFrame([(1,), (2,)], "k int"), target)
    failing = (spark.range(5).filter(F.assert_true(F.col("id") < 3).isNull())
               .select(F.col("id").cast("int").alias("k")))
    with pytest.raises(Exception):
        replace_table(failing, target)
    assert sorted(r.k for r in spark.table(target).collect()) == [1, 2]
    replace_table(spark.createDataFrame([(3,)], "k int"), target)
    assert [r.k for r in spark.table(target).collect()] == [3]


@pytest.mark.parametrize("step, rows", [("_point_at", [1, 2]), ("keep_version", [3])])
def test_a_stop_at_any_step_leaves_the_old_or_the_new_rows(spark, db, monkeypatch, step, rows):
    target = f"{db}.stopped"
    replace_table(spark.createDataFrame([(1,), (2,)], "k int"), target)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, step, stop)
        with pytest.raises(KeyboardInterrupt):
            replace_table(spark.createDataFrame([(3,)], "k int"), target)
    assert sorted(r.k for r in spark.table(target).collect()) == rows
    replace_table(spark.table(target).selectExpr("k + 10 AS k"), target)
    assert sorted(r.k for r in spark.table(target).collect()) == [k + 10 for k in rows]


def test_versions_stay_for_their_readers_and_then_go(spark, db):
    target = f"{db}.folders"
    results = [replace_table(spark.createDataFrame([(k,)], "k int"), target) for k in range(3)]
    assert [r.first().k for r in results] == [0, 1, 2]
    place = spark.catalog.getDatabase(db).locationUri.removeprefix("file:")
    versions = lambda: {n for n in os.listdir(place) if n.startswith("folders-")}
    assert len(versions()) == 3
    listed = {os.path.basename(r.folder) for r in unused_folders(spark, db).collect()}
    assert len(listed) == 2 and listed < versions()
    spark.conf.set(RETENTION, "0")
    try:
        replace_table(spark.createDataFrame([(3,)], "k int"), target)
    finally:
        spark.conf.unset(RETENTION)
    assert len(versions()) == 3  # the last version before had no time to stay


def test_session_views_do_not_hide_unused_folders(spark, db):
    spark.range(1).createOrReplaceTempView("seen_in_every_database")
    try:
        for k in range(2):
            replace_table(spark.createDataFrame([(k,)], "k int"), f"{db}.beside_views")
        listed = [os.path.basename(r.folder) for r in unused_folders(spark, db).collect()]
    finally:
        spark.catalog.dropTempView("seen_in_every_database")
    assert len([n for n in listed if n.startswith("beside_views-")]) == 1


def test_table_made_elsewhere_and_changed_columns(spark, db):
    target = f"{db}.managed"
    spark.createDataFrame([(1, "a")], "k int, v string").write.partitionBy("v").saveAsTable(target)
    replace_table(spark.createDataFrame([(2, "b")], "k int, v string"), target)
    assert [tuple(r) for r in spark.table(target).collect()] == [(2, "b")]
    replace_table(spark.createDataFrame([(3.5,)], "x double"), target)
    assert [tuple(r) for r in spark.table(target).collect()] == [(3.5,)]
