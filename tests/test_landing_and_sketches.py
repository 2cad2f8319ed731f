"""Landing ingest rejects misfit files and never loads a file twice; approximate
statistics stay within their stated error."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from capstan.operators.tables import append_load, version_folder
from capstan.plans import sketches
from capstan.sources import landing
from capstan.sources.landing import ingest_landing
from tests.conftest import data_dir, rows_of_spark


def test_ingest_rejects_misfit_files_and_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(folder, "eqkt.parquet"))
    shutil.copy(os.path.join(data_dir("odd"), "eqkt.parquet"),
                os.path.join(folder, "eqkt.parquet", "good.parquet"))
    # A file missing a column and one with a wrong type, made up for the test.
    pq.write_table(pa.table({"equnr": ["1"], "spras": ["E"]}),
                   os.path.join(folder, "eqkt.parquet", "missing.parquet"))
    pq.write_table(pa.table({"equnr": [1], "spras": ["E"], "eqktx": ["x"]}),
                   os.path.join(folder, "eqkt.parquet", "wrong_type.parquet"))
    db = f"landing_{uuid.uuid4().hex[:8]}"
    first = {r.table_name: r for r in ingest_landing(spark, folder, db, ["eqkt"]).collect()}
    expected_rows = pq.ParquetFile(os.path.join(data_dir("odd"), "eqkt.parquet")).metadata.num_rows
    assert (first["eqkt"].n_files, first["eqkt"].n_rejected_files, first["eqkt"].n_rows) == (
        3, 2, expected_rows)
    again = {r.table_name: r for r in ingest_landing(spark, folder, db, ["eqkt"]).collect()}
    assert again["eqkt"].n_rows == expected_rows
    assert spark.table(f"{db}.rejected_files").count() == 2


def test_a_load_that_stops_before_its_commit_is_loaded_once_later(spark, monkeypatch):
    folder = data_dir("odd")
    db = f"landing_{uuid.uuid4().hex[:8]}"

    def stop(df, target, load):
        if target.endswith("_files"):  # the manifest is written, the load is not
            return append_load(df, target, load)
        df.write.parquet(version_folder(spark, target))
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(landing, "append_load", stop)
        with pytest.raises(KeyboardInterrupt):
            ingest_landing(spark, folder, db, ["equi"])
    assert spark.table(f"{db}.equi").count() == 0
    rows = spark.read.parquet(os.path.join(folder, "equi.parquet"))
    for _ in range(2):
        assert ingest_landing(spark, folder, db, ["equi"]).first()["n_rows"] == rows.count()
    assert rows_of_spark(spark.table(f"{db}.equi").select(*rows.columns)) == rows_of_spark(rows)


def test_approximate_statistics_within_bounds(spark):
    stpo = spark.read.parquet(os.path.join(data_dir("sf0.01"), "stpo.parquet"))
    exact = {r.stlnr: r.n for r in stpo.groupBy("stlnr").agg(
        F.countDistinct("idnrk").alias("n")).collect()}
    approx = {r.stlnr: r.n_materials for r in sketches.approx_distinct_materials(stpo).collect()}
    errors = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    total = stpo.count()
    heavy = {r.idnrk: r.n_rows for r in sketches.heavy_materials(stpo).collect()}
    counts = {r.idnrk: r.n for r in stpo.groupBy("idnrk").agg(F.count("*").alias("n")).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * total} <= set(heavy)
    assert all(counts[k] >= 0.009 * total and abs(heavy[k] - counts[k]) <= 0.001 * total
               for k in heavy)
    q = sketches.approx_quantity_quantiles(stpo).collect()
    for r in q:
        values = sorted(float(x.menge) for x in stpo.filter(
            (F.col("meins") == r.meins) & F.col("menge").isNotNull()).select("menge").collect())
        n = len(values)
        assert r.n_rows == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
