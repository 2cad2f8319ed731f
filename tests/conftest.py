"""Shared fixtures: a local Spark session, DuckDB over the same tables, and a comparator.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the small ``odd``
copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["hospital_history", "equz", "eqkt", "equi", "eqst", "stpo", "stas", "a909",
          "konp", "inob", "ausp", "mbew", "orders", "customer", "part", "nation"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="capstan-test-")
    session = (SparkSession.builder.master("local[4]").appName("capstan-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_for():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
        if source_dir not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                path = os.path.join(source_dir, f"{t}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[source_dir] = con
        return cache[source_dir]

    return connect


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> None:
    if spark_rows == duck_rows:
        return
    only_spark = list((spark_rows - duck_rows).items())[:limit]
    only_duck = list((duck_rows - spark_rows).items())[:limit]
    raise AssertionError(
        f"row multisets differ: spark {sum(spark_rows.values())} rows, "
        f"reference {sum(duck_rows.values())} rows\nonly in spark: {only_spark}\n"
        f"only in reference: {only_duck}")
