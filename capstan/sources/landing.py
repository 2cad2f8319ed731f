"""Loading raw landing files into landing tables with their declared schemas.

Files are listed with Spark's ``binaryFile`` source, selecting only path, size and
modification time, so no file content is read for the listing. Each file's Parquet
footer is checked once, on the executors (``mapInPandas`` with pyarrow reading the footer
only): a file missing a declared column, or holding one of another type, is rejected
as a whole. Accepted files are read with the declared schema, never inferred, extra
columns ignored, and added in one job per table together with their file name.

A manifest beside each table lists the files of every load. It is written first, and counts from
the moment that the load itself is added, whole or not at all. So the files that were loaded are
known without reading their rows, and loading them again is a no-op.
"""

from __future__ import annotations

import functools
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.tables import (
    LOAD,
    append_load,
    create_load_table,
    ensure_database,
    quote,
    replace_table,
)
from capstan.sources.tables import DECLARED_SCHEMAS, qualified_path, table_path

DATABASE = "landing"
SOURCE_FILE = "_source_file"
CHECK_SCHEMA = "path string, table_name string, ok boolean, reason string"


def _arrow_type_name(t) -> str:
    import pyarrow as pa
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_timestamp(t):
        return "timestamp_ntz" if t.tz is None else "timestamp"
    if pa.types.is_date32(t):
        return "date"
    return str(t)


def one_spelling(path: Column) -> Column:
    """One spelling per file: ``file:///x`` and ``file:/x`` both become ``file:/x``."""
    return F.regexp_replace(path, "^file:///", "file:/")


def _open_uri(uri: str):
    from pyarrow import fs
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith(("s3a:", "s3n:")):  # Hadoop's names for what pyarrow calls s3
        uri = "s3" + uri[len("s3a"):]
    return fs.FileSystem.from_uri(uri)


def check_footers(batches):
    """Per file: does its footer hold every declared column with the declared type?"""
    import pyarrow.parquet as pq
    for pdf in batches:
        out = []
        for path, table in zip(pdf["path"], pdf["table_name"]):
            declared = DECLARED_SCHEMAS[table]
            try:
                filesystem, inner = _open_uri(path)
                with filesystem.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
                found = {f.name: _arrow_type_name(f.type) for f in schema}
                problems = []
                for field in declared.fields:
                    want = field.dataType.simpleString()
                    if field.name not in found:
                        problems.append(f"missing column {field.name}")
                    elif found[field.name] != want:
                        problems.append(f"column {field.name} is {found[field.name]}, not {want}")
                out.append((path, table, not problems, "; ".join(problems) or None))
            except Exception as err:
                out.append((path, table, False, f"unreadable: {err}"))
        yield pd.DataFrame(out, columns=["path", "table_name", "ok", "reason"])


def list_files(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    path = table_path(source_dir, table)
    reader = spark.read.format("binaryFile")
    if qualified_path(spark, path)[1]:
        files = reader.option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet").load(path)
    else:
        files = reader.option("pathGlobFilter", f"{table}.parquet").load(source_dir)
    return files.select("path", F.lit(table).alias("table_name"))


def ingest_landing(spark: SparkSession, source_dir: str, database: str = DATABASE,
                   tables: list[str] | None = None) -> DataFrame:
    """Load every table's files; one summary row per table.

    ``n_rows`` is the landing table's row count after the load. The result of each file's check
    is in ``<database>.checked_files``, the rejected ones with their reasons also in
    ``<database>.rejected_files``.
    """
    ensure_database(spark, database)
    names = tables or list(DECLARED_SCHEMAS)
    listing = functools.reduce(DataFrame.unionByName,
                               [list_files(spark, source_dir, name) for name in names])
    checked = replace_table(listing.mapInPandas(check_footers, CHECK_SCHEMA),
                            f"{database}.checked_files")
    replace_table(checked.filter(~F.col("ok")).select("table_name", "path", "reason"),
                  f"{database}.rejected_files")
    row_counts = []
    for name in names:
        target = f"{database}.{name}"
        _load_new_files(spark, checked.filter(F.col("ok") & (F.col("table_name") == name)), name,
                        target)
        row_counts.append(spark.table(target).agg(F.count(F.lit(1)).alias("n_rows"))
                          .select(F.lit(name).alias("table_name"), "n_rows"))
    file_counts = checked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_rejected_files"))
    return (functools.reduce(DataFrame.unionByName, row_counts)
            .join(file_counts, "table_name", "left")
            .select("table_name", F.coalesce("n_files", F.lit(0)).alias("n_files"),
                    F.coalesce("n_rejected_files", F.lit(0)).alias("n_rejected_files"), "n_rows"))


def _load_new_files(spark: SparkSession, files: DataFrame, name: str, target: str) -> None:
    """Add the rows of those files that ``target`` doesn't hold yet. Only the new files' names
    reach the driver, where Spark's reader needs them."""
    schema, manifest = DECLARED_SCHEMAS[name], f"{target}_files"
    create_load_table(spark, target, T.StructType([*schema.fields,
                                                   T.StructField(SOURCE_FILE, T.StringType())]))
    create_load_table(spark, manifest, T.StructType([T.StructField(SOURCE_FILE, T.StringType())]))
    loads = [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {quote(target)}").collect()]
    loaded = spark.table(manifest).filter(F.col(LOAD).isin(loads)).select(SOURCE_FILE)
    new = files.select("path", one_spelling(F.col("path")).alias(SOURCE_FILE)).join(
        loaded, SOURCE_FILE, "left_anti")
    paths = [row["path"] for row in new.select("path").collect()]
    if paths:
        load = uuid.uuid4().hex
        listed = spark.createDataFrame([(p,) for p in paths], f"{SOURCE_FILE} string")
        append_load(listed.select(one_spelling(F.col(SOURCE_FILE)).alias(SOURCE_FILE)), manifest, load)
        append_load(spark.read.schema(schema).parquet(*paths)
                    .withColumn(SOURCE_FILE, one_spelling(F.input_file_name())), target, load)


def landing_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landing table's files with its declared schema."""
    return ingest_landing(spark, source_dir)
