"""Failure-safe table writes for the session catalog.

Parquet tables in Spark's session catalog have no transactional ``UPDATE`` or
``MERGE``, and an ``INSERT OVERWRITE`` that fails midway leaves a table empty. Here every
version of a table is written in full to a folder of its own, and one catalog call then
points the table at that folder. No data moves, and whoever reads the table finds the old
rows or the new ones, wherever a run stops. A rerun needs no manual cleanup.

A version that was replaced stays readable for a while, so results taken before keep their
rows and queries that are under way don't break. ``spark.capstan.retentionSeconds`` sets for how
long (one day by default); the first write after that clears it away. A run removes only what it
wrote itself. What earlier applications left behind is listed by :func:`unused_folders`, for the
owner of the database to delete.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Partition column that tells the loads of a table apart.
LOAD = "_load"
RETENTION = "spark.capstan.retentionSeconds"
ONE_DAY = 24 * 60 * 60


class Retired(NamedTuple):
    """A version that is no longer current, kept for its readers until ``due``. The catalog
    entries that lead to it go by ``statements``."""

    application: str
    due: float
    folder: str
    statements: tuple[str, ...]


# Folder of the current version of each table that this process wrote, by application.
_written: dict[tuple[str, str], tuple[str, tuple[str, ...]]] = {}
# All folders that this process wrote, and the versions among them that wait to be cleared.
_made: set[str] = set()
_retired: list[Retired] = []


def quote(name: str) -> str:
    """Backtick-quote a possibly qualified name such as ``db.table``."""
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if it is missing.

    With Spark's in-memory catalog the catalog lives only as long as the application,
    so the database gets a location of its own under the warehouse folder, named by
    application id; a later application never collides with folders left by an
    earlier one. A persistent catalog keeps its default locations.
    """
    if spark.catalog.databaseExists(database):
        return
    location = ""
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        app = spark.sparkContext.applicationId
        location = f" LOCATION '{warehouse}/{app}/{database}.db'"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def version_folder(spark: SparkSession, target: str) -> str:
    """A fresh folder for one version of ``target``, beside the database's other tables."""
    database, _, table = target.rpartition(".")
    place = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return own_folder(f"{place.rstrip('/')}/{table}-{uuid.uuid4().hex}")


def own_folder(folder: str) -> str:
    """Note a new folder that this process is about to write, and so may remove again."""
    _made.add(folder)
    return folder


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def retire(spark: SparkSession, folder: str, *statements: str) -> None:
    """Let a version go once its readers had time to finish. ``statements`` drop its entries in
    the catalog; the folder is removed if this process wrote it."""
    kept = float(spark.conf.get(RETENTION, str(ONE_DAY)))
    _retired.append(Retired(spark.sparkContext.applicationId, time.monotonic() + kept, folder,
                            statements))


def clear_expired(spark: SparkSession) -> None:
    """Remove the versions whose time is over."""
    now, application = time.monotonic(), spark.sparkContext.applicationId
    for version in [v for v in _retired if v.application == application and v.due <= now]:
        for statement in version.statements:
            spark.sql(statement)
        if version.folder in _made:
            remove_folder(spark, version.folder)
            _made.discard(version.folder)
        _retired.remove(version)


def keep_version(spark: SparkSession, target: str, folder: str, *statements: str) -> None:
    """Note ``folder`` as the current version of ``target`` and retire the version before it, if
    this process wrote that one. ``statements`` will drop the new version in its turn."""
    key = spark.sparkContext.applicationId, target.lower()
    before = _written.get(key)
    _written[key] = folder, statements
    if before:
        retire(spark, before[0], *before[1])
    clear_expired(spark)


def unused_folders(spark: SparkSession, database: str) -> DataFrame:
    """Folders of table versions in a database's location that no table of the catalog uses.

    Returns folder and modified. They are left by applications that ended before their versions'
    time was over, or were stopped while writing; recent ones may still have readers.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(spark.catalog.getDatabase(database).locationUri)
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    used = set()
    for table in spark.catalog.listTables(database):
        if table.tableType == "VIEW" or table.isTemporary:  # the session's own views are listed too
            continue
        name = quote(f"{database}.{table.name}")
        used.update(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
                    if r["col_name"] == "Location")
        if spark.catalog.listColumns(f"{database}.{table.name}")[-1].isPartition:
            for part in spark.sql(f"SHOW PARTITIONS {name}").collect():
                column, _, value = part[0].partition("=")
                rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (`{column}` = '{value}')")
                used.update(r["data_type"] for r in rows.collect() if r["col_name"] == "Location")
    used = {system.makeQualified(spark._jvm.org.apache.hadoop.fs.Path(place)).toString() for place in used}
    found = []
    for status in system.listStatus(root) if system.exists(root) else ():
        place = status.getPath().toString()
        version = status.getPath().getName().rpartition("-")[2]
        if status.isDirectory() and len(version) == 32 and not any(
                u == place or u.startswith(f"{place}/") for u in used):
            found.append((place, status.getModificationTime() / 1000))
    return spark.createDataFrame(found, "folder string, modified double").withColumn(
        "modified", F.timestamp_seconds("modified"))


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _can_switch(spark: SparkSession, target: str, schema: StructType) -> bool:
    """Whether a folder of Parquet files with ``schema`` can serve ``target`` as it is."""
    details = {r["col_name"]: r["data_type"]
               for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote(target)}").collect()}
    return (details.get("Provider", "").lower() == "parquet"
            and "# Partition Information" not in details
            and _columns(spark.table(target).schema) == _columns(schema))


def _point_at(spark: SparkSession, target: str, folder: str, schema: StructType) -> None:
    if table_exists(spark, target):
        if _can_switch(spark, target, schema):
            spark.sql(f"ALTER TABLE {quote(target)} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(target)
            return
        spark.sql(f"DROP TABLE {quote(target)}")
    spark.catalog.createTable(target, path=folder, source="parquet", schema=schema)


def replace_table(df: DataFrame, target: str, clustered_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as table ``target``, replacing it only once the new rows are complete.

    With ``clustered_by`` each file holds a range of these columns, in order, so a filter on the
    first of them skips most files and row groups.

    ``df`` is evaluated exactly once, while its rows are written, so a plan that reads
    ``target`` itself is safe to store back into it. A table whose columns change can't be
    switched in one call: it is dropped and created again, and after a stop between the two
    a rerun creates it.
    """
    spark = df.sparkSession
    folder = version_folder(spark, target)
    rows = df
    if clustered_by:
        rows = df.repartitionByRange(*clustered_by).sortWithinPartitions(*clustered_by)
    try:
        rows.write.mode("errorifexists").parquet(folder)
    except Exception:
        remove_folder(spark, folder)
        raise
    _point_at(spark, target, folder, df.schema)
    keep_version(spark, target, folder)
    return spark.table(target)


def create_load_table(spark: SparkSession, target: str, schema: StructType) -> None:
    """Create an empty table that :func:`append_load` adds to, unless it exists."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in _columns(schema))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(target)} ({columns}, `{LOAD}` STRING) "
              f"USING parquet PARTITIONED BY (`{LOAD}`)")


def append_load(df: DataFrame, target: str, load: str | None = None) -> None:
    """Add the rows of ``df`` to a table made by :func:`create_load_table`, all or none, under
    the name ``load`` or a new one.

    The rows are written to a folder of their own. One catalog call then adds it as a
    partition, so readers never see part of a load, and a load that stops leaves no rows.
    """
    spark = df.sparkSession
    folder = version_folder(spark, target)
    try:
        df.write.mode("errorifexists").parquet(folder)
    except Exception:
        remove_folder(spark, folder)
        raise
    spark.sql(f"ALTER TABLE {quote(target)} ADD PARTITION (`{LOAD}` = '{load or uuid.uuid4().hex}') "
              f"LOCATION '{folder}'")


def _strict_cast(value: Column, field: StructField) -> Column:
    """Cast to the type of ``field``; a value that does not fit fails the job, whether or
    not the session uses ANSI rules."""
    cast = value.try_cast(field.dataType)
    problem = F.raise_error(F.concat(F.lit(f"{field.name} can't hold "), value.cast("string")))
    return F.when(value.isNotNull() & cast.isNull(), problem).otherwise(cast)


def reload_table(source: DataFrame, target: str) -> DataFrame:
    """Fully reload an existing table from ``source``, keeping the table's own schema.

    Columns are matched by position and cast to the table's types; a value that does
    not fit fails the job. A different column count also fails. The
    rows are complete before the table changes, so any failure leaves the old ones readable.
    """
    spark = source.sparkSession
    existing = spark.table(target)
    fields = existing.schema.fields
    if len(source.columns) != len(fields):
        raise ValueError(
            f"{target} has {len(fields)} columns but the source has {len(source.columns)}")
    aligned = source.select(*[_strict_cast(F.col(f"`{src}`"), f).alias(f.name)
                              for src, f in zip(source.columns, fields)])
    return replace_table(aligned, target)
