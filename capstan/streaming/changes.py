"""Streaming maintenance of the latest BOM items, live statuses and current equipment.

Change rows arrive as Parquet files, in any order and batching. Each stream reads its
files with the declared schema and keeps its progress in a checkpoint under the shared
checkpoint folder.

Each stream keeps a stored table by key. A micro-batch is first reduced on its own (for example
to its latest rows per item), then combined with the stored rows of the same keys, and merged in
one step. So a batch writes the keys that it changed, whatever the size of the table, and the
product is current after every batch. The number of the last batch is stored in the same step: a
batch that is replayed after a restart neither loses nor doubles anything.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.operators.keyed_tables import refresh_keys, store_by_key, stored_layers
from capstan.operators.tables import ensure_database, quote, table_exists
from capstan.operators.versions import latest_rows
from capstan.plans import bom as B
from capstan.session import checkpoint_root, materialize
from capstan.sources.tables import DECLARED_SCHEMAS, qualified_path, table_path

DATABASE = "spare_parts_stream"

LATEST_ITEM_COLUMNS = ["bom_category", "bill_of_material", "bom_item_node_number",
                       "internal_counter_stpo", "valid_from", "material", "installed_qty",
                       "item_text", "classification_number"]
STATUS_COLUMNS = ["bom_category", "bill_of_material", "alternative_bom",
                  "bom_item_node_number", "internal_counter_stas", "stas_deletion_indicator",
                  "stat_key"]
STATUS_KEY = ["bom_category", "bill_of_material", "alternative_bom", "bom_item_node_number"]


def read_changes(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` under ``folder`` with its declared schema.

    Files named ``<table>.parquet`` directly in ``folder`` and any Parquet files in a
    ``<table>.parquet`` subfolder are picked up.
    """
    reader = spark.readStream.schema(DECLARED_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, table)
    if qualified_path(spark, path)[1]:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def stream_checkpoint(spark: SparkSession, name: str, source: str, target: str) -> str:
    """Progress folder of one stream from ``source`` into ``target``.

    With the in-memory catalog the target table lives only as long as the application,
    so progress is kept per application; a persistent catalog keeps it per source and
    target.
    """
    scope = f"{qualified_path(spark, source)[0]}->{target}"
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        scope = f"{target}@{spark.sparkContext.applicationId}"
    digest = hashlib.sha1(scope.encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "streams", f"{name}-{digest}")


def merge_batch(batch: DataFrame, batch_id: int, target: str, keys: list[str],
                combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a reduced batch into ``target``, unless it was merged before.

    ``combine`` brings the stored rows and the new ones of a key together.
    """
    spark = batch.sparkSession
    if stored_layers(spark, target).batch >= batch_id:
        return
    new = materialize(batch, "batch")
    stored = spark.table(target)
    touched = new.select(*keys).distinct()
    same = [stored[k].eqNullSafe(touched[k]) for k in keys]
    rows = combine(stored.join(touched, same, "left_semi").unionByName(new))
    refresh_keys(spark, target, rows, touched, batch_id)


def _maintain(stream: DataFrame, name: str, source: str, target: str, keys: list[str],
              reduce: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
              interval: str | None = None):
    """Merge the stream into ``target`` by key.

    Without ``interval`` the stream processes everything available and the table is returned.
    With ``interval`` (for example ``"1 minute"``) it keeps running on that processing-time
    trigger, and the started query is returned.
    """
    spark = stream.sparkSession
    if not table_exists(spark, target):
        none = spark.createDataFrame([], stream.schema)
        store_by_key(combine(reduce(none)), target, keys, batch=-1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(reduce(batch), batch_id, target, keys, combine)

    writer = (stream.writeStream
              .option("checkpointLocation", stream_checkpoint(spark, name, source, target))
              .foreachBatch(handle))
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.table(target)


def _product(spark: SparkSession, target: str, query: str, result):
    """Publish ``query`` over a maintained table as the view ``target``. Returns it, or the
    running stream that keeps it current."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(target)} AS {query}")
    return spark.table(target) if isinstance(result, DataFrame) else result


def stream_latest_bom_items(spark: SparkSession, folder: str, database: str = DATABASE,
                            max_files_per_trigger: int | None = None, interval: str | None = None):
    """Latest stock item versions (ties kept) of every item, from a stream of changes."""
    ensure_database(spark, database)
    versions = f"{database}.bom_item_versions"
    result = _maintain(
        read_changes(spark, folder, "stpo", max_files_per_trigger), "latest_items", folder, versions,
        B.ITEM_KEY, B.latest_bom_items,
        lambda rows: latest_rows(rows, B.ITEM_KEY, "internal_counter_stpo").distinct(), interval)
    return _product(spark, f"{database}.latest_bom_items",
                    f"SELECT {', '.join(LATEST_ITEM_COLUMNS)} FROM {quote(versions)}", result)


def stream_live_bom_status(spark: SparkSession, folder: str, database: str = DATABASE,
                           max_files_per_trigger: int | None = None, interval: str | None = None):
    """Live item alternatives from a stream of status records.

    The latest status of every alternative is kept, also of deleted ones, so a later record at a
    higher counter can revive or remove an alternative; the product shows the live ones.
    """
    ensure_database(spark, database)
    statuses = f"{database}.bom_status"

    def latest(rows: DataFrame) -> DataFrame:
        return latest_rows(rows, STATUS_KEY, "internal_counter_stas").distinct()

    result = _maintain(
        read_changes(spark, folder, "stas", max_files_per_trigger), "live_status", folder, statuses,
        STATUS_KEY, lambda batch: latest(B.live_bom_status_rows(batch)), latest, interval)
    return _product(spark, f"{database}.live_bom_status",
                    f"SELECT {', '.join(STATUS_COLUMNS)} FROM {quote(statuses)} "
                    "WHERE trim(stas_deletion_indicator) = ''", result)


def merge_segments(rows: DataFrame) -> DataFrame:
    """One row per equipment: the segment stamped last. Equal stamps are decided by the other
    columns, so any arrival order gives the same row."""
    row = F.struct("recordstamp", *[c for c in rows.columns if c != "recordstamp"])
    return rows.groupBy("equnr").agg(F.max(row).alias("row")).select("row.*").select(*rows.columns)


def stream_equipment_current(spark: SparkSession, folder: str, database: str = DATABASE,
                             max_files_per_trigger: int | None = None, interval: str | None = None):
    """Current segment of every equipment, upserted by equnr from a stream of segments."""
    ensure_database(spark, database)
    return _maintain(
        read_changes(spark, folder, "equz", max_files_per_trigger), "equipment_current", folder,
        f"{database}.equipment_current", ["equnr"],
        lambda batch: merge_segments(batch.filter(F.col("datbi") == "99991231")), merge_segments,
        interval)


def change_volume_by_day(spark: SparkSession, folder: str, database: str = DATABASE,
                         max_files_per_trigger: int | None = None, interval: str | None = None):
    """Rows and distinct items changed per source table and day.

    Rows are counted per (source, day, item); the product adds them up per day.
    """
    ensure_database(spark, database)
    item = ["stlty", "stlnr", "stlkn"]
    keys = ["source", "day", *item]
    counts = f"{database}.item_change_counts"

    def tagged(table: str) -> DataFrame:
        return (read_changes(spark, folder, table, max_files_per_trigger)
                .select(F.lit(table).alias("source"),
                        F.to_date("recordstamp").alias("day"), *item))

    result = _maintain(
        tagged("stpo").unionByName(tagged("stas")), "change_volume", folder, counts, keys,
        lambda batch: batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")),
        lambda rows: rows.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows")), interval)
    return _product(spark, f"{database}.change_volume_by_day",
                    "SELECT source, day, sum(n_rows) AS n_rows, count(*) AS n_items "
                    f"FROM {quote(counts)} GROUP BY source, day", result)


def feed_database(spark: SparkSession, source_dir: str) -> str:
    """Database of the products maintained from one source feed; each feed keeps its own
    state tables, so feeds never merge into each other's state."""
    digest = hashlib.sha1(qualified_path(spark, source_dir)[0].encode()).hexdigest()[:10]
    return f"{DATABASE}_{digest}"


def stream_latest_bom_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest BOM stock items maintained from a change stream."""
    return stream_latest_bom_items(spark, source_dir, feed_database(spark, source_dir))


def stream_live_bom_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live item alternatives maintained from a status stream."""
    return stream_live_bom_status(spark, source_dir, feed_database(spark, source_dir))


def stream_equipment_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current equipment segments upserted from a segment stream."""
    return stream_equipment_current(spark, source_dir, feed_database(spark, source_dir))


def change_volume_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily BOM item and status changes from the change streams."""
    return change_volume_by_day(spark, source_dir, feed_database(spark, source_dir))
