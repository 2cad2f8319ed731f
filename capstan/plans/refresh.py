"""Publishing the spare-parts products and keeping stored products current.

``refresh_spare_parts`` rebuilds the class-type seed, equipment master, equipment
structure and BOM items in dependency order, each read back from the published table
before it. ``export_partitioned`` writes a product as a Parquet folder partitioned for
reporting tools and publishes it only once complete. The ``merge_*`` functions apply
change batches to stored products by key instead of rebuilding them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.operators.hierarchy import DEPTH, HierarchyTooDeep, walk_again
from capstan.operators.keyed_tables import refresh_keys
from capstan.operators.tables import (
    ensure_database,
    keep_version,
    own_folder,
    quote,
    replace_table,
)
from capstan.plans import bom as B
from capstan.plans import equipment as EQ
from capstan.session import materialize

DATABASE = "spare_parts"
# Class types that mark spare-part classification (written with and without padding).
CLASS_TYPE_SEED = ("023", "23")

EXPORT_COLUMNS = ["equnr", "bill_of_material", "bom_item_node_number", "material",
                  "installed_qty", "amount_price", "attribute", "plant", "standard_price"]
MASTER_UPSERT_COLUMNS = ["equnr", "iloa_key", "hg_kks", "parent", "node_desc",
                         "planning_plant", "model"]
BOM_UPSERT_KEYS = ["bill_of_material", "bom_item_node_number"]
# So many item keys take a few MB in each task.
FEW_ITEMS = 100_000


def class_type_seed(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("klart", T.StringType())])
    return spark.createDataFrame([(k,) for k in CLASS_TYPE_SEED], schema)


def refresh_spare_parts(spark: SparkSession, source_dir: str,
                        database: str = DATABASE) -> DataFrame:
    """Rebuild and publish the four spare-parts products in dependency order.

    The class-type seed also gets a read view, ``class_type_seed_view``.

    Each product is staged and swapped in on success, so a failure leaves every
    previously published product readable; a rerun rebuilds the same products.
    """
    ensure_database(spark, database)
    sp = B.SpareParts(spark, source_dir)
    counts = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        stored = replace_table(df, f"{database}.{name}")
        counts.append((name, stored.count()))
        return stored

    publish("class_type_seed", class_type_seed(spark))
    spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{database}.class_type_seed_view')} AS "
              f"SELECT * FROM {quote(f'{database}.class_type_seed')}")
    master = publish("equipment_master", EQ.equipment_master(sp.equz, sp.eqkt, sp.equi))
    structure = publish("equipment_structure",
                        EQ.equipment_structure(EQ.hierarchy_walk(master, EQ.MAX_DEPTH), sp.eqkt,
                                               sp.equi))
    links = B.bom_links(sp.eqst, structure)
    publish("bom_items", B.bom_items(links, *sp.linked(links), sp.a909, sp.konp, sp.inob,
                                     sp.ausp, sp.mbew))
    schema = T.StructType([T.StructField("object_name", T.StringType()),
                           T.StructField("n_rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


def export_partitioned(df: DataFrame, root: str, table: str, partition_by: str) -> DataFrame:
    """Write ``df`` as a Parquet folder partitioned by ``partition_by`` and publish it as the
    view ``table``.

    Every export has a folder of its own under ``root``. Once it is complete, one catalog call
    points the view at it, so readers see the export before or this one, whole, and a rerun
    replaces rows instead of adding to them. Tools that read by path find the current folder's
    name in ``<root>/CURRENT``. The export before stays for its readers as long as table
    versions do.
    """
    spark = df.sparkSession
    export = uuid.uuid4().hex
    folder = own_folder(f"{root.rstrip('/')}/{export}")
    df.write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
    version = f"{table}_{export}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {quote(version)} ({columns}) USING parquet "
              f"PARTITIONED BY (`{partition_by}`) LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {quote(version)} RECOVER PARTITIONS")
    names = ", ".join(f"`{name}`" for name in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(table)} AS SELECT {names} FROM {quote(version)}")
    _name_current(spark, root.rstrip("/"), export)
    keep_version(spark, table, folder, f"DROP TABLE IF EXISTS {quote(version)}")
    return spark.table(table)


def _name_current(spark: SparkSession, root: str, export: str) -> None:
    """Write the name of the current export's folder; readers find the old name or the new."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    new, place = hadoop.Path(f"{root}/CURRENT.{export}"), hadoop.Path(f"{root}/CURRENT")
    files = hadoop.FileContext.getFileContext(
        new.getFileSystem(spark._jsc.hadoopConfiguration()).getUri(), spark._jsc.hadoopConfiguration())
    out = new.getFileSystem(spark._jsc.hadoopConfiguration()).create(new, False)
    out.writeBytes(export)
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files.rename(new, place, overwrite)


def merge_equipment_changes(spark: SparkSession, target: str, equz: DataFrame,
                            eqkt: DataFrame, equi: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring a stored equipment master up to date after ``changes`` arrived in ``equz``.

    Every equipment touched by the change batch is recomputed from all of its segments
    (``equz`` already includes the batch) and replaces its stored rows; equipment that
    no longer qualify lose theirs. The master is stored by equnr with ``store_by_key``.
    """
    keys = changes.select("equnr").distinct()
    touched = equz.join(keys, "equnr", "left_semi")
    fresh = EQ.equipment_master(touched, eqkt, equi).select(*MASTER_UPSERT_COLUMNS)
    return refresh_keys(spark, target, fresh, keys)


def merge_hierarchy_changes(spark: SparkSession, target: str, master: DataFrame,
                            changed: DataFrame) -> DataFrame:
    """Bring a stored walk of the equipment forest up to date.

    ``master`` is the equipment master as it is now; ``changed`` names the equipment (equnr) whose
    rows in it are new, gone or other than before. Only these and the subtrees below them are
    walked again. The table holds ``hierarchy_walk`` and is stored by equnr with
    ``store_by_key``.
    """
    rows, again = walk_again(spark.table(target), EQ.hierarchy_nodes(master), changed, "equnr",
                             "parent", "node_desc", EQ.SEPARATOR)
    rows = materialize(rows, "changed paths")
    if (rows.agg(F.max(DEPTH)).first()[0] or 0) > EQ.MAX_DEPTH:
        raise HierarchyTooDeep(f"hierarchy walk exceeds {EQ.MAX_DEPTH} levels")
    return refresh_keys(spark, target, rows, again)


def affected_items(stored: DataFrame, tables: dict[str, DataFrame],
                   changes: dict[str, DataFrame]) -> DataFrame:
    """Keys of the BOM items that changes to any of the landing tables can affect.

    Items and their statuses name the item. Prices and valuations lead to materials, and
    classifications to item keys; the stored items tell where these are used. New or lost links
    concern all items of their BOMs. ``changes`` may also name ``equipment`` (equnr) that
    entered or left the qualifying trees.
    """
    def changed(name: str, *columns: str) -> DataFrame:
        rows = changes.get(name)
        return (rows if rows is not None else tables[name].limit(0)).select(*columns)

    items = [changed(name, "stlty", "stlnr", "stlkn") for name in ("stpo", "stas")]
    keys = items[0].union(items[1]).filter(F.col("stlty") == B.ITEM_CATEGORY).select("stlnr", "stlkn")

    priced = tables["a909"].join(changed("konp", "knumh"), "knumh", "left_semi").select("matnr")
    materials = (changed("a909", "matnr").union(changed("mbew", "matnr")).union(priced)
                 .select(F.col("matnr").alias("material")))
    classified = tables["inob"].join(changed("ausp", F.col("objek").alias("cuobj")), "cuobj", "left_semi")
    objects = changed("inob", "objek").union(classified.select("objek")).select(
        F.col("objek").alias("stpo_key"))
    known = stored.select(F.col("bill_of_material").alias("stlnr"),
                          F.col("bom_item_node_number").alias("stlkn"), "material", "stpo_key")
    for causes in (materials, objects):
        keys = keys.union(known.join(causes, causes.columns[0], "left_semi").select("stlnr", "stlkn"))

    boms = changed("eqst", "stlnr")
    if "equipment" in changes:
        boms = boms.union(tables["eqst"].join(changes["equipment"].select("equnr"), "equnr", "left_semi")
                          .select("stlnr"))
    return keys.union(tables["stpo"].join(boms, "stlnr", "left_semi").select("stlnr", "stlkn")).distinct()


def merge_bom_changes(spark: SparkSession, target: str, structure: DataFrame,
                      tables: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """Bring a stored BOM items table up to date after changes to any landing table.

    ``tables`` holds the landing tables as they are now, ``changes`` the rows of them that are
    new, changed or gone (see :func:`affected_items`). Only items that these can affect are
    recomputed; their stored rows are replaced, and items that stopped being live are deleted.
    The table has all columns of the BOM items and is stored by ``BOM_UPSERT_KEYS`` with
    ``store_by_key``. It stays as it is if nothing in it can change.

    Items whose BOM is neither linked nor stored have no rows before or after, so they are left
    out. Few affected items are sent to every task, and the landing tables, which are much
    larger, needn't be shuffled to find their rows.
    """
    stored = spark.table(target)
    links = materialize(B.bom_links(tables["eqst"], structure), "links")
    shown = links.select("stlnr").union(stored.select("bill_of_material")).distinct()
    affected = materialize(affected_items(stored, tables, changes)
                           .join(shown, "stlnr", "left_semi"), "affected items")
    n_affected = affected.count()
    if n_affected == 0:
        return stored
    if n_affected <= FEW_ITEMS:
        affected = F.broadcast(affected)
    item = ["stlnr", "stlkn"]
    fresh = B.bom_items(links,
                        B.latest_bom_items(tables["stpo"].join(affected, item, "left_semi")),
                        B.live_bom_status(tables["stas"].join(affected, item, "left_semi")),
                        *(tables[t] for t in ("a909", "konp", "inob", "ausp", "mbew")))
    return refresh_keys(spark, target, fresh, affected.toDF(*BOM_UPSERT_KEYS))


# ---------------------------------------------------------------- jobs

def spare_parts_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the spare-parts products in dependency order."""
    return refresh_spare_parts(spark, source_dir)


def export_root(spark: SparkSession, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/exports/{name}"


def bom_items_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the BOM items product partitioned by valuation plant."""
    ensure_database(spark, DATABASE)
    items = B.bom_items_job(spark, source_dir).select(*EXPORT_COLUMNS)
    return export_partitioned(items, export_root(spark, "bom_items"),
                              f"{DATABASE}.bom_items_export", "plant")
