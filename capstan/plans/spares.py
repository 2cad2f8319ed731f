"""Reports for planning and selling spare parts, on top of the BOM items.

Material texts for BOM items, the priced list of recommended spares of each equipment tree,
what changed in the live items since a given time, and BOMs with equal content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.operators.versions import latest_rows
from capstan.plans import bom as B
from capstan.plans.equipment import ENGLISH
from capstan.session import materialize
from capstan.sources.tables import read_table

CHANGES_SINCE = "2025-01-01 00:00:00"
ITEM = ["equnr", "bill_of_material", "bom_item_node_number"]


def material_texts(makt: DataFrame) -> DataFrame:
    """Per material, its English text and the latest status date found in any language. There
    is one row per material, so joining it never repeats rows."""
    return makt.groupBy(F.col("matnr").alias("material")).agg(
        F.max(F.when(F.col("spras") == ENGLISH, F.col("maktx"))).alias("material_desc"),
        F.max("mstdv").alias("material_status_date"))


def bom_item_texts(items: DataFrame, makt: DataFrame) -> DataFrame:
    """BOM items with the English text and the status date of their material."""
    return (items.join(material_texts(makt), "material", "left")
            .select(*items.columns, "material_desc", "material_status_date"))


def recommended_spares_list(items: DataFrame, structure: DataFrame, prices: DataFrame,
                            makt: DataFrame) -> DataFrame:
    """Recommended quantity of each spare part per equipment tree and attribute, priced in
    every currency that has a price.

    ``prices`` are current price conditions of all sales organisations. Quantities are added
    up before prices are joined, so conditions never multiply them.
    """
    trees = structure.select(F.col("equip_limiter").alias("equnr"), "level1").distinct()
    recommended = (items.filter(F.col("spc_qty_recommended").isNotNull())
                   .select(*ITEM, "material", "attribute", "spc_qty_recommended").distinct()
                   .join(trees, "equnr")
                   .groupBy("level1", "attribute", "material")
                   .agg(F.sum("spc_qty_recommended").alias("recommended_qty")))
    unit_prices = (prices.filter((F.col("vkorg") == B.SALES_ORG) & F.col("kbetr").isNotNull())
                   .groupBy(F.col("matnr").alias("material"), F.col("konwa").alias("currency"))
                   .agg(F.max("kbetr").alias("unit_price")))
    texts = material_texts(makt).select("material", "material_desc")
    return (recommended.join(unit_prices, "material", "left").join(texts, "material", "left")
            .select("level1", "attribute", "material", "material_desc", "recommended_qty",
                    "currency", "unit_price",
                    (F.col("recommended_qty") * F.col("unit_price").cast("double"))
                    .alias("total")))


def live_parts(links: DataFrame, stpo: DataFrame, stas: DataFrame) -> DataFrame:
    """Material and quantity of every live item of the linked BOMs."""
    live = B.live_bom_status(stas).select(*B.ITEM_KEY)
    return (B.latest_bom_items(stpo).join(live, B.ITEM_KEY, "left_semi")
            .select("bill_of_material", "bom_item_node_number", "material", "installed_qty")
            .distinct()
            .join(links.select("equnr", "bill_of_material"), "bill_of_material")
            .select(*ITEM, "material", "installed_qty"))


def bom_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Parts found only before or only after, and whether their item was added, removed or
    changed.

    Both sides are grouped together by part, so NULL quantities compare equal and neither side
    is joined to the other.
    """
    def count(side: str):
        return F.count(F.when(F.col("side") == side, 1))

    parts = (before.withColumn("side", F.lit("before"))
             .unionByName(after.withColumn("side", F.lit("after")))
             .groupBy(*ITEM, "material", "installed_qty")
             .agg(count("before").alias("n_before"), count("after").alias("n_after")))
    items = (parts.groupBy(*ITEM)
             .agg(F.when(F.max("n_before") == 0, "added").when(F.max("n_after") == 0, "removed")
                  .otherwise("changed").alias("item_change")))
    return (parts.filter((F.col("n_before") == 0) | (F.col("n_after") == 0))
            .join(items, ITEM)
            .select(*ITEM, "material", "installed_qty",
                    F.when(F.col("n_before") > 0, "before").otherwise("after").alias("side"),
                    "item_change"))


def bom_change_report(links: DataFrame, stpo: DataFrame, stas: DataFrame,
                      since: str = CHANGES_SINCE) -> DataFrame:
    """Changes of the live parts of linked BOMs by records stamped ``since`` or later.

    Only BOMs with such a record can differ, so the others are left out on both sides.
    """
    moment = F.lit(since).cast("timestamp_ntz")
    touched = (stpo.filter(F.col("recordstamp") >= moment).select("stlnr")
               .unionByName(stas.filter(F.col("recordstamp") >= moment).select("stlnr"))
               .distinct().join(links, "stlnr", "left_semi"))
    stpo, stas = (t.join(touched, "stlnr", "left_semi") for t in (stpo, stas))
    early = [t.filter(F.col("recordstamp") < moment) for t in (stpo, stas)]
    return bom_changes(live_parts(links, *early), live_parts(links, stpo, stas))


def duplicate_boms(stpo: DataFrame, stas: DataFrame) -> DataFrame:
    """BOMs grouped by equal content: the same parts in the same quantities and units, as
    often each.

    A BOM's content is told by two sums of 64-bit hashes over its distinct parts, each with
    its number of items. Sums combine before the shuffle in any order, so no BOM's parts are
    gathered in one place.
    """
    key = ["stlty", "stlnr", "stlkn"]
    live = B.live_bom_status(stas).select(
        F.col("bom_category").alias("stlty"), F.col("bill_of_material").alias("stlnr"),
        F.col("bom_item_node_number").alias("stlkn")).distinct()
    stock = stpo.filter((F.col("stlty") == B.ITEM_CATEGORY) & (F.col("postp") == B.STOCK_ITEM))
    rows = (latest_rows(stock, key, "stpoz").join(live, key, "left_semi")
            .select("stlnr", "stlkn", "idnrk", "menge", "meins").distinct())
    parts = rows.groupBy("stlnr", "idnrk", "menge", "meins").agg(F.count(F.lit(1)).alias("n"))
    part = F.to_json(F.struct("idnrk", "menge", "meins", "n"), {"ignoreNullFields": "false"})
    content = ["hash_1", "hash_2"]
    contents = parts.groupBy("stlnr").agg(
        *[F.sum(F.xxhash64(F.lit(name), part).cast("decimal(20,0)")).alias(name)
          for name in content])
    sizes = (rows.select("stlnr", "stlkn").distinct()
             .groupBy("stlnr").agg(F.count(F.lit(1)).alias("n_items")))
    groups = contents.groupBy(*content).agg(F.min("stlnr").alias("same_as"),
                                            F.count(F.lit(1)).alias("group_size"))
    return (contents.join(groups, content).join(sizes, "stlnr")
            .select("stlnr", "n_items", "same_as", "group_size"))


# ---------------------------------------------------------------- jobs

def bom_item_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """BOM items with English material texts and material status dates."""
    sp = B.SpareParts(spark, source_dir)
    return bom_item_texts(sp.items(), sp.makt)


def recommended_spares_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced list of recommended spare parts per equipment tree."""
    sp = B.SpareParts(spark, source_dir)
    return recommended_spares_list(sp.items(valued=False), sp.structure(),
                                   B.current_price_conditions(sp.a909, sp.konp), sp.makt)


def bom_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parts added, removed or replaced in live BOM items since the start of 2025."""
    sp = B.SpareParts(spark, source_dir)
    links = materialize(B.bom_links(sp.eqst, sp.structure()), "links")
    return bom_change_report(links, sp.stpo, sp.stas)


def duplicate_boms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """BOMs whose live stock items are the same parts in the same quantities."""
    return duplicate_boms(read_table(spark, source_dir, "stpo"),
                          read_table(spark, source_dir, "stas"))
