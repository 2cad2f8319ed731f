"""Bill-of-material products for the spare-parts trees.

BOM links of usage 4 tie equipment of qualifying trees to bills of material. Their stock
items are taken at the latest version counter, kept only while the item's latest
status record per alternative is not flagged for deletion, and enriched with the
current general sales price, decoded classification attributes and plant valuations.
Aggregated views on top report installed value, price coverage and attribute counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.functions.expressions import (
    as_number,
    as_whole_number,
    spare_part_attribute,
)
from capstan.operators.versions import latest_rows, live_records
from capstan.plans import equipment as EQ
from capstan.session import materialize
from capstan.sources.tables import read_table

BOM_USAGE = 4
ITEM_CATEGORY = "E"
STOCK_ITEM = "L"
OPEN_END = "99991231"
SALES_ORG = "1100"
PRICE_CONDITION = "PR00"
CLASS_TYPE = 23
VALUATION_PLANTS = ("1100", "2800")
MIN_RECOMMENDED = 1

ITEM_KEY = ["bom_category", "bill_of_material", "bom_item_node_number"]


# ---------------------------------------------------------------- products

def bom_links(eqst: DataFrame, structure: DataFrame) -> DataFrame:
    """Usage-4 BOMs of equipment in qualifying trees, one row per (equnr, stlnr)."""
    limiter = structure.select(F.col("equip_limiter").alias("equnr"))
    return (eqst.filter(as_number(F.trim(F.col("stlan"))) == BOM_USAGE)
            .join(limiter, "equnr", "left_semi")
            .select("equnr", "stlnr").distinct()
            .withColumn("bill_of_material", F.col("stlnr")))


def latest_bom_items(stpo: DataFrame) -> DataFrame:
    """Stock items of equipment BOMs at their latest counter (text order), ties kept."""
    items = stpo.filter((F.col("stlty") == ITEM_CATEGORY) & (F.col("postp") == STOCK_ITEM))
    latest = latest_rows(items, ["stlty", "stlnr", "stlkn"], "stpoz")
    return latest.select(
        F.col("datuv").alias("valid_from"), F.col("menge").alias("installed_qty"),
        F.col("potx1").alias("item_text"), "posnr",
        F.col("stlty").alias("bom_category"), F.col("stlnr").alias("bill_of_material"),
        F.col("stlkn").alias("bom_item_node_number"), F.col("idnrk").alias("material"),
        F.col("erskz").alias("spare_part_indicator"),
        F.col("clszu").alias("classification_number"),
        F.col("stpoz").alias("internal_counter_stpo"),
        F.concat("stlty", "stlnr", "clszu").alias("stpo_key"),
        F.concat("stlkn", "stlnr", "stlty").alias("stat_key"),
    ).distinct()


def live_bom_status_rows(stas: DataFrame) -> DataFrame:
    """Status records of equipment BOM items in product layout, counter read as a number."""
    return (stas.filter(F.col("stlty") == ITEM_CATEGORY)
            .select(F.col("stlty").alias("bom_category"), F.col("stlnr").alias("bill_of_material"),
                    F.col("stlal").alias("alternative_bom"),
                    F.col("stlkn").alias("bom_item_node_number"),
                    as_whole_number("stasz").alias("internal_counter_stas"),
                    F.col("lkenz").alias("stas_deletion_indicator"),
                    F.concat("stlkn", "stlnr", "stlty").alias("stat_key")))


def live_bom_status(stas: DataFrame) -> DataFrame:
    """Latest numeric status per item alternative, only when not flagged for deletion."""
    keys = ["bom_category", "bill_of_material", "alternative_bom", "bom_item_node_number"]
    return live_records(live_bom_status_rows(stas), keys, "internal_counter_stas",
                        "stas_deletion_indicator").distinct()


def linked_items_and_status(links: DataFrame, stpo: DataFrame,
                            stas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest items and live statuses of the linked BOMs alone. Both keys hold the BOM,
    so the other BOMs' rows can go before the latest ones are found."""
    boms = links.select("stlnr").distinct()
    return (latest_bom_items(stpo.join(boms, "stlnr", "left_semi")),
            live_bom_status(stas.join(boms, "stlnr", "left_semi")))


def current_prices(a909: DataFrame, konp: DataFrame, sales_org: str | None = SALES_ORG
                   ) -> tuple[DataFrame, DataFrame]:
    """Open-ended PR00 conditions (optionally of one sales organisation) and the
    general (customer-independent) amounts."""
    cond = a909.filter((F.col("datbi") == OPEN_END) & (F.col("kschl") == PRICE_CONDITION))
    if sales_org is not None:
        cond = cond.filter(F.col("vkorg") == sales_org)
    amounts = konp.filter(F.col("kunnr") == "")
    return cond, amounts


def price_rows(a909: DataFrame, konp: DataFrame) -> DataFrame:
    """Current general sales prices keyed by material: each current PR00 condition of
    the sales organisation with its general amounts (outer, so a condition without a
    general amount keeps NULLs)."""
    cond, amounts = current_prices(a909, konp)
    cond = cond.select(F.col("matnr").alias("material"),
                       F.col("datab").alias("valid_from_a909"),
                       F.col("knumh").alias("condition_key"),
                       F.col("kschl").alias("condition_type"),
                       F.col("vkorg").alias("sales_organization"))
    amounts = amounts.select(F.col("knumh").alias("condition_key"),
                             F.col("kbetr").alias("amount_price"),
                             F.col("kunnr").alias("land_key"))
    return cond.join(amounts, "condition_key", "left")


PRICE_COLUMNS = ["material", "valid_from_a909", "condition_key", "condition_type",
                 "sales_organization", "amount_price", "land_key"]


def bom_item_prices(materials: DataFrame, a909: DataFrame, konp: DataFrame) -> DataFrame:
    """Current general sales price rows per material (outer on both matches)."""
    return materials.join(price_rows(a909, konp), "material", "left").select(*PRICE_COLUMNS)


def attribute_values(ausp: DataFrame) -> DataFrame:
    """Class-23 characteristic values of at least one, with decoded attribute names."""
    return (ausp.filter((as_number("klart") == CLASS_TYPE) & (F.col("atflv") >= MIN_RECOMMENDED))
            .select(spare_part_attribute("atinn").alias("attribute"),
                    F.col("atflv").alias("spc_qty_recommended"),
                    F.col("objek").alias("nyckel"), F.col("klart").alias("klart"))
            .distinct())


def attribute_rows(inob: DataFrame, ausp: DataFrame) -> DataFrame:
    """Classification links of BOM items keyed by ``stpo_key``, with decoded values
    (outer, so a link without a matching value keeps NULLs)."""
    links = (inob.filter((as_number("klart") == CLASS_TYPE) & F.col("objek").startswith("E"))
             .select(F.col("objek").alias("stpo_key"), F.col("cuobj").alias("nyckel"),
                     "klart", F.col("objek").alias("inob_objek")))
    return links.join(attribute_values(ausp), ["nyckel", "klart"], "left")


ATTRIBUTE_COLUMNS = ["stpo_key", "nyckel", "klart", "inob_objek", "attribute",
                     "spc_qty_recommended"]


def bom_item_attributes(keys: DataFrame, inob: DataFrame, ausp: DataFrame) -> DataFrame:
    """Classification links and decoded attributes per item key (outer on both)."""
    return keys.join(attribute_rows(inob, ausp), "stpo_key", "left").select(*ATTRIBUTE_COLUMNS)


def valuation_rows(mbew: DataFrame) -> DataFrame:
    """Valuations without valuation type in the two plants, keyed by material."""
    return (mbew.filter((F.col("bwtar") == "") & F.col("bwkey").isin(*VALUATION_PLANTS))
            .select(F.col("matnr").alias("material"),
                    F.col("laepr").alias("date_of_last_price_change"),
                    F.col("bwkey").alias("plant"), F.col("lplpr").alias("current_planned_price"),
                    F.col("stprs").alias("standard_price"),
                    F.col("verpr").alias("moving_average_price"),
                    F.col("vprsv").alias("price_control_indicator"),
                    F.col("zplp1").alias("planned_future_price_1")))


def bom_item_valuation(materials: DataFrame, mbew: DataFrame) -> DataFrame:
    """Valuation rows in the two plants per material, NULLs when none."""
    return materials.join(valuation_rows(mbew), "material", "left")


VALUATION_COLUMNS = ["date_of_last_price_change", "plant", "current_planned_price",
                     "standard_price", "moving_average_price", "price_control_indicator",
                     "planned_future_price_1"]

BOM_ITEM_COLUMNS = [
    "equnr", "stlnr", "bill_of_material", "valid_from", "installed_qty", "item_text", "posnr",
    "bom_category", "bom_item_node_number", "amount_key", "price_key", "date_key", "material",
    "spare_part_indicator", "classification_number", "internal_counter_stpo", "stpo_key",
    "stat_key", "alternative_bom", "stas_deletion_indicator", "valid_from_a909",
    "condition_key", "condition_type", "sales_organization", "amount_price", "land_key",
    "nyckel", "klart", "inob_objek", "attribute", "spc_qty_recommended",
    "date_of_last_price_change", "plant", "current_planned_price", "standard_price",
    "moving_average_price", "price_control_indicator", "planned_future_price_1",
]


def enriched_items(latest: DataFrame, live: DataFrame, a909: DataFrame, konp: DataFrame,
                   inob: DataFrame, ausp: DataFrame) -> DataFrame:
    """Live BOM items with prices and attributes, each distinct row once.

    Items are joined directly to the price and attribute rows built from their own
    (much smaller) tables, so the BOM item table is scanned once. A material or item
    key used by a large share of the items meets few lookup rows; adaptive execution
    broadcasts a lookup when its measured size allows and otherwise splits the skewed
    partitions of the item side.
    """
    items = latest.join(live.select(*ITEM_KEY, "stat_key", "alternative_bom",
                                    "stas_deletion_indicator"), ITEM_KEY + ["stat_key"])
    enriched = (items.join(price_rows(a909, konp), "material", "left")
                .join(attribute_rows(inob, ausp), "stpo_key", "left")
                .withColumns({"amount_key": F.col("material"), "price_key": F.col("material"),
                              "date_key": F.col("material")}))
    return enriched.select(*(c for c in CORE_COLUMNS if c not in LINK_COLUMNS)).distinct()


def bom_items_core(links: DataFrame, latest: DataFrame, live: DataFrame, a909: DataFrame,
                   konp: DataFrame, inob: DataFrame, ausp: DataFrame) -> DataFrame:
    """Live BOM items of the linked BOMs with prices and attributes, before valuation.

    The equipment comes last, so a BOM that many equipment use is priced once. Links and items
    are distinct, and so are the rows that they make together.
    """
    items = enriched_items(latest, live, a909, konp, inob, ausp)
    return links.join(items, "bill_of_material").select(*CORE_COLUMNS)


def add_valuation(core: DataFrame, mbew: DataFrame) -> DataFrame:
    """One row per valuation plant of the item's material, NULL columns when none."""
    return core.join(valuation_rows(mbew), "material", "left").select(*BOM_ITEM_COLUMNS)


def bom_items(links: DataFrame, latest: DataFrame, live: DataFrame, a909: DataFrame,
              konp: DataFrame, inob: DataFrame, ausp: DataFrame, mbew: DataFrame) -> DataFrame:
    """Live BOM items of the linked BOMs, priced, classified and valued."""
    return add_valuation(bom_items_core(links, latest, live, a909, konp, inob, ausp), mbew)


# ---------------------------------------------------------------- reports on bom_items

CORE_COLUMNS = [c for c in BOM_ITEM_COLUMNS if c not in VALUATION_COLUMNS]
LINK_COLUMNS = ["equnr", "stlnr"]


def _reduced(items: DataFrame, *cols: str) -> DataFrame:
    return items.select(*cols).distinct()


def equipment_bom_value(items: DataFrame) -> DataFrame:
    """Installed value (quantity times current sales price) per equipment."""
    rows = _reduced(items, "equnr", "bill_of_material", "bom_item_node_number",
                    "internal_counter_stpo", "material", "installed_qty", "condition_key",
                    "amount_price")
    both = F.col("installed_qty").isNotNull() & F.col("amount_price").isNotNull()
    per_item = (rows.groupBy("equnr", "bill_of_material", "bom_item_node_number")
                .agg(F.max(F.col("amount_price").isNotNull().cast("int")).alias("priced"),
                     F.sum(F.when(both, F.col("installed_qty") * F.col("amount_price")))
                     .alias("value")))
    return (per_item.groupBy("equnr")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sum("priced").cast("bigint").alias("n_priced"),
                 F.sum("value").cast("decimal(38,5)").alias("value")))


def plant_spare_parts_value(items: DataFrame) -> DataFrame:
    """Standard-price value of installed spare parts per valuation plant."""
    rows = _reduced(items.filter(F.col("plant").isNotNull()), "equnr", "bill_of_material",
                    "bom_item_node_number", "internal_counter_stpo", "material",
                    "installed_qty", "plant", "standard_price")
    both = F.col("installed_qty").isNotNull() & F.col("standard_price").isNotNull()
    return (rows.groupBy("plant")
            .agg(F.countDistinct("material").alias("n_materials"),
                 F.sum(F.when(both, F.col("installed_qty") * F.col("standard_price")))
                 .cast("decimal(38,5)").alias("value")))


def attribute_item_counts(items: DataFrame) -> DataFrame:
    """Live items and total recommended quantity per attribute."""
    rows = _reduced(items.filter(F.col("nyckel").isNotNull()), "bill_of_material",
                    "bom_item_node_number", "nyckel", "attribute", "spc_qty_recommended")
    per_item = (rows.groupBy("attribute", "bill_of_material", "bom_item_node_number")
                .agg(F.sum("spc_qty_recommended").alias("qty")))
    return (per_item.groupBy("attribute")
            .agg(F.count(F.lit(1)).alias("n_items"), F.sum("qty").alias("total_recommended")))


def price_coverage(items: DataFrame) -> DataFrame:
    """Share of live items with a current sales price, per bill of material."""
    per_item = (items.groupBy("bill_of_material", "bom_item_node_number")
                .agg(F.max(F.col("amount_price").isNotNull().cast("int")).alias("priced")))
    return (per_item.groupBy("bill_of_material")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sum("priced").cast("bigint").alias("n_priced"))
            .withColumn("coverage", F.col("n_priced").cast("double") / F.col("n_items")))


def materials_without_price(items: DataFrame) -> DataFrame:
    """Materials none of whose live item rows has a current sales price."""
    per_item = (items.groupBy("material", "bill_of_material", "bom_item_node_number")
                .agg(F.max(F.col("amount_price").isNotNull().cast("int")).alias("priced")))
    return (per_item.groupBy("material")
            .agg(F.count(F.lit(1)).alias("n_items"), F.max("priced").alias("priced"))
            .filter(F.col("priced") == 0).select("material", "n_items"))


def recommended_vs_installed(items: DataFrame) -> DataFrame:
    """Live items whose recommended spare quantity exceeds the installed quantity."""
    rows = _reduced(items, "equnr", "bill_of_material", "bom_item_node_number", "material",
                    "installed_qty", "attribute", "spc_qty_recommended")
    qty = F.col("installed_qty").cast("double")
    return (rows.filter(F.col("spc_qty_recommended") > qty)
            .withColumn("shortfall", F.col("spc_qty_recommended") - qty))


def subtree_material_quantities(items: DataFrame, structure: DataFrame) -> DataFrame:
    """Installed quantity of each material across each qualifying tree."""
    rows = _reduced(items, "equnr", "bill_of_material", "bom_item_node_number",
                    "internal_counter_stpo", "material", "installed_qty")
    trees = structure.select(F.col("equip_limiter").alias("equnr"), "level1")
    return (rows.join(trees, "equnr")
            .groupBy("level1", "material")
            .agg(F.sum("installed_qty").cast("decimal(38,3)").alias("total_qty"),
                 F.countDistinct("equnr").alias("n_equipment")))


def tree_bom_coverage(structure: DataFrame, links: DataFrame, items: DataFrame) -> DataFrame:
    """Per qualifying tree: equipment, equipment with a maintenance BOM, live BOM items
    and how many of those items have a current sales price.

    Items are reduced to one flag per (equipment, BOM, item) before the join to the
    tree, so the join carries one row per item rather than per enrichment row.
    """
    trees = structure.select(F.col("equip_limiter").alias("equnr"), "level1").distinct()
    linked = links.select("equnr").distinct().withColumn("__linked", F.lit(1))
    per_item = (items.groupBy("equnr", "bill_of_material", "bom_item_node_number")
                .agg(F.max(F.col("amount_price").isNotNull().cast("int")).alias("__priced")))
    equipment = (trees.join(linked, "equnr", "left")
                 .groupBy("level1")
                 .agg(F.count(F.lit(1)).alias("n_equipment"),
                      F.count("__linked").alias("n_with_bom")))
    item_counts = (per_item.join(trees, "equnr")
                   .groupBy("level1")
                   .agg(F.count(F.lit(1)).alias("n_items"),
                        F.sum("__priced").cast("bigint").alias("n_priced")))
    return (equipment.join(item_counts, "level1", "left")
            .select("level1", "n_equipment", "n_with_bom",
                    F.coalesce("n_items", F.lit(0)).alias("n_items"),
                    F.coalesce("n_priced", F.lit(0)).cast("bigint").alias("n_priced")))


def material_where_used(items: DataFrame, structure: DataFrame) -> DataFrame:
    """Where each material is used: live items, equipment, BOMs and qualifying trees,
    with the total installed quantity over distinct items.

    Items are reduced to one row per (equipment, BOM, item, counter, material,
    quantity) and joined to one tree per equipment; every count is then a partially
    aggregated distinct count per material.
    """
    rows = _reduced(items, "equnr", "bill_of_material", "bom_item_node_number",
                    "internal_counter_stpo", "material", "installed_qty")
    trees = structure.select(F.col("equip_limiter").alias("equnr"), "level1").distinct()
    per_item = (rows.groupBy("material", "equnr", "bill_of_material", "bom_item_node_number")
                .agg(F.sum("installed_qty").alias("__qty")))
    return (per_item.join(trees, "equnr", "left")
            .groupBy("material")
            .agg(F.countDistinct("equnr", "bill_of_material", "bom_item_node_number")
                 .alias("n_items"),
                 F.countDistinct("equnr").alias("n_equipment"),
                 F.countDistinct("bill_of_material").alias("n_boms"),
                 F.countDistinct("level1").alias("n_trees"),
                 F.sum("__qty").cast("decimal(38,3)").alias("total_installed_qty")))


def top_materials(latest: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` materials used by the most latest stock items.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps its own
    top ``n`` and only those reach the final merge. Ranks are numbered afterwards on
    the ``n`` surviving rows.
    """
    counts = (latest.select("material", *ITEM_KEY).distinct()
              .groupBy("material").agg(F.count(F.lit(1)).alias("n_items")))
    top = counts.orderBy(F.col("n_items").desc(), F.col("material").asc()).limit(n)
    order = Window.orderBy(F.col("n_items").desc(), F.col("material").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "material",
                      "n_items")


def status_deletions(stas: DataFrame) -> DataFrame:
    """Per BOM: item alternatives, how many are live and how many end deleted."""
    status = (stas.filter(F.col("stlty") == ITEM_CATEGORY)
              .withColumn("__counter", as_whole_number("stasz"))
              .filter(F.col("__counter").isNotNull())
              .withColumn("__live", F.coalesce(F.trim(F.col("lkenz")) == "", F.lit(False))))
    latest = (status.groupBy("stlnr", "stlal", "stlkn")
              .agg(F.max(F.struct("__counter", "__live")).alias("__top")))
    return (latest.groupBy("stlnr")
            .agg(F.count(F.lit(1)).alias("n_alternatives"),
                 F.sum(F.col("__top.__live").cast("int")).cast("bigint").alias("n_live"))
            .withColumn("n_deleted", F.col("n_alternatives") - F.col("n_live")))


def bom_item_versions(stpo: DataFrame) -> DataFrame:
    """Per item: rows, versions, latest counter, distinct rows at it, first and last stamp.

    Rows are first counted per distinct row, then per counter, then per item: three
    partially aggregated steps, none of which gathers an item's rows in one place.
    """
    item = ["stlty", "stlnr", "stlkn"]
    distinct_rows = stpo.groupBy(*stpo.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_counter = (distinct_rows.groupBy(*item, "stpoz")
                   .agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct"),
                        F.min("recordstamp").alias("__first"),
                        F.max("recordstamp").alias("__last")))
    return (per_counter.groupBy(*item)
            .agg(F.sum("__rows").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.max("stpoz").alias("latest_counter"),
                 F.max_by("__distinct", "stpoz").cast("bigint").alias("n_latest_rows"),
                 F.min("__first").alias("first_stamp"), F.max("__last").alias("last_stamp")))


def attribute_decode(ausp: DataFrame) -> DataFrame:
    """Every class-23 value with its decoded attribute name."""
    return (ausp.filter(as_number("klart") == CLASS_TYPE)
            .select("objek", "atinn", "klart", "atflv").distinct()
            .withColumn("atinn_number", as_number("atinn").cast("bigint"))
            .withColumn("attribute", spare_part_attribute("atinn")))


def current_price_conditions(a909: DataFrame, konp: DataFrame) -> DataFrame:
    """Open-ended general PR00 prices of every material and sales organisation."""
    cond, amounts = current_prices(a909, konp, sales_org=None)
    return (cond.select("matnr", "vkorg", "datab", "knumh")
            .join(amounts.select("knumh", "kopos", "kbetr", "konwa"), "knumh")
            .select("matnr", "vkorg", "datab", "knumh", "kopos", "kbetr", "konwa"))


def valuation_price_spread(mbew: DataFrame) -> DataFrame:
    """Standard versus moving-average price per material valuation."""
    stprs, verpr = F.col("stprs"), F.col("verpr")
    return (mbew.filter(F.col("bwtar") == "")
            .select("matnr", "bwkey", "vprsv", "stprs", "verpr",
                    (verpr - stprs).cast("decimal(12,2)").alias("spread"),
                    F.when(stprs != 0, verpr.cast("double") / stprs.cast("double")).alias("ratio"),
                    F.when(F.col("vprsv") == "S", stprs).when(F.col("vprsv") == "V", verpr)
                    .alias("controlling_price")))


def class_type_mismatches(inob: DataFrame, ausp: DataFrame) -> DataFrame:
    """Links and values that both mean class type 23 but are written differently."""
    links = inob.filter(as_number("klart") == CLASS_TYPE).select(
        "cuobj", F.col("klart").alias("inob_klart"))
    values = ausp.filter(as_number("klart") == CLASS_TYPE).select(
        F.col("objek").alias("cuobj"), F.col("klart").alias("ausp_klart"), "atinn")
    return (links.join(values, "cuobj")
            .filter(F.col("inob_klart") != F.col("ausp_klart"))
            .groupBy("cuobj", "inob_klart", "ausp_klart", "atinn")
            .agg(F.count(F.lit(1)).alias("n_values")))


# ---------------------------------------------------------------- jobs

class SpareParts:
    """The landing tables of one source folder, read lazily and shared by the jobs."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self._structure: DataFrame | None = None
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.source_dir, name)
        return self._tables[name]

    def structure(self) -> DataFrame:
        """The equipment of qualifying trees (``equip_limiter``) with their root's label
        (``level1``), computed once and stored for reuse."""
        if self._structure is None:
            structure = EQ.structure_from_tables(self.equz, self.eqkt, self.equi)
            self._structure = materialize(structure.select("equip_limiter", "level1").distinct(),
                                          "structure")
        return self._structure

    def latest(self) -> DataFrame:
        return latest_bom_items(self.stpo)

    def linked(self, links: DataFrame) -> tuple[DataFrame, DataFrame]:
        return linked_items_and_status(links, self.stpo, self.stas)

    def items(self, valued: bool = True) -> DataFrame:
        """BOM items; ``valued=False`` leaves out the per-plant valuation join, for
        reports that reduce to distinct item values and never read its columns."""
        links = self.links()
        core = bom_items_core(links, *self.linked(links), self.a909, self.konp, self.inob,
                              self.ausp)
        return add_valuation(core, self.mbew) if valued else core

    def links(self) -> DataFrame:
        return materialize(bom_links(self.eqst, self.structure()), "links")

    def linked_items(self) -> DataFrame:
        """Items of the linked BOMs, for reports that don't tell the equipment apart."""
        return enriched_items(*self.linked(self.links()), self.a909, self.konp, self.inob, self.ausp)


def bom_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live BOM items of qualifying trees, priced, classified and valued; published as a
    session view."""
    return EQ.publish_view(SpareParts(spark, source_dir).items(), "bom_items")


def bom_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintenance BOMs linked to equipment of qualifying trees."""
    sp = SpareParts(spark, source_dir)
    return bom_links(sp.eqst, sp.structure())


def latest_bom_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every equipment BOM stock item, ties kept."""
    return latest_bom_items(read_table(spark, source_dir, "stpo"))


def live_bom_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest status of every item alternative when not flagged deleted."""
    return live_bom_status(read_table(spark, source_dir, "stas"))


def bom_item_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current general sales prices of the materials of latest items."""
    sp = SpareParts(spark, source_dir)
    return bom_item_prices(sp.latest().select("material").distinct(), sp.a909, sp.konp)


def bom_item_attributes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded classification attributes of the latest items."""
    sp = SpareParts(spark, source_dir)
    return bom_item_attributes(sp.latest().select("stpo_key").distinct(), sp.inob, sp.ausp)


def bom_item_valuation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuations in the two plants of the materials of latest items."""
    sp = SpareParts(spark, source_dir)
    return bom_item_valuation(sp.latest().select("material").distinct(), sp.mbew)


def attribute_decode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every class-23 characteristic value with its attribute name."""
    return attribute_decode(read_table(spark, source_dir, "ausp"))


def current_price_conditions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-ended general PR00 prices of every material and organisation."""
    return current_price_conditions(read_table(spark, source_dir, "a909"),
                                    read_table(spark, source_dir, "konp"))


def bom_item_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version history summary of every BOM item."""
    return bom_item_versions(read_table(spark, source_dir, "stpo"))


def equipment_bom_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installed value at current sales prices per equipment."""
    return equipment_bom_value(SpareParts(spark, source_dir).items(valued=False))


def plant_spare_parts_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard-price value of installed spare parts per plant."""
    return plant_spare_parts_value(bom_items_job(spark, source_dir))


def attribute_item_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live items and recommended quantity per spare-part attribute."""
    return attribute_item_counts(SpareParts(spark, source_dir).linked_items())


def price_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of live items with a current sales price per BOM."""
    return price_coverage(SpareParts(spark, source_dir).linked_items())


def materials_without_price_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials of live items that have no current sales price."""
    return materials_without_price(SpareParts(spark, source_dir).linked_items())


def recommended_vs_installed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live items whose recommended quantity exceeds the installed one."""
    return recommended_vs_installed(SpareParts(spark, source_dir).items(valued=False))


def subtree_material_quantities_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installed quantity of each material per qualifying tree."""
    sp = SpareParts(spark, source_dir)
    return subtree_material_quantities(sp.items(valued=False), sp.structure())


def tree_bom_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equipment, BOM links, live items and priced items per qualifying tree."""
    sp = SpareParts(spark, source_dir)
    structure = sp.structure()
    links = bom_links(sp.eqst, structure)
    return tree_bom_coverage(structure, links, sp.items(valued=False))


def material_where_used_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each material of live BOM items is used, with total installed quantity."""
    sp = SpareParts(spark, source_dir)
    return material_where_used(sp.items(valued=False), sp.structure())


def top_materials_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty materials used by the most latest stock items."""
    return top_materials(latest_bom_items(read_table(spark, source_dir, "stpo")))


def status_deletions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live and deleted item alternatives per BOM."""
    return status_deletions(read_table(spark, source_dir, "stas"))


def valuation_price_spread_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard versus moving-average price per material valuation."""
    return valuation_price_spread(read_table(spark, source_dir, "mbew"))


def class_type_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-23 links and values written differently, so never joined."""
    return class_type_mismatches(read_table(spark, source_dir, "inob"),
                                 read_table(spark, source_dir, "ausp"))
