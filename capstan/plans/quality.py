"""Data-quality checks on the landing tables.

Row and key duplicates under each table's natural key, references that point at
nothing, validation of raw BOM item rows with quarantine, and BOM item versions that
arrived out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.functions.expressions import is_blank
from capstan.operators.tables import ensure_database, replace_table
from capstan.sources.tables import read_table

# Natural key of each landing table in the source system.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "hospital_history": ("country", "year"),
    "equz": ("equnr", "datbi"),
    "eqkt": ("equnr", "spras"),
    "equi": ("equnr",),
    "eqst": ("equnr", "werks", "stlan"),
    "stpo": ("stlty", "stlnr", "stlkn", "stpoz"),
    "stas": ("stlty", "stlnr", "stlal", "stlkn", "stasz"),
    "a909": ("knumh",),
    "konp": ("knumh", "kopos"),
    "inob": ("cuobj",),
    "ausp": ("objek", "atinn", "atzhl", "klart"),
    "mbew": ("matnr", "bwkey", "bwtar"),
}

DATABASE = "landing_quality"
MAX_TEXT = 40


def key_duplicates(tables: dict[str, DataFrame],
                   keys: dict[str, tuple[str, ...]] = NATURAL_KEYS) -> DataFrame:
    """Per table: rows, exact repeats, and keys carrying two or more distinct rows.

    Each table is grouped once on all columns (partial aggregation collapses repeats
    map-side), then once on its key. NULL compares equal to NULL in both groupings.
    """
    out = None
    for name, df in tables.items():
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = (distinct_rows.groupBy(*keys[name])
                   .agg(F.count(F.lit(1)).alias("__variants"), F.sum("__copies").alias("__rows")))
        one = per_key.agg(
            F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("__variants"), F.lit(0)).cast("bigint").alias("__distinct"),
            F.count(F.when(F.col("__variants") >= 2, 1)).alias("n_conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "n_rows",
                 (F.col("n_rows") - F.col("__distinct")).alias("n_repeats"),
                 "n_conflicting_keys")
        out = one if out is None else out.unionByName(one)
    return out


def reference_checks(t: dict[str, DataFrame]) -> DataFrame:
    """Counts of rows that point at nothing, one row per check, always all eight."""
    item = ["stlty", "stlnr", "stlkn"]
    hequi = F.trim(F.col("hequi"))
    equz_ids = t["equz"].select(F.col("equnr").alias("__id")).distinct()
    checks = {
        "eqst_no_equipment": t["eqst"].join(t["equz"].select("equnr"), "equnr", "left_anti"),
        "stpo_no_link": t["stpo"].join(t["eqst"].select("stlnr"), "stlnr", "left_anti"),
        "stas_no_item": t["stas"].join(t["stpo"].select(*item), item, "left_anti"),
        "stpo_no_status": t["stpo"].join(t["stas"].select(*item), item, "left_anti"),
        "konp_no_condition": t["konp"].join(t["a909"].select("knumh"), "knumh", "left_anti"),
        "a909_no_amount": t["a909"].join(t["konp"].select("knumh"), "knumh", "left_anti"),
        "ausp_no_link": t["ausp"].join(t["inob"].select(F.col("cuobj").alias("objek")),
                                       "objek", "left_anti"),
        "equz_missing_parent": (t["equz"].filter(hequi != "")
                                .join(equz_ids, hequi == F.col("__id"), "left_anti")),
    }
    out = None
    for name, df in checks.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("check_name"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def stpo_failures(stpo: DataFrame) -> DataFrame:
    """Every raw BOM item row with the names of the checks it fails, in a fixed order."""
    datuv = F.col("datuv")
    good_date = datuv.rlike("^[0-9]{8}$") & F.try_to_date(datuv, "yyyyMMdd").isNotNull()
    checks = [
        ("bad_datuv", ~F.coalesce(good_date, F.lit(False))),
        ("bad_counter", ~F.coalesce(F.col("stpoz").rlike("^[0-9]+$"), F.lit(False))),
        ("bad_quantity", F.col("menge").isNull() | (F.col("menge") < 0)),
        ("no_material", F.coalesce(is_blank("idnrk"), F.lit(True))),
        ("long_text", F.coalesce(F.length("potx1") > MAX_TEXT, F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]),
                       lambda x: x.isNotNull())
    return stpo.withColumn("reasons", reasons)


def validate_stpo(stpo: DataFrame, database: str = DATABASE) -> DataFrame:
    """Write clean rows to ``stpo_validated`` and failing rows, with reasons, to
    ``stpo_quarantine``; return the quarantined rows.

    Every row lands in exactly one of the two tables, so clean plus quarantined rows
    equal the input. Both writes are staged.
    """
    spark = stpo.sparkSession
    ensure_database(spark, database)
    checked = stpo_failures(stpo)
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    bad = checked.filter(F.size("reasons") > 0)
    replace_table(clean, f"{database}.stpo_validated")
    return replace_table(bad, f"{database}.stpo_quarantine")


def late_changes(stpo: DataFrame) -> DataFrame:
    """Versions stamped earlier than a lower version of the same item.

    The latest stamp per (item, numeric counter) is aggregated first, a running
    maximum over lower counters is taken on those aggregates, and the result is
    joined back to the distinct rows, so an item's rows are never gathered in one task.
    """
    item = ["stlty", "stlnr", "stlkn"]
    rows = (stpo.distinct()
            .withColumn("__counter", F.when(F.col("stpoz").rlike("^[0-9]+$"),
                                            F.col("stpoz").try_cast("decimal(38,0)"))))
    per_counter = (rows.filter(F.col("__counter").isNotNull())
                   .groupBy(*item, "__counter").agg(F.max("recordstamp").alias("__stamp")))
    lower = Window.partitionBy(*item).orderBy("__counter").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = per_counter.select(*item, "__counter",
                               F.max("__stamp").over(lower).alias("prior_max_stamp"))
    # The stamps have no time zone, so their difference must not pass through one.
    lag = (F.col("prior_max_stamp") - F.col("recordstamp")).cast("interval second")
    return (rows.join(prior, item + ["__counter"])
            .filter(F.col("recordstamp") < F.col("prior_max_stamp"))
            .select(*item, "stpoz", "recordstamp", "prior_max_stamp",
                    lag.cast("bigint").alias("lag_seconds")))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}


def key_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeats and conflicting natural keys per landing table."""
    return key_duplicates(_tables(spark, source_dir, NATURAL_KEYS))


def reference_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that point at nothing across the spare-parts landing tables."""
    return reference_checks(_tables(spark, source_dir, [
        "equz", "eqst", "stpo", "stas", "a909", "konp", "inob", "ausp"]))


def stpo_landing_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate raw BOM item rows; return the quarantined ones."""
    bad = validate_stpo(read_table(spark, source_dir, "stpo"))
    return bad.select("stlty", "stlnr", "stlkn", "stpoz", "datuv", "idnrk", "menge", "potx1",
                      "reasons")


def late_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """BOM item versions stamped earlier than a lower version."""
    return late_changes(read_table(spark, source_dir, "stpo"))
