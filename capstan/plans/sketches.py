"""Approximate statistics of BOM items for large tables.

Quantity quantiles use Spark's mergeable quantile summaries (``percentile_approx``), which
aggregate map-side in fixed memory per group. Distinct materials and heavy materials are
counted by partial aggregation, so a BOM, unit or material holding a large share of the
rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.sources.tables import read_table

# Quantile sketch accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_materials(stpo: DataFrame) -> DataFrame:
    """Distinct materials per BOM. Most BOMs have a handful of rows, for which a sketch would
    take far more memory than the materials themselves, so distinct pairs are counted."""
    return (stpo.select("stlnr", "idnrk").distinct()
            .groupBy("stlnr").agg(F.count("idnrk").alias("n_materials")))


def approx_quantity_quantiles(stpo: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(F.col("menge").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (stpo.filter(F.col("menge").isNotNull())
            .groupBy("meins")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
            .select("meins", "n_rows", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def heavy_materials(stpo: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Materials making up at least ``share`` of all rows, with their row counts.

    Counts per material are combined map-side, so the shuffle carries one partial
    count per material and partition. The total row count is a scalar subquery,
    evaluated once as its own small job; no step gathers the materials in one task.
    """
    total = stpo.select(F.count(F.lit(1))).scalar()
    return (stpo.groupBy("idnrk").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") >= F.lit(share) * total))


def approx_distinct_materials_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct materials per BOM."""
    return approx_distinct_materials(read_table(spark, source_dir, "stpo"))


def approx_quantity_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantity percentiles per unit of measure."""
    return approx_quantity_quantiles(read_table(spark, source_dir, "stpo"))


def approx_top_materials_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materials making up at least one percent of BOM item rows."""
    return heavy_materials(read_table(spark, source_dir, "stpo"))
