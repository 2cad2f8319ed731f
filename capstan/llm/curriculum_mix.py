"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that changes linearly over the training run. Its integral decides
how many words the source contributes, up to a number of repeats. A source's documents are
laid end to end in a random but fixed order, again and again until the words are used up.
The cumulative demand for a source rises with the integral of its weight, so inverting it
turns a document's place within its source into its position in training.

Places are running sums over the documents of a source. They are taken in two steps, over
the sums of many slots per source and within each slot, so no source has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.session import materialize
from capstan.sources.tables import read_table

MAX_REPEATS = 3
# The weights of successive sources by name, each with the factors by which it starts and
# ends: large sources come early, small ones late. A factor pair's mean is 1.
CURRICULUM = [(5.0, 1.5, 0.5), (2.0, 1.0, 1.0), (1.0, 0.5, 1.5)]
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target``, the words to take, to a table of source, source_size and weight.

    The weights share all words. A target stops at MAX_REPEATS times the source's size, and
    what is left over is shared by weight among the others until none is above. That comes
    to a level per weight, up to which each source is filled: sorted by the level at which
    they are full, the full ones come first.
    """
    by_level = Window.orderBy("full_at", "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("limit").over(before), F.lit(0)))
    weights = (F.sum("weight").over(everything)
               - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = (sizes.withColumn("limit", MAX_REPEATS * F.col("source_size"))
              .withColumn("full_at", F.col("limit") / F.col("weight"))
              .withColumn("level", left / weights))
    # The first source that is not full at the level reached there sets it for all the rest.
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "source", "level"))
                  ).over(everything)["level"]
    return ranked.select(*sizes.columns, F.least(
        F.col("limit").cast("double"), F.col("weight") * level).alias("target"))


def _position(share: Column, start: Column, end: Column) -> Column:
    """When a share (0 to 1) of a source's demand is reached, for a weight that goes from
    ``start`` to ``end`` with a mean of 1: solves start * t + (end - start) * t^2 / 2 = share."""
    return 2 * share / (start + F.sqrt(F.greatest(
        start * start + 2 * (end - start) * share, F.lit(0.0))))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Decide how often and when each document is used.

    ``documents`` has doc_id, source and text; other columns are left out. A null text has
    no words; a null source is one of its own. Rows that repeat a doc_id are documents of
    their own. A document is used whole, so a source comes within half a document of its
    target; documents without words are not used. Returns doc_id, draw (a random number
    that follows from doc_id and text length), size, source_size, target, taken (size times
    the number of uses) and positions, the ascending places of the uses in training, from
    0 to 1.
    """
    sized = materialize(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"), _draw()), "sizes")
    # As many slots as documents in a slot.
    slots = max(1, round(sized.count() ** 0.5))
    sized = sized.withColumn("slot", F.pmod("draw", F.lit(slots)))
    slot_sizes = materialize(sized.groupBy("source", "slot").agg(
        F.sum("size").alias("slot_size")), "slots")
    sources = slot_sizes.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    # One row for each source.
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    names = ("weight", "start", "end")
    plans = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(names, row, strict=True)))
                      for row in CURRICULUM))
    plan = F.get(plans, rank % len(CURRICULUM))
    targets = source_targets(sources.withColumn("plan", plan)
                             .select("source", "source_size", "plan.*"))
    earlier = (Window.partitionBy("source").orderBy("slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = slot_sizes.select("source", "slot", F.coalesce(
        F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    starts = starts.join(targets.withColumnRenamed("source", "named"),
                         F.col("source").eqNullSafe(F.col("named"))).drop("named")
    starts = starts.withColumnsRenamed({"source": "its_source", "slot": "its_slot"})

    before = (Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    middle = (F.col("slot_start") + F.coalesce(F.sum("size").over(before), F.lit(0))
              + F.col("size") / 2)
    uses = F.when(F.col("size") > 0, F.ceil(F.greatest(
        (F.col("target") - F.col("middle")) / F.col("source_size"), F.lit(0.0)))).otherwise(0)
    positions = F.transform(
        F.slice(F.array(*map(F.lit, range(MAX_REPEATS))), F.lit(1), F.col("uses").cast("int")),
        lambda lap: _position((lap * F.col("source_size") + F.col("middle")) / F.col("target"),
                              F.col("start"), F.col("end")))
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("its_source"))
                        & (F.col("slot") == F.col("its_slot")))
    return (placed.withColumn("middle", middle).withColumn("uses", uses)
            .select("doc_id", "draw", "size", "source_size", "target",
                    (F.col("size") * F.col("uses")).alias("taken"), positions.alias("positions")))


def _draw() -> Column:
    """A random number for each document. Without doc_id it follows from source and text."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("source", "text")).otherwise(
        F.xxhash64("doc_id", F.length("text"))).alias("draw")


def mixed_corpus(documents: DataFrame) -> DataFrame:
    """The documents in training order, each as often as it is used.

    Rows that agree in doc_id and text length are used alike; without doc_id, those that agree in
    source and text.
    """
    uses = (mix_documents(documents).filter("taken > 0")
            .groupBy(F.col("doc_id").alias("its_id"), F.col("draw").alias("its_draw"))
            .agg(F.max("positions").alias("its_positions")))
    # As one column, the documents' names can't clash with those used here.
    whole = documents.select(F.struct("*").alias("document"), "doc_id", _draw())
    placed = whole.join(uses, F.col("doc_id").eqNullSafe(F.col("its_id"))
                        & (F.col("draw") == F.col("its_draw")))
    return (placed.select("document", F.explode("its_positions").alias("position"))
            .orderBy("position").select("document.*"))


def document_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, in the order of first use."""
    mixed = mix_documents(read_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken",
                        F.get("positions", F.lit(0)).alias("first_position")).orderBy(
        F.asc_nulls_last("first_position"), "doc_id")
