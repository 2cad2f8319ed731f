"""Quality rules whose thresholds follow the texts of each language and source.

Six rates describe a text, such as symbols per word or the share of repeated lines. For
each language and source, mergeable quantile sketches of the rates are built next to the
data; merged further, they describe each language and the whole corpus. A text fails where
a rate lies far from its peers: beyond the median by several times the distance between
median and upper (or lower) quartile, and by a fixed distance at least. Sources with few
texts use the thresholds of their language, and small languages those of all texts. The
thresholds are joined to the texts' rates, not to the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.text_statistics import with_text_counts
from capstan.session import materialize
from capstan.sources.tables import read_table

# For each rate, how far from the median a text may lie in any case; below 0: downwards.
RATES = {"symbols": 0.3, "repeated_lines": 0.35, "repeated_words": 0.3, "capitals": 0.15,
         "word_length": 1.5, "variety": -0.4}
SPREADS = 5.0


def _rates() -> dict[str, Column]:
    """The rates of a text by its counts; null where it has no words."""
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b))
    return {"symbols": share("n_symbols", "n_words"),
            "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"),
            "capitals": share("n_capitals", "word_chars"),
            "word_length": share("word_chars", "n_words"),
            "variety": share("n_distinct_words", "n_words")}


def _limit(rate: str) -> Column:
    """The threshold of a rate by its sketch."""
    median = F.kll_sketch_get_quantile_double(rate, F.lit(0.5))
    quartile = F.kll_sketch_get_quantile_double(rate, F.lit(0.75 if RATES[rate] > 0 else 0.25))
    further = SPREADS * (quartile - median)
    reach = F.greatest if RATES[rate] > 0 else F.least
    return F.round(median + reach(further, F.lit(RATES[rate])), 3)


def thresholds(rates: DataFrame, min_texts: int) -> DataFrame:
    """One row for each lang and source with the threshold of each rate.

    ``rates`` has lang, source and the rates. Sketches of fewer than ``min_texts`` texts
    give way to those of the language, then to those of all texts.
    """
    sketches = materialize(rates.groupBy("lang", "source").agg(
        F.count(next(iter(RATES))).alias("texts"),
        *(F.kll_sketch_agg_double(r).alias(r) for r in RATES)), "sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.filter("texts > 0").groupBy(*keys).agg(
            F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(r).alias(r) for r in RATES))

    def limits(level: DataFrame, name: str, *keys: str) -> DataFrame:
        return level.select(*keys, F.when(F.col("texts") > 0, F.struct(
            "texts", *(_limit(r).alias(r) for r in RATES))).alias(name))

    own = limits(sketches, "own", "lang", "source")
    by_lang = limits(merged("lang"), "by_lang", F.col("lang").alias("its_lang"))
    overall = limits(merged(), "overall").first().overall
    rest = F.struct(*(F.lit(overall[c] if overall else None).alias(c) for c in ("texts", *RATES)))
    chosen = F.when(F.col("own.texts") >= min_texts, F.col("own")).when(
        F.col("by_lang.texts") >= min_texts, F.col("by_lang")).otherwise(rest)
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("its_lang")), "left").select(
        "lang", "source", chosen.alias("limit"))


def judge_quality(texts: DataFrame, min_texts: int = 200) -> DataFrame:
    """The counts of every text and whether it is kept.

    ``texts`` has text, lang and source and may have more columns, which stay, but for
    those of the names given here. A text fails the fixed rules (``base_failed``) with under
    ten words or with over a fifth of its words in repeated five-word windows; of the others
    those are kept that stay within all thresholds of their lang and source, where null is
    a lang or source of its own. A null or empty text has no words and fails. Repeated rows
    are judged each.
    """
    counted = materialize(with_text_counts(texts), "counts")
    rates = _rates()
    described = counted.select("lang", "source", *(c.alias(r) for r, c in rates.items()))
    limits = thresholds(described, min_texts).select(
        F.col("lang").alias("its_lang"), F.col("source").alias("its_source"), "limit")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = reduce(Column.__and__, (
        c <= limits["limit"][r] if RATES[r] > 0 else c >= limits["limit"][r]
        for r, c in rates.items()))
    same = (counted["lang"].eqNullSafe(limits["its_lang"])
            & counted["source"].eqNullSafe(limits["its_source"]))
    return counted.join(limits, same, "left").select(
        *(counted[c] for c in counted.columns if c not in ("base_failed", "kept")),
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept"))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = read_table(spark, source_dir, "documents")
    return judge_quality(documents.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
