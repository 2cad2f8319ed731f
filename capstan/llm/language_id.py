"""Language identification by fusing the evidence of texts and of where they come from.

Four kinds of evidence are multiplied by Bayes' rule: how likely the text is in each
language, by triples of characters; how likely the declared markup language is; and what
the texts' host usually holds. Host priors are smoothed towards those of the host's domain,
these towards those of its address suffix, and these towards the whole corpus. All counts
come from grouped aggregation of what the texts alone suggest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from capstan.llm.url_filter import url_host
from capstan.llm.words import slices, text_bytes
from capstan.session import materialize
from capstan.sources.tables import read_tables

CLASSES = 64
MAX_LANGUAGES = 250
TRAINING_TEXTS = 5_000
# A text's characters depend on each other; it counts for so many triples at most.
EVIDENCE = 60.0
HOST_WEIGHT = 5.0


def _codes(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A code for the three bytes up to each place; A-Z as a-z, other ASCII as one mark."""
    kind = np.zeros(256, np.int64)
    kind[65:91] = kind[97:123] = np.arange(1, 27)
    kind[128:] = 27 + np.arange(128) % 37
    x = np.r_[0, 0, kind[data]]
    code = (x[:-2] * CLASSES + x[1:-1]) * CLASSES + x[2:]
    # The first two places of a text don't look back into the one before.
    starts = rows[:-1][np.diff(rows) > 0]
    code[starts] %= CLASSES
    second = starts[np.diff(np.r_[starts, len(data)]) > 1] + 1
    code[second] %= CLASSES * CLASSES
    return code


class LanguageModel(NamedTuple):
    """Logarithms of the probability of each triple (row) in each language (column)."""

    languages: list[str]
    triples: np.ndarray

    def likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The weighed log likelihood of each text in each language, and its letters."""
        data, rows = text_bytes(column)
        codes = _codes(data, rows)
        useful = codes > 0
        count = np.r_[0, np.cumsum(useful)]
        count = (count[rows[1:]] - count[rows[:-1]]).astype(float)
        total = np.zeros((len(column), len(self.languages)))
        filled = np.flatnonzero(np.diff(rows) > 0)
        if len(filled):
            for i in range(len(self.languages)):
                value = np.where(useful, self.triples[:, i][codes], 0.0)
                total[filled, i] = np.add.reduceat(value, rows[:-1][filled])
        mean = total / np.maximum(count, 1)[:, None]
        return mean * np.minimum(count, EVIDENCE)[:, None], count


def train_languages(texts: DataFrame) -> LanguageModel:
    """Learn the triples of each language from ``texts`` (doc_id, text, lang).

    About TRAINING_TEXTS texts of each language are used, picked by hash, and all of a
    language that has no more. Texts without a lang take no part; if there are no others, the
    model has no languages. The MAX_LANGUAGES most frequent values of lang count as languages, so
    stray values don't add to the model without end.
    """
    known = texts.filter("lang is not null and text != ''").select(
        "lang", "text", (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
                         / F.lit(2.0 ** 63)).alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"), F.min("draw").alias("first"))
    sizes = sizes.orderBy(F.desc("size"), "lang").limit(MAX_LANGUAGES)
    # The first draw is always in, so that no language is lost whose texts are all alike.
    chosen = known.join(F.broadcast(sizes), "lang").filter(
        (F.col("draw") * F.col("size") <= TRAINING_TEXTS) | (F.col("draw") == F.col("first")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"),
                                  strict=True):
                codes = _codes(*text_bytes(pa.array([text.as_py()], pa.string())))
                total.setdefault(lang, np.zeros(CLASSES ** 3, np.int64))
                np.add.at(total[lang], codes, 1)
        for lang, n in total.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])],
                ["lang", "code", "n"])

    counts = (chosen.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts.column("lang").to_pylist()))
    table = np.full((CLASSES ** 3, len(languages)), 0.1)
    column = np.searchsorted(languages, counts.column("lang").to_pylist())
    table[counts.column("code").to_numpy(), column] += counts.column("n").to_numpy()
    table[0] = 0.1
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def text_likelihoods(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by ``likelihoods`` (logarithms, one a language) and ``letters``."""
    kept = [c for c in texts.columns if c not in ("text", "likelihoods", "letters")]
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_bytes=1 << 20):
                values, letters = sent.value.likelihoods(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept),
                     pa.array(list(values), pa.list_(pa.float64())), pa.array(letters)],
                    [*kept, "likelihoods", "letters"])

    rows = texts.select(*kept, "text")
    return rows.mapInArrow(compute, rows.drop("text").schema
                           .add("likelihoods", ArrayType(DoubleType())).add("letters", "double"))


def _shares(weights: Column) -> Column:
    """Logarithms as shares that add up to 1."""
    relative = F.transform(weights, lambda x: F.exp(x - F.array_max(weights)))
    total = F.aggregate(relative, F.lit(0.0), lambda a, x: a + x)
    return F.transform(relative, lambda x: x / total)


def _counts(texts: DataFrame, size: int, *keys: str) -> DataFrame:
    """For each key, the sum of the texts' shares in each language, as an array."""
    sums = F.array(*(F.coalesce(F.sum(F.get("shares", F.lit(i))), F.lit(0.0)) for i in range(size)))
    return texts.groupBy(*keys).agg(sums.alias("n"))


def _smoothed(own: Column, wider: Column) -> Column:
    """Shares by counts, with the wider shares as HOST_WEIGHT further texts."""
    total = F.aggregate(own, F.lit(HOST_WEIGHT), lambda a, x: a + x)
    return F.zip_with(own, wider, lambda n, p: (n + HOST_WEIGHT * p) / total)


def host_priors(texts: DataFrame, size: int) -> DataFrame:
    """For each host, the share of each language, smoothed by domain, suffix and corpus."""
    labels = F.split("its_host", r"\.")
    hosts = materialize(_counts(texts.withColumnRenamed("host", "its_host"), size, "its_host")
                        .withColumn("suffix", F.element_at(labels, -1))
                        .withColumn("domain", F.array_join(F.slice(
                            labels, -F.least(F.size(labels), F.lit(2)), 2), ".")), "hosts")

    def wider(*keys: str) -> DataFrame:
        sums = F.array(*(F.sum(F.get("n", F.lit(i))) for i in range(size)))
        return hosts.groupBy(*keys).agg(sums.alias("counts"))

    uniform = F.array_repeat(F.lit(1.0 / size), size)
    counts = wider().first().counts
    everywhere = _smoothed(F.array(*(F.lit(x or 0.0) for x in counts)), uniform)
    suffixes = wider("suffix").select(
        "suffix", _smoothed(F.col("counts"), everywhere).alias("p1"))
    domains = wider("suffix", "domain").join(suffixes, "suffix").select(
        "domain", _smoothed(F.col("counts"), F.col("p1")).alias("p2"))
    return hosts.join(domains, "domain").select(
        "its_host", _smoothed(F.col("n"), F.col("p2")).alias("prior"))


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language of every text, by the text itself, its declaration and its host.

    ``texts`` has text, declared (a language code as its markup or metadata has it) and host;
    these are replaced by language, confidence (its probability, 0 to 1), text_language (by
    the text alone) and letters (how many characters told anything). Other columns stay, but
    for those of the names used here. A null text is empty; an empty text is judged by its
    other evidence, and a null declaration or host tells nothing but stands for itself.
    Repeated rows are judged each. By a model without languages, language is null and
    confidence 0 for all.
    """
    size = len(model.languages)
    names = F.array(*map(F.lit, model.languages))
    clash = ("language", "confidence", "text_language", "shares", "prior", "its_host",
             "its_declared", "given", "fused")
    rows = texts.drop(*clash).withColumn("declared", F.lower(F.substring("declared", 1, 2)))
    rows = rows.withColumns({"declared": F.coalesce("declared", F.lit("")),
                             "host": F.coalesce("host", F.lit(""))})
    kept = [c for c in rows.columns if c not in ("text", "declared", "host", "text_language",
                                                 "likelihoods", "letters")]
    likely = text_likelihoods(rows, model)
    if not model.languages:
        unknown = F.lit(None).cast("string")
        return likely.select(*kept, unknown.alias("language"), F.lit(0.0).alias("confidence"),
                             unknown.alias("text_language"), "letters")
    likely = materialize(likely.withColumn("shares", _shares(F.col("likelihoods"))), "likelihoods")
    told = likely.select("host", "declared", F.when(F.col("letters") > 0, F.col("shares"))
                         .alias("shares"))
    priors = host_priors(told, size)

    declared = _counts(told, size, "declared").withColumnRenamed("declared", "its_declared")
    totals = F.array(*(F.lit(n) for n in _counts(told, size).first().n))
    given = declared.select("its_declared", F.zip_with(
        "n", totals, lambda n, t: (n + 0.5) / (t + 0.5 * size + 0.5)).alias("given"))

    log = lambda a: F.coalesce(F.transform(a, F.ln),
                               F.array_repeat(F.lit(0.0), size))
    evidence = F.zip_with(F.zip_with("likelihoods", log("prior"), lambda a, b: a + b),
                          log("given"), lambda a, b: a + b)
    joined = (likely.join(given, F.col("declared") == F.col("its_declared"), "left")
              .join(priors, F.col("host") == F.col("its_host"), "left")
              .withColumn("fused", _shares(evidence)))
    best = lambda a: F.get(names, F.array_position(a, F.array_max(a)).cast("int") - 1)
    return joined.select(*kept, best(F.col("fused")).alias("language"),
                         F.array_max("fused").alias("confidence"),
                         F.when(F.col("letters") > 0, best(F.col("shares"))).alias("text_language"),
                         "letters")


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments, tags and entities."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def page_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every web page."""
    pages, documents = read_tables(spark, source_dir, "pages", "documents")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    evidence = pages.select("page_id", visible_text(F.col("html")).alias("text"),
                            declared.alias("declared"), url_host(F.col("url")).alias("host"))
    return identify_languages(evidence, train_languages(documents))


def keep_identified(documents: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Drop documents whose language can't be told, and correct the others' lang.

    A document without letters or with less than ``min_confidence`` goes. The declared
    language is the lang so far, and the source takes the place of a host. If no document has
    a lang, there is nothing to judge by, and all stay as they are.
    """
    model = train_languages(documents)
    if not model.languages:
        return documents
    evidence = documents.select(F.xxhash64("doc_id", "text").alias("its_key"), "text",
                                F.col("lang").alias("declared"), F.col("source").alias("host"))
    told = (identify_languages(evidence, model)
            .filter((F.col("letters") > 0) & (F.col("confidence") >= min_confidence))
            .groupBy("its_key").agg(F.first("language").alias("its_language")))
    # As one column, the documents' names can't clash with those used here.
    keyed = documents.select(F.struct("*").alias("document"),
                             F.xxhash64("doc_id", "text").alias("its_key"))
    return keyed.join(told, "its_key").select(
        *(F.col("its_language").alias("lang") if c == "lang" else F.col("document")[c].alias(c)
          for c in documents.columns))
