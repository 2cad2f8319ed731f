"""Quality scores from gradient-boosted trees over statistics of the texts.

The trees are fitted by histograms to a bounded sample of labelled texts, flattened into
arrays and sent to the tasks, which score whole batches of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from capstan.llm.flat_trees import TRAINING_SAMPLE, FlatTrees, train
from capstan.llm.text_statistics import text_counts
from capstan.llm.words import slices
from capstan.sources.tables import read_tables


def text_features(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: its length, and rates that don't depend on it."""
    c = text_counts(column)
    words, characters = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_capitals"] / characters,
        c["n_digits"] / characters, c["n_marks"] / words, c["n_beyond_ascii"] / characters,
        c["n_distinct_words"] / words, words / lines])


def _mapped(texts: DataFrame, of_text: Callable[[pa.Array], pa.Array], name: str,
            kind: DataType) -> DataFrame:
    """Replace the column ``text`` by what ``of_text`` makes of a batch of texts."""
    kept = [c for c in texts.columns if c not in ("text", name)]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", max_bytes=2 << 20):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), of_text(part.column("text"))],
                    [*kept, name])

    rows = texts.select(*kept, "text")
    return rows.mapInArrow(compute, rows.drop("text").schema.add(name, kind))


def train_quality(texts: DataFrame, labels: DataFrame) -> FlatTrees:
    """Fit trees to ``labels`` (doc_id, label 0 or 1) of ``texts`` (doc_id, text).

    TRAINING_SAMPLE labels at most are used, picked by a hash of doc_id. Labels that are
    null, or whose text is missing, take no part.
    """
    draw = F.xxhash64("doc_id").alias("draw")
    chosen = (labels.filter("doc_id is not null and label is not null")
              .select("doc_id", "label", draw).orderBy("draw", "label").limit(TRAINING_SAMPLE))
    sample = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = _mapped(sample, lambda t: pa.array(list(text_features(t)), pa.list_(pa.float64())),
                       "features", ArrayType(DoubleType()))
    return train(features, boosted=True)


def score_quality(texts: DataFrame, model: FlatTrees) -> DataFrame:
    """Replace the column ``text`` by ``score``, the probability (0 to 1) of label 1.

    All other columns stay, but for one named score. Null and empty texts are scored by
    their lack of words; repeated rows are scored each.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)
    return _mapped(texts, lambda t: pa.array(sent.value.probability(text_features(t))),
                   "score", DoubleType())


def document_quality_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a model of four fifths of the labels; ``held_out``
    marks the documents whose labels it has not seen."""
    documents, labels = read_tables(spark, source_dir, "documents", "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts = documents.select("doc_id", "text")
    model = train_quality(texts, labels.filter(~held_out)
                          .select("doc_id", F.col("quality").alias("label")))
    return score_quality(texts, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
