"""A corpus pipeline: from raw documents to a mixed, encoded training set.

Each stage takes the documents that the stage before it kept and returns documents with
the same columns; the last returns encoded texts. What a stage returns is written as
Parquet to the shared checkpoint folder and read again as the next stage's input; once that is
written, it is removed.

Stages take null and empty texts, repeated rows and rows without doc_id, lang or source: a null
text counts as an empty one and repeated rows as near duplicates. Each function says what it drops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.llm.curriculum_mix import mixed_corpus
from capstan.llm.language_id import keep_identified
from capstan.llm.piece_encoding import default_model_file, encode_texts
from capstan.llm.secret_scan import redact_secrets
from capstan.llm.simhash_dedup import drop_near_duplicates
from capstan.operators.tables import remove_folder
from capstan.session import checkpoint_root
from capstan.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each secret and bring the text lengths up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents by the sources' weights over the training run."""
    return mixed_corpus(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encode_texts(docs, default_model_file()).drop("decoded")


STAGES = [("language_id", keep_known_languages), ("near_duplicates", keep_one_of_each_group),
          ("secrets", hide_secrets), ("mix", mix_sources), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder, before = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4()}", None
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_folder(spark, before)
        before = path
    return docs
