"""URL filtering by listed addresses with a blocked Bloom filter and an exact join.

A listed address is a host, which stands for its subdomains as well, and the beginning of
a path. A URL can only fit addresses made of an end of its host and a beginning of its
path, so these few are its keys. A Bloom filter of all listed addresses, in which one block
of 256 bits holds all that belongs to a key, drops nearly all keys that are not listed. Those
that pass are joined to the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.session import materialize
from capstan.sources.tables import read_table

BLOCK_WORDS = 8
KEYS_PER_BLOCK = 16
MAX_BLOCKS = 1 << 22  # 128 MB
# Host, beginning of the path, and what becomes of URLs that fit; the longest rule decides.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased;
    empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hashed key and the bit it sets in each of the block's words."""
    keys = keys.view(np.uint64)
    odd = np.arange(1, 2 * BLOCK_WORDS, 2, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shift = (keys[:, None] * odd) >> np.uint64(59)
    return keys % np.uint64(blocks), np.uint32(1) << shift.astype(np.uint32)


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the column ``key`` (hashes), built from parts by task.

    It has a block for every KEYS_PER_BLOCK keys and at most MAX_BLOCKS; beyond that more
    keys pass it, which costs time but changes no result.
    """
    blocks = min(MAX_BLOCKS, keys.count() // KEYS_PER_BLOCK + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch.column("key").to_numpy(), blocks)
            order = np.argsort(block)
            opens = np.flatnonzero(np.r_[True, np.diff(block[order]) != 0][:len(order)])
            words = np.bitwise_or.reduceat(bits[order], opens) if len(opens) else bits
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[order][opens].astype(np.int64)),
                 *(pa.array(words[:, i].view(np.int32)) for i in range(BLOCK_WORDS))],
                ["block", *names])

    names = [f"w{i}" for i in range(BLOCK_WORDS)]
    parts = keys.mapInArrow(build, "block long, " + ", ".join(f"{n} int" for n in names))
    merged = parts.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow()
    table = np.zeros((blocks, BLOCK_WORDS), np.uint32)
    table[merged.column("block").to_numpy()] = np.column_stack(
        [merged.column(n).to_numpy() for n in names]).view(np.uint32)
    return table


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Fit every URL to the longest rule for its host and path.

    ``urls`` has url, and other columns that stay, but for those of the names given here.
    ``rules`` has host, path and verdict; a rule fits its host with all subdomains where the
    URL's path begins with the rule's. The longest rule decides, of these the one with the
    longest host; of equal rules the verdict that comes first by name. A null URL, or one without ``://``, has
    an empty host and path, which no rule fits. Adds host, path, rule (host and path, else
    null) and verdict, which is ``allow`` for a URL that is not listed.
    """
    listed = rules.filter("host != '' and path is not null").groupBy(
        F.col("host").alias("r_host"), F.col("path").alias("r_path")).agg(
        F.min("verdict").alias("r_verdict"))
    listed = materialize(listed.withColumn("key", F.xxhash64("r_host", "r_path")), "rules")
    lengths = sorted(r[0] for r in listed.select(F.length("r_path")).distinct().collect())
    sent = urls.sparkSession.sparkContext.broadcast(bloom_filter(listed.select("key")))

    @F.pandas_udf("boolean")
    def may_be_listed(key: pd.Series) -> pd.Series:
        block, bits = _bits(key.to_numpy(), len(sent.value))
        return pd.Series(((sent.value[block] & bits) == bits).all(axis=1))

    made = ("host", "path", "rule", "verdict")
    # As one column, the other columns' names can't clash with those used here.
    own = F.struct(*(c for c in urls.columns if c not in made)).alias("own")
    parsed = urls.select(own, url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    # Many URLs share a host and the beginnings of their paths that matter.
    starts = F.array_distinct(F.transform(
        F.filter(F.array(*map(F.lit, lengths)) if lengths else F.array().cast("array<int>"),
                 lambda n: n <= F.length("path")),
        lambda n: F.substring("path", F.lit(1), n)))
    parsed = parsed.withColumn("starts", starts)
    labels = F.split("host", r"\.", -1)
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = parsed.filter("host != ''").select("host", "starts").distinct()
    hits = (asked.select("host", "starts", F.explode(ends).alias("k_host"))
            .select("*", F.explode("starts").alias("k_path"))
            .withColumn("key", F.xxhash64("k_host", "k_path"))
            .filter(may_be_listed("key"))
            .join(listed, (F.col("k_host") == F.col("r_host")) & (F.col("k_path") == F.col("r_path")))
            .groupBy(F.col("host").alias("h"), F.col("starts").alias("s"))
            .agg(F.max_by(F.struct("r_host", "r_path", "r_verdict"),
                          F.struct(F.length("r_host") + F.length("r_path"), F.length("r_host")))
                 .alias("hit")))
    return (parsed.join(hits, (F.col("host") == F.col("h")) & (F.col("starts") == F.col("s")), "left")
            .select("own.*", "host", "path",
                    F.concat("hit.r_host", "hit.r_path").alias("rule"),
                    F.coalesce("hit.r_verdict", F.lit("allow")).alias("verdict")))


def page_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
