"""Exact top-k search by inner product, pruned with segment means and deviations.

A vector is cut into equal segments. By the Cauchy-Schwarz inequality, two segments of
length m with means a and b and deviations s and t have an inner product of at most
``m * (a * b + s * t)``. The sum over the segments bounds the whole score from above (and
so the distance from below), the tighter the finer the segments. As the bound is itself an
inner product, of the vectors of means and deviations, whole blocks are tested with one
matrix product. Pairs that may still reach the best k go on to finer segments, and those
that remain get their exact score.

Queries are taken in chunks of bounded size, each sent to all tasks; each task keeps the
best k of its own rows for every query of the chunk. The best k of a few thousand rows,
found first, give each query a score to beat from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan.session import materialize
from capstan.sources.tables import read_table

HITS = "query_id long, vec_id long, score long"
SAMPLE_ROWS = 4096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments, scaled so that the inner product of two
    rows bounds that of their vectors."""
    parts = np.array_split(vectors, min(segments, max(1, vectors.shape[1])), axis=1)
    weight = np.sqrt([p.shape[1] for p in parts])
    means = np.column_stack([p.mean(axis=1) for p in parts])
    deviations = np.column_stack([p.std(axis=1) for p in parts])
    return np.hstack([means * weight, deviations * weight])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix, short ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class QueryBlock:
    """Some query vectors with their statistics and the best k rows found so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, levels: tuple[int, ...],
                 floor: np.ndarray | None = None):
        """``floor``: a score for each query that its best k are known to reach."""
        self.ids, self.vectors, self.k, self.levels = ids, vectors, k, levels
        self.statistics = [segment_statistics(vectors, n) for n in levels]
        self.norms = np.linalg.norm(vectors.astype(float), axis=1)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        self.floor = np.full(len(ids), -np.inf) if floor is None else floor.copy()

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search some rows."""
        slack = 1e-9 * (1 + np.outer(self.norms, np.linalg.norm(vectors.astype(float), axis=1)))
        query = row = None
        for own, n in zip(self.statistics, self.levels, strict=True):
            theirs = segment_statistics(vectors, n)
            if query is None or len(query) * 8 > slack.size:
                bound = own @ theirs.T + slack
                open_ = bound >= self.floor[:, None]
                if query is not None:
                    kept = np.zeros_like(open_)
                    kept[query, row] = True
                    open_ &= kept
                query, row = np.nonzero(open_)
            else:
                bound = np.einsum("ij,ij->i", own[query], theirs[row]) + slack[query, row]
                on = bound >= self.floor[query]
                query, row = query[on], row[on]
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        if len(query) * 8 > slack.size:
            score = (self.vectors.astype(float) @ vectors.T.astype(float))[query, row]
            score = score.astype(np.int64)
        else:
            score = np.einsum("ij,ij->i", self.vectors[query], vectors[row])
        on = score >= self.floor[query]
        query, row, score = query[on], row[on], score[on]
        cuts = np.searchsorted(query, np.arange(len(self.ids) + 1))
        for q in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[q], cuts[q + 1])
            scores = np.r_[self.best[q][0], score[mine]]
            found = np.r_[self.best[q][1], ids[row[mine]]]
            order = np.lexsort((found, -scores))[:self.k]
            self.best[q] = scores[order], found[order]
            if len(order) == self.k:
                self.floor[q] = max(self.floor[q], scores[order[-1]])

    def hits(self) -> pa.RecordBatch:
        counts = [len(s) for s, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, counts)),
             pa.array(np.concatenate([v for _, v in self.best])),
             pa.array(np.concatenate([s for s, _ in self.best]))],
            ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10,
          levels: tuple[int, ...] = (1, 4, 16), chunk_rows: int = 8192,
          block_rows: int = 1024) -> DataFrame:
    """The k rows with the highest inner product for each query, ties to smaller vec_id.

    Both tables have vec_id and vector (whole numbers); other columns are left out. A row
    is no candidate for the query of its own vec_id. Rows with a null in either column, or
    within the vector, take no part. Of vectors of unequal length the shorter one counts
    as filled up with zeros. Rows that repeat a vec_id are each candidates. Scores must
    stay below 2^53. A query with fewer than k candidates gets them all; without queries
    or rows the result is empty. Returns query_id, rank (from 1), vec_id and score.
    """
    spark = vectors.sparkSession
    usable = (F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
              & ~F.exists("vector", lambda x: x.isNull()))
    rows = vectors.select("vec_id", "vector").filter(usable)
    asked = queries.select("vec_id", "vector").filter(usable)
    asked = materialize(asked, "queries")
    measure = F.max(F.size("vector")).alias("width")
    count, width = asked.select(F.count("*"), measure).first()
    width = max(1, width or 0, rows.select(measure).first().width or 0)
    chunks = -(-count // chunk_rows)
    sample = rows.limit(SAMPLE_ROWS).toArrow().combine_chunks()
    sample_ids = sample.column("vec_id").to_numpy()
    sample_matrix = _matrix(sample.column("vector").combine_chunks(), width)
    found = spark.createDataFrame([], HITS)
    for number in range(chunks):
        own = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == number).toArrow()
        blocks = []
        for x in own.combine_chunks().to_batches(max_chunksize=block_rows):
            ids, matrix = x.column("vec_id").to_numpy(), _matrix(x.column("vector"), width)
            first = QueryBlock(ids, matrix, k, levels)
            first.add(sample_ids, sample_matrix)
            blocks.append((ids, matrix, first.floor))
        sent = spark.sparkContext.broadcast(blocks)
        hits = rows.mapInArrow(_searcher(sent, width, k, levels, block_rows), HITS)
        # Once the hits are stored, the chunk makes room for the next.
        found = found.unionByName(materialize(hits, "hits"))
        sent.unpersist()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(sent: Broadcast, width: int, k: int, levels: tuple[int, ...], block_rows: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [QueryBlock(ids, matrix, k, levels, floor) for ids, matrix, floor in sent.value]
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                matrix = _matrix(part.column("vector"), width)
                for block in blocks:
                    block.add(part.column("vec_id").to_numpy(), matrix)
        for block in blocks:
            yield block.hits()

    return search


def embedding_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, with components in 1024ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = (read_table(spark, source_dir, "embeddings").filter(finite)
               .select("vec_id", scaled.alias("vector")))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
