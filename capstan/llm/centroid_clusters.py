"""Clusters of vectors around centroids, with few distances computed.

Every round assigns each vector to its nearest centroid and moves each centroid to the mean of
its vectors. The assignment is exact, but most distances are never computed:

* A vector keeps an upper bound of the distance to its centroid and a lower bound of that to any
  other. Centroids that move widen the bounds. While they don't meet, the vector stays.
* Otherwise a search starts. The vector also remembers its second-nearest centroid, and starts
  from the closer one of the two. A centroid that is to beat the second-nearest must lie in a
  ball around the start. Its neighbours are taken in order of their distance, and each one that
  comes closer than the second-nearest shrinks the ball, until the next neighbour lies outside.

Bounds are floating-point numbers with some slack. Whatever survives them is compared by squared
distances in integers, so ties are real and the result doesn't depend on rounding.

Vectors, their bounds and their centroids stay where they are from one round to the next; only
sums for each cluster travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan.session import materialize
from capstan.sources.tables import read_table

# Squared distances of vectors with up to 128 such components fit in 64 bits.
LARGEST = 1 << 27
SLACK = 1e-9
STATE = ["cluster", "second", "upper", "lower"]


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


class Centroids:
    """Centroids with, for each, the others in order of their distance."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        self.gaps = np.sqrt(np.array([squared(points - p) for p in points], float))
        self.order = np.argsort(self.gaps, axis=1, kind="stable")
        others = self.gaps + np.diag(np.full(len(points), np.inf))
        self.half = others.min(axis=1) / 2
        moved = np.zeros(len(points)) if before is None else np.sqrt(squared(points - before))
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, c).max(initial=0)
                                      for c in range(len(points))])

    def search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two nearest centroids of each vector with their squared distances; ties go to
        the smaller number. ``near`` and ``second`` are two different ones to start from."""
        near, second = near.copy(), second.copy()
        d1, d2 = (squared(vectors - self.points[c]) for c in (near, second))
        swap = (d2 < d1) | ((d2 == d1) & (second < near))
        near[swap], second[swap] = second[swap], near[swap]
        d1[swap], d2[swap] = d2[swap], d1[swap]
        start, reach = near.copy(), np.sqrt(d1.astype(float))
        for centre in np.unique(start):
            rows = np.flatnonzero(start == centre)
            for other in self.order[centre]:
                ball = (reach[rows] + np.sqrt(d2[rows].astype(float))) * (1 + SLACK) + SLACK
                rows = rows[ball >= self.gaps[centre, other]]
                if not len(rows):
                    break
                new = rows[(near[rows] != other) & (second[rows] != other)]
                d = squared(vectors[new] - self.points[other])
                first = (d < d1[new]) | ((d == d1[new]) & (other < near[new]))
                next_ = ~first & ((d < d2[new]) | ((d == d2[new]) & (other < second[new])))
                a, b = new[first], new[next_]
                second[a], d2[a], near[a], d1[a] = near[a], d1[a], other, d[first]
                second[b], d2[b] = other, d[next_]
        return near, second, d1, d2

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray,
               upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """Bring each vector's nearest and second-nearest centroid and bounds up to date."""
        if len(self.points) == 1:
            return near, second, upper, lower
        near, second = near.copy(), second.copy()
        upper, lower = upper + self.moved[near], lower - self.others_moved[near]

        def unsure(rows: np.ndarray) -> np.ndarray:
            safe = np.maximum(lower[rows], self.half[near[rows]])
            return rows[upper[rows] * (1 + SLACK) + SLACK >= safe]

        rows = unsure(np.arange(len(vectors)))
        upper[rows] = np.sqrt(squared(vectors[rows] - self.points[near[rows]]))
        rows = unsure(rows)
        near[rows], second[rows], d1, d2 = self.search(vectors[rows], near[rows], second[rows])
        upper[rows], lower[rows] = np.sqrt(d1), np.sqrt(d2)
        return near, second, upper, lower


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    """One round's assignment of all vectors."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bounds = (batch.column(c).to_numpy() for c in STATE)
                found = centroids.assign(_matrix(batch.column("vector")), *bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), *map(pa.array, found)],
                    ["vec_id", "vector", *STATE])

    return materialize(state.mapInArrow(assign, state.schema), "assignment")


def _means(state: DataFrame, points: np.ndarray) -> np.ndarray:
    """Each centroid's new place; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), points.shape[1] + 1), np.int64)
        for batch in batches:
            vectors, cluster = _matrix(batch.column("vector")), batch.column("cluster").to_numpy()
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                sums[c] += np.r_[own.sum(axis=0), len(own)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(sums))), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "sums"])

    sums = (state.select("vector", "cluster").mapInArrow(add_up, "cluster long, sums array<long>")
            .select("cluster", F.posexplode("sums").alias("place", "part"))
            .groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")))
    totals = np.zeros((len(points), points.shape[1] + 1), object)
    for row in sums.collect():
        totals[row.cluster, row.place] = int(row.sum)
    moved = points.copy()
    for c in np.flatnonzero(totals[:, -1]):
        moved[c] = (totals[c, :-1] // totals[c, -1]).astype(np.int64)
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5,
                    seed: int = 2) -> DataFrame:
    """Cluster rows of vec_id and vector (whole numbers, all of one length).

    The first centroids are the vectors whose SHA-256 of ``<seed>:<vec_id>`` is smallest, so
    reruns agree; of rows that repeat a vec_id the smaller vector comes first, and rows without
    one come last. After ``rounds`` moves of the centroids the vectors are assigned once more.
    Fewer vectors than ``clusters`` make a cluster each to begin with. Null and empty
    vectors, and those with a null or a component beyond 2^27, take no part; other columns are
    left out.

    Returns vec_id, cluster (int), distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all) and centroid (array), a row for each vector.
    """
    spark = vectors.sparkSession
    usable = (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    state = materialize(vectors.filter(usable).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<int>"),
        F.lit(0).cast("long").alias("cluster"), F.lit(1).cast("long").alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(draw.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    result = "vec_id long, cluster int, distance long"
    own = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], f"{result}, {own.removeprefix('cluster int, ')}")

    centroids = Centroids(np.array([r.vector for r in first], np.int64))
    state = _assigned(state, centroids)
    for _ in range(rounds):
        centroids = Centroids(_means(state, centroids.points), centroids.points)
        state = _assigned(state, centroids)
    points = centroids.points

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            distance = squared(_matrix(batch.column("vector")) - points[cluster])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    found = state.select("vec_id", "vector", "cluster").mapInArrow(measure, result)
    sums = {r.cluster: int(r.sum) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    table = [(c, n, sum(sums.values()), points[c].tolist()) for c, n in sums.items()]
    return found.join(F.broadcast(spark.createDataFrame(table, own)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty clusters of the embeddings with 64 components, taken in 256ths."""
    whole = (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                   & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = (read_table(spark, source_dir, "embeddings").filter(whole)
               .select("vec_id", scaled.alias("vector")))
    return cluster_vectors(vectors).withColumn(
        "centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
