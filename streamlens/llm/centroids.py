"""Clusters of whole-number vectors: k-means with an exact search for the nearest centroid.

The search needs few distances. Centroids are sorted by the sum of their
components, and a vector looks at them outward from its own sum. With ``n``
components, ``n`` times a squared distance is at least the squared difference of
the sums, which only grows outward, so the search ends where that exceeds the
best distance. Adding the squared difference of the deviations from the mean
gives a closer bound, by which single centroids are passed over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.integer_vectors import matrix, scaled
from streamlens.llm.scratch import Scratch

# The bounds are computed in doubles; this covers their rounding.
SLACK = 1e-9


def _deviations(rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Length of ``n * x - sum(x)``: the deviation from the mean, times ``n``, over the root of ``n``."""
    n = max(rows.shape[1], 1)
    return np.sqrt(((rows.astype(np.float64) * n - sums[:, None]) ** 2).sum(1) / n)


class Centroids:
    """Centroids in the order of their component sums."""

    def __init__(self, vectors: np.ndarray):
        sums = vectors.sum(1)
        self.number = np.argsort(sums, kind="stable")
        self.vectors, self.sums = vectors[self.number], sums[self.number]
        self.deviations = _deviations(self.vectors, self.sums)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest centroid, the smaller one in a tie, and the squared distance."""
        k, n = self.vectors.shape
        sums = rows.sum(1)
        deviations = _deviations(rows, sums)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        found = np.full(len(rows), k, np.int64)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        active = np.arange(len(rows))
        for _ in range(k):
            a, b = left[active], right[active]
            below = np.where(a >= 0, sums[active] - self.sums[np.maximum(a, 0)], np.inf)
            above = np.where(b < k, self.sums[np.minimum(b, k - 1)] - sums[active], np.inf)
            gap = np.minimum(below, above) ** 2 * (1 - SLACK)
            limit = n * best[active].astype(np.float64)
            going = gap <= limit
            active, a, b, gap, limit = active[going], a[going], b[going], gap[going], limit[going]
            down = (below <= above)[going]
            at = np.where(down, a, b)
            left[active] -= down
            right[active] += ~down
            apart = np.abs(deviations[active] - self.deviations[at])
            apart = np.maximum(apart - SLACK * (deviations[active] + self.deviations[at]), 0)
            near = gap + apart**2 * (1 - SLACK) <= limit
            rows_near, at = active[near], at[near]
            distance = ((rows[rows_near] - self.vectors[at]) ** 2).sum(1)
            number = self.number[at]
            closer = (distance < best[rows_near]) | ((distance == best[rows_near]) & (number < found[rows_near]))
            best[rows_near[closer]], found[rows_near[closer]] = distance[closer], number[closer]
        return found, best


def _sums(centroids: Centroids) -> Callable:
    """For each task and cluster, the number of vectors and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, n = centroids.vectors.shape
        counts, totals = np.zeros(k, np.int64), np.zeros((k, n), np.int64)
        for batch in batches:
            rows = matrix(batch.column("vector"), batch.num_rows)
            found, _ = centroids.nearest(rows)
            counts += np.bincount(found, minlength=k)
            np.add.at(totals, found, rows)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(range(k), pa.int32()), "n": pa.array(counts),
            "total": pa.array(totals.tolist(), pa.list_(pa.int64()))})
    return run


def _assigned(centroids: Centroids) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = centroids.nearest(matrix(batch.column("vector"), batch.num_rows))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "cluster": pa.array(found, pa.int32()), "distance": pa.array(distance)})
    return run


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid that has vectors, moved to the floor of their mean."""
    sums = kept.select("vector").mapInArrow(_sums(Centroids(centroids)), "cluster int, n long, total array<long>")
    sums = sums.where("n > 0").select("cluster", "n", F.posexplode("total").alias("place", "total"))
    moved = centroids.copy()
    for row in sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        moved[row["cluster"], row["place"]] = row["total"] // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, components: int = 64,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster the vectors with exactly ``components`` components, each taken as ``floor(scale * x)``.

    The first centroids are the ``k`` vectors whose id has the smallest SHA-256
    after ``seed`` and a colon. Every round assigns all vectors to the nearest
    centroid by squared distance, the smaller number in a tie, and moves each
    centroid that has vectors to the floor of their mean; then all are assigned
    once more. Arithmetic is in whole numbers, so the result does not depend on
    how the table is split.

    Returns ``(id_col, cluster, distance, cluster_inertia, inertia,
    centroid_sha256)``, one row for each vector that takes part: the squared
    distance, its sum over the cluster and over all vectors (null where that
    exceeds 64 bits), and the hash of the final centroid's components joined by
    commas. Vectors of another length, null ones and those that
    :func:`streamlens.llm.integer_vectors.scaled` refuses take no part. Repeated
    rows all count; with fewer than ``k`` rows there are fewer clusters, and an
    empty table gives an empty result. A row without an id starts a cluster only
    where too few others do. Other columns are ignored. The driver holds the
    centroids and nothing else.
    """
    spark = vectors.sparkSession
    kept = vectors.where(F.size(vector_col) == components).select(
        F.col(id_col).alias("id"), scaled(F.col(vector_col), scale).alias("vector")).where("vector IS NOT NULL")
    with Scratch(spark, "centroids") as scratch:
        kept = scratch.keep(kept, "vectors")
        rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
        first = kept.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
        centroids = np.array([row["vector"] for row in first], np.int64).reshape(len(first), components)
        if len(first):
            for _ in range(rounds):
                centroids = _moved(kept, centroids)
        kind = kept.schema["id"].dataType.simpleString()
        assigned = kept.mapInArrow(_assigned(Centroids(centroids)), f"id {kind}, cluster int, distance long")
        assigned = scratch.keep(assigned, "assigned")
        hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
        hashed = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")
        inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
        total = assigned.agg(F.try_sum("distance").alias("inertia"))
        # One row for each of the k clusters.
        of_cluster = F.broadcast(inertia.join(hashed, "cluster").crossJoin(total))
        return scratch.result(assigned.join(of_cluster, "cluster").select(
            F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
