"""Near duplicates of vectors by cosine, over an inverted multi-index.

The halves of the unit vectors are clustered apart. The two codebooks span a
grid of cells, and each vector is listed in the cell of its two nearest
centroids. A vector then visits cells in order of distance, nearest first, as
many as the target recall needs, and is compared exactly with all their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.scratch import Scratch

# The codebooks are fitted to so many vectors at most, picked by a hash.
SAMPLE = 20_000
CELL_ROWS, LARGEST_CODEBOOK = 1000, 1024
TARGET_RECALL = 0.98
# Rows of a cell, and visitors, that one task compares.
BLOCK_ROWS, BLOCK_VISITORS = 8192, 16384


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component first, so no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)[None], 0)


class MultiIndex:
    """Codebooks for both halves of a vector, and how many cells to visit."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float = TARGET_RECALL):
        rng = np.random.default_rng(7)
        self.half = sample.shape[1] // 2
        self.codebooks = [self._cluster(part, min(size, len(sample)), rng) for part in self._halves(sample)]
        self.cells = math.prod(len(c) for c in self.codebooks)
        # Partners that are just alike enough are the hardest to find: visit as many cells as they need.
        some = sample[rng.permutation(len(sample))[:2000]]
        away = rng.standard_normal(some.shape)
        away -= (away * some).sum(1, keepdims=True) * some
        partners = cosine * some + math.sqrt(1 - cosine**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        one, two = (_distances(x, c) for x, c in zip(self._halves(some), self.codebooks, strict=True))
        i, j = (_distances(x, c).argmin(1) for x, c in zip(self._halves(partners), self.codebooks, strict=True))
        rows = np.arange(len(some))
        reach = one[rows, i] + two[rows, j]
        # Cells nearer than the partner's, counted for each row over the sorted second half.
        two = np.sort(two, axis=1)
        ranks = [sum(int(np.searchsorted(b, r - x, "left")) for x in a) for a, b, r in zip(one, two, reach, strict=True)]
        self.visits = min(self.cells, int(np.quantile(ranks, recall)) + 1)
        # The n nearest cells all have (rank in one half) * (rank in the other) <= n.
        pairs = [(a, b) for a in range(len(self.codebooks[0])) for b in range(len(self.codebooks[1])) if (a + 1) * (b + 1) <= self.visits]
        self.candidates = np.array(pairs, dtype=np.int64).T

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    @staticmethod
    def _cluster(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
        centroids = rows[rng.choice(len(rows), size, replace=False)]
        for _ in range(10):
            nearest = _distances(rows, centroids).argmin(1)
            counts = np.bincount(nearest, minlength=size)
            sums = np.stack([np.bincount(nearest, weights=column, minlength=size) for column in rows.T], axis=1) if rows.shape[1] else centroids
            centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
        return centroids

    def traverse(self, rows: np.ndarray) -> np.ndarray:
        """The cells that each unit vector visits, its own first."""
        one, two = (_distances(x, c) for x, c in zip(self._halves(rows), self.codebooks, strict=True))
        near_one, near_two = one.argsort(1, kind="stable"), two.argsort(1, kind="stable")
        a, b = self.candidates
        sums = np.take_along_axis(one, near_one, 1)[:, a] + np.take_along_axis(two, near_two, 1)[:, b]
        best = sums.argsort(1, kind="stable")[:, :self.visits]
        return near_one[np.arange(len(rows))[:, None], a[best]] * two.shape[1] + near_two[np.arange(len(rows))[:, None], b[best]]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).astype(np.float64)


def _pack_vectors(kind: type):
    """Vectors as bytes of ``kind``; null for those that have no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("vector"):
                values = np.array(vector.as_py() or [np.nan], dtype=kind) + kind(0)
                packed.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "vector": pa.array(packed, pa.binary())})
    return run


def _visit(index: MultiIndex, kind: type):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                cells = index.traverse(_unit(_matrix(part.column("vector"), kind))).astype(np.int64)
                bounds = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    **{c: part.column(c) for c in ("id", "copies", "vector")}, "cells": pa.ListArray.from_arrays(bounds, cells.ravel())})
    return run


def _unvisited(cells: list[list[int]], homes: np.ndarray) -> np.ndarray:
    """For each home cell and listed row, whether the row does not visit that cell."""
    visited = np.array(cells, np.int64).reshape(len(cells), -1)
    return np.stack([(visited != home).all(axis=1) for home in homes.tolist()]) if len(homes) else np.zeros((0, len(cells)), bool)


def _compare(cosine: float, kind: type):
    """Compare a block's visitors with its listed rows.

    Gives each visitor the number of vectors linked with it and one of them.
    A listed row that does not visit the visitor's own cell would miss the link,
    so it is counted for that row here. Listed rows that a visitor links are
    joined, so that a block of any shape returns few more rows than it received.
    """
    def run(block: pa.Table) -> pa.Table:
        visiting = block.column("visitor").to_numpy()
        ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
        units = _unit(_matrix(block.column("vector").combine_chunks(), kind))
        listed, listed_copies, targets = ids[~visiting], copies[~visiting], units[~visiting]
        visitors, visitor_copies, sources = ids[visiting], copies[visiting], units[visiting]
        homes, home = np.unique(block.column("home").to_numpy()[visiting], return_inverse=True)
        unvisited = _unvisited(block.column("cells").filter(pa.array(~visiting)).to_pylist(), homes)
        group, owed = np.arange(len(listed)), np.zeros(len(listed), np.int64)
        out: list[tuple[int, int, int]] = []
        for start in range(0, len(visitors), 256) if len(listed) else ():
            part = slice(start, start + 256)
            alike = sources[part] @ targets.T >= cosine
            alike &= visitors[part, None] != listed[None]
            owed += (visitor_copies[part, None] * (alike & unvisited[home[part]])).sum(axis=0)
            for row in np.flatnonzero(alike.any(axis=1)).tolist():
                linked = np.flatnonzero(alike[row])
                groups = np.unique(group[linked])
                if len(groups) > 1:
                    group[np.isin(group, groups)] = groups[0]
                out.append((int(visitors[start + row]), int(listed_copies[linked].sum()), int(listed[linked[0]])))
        more = np.flatnonzero((group != np.arange(len(listed))) | (owed > 0))
        out += [(int(listed[i]), int(owed[i]), int(listed[group[i]])) for i in more]
        return pa.table({name: pa.array([x[k] for x in out], pa.int64()) for k, name in enumerate(("id", "n", "other"))})
    return run


def fit_index(classes: DataFrame, rows: int, cosine: float, kind: type = np.float64) -> MultiIndex:
    """Fit the codebooks to a bounded sample; their size follows the number of rows."""
    share = min(1.0, 0.9 * SAMPLE / max(rows, 1))
    picked = classes.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = picked.select("vector").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    size = min(LARGEST_CODEBOOK, max(1, round(math.sqrt(rows / CELL_ROWS))))
    return MultiIndex(_unit(_matrix(sample, kind)), size, cosine)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    Returns ``(id_col, n_links, component_id, kept)``, one row for each row of
    ``vectors`` with an id: the number of other vectors linked directly, the
    smallest id reachable by links, and whether the row is that one. No link is
    reported below ``cosine``; the index finds ``TARGET_RECALL`` of the links
    that lie just at it, and more of the closer ones.

    Vectors that are null, empty or zero, or hold a null, infinite or NaN
    component, link with nothing; neither do vectors of another length than the
    most common one. Equal vectors are compared once and all counted. Ids are
    unique; rows without an id are left out. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL")
    # Vectors travel as they are stored, and are compared as doubles.
    kind = np.float32 if rows.schema["vector"].dataType.simpleString() == "array<float>" else np.float64
    with Scratch(spark, "near-vectors") as scratch:
        packed = scratch.keep(rows.mapInArrow(_pack_vectors(kind), "id long, vector binary"), "packed")
        lengths = packed.where("vector IS NOT NULL").groupBy(F.length("vector").alias("bytes")).count()
        common = lengths.orderBy(F.desc("count"), "bytes").first()
        alone = packed.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
        if common is None:
            return scratch.result(alone.withColumn("kept", F.lit(True)))
        usable = F.coalesce(F.length("vector") == common["bytes"], F.lit(False))
        classes = scratch.keep(packed.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
        index = fit_index(classes, classes.count(), cosine, kind)
        listed = scratch.keep(classes.mapInArrow(_visit(index, kind), "id long, copies long, vector binary, cells array<long>"), "cells")
        sizes = (listed.select(F.posexplode("cells").alias("place", "cell")).groupBy("cell")
                 .agg(F.sum((F.col("place") == 0).cast("long")).alias("rows"), F.count("*").alias("visits")).where("rows > 0"))
        sizes = scratch.keep(sizes.select("cell", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("row_blocks"),
                                          F.ceil(F.col("visits") / BLOCK_VISITORS).cast("int").alias("visit_blocks")), "sizes")

        def dealt(df, visitor, own, other):
            df = df.join(sizes, "cell").withColumn("mine", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
            df = df.withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            i, j = ("theirs", "mine") if visitor else ("mine", "theirs")
            return df.select("cell", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(visitor).alias("visitor"), "id", "copies", "vector", "home", "cells")

        home = F.col("cells")[0]
        homes = listed.select("id", "copies", "vector", home.alias("home"), "cells", home.alias("cell"))
        visits = listed.select("id", "copies", "vector", home.alias("home"), F.explode("cells").alias("cell")).withColumn(
            "cells", F.lit(None).cast("array<long>"))
        blocks = dealt(homes, False, "row_blocks", "visit_blocks").unionByName(dealt(visits, True, "visit_blocks", "row_blocks"))
        links = scratch.keep(blocks.groupBy("cell", "i", "j").applyInArrow(_compare(cosine, kind), "id long, n long, other long"), "links")
        found = connected_components(links, "id", "other").withColumnRenamed("component", "component_id")
        counts = links.groupBy("id").agg(F.sum("n").alias("n"))
        judged = classes.join(counts, "id", "left").join(found, "id", "left").select(
            "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        result = packed.join(judged, "vector", "left").select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        return scratch.result(result.withColumn("kept", F.col(id_col) == F.col("component_id")))
