"""Exact search for the rows with the largest inner products, by distances to pivots.

One more component gives all rows of a block the same length; then the largest
inner product is the smallest distance. Each block has a table of its rows'
distances to many pivots. By the triangle inequality, a row is at least as far
from a query as their distances to any pivot differ. A query computes scores in
the order of that bound and ends where no row left can reach its results.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.integer_vectors import against_all_rows, for_products, matrix, scaled
from streamlens.llm.scratch import Scratch

PIVOTS = 48
# Rows that a query scores at first; then twice as many each time.
FIRST_ROWS = 64
# Of the longest row: covers the rounding of two distances.
SLACK = 1e-6


class PivotTable:
    """The rows of a block and their distances to pivots among them."""

    def __init__(self, rows: np.ndarray, pivots: int = PIVOTS):
        self.rows = rows
        doubles = rows.astype(np.float64)
        squares = (doubles**2).sum(1)
        self.reach = float(squares.max(initial=0))
        raised = np.concatenate([doubles, np.sqrt(self.reach - squares)[:, None]], axis=1)
        # Each pivot is the row farthest from those chosen before.
        chosen, table, nearest = [0], [], np.full(len(rows), np.inf)
        for _ in range(min(pivots, len(rows))):
            distance = np.sqrt(((raised - raised[chosen[-1]]) ** 2).sum(1))
            table.append(distance)
            nearest = np.minimum(nearest, distance)
            chosen.append(int(nearest.argmax()))
        self.pivots, self.table = raised[chosen[:-1]], np.array(table)

    def most(self, query: np.ndarray) -> np.ndarray:
        """The most that each row's inner product with the query can be."""
        query = query.astype(np.float64)
        square = (query**2).sum()
        to_pivots = np.sqrt(((self.pivots[:, :-1] - query) ** 2).sum(1) + self.pivots[:, -1] ** 2)
        least = np.abs(self.table - to_pivots[:, None]).max(axis=0)
        least = np.maximum(least - SLACK * np.sqrt(max(self.reach, square)), 0)
        return (square + self.reach - least**2) / 2

    def best(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` best rows but the query's own, as ``(id, score)``; ties go to the smaller id."""
        most = self.most(query)
        order = np.argsort(-most, kind="stable")
        found, scores, upto = np.zeros(0, np.int64), np.zeros(0, self.rows.dtype), 0
        while upto < len(order):
            new = order[upto:max(2 * upto, FIRST_ROWS)]
            upto += len(new)
            new = new[ids[new] != own]
            found, scores = np.concatenate([found, new]), np.concatenate([scores, self.rows[new] @ query])
            first = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[first], scores[first]
            if len(found) == k and upto < len(order) and most[order[upto]] < scores[-1]:
                break
        return [(int(ids[x]), int(score)) for x, score in zip(found, scores, strict=True)]


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        vectors, points = for_products(matrix(rows.column("vector"), rows.num_rows), matrix(queries.column("vector"), queries.num_rows))
        table, ids = PivotTable(vectors), rows.column("id").to_numpy()
        found = [(own, *best) for own, point in zip(queries.column("id").to_pylist(), points, strict=True)
                 for best in table.best(point, ids, own, k)]
        return pa.table({name: pa.array([x[i] for x in found], pa.int64()) for i, name in enumerate(("query_id", "id", "score"))})
    return run


def largest_products(rows: DataFrame, queries: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product, for each row that ``queries`` selects.

    Components are taken as ``floor(scale * x)`` and scores are exact; ties go to
    the smaller id. Returns ``(query_id, rank, id_col, score)``, with fewer than
    ``k`` rows for a query where there are fewer others. Every query meets all
    rows. Rows without an id take no part, nor do vectors that
    :func:`streamlens.llm.integer_vectors.scaled` refuses; only vectors of equal
    length are compared. Ids are unique: rows that repeat a query's id are not
    among its results, and a repeated query is answered once. Other columns are
    ignored, and an empty table gives an empty result.
    """
    taken = rows.select(
        F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale).alias("vector"),
        F.coalesce(queries, F.lit(False)).alias("asked"),
    ).where("id IS NOT NULL AND vector IS NOT NULL").withColumn("length", F.size("vector"))
    with Scratch(rows.sparkSession, "vector-search") as scratch:
        taken = scratch.keep(taken, "rows")
        points = taken.where("asked").drop("asked").dropDuplicates(["id"])
        found = against_all_rows(scratch, points, taken.drop("asked"), ["length"], _search(k), "query_id long, id long, score long", "lengths")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return scratch.result(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", F.col("id").alias(id_col), "score"))
