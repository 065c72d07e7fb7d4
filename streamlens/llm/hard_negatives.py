"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products. Each block of rows has one list for each dimension,
sorted by that component. An anchor reads all lists side by side from the end
that its own sign favours, and scores each row as soon as any list shows it. The
score of the row that would stand last in every list bounds all rows not yet
seen; the search ends once that bound is strictly below what is wanted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.integer_vectors import against_all_rows, for_products, matrix, scaled
from streamlens.llm.scratch import Scratch

# Places that are read from each list at first; then twice as many each time.
FIRST_PLACES = 8


class SortedLists:
    """The rows of a block, and for each dimension their order by that component."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.order = rows.argsort(axis=0, kind="stable")

    def read(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """New rows, their scores, and the most that any row not yet seen can score."""
        n, dims = self.rows.shape
        seen = np.zeros(n, bool)
        places, upward, column = 0, anchor < 0, np.arange(dims)
        while places < n:
            upto = min(max(2 * places, FIRST_PLACES), n) if dims else n
            if upto < n:
                at = np.arange(places, upto)[:, None]
                shown = self.order[np.where(upward, at, n - 1 - at), column]
                new = np.zeros(n, bool)
                new[shown.ravel()] = True
                new = np.flatnonzero(new & ~seen)
                bound = self.rows[shown[-1], column] @ anchor
            else:
                new, bound = np.flatnonzero(~seen), -np.inf
            seen[new] = True
            yield new, self.rows[new] @ anchor, bound
            places = upto


def best_in_windows(lists: SortedLists, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                    windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, the ``k`` best allowed rows in it as ``(id, score)``."""
    found, scores = np.zeros(0, np.int64), np.zeros(0, lists.rows.dtype)
    for new, new_scores, bound in lists.read(anchor):
        new_scores, new = new_scores[allowed[new]], new[allowed[new]]
        found, scores = np.concatenate([found, new]), np.concatenate([scores, new_scores])
        above = scores[scores > bound]
        if all(bound < low or ((above >= low) & (above <= high)).sum() >= k for low, high in windows):
            break
    order = np.lexsort((ids[found], -scores))
    found, scores = found[order], scores[order]
    best = [np.flatnonzero((scores >= low) & (scores <= high))[:k] for low, high in windows]
    return [[(int(ids[found[x]]), int(scores[x])) for x in places] for places in best]


def _search(k: int, same_label: bool, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Search one block of rows for all anchors of a block.

    Positives are the ``k`` best other rows. Negatives are sought for each
    positive, between ``low`` and ``high`` percent of its score.
    """
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        vectors, points = for_products(matrix(rows.column("vector"), rows.num_rows), matrix(anchors.column("vector"), anchors.num_rows))
        lists, ids, labels = SortedLists(vectors), rows.column("id").to_numpy(), rows.column("label").to_numpy()
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": [], "id": [], "score": []}
        wanted = [None] * len(points) if same_label else anchors.column("positives").to_pylist()
        about = zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), points, wanted, strict=True)
        for anchor, label, point, positives in about:
            if same_label:
                positives = [{"id": None, "score": None}]
                windows, allowed = [(-np.inf, np.inf)], ids != anchor
            else:
                windows = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                allowed = labels != label
            for positive, best in zip(positives, best_in_windows(lists, ids, allowed, point, windows, k), strict=True):
                for found, score in best:
                    for name, value in zip(out, (anchor, positive["id"], positive["score"], found, score), strict=True):
                        out[name].append(value)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})
    return run


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each group, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Components are taken as ``floor(scale * x)``; a score is an inner product,
    higher scores come first and ties go to the smaller id. Anchors are the rows
    for which the condition ``anchors`` holds. An anchor's positives are its
    first ``positives`` other rows of the same label. For each of them, the
    negatives are the first ``negatives`` rows of other labels whose score lies
    between ``low`` and ``high`` percent of the positive's.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)``. Every anchor meets all rows. Rows without an id or label
    take no part, nor do vectors that
    :func:`streamlens.llm.integer_vectors.scaled` refuses; only vectors of equal
    length are compared. A positive with a score below 0 has no negatives, as its
    range is empty. Ids are unique: of rows that repeat an id, none is another's
    positive. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    taken = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        scaled(F.col(vector_col), scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").withColumn("length", F.size("vector"))
    with Scratch(spark, "hard-negatives") as scratch:
        taken = scratch.keep(taken, "rows")
        points, taken = taken.where("anchor").drop("anchor"), taken.drop("anchor")
        alike = against_all_rows(scratch, points, taken, ["length", "label"], _search(positives, True, low, high), FOUND, "labels")
        alike = _first(alike, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
            F.collect_list(F.struct("id", "score")).alias("positives"))
        points = scratch.keep(points.dropDuplicates(["id"]).join(alike, "id"), "anchors")
        unlike = against_all_rows(scratch, points, taken, ["length"], _search(negatives, False, low, high), FOUND, "lengths")
        return scratch.result(_first(unlike, ["anchor_id", "positive_id"], negatives).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
