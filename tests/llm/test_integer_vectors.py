"""Clusters, hard negatives and exact search against brute force; the vectors are made up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlens.llm import integer_vectors
from streamlens.llm.centroids import Centroids, cluster_vectors
from streamlens.llm.hard_negatives import hard_negatives
from streamlens.llm.vector_search import largest_products

# Columns whose names the operators use inside as well.
SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector string, length int, _query string, distance string"
ODD = [None, [], [float("nan")] * 8, [1.0, None] + [0.0] * 6, [float("inf")] + [0.0] * 7, [1e300] * 8, [1.0] * 3]


def made_up(n: int = 260, dims: int = 8) -> dict[int, tuple[list[float], int | None]]:
    """Vectors in loose groups with many ties, copies and zero vectors."""
    rng = np.random.default_rng(5)
    rows = np.round(rng.standard_normal((n, dims)) + 2 * np.eye(dims)[rng.integers(0, dims, n)], 1)
    rows[40:60] = rows[3]
    rows[70:75] = 0
    return {i: (row.tolist(), None if i % 31 == 30 else int(rng.integers(0, 3))) for i, row in enumerate(rows)}


def table(spark, vectors):
    rows = [(i, v, label, "x", "y", 1, "q", "d") for i, (v, label) in vectors.items()]
    rows += [(10_000 + i, v, 1, "x", "y", 1, "q", "d") for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(integer_vectors, "BLOCK_ROWS", 50)
    monkeypatch.setattr(integer_vectors, "BLOCK_QUERIES", 7)


def whole(vector, scale):
    return [math.floor(x * scale) for x in vector]


def product(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def test_nearest_centroid_matches_all_distances():
    rng = np.random.default_rng(2)
    rows = rng.integers(-6, 6, (3000, 5))
    vectors = np.concatenate([rng.integers(-6, 6, (40, 5)), rows[:3], rows[:3]])
    found, distance = Centroids(vectors).nearest(rows)
    every = ((rows[:, None] - vectors[None]) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_clusters_match_plain_k_means(spark):
    vectors = made_up()
    rows = {i: whole(v, 1024) for i, (v, _) in vectors.items()}
    first = sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = [rows[i] for i in first]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for i, v in rows.items()}
        return {i: (min(range(8), key=lambda c: (d[c], c)), min(d)) for i, d in apart.items()}

    for _ in range(10):
        found = assign()
        for c in range(8):
            members = [rows[i] for i, (x, _) in found.items() if x == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = assign()
    got = {r["vec_id"]: r for r in cluster_vectors(table(spark, vectors), components=8).collect()}
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == found
    assert {r["inertia"] for r in got.values()} == {sum(d for _, d in found.values())}
    for r in got.values():
        assert r["cluster_inertia"] == sum(d for c, d in found.values() if c == r["cluster"])
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_search_matches_all_products(spark):
    vectors = made_up()
    rows = {i: whole(v, 256) for i, (v, _) in vectors.items()}
    want = {}
    for q in (i for i in rows if i % 5 == 0):
        scores = sorted((-product(rows[q], v), i) for i, v in rows.items() if i != q)
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    got = largest_products(table(spark, vectors), F.col("vec_id") % 5 == 0).where("query_id < 10000").collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want and len(got) == len(want)


def test_hard_negatives_match_all_scores(spark):
    vectors = made_up()
    rows = {i: (whole(v, 256), label) for i, (v, label) in vectors.items() if label is not None}
    want = set()
    for a in (i for i in rows if i % 4 == 0):
        point, own = rows[a]
        scores = sorted((-product(point, v), i, label) for i, (v, label) in rows.items() if i != a)
        for top, positive, _ in [x for x in scores if x[2] == own][:5]:
            fit = [(i, -s) for s, i, label in scores if label != own and 80 * -top <= 100 * -s <= 100 * -top]
            want |= {(a, positive, rank, i, -top, s) for rank, (i, s) in enumerate(fit[:5], 1)}
    got = hard_negatives(table(spark, vectors), F.col("vec_id") % 4 == 0).where("anchor_id < 10000").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_products_beyond_doubles_are_exact(spark):
    big = [[400_000.0 + i, 399_999.0, 1.0] for i in range(6)]
    rows = {i: whole(v, 256) for i, v in enumerate(big)}
    got = largest_products(spark.createDataFrame(list(enumerate(big)), "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, product(rows[0], rows[i])) for i in (5, 4, 3, 2, 1)]


def test_empty_and_tiny_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), table(spark, {0: ([1.0] * 8, 1)}).where("vec_id = 0")
    assert cluster_vectors(empty).count() == 0
    for rows in (empty, one):
        assert largest_products(rows, F.lit(True)).count() == 0
        assert hard_negatives(rows, F.lit(True)).count() == 0
    found = cluster_vectors(one.unionByName(one), components=8).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in found] == [(0, 0, 0)] * 2
