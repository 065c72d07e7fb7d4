"""Near duplicates of vectors against all pairs; the vectors are made up."""

from __future__ import annotations

import numpy as np

from streamlens.llm import near_vectors


def test_recall_and_precision_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 40)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((900, 16))
    rows = np.concatenate([base, base[:300] + 0.35 * rng.standard_normal((300, 16)), np.repeat(base[:1], 50, axis=0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] + [0.0] * 14, [1.0] * 3]
    data = [(i, row.tolist()) for i, row in enumerate(rows)] + [(5000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(data)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all(found[5000 + i]["n_links"] == 0 and found[5000 + i]["kept"] for i in range(len(odd)))
    assert all(found[i]["component_id"] == 0 for i in range(1200, 1250))


def test_links_count_at_both_ends_over_many_cells(spark, monkeypatch):
    """With few visits, many pairs are found from one end only; the links of both ends still agree."""
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 4)
    monkeypatch.setattr(near_vectors, "TARGET_RECALL", 0.6)
    rng = np.random.default_rng(9)
    base = rng.standard_normal((500, 8)).astype(np.float32)
    rows = np.concatenate([base, (base + 0.3 * rng.standard_normal(base.shape)).astype(np.float32)])
    data = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)], "vec_id long, embedding array<float>, cells string")
    found = near_vectors.near_duplicate_vectors(data).collect()
    # A pair of vectors that are alike has two ends, and a member of a group has a link.
    assert sum(r["n_links"] for r in found) % 2 == 0
    size = {}
    for r in found:
        size[r["component_id"]] = size.get(r["component_id"], 0) + 1
    assert all((r["n_links"] > 0) == (size[r["component_id"]] > 1) for r in found)
    assert all(r["n_links"] < size[r["component_id"]] for r in found)


def test_no_vectors(spark):
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
