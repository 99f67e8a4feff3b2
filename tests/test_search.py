"""Similarity search against all dot products."""

from __future__ import annotations

import numpy as np
import pytest

from brokerlane.operators import search


def table(spark, vectors: np.ndarray, name: str):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit, spark.createDataFrame([(f"{name}{i}", v.tolist()) for i, v in enumerate(unit)], "id string, embedding array<float>")


@pytest.mark.parametrize("block", [search.BLOCK, 60])
def test_recall(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK", block)
    monkeypatch.setattr(search, "NEAR_ITEMS", 100)
    rng = np.random.default_rng(1)
    groups = rng.normal(size=(60, 16))
    items, stored = table(spark, groups[rng.integers(0, 60, 3000)] + 0.5 * rng.normal(size=(3000, 16)), "i")
    queries, asked = table(spark, groups[rng.integers(0, 60, 400)] + 0.5 * rng.normal(size=(400, 16)), "q")
    search.SimilarityIndex.build(stored, str(tmp_path / "index"))
    index = search.SimilarityIndex(spark, str(tmp_path / "index"))
    assert index.items().count() == 3000 and index.cells().count() == 54
    rows = index.search(asked).collect()
    assert sorted((r.query, r["rank"]) for r in rows) == sorted((f"q{i}", k) for i in range(400) for k in range(1, 11))
    assert len({(r.query, r.id) for r in rows}) == 4000
    products = queries @ items.T
    tenth = np.sort(products, axis=1)[:, -10]
    for r in rows:
        assert abs(r.similarity - products[int(r.query[1:]), int(r.id[1:])]) < 1e-5
    assert np.mean([r.similarity > tenth[int(r.query[1:])] - 1e-5 for r in rows]) >= 0.9


def test_few_items(spark, tmp_path):
    _, items = table(spark, np.array([[1.0, 0], [0, 1.0], [1.0, 0]]), "i")
    _, queries = table(spark, np.array([[2.0, 0.1]]), "q")
    rows = search.SimilarityIndex.build(items, str(tmp_path / "three")).search(queries).orderBy("rank").collect()
    assert [(r["rank"], r.id) for r in rows] == [(1, "i0"), (2, "i2"), (3, "i1")]
    empty = search.SimilarityIndex.build(items.limit(0), str(tmp_path / "none"))
    assert empty.search(queries).count() == 0


def test_queries_are_moved_once_to_each_shelf(spark, tmp_path, monkeypatch):
    """With all items on one shelf, a query is stored once, however many cells are near it."""
    stored = []

    def kept(df, name):
        stored.append(written(df, name))
        return stored[-1]

    written = search.written
    monkeypatch.setattr(search, "written", kept)
    rng = np.random.default_rng(2)
    _, items = table(spark, rng.normal(size=(900, 8)), "i")
    _, queries = table(spark, rng.normal(size=(50, 8)), "q")
    assert search.SimilarityIndex.build(items, str(tmp_path / "index")).search(queries).count() == 500
    assert stored[0].count() == 50


def test_items_of_a_large_cell_are_dealt_to_shelves(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 40)
    _, items = table(spark, np.repeat([[1.0, 0.0], [0.0, 1.0]], [300, 5], axis=0), "i")
    _, queries = table(spark, np.array([[0.1, 1.0]]), "q")
    rows = search.SimilarityIndex.build(items, str(tmp_path / "index")).search(queries).orderBy("rank").collect()
    assert [r.id for r in rows[:5]] == [f"i{i}" for i in range(300, 305)]
    assert len({r.id for r in rows}) == 10
