"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from brokerlane.llm import exact_copies, graph, near_copies
from tests.llm.rows import documents, texts


def plain(text: str | None) -> bytes:
    return (text or "").encode().lower()


def expected_copies(rows: list[tuple[int, str | None]]) -> set[tuple]:
    groups: dict[bytes, list[int]] = {}
    for i, t in rows:
        groups.setdefault(plain(t), []).append(i)
    return {(i, max(g := groups[plain(t)]), len(g), i == max(g), hashlib.sha256(plain(t)).hexdigest()) for i, t in rows}


def expected_components(rows: list[tuple[int, str | None]]) -> set[tuple]:
    def shingles(text: str | None) -> frozenset:
        w = plain(text).split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [(i, shingles(t)) for i, t in rows]
    by_set: dict[frozenset, list[int]] = {}
    for i, s in sets:
        by_set.setdefault(s, []).append(i)
    root = {i: i for i, _ in sets}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    def union(a: int, b: int) -> None:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)

    distinct = [s for s in by_set if s]
    for s in distinct:
        for i in by_set[s]:
            union(i, by_set[s][0])
    for k, a in enumerate(distinct):
        for b in distinct[k + 1 :]:
            if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                union(by_set[a][0], by_set[b][0])
    return {(i, len(s), find(i)) for i, s in sets}


def test_copy_groups(spark):
    values = texts()
    got = exact_copies.copy_groups(documents(spark, values)).collect()
    assert {tuple(r) for r in got} == expected_copies(list(enumerate(values))) and len(got) == len(values)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BITS_PER_ROW", 0)
    values = [str(i % 900) for i in range(2000)]
    got = exact_copies.copy_groups(documents(spark, values)).collect()
    assert {tuple(r) for r in got} == expected_copies(list(enumerate(values)))


def test_repeated_rows_keep_one(spark):
    docs = documents(spark, ["same", "other"])
    rows = exact_copies.copy_groups(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.group_size) for r in rows if r.kept) == [(0, 2), (1, 2)] and len(rows) == 4
    assert exact_copies.drop_copies(docs.unionByName(docs)).count() == 2


def test_drop_copies_keeps_rows_whole(spark):
    values = texts()
    docs = documents(spark, values)
    kept = exact_copies.drop_copies(docs)
    wanted = {r[0] for r in expected_copies(list(enumerate(values))) if r[3]}
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id in wanted)


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 300])
def test_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    base = [f"w{i}" for i in range(60)]
    chain = [" ".join(base[: 40 + i]) for i in range(20)]  # neighbours are similar, the ends are not
    values = texts() + chain
    got = near_copies.near_copies(documents(spark, values)).collect()
    assert {tuple(r) for r in got} == expected_components(list(enumerate(values))) and len(got) == len(values)


def test_near_copies_of_given_tables(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert {tuple(r) for r in near_copies.near_copies(docs).collect()} == expected_components(rows)


def test_near_copies_are_dropped_by_row(spark):
    text = " ".join(f"w{i}" for i in range(100))
    near, other = text.replace("w50", "x"), " ".join(f"v{i}" for i in range(100))
    rows = [(3, text), (5, near), (5, other), (6, other), (6, other), (7, "alone here"), (7, "alone here"), (8, None), (8, None), (None, near), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, _id int, kept string")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, [(3, text), (5, other), (7, "alone here"), (8, None), (8, None), (None, "no id")]))


def test_many_small_sets_are_spread_over_tiles(spark):
    members = spark.range(20_000).selectExpr("id AS node", "1L AS component", "20L AS n_shingles")
    sizes = near_copies.tiles(members).groupBy("tile").count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 2.2 * near_copies.BLOCK_SHINGLES / near_copies.LEAST_WEIGHT


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("false")
    assert exact_copies.copy_groups(none).count() == exact_copies.drop_copies(none).count() == 0
    assert near_copies.near_copies(none).count() == near_copies.drop_near_copies(none).count() == 0


def test_signatures_bound_the_overlap():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 3000, np.uint64)
    sets = sorted((np.unique(pool[a : a + n]) for a, n in zip(rng.integers(0, 300, 60), rng.integers(5, 900, 60), strict=True)), key=len)
    label = list(range(len(sets)))
    for a, b in near_copies.links(sets):
        label = [label[a] if x == label[b] else x for x in label]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            common = len(np.intersect1d(a, b))
            assert 100 * common < 80 * (len(a) + len(b) - common) or label[i] == label[j]


def test_connected_components(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(1000 + i, 1001 + i) for i in range(60)] + [(5000, 5001 + i) for i in range(400)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in range(len(root)):
        new = dict(root)
        for a, b in edges:
            if a != b:
                new[a] = new[b] = min(new[a], new[b])
        if new == root:
            break
        root = new
    got = graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == root and len(got) == len(root)
