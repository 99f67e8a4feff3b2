"""Whitening against NumPy on all vectors at once."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from brokerlane.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x long, deviation string"


def vectors(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, v, 1, "other") for i, v in rows], SCHEMA).repartition(3)


def check(rows: list[tuple], got: list) -> None:
    """Compare with the covariance of the distinct vectors; signs are free."""
    good = [(i, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.unique([v for _, v in good], axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    assert len(got) == len(good) * 4
    by_component = np.array([[r.whitened for r in got if r.component == c] for c in range(1, 5)])
    ids = [r.vec_id for r in got if r.component == 1]
    vector = dict(good)
    wanted = np.array([(vector[i] - sums / n) @ directions / np.sqrt(values) for i in ids]).T
    for ours, theirs in zip(by_component, wanted, strict=True):
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8
    for r in got:
        assert r.n == n and r.identity_error < 1e-8
        assert r.deviation == int(((n * vector[r.vec_id] - sums) ** 2).sum())
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(np.cov(fit.T, bias=True)), rel_tol=1e-9)


@pytest.mark.parametrize("block", [whitening.BLOCK_ROWS, 7])
def test_whiten(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 2)
    draws = np.random.default_rng(4).normal(3, [0.5, 2, 1, 0.1, 4, 0.01], (200, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(draws)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # a very common vector
    rows += [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [math.nan] * 6), (2003, [1.0, 1.0, 1.0, 1.0, 1.0, -math.inf]), (2004, [])]
    check(rows, whitening.whiten(vectors(spark, rows)).collect())


def test_given_vectors(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "embeddings.parquet"))
    check([(r.vec_id, r.embedding) for r in table.collect()], whitening.whiten(table).collect())


def test_few_vectors(spark):
    assert whitening.whiten(vectors(spark, [(1, None)])).count() == 0
    same = whitening.whiten(vectors(spark, [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, 1.0])])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in same] == [(1, 1, 0, None)] * 3
    shorter = whitening.whiten(vectors(spark, [(1, [1.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0])])).collect()
    assert sorted((r.vec_id, round(abs(r.whitened), 6), r.explained) for r in shorter) == [(1, 1.224745, 1), (2, 0, 1), (3, 1.224745, 1)]


def test_very_large_entries(spark):
    rows = whitening.whiten(vectors(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 0.0])])).collect()
    assert {r.vec_id for r in rows} == {1, 2, 3} and {r.deviation for r in rows if r.vec_id < 3} == {None}
