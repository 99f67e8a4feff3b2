"""The model store and the release cycle."""

from __future__ import annotations

import pytest

from brokerlane.operators import repair
from brokerlane.operators.features import FeatureState
from brokerlane.plans import jobs, releases
from brokerlane.sources.tables import TableSet


def attempts_of(spark, folder):
    t = TableSet(spark, folder)
    return repair.training_table(t.assignments, t.leads, t.brokers)


def test_unknown_areas_never_win():
    assert releases.is_better(0.7, 0.6) and not any(releases.is_better(a, b) for a, b in ((0.6, 0.6), (None, 0.6), (0.6, None), (None, None)))


def test_history_after_scoring(spark, sf_small):
    """Versions with the default parameters share their model with the history."""
    assert jobs.score_requests(spark, sf_small).count()
    history = jobs.training_history(spark, sf_small).orderBy("epoch").collect()
    assert [r.epoch for r in history] == list(range(1, 31)) and sum(r.is_best for r in history) == 1
    assert all(r.train_loss is not None for r in history)


def test_table_profile(spark, sf_small):
    rows = jobs.table_profile(spark, sf_small).collect()
    tables = {n: getattr(TableSet(spark, sf_small), n) for n in jobs.RAW_TABLES}
    assert {tuple(r) for r in rows} == {(n, c, k, t.count(), len(t.columns)) for n, t in tables.items() for c, k in t.dtypes}
