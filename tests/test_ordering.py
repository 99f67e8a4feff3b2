"""Ranges of keys against NumPy's binary search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerlane.functions.ordering import range_bucket


@pytest.mark.parametrize("n", [0, 1, 2, 31, 32, 5000])
def test_range_bucket(spark, n):
    rng = np.random.default_rng(n)
    bounds = np.unique(np.round(rng.random(n), 6))
    keys = [*rng.random(500).tolist(), *bounds[:50].tolist(), -1.0, 2.0]
    rows = spark.createDataFrame([(k,) for k in keys], "k double").select("k", range_bucket(F.col("k"), bounds.tolist()).alias("range")).collect()
    assert [r["range"] for r in rows] == np.searchsorted(bounds, keys, "right").tolist()


def test_text_and_missing_keys(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("bb",), ("z",), (None,)], "k string")
    assert [r[0] for r in keys.select(range_bucket(F.col("k"), ["b", "c"])).collect()] == [0, 1, 1, 2, 0]
