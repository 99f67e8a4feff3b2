"""Every query that has a reference SQL restatement must match it on DuckDB."""

from __future__ import annotations

import os

import pytest

from brokerlane.operators import reference_sql, reference_sql_names
from brokerlane.plans import jobs

from .compare import assert_same_rows
from .conftest import data_root, duck_views

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, root_name):
    root = os.path.join(data_root(), root_name)
    got = getattr(jobs, name)(spark, root).toPandas()
    expected = duck_views(root).execute(reference_sql(name)).df()
    assert_same_rows(got, expected)
