"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b or str(a) == str(b)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = sorted(_rows(got, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\n exp {b}"
