"""Streams over shuffled, chunked input with a restart must equal their batch twins."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from brokerlane.streaming import logs

from .compare import assert_same_rows
from .conftest import duck_views

CHUNKS = 5


def _stage_chunks(root: str, name: str, folder: str, start: int, stop: int) -> None:
    """Write chunks [start, stop) of the table, rows shuffled, as separate files (arrival out of time order)."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    order = np.random.default_rng(7).permutation(table.num_rows)
    parts = np.array_split(order, CHUNKS)
    target = os.path.join(folder, name)
    os.makedirs(target, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.take(parts[i]), os.path.join(target, f"part-{i}.parquet"))


def _two_runs(root, names, runner):
    """Run the stream on the first chunks, stop, land the rest, and resume from the checkpoint."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for n in names:
        _stage_chunks(root, n, src, 0, 2)
    runner(src, out)
    for n in names:
        _stage_chunks(root, n, src, 2, CHUNKS)
    return runner(src, out)


@pytest.fixture(scope="module")
def root(sf_mid):
    return sf_mid


def test_exposure_log_append_exactly_once(spark, root):
    def run(src, out):
        return logs.append_exposures(spark, os.path.join(src, "exposures"), out, max_files_per_trigger=1)

    table = _two_runs(root, ["exposures"], run)
    got = spark.read.parquet(table).toPandas()
    expected = duck_views(root).execute("SELECT * FROM exposures").df()
    assert_same_rows(got, expected)


def test_conversion_dedup_matches_batch(spark, root):
    def run(src, out):
        return logs.dedup_conversions(spark, os.path.join(src, "conversions"), out, max_files_per_trigger=1)

    got = spark.read.parquet(_two_runs(root, ["conversions"], run)).toPandas()
    expected = duck_views(root).execute(
        """SELECT lead_id, broker_id, arg_max(converted, (converted_at, event_id)) AS converted,
                  max(converted_at) AS converted_at, arg_max(event_id, (converted_at, event_id)) AS event_id,
                  count(*)::BIGINT AS reports
           FROM conversions GROUP BY lead_id, broker_id"""
    ).df()
    assert_same_rows(got, expected)


def test_later_exposure_moves_conversions_of_earlier_runs(spark, tmp_path):
    """Pairs are kept as one row each, so a run needs no earlier events."""
    from datetime import datetime

    from brokerlane.sources.tables import SCHEMAS

    def land(name: str, rows: list[dict]) -> None:
        rows = [tuple(row.get(f.name) for f in SCHEMAS[name].fields) for row in rows]
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run() -> dict:
        events = logs.ab_events(*(logs.read_stream(spark, str(tmp_path / n), n) for n in ("exposures", "conversions")))
        totals = logs.stream_ab_totals_from(spark, events, str(tmp_path / "out"))
        return {r["model_version"]: (r["exposures_n"], r["conversions_n"]) for r in logs.ab_totals_result(spark, totals).collect()}

    pair = {"lead_id": "L1", "broker_id": "B1"}
    land("exposures", [pair | {"event_id": 1, "assigned_at": datetime(2024, 1, 1), "model_version": "a"}])
    land("conversions", [pair | {"event_id": i, "converted": i != 3, "converted_at": datetime(2024, 1, 2)} for i in (1, 2, 3)])
    assert run() == {"a": (1, 2)}
    land("exposures", [pair | {"event_id": 2, "assigned_at": datetime(2024, 1, 3), "model_version": "b"}])
    assert run() == {"a": (1, 0), "b": (1, 2)}
    pairs = spark.read.parquet(str(tmp_path / "out" / "pairs"))
    last = pairs.agg({"batch_id": "max"}).first()[0]
    assert [r["conversions"] for r in pairs.filter(pairs.batch_id == last).collect()] == [2]
