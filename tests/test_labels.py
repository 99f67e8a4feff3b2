"""Labels of served predictions: hand-worked cases, and two runs in a row against one."""

from __future__ import annotations

import os
from collections import Counter

from brokerlane.operators import labels


def test_hand_worked_pairs(spark):
    shown = [(1, "a", 0), (2, "a", 10), (3, "a", 10), (4, "b", 0), (5, "c", 0), (6, "d", 95), (7, "e", 0)]
    told = [(1, "a", 10, True), (2, "a", 9, False), (3, "b", 30, True), (4, "b", 30, True), (5, "c", 31, True), (6, "d", 94, True), (7, "e", 5, None), (8, "z", 100, True)]
    day = "timestamp '2024-01-01' + make_dt_interval(d)"
    exposures = spark.createDataFrame(shown, "event_id long, lead_id string, d int").selectExpr("event_id", "lead_id", "'k' AS broker_id", "'v' AS model_version", f"{day} AS assigned_at")
    conversions = spark.createDataFrame(told, "event_id long, lead_id string, d int, converted boolean").selectExpr("event_id", "lead_id", "'k' AS broker_id", "converted", f"{day} AS converted_at")
    leads = spark.createDataFrame([("a", 1.0, "auto", "r")] * 2, "lead_id string, quote_value double, insurance_type string, region string")
    brokers = spark.createDataFrame([("other", "r")], "broker_id string, region string")
    got = labels.label_exposures(exposures, conversions, leads, brokers).collect()
    assert {r.event_id: r.label for r in got} == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0, 6: None, 7: 0} and len(got) == 7
    assert {(r.lead_id, r.quote_value, r.broker_region) for r in got} == {("a", 1.0, None), *((x, None, None) for x in "bcde")}


def test_open_rows_are_settled_by_the_next_run(spark, sf_mid, tmp_path):
    exposures, conversions, leads, brokers = (spark.read.parquet(os.path.join(sf_mid, f"{n}.parquet")) for n in ("exposures", "conversions", "leads", "brokers"))
    early = "timestamp '2024-10-01'"
    first = labels.label_exposures(exposures.filter(f"assigned_at < {early}"), conversions.filter(f"converted_at < {early}"), leads, brokers)
    done, still_open = (spark.read.parquet(p) for p in labels.write_labelled(first, str(tmp_path / "first")))
    assert done.filter("label IS NULL").isEmpty() and not still_open.isEmpty() and still_open.filter("label IS NOT NULL").isEmpty()
    since = still_open.agg({"assigned_at": "min"}).first()[0]
    second = labels.label_next(done, exposures.filter(exposures.assigned_at >= since), conversions, leads, brokers)
    whole = labels.label_exposures(exposures, conversions, leads, brokers).collect()
    assert Counter(done.select(second.columns).collect() + second.collect()) == Counter(whole)
    assert {r.label for r in whole} == {0, 1, None}
