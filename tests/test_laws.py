"""Laws for queries whose exact rows are left open: splits, samples, draws and sketches."""

from __future__ import annotations

import datetime
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brokerlane.functions.ordering import global_positions
from brokerlane.operators import drift, matching, repair, sampling
from brokerlane.plans import jobs, pipeline
from brokerlane.session import METHOD_LIMIT_KEY, compiled_projections

from .conftest import duck_views


@pytest.fixture(scope="module")
def training(spark, sf_mid):
    return jobs.training_table(spark, sf_mid).cache()


def test_stratified_split_counts_are_exact(spark, sf_mid, training):
    split = sampling.stratified_split(training, seed=42).groupBy("converted", "split").count().toPandas()
    for label, grp in split.groupby("converted"):
        n = int(grp["count"].sum())
        counts = dict(zip(grp["split"], grp["count"]))
        n_train = math.floor(0.70 * n)
        assert counts.get("train", 0) == n_train
        assert counts.get("validation", 0) == math.floor((n - n_train) / 2)
        assert sum(counts.values()) == n
    assert sum(split["count"]) == training.count()


def test_stratified_split_is_repeatable_and_layout_free(spark, training):
    a = sampling.stratified_split(training, seed=42).select("lead_id", "broker_id", "interaction_number", "assignment_date", "split")
    b = sampling.stratified_split(training.repartition(7), seed=42).select(
        "lead_id", "broker_id", "interaction_number", "assignment_date", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_balanced_resample_share(spark, training):
    draws = sampling.balanced_resample(training, seed=42)
    n = training.filter(F.col("converted").isNotNull()).count()
    got = draws.agg(F.count(F.lit(1)).alias("n"), F.avg("converted").alias("share")).first()
    assert got["n"] == n
    assert abs(got["share"] - 0.5) <= 3 * math.sqrt(0.25 / n)
    assert draws.select("draw").distinct().count() == n
    # Every drawn row is an input row.
    keys = ["lead_id", "broker_id", "interaction_number", "converted"]
    assert draws.select(*keys).join(training.select(*keys).distinct(), keys, "left_anti").count() == 0


def test_balanced_head_is_first_rows_of_each_class(spark, training):
    head = sampling.balanced_head(training, n=50).toPandas()
    assert (head.groupby("converted").size() <= 50).all()
    pdf = training.select("lead_id", "broker_id", "interaction_number", "converted").toPandas()
    for label, grp in head.groupby("converted"):
        cls = pdf[pdf.converted == label].sort_values(["lead_id", "broker_id", "interaction_number"]).head(50)
        assert sorted(map(tuple, grp[["lead_id", "broker_id", "interaction_number"]].values)) == sorted(
            map(tuple, cls[["lead_id", "broker_id", "interaction_number"]].values))


def test_negative_sample_untried_same_region_and_sized(spark, sf_mid):
    out = jobs.negative_sample(spark, sf_mid).toPandas()
    con = duck_views(sf_mid)
    need = con.execute("""
        WITH l AS (SELECT DISTINCT lead_id, region FROM leads WHERE region IS NOT NULL),
        c AS (SELECT l.lead_id, b.broker_id FROM l JOIN brokers b ON b.region = l.region AND b.active
              WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.lead_id = l.lead_id AND a.broker_id = b.broker_id))
        SELECT lead_id, least(3, count(*)) AS k FROM c GROUP BY lead_id""").df()
    allowed = con.execute("""
        SELECT l.lead_id, b.broker_id FROM (SELECT DISTINCT lead_id, region FROM leads) l
        JOIN brokers b ON b.region = l.region AND b.active
        WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.lead_id = l.lead_id AND a.broker_id = b.broker_id)""").df()
    got = out.groupby("lead_id").size()
    assert dict(got) == dict(zip(need.lead_id, need.k))
    assert set(map(tuple, out[["lead_id", "broker_id"]].values)) <= set(map(tuple, allowed.values))
    assert not out.duplicated(["lead_id", "broker_id"]).any()
    assert (out.is_assigned == 0).all() and (out.interaction_number == -1).all() and (out.action_probabilities == "{}").all()


def test_untried_sampling_is_uniform(spark):
    # Made-up region of 6 brokers; one lead tried two of them: each of the other 4 appears in 3/4 of samples.
    brokers = spark.createDataFrame([(f"B{i}", "R", True) for i in range(6)], "broker_id string, region string, active boolean")
    leads = spark.createDataFrame([(f"L{j}", "R") for j in range(4000)], "lead_id string, region string")
    tried = spark.createDataFrame([(f"L{j}", b) for j in range(4000) for b in ("B0", "B1")], "lead_id string, broker_id string")
    picks = sampling.sample_untried(leads, brokers, tried, k=3, seed=3).toPandas()
    assert (picks.groupby("lead_id").size() == 3).all()
    assert not picks.broker_id.isin(["B0", "B1"]).any()
    freq = picks.broker_id.value_counts() / 4000
    assert ((freq - 0.75).abs() < 0.04).all()


def test_propensities_and_probabilities(spark, sf_mid):
    t = jobs._t(spark, sf_mid)
    top = matching.top_brokers(t.leads, t.brokers, t.region_adjacency, t.assignments).cache()
    probs = matching.action_probabilities(top).groupBy("lead_id").agg(F.sum("probability").alias("s")).toPandas()
    assert ((probs.s - 1).abs() < 1e-9).all()
    chosen = matching.assign_with_propensity(top, matching.exploration_rates(t.leads), seed=42).toPandas()
    assert chosen.lead_id.is_unique and len(chosen) == top.select("lead_id").distinct().count()
    assert ((chosen.propensity > 0) & (chosen.propensity <= 1)).all()


def test_approx_distinct_within_error(spark, sf_mid):
    approx = jobs.approx_distinct_leads_per_broker(spark, sf_mid).toPandas().set_index("broker_id")
    exact = duck_views(sf_mid).execute("""SELECT broker_id, count(*) AS attempts, count(DISTINCT original_lead_id) AS d
        FROM assignments WHERE is_assigned = 1 AND broker_id IS NOT NULL GROUP BY broker_id""").df().set_index("broker_id")
    j = approx.join(exact, rsuffix="_exact")
    assert (j.attempts == j.attempts_exact).all()
    small = j[j.d <= 100]
    assert (small.distinct_leads == small.d).all()
    big = j[j.d > 100]
    assert ((big.distinct_leads - big.d).abs() <= 0.05 * big.d).all()


def test_approx_latency_quantiles_rank_error(spark, sf_mid):
    got = jobs.approx_latency_quantiles(spark, sf_mid).toPandas()
    lat = pd.read_parquet(os.path.join(sf_mid, "latency.parquet"))
    for _, row in got.iterrows():
        vals = sorted(lat[lat.stage == row.stage].latency_ms)
        n = len(vals)
        assert row.n == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_ranking_measures_of_groups(spark):
    """Both measures of each group from one pass, also with ties and with a single class."""
    from brokerlane.operators import metrics

    rows = [("a", 0.9, 1), ("a", 0.8, 0), ("a", 0.8, 1), ("a", 0.4, 0), ("a", 0.3, 1), ("a", 0.1, 0), ("b", 0.5, 0), ("c", 0.5, 1)]
    scored = spark.createDataFrame(rows, "part string, score double, label int")
    found = {r.part: (r.auc and round(r.auc, 4), r.average_precision and round(r.average_precision, 4)) for r in metrics.ranking_measures(scored, ["part"]).collect()}
    assert found == {"a": (0.7222, 0.7556), "b": (None, None), "c": (None, 1.0)}


def test_measures_of_scores_ranked_in_parts(spark):
    """Two batches of scores with ties, cut into three parts, measure like the whole list."""
    import numpy as np
    import pandas as pd

    from brokerlane.operators import metrics

    rng = np.random.default_rng(3)
    scores, labels = rng.integers(0, 40, 600) / 40, rng.integers(0, 2, 600)
    parts = pd.concat(metrics.score_parts(scores[i], labels[i], np.array([0.3, 0.7])) for i in (slice(0, 250), slice(250, 600)))
    assert set(parts.part) == {0, 1, 2}
    got = metrics.measures_of_parts(spark.createDataFrame(parts.assign(epoch=1), metrics.SCORE_PARTS + ", epoch int"), ["epoch"]).first()
    whole = spark.createDataFrame(pd.DataFrame({"score": scores, "label": labels}))
    assert abs(got["auc"] - metrics.roc_auc(whole).first()["auc"]) < 1e-12
    assert abs(got["average_precision"] - metrics.average_precision(whole).first()["average_precision"]) < 1e-12
    assert abs(got["focal_loss"] - metrics.focal_loss(whole, probability="score").first()["focal_loss"]) < 1e-9


def _counting(df, seen):
    """``df`` with every row that is computed added to ``seen``."""

    def run(batches):
        for pdf in batches:
            seen.add(len(pdf))
            yield pdf

    return df.mapInPandas(run, df.schema)


def test_split_sizes_where_keys_repeat(spark):
    """All rows of a class share one key, so one slice holds both boundaries; no row is lost, and rows are read three times at most."""
    seen = spark.sparkContext.accumulator(0)
    rows = spark.range(1001).selectExpr("'a' AS lead_id", "'b' AS broker_id", "id AS n", "cast(id % 2 AS int) AS converted")
    split = sampling.stratified_split(_counting(rows, seen), seed=42).toPandas()
    assert sorted(split.n) == list(range(1001)) and seen.value <= 3 * 1001
    sizes = split.groupby(["converted", "split"]).size().to_dict()
    assert sizes == {(0, "train"): 350, (0, "validation"): 75, (0, "test"): 76, (1, "train"): 350, (1, "validation"): 75, (1, "test"): 75}


def test_quantiles_read_their_input_once(spark):
    from brokerlane.functions.stats import exact_quantiles

    seen = spark.sparkContext.accumulator(0)
    row = exact_quantiles(_counting(spark.range(1001).selectExpr("cast(id AS double) AS v"), seen), "v", [0.25, 0.5]).first()
    assert (row["q0"], row["q1"], seen.value) == (250.0, 500.0, 1001)


def test_every_lead_and_broker_is_embedded(spark, sf_mid):
    import numpy as np

    got = jobs.tower_embeddings(spark, sf_mid).toPandas()
    assert not got.duplicated(["side", "id"]).any()
    t = jobs._t(spark, sf_mid)
    leads = repair.recover_reentry_leads(t.leads, t.assignments).select("lead_id").distinct().count()
    brokers = repair.recover_orphan_brokers(t.brokers, t.assignments).select("broker_id").distinct().count()
    assert got.side.value_counts().to_dict() == {"lead": leads, "broker": brokers}
    assert np.allclose(np.linalg.norm(np.stack(got.embedding), axis=1), 1, atol=1e-3)


def test_feature_gaps_count_missing_attributes(spark, sf_mid, training):
    gaps = jobs.model_feature_gaps(spark, sf_mid).toPandas().set_index("feature")
    assigned = training.filter("is_assigned = 1")
    for name in ("skill_level", "csat_score", "quote_value", "month"):
        assert gaps.zero_filled[name] == assigned.filter(F.col(name).isNull()).count()
    assert len(gaps) == 51 and not gaps.absent.any()
    assert (gaps.zero_filled[["tenure_years", "patience_hours"]] == 0).all()


def test_exact_quantiles_match_numpy_under_heavy_ties(spark):
    import numpy as np

    from brokerlane.functions.stats import exact_quantiles

    # Made-up values: group "hot" holds one value in over a third of its rows, plus NULLs and a NULL group.
    rng = np.random.default_rng(7)
    hot = [7.5] * 400 + [float(x) for x in rng.normal(0, 10, 700).round(2)]
    rows = [("hot", v) for v in hot] + [("one", 3.0), ("pair", -1.0), ("pair", 2.0)]
    rows += [("hot", None)] * 5 + [(None, 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    qs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    assert set(got) == {"hot", "one", "pair"}
    for g in got:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(vals)
        for i, q in enumerate(qs):
            assert math.isclose(got[g][f"q{i}"], float(np.quantile(vals, q)), rel_tol=1e-12, abs_tol=1e-12)
    whole = exact_quantiles(df, "v", [0.5]).first()
    assert whole["n"] == sum(1 for _, v in rows if v is not None)
    assert math.isclose(whole["q0"], float(np.quantile([v for _, v in rows if v is not None], 0.5)))


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_broker_load_forecast_matches_pandas(spark, root_name):
    import numpy as np

    from brokerlane.functions.scoring import DEFAULT_CAPACITY, DEFAULT_CASELOAD
    from brokerlane.sources.tables import TableSet

    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    t = TableSet(spark, root)
    recs = matching.recommend_brokers(t.leads, t.brokers, t.region_adjacency, k=3)
    got = matching.broker_load_forecast(recs, t.leads, t.brokers).toPandas()
    r = recs.toPandas()
    r["_e"] = np.exp(r["match_score"] - r.groupby("lead_id")["match_score"].transform("max"))
    r["share"] = r["_e"] / r.groupby("lead_id")["_e"].transform("sum")
    leads = t.leads.select("lead_id", "lead_date").toPandas().drop_duplicates("lead_id")
    leads["month"] = pd.to_datetime(leads["lead_date"]).dt.to_period("M").dt.to_timestamp()
    m = r.merge(leads[["lead_id", "month"]], on="lead_id")
    exp = m.groupby(["broker_id", "month"], dropna=False).agg(n=("share", "size"), e=("share", "sum")).reset_index()
    b = t.brokers.select("broker_id", "capacity", "current_caseload").toPandas()
    exp = exp.merge(b, on="broker_id", how="left")
    cap = exp["capacity"].fillna(DEFAULT_CAPACITY)
    exp["util"] = exp["e"] / cap
    exp["risk"] = (exp["current_caseload"].fillna(DEFAULT_CASELOAD) + exp["e"]) > cap
    assert len(got) == len(exp)
    got["month"] = pd.to_datetime(got["month"])
    j = got.merge(exp, on=["broker_id", "month"], how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    assert (j["leads_recommended"] == j["n"]).all()
    assert np.allclose(j["expected_assignments"], j["e"].round(4), atol=1e-4)
    assert np.allclose(j["expected_utilization"], j["util"], atol=1e-4)
    assert (j["at_risk"] == j["risk"]).all()
    assert math.isclose(got["expected_assignments"].sum(), len(r.lead_id.unique()), rel_tol=1e-3)


def test_positions_do_not_depend_on_the_number_of_ranges(spark):
    rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    for n in (1, 7, 300, None):
        got = global_positions(rows, [F.col("v")], F.col("v"), n_buckets=n)
        assert got.where("position != v + 1").count() == 0 and got.count() == 5000


def test_streams_read_tables_of_part_files(spark, sf_small, tmp_path):
    exposures = spark.read.parquet(os.path.join(sf_small, "exposures.parquet"))
    exposures.repartition(3).write.parquet(str(tmp_path / "exposures.parquet"))
    assert jobs.stream_exposure_log_append(spark, str(tmp_path)).count() == exposures.count()


def test_streams_read_tables_of_one_file(spark, sf_small):
    t = jobs._t(spark, sf_small)
    assert jobs.stream_exposure_log_append(spark, sf_small).count() == t.exposures.count()
    assert jobs.stream_conversion_dedup(spark, sf_small).count() == t.conversions.select("lead_id", "broker_id").distinct().count()
    assert jobs.stream_latency_stats(spark, sf_small).count() == t.latency.select("stage").distinct().count()
    assert jobs.stream_ab_results(spark, sf_small).count() == t.exposures.select("model_version").distinct().count()


def test_training_history_covers_every_epoch(spark, sf_small):
    history = jobs.training_history(spark, sf_small).toPandas()
    assert sorted(history.epoch) == list(range(1, 31)) and history.is_best.sum() == 1


def test_drift_is_zero_for_equal_tables_and_major_for_missing_values(spark, sf_small):
    leads = jobs._t(spark, sf_small).leads
    same = leads.dropDuplicates(["lead_id"]).withColumnRenamed("claims_severity", "claims_risk")
    rows = drift.serving_drift(leads, same.withColumn("quote_value", F.lit(None).cast("double"))).collect()
    assert len(rows) == len(drift.NUMBERS) + len(drift.CATEGORIES)
    for row in rows:
        if row.attribute == "quote_value":
            assert row.request_missing_rate == 1 and row.level == "major"
        else:
            assert row.psi == pytest.approx(0, abs=1e-12) and row.level == "stable"
    empty = drift.serving_drift(leads, same.limit(0)).collect()
    assert len(empty) == len(rows) and all(math.isfinite(r.psi) and r.request_missing_rate == 0 for r in empty)


def test_features_are_projected_by_compiled_methods(spark, sf_small, tmp_path, monkeypatch):
    """The limit holds while features are written, and the session's own is back afterwards, also after an error."""
    before, seen = spark.conf.get(METHOD_LIMIT_KEY), []
    fit = pipeline.features.fit_features
    monkeypatch.setattr(pipeline.features, "fit_features", lambda rows: seen.append(spark.conf.get(METHOD_LIMIT_KEY)) or fit(rows))
    pipeline.prepare_features(spark, sf_small, str(tmp_path / "features"), assigned_only=True)
    assert seen == ["8000"] and spark.conf.get(METHOD_LIMIT_KEY) == before
    with pytest.raises(ValueError), compiled_projections(spark):
        raise ValueError
    assert spark.conf.get(METHOD_LIMIT_KEY) == before
