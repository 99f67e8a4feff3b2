"""One job per report or dataset the package produces.

Every job takes ``(spark, root)``: ``root`` is a folder holding the raw tables
as ``<name>.parquet``. Jobs are lazy except where an operator first needs a
small statistic (a median, a maximum, a threshold); nothing returns rows to the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlane.operators import allocation, drift, experiments, features, labels, matching, metrics, quality, repair, reports, sampling
from brokerlane.sources.tables import TableSet

RAW_TABLES = ["leads", "brokers", "assignments", "counterfactual"]


def _t(spark: SparkSession, root: str) -> TableSet:
    return TableSet(spark, root)


def _raw(t: TableSet) -> dict[str, DataFrame]:
    return {n: getattr(t, n) for n in RAW_TABLES}


def _training(t: TableSet) -> DataFrame:
    return repair.training_table(t.assignments, t.leads, t.brokers)


def _examples(t: TableSet) -> DataFrame:
    return metrics.labelled_exposures(t.exposures, t.conversions)


ROW_ID = ["lead_id", "broker_id", "interaction_number"]


# Matching and valuation -------------------------------------------------------------------


def recommend_brokers(spark: SparkSession, root: str) -> DataFrame:
    """The three best eligible brokers per lead, with conversion probability and expected profit."""
    t = _t(spark, root)
    return matching.recommend_brokers(t.leads, t.brokers, t.region_adjacency, k=3)


def broker_load_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly assignments per broker from the recommendations, against its capacity."""
    t = _t(spark, root)
    recs = matching.recommend_brokers(t.leads, t.brokers, t.region_adjacency, k=3)
    return matching.broker_load_forecast(recs, t.leads, t.brokers)


def eligible_brokers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.eligible_brokers(t.leads, t.brokers, t.region_adjacency)


def allocate_leads(spark: SparkSession, root: str) -> DataFrame:
    """One broker for each lead where the brokers' free capacity allows it, best matches first."""
    t = _t(spark, root)
    return allocation.allocate_leads(t.leads, t.brokers, t.region_adjacency)


def top_brokers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.top_brokers(t.leads, t.brokers, t.region_adjacency, t.assignments, k=10)


def match_scores(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.match_scores(t.assignments, t.leads, t.brokers)


def action_probabilities(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.action_probabilities(matching.top_brokers(t.leads, t.brokers, t.region_adjacency, t.assignments))


def competition_factor(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.competition_factor(matching.top_brokers(t.leads, t.brokers, t.region_adjacency, t.assignments))


def exploration_rates(spark: SparkSession, root: str) -> DataFrame:
    return matching.exploration_rates(_t(spark, root).leads)


def assign_with_propensity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    top = matching.top_brokers(t.leads, t.brokers, t.region_adjacency, t.assignments)
    return matching.assign_with_propensity(top, matching.exploration_rates(t.leads), seed=42)


def attempt_plan(spark: SparkSession, root: str) -> DataFrame:
    return matching.attempt_plan(_t(spark, root).leads)


def price_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return matching.price_sensitivity(_t(spark, root).leads)


def conversion_probability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.conversion_probability(t.assignments, t.leads, t.brokers)


def contextual_probability(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = matching.contextual_probability(t.assignments, t.leads, t.brokers, t.region_adjacency)
    return out.select("lead_id", "broker_id", "interaction_number", "probability")


def assignment_economics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.assignment_economics(t.assignments, t.leads, t.brokers, t.region_adjacency)


def censor_outcomes(spark: SparkSession, root: str) -> DataFrame:
    out = matching.censor_outcomes(_t(spark, root).assignments, window_days=30)
    return out.select("lead_id", "broker_id", "interaction_number", "converted", "censored", "conversion_delay_days",
                      "conversion_value", "revenue", "cost", "profit")


def revalue_counterfactual(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return matching.revalue_counterfactual(t.counterfactual, t.leads, t.brokers)


def broker_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return matching.broker_churn_risk(_t(spark, root).brokers)


def broker_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return matching.broker_effectiveness(_t(spark, root).brokers)


def negative_sample(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sampling.negative_sample(t.leads, t.brokers, t.assignments, k=3, seed=42)


def value_untried_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    lead_regions = t.leads.select("lead_id", "region").dropDuplicates(["lead_id"]).filter(F.col("region").isNotNull())
    pairs = sampling.sample_untried(lead_regions, t.brokers, sampling.untried_by_lineage(t.assignments), 3, 42, "value")
    out = matching.value_pairs(pairs, t.leads, t.brokers)
    return out.select("lead_id", "broker_id", "match_quality",
                      F.col("probability").alias("potential_conversion_probability"), "potential_revenue")


# Repair -----------------------------------------------------------------------------------


def reentry_lead_ids(spark: SparkSession, root: str) -> DataFrame:
    return repair.reentry_lead_ids(_t(spark, root).assignments)


def recover_reentry_leads(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.recover_reentry_leads(t.leads, t.assignments)


def orphan_broker_ids(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.orphan_broker_ids(t.assignments, t.brokers)


def recover_orphan_brokers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.recover_orphan_brokers(t.brokers, t.assignments)


def broker_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.broker_utilization(t.brokers, t.assignments).select("broker_id", "assignment_count", "utilization", "is_overloaded")


def clean_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.clean_assignments(t.assignments, t.leads)


def clean_counterfactual(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.clean_counterfactual(t.counterfactual, t.leads, t.brokers, t.assignments)


def build_historical(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return repair.build_historical(t.assignments, t.leads, t.brokers)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    return _training(_t(spark, root))


def broker_directory(spark: SparkSession, root: str) -> DataFrame:
    return repair.broker_directory(_t(spark, root).brokers, limit=100)


# Data quality -----------------------------------------------------------------------------


def validate_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Existence, required-column and row checks of the raw tables, written to a work folder."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    return pipeline.validate_and_report(spark, root, work_path(spark, "validation"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and column types of each raw table."""
    from brokerlane.plans import pipeline

    return quality.table_profile(spark, {n: t for n, t in pipeline.read_raw_or_none(spark, root).items() if t is not None})


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return quality.key_uniqueness(_raw(_t(spark, root)))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(_raw(_t(spark, root)))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.foreign_key_violations(t.assignments, t.counterfactual, t.leads, t.brokers)


def date_range_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.date_range_audit(t.leads, t.assignments)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.null_profile(repair.build_historical(t.assignments, t.leads, t.brokers), top=15)


def log_health_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.log_health_checks(t.assignments, t.counterfactual, reports.conversion_by_price(t.leads, t.assignments))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each request; accepted and rejected requests are written apart."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    t = _t(spark, root)
    return pipeline.split_requests(t.requests, t.brokers, work_path(spark, "request-checks")).select(
        "request_id", "accepted", "failed")


def outlier_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.outlier_report(t.leads, t.assignments)


# Features ---------------------------------------------------------------------------------


def response_time_buckets(spark: SparkSession, root: str) -> DataFrame:
    return features.response_time_buckets(_t(spark, root).assignments)


def assignment_margins(spark: SparkSession, root: str) -> DataFrame:
    return features.assignment_margins(_training(_t(spark, root)))


def pair_match_features(spark: SparkSession, root: str) -> DataFrame:
    return features.pair_match_features(_training(_t(spark, root)))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return features.calendar_features(_t(spark, root).leads)


def broker_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return features.broker_quality_scores(_t(spark, root).brokers)


def quote_quartile_tiers(spark: SparkSession, root: str) -> DataFrame:
    return features.quote_quartile_tiers(_t(spark, root).leads)


def winsorized_log_features(spark: SparkSession, root: str) -> DataFrame:
    return features.winsorized_log_features(_training(_t(spark, root)))


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    return features.category_codes(_training(_t(spark, root)))


def standardized_lead_features(spark: SparkSession, root: str) -> DataFrame:
    return features.standardized_lead_features(_t(spark, root).leads)


# Splits and sampling ----------------------------------------------------------------------


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_split(_training(_t(spark, root)), seed=42).select(*ROW_ID, "converted", "split")


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return sampling.temporal_split(_training(_t(spark, root))).select(*ROW_ID, "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return sampling.class_weights(_training(_t(spark, root)))


def balanced_resample(spark: SparkSession, root: str) -> DataFrame:
    out = sampling.balanced_resample(_training(_t(spark, root)), seed=42)
    return out.select("draw", *ROW_ID, "converted")


def balanced_head(spark: SparkSession, root: str) -> DataFrame:
    return sampling.balanced_head(_training(_t(spark, root)), n=50).select(*ROW_ID, "converted")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.split_summary(sampling.temporal_split(_training(_t(spark, root))))


# Experiments and service logs -------------------------------------------------------------


def ab_assign(spark: SparkSession, root: str) -> DataFrame:
    return experiments.ab_assign(_t(spark, root).exposures)


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    out = experiments.route_requests(_t(spark, root).requests, champion=experiments.CHAMPION)
    return out.select("request_id", "served_version", "route", "exposed")


def ab_results(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return experiments.ab_results(t.exposures, t.conversions)


def label_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training rows from served predictions, written apart from those whose outcome is still open; returns both."""
    from brokerlane.session import work_path

    t = _t(spark, root)
    labelled = labels.label_exposures(t.exposures, t.conversions, t.leads, t.brokers)
    folder = work_path(spark, "labelled_exposures")
    labels.write_labelled(labelled, folder)
    return spark.read.parquet(folder).select(labelled.columns)


def ab_lift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return experiments.ab_lift(experiments.ab_results(t.exposures, t.conversions))


def unmatched_conversions(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return experiments.unmatched_conversions(t.exposures, t.conversions)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    return experiments.recent_events(_t(spark, root).exposures, n=100)


def latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return experiments.latency_stats(_t(spark, root).latency)


def latency_by_version(spark: SparkSession, root: str) -> DataFrame:
    return experiments.latency_by_version(_t(spark, root).latency)


def latency_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return experiments.latency_breakdown(experiments.latency_stats(_t(spark, root).latency))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return experiments.approx_latency_quantiles(_t(spark, root).latency)


def evaluate_exposure_predictions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.evaluate_predictions(_examples(_t(spark, root)), threshold=0.63)


def promote_model_version(spark: SparkSession, root: str) -> DataFrame:
    return metrics.promote_versions(_examples(_t(spark, root)), champion=experiments.CHAMPION)


def roc_auc_by_version(spark: SparkSession, root: str) -> DataFrame:
    ex = _examples(_t(spark, root))
    auc = metrics.roc_auc(ex, ["model_version"]).select("model_version", "auc")
    return auc.join(metrics.average_precision(ex, ["model_version"]), "model_version")


def exposure_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Calibration of logged predictions per model version: ten score bins, observed rates and the calibration error."""
    return metrics.calibration_table(_examples(_t(spark, root)), ["model_version"], bins=10)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return metrics.threshold_sweep(_examples(_t(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    ex = _examples(_t(spark, root))
    tuned = metrics.best_threshold(metrics.threshold_sweep(ex))
    return metrics.classification_report(ex, sorted({tuned, 0.5}))


def score_separation(spark: SparkSession, root: str) -> DataFrame:
    return metrics.score_separation(_examples(_t(spark, root)))


def focal_loss(spark: SparkSession, root: str) -> DataFrame:
    return metrics.focal_loss(_examples(_t(spark, root)))


# Reports ----------------------------------------------------------------------------------


def conversion_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_stats(_t(spark, root).assignments)


def broker_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.broker_summary(_t(spark, root).brokers)


def lead_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.lead_summary(_t(spark, root).leads)


def counterfactual_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.counterfactual_summary(_t(spark, root).counterfactual)


def conversion_by_price(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.conversion_by_price(t.leads, t.assignments)


def license_lift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.license_lift(t.brokers, t.assignments)


def regime_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.value_counts(_t(spark, root).assignments, "market_regime")


def describe_brokers(spark: SparkSession, root: str) -> DataFrame:
    return reports.describe_numeric(_t(spark, root).brokers)


def conversion_rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.histogram(_t(spark, root).brokers, "conversion_rate", bins=20)


def csat_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.box_stats(_t(spark, root).brokers, "csat_score", "region")


def broker_correlations(spark: SparkSession, root: str) -> DataFrame:
    brokers = _t(spark, root).brokers
    cols = [f.name for f in brokers.schema.fields if f.dataType.simpleString() == "double"]
    return reports.correlation_matrix(brokers, cols)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    assigned = _training(_t(spark, root)).filter(F.col("is_assigned") == 1)
    return reports.target_correlations(assigned, "converted", k=10)


def region_efficiency_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.group_mean_ranking(_t(spark, root).brokers, "efficiency", "region")


def broker_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.broker_scorecard(t.brokers, t.assignments)


def monthly_region_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.monthly_region_conversion(t.assignments, t.leads)


def returning_lead_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return reports.returning_lead_outcomes(_t(spark, root).assignments)


def policy_value_estimate(spark: SparkSession, root: str) -> DataFrame:
    return reports.policy_value_estimate(_t(spark, root).assignments)


def lead_journeys(spark: SparkSession, root: str) -> DataFrame:
    return reports.lead_journeys(_t(spark, root).assignments)


def ab_significance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return experiments.ab_significance(t.exposures, t.conversions)


def serving_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the attributes of scoring requests are from those of known leads."""
    t = _t(spark, root)
    return drift.serving_drift(t.leads, t.requests)


def region_indicators(spark: SparkSession, root: str) -> DataFrame:
    return features.region_indicators(_training(_t(spark, root)))


def approx_distinct_leads_per_broker(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_leads_per_broker(_t(spark, root).assignments)


# Pipeline stages ------------------------------------------------------------------------------


def ingest_repair_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repair and clean the raw tables into a fresh work folder; return the cleaned assignments."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    out = work_path(spark, "ingest")
    written = pipeline.ingest_repair(spark, root, out)
    return spark.read.parquet(written["assignments"])


def prepare_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Ordered lead, broker and interaction vectors of every training row, per split."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    feats, _ = pipeline.prepare_features(spark, root, work_path(spark, "features"))
    return feats


def train_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the two-tower model (once per application) and return the scored held-out test rows."""
    from brokerlane.plans import pipeline

    out, _, fitted = pipeline.trained_model(spark, root, measure_train=True)
    scored = pipeline.scored_test_rows(spark, out, fitted)
    return scored.select("lead_id", "broker_id", "interaction_number", "converted", "conversion_probability", "prediction")


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss, ROC area and average precision of each training epoch on both splits, and the epoch that was kept."""
    from brokerlane.plans import pipeline

    return pipeline.training_history(spark, root)


def retrain_and_promote(spark: SparkSession, root: str) -> DataFrame:
    """Publish a champion, train a challenger on newer attempts, and publish it too if it predicts the newest ones better."""
    from brokerlane.plans import releases
    from brokerlane.session import work_path

    return releases.retrain_and_promote(_training(_t(spark, root)), releases.ModelStore(spark, work_path(spark, "model-store")))


def tower_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length embeddings of every lead and broker from the trained two-tower model."""
    from brokerlane.plans import pipeline

    return pipeline.tower_embeddings(spark, root)


def nearest_brokers(spark: SparkSession, root: str) -> DataFrame:
    """The ten brokers whose embeddings are most similar to each lead's."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    return pipeline.nearest_brokers(spark, root, work_path(spark, "nearest-brokers"))


def model_feature_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Model features that the input lacks, and rows that enter the model with 0 for want of a value."""
    from brokerlane.plans import pipeline

    return pipeline.feature_gaps(spark, root)


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready vectors of every accepted scoring request, from broker lookups and fitted state."""
    from brokerlane.plans import pipeline

    t = _t(spark, root)
    out, state = pipeline.prepared_features(spark, root)
    accepted = quality.validate_requests(t.requests, t.brokers).filter("accepted").drop("failed", "accepted")
    vectors = pipeline.request_features(accepted, spark.read.parquet(out + "/broker_features"), state)
    return vectors.select("request_id", "lead_id", "broker_id", "lead_vec", "broker_vec", "inter_vec")


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Validated, routed and scored requests; exposure rows are written beside them."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path

    t = _t(spark, root)
    return pipeline.score_requests(spark, t.requests, t.brokers, *pipeline.release_models(spark, root), work_path(spark, "scoring"))


def shadow_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted request scored by every model version, to compare versions on the same traffic."""
    from brokerlane.plans import pipeline

    t = _t(spark, root)
    return pipeline.shadow_scores(t.requests, t.brokers, *pipeline.release_models(spark, root))


# Streams ------------------------------------------------------------------------------------


def stream_exposure_log_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream the exposure log into a durable table exactly once and read the table back."""
    from brokerlane.session import work_path
    from brokerlane.streaming import logs

    table = logs.append_exposures(spark, root, work_path(spark, "stream-exposures"))
    return spark.read.parquet(table)


def stream_conversion_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stream conversion reports into the per-pair current-outcome table."""
    from brokerlane.session import work_path
    from brokerlane.streaming import logs

    return spark.read.parquet(logs.dedup_conversions(spark, root, work_path(spark, "stream-conversions")))


def stream_ab_results(spark: SparkSession, root: str) -> DataFrame:
    """Per-version A/B totals kept current over the exposure and conversion streams."""
    from brokerlane.session import work_path
    from brokerlane.streaming import logs

    totals = logs.stream_ab_totals(spark, root, work_path(spark, "stream-ab"))
    return logs.ab_totals_result(spark, totals)


def stream_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-stage latency statistics kept current over the latency stream."""
    from brokerlane.session import work_path
    from brokerlane.streaming import logs

    state = logs.stream_latency_state(spark, root, work_path(spark, "stream-latency"))
    return logs.latency_state_result(spark, state)


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Score the request stream with each version's model; responses are read back from the sink."""
    from brokerlane.plans import pipeline
    from brokerlane.session import work_path
    from brokerlane.streaming import logs

    t = _t(spark, root)
    responses = logs.stream_score(spark, root, work_path(spark, "stream-scoring"), t.brokers, *pipeline.release_models(spark, root))
    return spark.read.parquet(responses).drop(logs.BATCH_COL)
