"""The batch pipeline: validate, ingest and repair, prepare features, train and score.

Each stage reads and writes tables under folders the caller names; stages hand
data to each other through those tables, never through the driver.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlane.functions.joins import small_side
from brokerlane.operators import experiments, features, quality, repair, search
from brokerlane.operators import model as tt
from brokerlane.session import compiled_projections, work_path
from brokerlane.sources.tables import SCHEMAS, TableSet, read_table, table_path, write_tables

RAW_TABLES = ["leads", "brokers", "assignments", "counterfactual"]

# How each served model version is trained.
RELEASES = {
    "v1.0.9": tt.TrainParams(epochs=8, seed=9),
    "v1.0.10": tt.TrainParams(epochs=15, seed=10),
    "v1.1.0": tt.TrainParams(),
}
HISTORY = ("epoch int, train_loss double, train_auc double, train_pr double, val_loss double, val_auc double, "
           "val_pr double, is_best boolean")


def read_raw_or_none(spark: SparkSession, root: str) -> dict[str, DataFrame | None]:
    """Each raw table with the columns it is stored with, or ``None`` when it cannot be read."""
    out: dict[str, DataFrame | None] = {}
    for name in RAW_TABLES:
        try:
            out[name] = spark.read.parquet(table_path(root, name))
        except AnalysisException:
            out[name] = None
    return out


# Ingest and repair --------------------------------------------------------------------------


def ingest_repair(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Validate, repair and clean the raw tables and overwrite the four outputs under ``out_dir``.

    Writes ``leads`` (returning leads appended), ``brokers`` (orphans appended,
    with assignment_count, utilization and is_overloaded), ``assignments`` and
    ``counterfactual`` (rows with known keys only). Stops with a
    ``ValidationError`` when an error-level check fails.
    """
    quality.assert_valid(validate_and_report(spark, root, out_dir))
    leads, brokers, assignments = (read_table(spark, root, name) for name in ("leads", "brokers", "assignments"))
    r_leads, r_brokers = repair.repaired_dimensions(leads, brokers, assignments)
    outputs = {
        "leads": r_leads,
        "brokers": r_brokers,
        "assignments": repair.clean_assignments(assignments, leads),
    }
    if read_raw_or_none(spark, root)["counterfactual"] is not None:
        outputs["counterfactual"] = repair.clean_counterfactual(read_table(spark, root, "counterfactual"), leads, brokers, assignments)
    return write_tables(outputs, out_dir)


def validate_and_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the validation report under ``out_dir`` and return it in full.

    Downstream stages call ``quality.assert_valid`` on it, which stops them when
    an error-level check failed.
    """
    report = quality.validate_tables(spark, read_raw_or_none(spark, root))
    path = posixpath.join(out_dir, "validation_report.parquet")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_requests(requests: DataFrame, brokers: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted requests and rejected requests with their broken rules; return the full check."""
    spark = requests.sparkSession
    checked = quality.validate_requests(requests, brokers)
    path = posixpath.join(out_dir, "request_checks")
    checked.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.filter("accepted").drop("failed", "accepted").write.mode("overwrite").parquet(posixpath.join(out_dir, "accepted"))
    written.filter(~F.col("accepted")).write.mode("overwrite").parquet(posixpath.join(out_dir, "rejected"))
    return written


# Features and training ----------------------------------------------------------------------


def prepare_features(spark: SparkSession, root: str, out_dir: str, assigned_only: bool = False, seed: int = 42):
    """Star-join, split 70/15/15 within each label, fit feature state on train, write vectors per split.

    Returns ``(features, state)``: the written feature table read back (ids,
    label, split and the three ordered vectors) and the fitted state, which is
    also saved beside it, as are the attributes and utilization of every broker,
    which scoring looks up. ``assigned_only=False`` keeps the sampled negatives as
    training rows, which leaks ``interaction_number = -1``; pass True to train
    on real attempts only.
    """
    with compiled_projections(spark):
        return _prepare_features(spark, root, out_dir, assigned_only, seed)


def _prepare_features(spark: SparkSession, root: str, out_dir: str, assigned_only: bool, seed: int):
    from brokerlane.operators import sampling

    t = TableSet(spark, root)
    known = repair.recover_orphan_brokers(t.brokers, t.assignments)
    repair.broker_utilization(known, t.assignments).write.mode("overwrite").parquet(posixpath.join(out_dir, "broker_features"))
    rows = repair.training_table(t.assignments, t.leads, t.brokers)
    if assigned_only:
        rows, _ = repair.split_assigned(rows)
    rows = rows.filter(F.col("converted").isNotNull())
    rows = rows.select(*dict.fromkeys([*sampling.ROW_KEY, "converted", *features.FEATURE_SOURCES]))
    # The split counts, samples and numbers its input: give it the star join written once, and only what features need.
    rows_path = posixpath.join(out_dir, "training_rows.parquet")
    rows.write.mode("overwrite").parquet(rows_path)
    split = sampling.stratified_split(spark.read.parquet(rows_path), label="converted", seed=seed)
    split_path = posixpath.join(out_dir, "split_rows.parquet")
    split.write.mode("overwrite").parquet(split_path)  # cuts the ranking lineage before three fits
    split = spark.read.parquet(split_path)
    state = features.fit_features(split.filter(F.col("split") == "train"))
    state.save(spark, posixpath.join(out_dir, "feature_state"))
    state = features.FeatureState.load(spark, posixpath.join(out_dir, "feature_state"))
    vectors = features.assemble_vectors(features.apply_features(split, state))
    keep = ["lead_id", "broker_id", "interaction_number", "converted", "split", "lead_vec", "broker_vec", "inter_vec"]
    path = posixpath.join(out_dir, "feature_matrix")
    vectors.select(*keep).write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path), state


def train_and_score(spark: SparkSession, root: str, out_dir: str, params=None):
    """Train the two-tower model on assigned rows and score the held-out test split.

    Saves the model (with its tuned threshold) and the per-epoch history under
    ``out_dir``, reloads the saved model, and returns ``(scored_test, model)``.
    """
    prepare_features(spark, root, out_dir, assigned_only=True)
    return train_on_features(spark, out_dir, params)


def train_on_features(spark: SparkSession, out_dir: str, params=None, name: str = "model", measure_train: bool = True):
    """Train on the feature table under ``out_dir``; returns ``(scored_test, model)``.

    The model is saved as ``name`` and its history as ``name-history``.
    """
    fitted = tt.train_two_tower(*_learning_rows(spark, out_dir), "converted", params, measure_train)
    model_path = posixpath.join(out_dir, name)
    fitted.save(spark, model_path)
    _save_history(spark, fitted.history, model_path)
    loaded = tt.TwoTowerModel.load(spark, model_path)
    loaded.history, loaded.epochs = fitted.history, fitted.epochs
    return scored_test_rows(spark, out_dir, loaded), loaded


def _learning_rows(spark: SparkSession, out_dir: str) -> list[DataFrame]:
    """The training and the validation split of the feature table under ``out_dir``."""
    feats = spark.read.parquet(posixpath.join(out_dir, "feature_matrix"))
    return [feats.filter(F.col("split") == split) for split in ("train", "validation")]


def _save_history(spark: SparkSession, history: list[dict], model_path: str) -> None:
    spark.createDataFrame(history, HISTORY).coalesce(1).write.mode("overwrite").parquet(f"{model_path}-history")


# Requests -------------------------------------------------------------------------------------


REQUEST_ZERO_FEATURES = ["position_bias", "interaction_number", "responded", "response_time_bucket_ord",
                         "log_response_time_hours", "insurance_type_missing", "language_missing",
                         "tenure_years_missing", "digital_engagement_score_missing"]


def request_features(requests: DataFrame, broker_features: DataFrame, state) -> DataFrame:
    """Model vectors for scoring requests: broker lookup, stored medians, caps and codes.

    ``broker_features`` is the table saved with the fitted state, so scoring never
    reads the assignment log. Request categories are case-normalised (``Auto`` ->
    ``auto``); features a fresh pair cannot have (position, attempt, response,
    missing flags) are 0. Unknown brokers get NULL attributes, which the vectors
    read as 0.
    """
    req = requests.withColumnRenamed("claims_risk", "claims_severity")
    req = req.withColumns({c: F.lower(F.trim(c)) for c in ("insurance_type", "claims_severity")})
    brokers = small_side(broker_features.drop("region").dropDuplicates(["broker_id"]))
    featured = features.apply_features(req.join(brokers, "broker_id", "left"), state)
    return features.assemble_vectors(featured.withColumns({c: F.lit(0.0) for c in REQUEST_ZERO_FEATURES}))


def routed_vectors(requests: DataFrame, brokers: DataFrame, broker_features: DataFrame, state, models: dict) -> DataFrame:
    """Vectors of the accepted requests with the version that serves each; ``models`` must hold both A/B arms."""
    missing = {experiments.CHAMPION, experiments.CANDIDATE} - set(models)
    if missing:
        raise ValueError(f"no model for {sorted(missing)}")
    accepted = quality.validate_requests(requests, brokers).filter("accepted").drop("failed", "accepted")
    routed = experiments.route_requests(accepted, versions=list(models), champion=experiments.CHAMPION)
    return request_features(routed, broker_features, state)


def exposure_rows(responses: DataFrame) -> DataFrame:
    """Exposure log rows of the requests that the A/B hash has routed."""
    return responses.filter("exposed").select(
        F.col("request_id").alias("event_id"), "lead_id", "broker_id", F.col("served_version").alias("model_version"),
        F.col("conversion_probability").alias("predicted_probability"), F.col("received_at").alias("assigned_at"),
    )


def score_requests(spark: SparkSession, requests: DataFrame, brokers: DataFrame, broker_features: DataFrame, state,
                   models: dict, out_dir: str | None = None) -> DataFrame:
    """Validate, featurise, route and score requests; exposure rows go beside the responses.

    ``models`` maps a model version to a ``TwoTowerModel``; each request is scored
    with the weights and threshold of the version that serves it. A requested
    version without a model is served by the champion.
    """
    vectors = routed_vectors(requests, brokers, broker_features, state, models)
    keep = ["request_id", "received_at", "lead_id", "broker_id", "served_version", "route", "exposed"]
    responses = tt.score_versions(vectors, models, "served_version", keep).drop("threshold")
    if out_dir is not None:
        responses.write.mode("overwrite").parquet(posixpath.join(out_dir, "responses"))
        responses = spark.read.parquet(posixpath.join(out_dir, "responses"))
        exposure_rows(responses).write.mode("overwrite").parquet(posixpath.join(out_dir, "exposures"))
    return responses


def shadow_scores(requests: DataFrame, brokers: DataFrame, broker_features: DataFrame, state, models: dict) -> DataFrame:
    """Every accepted request scored by every version's own model; ``served`` marks the version that answers it."""
    vectors = routed_vectors(requests, brokers, broker_features, state, models)
    each = vectors.withColumn("model_version", F.explode(F.array(*[F.lit(v) for v in models])))
    each = each.withColumn("served", F.col("model_version") == F.col("served_version"))
    return tt.score_versions(each, models, "model_version", ["request_id", "model_version", "served"])


_PREPARED: dict[tuple, tuple[str, object]] = {}
_TRAINED: dict[tuple, tuple[object, str]] = {}


def prepared_features(spark: SparkSession, root: str):
    """``(out_dir, feature_state)`` of the model's training features, built once per application and set of input files.

    The features are fitted on the assigned rows' training split and written
    under a fresh work folder; scoring requests and model training share them.
    """
    files = tuple(sorted(f for name in RAW_TABLES[:3] for f in read_table(spark, root, name).inputFiles()))
    key = (spark.sparkContext.applicationId, root, hash(files))
    if key not in _PREPARED:
        out = work_path(spark, "model")
        prepare_features(spark, root, out, assigned_only=True)
        _PREPARED[key] = (out, features.FeatureState.load(spark, posixpath.join(out, "feature_state")))
    return _PREPARED[key]


def trained_model(spark: SparkSession, root: str, params=None, measure_train: bool = False):
    """``(out_dir, feature_state, model)`` for ``root``, trained once per prepared features and parameters.

    With ``measure_train`` the saved history also has each epoch's measures on the training rows.
    """
    return (*prepared_features(spark, root), _trained(spark, root, params, measure_train)[0])


def _trained(spark: SparkSession, root: str, params=None, measure_train: bool = False) -> tuple[tt.TwoTowerModel, str]:
    """The model and the path it is saved under."""
    out, _ = prepared_features(spark, root)
    plain = tt.TrainParams()
    key = (out, params or plain)
    if key not in _TRAINED:
        name = "model" if key[1] == plain else f"model-{len(_TRAINED)}"
        _TRAINED[key] = train_on_features(spark, out, key[1], name, measure_train)[1], posixpath.join(out, name)
    model, path = _TRAINED[key]
    if measure_train and all(h["train_loss"] is None for h in model.history):
        model.history = tt.whole_history(*_learning_rows(spark, out), model)
        _save_history(spark, model.history, path)
    return model, path


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """The history saved beside the model with default parameters."""
    return spark.read.parquet(f"{_trained(spark, root, measure_train=True)[1]}-history")


def release_models(spark: SparkSession, root: str):
    """``(broker_features, feature_state, models)``: one separately trained model per served version."""
    out, state = prepared_features(spark, root)
    models = {v: _trained(spark, root, p)[0] for v, p in RELEASES.items()}
    return spark.read.parquet(posixpath.join(out, "broker_features")), state, models


def tower_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length embeddings of every repaired lead and broker, assigned or not, from their own attributes."""
    out, state, fitted = trained_model(spark, root)
    t = TableSet(spark, root)
    leads = repair.recover_reentry_leads(t.leads, t.assignments).dropDuplicates(["lead_id"])
    brokers = spark.read.parquet(posixpath.join(out, "broker_features")).dropDuplicates(["broker_id"])
    sides = [("lead", "lead_id", leads), ("broker", "broker_id", brokers)]
    lead_side, broker_side = (
        tt.tower_embeddings(features.one_sided_vectors(rows.filter(F.col(key).isNotNull()), state), fitted, side, key)
        for side, key, rows in sides
    )
    return lead_side.unionByName(broker_side)


def nearest_brokers(spark: SparkSession, root: str, out_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brokers most similar to each lead by the trained model's embeddings.

    Writes the embeddings and the brokers' search index under ``out_dir``, and searches
    with the index as saved.
    """
    path = posixpath.join(out_dir, "embeddings")
    rows = tower_embeddings(spark, root)
    with compiled_projections(spark):
        rows.write.partitionBy("side").parquet(path)
    embeddings = spark.read.parquet(path)
    index_path = posixpath.join(out_dir, "broker_index")
    search.SimilarityIndex.build(embeddings.filter("side = 'broker'").select("id", "embedding"), index_path)
    found = search.SimilarityIndex(spark, index_path).search(embeddings.filter("side = 'lead'"), k)
    return found.select(F.col("query").alias("lead_id"), "rank", F.col("id").alias("broker_id"), "similarity")


def feature_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Model features that the stored tables lack, and rows that enter the model with 0 for want of a value."""
    t = TableSet(spark, root)
    _, state = prepared_features(spark, root)
    stored = read_raw_or_none(spark, root)
    absent = {f.name for n in RAW_TABLES[:3] for f in SCHEMAS[n].fields if f.name not in stored[n].columns}
    rows = repair.training_table(t.assignments, t.leads, t.brokers).filter(F.col("is_assigned") == 1)
    return features.feature_gaps(features.apply_features(rows, state), absent)


def scored_test_rows(spark: SparkSession, out_dir: str, model) -> DataFrame:
    """Test-split rows of a trained model's feature table, scored and thresholded."""
    test = spark.read.parquet(posixpath.join(out_dir, "feature_matrix")).filter(F.col("split") == "test")
    return tt.score(test, model, ["lead_id", "broker_id", "interaction_number", "converted"]).drop("threshold")
