"""Releases of the conversion model: a store of versions, and the cycle that trains, compares and promotes."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlane.functions.ordering import fixed_width_int, global_positions, sortable_text, timestamp_text
from brokerlane.operators import features, metrics, repair
from brokerlane.operators import model as tt
from brokerlane.session import written

VERSIONS = "number int, version string, trained_rows long, auc double, threshold double"
POINTERS = "number int, pointer string, version string"
FIRST_VERSION = "v1.0.0"
CYCLE = ("role string, version string, trained_rows long, test_rows long, test_positives long, auc double, "
         "threshold double, promoted boolean")
#: Part of the history that the champion has seen, and that the challenger may see; the rest compares them.
CHAMPION_PERCENT, CHALLENGER_PERCENT = 70, 85


def next_version(version: str | None) -> str:
    """The version after ``version``: its last number plus one."""
    if version is None:
        return FIRST_VERSION
    head, _, last = version.rpartition(".")
    return f"{head}.{int(last) + 1}"


@dataclass(frozen=True)
class ModelStore:
    """Published models in one folder of a shared store.

    ``models/<version>`` holds a model with its fitted features and metrics, ``versions``
    lists them, and ``pointers`` says which version ``best`` and ``latest`` mean. The two
    tables only grow and the last row counts, so a reader never meets a half-written one;
    a version is listed once its files are complete.
    """

    spark: SparkSession
    path: str

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(posixpath.join(self.path, name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _append(self, name: str, schema: str, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(posixpath.join(self.path, name))

    def versions(self) -> DataFrame:
        """All published versions with their metrics, numbered in the order of their release."""
        return self._read("versions", VERSIONS)

    def resolve(self, name: str) -> str | None:
        """The version that ``best``, ``latest`` or a version's own name stands for; None if there is none."""
        moved = self._read("pointers", POINTERS).filter(F.col("pointer") == name).orderBy(F.desc("number")).first()
        if moved:
            return moved["version"]
        return name if not self.versions().filter(F.col("version") == name).isEmpty() else None

    def publish(self, model: tt.TwoTowerModel, state: features.FeatureState, trained_rows: int, auc: float | None) -> str:
        """Save ``model`` as the next version and point ``best`` and ``latest`` at it; returns the version."""
        last = self.versions().orderBy(F.desc("number")).first()
        number, version = (last["number"] + 1, next_version(last["version"])) if last else (1, next_version(None))
        folder = posixpath.join(self.path, "models", version)
        model.save(self.spark, posixpath.join(folder, "model"))
        state.save(self.spark, posixpath.join(folder, "feature_state"))
        row = [(number, version, trained_rows, auc, model.threshold)]
        self.spark.createDataFrame(row, VERSIONS).coalesce(1).write.mode("overwrite").parquet(posixpath.join(folder, "metrics"))
        self._append("versions", VERSIONS, row)
        self._append("pointers", POINTERS, [(number, pointer, version) for pointer in ("best", "latest")])
        return version

    def load(self, name: str = "best") -> tuple[tt.TwoTowerModel, features.FeatureState]:
        """A published model and its fitted features, by version or pointer."""
        version = self.resolve(name)
        if version is None:
            raise ValueError(f"{self.path} has no model {name}")
        folder = posixpath.join(self.path, "models", version)
        return tt.TwoTowerModel.load(self.spark, posixpath.join(folder, "model")), features.FeatureState.load(self.spark, posixpath.join(folder, "feature_state"))


def in_order_of_time(attempts: DataFrame) -> DataFrame:
    """``attempts`` with ``position`` from 1, by date and then by the row's own ids and outcome."""
    key = sortable_text(
        timestamp_text(F.col("assignment_date")), F.coalesce("lead_id", F.lit("")), F.coalesce("broker_id", F.lit("")),
        fixed_width_int(F.coalesce("interaction_number", F.lit(-10)), 8, offset=100), F.col("converted").cast("string"),
    )
    return global_positions(attempts.withColumn("_order", key), [F.col("_order")], F.col("_order")).drop("_order")


def train_until(attempts: DataFrame, last: int, params: tt.TrainParams) -> tuple[tt.TwoTowerModel, features.FeatureState]:
    """Fit features and a model on the attempts up to position ``last``; the newest 15% of them pick epoch and threshold."""
    learned = max(1, last * 85 // 100)
    state = features.fit_features(attempts.filter(F.col("position") <= learned))
    rows = features.assemble_vectors(features.apply_features(attempts.filter(F.col("position") <= last), state))
    rows = written(rows.select("position", "converted", *tt.VECTORS), "release-features")
    model = tt.train_two_tower(rows.filter(F.col("position") <= learned), rows.filter(F.col("position") > learned), params=params, measure_train=False)
    return model, state


def judge(attempts: DataFrame, model: tt.TwoTowerModel, state: features.FeatureState) -> tuple[int, int, float | None]:
    """Rows, conversions and exact ROC area of a model on ``attempts``."""
    vectors = features.assemble_vectors(features.apply_features(attempts, state))
    scored = tt.score(vectors, model, ["converted"]).select(F.col("converted").alias("label"), F.col("conversion_probability").alias("score"))
    row = metrics.roc_auc(written(scored, "release-scores")).first()
    return (row["n"], row["positives"], row["auc"]) if row and row["n"] else (0, 0, None)


def is_better(challenger: float | None, champion: float | None) -> bool:
    """Whether the challenger's ROC area is strictly greater; an unknown one never is."""
    return challenger is not None and champion is not None and challenger > champion


def retrain_and_promote(training: DataFrame, store: ModelStore, params: tt.TrainParams | None = None) -> DataFrame:
    """One release cycle over the real attempts of the ``training`` table: one row per role.

    The champion learns from the oldest 70% of the attempts and is published. The
    challenger learns from the oldest 85% and is published as the next version if its ROC
    area on the newest 15% is strictly greater. Every threshold comes from rows that its
    model may learn from.
    """
    params = params or tt.TrainParams(epochs=12)
    real, _ = repair.split_assigned(training)
    attempts = written(in_order_of_time(real.filter("converted is not null")), "attempts")
    n = attempts.count()
    if n * CHAMPION_PERCENT < 100:
        raise ValueError(f"{n} attempts are too few to learn from")
    newest = attempts.filter(F.col("position") > n * CHALLENGER_PERCENT // 100)
    rows, best = [], None
    for role, percent in (("champion", CHAMPION_PERCENT), ("challenger", CHALLENGER_PERCENT)):
        last = n * percent // 100
        model, state = train_until(attempts, last, params)
        tested, positives, auc = judge(newest, model, state)
        promoted = role == "champion" or is_better(auc, best)
        version = store.publish(model, state, last, auc) if promoted else None
        rows.append((role, version, last, tested, positives, auc, model.threshold, promoted))
        best = auc
    return store.spark.createDataFrame(rows, CYCLE)
