"""Structured Streaming forms of the service's logs.

Every query reads Parquet files as they land, runs with a checkpoint, and writes
its output so that a stop and restart neither loses nor repeats rows:

* file sinks are exactly-once through their metadata log;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its batch
  id with overwrite, so a batch replayed after a failure replaces its own output.

Small merged states (per-stage latency totals and newest rows, exposures per
version) are re-written per batch. Per-pair states (current outcomes, A/B
attribution) are tables: each batch adds its rows reduced to one per pair, and
these are merged once a run. No watermark discards data by default.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerlane.functions.expr import round_even
from brokerlane.sources.tables import SCHEMAS, table_path

BATCH_COL = "batch_id"


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over ``source``: a folder of ``name`` Parquet files, or one that holds the table ``name.parquet``, a file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if posixpath.basename(source.rstrip("/")) == name:
        return reader.parquet(source)
    # As a pattern: Spark refuses to stream from a plain path that is a single file.
    return reader.parquet(posixpath.join(source, "{" + table_path("", name) + "}"))


def run_available(query_builder, checkpoint: str, trigger_once: bool = True):
    """Start a stream writer on all currently available input and wait for it to finish."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    q = writer.start()
    q.awaitTermination()
    return q


def _previous_batch(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """What the batch before ``batch_id`` wrote, or None for the first.

    Spark numbers batches without gaps and starts one only after the last has
    finished, so its folder is known without looking at the others.
    """
    return spark.read.parquet(posixpath.join(folder, f"{BATCH_COL}={batch_id - 1}")) if batch_id else None


def _latest_batch(spark: SparkSession, folder: str) -> int | None:
    """Largest batch id written under ``folder``, or None."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing written yet
    row = df.agg(F.max(BATCH_COL)).first()
    return row[0] if row else None


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(folder, f"{BATCH_COL}={batch_id}"))


def _merge_updates(spark: SparkSession, updates: str, table: str, merge: Callable[[DataFrame], DataFrame]) -> int | None:
    """Merge the batches under ``updates`` that came since the last merge into ``table``; returns the last batch.

    One rewrite a run instead of one a batch. The merged table is a new folder named by its
    last batch; a merge repeated after a failure overwrites its own output.
    """
    last, merged = _latest_batch(spark, updates), _latest_batch(spark, table)
    if last is not None and last != merged:
        rows = spark.read.parquet(updates).filter(F.col(BATCH_COL) > (-1 if merged is None else merged)).drop(BATCH_COL)
        if merged is not None:
            rows = rows.unionByName(spark.read.parquet(posixpath.join(table, f"{BATCH_COL}={merged}")))
        _write_batch(merge(rows), table, last)
    return last


# Exposure log append --------------------------------------------------------------------------


def append_exposures(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Append arriving exposure rows to a Parquet log table exactly once; returns the table path."""
    stream = read_stream(spark, source, "exposures", max_files_per_trigger)
    table = posixpath.join(out_dir, "exposure_log")
    run_available(stream.writeStream.format("parquet").option("path", table).outputMode("append"),
                  posixpath.join(out_dir, "checkpoint"))
    return table


# Conversion dedup -----------------------------------------------------------------------------


def dedup_conversions(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Stream conversion reports into a table with one current row per pair; returns the table's path.

    Each micro-batch writes its rows reduced to one per pair. When the available
    input is read, they are merged into the pair table.
    """
    stream = read_stream(spark, source, "conversions", max_files_per_trigger)
    updates, pairs = posixpath.join(out_dir, "updates"), posixpath.join(out_dir, "pairs")

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(merge_reports(batch.withColumn("reports", F.lit(1))), updates, batch_id)

    run_available(stream.writeStream.foreachBatch(reduce_batch), posixpath.join(out_dir, "checkpoint"))
    last = _merge_updates(spark, updates, pairs, merge_reports)
    return posixpath.join(pairs, f"{BATCH_COL}={last}")


def merge_reports(rows: DataFrame) -> DataFrame:
    """One row per pair: values of its latest report and the number of reports."""
    latest = F.max_by(F.struct("converted", "converted_at", "event_id"), F.struct("converted_at", "event_id"))
    merged = rows.groupBy("lead_id", "broker_id").agg(latest.alias("latest"), F.sum("reports").cast("long").alias("reports"))
    return merged.select("lead_id", "broker_id", "latest.*", "reports")


# A/B results ------------------------------------------------------------------------------------

def ab_events(exposures: DataFrame, conversions: DataFrame) -> DataFrame:
    """Both logs as one event stream: a pair with what it was shown, or with a conversion.

    Conversions that are not true are dropped: they are never credited.
    """
    shown = F.struct("assigned_at", "event_id", "model_version").alias("shown")
    e = exposures.select("lead_id", "broker_id", shown, F.lit(0).cast("long").alias("conversions"))
    c = conversions.filter("converted").select("lead_id", "broker_id", F.lit(1).cast("long").alias("conversions"))
    return e.unionByName(c, allowMissingColumns=True)


def merge_journeys(rows: DataFrame) -> DataFrame:
    """One row per pair: its latest exposure and the number of its conversions."""
    return rows.groupBy("lead_id", "broker_id").agg(F.max("shown").alias("shown"), F.sum("conversions").alias("conversions"))


def stream_ab_totals(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Keep per-version exposure and credited-conversion totals current; returns the totals folder."""
    events = ab_events(read_stream(spark, source, "exposures", max_files_per_trigger),
                       read_stream(spark, source, "conversions", max_files_per_trigger))
    return stream_ab_totals_from(spark, events, out_dir)


def stream_ab_totals_from(spark: SparkSession, events: DataFrame, out_dir: str) -> str:
    """Per version: exposures of a stream of ``ab_events``, and conversions of the pairs that it was the last to be shown to.

    A later exposure moves a pair's earlier conversions to its own version.
    """
    updates, pairs, exposed, totals_dir = (posixpath.join(out_dir, n) for n in ("updates", "pairs", "exposed", "totals"))

    def reduce_batch(batch: DataFrame, batch_id: int) -> None:
        known = batch.filter(F.col("lead_id").isNotNull() & F.col("broker_id").isNotNull())  # missing ids match nothing
        _write_batch(merge_journeys(known), updates, batch_id)
        add = batch.filter("shown is not null").groupBy("shown.model_version").agg(F.count(F.lit(1)).alias("e"))
        before = _previous_batch(spark, exposed, batch_id)
        if before is not None:
            add = before.unionByName(add).groupBy("model_version").agg(F.sum("e").alias("e"))
        _write_batch(add.coalesce(1), exposed, batch_id)

    run_available(events.writeStream.foreachBatch(reduce_batch), posixpath.join(out_dir, "checkpoint"))
    last = _merge_updates(spark, updates, pairs, merge_journeys)
    if last is not None:
        credited = spark.read.parquet(posixpath.join(pairs, f"{BATCH_COL}={last}")).filter("shown is not null")
        credited = credited.select("shown.model_version", F.lit(0).cast("long").alias("e"), F.col("conversions").alias("c"))
        shown = spark.read.parquet(posixpath.join(exposed, f"{BATCH_COL}={last}")).withColumn("c", F.lit(0).cast("long"))
        totals = shown.unionByName(credited).groupBy("model_version").agg(F.sum("e").alias("e"), F.sum("c").alias("c"))
        _write_batch(totals.coalesce(1), totals_dir, last)
    return totals_dir


def ab_totals_result(spark: SparkSession, totals_dir: str) -> DataFrame:
    latest = _latest_batch(spark, totals_dir)
    totals = spark.read.parquet(totals_dir).filter(F.col(BATCH_COL) == latest)
    return totals.filter(F.col("e") > 0).select(
        "model_version", F.col("e").cast("long").alias("exposures_n"), F.col("c").cast("long").alias("conversions_n"),
        round_even(F.col("c") / F.col("e"), 4).alias("conversion_rate"),
    )


# Latency statistics ---------------------------------------------------------------------------

RECENT = 100


def stream_latency_state(spark: SparkSession, source: str, out_dir: str, recent: int = RECENT,
                         max_files_per_trigger: int | None = None) -> str:
    """Keep per-stage running totals and the newest ``recent`` rows; returns the state folder.

    Each micro-batch is pre-aggregated on the executors (partial totals and a
    per-stage top-``recent``), then merged with the previous state, which is at
    most ``recent`` rows per stage.
    """
    stream = read_stream(spark, source, "latency", max_files_per_trigger)
    state_dir = posixpath.join(out_dir, "state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("stage").agg(
            F.count(F.lit(1)).alias("n"), F.sum("latency_ms").alias("total"), F.min("latency_ms").alias("min_ms"),
            F.max("latency_ms").alias("max_ms"), F.max("logged_at").alias("last_at"),
        )
        w = Window.partitionBy("stage").orderBy(F.col("logged_at").desc(), F.col("event_id").desc())
        newest = batch.select("stage", "logged_at", "event_id", "latency_ms").withColumn("_rn", F.row_number().over(w))
        newest = newest.filter(F.col("_rn") <= recent).drop("_rn")
        rows = totals.select("stage", F.lit("total").alias("kind"), "n", "total", "min_ms", "max_ms", "last_at",
                             F.lit(None).cast("timestamp").alias("logged_at"), F.lit(None).cast("long").alias("event_id"),
                             F.lit(None).cast("double").alias("latency_ms"))
        rows = rows.unionByName(newest.withColumn("kind", F.lit("recent")), allowMissingColumns=True)
        before = _previous_batch(spark, state_dir, batch_id)
        if before is not None:
            rows = before.unionByName(rows)
        merged_totals = rows.filter(F.col("kind") == "total").groupBy("stage").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"), F.max("last_at").alias("last_at"),
        ).withColumn("kind", F.lit("total"))
        rec = rows.filter(F.col("kind") == "recent").withColumn("_rn", F.row_number().over(w))
        rec = rec.filter(F.col("_rn") <= recent).select("stage", "kind", "logged_at", "event_id", "latency_ms")
        state = merged_totals.unionByName(rec, allowMissingColumns=True)
        _write_batch(state.coalesce(1), state_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(merge), posixpath.join(out_dir, "checkpoint"))
    return state_dir


def latency_state_result(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = _latest_batch(spark, state_dir)
    state = spark.read.parquet(state_dir).filter(F.col(BATCH_COL) == latest)
    totals = state.filter(F.col("kind") == "total")
    pct = state.filter(F.col("kind") == "recent").groupBy("stage").agg(
        F.percentile("latency_ms", [0.5, 0.95, 0.99]).alias("_p")
    )
    out = totals.join(pct, "stage")
    return out.select(
        "stage", F.col("n").cast("long").alias("n"), round_even(F.col("total") / F.col("n"), 2).alias("mean_ms"),
        "min_ms", "max_ms", round_even(F.col("_p")[0], 2).alias("p50_ms"), round_even(F.col("_p")[1], 2).alias("p95_ms"),
        round_even(F.col("_p")[2], 2).alias("p99_ms"), "last_at",
    )


# Request scoring ----------------------------------------------------------------------------


def stream_score(spark: SparkSession, source: str, out_dir: str, brokers: DataFrame, broker_features: DataFrame,
                 state, models: dict, max_files_per_trigger: int | None = None) -> str:
    """Score requests as they arrive; each batch's responses and exposures land under its batch id."""
    from brokerlane.plans import pipeline

    stream = read_stream(spark, source, "requests", max_files_per_trigger)
    responses_dir = posixpath.join(out_dir, "responses")
    exposures_dir = posixpath.join(out_dir, "exposures")

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = pipeline.score_requests(spark, batch, brokers, broker_features, state, models)
        _write_batch(scored, responses_dir, batch_id)
        written = spark.read.parquet(posixpath.join(responses_dir, f"{BATCH_COL}={batch_id}"))
        _write_batch(pipeline.exposure_rows(written), exposures_dir, batch_id)

    run_available(stream.writeStream.foreachBatch(handle), posixpath.join(out_dir, "checkpoint"))
    return responses_dir
