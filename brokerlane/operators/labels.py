"""Labelled training rows from the service's own predictions and the outcomes reported for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.functions.joins import small_side

EXPOSURE = ["event_id", "lead_id", "broker_id", "model_version", "assigned_at"]
DAYS = 30


def label_exposures(exposures: DataFrame, conversions: DataFrame, leads: DataFrame, brokers: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per exposure with its label and attributes of its lead and broker.

    A true report belongs to the pair's latest exposure at or before it. The label is
    1 if one comes within ``days``, NULL while these days are not over at the latest
    time in the logs, and 0 after that. With both logs of a pair in order of time, the
    first report of an exposure is the row right after it, so one sort settles all.
    """
    wait = days * 86_400_000_000
    times = exposures.select(F.col("assigned_at").alias("at")).unionByName(conversions.select(F.col("converted_at").alias("at")))
    latest = times.agg(F.unix_micros(F.max("at"))).first()[0]

    reports = conversions.filter("converted AND lead_id IS NOT NULL AND broker_id IS NOT NULL")
    shown = exposures.select(*EXPOSURE, F.unix_micros("assigned_at").alias("_at"), F.lit(False).alias("_report"))
    told = reports.select("event_id", "lead_id", "broker_id", F.unix_micros("converted_at").alias("_at"), F.lit(True).alias("_report"))
    in_order = Window.partitionBy("lead_id", "broker_id").orderBy("_at", "_report", "event_id")
    following = F.lead(F.struct("_report", "_at")).over(in_order)
    rows = shown.unionByName(told, allowMissingColumns=True).withColumn("_next", following).filter(~F.col("_report"))

    converted = F.col("_next._report") & (F.col("_next._at") - F.col("_at") <= wait)
    label = F.when(converted, 1).when(F.col("_at") + wait > F.lit(latest), None).otherwise(0)
    of_lead = leads.select("lead_id", "quote_value", "insurance_type", F.col("region").alias("lead_region")).dropDuplicates(["lead_id"])
    of_broker = small_side(brokers.select("broker_id", F.col("region").alias("broker_region")), derived=False)
    labelled = rows.select(*EXPOSURE, label.cast("int").alias("label")).join(of_broker, "broker_id", "left").join(of_lead, "lead_id", "left")
    return labelled.select(*EXPOSURE, "label", "quote_value", "insurance_type", "lead_region", "broker_region")


def write_labelled(labelled: DataFrame, folder: str) -> tuple[str, str]:
    """Write rows with a label and open ones apart, in one pass; returns both paths."""
    labelled.withColumn("open", F.col("label").isNull()).write.partitionBy("open").parquet(folder)
    return f"{folder}/open=false", f"{folder}/open=true"


def label_next(done: DataFrame, exposures: DataFrame, conversions: DataFrame, leads: DataFrame, brokers: DataFrame, days: int = DAYS) -> DataFrame:
    """Labels of the rows left open by earlier runs and of those logged since.

    Pass the logs from the oldest open row on. Exposures that are ``done`` take part once
    more, since a report that belongs to one of them must not fall to an older one.
    """
    return label_exposures(exposures, conversions, leads, brokers, days).join(done.select("event_id"), "event_id", "left_anti")
