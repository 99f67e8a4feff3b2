"""Repairing the raw tables: returning leads, unknown brokers, utilization and key filters.

Returning leads (``<parent>_R<n>``) and brokers used by the assignment log but
missing from the broker table are appended to their dimensions so that no fact
row is lost for want of a key; fact rows are then kept only when both keys are
known. All set logic is semi/anti joins - keys are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlane.functions.expr import clip, r4, safe_div
from brokerlane.functions.joins import small_side
from brokerlane.sources.tables import BROKERS, LEADS

REENTRY_MARK = "_R"
REENTRY_SUFFIX = r"_R[0-9]+$"


def is_reentry(c: str = "lead_id"):
    """True when the id contains ``_R`` (case-sensitive); NULL never matches."""
    return F.col(c).contains(REENTRY_MARK)


def reentry_lead_ids(assignments: DataFrame) -> DataFrame:
    """Distinct returning-lead ids of the log and the parent id each came back from."""
    ids = assignments.filter(is_reentry()).select("lead_id").distinct()
    return ids.withColumn("parent_lead_id", F.regexp_replace("lead_id", REENTRY_SUFFIX, ""))


def recover_reentry_leads(leads: DataFrame, assignments: DataFrame) -> DataFrame:
    """All lead rows with ``original_lead_id``, plus an attribute-less row per returning id not in leads."""
    existing = leads.withColumn("original_lead_id", F.col("lead_id"))
    new_ids = reentry_lead_ids(assignments).join(leads.select("lead_id"), "lead_id", "left_anti")
    appended = new_ids.select("lead_id", F.col("parent_lead_id").alias("original_lead_id"))
    cols = ["lead_id", "original_lead_id"] + [f.name for f in LEADS.fields if f.name != "lead_id"]
    return existing.unionByName(appended, allowMissingColumns=True).select(*cols)


def orphan_broker_ids(assignments: DataFrame, brokers: DataFrame) -> DataFrame:
    """Non-null broker ids of the log unknown to the broker table, with their row counts."""
    used = assignments.filter(F.col("broker_id").isNotNull()).groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("assignment_rows")
    )
    return used.join(brokers.select("broker_id"), "broker_id", "left_anti")


def recover_orphan_brokers(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    """All broker rows plus a placeholder per orphan id: new, active, every attribute NULL."""
    orphans = orphan_broker_ids(assignments, brokers).select(
        "broker_id", F.lit(True).alias("is_new_broker"), F.lit(True).alias("active")
    )
    return brokers.unionByName(orphans, allowMissingColumns=True).select(*[f.name for f in BROKERS.fields])


def with_utilization(brokers: DataFrame) -> DataFrame:
    """Add utilization, clipped to [0, 3], and the overload flag from ``assignment_count`` and ``capacity``."""
    n, cap = F.col("assignment_count"), F.col("capacity")
    utilization = (
        F.when(cap.isNull(), F.lit(None))
        .when(cap == 0, F.when(n > 0, F.lit(3.0)))
        .otherwise(r4(clip(safe_div(n, cap), 0.0, 3.0)))
    )
    overloaded = F.coalesce((n > cap).cast("int"), F.lit(0))
    return brokers.withColumn("utilization", utilization.cast("double")).withColumn("is_overloaded", overloaded)


def broker_utilization(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Broker rows with assigned-row count, utilization and overload flag.

    Counts raw assigned rows (repeats included) before any cleaning.
    """
    counts = assignments.filter(F.col("is_assigned") == 1).groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("assignment_count")
    )
    out = brokers.join(counts, "broker_id", "left").withColumn(
        "assignment_count", F.coalesce(F.col("assignment_count"), F.lit(0)).cast("long")
    )
    return with_utilization(out)


def brokers_of_log(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Repaired broker rows, with utilization, of the brokers that the log uses; one pass over the log."""
    used = assignments.filter(F.col("broker_id").isNotNull()).groupBy("broker_id").agg(
        F.count_if(F.col("is_assigned") == 1).alias("assignment_count")
    )
    rows = used.join(brokers.withColumn("_known", F.lit(True)), "broker_id", "left")
    placeholder = {c: F.when(F.col("_known"), F.col(c)).otherwise(True) for c in ("is_new_broker", "active")}
    columns = [f.name for f in BROKERS.fields]
    return with_utilization(rows.withColumns(placeholder).select(*columns, "assignment_count"))


def repaired_lead_ids(leads: DataFrame, assignments: DataFrame) -> DataFrame:
    return leads.select("lead_id").unionByName(reentry_lead_ids(assignments).select("lead_id")).distinct()


def repaired_broker_ids(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    used = assignments.filter(F.col("broker_id").isNotNull()).select("broker_id")
    return brokers.select("broker_id").unionByName(used).distinct()


def clean_assignments(assignments: DataFrame, leads: DataFrame) -> DataFrame:
    """Assignment rows, unchanged and with repeats, whose lead and broker are in the repaired dimensions.

    The repaired broker table holds every non-null broker id of the log, and the
    repaired lead table every returning id, so the filter reduces to: broker id
    present, and lead id returning or known to ``leads``. Only the non-returning
    rows need the semi join.
    """
    rows = assignments.filter(F.col("broker_id").isNotNull())
    returning = rows.filter(is_reentry())
    others = rows.filter(~is_reentry()).join(leads.select("lead_id"), "lead_id", "left_semi")
    return returning.unionByName(others).select(*assignments.columns)


def clean_counterfactual(counterfactual: DataFrame, leads: DataFrame, brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Counterfactual rows whose lead and broker are in the repaired dimensions."""
    kept = counterfactual.join(repaired_lead_ids(leads, assignments), "lead_id", "left_semi")
    kept = kept.join(repaired_broker_ids(brokers, assignments), "broker_id", "left_semi")
    return kept.select(*counterfactual.columns)


def _lead_attrs(leads: DataFrame) -> DataFrame:
    drop = [c for c in ("original_lead_id",) if c in leads.columns]
    return leads.dropDuplicates(["lead_id"]).drop(*drop).withColumnRenamed("region", "lead_region")


def build_historical(assignments: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """Every assignment row (repeats kept) with its lead and broker attributes; unmatched sides are NULL."""
    lead_side = _lead_attrs(leads)
    broker_side = brokers.withColumnRenamed("region", "broker_region")
    return assignments.join(lead_side, "lead_id", "left").join(broker_side, "broker_id", "left")


def repaired_dimensions(leads: DataFrame, brokers: DataFrame, assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repaired leads, repaired brokers with utilization) as the ingest step writes them."""
    r_leads = recover_reentry_leads(leads, assignments)
    r_brokers = broker_utilization(recover_orphan_brokers(brokers, assignments), assignments)
    return r_leads, r_brokers


def training_table(assignments: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """Inner star join of cleaned assignments with repaired leads and utilization-enriched brokers.

    One left join to ``leads`` both filters and enriches: a row stays when its lead
    is known or returning, and a returning lead unknown to ``leads`` has no
    attributes. The broker side is counted, then broadcast, so a broker that holds
    much of the log does not end up in one task.
    """
    facts = assignments.filter(F.col("broker_id").isNotNull() & F.col("lead_id").isNotNull())
    lead_side = _lead_attrs(leads).withColumn("_known", F.lit(True))
    rows = facts.join(lead_side, "lead_id", "left").filter(F.col("_known") | is_reentry()).drop("_known")
    broker_side = brokers_of_log(brokers, assignments).drop("is_overloaded").withColumnRenamed("region", "broker_region")
    return rows.join(small_side(broker_side), "broker_id")


def split_assigned(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(assigned, unassigned) rows; a NULL flag is in neither."""
    return df.filter(F.col("is_assigned") == 1), df.filter(F.col("is_assigned") == 0)


def broker_directory(brokers: DataFrame, limit: int = 100) -> DataFrame:
    """Serving directory: id, display name, expertise list (Auto, Home, Bundle) and spoken languages."""
    name = F.col("name") if "name" in brokers.columns else F.col("broker_id")
    expertise = F.array_compact(
        F.array(
            F.when(F.col("expertise_auto") == 1, F.lit("Auto")),
            F.when(F.col("expertise_home") == 1, F.lit("Home")),
            F.when(F.col("expertise_bundle") == 1, F.lit("Bundle")),
        )
    )
    pieces = F.filter(F.transform(F.split(F.col("languages"), ","), lambda x: F.trim(x)), lambda x: x != "")
    languages = F.when(F.col("languages").isNull(), F.array(F.lit("English"))).otherwise(pieces)
    out = brokers.select("broker_id", name.alias("name"), expertise.alias("expertise"), languages.alias("languages"))
    return out.orderBy("broker_id").limit(limit)
