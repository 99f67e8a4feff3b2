"""How the attributes of scoring requests differ from those of known leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.functions.ordering import exclusive_running_sums

NUMBERS = ["quote_value", "lead_difficulty", "sophistication", "patience_hours", "digital_engagement_score", "tenure_years"]
CATEGORIES = ["insurance_type", "language", "claims", "month", "hour_of_day", "is_weekend", "multi_product_intent"]

#: An empty bin counts as this share, so that the index stays finite.
LEAST_SHARE = 1e-4
STABLE_BELOW, MAJOR_ABOVE = 0.1, 0.25


def attribute_values(rows: DataFrame) -> DataFrame:
    """(attribute, number, category), one row per row and attribute; both values are NULL where it is missing."""
    numbers = [F.struct(F.lit(c).alias("attribute"), F.col(c).alias("number"), F.lit(None).cast("string").alias("category")) for c in NUMBERS]
    categories = [
        F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("double").alias("number"), F.lower(F.trim(F.col(c).cast("string"))).alias("category"))
        for c in CATEGORIES
    ]
    return rows.select(F.explode(F.array(*numbers, *categories)).alias("a")).select("a.*")


def decile_edges(values: DataFrame) -> DataFrame:
    """(attribute, edges): the least values that 1 to 9 tenths of the attribute's numbers do not exceed, equal ones once."""
    counts = values.filter("number IS NOT NULL").groupBy("attribute", "number").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("attribute").agg(F.sum("n").alias("total"))
    ranked = exclusive_running_sums(counts, "number", ["n"], ["attribute"]).join(F.broadcast(totals), "attribute")
    passed = F.expr("least(9, 10 * (n_before + n) div total) > 10 * n_before div total")
    return ranked.filter(passed).groupBy("attribute").agg(F.collect_list("number").alias("edges"))


def serving_drift(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Population stability index of each request attribute against the leads, each lead counted once.

    Numbers fall into bins between the deciles of the leads, categories into one bin
    per value, regardless of case and outer spaces; missing values are a bin too.
    """
    known = attribute_values(leads.dropDuplicates(["lead_id"]).withColumnRenamed("claims_severity", "claims"))
    asked = attribute_values(requests.withColumnRenamed("claims_risk", "claims"))
    both = known.withColumn("is_lead", F.lit(True)).unionByName(asked.withColumn("is_lead", F.lit(False)))
    binned = both.join(F.broadcast(decile_edges(known)), "attribute", "left")
    below = F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")), lambda edge: edge < F.col("number")))
    bins = binned.groupBy("attribute", F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("category")).alias("bin")).agg(
        F.count_if("is_lead").alias("leads"), F.count_if(~F.col("is_lead")).alias("requests")
    )
    whole = Window.partitionBy("attribute")
    shares = bins.select("attribute", "bin", *[F.coalesce(F.try_divide(F.col(c), F.sum(c).over(whole)), F.lit(0.0)).alias(c) for c in ("leads", "requests")])
    p, q = F.greatest("leads", F.lit(LEAST_SHARE)), F.greatest("requests", F.lit(LEAST_SHARE))
    missing = F.col("bin").isNull()
    out = shares.groupBy("attribute").agg(
        F.sum(F.when(missing, F.col("leads")).otherwise(0.0)).alias("lead_missing_rate"),
        F.sum(F.when(missing, F.col("requests")).otherwise(0.0)).alias("request_missing_rate"),
        F.sum((q - p) * F.ln(q / p)).alias("psi"),
    )
    level = F.when(F.col("psi") < STABLE_BELOW, "stable").when(F.col("psi") > MAJOR_ABOVE, "major").otherwise("moderate")
    return out.withColumn("level", level)
