"""Reports and profiles of the marketplace tables.

Global reports are single aggregates (partial aggregation on every executor,
one small merge); grouped reports shuffle only the group key and the partial
sums. Quantiles use the distributed exact rule from ``functions.stats``.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerlane.functions.expr import safe_div
from brokerlane.functions.stats import exact_quantiles, pearson
from brokerlane.operators.matching import broker_churn_risk, distinct_leads
from brokerlane.operators.repair import broker_utilization



def _assigned():
    return F.col("is_assigned") == 1


def conversion_stats(assignments: DataFrame) -> DataFrame:
    """Outcome statistics of assigned attempts and the most recent logged exploration rate."""
    a = assignments.filter(_assigned())
    latest = F.struct("assignment_date", "lead_id", "broker_id", "interaction_number")
    out = a.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("converted"), F.lit(0)).cast("long").alias("conversions"),
        F.coalesce(F.sum("censored"), F.lit(0)).cast("long").alias("censored"),
        F.sum("profit").alias("total_profit"),
        F.avg("profit").alias("mean_profit"),
        F.avg("propensity_score").alias("mean_propensity"),
        F.min("propensity_score").alias("min_propensity"),
        F.max("propensity_score").alias("max_propensity"),
        F.max_by("exploration_rate_at_time", F.when(F.col("assignment_date").isNotNull(), latest)).alias("last_exploration_rate"),
    )
    rate = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("conversions") / F.col("n"))
    return out.select(
        "n", "conversions", rate.alias("conversion_rate"), "censored", "total_profit", "mean_profit",
        "mean_propensity", "min_propensity", "max_propensity", "last_exploration_rate",
    )


def broker_summary(brokers: DataFrame) -> DataFrame:
    return brokers.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_new_broker")).alias("new_brokers"),
        F.count_if(F.col("ribo_licensed")).alias("licensed"),
        F.count_if(F.col("current_caseload") > F.col("capacity")).alias("overloaded"),
        F.min("commission_rate").alias("min_commission"),
        F.max("commission_rate").alias("max_commission"),
        F.min("efficiency").alias("min_efficiency"),
        F.max("efficiency").alias("max_efficiency"),
    )


def lead_summary(leads: DataFrame) -> DataFrame:
    incomplete = F.col("insurance_type").isNull() | F.col("language").isNull() | F.col("tenure_years").isNull()
    out = leads.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("quote_value").alias("mean_quote"),
        F.count_if(F.col("multi_product_intent")).alias("_multi"),
        F.count_if(F.col("claims_severity") == "major").alias("_major"),
        F.count_if(incomplete).alias("_incomplete"),
    )
    return out.select(
        "n", "mean_quote",
        safe_div("_multi", "n").alias("multi_product_share"),
        safe_div("_major", "n").alias("major_claims_share"),
        safe_div("_incomplete", "n").alias("incomplete_share"),
    )


def counterfactual_summary(counterfactual: DataFrame) -> DataFrame:
    return counterfactual.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("potential_outcome").alias("would_convert_rate"),
        F.avg("potential_conversion_probability").alias("mean_probability"),
        F.sum("potential_revenue").alias("total_potential_revenue"),
    )


def conversion_by_price(leads: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assigned conversion rate above vs at-or-below the interpolated median lead quote."""
    median = exact_quantiles(leads, "quote_value", [0.5], names=["median_quote"]).first()["median_quote"]
    quotes = distinct_leads(leads).select("lead_id", "quote_value")
    rows = assignments.filter(_assigned()).select("lead_id", "converted").join(quotes, "lead_id")
    rows = rows.filter(F.col("quote_value").isNotNull())
    band = F.when(F.col("quote_value") > F.lit(median), "above").otherwise("at_or_below")
    counts = rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("attempts"), F.sum("converted").alias("conversions"))
    bands = leads.sparkSession.createDataFrame([("above",), ("at_or_below",)], "band string")
    out = bands.join(counts, "band", "left")
    return out.select(
        "band", F.lit(median).cast("double").alias("median_quote"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"),
        safe_div("conversions", "attempts").alias("rate"),
    )


def license_lift(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    rows = assignments.filter(_assigned()).select("broker_id", "converted").join(
        brokers.select("broker_id", "ribo_licensed"), "broker_id", "left"
    )
    lic = F.coalesce(F.col("ribo_licensed"), F.lit(False))
    out = rows.agg(
        F.avg(F.when(lic, F.col("converted"))).alias("licensed_rate"),
        F.avg(F.when(~lic, F.col("converted"))).alias("other_rate"),
    )
    return out.withColumn("gap_points", (F.col("licensed_rate") - F.col("other_rate")) * 100)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency and share of each non-null value, most frequent first."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy())).orderBy(
        F.col("count").desc(), F.col(column)
    )


def numeric_columns(df: DataFrame, include_bool: bool = False) -> list[str]:
    kinds = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) or (include_bool and isinstance(f.dataType, T.BooleanType))]


def _long_form(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "v") -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) AS ({name}, {value})")


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    long = _long_form(df, numeric_columns(df)).filter(F.col("v").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    quarts = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"], names=["p25", "p50", "p75"]).drop("n")
    out = moments.join(quarts, "column_name")
    return out.select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed) and the fitted normal density per bin.

    The five summary numbers are computed first and used as literals.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"),
                  F.avg("v").alias("mu"), F.stddev_samp("v").alias("sd")).first()
    spark = df.sparkSession
    if st["n"] == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint, density double")
    lo, hi, n, mu, sd = st["lo"], st["hi"], st["n"], st["mu"], st["sd"]
    width = (hi - lo) / bins
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    grid = grid.withColumns({"lower": F.lit(lo) + (F.col("bin") - 1) * F.lit(width), "upper": F.lit(lo) + F.col("bin") * F.lit(width)})
    centre = (F.col("lower") + F.col("upper")) / 2
    if sd is None or sd == 0:
        density = F.lit(None).cast("double")
    else:
        pdf = F.exp(F.lit(-0.5) * F.pow((centre - F.lit(mu)) / F.lit(sd), 2)) / F.lit(sd * math.sqrt(2 * math.pi))
        density = pdf * F.lit(n * width)
    out = grid.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count"), density.alias("density"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and outlier counts per group."""
    vals = df.select(by, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = exact_quantiles(vals, "v", [0.25, 0.5, 0.75], by=[by], names=["q1", "median", "q3"]).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    marks = vals.join(q, by).groupBy(by).agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"),
    )
    return q.join(marks, by).select(by, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered column pair, from one aggregate of co-moments."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [pearson(a, b).alias(f"r_{i}_{j}"), F.count_if(both).alias(f"n_{i}_{j}")]
    wide = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    F.col(f"r_{lo}_{hi}").alias("r"), F.col(f"n_{lo}_{hi}").cast("long").alias("n")))
    return wide.select(F.inline(F.array(*entries)))


def target_correlations(df: DataFrame, label: str = "converted", k: int = 10) -> DataFrame:
    cols = [c for c in numeric_columns(df) if c != label]
    wide = df.agg(*[pearson(c, label).alias(f"r{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', r{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, r)").filter(F.col("r").isNotNull())
    w = Window.orderBy(F.abs("r").desc(), F.col("column_name"))  # at most one row per column
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select("rank", "column_name", "r")


def group_mean_ranking(df: DataFrame, value: str, by: str, count_name: str = "brokers", mean_name: str = "mean_efficiency") -> DataFrame:
    grouped = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name), F.avg(value).alias(mean_name))
    w = Window.orderBy(F.col(mean_name).desc_nulls_last(), F.col(by))  # one row per group
    return grouped.withColumn("rank", F.row_number().over(w).cast("int"))


def broker_scorecard(brokers: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per broker (known or seen in assigned rows): activity, outcomes, utilization and churn risk."""
    a = assignments.filter(_assigned()).filter(F.col("broker_id").isNotNull()).groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("responded").cast("long").alias("responded"),
        F.sum("converted").cast("long").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.avg("response_time_hours").alias("mean_response_hours"),
    )
    util = broker_utilization(brokers, assignments).select("broker_id", "utilization")
    churn = broker_churn_risk(brokers)
    known = brokers.select("broker_id").withColumn("known", F.lit(True)).join(util, "broker_id").join(churn, "broker_id", "left")
    out = known.join(a, "broker_id", "full")
    return out.select(
        "broker_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        "responded", "conversions",
        safe_div("responded", "attempts").alias("response_rate"),
        safe_div("conversions", "attempts").alias("conversion_rate"),
        "revenue", "profit", "mean_response_hours", "utilization", "churn_risk",
    )


def monthly_region_conversion(assignments: DataFrame, leads: DataFrame) -> DataFrame:
    regions = distinct_leads(leads).select("lead_id", "region")
    rows = assignments.filter(_assigned()).select("lead_id", "assignment_date", "converted", "profit").join(regions, "lead_id")
    month = F.trunc(F.to_date("assignment_date"), "month")
    return rows.groupBy("region", month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("converted").cast("long").alias("conversions"),
        F.avg("converted").alias("conversion_rate"),
        F.sum("profit").alias("profit"),
    )


def returning_lead_outcomes(assignments: DataFrame) -> DataFrame:
    """First journey vs return journey of each returning lead, from assigned rows."""
    a = assignments.filter(_assigned()).filter(F.col("original_lead_id").isNotNull())
    first = F.col("lead_id") == F.col("original_lead_id")
    ret = F.coalesce(F.col("lead_id") != F.col("original_lead_id"), F.lit(False))
    grouped = a.groupBy("original_lead_id").agg(
        F.count_if(first).alias("first_attempts"),
        F.sum(F.when(first, F.col("converted"))).alias("first_conversions"),
        F.count_if(ret).alias("return_attempts"),
        F.sum(F.when(ret, F.col("converted"))).alias("return_conversions"),
        F.min(F.when(first, F.col("assignment_date"))).alias("first_date"),
        F.min(F.when(ret, F.col("assignment_date"))).alias("return_date"),
    )
    out = grouped.filter(F.col("return_attempts") > 0)
    return out.select(
        "original_lead_id",
        F.col("first_attempts").cast("long"), F.coalesce("first_conversions", F.lit(0)).cast("long").alias("first_conversions"),
        F.col("return_attempts").cast("long"), F.coalesce("return_conversions", F.lit(0)).cast("long").alias("return_conversions"),
        "first_date", "return_date",
    )


def policy_value_estimate(assignments: DataFrame) -> DataFrame:
    """Inverse-propensity estimates of conversion and profit under a uniform choice among logged candidates."""
    rows = assignments.filter(_assigned() & (F.col("interaction_number") == 0) & (F.col("propensity_score") > 0))
    probs = F.from_json(F.col("action_probabilities"), T.MapType(T.StringType(), T.DoubleType()))
    n_cand = F.greatest(F.coalesce(F.size(probs), F.lit(1)), F.lit(1))
    rows = rows.withColumn("w", (F.lit(1.0) / n_cand) / F.col("propensity_score"))
    out = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("converted").alias("logged_conversion_rate"),
        F.sum(F.col("w") * F.col("converted")).alias("_wc"),
        F.sum("w").alias("_w"),
        F.sum(F.col("w") * F.col("profit")).alias("_wp"),
    )
    return out.select(
        "rows", "logged_conversion_rate",
        safe_div("_wc", "rows").alias("ips_conversion_rate"),
        safe_div("_wc", "_w").alias("snips_conversion_rate"),
        safe_div("_wp", "rows").alias("ips_profit"),
    )


def approx_distinct_leads_per_broker(assignments: DataFrame, log_entries: int = 14) -> DataFrame:
    """Exact attempts, and distinct leads per broker by a theta sketch: exact up to 16,384 leads, about 1% off beyond."""
    rows = assignments.filter(_assigned() & F.col("broker_id").isNotNull())
    return rows.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("original_lead_id", log_entries)), F.lit(0)).cast("long").alias("distinct_leads"),
    )


def split_summary(splits: DataFrame) -> DataFrame:
    grouped = splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg("converted").alias("conversion_rate"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())  # one row per split
    return grouped.select("split", "rows", share.alias("share"), "conversion_rate")


def lead_journeys(assignments: DataFrame) -> DataFrame:
    """Each customer's whole journey, returns included: contacts, replies, outcome, cost, profit and time to conversion.

    Exact repeats of an attempt count once. A conversion happens its delay after
    its attempt; ``days_to_conversion`` runs from the first attempt to the earliest
    conversion of known delay. The outcome is the first that applies of converted,
    censored, responded and silent.
    """
    attempts = assignments.filter(F.col("is_assigned") == 1).distinct()
    at = F.col("assignment_date")
    day = F.unix_date(at.cast("date")) + (F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at).cast("double")) / 86400
    converted_on = F.when(F.col("converted") == 1, day + F.col("conversion_delay_days"))
    any_of = {c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)) for c in ("converted", "censored", "responded")}
    outcome = F.lit("silent")
    for name in reversed(any_of):
        outcome = F.when(any_of[name], name).otherwise(outcome)
    return attempts.groupBy("original_lead_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("broker_id").alias("brokers"),
        F.coalesce(F.max(F.col("lead_id") != F.col("original_lead_id")), F.lit(False)).alias("returned"),
        F.sum(F.coalesce("responded", F.lit(0))).cast("long").alias("responses"),
        F.sum(F.coalesce("converted", F.lit(0))).cast("long").alias("conversions"),
        *[F.sum(c).alias(c) for c in ("revenue", "cost", "profit")],
        F.min(at).alias("first_attempt"),
        (F.min(converted_on) - F.min(day)).alias("days_to_conversion"),
        outcome.alias("outcome"),
    )
