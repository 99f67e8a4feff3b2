"""Model features of lead/broker pairs, and the fitted state that makes them reproducible.

Stateless features are column expressions. Fitted features (medians, min/max,
percentile caps, vocabularies, maximum quote) are learned on the training split
by a few aggregate jobs into a ``FeatureState`` - a handful of numbers and short
lists held by the driver - and applied to every split as literals, so a row's
features never depend on the other rows of its batch.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlane.functions.expr import clip, r4
from brokerlane.functions.stats import exact_quantiles
from brokerlane.sources.tables import BROKERS, LEADS

MISSING_FLAG_COLS = ["insurance_type", "language", "tenure_years", "digital_engagement_score"]
MEDIAN_COLS = ["tenure_years", "digital_engagement_score", "lead_difficulty", "sophistication", "patience_hours"]
MINMAX_COLS = ["conversion_rate", "csat_score", "skill_level", "reliability"]
LOG_COLS = ["conversion_delay_days", "response_time_hours", "quote_value", "patience_hours"]
CAP_COLS = [f"log_{c}" for c in LOG_COLS] + ["profit", "expected_profit"]
LABEL_COLS = ["insurance_type", "market_regime", "claims_severity"]

# Response-time bands, right-closed upper edges in hours, with their labels.
RESPONSE_EDGES = [2, 6, 12, 24, 48]
RESPONSE_LABELS = ["<2h", "2-6h", "6-12h", "12-24h", "24-48h", ">48h"]
CLAIMS_RISK = {"none": 0, "minor": 1, "major": 2}

# Ordered feature vectors fed to the two-tower model.
CLIENT_FEATURES = [
    "quote_value", "lead_difficulty", "sophistication", "patience_hours", "digital_engagement_score", "tenure_years",
    "log_quote_value", "log_patience_hours", "month", "hour_of_day", "lead_dayofweek", "lead_quarter", "is_weekend",
    "insurance_type_enc", "claims_risk", "multi_product_intent", "insurance_type_missing", "language_missing",
    "tenure_years_missing", "digital_engagement_score_missing",
]
BROKER_FEATURES = [
    "skill_level", "conversion_rate", "csat_score", "reliability", "efficiency", "avg_response_time", "burnout_risk",
    "commission_rate", "cost_per_lead", "utilization", "ribo_licensed", "is_new_broker", "expertise_auto",
    "expertise_home", "expertise_bundle", "broker_quality_score", "lang_Bilingual", "lang_English", "lang_French",
]
INTERACTION_FEATURES = [
    "expertise_match", "language_match", "workload_ratio", "quality_x_value", "position_bias", "interaction_number",
    "responded", "response_time_bucket_ord", "log_response_time_hours", "ribo_x_expertise", "claims_x_skill",
    "tenure_x_quality",
]

# Columns of the training table that the features above are fitted on and computed from.
FEATURE_SOURCES = [
    "quote_value", "lead_difficulty", "sophistication", "patience_hours", "digital_engagement_score", "tenure_years",
    "lead_date", "month", "hour_of_day", "is_weekend", "insurance_type", "claims_severity", "multi_product_intent", "language",
    "skill_level", "conversion_rate", "csat_score", "reliability", "efficiency", "avg_response_time", "burnout_risk",
    "commission_rate", "cost_per_lead", "utilization", "ribo_licensed", "is_new_broker", "expertise_auto",
    "expertise_home", "expertise_bundle", "languages", "position_bias", "interaction_number", "responded",
    "response_time_hours", "conversion_delay_days", "profit", "expected_profit", "market_regime",
]


# Stateless features ---------------------------------------------------------------------


def missing_flags(df: DataFrame, cols: list[str] = MISSING_FLAG_COLS) -> DataFrame:
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("int") for c in cols if c in df.columns})


def impute_constants(df: DataFrame) -> DataFrame:
    fills = {
        "insurance_type": F.coalesce(F.col("insurance_type"), F.lit("UNKNOWN")),
        "language": F.coalesce(F.col("language"), F.lit("UNKNOWN")),
        "claims_severity": F.coalesce(F.col("claims_severity"), F.lit("none")),
        "multi_product_intent": F.coalesce(F.col("multi_product_intent").cast("int"), F.lit(0)),
        "responded": F.coalesce(F.col("responded").cast("int"), F.lit(0)),
    }
    return df.withColumns({k: v for k, v in fills.items() if k in df.columns})


def net_margin() -> Column:
    rev, cost = F.col("revenue"), F.col("cost")
    return F.coalesce(F.when(rev > 0, r4((rev - cost) / rev)), F.lit(0.0))


def expected_roi(rate: Column | None = None) -> Column:
    rate = rate if rate is not None else F.col("commission_rate")
    cost = F.col("cost")
    return F.coalesce(F.when(cost != 0, r4((F.col("quote_value") * rate - cost) / cost)), F.lit(0.0))


def response_time_bucket(c: str = "response_time_hours") -> tuple[Column, Column]:
    """(label, ordinal) of right-closed response-time bands; NULL gives (NULL, -1)."""
    x = F.col(c)
    label, ordinal = F.lit(RESPONSE_LABELS[-1]), F.lit(len(RESPONSE_EDGES))
    for i in reversed(range(len(RESPONSE_EDGES))):
        label = F.when(x <= RESPONSE_EDGES[i], F.lit(RESPONSE_LABELS[i])).otherwise(label)
        ordinal = F.when(x <= RESPONSE_EDGES[i], F.lit(i)).otherwise(ordinal)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(label), F.when(x.isNull(), F.lit(-1)).otherwise(ordinal).cast("int")


def log1p_floor(c: str) -> Column:
    """ln(1 + max(x, 0)); NULL stays NULL."""
    x = F.col(c)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x))


def workload_feature() -> Column:
    return r4(clip(F.col("utilization"), 0.0, 3.0))


def expertise_match() -> Column:
    """Model-side expertise fit: the matching flag for auto/home/bundle, 0.5 for any other type."""
    t = F.col("insurance_type")
    return (
        F.when(t == "auto", F.when(F.col("expertise_auto") == 1, 1.0).otherwise(0.0))
        .when(t == "home", F.when(F.col("expertise_home") == 1, 1.0).otherwise(0.0))
        .when(t == "bundle", F.when(F.col("expertise_bundle") == 1, 1.0).otherwise(0.0))
        .otherwise(0.5)
    )


def language_match(unknown: str | None = None) -> Column:
    """Model-side language fit, first rule wins: bilingual broker, unknown lead, equal, else 0.3."""
    lang = F.col("language")
    missing = lang.isNull() if unknown is None else (lang.isNull() | (lang == unknown))
    return (
        F.when(F.col("languages") == "Bilingual", 1.0).when(missing, 0.8).when(lang == F.col("languages"), 1.0).otherwise(0.3)
    )


def region_mismatch() -> Column:
    return F.coalesce((F.col("lead_region") != F.col("broker_region")), F.lit(True)).cast("int")


def claims_risk(c: str = "claims_severity") -> Column:
    m = F.create_map(*[x for k, v in CLAIMS_RISK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(0)).cast("int")


def calendar_columns(date_col: str = "lead_date") -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "lead_dayofweek": F.weekday(d),
        "lead_weekofyear": F.coalesce(F.weekofyear(d), F.lit(0)),
        "lead_quarter": F.quarter(d),
        "lead_year": F.year(d),
    }


def quality_score(norm_cols: list[str]) -> Column:
    """Mean of the non-null normalised columns, rounded; NULL when all are NULL."""
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in norm_cols), F.lit(0.0))
    count = sum((F.col(c).isNotNull().cast("int") for c in norm_cols), F.lit(0))
    return F.when(count > 0, r4(total / count))


def minmax_columns(bounds: dict[str, tuple[float | None, float | None]]) -> dict[str, Column]:
    out = {}
    for c, (lo, hi) in bounds.items():
        if lo is None or hi is None:
            out[f"{c}_norm"] = F.lit(None).cast("double")
        elif hi == lo:
            out[f"{c}_norm"] = F.when(F.col(c).isNotNull(), F.lit(0.5))
        else:
            out[f"{c}_norm"] = (F.col(c) - F.lit(lo)) / F.lit(hi - lo)
    return out


def minmax_bounds(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def quartile_tier(c: str, q1: float | None, q2: float | None, q3: float | None) -> Column:
    x = F.col(c)
    return (
        F.when(x.isNull(), F.lit(None)).when(x <= F.lit(q1), "low").when(x <= F.lit(q2), "mid_low")
        .when(x <= F.lit(q3), "mid_high").otherwise("high")
    )


def quantile_values(df: DataFrame, cols: list[str], qs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns in one distributed pass."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, v)")
    names = [f"q{i}" for i in range(len(qs))]
    rows = exact_quantiles(long, "v", qs, by=["column_name"], names=names).collect()
    found = {r["column_name"]: [r[n] for n in names] for r in rows}
    return {c: found.get(c, [None] * len(qs)) for c in cols}


def cap_columns(caps: dict[str, list[float | None]]) -> dict[str, Column]:
    return {c: clip(F.col(c), lo, hi) if lo is not None else F.col(c) for c, (lo, hi) in caps.items()}


def label_codes(vocab: list[str], c: str) -> Column:
    """Position of the value in the sorted vocabulary; -1 when unseen."""
    if not vocab:
        return F.lit(-1)
    m = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(-1)).cast("int")


def code_point_sorted(values) -> list[str]:
    """Sort text by Unicode code point (Python's order; Spark compares UTF-8 bytes, the same order)."""
    return sorted(v for v in values if v is not None)


# Fitted state ---------------------------------------------------------------------------


@dataclass
class FeatureState:
    """Statistics learned on the training split; small enough to ship as literals."""

    medians: dict[str, float | None] = field(default_factory=dict)
    minmax: dict[str, list[float | None]] = field(default_factory=dict)
    caps: dict[str, list[float | None]] = field(default_factory=dict)
    vocabularies: dict[str, list[str]] = field(default_factory=dict)
    languages: list[str] = field(default_factory=list)
    max_quote: float | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureState":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as one JSON text row (works on any Hadoop-compatible store)."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        return cls.from_json(spark.read.text(path).first()[0])


def _base_columns(df: DataFrame) -> DataFrame:
    """Flags before imputation, constants, calendar, logs and the stateless pair features."""
    out = missing_flags(df)
    out = impute_constants(out)
    bucket, ordinal = response_time_bucket()
    if "lead_date" in out.columns:
        out = out.withColumns(calendar_columns())
    out = out.withColumns({f"log_{c}": log1p_floor(c) for c in LOG_COLS if c in out.columns})
    derived = {
        "net_margin": (net_margin, ["revenue", "cost"]),
        "expected_roi": (expected_roi, ["quote_value", "commission_rate", "cost"]),
        "response_time_bucket": (lambda: bucket, ["response_time_hours"]),
        "response_time_bucket_ord": (lambda: ordinal, ["response_time_hours"]),
        "workload_ratio": (workload_feature, ["utilization"]),
        "expertise_match": (expertise_match, ["insurance_type"]),
        "language_match": (lambda: language_match(unknown="UNKNOWN"), ["language", "languages"]),
        "region_mismatch": (region_mismatch, ["lead_region", "broker_region"]),
        "claims_risk": (claims_risk, ["claims_severity"]),
    }
    return out.withColumns({k: f() for k, (f, needs) in derived.items() if all(c in out.columns for c in needs)})


def fit_features(train: DataFrame) -> FeatureState:
    """Learn medians, min/max, caps, vocabularies and the maximum quote from training rows.

    Two passes over the training rows: one ranked pass gives every quantile of
    every column, one aggregate gives min/max, vocabularies and the maximum quote.
    """
    base = _base_columns(train)
    qcols = MEDIAN_COLS + [c for c in CAP_COLS if c not in MEDIAN_COLS]
    qs = quantile_values(base, qcols, [0.01, 0.5, 0.99])
    row = base.agg(
        *[x for c in MINMAX_COLS for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))],
        *[F.collect_set(F.coalesce(F.col(c), F.lit("nan"))).alias(c) for c in LABEL_COLS],
        F.collect_set("languages").alias("_languages"),
        F.max("quote_value").alias("_max_quote"),
    ).first()
    return FeatureState(
        medians={c: qs[c][1] for c in MEDIAN_COLS},
        minmax={c: [row[f"lo_{c}"], row[f"hi_{c}"]] for c in MINMAX_COLS},
        caps={c: [qs[c][0], qs[c][2]] for c in CAP_COLS},
        vocabularies={c: code_point_sorted(row[c]) for c in LABEL_COLS},
        languages=code_point_sorted(row["_languages"]),
        max_quote=row["_max_quote"],
    )


def apply_features(df: DataFrame, state: FeatureState) -> DataFrame:
    """All model features of ``df`` under a fitted state; one projection, no shuffle."""
    out = _base_columns(df)
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in state.medians.items() if v is not None})
    out = out.withColumns(minmax_columns({c: tuple(v) for c, v in state.minmax.items()}))
    out = out.withColumn("broker_quality_score", quality_score([f"{c}_norm" for c in MINMAX_COLS]))
    mq = state.max_quote
    out = out.withColumn(
        "quality_x_value",
        r4(F.col("broker_quality_score") * F.col("quote_value") / F.lit(mq)) if mq else F.lit(None).cast("double"),
    )
    out = out.withColumns(
        {
            "ribo_x_expertise": F.col("ribo_licensed").cast("int") * F.col("expertise_match"),
            "claims_x_skill": F.col("claims_risk") * F.col("skill_level"),
            "tenure_x_quality": F.col("tenure_years") * F.col("broker_quality_score"),
        }
    )
    out = out.withColumns(cap_columns({c: v for c, v in state.caps.items() if c in out.columns}))
    lang_cols = {f"lang_{v}": F.col("languages").eqNullSafe(F.lit(v)).cast("int") for v in state.languages}
    for needed in ("Bilingual", "English", "French"):
        lang_cols.setdefault(f"lang_{needed}", F.lit(0))
    out = out.withColumns(lang_cols)
    codes = {f"{c}_enc": label_codes(state.vocabularies.get(c, []), c) for c in LABEL_COLS}
    if "market_regime" in out.columns:
        out = out.withColumn("market_regime", F.coalesce(F.col("market_regime"), F.lit("nan")))
    return out.withColumns({k: v for k, v in codes.items() if k[:-4] in out.columns})


def numeric_feature(c: str) -> Column:
    """Feature as float: booleans 0/1, unparsable or missing 0."""
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).cast("float")


def assemble_vectors(df: DataFrame, absent_as_zero: bool = True) -> DataFrame:
    """The three ordered float vectors; a feature the frame lacks is 0 when ``absent_as_zero``."""

    def vec(names: list[str]) -> Column:
        parts = []
        for n in names:
            if n in df.columns:
                parts.append(numeric_feature(n))
            elif absent_as_zero:
                parts.append(F.lit(0.0).cast("float"))
            else:
                raise ValueError(f"missing feature column {n}")
        return F.array(*parts)

    groups = {"lead_vec": CLIENT_FEATURES, "broker_vec": BROKER_FEATURES, "inter_vec": INTERACTION_FEATURES}
    # The ordered feature names travel with each vector as column metadata.
    return df.withColumns({name: vec(names).alias(name, metadata={"features": names}) for name, names in groups.items()})


def one_sided_vectors(rows: DataFrame, state: FeatureState) -> DataFrame:
    """Vectors of leads or of brokers on their own: attributes of the other side are NULL."""
    others = {f.name: F.lit(None).cast(f.dataType) for f in [*LEADS.fields, *BROKERS.fields] if f.name not in rows.columns}
    return assemble_vectors(apply_features(rows.withColumns(others), state))


def feature_gaps(featured: DataFrame, absent: set[str]) -> DataFrame:
    """Per model feature: whether its column is ``absent`` from the input, and how many rows enter the model with 0 for want of a value."""
    names = [(v, f) for v, fs in (("lead", CLIENT_FEATURES), ("broker", BROKER_FEATURES), ("interaction", INTERACTION_FEATURES)) for f in fs]
    lacking = {f for _, f in names if f in absent or f not in featured.columns}
    counts = featured.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.nanvl(F.col(f).cast("double"), F.lit(None)).isNull()).alias(f) for _, f in names if f not in lacking],
    )
    rows = [
        F.struct(F.lit(v).alias("vector"), F.lit(f).alias("feature"), F.lit(f in lacking).alias("absent"),
                 F.col("_all" if f in lacking else f).alias("zero_filled"))
        for v, f in names
    ]
    return counts.select(F.inline(F.array(*rows)))


def region_indicators(training: DataFrame) -> DataFrame:
    """Each row's region as a 0/1 vector over all regions in code-point order; a missing region is all zeros."""
    regions = code_point_sorted(training.agg(F.collect_set("lead_region")).first()[0])
    places = [F.coalesce((F.col("lead_region") == r).cast("int"), F.lit(0)) for r in regions]
    vector = F.array(*places).cast("array<int>")
    return training.select("lead_id", "broker_id", "interaction_number", "lead_region", vector.alias("region_vector"))


# Query-shaped feature reports -----------------------------------------------------------


def response_time_buckets(assignments: DataFrame) -> DataFrame:
    bucket, ordinal = response_time_bucket()
    return assignments.select(
        "lead_id", "broker_id", "interaction_number", bucket.alias("response_time_bucket"),
        ordinal.alias("response_time_bucket_ord"), log1p_floor("response_time_hours").alias("log_response_time_hours"),
    )


def assignment_margins(training: DataFrame) -> DataFrame:
    return training.select("lead_id", "broker_id", "interaction_number", net_margin().alias("net_margin"), expected_roi().alias("expected_roi"))


def pair_match_features(training: DataFrame) -> DataFrame:
    em = expertise_match()
    cr = claims_risk()
    return training.select(
        "lead_id", "broker_id", "interaction_number",
        em.alias("expertise_match"),
        language_match().alias("language_match"),
        region_mismatch().alias("region_mismatch"),
        workload_feature().alias("workload_ratio"),
        cr.alias("claims_risk"),
        (F.col("ribo_licensed").cast("int") * em).alias("ribo_x_expertise"),
        (cr * F.col("skill_level")).alias("claims_x_skill"),
    )


def calendar_features(leads: DataFrame) -> DataFrame:
    ids = leads.select("lead_id", "lead_date").dropDuplicates(["lead_id"])
    cols = calendar_columns()
    return ids.select("lead_id", *[v.cast("int").alias(k) for k, v in cols.items()])


def broker_quality_scores(brokers: DataFrame) -> DataFrame:
    bounds = minmax_bounds(brokers, MINMAX_COLS)
    out = brokers.withColumns(minmax_columns(bounds))
    norms = [f"{c}_norm" for c in MINMAX_COLS]
    return out.select("broker_id", *norms, quality_score(norms).alias("quality_score"))


def quote_quartile_tiers(leads: DataFrame) -> DataFrame:
    q1, q2, q3 = quantile_values(leads, ["quote_value"], [0.25, 0.5, 0.75])["quote_value"]
    return leads.select("lead_id", "quote_value", quartile_tier("quote_value", q1, q2, q3).alias("tier"))


def winsorized_log_features(training: DataFrame) -> DataFrame:
    logs = training.withColumns({f"log_{c}": log1p_floor(c) for c in LOG_COLS})
    cols = [f"log_{c}" for c in LOG_COLS] + ["profit"]
    caps = quantile_values(logs, cols, [0.01, 0.99])
    return logs.withColumns(cap_columns(caps)).select("lead_id", "broker_id", "interaction_number", *cols)


def category_codes(training: DataFrame) -> DataFrame:
    filled = training.withColumns(
        {
            "insurance_type": F.coalesce(F.col("insurance_type"), F.lit("UNKNOWN")),
            "claims_severity": F.coalesce(F.col("claims_severity"), F.lit("none")),
            "market_regime": F.coalesce(F.col("market_regime"), F.lit("nan")),
        }
    )
    vocab_row = filled.agg(*[F.collect_set(c).alias(c) for c in LABEL_COLS]).first()
    codes = {f"{c}_enc": label_codes(code_point_sorted(vocab_row[c]), c) for c in LABEL_COLS}
    return filled.select("lead_id", "broker_id", "interaction_number", *[v.alias(k) for k, v in codes.items()])


def standardized_lead_features(leads: DataFrame) -> DataFrame:
    """Median-filled, population-standardised numeric lead attributes (constant column gives 0)."""
    cols = ["tenure_years", "digital_engagement_score", "quote_value", "lead_difficulty", "sophistication", "patience_hours"]
    meds = quantile_values(leads, cols, [0.5])
    filled = leads.withColumns({c: F.coalesce(F.col(c), F.lit(meds[c][0])) for c in cols if meds[c][0] is not None})
    stats = filled.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()

    def z(c: str) -> Column:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c) - F.lit(m)) / F.lit(s)

    return filled.select("lead_id", *[z(c).alias(f"{c}_z") for c in cols])
