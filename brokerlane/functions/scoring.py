"""Rule-based scores of a lead and broker pair, as column expressions.

Expected column names: lead side ``insurance_type``, ``language``,
``quote_value``, ``tenure_years``, ``lead_difficulty``, ``claims_severity``,
``multi_product_intent``; broker side the ``brokers`` columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brokerlane.functions.expr import clip, safe_div, sigmoid

# Defaults used when a broker attribute is missing.
DEFAULT_CASELOAD = 0
DEFAULT_CAPACITY = 40
DEFAULT_CONVERSION_RATE = 0.1
DEFAULT_CSAT = 3.0
DEFAULT_RESPONSE_HOURS = 8.0

# Expected annual premium by insurance type; any other or missing type uses the auto figure.
BASE_PREMIUM = {"auto": 1400.0, "home": 800.0, "bundle": 2000.0}
TENURE_DISCOUNT = 0.95

# Seasonality of conversion by lead month (1..12); any other month is 1.0.
SEASON_FACTOR = {1: 0.9, 2: 0.95, 3: 1.0, 4: 1.05, 5: 1.1, 6: 1.1, 7: 1.05, 8: 1.0, 9: 1.05, 10: 1.0, 11: 0.95, 12: 0.85}
# Conversion effect of the market regime; any other regime is 1.0.
REGIME_FACTOR = {"normal": 1.0, "hard": 0.7, "soft": 1.2}


def expertise_term(type_col: str = "insurance_type") -> Column:
    """Expertise fit used by the match score: bundle leads accept an auto+home broker at 0.9."""
    t = F.col(type_col)
    auto, home, bundle = (F.col(c) == 1 for c in ("expertise_auto", "expertise_home", "expertise_bundle"))
    return (
        F.when(t == "auto", F.when(auto, 1.0).otherwise(0.0))
        .when(t == "home", F.when(home, 1.0).otherwise(0.0))
        .when(t == "bundle", F.when(bundle, 1.0).when(auto & home, 0.9).otherwise(0.6))
        .otherwise(0.0)
    )


def language_term(lang_col: str = "language") -> Column:
    """Language fit used by the match score: a missing lead language is 0.8 even for bilingual brokers."""
    lang, langs = F.col(lang_col), F.col("languages")
    return F.when(lang.isNull(), 0.8).when((langs == "Bilingual") | (langs == lang), 1.0).otherwise(0.3)


def workload_ratio() -> Column:
    caseload = F.coalesce(F.col("current_caseload"), F.lit(DEFAULT_CASELOAD))
    capacity = F.coalesce(F.col("capacity"), F.lit(DEFAULT_CAPACITY))
    return safe_div(caseload, capacity)


def workload_term() -> Column:
    return F.coalesce(clip(F.lit(1.0) - workload_ratio(), 0.2, 1.0), F.lit(0.2))


def quality_term() -> Column:
    conv = F.coalesce(F.col("conversion_rate"), F.lit(DEFAULT_CONVERSION_RATE))
    csat = F.coalesce(F.col("csat_score"), F.lit(DEFAULT_CSAT))
    return clip(F.lit(0.6) * conv + F.lit(0.4) * csat / F.lit(5.0), 0.0, 1.0)


def response_term() -> Column:
    hours = F.coalesce(F.col("avg_response_time"), F.lit(DEFAULT_RESPONSE_HOURS))
    return clip(F.lit(1.0) - hours / F.lit(24.0), 0.5, 1.0)


MATCH_TERMS = ("expertise_term", "language_term", "workload_term", "quality_term", "response_term")


def with_match_score(df, type_col: str = "insurance_type", lang_col: str = "language", keep_terms: bool = False):
    """Add ``match_score``: mean of the five terms, x1.1 for a licensed broker, clipped to [0.1, 1]."""
    terms = {
        "expertise_term": expertise_term(type_col),
        "language_term": language_term(lang_col),
        "workload_term": workload_term(),
        "quality_term": quality_term(),
        "response_term": response_term(),
    }
    out = df.withColumns(terms)
    mean = sum((F.col(n) for n in MATCH_TERMS), F.lit(0.0)) / F.lit(5.0)
    boosted = F.when(F.col("ribo_licensed"), mean * F.lit(1.1)).otherwise(mean)
    out = out.withColumn("match_score", clip(boosted, 0.1, 1.0))
    return out if keep_terms else out.drop(*MATCH_TERMS)


def base_premium(type_col: str = "insurance_type", tenure_col: str = "tenure_years") -> Column:
    t = F.col(type_col)
    base = (
        F.when(t == "home", BASE_PREMIUM["home"]).when(t == "bundle", BASE_PREMIUM["bundle"]).otherwise(BASE_PREMIUM["auto"])
    )
    return F.when(F.col(tenure_col) > 0, base * F.lit(TENURE_DISCOUNT)).otherwise(base)


def price_sensitivity(type_col: str = "insurance_type", quote_col: str = "quote_value", tenure_col: str = "tenure_years") -> Column:
    """sigma(-2 (quote/base - 1)) clipped to [0.3, 1.2]; NULL quote gives NULL."""
    ratio = F.col(quote_col) / base_premium(type_col, tenure_col)
    return clip(F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(2.0) * (ratio - F.lit(1.0)))), 0.3, 1.2)


def adjusted_score(workload: Column | None = None, type_col: str = "insurance_type") -> Column:
    """Score before the logistic link: match x load x difficulty x price x claims x product fit.

    ``workload`` overrides caseload/capacity (valuing untried pairs uses 0.5).
    """
    w = workload if workload is not None else workload_ratio()
    a = F.col("match_score") * (F.lit(1.0) - F.lit(0.3) * w) * F.coalesce(F.col("lead_difficulty"), F.lit(1.0))
    a = F.when(F.col(type_col).isNotNull(), a * price_sensitivity(type_col)).otherwise(a)
    claims = F.col("claims_severity")
    a = a * F.when(claims == "major", 0.85).when(claims == "minor", 0.95).otherwise(1.0)
    bundle = F.col("expertise_bundle") == 1
    auto_home = (F.col("expertise_auto") == 1) & (F.col("expertise_home") == 1)
    product = F.when(bundle, 1.15).when(auto_home, 1.05).otherwise(1.0)
    return F.when(F.col("multi_product_intent"), a * product).otherwise(a)


def conversion_probability(adjusted: Column) -> Column:
    """clip(0.5 * sigma(5 (a - 0.5)), 0.02, 0.35)."""
    return clip(F.lit(0.5) * sigmoid(F.lit(5.0) * (adjusted - F.lit(0.5))), 0.02, 0.35)


def lookup(mapping: dict, key: Column, default: float) -> Column:
    """Map lookup with a default for missing or unknown keys."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))
