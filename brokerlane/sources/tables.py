"""Declared schemas for the marketplace tables, and their readers and writers.

Every read uses a declared ``StructType`` so that no job depends on schema
inference, and Parquet scans receive the pruned column list and pushed filters.
Missing values are SQL NULL; a floating NaN is read as NULL as well, since the
tables use it to mean "missing".
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS_NTZ, TS = T.TimestampNTZType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BROKERS = _schema(
    ("broker_id", S), ("region", S), ("expertise_auto", I), ("expertise_home", I),
    ("expertise_commercial", I), ("expertise_bundle", I), ("languages", S), ("ribo_licensed", B),
    ("ribo_license_years", I), ("conversion_rate", D), ("csat_score", D), ("current_caseload", I),
    ("capacity", I), ("avg_response_time", D), ("skill_level", D), ("learning_rate", D),
    ("burnout_risk", D), ("reliability", D), ("commission_rate", D), ("cost_per_lead", D),
    ("efficiency", D), ("years_experience", I), ("is_new_broker", B), ("active", B),
)

LEADS = _schema(
    ("lead_id", S), ("lead_date", TS_NTZ), ("region", S), ("postal_code_prefix", S),
    ("insurance_type", S), ("language", S), ("tenure_years", D), ("digital_engagement_score", D),
    ("quote_value", D), ("lead_difficulty", D), ("sophistication", D), ("patience_hours", D),
    ("claims_severity", S), ("multi_product_intent", B), ("hour_of_day", I), ("is_weekend", B),
    ("month", I),
)

ASSIGNMENTS = _schema(
    ("lead_id", S), ("original_lead_id", S), ("broker_id", S), ("assignment_date", TS_NTZ),
    ("converted", I), ("censored", I), ("conversion_delay_days", D), ("conversion_value", D),
    ("revenue", D), ("cost", D), ("profit", D), ("expected_profit", D), ("is_assigned", I),
    ("interaction_number", I), ("responded", I), ("response_time_hours", D),
    ("propensity_score", D), ("exploration_rate_at_time", D), ("action_probabilities", S),
    ("position_bias", D), ("market_regime", S),
)

COUNTERFACTUAL = _schema(
    ("lead_id", S), ("original_lead_id", S), ("broker_id", S), ("potential_outcome", I),
    ("potential_conversion_probability", D), ("potential_revenue", D), ("potential_profit", D),
    ("match_quality", D),
)

REGION_ADJACENCY = _schema(("region", S), ("nearby_region", S))

REQUESTS = _schema(
    ("request_id", L), ("received_at", TS), ("lead_id", S), ("broker_id", S),
    ("insurance_type", S), ("language", S), ("claims_risk", S), ("model_version", S),
    ("quote_value", D), ("lead_difficulty", D), ("sophistication", D), ("patience_hours", D),
    ("digital_engagement_score", D), ("tenure_years", D), ("month", I), ("hour_of_day", I),
    ("lead_dayofweek", I), ("lead_quarter", I), ("is_weekend", B), ("multi_product_intent", B),
)

EXPOSURES = _schema(
    ("event_id", L), ("lead_id", S), ("broker_id", S), ("model_version", S),
    ("predicted_probability", D), ("assigned_at", TS),
)

CONVERSIONS = _schema(
    ("event_id", L), ("lead_id", S), ("broker_id", S), ("converted", B), ("converted_at", TS),
)

LATENCY = _schema(
    ("event_id", L), ("logged_at", TS), ("stage", S), ("latency_ms", D), ("model_version", S),
    ("lead_id", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "brokers": BROKERS,
    "leads": LEADS,
    "assignments": ASSIGNMENTS,
    "counterfactual": COUNTERFACTUAL,
    "region_adjacency": REGION_ADJACENCY,
    "requests": REQUESTS,
    "exposures": EXPOSURES,
    "conversions": CONVERSIONS,
    "latency": LATENCY,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return posixpath.join(root, f"{name}.{fmt}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every double column, keeping column order."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(D)) for c in doubles})


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", nan_as_null: bool = True) -> DataFrame:
    """Read one named table from ``root`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (header row, empty field = missing,
    booleans written ``True``/``False``).
    """
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    elif fmt == "csv":
        df = spark.read.schema(schema).option("header", True).option("nullValue", "").csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return nan_to_null(df) if nan_as_null else df


def read_tables(spark: SparkSession, root: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n, fmt) for n in names}


def write_tables(tables: dict[str, DataFrame], root: str, fmt: str = "parquet", skip_empty: bool = False) -> dict[str, str]:
    """Overwrite each table under ``root``; returns the written paths.

    Rerunning with the same inputs overwrites with identical rows.
    """
    written = {}
    for name, df in tables.items():
        if skip_empty and df.isEmpty():
            continue
        path = table_path(root, name, fmt)
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
        else:
            writer.parquet(path)
        written[name] = path
    return written


class TableSet:
    """Lazy access to the tables of one folder: ``TableSet(spark, root).leads``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]
