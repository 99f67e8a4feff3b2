"""Splits, class weights, resampling and negative sampling.

Every random choice is a hash of (seed, purpose, key), so results repeat under a
seed on any partitioning. Per-class cuts and draws use the range-bucketed global
numbering from ``functions.ordering``: splitting by a binary label alone would
leave two tasks doing all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.functions.expr import unit_hash
from brokerlane.functions.joins import small_side
from brokerlane.functions.ordering import fixed_width_int, global_positions, sortable_text, timestamp_text

ROW_KEY = ["lead_id", "broker_id", "interaction_number", "assignment_date"]


#: Equal slices of the unit interval that a stratified split counts rows in.
SLICES = 10_000


def stratified_split(df: DataFrame, label: str = "converted", seed: int = 42, train: float = 0.70) -> DataFrame:
    """70/15/15 within each label class: floor(0.7 n) train, then half of the rest (floored) validation.

    Rows are placed in order of a hash. Counting them by slices of its range places all
    but the slices that a boundary cuts, so only the rows of those are ever sorted.
    """
    keys = [F.col(c) for c in ROW_KEY if c in df.columns]
    keyed = df.withColumn("_u", unit_hash(seed, "split", *[c.cast("string") for c in keys]))
    keyed = keyed.withColumn("_slice", F.floor(F.col("_u") * SLICES).cast("int"))
    n_train = F.floor(F.col("_n") * F.lit(train))
    n_val = F.floor((F.col("_n") - n_train) / 2)

    def split_at(position: Column) -> Column:
        return F.when(position <= n_train, "train").when(position <= n_train + n_val, "validation").otherwise("test")

    counts = keyed.groupBy(label, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    in_class = Window.partitionBy(label)
    last = F.sum("_rows").over(in_class.orderBy("_slice"))
    slices = counts.withColumns({"_n": F.sum("_rows").over(in_class), "_before": last - F.col("_rows")})
    slices = slices.withColumns({"split": split_at(F.col("_before") + 1), "_last": split_at(F.col("_before") + F.col("_rows"))})
    placed = keyed.join(small_side(slices.drop("_rows")), [label, "_slice"])
    whole = placed.filter(F.col("split") == F.col("_last"))
    cut = placed.filter(F.col("split") != F.col("_last"))
    rank = F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_u", *keys))
    cut = cut.withColumn("_rank", rank).withColumn("split", split_at(F.col("_before") + F.col("_rank"))).drop("_rank")
    return whole.unionByName(cut).select(*df.columns, "split")


def period_key() -> F.Column:
    """lead_year * 10 + lead_quarter of the lead date; 0 when the date is missing."""
    return F.coalesce(F.year("lead_date") * 10 + F.quarter("lead_date"), F.lit(0))


def temporal_split(df: DataFrame, train: float = 0.70, validation: float = 0.85) -> DataFrame:
    """Oldest 70% train, next 15% validation, newest 15% test, by lead quarter then row key."""
    keyed = df.withColumn("_period", period_key())
    order = [F.col("_period"), F.col("lead_id"), F.col("broker_id"), F.col("interaction_number"), F.col("assignment_date")]
    key = sortable_text(
        fixed_width_int(F.col("_period"), 8),
        F.coalesce(F.col("lead_id"), F.lit("")),
        F.coalesce(F.col("broker_id"), F.lit("")),
        fixed_width_int(F.coalesce(F.col("interaction_number"), F.lit(-10)), 8, offset=100),
        timestamp_text(F.col("assignment_date"), null_last=False),
    )
    ranked = global_positions(keyed, order, key, position_col="_pos", total_col="_n")
    split = (
        F.when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(train)), "train")
        .when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(validation)), "validation")
        .otherwise("test")
    )
    return ranked.withColumn("split", split).drop("_period", "_pos", "_n")


def class_weights(df: DataFrame, label: str = "converted") -> DataFrame:
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()  # one row per class
    ratio = F.try_divide(
        F.max(F.when(F.col(label) == 0, F.col("count"))).over(w).cast("double"),
        F.max(F.when(F.col(label) == 1, F.col("count"))).over(w).cast("double"),
    )
    return counts.select(label, "count", (F.lit(1.0) / F.col("count")).alias("weight"), ratio.alias("ratio"))


def balanced_resample(df: DataFrame, label: str = "converted", seed: int = 42) -> DataFrame:
    """n draws with replacement, each row weighted 1/count(its class): classes equally likely.

    Draw d picks a class from a hash, then a uniform position inside that class,
    and is equi-joined to the row numbered at that position - no row list ever
    reaches the driver.
    """
    rows = df.filter(F.col(label).isNotNull())
    keyed = rows.withColumn("_u", unit_hash(seed, "resample-order", *[F.col(c).cast("string") for c in ROW_KEY if c in rows.columns]))
    ranked = global_positions(keyed, [F.col("_u")], F.col("_u"), partition_cols=[label], position_col="_pos", total_col="_n")
    classes = ranked.groupBy(label).agg(F.first("_n").alias("_n"))
    class_rows = classes.collect()  # one row per label value
    n = sum(r["_n"] for r in class_rows)
    if n == 0:
        return ranked.limit(0).select(F.lit(0).cast("long").alias("draw"), *df.columns)
    labels = sorted((r[label], r["_n"]) for r in class_rows)
    spark = df.sparkSession
    draws = spark.range(n).withColumnRenamed("id", "draw")
    pick = F.floor(unit_hash(seed, "resample-class", F.col("draw")) * len(labels)).cast("int")
    label_expr, size_expr = F.lit(labels[-1][0]), F.lit(labels[-1][1])
    for i in reversed(range(len(labels))):
        label_expr = F.when(pick == i, F.lit(labels[i][0])).otherwise(label_expr)
        size_expr = F.when(pick == i, F.lit(labels[i][1])).otherwise(size_expr)
    draws = draws.withColumn(label, label_expr).withColumn(
        "_pos", (F.floor(unit_hash(seed, "resample-row", F.col("draw")) * size_expr) + 1).cast("long")
    )
    out = draws.join(ranked.drop("_n", "_u"), [label, "_pos"])
    return out.drop("_pos")


def balanced_head(df: DataFrame, label: str = "converted", n: int = 50, seed: int = 42) -> DataFrame:
    """The first ``n`` rows of each class by (lead_id, broker_id, interaction_number), shuffled.

    The literal row-number limit lets Spark keep only ``n`` rows per class in
    each task before the shuffle.
    """
    w = Window.partitionBy(label).orderBy("lead_id", "broker_id", "interaction_number")
    head = df.filter(F.col(label).isNotNull()).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    shuffled = head.orderBy(unit_hash(seed, "probe", F.col(label), F.col("_rn")))
    return shuffled.drop("_rn")


# Sampling untried brokers ----------------------------------------------------------------


def region_broker_index(brokers: DataFrame) -> DataFrame:
    """Active brokers numbered 0..N-1 inside their region, with the region size N."""
    active = brokers.filter(F.col("active") & F.col("region").isNotNull()).select("region", "broker_id").distinct()
    ranked = global_positions(active, [F.col("broker_id")], F.col("broker_id"), partition_cols=["region"],
                              position_col="_pos", total_col="region_size")
    return ranked.select("region", (F.col("_pos") - 1).alias("idx"), "broker_id", "region_size")


def distinct_ranks(n: Column, k: Column, draw) -> Column:
    """``k`` distinct ranks below ``n``, uniform over all such sets (Floyd's sampling); ``draw(j)`` is uniform in [0, 1)."""

    def add(chosen: Column, j: Column) -> Column:
        top = n - k + j
        rank = F.floor(draw(j) * (top + 1)).cast("long")
        return F.concat(chosen, F.array(F.when(F.array_contains(chosen, rank), top).otherwise(rank)))

    none = F.array().cast("array<bigint>")
    return F.when(k > 0, F.aggregate(F.sequence(F.lit(0).cast("long"), k - 1), none, add)).otherwise(none)


def skip_positions(rank: Column, taken: Column) -> Column:
    """Position of the ``rank``-th free place when the ascending positions ``taken`` are occupied."""
    return F.aggregate(taken, rank, lambda at, p: F.when(p <= at, at + 1).otherwise(at))


def sample_untried(lead_regions: DataFrame, brokers: DataFrame, tried: DataFrame, k: int = 3, seed: int = 42,
                   purpose: str = "untried") -> DataFrame:
    """For each (lead_id, region), min(k, untried) active brokers of the region, uniformly without replacement.

    Brokers are numbered inside their region. A lead draws distinct ranks among
    the brokers it has not tried and shifts each past the positions it has, so no
    lead is ever expanded against its region's brokers.
    """
    index = region_broker_index(brokers).checkpoint()
    sizes = small_side(index.groupBy("region").agg(F.count(F.lit(1)).alias("_size")))
    taken = (
        tried.join(small_side(index.select("broker_id", "region", "idx"), derived=False), "broker_id")
        .groupBy("lead_id", "region").agg(F.array_sort(F.collect_set("idx")).alias("_taken"))
    )
    leads = (
        lead_regions.join(sizes, "region")
        .join(taken, ["lead_id", "region"], "left")
        .withColumn("_taken", F.coalesce(F.col("_taken"), F.array().cast("array<bigint>")))
        .withColumn("_free", F.col("_size") - F.size("_taken"))
    )
    ranks = distinct_ranks(F.col("_free"), F.least(F.lit(k).cast("long"), F.col("_free")),
                           lambda j: unit_hash(seed, purpose, F.col("lead_id"), j))
    drawn = leads.select("lead_id", "region", "_taken", F.explode(ranks).alias("_rank"))
    places = drawn.select("lead_id", "region", skip_positions(F.col("_rank"), F.col("_taken")).alias("idx"))
    return places.join(index.select("region", "idx", "broker_id"), ["region", "idx"]).select("lead_id", "broker_id")


def negative_sample(leads: DataFrame, brokers: DataFrame, assignments: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Up to ``k`` untried same-region brokers per lead, logged as unassigned rows with zero outcome."""
    lead_regions = leads.select("lead_id", "region").dropDuplicates(["lead_id"]).filter(F.col("region").isNotNull())
    tried = assignments.filter(F.col("lead_id").isNotNull() & F.col("broker_id").isNotNull()).select("lead_id", "broker_id")
    pairs = sample_untried(lead_regions, brokers, tried, k, seed, "negative")
    return pairs.select(
        "lead_id", "broker_id",
        F.lit(0).alias("is_assigned"), F.lit(-1).alias("interaction_number"), F.lit(0).alias("converted"),
        F.lit(0.0).alias("cost"), F.lit(0.0).alias("propensity_score"), F.lit("{}").alias("action_probabilities"),
    )


def untried_by_lineage(assignments: DataFrame) -> DataFrame:
    """Pairs tried by a lead under its own id or as the parent of a returning lead."""
    own = assignments.select("lead_id", "broker_id")
    parent = assignments.select(F.col("original_lead_id").alias("lead_id"), "broker_id")
    return own.unionByName(parent).filter(F.col("lead_id").isNotNull() & F.col("broker_id").isNotNull())
