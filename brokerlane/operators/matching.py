"""Matching leads to brokers: eligibility, match scores, top-k, softmax and propensities.

The match score of a pair depends on the lead only through its insurance type
and language, and eligibility depends on the lead only through its region. So
brokers are scored and ranked once per *profile* (eligibility set, type,
language) - a table whose size grows with the broker table, not with leads x
brokers - and each lead is then joined to the first ranks of its profile. No
operator expands every lead against every broker of its region, which keeps the
hot region (a third of all leads and brokers) from becoming one giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerlane.functions import scoring
from brokerlane.functions.expr import clip, r4, round_even, unit_hash
from brokerlane.functions.joins import small_side
from brokerlane.functions.ordering import global_positions, sortable_text, timestamp_text

MIN_LOCAL_BROKERS = 5
PROFILE = ["elig_fallback", "elig_region", "insurance_type", "language"]

BROKER_SCORE_COLS = [
    "broker_id", "expertise_auto", "expertise_home", "expertise_bundle", "languages", "current_caseload",
    "capacity", "conversion_rate", "csat_score", "avg_response_time", "ribo_licensed",
]


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id; rows sharing a lead_id are copies, so any one will do."""
    return leads.dropDuplicates(["lead_id"])


def region_eligibility(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eligibility per lead region.

    Returns ``(regions, eligible)``:

    * ``regions``: one row per distinct lead region (NULL included) with
      ``local_count``, ``fallback``, ``eligible_count`` and the eligibility key
      (``elig_fallback``, ``elig_region``).
    * ``eligible``: (``elig_fallback``, ``elig_region``, ``broker_id``). All
      fallback regions share one key, the list of all active brokers, so it is
      stored once rather than once per region.
    """
    active = brokers.filter(F.col("active")).select("broker_id", "region", "current_caseload", "capacity")
    lead_regions = leads.select(F.col("region").alias("lead_region")).distinct()
    local_counts = active.groupBy(F.col("region").alias("lead_region")).agg(F.count(F.lit(1)).alias("local_count"))
    regions = lead_regions.join(local_counts, "lead_region", "left").withColumn(
        "local_count", F.coalesce(F.col("local_count"), F.lit(0)).cast("long")
    )
    locals_ = regions.join(active.withColumnRenamed("region", "lead_region"), "lead_region").select(
        "lead_region", "broker_id", "current_caseload", "capacity"
    )
    opened = (
        regions.filter(F.col("local_count") < MIN_LOCAL_BROKERS)
        .join(adjacency.withColumnRenamed("region", "lead_region"), "lead_region")
        .select("lead_region", F.col("nearby_region").alias("region"))
        .join(active, "region")
        .select("lead_region", "broker_id", "current_caseload", "capacity")
    )
    within_capacity = F.coalesce(F.col("current_caseload"), F.lit(scoring.DEFAULT_CASELOAD)) <= F.coalesce(
        F.col("capacity"), F.lit(scoring.DEFAULT_CAPACITY)
    )
    kept = locals_.unionByName(opened).filter(within_capacity).select("lead_region", "broker_id").distinct()
    kept_regions = kept.groupBy("lead_region").agg(F.lit(True).alias("has_kept"))
    eligible = kept.select(F.lit(False).alias("elig_fallback"), F.col("lead_region").alias("elig_region"), "broker_id").unionByName(
        active.select(F.lit(True).alias("elig_fallback"), F.lit(None).cast("string").alias("elig_region"), "broker_id")
    )
    sizes = eligible.groupBy("elig_fallback", "elig_region").agg(F.count(F.lit(1)).cast("long").alias("eligible_count"))
    regions = (
        regions.join(kept_regions, "lead_region", "left")
        .withColumn("fallback", F.col("has_kept").isNull())
        .withColumn("elig_fallback", F.col("fallback"))
        .withColumn("elig_region", F.when(F.col("fallback"), F.lit(None).cast("string")).otherwise(F.col("lead_region")))
        .drop("has_kept")
    )
    regions = null_safe_join(regions, sizes, ["elig_fallback", "elig_region"], "left").withColumn(
        "eligible_count", F.coalesce(F.col("eligible_count"), F.lit(0)).cast("long")
    )
    return regions, eligible


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def eligible_brokers(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Per distinct lead: local_count, eligible_count and whether it fell back to all active brokers."""
    regions, _ = region_eligibility(leads, brokers, adjacency)
    lead_regions = leads.select("lead_id", F.col("region").alias("lead_region")).dropDuplicates(["lead_id"])
    out = null_safe_join(lead_regions, small_side(regions), ["lead_region"])
    return out.select("lead_id", "local_count", "eligible_count", "fallback")


def ranked_profiles(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """The ``depth`` best eligible brokers of every (eligibility set, type, language) profile.

    Returns ``(lead_profiles, ranked)``: lead_id with its profile key and lead
    attributes, and the ranked broker list per profile with ``rank`` and
    ``match_score``. The ranking uses the score rounded half-even to 4 places,
    descending, then broker_id; the row-number filter is a literal, so Spark
    keeps only ``depth`` rows per profile in each task before the shuffle.
    """
    regions, eligible = region_eligibility(leads, brokers, adjacency)
    lead_rows = distinct_leads(leads).withColumnRenamed("region", "lead_region")
    keys = small_side(regions.select("lead_region", "elig_fallback", "elig_region"))
    lead_profiles = null_safe_join(lead_rows, keys, ["lead_region"])
    profiles = lead_profiles.select(*PROFILE).distinct()
    pairs = null_safe_join(profiles, eligible, ["elig_fallback", "elig_region"]).join(
        brokers.select(*BROKER_SCORE_COLS), "broker_id"
    )
    scored = scoring.with_match_score(pairs)
    w = Window.partitionBy(*PROFILE).orderBy(r4("match_score").desc(), F.col("broker_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= depth)
    return lead_profiles, small_side(ranked.select(*PROFILE, "rank", "broker_id", "match_score"))


def recommend_brokers(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best eligible brokers of every lead, with conversion probability and expected profit."""
    lead_profiles, ranked = ranked_profiles(leads, brokers, adjacency, k)
    pairs = null_safe_join(lead_profiles, ranked, PROFILE)
    broker_cols = [c for c in brokers.columns if c not in ("region", "broker_id")]
    pairs = pairs.join(small_side(brokers.select("broker_id", *broker_cols), derived=False), "broker_id")
    p = scoring.conversion_probability(scoring.adjusted_score())
    pairs = pairs.withColumn("conversion_probability", p)
    expected = F.col("quote_value") * F.col("commission_rate") * F.col("conversion_probability") - F.col("cost_per_lead")
    return pairs.select(
        "lead_id",
        F.col("rank").cast("int").alias("rank"),
        "broker_id",
        "match_score",
        "conversion_probability",
        round_even(expected, 2).alias("expected_profit"),
    )


def tried_pairs(assignments: DataFrame) -> DataFrame:
    return assignments.filter(F.col("lead_id").isNotNull() & F.col("broker_id").isNotNull()).select(
        "lead_id", "broker_id"
    ).distinct()


def top_brokers(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame, assignments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best eligible brokers per lead that the lead has not tried yet.

    A lead that tried ``t`` brokers needs at most the first ``k + t`` ranks of its
    profile, so each lead is expanded to exactly that many ranks (an equi-join on
    profile and rank), its tried brokers are removed, and the first ``k`` remain.
    """
    tried = tried_pairs(assignments)
    tried_counts = tried.groupBy("lead_id").agg(F.count(F.lit(1)).alias("tried"))
    max_tried = tried_counts.agg(F.max("tried")).first()[0] or 0
    depth = k + int(max_tried)
    lead_profiles, ranked = ranked_profiles(leads, brokers, adjacency, depth)
    need = (
        lead_profiles.select("lead_id", *PROFILE)
        .join(tried_counts, "lead_id", "left")
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("tried"), F.lit(0)).cast("int"))))
        .drop("tried")
    )
    cand = null_safe_join(need, ranked, [*PROFILE, "rank"]).join(tried, ["lead_id", "broker_id"], "left_anti")
    w = Window.partitionBy("lead_id").orderBy("rank")
    out = cand.withColumn("new_rank", F.row_number().over(w)).filter(F.col("new_rank") <= k)
    return out.select("lead_id", F.col("new_rank").cast("int").alias("rank"), "broker_id", "match_score")


def action_probabilities(top: DataFrame) -> DataFrame:
    """Per-lead softmax of the candidates' match scores, also as a JSON map broker -> probability (6 places)."""
    w = Window.partitionBy("lead_id")
    shifted = F.exp(F.col("match_score") - F.max("match_score").over(w))
    probs = top.withColumn("_e", shifted).withColumn("probability", F.col("_e") / F.sum("_e").over(w))
    entries = F.array_sort(F.collect_list(F.struct("broker_id", round_even("probability", 6).alias("p"))).over(w))
    return probs.withColumn("probability_map", F.to_json(F.map_from_entries(entries))).select(
        "lead_id", "broker_id", "probability", "probability_map"
    )


def competition_factor(top: DataFrame) -> DataFrame:
    """1 - clip(best - second best score, 0, 0.3) per lead; 1 with a single candidate."""
    per_lead = top.groupBy("lead_id").agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.max_by("match_score", F.when(F.col("rank") == 1, F.lit(1))).alias("s1"),
        F.max_by("match_score", F.when(F.col("rank") == 2, F.lit(1))).alias("s2"),
    )
    factor = F.when(F.col("s2").isNull(), F.lit(1.0)).otherwise(F.lit(1.0) - clip(F.col("s1") - F.col("s2"), 0.0, 0.3))
    return per_lead.select("lead_id", "candidates", factor.alias("factor"))


def exploration_rates(leads: DataFrame, start: float = 0.15, floor: float = 0.05, decay: float = 0.01) -> DataFrame:
    """epsilon = max(floor, start * exp(-decay * t)); t is the lead's 1-based arrival position.

    Arrival order is lead_date (missing last), then lead_id. Positions come from
    a range-bucketed global numbering, never a single-partition window.
    """
    ids = leads.select("lead_id", "lead_date").dropDuplicates(["lead_id"])
    order = [F.col("lead_date").asc_nulls_last(), F.col("lead_id").asc()]
    key = sortable_text(timestamp_text(F.col("lead_date")), F.col("lead_id"))
    ranked = global_positions(ids, order, key, position_col="t")
    eps = F.greatest(F.lit(floor), F.lit(start) * F.exp(F.lit(-decay) * F.col("t")))
    return ranked.select("lead_id", "t", eps.alias("epsilon"))


def assign_with_propensity(top: DataFrame, epsilons: DataFrame, seed: int = 42) -> DataFrame:
    """Epsilon-greedy softmax choice of one candidate per lead, logging its selection probability.

    Each candidate is chosen with probability epsilon/n + (1 - epsilon) * softmax;
    the draw is a hash of (seed, lead_id), so results repeat under a seed and do
    not depend on partitioning. Every step is a window over one lead's at most
    ``k`` candidates, so the rows are shuffled once, by lead.
    """
    w = Window.partitionBy("lead_id")
    running = Window.partitionBy("lead_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    rows = top.join(epsilons.select("lead_id", "epsilon"), "lead_id", "left")
    eps = F.coalesce(F.col("epsilon"), F.lit(0.0))
    rows = rows.withColumns(
        {
            "_e": F.exp(F.col("match_score") - F.max("match_score").over(w)),
            "n_candidates": F.count(F.lit(1)).over(w).cast("int"),
        }
    ).withColumn("probability", F.col("_e") / F.sum("_e").over(w))
    rows = rows.withColumn("select_p", eps / F.col("n_candidates") + (F.lit(1.0) - eps) * F.col("probability"))
    rows = rows.withColumn("_cum", F.sum("select_p").over(running))
    # The first candidate whose cumulative probability passes u; the last one guards against rounding.
    hit = (F.col("_cum") >= unit_hash(seed, "assign", F.col("lead_id"))) | (F.col("rank") == F.col("n_candidates"))
    rows = rows.withColumn("_first", F.min(F.when(hit, F.col("rank"))).over(w))
    chosen = rows.filter(F.col("rank") == F.col("_first"))
    return chosen.select("lead_id", "broker_id", "n_candidates", round_even("select_p", 6).alias("propensity"))


def attempt_plan(leads: DataFrame, max_attempts: int = 3, decay: float = 0.3) -> DataFrame:
    """min(3, floor(patience/24) + 1) attempts per lead, each with position bias exp(-0.3 i)."""
    ids = leads.select("lead_id", "patience_hours").dropDuplicates(["lead_id"]).filter(F.col("patience_hours").isNotNull())
    attempts = F.least(F.lit(max_attempts), F.floor(F.col("patience_hours") / 24).cast("int") + 1)
    plan = ids.withColumn("interaction_number", F.explode(F.sequence(F.lit(0), attempts - 1)))
    return plan.select(
        "lead_id",
        F.col("interaction_number").cast("int"),
        F.exp(F.lit(-decay) * F.col("interaction_number")).alias("position_bias"),
    )


def price_sensitivity(leads: DataFrame) -> DataFrame:
    ids = distinct_leads(leads)
    return ids.select(
        "lead_id", scoring.base_premium().alias("base_premium"), scoring.price_sensitivity().alias("sensitivity")
    )


def _known_pairs(assignments: DataFrame, leads: DataFrame, brokers: DataFrame, assigned_only: bool) -> DataFrame:
    rows = assignments.filter(F.col("is_assigned") == 1) if assigned_only else assignments
    pairs = rows.select("lead_id", "broker_id").distinct()
    return pairs.join(distinct_leads(leads), "lead_id").join(brokers.drop("region"), "broker_id")


def match_scores(assignments: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """The five terms and match score of every distinct logged pair whose ids are both known."""
    scored = scoring.with_match_score(_known_pairs(assignments, leads, brokers, False), keep_terms=True)
    return scored.select("lead_id", "broker_id", *scoring.MATCH_TERMS, "match_score")


def conversion_probability(assignments: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """Rule-based conversion probability of each distinct assigned pair with known ids."""
    scored = scoring.with_match_score(_known_pairs(assignments, leads, brokers, True))
    a = scoring.adjusted_score()
    return scored.select(
        "lead_id", "broker_id", a.alias("adjusted_score"), scoring.conversion_probability(a).alias("probability")
    )


def contextual_probability(
    assignments: DataFrame, leads: DataFrame, brokers: DataFrame, adjacency: DataFrame, k: int = 10
) -> DataFrame:
    """Pair probability x position bias x lead competition x season x regime, clipped to [0.02, 0.35]."""
    rows = assignments.filter(F.col("is_assigned") == 1).select(
        "lead_id", "broker_id", "interaction_number", "position_bias", "market_regime", "converted", "responded"
    )
    pair_p = conversion_probability(assignments, leads, brokers).select("lead_id", "broker_id", "probability")
    comp = competition_factor(top_brokers(leads, brokers, adjacency, assignments, k)).select("lead_id", "factor")
    months = distinct_leads(leads).select("lead_id", "month")
    joined = rows.join(pair_p, ["lead_id", "broker_id"]).join(months, "lead_id").join(comp, "lead_id", "left")
    season = scoring.lookup(scoring.SEASON_FACTOR, F.col("month"), 1.0)
    regime = scoring.lookup(scoring.REGIME_FACTOR, F.col("market_regime"), 1.0)
    p = F.col("probability") * F.col("position_bias") * F.coalesce(F.col("factor"), F.lit(1.0)) * season * regime
    return joined.withColumn("probability", clip(p, 0.02, 0.35)).select(
        "lead_id", "broker_id", "interaction_number", "probability", "converted", "responded"
    )


def assignment_economics(
    assignments: DataFrame, leads: DataFrame, brokers: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Revenue, cost, profit and expected profit of each logged attempt from its contextual probability."""
    ctx = contextual_probability(assignments, leads, brokers, adjacency)
    attrs = distinct_leads(leads).select("lead_id", "quote_value")
    econ = ctx.join(attrs, "lead_id").join(brokers.select("broker_id", "commission_rate", "cost_per_lead"), "broker_id")
    value = F.col("quote_value") * F.col("commission_rate")
    revenue = F.when(F.col("converted") == 1, value).when(F.col("converted").isNull(), F.lit(None)).otherwise(F.lit(0.0))
    cost = F.col("cost_per_lead")
    responded = F.col("responded") == 1
    econ = econ.withColumns({"revenue": revenue, "cost": cost})
    return econ.select(
        "lead_id",
        "broker_id",
        "interaction_number",
        "revenue",
        "cost",
        F.when(responded, F.col("revenue") - F.col("cost")).otherwise(-F.col("cost")).alias("profit"),
        F.when(responded, round_even(value * F.col("probability") - F.col("cost"), 2)).otherwise(-F.col("cost")).alias(
            "expected_profit"
        ),
    )


def censor_outcomes(assignments: DataFrame, window_days: float = 30.0) -> DataFrame:
    """Conversions later than the window become censored non-conversions; all else is unchanged."""
    late = (F.col("converted") == 1) & (F.col("conversion_delay_days") > F.lit(window_days))
    late = F.coalesce(late, F.lit(False))
    return assignments.withColumns(
        {
            "converted": F.when(late, F.lit(0)).otherwise(F.col("converted")),
            "censored": F.when(late, F.lit(1)).otherwise(F.col("censored")),
            "conversion_delay_days": F.when(late, F.lit(None).cast("double")).otherwise(F.col("conversion_delay_days")),
            "conversion_value": F.when(late, F.lit(0.0)).otherwise(F.col("conversion_value")),
            "revenue": F.when(late, F.lit(0.0)).otherwise(F.col("revenue")),
            "profit": F.when(late, -F.col("cost")).otherwise(F.col("profit")),
        }
    )


def value_pairs(pairs: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """Match quality, probability at half workload and revenue (no cost) of (lead_id, broker_id) pairs."""
    joined = pairs.join(distinct_leads(leads).drop("region"), "lead_id").join(brokers.drop("region"), "broker_id")
    scored = scoring.with_match_score(joined)
    p = scoring.conversion_probability(scoring.adjusted_score(workload=F.lit(0.5)))
    scored = scored.withColumn("probability", p)
    revenue = round_even(F.col("quote_value") * F.col("commission_rate") * F.col("probability"), 2)
    return scored.withColumn("potential_revenue", revenue).withColumnRenamed("match_score", "match_quality")


def revalue_counterfactual(counterfactual: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    pairs = counterfactual.select("lead_id", "broker_id", F.col("potential_conversion_probability").alias("logged_probability"))
    out = value_pairs(pairs, leads, brokers)
    return out.select("lead_id", "broker_id", "match_quality", "probability", "potential_revenue", "logged_probability")


def broker_churn_risk(brokers: DataFrame) -> DataFrame:
    """Per-period churn probability of each active broker; a NULL input adds nothing."""
    terms = [
        F.when(F.col("skill_level") < 0.30, 0.020),
        F.when(F.col("current_caseload") > F.lit(1.2) * F.col("capacity"), 0.010),
        F.when(F.col("years_experience") > 30, 0.005),
        F.when(F.col("burnout_risk") > 0.6, 0.015),
    ]
    risk = sum((F.coalesce(t, F.lit(0.0)) for t in terms), F.lit(0.001))
    return brokers.filter(F.col("active")).select("broker_id", risk.alias("churn_risk"))


def broker_effectiveness(brokers: DataFrame, recent_success: float = 0.5) -> DataFrame:
    """Effective skill after learning and burnout, and response chance after workload-driven burnout.

    NULL inputs give NULL (a plain ``least`` would silently skip them).
    """
    s, b = F.col("skill_level"), F.col("burnout_risk")
    learned = clip(s + F.col("learning_rate") * (F.lit(1.0) - s) * F.lit(recent_success), None, 0.95)
    w = F.col("current_caseload") / F.coalesce(F.col("capacity"), F.lit(scoring.DEFAULT_CAPACITY))
    b2 = clip(b + F.lit(0.05) * w, None, 0.8)
    return brokers.select(
        "broker_id",
        (learned * (F.lit(1.0) - b / 2)).alias("effective_skill"),
        (F.col("reliability") * (F.lit(1.0) - b2 / 2) * F.col("efficiency")).alias("response_chance"),
    )


def broker_load_forecast(recs: DataFrame, leads: DataFrame, brokers: DataFrame) -> DataFrame:
    """Expected new assignments per broker and lead month if every lead went to one of its recommendations.

    Each lead's share of a recommended broker is the softmax of the match
    scores over its recommendations (the assignment policy's exploit step).
    Per broker and month of lead_date: leads recommended to it, expected
    assignments (the sum of shares), and the expected utilization of its
    capacity (NULL capacity counts as 40); ``at_risk`` marks months where the
    current caseload plus the expected assignments exceeds capacity. Leads
    without a date form a NULL month. The group-by pre-aggregates per task, so
    a broker holding a large share of leads adds no hot task.
    """
    w = Window.partitionBy("lead_id")  # at most k rows per lead
    shares = recs.withColumn("_e", F.exp(F.col("match_score") - F.max("match_score").over(w))).withColumn(
        "share", F.col("_e") / F.sum("_e").over(w)
    )
    months = distinct_leads(leads).select("lead_id", F.trunc(F.col("lead_date"), "month").alias("month"))
    load = shares.join(months, "lead_id").groupBy("broker_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("leads_recommended"), F.sum("share").alias("_expected")
    )
    capacity = F.coalesce(F.col("capacity"), F.lit(scoring.DEFAULT_CAPACITY))
    caseload = F.coalesce(F.col("current_caseload"), F.lit(scoring.DEFAULT_CASELOAD))
    out = load.join(brokers.select("broker_id", "capacity", "current_caseload"), "broker_id", "left")
    return out.select(
        "broker_id", "month", "leads_recommended", r4("_expected").alias("expected_assignments"),
        capacity.cast("int").alias("capacity"),
        r4(F.col("_expected") / capacity).alias("expected_utilization"),
        ((caseload + F.col("_expected")) > capacity).alias("at_risk"),
    )
