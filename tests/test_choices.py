"""Random choices of brokers: what may be drawn, and how often."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from brokerlane.operators import matching, repair
from brokerlane.plans import jobs
from brokerlane.sources.tables import TableSet


def test_value_untried_pairs(spark, sf_small):
    """Each lead gets three brokers of its region that neither it nor its return has tried, or all if there are fewer."""
    t = TableSet(spark, sf_small)
    region = {r.lead_id: r.region for r in t.leads.collect()}
    brokers = {r.broker_id: r for r in t.brokers.collect()}
    quote = {r.lead_id: r.quote_value for r in t.leads.collect()}
    tried = {(i, r.broker_id) for r in t.assignments.collect() for i in (r.lead_id, r.original_lead_id)}
    free = {i: {b for b, r in brokers.items() if r.active and r.region == at and (i, b) not in tried} for i, at in region.items()}
    rows = jobs.value_untried_pairs(spark, sf_small).collect()
    assert len({(r.lead_id, r.broker_id) for r in rows}) == len(rows)
    assert all(r.broker_id in free[r.lead_id] for r in rows)
    assert Counter(r.lead_id for r in rows) == Counter({i: min(3, len(b)) for i, b in free.items() if b})
    for r in rows:
        assert 0.1 <= r.match_quality <= 1 and 0 <= r.potential_conversion_probability <= 1
        revenue = quote[r.lead_id] * brokers[r.broker_id].commission_rate * r.potential_conversion_probability
        assert abs(r.potential_revenue - revenue) <= 0.00501
    assert {tuple(r) for r in jobs.value_untried_pairs(spark, sf_small).collect()} == {tuple(r) for r in rows}


def test_choice_rates_follow_the_logged_propensity(spark):
    """6,000 leads with the same three candidates choose each as often as its propensity says."""
    scores = spark.createDataFrame([(1, "a", 0.9), (2, "b", 0.5), (3, "c", 0.1)], "rank int, broker_id string, match_score double")
    leads = spark.range(6000).select(F.concat(F.lit("L"), "id").alias("lead_id"))
    for seed in (1, 2):
        chosen = matching.assign_with_propensity(leads.crossJoin(scores), leads.withColumn("epsilon", F.lit(0.2)), seed).collect()
        assert len({r.lead_id for r in chosen}) == len(chosen) == 6000
        propensity = {r.broker_id: r.propensity for r in chosen}
        assert abs(sum(propensity.values()) - 1) < 1e-5
        for broker, n in Counter(r.broker_id for r in chosen).items():
            assert abs(n / 6000 - propensity[broker]) < 0.025  # four standard deviations


def test_split_assigned(spark):
    rows = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1)], "id int, is_assigned int")
    assert [[r.id for r in part.orderBy("id").collect()] for part in repair.split_assigned(rows)] == [[1, 4], [2]]
