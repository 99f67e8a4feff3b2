"""Lead allocation against a greedy pass over all pairs."""

from __future__ import annotations

import os
import random

import pytest

from brokerlane.functions import scoring
from brokerlane.operators import allocation, matching
from brokerlane.sources.tables import TableSet


def greedy(leads, brokers, adjacency) -> dict:
    """Every lead and eligible broker in order of rank: a pair is taken if both are free."""
    regions, eligible = matching.region_eligibility(leads, brokers, adjacency)
    keyed = matching.null_safe_join(matching.distinct_leads(leads).withColumnRenamed("region", "lead_region"), regions, ["lead_region"])
    pairs = matching.null_safe_join(keyed.select("lead_id", *matching.PROFILE), eligible, ["elig_fallback", "elig_region"])
    scored = scoring.with_match_score(pairs.join(brokers.drop("region"), "broker_id"))
    rows = sorted((-round(r.match_score, 9), r.lead_id, r.broker_id) for r in scored.select("lead_id", "broker_id", "match_score").collect())
    free = {r.broker_id: max(0, (40 if r.capacity is None else r.capacity) - (r.current_caseload or 0)) for r in brokers.collect()}
    taken = {r.lead_id: (None, None) for r in leads.select("lead_id").distinct().collect()}
    for score, lead, broker in rows:
        if taken[lead] == (None, None) and free[broker]:
            taken[lead] = (broker, -score)
            free[broker] -= 1
    return taken


def check(leads, brokers, adjacency, **sizes) -> dict:
    rows = allocation.allocate_leads(leads, brokers, adjacency, **sizes).collect()
    wanted = greedy(leads, brokers, adjacency)
    assert {r.lead_id: (r.broker_id, r.match_score) for r in rows} == wanted and len(rows) == len(wanted)
    return wanted


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder):
    t = TableSet(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    check(t.leads, t.brokers, t.region_adjacency)


@pytest.mark.parametrize("seed", range(3))
def test_ties_across_regions(spark, sf_small, seed):
    """Few distinct scores, and brokers that several regions share: order falls to the ids."""
    rng = random.Random(seed)
    t = TableSet(spark, sf_small)
    regions = ["A", "B", "C", None]
    leads = [(f"L{i:03}", rng.choice(regions), rng.choice(["auto", "home", None]), rng.choice(["English", "French"])) for i in range(300)]
    brokers = [(f"B{i:02}", rng.choice("AABC"), rng.choice([0, 1]), 1, 0, "English", rng.choice([30, 36, 40, 41]), rng.choice([40, None]), 0.3, 4.0, 2.0, False, rng.random() < 0.9) for i in range(14)]
    made = spark.createDataFrame(brokers, "broker_id string, region string, expertise_auto int, expertise_home int, expertise_bundle int, languages string, "
                                 "current_caseload int, capacity int, conversion_rate double, csat_score double, avg_response_time double, ribo_licensed boolean, active boolean")
    near = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "C"), ("C", "A")], t.region_adjacency.schema)
    wanted = check(spark.createDataFrame(leads, "lead_id string, region string, insurance_type string, language string"), made, near)
    assert any(b for b, _ in wanted.values()) and any(b is None for b, _ in wanted.values())


def test_no_brokers(spark, sf_small):
    t = TableSet(spark, sf_small)
    rows = allocation.allocate_leads(t.leads, t.brokers.limit(0), t.region_adjacency).collect()
    assert rows and all(r.broker_id is None for r in rows)
    assert allocation.allocate_leads(t.leads.limit(0), t.brokers, t.region_adjacency).count() == 0


def test_slices_of_offers(spark, sf_small):
    t = TableSet(spark, sf_small)
    check(t.leads, t.brokers, t.region_adjacency, slice_places=4000)


def test_jobs_do_not_follow_refusals(spark, sf_mid):
    """Brokers that many leads compete for take no further rounds over the tables."""
    t = TableSet(spark, sf_mid)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "allocation")
    allocation.allocate_leads(t.leads, t.brokers, t.region_adjacency)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("allocation")) < 80
