"""Allocation of leads to brokers within the brokers' free capacity.

Both sides rank pairs alike, so exactly one allocation is stable: the one that takes
pairs in order of rank while lead and broker are free. Leads of one profile - region,
insurance type and language - rank brokers alike, so they wait in one queue, and a
broker's score counts for the whole queue. Profiles that share no broker, not even
through others, are served side by side, and a long list of offers is worked off in
slices from the highest scores down, so that a task's rows stay bounded.
"""

from __future__ import annotations

import heapq
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlane.functions import scoring
from brokerlane.functions.joins import small_side
from brokerlane.functions.ordering import global_positions, range_bucket, sample_bounds
from brokerlane.operators.matching import BROKER_SCORE_COLS, PROFILE, distinct_leads, null_safe_join, region_eligibility
from brokerlane.session import written

SCORE_PLACES = 9
#: Places that the offers of one slice have in all, about: no task gets more leads than that.
SLICE_PLACES = 4_000_000
GIVEN = "profile string, place long, broker_id string, match_score double"


def room() -> Column:
    """Leads that a broker can still take; an unknown capacity is the default one."""
    free = F.coalesce(F.col("capacity"), F.lit(scoring.DEFAULT_CAPACITY)) - F.coalesce(F.col("current_caseload"), F.lit(0))
    return F.greatest(free, F.lit(0)).cast("long")


def lead_queues(leads: DataFrame, regions: DataFrame) -> DataFrame:
    """(lead_id, profile, place, and the profile's columns): each profile's leads numbered from 1 by id."""
    rows = distinct_leads(leads).select("lead_id", F.col("region").alias("lead_region"), "insurance_type", "language")
    keyed = null_safe_join(rows, small_side(regions.select("lead_region", "elig_fallback", "elig_region")), ["lead_region"])
    named = keyed.select("lead_id", *PROFILE, F.to_json(F.struct(*PROFILE)).alias("profile"))
    return global_positions(named, [F.col("lead_id")], F.coalesce("lead_id", F.lit("")), ["profile"], position_col="place")


def broker_offers(queues: DataFrame, eligible: DataFrame, brokers: DataFrame) -> DataFrame:
    """(profile, broker_id, match_score, room): one row for each profile and eligible broker with room."""
    profiles = queues.select("profile", *PROFILE).distinct()
    pairs = null_safe_join(profiles, eligible, ["elig_fallback", "elig_region"]).join(brokers.select(*BROKER_SCORE_COLS), "broker_id")
    scored = scoring.with_match_score(pairs).select("profile", "broker_id", F.round("match_score", SCORE_PLACES).alias("match_score"), room().alias("room"))
    return scored.filter("room > 0")


def separate_markets(offers: DataFrame) -> DataFrame:
    """(profile, market): profiles with a broker in common are in one market."""
    shared = offers.groupBy("broker_id").agg(F.array_sort(F.collect_set("profile")).alias("profiles")).select("profiles").distinct()
    markets: list[set[str]] = []
    for row in shared.collect():  # about one row a region
        joined = set(row["profiles"]).union(*(m for m in markets if not m.isdisjoint(row["profiles"])))
        markets = [m for m in markets if m.isdisjoint(joined)] + [joined]
    return offers.sparkSession.createDataFrame([(p, i) for i, m in enumerate(markets) for p in m], "profile string, market int")


def _serve(offers: pd.DataFrame, waiting: pd.DataFrame) -> pd.DataFrame:
    """Take one market's pairs by score, then lead_id, then broker_id, while lead and broker are free."""
    room = dict(zip(offers["broker_id"], offers["room"]))
    queues = {p: list(zip(q["lead_id"], q["place"])) for p, q in waiting.sort_values("place", ascending=False).groupby("profile")}
    offers = offers.sort_values(["match_score", "broker_id"], ascending=False)
    given = []
    for score, level in groupby(zip(offers["match_score"], offers["profile"], offers["broker_id"]), itemgetter(0)):
        hopes: dict[str, list[str]] = {}
        for _, profile, broker in level:
            if room[broker] and queues.get(profile):
                hopes.setdefault(profile, []).append(broker)
        first = [(queues[p][-1], p) for p in hopes]
        heapq.heapify(first)
        while first:
            (_, place), profile = first[0]
            brokers, queue = hopes[profile], queues[profile]
            while brokers and not room[brokers[-1]]:
                brokers.pop()
            if brokers:
                given.append((profile, place, brokers[-1], score))
                room[brokers[-1]] -= 1
                queue.pop()
            if brokers and queue:
                heapq.heapreplace(first, (queue[-1], profile))
            else:
                heapq.heappop(first)
    return pd.DataFrame(given, columns=["profile", "place", "broker_id", "match_score"])


def _serve_slice(offers: DataFrame, queues: DataFrame, given: DataFrame) -> DataFrame:
    """Pairs taken from ``offers`` after those ``given`` before. A queue sends as many leads as its brokers have places."""
    used = given.groupBy("broker_id").agg(F.count(F.lit(1)).alias("used"))
    served = given.groupBy("profile").agg(F.count(F.lit(1)).alias("served"))
    left = offers.join(used, "broker_id", "left").withColumn("room", F.col("room") - F.coalesce("used", F.lit(0))).filter("room > 0")
    hopes = left.groupBy("market", "profile").agg(F.sum("room").alias("places")).join(served, "profile", "left").fillna(0, ["served"])
    waiting = queues.join(F.broadcast(hopes), "profile").filter("place > served and place <= served + places")
    asking = waiting.select(F.col("market").alias("asking"), "profile", "place", F.coalesce("lead_id", F.lit("")).alias("lead_id"))
    return left.drop("used").groupBy("market").cogroup(asking.groupBy("asking")).applyInPandas(_serve, GIVEN)


def allocate_leads(leads: DataFrame, brokers: DataFrame, adjacency: DataFrame, slice_places: int = SLICE_PLACES) -> DataFrame:
    """At most one eligible broker for each distinct lead, and no broker with more leads than it has room.

    Pairs rank by match score, then lead_id, then broker_id, and no lead and broker that
    are not allocated to each other would both gain by it. Leads left over have NULL in
    ``broker_id`` and ``match_score``. ``slice_places`` bounds the leads of a task.
    """
    regions, eligible = region_eligibility(leads, brokers, adjacency)
    queues = written(lead_queues(leads, regions), "lead-queues")
    offers = written(broker_offers(queues, eligible, brokers), "broker-offers")
    n, places = offers.agg(F.count(F.lit(1)), F.coalesce(F.sum("room"), F.lit(0))).first()
    bounds = sample_bounds(offers, -F.col("match_score"), n, -(-places // slice_places))
    sliced = offers.join(F.broadcast(separate_markets(offers)), "profile").withColumn("slice", range_bucket(-F.col("match_score"), bounds))
    given = offers.sparkSession.createDataFrame([], GIVEN)
    for number in range(len(bounds) + 1):
        given = given.unionByName(written(_serve_slice(sliced.filter(F.col("slice") == number), queues, given), "allocated"))
    return queues.join(given, ["profile", "place"], "left").select("lead_id", "broker_id", "match_score")
