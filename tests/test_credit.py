"""Range totals and shared purchase credit against plain loops."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from adlens.operators import credit, ranks


def test_range_totals_match_a_loop(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b"]), rng.randint(0, 300), rng.randint(1, 9)) for _ in range(2000)]
    ranges = sorted({(rng.choice(["hot", "a", "none"]), a := rng.randint(-20, 310), a + rng.randint(0, 90)) for _ in range(400)})
    found = ranks.range_totals(spark.createDataFrame(rows, "k string, at long, amount long"),
                               spark.createDataFrame(ranges, "k string, after long, upto long"), "k", 11)
    assert {tuple(r) for r in found.collect()} == {
        (k, a, b, sum(n for key, at, n in rows if key == k and a < at <= b)) for k, a, b in ranges}


def test_credit_is_shared_and_adds_up(spark):
    rng = random.Random(4)
    start = datetime(2025, 3, 1)
    campaign = {1: 10, 2: 20, 3: 20, 4: 77}  # campaign 77 isn't listed; campaign 30 has no ads
    events = [(i, rng.choice([1, 2, 3, 4, 9, None]), rng.choice(["A"] * 5 + ["B", "C", None]), start + timedelta(hours=rng.randint(0, 900)),
               rng.choice(["Impression"] * 6 + ["Click", "Purchase"])) for i in range(700)]
    events += [(900, 1, "D", start, "Purchase"), (901, 2, "D", start + timedelta(days=5), "Purchase"),
               (902, 3, "E", start, "Click"), (903, 1, "E", start + timedelta(days=5), "Purchase")]  # exactly at the edge of the window
    clean = spark.createDataFrame(events, "event_id long, ad_id long, user_id string, ts timestamp_ntz, event_type string")
    ads = spark.createDataFrame(list(campaign.items()) * 2, "ad_id long, campaign_id long")
    campaigns = spark.createDataFrame([(10, 5), (20, None), (30, 7)], "campaign_id long, total_budget int").withColumn(
        "total_budget", F.col("total_budget").cast("decimal(18,2)"))
    found = {r.campaign_id: r for r in credit.purchase_attribution(clean, ads, campaigns, days=5, parts=7).collect()}

    of = lambda ad: c if (c := campaign.get(ad)) in (10, 20, 30) else None
    own, shared = Counter(), Counter()
    for e in (e for e in events if e[4] == "Purchase"):
        own[of(e[1])] += 1
        met = [t for t in events if t is e or e[2] and t[2] == e[2] and e[3] - timedelta(days=5) < t[3] <= e[3]]
        for t in met:
            shared[of(t[1])] += 1 / len(met)
    assert set(found) == {10, 20, 30, None}
    for c, r in found.items():
        assert r.purchases == own[c] and abs(r.credit - shared[c]) < 1e-9
    assert found[30].credit == 0 and found[30].cost_per_credit is None and found[30].cpa is None and found[20].cpa is None
    assert abs(found[10].cost_per_credit - 5 / shared[10]) < 1e-9
