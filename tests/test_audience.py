"""Exposure places with hot users, and three-valued targeting matches."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from adlens.operators import audience, ranks

CLEAN = "event_id long, ad_id long, user_id string, ts timestamp_ntz, event_type string"


def test_places_within_keys_match_a_sort(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["hot", "hot", None, f"u{i % 40}"]), rng.randint(0, 50), i) for i in range(3000)]
    found = ranks.rank_within_key(spark.createDataFrame(rows, "k string, t int, id int").repartition(5), ["k"], ["t", "id"], parts=13)
    of_key, expected = defaultdict(int), {}
    for k, t, i in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        of_key[k] += 1
        expected[i] = of_key[k]
    assert {r.id: r.place for r in found.collect()} == expected
    spread = [r["n"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert len(spread) > 1


def test_exposures_of_users_and_campaigns(spark):
    rng = random.Random(7)
    start = datetime(2025, 3, 1)
    ads = [(1, 10), (2, 10), (3, 20), (4, 30)]
    events = [(i, rng.choice([1, 2, 3, 4, 99, None]), rng.choice(["A", "A", "A", "B", "C", None]),
               start + timedelta(minutes=rng.randint(0, 300)), rng.choice(["Impression", "Click", "Purchase", "Like"])) for i in range(900)]
    found = audience.exposure_frequency(spark.createDataFrame(events, CLEAN), spark.createDataFrame(ads, "ad_id long, campaign_id long"), 7)
    campaign, met, sums = dict(ads), Counter(), defaultdict(lambda: [0, 0, 0])
    for _, ad, user, _, kind in sorted(events, key=lambda e: (e[3], e[0])):
        if user and ad in campaign:
            met[user, campaign[ad]] += 1
            s = sums[met[user, campaign[ad]]]
            s[0] += 1
            s[1] += kind in ("Click", "Purchase")
            s[2] += kind == "Purchase"
    assert {tuple(r) for r in found.collect()} == {(e, i, c, p, c / i, p / c if c else None) for e, (i, c, p) in sums.items()}


def test_targets_match_with_unknown_as_an_answer(spark):
    ads = spark.createDataFrame([
        (1, "All", "All", "chess"), (2, " female ", "18-24", " Yoga,chess"), (3, "Male", "old", None), (4, "Female", "25-34", " , ")],
        "ad_id long, target_gender string, target_age_group string, target_interests string")
    users = spark.createDataFrame([("A", "Female", 24, "yoga"), ("B", None, None, ""), ("C", "male", 40, "diy, CHESS")],
                                  "user_id string, user_gender string, user_age int, interests string")
    expected = {
        (1, "A"): (True, True, False), (1, "B"): (True, True, None), (1, None): (True, True, None), (1, "C"): (True, True, True),
        (2, "A"): (True, True, True), (2, "B"): (None, None, None), (2, "C"): (False, False, True), (3, "C"): (True, None, None),
        (4, "A"): (True, False, None), (9, "A"): (None, None, None), (None, None): (None, None, None)}
    events = [(i, ad, user, datetime(2025, 3, 1), "Click") for i, (ad, user) in enumerate(expected)]
    found = audience.targeting_match(spark.createDataFrame(events, CLEAN), ads, users)
    assert {tuple(r)[:4] for r in found.collect()} == {(*m, n) for m, n in Counter(expected.values()).items()}
