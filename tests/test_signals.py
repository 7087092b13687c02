"""Chi-square tests of attributes and tags against clicks."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from adlens.operators import signals
from adlens.plans import jobs

CLEAN = "event_id long, ad_id long, user_id string, ts timestamp_ntz, event_type string"
ADS = "ad_id long, ad_platform string, ad_type string, target_gender string, target_age_group string, target_interests string"
USERS = "user_id string, user_gender string, user_age int, interests string"


@pytest.mark.parametrize(("statistic", "degrees", "tail"), [
    (3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (18.307038, 10, 0.05), (24.724970, 11, 0.01),
    (124.342113, 100, 0.05), (1074.679449, 1000, 0.05), (0, 4, 1), (5, 0, 1), (1e5, 7, 0)])
def test_tail_matches_printed_tables(statistic, degrees, tail):
    assert signals.chi_square_tail(statistic, degrees) == pytest.approx(tail, abs=1e-6)


def _pearson(pairs):
    """Groups, groups with under 5 expected clicks, and the statistic, cell by cell."""
    cells, n, c = defaultdict(lambda: [0, 0]), len(pairs), sum(k for _, k in pairs)
    for group, click in pairs:
        cells[group][click] += 1
    thin = sum(sum(v) * c < 5 * n for v in cells.values())
    if len(cells) < 2 or c in (0, n):
        return len(cells), thin, 0
    expected = lambda v, click: sum(v) * (c if click else n - c) / n
    return len(cells), thin, sum((v[k] - expected(v, k)) ** 2 / expected(v, k) for v in cells.values() for k in (0, 1))


@pytest.mark.parametrize("kinds", [["Impression", "Like", "Click", "Purchase"], ["Like"]])
def test_attributes_pairs_and_tags(spark, kinds):
    rng = random.Random(5)
    ads = [(1, "FeedSpace", "Video", "All", "All", "chess, Yoga,chess"), (2, "FeedSpace", "Image", "Male", None, None),
           (3, "FeedSpace", "null", "Male", "All", "diy")]
    users = [("A", "Male", 20, "yoga"), ("B", None, None, ""), ("C", "Male", 30, "yoga,films"), ("idle", "Female", 50, "sailing")]
    events = [(i, rng.choice([1, 1, 2, 3, 9, None]), rng.choice(["A", "A", "B", "C", "Z", None]),
               datetime(2025, 3, 1) + timedelta(hours=rng.randint(0, 1500)), rng.choice(kinds)) for i in range(600)]
    found = signals.click_signals(spark.createDataFrame(events, CLEAN), spark.createDataFrame(ads, ADS), spark.createDataFrame(users, USERS))
    found = {(r.feature_a, r.feature_b): r for r in found.collect()}

    rows, tags = [], {"u_yoga": "ACx", "u_films": "C", "u_sailing": "", "t_chess": [1], "t_yoga": [1], "t_diy": [3]}
    for _, ad, user, ts, kind in events:
        of_ad = next((a[1:5] for a in ads if a[0] == ad), (None,) * 4)
        of_user = next((u[1:3] for u in users if u[0] == user), (None,) * 2)
        rows.append(((*of_ad, *of_user, ts.month, ts.weekday(), ts.hour), ad, user, kind in ("Click", "Purchase")))
    at = signals.ATTRIBUTES.index
    expected = {(a, None): _pearson([(v[at(a)], k) for v, _, _, k in rows]) for a in signals.ATTRIBUTES}
    expected |= {(a, b): _pearson([((v[at(a)], v[at(b)]), k) for v, _, _, k in rows]) for a, b in combinations(signals.ATTRIBUTES, 2)}
    expected |= {(t, None): _pearson([((user or "-") in have if t[0] == "u" else ad in have, k) for _, ad, user, k in rows])
                 for t, have in tags.items()}
    assert set(found) == set(expected)
    for key, (groups, thin, statistic) in expected.items():
        r = found[key]
        assert (r.groups, r.thin_groups) == (groups, thin)
        assert r.chi_square == pytest.approx(statistic) and r.effect == pytest.approx((statistic / 600) ** 0.5)
        assert r.p_value == pytest.approx(signals.chi_square_tail(statistic, groups - 1), abs=1e-6)


def test_no_events_give_no_rows(spark):
    ads, users = spark.createDataFrame([], ADS), spark.createDataFrame([], USERS)
    assert signals.click_signals(spark.createDataFrame([], CLEAN), ads, users).count() == 0


def test_report_covers_the_tables(spark, data_dir):
    found = jobs.click_signal_report(spark, data_dir).toPandas()
    assert not found.duplicated(["feature_a", "feature_b"]).any()
    assert {"u_yoga", "t_yoga", "hour"} <= set(found.feature_a) and found.feature_b.notna().sum() == 36
