"""Weekly shares per segment against a brute-force count on made-up rows."""

import collections
import datetime as dt

import pytest

from adlens.operators.reports import weekly_shares


def test_weekly_shares_match_brute_force(spark):
    T = dt.datetime
    # made-up events: Sunday/Monday week edges, a null segment, a row without a time
    rows = [(0, T(2025, 3, 2, 23, 59)), (0, T(2025, 3, 3, 0, 0)), (0, T(2025, 3, 9, 12, 0)),
            (0, T(2025, 3, 10, 8, 0)), (1, T(2025, 3, 4, 1, 0)), (1, T(2025, 3, 4, 2, 0)),
            (None, T(2025, 3, 5, 3, 0)), (None, T(2025, 3, 12, 3, 0)), (1, None)]
    df = spark.createDataFrame(rows, "seg int, ts timestamp_ntz")
    got = {(r["segment"], r["week_start"]): (r["events"], r["share"]) for r in weekly_shares(df, "seg").collect()}

    counts = collections.Counter()
    for seg, t in rows:
        if t is not None:
            counts[(seg, (t - dt.timedelta(days=t.weekday())).date())] += 1
    totals = collections.Counter()
    for (seg, _), n in counts.items():
        totals[seg] += n
    assert set(got) == set(counts)
    for key, n in counts.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(n / totals[key[0]])
    assert got[(0, dt.date(2025, 2, 24))][0] == 1 and got[(0, dt.date(2025, 3, 3))][0] == 2
