"""Statistics for all folds at once equal those fitted on each fold's other rows."""

import random

import pytest
from pyspark.sql import functions as F

from adlens.operators import models

FEATURES = ["amount", "same", "empty", "avg_ctr", "u_chess", "u_rare", "u_never", *models.AGE_BINS]
SCHEMA = ("event_id long, ad_id long, fold int, imp int, click int, purchase int, user_age int, amount double, same double, empty double,"
          " u_tags map<string,int>")


def _rows(rng):
    for i in range(400):
        fold, click = rng.randrange(3), int(rng.random() < 0.3)
        ad = 99 if i == 7 else rng.choice([None, 1, 2, 3, 4])  # one ad has a single event, so one fold never sees it
        tags = rng.choice([None, {}, {"chess": 1}, {"chess": 2, "rare": 1}])
        yield (i, ad, fold, 1, click, click * rng.randrange(2), rng.choice([None, *range(18, 60)]),
               rng.choice([None, 1e6 + rng.random()]), 0.1, None, tags)


def _near(moments):
    return moments if None in moments else pytest.approx(moments, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("flags", [models.AGE_BINS, []])
def test_folds_together_equal_each_fold_alone(spark, flags):
    rows = spark.createDataFrame(list(_rows(random.Random(4))), SCHEMA)
    for f, found in enumerate(models.Prepared.fit_folds(rows, "fold", 3, FEATURES, flags)):
        alone = models.Prepared.fit(rows.where(F.col("fold") != f), FEATURES, flags)
        assert found.scaled == alone.scaled and found.ages == alone.ages
        assert found.scaler.stats.keys() == alone.scaler.stats.keys()
        for name, expected in alone.scaler.stats.items():
            assert found.scaler.stats[name] == _near(expected), name
        assert found.scaler.stats["same"] == (0.1, 0.0)
        assert sorted(map(tuple, found.rates.collect())) == sorted(map(tuple, alone.rates.collect()))


def test_rows_of_a_fold_change_none_of_its_statistics(spark):
    rows = spark.createDataFrame(list(_rows(random.Random(5))), SCHEMA)
    own = F.col("fold") == 1
    changed = rows.withColumns({
        "click": F.when(own, 1 - F.col("click")).otherwise(F.col("click")), "amount": F.when(own, -5.0).otherwise(F.col("amount")),
        "user_age": F.when(own, 90).otherwise(F.col("user_age")), "ad_id": F.when(own, 500).otherwise(F.col("ad_id")),
        "u_tags": F.when(own, F.create_map(F.lit("never"), F.lit(9))).otherwise(F.col("u_tags"))})
    before, after = (models.Prepared.fit_folds(r, "fold", 3, FEATURES, models.AGE_BINS) for r in (rows, changed))
    assert before[1].ages == after[1].ages and before[0].ages != after[0].ages
    assert after[1].scaler.stats == {name: _near(v) for name, v in before[1].scaler.stats.items()}
    assert sorted(map(tuple, before[1].rates.collect())) == sorted(map(tuple, after[1].rates.collect()))


def test_folds_join_their_ad_rates_once(spark):
    rows = spark.createDataFrame(list(_rows(random.Random(6))), SCHEMA)
    fitted = models.Prepared.fit_folds(rows, "fold", 3, FEATURES, [])
    for own, rated, after in zip(fitted, *models.with_fold_rates(rows, fitted), strict=True):
        found = after.arrays(rated)
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, own.arrays(rows).collect()))


def test_folds_lay_out_their_shared_features_once(spark):
    rows = spark.createDataFrame(list(_rows(random.Random(7))), SCHEMA)
    fitted = models.Prepared.fit_folds(rows, "fold", 3, FEATURES, models.AGE_BINS)
    for own, rated, after in zip(fitted, *models.with_fold_rates(rows, fitted), strict=True):
        assert "u_tags" not in rated.columns and "amount" not in rated.columns
        for scale in (True, False):
            found, alone = (sorted(map(str, p.vectors(r, scale).collect())) for p, r in ((after, rated), (own, rows)))
            assert found == alone
