"""Click models: exact ranking and likelihood scores, classifiers, fold-aware
feature preparation and cross-validation.

Scores are distributed. ``roc_auc`` first counts positives and negatives per
distinct score (a map-side combined aggregation), then range-partitions those
counts by score; each task ranks its own slice and reports four numbers, and
the slices are stitched together in score order on the driver, so no task
ever holds the whole table and no pair of rows is formed.

The logistic model is MLlib's; forests and boosted trees come from ``trees``. Everything a model
learns from data (scaling statistics, ad rates) is fitted on the rows it is
trained on; ``prepare`` applies those statistics to any other rows.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import groupby
from threading import Lock

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators import entities, trees
from adlens.operators.features import QuantileBins, Standardizer, counts_in_order, tag_statistics
from adlens.operators.fold_statistics import ad_rates_without, moments_without, tag_moments_without
from adlens.session import cut_lineage

EPS = 1e-15


# Scores ------------------------------------------------------------------------------------

def _auc_slice_fn():
    """Per score-ordered batch: its lowest score, positives, negatives and the pairs its
    positives win inside the slice (ties count one half). Built per call so it ships
    to the workers by value."""
    def fn(pdf_iter):
        for pdf in pdf_iter:
            if pdf.empty:
                continue
            pdf = pdf.sort_values("score")
            neg = pdf["neg"].to_numpy(dtype=float)
            pos = pdf["pos"].to_numpy(dtype=float)
            below = np.cumsum(neg) - neg
            term = float(np.sum(pos * (below + 0.5 * neg)))
            yield pd.DataFrame({"lo": [float(pdf["score"].iloc[0])], "pos": [pos.sum()], "neg": [neg.sum()],
                                "term": [term]})
    return fn


def roc_auc(df: DataFrame, label: str | Column, score: str | Column, slices: int = 64) -> float | None:
    """P(random positive outranks random negative), ties counting one half, exact."""
    lab = F.col(label) if isinstance(label, str) else label
    sc = F.col(score) if isinstance(score, str) else score
    counts = (df.select(lab.cast("int").alias("_y"), sc.cast("double").alias("score"))
              .where(F.col("_y").isNotNull() & F.col("score").isNotNull())
              .groupBy("score").agg(F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("double").alias("pos"),
                                    F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("double").alias("neg")))
    # A slice may reach Python in several batches; sorted, they follow each other without overlap.
    parts = (counts.repartitionByRange(slices, "score").sortWithinPartitions("score")
             .mapInPandas(_auc_slice_fn(), "lo double, pos double, neg double, term double").collect())
    parts = sorted(parts, key=lambda r: r["lo"])
    p_tot = sum(r["pos"] for r in parts)
    n_tot = sum(r["neg"] for r in parts)
    if p_tot == 0 or n_tot == 0:
        return None
    acc, neg_before = 0.0, 0.0
    for r in parts:
        acc += r["term"] + r["pos"] * neg_before
        neg_before += r["neg"]
    return acc / (p_tot * n_tot)


def log_loss(df: DataFrame, label: str | Column, p: str | Column) -> float | None:
    """Mean of -(y ln p + (1-y) ln(1-p)) with p clipped to [1e-15, 1 - 1e-15]."""
    lab = F.col(label) if isinstance(label, str) else label
    pc = F.col(p) if isinstance(p, str) else p
    q = F.least(F.greatest(pc.cast("double"), F.lit(EPS)), F.lit(1 - EPS))
    y = lab.cast("double")
    term = -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
    return df.where(lab.isNotNull() & pc.isNotNull()).agg(F.avg(term)).collect()[0][0]


# Models ---------------------------------------------------------------------------------------

BOOSTING = {"rounds": 600, "rate": 0.05, "feature_share": 0.8, "l2": 1.0, "seed": 0}


@dataclass
class ModelSpec:
    """A named classifier configuration: ``logistic``, ``random_forest`` or ``boosted``."""

    name: str
    kind: str
    params: dict


def shallow_models() -> list[ModelSpec]:
    """The three click models: L2 logistic regression, a 400-tree depth-4 forest and
    600 rounds of boosting at rate 0.05 on trees of at most 15 leaves."""
    return [ModelSpec("logistic", "logistic", {"C": 1.0, "max_iter": 2000}),
            ModelSpec("random_forest", "random_forest", {"trees": 400, "depth": 4, "seed": 0}),
            ModelSpec("boosted", "boosted", BOOSTING | {"leaves": 15, "depth": 8})]


def deep_models() -> list[ModelSpec]:
    """The ablation settings: trees down to depth 30, and boosting with trees of at most 63 leaves."""
    return [ModelSpec("logistic", "logistic", {"C": 1.0, "max_iter": 2000}),
            ModelSpec("random_forest", "random_forest", {"trees": 400, "depth": 30, "seed": 0}),
            ModelSpec("boosted", "boosted", BOOSTING | {"leaves": 63, "depth": 30})]


def logistic_regression(params: dict, n_rows: int) -> LogisticRegression:
    """MLlib minimises mean loss + regParam·½‖w‖²; C·Σloss + ½‖w‖² is the same problem with regParam = 1 / (C·n)."""
    return LogisticRegression(featuresCol="_x", labelCol="_y", regParam=1.0 / (params["C"] * max(n_rows, 1)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=params["max_iter"], tol=1e-10)


# Fold-aware preparation -----------------------------------------------------------------------

AGE_BINS = [f"age_bin_{i}" for i in range(4)]  # flags of equal-frequency bins of user_age
OF_FOLDS = ["avg_ctr", *AGE_BINS]  # features that differ from fold to fold
STORED = "_stored"  # array column of features that were laid out before
TAG_MAPS = {"u_": "u_tags", "t_": "t_tags"}  # features with these prefixes are counts in a map column, not columns


def tag_source(feature: str) -> str | None:
    """The map column that holds a tag feature; None for other features."""
    return TAG_MAPS.get(feature[:2])


@dataclass
class Prepared:
    """Statistics fitted on one set of rows: ad rates (when avg_ctr is a feature), age bins (when their flags are) and scaling.

    Rows hold the features ``stored`` in the array ``STORED``, in order, and all others in columns or tag maps.
    """

    features: list[str]
    scaled: list[str]
    scaler: Standardizer
    rates: DataFrame | None
    ages: QuantileBins | None = None
    stored: frozenset[str] = frozenset()

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], flags: list[str]) -> "Prepared":
        rates = entities.ad_rates(rows) if "avg_ctr" in features else None
        ages = QuantileBins.fit(rows.where(F.col("user_age").isNotNull()), "user_age", len(AGE_BINS)) if AGE_BINS[0] in features else None
        base = cls._with_bins(cls._with_rates(rows, rates), ages)
        scaled = [f for f in features if f not in flags]
        scaler = Standardizer.fit(base, [f for f in scaled if not tag_source(f)])
        for prefix, tags in TAG_MAPS.items():
            vocabulary = [f[2:] for f in scaled if tag_source(f) == tags]
            if vocabulary:
                scaler.stats |= {prefix + t: v for t, v in tag_statistics(rows, tags, vocabulary).items()}
        return cls(features, scaled, scaler, rates, ages)

    @classmethod
    def fit_folds(cls, rows: DataFrame, fold: str, folds: int, features: list[str], flags: list[str]) -> list["Prepared"]:
        """For each fold, what ``fit`` gives for the rows outside it. All folds share their passes over the rows."""
        scaled = [f for f in features if f not in flags]
        stats = moments_without(rows, fold, folds, [f for f in scaled if not tag_source(f) and f not in ("avg_ctr", *AGE_BINS)])
        for prefix, tags in TAG_MAPS.items():
            vocabulary = [f[2:] for f in scaled if tag_source(f) == tags]
            if vocabulary:
                for own, found in zip(stats, tag_moments_without(rows, fold, folds, tags, vocabulary), strict=True):
                    own |= {prefix + t: v for t, v in found.items()}
        rates, ages = [None] * folds, [None] * folds
        if "avg_ctr" in features:
            rates, moments = ad_rates_without(rows, fold, folds)
            for own, found in zip(stats, moments, strict=True):
                own["avg_ctr"] = found
        if AGE_BINS[0] in features:
            ages = QuantileBins.fit_parts(rows, "user_age", [F.col(fold) != f for f in range(folds)], len(AGE_BINS))
            if binned := [f for f in scaled if f in AGE_BINS]:
                for f, own in enumerate(stats):
                    own |= Standardizer.fit(cls._with_bins(rows.where(F.col(fold) != f), ages[f]), binned).stats
        return [cls(features, scaled, Standardizer(own), *fitted) for own, *fitted in zip(stats, rates, ages, strict=True)]

    @staticmethod
    def _with_bins(rows: DataFrame, ages: QuantileBins | None) -> DataFrame:
        if ages is None:
            return rows
        number = ages.bin("user_age")
        return rows.withColumns({name: F.coalesce((number == i).cast("double"), F.lit(0.0)) for i, name in enumerate(AGE_BINS)})

    @staticmethod
    def _with_rates(rows: DataFrame, rates: DataFrame | None) -> DataFrame:
        if rates is None:
            return rows
        return entities.apply_ad_rates(rows.drop("avg_ctr", "avg_cvr"), rates).drop("avg_cvr")

    def values(self) -> Column:
        """All features as one array of doubles, in order; missing values stay null."""
        parts, place = [], 1
        for source, run in groupby(self.features, lambda f: STORED if f in self.stored else tag_source(f)):
            names = list(run)
            if source == STORED:
                parts.append(F.slice(STORED, place, len(names)))
                place += len(names)
            elif source:
                parts.append(counts_in_order(source, [f[2:] for f in names]))
            else:
                parts.append(F.array(*[F.col(f"`{f}`").cast("double") for f in names]))
        return F.concat(*parts)

    def _prepared(self, rows: DataFrame) -> DataFrame:
        return self._with_bins(self._with_rates(rows, self.rates), self.ages).select(
            "event_id", F.col("click").cast("double").alias("_y"), self.values().alias("_v"))

    def scaled_columns(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """The features of a matrix one by one: scaled but for flags, missing values as 0 after scaling, a constant feature as 0."""
        scaled = set(self.scaled)
        for f, column in zip(self.features, x.T, strict=True):
            mean, width = self.scaler.stats[f] if f in scaled else (0.0, 1.0)
            yield np.nan_to_num((column - mean) / width, copy=False) if width else np.zeros(len(x))

    def vectors(self, rows: DataFrame, scale: bool) -> DataFrame:
        """event_id, _y and the features as an MLlib vector ``_x``."""
        if not scale:
            return self.arrays(rows).select("event_id", "_y", array_to_vector("_v").alias("_x"))
        fitted = replace(self, rates=None)  # a table cannot travel to the tasks

        def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = np.column_stack(list(fitted.scaled_columns(trees.feature_matrix(batch))))
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                    yield pa.RecordBatch.from_arrays([batch.column("event_id"), batch.column("_y"), lists], ["event_id", "_y", "_v"])

        return self._prepared(rows).mapInArrow(scaled, "event_id long, _y double, _v array<double>").select(
            "event_id", "_y", array_to_vector("_v").alias("_x"))

    def probabilities(self, rows: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
        """event_id, click and p of a logistic model of the scaled features."""
        fitted = replace(self, rates=None)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    margin = np.full(len(batch), intercept)
                    for weight, column in zip(weights, fitted.scaled_columns(trees.feature_matrix(batch)), strict=True):
                        margin += weight * column  # always in the same order, so that equal rows have equal scores
                    p = pa.array(1 / (1 + np.exp(-margin)))
                    yield pa.RecordBatch.from_arrays([batch.column("event_id"), batch.column("click"), p], ["event_id", "click", "p"])

        return self._prepared(rows).select("event_id", F.col("_y").cast("int").alias("click"), "_v").mapInArrow(
            score, "event_id long, click int, p double")

    def arrays(self, rows: DataFrame) -> DataFrame:
        """event_id, _y and the unscaled features as an array ``_v``, as the tree models take them; missing values as 0."""
        return self._prepared(rows).withColumn("_v", F.transform("_v", lambda x: F.coalesce(x, F.lit(0.0))))


# Rows per training task of the logistic model. MLlib runs one job per iteration, so on small inputs per-task
# overhead dominates; on large ones the task count grows with the data.
TRAIN_ROWS_PER_TASK = 250_000


def training_vectors(vec: DataFrame) -> tuple[DataFrame, int]:
    """Cache ``vec``, count it, and narrow it (without a shuffle) to one partition per
    ``TRAIN_ROWS_PER_TASK`` rows when it has more partitions than that."""
    vec = vec.persist()
    n = vec.count()
    want = max(1, -(-n // TRAIN_ROWS_PER_TASK))
    return (vec.coalesce(want) if vec.rdd.getNumPartitions() > want else vec), n


def fit_model(spec: ModelSpec, rows: DataFrame, features: list[str], flags: list[str]):
    """Fit statistics and the model on ``rows``; returns (prepared, model)."""
    prep = Prepared.fit(rows, features, flags)
    return prep, fit_prepared(spec, prep, rows)


def fit_prepared(spec: ModelSpec, prep: Prepared, rows: DataFrame):
    """Fit the model on ``rows`` with statistics fitted before."""
    if spec.kind != "logistic":
        return trees.fit_trees(prep.arrays(rows), spec.kind, spec.params)
    vec = prep.vectors(rows, scale=True)
    train, n = training_vectors(vec)
    model = logistic_regression(spec.params, n).fit(train)
    vec.unpersist()
    return model


def predict(spec: ModelSpec, prep: Prepared, model, rows: DataFrame) -> DataFrame:
    """event_id, click and p = predicted click probability."""
    if spec.kind != "logistic":
        return trees.score_trees(model, prep.arrays(rows))
    return prep.probabilities(rows, model.coefficients.toArray(), model.intercept)


def _fold_scores(spec: ModelSpec, rows: DataFrame, fold: str, f: int, prep: Prepared) -> tuple:
    fit_rows = rows.where(F.col(fold) != f)
    val_rows = rows.where(F.col(fold) == f)
    t0 = time.perf_counter()
    model = fit_prepared(spec, prep, fit_rows)
    t1 = time.perf_counter()
    val = predict(spec, prep, model, val_rows).persist()
    val_auc, val_ll = roc_auc(val, "click", "p"), log_loss(val, "click", "p")
    t2 = time.perf_counter()
    tr = predict(spec, prep, model, fit_rows).persist()
    tr_auc, tr_ll = roc_auc(tr, "click", "p"), log_loss(tr, "click", "p")
    val.unpersist()
    tr.unpersist()
    return (spec.name, f, tr_auc, val_auc, tr_ll, val_ll, t1 - t0, t2 - t1)


def with_fold_rates(rows: DataFrame, prepared: list[Prepared]) -> tuple[list[DataFrame], list[Prepared]]:
    """For each fold, the rows with its ad rates and its statistics without them.

    The events are joined to the rates of all folds once, and the features that all folds share are laid out once, not in
    every fit and score.
    """
    first, rated = prepared[0], rows
    if first.rates is not None:
        for f, own in enumerate(prepared):
            rated = own._with_rates(rated, own.rates).withColumnRenamed("avg_ctr", f"avg_ctr {f}")
    shared = [f for f in first.features if f not in OF_FOLDS]
    done = {*shared, *TAG_MAPS.values()} - {"user_age"}  # age bins are taken from the age
    rated = cut_lineage(rated.select(*[f"`{c}`" for c in rated.columns if c not in done],
                                     replace(first, features=shared).values().alias(STORED)))
    own_rates = [rated if first.rates is None else rated.withColumn("avg_ctr", F.col(f"avg_ctr {f}")) for f in range(len(prepared))]
    return own_rates, [replace(own, rates=None, stored=frozenset(shared)) for own in prepared]


def cross_validate(rows: DataFrame, fold: str, features: list[str], flags: list[str],
                   specs: list[ModelSpec], k: int = 5, parallelism: int = 8) -> tuple[list[tuple], list[tuple]]:
    """Per model: means over folds of train and validation AUC and log loss, and fit and
    score seconds. Every statistic of a fold is fitted on its other folds only, once for all models.

    The (model, fold) fits are independent Spark jobs and are submitted from
    ``parallelism`` threads, as MLlib's CrossValidator does, so the cluster
    stays busy while one fit waits on its next iteration. Timings are wall
    seconds under that concurrency. Forests go one at a time: a deep one takes much of the driver's memory,
    and its trees fill the cluster. Returns (summary rows, per-fold rows).
    """
    rated, prepared = with_fold_rates(rows, Prepared.fit_folds(rows, fold, k, features, flags))
    one_forest = Lock()

    def scores(task: tuple[ModelSpec, int]) -> tuple:
        spec, f = task
        with one_forest if spec.kind == "random_forest" else nullcontext():
            return _fold_scores(spec, rated[f], fold, f, prepared[f])

    # A boosted fit is one long task, so those start first and the others fill the remaining slots; forests wait for each other.
    tasks = [(spec, f) for spec in sorted(specs, key=lambda s: ["boosted", "logistic", "random_forest"].index(s.kind)) for f in range(k)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        per_fold = list(pool.map(scores, tasks))
    summary = []
    for spec in specs:
        scores = [s for s in per_fold if s[0] == spec.name]

        def mean(i):
            vals = [s[i] for s in scores if s[i] is not None]
            return float(np.mean(vals)) if vals else None
        summary.append((spec.name, mean(2), mean(3), mean(4), mean(5), mean(6), mean(7)))
    return summary, per_fold


CV_SCHEMA = ("model string, train_auc_mean double, test_auc_mean double, train_logloss_mean double, "
             "test_logloss_mean double, fit_time_mean double, score_time_mean double")
FOLD_SCHEMA = ("model string, fold int, train_auc double, test_auc double, train_logloss double, "
               "test_logloss double, fit_time double, score_time double")


def leaderboard(cv: DataFrame) -> DataFrame:
    """Rank 1 for the highest mean validation AUC; ties by model name; null AUC last."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("test_auc_mean").desc_nulls_last(), F.col("model").asc())
    return cv.select(F.row_number().over(w).cast("int").alias("rank"), "model", "test_auc_mean", "train_auc_mean",
                     "test_logloss_mean", "train_logloss_mean")
