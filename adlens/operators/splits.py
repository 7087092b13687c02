"""Exact, seeded splits, folds and samples that never rank the whole table in one task.

A split with exact quotas needs the q-th smallest row of each label under a
seeded order. Sorting the table, or a window partitioned by a 0/1 label, would
put each label in one task. Instead ``order_statistics`` narrows the answer
with a few aggregation passes: each pass counts rows per bucket of the key
range (a partial aggregation whose result is at most ``buckets`` rows per
target), the bucket holding the q-th row becomes the next range, and once a
range holds at most ``limit`` rows those few key tuples are fetched and the
exact one picked. Only per-bucket counts and the final small set ever reach
the driver. The answer is a threshold, so assigning a row to its part is a
row-wise comparison: no join, no shuffle, and the same rule applies to any
table that carries the key (for example the enriched events).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import ceil_share, exact_fraction, is_click, ts_micros
from adlens.functions.hashing import seeded_hash


def _lex_le(keys: list[Column], values: tuple) -> Column:
    """keys <= values in lexicographic order."""
    expr = keys[-1] <= F.lit(values[-1])
    for k, v in zip(reversed(keys[:-1]), reversed(values[:-1])):
        expr = (k < F.lit(v)) | ((k == F.lit(v)) & expr)
    return expr


def order_statistics(df: DataFrame, keys: list[Column], targets: list[tuple[Column, int]],
                     buckets: int = 4096, limit: int = 20000) -> list[tuple | None]:
    """For each target (row filter, rank r >= 1), the key tuple of the r-th smallest
    matching row in the lexicographic order of ``keys`` (non-null longs).

    Returns None for a target whose rank is below 1 or above its row count.
    Targets with the same filter share their passes while their ranges agree,
    so many ranks of one column cost the same scans as one. Each pass is one
    scan with a partial aggregation; persist ``df`` first when it is expensive
    to recompute.
    """
    nk = len(keys)
    filters: list[Column] = []
    fids: list[int] = []
    seen: dict[str, int] = {}
    for f, _ in targets:
        key = str(f)
        if key not in seen:
            seen[key] = len(filters)
            filters.append(f)
        fids.append(seen[key])
    base = df.select(*[k.cast("long").alias(f"_k{i}") for i, k in enumerate(keys)],
                     *[F.coalesce(f, F.lit(False)).alias(f"_f{i}") for i, f in enumerate(filters)])
    kcol = [F.col(f"_k{i}") for i in range(nk)]
    results: list[tuple | None] = [None] * len(targets)

    def cond(fid: int, j: int, fixed: tuple, lo, hi) -> str:
        parts = [f"_f{fid}"] + [f"_k{i} = {int(v)}" for i, v in enumerate(fixed)]
        if lo is not None:
            parts.append(f"_k{j} BETWEEN {int(lo)} AND {int(hi)}")
        return " AND ".join(parts)

    if not targets:
        return results
    aggs = []
    for i in range(len(filters)):
        f = F.col(f"_f{i}")
        aggs += [F.count_if(f).alias(f"n{i}"), F.min(F.when(f, kcol[0])).alias(f"lo{i}"),
                 F.max(F.when(f, kcol[0])).alias(f"hi{i}")]
    first = base.agg(*aggs).collect()[0]
    # A group is (fid, j, fixed, lo, hi, count) with the targets narrowing inside it.
    groups: dict[tuple, list[list]] = {}
    for t, ((_, rank), fid) in enumerate(zip(targets, fids)):
        n = first[f"n{fid}"]
        if 1 <= rank <= n:
            groups.setdefault((fid, 0, (), first[f"lo{fid}"], first[f"hi{fid}"], n), []).append([t, rank])

    while groups:
        finals = {g: ts for g, ts in groups.items() if g[5] <= limit}
        if finals:
            glist = list(finals)
            pick = "array(" + ", ".join(f"CASE WHEN {cond(*g[:5])} THEN {i} END" for i, g in enumerate(glist)) + ")"
            rows = (base.select(F.explode(F.expr(pick)).alias("_g"), *kcol).where(F.col("_g").isNotNull()).collect())
            got: dict[int, list[tuple]] = {}
            for r in rows:
                got.setdefault(r["_g"], []).append(tuple(r[f"_k{i}"] for i in range(nk)))
            for i, g in enumerate(glist):
                vals = sorted(got.get(i, []))
                for t, need in finals[g]:
                    results[t] = vals[need - 1]
        groups = {g: ts for g, ts in groups.items() if g[5] > limit}
        if not groups:
            break
        glist = list(groups)
        items = []
        for i, (fid, j, fixed, lo, hi, _) in enumerate(glist):
            width = max(1, -(-(hi - lo + 1) // buckets))
            items.append(f"CASE WHEN {cond(fid, j, fixed, lo, hi)} THEN named_struct('g', {i}, "
                         f"'b', (_k{j} - {int(lo)}) div {width}, 'v', _k{j}) END")
        counted = (base.select(F.explode(F.expr("array(" + ", ".join(items) + ")")).alias("x")).where(F.col("x").isNotNull())
                   .groupBy("x.g", "x.b").agg(F.count(F.lit(1)).alias("n"), F.min("x.v").alias("lo"),
                                             F.max("x.v").alias("hi")).collect())
        per_g: dict[int, list] = {}
        for r in counted:
            per_g.setdefault(r["g"], []).append((r["b"], r["n"], r["lo"], r["hi"]))
        nxt: dict[tuple, list[list]] = {}
        for i, g in enumerate(glist):
            fid, j, fixed, _, _, _ = g
            ordered = sorted(per_g.get(i, []))
            for t, need in groups[g]:
                cum = 0
                for b, n, lo, hi in ordered:
                    if cum + n >= need:
                        break
                    cum += n
                need -= cum
                if n > limit and lo == hi:
                    nfixed = fixed + (lo,)
                    if j + 1 == nk:
                        results[t] = nfixed
                        continue
                    mm = base.where(F.expr(cond(fid, j + 1, nfixed, None, None))).agg(
                        F.min(kcol[j + 1]), F.max(kcol[j + 1])).collect()[0]
                    nxt.setdefault((fid, j + 1, nfixed, mm[0], mm[1], n), []).append([t, need])
                else:
                    nxt.setdefault((fid, j, fixed, lo, hi, n), []).append([t, need])
        groups = nxt
    return results


@dataclass
class ThresholdRule:
    """Row-wise membership rule: a row of label l is 'inside' when its (hash, key) is
    at or below that label's threshold; labels without a threshold select nothing."""

    label: Column
    keys: list[Column]
    thresholds: dict = field(default_factory=dict)
    everything: set = field(default_factory=set)

    def inside(self) -> Column:
        expr = F.lit(False)
        for lab, thr in self.thresholds.items():
            expr = expr | ((self.label == F.lit(lab)) & _lex_le(self.keys, thr))
        for lab in self.everything:
            expr = expr | (self.label == F.lit(lab))
        return expr


def label_quotas(counts: dict, share: float) -> dict:
    """Per-label quotas summing to ceil(share·n), each the floor or ceiling of share·n_l
    (largest remainder; ties to the smaller label value)."""
    f = exact_fraction(share)
    total = ceil_share(sum(counts.values()), share)
    base = {lab: (n * f.numerator) // f.denominator for lab, n in counts.items()}
    rem = {lab: Fraction(n) * f - base[lab] for lab, n in counts.items()}
    extra = total - sum(base.values())
    for lab in sorted(counts, key=lambda x: (-rem[x], x))[:extra]:
        base[lab] += 1
    return base


def _label_counts(df: DataFrame, label: Column) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label.alias("_l")).count().collect()}


def stratified_split_rule(df: DataFrame, label: Column, key: str, test_share: float = 0.2, seed: int = 0,
                          purpose: str = "split") -> ThresholdRule:
    """The rule of a seeded split with exactly ceil(test_share·n) test rows, shared
    between labels so each label's test count is the floor or ceiling of its share."""
    h = seeded_hash(purpose, seed, key)
    counts = _label_counts(df, label)
    quotas = label_quotas(counts, test_share)
    labs = sorted(counts)
    thr = order_statistics(df, [h, F.col(key)], [(label == F.lit(lab), quotas[lab]) for lab in labs])
    rule = ThresholdRule(label=label, keys=[h, F.col(key)])
    for lab, t in zip(labs, thr):
        if quotas[lab] >= counts[lab]:
            rule.everything.add(lab)
        elif t is not None:
            rule.thresholds[lab] = t
    return rule


def click_label(event_type: str = "event_type") -> Column:
    return F.coalesce(is_click(event_type), F.lit(0))


def split_column(rule: ThresholdRule) -> Column:
    return F.when(rule.inside(), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(clean: DataFrame, test_share: float = 0.2, seed: int = 0) -> tuple[DataFrame, ThresholdRule]:
    """Events with their click label and split ('train'/'test'); also returns the rule,
    which assigns the same split to any row carrying event_id and event_type."""
    label = click_label()
    rule = stratified_split_rule(clean, label, "event_id", test_share, seed)
    out = clean.select("event_id", label.alias("click"), split_column(rule).alias("split"))
    return out, rule


def stratified_folds_column(df: DataFrame, label: Column, key: str, k: int = 5, seed: int = 0,
                            purpose: str = "fold") -> Column:
    """A fold number 0..k-1 per row: within each label, fold sizes differ by at most one,
    and membership is a seeded function of the key alone."""
    h = seeded_hash(purpose, seed, key)
    keys = [h, F.col(key)]
    counts = _label_counts(df, label)
    labs = sorted(counts)
    targets, index = [], []
    for lab in labs:
        for f in range(1, k):
            targets.append((label == F.lit(lab), (f * counts[lab]) // k))
            index.append(lab)
    thr = order_statistics(df, keys, targets)
    fold = F.lit(0)
    for lab, t in zip(index, thr):
        above = F.lit(True) if t is None else ~_lex_le(keys, t)
        fold = fold + F.when((label == F.lit(lab)) & above, F.lit(1)).otherwise(F.lit(0))
    return fold.cast("int")


def sample_exact_rule(df: DataFrame, key: str, n: int = 10000, seed: int = 42,
                      purpose: str = "sample") -> Column:
    """A predicate selecting exactly min(n, rows) rows: those with the n smallest seeded hashes.

    Equal hashes are ordered by the key itself when it is an integer, otherwise by a
    second seeded hash of it (the threshold search orders whole numbers)."""
    h = seeded_hash(purpose, seed, key)
    integral = isinstance(df.schema[key].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    tie = F.col(key) if integral else seeded_hash(f"{purpose}-tie", seed, key)
    total = df.count()
    if total <= n:
        return F.lit(True)
    (thr,) = order_statistics(df, [h, tie], [(F.lit(True), n)])
    return _lex_le([h, tie], thr)


def chronological_split_rule(clean: DataFrame, ts: str = "ts", key: str = "event_id",
                             test_share: float = 0.2) -> Column:
    """'train' for all but the last ceil(test_share·n) rows in (ts, key) order, else 'test'."""
    n = clean.count()
    n_train = n - ceil_share(n, test_share)
    keys = [ts_micros(ts), F.col(key)]
    if n_train <= 0:
        return F.lit("test")
    (thr,) = order_statistics(clean, keys, [(F.lit(True), n_train)])
    return F.when(_lex_le(keys, thr), F.lit("train")).otherwise(F.lit("test"))


def exact_quantiles(df: DataFrame, value: Column, qs: list[float], scale: int = 1) -> list[float | None]:
    """Quantiles with linear interpolation at position (m-1)·q of the m sorted non-null
    values, exact at any scale (order statistics, not a full sort).

    ``value`` must be integral after multiplying by ``scale`` (use 100 for money).
    """
    return exact_quantiles_of_parts(df, value, qs, [F.lit(True)], scale)[0]


def exact_quantiles_of_parts(df: DataFrame, value: Column, qs: list[float], parts: list[Column],
                             scale: int = 1) -> list[list[float | None]]:
    """``exact_quantiles`` of each part of the rows, given as filters that may overlap. All parts share their passes."""
    src = df.select((value * F.lit(scale)).cast("long").alias("_v"), *[p.alias(f"_p{i}") for i, p in enumerate(parts)]).where(F.col("_v").isNotNull())
    sizes = src.agg(*[F.count_if(F.col(f"_p{i}")) for i in range(len(parts))]).first()
    places = [[(m - 1) * Fraction(str(q)) for q in qs] if m else [] for m in sizes]
    wanted = sorted({(i, r) for i, at in enumerate(places) for pos in at for r in (int(pos) + 1, min(sizes[i], int(pos) + 2))})
    vals = order_statistics(src, [F.col("_v")], [(F.col(f"_p{i}"), r) for i, r in wanted])
    found = {key: v[0] / scale for key, v in zip(wanted, vals, strict=True)}

    def between(i: int, pos: Fraction) -> float:
        a, b = found[i, int(pos) + 1], found[i, min(sizes[i], int(pos) + 2)]
        return a + (b - a) * float(pos - int(pos))

    return [[between(i, pos) for pos in at] or [None] * len(qs) for i, at in enumerate(places)]


# Reference SQL over clean: the last ceil(n / 5) events by (ts, event_id) are test.
CHRONOLOGICAL_SPLIT_SQL = """
SELECT event_id, ts,
       CASE WHEN row_number() OVER (ORDER BY ts, event_id)
                 > (SELECT count(*) FROM clean) - ((SELECT count(*) FROM clean) + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM clean
"""
