"""Profiles, distributions, cross tabs and per-segment reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.columns import cyclic_decode, round_half_even, safe_ratio
from adlens.operators.splits import order_statistics
from adlens.schemas import WEEKDAYS


def _column_list(spark, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "_i int, column string")


def profile_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per numeric column: type, rows, non_null, mean, sample std, min, quartiles, max.

    Counts, moments and extremes come from one aggregation. Quartiles are exact
    (linear interpolation at (m-1)·q) and come from batched order statistics
    over a long (column, value) view, so every column is served by the same few
    passes. Decimal columns are ranked on their unscaled integer values.
    """
    spark = df.sparkSession
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"nn_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
                 F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    st = df.agg(*aggs).collect()[0]
    scale = {c: (10 ** types[c].scale if isinstance(types[c], T.DecimalType) else 1) for c in cols}
    long = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.col(c) * F.lit(scale[c])).cast("long").alias("v"))
                                         for i, c in enumerate(cols)])).alias("x")).select("x.i", "x.v").where(F.col("v").isNotNull())
    from fractions import Fraction
    qs = [Fraction(1, 4), Fraction(1, 2), Fraction(3, 4)]
    targets, index = [], []
    for i, c in enumerate(cols):
        m = st[f"nn_{c}"]
        if m == 0:
            continue
        for r in sorted({int((m - 1) * q) + 1 for q in qs} | {min(m, int((m - 1) * q) + 2) for q in qs}):
            targets.append((F.col("i") == F.lit(i), r))
            index.append((c, r))
    long = long.persist()
    try:
        vals = order_statistics(long, [F.col("v")], targets) if targets else []
    finally:
        long.unpersist()
    at = {k: v[0] / scale[k[0]] for k, v in zip(index, vals)}
    rows = []
    for c in cols:
        m = st[f"nn_{c}"]
        quart = []
        for q in qs:
            if m == 0:
                quart.append(None)
                continue
            pos = (m - 1) * q
            lo = int(pos)
            a, b = at[(c, lo + 1)], at[(c, min(m, lo + 2))]
            quart.append(float(a + (b - a) * float(pos - lo)))
        rows.append((c, types[c].simpleString(), st["_rows"], st[f"nn_{c}"], st[f"mean_{c}"], st[f"std_{c}"],
                     st[f"min_{c}"], quart[0], quart[1], quart[2], st[f"max_{c}"]))
    schema = ("column string, type string, rows long, non_null long, mean double, std double, min double, "
              "q1 double, median double, q3 double, max double")
    return spark.createDataFrame(rows, schema)


def profile_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct values, most frequent value (ties to the
    smallest in code-point order) and its count. An all-null column has top null, freq 0."""
    spark = df.sparkSession
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in cols])).alias("x")).select("x.column", "x.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("column").agg(F.sum("n").alias("non_null"), F.count(F.lit(1)).alias("distinct"),
                                       F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"))
    out = _column_list(spark, cols).join(per, "column", "left")
    return out.orderBy("_i").select(
        "column", F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"), F.col("top.value").alias("top"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long").alias("freq"))


def raw_click_label() -> Column:
    """1 for raw Click events only (purchases count as 0)."""
    return F.coalesce((F.col("event_type") == "Click").cast("int"), F.lit(0))


def histogram_by_label(df: DataFrame, cols: list[str], label: Column, bins: int = 100) -> DataFrame:
    """Equal-width histograms per (column, label), each with its own min and max.

    bin = floor((x - min) / width), the maximum in the last bin; every bin is
    listed, empty ones with n = 0; min = max gives one bin 0 holding every row.
    The per-(column, label) extremes are a tiny aggregate joined back by key.
    """
    long = df.select(label.alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])).alias("v")
    ).select(F.col("v.column").alias("column"), "label", F.col("v.x").alias("x")).where(F.col("x").isNotNull())
    stats = long.groupBy("column", "label").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = long.join(F.broadcast(stats), ["column", "label"]).select(
        "column", "label",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("column", "label", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("column", "label", "_lo", "_hi", F.explode(
        F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    g = grid.join(counts, ["column", "label", "bin"], "left")
    lo = F.col("_lo") + F.col("bin") * width
    return g.select("column", F.col("label").cast("int").alias("label"), F.col("bin").cast("int").alias("bin"),
                    lo.alias("lo"), F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(lo + width).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def category_counts_by_label(df: DataFrame, cols: list[str], label: Column) -> DataFrame:
    """Rows per (column, value, label); null is its own value."""
    long = df.select(label.alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("v"))
    return (long.groupBy(F.col("v.column").alias("column"), F.col("v.value").alias("value"), "label")
            .agg(F.count(F.lit(1)).cast("long").alias("n"))
            .select("column", "value", F.col("label").cast("int").alias("label"), "n"))


def crosstab_counts(df: DataFrame, row: Column, col: str, values: list[int], all_rows: DataFrame) -> DataFrame:
    """Counts of ``row`` against the listed values of ``col``; absent cells are 0 and
    every row of ``all_rows`` (column ``bin``) is present."""
    c = df.groupBy(row.alias("bin")).agg(*[F.count_if(F.col(col) == F.lit(v)).alias(f"{col}_{v}") for v in values])
    j = all_rows.join(c, "bin", "left")
    return j.select(*all_rows.columns, *[F.coalesce(F.col(f"{col}_{v}"), F.lit(0)).cast("long").alias(f"{col}_{v}")
                                         for v in values])


def segment_funnel(df: DataFrame, segment: str) -> DataFrame:
    """Per segment (null kept as a group): impressions, clicks, conversions, ctr, cvr and
    ctvr_pct = ctr × cvr × 100; zero denominators give null."""
    s = df.groupBy(F.col(segment).alias("segment")).agg(
        F.sum("imp").cast("long").alias("impressions"), F.sum("click").cast("long").alias("clicks"),
        F.sum("purchase").cast("long").alias("conversions"))
    return _with_funnel_rates(s, pct=True)


def _with_funnel_rates(s: DataFrame, pct: bool) -> DataFrame:
    ctr = safe_ratio("clicks", "impressions")
    cvr = safe_ratio("conversions", "clicks")
    s = s.select("*", ctr.alias("ctr"), cvr.alias("cvr"))
    if pct:
        return s.select("*", (F.col("ctr") * F.col("cvr") * F.lit(100.0)).alias("ctvr_pct"))
    return s.select("*", F.when(F.col("cvr") != 0, F.col("ctr") * F.col("cvr")).alias("ctvr"))


def segment_matrix(df: DataFrame, user_segment: str, ad_segment: str) -> DataFrame:
    """Per (user segment, ad segment) pair present: funnel sums, ctr, cvr and
    ctvr = ctr × cvr (not in percent; null when cvr is 0 or null)."""
    s = df.groupBy(F.col(user_segment).alias("user_segment"), F.col(ad_segment).alias("ad_segment")).agg(
        F.sum("imp").cast("long").alias("impressions"), F.sum("click").cast("long").alias("clicks"),
        F.sum("purchase").cast("long").alias("conversions"))
    return _with_funnel_rates(s, pct=False)


def pivot_metric(matrix: DataFrame, row: str, col: str, metric: str, values: list, names: list[str] | None = None) -> DataFrame:
    """Wide table: one row per ``row`` value, one column per listed ``col`` value holding
    ``metric``; an absent pair is null. The values are given, so no extra pass finds them."""
    names = names or [str(v).lower() for v in values]
    p = matrix.groupBy(row).pivot(col, values).agg(F.first(metric))
    return p.select(row, *[F.col(f"`{v}`").cast("double").alias(n) for v, n in zip(values, names)])


def weekday_shares(df: DataFrame, segment: str, day: str = "day_of_week") -> DataFrame:
    """Per segment: share of rows on each weekday among rows with a weekday."""
    d = F.col(day)
    aggs = [F.try_divide(F.count_if(d == F.lit(w)).cast("double"), F.count(d).cast("double")).alias(w.lower())
            for w in WEEKDAYS]
    return df.groupBy(F.col(segment).alias("segment")).agg(*aggs)


def segment_time_profile(df_timed: DataFrame, segment: str) -> DataFrame:
    """Per segment: mean decoded hour in [0, 24) and mean decoded weekday (rounded half to
    even per row, 7 wrapping to 0)."""
    hour = cyclic_decode("hour_sin", "hour_cos", 24)
    wd = F.pmod(F.bround(cyclic_decode("weekday_sin", "weekday_cos", 7), 0), F.lit(7.0))
    return df_timed.groupBy(F.col(segment).alias("segment")).agg(F.avg(hour).alias("mean_hour"),
                                                                  F.avg(wd).alias("mean_weekday"))


def segment_means(df: DataFrame, segment: str, cols: list[str]) -> DataFrame:
    """Per segment: row count and the mean of each numeric column (nulls ignored)."""
    return df.groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols])


def segment_profile_report(rollup: DataFrame, segment: str, digits: int = 4) -> DataFrame:
    """Per segment of rolled-up users: member count, mean floored rates, funnel sums and
    rates, every double rounded half to even."""
    s = rollup.groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).cast("long").alias("users"), F.avg("ctr").alias("mean_ctr"), F.avg("cvr").alias("mean_cvr"),
        F.avg("eng_rate").alias("mean_eng_rate"), F.sum("impressions").cast("long").alias("impressions"),
        F.sum("clicks").cast("long").alias("clicks"), F.sum("purchases").cast("long").alias("conversions"))
    s = _with_funnel_rates(s, pct=True)
    return s.select(*[round_half_even(c, digits).alias(c) if t == "double" else F.col(c) for c, t in s.dtypes])


def preview(df: DataFrame, order: list[str], n: int = 100) -> DataFrame:
    """The first n rows in ``order`` (a per-partition top n, then a merge)."""
    return df.orderBy(*order).limit(n)


def weekly_shares(df: DataFrame, segment: str, ts: str = "ts") -> DataFrame:
    """Per segment and week (starting Monday): rows, and that week's share of the segment's
    rows with a time. The null segment is its own group; rows without a time are left out.

    One aggregation to (segment, week) rows, combined map-side, so the window that
    totals each segment runs over segments × weeks rows, never over the events.
    """
    # The Monday on or before the day: date arithmetic only, independent of the session zone.
    week = F.next_day(F.date_sub(F.to_date(F.col(ts)), 7), "Mon")
    per_week = (df.where(F.col(ts).isNotNull())
                .groupBy(F.col(segment).alias("segment"), week.alias("week_start"))
                .agg(F.count(F.lit(1)).cast("long").alias("events")))
    total = F.sum("events").over(Window.partitionBy("segment"))
    return per_week.select("segment", "week_start", "events", (F.col("events") / total).alias("share"))


# Reference SQL over clean: the first 100 clean events by time, then event id.
EVENT_PREVIEW_SQL = """
SELECT event_id, ad_id, user_id, ts, day_of_week, event_type, ingested_at
FROM clean ORDER BY ts, event_id LIMIT 100
"""


# The enriched columns the two profiles describe, with the Spark type name of each
# numeric one as the numeric profile reports it.
PROFILED_NUMERIC_TYPES = [("event_id", "bigint"), ("ad_id", "bigint"), ("campaign_id", "bigint"),
                          ("duration_days", "int"), ("total_budget", "decimal(18,2)"), ("user_age", "int"),
                          ("imp", "int"), ("click", "int"), ("purchase", "int"), ("engagement", "int")]
PROFILED_TEXT_COLUMNS = ["user_id", "day_of_week", "event_type", "ad_platform", "ad_type", "target_gender",
                         "target_age_group", "target_interests", "user_gender", "interests"]

# Reference SQL over a view named enriched: one row per numeric column with counts,
# mean, sample deviation, extremes and linearly interpolated quartiles.
PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", '{t}' AS type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count({c}) AS BIGINT) AS non_null, CAST(avg({c}) AS DOUBLE) AS mean,
       CAST(stddev_samp({c}) AS DOUBLE) AS std, CAST(min({c}) AS DOUBLE) AS min,
       CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3, CAST(max({c}) AS DOUBLE) AS max
FROM enriched""" for c, t in PROFILED_NUMERIC_TYPES)

# Reference SQL over a view named enriched: one row per text column with non-null and
# distinct counts and the most frequent value (ties to the smallest).
PROFILE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column",
       CAST((SELECT count({c}) FROM enriched) AS BIGINT) AS non_null,
       CAST((SELECT count(DISTINCT {c}) FROM enriched) AS BIGINT) AS "distinct",
       (SELECT {c} FROM enriched WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       CAST(coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM enriched WHERE {c} IS NOT NULL GROUP BY {c})), 0)
            AS BIGINT) AS freq""" for c in PROFILED_TEXT_COLUMNS)
