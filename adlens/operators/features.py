"""Per-event time features, interest tags and fitted encoders (vocabularies, scalers, bins, PCA).

Every fitted encoder has a fit step whose result is a few statistics (an
aggregate over the data) and a transform step that is a row-wise projection,
so applying it never shuffles and train and test get identical columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.columns import (col_, cyclic_encode, flag_name, flag_name_col, interval_label,
                                      split_tags, tag_count, whole_days_between)
from adlens.operators.splits import exact_quantiles_of_parts


def event_time_features(clean: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar parts, days since the first event, weekday index and cyclic encodings.

    The earliest ts is one global aggregate, put on every event as a literal.
    """
    start = clean.agg(F.min(ts)).collect()[0][0]
    e = clean.withColumn("_start", F.lit(start).cast("timestamp_ntz"))
    return e.select(*time_feature_columns(ts, "_start"))


def time_feature_columns(ts: str = "ts", start: str = "_start", key: str = "event_id") -> list[Column]:
    hour = F.hour(ts)
    wd = F.weekday(ts)
    hs, hc = cyclic_encode(hour, 24)
    ws, wc = cyclic_encode(wd, 7)
    return [F.col(key), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), hour.alias("hour"),
            whole_days_between(start, ts).alias("day_from_start"), wd.cast("int").alias("weekday"),
            hs.alias("hour_sin"), hc.alias("hour_cos"), ws.alias("weekday_sin"), wc.alias("weekday_cos")]


def entity_tag_counts(df: DataFrame, id_col: str, text_col: str, source: str) -> DataFrame:
    """(source, id, tag, n) per entity row: occurrences of each tag in its interest text.

    Counting happens inside each row (no regrouping), so the cost is one pass.
    """
    tags = split_tags(text_col)
    t = df.select(F.lit(source).alias("source"), F.col(id_col).cast("string").alias("id"), tags.alias("tags"))
    t = t.select("source", "id", "tags", F.explode(F.array_distinct("tags")).alias("tag"))
    return t.select("source", "id", "tag",
                    F.size(F.filter("tags", lambda x: x == F.col("tag"))).cast("int").alias("n"))


def tag_counts(users_latest: DataFrame, ads: DataFrame) -> DataFrame:
    """Tag counts of every user (users_latest) and ad, as (source, id, tag, n)."""
    return (entity_tag_counts(users_latest, "user_id", "interests", "user")
            .unionByName(entity_tag_counts(ads, "ad_id", "target_interests", "ad")))


def fit_vocabulary(df: DataFrame, values: Column) -> list[str]:
    """The sorted distinct non-null values of an expression (an array column is exploded)."""
    return sorted(r[0] for r in df.select(values.alias("_v")).where(F.col("_v").isNotNull()).distinct().collect())


def fit_tag_vocabulary(df: DataFrame, text_col: str) -> list[str]:
    """Every tag seen in an interest-text column."""
    return fit_vocabulary(df.select(text_col).distinct(), F.explode(split_tags(text_col)))


def multi_hot(text_col: str, vocabulary: list[str], prefix: str) -> list[Column]:
    """One count column per tag (``prefix + tag``): 'a,a' gives 2, null text gives 0."""
    tags = split_tags(text_col)
    return [tag_count(tags, t).alias(prefix + t) for t in vocabulary]


def tag_map(text_col: str) -> Column:
    """The counts of an interest text's tags as a map, which stays small however large the vocabulary is."""
    tags = split_tags(text_col)
    return F.map_from_entries(F.transform(F.array_distinct(tags), lambda t: F.struct(
        t.alias("tag"), F.size(F.filter(tags, lambda x: x == t)).cast("double").alias("n"))))


def counts_in_order(tag_map: str | Column, vocabulary: list[str]) -> Column:
    """The counts of a tag map as an array in the order of the vocabulary, 0 for tags that it lacks."""
    known = F.array(*[F.lit(t) for t in vocabulary]).cast("array<string>")
    # As an argument of the outer function the map is built once for each row, not once for each tag.
    return F.transform(F.array(col_(tag_map)), lambda counts: F.transform(
        known, lambda t: F.coalesce(F.try_element_at(counts, t), F.lit(0.0))))[0]


def tag_statistics(df: DataFrame, tag_map: str, vocabulary: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each tag's count over all rows, from the tags that occur."""
    seen = df.select(F.explode(tag_map).alias("tag", "n")).groupBy("tag").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"))
    sums, rows = {r.tag: (int(r.total), int(r.squares)) for r in seen.collect()}, df.count()
    return {t: count_moments(rows, *sums.get(t, (0, 0))) for t in vocabulary}


def count_moments(rows: int, total: int, squares: int) -> tuple[float | None, float | None]:
    """Mean and population deviation of whole numbers from their sum and sum of squares."""
    if not rows:
        return None, None
    # Whole numbers keep the variance of a constant count at exactly 0.
    return total / rows, math.sqrt(rows * squares - total * total) / rows


def categorical_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, position, n, flag) for each non-null value of each column.

    position ranks values in code-point order within the column; the window
    runs over the small per-value aggregate, never over the rows.
    """
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                         for c in columns])).alias("x")).select("x.column", "x.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("value").cast("binary"))
    return counts.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("position"),
                         "n", flag_name_col("column", "value").alias("flag"))


def vocabulary_flags(vocab_rows: list) -> list[tuple[str, str, str]]:
    """(column, value, flag) triples from collected categorical_vocabulary rows, in order."""
    return sorted(((r["column"], r["value"], r["flag"]) for r in vocab_rows),
                  key=lambda x: (x[0], x[1].encode("utf-8")))


def one_hot(flags: list[tuple[str, str, str]]) -> list[Column]:
    """0/1 flag columns from (column, value, flag); a null value gives 0 in every flag."""
    return [F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(f) for c, v, f in flags]


def one_hot_values(column: str, values: list[str]) -> list[Column]:
    """0/1 flag columns for given values of one column."""
    return one_hot([(column, v, flag_name(column, v)) for v in values])


@dataclass
class Standardizer:
    """(x - mean) / population std per column; a constant column maps to 0."""

    stats: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str]) -> "Standardizer":
        if not cols:
            return cls({})
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        r = df.agg(*aggs).collect()[0]
        return cls({c: (r[f"m_{c}"], r[f"s_{c}"]) for c in cols})

    def column(self, c: str, fill_null: float | None = None) -> Column:
        mean, std = self.stats[c]
        x = F.col(c).cast("double")
        if mean is None:
            z = F.lit(None).cast("double")
        elif not std:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(mean)) / F.lit(std)
        if fill_null is not None:
            z = F.coalesce(z, F.lit(fill_null))
        return z

    def columns(self, fill_null: float | None = None, suffix: str = "") -> list[Column]:
        return [self.column(c, fill_null).alias(c + suffix) for c in self.stats]

    def inverse(self, c: str, z: str | Column) -> Column:
        """Exact inverse: z · population std + mean."""
        mean, std = self.stats[c]
        return col_(z) * F.lit(float(std or 0.0)) + F.lit(mean)


def minmax_scale(df: DataFrame, cols: list[str]) -> list[Column]:
    """(x - min) / (max - min) across the rows of ``df``; min = max gives 0; null stays null.

    One aggregation pass finds the bounds; they enter the columns as literals.
    """
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double"))]
    r = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        lo, hi = r[2 * i], r[2 * i + 1]
        if lo is None:
            out.append(F.lit(None).cast("double").alias(c))
        elif hi == lo:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((x - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return out


@dataclass
class QuantileBins:
    """Equal-frequency bins closed on the right; the first bin also holds the minimum."""

    edges: list[float]

    @classmethod
    def fit(cls, df: DataFrame, c: str, q: int = 4) -> "QuantileBins":
        return cls.fit_parts(df, c, [F.lit(True)], q)[0]

    @classmethod
    def fit_parts(cls, df: DataFrame, c: str, parts: list[Column], q: int = 4) -> list["QuantileBins"]:
        """Bins of each part of the rows, given as filters. The parts share their passes and may overlap."""
        found = exact_quantiles_of_parts(df, F.col(c), [i / q for i in range(q + 1)], parts)
        return [cls([] if vals[0] is None else sorted(set(vals))) for vals in found]

    @property
    def inner(self) -> list[float]:
        return self.edges[1:-1]

    def bin(self, c: str) -> Column:
        """Bin number: how many inner edges lie strictly below x; null stays null."""
        x = F.col(c).cast("double")
        b = F.lit(0)
        for e in self.inner:
            b = b + F.when(x > F.lit(e), F.lit(1)).otherwise(F.lit(0))
        return F.when(x.isNotNull(), b.cast("int"))

    def rows(self) -> list[tuple[int, float, float, str]]:
        """(bin, lo, hi, label): the first label starts below the minimum by 0.1% of the range."""
        if not self.edges:
            return []
        edges = self.edges if len(self.edges) > 1 else self.edges * 2
        lo0 = edges[0] - 0.001 * (edges[-1] - edges[0])
        out = []
        for i in range(len(edges) - 1):
            lo, hi = edges[i], edges[i + 1]
            lab_lo = lo0 if i == 0 else lo
            out.append((i, float(lo), float(hi), f"{math.floor(lab_lo)}–{math.ceil(hi)}"))
        return out


@dataclass
class CentredPCA:
    """Principal components of centred, unscaled columns; each component is unit length,
    signed so its largest-magnitude weight is positive."""

    cols: list[str]
    means: list[float]
    components: np.ndarray  # d x k
    explained_variance_ratio: list[float]

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], k: int = 2) -> "CentredPCA":
        means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
        means = [float(means_row[c] or 0.0) for c in cols]
        vec = VectorAssembler(inputCols=cols, outputCol="_x", handleInvalid="keep").transform(
            df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]))
        return cls._of_vectors(vec, cols, means, k)

    @classmethod
    def _of_vectors(cls, vec: DataFrame, cols: list[str], means: list[float], k: int) -> "CentredPCA":
        k_eff = min(k, len(cols))
        model = PCA(k=k_eff, inputCol="_x", outputCol="_p").fit(vec)
        pcs = model.pc.toArray().copy()
        for j in range(pcs.shape[1]):
            i = int(np.argmax(np.abs(pcs[:, j])))
            if pcs[i, j] < 0:
                pcs[:, j] = -pcs[:, j]
        return cls(cols, means, pcs, [float(v) for v in model.explainedVariance.toArray()])

    def projection(self, names: list[str] | None = None) -> list[Column]:
        """Centred projections on each component, as row-wise expressions."""
        names = names or [f"pc{j + 1}" for j in range(self.components.shape[1])]
        out = []
        for j, name in enumerate(names):
            e = F.lit(0.0)
            for i, c in enumerate(self.cols):
                w = float(self.components[i, j])
                if w != 0.0:
                    e = e + F.lit(w) * (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(self.means[i]))
            out.append(e.alias(name))
        return out

    def loadings(self) -> list[tuple[int, str, float, float]]:
        return [(j + 1, c, float(self.components[i, j]), self.explained_variance_ratio[j])
                for j in range(self.components.shape[1]) for i, c in enumerate(self.cols)]


class TagPCA(CentredPCA):
    """Components of interest tags. Their counts stay one array for each row, so thousands of tags need no columns."""

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, vocabulary: list[str], k: int = 2) -> "TagPCA":
        counted = df.select(tag_map(text_col).alias("_t"))
        means = [mean or 0.0 for mean, _ in tag_statistics(counted, "_t", vocabulary).values()]
        return cls._of_vectors(counted.select(array_to_vector(counts_in_order("_t", vocabulary)).alias("_x")), vocabulary, means, k)

    def projection_of(self, text_col: str, names: list[str]) -> list[Column]:
        """Centred projections of an interest text on each component."""
        numbers = lambda values: F.array(*[F.lit(float(v)) for v in values])
        centred = F.zip_with(counts_in_order(tag_map(text_col), self.cols), numbers(self.means), lambda x, mean: x - mean)
        return [F.aggregate(F.zip_with(centred, numbers(self.components[:, j]), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x).alias(name)
                for j, name in enumerate(names[:self.components.shape[1]])]

    def quick_projection_of(self, text_col: str, names: list[str]) -> list[Column]:
        """``projection_of`` up to rounding, at the cost of the text's own tags instead of the whole vocabulary: for long tables."""
        out = []
        for j, name in enumerate(names[:self.components.shape[1]]):
            weights = [float(v) for v in self.components[:, j]]
            # The projection is linear, so it is the sum over the text's own tags, less that of the means.
            known = F.create_map(*[F.lit(x) for pair in zip(self.cols, weights) for x in pair]) if self.cols else F.lit(None).cast("map<string,double>")
            total = F.aggregate(split_tags(text_col), F.lit(0.0), lambda a, t: a + F.coalesce(F.try_element_at(known, t), F.lit(0.0)))
            centre = sum(mean * w for mean, w in zip(self.means, weights, strict=True))
            out.append((F.coalesce(total, F.lit(0.0)) - F.lit(float(centre))).alias(name))
        return out


# Reference SQL (DuckDB dialect) for tag counts, over a view named users_latest (the
# upserted user dimension) and the ads view: one row per (source, id, tag).
TAG_COUNTS_SQL = r"""
WITH pieces AS (
  SELECT 'user' AS source, user_id AS id, lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) AS tag
  FROM users_latest, unnest(string_split(interests, ',')) AS s(t)
  WHERE interests IS NOT NULL
  UNION ALL
  SELECT 'ad' AS source, CAST(ad_id AS VARCHAR) AS id, lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) AS tag
  FROM ads, unnest(string_split(target_interests, ',')) AS s(t)
  WHERE target_interests IS NOT NULL
)
SELECT source, id, tag, CAST(count(*) AS INTEGER) AS n FROM pieces WHERE tag <> '' GROUP BY source, id, tag
"""

# Reference SQL over clean: calendar parts, whole days since the first event, the
# weekday index (Monday 0) and the cyclic encodings of hour and weekday.
EVENT_TIME_FEATURES_SQL = """
SELECT event_id, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST((epoch_us(ts) - (SELECT epoch_us(min(ts)) FROM clean)) // 86400000000 AS BIGINT) AS day_from_start,
       CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS weekday_cos
FROM clean
"""

# Reference SQL over a view named behaviour (user_id, click_cnt, purchase_cnt): both
# counts standardized with the population deviation; a constant column gives 0.
SCALE_USER_COUNTS_SQL = """
SELECT user_id,
       CASE WHEN stddev_pop(click_cnt) OVER () = 0 THEN 0.0
            ELSE (click_cnt - avg(click_cnt) OVER ()) / stddev_pop(click_cnt) OVER () END AS click_cnt_z,
       CASE WHEN stddev_pop(purchase_cnt) OVER () = 0 THEN 0.0
            ELSE (purchase_cnt - avg(purchase_cnt) OVER ()) / stddev_pop(purchase_cnt) OVER () END AS purchase_cnt_z
FROM behaviour
"""
