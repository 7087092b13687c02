"""Text statistics and robust outlier rejection.

Documents are compared with their own language and source. For each such group the
minimum covariance determinant (MCD) estimate gives the centre and spread of its best-behaved
half, and a document far from it by Mahalanobis distance is rejected. All groups are
estimated together, as aggregations of sums; no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.scratch import Scratch

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

GROUP = ["of_lang", "of_source"]
STEPS = 4  # concentration steps after the robust start
COMMON_ROWS = 200.0  # the estimate over all documents counts in each group's like so many rows of it
CUTOFF = 300.0  # squared distance; lenient, because even clean statistics have long tails
FLOORS = {"x0": 0.25, "x1": 0.02, "x2": 0.01, "x3": 0.01, "x4": 0.05}  # least standard deviation of each statistic


def _let(value: Column, body) -> Column:
    """Bind a column expression so that a lambda reads it without computing it again."""
    return F.transform(F.array(value), body)[0]


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    # An index beyond the end gives null, so one pass makes the windows; sorting brings equal ones together.
    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
    repeated = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]))
    covered = lambda r: F.size(F.array_distinct(F.flatten(F.transform(
        r, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    repeats = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _let(F.sort_array(windows(w)), lambda s: covered(repeated(s))).cast("long").alias("n_repeat_words")))
    chars = lambda drop: F.char_length(F.translate(text, drop, "")).cast("long")
    return _let(repeats, lambda r: F.struct(
        r["n_words"].alias("n_words"), chars(BLANKS).alias("word_chars"),
        (F.char_length(text) - chars(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        r["n_repeat_words"].alias("n_repeat_words")))


def _vector() -> dict[str, Column]:
    """The statistics as shares and logarithms, so that document length doesn't dominate."""
    words = F.greatest("n_words", F.lit(1))
    return {"x0": F.log1p("n_words"), "x1": F.log1p(F.col("word_chars") / words) / 2,
            "x2": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "x3": F.sqrt(F.col("n_dup_lines") / words), "x4": F.col("n_repeat_words") / words}


def _centres(rows: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Mean and covariance of each group in one aggregation."""
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    sums = rows.groupBy(*keys).agg(F.count("*").alias("rows"), *[F.avg(n).alias(f"m_{n}") for n in names],
                                   *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs])
    return sums


def _distance(names: list[str], floors: dict[str, float]) -> tuple[list[dict[str, Column]], Column]:
    """Squared Mahalanobis distance by a Cholesky factor, as columns built step by step.

    Returns the factor's columns (each level reads the one before) and the distance over z_ columns.
    """
    levels = []
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = F.col(f"c_{a}_{b}") + (F.lit(floors[a] ** 2) if i == j else F.lit(0.0))
            for k in names[:j]:
                rest = rest - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{b}_{b}")
            levels.append({f"l_{a}_{b}": value})
    return levels, sum((F.col(f"z_{n}") * F.col(f"z_{n}") for n in names[1:]), F.col(f"z_{names[0]}") * F.col(f"z_{names[0]}"))


def _measured(rows: DataFrame, centres: DataFrame, keys: list[str], names: list[str], floors: dict[str, float]) -> DataFrame:
    """Add each row's squared distance d from its group's centre."""
    levels, distance = _distance(names, floors)
    for level in levels:
        centres = centres.withColumns(level)
    near = rows.join(centres, keys)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        near = near.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return near.withColumn("d", distance).select(*rows.columns, "d")


def mcd(rows: DataFrame, keys: list[str], names: list[str], floors: dict[str, float], scratch: Scratch, label: str,
        steps: int = STEPS) -> DataFrame:
    """The MCD centre and covariance of each group, by concentration steps from a robust start.

    The start takes the half of the rows nearest to the median, scaled by the quartile range. Every step
    then fits mean and covariance to the half that is nearest to the last fit. ``floors`` keeps a statistic that is
    equal in most rows from making the covariance singular. ``keys`` must hold no null.
    """
    cuts = rows.groupBy(*keys).agg(*[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{n}")
                                     for n in names])
    start = F.lit(0.0)
    for n in names:
        spread = F.greatest((F.get(f"q_{n}", F.lit(2)) - F.get(f"q_{n}", F.lit(0))) / 1.349, F.lit(floors[n]))
        start = start + F.pow((F.col(n) - F.get(f"q_{n}", F.lit(1))) / spread, F.lit(2.0))
    measured = rows.join(cuts, keys).withColumn("d", start).select(*rows.columns, "d")
    for step in range(steps + 1):
        half = measured.groupBy(*keys).agg(F.percentile_approx("d", 0.5, 1000).alias("half"))
        centres = scratch.table(_centres(measured.join(half, keys).where("d <= half"), keys, names), f"{label}-{step}")
        if step < steps:
            measured = _measured(rows, centres, keys, names, floors)
    return centres


def blended(names: list[str]) -> list[Column]:
    """Mean and covariance of a group and of all documents (``common_``) mixed by the group's rows ``n``.

    How far the two means lie apart isn't added to the covariance: it would excuse a group that holds nothing but outliers.
    """
    own = F.col("n") / (F.col("n") + COMMON_ROWS)
    columns = [*(f"m_{a}" for a in names), *(f"c_{a}_{b}" for i, a in enumerate(names) for b in names[:i + 1])]
    return [(own * F.col(c) + (1 - own) * F.col(f"common_{c}")).alias(c) for c in columns]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Reject texts that are too short, too repetitive or far from their language and source.

    Returns the id column, the five counts of ``text_statistics``, base_failed (under 50 words, or more than half of the words in
    repeated three-word windows), distance (squared, null for base failures) and kept. Null, empty and blank
    texts have no words and fail. Null languages and sources form groups of their own. A group's estimate is blended
    with the one over all documents, which counts like ``COMMON_ROWS`` rows, so the fewer rows a group has, the more it leans on the others.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    keys = [F.concat(F.lit("="), c) for c in (lang_col, source_col)]
    counted = docs.select(F.col(id_col).alias("id"), *[F.coalesce(k, F.lit("-")).alias(n) for k, n in zip(keys, GROUP, strict=True)],
                          F.lit(0).alias("everyone"), text_statistics(F.col(text_col)).alias("s"))
    stats = scratch.table(counted.select("id", *GROUP, "everyone", "s.*").withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")), "statistics")

    names, sound = list(_vector()), stats.where("not base_failed")
    rows = sound.select(*GROUP, "everyone", *[c.alias(n) for n, c in _vector().items()])
    everyone = mcd(rows.drop(*GROUP), ["everyone"], names, FLOORS, scratch, "everyone")
    grouped = mcd(rows.drop("everyone"), GROUP, names, FLOORS, scratch, "groups")
    sizes = rows.groupBy(*GROUP, "everyone").agg(F.count("*").alias("n"))
    common = sizes.join(everyone.select("everyone", *[F.col(c).alias(f"common_{c}") for c in everyone.columns if c != "everyone"]),
                        "everyone", "left")
    chosen = common.join(grouped, GROUP, "left").select(*GROUP, *blended(names))

    judged = _measured(sound.withColumns(_vector()), scratch.table(chosen, "chosen"), GROUP, names, FLOORS)
    columns = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    whole = judged.select(*columns, F.col("d").alias("distance")).unionByName(
        stats.where("base_failed").select(*columns).withColumn("distance", F.lit(None).cast("double")))
    kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return whole.withColumnRenamed("id", id_col).withColumn("kept", F.coalesce(kept, F.lit(False)))
