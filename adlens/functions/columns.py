"""Scalar column expressions: parsing, calendar parts, encodings, tags, ratios.

Everything here builds a Catalyst expression from built-in functions, so it
stays JVM-side and vectorised; no Python runs per row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.schemas import CLICK_TYPES, ENGAGEMENT_TYPES, EVENT_TYPES, WEEKDAYS

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
WHITE_SPACE = " \t\n\x0b\f\r"
# The text shape of a valid event time: a date and a 24-hour clock time to the second.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends; ``trim`` leaves tabs."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def normalize_user_id(c: str | Column) -> Column:
    """Trim and upper-case a user id; an empty id becomes null."""
    v = F.upper(strip_ws(c))
    return F.when(v != "", v)


def parse_event_time(c: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text (trimmed, no zone) to TIMESTAMP_NTZ; invalid gives null.

    The shape is checked with a pattern and the calendar date with a strict
    date parse, so only real times are converted and the parse never fails.
    """
    t = strip_ws(c)
    valid = t.rlike(_TIME_SHAPE) & F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
    return F.when(valid, F.to_timestamp_ntz(t, F.lit(EVENT_TIME_FORMAT)))


def canonical_event_type(c: str | Column) -> Column:
    """The canonical spelling of an event type, matched trimmed and case-blind; else null."""
    pairs = []
    for name in EVENT_TYPES:
        pairs += [F.lit(name.lower()), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), F.lower(strip_ws(c)))


def is_click(event_type: str | Column) -> Column:
    """1 for Click or Purchase (a purchase is also a click), else 0."""
    return col_(event_type).isin(*CLICK_TYPES).cast("int")


def is_purchase(event_type: str | Column) -> Column:
    return (col_(event_type) == "Purchase").cast("int")


def is_engagement(event_type: str | Column) -> Column:
    return col_(event_type).isin(*ENGAGEMENT_TYPES).cast("int")


def funnel_flags(event_type: str | Column) -> list[Column]:
    """imp (1 on every row), click, purchase and engagement as int columns; null types give 0."""
    et = col_(event_type)
    return [F.lit(1).alias("imp"),
            F.coalesce(is_click(et), F.lit(0)).alias("click"),
            F.coalesce(is_purchase(et), F.lit(0)).alias("purchase"),
            F.coalesce(is_engagement(et), F.lit(0)).alias("engagement")]


def weekday_name(ts: str | Column) -> Column:
    """English weekday name (Monday .. Sunday) of a timestamp."""
    return F.date_format(col_(ts), "EEEE")


def weekday_index(name: str | Column) -> Column:
    """Monday 0 .. Sunday 6 from an English weekday name; an unknown name gives null."""
    pairs = []
    for i, d in enumerate(WEEKDAYS):
        pairs += [F.lit(d), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), col_(name))


def weekday_name_of_index(idx: str | Column) -> Column:
    """Inverse of weekday_index."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), col_(idx).cast("int") + 1)


def ts_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), col_(ts))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from start to end (23:00 to 01:00 the next day is 0)."""
    return F.floor((ts_micros(end) - ts_micros(start)) / F.lit(86_400_000_000)).cast("long")


def cyclic_encode(x: str | Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2π·x/period."""
    angle = F.lit(2 * math.pi) * col_(x).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def cyclic_decode(s: str | Column, c: str | Column, period: float) -> Column:
    """The position in [0, period) whose cyclic encoding is (s, c)."""
    turns = F.atan2(col_(s), col_(c)) / F.lit(2 * math.pi)
    return F.pmod(turns * F.lit(float(period)), F.lit(float(period)))


def split_tags(c: str | Column) -> Column:
    """Interest text to an array of tags: split on commas, white space stripped at both
    ends, lower-cased, empty pieces dropped. Null text gives an empty array."""
    parts = F.split(F.coalesce(col_(c), F.lit("")), ",")
    cleaned = F.transform(parts, lambda p: F.lower(strip_ws(p)))
    return F.filter(cleaned, lambda p: p != "")


def tag_count(tags: str | Column, tag: str) -> Column:
    """Occurrences of ``tag`` in a tag array ('a,a' holds a twice)."""
    return F.size(F.filter(col_(tags), lambda t: t == F.lit(tag))).cast("int")


def safe_ratio(num: str | Column, den: str | Column, policy: str = "null") -> Column:
    """num / den that never raises.

    policy 'null': null when den is 0 or null. policy 'floor': num / max(den, 1),
    a missing result filled with 0.
    """
    n, d = col_(num).cast("double"), col_(den).cast("double")
    if policy == "null":
        return F.try_divide(n, d)
    if policy == "floor":
        return F.coalesce(n / F.greatest(d, F.lit(1.0)), F.lit(0.0))
    raise ValueError(f"unknown policy {policy!r}")


def flag_name(column: str, value: str) -> str:
    """Column name of a one-hot flag: column, '_', the value lower-cased with each run of
    characters other than a-z and 0-9 replaced by one '_'."""
    import re
    return f"{column}_{re.sub(r'[^a-z0-9]+', '_', value.lower())}"


def flag_name_col(column: str | Column, value: str | Column) -> Column:
    """flag_name as a column expression."""
    return F.concat(col_(column), F.lit("_"), F.regexp_replace(F.lower(col_(value)), "[^a-z0-9]+", "_"))


def interval_label(lo: str | Column, hi: str | Column) -> Column:
    """Text floor(lo)–ceil(hi), joined by an en dash."""
    return F.concat(F.floor(col_(lo)).cast("long").cast("string"), F.lit("–"),
                    F.ceil(col_(hi)).cast("long").cast("string"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even (2.5 gives 2), as reports are published."""
    return F.bround(col_(c), digits)


def exact_fraction(share: float) -> Fraction:
    """A share such as 0.2 as an exact fraction, so quotas need no floating point."""
    return Fraction(str(share))


def ceil_share(n: int, share: float) -> int:
    """ceil(n·share) in exact arithmetic."""
    f = exact_fraction(share)
    return -((-n * f.numerator) // f.denominator)
