"""Column expressions with the warehouse's numeric and text semantics.

Every helper returns a built-in Spark ``Column`` so plans stay inside whole-stage
code generation. The rules they encode:

- Integer averages truncate toward zero (``trunc_div``).
- Decimal averages are rounded once, half away from zero, from the exact sum and
  count (``rounded_ratio``), never from an already rounded quotient.
- Text length ignores trailing blanks and measures numbers by their decimal text
  (``text_length``).
- Percent drift rounds both operands to whole units first (``percent_drift``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

__all__ = [
    "SENTINEL",
    "sentinel",
    "is_current",
    "trunc_div",
    "rounded_ratio",
    "rounded_mean",
    "text_length",
    "days_between",
    "count_when",
    "half_away",
    "percent_drift",
    "date_lit",
    "ts_lit",
    "parse_mdy",
    "strip_suffix",
    "distinct_estimate",
    "edit_stamp",
]

# The open end of a current dimension version.
SENTINEL = "9999-12-31 23:59:59.999999"

_D38 = DecimalType(38, 0)


def sentinel() -> Column:
    """The end-of-time timestamp that marks a current version."""
    return F.lit(SENTINEL).cast("timestamp_ntz")


def is_current(valid_to: str = "valid_to") -> Column:
    """True for a dimension version whose validity runs to the sentinel."""
    return F.col(valid_to) == sentinel()


def date_lit(value: str | dt.date) -> Column:
    """A typed date literal, from a date or from text such as ``2016-05-07`` or ``5/7/2016`` (month first)."""
    text = str(value)
    return parse_mdy(F.lit(text)) if "/" in text else F.lit(text).cast("date")


def ts_lit(value: str | dt.datetime) -> Column:
    """A typed timestamp literal without time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def edit_stamp(now: str | dt.datetime | None = None) -> Column:
    """The edit stamp of changed rows: the given instant, or the session's local time."""
    return F.localtimestamp() if now is None else ts_lit(now)


def parse_mdy(text: Column) -> Column:
    """Month/day/year text such as ``5/7/2016`` read as a date."""
    return F.to_date(text, "M/d/yyyy")


def strip_suffix(text: Column, n: int) -> Column:
    """The text without its last ``n`` characters."""
    return F.left(text, F.length(text) - F.lit(n))


def trunc_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; null when ``b`` is zero or null.

    ``a - a % b`` is an exact multiple of ``b`` (Spark's remainder takes the sign of
    the dividend), so the decimal quotient is exact before it becomes a long.
    """
    a = a.cast(_D38)
    b = b.cast(_D38)
    return F.when(b != 0, ((a - a % b) / b).cast("long"))


def rounded_ratio(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` for integral operands, rounded once half away from zero.

    Computed as ``sign * ((2|num| * 10^scale + |den|) div (2|den|)) / 10^scale`` in
    decimal, so no intermediate rounding can move a value across a half.
    """
    n = num.cast(_D38)
    d = den.cast(_D38)
    factor = F.lit(10**scale).cast(_D38)
    top = F.abs(n) * factor * 2 + F.abs(d)
    bottom = F.abs(d) * 2
    q = ((top - top % bottom) / bottom).cast(_D38)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    out = (signed / factor).cast(DecimalType(precision, scale))
    return F.when(d != 0, out)


def rounded_mean(total: Column, count: Column, scale: int = 2, total_scale: int = 0) -> Column:
    """Mean from an exact total and a count, rounded once to ``scale`` places.

    ``total_scale`` is the number of decimal places of ``total`` (2 for money), so
    that the total first becomes an exact integer of its smallest unit.
    """
    unit = F.lit(10**total_scale).cast(_D38)
    return rounded_ratio(total.cast(DecimalType(38, total_scale)) * unit, count.cast(_D38) * unit, scale)


def text_length(value: Column) -> Column:
    """Characters in the value written as text, trailing blanks not counted."""
    return F.length(F.rtrim(value.cast("string")))


def days_between(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def count_when(condition: Column) -> Column:
    """A conditional count written as a sum: null over no rows, like the source system."""
    return F.sum(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def half_away(value: Column) -> Column:
    """Round to a whole number, half away from zero, as a decimal(38,0)."""
    return F.round(value.cast(DecimalType(38, 6)), 0).cast(_D38)


def percent_drift(current: Column, baseline: Column) -> Column:
    """``100 * R(current - baseline) / R(baseline)`` to six places, R rounding half away.

    Null when either side is null or the rounded baseline is zero.
    """
    delta = half_away(current - baseline)
    base = half_away(baseline)
    return F.when(current.isNotNull() & baseline.isNotNull() & (base != 0),
                  rounded_ratio(delta * 100, base, 6))


def distinct_estimate(col: str | Column, lg_config_k: int = 12) -> Column:
    """Estimated distinct count from a mergeable HLL sketch (Apache DataSketches).

    While a set is small the sketch keeps its hashed values exactly, so small counts
    come out exact; at ``lg_config_k=12`` large counts have a relative standard
    error of about 1.6%. Sketch buffers are partially aggregated per task, so no
    distinct values are shuffled.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))
