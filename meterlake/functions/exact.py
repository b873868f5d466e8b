"""Exact two-decimal money arithmetic.

Amounts and distances arrive as doubles with at most two decimals. Summing doubles
depends on summation order, which differs between partitionings, and rounding a
double mean can land on the wrong side of a tie. These helpers instead treat each
value as an exact decimal, sum exactly, and round quotients half away from zero
with integer arithmetic, so a result never depends on how Spark split the data.

The per-row cost is one cast to a compact decimal; the division and rounding run
once per group, after the partial aggregation has collapsed the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 2


def dec(col: Column | str, scale: int = SCALE) -> Column:
    """The value as an exact decimal; NULL for NULL, NaN or infinities."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal(18,{scale})")


def cents(col: Column | str, scale: int = SCALE) -> Column:
    """The value in whole hundredths (for `scale` 2) as a long; NULL for NULL, NaN
    or infinities. Exact for values with at most `scale` decimals below 9e13,
    and cheap per row: one multiply, one rint, one cast."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * F.lit(float(10**scale))).try_cast("long")


def _integral(col: Column) -> Column:
    return col.cast("decimal(38,0)")


def half_up_div(num: Column, den: Column) -> Column:
    """`round(num / den)` to a whole number, halves away from zero, exactly.

    Both inputs must hold whole numbers (any numeric type). NULL when `den` is 0
    or either side is NULL.
    """
    n = _integral(num)
    d = _integral(den)
    twice_n = F.abs(n) * 2 + F.abs(d)
    twice_d = F.abs(d) * 2
    q = _integral((twice_n - F.pmod(twice_n, twice_d)) / twice_d)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def _to_double_cents(cents: Column, scale: int = SCALE) -> Column:
    return (cents / F.lit(10**scale)).cast("double")


def sum2(col: Column | str, scale: int = SCALE) -> Column:
    """Aggregate: exact sum of the non-null values, as a double. Sums whole
    hundredths as longs (overflow raises under ANSI mode rather than wrapping)."""
    return (F.sum(cents(col, scale)) / F.lit(float(10**scale))).cast("double")


def avg2(col: Column | str, scale: int = SCALE) -> Column:
    """Aggregate: mean of the non-null values as exact decimals, rounded to
    `scale` places halves away from zero; NULL when there is no value."""
    c = cents(col, scale)
    return _to_double_cents(half_up_div(F.sum(c), F.count(c)), scale)


def ratio2(num: Column, den: Column, scale: int = SCALE) -> Column:
    """`num / den` of two exact decimals (at most `scale` places each), rounded to
    `scale` places halves away from zero; NULL when `den` is 0."""
    unit = 10**scale
    n = _integral(dec(num, scale) * unit)
    d = _integral(dec(den, scale) * unit)
    return _to_double_cents(half_up_div(n * unit, d), scale)


def share2(part: Column, total: Column, scale: int = SCALE) -> Column:
    """`100 * part / total` rounded to `scale` places halves away from zero; NULL
    when the total is 0. Both sides are exact decimals with at most `scale` places
    (counts are whole numbers)."""
    unit = 10**scale
    n = _integral(dec(part, scale) * unit)
    d = _integral(dec(total, scale) * unit)
    return _to_double_cents(half_up_div(n * 100 * unit, d), scale)


def round2(col: Column | str, scale: int = SCALE) -> Column:
    """Re-round an already two-decimal double to `scale` places (no change for
    such values), halves away from zero."""
    return F.round(dec(col, scale), scale).cast("double")


def diff2(current: Column, previous: Column, scale: int = SCALE) -> Column:
    """Exact `current - previous` of two-decimal doubles, as a double."""
    return (dec(current, scale) - dec(previous, scale)).cast("double")
