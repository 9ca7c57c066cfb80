"""Rates, ratios and growth expressions.

All divisions go through ``try_divide`` (or guard the divisor) so a zero
divisor gives NULL instead of an ANSI-mode error. Percentages keep the order
``(x / y) * 100`` unless a function says otherwise, and are left unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_of(x: str | Column, y: str | Column) -> Column:
    """``x / y * 100`` as an unrounded double; NULL when ``y`` is 0 or NULL."""
    return F.try_divide(_col(x), _col(y)) * F.lit(100.0)


def hundred_times_ratio(x: str | Column, y: str | Column) -> Column:
    """``100 * x / y`` as an unrounded double; NULL when ``y`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(x), _col(y))


def per_100_rounded(x: str | Column, y: str | Column) -> Column:
    """``100 * x / y`` rounded half away from zero to two decimals.

    Computed in exact decimal arithmetic, so the rounding is exact for
    every pair of counts (rounding a floating quotient can land on the wrong
    side of .005), and converted to a double once at the end. ``y = 0``
    gives +Infinity for positive ``x``, -Infinity for negative ``x`` and 0.0
    for ``x = 0``; NULL in either gives NULL.
    """
    x, y = _col(x), _col(y)
    ax, ay = F.abs(x).cast("decimal(38,0)"), F.abs(y).cast("decimal(38,0)")
    numerator = F.lit(20000).cast("decimal(38,0)") * ax + ay
    denominator = F.when(ay != 0, F.lit(2).cast("decimal(38,0)") * ay)
    # floor(numerator / denominator): the hundredths, rounded half up on magnitudes
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    magnitude = (hundredths / F.lit(100)).cast("double")
    signed = F.when((x < 0) != (y < 0), -magnitude).otherwise(magnitude)
    on_zero = (
        F.when(x > 0, F.lit(float("inf")))
        .when(x < 0, F.lit(float("-inf")))
        .otherwise(F.lit(0.0))
    )
    return (
        F.when(x.isNull() | y.isNull(), F.lit(None).cast("double"))
        .when(y == 0, on_zero)
        .otherwise(signed)
    )


def growth_ratio(current: str | Column, previous: str | Column) -> Column:
    """``current / previous * 100``; 0 when ``previous`` is NULL or 0.

    A ratio, not a change: no change gives 100. NULL ``current`` with a
    usable previous value gives NULL.
    """
    cur, prev = _col(current), _col(previous)
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
        F.try_divide(cur, prev) * F.lit(100.0)
    )
