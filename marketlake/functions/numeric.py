"""Exact decimal aggregates and rounding.

Metrics are rounded half away from zero from exact values. Spark's ``avg`` on
decimals keeps only four extra digits, so rounding its result can round twice.
These helpers divide an exact sum by a count instead: the quotient of two
decimals carries at least 18 fractional digits here, far more than any group
size could disturb, and ``round`` on a decimal rounds half away from zero.
Division never raises: a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_type(precision: int, scale: int) -> str:
    return f"decimal({precision},{scale})"


def _as_decimal(c: Column) -> Column:
    """Integral inputs become decimal(20,0) so that division stays exact."""
    return c.cast("decimal(20,0)")


def exact_mean(c: Column | str, places: int, precision: int = 16, integral: bool = False) -> Column:
    """Mean of the non-NULL values of ``c``, rounded to ``places``.

    NULL when no value is present. ``integral`` marks integer inputs, whose sum
    is turned into a decimal before the division.
    """
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col)
    if integral:
        total = _as_decimal(total)
    count = F.count(col).cast("decimal(20,0)")
    return F.round(F.try_divide(total, count), places).cast(decimal_type(precision, places))


def exact_ratio(numerator: Column, denominator: Column, places: int, precision: int = 16,
                integral: bool = False, scale_by: int | None = None) -> Column:
    """``numerator / denominator`` rounded to ``places``; NULL when the divisor is 0 or NULL.

    ``scale_by`` multiplies the numerator first (100 for percentages).
    """
    num = _as_decimal(numerator) if integral else numerator
    den = _as_decimal(denominator) if integral else denominator
    if scale_by is not None:
        num = num * F.lit(scale_by)
    return F.round(F.try_divide(num, den), places).cast(decimal_type(precision, places))


def mean_of(c: Column | str, places: int, precision: int = 16, scale_by: int | None = None) -> Column:
    """Unweighted mean of already rounded decimal values, rounded again to ``places``."""
    col = F.col(c) if isinstance(c, str) else c
    total = F.sum(col)
    if scale_by is not None:
        total = total * F.lit(scale_by)
    return F.round(F.try_divide(total, F.count(col).cast("decimal(20,0)")), places) \
        .cast(decimal_type(precision, places))


def rounded_sum(c: Column | str, places: int = 2, precision: int = 22) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(col), places).cast(decimal_type(precision, places))


def double_mean(c: Column | str) -> Column:
    """Plain mean as a double, for answers that ask for an unrounded ratio."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
