"""Arithmetic and boolean expressions that safely handle nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column, scale: int = 0) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Halves round away from zero. The result is a decimal because, in floating point, 23 of 160
    would round to 14.37 instead of 14.38.
    """
    return F.round(F.try_divide(part.cast("decimal(19,0)") * 100, total), scale)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero, returning null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def sum_or_zero(values: Column | str) -> Column:
    """Sum ``values``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def is_false(flag_col: str) -> Column:
    """Return true if the flag is false, and false if it is true or null."""
    return F.col(flag_col).eqNullSafe(False)


def is_not_true(flag_col: str) -> Column:
    """Return true if the flag is false or null."""
    return ~F.col(flag_col).eqNullSafe(True)
