"""Exact decimal rounding of ratios.

Report averages and rates are ratios of a sum (money or a count) to a row
count.  Dividing in floating point, or rounding a quotient that Spark has
already rounded to its own result scale, can land on the wrong side of a half
cent.  These helpers round the exact quotient half away from zero using
integer arithmetic on `decimal(38,0)`, entirely inside the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _pow10(k: int) -> Column:
    return F.lit(Decimal(10) ** k).cast(_WIDE)


def rounded_quotient(numerator: Column, denominator: Column, scale: int,
                     precision: int, numerator_scale: int = 0) -> Column:
    """numerator / denominator rounded half away from zero to `scale` decimals.

    `numerator` is a decimal (or integer) column with `numerator_scale`
    decimals; `denominator` is a positive count.  The result is
    `decimal(precision, scale)`, NULL when the numerator is NULL or the
    denominator is NULL or zero.
    """
    unscaled = (numerator * _pow10(numerator_scale)).cast(_WIDE)
    den = F.when(denominator > 0, denominator).cast(_WIDE)
    if scale >= numerator_scale:
        num = unscaled * _pow10(scale - numerator_scale)
    else:
        num = unscaled
        den = den * _pow10(numerator_scale - scale)
    num = num.cast(_WIDE)
    den = den.cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    # Subtracting the remainder first makes the decimal quotient a whole number;
    # Spark's `div` would return a 64-bit integer, which large amounts overflow.
    dividend = (two * F.abs(num) + den).cast(_WIDE)
    divisor = (two * den).cast(_WIDE)
    magnitude = ((dividend - dividend % divisor).cast(_WIDE) / divisor).cast(_WIDE)
    signed = F.when(num < 0, -magnitude).otherwise(magnitude).cast(_WIDE)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    return (signed * step).cast(T.DecimalType(precision, scale))


def exact_mean(sum_col: Column, count_col: Column, scale: int, precision: int,
               value_scale: int) -> Column:
    """Mean from a sum and a count of non-NULL values, rounded half away from zero."""
    return rounded_quotient(sum_col, count_col, scale, precision, value_scale)


def percentage(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    return rounded_quotient(part.cast(T.LongType()) * F.lit(100), whole, scale, precision, 0)
