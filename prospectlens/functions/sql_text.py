"""Fragments for writing reference SQL (DuckDB dialect) that rounds exactly.

The reference SQL beside each query states its result independently of the
DataFrame code.  Ratios are rounded half away from zero on HUGEINT integers,
the same rule `functions.rounding` applies in Spark.
"""

from __future__ import annotations


def rounded_ratio(numerator: str, count: str, value_scale: int, scale: int, precision: int) -> str:
    """SQL for numerator / count rounded half away from zero to `scale` decimals.

    `numerator` has `value_scale` decimals; `count` is a positive integer.
    """
    unscaled = f"CAST(({numerator}) * {10 ** value_scale} AS HUGEINT)"
    shift = scale - value_scale
    if shift >= 0:
        m = f"({unscaled} * {10 ** shift})"
        d = f"CAST({count} AS HUGEINT)"
    else:
        m = unscaled
        d = f"(CAST({count} AS HUGEINT) * {10 ** (-shift)})"
    magnitude = f"((2 * abs({m}) + {d}) // (2 * {d}))"
    signed = f"(CASE WHEN {m} < 0 THEN -{magnitude} ELSE {magnitude} END)"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN CAST({count} AS HUGEINT) > 0 THEN "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * {step} AS DECIMAL({precision},{scale})) END)")


def percentage(part: str, whole: str, scale: int = 1, precision: int = 5) -> str:
    return rounded_ratio(f"CAST({part} AS HUGEINT) * 100", whole, 0, scale, precision)
