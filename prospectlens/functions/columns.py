"""Column expressions shared by loads, summaries and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_row(condition: Column) -> Column:
    """Aggregate flag: 1 when the condition holds on some row, else 0.

    A NULL condition counts as false, so a group whose rows are all NULL
    still gets 0.
    """
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL.

    Parts are kept exactly as stored (no trimming or case change).
    """
    return F.concat(first, F.lit(" "), last)


def fiscal_year_of(date_col: Column, start_month: int = 7) -> Column:
    """Fiscal year of a date, named for the calendar year in which it ends.

    With the default July start, June 30 2015 is FY2015 and July 1 2015 is
    FY2016.
    """
    if start_month == 1:
        return F.year(date_col)
    return F.year(date_col) + F.when(F.month(date_col) >= start_month, F.lit(1)).otherwise(F.lit(0))


def fill_fiscal_year(stored: Column, date_col: Column, start_month: int = 7) -> Column:
    """The stored fiscal year when present, otherwise the one derived from the date."""
    return F.coalesce(stored, fiscal_year_of(date_col, start_month)).cast("int")
