"""Column expressions for date keys, calendar parts and year/month/day partition columns.

No expression converts through a time-zone-aware timestamp, so results are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key, preserving nulls."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return date parts keyed by name. Sunday is weekday 1, and week numbers follow ISO 8601."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "quarter": F.quarter(date_col),
        "day_of_week": F.dayofweek(date_col),
        "day_of_year": F.dayofyear(date_col),
        "week_of_year": F.weekofyear(date_col),
    }


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_to_date(month_index: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1, F.lit(1)
    )


def date_partition_columns(
    partition_cols: Sequence[str], day: date
) -> dict[str, Column]:
    """Return year, month and day literals keyed by the three partition column names."""
    return {
        name: F.lit(part)
        for name, part in zip(
            partition_cols, (day.year, day.month, day.day), strict=True
        )
    }


def date_from_partition_columns(partition_cols: Sequence[str]) -> Column:
    """Build a date from the year, month and day partition columns."""
    return F.expr(f"make_date({', '.join(partition_cols)})")


def is_partition_on_or_after(partition_cols: Sequence[str], start: date) -> Column:
    """Return whether the partition date is on or after ``start``.

    The columns are compared directly, so the predicate supports both partition and Parquet row group pruning.
    """
    year, month, day = partition_cols
    in_start_year = (
        f"{month} > {start.month} OR ({month} = {start.month} AND {day} >= {start.day})"
    )
    return F.expr(
        f"{year} > {start.year} OR ({year} = {start.year} AND ({in_start_year}))"
    )
