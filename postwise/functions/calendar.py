"""Calendar arithmetic with Sunday-started weeks.

``weekofyear`` in Spark is ISO (Monday-started, week 1 holds January 4th).
Reports here count Sunday-started weeks where days before the year's first
Sunday are week 0, and week differences count Sunday boundaries crossed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week_of_year(d: Column) -> Column:
    """Week number 0..53; week 1 starts on the year's first Sunday."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("long")


def week_start_sunday(d: Column) -> Column:
    """The Sunday on or before ``d``."""
    return F.date_sub(d, F.dayofweek(d) - F.lit(1))


def sunday_boundaries_between(first: Column, last: Column) -> Column:
    """Number of Sundays after ``first`` up to and including ``last``."""
    return F.floor(F.datediff(week_start_sunday(last), week_start_sunday(first)) / F.lit(7)).cast("long")


def is_weekend(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.dayofweek(d).isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("long")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Calendar attributes of a date, all numbers as 64-bit integers."""
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "month_name": F.date_format(d, "MMMM"),
        "day_of_month": F.dayofmonth(d).cast("long"),
        "day_of_week": F.dayofweek(d).cast("long"),
        "day_name": F.date_format(d, "EEEE"),
        "week_of_year": sunday_week_of_year(d),
        "day_of_year": F.dayofyear(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "is_weekend": is_weekend(d),
    }
