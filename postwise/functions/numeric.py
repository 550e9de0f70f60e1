"""Exact rounding of integer ratios.

Every rounded measure in the models is a ratio of integers. Rounding the
floating-point quotient disagrees between engines at ties (1.005 may become
1.0 or 1.01), and a last-digit difference changes tiers and ranks. So the
ratio n/d is rounded half away from zero with integer arithmetic on
decimal(38,0) values and only the final result becomes a double.

The helpers take SQL expression text and return one Column, so the whole
formula is parsed on the JVM side in one step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio_sql(n: str, d: str, places: int) -> str:
    """SQL text for n / d rounded half away from zero to ``places`` decimals,
    as a double; NULL when either side is NULL or d is 0."""
    scale = 10**places
    wn = f"CAST(({n}) AS DECIMAL(38,0))"
    wd = f"CAST(({d}) AS DECIMAL(38,0))"
    # floor((2|n| 10^p + |d|) / (2|d|)) is |n/d| 10^p rounded half up. The floor
    # is (a - a % b) / b, an exact quotient: a plain decimal division keeps only
    # a few fraction digits and may round up across an integer.
    a = f"(abs({wn}) * {2 * scale} + abs({wd}))"
    b = f"(abs({wd}) * 2)"
    units = f"CAST(({a} - {a} % {b}) / {b} AS DECIMAL(38,0))"
    magnitude = f"(CAST({units} AS DOUBLE) / {scale}D)"
    negative = f"(({wn} < 0) <> ({wd} < 0) AND {units} <> 0)"
    return (f"CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN CAST(NULL AS DOUBLE) "
            f"WHEN {negative} THEN -{magnitude} ELSE {magnitude} END")


def round_ratio(n: str, d: str, places: int) -> Column:
    """Column for n / d (SQL texts) rounded half away from zero; see :func:`round_ratio_sql`."""
    return F.expr(round_ratio_sql(n, d, places))


def rate_units(rate: Column, places: int = 4) -> Column:
    """A value already rounded to ``places`` decimals as an exact integer count of units."""
    return F.round(rate * F.lit(float(10**places))).cast("long")


def exact_rate_mean(rate: Column, places: int = 4) -> Column:
    """Aggregate: unrounded mean of values already rounded to ``places``
    decimals, computed as an integer sum of units divided once, so the result
    is the double nearest the exact mean whatever the summation order."""
    units = rate_units(rate, places)
    n = F.count(rate)
    return F.when(n > 0, F.sum(units).cast("double") / (n.cast("double") * F.lit(float(10**places))))
