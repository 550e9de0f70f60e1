from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postwise.functions.calendar import sunday_boundaries_between, sunday_week_of_year
from postwise.functions.keys import metric_key, name_key, utc_text
from postwise.functions.numeric import round_ratio
from postwise.functions.text import is_blank, strip_ws


def half_away(n: int, d: int, places: int) -> float:
    q = Fraction(n, d) * 10**places
    units = int(abs(q) + Fraction(1, 2))
    return float((-1 if q < 0 else 1) * Fraction(units, 10**places))


def test_round_ratio_matches_exact_rational_rounding(spark):
    cases = [(201, 200, 2), (1005, 1000, 2), (1, 3, 4), (2, 3, 4), (-201, 200, 2), (201, -200, 2),
             (5, 10000 * 2, 4), (10**15 + 1, 7, 2), (0, 5, 2), (100, 90, 4), (50, 950, 4)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    exprs = [round_ratio("n", "d", p).alias(f"r{i}") for i, (_, _, p) in enumerate(cases)]
    rows = df.select(*exprs).collect()
    for i, (n, d, p) in enumerate(cases):
        assert rows[i][f"r{i}"] == half_away(n, d, p), (n, d, p)


def test_round_ratio_null_and_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0), (None, 2), (3, None)], "n long, d long")
    assert [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()] == [None, None, None]


def test_name_key_is_signed_64_bit_md5_prefix(spark):
    row = spark.createDataFrame([("abc",), (None,)], "s string").select(name_key(F.col("s")).alias("k")).collect()
    assert row[0]["k"] == -8070080442485551184
    assert row[1]["k"] is None


def test_utc_text_uses_shortest_exact_fraction(spark):
    times = [dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 9, 1, 2, 3, 500000),
             dt.datetime(2024, 1, 9, 1, 2, 3, 123456)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in df.select(utc_text(F.col("t"))).collect()]
    assert got == ["2024-01-09 00:00:00+00", "2024-01-09 01:02:03.500+00", "2024-01-09 01:02:03.123456+00"]
    key = spark.createDataFrame([(1, times[0])], "p long, t timestamp").select(metric_key(F.col("p"), F.col("t"))).first()[0]
    assert key == "b6b0ed3fa60f54613d1cb8a604ff3167"


def test_sunday_weeks(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2023, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 6)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(sunday_week_of_year(F.col("d"))).collect()] == [0, 1, 1, 53, 0]
    pairs = spark.createDataFrame([(dt.date(2024, 1, 6), dt.date(2024, 1, 7)), (dt.date(2024, 1, 7), dt.date(2024, 1, 13)),
                                   (dt.date(2023, 12, 31), dt.date(2024, 1, 14))], "a date, b date")
    assert [r[0] for r in pairs.select(sunday_boundaries_between(F.col("a"), F.col("b"))).collect()] == [1, 0, 2]


@pytest.mark.parametrize("text,stripped,blank", [
    (" Paris", "Paris", False), ("\tx\n", "x", False), ("\t", "", True), ("", "", True),
    (" a　", "a", False), ("a b", "a b", False)])
def test_unicode_white_space(spark, text, stripped, blank):
    row = spark.createDataFrame([(text,)], "s string").select(strip_ws(F.col("s")), is_blank(F.col("s"))).first()
    assert (row[0], row[1]) == (stripped, blank)
