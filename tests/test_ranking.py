"""Skew-safe ranking equals the single-task window it replaces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postwise.operators.ranking import position_within, rank_by_value


def data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of all rows; NULL groups and values occur too.
        group = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randrange(40)}")
        value = None if i % 11 == 0 else rnd.randrange(50)
        rows.append((i, group, value))
    return spark.createDataFrame(rows, "id long, grp string, v long")


def test_position_within_equals_row_number(spark):
    df = data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = position_within(df, ["grp"], order, "pos", partitions=7).select("id", "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).select("id", "pos")
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_neighbours_equal_lag_and_lead(spark, partitions):
    df = data(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    w = Window.partitionBy("grp").orderBy(*order)
    columns = ["id", "grp", "pos", "previous.id", "previous.v", "following.id", "following.v"]
    got = position_within(df, ["grp"], order, "pos", partitions, neighbours=["id", "v"]).select(*columns)
    want = df.select("id", "grp", F.row_number().over(w), *[f(c).over(w) for f in (F.lag, F.lead) for c in ("id", "v")])
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    assert got.count() == df.count()


def test_rank_by_value_equals_rank(spark):
    df = data(spark)
    got = rank_by_value(df, "v", "r").select("id", "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).select("id", "r")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
