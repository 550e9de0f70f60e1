"""Analyses against brute-force versions on small made-up inputs and on the
smallest landing data."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import envelope
from postwise.operators import analytics, reports
from postwise.plans.models import Models


def components_by_union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_mention_components_match_union_find(spark):
    rnd = random.Random(3)
    names = [f"u{i:02d}" for i in range(30)]
    curated_rows, unified_rows, edges, nodes = [], [], [], set()
    for post in range(60):
        owner = rnd.choice(names)
        # A long chain plus random links; self-mentions and blanks included.
        mentioned = [names[(names.index(owner) + 1) % 12]] if post < 12 else rnd.sample(names, 2)
        if post % 7 == 0:
            mentioned.append(owner)
        if post % 9 == 0:
            mentioned.append(" ")
        curated_rows.append((f"c{post}", "2025-03-01 00:00:00", {"post_id": post, "username": owner, "mentions": mentioned}))
        unified_rows.append((post, owner))
        for m in mentioned:
            t = m.strip()
            if t:
                nodes.update([owner, t])
                if t != owner:
                    edges.append((owner, t))
    curated = envelope(spark, curated_rows)
    unified = spark.createDataFrame(unified_rows, "post_id long, username string")
    got = {r["account_name"]: (r["component"], r["component_size"])
           for r in analytics.mention_components(curated, unified).collect()}
    assert got == components_by_union_find(edges, nodes)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Models(spark, f"{data_root}/sf0.001")


def test_anomalies_match_brute_force(small):
    days = {r["date"]: r["total_engagement"] for r in small.daily_trends.collect()
            if r["date"] is not None and r["total_engagement"] is not None}
    want = {}
    for d, total in days.items():
        base = [v for k, v in days.items() if d - dt.timedelta(days=28) <= k <= d - dt.timedelta(days=1)]
        if len(base) >= 7:
            sd = statistics.stdev(base)
            if sd > 0:
                z = (total - statistics.mean(base)) / sd
                if abs(z) > 3:
                    want[d] = round(z, 9)
    got = {r["date"]: round(r["z_score"], 9) for r in analytics.engagement_anomalies(small.daily_trends).collect()}
    assert got == want


def test_approximate_counts_within_five_percent(small):
    exact = reports.star_summary(small.fact).first()
    approx = reports.approx_star_summary(small.fact).first()
    for c in ("unique_posts", "unique_accounts", "unique_dates"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    per_day = small.fact.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date")) \
        .agg(F.countDistinct("owner_username").alias("a"), F.countDistinct("post_id").alias("p"))
    exact_days = {r["date"]: (r["a"], r["p"]) for r in per_day.collect()}
    for r in analytics.approx_daily_reach(small.fact).collect():
        a, p = exact_days[r["date"]]
        assert abs(r["est_accounts"] - a) <= 0.05 * a and abs(r["est_posts"] - p) <= 0.05 * p


def test_quantiles_fall_within_rank_error(small):
    values = {}
    for r in small.fact.filter(F.col("total_engagement").isNotNull()).collect():
        values.setdefault(r["owner_username"], []).append(r["total_engagement"])
    for r in analytics.approx_engagement_quantiles(small.fact).collect():
        vals = sorted(values[r["owner_username"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, col in ((0.5, "p50_engagement"), (0.9, "p90_engagement"), (0.99, "p99_engagement")):
            target = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert any(abs(p - target) <= 0.01 * n for p in positions) or \
                min(positions) <= target <= max(positions), (r["owner_username"], q)


def test_forecast_and_segments_cover_their_inputs(small):
    forecast = analytics.engagement_forecast(small.daily_trends).collect()
    assert len(forecast) == 14
    assert all(f["lower_bound"] <= f["forecast_engagement"] <= f["upper_bound"] for f in forecast)
    segments = analytics.account_segments(small.account_metrics)
    assert segments.count() == small.account_metrics.count()
    assert segments.filter(F.col("segment").isNull()).count() == 0


def test_forecast_continues_a_made_up_trend_with_a_weekly_pattern(spark):
    weekly = [1.3, 0.9, 0.8, 0.9, 1.0, 1.0, 1.1]
    value = lambda i: (5000 + 20 * i) * weekly[i % 7]
    start = dt.date(2025, 1, 5)
    rows = [(start + dt.timedelta(days=i), int(value(i) * (1 + 0.05 * math.sin(1.7 * i)))) for i in range(140)]
    found = analytics.engagement_forecast(spark.createDataFrame(rows, "date date, total_engagement long")).collect()
    assert [r["forecast_date"] for r in found] == [start + dt.timedelta(days=i) for i in range(140, 154)]
    for i, r in enumerate(found, 140):
        assert abs(r["forecast_engagement"] / value(i) - 1) < 0.02
        assert r["lower_bound"] <= value(i) <= r["upper_bound"] < r["forecast_engagement"] * 1.15
        assert r["fit_points"] == 140


def test_account_growth_compares_with_the_latest_earlier_week(spark):
    day = lambda d: dt.datetime(2025, 3, d, 12)
    rows = [("u", day(1), 10), ("u", day(2), 20), ("u", day(8), 31), ("u", day(17), None), ("u", day(23), 5),
            ("v", day(3), 0), ("v", day(10), 4), ("v", None, 9)]
    fact = spark.createDataFrame(rows, "owner_username string, created_at timestamp, total_engagement long")
    found = {(r[0], r[1].day, r[1].month): tuple(r[2:4]) + tuple(r[5:]) for r in analytics.account_growth_over_time(fact).collect()}
    assert found == {
        ("u", 23, 2): (1, 10.0, None, 0.0, "New"), ("u", 2, 3): (2, 25.5, 15.5, 155.0, "Up"),
        ("u", 16, 3): (1, None, None, None, "Stable"), ("u", 23, 3): (1, 5.0, None, 0.0, "New"),
        ("v", 2, 3): (1, 0.0, None, 0.0, "New"), ("v", 9, 3): (1, 4.0, 4.0, None, "Up")}


def test_hashtags_used_together(spark):
    bridge = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (4, 9), (1, 9)], "post_id long, hashtag_id long")
    tags = spark.createDataFrame([(7, "b"), (8, "a"), (9, "")], "hashtag_id long, hashtag_name string")
    found = {tuple(r) for r in analytics.hashtags_used_together(bridge, tags).collect()}
    assert found == {("a", "b", 2, 2, 3, 4 * 2 / 6), ("", "b", 1, 2, 3, 4 / 6), ("", "a", 1, 2, 2, 1.0)}


def test_posting_times(spark):
    rows = [(dt.datetime(2025, 3, 2, 9), 4, 50.0), (dt.datetime(2025, 3, 9, 9, 59), 7, 150.5), (dt.datetime(2025, 3, 8, 0), None, None)]
    fact = spark.createDataFrame(rows, "created_at timestamp, total_engagement long, viral_score double")
    assert {tuple(r) for r in analytics.posting_time_performance(fact).collect()} == {
        (1, 9, 2, 5.5, 100.25), (7, 0, 1, None, None)}
