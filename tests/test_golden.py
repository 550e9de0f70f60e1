"""A small hand-checkable build: six made-up posts by three made-up accounts over four days.

Expected values are worked out by hand from the metric definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import envelope
from postwise.operators import kpis, quality, reports
from postwise.plans.build import check_report
from postwise.plans.models import Models
from postwise.sources.envelope import CLEAN_FEED, CURATED_FEED, RAW_FEED

AS_OF = dt.datetime(2024, 1, 10, 12, 0, 0)

# raw id, load day, post, code, owner, type, created, likes, comments, views, location
ROWS = [
    ("r1", "2024-01-08", 1, "A1", "alice", "Image", "2023-12-31T10:00:00Z", 5, 0, None, "Paris"),
    ("r2", "2024-01-09", 1, "A1", "alice", "Image", "2023-12-31T10:00:00Z", 90, 10, None, "Paris"),
    ("r3", "2024-01-09", 2, "A2", "alice", "Video", "2024-01-06T23:59:59.999Z", 40, 10, 950, " "),
    ("r4", "2024-01-09", 3, "A3", "alice", "Image", "2024-01-07T00:00:00Z", 0, 0, None, "Paris"),
    ("r5", "2024-01-09", 4, "B1", "bob", "Video", "2024-01-06T12:00:00Z", 50, 10, 9940, None),
    ("r6", "2024-01-09", 5, "B2", "bob", "Video", "2024-01-07T12:00:00Z", 55, 5, 9940, None),
    ("r7", "2024-01-09", 6, "C1", "carol", "Sidecar", "2024-01-08T12:00:00Z", 0, 0, None, None),
    ("r8", "2024-01-10", 6, "C1", None, "Sidecar", "2024-01-08T12:00:00Z", 99, 9, None, None),
]


def _payload(row, keys):
    _, _, post, code, owner, typ, created, likes, comments, views, loc = row
    values = dict(zip(keys, [post, code, owner, typ, created, likes, comments, views, loc]))
    return {k: v for k, v in values.items() if v is not None}


RAW_KEYS = ["id", "shortCode", "ownerUsername", "type", "timestamp", "likesCount", "commentsCount",
            "videoViewCount", "locationName"]
CLEAN_KEYS = ["post_id", "shortcode", "owner_username", "post_type", "posted_at", "likes_count",
              "comments_count", "video_view_count", "location_name"]


@pytest.fixture(scope="module")
def models(spark):
    raw = envelope(spark, [(r[0], r[1] + " 00:00:00", _payload(r, RAW_KEYS)) for r in ROWS])
    clean = envelope(spark, [(r[0], r[1] + " 00:00:00", _payload(r, CLEAN_KEYS)) for r in ROWS])
    curated = envelope(spark, [])
    return Models(spark, as_of=AS_OF, feeds={RAW_FEED: raw, CLEAN_FEED: clean, CURATED_FEED: curated})


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_staging_keeps_newest_complete_delivery(models):
    staged = by_key(models.staged_raw, "post_id")
    assert sorted(r["_airbyte_raw_id"] for r in staged.values()) == ["r2", "r3", "r4", "r5", "r6", "r7"]
    assert staged[1]["likes_count"] == 90
    assert staged[1]["video_view_count"] == 0


def test_keys(models):
    posts = by_key(models.dim_posts, "post_id")
    assert posts[1]["post_sk"] == "260c6ca7689f0c2fb42dfdc942053bf8"
    dates = by_key(models.dim_dates, "date")
    assert dates[dt.date(2024, 1, 6)]["timestamp_sk"] == "83c888e0fe339f36c20e09db117ed16a"
    history = by_key(models.metric_history, "post_id")
    assert history[1]["metric_id"] == "b6b0ed3fa60f54613d1cb8a604ff3167"


def test_locations_untrimmed_and_blank_dropped(models):
    assert [r["location_name"] for r in models.dim_locations.collect()] == ["Paris"]


def test_dates_and_weeks(models):
    dates = by_key(models.dim_dates, "date")
    assert dates[dt.date(2023, 12, 31)]["week_of_year"] == 53
    assert dates[dt.date(2024, 1, 6)]["week_of_year"] == 0
    assert dates[dt.date(2024, 1, 7)]["week_of_year"] == 1
    assert dates[dt.date(2024, 1, 6)]["day_name"] == "Saturday"
    assert dates[dt.date(2024, 1, 6)]["month_name"] == "January"
    assert dates[dt.date(2024, 1, 7)]["is_weekend"] == 1
    assert dates[dt.date(2024, 1, 8)]["is_weekend"] == 0


POSTS = {  # total, rate, viral, reach, tier, rank in account, top post, overall rank
    1: (100, 1.0, 200.0, 1.1111, "Viral", 1, True, 1),
    2: (50, 0.05, 100.0, 0.0526, "High", 2, False, 4),
    3: (0, 0.0, 0.0, None, "Low", 3, False, 5),
    4: (60, 0.006, 100.0, 0.006, "High", 1, True, 2),
    5: (60, 0.006, 100.0, 0.006, "High", 2, False, 2),
    6: (0, 0.0, None, None, "Low", 1, True, 5),
}


def test_post_report(models):
    got = by_key(models.posts_report, "post_id")
    assert set(got) == set(POSTS)
    cols = ["total_engagement", "engagement_rate", "viral_score", "reach_efficiency", "performance_tier",
            "rank_within_account", "is_top_post", "overall_engagement_rank"]
    for post, expected in POSTS.items():
        assert tuple(got[post][c] for c in cols) == expected, post


ACCOUNTS = {  # posts, avg likes, avg comments, avg rate, reach, reach/post, per week, days since,
    # best type, tier, growth, trend, rank
    "alice": (3, 43.33, 6.67, 0.35, 150, 50.0, 1.5, 3, "Image", "High", 194.94, "Growing", 1),
    "bob": (2, 52.5, 7.5, 0.006, 120, 60.0, 1.0, 3, "Video", "Medium", -94.94, "Declining", 2),
    "carol": (1, 0.0, 0.0, 0.0, 0, 0.0, 1.0, 2, "Sidecar", "Low", -100.0, "Declining", 3),
}


def test_account_report(models):
    got = by_key(models.accounts_report, "owner_username")
    cols = ["total_posts", "avg_likes", "avg_comments", "avg_engagement_rate", "total_reach",
            "avg_reach_per_post", "post_frequency_per_week", "days_since_last_post",
            "best_performing_post_type", "performance_tier", "growth_rate_pct", "engagement_trend",
            "account_rank"]
    assert set(got) == set(ACCOUNTS)
    for owner, expected in ACCOUNTS.items():
        assert tuple(got[owner][c] for c in cols) == expected, owner


DAYS = {  # week, posts, total, avg rate, top, vs mean, direction, growth, 7d, 30d, volatility
    dt.date(2023, 12, 31): (53, 1, 100, 1.0, "alice", "Above Average", "New", 0.0, 100.0, 100.0, None),
    dt.date(2024, 1, 6): (0, 2, 110, 0.028, "bob", "Above Average", "Up", 10.0, 105.0, 105.0, 7.07),
    dt.date(2024, 1, 7): (1, 2, 60, 0.003, "bob", "Below Average", "Down", -45.45, 85.0, 90.0, 35.36),
    dt.date(2024, 1, 8): (1, 1, 0, 0.0, "carol", "Below Average", "Down", -100.0, 56.67, 67.5, 55.08),
}


def test_trend_report(models):
    got = by_key(models.trends_report, "date")
    cols = ["week_of_year", "total_posts", "total_engagement", "avg_engagement_rate", "top_account",
            "engagement_vs_avg", "trend_direction", "growth_rate_pct", "engagement_7day_ma",
            "engagement_30day_ma", "engagement_volatility_7day"]
    assert set(got) == set(DAYS)
    for day, expected in DAYS.items():
        assert tuple(got[day][c] for c in cols) == expected, day


def test_checks_flag_known_violations(models):
    checks = {(r["column_name"], r["check_name"]): r["failures"]
              for r in quality.declared_checks(models.post_performance, quality.POST_PERFORMANCE_CHECKS).collect()}
    assert checks[("viral_score", "not_null")] == 1
    assert checks[("post_id", "unique")] == 0
    gaps = quality.date_gaps(models.daily_trends).collect()
    assert [(g["date"], g["days_gap"]) for g in gaps] == [(dt.date(2024, 1, 6), 6)]
    fresh = {r["source"]: r for r in quality.freshness({"raw": models.raw}, AS_OF).collect()}
    assert fresh["raw"]["age_hours"] == 12.0 and fresh["raw"]["status"] == "pass"


@pytest.mark.parametrize("k", [1, 3, 6])
def test_leading_posts_rank_as_among_all(models, k):
    """Posts 4 and 5 tie, and post 6 gets no total here."""
    fact = models.fact.withColumn("total_engagement", F.expr("CASE WHEN post_id <> 6 THEN total_engagement END"))
    full = reports.posts_report(kpis.post_performance(fact, models.dim_posts), models.dim_posts)
    top, posts = reports.leading_posts(fact, models.dim_posts, k)
    some = reports.posts_report(kpis.post_performance(top, posts), posts)
    ranked = lambda df: [tuple(r) for r in df.orderBy(*kpis.engagement_order()).limit(k).select(
        "post_id", "rank_within_account", "overall_engagement_rank", "post_type").collect()]
    assert ranked(some) == ranked(full) and len(ranked(some)) == k


def test_check_report_finds_planted_violations(spark, models):
    broken = Models(spark, as_of=AS_OF, feeds={RAW_FEED: models.raw, CLEAN_FEED: models.clean.unionByName(models.clean.limit(1)),
                                               CURATED_FEED: models.curated})
    first = F.col("post_id") == 1
    broken.fact = models.fact.withColumns({
        "total_engagement": F.when(first, 7).otherwise(F.col("total_engagement")).cast("long"),
        "engagement_rate": F.when(first, 1.5).otherwise(F.col("engagement_rate")),
        "post_sk": F.when(~first, F.col("post_sk"))})
    broken.mention_bridge = spark.createDataFrame([(99, 7)], "post_id long, mentioned_account_id long")
    found = {(r["table_name"], r["check_name"]): (r["failures"], r["status"]) for r in check_report(broken).collect()}
    assert found["feed_clean", "unique__airbyte_raw_id"] == (1, "error")
    assert found["feed_curated", "too_old"] == (1, "error")
    assert found["post_performance", "not_null_viral_score"] == (1, "error")
    assert found["engagement_fact", "total_engagement_formula"] == (1, "error")
    assert found["engagement_fact", "engagement_rate_bounds"] == (1, "error")
    assert found["engagement_fact", "missing_keys"] == (1, "warn")
    assert found["mention_bridge", "relationship_mention_post"] == (1, "warn")
    assert found["mention_bridge", "relationship_mention_account"] == (1, "warn")
    assert found["daily_trends", "date_gaps"] == (1, "info")
    assert found["feed_raw", "too_old"] == (0, "pass") and found["dim_accounts", "key_collisions"] == (0, "pass")
