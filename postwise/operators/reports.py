"""Dashboard reports and the consumer queries run against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwise.functions.numeric import rate_units, round_ratio
from postwise.operators.kpis import POST_PERFORMANCE_COLUMNS, engagement_order
from postwise.operators.ranking import rank_by_value
from postwise.operators.staging import ts_lit
from postwise.sources.tables import storage_root, stored

POSTS_REPORT_COLUMNS = POST_PERFORMANCE_COLUMNS + [
    "created_date", "short_code", "post_url", "is_top_post", "overall_engagement_rank"]

ACCOUNTS_REPORT_COLUMNS = [
    "owner_username", "total_posts", "avg_likes", "avg_comments", "avg_engagement_rate",
    "total_likes", "total_comments", "total_reach", "avg_reach_per_post",
    "post_frequency_per_week", "last_post_date", "days_since_last_post",
    "best_performing_post_type", "performance_tier", "engagement_trend", "growth_rate_pct",
    "account_rank",
]


def posts_report(performance: DataFrame, posts: DataFrame) -> DataFrame:
    """Post KPIs plus links, creation date, a top-10%-of-account flag and a
    global engagement rank (ties share a rank, the next skips)."""
    links = posts.select("post_id", "created_date", "short_code", "post_url")
    # Stored, since a join can only be split at a busy owner if both sides are shuffled for it.
    per_owner = stored(performance.groupBy("owner_username").agg(F.count(F.lit(1)).alias("_owner_posts")), "owner_posts")
    df = performance.join(links, "post_id", "left").join(per_owner, "owner_username", "left")
    df = df.withColumn("is_top_post",
                       (F.col("rank_within_account") - 1) * 10 < F.col("_owner_posts"))
    df = rank_by_value(df, "total_engagement", "overall_engagement_rank")
    return df.select(*POSTS_REPORT_COLUMNS)


def accounts_report(metrics: DataFrame) -> DataFrame:
    """Account KPIs plus growth against the all-account mean rate, a trend
    label and a rank by mean rate. The mean over accounts is one ungrouped
    aggregate whose two numbers come back as literals."""
    units = rate_units(F.col("avg_engagement_rate"))
    total = metrics.agg(F.sum(units).alias("s"), F.count(units).alias("n")).first()
    df = metrics.withColumns({
        "_units": units,
        "_sum_units": F.lit(total["s"]).cast("long"),
        "_n_units": F.lit(total["n"]).cast("long"),
    })
    # 100 * (a - m) / m with a = A / 1e4 and m = S / (N * 1e4) is 100 * (N*A - S) / S.
    growth = F.when(F.col("_sum_units") != 0, round_ratio(
        "(_units * _n_units - _sum_units) * 100", "_sum_units", 2))
    df = df.withColumn("growth_rate_pct", growth)
    df = df.withColumn("engagement_trend",
                       F.when(F.col("growth_rate_pct") > 0, F.lit("Growing"))
                       .when(F.col("growth_rate_pct") < 0, F.lit("Declining"))
                       .otherwise(F.lit("Stable")))
    df = rank_by_value(df, "avg_engagement_rate", "account_rank")
    return df.select(*ACCOUNTS_REPORT_COLUMNS)


def trends_report(trends: DataFrame) -> DataFrame:
    """Daily series plus trailing 7- and 30-day means and 7-day sample standard
    deviation of total engagement, over the dates present. The NULL-date row
    is its own frame."""
    day_no = F.unix_date(F.col("date"))
    base = Window.partitionBy(F.col("date").isNull()).orderBy(day_no)
    w7 = base.rangeBetween(-6, 0)
    w30 = base.rangeBetween(-29, 0)
    te = F.col("total_engagement")
    df = trends.withColumns({
        "_s7": F.sum(te).over(w7), "_n7": F.count(te).over(w7),
        "_s30": F.sum(te).over(w30), "_n30": F.count(te).over(w30),
        "_sd7": F.stddev_samp(te).over(w7),
    })
    return df.select(
        *trends.columns,
        round_ratio("_s7", "_n7", 2).alias("engagement_7day_ma"),
        round_ratio("_s30", "_n30", 2).alias("engagement_30day_ma"),
        F.when(F.col("_n7") >= 2, F.round(F.col("_sd7"), 2)).alias("engagement_volatility_7day"))


def leading_posts(fact: DataFrame, posts: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The ``k`` fact rows with the most engagement, and their rows of the post dimension.

    Whatever precedes one of these posts, in its account or over all, is among them too. So
    ranks worked out from these rows alone are the ranks among all posts.
    """
    storage_root(fact.sparkSession)
    top = fact.orderBy(*engagement_order()).limit(k).checkpoint()
    return top, posts.join(F.broadcast(top.select("post_id")), "post_id", "left_semi")


def top_posts(report: DataFrame, k: int = 10) -> DataFrame:
    """The k posts with the most engagement (NULLs last, ties by post id)."""
    return report.orderBy(*engagement_order()).limit(k).select(
        "post_id", "owner_username", "post_type", "total_engagement", "engagement_rate",
        "performance_tier", "overall_engagement_rank", "post_url")


def account_leaderboard(report: DataFrame, tier: str = "High") -> DataFrame:
    """Accounts of one tier by account rank, then name."""
    return report.filter(F.col("performance_tier") == tier).orderBy(
        F.col("account_rank").asc_nulls_last(), F.col("owner_username")).select(
        "owner_username", "account_rank", "total_posts", "avg_engagement_rate", "total_reach",
        "growth_rate_pct", "engagement_trend", "performance_tier")


def recent_trends(report: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Trend rows from as_of's date minus ``days`` on, newest first. Moving
    windows come from the full report, computed before this filter."""
    since = F.date_sub(F.to_date(ts_lit(as_of)), days)
    return report.filter(F.col("date") >= since).orderBy(F.col("date").desc()).select(
        "date", "total_posts", "total_engagement", "avg_engagement_rate", "top_account",
        "trend_direction", "growth_rate_pct", "engagement_7day_ma", "engagement_30day_ma",
        "engagement_volatility_7day")


def star_summary(fact: DataFrame) -> DataFrame:
    """Distinct posts, accounts and creation dates in the fact."""
    return fact.agg(
        F.count_distinct("post_id").alias("unique_posts"),
        F.count_distinct("owner_username").alias("unique_accounts"),
        F.count_distinct(F.to_date("created_at")).alias("unique_dates"))


def approx_star_summary(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the star summary's counts: one pass with
    fixed-size sketches, no exact distinct shuffle."""
    return fact.agg(
        F.approx_count_distinct("post_id", rsd).cast("double").alias("unique_posts"),
        F.approx_count_distinct("owner_username", rsd).cast("double").alias("unique_accounts"),
        F.approx_count_distinct(F.to_date("created_at"), rsd).cast("double").alias("unique_dates"))
