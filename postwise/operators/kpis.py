"""KPI models over the engagement fact: per post, per account and per day.

All rounded measures are exact ratios of integer sums (see
``postwise.functions.numeric``); averages of rates are taken over the rates'
integer ten-thousandths so the summation order cannot change a last digit.
Per-account and per-day work uses grouped aggregates, which combine partially
on the map side and so tolerate an account or a day that holds a large share
of all posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwise.functions.calendar import sunday_boundaries_between
from postwise.functions.numeric import rate_units, round_ratio, round_ratio_sql
from postwise.operators.ranking import position_within
from postwise.operators.staging import ts_lit

POST_PERFORMANCE_COLUMNS = [
    "post_id", "owner_username", "post_type", "likes_count", "comments_count", "video_view_count",
    "total_engagement", "engagement_rate", "viral_score", "reach_efficiency", "performance_tier",
    "rank_within_account", "created_at",
]

ACCOUNT_METRICS_COLUMNS = [
    "account_sk", "owner_username", "total_posts", "avg_likes", "avg_comments",
    "avg_engagement_rate", "total_likes", "total_comments", "total_reach", "avg_reach_per_post",
    "post_frequency_per_week", "last_post_date", "days_since_last_post", "first_post_date",
    "most_recent_post_date", "best_performing_post_type", "performance_tier",
]

DAILY_TRENDS_COLUMNS = [
    "date", "day_of_week", "day_name", "week_of_year", "month", "month_name", "year",
    "total_posts", "total_likes", "total_comments", "total_engagement", "avg_engagement_rate",
    "top_account", "engagement_vs_avg", "trend_direction", "growth_rate_pct",
]

# Post tiers by rounded viral score, highest first: (label, lower bound).
POST_TIERS = [("Viral", 150), ("High", 100), ("Medium", 50)]
POST_TIER_DEFAULT = "Low"
# Account tiers by rounded mean engagement rate, highest first.
ACCOUNT_TIERS = [("High", 0.0075), ("Medium", 0.005)]
ACCOUNT_TIER_DEFAULT = "Low"


def classify(value: Column, thresholds, default: str) -> Column:
    """First threshold the value reaches wins; NULL falls to the default."""
    expr = None
    for label, low in thresholds:
        expr = F.when(value >= low, F.lit(label)) if expr is None else expr.when(value >= low, F.lit(label))
    return expr.otherwise(F.lit(default))


def mean_rate(units: str, rates: str) -> Column:
    """The mean engagement rate to 4 places, from summed ten-thousandths and their number."""
    return round_ratio(units, rates, 0) / F.lit(10000.0)


def account_tier(units: str, rates: str) -> Column:
    return classify(mean_rate(units, rates), ACCOUNT_TIERS, ACCOUNT_TIER_DEFAULT)


def reach_efficiency(e: str = "total_engagement", views: str = "video_view_count",
                     likes: str = "likes_count") -> Column:
    """Engagement per view, else per like, to 4 places; NULL without either."""
    return F.expr(
        f"CASE WHEN {e} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {views} > 0 THEN {round_ratio_sql(e, views, 4)} "
        f"WHEN {likes} IS NULL OR {likes} = 0 THEN CAST(NULL AS DOUBLE) "
        f"ELSE {round_ratio_sql(e, likes, 4)} END")


def engagement_order() -> list[Column]:
    """Most engagement first, NULL totals last, ties by post id."""
    return [F.col("total_engagement").desc_nulls_last(), F.col("post_id").asc()]


def post_performance(fact: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-post KPIs with a tier and a gapless rank within the owning account."""
    types = posts.select("post_id", "post_type")
    df = fact.join(types, "post_id", "left").select(
        "post_id", "owner_username", "post_type", "likes_count", "comments_count",
        "video_view_count", "total_engagement", "engagement_rate", "viral_score", "created_at",
        reach_efficiency().alias("reach_efficiency"),
        classify(F.col("viral_score"), POST_TIERS, POST_TIER_DEFAULT).alias("performance_tier"))
    ranked = position_within(df, ["owner_username"], engagement_order(), "rank_within_account")
    return ranked.select(*POST_PERFORMANCE_COLUMNS)


def post_type_performance(fact: DataFrame, posts: DataFrame) -> DataFrame:
    """Per account and post type: posts, mean engagement and the type's rank in
    the account (highest mean first, NULL means last, ties by type, NULL type
    last). Only fact rows whose account resolved take part."""
    types = posts.select("post_id", "post_type")
    df = fact.filter(F.col("account_sk").isNotNull()).join(types, "post_id", "left")
    agg = df.groupBy("owner_username", "post_type").agg(
        F.count("post_id").alias("posts"),
        F.avg("total_engagement").alias("avg_engagement"))
    # One row per (account, type): the window holds only an account's few types.
    w = Window.partitionBy("owner_username").orderBy(
        F.col("avg_engagement").desc_nulls_last(), F.col("post_type").asc_nulls_last())
    return agg.withColumn("type_rank", F.row_number().over(w).cast("long")) \
        .select("owner_username", "post_type", "posts", "avg_engagement", "type_rank")


def account_metrics(fact: DataFrame, posts: DataFrame, as_of) -> DataFrame:
    """Per-account totals, averages, cadence, recency, best post type and tier."""
    e = F.col("total_engagement")
    agg = fact.groupBy("owner_username").agg(
        F.max("account_sk").alias("account_sk"),
        # post_id is the fact's key, so counting it counts distinct posts.
        F.count("post_id").alias("total_posts"),
        F.sum("likes_count").alias("total_likes"), F.count("likes_count").alias("_n_likes"),
        F.sum("comments_count").alias("total_comments"), F.count("comments_count").alias("_n_comments"),
        F.sum(rate_units(F.col("engagement_rate"))).alias("_rate_units"),
        F.count("engagement_rate").alias("_n_rates"),
        F.sum(e).alias("total_reach"),
        F.min("created_at").alias("first_post_date"),
        F.max("created_at").alias("most_recent_post_date"))
    best = post_type_performance(fact, posts).filter(F.col("type_rank") == 1) \
        .select("owner_username", F.col("post_type").alias("_best_type"))
    avg_rate = mean_rate("_rate_units", "_n_rates")
    last_date = F.to_date("most_recent_post_date")
    weeks = sunday_boundaries_between(F.to_date("first_post_date"), last_date)
    as_of_date = F.to_date(ts_lit(as_of))
    agg = agg.withColumn("_periods", weeks + F.lit(1))
    out = agg.join(best, "owner_username", "left").select(
        "account_sk", "owner_username", "total_posts",
        round_ratio("total_likes", "_n_likes", 2).alias("avg_likes"),
        round_ratio("total_comments", "_n_comments", 2).alias("avg_comments"),
        avg_rate.alias("avg_engagement_rate"),
        "total_likes", "total_comments", "total_reach",
        round_ratio("total_reach", "total_posts", 2).alias("avg_reach_per_post"),
        round_ratio("total_posts", "_periods", 2).alias("post_frequency_per_week"),
        last_date.alias("last_post_date"),
        F.datediff(as_of_date, last_date).cast("long").alias("days_since_last_post"),
        "first_post_date", "most_recent_post_date",
        F.when(F.col("account_sk").isNotNull(), F.col("_best_type")).alias("best_performing_post_type"),
        account_tier("_rate_units", "_n_rates").alias("performance_tier"))
    return out.select(*ACCOUNT_METRICS_COLUMNS)


def account_daily_engagement(fact: DataFrame) -> DataFrame:
    """Engagement per account per UTC day; NULL creation time is a NULL-date group."""
    return fact.groupBy("owner_username", F.to_date("created_at").alias("date")).agg(
        F.count("post_id").alias("posts"),
        F.sum("likes_count").alias("total_likes"),
        F.sum("comments_count").alias("total_comments"),
        F.sum("total_engagement").alias("total_engagement"))


def top_per_group(df: DataFrame, group: str, member: str, measure: str, out: str) -> DataFrame:
    """For each group, the member with the largest non-NULL measure, ties by
    member ascending. Two grouped aggregates and a join, so a group with very
    many members is combined on the map side rather than sorted in one task."""
    valued = df.filter(F.col(measure).isNotNull()).select(group, member, measure)
    best = valued.groupBy(F.col(group).alias("_tg")).agg(F.max(measure).alias("_best"))
    winners = valued.join(best, F.col(group).eqNullSafe(F.col("_tg")) & (F.col(measure) == F.col("_best")))
    return winners.groupBy(group).agg(F.min(member).alias(out))


def daily_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per date (unmatched fact rows form one NULL-date row): totals,
    mean rate, top account, position against the mean day, and direction and
    growth against the previous row. The series has one row per day, so the
    ordered windows over it are small."""
    cal = dates.select(F.col("date").alias("_d"), "day_of_week", "day_name", "week_of_year",
                       "month", "month_name", "year")
    rows = fact.join(cal, F.to_date(fact["created_at"]) == F.col("_d"), "left") \
        .withColumnRenamed("_d", "date")
    by_day = rows.groupBy("date", "day_of_week", "day_name", "week_of_year", "month",
                          "month_name", "year").agg(
        F.count("post_id").alias("total_posts"),
        F.sum("likes_count").alias("total_likes"),
        F.sum("comments_count").alias("total_comments"),
        F.sum("total_engagement").alias("total_engagement"),
        F.sum(rate_units(F.col("engagement_rate"))).alias("_rate_units"),
        F.count("engagement_rate").alias("_n_rates"))
    per_owner = rows.groupBy("date", "owner_username").agg(F.sum("total_engagement").alias("_owner_e"))
    top = top_per_group(per_owner, "date", "owner_username", "_owner_e", "top_account")
    top = top.withColumnRenamed("date", "_top_date")
    day = by_day.join(top, F.col("date").eqNullSafe(F.col("_top_date")), "left").drop("_top_date")
    overall = Window.partitionBy()
    ordered = Window.orderBy(F.col("date").asc_nulls_first())
    total = F.col("total_engagement")
    prev = F.lag("total_engagement").over(ordered)
    day = day.withColumns({
        "_sum_all": F.sum(total).over(overall),
        "_n_all": F.count(total).over(overall),
        "_prev": prev,
    })
    # total vs mean, compared exactly as total * n vs sum.
    scaled = total * F.col("_n_all")
    vs_avg = (F.when(scaled > F.col("_sum_all"), F.lit("Above Average"))
              .when(scaled < F.col("_sum_all"), F.lit("Below Average"))
              .otherwise(F.lit("Average")))
    p = F.col("_prev")
    direction = (F.when(p.isNull(), F.lit("New")).when(total > p, F.lit("Up"))
                 .when(total < p, F.lit("Down")).otherwise(F.lit("Stable")))
    growth = (F.when(p.isNull(), F.lit(0.0)).when(p == 0, F.lit(None).cast("double"))
              .otherwise(round_ratio("(total_engagement - _prev) * 100", "_prev", 2)))
    return day.select(
        "date", "day_of_week", "day_name", "week_of_year", "month", "month_name", "year",
        "total_posts", "total_likes", "total_comments", "total_engagement",
        (round_ratio("_rate_units", "_n_rates", 0) / F.lit(10000.0)).alias("avg_engagement_rate"),
        "top_account",
        F.when(F.col("_n_all") > 0, vs_avg).otherwise(F.lit("Average")).alias("engagement_vs_avg"),
        direction.alias("trend_direction"), growth.alias("growth_rate_pct"))
