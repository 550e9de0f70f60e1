"""Facts: the engagement fact and the post metric history.

The engagement fact is rebuilt in full on each run because a single new post
changes every viral score of its account. The metric history is append-only:
a load adds snapshots strictly newer than the stored high-water mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwise.functions.keys import metric_key
from postwise.functions.numeric import round_ratio_sql
from postwise.operators.staging import ts_lit
from postwise.sources.tables import stored

FACT_COLUMNS = [
    "post_sk", "account_sk", "timestamp_sk", "post_id", "owner_username", "likes_count",
    "comments_count", "video_view_count", "created_at", "total_engagement", "engagement_rate",
    "viral_score", "loaded_at",
]

METRIC_COLUMNS = [
    "metric_id", "post_id", "owner_username", "likes_count", "comments_count",
    "video_view_count", "shares_count", "created_at", "measured_at", "loaded_at",
]


def total_engagement(likes: Column, comments: Column) -> Column:
    """Likes plus comments; NULL if either is NULL."""
    return (likes + comments).cast("long")


def engagement_rate_sql(e: str = "total_engagement", views: str = "video_view_count") -> str:
    """e / (e + views) to 4 places when e > 0, else 0 (also for NULL e)."""
    return f"CASE WHEN {e} > 0 THEN {round_ratio_sql(e, f'{e} + {views}', 4)} ELSE 0D END"


def viral_score(owner_sum: str, owner_n: str) -> Column:
    """100 times ``total_engagement`` over its owner's mean, to 2 places; NULL without a mean or if it is 0."""
    # 100 * e / (sum / n) = 100 * e * n / sum, rounded on the exact ratio. The product
    # of three counts can exceed 64 bits, so it is taken in decimals.
    ratio = round_ratio_sql(f"CAST(total_engagement AS DECIMAL(38,0)) * 100 * {owner_n}", owner_sum, 2)
    return F.expr(f"CASE WHEN total_engagement IS NOT NULL AND {owner_sum} <> 0 THEN {ratio} END")


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``most_rows`` rows."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def engagement_fact(staged_clean: DataFrame, posts: DataFrame, accounts: DataFrame,
                    dates: DataFrame, as_of) -> DataFrame:
    """One row per staged clean post with dimension keys (NULL on a miss),
    total engagement, engagement rate and viral score.

    The viral score divides a post's engagement by its account's mean. Key, sum and
    count of each owner are put together in one small table, which is stored and then
    joined to the posts once. Both sides of that join have a shuffle of their own, so
    adaptive execution can split an owner with very many posts over several tasks.
    """
    e = total_engagement(F.col("likes_count"), F.col("comments_count"))
    base = staged_clean.select(
        "post_id", "owner_username", "likes_count", "comments_count", "video_view_count",
        "created_at", e.alias("total_engagement"))
    owner_stats = base.groupBy("owner_username").agg(
        F.sum(F.col("total_engagement").cast("decimal(38,0)")).alias("_owner_sum"),
        F.count("total_engagement").alias("_owner_n"))
    owners = stored(owner_stats.join(
        accounts.select(F.col("account_username").alias("owner_username"), "account_sk"), "owner_username", "left"), "owners")
    post_keys = posts.select("post_id", "post_sk")
    date_keys = dates.select(F.col("date").alias("_date"), "timestamp_sk")
    joined = (
        base.join(post_keys, "post_id", "left")
        .join(broadcast_if_small(date_keys), F.to_date(base["created_at"]) == F.col("_date"), "left")
        .join(owners, "owner_username", "left")
    )
    return joined.select(
        "post_sk", "account_sk", "timestamp_sk", "post_id", "owner_username", "likes_count",
        "comments_count", "video_view_count", "created_at", "total_engagement",
        F.expr(engagement_rate_sql()).alias("engagement_rate"),
        viral_score("_owner_sum", "_owner_n").alias("viral_score"),
        ts_lit(as_of).alias("loaded_at"))


def metric_rows(staged_clean: DataFrame, clock: Column, also: list[str] | None = None) -> DataFrame:
    """Map staged snapshots to metric history rows keyed by post and time, after the columns ``also``."""
    return staged_clean.select(
        *(also or []),
        metric_key(F.col("post_id"), F.col("updated_at")).alias("metric_id"),
        "post_id", "owner_username", "likes_count", "comments_count", "video_view_count",
        "shares_count", "created_at", F.col("updated_at").alias("measured_at"),
        clock.alias("loaded_at"))


def high_water_mark(stored: DataFrame | None) -> int | None:
    """Greatest stored ``measured_at`` in microseconds since 1970 UTC; None for an
    empty or missing table. One ungrouped aggregate, so only one value reaches the
    driver; as a number it means the same in whatever time zone the driver runs."""
    if stored is None:
        return None
    return stored.agg(F.unix_micros(F.max("measured_at")).alias("m")).first()["m"]


def mark_time(mark: int | None) -> Column:
    """A high-water mark as a timestamp; NULL when there is none."""
    return F.timestamp_micros(F.lit(mark).cast("long"))


def newer_than(rows: DataFrame, mark: int | None) -> DataFrame:
    """Rows strictly past the high-water mark; all rows when there is none.
    A literal bound lets the filter reach the scan."""
    if mark is None:
        return rows
    return rows.filter(F.col("measured_at") > mark_time(mark))


def not_after(rows: DataFrame, mark: int | None) -> DataFrame:
    """Rows a strict high-water mark leaves out."""
    if mark is None:
        return rows.limit(0)
    return rows.filter(F.col("measured_at") <= mark_time(mark))
