"""Dimensions built from staged raw posts, and incremental dimension merges.

Dimensions are rebuilt in full from the staged feed. Keys are deterministic
functions of the natural key (a hash of the post id and code, of the date, or
of a name), so a rebuilt dimension keeps every key a fact already holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.functions.calendar import calendar_columns
from postwise.functions.keys import date_key, name_key, post_key
from postwise.functions.text import is_blank
from postwise.operators.staging import ts_lit

DIM_DATES_COLUMNS = [
    "timestamp_sk", "date", "year", "month", "month_name", "day_of_month", "day_of_week",
    "day_name", "week_of_year", "day_of_year", "quarter", "is_weekend", "loaded_at",
]


def dim_posts(staged: DataFrame, as_of) -> DataFrame:
    """One row per staged post with its hashed key and UTC creation date."""
    clock = ts_lit(as_of)
    return staged.select(
        post_key(F.col("post_id"), F.col("short_code")).alias("post_sk"),
        "post_id", "short_code", "post_url", "post_type", "caption", "location_name",
        F.to_date("created_at").alias("created_date"),
        "created_at",
        clock.alias("updated_at"),
        clock.alias("loaded_at"),
    )


def dim_accounts(staged: DataFrame, as_of) -> DataFrame:
    """One row per posting username (exact text) with first and last post time."""
    agg = staged.groupBy("owner_username").agg(
        F.min("created_at").alias("first_seen_at"), F.max("created_at").alias("last_updated_at"))
    return agg.select(
        name_key(F.col("owner_username")).alias("account_sk"),
        F.col("owner_username").alias("account_username"),
        "first_seen_at", "last_updated_at", ts_lit(as_of).alias("loaded_at"))


def dim_locations(staged: DataFrame, as_of) -> DataFrame:
    """One row per non-blank location text, grouped untrimmed."""
    agg = staged.filter(~is_blank(F.col("location_name"))).groupBy("location_name").agg(
        F.min("created_at").alias("first_seen_at"))
    return agg.select(
        name_key(F.col("location_name")).alias("location_id"),
        "location_name", "first_seen_at", ts_lit(as_of).alias("loaded_at"))


def dim_dates(staged: DataFrame, as_of) -> DataFrame:
    """Calendar attributes for every UTC date with a post; no gap filling."""
    dates = staged.filter(F.col("created_at").isNotNull()) \
        .select(F.to_date("created_at").alias("date")).distinct()
    d = F.col("date")
    cols = calendar_columns(d)
    return dates.select(
        date_key(d).alias("timestamp_sk"), d,
        *[cols[c].alias(c) for c in DIM_DATES_COLUMNS[2:-1]],
        ts_lit(as_of).alias("loaded_at"))


def merge_accounts(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Stored and new account rows merged per exact username: earliest first
    seen, latest last updated. Stored names never vanish."""
    both = stored.select("account_username", "first_seen_at", "last_updated_at") \
        .unionByName(batch.select("account_username", "first_seen_at", "last_updated_at"))
    agg = both.groupBy("account_username").agg(
        F.min("first_seen_at").alias("first_seen_at"), F.max("last_updated_at").alias("last_updated_at"))
    return agg.select(name_key(F.col("account_username")).alias("account_sk"), "account_username",
                      "first_seen_at", "last_updated_at", ts_lit(as_of).alias("loaded_at"))


def merge_locations(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Stored and new location rows merged per exact text: earliest first seen."""
    both = stored.select("location_name", "first_seen_at").unionByName(
        batch.select("location_name", "first_seen_at"))
    agg = both.groupBy("location_name").agg(F.min("first_seen_at").alias("first_seen_at"))
    return agg.select(name_key(F.col("location_name")).alias("location_id"), "location_name",
                      "first_seen_at", ts_lit(as_of).alias("loaded_at"))


def merge_hashtags(stored: DataFrame, batch: DataFrame, as_of) -> DataFrame:
    """Stored and new hashtag rows merged per exact tag: earliest first seen."""
    both = stored.select("hashtag_name", "first_seen_at").unionByName(
        batch.select("hashtag_name", "first_seen_at"))
    agg = both.groupBy("hashtag_name").agg(F.min("first_seen_at").alias("first_seen_at"))
    return agg.select(name_key(F.col("hashtag_name")).alias("hashtag_id"), "hashtag_name",
                      "first_seen_at", ts_lit(as_of).alias("loaded_at"))
