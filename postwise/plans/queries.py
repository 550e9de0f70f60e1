"""Named jobs over a folder of landing feeds.

Each function takes a Spark session and the folder holding ``feed_raw``,
``feed_clean`` and ``feed_curated`` Parquet files, runs one job with the
default clock (:data:`postwise.plans.models.AS_OF`) and returns its result
as a DataFrame. Jobs that store tables write under a fresh folder below the
session's checkpoint directory and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.operators import (
    analytics, bridges, dimensions, facts, influence, kpis, profiling, quality, reach, reconciliation, reports, staging)
from postwise.plans import incremental
from postwise.plans.build import STORED, check_report, key_collisions, orphans
from postwise.plans.build import full_build as _full_build
from postwise.plans.build import withdraw_load as _withdraw_load
from postwise.plans.models import AS_OF, FAULTY_WEEK, SPLIT_AT, Models
from postwise.sources.clustered import file_ranges, read_clustered, write_clustered
from postwise.sources.envelope import CLEAN_FEED, CURATED_FEED, FEEDS, RAW_FEED, stream_feed
from postwise.sources.partitions import partition_index, read_partitions
from postwise.sources.tables import append_rows, new_location, read_table, replace_table, storage_root, stored
from postwise.streaming import jobs as streams

def _first_run(df: DataFrame) -> DataFrame:
    """Rows of the first of two incremental runs: loaded before the split time."""
    return df.filter(F.col("_airbyte_loaded_at") < staging.ts_lit(SPLIT_AT))


def _second_run(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_airbyte_loaded_at") >= staging.ts_lit(SPLIT_AT))


# --- staging -----------------------------------------------------------------

def _parsed(parsed: DataFrame, name: str) -> DataFrame:
    """Parse the payloads once and store the rows. Those that are set aside are also
    stored by themselves, with the reason, for inspection."""
    rows = stored(parsed, f"{name}_parsed")
    replace_table(staging.quarantined(rows), new_location(parsed.sparkSession, f"{name}_quarantine"))
    return rows


def stage_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw posts, published as the view ``stg_raw_posts``; quarantined
    envelopes are stored beside them."""
    parsed = staging.parse_fields(Models(spark, data_dir).raw, staging.RAW_FIELDS)
    staged = staging.newest_raw_posts(_parsed(parsed, "raw"), AS_OF)
    staged.createOrReplaceTempView("stg_raw_posts")
    return staged


def stage_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged clean posts, published as the view ``stg_clean_posts``;
    quarantined envelopes are stored beside them."""
    parsed = staging.parse_fields(Models(spark, data_dir).clean, staging.CLEAN_FIELDS)
    staged = staging.newest_clean_posts(_parsed(parsed, "clean"), AS_OF)
    staged.createOrReplaceTempView("stg_clean_posts")
    return staged


def recover_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair deliveries with badly written values and stage all posts again with them, as the
    views ``stg_raw_posts`` and ``stg_clean_posts``. Only what is still unusable is quarantined."""
    m, outcomes = Models(spark, data_dir), []
    for feed, envelope, fields, newest in [("raw", m.raw, staging.RAW_FIELDS, staging.newest_raw_posts),
                                           ("clean", m.clean, staging.CLEAN_FIELDS, staging.newest_clean_posts)]:
        parsed = _parsed(staging.parse_fields(envelope, fields, repair=True), feed)
        staged = stored(newest(parsed, AS_OF), f"staged_{feed}")
        staged.createOrReplaceTempView(f"stg_{feed}_posts")
        outcomes.append(staging.recovery_outcomes(parsed, staged).select(F.lit(feed).alias("feed"), "*"))
    return outcomes[0].unionByName(outcomes[1])


def rejected_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return staging.rejected_envelopes(m.raw, m.clean)


def unify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post from both feeds, stored as a table; quarantined envelopes
    are stored beside it."""
    m = Models(spark, data_dir)
    parsed = _parsed(staging.parse_for_union(m.raw, m.curated), "unified")
    return stored(staging.newest_unified_posts(parsed, AS_OF), "unified_posts")


# --- dimensions and fact -------------------------------------------------------

def build_dim_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(Models(spark, data_dir).dim_posts, "dim_posts")


def build_dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(Models(spark, data_dir).dim_accounts, "dim_accounts")


def build_dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(Models(spark, data_dir).dim_locations, "dim_locations")


def build_dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(Models(spark, data_dir).dim_dates, "dim_dates")


def build_engagement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement fact, rebuilt in full and stored (the model graph stores it
    once under a fresh location, so it is not written a second time here)."""
    return Models(spark, data_dir).fact


def build_dim_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(Models(spark, data_dir).dim_hashtags, "dim_hashtags")


# --- KPI models and reports ---------------------------------------------------

def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).post_performance


def account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).account_metrics


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).daily_trends


def posts_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).posts_report


def accounts_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).accounts_report


def trends_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Models(spark, data_dir).trends_report


def top_posts_vs_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most engaging posts and how each compares with its account."""
    m = Models(spark, data_dir)
    perf = kpis.post_performance(*reports.leading_posts(m.fact, m.dim_posts, 10))
    return perf.orderBy(*kpis.engagement_order()).limit(10).select(
        "post_id", "owner_username", "post_type", "total_engagement", "engagement_rate",
        "viral_score", "performance_tier", "rank_within_account")


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    fact, posts = reports.leading_posts(m.fact, m.dim_posts, 10)
    return reports.top_posts(reports.posts_report(kpis.post_performance(fact, posts), posts), 10)


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_leaderboard(Models(spark, data_dir).accounts_report, "High")


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_trends(Models(spark, data_dir).trends_report, AS_OF, 30)


def star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.star_summary(Models(spark, data_dir).fact)


def approx_star_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_star_summary(Models(spark, data_dir).fact)


# --- incremental loads ----------------------------------------------------------

def load_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    target = new_location(spark, "metric_history")
    incremental.load_metric_history(_first_run(m.clean), target, SPLIT_AT)
    incremental.load_metric_history(m.clean, target, AS_OF)
    return read_table(spark, target)


def full_refresh_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    target = new_location(spark, "metric_history")
    incremental.load_metric_history(_first_run(m.clean), target, SPLIT_AT)
    incremental.full_refresh_metric_history(m.clean, target, AS_OF)
    return read_table(spark, target)


def late_metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    target = new_location(spark, "metric_history")
    incremental.load_metric_history(_first_run(m.clean), target, SPLIT_AT)
    after_first = read_table(spark, target)
    mark = incremental.load_metric_history(m.clean, target, AS_OF)
    return incremental.left_out_by_mark(m.clean, after_first, mark)


def _two_run_bridge(spark: SparkSession, data_dir: str, field: str, key: str) -> DataFrame:
    m = Models(spark, data_dir)
    target = new_location(spark, f"{field}_bridge")
    held = f"{target}_quarantine"
    incremental.load_bridge(_first_run(m.curated), field, key, target, SPLIT_AT, quarantine=held)
    incremental.load_bridge(m.curated, field, key, target, AS_OF, quarantine=held)
    return read_table(spark, target)


def load_hashtag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _two_run_bridge(spark, data_dir, bridges.HASHTAGS, "hashtag_id")


def load_mention_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _two_run_bridge(spark, data_dir, bridges.MENTIONS, "mentioned_account_id")


def full_refresh_hashtag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    target = new_location(spark, "hashtag_bridge")
    incremental.load_bridge(_first_run(m.curated), bridges.HASHTAGS, "hashtag_id", target, SPLIT_AT)
    incremental.full_refresh_bridge(m.curated, bridges.HASHTAGS, "hashtag_id", target, AS_OF)
    return read_table(spark, target)


def _merge(spark: SparkSession, data_dir: str, kind: str, feed: str, build) -> DataFrame:
    m = Models(spark, data_dir)
    env = m.feed(feed)
    target = new_location(spark, f"dim_{kind}")
    incremental.merge_dimension(spark, target, build(_first_run(env)), kind, AS_OF)
    incremental.merge_dimension(spark, target, build(_second_run(env)), kind, AS_OF)
    return read_table(spark, target)


def merge_account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, "account", RAW_FEED,
                  lambda env: dimensions.dim_accounts(staging.stage_raw_posts(env, AS_OF), AS_OF))


def merge_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, "location", RAW_FEED,
                  lambda env: dimensions.dim_locations(staging.stage_raw_posts(env, AS_OF), AS_OF))


def merge_hashtag_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge(spark, data_dir, "hashtag", CURATED_FEED, lambda env: bridges.dim_hashtags(env, AS_OF))


def refresh_fact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement stored by creation day, over two runs: per day its posts, their engagement,
    the posts that the second run found new or changed, and the run that wrote it."""
    clean, target = Models(spark, data_dir).clean, new_location(spark, "engagement_days")
    incremental.refresh_engagement_days(staging.stage_clean_posts(_first_run(clean), SPLIT_AT), target, SPLIT_AT)
    changed = incremental.refresh_engagement_days(staging.stage_clean_posts(clean, AS_OF), target, AS_OF)
    days = read_partitions(spark, target, incremental.DAY_SCHEMA, "created_date").groupBy("created_date").agg(
        F.count("*").alias("posts"), F.sum("total_engagement").alias("total_engagement"))
    same_day = lambda other: days["created_date"].eqNullSafe(other["created_date"])
    index = partition_index(spark, target)
    return days.join(changed, same_day(changed), "left").join(index, same_day(index)).select(
        days["created_date"], "posts", "total_engagement", F.coalesce("changed_posts", F.lit(0)).alias("changed_posts"), "loaded_at")


def archive_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric history after its past quarters have moved to the archive, read from both."""
    m, live, archive = Models(spark, data_dir), new_location(spark, "metric_history"), new_location(spark, "metric_archive")
    incremental.load_metric_history(_first_run(m.clean), live, SPLIT_AT)
    incremental.load_metric_history(m.clean, live, AS_OF)
    incremental.archive_metrics(spark, live, archive, AS_OF)
    columns = ["metric_id", "post_id", "likes_count", "comments_count", "video_view_count", "shares_count", "measured_at"]
    part = lambda rows, archived: rows.select(
        *columns, F.trunc("measured_at", "quarter").alias("quarter_start"), F.lit(archived).alias("archived"))
    current = part(read_table(spark, live), False)
    archived = read_partitions(spark, archive, incremental.ARCHIVE_SCHEMA, "quarter_start")
    return current if archived is None else current.unionByName(part(archived, True))


def backfill_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric history with the snapshots that two incremental loads had left out."""
    m, target = Models(spark, data_dir), new_location(spark, "metric_history")
    incremental.load_metric_history(_first_run(m.clean), target, SPLIT_AT)
    incremental.load_metric_history(m.clean, target, AS_OF)
    before = read_table(spark, target).select("metric_id", F.lit(False).alias("new"))
    incremental.backfill_metrics(m.clean, target, AS_OF)
    return read_table(spark, target).join(before, "metric_id", "left").select(
        *facts.METRIC_COLUMNS, F.coalesce("new", F.lit(True)).alias("backfilled"))


def cluster_engagement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement fact stored in order of account and creation day: per account and day its
    posts, their engagement, and the numbers of the first and last file that hold them."""
    fact, target = Models(spark, data_dir).fact.withColumn("created_date", F.to_date("created_at")), new_location(spark, "clustered_fact")
    write_clustered(fact, target, ["account_sk", "created_date"], "post_id")
    files = file_ranges(spark, target).select("file", "number")
    rows = read_clustered(spark, target, fact.schema).withColumn("file", F.col("_metadata.file_name"))
    return rows.join(files, "file").groupBy("account_sk", "created_date").agg(
        F.count("*").alias("posts"), F.sum("total_engagement").alias("total_engagement"),
        F.min("number").alias("first_file"), F.max("number").alias("last_file"))


# --- history ------------------------------------------------------------------------


# --- checks ----------------------------------------------------------------------------

def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return quality.freshness({name: m.feed(name) for name in FEEDS}, AS_OF)


def check_source_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return quality.source_envelope_checks({RAW_FEED: m.raw, CLEAN_FEED: m.clean})


def check_post_performance_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.declared_checks(Models(spark, data_dir).post_performance, quality.POST_PERFORMANCE_CHECKS)


def check_account_metrics_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.declared_checks(Models(spark, data_dir).account_metrics, quality.ACCOUNT_METRICS_CHECKS)


def check_daily_trends_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.declared_checks(Models(spark, data_dir).daily_trends, quality.DAILY_TRENDS_CHECKS)


def check_engagement_rate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.engagement_rate_bounds(Models(spark, data_dir).fact)


def check_total_engagement_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.total_engagement_formula(Models(spark, data_dir).fact)


def check_rank_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rank_uniqueness(Models(spark, data_dir).post_performance)


def check_account_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.account_sanity(Models(spark, data_dir).account_metrics)


def check_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_gaps(Models(spark, data_dir).daily_trends)


def check_fact_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_missing_keys(Models(spark, data_dir).fact)


def check_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return quality.totals_reconcile(m.fact, m.account_metrics, m.daily_trends)


def check_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return reduce(DataFrame.unionByName, key_collisions(m).values())


def check_bridge_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    found = orphans(Models(spark, data_dir), load_mention_bridge(spark, data_dir))
    return reduce(DataFrame.unionByName, found.values())


def quality_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check over sources and outputs with severity, failures and status."""
    return check_report(Models(spark, data_dir))


def profile_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return profiling.profile_payloads({name: m.feed(name) for name in FEEDS})


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    m.stage_feeds()
    return reconciliation.reconcile_posts(m.staged_raw, m.staged_clean)


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored tables grew from a first build to a second one on the same store."""
    m, root = Models(spark, data_dir), new_location(spark, "daily_build")
    first = _full_build(spark, data_dir, root, SPLIT_AT, feeds={name: _first_run(m.feed(name)) for name in FEEDS})
    second = _full_build(spark, data_dir, root, AS_OF, add=True)
    return first.row_counts.withColumnRenamed("row_count", "rows_before").join(
        second.row_counts.withColumnRenamed("row_count", "rows_after"), "table_name").filter(F.col("table_name").isin(STORED))


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of all outputs. Whether the checks failed is in the view ``build_status``."""
    target = new_location(spark, "build")
    return _full_build(spark, data_dir, target, AS_OF).row_counts


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored tables change when one week's deliveries are taken out of a finished build."""
    target = new_location(spark, "corrected_build")
    _full_build(spark, data_dir, target, AS_OF)
    return _withdraw_load(spark, data_dir, target, *FAULTY_WEEK)


# --- analyses ----------------------------------------------------------------------------

def account_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_post_stats(Models(spark, data_dir).fact)


def account_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.account_daily_engagement(Models(spark, data_dir).fact)


def post_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return kpis.post_type_performance(m.fact, m.dim_posts)


def hashtag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.hashtag_performance(m.hashtag_bridge, m.fact, m.dim_hashtags)


def hashtag_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.hashtag_daily_trends(m.hashtag_bridge, m.fact, m.dim_hashtags)


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.top_hashtags(m.hashtag_bridge, m.dim_hashtags, 20)


def mentioned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.mentioned_accounts(m.curated_posts, m.unified_posts, m.dim_accounts)


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.location_performance(m.dim_posts, m.dim_locations, m.fact)


def account_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_cohorts(Models(spark, data_dir).fact)


def account_growth_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_growth_over_time(Models(spark, data_dir).fact)


def posting_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.posting_time_performance(Models(spark, data_dir).fact)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.hashtags_used_together(m.hashtag_bridge, m.dim_hashtags)


def engagement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.engagement_anomalies(Models(spark, data_dir).daily_trends)


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return analytics.explain_anomalies(m.fact, m.daily_trends)


def engagement_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.engagement_forecast(Models(spark, data_dir).daily_trends)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.account_segments(Models(spark, data_dir).account_metrics)


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    storage_root(spark)
    m = Models(spark, data_dir)
    return analytics.mention_components(m.curated_posts, m.unified_posts)


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Models(spark, data_dir)
    return influence.mention_influence(analytics.mentions(m.curated_posts, m.unified_posts))


def rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly active accounts and their posts, from stored summaries of each day."""
    target = new_location(spark, "day_summaries")
    append_rows(reach.summarise_days(staging.stage_clean_posts(Models(spark, data_dir).clean, AS_OF)), target)
    return reach.rolling_reach(read_table(spark, target))


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_reach(Models(spark, data_dir).fact)


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_engagement_quantiles(Models(spark, data_dir).fact)


# --- streams over a landed feed ----------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_location(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _stream_paths(spark, "metric_history_stream")
    streams.stream_metric_history(stream_feed(spark, data_dir, CLEAN_FEED), target, ckpt)
    return streams.metric_history(read_table(spark, target))


def stream_hashtag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _stream_paths(spark, "hashtag_bridge_stream")
    src = stream_feed(spark, data_dir, CURATED_FEED)
    streams.stream_bridge(src, bridges.HASHTAGS, "hashtag_id", target, ckpt)
    return read_table(spark, target)


def stream_mention_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _stream_paths(spark, "mention_bridge_stream")
    src = stream_feed(spark, data_dir, CURATED_FEED)
    streams.stream_bridge(src, bridges.MENTIONS, "mentioned_account_id", target, ckpt)
    return read_table(spark, target)


def stream_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _stream_paths(spark, "latest_posts_stream")
    src = stream_feed(spark, data_dir, RAW_FEED)
    streams.stream_latest_posts(src, target, ckpt)
    return read_table(spark, target)


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    target, ckpt = _stream_paths(spark, "daily_engagement_stream")
    src = stream_feed(spark, data_dir, CLEAN_FEED)
    days = f"{target}_days"
    streams.stream_daily_engagement(src, target, days, ckpt)
    return streams.daily_engagement(read_table(spark, days))


def stream_viral_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that went viral after the first run, judged by their accounts' means in that run."""
    target, ckpt = _stream_paths(spark, "viral_alerts_stream")
    averages = stored(streams.account_averages(staging.stage_clean_posts(_first_run(Models(spark, data_dir).clean), SPLIT_AT)), "account_averages")
    streams.stream_viral_alerts(_second_run(stream_feed(spark, data_dir, CLEAN_FEED)), averages, target, ckpt)
    return streams.first_alerts(read_table(spark, target)).select(
        "post_id", "owner_username", "alerted_at", "total_engagement", "account_avg", "viral_score")
