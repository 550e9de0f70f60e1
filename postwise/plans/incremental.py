"""Incremental loads into stored tables and dimension merges.

* Metric history: append rows strictly newer than the stored high-water mark
  (a missing table loads everything); stored rows never change.
* Bridges: append distinct pairs not yet stored; refuse schema drift.
* Dimension merges: merge a batch into the stored dimension and publish the
  merged table as a whole, so readers never see a partial table.
* Engagement by day: rewrite only the creation days whose posts changed.
* Archiving: move the metric history of past quarters to an archive by quarter.
* Backfill: add the snapshots that incremental loads left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwise.operators import bridges, dimensions, facts, staging
from postwise.sources.partitions import read_partitions, write_partitions
from postwise.sources.tables import append_rows, read_table, replace_table, stored


def load_metric_history(clean: DataFrame, target: str, clock) -> int | None:
    """One incremental run; returns the high-water mark read before appending."""
    return append_metrics(staging.stage_clean_posts(clean, clock), target, clock)


def append_metrics(staged: DataFrame, target: str, clock) -> int | None:
    """Append staged snapshots newer than the stored high-water mark, which is returned."""
    mark = facts.high_water_mark(read_table(staged.sparkSession, target))
    rows = facts.newer_than(facts.metric_rows(staged, staging.ts_lit(clock)), mark)
    append_rows(rows.select(*facts.METRIC_COLUMNS), target)
    return mark


def left_out_by_mark(clean: DataFrame, target_before: DataFrame | None, mark) -> DataFrame:
    """Staged snapshots a strict high-water mark leaves out, with whether the
    post already has stored history."""
    staged = staging.stage_clean_posts(clean, "1970-01-01 00:00:00")
    rows = facts.not_after(staged.select("post_id", F.col("updated_at").alias("measured_at")), mark)
    rows = rows.withColumn("stored_max", facts.mark_time(mark))
    if target_before is None:
        return rows.withColumn("in_history", F.lit(False))
    seen = target_before.select("post_id").distinct().withColumn("_seen", F.lit(True))
    return rows.join(seen, "post_id", "left").select(
        "post_id", "measured_at", "stored_max", F.coalesce(F.col("_seen"), F.lit(False)).alias("in_history"))


def full_refresh_metric_history(clean: DataFrame, target: str, as_of) -> None:
    staged = staging.stage_clean_posts(clean, as_of)
    replace_table(facts.metric_rows(staged, staging.ts_lit(as_of)).select(*facts.METRIC_COLUMNS), target)


def load_bridge(curated: DataFrame, field: str, key_name: str, target: str, clock,
                quarantine: str | None = None) -> None:
    """Append the distinct pairs of ``curated`` that the bridge lacks. With
    ``quarantine``, envelopes whose payload is not a JSON object are appended
    to that table (once per record id) for inspection."""
    spark = curated.sparkSession
    fresh = bridges.new_pairs(bridges.pairs(curated, field, key_name), read_table(spark, target), ["post_id", key_name])
    append_rows(bridges.with_clock(fresh, clock), target)
    if quarantine is not None:
        held = read_table(spark, quarantine)
        bad = bridges.quarantined_payloads(curated).dropDuplicates(["_airbyte_raw_id"])
        if held is not None:
            bad = bad.join(held.select("_airbyte_raw_id"), "_airbyte_raw_id", "left_anti")
        append_rows(bad, quarantine)


def full_refresh_bridge(curated: DataFrame, field: str, key_name: str, target: str, as_of) -> None:
    replace_table(bridges.with_clock(bridges.pairs(curated, field, key_name), as_of), target)


def merge_dimension(spark: SparkSession, target: str, batch: DataFrame, kind: str, as_of) -> None:
    """Merge ``batch`` into the dimension stored at ``target`` (or store it if
    there is none) and publish the result as one new version."""
    merge = {"account": dimensions.merge_accounts, "location": dimensions.merge_locations,
             "hashtag": dimensions.merge_hashtags}[kind]
    known = read_table(spark, target)
    merged = merge(known if known is not None else batch.limit(0), batch, as_of)
    replace_table(merged, target)


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


#: Engagement stored by creation day, and archived metric rows: the last column names the partition.
DAY_SCHEMA = _schema(post_id="long", owner_username="string", likes_count="long", comments_count="long", video_view_count="long",
                     total_engagement="long", engagement_rate="double", created_date="date")
ARCHIVE_SCHEMA = _schema(metric_id="string", post_id="long", owner_username="string", likes_count="long", comments_count="long",
                         video_view_count="long", shares_count="long", created_at="timestamp", measured_at="timestamp",
                         loaded_at="timestamp", quarter_start="date")


def engagement_by_day(staged: DataFrame) -> DataFrame:
    """Staged clean posts with their engagement and UTC creation day."""
    posts = staged.withColumns({"total_engagement": facts.total_engagement(F.col("likes_count"), F.col("comments_count")),
                                "created_date": F.to_date("created_at")})
    return posts.withColumn("engagement_rate", F.expr(facts.engagement_rate_sql())).select(*DAY_SCHEMA.names)


def refresh_engagement_days(staged: DataFrame, target: str, clock) -> DataFrame:
    """Bring the engagement stored by creation day up to date with ``staged`` posts.

    Each post is compared with its stored row. Only days that gained, lost or changed a post
    are written, each as a whole. Returns ``created_date`` and ``changed_posts``, the posts that
    were not stored there with equal values, for every day with such posts.
    """
    posts = stored(engagement_by_day(staged), "engagement_by_day")
    known = read_partitions(staged.sparkSession, target, DAY_SCHEMA, "created_date")
    if known is None:
        write_partitions(posts, target, "created_date", clock)
        return posts.groupBy("created_date").agg(F.count("*").alias("changed_posts"))
    row = F.struct(*DAY_SCHEMA.names)
    both = posts.select("post_id", row.alias("new")).join(known.select("post_id", row.alias("old")), "post_id", "full")
    changed = stored(both.filter(~F.col("new").eqNullSafe(F.col("old"))), "changed_posts")
    arrived = changed.filter("new IS NOT NULL").select("new.created_date")
    days = arrived.unionByName(changed.filter("old IS NOT NULL").select("old.created_date")).distinct()
    days = stored(days.withColumnRenamed("created_date", "day"), "changed_days")
    if not days.isEmpty():
        write_partitions(posts.join(days, F.col("created_date").eqNullSafe(F.col("day")), "left_semi"), target, "created_date",
                         clock, replaced=days.withColumnRenamed("day", "created_date"))
    return arrived.groupBy("created_date").agg(F.count("*").alias("changed_posts"))


def archive_metrics(spark: SparkSession, live: str, archive: str, clock) -> None:
    """Move the metric history of quarters that ended before ``clock`` to the archive.

    Rows are copied first, unless the archive has them, and then leave the live history. An
    interrupted run leaves rows in both at worst, which the next run mends.
    """
    past = F.col("measured_at") < F.date_trunc("quarter", staging.ts_lit(clock))
    history = read_table(spark, live)
    old = history.filter(past).withColumn("quarter_start", F.trunc("measured_at", "quarter"))
    if old.isEmpty():
        return
    copy_to_archive(old, archive, clock)
    replace_table(history.filter(~past), live)


def copy_to_archive(rows: DataFrame, archive: str, clock) -> None:
    """Add the metric rows that the archive lacks, by their ``quarter_start``."""
    held = read_partitions(rows.sparkSession, archive, ARCHIVE_SCHEMA, "quarter_start")
    if held is not None:
        rows = rows.join(held.select("metric_id"), "metric_id", "left_anti")
    write_partitions(rows.select(*ARCHIVE_SCHEMA.names), archive, "quarter_start", clock)


def backfill_metrics(clean: DataFrame, target: str, clock) -> None:
    """Append every accepted snapshot whose metric id is not stored yet, the newest delivery of each."""
    snapshots = facts.metric_rows(staging.accepted_clean_snapshots(clean), staging.ts_lit(clock), staging.ENVELOPE_COLUMNS)
    newest = staging.newest_per_key(snapshots, "metric_id").select(*facts.METRIC_COLUMNS)
    known = read_table(clean.sparkSession, target)
    append_rows(newest if known is None else newest.join(known.select("metric_id"), "metric_id", "left_anti")
                .select(*facts.METRIC_COLUMNS), target)
