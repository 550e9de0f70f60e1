"""Plan shape: no Python evaluation in core jobs, a partial group limit before
the newest-per-post shuffle, no nested-loop anti join, no post-grain window
in one partition."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from postwise.operators import bridges, facts, staging
from postwise.plans import queries
from postwise.sources.envelope import read_feed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ["stage_raw_posts", "post_performance", "account_metrics",
                                  "daily_trends", "posts_kpi_report", "load_hashtag_bridge"])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan(getattr(queries, name)(spark, data_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_staging_limits_each_post_before_the_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(staging.stage_raw_posts(read_feed(spark, data_dir, "feed_raw"), "2025-09-08 00:00:00"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") < text.rindex("Exchange hashpartitioning")


def test_anti_join_is_not_a_nested_loop(spark, data_dir):
    curated = read_feed(spark, data_dir, "feed_curated")
    pairs = bridges.hashtag_pairs(curated)
    text = plan(bridges.new_pairs(pairs, pairs.limit(5), ["post_id", "hashtag_id"]))
    assert "BroadcastNestedLoopJoin" not in text


def test_post_rank_is_not_a_single_partition_window(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(queries.post_performance(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in text
    # Post numbering is partitioned by (range piece, account), never by the account alone.
    assert not re.search(r"row_number\(\) windowspecdefinition\(owner_username#\d+,", text)
    assert "_pw_part" in text


def test_owner_with_a_third_of_all_posts_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {key: spark.conf.get(key) for key in settings}
    staged = spark.range(60_000).select(
        F.col("id").alias("post_id"), F.expr("if(id % 3 = 0, 'busy', concat('u', id % 2000))").alias("owner_username"),
        F.col("id").alias("likes_count"), F.lit(1).cast("long").alias("comments_count"),
        F.lit(0).cast("long").alias("video_view_count"), F.lit("2025-03-01").cast("timestamp").alias("created_at"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        fact = facts.engagement_fact(
            staged, staged.select("post_id", F.col("post_id").cast("string").alias("post_sk")),
            staged.select(F.col("owner_username").alias("account_username")).distinct().withColumn("account_sk", F.lit(1)),
            spark.sql("SELECT DATE'2025-03-01' AS date, 'day' AS timestamp_sk"), "2025-09-08 00:00:00")
        assert len(fact.collect()) == 60_000
        assert "skew=true" in plan(fact)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
