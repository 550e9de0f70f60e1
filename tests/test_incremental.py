"""Incremental loads, bridges and dimension merges on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from conftest import envelope
from postwise.functions.keys import name_key
from postwise.operators import bridges, facts, staging
from postwise.plans import incremental
from postwise.sources.tables import SchemaDrift, append_rows, new_location, read_table


def snapshot(post, updated, likes, owner="u"):
    return {"post_id": post, "shortcode": f"c{post}", "owner_username": owner, "likes_count": likes,
            "comments_count": 0, "updated_at": updated}


def micros(*when: int) -> int:
    return int(dt.datetime(*when, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_high_water_mark_holds_when_the_driver_sets_its_clocks_back(spark, monkeypatch):
    """06:30 UTC falls into the hour that New York repeats on that day."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        feed = envelope(spark, [("a", "2025-11-03 00:00:00", snapshot(1, "2025-11-02T06:30:00Z", 1))])
        target = new_location(spark, "test_metric_history")
        incremental.load_metric_history(feed, target, "2025-11-03 00:00:00")
        assert incremental.load_metric_history(feed, target, "2025-11-04 00:00:00") == micros(2025, 11, 2, 6, 30)
        assert read_table(spark, target).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


def test_metric_history_appends_only_past_the_high_water_mark(spark):
    first = envelope(spark, [("a", "2025-03-01 00:00:00", snapshot(1, "2025-03-01T00:00:00Z", 1)),
                             ("b", "2025-03-02 00:00:00", snapshot(2, "2025-03-02T00:00:00Z", 2))])
    second = envelope(spark, [("c", "2025-03-03 00:00:00", snapshot(1, "2025-03-03T00:00:00Z", 5)),
                              ("d", "2025-03-04 00:00:00", snapshot(3, "2025-03-02T00:00:00Z", 7)),
                              ("e", "2025-03-04 00:00:00", snapshot(4, "2025-03-01T12:00:00Z", 9))])
    target = new_location(spark, "test_metric_history")
    assert incremental.load_metric_history(first, target, "2025-03-05 00:00:00") is None
    mark = incremental.load_metric_history(first.unionByName(second), target, "2025-03-06 00:00:00")
    assert mark == micros(2025, 3, 2)
    rows = sorted((r["post_id"], str(r["measured_at"])) for r in read_table(spark, target).collect())
    # Post 3 sits exactly at the mark and post 4 before it: both left out.
    assert rows == [(1, "2025-03-01 00:00:00"), (1, "2025-03-03 00:00:00"), (2, "2025-03-02 00:00:00")]
    again = incremental.load_metric_history(first.unionByName(second), target, "2025-03-07 00:00:00")
    assert again == micros(2025, 3, 3)
    assert read_table(spark, target).count() == 3


def curated(post, tags, mentions=None, loaded="2025-03-01 00:00:00", rid=None):
    payload = {"post_id": post, "username": "u"}
    if tags != "__absent__":
        payload["hashtags"] = tags
    if mentions is not None:
        payload["mentions"] = mentions
    return (rid or f"r{post}-{loaded}", loaded, payload)


def test_tag_elements_are_trimmed_typed_and_deduplicated(spark):
    env = envelope(spark, [
        curated(1, ["a", " a ", "A", "", None, {"x": 1}, 7, True, False], ["m", True, 7]),
        curated(2, []), curated(3, "__absent__"), curated(None, ["z"]), curated(4, "plain"),
        ("bad", "2025-03-01 00:00:00", "{not json"),
    ])
    names = {r["text"] for r in bridges.element_rows(env, bridges.HASHTAGS).collect()}
    assert names == {"a", "A", "", "7", "true", "false"}
    parsed = staging.parse_curated(env)
    assert {r["text"] for r in bridges.element_rows(parsed, bridges.HASHTAGS).collect()} == names
    # A boolean is a tag but no account.
    for source in (env, parsed):
        assert {r["text"] for r in bridges.element_rows(source, bridges.MENTIONS).collect()} == {"m", "7"}
    pairs = bridges.hashtag_pairs(env).collect()
    assert len(pairs) == 6 and {r["post_id"] for r in pairs} == {1}
    assert [r["_airbyte_raw_id"] for r in bridges.quarantined_payloads(env).collect()] == ["bad"]


def test_bridge_second_load_adds_new_pairs_and_never_removes(spark):
    target = new_location(spark, "test_bridge")
    run1 = envelope(spark, [curated(1, ["a", "b"])])
    run2 = envelope(spark, [curated(1, ["a", "c"], loaded="2025-03-02 00:00:00")])
    incremental.load_bridge(run1, bridges.HASHTAGS, "hashtag_id", target, "2025-03-01 12:00:00")
    incremental.load_bridge(run1.unionByName(run2), bridges.HASHTAGS, "hashtag_id", target, "2025-03-02 12:00:00")
    incremental.load_bridge(run1.unionByName(run2), bridges.HASHTAGS, "hashtag_id", target, "2025-03-03 12:00:00")
    stored = read_table(spark, target)
    keys = {r["hashtag_id"]: r["loaded_at"] for r in stored.collect()}
    expect = {r[0]: r[1] for r in spark.createDataFrame([("a",), ("b",), ("c",)], "t string")
              .select(name_key(F.col("t")), "t").collect()}
    assert {expect[k] for k in keys} == {"a", "b", "c"}
    assert sorted(str(v) for v in keys.values()).count("2025-03-01 12:00:00") == 2


def test_append_refuses_schema_drift(spark):
    target = new_location(spark, "test_drift")
    append_rows(spark.createDataFrame([(1, 2)], "post_id long, hashtag_id long"), target)
    with pytest.raises(SchemaDrift):
        append_rows(spark.createDataFrame([(1, "x")], "post_id long, hashtag_id string"), target)


def test_dimension_merge_keeps_earliest_and_latest(spark):
    target = new_location(spark, "test_dim")
    first = spark.createDataFrame([("a", dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6)),
                                   ("b", None, None)],
                                  "account_username string, first_seen_at timestamp, last_updated_at timestamp")
    second = spark.createDataFrame([("a", dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)),
                                    ("c", dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1))],
                                   "account_username string, first_seen_at timestamp, last_updated_at timestamp")
    incremental.merge_dimension(spark, target, first, "account", "2025-09-08 00:00:00")
    incremental.merge_dimension(spark, target, second, "account", "2025-09-08 00:00:00")
    got = {r["account_username"]: (r["first_seen_at"], r["last_updated_at"]) for r in read_table(spark, target).collect()}
    assert got == {"a": (dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 6)), "b": (None, None),
                   "c": (dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 1))}


def test_bridge_load_quarantines_non_object_payloads_once(spark):
    target = new_location(spark, "test_bridge_quarantine")
    held = f"{target}_quarantine"
    # Made-up broken payloads: truncated JSON, a JSON array and a NULL payload.
    env = envelope(spark, [curated(1, ["a"]), ("bad1", "2025-03-01 00:00:00", '{"post_id": 2, "hashtags": ['),
                           ("bad2", "2025-03-01 00:00:00", "[1, 2]"), ("bad3", "2025-03-01 00:00:00", None)])
    incremental.load_bridge(env, bridges.HASHTAGS, "hashtag_id", target, "2025-03-02 00:00:00", quarantine=held)
    incremental.load_bridge(env, bridges.HASHTAGS, "hashtag_id", target, "2025-03-03 00:00:00", quarantine=held)
    assert sorted(r["_airbyte_raw_id"] for r in read_table(spark, held).collect()) == ["bad1", "bad2", "bad3"]
    assert read_table(spark, target).count() == 1


def test_viral_score_of_very_large_counts_is_exact(spark):
    big = 10**15
    staged = spark.createDataFrame(
        [(i, "u", big + i, 0, 0, dt.datetime(2025, 3, 1)) for i in range(100)],
        "post_id long, owner_username string, likes_count long, comments_count long, video_view_count long, created_at timestamp")
    none = lambda schema: spark.createDataFrame([], schema)
    fact = facts.engagement_fact(staged, none("post_id long, post_sk string"), none("account_username string, account_sk long"),
                                 none("date date, timestamp_sk string"), "2025-03-02 00:00:00")
    assert {r["viral_score"] for r in fact.collect()} == {100.0}
