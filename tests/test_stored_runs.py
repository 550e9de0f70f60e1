"""Stored tables that later runs continue: by day, by quarter and as a whole build. All deliveries are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import envelope
from postwise.operators import staging
from postwise.plans import incremental
from postwise.plans.build import STORED, full_build
from postwise.plans.models import AS_OF
from postwise.sources.partitions import partition_index, read_partitions
from postwise.sources.tables import new_location, read_table, replace_table

FIRST, SECOND = "2025-06-01 00:00:00", "2025-09-08 00:00:00"


def snapshot(post, likes, posted, loaded, measured=None):
    payload = {"post_id": post, "shortcode": "c", "owner_username": "u", "likes_count": likes, "comments_count": 1,
               "posted_at": posted and f"{posted}T10:00:00Z", "updated_at": measured}
    return (f"{post}-{loaded}", loaded, payload)


def files(table):
    found = {}
    for folder, _, names in os.walk(table.removeprefix("file:")):
        found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_only_changed_days_are_rewritten(spark):
    before = [snapshot(1, 5, "2025-03-01", "2025-03-02 00:00:00"), snapshot(2, 7, "2025-03-02", "2025-03-03 00:00:00"),
              snapshot(3, 1, "2025-03-03", "2025-03-04 00:00:00"), snapshot(4, 1, None, "2025-03-04 00:00:00"),
              snapshot(5, 2, "2025-03-05", "2025-03-05 11:00:00"), snapshot(6, 2, "2025-03-05", "2025-03-05 11:00:00")]
    # Post 1 has the same counts again, 2 has more, 3 moves to another day, 4 is new among those without one.
    after = [*before, snapshot(1, 5, "2025-03-01", "2025-06-02 00:00:00"), snapshot(2, 8, "2025-03-02", "2025-06-03 00:00:00"),
             snapshot(3, 1, "2025-03-05", "2025-06-04 00:00:00"), snapshot(7, None, None, "2025-06-04 00:00:00")]
    table = new_location(spark, "test_days")
    stage = lambda rows, clock: staging.stage_clean_posts(envelope(spark, rows), clock)
    incremental.refresh_engagement_days(stage(before, FIRST), table, FIRST)
    stored = files(f"{table}/rows")
    changed = incremental.refresh_engagement_days(stage(after, SECOND), table, SECOND)
    day = lambda d: d and dt.date(2025, 3, d)
    assert {tuple(r) for r in changed.collect()} == {(day(2), 1), (day(5), 1), (None, 1)}
    written = {(r["created_date"], r["loaded_at"].month) for r in partition_index(spark, table).collect()}
    assert written == {(day(1), 6), (day(2), 9), (day(5), 9), (None, 9)}
    rows = read_partitions(spark, table, incremental.DAY_SCHEMA, "created_date").collect()
    assert {(r["post_id"], r["created_date"], r["total_engagement"]) for r in rows} == {
        (1, day(1), 6), (2, day(2), 9), (3, day(5), 2), (4, None, 2), (5, day(5), 3), (6, day(5), 3), (7, None, None)}
    assert len(rows) == 7
    now = files(f"{table}/rows")
    assert stored.items() <= now.items() and not any("2025-03-01" in f for f in now.keys() - stored.keys())
    incremental.refresh_engagement_days(stage(after, SECOND), table, "2025-09-09 00:00:00")
    assert files(f"{table}/rows") == now


@pytest.mark.parametrize("stopped", [None, "copied"])
def test_archiving_moves_each_row_once(spark, stopped):
    measured = ["2025-03-31T23:59:59Z", "2025-04-01T00:00:00Z", "2025-06-30T23:59:59Z", "2025-07-01T00:00:00Z", "2025-09-01T00:00:00Z"]
    rows = [snapshot(i, i, "2025-03-01", "2025-09-02 00:00:00", m) for i, m in enumerate(measured)]
    live, archive = new_location(spark, "test_live"), new_location(spark, "test_archive")
    incremental.load_metric_history(envelope(spark, rows), live, SECOND)
    whole = read_table(spark, live)
    if stopped:
        old = whole.filter("post_id = 0").selectExpr("*", "date'2025-01-01' AS quarter_start")
        incremental.copy_to_archive(old, archive, SECOND)
    for _ in range(2):
        incremental.archive_metrics(spark, live, archive, SECOND)
        held = read_partitions(spark, archive, incremental.ARCHIVE_SCHEMA, "quarter_start").collect()
        assert sorted((r["post_id"], r["quarter_start"].month) for r in held) == [(0, 1), (1, 4), (2, 4)]
        assert sorted(r["post_id"] for r in read_table(spark, live).collect()) == [3, 4]
    moved = {r["metric_id"]: r["likes_count"] for r in held} | {r["metric_id"]: r["likes_count"] for r in read_table(spark, live).collect()}
    assert moved == {r["metric_id"]: r["likes_count"] for r in whole.collect()}


def test_archive_of_an_empty_history(spark):
    live, archive = new_location(spark, "test_live"), new_location(spark, "test_archive")
    incremental.load_metric_history(envelope(spark, []), live, SECOND)
    incremental.archive_metrics(spark, live, archive, SECOND)
    assert read_table(spark, live).count() == 0 and partition_index(spark, archive) is None


def test_backfill_adds_what_loads_left_out_and_only_once(spark):
    rows = [snapshot(1, 1, "2025-03-01", "2025-03-02 00:00:00", "2025-03-01T12:00:00Z"),
            snapshot(1, 2, "2025-03-01", "2025-03-03 00:00:00", "2025-03-02T12:00:00Z"),   # hides the one before
            snapshot(1, 3, "2025-03-01", "2025-03-02 09:00:00", "2025-03-01T12:00:00Z"),   # the first one again, newer
            snapshot(2, 4, "2025-03-01", "2025-03-09 00:00:00", "2025-03-01T11:00:00Z")]
    target = new_location(spark, "test_backfill")
    incremental.load_metric_history(envelope(spark, rows[:3]), target, FIRST)
    incremental.load_metric_history(envelope(spark, rows), target, SECOND)
    assert [r["likes_count"] for r in read_table(spark, target).collect()] == [2]
    for _ in range(2):
        incremental.backfill_metrics(envelope(spark, rows), target, SECOND)
        assert sorted((r["likes_count"], r["loaded_at"].month) for r in read_table(spark, target).collect()) == [(2, 6), (3, 9), (4, 9)]


def test_third_build_on_a_store_changes_no_count(spark, data_root):
    root, data_dir = new_location(spark, "test_daily_build"), f"{data_root}/sf0.001"
    counts = lambda: {name: read_table(spark, f"{root}/{name}").count() for name in STORED}
    full_build(spark, data_dir, root)
    # As if an earlier run had seen only part of the pairs.
    kept = read_table(spark, f"{root}/hashtag_bridge").filter("post_id % 2 = 0")
    whole, bridge = counts(), f"{root}/hashtag_bridge"
    replace_table(kept.withColumn("loaded_at", staging.ts_lit(FIRST)), bridge)
    for _ in range(2):
        result = full_build(spark, data_dir, root, add=True)
        assert counts() == whole and {r["table_name"]: r["row_count"] for r in result.row_counts.collect()}.items() >= whole.items()
    times = {r["loaded_at"]: r["count"] for r in read_table(spark, bridge).groupBy("loaded_at").count().collect()}
    assert set(times) == {dt.datetime(2025, 6, 1), AS_OF} and sum(times.values()) == whole["hashtag_bridge"]
