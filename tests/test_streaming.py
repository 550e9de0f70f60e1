"""Streams over landing folders of small made-up envelope files."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from conftest import envelope
from postwise.operators import bridges, staging
from postwise.plans import queries
from postwise.sources.envelope import stream_envelope
from postwise.sources.tables import new_location, read_table
from postwise.streaming import jobs


def land(df, folder, name):
    """Land one envelope file in the folder, newer than the files before it: write
    it with Spark to a scratch folder, then move the single data file in."""
    scratch = tempfile.mkdtemp(prefix="write-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(scratch, "out"))
    part = glob.glob(os.path.join(scratch, "out", "part-*.parquet"))[0]
    stamp = time.time() + len(os.listdir(folder))
    dest = os.path.join(folder, f"{name}.parquet")
    os.replace(part, dest)
    os.utime(dest, (stamp, stamp))


def post(pid, tags, loaded, rid):
    return (rid, loaded, {"post_id": pid, "username": "u", "hashtags": tags, "mentions": ["m" + str(pid)]})


def test_stream_bridge_equals_batch_and_survives_restart(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    base = new_location(spark, "test_stream_bridge")
    target, ckpt = f"{base}/table", f"{base}/checkpoint"
    parts = [
        envelope(spark, [post(1, ["a", "b"], "2025-03-01 00:00:00", "x1")]),
        envelope(spark, [post(1, ["a"], "2025-03-02 00:00:00", "x2"), post(2, ["a"], "2025-03-02 00:00:00", "x3")]),
        envelope(spark, [post(2, ["c", " c"], "2025-03-03 00:00:00", "x4")]),
    ]
    land(parts[0], landing, "f0")
    land(parts[1], landing, "f1")

    def run():
        src = stream_envelope(spark, landing, "*.parquet", max_files_per_trigger=1)
        jobs.stream_bridge(src, bridges.HASHTAGS, "hashtag_id", target, ckpt)
        return {(r["post_id"], r["hashtag_id"]) for r in read_table(spark, target).collect()}

    first = run()
    land(parts[2], landing, "f2")
    second = run()
    third = run()
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    batch = {(r["post_id"], r["hashtag_id"]) for r in bridges.hashtag_pairs(everything).collect()}
    assert first < second
    assert second == third == batch
    assert read_table(spark, target).count() == len(batch)


def raw(pid, likes, loaded, rid):
    return (rid, loaded, {"id": pid, "shortCode": "c", "ownerUsername": "u", "likesCount": likes,
                          "commentsCount": 0, "timestamp": "2025-03-01T00:00:00Z"})


def test_stream_latest_posts_ignores_late_older_deliveries(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    base = new_location(spark, "test_stream_latest")
    target, ckpt = f"{base}/table", f"{base}/checkpoint"
    files = [
        envelope(spark, [raw(1, 5, "2025-03-05 00:00:00", "b"), raw(2, 1, "2025-03-01 00:00:00", "c")]),
        envelope(spark, [raw(1, 3, "2025-03-02 00:00:00", "a"), raw(2, 9, "2025-03-06 00:00:00", "d")]),
        envelope(spark, [("e", "2025-03-07 00:00:00", "{broken")]),
    ]
    for i, f in enumerate(files):
        land(f, landing, f"f{i}")
    src = stream_envelope(spark, landing, "*.parquet", max_files_per_trigger=1)
    jobs.stream_latest_posts(src, target, ckpt)
    rows = read_table(spark, target).collect()
    got = {r["post_id"]: r["likes_count"] for r in rows}
    assert len(rows) == 2
    assert [(r["_airbyte_raw_id"], r["reason"]) for r in read_table(spark, f"{target}_quarantine").collect()] == [("e", "unparseable")]
    everything = files[0].unionByName(files[1]).unionByName(files[2])
    want = {r["post_id"]: r["likes_count"] for r in staging.stage_raw_posts(everything, "2025-09-08 00:00:00").collect()}
    assert got == want == {1: 5, 2: 9}


def test_stream_metric_history_restart_adds_nothing(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    base = new_location(spark, "test_stream_metrics")
    target, ckpt = f"{base}/table", f"{base}/checkpoint"

    def snap(pid, updated, loaded, rid):
        return (rid, loaded, {"post_id": pid, "shortcode": "c", "owner_username": "u", "likes_count": 1,
                              "comments_count": 0, "updated_at": updated})
    land(envelope(spark, [snap(1, "2025-03-01T00:00:00Z", "2025-03-01 01:00:00", "a")]), landing, "d1")
    land(envelope(spark, [snap(1, "2025-03-02T00:00:00Z", "2025-03-02 01:00:00", "b"),
                          snap(2, "2025-02-28T00:00:00Z", "2025-03-02 02:00:00", "c")]), landing, "d2")

    def run():
        src = stream_envelope(spark, landing, "*.parquet", max_files_per_trigger=1)
        jobs.stream_metric_history(src, target, ckpt)
        return sorted((r["post_id"], str(r["measured_at"])) for r in jobs.metric_history(read_table(spark, target)).collect())

    once = run()
    assert once == [(1, "2025-03-01 00:00:00"), (1, "2025-03-02 00:00:00")]
    assert run() == once


def metric(pid, updated, loaded, rid):
    return (rid, loaded, {"post_id": pid, "shortcode": "c", "owner_username": "u", "likes_count": 1,
                          "comments_count": 0, "updated_at": updated})


def stored_metrics(spark, landing, target):
    """Run the stream to its end with a fresh progress checkpoint."""
    jobs.stream_metric_history(stream_envelope(spark, landing, "*.parquet", max_files_per_trigger=1), target,
                               new_location(spark, "checkpoint"))
    return sorted((r["post_id"], str(r["measured_at"])) for r in jobs.metric_history(read_table(spark, target)).collect())


def test_fresh_checkpoint_keeps_stored_history(spark):
    landing, later = (tempfile.mkdtemp(prefix="landing-", dir="/tmp") for _ in range(2))
    target = new_location(spark, "test_stream_metrics")
    land(envelope(spark, [metric(1, "2025-03-01T00:00:00Z", "2025-03-01 01:00:00", "a"),
                          metric(2, "2025-03-01T02:00:00Z", "2025-03-01 03:00:00", "b")]), landing, "d1")
    first = stored_metrics(spark, landing, target)
    assert len(first) == 2 and stored_metrics(spark, landing, target) == first
    # The old files are gone; only a new one has landed.
    land(envelope(spark, [metric(3, "2025-03-05T00:00:00Z", "2025-03-05 01:00:00", "c")]), later, "d2")
    assert stored_metrics(spark, later, target) == [*first, (3, "2025-03-05 00:00:00")]


def test_days_in_one_batch_give_the_same_history_as_days_apart(spark):
    days = [[metric(1, "2025-03-01T05:00:00Z", "2025-03-01 06:00:00", "a"), metric(2, "2025-03-01T01:00:00Z", "2025-03-01 07:00:00", "b")],
            [metric(1, "2025-03-01T04:00:00Z", "2025-03-02 01:00:00", "c"), metric(2, "2025-03-02T01:00:00Z", "2025-03-02 02:00:00", "d"),
             metric(2, "2025-03-02T03:00:00Z", "2025-03-02 04:00:00", "e")],
            [metric(1, "2025-03-02T02:00:00Z", "2025-03-03 01:00:00", "f"), metric(3, "2025-03-03T00:00:00Z", "2025-03-03 02:00:00", "g")]]
    apart, together = (tempfile.mkdtemp(prefix="landing-", dir="/tmp") for _ in range(2))
    for i, day in enumerate(days):
        land(envelope(spark, day), apart, f"d{i}")
    land(envelope(spark, sum(days, [])), together, "all")
    expected = [(1, "2025-03-01 05:00:00"), (2, "2025-03-01 01:00:00"), (2, "2025-03-02 03:00:00"), (3, "2025-03-03 00:00:00")]
    assert stored_metrics(spark, apart, new_location(spark, "apart")) == expected
    assert stored_metrics(spark, together, new_location(spark, "together")) == expected


def test_stopping_within_a_day_changes_no_history(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 2)
    # Post 2 is measured earlier than post 1, which came first that day; post 1 is delivered again.
    files = [[metric(1, "2025-03-01T05:00:00Z", "2025-03-01 06:00:00", "a")], [metric(2, "2025-03-01T01:00:00Z", "2025-03-01 07:00:00", "b")],
             [metric(1, "2025-03-01T02:00:00Z", "2025-03-01 08:00:00", "c")], [metric(3, "2025-03-01T03:00:00Z", "2025-03-02 01:00:00", "d")]]
    apart, together = (tempfile.mkdtemp(prefix="landing-", dir="/tmp") for _ in range(2))
    for i, rows in enumerate(files):
        land(envelope(spark, rows), apart, f"d{i}")
    land(envelope(spark, sum(files, [])), together, "all")
    expected = [(1, "2025-03-01 02:00:00"), (2, "2025-03-01 01:00:00"), (3, "2025-03-01 03:00:00")]
    assert stored_metrics(spark, together, new_location(spark, "together")) == expected
    assert stored_metrics(spark, apart, new_location(spark, "apart")) == expected


def test_daily_totals_follow_updates_and_ignore_late_older_ones(spark, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 2)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    target, days, ckpt = (new_location(spark, f"test_daily_{x}") for x in ("posts", "days", "checkpoint"))

    def snap(pid, likes, loaded, rid, posted="2025-03-01T00:00:00Z"):
        return (rid, loaded, {"post_id": pid, "shortcode": "c", "owner_username": "u", "likes_count": likes,
                              "comments_count": 1, "posted_at": posted})

    def run(*rows):
        land(envelope(spark, list(rows)), landing, rows[0][0])
        jobs.stream_daily_engagement(stream_envelope(spark, landing, "*.parquet"), target, days, ckpt)
        return {str(r["date"]): tuple(r)[1:] for r in jobs.daily_engagement(read_table(spark, days)).collect()}

    assert run(snap(1, 5, "2025-03-05 00:00:00", "a"), snap(2, 7, "2025-03-05 00:00:00", "b")) == {"2025-03-01": (2, 12, 2, 14)}
    assert run(snap(1, 9, "2025-03-06 00:00:00", "c"), snap(2, 1, "2025-03-04 00:00:00", "d")) == {"2025-03-01": (2, 16, 2, 18)}
    # Post 2 turns out to be from another day, with unknown likes.
    moved = run(snap(2, None, "2025-03-07 00:00:00", "e", "2025-03-02T00:00:00Z"))
    assert moved == {"2025-03-01": (1, 9, 1, 10), "2025-03-02": (1, None, 1, None)}
    assert run(snap(3, 1, "2025-03-08 00:00:00", "f", "2025-03-02T00:00:00Z"))["2025-03-02"] == (2, 1, 2, 2)


def test_viral_alerts_show_the_first_viral_snapshot(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    base = new_location(spark, "test_viral_alerts")
    accounts = [("u", 5, 5), ("u", 20, 0), ("u", None, 90), ("zero", 0, 0), ("unknown", None, 1)]
    averages = jobs.account_averages(spark.createDataFrame(accounts, "owner_username string, likes_count long, comments_count long"))

    def seen(pid, owner, likes, loaded, rid):
        return (rid, loaded, {"post_id": pid, "shortcode": "c", "owner_username": owner, "likes_count": likes, "comments_count": 0})

    days = [[seen(1, "u", 30, "2025-06-05 00:00:00", "b"), seen(2, "u", 22, "2025-06-05 00:00:00", "c"), seen(3, "zero", 99, "2025-06-05 00:00:00", "d")],
            [seen(1, "u", 24, "2025-06-03 00:00:00", "a"), seen(1, "u", 22, "2025-06-02 00:00:00", "e"), seen(4, "unknown", 99, "2025-06-05 00:00:00", "f")],
            [seen(2, "u", 23, "2025-06-09 00:00:00", "g"), seen(1, "u", 90, "2025-06-09 00:00:00", "h"), seen(5, "new", 99, "2025-06-05 00:00:00", "i")]]
    for number, rows in enumerate(days):
        land(envelope(spark, rows), landing, f"f{number}")
        for _ in range(2 if number == 1 else 1):  # a second run finds nothing new
            jobs.stream_viral_alerts(stream_envelope(spark, landing, "*.parquet"), averages, f"{base}/table", f"{base}/checkpoint")
        alerts = [(r["post_id"], r["total_engagement"], r["account_avg"], r["viral_score"]) for r in read_table(spark, f"{base}/table").collect()]
        assert sorted(alerts) == [[(1, 30, 15.0, 200.0)], [(1, 24, 15.0, 160.0)], [(1, 24, 15.0, 160.0), (2, 23, 15.0, 153.33)]][number]


def feed_folder(spark, feed, rows):
    """A data folder in which the feed is a folder of several files, as Spark writes it."""
    data_dir = tempfile.mkdtemp(prefix="feeds-", dir="/tmp")
    envelope(spark, rows).repartition(len(rows)).write.parquet(f"{data_dir}/{feed}.parquet")
    return data_dir


def snapshot(pid, likes, loaded, rid):
    return (rid, loaded, {"post_id": pid, "shortcode": "c", "owner_username": "u", "likes_count": likes, "comments_count": 1,
                          "posted_at": "2025-03-01T00:00:00Z", "updated_at": loaded.replace(" ", "T") + "Z"})


def test_daily_engagement_streams_a_feed_of_several_files(spark):
    data_dir = feed_folder(spark, "feed_clean", [
        snapshot(1, 5, "2025-03-05 00:00:00", "a"), snapshot(1, 9, "2025-03-06 00:00:00", "b"), snapshot(2, 7, "2025-03-05 00:00:00", "c")])
    assert [(str(r[0]), *r[1:]) for r in queries.stream_daily_engagement(spark, data_dir).collect()] == [("2025-03-01", 2, 16, 2, 18)]


def test_latest_posts_stream_a_feed_of_several_files(spark):
    data_dir = feed_folder(spark, "feed_raw", [
        raw(1, 5, "2025-03-05 00:00:00", "b"), raw(1, 3, "2025-03-02 00:00:00", "a"), raw(2, 9, "2025-03-06 00:00:00", "c")])
    assert sorted((r["post_id"], r["likes_count"]) for r in queries.stream_latest_posts(spark, data_dir).collect()) == [(1, 5), (2, 9)]


def test_mention_bridge_streams_a_feed_of_several_files(spark):
    rows = [post(1, [], "2025-03-01 00:00:00", "a"), post(1, [], "2025-03-02 00:00:00", "b"), post(2, [], "2025-03-02 00:00:00", "c")]
    stored = queries.stream_mention_bridge(spark, feed_folder(spark, "feed_curated", rows)).collect()
    wanted = bridges.mention_pairs(envelope(spark, rows)).collect()
    assert sorted((r["post_id"], r["mentioned_account_id"]) for r in stored) == sorted((r["post_id"], r["mentioned_account_id"]) for r in wanted)
    assert len(stored) == 2


def test_hashtag_bridge_streams_a_feed_of_several_files(spark):
    rows = [post(1, ["a", "b"], "2025-03-01 00:00:00", "a"), post(1, ["a"], "2025-03-02 00:00:00", "b"), post(2, ["a"], "2025-03-02 00:00:00", "c")]
    stored = queries.stream_hashtag_bridge(spark, feed_folder(spark, "feed_curated", rows)).collect()
    wanted = bridges.hashtag_pairs(envelope(spark, rows)).collect()
    assert sorted((r["post_id"], r["hashtag_id"]) for r in stored) == sorted((r["post_id"], r["hashtag_id"]) for r in wanted)
    assert len(stored) == 3


def test_metric_history_streams_a_feed_of_several_files(spark):
    data_dir = feed_folder(spark, "feed_clean", [
        metric(1, "2025-03-01T05:00:00Z", "2025-03-01 06:00:00", "a"), metric(1, "2025-03-01T04:00:00Z", "2025-03-02 01:00:00", "b"),
        metric(2, "2025-03-02T01:00:00Z", "2025-03-02 02:00:00", "c")])
    history = queries.stream_metric_history(spark, data_dir).collect()
    assert sorted((r["post_id"], str(r["measured_at"])) for r in history) == [(1, "2025-03-01 05:00:00"), (2, "2025-03-02 01:00:00")]


def test_viral_alerts_stream_a_feed_of_several_files(spark):
    data_dir = feed_folder(spark, "feed_clean", [
        snapshot(1, 9, "2025-05-05 00:00:00", "a"), snapshot(2, 39, "2025-06-09 00:00:00", "b"), snapshot(2, 29, "2025-06-05 00:00:00", "c"),
        snapshot(3, 13, "2025-06-05 00:00:00", "d")])
    alerts = queries.stream_viral_alerts(spark, data_dir).collect()
    assert [(r["post_id"], str(r["alerted_at"]), *r[3:]) for r in alerts] == [(2, "2025-06-05 00:00:00", 30, 10.0, 300.0)]
