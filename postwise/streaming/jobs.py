"""Continuous versions of the incremental loads, on Structured Streaming.

* Bridges run their batch step on each micro-batch with ``foreachBatch``. Each batch appends one segment named after the stream and
  its batch number. A batch replayed after its segment was committed adds
  nothing, and a stream started anew on the same table has names of its own,
  so stored rows are never replaced. The stored table is the only state
  besides the stream's progress checkpoint.
* The metric history gets each batch's newest delivery of every post and day; readers
  settle which of them count.
* Newest-per-post tables get each batch's newest delivery of every post in it;
  readers take the newest row per post, so late, older deliveries never replace
  a newer one whatever the arrival order. Outdated rows are cleared away when
  the table has gathered many segments.

Every job uses ``trigger(availableNow=True)`` by default: it works off what
has landed, then stops; run it again (or use a processing-time trigger) to
keep the tables current. Restarting from the same checkpoint resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwise.operators.bridges import new_pairs, pairs
from postwise.operators.facts import METRIC_COLUMNS, metric_rows, total_engagement, viral_score
from postwise.operators.kpis import POST_TIERS
from postwise.operators.staging import (
    CLEAN_FIELDS, ENVELOPE_COLUMNS, RAW_FIELDS, STAGED_RAW_COLUMNS, accepted_clean_snapshots, clean_snapshots,
    newest_first, newest_per_key, parse_fields, quarantined, raw_deliveries)
from postwise.sources.tables import append_rows, read_table, replace_table, segment_count

# Segments that a newest-per-post table may gather before outdated rows are cleared away.
COMPACT_AFTER = 32
# What daily totals need of a snapshot.
SNAPSHOT_COLUMNS = [*ENVELOPE_COLUMNS, "post_id", "created_at", "likes_count", "comments_count"]


def _segment(batch: DataFrame, batch_id: int) -> str:
    """A name for what a batch appends. The query's id is kept in its checkpoint, so a
    restart finds the same names and a fresh checkpoint gets new ones."""
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}-{batch_id:012d}"


def _start(stream: DataFrame, step, checkpoint: str, trigger: dict | None):
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_metric_history(stream: DataFrame, target: str, checkpoint: str,
                          trigger: dict | None = None, wait: bool = True):
    """Maintain the metric history from a stream of clean envelopes.

    Each batch appends the newest delivery of every post and UTC day of loading in it.
    Which of them make up the history, :func:`metric_history` settles when the table is
    read: a day's later deliveries, and days that arrive late, can change that. So it does
    not matter how deliveries are spread over batches, or where the stream is stopped.
    Outdated deliveries are cleared away when the table has gathered many segments.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        snapshots = accepted_clean_snapshots(batch).withColumn("load_day", F.to_date("_airbyte_loaded_at"))
        newest = metric_rows(newest_per_day(snapshots), F.current_timestamp(), [*ENVELOPE_COLUMNS, "load_day"])
        append_rows(newest, target, segment=_segment(batch, batch_id))
        _compact(batch.sparkSession, target, newest_per_day, COMPACT_AFTER)

    q = _start(stream, step, checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


def newest_per_day(deliveries: DataFrame) -> DataFrame:
    return newest_per_key(deliveries, ["load_day", "post_id"], newest_first())


def metric_history(deliveries: DataFrame) -> DataFrame:
    """The history that the rows stored by :func:`stream_metric_history` add up to, as if
    the days of loading had been taken one at a time: of each day's deliveries a post's
    newest one counts, if it was measured after everything from earlier days. The greatest
    time before a day is a running maximum over one row per day."""
    newest = newest_per_day(deliveries)
    earlier = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    days = newest.groupBy("load_day").agg(F.max("measured_at").alias("top")).select(
        "load_day", F.max("top").over(earlier).alias("mark"))
    return newest.join(days, "load_day").filter("mark IS NULL OR measured_at > mark").select(*METRIC_COLUMNS)


def stream_bridge(stream: DataFrame, field: str, key_name: str, target: str, checkpoint: str,
                  trigger: dict | None = None, wait: bool = True):
    """Maintain a bridge of distinct (post_id, key) pairs from a stream of
    curated envelopes; each batch appends only pairs not yet stored."""
    keys = ["post_id", key_name]

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = new_pairs(pairs(batch, field, key_name), read_table(spark, target), keys)
        append_rows(fresh.withColumn("loaded_at", F.current_timestamp()), target, segment=_segment(batch, batch_id))

    q = _start(stream, step, checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


def _step(target: str, fields, deliveries, keep):
    """A step that parses a batch once, sets aside what cannot be used in
    ``<target>_quarantine`` and hands each post's newest accepted delivery to ``keep``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        segment = _segment(batch, batch_id)
        parsed = parse_fields(batch, fields).persist()
        append_rows(quarantined(parsed), f"{target}_quarantine", segment=segment)
        keep(newest_per_key(deliveries(parsed), "post_id"), segment)
        parsed.unpersist()
    return step


def _compact(spark, table: str, merge, most: int) -> None:
    """Replace a table of more than ``most`` segments by its merged rows."""
    if segment_count(spark, table) > most:
        replace_table(merge(read_table(spark, table)), table)


def stream_latest_posts(stream: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None, wait: bool = True):
    """Keep each raw post's newest valid delivery from a stream of raw envelopes.

    While the stream runs, :func:`latest_rows` of the table are the current posts. When a
    run that is waited for ends, the table itself has one row per post.
    """
    def keep(newest: DataFrame, segment: str) -> None:
        rows = newest.withColumn("loaded_at", F.current_timestamp()).select(*STAGED_RAW_COLUMNS)
        append_rows(rows, target, segment=segment)
        _compact(newest.sparkSession, target, latest_rows, COMPACT_AFTER)

    q = _start(stream, _step(target, RAW_FIELDS, raw_deliveries, keep), checkpoint, trigger)
    if wait:
        q.awaitTermination()
        _compact(stream.sparkSession, target, latest_rows, 1)
    return q


def stream_daily_engagement(stream: DataFrame, target: str, days: str, checkpoint: str,
                            trigger: dict | None = None, wait: bool = True):
    """Keep daily engagement totals current from a stream of clean envelopes.

    ``target`` holds each post's newest accepted snapshot. ``days`` holds changes of the
    daily totals: for every post in a batch, what its newest snapshot adds less what the
    one stored before had added. :func:`daily_engagement` sums them up. The changes are
    committed before the snapshots, so a replayed batch finds the same snapshots as before.
    """
    def keep(newest: DataFrame, segment: str) -> None:
        spark, newest = newest.sparkSession, newest.select(*SNAPSHOT_COLUMNS)
        known = read_table(spark, target)
        before = newest.limit(0) if known is None else latest_rows(known.join(newest, "post_id", "left_semi")).select(*SNAPSHOT_COLUMNS)
        changes = _day_changes(latest_rows(newest.unionByName(before)), 1).unionByName(_day_changes(before, -1))
        append_rows(_sum_days(changes), days, segment=segment)
        append_rows(newest, target, segment=segment)
        _compact(spark, target, latest_rows, COMPACT_AFTER)
        _compact(spark, days, _sum_days, COMPACT_AFTER)

    q = _start(stream, _step(target, CLEAN_FIELDS, clean_snapshots, keep), checkpoint, trigger)
    if wait:
        q.awaitTermination()
    return q


def account_averages(staged: DataFrame) -> DataFrame:
    """Engagement summed and counted per account, for scoring posts as they arrive."""
    e = total_engagement(F.col("likes_count"), F.col("comments_count"))
    return staged.groupBy("owner_username").agg(F.sum(e.cast("decimal(38,0)")).alias("owner_sum"), F.count(e).alias("owner_n"))


def stream_viral_alerts(stream: DataFrame, averages: DataFrame, target: str, checkpoint: str, viral: float = dict(POST_TIERS)["Viral"],
                        trigger: dict | None = None, wait: bool = True):
    """Store an alert for each post at its first snapshot that scores ``viral`` or more: 100
    times its engagement over its account's mean in ``averages``.

    Each batch appends the first such snapshot of every post in it. As snapshots can arrive in
    any order, :func:`first_alerts` of the table are the alerts while the stream runs. When a
    run that is waited for ends, the table itself has one row per post.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        scored = accepted_clean_snapshots(batch).withColumn(
            "total_engagement", total_engagement(F.col("likes_count"), F.col("comments_count"))).join(averages, "owner_username") \
            .filter("owner_sum <> 0").select(
                *ENVELOPE_COLUMNS, "post_id", "owner_username", F.col("_airbyte_loaded_at").alias("alerted_at"), "total_engagement",
                (F.col("owner_sum").cast("double") / F.col("owner_n")).alias("account_avg"), viral_score("owner_sum", "owner_n").alias("viral_score"))
        append_rows(first_alerts(scored.filter(F.col("viral_score") >= viral)), target, segment=_segment(batch, batch_id))
        _compact(batch.sparkSession, target, first_alerts, COMPACT_AFTER)

    q = _start(stream, step, checkpoint, trigger)
    if wait:
        q.awaitTermination()
        _compact(stream.sparkSession, target, first_alerts, 1)
    return q


def first_alerts(alerts: DataFrame) -> DataFrame:
    """Each post's earliest delivery that was viral."""
    return newest_per_key(alerts, "post_id", [F.col(c).asc() for c in ("_airbyte_loaded_at", "_airbyte_extracted_at", "_airbyte_raw_id")])


def latest_rows(table: DataFrame) -> DataFrame:
    """The newest row per post from an appended table."""
    return newest_per_key(table, "post_id")


def _day_changes(posts: DataFrame, sign: int) -> DataFrame:
    """What each post adds to its day (``sign`` 1) or takes from it (-1): itself, its counts,
    and how many of these are known."""
    counts = {"likes": F.col("likes_count"), "comments": F.col("comments_count"),
              "engagement": F.col("likes_count") + F.col("comments_count")}
    return posts.select(
        F.to_date("created_at").alias("date"), F.lit(sign).cast("long").alias("posts"),
        *[(F.coalesce(n, F.lit(0)) * sign).cast("long").alias(f"total_{name}") for name, n in counts.items()],
        *[F.when(n.isNotNull(), sign).otherwise(0).cast("long").alias(f"known_{name}") for name, n in counts.items()])


def _sum_days(changes: DataFrame) -> DataFrame:
    return changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in changes.columns if c != "date"])


def daily_engagement(days: DataFrame) -> DataFrame:
    """Daily totals over each post's newest state: posts, likes, comments and engagement
    (likes plus comments, NULL if either is NULL). A total without a known count is NULL."""
    return _sum_days(days).filter("posts > 0").select("date", "posts", *[
        F.when(F.col(f"known_{name}") > 0, F.col(f"total_{name}")).alias(f"total_{name}")
        for name in ("likes", "comments", "engagement")])
