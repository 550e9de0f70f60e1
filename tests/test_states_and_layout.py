"""States valid at a time, merged day summaries, clustered files, explained anomalies and payload
profiles against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from conftest import envelope, ts
from postwise.operators import analytics, profiling, reach
from postwise.operators.ranking import last_known
from postwise.sources.clustered import file_ranges, read_clustered, write_clustered
from postwise.sources.tables import append_rows, new_location, read_table


def test_last_known_state_of_groups_over_many_tasks(spark):
    rng = random.Random(3)
    # One group holds most rows, with long stretches without a state; another one has no state at all.
    rows = [(rng.choice([1, 1, 1, 1, 2, None]), i, f"s{i}" if rng.random() < 0.02 else None) for i in range(600)] + [(3, i, None) for i in range(5)]
    expected, held = set(), {}
    for group, at, state in rows:
        held[group] = state or held.get(group)
        expected.add((group, at, held[group]))
    df = spark.createDataFrame(rows, "g long, at long, state string").repartition(5)
    found = last_known(df, ["g"], [df["at"].asc()], "state", partitions=12).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def raw(post, caption, loaded, rid):
    return rid, loaded, {"id": post, "shortCode": "c", "ownerUsername": "u", "caption": caption}


def measured(post, likes, at, rid):
    return rid, "2025-04-01 00:00:00", {"post_id": post, "shortcode": "c", "owner_username": "other", "caption": "own", "likes_count": likes, "updated_at": at}


def test_reach_of_ranges_from_day_summaries(spark):
    rng, start = random.Random(5), dt.date(2025, 3, 1)
    days = [d for d in range(50) if d not in range(12, 21)]
    posts = [(i, rng.choice(["", f"u{rng.randrange(4000)}"]), day) for i, day in enumerate(rng.choices(days, k=20000))] + [(20000, "", 60), (20001, "v", None)]
    rows = [(post, name, None if day is None else ts(f"{start + dt.timedelta(day)} 12:00:00")) for post, name, day in posts]
    df = spark.createDataFrame(rows, "post_id long, owner_username string, created_at timestamp")
    table, border = new_location(spark, "test_reach"), "2025-04-10"
    append_rows(reach.summarise_days(df.filter(f"created_at < '{border}'")), table)
    before = read_table(spark, table).count()
    append_rows(reach.summarise_days(df.filter(f"to_date(created_at) = '{border}'")), table)
    assert read_table(spark, table).count() == before + 1
    append_rows(reach.summarise_days(df.filter(f"created_at >= '{border}'")), table)      # that day a second time
    found = {(r["date"] - start).days: tuple(r)[1:] for r in reach.rolling_reach(read_table(spark, table)).collect()}
    assert set(found) == {day for _, _, day in posts if day is not None}
    for end, estimates in found.items():
        exact = [len({p[column] for p in posts if p[2] is not None and end - width < p[2] <= end}) for column in (1, 0) for width in (7, 30)]
        assert all(abs(e / x - 1) < 0.05 for e, x in zip(estimates, exact)), (end, estimates, exact)


def test_clustered_files_are_skipped(spark):
    rng = random.Random(6)
    # One account has a third of all rows.
    rows = [(i, rng.choice([7, rng.randrange(40), rng.randrange(40)]), dt.date(2025, 3, 1 + rng.randrange(28))) for i in range(3000)]
    rows += [(3000, None, dt.date(2025, 3, 1)), (3001, 7, None), (3002, None, None)]
    df, table = spark.createDataFrame(rows, "post_id long, account long, day date"), new_location(spark, "test_clustered")
    write_clustered(df, table, ["account", "day"], "post_id", rows_per_file=200)
    files = file_ranges(spark, table).orderBy("number").collect()
    assert len(files) > 10 and all(a["greatest"]["post_id"] != b["least"]["post_id"] for a, b in zip(files, files[1:]))
    read = lambda **asked: read_clustered(spark, table, df.schema, **asked)
    assert sorted(map(str, map(tuple, read().collect()))) == sorted(map(str, rows))
    for account in (3, 7, 39, 99):
        one = read(key="account", value=account)
        assert {r["post_id"] for r in one.collect()} == {r[0] for r in rows if r[1] == account}
        assert len(one.inputFiles()) <= (10 if account == 7 else 2)
    week = (dt.date(2025, 3, 3), dt.date(2025, 3, 9))
    some = read(key="account", value=7, then="day", between=week)
    assert {r["post_id"] for r in some.collect()} == {r[0] for r in rows if r[1] == 7 and r[2] and week[0] <= r[2] <= week[1]}
    assert len(some.inputFiles()) <= 4


def test_contributions_explain_an_anomaly(spark):
    day = lambda d: dt.date(2025, 3, d)
    rows = [(f"u{d % 3}", ts(f"2025-03-{d:02} 10:00:00"), 10 + d % 2) for d in range(1, 13) if d != 5]
    rows += [("star", ts("2025-03-13 10:00:00"), 500), ("star", ts("2025-03-13 11:00:00"), None), ("star", ts("2025-03-02 11:00:00"), 4),
             ("silent", ts("2025-03-13 10:00:00"), None), ("lost", None, 9)]
    fact = spark.createDataFrame(rows, "owner_username string, created_at timestamp, total_engagement long")
    trends = fact.groupBy(fact["created_at"].cast("date").alias("date")).agg({"total_engagement": "sum"}).toDF("date", "total_engagement")
    found = {r["owner_username"]: r for r in analytics.explain_anomalies(fact, trends).collect()}
    assert {r["date"] for r in found.values()} == {day(13)} and set(found) == {"u0", "u1", "u2", "star"}
    assert (found["star"]["engagement"], found["star"]["usual_engagement"], found["star"]["direction"]) == (500, 4 / 11, "spike")
    usual = sum(n for name, at, n in rows if at and at.day < 13) / 11
    assert abs(sum(r["contribution"] for r in found.values()) - (500 - usual)) < 1e-9


def test_profile_of_payloads(spark):
    rows = [("1", "2025-03-01 00:00:00", {"a": "1", "A": 1, "b": None, "c": {"x": 1}, "d": [1], "e": True}),
            ("2", "2025-03-02 00:00:00", '{"a": 1.5, " a": "", "b": null}'), ("3", "2025-03-03 00:00:00", "{}"), ("4", "2025-03-04 00:00:00", None),
            ("5", "2025-03-05 00:00:00", '{"a": '), ("6", "2025-03-06 00:00:00", "[1]"), ("7", "2025-03-07 00:00:00", "null"), ("8", "2025-03-08 00:00:00", "")]
    found = {tuple(r)[1:4]: (r["first_loaded_at"].day, r["last_loaded_at"].day) for r in profiling.profile_payloads({"f": envelope(spark, rows)}).collect()}
    assert found == {
        ("a", "string", 1): (1, 1), ("a", "number", 1): (2, 2), ("A", "number", 1): (1, 1), (" a", "string", 1): (2, 2), ("b", "null", 2): (1, 2),
        ("c", "object", 1): (1, 1), ("d", "array", 1): (1, 1), ("e", "boolean", 1): (1, 1), (None, "missing", 1): (4, 4), (None, "malformed", 4): (5, 8)}
