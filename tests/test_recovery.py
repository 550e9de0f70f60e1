"""Repairs of badly written deliveries, and loads taken back out of a build. All deliveries are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import envelope
from postwise.operators import staging
from postwise.plans.build import STORED, changed_rows, full_build, withdraw_load
from postwise.plans.models import AS_OF, Models
from postwise.sources.envelope import FEEDS, set_reading_rules
from postwise.sources.tables import new_location, read_table


def delivery(likes=1, **others):
    return {"id": 1, "shortCode": "c", "ownerUsername": "u", "likesCount": likes, **others}


@pytest.mark.parametrize("written, likes", [
    ("1,204", 1204), ("12.0", 12), ("-1,234,567.00", -1234567), ("", None), ("n/a", None), (12.0, 12), ("9223372036854775807.0", 2**63 - 1),
    ("1,20", "bad"), ("1234,567", "bad"), ("12.5", "bad"), ("12.", "bad"), (12.5, "bad"), ("9,223,372,036,854,775,808", "bad"),
    ("N/A", "bad"), (" ", "bad"), (True, "bad")])
def test_integers_are_repaired_where_their_meaning_is_plain(spark, written, likes):
    set_reading_rules(spark)
    row = staging.parse_fields(envelope(spark, [("a", "2025-03-01 00:00:00", delivery(written))]), staging.RAW_FIELDS, repair=True).first()
    assert (row["_reject"] or row["likes_count"]) == ("bad_value" if likes == "bad" else likes)
    assert row["_was_bad"]


def test_unquoted_exponents_and_offsets(spark):
    set_reading_rules(spark)
    text = '{"id": 1, "shortCode": "c", "ownerUsername": "u", "likesCount": %s, "timestamp": "%s"}'
    cases = [("1e2", "2025-03-01T01:30:00+02:00"), ("1.5e0", "2025-03-01T01:30:00Z"), ("1e30", "2025-03-01T01:30:00Z"),
             ("3", "2025-03-01T23:30:00.250-05:30"), ("3", "2025-03-01T23:30:00+0200"), ("3", "2025-03-01T23:30:00+25:00")]
    rows = staging.parse_fields(envelope(spark, [(str(i), "2025-03-01 00:00:00", text % case) for i, case in enumerate(cases)]),
                                staging.RAW_FIELDS, repair=True).collect()
    assert [(r["_reject"], r["likes_count"], r["created_at"]) for r in sorted(rows, key=lambda r: r["_airbyte_raw_id"]) if not r["_reject"]] == [
        (None, 100, dt.datetime(2025, 2, 28, 23, 30)), (None, 3, dt.datetime(2025, 3, 2, 5, 0, 0, 250000))]


def test_outcomes_of_repaired_deliveries(spark):
    set_reading_rules(spark)
    day = lambda d: f"2025-03-{d:02} 00:00:00"
    rows = [("a", day(1), delivery(5)), ("b", day(2), delivery("1,000")),                              # b takes over from a
            ("c", day(3), delivery("12.0", id=2)), ("d", day(4), delivery("n/a", id=2)), ("e", day(5), delivery("many", id=2)),
            ("f", day(1), delivery("7.0", id=3)), ("g", day(2), delivery(8, id=3)),
            ("h", day(1), delivery("7.0", id=4, shortCode=None)), ("i", day(1), delivery(5, id=5)), ("j", day(1), "{"), ("k", day(1), None),
            ("l", day(1), delivery("1.0", id="x"))]
    parsed = staging.parse_fields(envelope(spark, rows), staging.RAW_FIELDS, repair=True)
    staged = staging.newest_raw_posts(parsed, AS_OF)
    assert {r["post_id"]: (r["_airbyte_raw_id"], r["likes_count"]) for r in staged.collect()} == {
        1: ("b", 1000), 2: ("d", None), 3: ("g", 8), 5: ("i", 5)}
    found = {r[0]: tuple(r)[1:] for r in staging.recovery_outcomes(parsed, staged).drop("created_at").collect()}
    none = (None,) * 4
    assert found == {
        "b": ("restored", 1, 1000, None, 0), "c": ("superseded", 2, 12, None, 0), "d": ("restored", 2, None, None, 0),
        "e": ("unrepairable", *none), "f": ("superseded", 3, 7, None, 0), "h": ("missing_required", 4, 7, None, 0), "l": ("unrepairable", *none)}
    assert {r["_airbyte_raw_id"] for r in staging.quarantined(parsed).collect()} == {"e", "h", "j", "k", "l"}


def test_repairs_leave_good_deliveries_as_they_are(spark, data_root):
    m = Models(spark, f"{data_root}/sf0.001")
    for feed, fields in [(m.raw, staging.RAW_FIELDS), (m.clean, staging.CLEAN_FIELDS)]:
        strict, mended = staging.parse_fields(feed, fields), staging.parse_fields(feed, fields, repair=True)
        assert mended.filter("NOT _was_bad").drop("_was_bad").exceptAll(strict.filter("_reject IS DISTINCT FROM 'bad_value'")).isEmpty()
        assert mended.filter("_was_bad").count() == strict.filter("_reject = 'bad_value'").count() > 0


def test_changed_rows_count_both_sides(spark):
    before = spark.createDataFrame([(1, None, 1), (2, "a", 1), (3, "b", 1), (3, "b", 1)], "k int, v string, loaded_at int")
    after = spark.createDataFrame([(1, None, 2), (2, "c", 2), (4, None, 2)], before.schema)
    assert tuple(changed_rows(before, after, ["loaded_at"]).first()) == (4, 3, 3, 2)
    assert tuple(changed_rows(before.limit(0), after.limit(0), []).first()) == (0, 0, 0, 0)


def test_withdrawn_deliveries_leave_no_trace(spark, data_root):
    data_dir, root, week = f"{data_root}/sf0.001", new_location(spark, "test_withdrawn"), (dt.datetime(2025, 8, 11), dt.datetime(2025, 8, 18))
    full_build(spark, data_dir, root)
    changes = {r["table_name"]: r for r in withdraw_load(spark, data_dir, root, *week).collect()}
    m = Models(spark, data_dir)
    landed = {name: m.feed(name).filter(f"NOT _airbyte_loaded_at >= '{week[0]}' OR NOT _airbyte_loaded_at < '{week[1]}'") for name in FEEDS}
    wanted = Models(spark, feeds=landed)
    for name, rows in {"dim_accounts": wanted.dim_accounts, "engagement_fact": wanted.fact, "hashtag_bridge": wanted.hashtag_bridge}.items():
        now = read_table(spark, f"{root}/{name}")
        assert now.exceptAll(rows).isEmpty() and rows.exceptAll(now).isEmpty()
    assert list(changes) == STORED
    for r in changes.values():
        assert r["rows_after"] == r["rows_before"] - r["rows_removed"] + r["rows_added"]
    # Posts delivered before that week are back with their older counts.
    fact = changes["engagement_fact"]
    assert fact["rows_removed"] > fact["rows_added"] > 0
