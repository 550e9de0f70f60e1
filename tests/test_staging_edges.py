"""Parsing and staging edge cases. All payloads are made up for the tests."""

from __future__ import annotations

from conftest import envelope
from postwise.operators import staging
from postwise.sources.envelope import set_reading_rules

AS_OF = "2025-09-08 00:00:00"


def base(**extra):
    p = {"id": 1, "shortCode": "c1", "ownerUsername": "u", "timestamp": "2025-03-01T10:00:00Z",
         "likesCount": 1, "commentsCount": 2}
    p.update(extra)
    return {k: v for k, v in p.items() if v != "__absent__"}


def test_scalar_extraction_and_strict_conversion(spark):
    rows = [
        ("a", "2025-03-02 00:00:00", base(id="3456789012345678901", caption={"x": 1})),
        ("b", "2025-03-02 00:00:00", base(id=3456789012345678902, caption="[hi]", locationName=12)),
        ("c", "2025-03-02 00:00:00", "{bad"),
        ("d", "2025-03-02 00:00:00", None),
        ("e", "2025-03-02 00:00:00", base(id=5, likesCount="12.0")),
        ("f", "2025-03-02 00:00:00", base(id=6, timestamp="2025-03-01T10:00:00+02:00")),
        ("g", "2025-03-02 00:00:00", base(id=7, likesCount="__absent__", commentsCount=3)),
        ("h", "2025-03-02 00:00:00", base(id=8, shortCode=None)),
        ("i", "2025-03-02 00:00:00", base(id=9, likesCount=12.0)),
        ("j", "2025-03-02 00:00:00", base(id=10, timestamp="2025-03-01T10:00:00.123Z", likesCount="7")),
        ("k", "2025-03-02 00:00:00", base(id="12345678901234567890")),
        ("l", "2025-03-02 00:00:00", "[1, 2]"),
    ]
    env = envelope(spark, rows)
    staged = {r["post_id"]: r for r in staging.stage_raw_posts(env, AS_OF).collect()}
    assert set(staged) == {3456789012345678901, 3456789012345678902, 7, 10}
    assert staged[3456789012345678901]["caption"] is None
    assert staged[3456789012345678902]["caption"] == "[hi]"
    assert staged[3456789012345678902]["location_name"] == "12"
    assert staged[7]["likes_count"] is None and staged[7]["comments_count"] == 3
    assert staged[10]["likes_count"] == 7
    assert staged[10]["created_at"].microsecond == 123000
    reasons = {r["_airbyte_raw_id"]: r["reason"] for r in staging.rejected_envelopes(env, env.limit(0)).collect()}
    assert reasons == {"c": "unparseable", "d": "unparseable", "l": "unparseable", "e": "bad_value",
                       "f": "bad_value", "i": "bad_value", "k": "bad_value", "h": "missing_required"}


def test_newest_delivery_wins_and_ties_break_on_record_id(spark):
    rows = [
        ("r1", "2025-03-02 00:00:00", base(likesCount=1)),
        ("r3", "2025-03-03 00:00:00", base(likesCount=3)),
        ("r2", "2025-03-03 00:00:00", base(likesCount=2)),
        ("r4", "2025-03-04 00:00:00", base(likesCount=4, ownerUsername=None)),
    ]
    staged = staging.stage_raw_posts(envelope(spark, rows), AS_OF).collect()
    assert [(r["_airbyte_raw_id"], r["likes_count"]) for r in staged] == [("r3", 3)]


def test_clean_snapshot_time_falls_back_to_load_time(spark):
    payload = {"post_id": 1, "shortcode": "c", "owner_username": "u", "likes_count": 1, "comments_count": 0}
    rows = [("s1", "2025-03-02 05:00:00", payload),
            ("s2", "2025-03-01 00:00:00", dict(payload, updated_at="2025-03-01T00:00:00Z", shares_count=4))]
    staged = staging.stage_clean_posts(envelope(spark, rows), AS_OF).collect()
    assert len(staged) == 1
    assert staged[0]["_airbyte_raw_id"] == "s1"
    assert str(staged[0]["updated_at"]) == "2025-03-02 05:00:00"
    assert staged[0]["shares_count"] is None


def test_unified_posts_prefer_newest_then_curated(spark):
    raw = envelope(spark, [("r", "2025-03-02 00:00:00", base(id=1, ownerUsername="a"))])
    curated = envelope(spark, [
        ("c", "2025-03-02 00:00:00", {"post_id": "1", "username": "b", "short_code": "x", "view_count": None}),
        ("c2", "2025-03-01 00:00:00", {"post_id": 2, "username": "z"}),
    ])
    got = {r["post_id"]: r for r in staging.unify_posts(raw, curated, AS_OF).collect()}
    assert got[1]["username"] == "b" and got[1]["source_system"] == 2
    assert got[1]["view_count"] is None
    assert got[2]["username"] == "z"


def test_repeated_key_is_valid_and_its_last_value_counts(spark):
    set_reading_rules(spark)
    payload = '{"id": 1, "shortCode": "old", "shortCode": "new", "ownerUsername": "u"}'
    staged = staging.stage_raw_posts(envelope(spark, [("a", "2025-03-02 00:00:00", payload)]), AS_OF).collect()
    assert [r["short_code"] for r in staged] == ["new"]


def test_unified_posts_set_aside_what_cannot_be_used(spark):
    raw = envelope(spark, [("r1", "2025-03-02 00:00:00", base(likesCount="many")), ("r2", "2025-03-02 00:00:00", base(id=2))])
    curated = envelope(spark, [("c1", "2025-03-02 00:00:00", "{bad"), ("c2", "2025-03-02 00:00:00", {"post_id": 3})])
    held = staging.quarantined(staging.parse_for_union(raw, curated)).collect()
    assert {r["_airbyte_raw_id"]: r["reason"] for r in held} == {
        "r1": "bad_value", "c1": "unparseable", "c2": "missing_required"}
