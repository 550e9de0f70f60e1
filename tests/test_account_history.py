"""Influence, month-by-month history, gains and feed differences against plain Python. All rows are made up but
those of the account history, which come from the smallest feeds."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from postwise.operators import influence, reconciliation


@pytest.mark.parametrize("damping, loop", [(0.85, False), (0.5, True)])
def test_influence_is_weighted_pagerank(spark, damping, loop):
    rng = random.Random(8)
    names = [f"n{i}" for i in range(30)]
    rows = [(post, names[post % 12], "hub" if rng.random() < .4 else rng.choice(names)) for post in range(150) for _ in range(2)]
    rows += [(900, None, "n1"), (901, "n1", "n1"), (902, "hub", "hub")]
    if loop:
        rows += [(1000 + i, a, b) for i, (a, b) in enumerate([("hub", "n40"), ("n40", "n41"), ("n41", "n40")])]
    weights = {}
    for post, a, b in set(rows):
        if a and a != b:
            weights[a, b] = weights.get((a, b), 0) + 1
    nodes = sorted({n for pair in weights for n in pair})
    w = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes], float)
    out = w.sum(axis=1, keepdims=True)
    steps = np.where(out > 0, w / np.maximum(out, 1), 1 / len(nodes))
    rank = np.linalg.solve(np.eye(len(nodes)) - damping * steps.T, np.full(len(nodes), (1 - damping) / len(nodes)))
    found = influence.mention_influence(spark.createDataFrame(rows, "post_id long, username string, mentioned_name string"), damping).collect()
    assert {r["account_name"]: r["mentioned_by"] for r in found} == dict(zip(nodes, (w > 0).sum(axis=0).tolist()))
    assert all(abs(r["influence"] / rank[nodes.index(r["account_name"])] - 1) < 1e-3 for r in found)
    assert abs(sum(r["influence"] for r in found) - 1) < 1e-9


def test_influence_without_mentions(spark):
    nobody = spark.createDataFrame([(1, "a", "a")], "post_id long, username string, mentioned_name string")
    assert influence.mention_influence(nobody).count() == 0


def snapshot(post, owner, likes, measured, loaded, comments=0):
    return (f"{post}-{loaded}", loaded, {"post_id": post, "shortcode": "c", "owner_username": owner, "likes_count": likes,
                                         "comments_count": comments, "updated_at": f"{measured}Z"})


def test_each_kind_of_difference_between_feeds(spark):
    at = dt.datetime(2025, 3, 1, 10, 0, 5, 250_000)
    same = {"owner_username": "u", "short_code": "c", "post_url": None, "post_type": "Image", "caption": "Hi", "location_name": " x",
            "created_at": at}
    raw, clean, expected = [{"post_id": 0, **same}], [{"post_id": 0, **same, "created_at": at.replace(microsecond=0)}], {}
    changes = {"owner_username": "U", "short_code": "d", "post_url": "http", "post_type": None, "caption": "hi", "location_name": "x",
               "created_at": at + dt.timedelta(seconds=1)}
    for i, (column, value) in enumerate(changes.items(), 1):
        raw.append({"post_id": i, **same})
        clean.append({"post_id": i, **same, column: value})
        expected[i] = (True, True, *[c == column for c in changes])
    raw.append({"post_id": 20, **same})
    clean.append({"post_id": 21, **same})
    expected |= {20: (True, False, *[None] * 7), 21: (False, True, *[None] * 7)}
    schema = "post_id long, owner_username string, short_code string, post_url string, post_type string, caption string, " \
             "location_name string, created_at timestamp"
    found = reconciliation.reconcile_posts(*[spark.createDataFrame([tuple(r.values()) for r in rows], schema) for rows in (raw, clean)])
    assert {r["post_id"]: tuple(r)[1:] for r in found.collect()} == expected
