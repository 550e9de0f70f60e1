"""Results do not depend on partition counts, and loading in pieces equals one load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postwise.operators import bridges
from postwise.plans import incremental
from postwise.plans.models import Models
from postwise.sources.envelope import read_feed
from postwise.sources.tables import new_location, read_table


def _collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_reports_ignore_partition_count(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = Models(spark, data_dir)
            results.append((_collect_sorted(m.posts_report), _collect_sorted(m.accounts_report),
                            _collect_sorted(m.trends_report)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_bridge_loaded_in_pieces_equals_one_load(spark, data_root):
    curated = read_feed(spark, f"{data_root}/sf0.001", "feed_curated")
    target = new_location(spark, "test_bridge_pieces")
    cuts = [dt.datetime(2025, 4, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 8, 1), dt.datetime(2030, 1, 1)]
    for cut in cuts:
        piece = curated.filter(F.col("_airbyte_loaded_at") < F.lit(cut))
        incremental.load_bridge(piece, bridges.HASHTAGS, "hashtag_id", target, cut)
    stored = read_table(spark, target).select("post_id", "hashtag_id")
    assert stored.count() == stored.distinct().count()
    assert _collect_sorted(stored) == _collect_sorted(bridges.hashtag_pairs(curated))
