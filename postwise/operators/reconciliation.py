"""Differences between the raw and the clean feed, post by post."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS = ["owner_username", "short_code", "post_url", "post_type", "caption", "location_name"]


def reconcile_posts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Staged posts that only one feed holds, or whose attributes differ.

    Texts are compared exactly, and NULL equals only NULL. Creation times are compared by
    whole seconds, since deliveries state the same time with different precision. For posts
    in one feed only, the ``_differs`` columns are NULL.
    """
    compared = [*[F.col(c) for c in TEXTS], F.date_trunc("second", "created_at").alias("created_at")]
    both = raw.select("post_id", F.struct(*compared).alias("raw")).join(
        clean.select("post_id", F.struct(*compared).alias("clean")), "post_id", "full")
    in_raw, in_clean = F.col("raw").isNotNull(), F.col("clean").isNotNull()
    differs = {c: ~F.col(f"raw.{c}").eqNullSafe(F.col(f"clean.{c}")) for c in [*TEXTS, "created_at"]}
    return both.filter(~(in_raw & in_clean) | reduce(lambda a, b: a | b, differs.values())).select(
        "post_id", in_raw.alias("in_raw"), in_clean.alias("in_clean"),
        *[F.when(in_raw & in_clean, d).alias(f"{c}_differs") for c, d in differs.items()])
