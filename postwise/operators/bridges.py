"""Many-to-many bridges from the curated feed: post to hashtag, post to
mentioned account, and the hashtag dimension.

Every delivery contributes; posts are not deduplicated first. A payload that
is not a JSON object is quarantined and yields nothing. Elements are trimmed
of Unicode white space, keep case and any '#', and the empty string is a tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.functions.json import is_json_object, parse_payload
from postwise.functions.keys import name_key
from postwise.operators.staging import CURATED_ARRAYS, parse_fields, ts_lit

HASHTAGS = "hashtags"
MENTIONS = "mentions"


def quarantined_payloads(envelope: DataFrame) -> DataFrame:
    """Curated envelopes whose payload is NULL, malformed or not a JSON object."""
    text = F.col("_airbyte_data")
    return envelope.filter(~is_json_object(text, parse_payload(text))).select(
        "_airbyte_raw_id", "_airbyte_loaded_at", "_airbyte_data")


def element_rows(curated: DataFrame, field: str, with_time: bool = False) -> DataFrame:
    """One row per (envelope, trimmed element) of an array field, for envelopes
    with an object payload and an integer post id. Columns: post_id, text and,
    with ``with_time``, first_seen (posted_at, else the load time). ``curated`` holds
    envelopes, or what :func:`postwise.operators.staging.parse_curated` made of them."""
    if field not in curated.columns:
        curated = parse_fields(curated, [("post_id", "post_id", "long"), ("posted_at", "posted_at", "timestamp")],
                               ("post_id",), {field: CURATED_ARRAYS[field]})
    first_seen = [F.coalesce("posted_at", "_airbyte_loaded_at").alias("first_seen")] if with_time else []
    return curated.filter("post_id IS NOT NULL").select("post_id", *first_seen, F.explode(field).alias("text"))


def pairs(envelope: DataFrame, field: str, key_name: str) -> DataFrame:
    """Distinct (post_id, key) pairs; the key is the 64-bit name key of the text."""
    rows = element_rows(envelope, field)
    return rows.select("post_id", name_key(F.col("text")).alias(key_name)).distinct()


def hashtag_pairs(envelope: DataFrame) -> DataFrame:
    return pairs(envelope, HASHTAGS, "hashtag_id")


def mention_pairs(envelope: DataFrame) -> DataFrame:
    return pairs(envelope, MENTIONS, "mentioned_account_id")


def with_clock(df: DataFrame, clock) -> DataFrame:
    """Stamp rows with the run clock (a datetime or 'YYYY-MM-DD HH:MM:SS' text, UTC)."""
    return df.withColumn("loaded_at", ts_lit(clock))


def new_pairs(batch: DataFrame, stored: DataFrame | None, keys: list[str]) -> DataFrame:
    """Pairs of ``batch`` not yet stored: a left anti join, NULL-safe and
    shuffle-partitioned on both keys instead of a nested-loop NOT IN."""
    if stored is None:
        return batch
    return batch.join(stored.select(*keys), keys, "left_anti")


def dim_hashtags(envelope: DataFrame, as_of) -> DataFrame:
    """One row per distinct tag text with the earliest time it was seen."""
    rows = element_rows(envelope, HASHTAGS, with_time=True)
    agg = rows.groupBy(F.col("text").alias("hashtag_name")).agg(F.min("first_seen").alias("first_seen_at"))
    return agg.select(name_key(F.col("hashtag_name")).alias("hashtag_id"), "hashtag_name",
                      "first_seen_at", ts_lit(as_of).alias("loaded_at"))
