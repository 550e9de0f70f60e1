"""What payloads carry: their keys and value types, and since when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwise.functions.json import parse_payload


def value_type(value: Column) -> Column:
    """The JSON type of a VARIANT: string, boolean, null, object, array or number."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null") \
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")


def profile_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed, top-level key and type of value: the payloads that have it and the
    first and last time one landed.

    A payload that is NULL, or no JSON object, counts under a NULL key as ``missing`` or
    ``malformed``. Of a key that a payload repeats, the last value counts."""
    def entries(feed: str, envelope: DataFrame) -> DataFrame:
        fields = F.try_variant_get(parse_payload(F.col("_airbyte_data")), "$", "map<string,variant>")
        read = envelope.select("_airbyte_loaded_at", F.col("_airbyte_data").isNull().alias("is_null"), fields.alias("fields"))
        found = F.transform(F.map_entries("fields"), lambda e: F.struct(e["key"].alias("payload_key"), value_type(e["value"]).alias("value_type")))
        unread = F.struct(F.lit(None).cast("string").alias("payload_key"), F.when(F.col("is_null"), "missing").otherwise("malformed").alias("value_type"))
        return read.select(F.lit(feed).alias("feed"), "_airbyte_loaded_at", F.inline(F.coalesce(found, F.array(unread))))

    every = reduce(DataFrame.unionByName, [entries(*feed) for feed in feeds.items()])
    return every.groupBy("feed", "payload_key", "value_type").agg(
        F.count("*").alias("payloads"), F.min("_airbyte_loaded_at").alias("first_loaded_at"), F.max("_airbyte_loaded_at").alias("last_loaded_at"))
