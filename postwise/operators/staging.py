"""Staging: typed posts from landing envelopes.

Order of work, per envelope: parse the payload once, extract and convert every
mapped field, quarantine rows in which a present value failed conversion, drop
rows lacking a required field, and only then keep each post's newest delivery.
Filtering before deduplication means a newer incomplete delivery never hides
an older complete one. The newest delivery wins as a whole row; fields are not
merged across deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwise.functions.json import ABSENT_TEXTS, array_texts, element_sql, kind_sql, repaired_sql, text_sql, value_sql

ENVELOPE_COLUMNS = ["_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_loaded_at"]

# Staged column, payload key, kind — for camelCase raw deliveries.
RAW_FIELDS = [
    ("post_id", "id", "long"),
    ("short_code", "shortCode", "text"),
    ("post_url", "url", "text"),
    ("created_at", "timestamp", "timestamp"),
    ("post_type", "type", "text"),
    ("owner_username", "ownerUsername", "text"),
    ("likes_count", "likesCount", "long"),
    ("comments_count", "commentsCount", "long"),
    ("video_view_count", "videoViewCount", "long"),
    ("caption", "caption", "text"),
    ("location_name", "locationName", "text"),
]

# Staged column, payload key, kind — for snake_case clean snapshots.
CLEAN_FIELDS = [
    ("post_id", "post_id", "long"),
    ("short_code", "shortcode", "text"),
    ("post_url", "post_url", "text"),
    ("created_at", "posted_at", "timestamp"),
    ("post_type", "post_type", "text"),
    ("owner_username", "owner_username", "text"),
    ("likes_count", "likes_count", "long"),
    ("comments_count", "comments_count", "long"),
    ("video_view_count", "video_view_count", "long"),
    ("caption", "caption", "text"),
    ("location_name", "location_name", "text"),
    ("updated_at", "updated_at", "timestamp"),
    ("shares_count", "shares_count", "long"),
]

# Staged column, payload key, kind — for curated posts in the unified post table.
CURATED_FIELDS = [
    ("post_id", "post_id", "long"),
    ("username", "username", "text"),
    ("short_code", "short_code", "text"),
    ("post_type", "post_type", "text"),
    ("caption", "caption", "text"),
    ("post_url", "post_url", "text"),
    ("image_url", "image_url", "text"),
    ("video_url", "video_url", "text"),
    ("location_name", "location_name", "text"),
    ("likes_count", "likes_count", "long"),
    ("comments_count", "comments_count", "long"),
    ("view_count", "view_count", "long"),
    ("shares_count", "shares_count", "long"),
    ("posted_at", "posted_at", "timestamp"),
    ("created_at", "created_at", "timestamp"),
    ("updated_at", "updated_at", "timestamp"),
]

# Array fields of curated posts, and whether a boolean element counts as a text.
CURATED_ARRAYS = {"hashtags": True, "mentions": False}

# The raw feed read into the unified post table's column names.
RAW_AS_UNIFIED_FIELDS = [
    ("post_id", "id", "long"),
    ("username", "ownerUsername", "text"),
    ("short_code", "shortCode", "text"),
    ("post_type", "type", "text"),
    ("caption", "caption", "text"),
    ("post_url", "url", "text"),
    ("location_name", "locationName", "text"),
    ("likes_count", "likesCount", "long"),
    ("comments_count", "commentsCount", "long"),
    ("view_count", "videoViewCount", "long"),
    ("posted_at", "timestamp", "timestamp"),
]

REQUIRED = ("post_id", "short_code", "owner_username")

STAGED_RAW_COLUMNS = ENVELOPE_COLUMNS + [
    "post_id", "short_code", "post_url", "created_at", "post_type", "owner_username",
    "likes_count", "comments_count", "video_view_count", "caption", "location_name", "loaded_at",
]
STAGED_CLEAN_COLUMNS = STAGED_RAW_COLUMNS[:-1] + ["updated_at", "shares_count", "loaded_at"]

def newest_first() -> list[Column]:
    """Delivery order, newest first: load time, then extract time, then record id."""
    return [F.col("_airbyte_loaded_at").desc(), F.col("_airbyte_extracted_at").desc(),
            F.col("_airbyte_raw_id").desc()]

UNPARSEABLE = "unparseable"
BAD_VALUE = "bad_value"
MISSING_REQUIRED = "missing_required"


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a run clock given as a datetime or ISO text (UTC)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def parse_fields(envelope: DataFrame, fields, required=REQUIRED, arrays: dict[str, bool] | None = None,
                 repair: bool = False) -> DataFrame:
    """Envelope columns plus converted fields and ``_reject``: NULL for a usable
    row, else the first reason that applies (unparseable, bad_value,
    missing_required). ``arrays`` names array fields whose texts are wanted too, see
    :data:`CURATED_ARRAYS`; they never lead to a rejection.

    With ``repair``, badly written integers and times are mended where their meaning is
    plain. ``_reject`` then tells what is wrong with a row even so, and ``_was_bad`` whether
    it would be a bad value without repairs.

    Narrow projections in SQL text: parse once; look up each field's element
    and type; take its scalar text; convert. Each step refers to the previous
    step's columns, so every lookup is written, and evaluated, once per field.

    The converted values then pass through a one-row generator. Without it,
    the optimizer would push a later filter on ``_reject`` below these
    projections and inline the whole parse into the filter predicate, parsing
    each payload many times over. Filters on envelope columns still reach the
    scan, since those columns bypass the generator."""
    arrays = arrays or {}
    step1 = envelope.selectExpr(*ENVELOPE_COLUMNS, "_airbyte_data", "try_parse_json(_airbyte_data) AS _v")
    step2 = step1.select(
        *ENVELOPE_COLUMNS,
        F.expr(r"(_v IS NOT NULL AND coalesce(_airbyte_data RLIKE '^[ \t\r\n]*[{]', false)) AS _is_object"),
        *[F.expr(f"{element_sql('_v', key)} AS _e_{name}") for name, key, _ in fields],
        *[array_texts(F.col("_v"), key, booleans).alias(key) for key, booleans in arrays.items()])
    step3 = step2.selectExpr(
        *ENVELOPE_COLUMNS, "_is_object", *arrays,
        *[f"_e_{name}" for name, _, _ in fields],
        *[f"{kind_sql(f'_e_{name}')} AS _k_{name}" for name, _, _ in fields])
    step4 = step3.selectExpr(
        *ENVELOPE_COLUMNS, "_is_object", *arrays,
        *[f"_e_{name}" for name, _, _ in fields], *[f"_k_{name}" for name, _, _ in fields],
        *[f"{text_sql(f'_e_{name}', f'_k_{name}')} AS _t_{name}" for name, _, _ in fields])
    step5 = step4.selectExpr(
        *ENVELOPE_COLUMNS, "_is_object", *arrays, *[f"_t_{name}" for name, _, _ in fields],
        *[f"_{part}_{name}" for name, _, _ in fields for part in "ek" if repair],
        *[f"{value_sql(f'_e_{name}', f'_k_{name}', f'_t_{name}', kind)} AS {name}" for name, _, kind in fields])
    converted = [(name, kind) for name, _, kind in fields if kind != "text"]
    carried = [name for name, _, _ in fields] + [f"_t_{name}" for name, _ in converted] + ["_is_object", *arrays]
    bad = " OR ".join([f"(_t_{name} IS NOT NULL AND {name} IS NULL)" for name, _ in converted]) or "false"
    if repair:
        absent = ", ".join(f"'{text}'" for text in ABSENT_TEXTS)
        mended = {f"_t_{name}": F.expr(f"CASE WHEN _t_{name} NOT IN ({absent}) THEN _t_{name} END") for name, _ in converted}
        mended |= {name: F.expr(f"coalesce({name}, {repaired_sql(f'_e_{name}', f'_k_{name}', f'_t_{name}', kind)})")
                   for name, kind in converted}
        step5 = step5.withColumns({"_was_bad": F.expr(f"_is_object AND ({bad})"), **mended})
        carried.append("_was_bad")
    step6 = step5.selectExpr(*ENVELOPE_COLUMNS, f"inline(array(struct({', '.join(carried)})))")
    missing = " OR ".join(f"{c} IS NULL" for c in required) or "false"
    reason = (f"CASE WHEN NOT _is_object THEN '{UNPARSEABLE}' WHEN {bad} THEN '{BAD_VALUE}' "
              f"WHEN {missing} THEN '{MISSING_REQUIRED}' END AS _reject")
    return step6.selectExpr(*ENVELOPE_COLUMNS, *[name for name, _, _ in fields], *arrays, reason, *["_was_bad"] * repair)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_reject").isNull()).drop("_reject")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("_reject").isNotNull())


def quarantined(parsed: DataFrame) -> DataFrame:
    """The envelopes that are set aside, with the reason, to be stored for inspection."""
    return rejected(parsed).select(*ENVELOPE_COLUMNS, F.col("_reject").alias("reason"))


def newest_per_key(df: DataFrame, key: str | list[str], order: list[Column] | None = None) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so even a key holding a large share of all rows leaves each map
    task as a single row and the hot key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*(order or newest_first()))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def raw_deliveries(parsed: DataFrame) -> DataFrame:
    """The accepted ones of parsed raw deliveries, before deduplication."""
    df = accepted(parsed)
    return df.withColumn("video_view_count", F.coalesce(F.col("video_view_count"), F.lit(0).cast("long")))


def accepted_raw_deliveries(envelope: DataFrame) -> DataFrame:
    return raw_deliveries(parse_fields(envelope, RAW_FIELDS))


def clean_snapshots(parsed: DataFrame) -> DataFrame:
    """The accepted ones of parsed clean snapshots, before deduplication.
    ``updated_at`` falls back to the load time when the payload has none."""
    df = accepted(parsed)
    return df.withColumns({
        "video_view_count": F.coalesce(F.col("video_view_count"), F.lit(0).cast("long")),
        "updated_at": F.coalesce(F.col("updated_at"), F.col("_airbyte_loaded_at")),
    })


def accepted_clean_snapshots(envelope: DataFrame) -> DataFrame:
    return clean_snapshots(parse_fields(envelope, CLEAN_FIELDS))


def newest_raw_posts(parsed: DataFrame, as_of) -> DataFrame:
    """Newest accepted raw delivery per post, typed, with the run clock."""
    staged = newest_per_key(raw_deliveries(parsed), "post_id")
    return staged.withColumn("loaded_at", ts_lit(as_of)).select(*STAGED_RAW_COLUMNS)


def stage_raw_posts(envelope: DataFrame, as_of) -> DataFrame:
    return newest_raw_posts(parse_fields(envelope, RAW_FIELDS), as_of)


def newest_clean_posts(parsed: DataFrame, as_of) -> DataFrame:
    """Newest accepted clean snapshot per post, with snapshot time and shares."""
    staged = newest_per_key(clean_snapshots(parsed), "post_id")
    return staged.withColumn("loaded_at", ts_lit(as_of)).select(*STAGED_CLEAN_COLUMNS)


def stage_clean_posts(envelope: DataFrame, as_of) -> DataFrame:
    return newest_clean_posts(parse_fields(envelope, CLEAN_FIELDS), as_of)


def rejected_envelopes(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw and clean envelopes that staging drops before deduplication, with why."""
    def one(envelope: DataFrame, fields, feed: str) -> DataFrame:
        return rejected(parse_fields(envelope, fields)).select(
            F.lit(feed).alias("feed"), "_airbyte_raw_id", F.col("_reject").alias("reason"))
    return one(raw, RAW_FIELDS, "raw").unionByName(one(clean, CLEAN_FIELDS, "clean"))


def recovery_outcomes(parsed: DataFrame, staged: DataFrame) -> DataFrame:
    """What became of each delivery with a badly written value.

    ``parsed`` was parsed with repairs, and ``staged`` holds the newest usable delivery of
    each post among them. A delivery is ``unrepairable``, or lacks a required field
    (``missing_required``), or another delivery of its post is preferred (``superseded``), or it
    is now the staged one (``restored``). Nothing is told of the values of unrepairable ones.
    """
    held = parsed.filter("_was_bad")
    winner = staged.select("post_id", F.struct(*ENVELOPE_COLUMNS).alias("_winner"))
    outcome = (F.when(F.col("_reject") == BAD_VALUE, "unrepairable").when(F.col("_reject") == MISSING_REQUIRED, MISSING_REQUIRED)
               .when(F.col("_winner").eqNullSafe(F.struct(*ENVELOPE_COLUMNS)), "restored").otherwise("superseded"))
    known = lambda value: F.when(F.col("outcome") != "unrepairable", value)
    return held.join(winner, "post_id", "left").withColumn("outcome", outcome).select(
        "_airbyte_raw_id", "outcome", *[known(F.col(c)).alias(c) for c in ["post_id", "created_at", "likes_count", "comments_count"]],
        known(F.coalesce("video_view_count", F.lit(0).cast("long"))).alias("video_view_count"))


def delivered_post_ids(envelope: DataFrame) -> DataFrame:
    """Raw envelopes whose payload yields a post id, whatever their other fields."""
    parsed = parse_fields(envelope, RAW_FIELDS[:1], required=("post_id",))
    return parsed.filter(F.col("post_id").isNotNull())


UNIFIED_COLUMNS = [
    "post_id", "username", "short_code", "post_type", "caption", "post_url", "image_url",
    "video_url", "location_name", "likes_count", "comments_count", "view_count", "shares_count",
    "posted_at", "created_at", "updated_at", "_airbyte_extracted_at", "_airbyte_loaded_at",
    "source_system", "loaded_at",
]


UNIFIED_REQUIRED = ("post_id", "username")


def parse_curated(curated: DataFrame) -> DataFrame:
    """Everything that any job reads of curated deliveries: fields, tags and mentions."""
    return parse_fields(curated, CURATED_FIELDS, UNIFIED_REQUIRED, CURATED_ARRAYS)


def parse_for_union(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Raw (source 1) and curated (source 2) deliveries parsed into common columns. Only
    post id and username are required. ``curated`` may have been parsed before."""
    parsed = curated if "_reject" in curated.columns else parse_fields(curated, CURATED_FIELDS, UNIFIED_REQUIRED)
    r = parse_fields(raw, RAW_AS_UNIFIED_FIELDS, UNIFIED_REQUIRED).withColumn("source_system", F.lit(1).cast("long"))
    c = parsed.drop(*CURATED_ARRAYS).withColumn("source_system", F.lit(2).cast("long"))
    return r.unionByName(c, allowMissingColumns=True)


def newest_unified_posts(parsed: DataFrame, as_of) -> DataFrame:
    """One normalized row per post: newest load wins, then curated over raw, then the
    greater record id."""
    order = [F.col("_airbyte_loaded_at").desc(), F.col("source_system").desc(), F.col("_airbyte_raw_id").desc()]
    newest = newest_per_key(accepted(parsed), "post_id", order)
    return newest.withColumn("loaded_at", ts_lit(as_of)).select(*UNIFIED_COLUMNS)


def unify_posts(raw: DataFrame, curated: DataFrame, as_of) -> DataFrame:
    return newest_unified_posts(parse_for_union(raw, curated), as_of)
