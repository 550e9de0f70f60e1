"""Surrogate keys.

* Hashed keys are lowercase hex MD5 of a text, so any engine can recompute them.
* Name keys are 64-bit integers determined by a name alone: the first 16 hex
  digits of its MD5 read as a signed 64-bit number. Accounts and mentioned
  accounts use the same function, so mentions join to accounts by key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_md5(*parts: Column, sep: str | None = None) -> Column:
    """MD5 of the concatenated parts; NULL if any part is NULL (no skipping)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep is not None:
            pieces.append(F.lit(sep))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def name_key(name: Column) -> Column:
    """64-bit integer key determined by the text alone; NULL for NULL."""
    return F.conv(F.substring(F.md5(name), 1, 16), 16, -10).cast("long")


def post_key(post_id: Column, short_code: Column) -> Column:
    """post_sk: MD5 of the decimal post id, a vertical bar and the short code."""
    return hex_md5(post_id, short_code, sep="|")


def date_key(d: Column) -> Column:
    """timestamp_sk: MD5 of the date printed as YYYY-MM-DD."""
    return F.md5(F.date_format(d, "yyyy-MM-dd"))


def utc_text(ts: Column) -> Column:
    """A UTC time printed as 'YYYY-MM-DD HH:MM:SS[.fff|.ffffff]+00' with the shortest
    exact fraction: none for whole seconds, 3 digits for whole milliseconds, else 6."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = (
        F.when(micros == 0, F.lit(""))
        .when(micros % 1000 == 0, F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    )
    return F.concat(base, frac, F.lit("+00"))


def metric_key(post_id: Column, measured_at: Column) -> Column:
    """metric_id: MD5 of the decimal post id directly followed by the UTC time text."""
    return F.md5(F.concat(post_id.cast("string"), utc_text(measured_at)))
