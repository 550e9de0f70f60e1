"""Storage, sampling and text helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.sources.tables import new_location


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Cuts the lineage in a way that survives the loss of an executor, and keeps a
    result that several later steps read from being computed for each of them.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text() -> Column:
    """``doc_id`` as text, for pandas, which would round large numbers where others are missing."""
    return F.col("doc_id").cast("string").alias("doc_id")


def with_ids_of(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """``rows`` with their ``doc_id`` texts turned back into the type that ``documents`` have."""
    return rows.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable way to hold rows out."""
    return F.crc32(F.col(column).cast("string")) % divisor


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of them if there are fewer.

    Rows are chosen by a hash of ``key``, so the same rows come back each time.
    Reads the label counts to the driver: one row per label.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    steps = 1 << 20
    share: Mapping = {k: min(steps, -(-most * steps // n)) for k, n in counts.items()}
    bound = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(steps)) < bound[F.col(label)])


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read on the driver so that executors need no copy of it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
