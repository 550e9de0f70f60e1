"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. All but the last return documents,
with the same columns as they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.llm import jaccard_join, language_id, line_dedup, packing, quality
from postwise.llm.common import read, store


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn quality from the labelled documents and drop those that score as bad."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    return docs.filter(quality.scores(F.col("text"), model) >= quality.GOOD_FROM)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn the languages of the documents and drop texts that are clearly in none of them."""
    return docs.filter(language_id.languages(F.col("text"), language_id.train(docs))["accepted"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that many documents share in one of them only."""
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return line_dedup.dedup_lines(docs).select(*[changed[c] if c in changed else f"others.{c}" for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicates, keep one row: that with the smallest id, or without one if none has an id.

    Ids can be missing or repeated, so rows are known by a hash of id and text.
    """
    key = F.xxhash64("doc_id", "text")
    groups = jaccard_join.group_near_duplicates(docs.select(key.alias("doc_id"), "text"))
    ids = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    first = (groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key")
             .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
             .select("first.key"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near-duplicate join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing what each returns."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
