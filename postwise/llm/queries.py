"""Each corpus operator applied to its table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwise.llm import (byte_bpe, fingerprints, html_text, jaccard_join, language_id, line_dedup, packing,
                          quality, simhash, source_divergence, vector_search)
from postwise.llm.common import read


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as shared, and a digest of the text that stays."""
    kept = line_dedup.dedup_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count and digests of the ids and of the text they decode to."""
    return byte_bpe.encode_documents(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.identify_languages(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_neighbours(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document is in."""
    return jaccard_join.group_near_duplicates(read(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return fingerprints.fingerprint_edits(read(spark, data_dir, "documents"))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return source_divergence.source_divergence(read(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates that it is in."""
    return simhash.group_near_duplicates(read(spark, data_dir, "documents"))
