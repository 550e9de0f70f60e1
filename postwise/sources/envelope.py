"""Landing tables: a four-column envelope around one JSON document per record.

Feeds are always read with the declared schema, never inferred, so a drifting
file fails loudly instead of changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_airbyte_raw_id", T.StringType(), True),
        T.StructField("_airbyte_extracted_at", T.TimestampType(), True),
        T.StructField("_airbyte_loaded_at", T.TimestampType(), True),
        T.StructField("_airbyte_data", T.StringType(), True),
    ]
)

RAW_FEED = "feed_raw"
CLEAN_FEED = "feed_clean"
CURATED_FEED = "feed_curated"
FEEDS = (RAW_FEED, CLEAN_FEED, CURATED_FEED)


def set_reading_rules(spark: SparkSession) -> None:
    """Times in payloads end in a literal Z, so they are parsed and printed in UTC. A
    payload that repeats a key is valid JSON; the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_envelope(spark: SparkSession, location: str) -> DataFrame:
    """Batch scan of a landing table stored as Parquet at ``location``."""
    set_reading_rules(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(location)


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Batch scan of ``<data_dir>/<feed>.parquet``."""
    return read_envelope(spark, feed_path(data_dir, feed))


def stream_envelope(spark: SparkSession, directory: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of the Parquet envelope files under ``directory``.

    New files are picked up as they land; ``max_files_per_trigger`` bounds a
    micro-batch so a backlog is worked off in order.
    """
    set_reading_rules(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def stream_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Streaming scan of ``<data_dir>/<feed>.parquet``, a single file or a folder of files.

    Streams watch folders, so a single file is picked by its name from ``data_dir``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(feed_path(data_dir, feed))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return stream_envelope(spark, feed_path(data_dir, feed), "*")
    return stream_envelope(spark, data_dir, path.getName())
