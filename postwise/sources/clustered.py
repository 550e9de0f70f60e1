"""Stored tables in sorted files, of which a read opens only those that can hold its rows.

Rows are range-partitioned, so each file covers a range of keys of its own and a key with very
many rows is spread over several files. A small list, one row per file, keeps these ranges. It is
published after the rows have been written; until then readers see the table as it was before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwise.sources.tables import read_table, replace_table

ROWS_PER_FILE = 1_000_000


def write_clustered(rows: DataFrame, table: str, keys: list[str], unique: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace ``table`` by ``rows``, sorted by ``keys`` with NULL first. The column ``unique``
    settles the order of equal keys, so that these can be split as well. At least two files
    are written if there are rows enough."""
    spark, folder = rows.sparkSession, f"{table}/rows-{uuid.uuid4().hex[:12]}"
    order = [F.col(c).asc_nulls_first() for c in [*keys, unique]]
    files = max(2, -(-rows.count() // rows_per_file))
    rows.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder)
    place = F.struct(*keys, unique)
    ranges = written.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(place).alias("least"), F.max(place).alias("greatest"))
    numbered = ranges.withColumn("number", F.row_number().over(Window.orderBy("least")).cast("long"))  # one row per file
    replace_table(numbered.withColumn("folder", F.lit(folder)), f"{table}/files")


def file_ranges(spark: SparkSession, table: str) -> DataFrame | None:
    """The files of ``table``: ``number`` in cluster order, ``folder``, ``file`` and the ``least``
    and ``greatest`` keys in it. None when nothing was ever stored."""
    return read_table(spark, f"{table}/files")


def read_clustered(spark: SparkSession, table: str, schema, key: str | None = None, value=None, then: str | None = None,
                   between: tuple | None = None) -> DataFrame:
    """The rows of ``table``; with ``key``, its first cluster column, only those where it equals
    ``value``, and with ``then``, its second one, only those where that lies ``between`` two
    values, both included. Files that can't hold such rows are not opened."""
    files = file_ranges(spark, table)
    wanted = F.lit(True)
    if key:
        least, greatest = [F.col("least")[key]], [F.col("greatest")[key]]
        typed = lambda column, v: F.lit(v).cast(schema[column].dataType)
        low, high = [typed(key, value)], [typed(key, value)]
        wanted = F.col(key) == F.lit(value)
        if then:
            low.append(typed(then, between[0]))
            high.append(typed(then, between[1]))
            least.append(F.col("least")[then])
            greatest.append(F.col("greatest")[then])
            wanted &= F.col(then).between(*between)
        files = files.filter((F.struct(*greatest) >= F.struct(*low)) & (F.struct(*least) <= F.struct(*high)))
    paths = [f"{r['folder']}/{r['file']}" for r in files.select("folder", "file").collect()]
    return spark.read.schema(schema).parquet(*paths).filter(wanted) if paths else spark.createDataFrame([], schema)
