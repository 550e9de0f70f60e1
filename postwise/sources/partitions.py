"""Stored tables kept in partitions by a date, of which single ones are replaced or added to.

Rows lie in Parquet folders named after their partition and the load that brought them. An
index, a small stored table with one row for each folder that counts, is replaced as a whole
after the rows have been written. So readers see all of a load or nothing of it, and the files
of other partitions stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwise.sources.tables import read_table, replace_table

LOAD = "load_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_index(spark: SparkSession, table: str) -> DataFrame | None:
    """The folders that count: the partition's date, ``load_id`` and ``loaded_at``."""
    return read_table(spark, f"{table}/index")


def write_partitions(rows: DataFrame, table: str, by: str, loaded_at, replaced: DataFrame | None = None) -> None:
    """Store ``rows`` in the partitions given by their date column ``by``.

    They are added to what these partitions hold, unless ``replaced`` lists, in a column ``by``,
    the partitions to be replaced. One of these that gets no row is gone afterwards.
    """
    spark, load = rows.sparkSession, uuid.uuid4().hex
    written = f"{table}/rows"
    rows.withColumn(LOAD, F.lit(load)).write.mode("append").partitionBy(by, LOAD).parquet(written)
    index = partition_index(spark, table)
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != by], rows.schema[by], T.StructField(LOAD, T.StringType())])
    new = spark.read.schema(schema).parquet(written).filter(F.col(LOAD) == load).select(by, LOAD).distinct() \
        .withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    if index is not None and replaced is not None:
        gone = replaced.select(F.col(by).alias("_gone")).distinct()
        index = index.join(gone, F.col(by).eqNullSafe(F.col("_gone")), "left_anti")
    replace_table(new if index is None else index.unionByName(new), f"{table}/index")


def read_partitions(spark: SparkSession, table: str, schema: T.StructType, by: str) -> DataFrame | None:
    """The rows of ``table`` with the columns of ``schema``; None when nothing was ever stored.
    Only the names of the partitions reach the driver."""
    index = partition_index(spark, table)
    if index is None:
        return None
    folders = [f"{table}/rows/{by}={r[by] or NULL_PARTITION}/{LOAD}={r[LOAD]}" for r in index.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/rows").parquet(*folders)
