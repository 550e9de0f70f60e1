"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token ids of fixed width, with an end-of-document id after
each document. It is searched in blocks that know nothing of each other: a block finds
its separators with one vectorised comparison and reports the documents that end in it.
A document may begin any number of blocks earlier; a prefix scan over one summary row
per block says how many tokens were open, and how many documents complete, before each
block began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from postwise.llm.common import store


def byte_range(path: str, start: int, length: int) -> bytes:
    """Part of a file, from the end of the file less than asked for."""
    if path.startswith("file:"):
        files, path = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        files, path = fs.FileSystem.from_uri(path)
    with files.open_input_file(path) as file:
        return file.read_at(length, start)


def read_token_files(spark: SparkSession, path: str, block_bytes: int = 1 << 20, task_bytes: int = 1 << 27) -> DataFrame:
    """The files under ``path`` as rows of ``file``, ``block`` (from 0) and ``data``.

    Spark only lists the files. Tasks then read byte ranges of them, one block at a time and
    about ``task_bytes`` each, so a file may have any size. Workers open the files with Arrow: on
    a shared folder, in HDFS or in an object store that Arrow knows.
    """
    listed = spark.read.format("binaryFile").load(path).select("path", "length")
    total = listed.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // task_bytes))
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    ranges = listed.filter("length > 0").select("path", at.alias("at"))
    # Neighbouring blocks go to one task.
    ranges = ranges.repartition(tasks, "path", F.floor(F.col("at") / task_bytes))

    def loaded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in zip(batch["path"], batch["at"]):
                yield pd.DataFrame({"file": [file.rsplit("/", 1)[-1]], "block": [start // block_bytes],
                                    "data": [byte_range(file, start, block_bytes)]})

    return ranges.mapInPandas(loaded, "file string, block long, data binary")


def count_tokens(blocks: DataFrame, end_id: int, dtype: str = "<u2") -> DataFrame:
    """One row per document: ``file``, ``doc_index`` (from 0), ``start`` (in tokens from the
    start of the file) and ``n_tokens``, without the separator.

    ``blocks`` has ``file``, ``block`` and ``data``; all blocks of a file but the last are
    equally long, a multiple of the token width. Two separators in a row enclose a document
    of no tokens. Tokens after the last separator are a document of their own. Null and
    empty blocks hold nothing.
    """
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [np.flatnonzero(np.frombuffer(data, dtype) == end_id) for data in batch["data"]]
            yield pd.DataFrame({
                "file": batch["file"], "block": batch["block"], "ends": ends,
                "tokens": [len(data) // np.dtype(dtype).itemsize for data in batch["data"]]})

    found = store(blocks.select("file", "block", "data").filter("length(data) > 0").mapInPandas(
        searched, "file string, block long, ends array<long>, tokens long"), "separators")

    in_file = W.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(W.unboundedPreceding, -1)
    summary = found.select("file", "block", "tokens", F.size("ends").alias("docs"), F.array_max("ends").alias("last"))
    blocks_before = summary.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0))).select(
        "file", "block", "first", (F.col("first") + F.col("tokens")).alias("next_first"), "docs",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        # Where the document begins that is open as the block begins, and as it ends.
        F.coalesce(F.max(F.col("first") + F.col("last") + 1).over(before), F.lit(0)).alias("open_from"),
        F.coalesce(F.max(F.col("first") + F.col("last") + 1).over(in_file), F.lit(0)).alias("open_to"),
        F.lead("block").over(in_file).isNull().alias("is_last"))

    # Each end travels with the one before it, not with all those of its block.
    spans = F.transform("ends", lambda end, i: F.struct(F.get("ends", i - 1).alias("after"), end.alias("end")))
    ended = found.select("file", "block", F.posexplode(spans).alias("i", "span")).select("file", "block", "i", "span.*")
    start = F.coalesce(F.col("first") + F.col("after") + 1, F.col("open_from"))
    closed = ended.join(blocks_before, ["file", "block"]).select(
        "file", (F.col("docs_before") + F.col("i")).alias("doc_index"), start.alias("start"),
        (F.col("first") + F.col("end") - start).alias("n_tokens"))
    unclosed = blocks_before.filter("is_last and next_first > open_to").select(
        "file", (F.col("docs_before") + F.col("docs")).alias("doc_index"), F.col("open_to").alias("start"),
        (F.col("next_first") - F.col("open_to")).alias("n_tokens"))
    return closed.unionByName(unclosed)
