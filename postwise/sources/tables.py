"""Stored tables on plain Parquet with whole-or-nothing writes.

A table is a directory of *segments*. Each write lands in a fresh segment
directory and becomes visible only when a small commit marker is created in
``_commits/`` after Spark's job commit succeeded. A segment is either a
``base`` (replaces everything before it) or an ``append``. Readers take the
last committed base and every committed append after it, so they never see a
half-written table, and a failed write leaves only an invisible directory.

A named append is committed once: when a micro-batch is replayed after its
segment was committed, nothing is written, so committed files never change.
The file-system calls go through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"


class SchemaDrift(ValueError):
    """An append whose column names or types differ from the stored table."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints.

    Taken from the session's checkpoint directory. Only a local session with
    none configured gets a fresh private temporary folder; a cluster must name
    a shared one, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # Named after the context started: apply it so DataFrame.checkpoint() works too.
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postwise-"))
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the storage root for one table or job run."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _markers(spark: SparkSession, table: str) -> list[str]:
    fs, p, jvm = _fs(spark, f"{table}/{_COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def _mark(spark: SparkSession, table: str, marker: str) -> None:
    fs, p, jvm = _fs(spark, f"{table}/{_COMMITS}/{marker}")
    fs.create(p, True).close()


def _visible_segments(spark: SparkSession, table: str) -> list[str]:
    markers = _markers(spark, table)
    start = 0
    for i, m in enumerate(markers):
        if m.split(".", 2)[1] == "base":
            start = i
    return [m.split(".", 2)[2] for m in markers[start:]]


def segment_count(spark: SparkSession, table: str) -> int:
    """How many committed segments readers of ``table`` have to open."""
    return len(_visible_segments(spark, table))


def table_exists(spark: SparkSession, table: str) -> bool:
    return bool(_markers(spark, table))


def is_committed(spark: SparkSession, table: str, segment: str) -> bool:
    """Whether the append named ``segment`` has been committed before."""
    return any(m.split(".", 2)[2].startswith(f"{segment}.") for m in _markers(spark, table))


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The committed rows of ``table``; None when nothing was ever committed."""
    segments = _visible_segments(spark, table)
    if not segments:
        return None
    paths = [f"{table}/{s}" for s in segments]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def stored_schema(spark: SparkSession, table: str) -> T.StructType | None:
    df = read_table(spark, table)
    return None if df is None else df.schema


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _write_segment(df: DataFrame, table: str, kind: str, segment: str | None) -> None:
    """Each attempt writes a folder of its own, which the marker then makes visible."""
    spark = df.sparkSession
    name = f"{segment or 'seg'}.{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{name}")
    _mark(spark, table, f"{len(_markers(spark, table)):08d}.{kind}.{name}")


def replace_table(df: DataFrame, table: str) -> None:
    """Rebuild ``table`` in full; readers switch to the new rows at once."""
    _write_segment(df, table, "base", None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table of its own and read back, for rows that several
    later steps read."""
    target = new_location(df.sparkSession, name)
    replace_table(df, target)
    return read_table(df.sparkSession, target, schema=df.schema)


def append_rows(df: DataFrame, table: str, segment: str | None = None,
                refuse_drift: bool = True) -> None:
    """Append ``df`` as one segment, unless ``segment`` names one that is already
    committed. With ``refuse_drift`` an append whose column names or types differ
    from the stored table raises :class:`SchemaDrift`."""
    if segment and is_committed(df.sparkSession, table, segment):
        return
    if refuse_drift:
        current = stored_schema(df.sparkSession, table)
        if current is not None and not _same_columns(current, df.schema):
            raise SchemaDrift(f"append to {table} has columns {df.schema.simpleString()}, "
                              f"stored table has {current.simpleString()}")
    _write_segment(df, table, "append", segment)


__all__ = [
    "SchemaDrift", "storage_root", "new_location", "read_table", "table_exists", "is_committed",
    "replace_table", "append_rows", "stored", "stored_schema", "segment_count",
]
