"""Ranking without putting a whole group, or all rows, into one task.

``row_number().over(Window.partitionBy(account))`` sends every post of an
account to one task; an account holding a third of all posts then becomes a
straggler the size of a third of the data. :func:`position_within` gives the
same numbers by range-partitioning on (group, order), which splits a hot group
across many tasks, numbering rows within each (task, group) piece and adding
the sizes of the group's pieces in earlier tasks. Only the first and last group
of a task can have such pieces, so what tasks tell each other is two rows each.

A global ``RANK`` over all rows would need a single-partition window.
:func:`rank_by_value` counts rows per distinct value instead and takes a
running total of those counts with :func:`running_total`, which again splits
the ordered values over range-partitioned tasks and adds per-task offsets
(one row per task), then joins the rank back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwise.sources.tables import storage_root


def position_within(df: DataFrame, group: list[str], order: list[Column], name: str,
                    partitions: int | None = None, neighbours: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number of each row within ``group`` under
    ``order``, which must be a total order inside each group (end it with a
    unique column). Equivalent to ``row_number()`` over ``partitionBy(group)``.

    With ``neighbours`` also add ``previous`` and ``following``: structs of these
    columns from the rows before and after in the group, NULL at its ends."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, local, carried = "_pw_part", "_pw_local", F.struct(*(neighbours or [F.lit(1).alias("one")]))
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order) \
        .withColumn(part, F.spark_partition_id())
    piece = Window.partitionBy(part, *group).orderBy(*order)
    numbered = ranged.withColumn(local, F.row_number().over(piece))
    if neighbours:
        numbered = numbered.withColumns({"_pw_previous": F.lag(carried).over(piece),
                                         "_pw_following": F.lead(carried).over(piece)})
    # The edges of tasks and the rows must see the same partition ids, so the
    # numbered rows are checkpointed once (to the session's checkpoint folder)
    # and both are derived from that stored copy.
    storage_root(spark)
    numbered = numbered.checkpoint(eager=True)
    edges = _task_edges(numbered.select(part, *group, local, carried.alias("_pw_carried")), part, group, local)
    at_edge = F.broadcast(edges)  # two rows per task at most
    same_piece = numbered[part] == at_edge["_e_part"]
    for g in group:
        same_piece &= numbered[g].eqNullSafe(at_edge[f"_e_{g}"])
    added = [(F.coalesce("_e_before", F.lit(0)) + F.col(local)).cast("long").alias(name)]
    if neighbours:
        added += [F.coalesce("_pw_previous", "_e_previous").alias("previous"),
                  F.coalesce("_pw_following", "_e_following").alias("following")]
    return numbered.join(at_edge, same_piece, "left").select(*[numbered[c] for c in df.columns if c != name], *added)


def _task_edges(rows: DataFrame, part: str, group: list[str], local: str) -> DataFrame:
    """What the first and the last group of each task need to know of other tasks.

    Only these can go on in another task. For each of them: the number of the
    group's rows in earlier tasks, its last row there and its first row in a
    later task."""
    row = F.struct(*group, local, "_pw_carried")
    ends = rows.groupBy(part).agg(F.min(row).alias("first"), F.max(row).alias("last"))
    edge = F.explode(F.array(F.struct(F.lit(0).alias("is_last"), F.col("first").alias("row")),
                             F.struct(F.lit(1).alias("is_last"), F.col("last").alias("row"))))
    flat = ends.select(part, edge.alias("e")).select(
        part, "e.is_last", *[F.col("e.row")[g].alias(g) for g in group],
        F.col("e.row")[local].alias(local), F.col("e.row")["_pw_carried"].alias("carried"))
    along = Window.partitionBy(*group).orderBy(part, "is_last")
    first, last = F.col("is_last") == 0, F.col("is_last") == 1
    known = flat.select(
        part, *group,
        F.when(first, F.sum(F.when(last, F.col(local))).over(along)).alias("before"),
        F.when(first, F.lag("carried").over(along)).alias("previous"),
        F.when(last, F.lead("carried").over(along)).alias("following"))
    return known.groupBy(F.col(part).alias("_e_part"), *[F.col(g).alias(f"_e_{g}") for g in group]).agg(
        F.max("before").alias("_e_before"), F.max("previous").alias("_e_previous"),
        F.max("following").alias("_e_following"))


def last_known(df: DataFrame, group: list[str], order: list[Column], value: str, partitions: int | None = None) -> DataFrame:
    """Fill NULLs of ``value`` with what the group's rows before last held, under ``order``
    (a total order inside each group). NULL stays where nothing came before.

    This joins events to the state valid at their time: rows of both kinds go into one
    table, of which only the states have a ``value``. No group has to fit in one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, row = "_lk_part", "_lk_row"
    ranged = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], *order) \
        .withColumn(part, F.spark_partition_id())
    piece = Window.partitionBy(part, *group).orderBy(*order)
    filled = ranged.withColumns({
        row: F.row_number().over(piece),
        value: F.last(value, ignorenulls=True).over(piece.rowsBetween(Window.unboundedPreceding, 0))})
    storage_root(spark)
    filled = filled.checkpoint(eager=True)

    # A group that goes on in a task is the first one there and the last one in the task before.
    ends = filled.groupBy(part).agg(F.min(F.struct(*group)).alias("first"), F.max(F.struct(*group, row, value)).alias("last"))
    first = ends.select(part, F.lit(0).alias("is_last"), "first.*").withColumn(value, F.lit(None).cast(df.schema[value].dataType))
    last = ends.select(part, F.lit(1).alias("is_last"), "last.*").drop(row)
    earlier = Window.partitionBy(*group).orderBy(part, "is_last").rowsBetween(Window.unboundedPreceding, -1)
    known = first.unionByName(last).withColumn("_lk_before", F.last(value, ignorenulls=True).over(earlier)).filter("is_last = 0") \
        .filter("_lk_before IS NOT NULL").select(F.col(part).alias("_lk_p"), *[F.col(g).alias(f"_lk_{g}") for g in group], "_lk_before")
    same_piece = filled[part] == known["_lk_p"]
    for g in group:
        same_piece &= filled[g].eqNullSafe(known[f"_lk_{g}"])
    joined = filled.join(F.broadcast(known), same_piece, "left")  # one row per task at most
    return joined.select(*[F.coalesce(filled[c], "_lk_before").alias(c) if c == value else filled[c] for c in df.columns])


def running_total(df: DataFrame, order: list[Column], amount: str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows strictly before each row
    under ``order`` (a total order), without ordering all rows in one task.
    Rows are range-partitioned by ``order``; each task sums its own rows, and
    a table with one row per task supplies the totals of earlier tasks."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = "_rt_part"
    ranged = df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id())
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rt_local", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    storage_root(spark)
    local = local.checkpoint(eager=True)
    per_task = local.groupBy(part).agg(F.sum(amount).alias("_rt_task"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(F.col(part).alias("_rt_p"),
                              F.coalesce(F.sum("_rt_task").over(earlier), F.lit(0)).alias("_rt_offset"))
    # One row per task: a table whose size is bounded by the partition count.
    joined = local.join(F.broadcast(offsets), local[part] == offsets["_rt_p"])
    return joined.withColumn(name, (F.col("_rt_offset") + F.col("_rt_local")).cast("long")) \
        .drop(part, "_rt_p", "_rt_local", "_rt_offset")


def rank_by_value(df: DataFrame, value: str, name: str, descending: bool = True) -> DataFrame:
    """Add ``name``: SQL ``RANK()`` of ``value`` over all rows, NULLs last; equal
    values share a rank and the next rank skips."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rv_n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    before = running_total(counts, [order], "_rv_n", "_rv_before")
    ranks = before.select(F.col(value).alias("_rv_value"), (F.col("_rv_before") + F.lit(1)).cast("long").alias(name))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rv_value"]), "left")
    return joined.drop("_rv_value")
