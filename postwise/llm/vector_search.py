"""Exact nearest neighbours by inner product, for a stated set of queries.

Vectors are dealt into shards and queries into tiles. Each task multiplies one tile by
one shard as matrices and keeps the best few of each query. The short lists of a query
are then merged over a tree of shards, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integers up to here are exact as doubles.
EXACT = 1 << 53


def quantized(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down, as doubles; null for vectors that are
    null or have a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products of integer vectors, exact whatever their size."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    exact = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return exact(queries) @ exact(vectors).T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        found = np.flatnonzero(scores >= least)
    else:
        found = np.arange(len(scores))
    return found[np.lexsort((ids[found], -scores[found]))][:k]


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192,
                   tile_rows: int = 8192, fan_in: int = 16) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``vector``, doubles that hold integers. A query is no
    neighbour of its own id. Null vectors take no part, nor do vectors of another length
    than the query's. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, which has to
    fit in 64 bits. Each vector is sent once for every ``tile_rows`` queries, so larger tiles
    shuffle less; a task holds one tile and one shard.
    """
    whole = vectors.filter("vector is not null").select("vec_id", "vector", is_query.alias("is_query"))
    sizes = whole.agg(F.count("*"), F.count_if(F.col("is_query"))).first()
    shards, tiles = -(-sizes[0] // shard_rows) or 1, -(-sizes[1] // tile_rows) or 1
    part = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = whole.select("vec_id", "vector", part("shard", shards).alias("shard"), every(tiles).alias("tile"))
    queries = whole.filter("is_query").select("vec_id", "vector", part("tile", tiles).alias("tile"), every(shards).alias("shard"))

    def multiplied(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        for length, own in left.groupby(left["vector"].map(len)):
            others = right[right["vector"].map(len) == length]
            if len(others):
                ids, matrix = others["vec_id"].to_numpy(), np.stack(others["vector"])
                # Some queries at a time, since their scores take more room than the vectors.
                for some in (own[i:i + 512] for i in range(0, len(own), 512)):
                    for query, row in zip(some["vec_id"], inner_products(np.stack(some["vector"]), matrix)):
                        other = ids != query
                        found = best(row[other], ids[other], k)
                        out += [(query, right["shard"].iat[0], v, s) for v, s in zip(ids[other][found], row[other][found])]
        return pd.DataFrame(out, columns=["query_id", "shard", "vec_id", "score"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    lists = (queries.groupBy("tile", "shard").cogroup(candidates.groupBy("tile", "shard"))
             .applyInPandas(multiplied, f"query_id {kind}, shard int, vec_id {kind}, score long"))
    entry = F.struct((-F.col("score")).alias("low"), "vec_id")
    lists = lists.groupBy("query_id", "shard").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("top"))
    while True:
        shards = -(-shards // fan_in)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / fan_in).cast("int").alias("shard")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("top").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.low")).alias("score"))
