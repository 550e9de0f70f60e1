"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.sources.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the edges ``a``, ``b``.

    Each round first ties every node's larger neighbours, then its smaller ones, to the
    least node it knows. The edges end up as one star per component after about as many
    rounds as the logarithm of its size. Only a checksum of the edges reaches the driver.
    """
    a, b = F.col("a"), F.col("b")
    edges, before = stored(edges.filter(a != b).select("a", "b").distinct(), "edges"), None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("least"))
        larger = both.filter(b > a).join(least, "a").select(b.alias("a"), F.col("least").alias("b"))
        # Every edge now leads from a node to a smaller one.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(b.alias("a"), F.col("least").alias("b")).filter(a != b)
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(a.alias("node"), b.alias("component")).unionByName(
        edges.select(b.alias("node"), b.alias("component")).distinct())
