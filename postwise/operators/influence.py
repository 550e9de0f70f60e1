"""Influence of accounts in the mention network: PageRank weighted by the number of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwise.sources.tables import stored


def mention_edges(mentions: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``share``, the part of all mentions by ``source`` that name
    ``target``. A post counts once for each name. Self-mentions and posts by unknown accounts are left out."""
    weights = mentions.filter(F.col("username") != F.col("mentioned_name")).groupBy(
        F.col("username").alias("source"), F.col("mentioned_name").alias("target")).agg(F.count_distinct("post_id").alias("n"))
    weights = stored(weights, "mention_weights")
    totals = weights.groupBy("source").agg(F.sum("n").alias("total"))
    return weights.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def mention_influence(mentions: DataFrame, damping: float = 0.85, error: float = 2e-4) -> DataFrame:
    """Each name in the network with the number of names that mention it and its PageRank.

    What arrives at names that mention nobody is spread over all names evenly, like the part
    ``1 - damping``. Such even parts only scale the ranks, so they are left out until the end:
    every name starts with 1 and passes ``damping`` of what it gets on, step by step, and the
    sums are scaled to add up to 1. Once no name gets more than ``r`` times what it got in the
    step before, with ``r`` below 1, that holds for all later steps, and what is still to come
    is at most ``r / (1 - r)`` times the last step. Steps end when that is below ``error`` of
    every rank, or else when all names together have less than that to come, which also ends
    when accounts pass the same ranks round in a circle. Only these figures reach the driver. Edges
    and ranks are joined in a shuffle, in which a name with very many edges can be split over tasks.
    """
    edges = stored(mention_edges(mentions), "mention_edges")
    names = edges.select(F.col("source").alias("name")).unionByName(edges.select(F.col("target").alias("name"))).distinct()
    ranks = stored(names.select("name", F.lit(1.0).alias("got"), F.lit(1.0).alias("rank")), "mention_ranks")
    while True:
        passed = edges.join(ranks, F.col("source") == F.col("name")).groupBy(F.col("target").alias("name")).agg(
            (damping * F.sum(F.col("share") * F.col("got"))).alias("next"))
        following = F.coalesce("next", F.lit(0.0))
        ranks = stored(ranks.join(passed, "name", "left").select(
            "name", F.col("got").alias("before"), following.alias("got"), (F.col("rank") + following).alias("rank")), "mention_ranks")
        slowest, last, total = ranks.agg(
            F.max(F.expr("got / nullif(before, 0)")), F.max(F.col("got") / F.col("rank")), F.sum("got")).first()
        if not last or slowest < 1 and last * slowest / (1 - slowest) < error or total * damping / (1 - damping) < error:
            break
        ranks = ranks.drop("before")
    total = ranks.agg(F.sum("rank")).first()[0]
    mentioned = edges.groupBy(F.col("target").alias("name")).agg(F.count("*").alias("mentioned_by"))
    return ranks.join(mentioned, "name", "left").select(
        F.col("name").alias("account_name"), F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"),
        (F.col("rank") / F.lit(total)).alias("influence"))
