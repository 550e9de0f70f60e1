"""How many accounts posted, and how many posts they made, in any range of days.

Distinct counts of days can't be added up: an account that posts on two days counts once. So
each day keeps two HyperLogLog sketches of some kilobytes, which can be merged. Merging the same
posts twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Logarithm of a sketch's number of registers: a standard error of about 0.8 %.
PRECISION = 14


def summarise_days(posts: DataFrame) -> DataFrame:
    """One row per UTC day of creation, with sketches of its accounts and its posts."""
    # Sketches pass over empty text, which is a name like any other here.
    name = F.concat(F.lit("@"), "owner_username")
    return posts.filter("created_at IS NOT NULL").groupBy(F.to_date("created_at").alias("date")).agg(
        F.hll_sketch_agg(name, PRECISION).alias("accounts"), F.hll_sketch_agg("post_id", PRECISION).alias("posts"))


def rolling_reach(days: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Estimated distinct accounts and posts of the ``short`` and ``long`` ranges of calendar
    days that end on each day with a summary. A day may have several summaries.

    Each summary goes to all days whose range it is in, so the work is spread over the days.
    """
    ends = F.explode(F.sequence("date", F.date_add("date", long - 1))).alias("end")
    in_range = days.select("date", ends, "accounts", "posts")
    recent = F.datediff("end", "date") < short
    merged = lambda column: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(column)), F.lit(0)).cast("double")
    return in_range.groupBy("end").agg(
        merged(F.when(recent, F.col("accounts"))).alias(f"accounts_{short}d"), merged("accounts").alias(f"accounts_{long}d"),
        merged(F.when(recent, F.col("posts"))).alias(f"posts_{short}d"), merged("posts").alias(f"posts_{long}d"),
        F.max(F.col("date") == F.col("end")).alias("has_posts")).filter("has_posts").drop("has_posts").withColumnRenamed("end", "date")
