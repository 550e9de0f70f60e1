"""Data-quality checks as Spark jobs.

Row checks return the violating rows. Declared checks (not-null, unique,
accepted values) on one table are summarised in a single aggregate pass plus
one grouped count per unique column, and come back as one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwise.operators.staging import ts_lit

CHECK_COLUMNS = ["column_name", "check_name", "failures", "status"]


@dataclass
class Declared:
    """Declared checks for one table."""

    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    accepted_values: dict[str, list[str]] = field(default_factory=dict)


# Declared checks of the KPI outputs.
POST_PERFORMANCE_CHECKS = Declared(
    not_null=["post_id", "owner_username", "likes_count", "comments_count", "total_engagement",
              "engagement_rate", "viral_score", "performance_tier"],
    unique=["post_id"],
    accepted_values={"performance_tier": ["Viral", "High", "Medium", "Low"]},
)
ACCOUNT_METRICS_CHECKS = Declared(
    not_null=["account_sk", "owner_username", "total_posts", "avg_likes", "avg_comments",
              "avg_engagement_rate", "total_likes", "total_comments", "total_reach",
              "avg_reach_per_post", "post_frequency_per_week", "performance_tier"],
    unique=["owner_username"],
    accepted_values={"performance_tier": ["High", "Medium", "Low"]},
)
DAILY_TRENDS_CHECKS = Declared(
    not_null=["date", "total_posts", "total_likes", "total_comments", "total_engagement"],
    unique=["date"],
    accepted_values={"engagement_vs_avg": ["Above Average", "Below Average", "Average"],
                     "trend_direction": ["Up", "Down", "Stable", "New"]},
)
ENVELOPE_CHECKS = Declared(
    not_null=["_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_loaded_at"],
    unique=["_airbyte_raw_id"],
)


def _status(failures):
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row count of distinct non-NULL values that occur more than once."""
    dup = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def declared_checks(df: DataFrame, checks: Declared) -> DataFrame:
    """One row per declared check: column_name, check_name, failures, status."""
    spark = df.sparkSession
    exprs = []
    labels = []
    for c in checks.not_null:
        exprs.append(F.count_if(F.col(c).isNull()).cast("long"))
        labels.append((c, "not_null"))
    for c, values in checks.accepted_values.items():
        exprs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).cast("long"))
        labels.append((c, "accepted_values"))
    parts = []
    if exprs:
        row = df.agg(*[e.alias(f"_c{i}") for i, e in enumerate(exprs)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(name).alias("check_name"),
                     F.col(f"_c{i}").alias("failures"))
            for i, (col, name) in enumerate(labels)]))
        parts.append(row.select(stacked.alias("s")).select("s.*"))
    for c in checks.unique:
        parts.append(unique_failures(df, c).select(
            F.lit(c).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    if not parts:
        schema = T.StructType([T.StructField("column_name", T.StringType()),
                               T.StructField("check_name", T.StringType()),
                               T.StructField("failures", T.LongType())])
        parts.append(spark.createDataFrame([], schema))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", _status(F.col("failures"))).select(*CHECK_COLUMNS)


def source_envelope_checks(feeds: dict[str, DataFrame]) -> DataFrame:
    """Not-null and unique checks on envelope columns, per named feed."""
    parts = [declared_checks(df, ENVELOPE_CHECKS).select(F.lit(name).alias("source"), *CHECK_COLUMNS)
             for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def engagement_rate_bounds(fact: DataFrame) -> DataFrame:
    """Fact rows with a rate below 0 or above 1 (error)."""
    r = F.col("engagement_rate")
    return fact.filter((r < 0) | (r > 1)).select("post_id", "engagement_rate")


def total_engagement_formula(fact: DataFrame) -> DataFrame:
    """Fact rows whose total differs from likes plus comments (error)."""
    t, l, c = F.col("total_engagement"), F.col("likes_count"), F.col("comments_count")
    return fact.filter(t.isNotNull() & l.isNotNull() & c.isNotNull() & (t != l + c)) \
        .select("post_id", "total_engagement", "likes_count", "comments_count")


def rank_uniqueness(performance: DataFrame) -> DataFrame:
    """Account and rank pairs occurring more than once (warn)."""
    return performance.groupBy("owner_username", "rank_within_account") \
        .agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def account_sanity(metrics: DataFrame) -> DataFrame:
    """Accounts with no posts or a negative mean rate (error)."""
    return metrics.filter((F.col("total_posts") == 0) | (F.col("avg_engagement_rate") < 0)) \
        .select("owner_username", "total_posts", "avg_engagement_rate")


def date_gaps(trends: DataFrame) -> DataFrame:
    """Gaps of more than one day in the daily series (info). One row per day,
    so the ordered window is small."""
    w = Window.orderBy(F.col("date").asc_nulls_first())
    df = trends.select("date").withColumn("prev_date", F.lag("date").over(w)) \
        .withColumn("days_gap", F.datediff("date", "prev_date").cast("long"))
    return df.filter(F.col("date").isNotNull() & (F.col("days_gap") > 1))


def fact_missing_keys(fact: DataFrame) -> DataFrame:
    """Fact rows whose post, account or date key did not resolve."""
    flags = {"no_post_sk": F.col("post_sk").isNull(), "no_account_sk": F.col("account_sk").isNull(),
             "no_date_sk": F.col("timestamp_sk").isNull()}
    return fact.select("post_id", *[v.alias(k) for k, v in flags.items()]) \
        .filter(F.col("no_post_sk") | F.col("no_account_sk") | F.col("no_date_sk"))


def orphans(relation: str, child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value."""
    kids = child.select(F.col(child_col).alias("child_value")).filter(F.col("child_value").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias("child_value"))
    return kids.join(parents, "child_value", "left_anti").select(F.lit(relation).alias("relation"), "child_value")


def key_collisions(dimension: str, df: DataFrame, key: str, name: str) -> DataFrame:
    """Names and the number of keys shared by two or more distinct names."""
    names = df.select(key, name).filter(F.col(name).isNotNull()).distinct()
    per_key = names.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("names"),
                         F.count_if(F.col("_n") > 1).cast("long").alias("collisions"))
    return totals.select(F.lit(dimension).alias("dimension"), "names", "collisions",
                         _status(F.col("collisions")).alias("status"))


# Freshness limits on the age of a feed's newest load, in hours.
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def freshness(feeds: dict[str, DataFrame], as_of, warn_hours: float = FRESHNESS_WARN_HOURS,
              error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Age of each feed's newest load and pass, warn or error."""
    parts = []
    for name, df in feeds.items():
        m = df.agg(F.max("_airbyte_loaded_at").alias("max_loaded_at"))
        age = (F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("max_loaded_at"))) / F.lit(3_600_000_000.0)
        parts.append(m.select(F.lit(name).alias("source"), "max_loaded_at", age.alias("age_hours")))
    out = reduce(DataFrame.unionByName, parts)
    a = F.col("age_hours")
    status = (F.when(a.isNull() | (a > error_hours), F.lit("error"))
              .when(a > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))
    return out.withColumn("status", status)


def totals_reconcile(fact: DataFrame, metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """Likes, comments and engagement summed three ways must agree. Each
    source is stacked into (measure, side, value) rows, summed per measure and
    side, and pivoted into one column per side."""
    def stacked(df: DataFrame, side: str, likes: str, comments: str, engagement: str) -> DataFrame:
        pairs = F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(c).cast("long").alias("value"))
            for m, c in (("likes", likes), ("comments", comments), ("engagement", engagement))]))
        return df.select(pairs.alias("p")).select("p.*").withColumn("side", F.lit(side))
    sides = ["fact_total", "accounts_total", "days_total"]
    long = stacked(fact, sides[0], "likes_count", "comments_count", "total_engagement") \
        .unionByName(stacked(metrics, sides[1], "total_likes", "total_comments", "total_reach")) \
        .unionByName(stacked(trends, sides[2], "total_likes", "total_comments", "total_engagement"))
    out = long.groupBy("measure").pivot("side", sides).agg(F.sum("value"))
    out = out.select("measure", *[F.col(s).cast("long").alias(s) for s in sides])
    same = (F.col("fact_total").eqNullSafe(F.col("accounts_total"))
            & F.col("fact_total").eqNullSafe(F.col("days_total")))
    return out.withColumn("status", F.when(same, F.lit("pass")).otherwise(F.lit("fail")))


@dataclass
class CheckResult:
    """A row check: its violating rows, counted in the report."""

    name: str
    severity: str
    table: str
    failures: DataFrame


@dataclass
class DeclaredResult:
    """A table's declared checks, summarised in one pass by :func:`declared_checks`."""

    table: str
    severity: str
    summary: DataFrame


def check_report(results: list, spark: SparkSession) -> DataFrame:
    """Check name, table, severity, failure count and status per check. A
    failure of an error check is 'error', of a warn check 'warn', of an info
    check 'info'."""
    parts = []
    for r in results:
        if isinstance(r, DeclaredResult):
            parts.append(r.summary.select(
                F.concat_ws("_", F.col("check_name"), F.col("column_name")).alias("check_name"),
                F.lit(r.table).alias("table_name"), F.lit(r.severity).alias("severity"), "failures"))
        else:
            n = r.failures.agg(F.count(F.lit(1)).cast("long").alias("failures"))
            parts.append(n.select(F.lit(r.name).alias("check_name"), F.lit(r.table).alias("table_name"),
                                  F.lit(r.severity).alias("severity"), "failures"))
    out = reduce(DataFrame.unionByName, parts)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("status", status)
