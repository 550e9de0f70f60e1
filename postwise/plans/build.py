"""The whole build, in dependency order, then the checks.

Dimensions, fact, bridges and metric history are written as stored tables
(each whole or not at all); KPI models and reports are computed from the
stored tables, not from the feeds again, and published as temporary views.
After the build the checks run; a failing error-severity check marks the run
failed in the table and view ``build_status``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwise.operators import facts, quality
from postwise.operators.bridges import HASHTAGS, MENTIONS
from postwise.operators.staging import ts_lit
from postwise.plans import incremental
from postwise.plans.models import AS_OF, Models
from postwise.sources.envelope import FEEDS
from postwise.sources.tables import read_table, replace_table, stored

STORED = ["dim_posts", "dim_accounts", "dim_locations", "dim_dates", "engagement_fact",
          "metric_history", "hashtag_bridge", "mention_bridge", "dim_hashtags"]
VIEWS = ["post_performance", "account_metrics", "daily_trends", "posts_kpi_report",
         "accounts_kpi_report", "trends_kpi_report"]


@dataclass
class BuildResult:
    row_counts: DataFrame
    checks: DataFrame
    freshness: DataFrame
    failed: bool
    tables: dict[str, str]


def orphans(m: Models, mentions: DataFrame) -> dict[str, DataFrame]:
    """For each relationship between stored tables, the values without a partner."""
    posts = stored(m.unified_posts.select("post_id"), "known_posts")
    tags = stored(m.hashtag_bridge.select("post_id", "hashtag_id"), "tagged_posts")
    links = {
        "hashtag_post": (tags, "post_id", posts, "post_id"),
        "hashtag_tag": (tags, "hashtag_id", m.dim_hashtags, "hashtag_id"),
        "mention_post": (mentions, "post_id", posts, "post_id"),
        "mention_account": (mentions, "mentioned_account_id", m.dim_accounts, "account_sk"),
        "metric_post": (m.metric_history, "post_id", posts, "post_id"),
    }
    return {name: quality.orphans(name, *link) for name, link in links.items()}


def key_collisions(m: Models) -> dict[str, DataFrame]:
    """For each dimension with hashed names, its names and the keys that two of them share."""
    keys = {"account": (m.dim_accounts, "account_sk", "account_username"),
            "location": (m.dim_locations, "location_id", "location_name"),
            "hashtag": (m.dim_hashtags, "hashtag_id", "hashtag_name")}
    return {name: quality.key_collisions(name, *key) for name, key in keys.items()}


def check_report(m: Models) -> DataFrame:
    """All checks over the feeds, the stored tables and the KPI models.

    Errors are rows that contradict a definition. References without a partner are
    warnings, since accounts are mentioned that never posted and feeds cover different posts.
    KPI rows are computed once and stored with the columns that the checks read.
    """
    performance = stored(m.post_performance.select(
        *quality.POST_PERFORMANCE_CHECKS.not_null, "rank_within_account"), "checked_performance")
    metrics, trends = stored(m.account_metrics, "checked_accounts"), stored(m.daily_trends, "checked_days")
    declared = [(name, m.feed(name), quality.ENVELOPE_CHECKS) for name in FEEDS] + [
        ("post_performance", performance, quality.POST_PERFORMANCE_CHECKS),
        ("account_metrics", metrics, quality.ACCOUNT_METRICS_CHECKS),
        ("daily_trends", trends, quality.DAILY_TRENDS_CHECKS)]
    ages = {name: quality.freshness({name: m.feed(name)}, m.as_of) for name in FEEDS}
    rows = [
        *[("too_old", "error", name, age.filter("status = 'error'")) for name, age in ages.items()],
        *[("getting_old", "warn", name, age.filter("status = 'warn'")) for name, age in ages.items()],
        ("engagement_rate_bounds", "error", "engagement_fact", quality.engagement_rate_bounds(m.fact)),
        ("total_engagement_formula", "error", "engagement_fact", quality.total_engagement_formula(m.fact)),
        ("missing_keys", "warn", "engagement_fact", quality.fact_missing_keys(m.fact)),
        ("rank_uniqueness", "warn", "post_performance", quality.rank_uniqueness(performance)),
        ("account_sanity", "error", "account_metrics", quality.account_sanity(metrics)),
        ("date_gaps", "info", "daily_trends", quality.date_gaps(trends)),
        ("totals_reconcile", "error", "engagement_fact",
         quality.totals_reconcile(m.fact, metrics, trends).filter("status = 'fail'")),
        *[("key_collisions", "error", f"dim_{name}s", found.filter("collisions > 0"))
          for name, found in key_collisions(m).items()],
        *[(f"relationship_{name}", "warn", "metric_history" if name == "metric_post" else f"{name.split('_')[0]}_bridge", found)
          for name, found in orphans(m, m.mention_bridge).items()],
    ]
    return quality.check_report(
        [quality.DeclaredResult(name, "error", quality.declared_checks(df, checks)) for name, df, checks in declared]
        + [quality.CheckResult(*row) for row in rows], m.spark)


def full_build(spark: SparkSession, data_dir: str, target_root: str, as_of=AS_OF,
               feeds: dict[str, DataFrame] | None = None, add: bool = False) -> BuildResult:
    """Build everything from the three landing feeds under ``target_root``.

    With ``add``, as in a daily run, metric history and bridges keep their stored rows and
    only get new ones; dimensions and fact are replaced either way. ``feeds`` may give
    other rows than the files in ``data_dir``.
    """
    m = Models(spark, data_dir, as_of, feeds, persist=True, materialize=True, store_root=target_root)
    paths = {name: f"{target_root.rstrip('/')}/{name}" for name in STORED}
    replace_table(m.dim_posts, paths["dim_posts"])
    replace_table(m.dim_accounts, paths["dim_accounts"])
    replace_table(m.dim_locations, paths["dim_locations"])
    replace_table(m.dim_dates, paths["dim_dates"])
    dims = {n: read_table(spark, paths[n]) for n in ["dim_posts", "dim_accounts", "dim_dates"]}
    fact = facts.engagement_fact(m.staged_clean, dims["dim_posts"], dims["dim_accounts"],
                                 dims["dim_dates"], as_of)
    replace_table(fact, paths["engagement_fact"])
    if add:
        incremental.append_metrics(m.staged_clean, paths["metric_history"], as_of)
    else:
        replace_table(m.metric_history.select(*facts.METRIC_COLUMNS), paths["metric_history"])
    load = incremental.load_bridge if add else incremental.full_refresh_bridge
    load(m.curated_posts, HASHTAGS, "hashtag_id", paths["hashtag_bridge"], as_of)
    load(m.curated_posts, MENTIONS, "mentioned_account_id", paths["mention_bridge"], as_of)
    replace_table(m.dim_hashtags, paths["dim_hashtags"])

    built = Models.from_build(spark, target_root, data_dir, as_of, feeds)
    views = {
        "post_performance": built.post_performance, "account_metrics": built.account_metrics,
        "daily_trends": built.daily_trends, "posts_kpi_report": built.posts_report,
        "accounts_kpi_report": built.accounts_report, "trends_kpi_report": built.trends_report,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    counts = [(name, read_table(spark, paths[name]).count()) for name in STORED] + \
             [(name, spark.table(name).count()) for name in VIEWS]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    row_counts = spark.createDataFrame([(n, int(c)) for n, c in counts], schema)

    checks = stored(check_report(built), "check_report")
    failed = checks.filter("status = 'error'").limit(1).count() > 0
    status = checks.agg(F.count_if(F.col("status") == "error").alias("failed_checks"),
                        F.lit(failed).alias("failed"), ts_lit(as_of).alias("as_of"))
    replace_table(status, f"{target_root.rstrip('/')}/build_status")
    status.createOrReplaceTempView("build_status")
    fresh = quality.freshness({name: m.feed(name) for name in FEEDS}, as_of)
    m.release()
    return BuildResult(row_counts, checks, fresh, failed, tables=paths)


def changed_rows(before: DataFrame, after: DataFrame, ignored: list[str]) -> DataFrame:
    """One row with the numbers of rows before and after, and of those without an equal row on
    the other side. NULL equals NULL; ``ignored`` columns don't count."""
    compared = [c for c in before.columns if c not in ignored]
    sides = before.select(*compared, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*compared, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    rows = sides.groupBy(*compared).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    total = lambda column, where="true": F.coalesce(F.sum(F.when(F.expr(where), F.col(column))), F.lit(0).cast("long"))
    return rows.agg(total("_old").alias("rows_before"), total("_new").alias("rows_after"),
                    total("_old", "_new = 0").alias("rows_removed"), total("_new", "_old = 0").alias("rows_added"))


def withdraw_load(spark: SparkSession, data_dir: str, target_root: str, start, end, as_of=AS_OF) -> DataFrame:
    """Correct the build under ``target_root`` as if deliveries loaded from ``start`` to before
    ``end`` had never landed.

    An older delivery may come back where a withdrawn one had replaced it, and the stored tables
    don't hold it, so they are built again from the deliveries that remain. Each is switched
    whole, and the checks run on the result. The feeds stay as they are. Returns for each table
    how many rows it had and has, and how many went and came.
    """
    m, paths = Models(spark, data_dir, as_of), {name: f"{target_root.rstrip('/')}/{name}" for name in STORED}
    loaded = F.col("_airbyte_loaded_at")
    kept = F.coalesce((loaded < ts_lit(start)) | (loaded >= ts_lit(end)), F.lit(True))
    before = {name: read_table(spark, path) for name, path in paths.items()}
    full_build(spark, data_dir, target_root, as_of, feeds={name: m.feed(name).filter(kept) for name in FEEDS})
    changes = [
        changed_rows(before[name], read_table(spark, path), ["loaded_at", *["updated_at"] * (name == "dim_posts")])
        .select(F.lit(name).alias("table_name"), "*") for name, path in paths.items()]
    return reduce(DataFrame.unionByName, changes)
