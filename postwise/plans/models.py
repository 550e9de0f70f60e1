"""The model graph: landing feeds to staging, dimensions, fact, KPIs and reports.

:class:`Models` builds each model lazily, once, as a DataFrame over the
feeds. Downstream models reuse the same DataFrame objects, so a plan that
needs a model twice names it once.

Staged feeds and the fact are each read by several later models
(dimensions are one cheap scan of the staged feed). A DataFrame used in two branches of one plan is recomputed in each,
and KPI layers stacked on the fact multiply that. So, as stored tables in
the warehouse the models describe, they are written once as Parquet under
the session's checkpoint folder and read back (``materialize=True``, the
default): every later plan starts from a columnar scan with column pruning
and predicate pushdown, and lineage stays short. ``persist=True`` also keeps
them in executor storage.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from postwise.operators import bridges, dimensions, facts, kpis, reports, staging
from postwise.sources.envelope import CLEAN_FEED, CURATED_FEED, RAW_FEED, read_feed, set_reading_rules
from postwise.sources.tables import new_location, read_table, replace_table

# Default run clock and the boundary between first and second incremental run.
AS_OF = dt.datetime(2025, 9, 8, 0, 0, 0)
SPLIT_AT = dt.datetime(2025, 6, 1, 0, 0, 0)
# Load times, from the first to before the second, of the deliveries that are withdrawn by default.
FAULTY_WEEK = dt.datetime(2025, 8, 11), dt.datetime(2025, 8, 18)


class Models:
    """Lazily built models for one set of landing feeds and one run clock."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, as_of=AS_OF,
                 feeds: dict[str, DataFrame] | None = None, persist: bool = False,
                 materialize: bool = True, store_root: str | None = None):
        set_reading_rules(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._feeds = dict(feeds or {})
        self._persist = persist
        self._kept: list[DataFrame] = []
        self._materialize = materialize
        self._store_root = store_root.rstrip("/") if store_root else None

    # Stored table name and model attribute, for tables a full build leaves behind.
    STORED_MODELS = [
        ("staged_raw", "staged_raw"), ("staged_clean", "staged_clean"), ("dim_posts", "dim_posts"),
        ("dim_accounts", "dim_accounts"), ("dim_locations", "dim_locations"), ("dim_dates", "dim_dates"),
        ("engagement_fact", "fact"), ("dim_hashtags", "dim_hashtags"), ("hashtag_bridge", "hashtag_bridge"),
        ("mention_bridge", "mention_bridge"), ("metric_history", "metric_history"), ("parsed_curated", "curated_posts"),
    ]

    @classmethod
    def from_build(cls, spark: SparkSession, build_root: str, data_dir: str | None = None,
                   as_of=AS_OF, feeds: dict[str, DataFrame] | None = None) -> "Models":
        """Models over the tables a full build stored under ``build_root``: KPI
        models and reports then start from those columnar tables and never
        re-parse the feeds. ``data_dir`` or ``feeds`` is needed only for models that read
        the feeds themselves (unified posts, history, streams)."""
        m = cls(spark, data_dir, as_of, feeds)
        root = build_root.rstrip("/")
        for table, attr in cls.STORED_MODELS:
            df = read_table(spark, f"{root}/{table}")
            if df is not None:
                m.__dict__[attr] = df
        return m

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.data_dir, name)
        return self._feeds[name]

    def _keep(self, df: DataFrame) -> DataFrame:
        if self._persist:
            self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def release(self) -> None:
        """Free the executor storage that ``persist`` took; the stored tables stay."""
        while self._kept:
            self._kept.pop().unpersist()

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        if not self._materialize:
            return self._keep(df)
        target = f"{self._store_root}/{name}" if self._store_root else new_location(self.spark, name)
        replace_table(df, target)
        return self._keep(read_table(self.spark, target, schema=df.schema))

    @property
    def raw(self) -> DataFrame:
        return self.feed(RAW_FEED)

    @property
    def clean(self) -> DataFrame:
        return self.feed(CLEAN_FEED)

    @property
    def curated(self) -> DataFrame:
        return self.feed(CURATED_FEED)

    @cached_property
    def staged_raw(self) -> DataFrame:
        return self._stage(staging.stage_raw_posts(self.raw, self.as_of), "staged_raw")

    @cached_property
    def staged_clean(self) -> DataFrame:
        return self._stage(staging.stage_clean_posts(self.clean, self.as_of), "staged_clean")

    @cached_property
    def dim_posts(self) -> DataFrame:
        return dimensions.dim_posts(self.staged_raw, self.as_of)

    @cached_property
    def dim_accounts(self) -> DataFrame:
        return dimensions.dim_accounts(self.staged_raw, self.as_of)

    @cached_property
    def dim_locations(self) -> DataFrame:
        return dimensions.dim_locations(self.staged_raw, self.as_of)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dimensions.dim_dates(self.staged_raw, self.as_of)

    def stage_feeds(self) -> None:
        """Materialize both staged feeds. They are independent, so their jobs
        are submitted from two threads and run side by side on the cluster."""
        if "staged_raw" in self.__dict__ or "staged_clean" in self.__dict__ or not self._materialize:
            return
        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(lambda: self.staged_raw), pool.submit(lambda: self.staged_clean)]:
                f.result()

    @cached_property
    def fact(self) -> DataFrame:
        self.stage_feeds()
        return self._stage(facts.engagement_fact(
            self.staged_clean, self.dim_posts, self.dim_accounts, self.dim_dates, self.as_of), "engagement_fact")

    @cached_property
    def post_performance(self) -> DataFrame:
        return kpis.post_performance(self.fact, self.dim_posts)

    @cached_property
    def account_metrics(self) -> DataFrame:
        return kpis.account_metrics(self.fact, self.dim_posts, self.as_of)

    @cached_property
    def daily_trends(self) -> DataFrame:
        return kpis.daily_trends(self.fact, self.dim_dates)

    @cached_property
    def posts_report(self) -> DataFrame:
        return reports.posts_report(self.post_performance, self.dim_posts)

    @cached_property
    def accounts_report(self) -> DataFrame:
        return reports.accounts_report(self.account_metrics)

    @cached_property
    def trends_report(self) -> DataFrame:
        return reports.trends_report(self.daily_trends)

    @cached_property
    def curated_posts(self) -> DataFrame:
        """The curated feed, parsed once for posts, tags and mentions."""
        return self._stage(staging.parse_curated(self.curated), "parsed_curated")

    @cached_property
    def unified_posts(self) -> DataFrame:
        return staging.unify_posts(self.raw, self.curated_posts, self.as_of)

    @cached_property
    def dim_hashtags(self) -> DataFrame:
        return bridges.dim_hashtags(self.curated_posts, self.as_of)

    @cached_property
    def hashtag_bridge(self) -> DataFrame:
        return bridges.with_clock(bridges.hashtag_pairs(self.curated_posts), self.as_of)

    @cached_property
    def mention_bridge(self) -> DataFrame:
        return bridges.with_clock(bridges.mention_pairs(self.curated_posts), self.as_of)

    @cached_property
    def metric_history(self) -> DataFrame:
        """Full refresh of the metric history: one row per staged snapshot."""
        return facts.metric_rows(self.staged_clean, staging.ts_lit(self.as_of))
