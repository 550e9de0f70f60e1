"""Analyses over the star schema and bridges: per-account, per-tag, per-place
and per-cohort engagement, anomalies, a short forecast, audience segments,
mention communities and approximate counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwise.functions.numeric import exact_rate_mean, round_ratio
from postwise.operators.bridges import MENTIONS, element_rows
from postwise.operators.components import connected_components
from postwise.sources.tables import stored


def account_post_stats(fact: DataFrame) -> DataFrame:
    """Each fact row with its account's unrounded means and maximum
    engagement. Statistics are one grouped aggregate joined back on the
    account key, so a very large account is combined on the map side. They
    are stored, so that both sides of the join are shuffled for it and a busy account
    can be split. Rows without a key have no statistics and stay out of the join."""
    known = F.col("account_sk").isNotNull()
    stats = fact.filter(known).groupBy("account_sk").agg(
        F.avg("likes_count").alias("avg_likes_per_post"),
        F.avg("comments_count").alias("avg_comments_per_post"),
        F.avg("total_engagement").alias("avg_total_engagement"),
        F.max("total_engagement").alias("max_engagement_for_account"))
    joined = fact.filter(known).join(stored(stats, "account_stats"), "account_sk").unionByName(fact.filter(~known), allowMissingColumns=True)
    return joined.select(
        "post_id", "account_sk", "owner_username", "total_engagement", "avg_likes_per_post",
        "avg_comments_per_post", "avg_total_engagement", "max_engagement_for_account")


def account_growth_over_time(fact: DataFrame) -> DataFrame:
    """Per account and week (Sunday to Saturday) in which it posted: mean engagement per
    post and its change against the account's latest earlier week with posts.

    Means are compared as exact fractions of sums and counts, and only then rounded.
    """
    day = F.to_date("created_at")
    weeks = fact.filter(day.isNotNull()).groupBy(
        "owner_username", F.date_sub(day, F.dayofweek(day) - 1).alias("week_start")).agg(
        F.count("*").alias("posts"), F.sum(F.col("total_engagement").cast("decimal(38,0)")).alias("total"),
        F.count("total_engagement").alias("n"))
    # One row per week here, so even the busiest account has few.
    before = Window.partitionBy("owner_username").orderBy("week_start")
    weeks = weeks.select("*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("week_start", "total", "n")])
    weeks = weeks.withColumn("gain", F.expr("total * previous_n - previous_total * n"))
    first, gain = F.coalesce(F.col("previous_n") == 0, F.lit(True)), F.col("gain")
    return weeks.select(
        "owner_username", "week_start", "posts", round_ratio("total", "n", 2).alias("avg_engagement"),
        "previous_week_start", round_ratio("gain", "n * previous_n", 2).alias("engagement_change"),
        F.when(first, 0.0).otherwise(round_ratio("100 * gain", "n * previous_total", 2)).alias("growth_rate_pct"),
        F.when(first, "New").when(gain > 0, "Up").when(gain < 0, "Down").otherwise("Stable").alias("trend_direction"))


def posting_time_performance(fact: DataFrame) -> DataFrame:
    """Posts, mean engagement and mean viral score (100 is the account's own average) for
    each weekday (Sunday is 1) and hour of creation in UTC."""
    dated = fact.filter(F.col("created_at").isNotNull())
    return dated.groupBy(
        F.dayofweek("created_at").cast("long").alias("day_of_week"), F.hour("created_at").cast("long").alias("hour")).agg(
        F.count("*").alias("posts"), F.avg("total_engagement").alias("avg_engagement"),
        exact_rate_mean(F.col("viral_score"), 2).alias("avg_viral_score"))


def hashtags_used_together(bridge: DataFrame, tags: DataFrame) -> DataFrame:
    """Pairs of tags that at least one post carries together, with how many posts carry
    both and each, and the lift: how much more often they meet than if they were unrelated.

    Pairs are formed within a post and counted by tag id; texts are attached to the counts.
    """
    held = bridge.select("post_id", "hashtag_id")
    posts = held.agg(F.count_distinct("post_id")).first()[0]
    popular = held.groupBy("hashtag_id").agg(F.count("*").alias("posts")).join(
        tags.select("hashtag_id", "hashtag_name"), "hashtag_id")
    both = held.toDF("post_id", "one").join(held.toDF("post_id", "other"), "post_id").filter("one < other") \
        .groupBy("one", "other").agg(F.count("*").alias("posts_together"))
    side = lambda key: popular.select(F.col("hashtag_id").alias(key), F.struct(
        F.col("hashtag_name").alias("tag"), "posts").alias(f"of_{key}"))
    named = both.join(side("one"), "one").join(side("other"), "other").select(
        "posts_together", F.least("of_one", "of_other").alias("a"), F.greatest("of_one", "of_other").alias("b"))
    lift = F.col("posts_together").cast("double") * posts / (F.col("a.posts").cast("double") * F.col("b.posts"))
    return named.select(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b"), "posts_together",
                        F.col("a.posts").alias("posts_a"), F.col("b.posts").alias("posts_b"), lift.alias("lift"))


def hashtag_performance(bridge: DataFrame, fact: DataFrame, tags: DataFrame) -> DataFrame:
    """Posts, accounts, engagement and mean rate per hashtag."""
    joined = bridge.select("post_id", "hashtag_id").join(
        fact.select("post_id", "owner_username", "total_engagement", "engagement_rate"), "post_id")
    # A bridge pair is unique and a fact row per post is unique, so each
    # (tag, post) occurs once and counting post ids counts distinct posts.
    by_tag = joined.groupBy("hashtag_id").agg(
        F.count("post_id").alias("posts"),
        F.count_distinct("owner_username").alias("accounts"),
        F.sum("total_engagement").alias("total_engagement"),
        exact_rate_mean(F.col("engagement_rate")).alias("avg_engagement_rate"))
    return by_tag.join(tags.select("hashtag_id", "hashtag_name"), "hashtag_id").select(
        "hashtag_name", "posts", "accounts", "total_engagement", "avg_engagement_rate")


def hashtag_daily_trends(bridge: DataFrame, fact: DataFrame, tags: DataFrame) -> DataFrame:
    """Per hashtag and UTC creation day: posts carrying the tag, their total
    engagement and mean engagement rate, to see which tags rise or fade.
    Posts without a creation time are left out. Grouping by (tag, day) is a
    map-side combined aggregate, so a tag used everywhere is not one task."""
    joined = bridge.select("post_id", "hashtag_id").join(
        fact.filter(F.col("created_at").isNotNull())
        .select("post_id", F.to_date("created_at").alias("date"), "total_engagement", "engagement_rate"),
        "post_id")
    # A bridge pair and a fact row are unique per post, so each (tag, post) occurs once.
    by_day = joined.groupBy("hashtag_id", "date").agg(
        F.count("post_id").alias("posts"),
        F.sum("total_engagement").alias("total_engagement"),
        exact_rate_mean(F.col("engagement_rate")).alias("avg_engagement_rate"))
    return by_day.join(tags.select("hashtag_id", "hashtag_name"), "hashtag_id").select(
        "hashtag_name", "date", "posts", "total_engagement", "avg_engagement_rate")


def top_hashtags(bridge: DataFrame, tags: DataFrame, k: int = 20) -> DataFrame:
    """The k tags carried by the most distinct posts, ties by name; the empty tag is left out."""
    counts = bridge.groupBy("hashtag_id").agg(F.count("post_id").alias("posts"))
    named = counts.join(tags.filter(F.col("hashtag_name") != ""), "hashtag_id").select("hashtag_name", "posts")
    return named.orderBy(F.col("posts").desc(), F.col("hashtag_name").asc()).limit(k)


def mentions(curated: DataFrame, unified: DataFrame) -> DataFrame:
    """Non-empty mentions with the mentioning post's username (NULL if unknown)."""
    rows = element_rows(curated, MENTIONS).filter(F.col("text") != "") \
        .select("post_id", F.col("text").alias("mentioned_name"))
    return rows.join(unified.select("post_id", "username"), "post_id", "left")


def mentioned_accounts(curated: DataFrame, unified: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per mentioned name: mentioning posts and accounts, and whether it posted."""
    m = mentions(curated, unified)
    agg = m.groupBy("mentioned_name").agg(
        F.count_distinct("post_id").alias("mentioning_posts"),
        F.count_distinct("username").alias("mentioning_accounts"))
    posted = accounts.select(F.col("account_username").alias("mentioned_name"), F.lit(True).alias("_posted"))
    return agg.join(posted, "mentioned_name", "left").select(
        "mentioned_name", "mentioning_posts", "mentioning_accounts",
        F.coalesce(F.col("_posted"), F.lit(False)).alias("has_posted"))


def location_performance(posts: DataFrame, locations: DataFrame, fact: DataFrame) -> DataFrame:
    """Posts, accounts, engagement and mean rate per location of the dimension."""
    joined = posts.filter(F.col("location_name").isNotNull()).select("post_id", "location_name") \
        .join(fact.select("post_id", "owner_username", "total_engagement", "engagement_rate"), "post_id")
    places = joined.groupBy("location_name").agg(
        F.count("post_id").alias("posts"),
        F.count_distinct("owner_username").alias("accounts"),
        F.sum("total_engagement").alias("total_engagement"),
        exact_rate_mean(F.col("engagement_rate")).alias("avg_engagement_rate"))
    return places.join(locations.select("location_name"), "location_name", "left_semi")


def account_cohorts(fact: DataFrame) -> DataFrame:
    """Accounts grouped by the month of their first post, followed through the
    months in which they post: size, active accounts, posts, engagement."""
    dated = fact.filter(F.col("created_at").isNotNull()).select(
        "owner_username", "post_id", "total_engagement",
        F.trunc(F.to_date("created_at"), "month").alias("activity_month"))
    first = dated.groupBy("owner_username").agg(F.min("activity_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = dated.join(first, "owner_username").groupBy("cohort_month", "activity_month").agg(
        F.count_distinct("owner_username").alias("active_accounts"),
        F.count_distinct("post_id").alias("posts"),
        F.sum("total_engagement").alias("total_engagement"))
    months = F.months_between("activity_month", "cohort_month").cast("long")
    return grid.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month", months.alias("months_since"), "cohort_size",
        "active_accounts", "posts", "total_engagement")


def engagement_anomalies(trends: DataFrame, lookback_days: int = 28, min_points: int = 7,
                         threshold: float = 3.0) -> DataFrame:
    """Days whose total departs from the preceding four weeks by more than
    ``threshold`` sample standard deviations. One row per day, so the ordered
    window is small."""
    days = trends.filter(F.col("date").isNotNull() & F.col("total_engagement").isNotNull()) \
        .select("date", "total_engagement")
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-lookback_days, -1)
    te = F.col("total_engagement")
    df = days.withColumns({"baseline_mean": F.avg(te).over(w), "baseline_sd": F.stddev_samp(te).over(w),
                           "_n": F.count(te).over(w)})
    ok = (F.col("_n") >= min_points) & (F.col("baseline_sd") > 0)
    df = df.withColumn("z_score", F.when(ok, (te - F.col("baseline_mean")) / F.col("baseline_sd")))
    return df.filter(F.abs(F.col("z_score")) > threshold).select(
        "date", "total_engagement", "baseline_mean", "baseline_sd", "z_score",
        F.when(F.col("z_score") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"))


def explain_anomalies(fact: DataFrame, trends: DataFrame, lookback_days: int = 28) -> DataFrame:
    """What each account contributed to each anomalous day: its engagement on that day less
    its mean over the days that the anomaly was judged by.

    Accounts are summed up per day before they meet the anomalies, and a day takes part in at
    most ``lookback_days`` + 1 of these. The contributions to a day add up to its distance from
    the baseline mean."""
    known = trends.filter("date IS NOT NULL AND total_engagement IS NOT NULL").select(F.col("date").alias("day"))
    back = F.sequence(F.date_sub("date", lookback_days), F.col("date"))
    compared = engagement_anomalies(trends, lookback_days).select("date", "direction", F.explode(back).alias("day")).join(known, "day")
    others = F.count(F.when(F.col("day") < F.col("date"), 1)).over(Window.partitionBy("date"))
    compared = stored(compared.withColumn("baseline_days", others), "compared_days")  # a month of days for each anomaly
    per_day = fact.groupBy("owner_username", F.to_date("created_at").alias("day")).agg(F.sum("total_engagement").alias("sum"))
    on_day = F.col("day") == F.col("date")
    usual = F.coalesce(F.sum(F.when(~on_day, F.col("sum"))), F.lit(0)) / F.col("baseline_days")
    return per_day.filter("sum IS NOT NULL").join(compared, "day").groupBy("date", "owner_username", "direction", "baseline_days").agg(
        F.coalesce(F.sum(F.when(on_day, F.col("sum"))), F.lit(0)).alias("engagement"), usual.alias("usual_engagement")).select(
        "date", "owner_username", "direction", "engagement", "usual_engagement",
        (F.col("engagement") - F.col("usual_engagement")).alias("contribution"))


def engagement_forecast(trends: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Daily total engagement for the ``horizon_days`` after the last observed date.

    A least-squares trend over the whole daily series, times a factor for the day of
    the week (what was observed on that weekday over what the trend gives for it), with
    a band of two standard deviations of what this fit leaves unexplained.
    """
    days = trends.filter(F.col("date").isNotNull() & F.col("total_engagement").isNotNull()) \
        .select("date", F.col("total_engagement").cast("double").alias("y"))
    # The fit's few numbers come back to the driver as scalars and enter the
    # later plans as literals.
    last_date = days.agg(F.max("date")).first()[0]
    if last_date is None:
        return trends.sparkSession.createDataFrame(
            [], "forecast_date date, days_ahead bigint, forecast_engagement double, "
                "lower_bound double, upper_bound double, fit_points bigint")
    last = F.lit(last_date).cast("date")
    series = days.withColumn("x", F.datediff("date", last).cast("double"))
    fit = series.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
                     F.avg("y").alias("mean"), F.count("y").alias("points")).first()
    line = F.coalesce(F.lit(fit["intercept"]).cast("double") + F.lit(fit["slope"]).cast("double") * F.col("x"),
                      F.lit(fit["mean"]))
    factors = series.groupBy(F.dayofweek("date").alias("weekday")).agg(
        F.when(F.sum(line) > 0, F.sum("y") / F.sum(line)).otherwise(1.0).alias("factor"))

    def predicted(rows: DataFrame, date: str) -> DataFrame:
        return rows.join(factors, F.dayofweek(date) == F.col("weekday"), "left") \
            .withColumn("fit", F.greatest(line * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)))

    spread = predicted(series, "date").agg(F.stddev_samp(F.col("y") - F.col("fit"))).first()[0]
    band = F.lit(2.0 * (spread or 0.0))
    ahead = trends.sparkSession.range(1, horizon_days + 1).select(
        F.col("id").alias("days_ahead"), F.date_add(last, F.col("id").cast("int")).alias("forecast_date"),
        F.col("id").cast("double").alias("x"))
    return predicted(ahead, "forecast_date").select(
        "forecast_date", "days_ahead", F.round("fit", 2).alias("forecast_engagement"),
        F.round(F.greatest(F.col("fit") - band, F.lit(0.0)), 2).alias("lower_bound"),
        F.round(F.col("fit") + band, 2).alias("upper_bound"),
        F.lit(fit["points"]).cast("long").alias("fit_points")).orderBy("forecast_date")


# Segment labels by engagement level (rows) and posting activity (columns).
SEGMENT_LABELS = {
    ("high", "frequent"): "power creators", ("high", "occasional"): "breakout voices",
    ("mid", "frequent"): "steady regulars", ("mid", "occasional"): "casual sharers",
    ("low", "frequent"): "high-volume low-response", ("low", "occasional"): "dormant audience",
}


def account_segments(metrics: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Segments accounts by engagement level (mean engagement per post against
    the all-account terciles) and posting activity (posts per week against the
    median). Quantiles come from ``approxQuantile``, so only a handful of cut
    points reach the driver."""
    reach = F.col("avg_reach_per_post")
    freq = F.col("post_frequency_per_week")
    cuts = metrics.approxQuantile(["avg_reach_per_post", "post_frequency_per_week"],
                                  [1 / 3, 2 / 3, 0.5], relative_error)
    low_cut, high_cut = (cuts[0][0], cuts[0][1]) if cuts[0] else (0.0, 0.0)
    median_freq = cuts[1][2] if cuts[1] else 0.0
    level = (F.when(reach.isNull(), F.lit("low")).when(reach > F.lit(high_cut), F.lit("high"))
             .when(reach > F.lit(low_cut), F.lit("mid")).otherwise(F.lit("low")))
    activity = F.when(freq > F.lit(median_freq), F.lit("frequent")).otherwise(F.lit("occasional"))
    mapping = F.create_map(*[x for (lv, act), label in SEGMENT_LABELS.items()
                             for x in (F.lit(f"{lv}|{act}"), F.lit(label))])
    return metrics.select(
        "owner_username", "total_posts", "avg_reach_per_post", "post_frequency_per_week",
        "avg_engagement_rate", level.alias("engagement_level"), activity.alias("activity_level"),
        mapping[F.concat_ws("|", level, activity)].alias("segment"))


def mention_components(curated: DataFrame, unified: DataFrame) -> DataFrame:
    """Connected components of the undirected mention graph, labelled by the
    least name in each component. An account that only mentions itself is alone."""
    m = stored(mentions(curated, unified).filter(F.col("username").isNotNull())
               .select(F.col("username").alias("a"), F.col("mentioned_name").alias("b")).distinct(), "mention_edges")
    nodes = m.select(F.col("a").alias("node")).unionByName(m.select(F.col("b").alias("node"))).distinct()
    labels = stored(nodes.join(connected_components(m), "node", "left").select(
        "node", F.coalesce("component", "node").alias("label")), "mention_labels")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_name"), F.col("label").alias("component"), "component_size")


def approx_daily_reach(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, HyperLogLog estimates of distinct accounts and posts."""
    return fact.filter(F.col("created_at").isNotNull()).groupBy(F.to_date("created_at").alias("date")).agg(
        F.approx_count_distinct("owner_username", rsd).cast("double").alias("est_accounts"),
        F.approx_count_distinct("post_id", rsd).cast("double").alias("est_posts"))


def approx_engagement_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per account, approximate 50th, 90th and 99th percentile of engagement.
    ``percentile_approx`` keeps a bounded sketch per account and merges them,
    so a huge account never sorts its values in one task."""
    valued = fact.filter(F.col("total_engagement").isNotNull())
    q = F.percentile_approx("total_engagement", [0.5, 0.9, 0.99], accuracy)
    agg = valued.groupBy("owner_username").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    return agg.select("owner_username", "n_values", F.col("_q")[0].alias("p50_engagement"),
                      F.col("_q")[1].alias("p90_engagement"), F.col("_q")[2].alias("p99_engagement"))
