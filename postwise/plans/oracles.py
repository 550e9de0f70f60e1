"""Reference SQL for DuckDB stating what the named jobs return.

Each constant is one DuckDB query over the views ``feed_raw``, ``feed_clean``
and ``feed_curated`` (the landing Parquet files). It is written from the
definitions of the jobs, independently of the Spark code, and serves as a
second implementation to compare with. Shared steps (parsing, staging,
dimensions, fact) are common table expressions reused by the queries.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2025-09-08 00:00:00'"
SPLIT_AT = "TIMESTAMP '2025-06-01 00:00:00'"

# Field maps: staged column, payload key, kind.
RAW_FIELDS = [
    ("post_id", "id", "long"), ("short_code", "shortCode", "text"), ("post_url", "url", "text"),
    ("created_at", "timestamp", "ts"), ("post_type", "type", "text"),
    ("owner_username", "ownerUsername", "text"), ("likes_count", "likesCount", "long"),
    ("comments_count", "commentsCount", "long"), ("video_view_count", "videoViewCount", "long"),
    ("caption", "caption", "text"), ("location_name", "locationName", "text"),
]
CLEAN_FIELDS = [
    ("post_id", "post_id", "long"), ("short_code", "shortcode", "text"), ("post_url", "post_url", "text"),
    ("created_at", "posted_at", "ts"), ("post_type", "post_type", "text"),
    ("owner_username", "owner_username", "text"), ("likes_count", "likes_count", "long"),
    ("comments_count", "comments_count", "long"), ("video_view_count", "video_view_count", "long"),
    ("caption", "caption", "text"), ("location_name", "location_name", "text"),
    ("updated_at", "updated_at", "ts"), ("shares_count", "shares_count", "long"),
]

_TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{3}|[.][0-9]{6})?Z"
_TS_FORMATS = "['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%S.%fZ']"
# Unicode white space, as a character class for RE2.
_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"


def _utc(c: str) -> str:
    return f"timezone('UTC', {c})"


def _parsed(feed: str, fields, required=("post_id", "short_code", "owner_username")) -> str:
    """Envelope plus converted fields and _reject for one feed."""
    ty = ", ".join(f"json_type(j, '$.{k}') AS ty_{n}" for n, k, _ in fields)
    tx = ", ".join(
        f"CASE WHEN json_type(j, '$.{k}') IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL "
        f"ELSE json_extract_string(j, '$.{k}') END AS tx_{n}" for n, k, _ in fields)

    def val(n, kind):
        if kind == "text":
            return f"tx_{n} AS {n}"
        if kind == "long":
            return (f"CASE WHEN ty_{n} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tx_{n} AS BIGINT) "
                    f"WHEN ty_{n} = 'VARCHAR' AND regexp_full_match(tx_{n}, '-?[0-9]{{1,19}}') "
                    f"THEN TRY_CAST(tx_{n} AS BIGINT) END AS {n}")
        return (f"CASE WHEN ty_{n} = 'VARCHAR' AND regexp_full_match(tx_{n}, '{_TS_RE}') "
                f"THEN try_strptime(tx_{n}, {_TS_FORMATS}) END AS {n}")

    vals = ", ".join(val(n, kind) for n, _, kind in fields)
    bad = " OR ".join(f"(tx_{n} IS NOT NULL AND {n} IS NULL)" for n, _, kind in fields if kind != "text")
    missing = " OR ".join(f"{c} IS NULL" for c in required)
    names = ", ".join(n for n, _, _ in fields)
    txs = ", ".join(f"tx_{n}" for n, _, _ in fields)
    return f"""(
  SELECT _airbyte_raw_id, _airbyte_extracted_at, _airbyte_loaded_at, {names},
    CASE WHEN NOT is_object THEN 'unparseable' WHEN {bad} THEN 'bad_value'
         WHEN {missing} THEN 'missing_required' END AS _reject
  FROM (
    SELECT _airbyte_raw_id, _airbyte_extracted_at, _airbyte_loaded_at, is_object, {txs}, {vals}
    FROM (
      SELECT *, {ty}, {tx} FROM (
        SELECT _airbyte_raw_id, {_utc('_airbyte_extracted_at')} AS _airbyte_extracted_at,
          {_utc('_airbyte_loaded_at')} AS _airbyte_loaded_at,
          CASE WHEN json_valid(_airbyte_data) AND json_type(CASE WHEN json_valid(_airbyte_data)
               THEN _airbyte_data END) = 'OBJECT' THEN _airbyte_data END AS j,
          coalesce(json_valid(_airbyte_data) AND json_type(CASE WHEN json_valid(_airbyte_data)
               THEN _airbyte_data END) = 'OBJECT', false) AS is_object
        FROM {feed}))))"""


def round_ratio(n: str, d: str, places: int) -> str:
    """n / d rounded half away from zero to ``places`` decimals, exactly."""
    s = 10 ** places
    an, ad = f"abs(({n})::HUGEINT)", f"abs(({d})::HUGEINT)"
    units = f"((2 * {an} * {s} + {ad}) // (2 * {ad}))"
    mag = f"({units}::DOUBLE / {s})"
    return (f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL OR ({d}) = 0 THEN NULL "
            f"WHEN ((({n}) < 0) <> (({d}) < 0)) AND {units} <> 0 THEN -{mag} ELSE {mag} END)")


def name_key(c: str) -> str:
    return f"('0x' || substr(md5({c}), 1, 16))::UBIGINT::BIT::BIGINT"


_NEWEST = "_airbyte_loaded_at DESC, _airbyte_extracted_at DESC, _airbyte_raw_id DESC"

# The shared chain: parsed and staged feeds, dimensions and the engagement fact.
BASE_CTES = f"""
raw_parsed AS {_parsed('feed_raw', RAW_FIELDS)},
clean_parsed AS {_parsed('feed_clean', CLEAN_FIELDS)},
stg_raw AS (
  SELECT * EXCLUDE (_reject, video_view_count), coalesce(video_view_count, 0) AS video_view_count
  FROM raw_parsed WHERE _reject IS NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {_NEWEST}) = 1),
stg_clean AS (
  SELECT * EXCLUDE (_reject, video_view_count, updated_at), coalesce(video_view_count, 0) AS video_view_count,
    coalesce(updated_at, _airbyte_loaded_at) AS updated_at
  FROM clean_parsed WHERE _reject IS NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {_NEWEST}) = 1),
dim_posts AS (
  SELECT md5(post_id::VARCHAR || '|' || short_code) AS post_sk, post_id, short_code, post_url, post_type,
    caption, location_name, created_at::DATE AS created_date, created_at,
    {AS_OF} AS updated_at, {AS_OF} AS loaded_at
  FROM stg_raw),
dim_accounts AS (
  SELECT {name_key('owner_username')} AS account_sk, owner_username AS account_username,
    min(created_at) AS first_seen_at, max(created_at) AS last_updated_at, {AS_OF} AS loaded_at
  FROM stg_raw GROUP BY owner_username),
dim_locations AS (
  SELECT {name_key('location_name')} AS location_id, location_name, min(created_at) AS first_seen_at,
    {AS_OF} AS loaded_at
  FROM stg_raw WHERE location_name IS NOT NULL AND NOT regexp_full_match(location_name, '{_WS}*')
  GROUP BY location_name),
dim_dates AS (
  SELECT md5(strftime(d, '%Y-%m-%d')) AS timestamp_sk, d AS date, year(d)::BIGINT AS year,
    month(d)::BIGINT AS month, monthname(d) AS month_name, dayofmonth(d)::BIGINT AS day_of_month,
    (dayofweek(d) + 1)::BIGINT AS day_of_week, dayname(d) AS day_name,
    ((dayofyear(d) + 7 - (dayofweek(d) + 1)) // 7)::BIGINT AS week_of_year,
    dayofyear(d)::BIGINT AS day_of_year, quarter(d)::BIGINT AS quarter,
    (CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END)::BIGINT AS is_weekend, {AS_OF} AS loaded_at
  FROM (SELECT DISTINCT created_at::DATE AS d FROM stg_raw WHERE created_at IS NOT NULL)),
fact_base AS (
  SELECT *, likes_count + comments_count AS total_engagement FROM stg_clean),
owner_stats AS (
  SELECT owner_username, sum(total_engagement) AS s, count(total_engagement) AS n
  FROM fact_base GROUP BY owner_username),
fact AS (
  SELECT p.post_sk, a.account_sk, d.timestamp_sk, f.post_id, f.owner_username, f.likes_count,
    f.comments_count, f.video_view_count, f.created_at, f.total_engagement,
    CASE WHEN f.total_engagement > 0 THEN
      {round_ratio('f.total_engagement', 'f.total_engagement + f.video_view_count', 4)} ELSE 0.0 END
      AS engagement_rate,
    CASE WHEN f.total_engagement IS NOT NULL AND o.s <> 0 THEN
      {round_ratio('f.total_engagement * 100 * o.n', 'o.s', 2)} END AS viral_score,
    {AS_OF} AS loaded_at
  FROM fact_base f
  LEFT JOIN dim_posts p ON p.post_id = f.post_id
  LEFT JOIN dim_accounts a ON a.account_username = f.owner_username
  LEFT JOIN dim_dates d ON d.date = f.created_at::DATE
  LEFT JOIN owner_stats o ON o.owner_username = f.owner_username),
perf AS (
  SELECT f.post_id, f.owner_username, p.post_type, f.likes_count, f.comments_count, f.video_view_count,
    f.total_engagement, f.engagement_rate, f.viral_score,
    CASE WHEN f.total_engagement IS NULL THEN NULL
         WHEN f.video_view_count > 0 THEN {round_ratio('f.total_engagement', 'f.video_view_count', 4)}
         WHEN f.likes_count IS NULL OR f.likes_count = 0 THEN NULL
         ELSE {round_ratio('f.total_engagement', 'f.likes_count', 4)} END AS reach_efficiency,
    CASE WHEN f.viral_score >= 150 THEN 'Viral' WHEN f.viral_score >= 100 THEN 'High'
         WHEN f.viral_score >= 50 THEN 'Medium' ELSE 'Low' END AS performance_tier,
    row_number() OVER (PARTITION BY f.owner_username
                       ORDER BY f.total_engagement DESC NULLS LAST, f.post_id ASC)::BIGINT AS rank_within_account,
    f.created_at
  FROM fact f LEFT JOIN dim_posts p ON p.post_id = f.post_id),
type_perf AS (
  SELECT f.owner_username, p.post_type, count(f.post_id)::BIGINT AS posts, avg(f.total_engagement) AS avg_engagement,
    row_number() OVER (PARTITION BY f.owner_username
      ORDER BY avg(f.total_engagement) DESC NULLS LAST, p.post_type ASC NULLS LAST)::BIGINT AS type_rank
  FROM fact f LEFT JOIN dim_posts p ON p.post_id = f.post_id
  WHERE f.account_sk IS NOT NULL GROUP BY f.owner_username, p.post_type),
acct_agg AS (
  SELECT owner_username, max(account_sk) AS account_sk, count(post_id)::BIGINT AS total_posts,
    sum(likes_count)::BIGINT AS total_likes, count(likes_count) AS n_likes,
    sum(comments_count)::BIGINT AS total_comments, count(comments_count) AS n_comments,
    sum(round(engagement_rate * 10000)::BIGINT) AS rate_units, count(engagement_rate) AS n_rates,
    sum(total_engagement)::BIGINT AS total_reach, min(created_at) AS first_post_date,
    max(created_at) AS most_recent_post_date
  FROM fact GROUP BY owner_username),
acct AS (
  SELECT g.account_sk, g.owner_username, g.total_posts,
    {round_ratio('g.total_likes', 'g.n_likes', 2)} AS avg_likes,
    {round_ratio('g.total_comments', 'g.n_comments', 2)} AS avg_comments,
    {round_ratio('g.rate_units', 'g.n_rates', 0)} / 10000.0 AS avg_engagement_rate,
    g.total_likes, g.total_comments, g.total_reach,
    {round_ratio('g.total_reach', 'g.total_posts', 2)} AS avg_reach_per_post,
    {round_ratio('g.total_posts', "(date_diff('day', g.first_post_date::DATE - (dayofweek(g.first_post_date::DATE))::INT, g.most_recent_post_date::DATE - (dayofweek(g.most_recent_post_date::DATE))::INT) // 7) + 1", 2)} AS post_frequency_per_week,
    g.most_recent_post_date::DATE AS last_post_date,
    date_diff('day', g.most_recent_post_date::DATE, {AS_OF}::DATE)::BIGINT AS days_since_last_post,
    g.first_post_date, g.most_recent_post_date,
    CASE WHEN g.account_sk IS NOT NULL THEN t.post_type END AS best_performing_post_type,
    CASE WHEN {round_ratio('g.rate_units', 'g.n_rates', 0)} / 10000.0 >= 0.0075 THEN 'High'
         WHEN {round_ratio('g.rate_units', 'g.n_rates', 0)} / 10000.0 >= 0.005 THEN 'Medium'
         ELSE 'Low' END AS performance_tier
  FROM acct_agg g LEFT JOIN type_perf t ON t.owner_username = g.owner_username AND t.type_rank = 1),
day_rows AS (
  SELECT f.*, d.date, d.day_of_week, d.day_name, d.week_of_year, d.month, d.month_name, d.year
  FROM fact f LEFT JOIN dim_dates d ON d.date = f.created_at::DATE),
day_owner AS (
  SELECT date, owner_username, sum(total_engagement) AS oe FROM day_rows GROUP BY date, owner_username),
day_top AS (
  SELECT date, min(owner_username) AS top_account FROM (
    SELECT date, owner_username, oe, max(oe) OVER (PARTITION BY date) AS best FROM day_owner WHERE oe IS NOT NULL)
  WHERE oe = best GROUP BY date),
day_agg AS (
  SELECT date, day_of_week, day_name, week_of_year, month, month_name, year,
    count(post_id)::BIGINT AS total_posts, sum(likes_count)::BIGINT AS total_likes,
    sum(comments_count)::BIGINT AS total_comments, sum(total_engagement)::BIGINT AS total_engagement,
    sum(round(engagement_rate * 10000)::BIGINT) AS rate_units, count(engagement_rate) AS n_rates
  FROM day_rows GROUP BY ALL),
trends AS (
  SELECT a.date, a.day_of_week, a.day_name, a.week_of_year, a.month, a.month_name, a.year,
    a.total_posts, a.total_likes, a.total_comments, a.total_engagement,
    {round_ratio('a.rate_units', 'a.n_rates', 0)} / 10000.0 AS avg_engagement_rate, t.top_account,
    CASE WHEN a.total_engagement * (count(a.total_engagement) OVER ()) > sum(a.total_engagement) OVER () THEN 'Above Average'
         WHEN a.total_engagement * (count(a.total_engagement) OVER ()) < sum(a.total_engagement) OVER () THEN 'Below Average'
         ELSE 'Average' END AS engagement_vs_avg,
    lag(a.total_engagement) OVER (ORDER BY a.date ASC NULLS FIRST) AS prev
  FROM day_agg a LEFT JOIN day_top t ON t.date IS NOT DISTINCT FROM a.date),
daily AS (
  SELECT * EXCLUDE (prev),
    CASE WHEN prev IS NULL THEN 'New' WHEN total_engagement > prev THEN 'Up'
         WHEN total_engagement < prev THEN 'Down' ELSE 'Stable' END AS trend_direction,
    CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN NULL
         ELSE {round_ratio('(total_engagement - prev) * 100', 'prev', 2)} END AS growth_rate_pct
  FROM trends),
posts_report AS (
  SELECT r.*, p.created_date, p.short_code, p.post_url,
    (r.rank_within_account - 1) * 10 < count(*) OVER (PARTITION BY r.owner_username) AS is_top_post,
    rank() OVER (ORDER BY r.total_engagement DESC NULLS LAST)::BIGINT AS overall_engagement_rank
  FROM perf r LEFT JOIN dim_posts p ON p.post_id = r.post_id),
acct_units AS (
  SELECT *, round(avg_engagement_rate * 10000)::BIGINT AS u,
    sum(round(avg_engagement_rate * 10000)::BIGINT) OVER () AS su,
    count(avg_engagement_rate) OVER () AS nu FROM acct),
accounts_report AS (
  SELECT owner_username, total_posts, avg_likes, avg_comments, avg_engagement_rate, total_likes,
    total_comments, total_reach, avg_reach_per_post, post_frequency_per_week, last_post_date,
    days_since_last_post, best_performing_post_type, performance_tier,
    CASE WHEN g > 0 THEN 'Growing' WHEN g < 0 THEN 'Declining' ELSE 'Stable' END AS engagement_trend,
    g AS growth_rate_pct,
    rank() OVER (ORDER BY avg_engagement_rate DESC NULLS LAST)::BIGINT AS account_rank
  FROM (SELECT *, CASE WHEN su <> 0 THEN {round_ratio('(u * nu - su) * 100', 'su', 2)} END AS g FROM acct_units)),
trends_report AS (
  SELECT d.*,
    {round_ratio('w.s7', 'w.n7', 2)} AS engagement_7day_ma,
    {round_ratio('w.s30', 'w.n30', 2)} AS engagement_30day_ma,
    CASE WHEN w.n7 >= 2 THEN round(w.sd7, 2) END AS engagement_volatility_7day
  FROM daily d JOIN (
    SELECT a.date, sum(b.total_engagement) FILTER (WHERE a.date IS NULL OR b.date >= a.date - 6) AS s7,
      count(b.total_engagement) FILTER (WHERE a.date IS NULL OR b.date >= a.date - 6) AS n7,
      sum(b.total_engagement) AS s30, count(b.total_engagement) AS n30,
      stddev_samp(b.total_engagement) FILTER (WHERE a.date IS NULL OR b.date >= a.date - 6) AS sd7
    FROM daily a JOIN daily b
      ON (a.date IS NULL AND b.date IS NULL) OR (b.date BETWEEN a.date - 29 AND a.date)
    GROUP BY a.date) w ON w.date IS NOT DISTINCT FROM d.date)
"""


def _with(final: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{final}"


STAGE_RAW_POSTS_SQL = _with(f"""
SELECT _airbyte_raw_id, _airbyte_extracted_at, _airbyte_loaded_at, post_id, short_code, post_url, created_at,
  post_type, owner_username, likes_count, comments_count, video_view_count, caption, location_name,
  {AS_OF} AS loaded_at FROM stg_raw""")

STAGE_CLEAN_POSTS_SQL = _with(f"""
SELECT _airbyte_raw_id, _airbyte_extracted_at, _airbyte_loaded_at, post_id, short_code, post_url, created_at,
  post_type, owner_username, likes_count, comments_count, video_view_count, caption, location_name,
  updated_at, shares_count, {AS_OF} AS loaded_at FROM stg_clean""")

REJECTED_ENVELOPES_SQL = _with("""
SELECT 'raw' AS feed, _airbyte_raw_id, _reject AS reason FROM raw_parsed WHERE _reject IS NOT NULL
UNION ALL
SELECT 'clean', _airbyte_raw_id, _reject FROM clean_parsed WHERE _reject IS NOT NULL""")

BUILD_DIM_POSTS_SQL = _with("SELECT * FROM dim_posts")
BUILD_DIM_ACCOUNTS_SQL = _with("SELECT * FROM dim_accounts")
BUILD_DIM_LOCATIONS_SQL = _with("SELECT * FROM dim_locations")
BUILD_DIM_DATES_SQL = _with("SELECT * FROM dim_dates")
BUILD_ENGAGEMENT_FACT_SQL = _with("SELECT * FROM fact")
POST_PERFORMANCE_SQL = _with("SELECT * FROM perf")
ACCOUNT_METRICS_SQL = _with("SELECT * FROM acct")
DAILY_TRENDS_SQL = _with("SELECT * FROM daily")
POSTS_KPI_REPORT_SQL = _with("SELECT * FROM posts_report")
ACCOUNTS_KPI_REPORT_SQL = _with("SELECT * FROM accounts_report")
TRENDS_KPI_REPORT_SQL = _with("SELECT * FROM trends_report")
POST_TYPE_PERFORMANCE_SQL = _with("SELECT * FROM type_perf")

TOP_POSTS_VS_ACCOUNT_SQL = _with("""
SELECT post_id, owner_username, post_type, total_engagement, engagement_rate, viral_score, performance_tier,
  rank_within_account FROM perf ORDER BY total_engagement DESC NULLS LAST, post_id LIMIT 10""")

TOP_POSTS_SQL = _with("""
SELECT post_id, owner_username, post_type, total_engagement, engagement_rate, performance_tier,
  overall_engagement_rank, post_url FROM posts_report ORDER BY total_engagement DESC NULLS LAST, post_id LIMIT 10""")

ACCOUNT_LEADERBOARD_SQL = _with("""
SELECT owner_username, account_rank, total_posts, avg_engagement_rate, total_reach, growth_rate_pct,
  engagement_trend, performance_tier FROM accounts_report WHERE performance_tier = 'High'
ORDER BY account_rank, owner_username""")

RECENT_TRENDS_SQL = _with(f"""
SELECT date, total_posts, total_engagement, avg_engagement_rate, top_account, trend_direction, growth_rate_pct,
  engagement_7day_ma, engagement_30day_ma, engagement_volatility_7day FROM trends_report
WHERE date >= {AS_OF}::DATE - 30 ORDER BY date DESC""")

STAR_SUMMARY_SQL = _with("""
SELECT count(DISTINCT post_id)::BIGINT AS unique_posts, count(DISTINCT owner_username)::BIGINT AS unique_accounts,
  count(DISTINCT created_at::DATE)::BIGINT AS unique_dates FROM fact""")

REDELIVERED_POSTS_SQL = _with("""
SELECT post_id, count(*)::BIGINT AS deliveries, count(DISTINCT _airbyte_extracted_at)::BIGINT AS distinct_extracts,
  min(_airbyte_loaded_at) AS first_loaded_at, max(_airbyte_loaded_at) AS last_loaded_at
FROM raw_parsed WHERE post_id IS NOT NULL AND (_reject IS NULL OR _reject <> 'unparseable')
GROUP BY post_id HAVING count(*) > 1""")

CHECK_ENGAGEMENT_RATE_BOUNDS_SQL = _with(
    "SELECT post_id, engagement_rate FROM fact WHERE engagement_rate < 0 OR engagement_rate > 1")

CHECK_TOTAL_ENGAGEMENT_FORMULA_SQL = _with("""
SELECT post_id, total_engagement, likes_count, comments_count FROM fact
WHERE total_engagement <> likes_count + comments_count""")

CHECK_RANK_UNIQUENESS_SQL = _with("""
SELECT owner_username, rank_within_account, count(*)::BIGINT AS cnt FROM perf
GROUP BY owner_username, rank_within_account HAVING count(*) > 1""")

CHECK_ACCOUNT_SANITY_SQL = _with("""
SELECT owner_username, total_posts, avg_engagement_rate FROM acct
WHERE total_posts = 0 OR avg_engagement_rate < 0""")

CHECK_DATE_GAPS_SQL = _with("""
SELECT date, prev_date, date_diff('day', prev_date, date)::BIGINT AS days_gap FROM (
  SELECT date, lag(date) OVER (ORDER BY date ASC NULLS FIRST) AS prev_date FROM daily)
WHERE date IS NOT NULL AND date_diff('day', prev_date, date) > 1""")

CHECK_FACT_MISSING_KEYS_SQL = _with("""
SELECT post_id, post_sk IS NULL AS no_post_sk, account_sk IS NULL AS no_account_sk,
  timestamp_sk IS NULL AS no_date_sk FROM fact
WHERE post_sk IS NULL OR account_sk IS NULL OR timestamp_sk IS NULL""")

ACCOUNT_DAILY_ENGAGEMENT_SQL = _with("""
SELECT owner_username, created_at::DATE AS date, count(post_id)::BIGINT AS posts,
  sum(likes_count)::BIGINT AS total_likes, sum(comments_count)::BIGINT AS total_comments,
  sum(total_engagement)::BIGINT AS total_engagement FROM fact GROUP BY ALL""")

ACCOUNT_POST_STATS_SQL = _with("""
SELECT f.post_id, f.account_sk, f.owner_username, f.total_engagement, s.al AS avg_likes_per_post,
  s.ac AS avg_comments_per_post, s.ae AS avg_total_engagement, s.mx AS max_engagement_for_account
FROM fact f LEFT JOIN (
  SELECT account_sk, avg(likes_count) AS al, avg(comments_count) AS ac, avg(total_engagement) AS ae,
    max(total_engagement) AS mx FROM fact WHERE account_sk IS NOT NULL GROUP BY account_sk) s
  ON s.account_sk = f.account_sk""")

CHECK_TOTALS_RECONCILE_SQL = _with("""
SELECT * , CASE WHEN fact_total IS NOT DISTINCT FROM accounts_total AND fact_total IS NOT DISTINCT FROM days_total
  THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'likes' AS measure, (SELECT sum(likes_count) FROM fact)::BIGINT AS fact_total,
    (SELECT sum(total_likes) FROM acct)::BIGINT AS accounts_total, (SELECT sum(total_likes) FROM daily)::BIGINT AS days_total
  UNION ALL SELECT 'comments', (SELECT sum(comments_count) FROM fact)::BIGINT, (SELECT sum(total_comments) FROM acct)::BIGINT,
    (SELECT sum(total_comments) FROM daily)::BIGINT
  UNION ALL SELECT 'engagement', (SELECT sum(total_engagement) FROM fact)::BIGINT, (SELECT sum(total_reach) FROM acct)::BIGINT,
    (SELECT sum(total_engagement) FROM daily)::BIGINT)""")

SOURCE_FRESHNESS_SQL = f"""
SELECT source, max_loaded_at, age_hours,
  CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT source, m AS max_loaded_at, (epoch_us({AS_OF}) - epoch_us(m)) / 3600000000.0 AS age_hours FROM (
    SELECT 'feed_raw' AS source, max({_utc('_airbyte_loaded_at')}) AS m FROM feed_raw
    UNION ALL SELECT 'feed_clean', max({_utc('_airbyte_loaded_at')}) FROM feed_clean
    UNION ALL SELECT 'feed_curated', max({_utc('_airbyte_loaded_at')}) FROM feed_curated))"""


CURATED_FIELDS = [
    ("post_id", "post_id", "long"), ("username", "username", "text"), ("short_code", "short_code", "text"),
    ("post_type", "post_type", "text"), ("caption", "caption", "text"), ("post_url", "post_url", "text"),
    ("image_url", "image_url", "text"), ("video_url", "video_url", "text"),
    ("location_name", "location_name", "text"), ("likes_count", "likes_count", "long"),
    ("comments_count", "comments_count", "long"), ("view_count", "view_count", "long"),
    ("shares_count", "shares_count", "long"), ("posted_at", "posted_at", "ts"),
    ("created_at", "created_at", "ts"), ("updated_at", "updated_at", "ts"),
]
RAW_AS_UNIFIED_FIELDS = [
    ("post_id", "id", "long"), ("username", "ownerUsername", "text"), ("short_code", "shortCode", "text"),
    ("post_type", "type", "text"), ("caption", "caption", "text"), ("post_url", "url", "text"),
    ("location_name", "locationName", "text"), ("likes_count", "likesCount", "long"),
    ("comments_count", "commentsCount", "long"), ("view_count", "videoViewCount", "long"),
    ("posted_at", "timestamp", "ts"),
]


def _elements(field: str) -> str:
    """One row per curated envelope and trimmed string or number element of an
    array field, for object payloads with an integer post id. Booleans are tags
    too, but no mentions."""
    boolean = ", 'BOOLEAN'" if field == "hashtags" else ""
    return f"""(
  SELECT _airbyte_raw_id, _airbyte_loaded_at, post_id, posted_at,
    regexp_replace(json_extract_string(e, '$'), '^{_WS}+|{_WS}+$', '', 'g') AS text
  FROM (
    SELECT _airbyte_raw_id, _airbyte_loaded_at, post_id, posted_at, unnest(json_extract(j, '$.{field}[*]')) AS e
    FROM (
      SELECT p._airbyte_raw_id, p._airbyte_loaded_at, p.post_id, p.posted_at, c.j FROM cur_ids p
      JOIN cur_json c ON c._airbyte_raw_id = p._airbyte_raw_id AND c._airbyte_loaded_at = p._airbyte_loaded_at
        AND c.rn = p.rn
      WHERE json_type(c.j, '$.{field}') = 'ARRAY'))
  WHERE json_type(e) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'{boolean}))"""


CURATED_CTES = f"""
cur_json AS (
  SELECT _airbyte_raw_id, {_utc('_airbyte_loaded_at')} AS _airbyte_loaded_at,
    row_number() OVER () AS rn,
    CASE WHEN json_valid(_airbyte_data) AND json_type(CASE WHEN json_valid(_airbyte_data)
         THEN _airbyte_data END) = 'OBJECT' THEN _airbyte_data END AS j
  FROM feed_curated),
cur_ids AS (
  SELECT _airbyte_raw_id, _airbyte_loaded_at, rn,
    CASE WHEN json_type(j, '$.post_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.post_id') AS BIGINT)
         WHEN json_type(j, '$.post_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.post_id'), '-?[0-9]{{1,19}}')
         THEN TRY_CAST(json_extract_string(j, '$.post_id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(j, '$.posted_at') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.posted_at'), '{_TS_RE}')
         THEN try_strptime(json_extract_string(j, '$.posted_at'), {_TS_FORMATS}) END AS posted_at
  FROM cur_json WHERE j IS NOT NULL),
tag_rows AS {_elements('hashtags')},
mention_rows AS {_elements('mentions')},
tag_pairs AS (
  SELECT DISTINCT post_id, {name_key('text')} AS hashtag_id FROM tag_rows WHERE post_id IS NOT NULL),
mention_pairs AS (
  SELECT DISTINCT post_id, {name_key('text')} AS mentioned_account_id FROM mention_rows WHERE post_id IS NOT NULL),
dim_hashtags AS (
  SELECT {name_key('text')} AS hashtag_id, text AS hashtag_name,
    min(coalesce(posted_at, _airbyte_loaded_at)) AS first_seen_at, {AS_OF} AS loaded_at
  FROM tag_rows WHERE post_id IS NOT NULL GROUP BY text),
raw_unified AS {_parsed('feed_raw', RAW_AS_UNIFIED_FIELDS, ('post_id', 'username'))},
cur_unified AS {_parsed('feed_curated', CURATED_FIELDS, ('post_id', 'username'))},
unified AS (
  SELECT post_id, username, short_code, post_type, caption, post_url, image_url, video_url, location_name,
    likes_count, comments_count, view_count, shares_count, posted_at, created_at, updated_at,
    _airbyte_extracted_at, _airbyte_loaded_at, source_system, {AS_OF} AS loaded_at
  FROM (
    SELECT post_id, username, short_code, post_type, caption, post_url, NULL::VARCHAR AS image_url,
      NULL::VARCHAR AS video_url, location_name, likes_count, comments_count, view_count,
      NULL::BIGINT AS shares_count, posted_at, NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at,
      _airbyte_extracted_at, _airbyte_loaded_at, 1::BIGINT AS source_system, _airbyte_raw_id
    FROM raw_unified WHERE _reject IS NULL
    UNION ALL
    SELECT post_id, username, short_code, post_type, caption, post_url, image_url, video_url, location_name,
      likes_count, comments_count, view_count, shares_count, posted_at, created_at, updated_at,
      _airbyte_extracted_at, _airbyte_loaded_at, 2::BIGINT, _airbyte_raw_id
    FROM cur_unified WHERE _reject IS NULL)
  QUALIFY row_number() OVER (PARTITION BY post_id
    ORDER BY _airbyte_loaded_at DESC, source_system DESC, _airbyte_raw_id DESC) = 1)
"""


def _with_curated(final: str) -> str:
    return f"WITH {BASE_CTES.strip()},\n{CURATED_CTES.strip()}\n{final}"


def _utc_text(c: str) -> str:
    frac = (f"CASE WHEN epoch_us({c}) % 1000000 = 0 THEN '' "
            f"WHEN epoch_us({c}) % 1000 = 0 THEN '.' || lpad(((epoch_us({c}) % 1000000) // 1000)::VARCHAR, 3, '0') "
            f"ELSE '.' || lpad((epoch_us({c}) % 1000000)::VARCHAR, 6, '0') END")
    return f"(strftime({c}, '%Y-%m-%d %H:%M:%S') || {frac} || '+00')"


def _staged_clean_subset(where: str) -> str:
    return f"""(
  SELECT * EXCLUDE (_reject, video_view_count, updated_at), coalesce(video_view_count, 0) AS video_view_count,
    coalesce(updated_at, _airbyte_loaded_at) AS updated_at
  FROM clean_parsed WHERE _reject IS NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {_NEWEST}) = 1)"""


def _metric_rows(src: str, clock: str) -> str:
    return (f"SELECT md5(post_id::VARCHAR || {_utc_text('updated_at')}) AS metric_id, post_id, owner_username, "
            f"likes_count, comments_count, video_view_count, shares_count, created_at, updated_at AS measured_at, "
            f"{clock} AS loaded_at FROM {src}")


METRIC_RUN_CTES = f"""
run1 AS {_staged_clean_subset(f'_airbyte_loaded_at < {SPLIT_AT}')},
run2 AS {_staged_clean_subset('true')},
mark AS (SELECT max(updated_at) AS m FROM run1),
history AS (
  {_metric_rows('run1', SPLIT_AT)}
  UNION ALL
  {_metric_rows('(SELECT * FROM run2 WHERE updated_at > (SELECT m FROM mark) OR (SELECT m FROM mark) IS NULL)', AS_OF)})
"""

LOAD_METRIC_HISTORY_SQL = f"WITH {BASE_CTES.strip()},\n{METRIC_RUN_CTES.strip()}\nSELECT * FROM history"

FULL_REFRESH_METRIC_HISTORY_SQL = _with(_metric_rows("stg_clean", AS_OF))

LATE_METRIC_SNAPSHOTS_SQL = f"""WITH {BASE_CTES.strip()},
{METRIC_RUN_CTES.strip()}
SELECT r.post_id, r.updated_at AS measured_at, (SELECT m FROM mark) AS stored_max,
  r.post_id IN (SELECT post_id FROM run1) AS in_history
FROM run2 r WHERE r.updated_at <= (SELECT m FROM mark)"""

FULL_REFRESH_HASHTAG_BRIDGE_SQL = _with_curated(f"SELECT post_id, hashtag_id, {AS_OF} AS loaded_at FROM tag_pairs")

BUILD_DIM_HASHTAGS_SQL = _with_curated("SELECT * FROM dim_hashtags")


def _two_run_pairs(rows: str, key: str) -> str:
    return _with_curated(f"""
, r1 AS (SELECT DISTINCT post_id, {name_key('text')} AS {key} FROM {rows}
         WHERE post_id IS NOT NULL AND _airbyte_loaded_at < {SPLIT_AT}),
  r2 AS (SELECT DISTINCT post_id, {name_key('text')} AS {key} FROM {rows} WHERE post_id IS NOT NULL)
SELECT post_id, {key}, {SPLIT_AT} AS loaded_at FROM r1
UNION ALL
SELECT post_id, {key}, {AS_OF} FROM (SELECT * FROM r2 EXCEPT SELECT * FROM r1)""")


LOAD_HASHTAG_BRIDGE_SQL = _two_run_pairs("tag_rows", "hashtag_id")
LOAD_MENTION_BRIDGE_SQL = _two_run_pairs("mention_rows", "mentioned_account_id")

TOP_HASHTAGS_SQL = _with_curated("""
SELECT h.hashtag_name, count(DISTINCT b.post_id)::BIGINT AS posts
FROM tag_pairs b JOIN dim_hashtags h ON h.hashtag_id = b.hashtag_id
WHERE h.hashtag_name <> '' GROUP BY h.hashtag_name ORDER BY posts DESC, hashtag_name LIMIT 20""")

HASHTAG_PERFORMANCE_SQL = _with_curated("""
SELECT h.hashtag_name, count(DISTINCT b.post_id)::BIGINT AS posts, count(DISTINCT f.owner_username)::BIGINT AS accounts,
  sum(f.total_engagement)::BIGINT AS total_engagement,
  sum(round(f.engagement_rate * 10000)::BIGINT)::DOUBLE / (count(f.engagement_rate) * 10000.0) AS avg_engagement_rate
FROM tag_pairs b JOIN fact f ON f.post_id = b.post_id JOIN dim_hashtags h ON h.hashtag_id = b.hashtag_id
GROUP BY h.hashtag_name""")

HASHTAG_DAILY_TRENDS_SQL = _with_curated("""
SELECT h.hashtag_name, f.created_at::DATE AS date, count(DISTINCT b.post_id)::BIGINT AS posts,
  sum(f.total_engagement)::BIGINT AS total_engagement,
  sum(round(f.engagement_rate * 10000)::BIGINT)::DOUBLE / (count(f.engagement_rate) * 10000.0) AS avg_engagement_rate
FROM tag_pairs b JOIN fact f ON f.post_id = b.post_id JOIN dim_hashtags h ON h.hashtag_id = b.hashtag_id
WHERE f.created_at IS NOT NULL GROUP BY h.hashtag_name, f.created_at::DATE""")

UNIFY_POSTS_SQL = _with_curated("SELECT * FROM unified")

MENTIONED_ACCOUNTS_SQL = _with_curated("""
SELECT m.text AS mentioned_name, count(DISTINCT m.post_id)::BIGINT AS mentioning_posts,
  count(DISTINCT u.username)::BIGINT AS mentioning_accounts,
  m.text IN (SELECT account_username FROM dim_accounts) AS has_posted
FROM mention_rows m LEFT JOIN unified u ON u.post_id = m.post_id
WHERE m.post_id IS NOT NULL AND m.text <> '' GROUP BY m.text""")

LOCATION_PERFORMANCE_SQL = _with("""
SELECT l.location_name, count(DISTINCT p.post_id)::BIGINT AS posts, count(DISTINCT f.owner_username)::BIGINT AS accounts,
  sum(f.total_engagement)::BIGINT AS total_engagement,
  sum(round(f.engagement_rate * 10000)::BIGINT)::DOUBLE / (count(f.engagement_rate) * 10000.0) AS avg_engagement_rate
FROM dim_posts p JOIN dim_locations l ON l.location_name = p.location_name JOIN fact f ON f.post_id = p.post_id
GROUP BY l.location_name""")

ACCOUNT_COHORTS_SQL = _with("""
SELECT c.cohort_month, a.activity_month, date_diff('month', c.cohort_month, a.activity_month)::BIGINT AS months_since,
  s.cohort_size, count(DISTINCT a.owner_username)::BIGINT AS active_accounts, count(DISTINCT a.post_id)::BIGINT AS posts,
  sum(a.total_engagement)::BIGINT AS total_engagement
FROM (SELECT owner_username, post_id, total_engagement, date_trunc('month', created_at)::DATE AS activity_month
      FROM fact WHERE created_at IS NOT NULL) a
JOIN (SELECT owner_username, min(date_trunc('month', created_at))::DATE AS cohort_month FROM fact
      WHERE created_at IS NOT NULL GROUP BY owner_username) c ON c.owner_username = a.owner_username
JOIN (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM (
        SELECT owner_username, min(date_trunc('month', created_at))::DATE AS cohort_month FROM fact
        WHERE created_at IS NOT NULL GROUP BY owner_username) GROUP BY cohort_month) s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, a.activity_month, s.cohort_size""")

POST_METRIC_GROWTH_SQL = _with("""
SELECT post_id, count(*)::BIGINT AS snapshots, min(m) AS first_measured_at, max(m) AS last_measured_at,
  arg_max(likes_count, (m, _airbyte_loaded_at, _airbyte_raw_id)) - arg_min(likes_count, (m, _airbyte_loaded_at, _airbyte_raw_id)) AS likes_change,
  arg_max(comments_count, (m, _airbyte_loaded_at, _airbyte_raw_id)) - arg_min(comments_count, (m, _airbyte_loaded_at, _airbyte_raw_id)) AS comments_change
FROM (SELECT *, coalesce(updated_at, _airbyte_loaded_at) AS m FROM clean_parsed WHERE _reject IS NULL)
GROUP BY post_id""")

POST_METRICS_AS_OF_SQL = _with(f"""
SELECT post_id, m AS measured_at, likes_count, comments_count, coalesce(video_view_count, 0) AS video_view_count
FROM (SELECT *, coalesce(updated_at, _airbyte_loaded_at) AS m FROM clean_parsed WHERE _reject IS NULL)
WHERE _airbyte_loaded_at <= {SPLIT_AT} AND m <= {SPLIT_AT}
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY m DESC, _airbyte_loaded_at DESC, _airbyte_raw_id DESC) = 1""")

POST_ATTRIBUTE_HISTORY_SQL = _with("""
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY seq)::BIGINT AS version,
  post_type, caption, location_name, owner_username, _airbyte_loaded_at AS valid_from,
  lead(_airbyte_loaded_at) OVER (PARTITION BY post_id ORDER BY seq) AS valid_to,
  lead(_airbyte_loaded_at) OVER (PARTITION BY post_id ORDER BY seq) IS NULL AS is_current
FROM (
  SELECT *, (lag(post_id) OVER w IS NULL
     OR post_type IS DISTINCT FROM lag(post_type) OVER w OR caption IS DISTINCT FROM lag(caption) OVER w
     OR location_name IS DISTINCT FROM lag(location_name) OVER w
     OR owner_username IS DISTINCT FROM lag(owner_username) OVER w) AS starts
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY _airbyte_loaded_at, _airbyte_extracted_at,
          _airbyte_raw_id) AS seq FROM raw_parsed WHERE _reject IS NULL)
  WINDOW w AS (PARTITION BY post_id ORDER BY seq))
WHERE starts""")


def _declared(table: str, not_null, unique, accepted) -> str:
    parts = [f"SELECT '{c}' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures FROM {table}"
             for c in not_null]
    parts += [f"SELECT '{c}', 'accepted_values', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}))::BIGINT FROM {table}"
              for c, vals in accepted]
    parts += [f"SELECT '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))::BIGINT"
              for c in unique]
    return _with("SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
                 + "\nUNION ALL ".join(parts) + ")")


CHECK_POST_PERFORMANCE_DECLARED_SQL = _declared(
    "perf", ["post_id", "owner_username", "likes_count", "comments_count", "total_engagement", "engagement_rate",
             "viral_score", "performance_tier"], ["post_id"],
    [("performance_tier", ["Viral", "High", "Medium", "Low"])])
CHECK_ACCOUNT_METRICS_DECLARED_SQL = _declared(
    "acct", ["account_sk", "owner_username", "total_posts", "avg_likes", "avg_comments", "avg_engagement_rate",
             "total_likes", "total_comments", "total_reach", "avg_reach_per_post", "post_frequency_per_week",
             "performance_tier"], ["owner_username"], [("performance_tier", ["High", "Medium", "Low"])])
CHECK_DAILY_TRENDS_DECLARED_SQL = _declared(
    "daily", ["date", "total_posts", "total_likes", "total_comments", "total_engagement"], ["date"],
    [("engagement_vs_avg", ["Above Average", "Below Average", "Average"]),
     ("trend_direction", ["Up", "Down", "Stable", "New"])])

CHECK_SOURCE_ENVELOPES_SQL = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n" + "\nUNION ALL ".join(
    [f"SELECT '{f}' AS source, '{c}' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures FROM {f}"
     for f in ("feed_raw", "feed_clean") for c in ("_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_loaded_at")]
    + [f"SELECT '{f}', '_airbyte_raw_id', 'unique', (SELECT count(*) FROM (SELECT _airbyte_raw_id FROM {f} "
       f"WHERE _airbyte_raw_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT" for f in ("feed_raw", "feed_clean")]) + ")"

CHECK_KEY_COLLISIONS_SQL = _with_curated("""
SELECT dimension, names, collisions, CASE WHEN collisions = 0 THEN 'pass' ELSE 'fail' END AS status FROM (
  SELECT 'account' AS dimension, count(DISTINCT account_username)::BIGINT AS names,
    (SELECT count(*) FROM (SELECT account_sk FROM dim_accounts GROUP BY 1 HAVING count(DISTINCT account_username) > 1))::BIGINT AS collisions
  FROM dim_accounts
  UNION ALL SELECT 'location', count(DISTINCT location_name)::BIGINT,
    (SELECT count(*) FROM (SELECT location_id FROM dim_locations GROUP BY 1 HAVING count(DISTINCT location_name) > 1))::BIGINT
  FROM dim_locations
  UNION ALL SELECT 'hashtag', count(DISTINCT hashtag_name)::BIGINT,
    (SELECT count(*) FROM (SELECT hashtag_id FROM dim_hashtags GROUP BY 1 HAVING count(DISTINCT hashtag_name) > 1))::BIGINT
  FROM dim_hashtags)""")


def _staged_raw_subset(where: str) -> str:
    return f"""(
  SELECT * EXCLUDE (_reject, video_view_count), coalesce(video_view_count, 0) AS video_view_count
  FROM raw_parsed WHERE _reject IS NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY {_NEWEST}) = 1)"""


def _merge_rows(name_col: str, key: str, first_only: bool) -> str:
    last = "" if first_only else ", max(last_updated_at) AS last_updated_at"
    return f"SELECT {name_key(name_col)} AS {key}, {name_col}, min(first_seen_at) AS first_seen_at{last}, {AS_OF} AS loaded_at"


MERGE_ACCOUNT_DIMENSION_SQL = _with(f"""
, before AS {_staged_raw_subset(f'_airbyte_loaded_at < {SPLIT_AT}')},
  after AS {_staged_raw_subset(f'_airbyte_loaded_at >= {SPLIT_AT}')},
  parts AS (
    SELECT owner_username AS account_username, min(created_at) AS first_seen_at, max(created_at) AS last_updated_at
    FROM before GROUP BY owner_username
    UNION ALL
    SELECT owner_username, min(created_at), max(created_at) FROM after GROUP BY owner_username)
{_merge_rows('account_username', 'account_sk', False)} FROM parts GROUP BY account_username""")

MERGE_LOCATION_DIMENSION_SQL = _with(f"""
, before AS {_staged_raw_subset(f'_airbyte_loaded_at < {SPLIT_AT}')},
  after AS {_staged_raw_subset(f'_airbyte_loaded_at >= {SPLIT_AT}')},
  parts AS (
    SELECT location_name, min(created_at) AS first_seen_at FROM before
    WHERE location_name IS NOT NULL AND NOT regexp_full_match(location_name, '{_WS}*') GROUP BY location_name
    UNION ALL
    SELECT location_name, min(created_at) FROM after
    WHERE location_name IS NOT NULL AND NOT regexp_full_match(location_name, '{_WS}*') GROUP BY location_name)
{_merge_rows('location_name', 'location_id', True)} FROM parts GROUP BY location_name""")

MERGE_HASHTAG_DIMENSION_SQL = _with_curated(f"""
SELECT {name_key('text')} AS hashtag_id, text AS hashtag_name, min(coalesce(posted_at, _airbyte_loaded_at)) AS first_seen_at,
  {AS_OF} AS loaded_at
FROM tag_rows WHERE post_id IS NOT NULL GROUP BY text""")

CHECK_BRIDGE_RELATIONSHIPS_SQL = _with_curated("""
SELECT DISTINCT 'hashtag_post' AS relation, post_id AS child_value FROM tag_pairs
  WHERE post_id NOT IN (SELECT post_id FROM unified)
UNION ALL SELECT DISTINCT 'hashtag_tag', hashtag_id FROM tag_pairs
  WHERE hashtag_id NOT IN (SELECT hashtag_id FROM dim_hashtags)
UNION ALL SELECT DISTINCT 'mention_post', post_id FROM mention_pairs
  WHERE post_id NOT IN (SELECT post_id FROM unified)
UNION ALL SELECT DISTINCT 'mention_account', mentioned_account_id FROM mention_pairs
  WHERE mentioned_account_id NOT IN (SELECT account_sk FROM dim_accounts)
UNION ALL SELECT DISTINCT 'metric_post', post_id FROM stg_clean
  WHERE post_id NOT IN (SELECT post_id FROM unified)""")

FULL_BUILD_SQL = _with_curated("""
SELECT * FROM (VALUES
  ('dim_posts', (SELECT count(*) FROM dim_posts)), ('dim_accounts', (SELECT count(*) FROM dim_accounts)),
  ('dim_locations', (SELECT count(*) FROM dim_locations)), ('dim_dates', (SELECT count(*) FROM dim_dates)),
  ('engagement_fact', (SELECT count(*) FROM fact)), ('metric_history', (SELECT count(*) FROM stg_clean)),
  ('hashtag_bridge', (SELECT count(*) FROM tag_pairs)), ('mention_bridge', (SELECT count(*) FROM mention_pairs)),
  ('dim_hashtags', (SELECT count(*) FROM dim_hashtags)), ('post_performance', (SELECT count(*) FROM perf)),
  ('account_metrics', (SELECT count(*) FROM acct)), ('daily_trends', (SELECT count(*) FROM daily)),
  ('posts_kpi_report', (SELECT count(*) FROM posts_report)),
  ('accounts_kpi_report', (SELECT count(*) FROM accounts_report)),
  ('trends_kpi_report', (SELECT count(*) FROM trends_report))) t(table_name, row_count)""")

STREAM_DAILY_ENGAGEMENT_SQL = _with("""
SELECT created_at::DATE AS date, count(*)::BIGINT AS posts, sum(likes_count)::BIGINT AS total_likes,
  sum(comments_count)::BIGINT AS total_comments, sum(likes_count + comments_count)::BIGINT AS total_engagement
FROM stg_clean GROUP BY created_at::DATE""")


def all_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every job these constants describe."""
    return {
        "stage_raw_posts": STAGE_RAW_POSTS_SQL,
        "stage_clean_posts": STAGE_CLEAN_POSTS_SQL,
        "rejected_envelopes": REJECTED_ENVELOPES_SQL,
        "build_dim_posts": BUILD_DIM_POSTS_SQL,
        "build_dim_accounts": BUILD_DIM_ACCOUNTS_SQL,
        "build_dim_locations": BUILD_DIM_LOCATIONS_SQL,
        "build_dim_dates": BUILD_DIM_DATES_SQL,
        "build_engagement_fact": BUILD_ENGAGEMENT_FACT_SQL,
        "post_performance": POST_PERFORMANCE_SQL,
        "account_metrics": ACCOUNT_METRICS_SQL,
        "daily_trends": DAILY_TRENDS_SQL,
        "posts_kpi_report": POSTS_KPI_REPORT_SQL,
        "accounts_kpi_report": ACCOUNTS_KPI_REPORT_SQL,
        "trends_kpi_report": TRENDS_KPI_REPORT_SQL,
        "post_type_performance": POST_TYPE_PERFORMANCE_SQL,
        "top_posts_vs_account": TOP_POSTS_VS_ACCOUNT_SQL,
        "top_posts": TOP_POSTS_SQL,
        "account_leaderboard": ACCOUNT_LEADERBOARD_SQL,
        "recent_trends": RECENT_TRENDS_SQL,
        "star_summary": STAR_SUMMARY_SQL,
        "check_engagement_rate_bounds": CHECK_ENGAGEMENT_RATE_BOUNDS_SQL,
        "check_total_engagement_formula": CHECK_TOTAL_ENGAGEMENT_FORMULA_SQL,
        "check_rank_uniqueness": CHECK_RANK_UNIQUENESS_SQL,
        "check_account_sanity": CHECK_ACCOUNT_SANITY_SQL,
        "check_date_gaps": CHECK_DATE_GAPS_SQL,
        "check_fact_missing_keys": CHECK_FACT_MISSING_KEYS_SQL,
        "account_daily_engagement": ACCOUNT_DAILY_ENGAGEMENT_SQL,
        "account_post_stats": ACCOUNT_POST_STATS_SQL,
        "check_totals_reconcile": CHECK_TOTALS_RECONCILE_SQL,
        "source_freshness": SOURCE_FRESHNESS_SQL,
        "load_metric_history": LOAD_METRIC_HISTORY_SQL,
        "full_refresh_metric_history": FULL_REFRESH_METRIC_HISTORY_SQL,
        "late_metric_snapshots": LATE_METRIC_SNAPSHOTS_SQL,
        "full_refresh_hashtag_bridge": FULL_REFRESH_HASHTAG_BRIDGE_SQL,
        "load_hashtag_bridge": LOAD_HASHTAG_BRIDGE_SQL,
        "load_mention_bridge": LOAD_MENTION_BRIDGE_SQL,
        "build_dim_hashtags": BUILD_DIM_HASHTAGS_SQL,
        "top_hashtags": TOP_HASHTAGS_SQL,
        "hashtag_performance": HASHTAG_PERFORMANCE_SQL,
        "hashtag_daily_trends": HASHTAG_DAILY_TRENDS_SQL,
        "unify_posts": UNIFY_POSTS_SQL,
        "mentioned_accounts": MENTIONED_ACCOUNTS_SQL,
        "location_performance": LOCATION_PERFORMANCE_SQL,
        "account_cohorts": ACCOUNT_COHORTS_SQL,
        "check_post_performance_declared": CHECK_POST_PERFORMANCE_DECLARED_SQL,
        "check_account_metrics_declared": CHECK_ACCOUNT_METRICS_DECLARED_SQL,
        "check_daily_trends_declared": CHECK_DAILY_TRENDS_DECLARED_SQL,
        "check_source_envelopes": CHECK_SOURCE_ENVELOPES_SQL,
        "check_key_collisions": CHECK_KEY_COLLISIONS_SQL,
        "merge_account_dimension": MERGE_ACCOUNT_DIMENSION_SQL,
        "merge_location_dimension": MERGE_LOCATION_DIMENSION_SQL,
        "merge_hashtag_dimension": MERGE_HASHTAG_DIMENSION_SQL,
        "check_bridge_relationships": CHECK_BRIDGE_RELATIONSHIPS_SQL,
        "full_build": FULL_BUILD_SQL,
        "stream_daily_engagement": STREAM_DAILY_ENGAGEMENT_SQL,
    }
