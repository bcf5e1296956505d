"""Session jobs over the request log: sessions, their bounds, pairs and attribution.

Each job takes a session and the folder holding the platform's Parquet
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over tables registered under their names; the test
suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.context import pin_utc
from rewardlens.functions.routes import strict_int
from rewardlens.functions.times import local_date
from rewardlens.operators import attribution as attr
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.operators.sessions import clean_requests, request_sessions, routed_sessions, with_route_ids
from rewardlens.operators.sessions import session_bounds as session_bounds_table
from rewardlens.sources import tables

#: Campaigns and rewards of one session that are paired in one piece of work.
PAIR_BLOCK = 256

# Shared SQL steps: known users, whole-second UTC times, route ids, session numbers.
SESSIONIZED_SQL = """
WITH {prelude}kept AS (
  SELECT user_id, http_method, http_path,
         make_timestamp(epoch_us("timestamp") - ((epoch_us("timestamp") % 1000000) + 1000000) % 1000000) AS ts,
         CASE WHEN http_method = 'GET' AND starts_with(http_path, '/campaigns/')
              THEN split_part(http_path, '/', 3) END AS campaign_id,
         CASE WHEN http_method = 'POST' AND starts_with(http_path, '/rewards/')
              THEN split_part(http_path, '/', 3) END AS reward_id
  FROM {source} WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM kept
), flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > {gap} THEN 1 ELSE 0 END AS starts FROM lagged
), sessions AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY user_id ORDER BY ts
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_id
  FROM flagged
)"""


def _sessionized(gap_op: str = ">", source: str = "http_log", prelude: str = "") -> str:
    """The shared CTEs; ``prelude`` adds CTEs in front, ``source`` names the request relation."""
    return (SESSIONIZED_SQL.replace("> {gap}", f"{gap_op} 300").replace("{source}", source)
            .replace("{prelude}", prelude))


# Report rows per session; {flag} is the attribution test, {keep} the session filter.
_REPORT_TAIL_SQL = """, bounds AS (
  SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end,
         coalesce(array_to_string(list_sort(list_distinct(list(campaign_id))), ','), '') AS campaigns,
         coalesce(array_to_string(list_sort(list_distinct(list(reward_id))), ','), '') AS rewards_issued,
         count(campaign_id) AS n_views, count(reward_id) AS n_issues
  FROM sessions GROUP BY user_id, session_id
), views AS (
  SELECT user_id, session_id, CAST(campaign_id AS INTEGER) AS campaign, min(ts) AS first_view
  FROM sessions WHERE regexp_full_match(campaign_id, '[+-]?[0-9]+') AND TRY_CAST(campaign_id AS INTEGER) IS NOT NULL
  GROUP BY ALL
), issues AS (
  SELECT user_id, session_id, CAST(reward_id AS INTEGER) AS reward, max(ts) AS last_issue
  FROM sessions WHERE regexp_full_match(reward_id, '[+-]?[0-9]+') AND TRY_CAST(reward_id AS INTEGER) IS NOT NULL
  GROUP BY ALL
), hits AS (
  SELECT DISTINCT v.user_id, v.session_id
  FROM views v JOIN issues i ON v.user_id = i.user_id AND v.session_id = i.session_id
  JOIN campaign_reward_mapping m ON m.campaign_id = v.campaign AND m.reward_id = i.reward
  WHERE {flag}
)
SELECT b.user_id, b.session_start, b.session_end, b.campaigns, b.rewards_issued,
       h.user_id IS NOT NULL AS reward_driven_by_campaign_view
FROM bounds b LEFT JOIN hits h ON b.user_id = h.user_id AND b.session_id = h.session_id
WHERE {keep}
"""



def report_sql(flag: str = "TRUE", keep: str = "n_views > 0 AND n_issues > 0", source: str = "http_log",
               prelude: str = "") -> str:
    """SQL of the session report over ``source``."""
    return _sessionized(source=source, prelude=prelude) + _REPORT_TAIL_SQL.format(flag=flag, keep=keep)


_REPORT_SQL = _sessionized() + _REPORT_TAIL_SQL
SESSION_ATTRIBUTION_SQL = report_sql()
SESSION_ATTRIBUTION_ORDERED_SQL = _REPORT_SQL.format(
    flag="v.first_view < i.last_issue", keep="n_views > 0 AND n_issues > 0")
SESSION_REPORT_ALL_SQL = _REPORT_SQL.format(flag="TRUE", keep="TRUE")
SESSION_REPORT_TIME_FRAME_SQL = _REPORT_SQL.format(
    flag="TRUE", keep="n_views > 0 AND n_issues > 0 AND b.session_start BETWEEN "
                      "TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'")

SESSIONIZE_SQL = _sessionized() + """
SELECT user_id, ts AS "timestamp", http_method, http_path, session_id FROM sessions
"""

SESSIONIZE_STRICT_GAP_SQL = _sessionized(">=") + """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests
FROM sessions GROUP BY user_id, session_id
"""

SESSION_BOUNDS_SQL = _sessionized() + """
SELECT DISTINCT user_id, session_id,
       min(ts) OVER (PARTITION BY user_id, session_id) AS session_start,
       max(ts) OVER (PARTITION BY user_id, session_id) AS session_end,
       campaign_id, reward_id
FROM sessions
"""

SESSION_PAIRS_SQL = _sessionized() + """, bounds AS (
  SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end FROM sessions GROUP BY ALL
), c AS (SELECT DISTINCT user_id, session_id, campaign_id FROM sessions WHERE campaign_id IS NOT NULL),
   r AS (SELECT DISTINCT user_id, session_id, reward_id FROM sessions WHERE reward_id IS NOT NULL)
SELECT b.user_id, b.session_id, b.session_start, b.session_end, c.campaign_id, r.reward_id
FROM bounds b JOIN c USING (user_id, session_id) JOIN r USING (user_id, session_id)
"""

PAIR_ATTRIBUTION_SQL = _sessionized() + """, bounds AS (
  SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end FROM sessions GROUP BY ALL
), c AS (SELECT DISTINCT user_id, session_id, campaign_id FROM sessions WHERE campaign_id IS NOT NULL),
   r AS (SELECT DISTINCT user_id, session_id, reward_id FROM sessions WHERE reward_id IS NOT NULL)
SELECT b.user_id, b.session_id, b.session_start, b.session_end, c.campaign_id, r.reward_id,
       CASE WHEN EXISTS (
         SELECT 1 FROM campaign_reward_mapping m
         WHERE regexp_full_match(c.campaign_id, '[+-]?[0-9]+') AND regexp_full_match(r.reward_id, '[+-]?[0-9]+')
           AND m.campaign_id = TRY_CAST(c.campaign_id AS INTEGER) AND m.reward_id = TRY_CAST(r.reward_id AS INTEGER)
       ) THEN 1 ELSE 0 END AS reward_driven_by_campaign_view
FROM bounds b JOIN c USING (user_id, session_id) JOIN r USING (user_id, session_id)
"""

JOIN_COMPOSITE_SELF_SQL = _sessionized() + """
SELECT c.user_id, c.session_id, c.views, r.issues, c.views * r.issues AS pairs
FROM (SELECT user_id, session_id, count(*) AS views FROM sessions WHERE campaign_id IS NOT NULL GROUP BY ALL) c
JOIN (SELECT user_id, session_id, count(*) AS issues FROM sessions WHERE reward_id IS NOT NULL GROUP BY ALL) r
USING (user_id, session_id)
"""

ANY_FLAG_SQL = "WITH report AS (" + SESSION_ATTRIBUTION_SQL + """)
SELECT user_id, count(*) AS sessions, bool_or(reward_driven_by_campaign_view) AS any_driven
FROM report GROUP BY user_id
"""

ENGAGEMENT_INSIGHTS_SQL = _sessionized() + """, starts AS (
  SELECT user_id, session_id, min(ts) AS s FROM sessions GROUP BY ALL
), per_day AS (
  SELECT CAST(ts + INTERVAL 8 HOUR AS DATE) AS date, count(DISTINCT user_id) AS active_users, count(*) AS requests,
         count(campaign_id) AS views, count(reward_id) AS issues
  FROM sessions GROUP BY ALL
), session_days AS (
  SELECT CAST(s + INTERVAL 8 HOUR AS DATE) AS date, count(*) AS sessions FROM starts GROUP BY ALL
)
SELECT p.date, p.active_users, coalesce(d.sessions, 0) AS sessions, p.requests, p.views, p.issues
FROM per_day p LEFT JOIN session_days d USING (date)
"""


CAMPAIGN_CONVERSION_SQL = _sessionized() + """, views AS (
  SELECT DISTINCT user_id, session_id, CAST(campaign_id AS INTEGER) AS c FROM sessions
  WHERE regexp_full_match(campaign_id, '[+-]?[0-9]+') AND TRY_CAST(campaign_id AS INTEGER) IS NOT NULL
), issues AS (
  SELECT DISTINCT user_id, session_id, CAST(reward_id AS INTEGER) AS r FROM sessions
  WHERE regexp_full_match(reward_id, '[+-]?[0-9]+') AND TRY_CAST(reward_id AS INTEGER) IS NOT NULL
), converted AS (
  SELECT DISTINCT v.user_id, v.session_id, v.c AS k FROM views v
  JOIN issues i ON v.user_id = i.user_id AND v.session_id = i.session_id
  JOIN campaign_reward_mapping m ON m.campaign_id = v.c AND m.reward_id = i.r
)
SELECT v.c AS campaign_id, count(*) AS sessions_viewed, count(x.k) AS sessions_converted,
       count(x.k) / count(*) AS conversion_rate
FROM views v LEFT JOIN converted x ON v.user_id = x.user_id AND v.session_id = x.session_id AND v.c = x.k
GROUP BY v.c
"""


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known-user request with its per-user session number (new session after a gap over 300 s)."""
    pin_utc(spark)
    s = request_sessions(tables.http_log(spark, tables_dir))
    return s.select("user_id", "timestamp", "http_method", "http_path", "session_id")


def sessionize_strict_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions where a gap of 300 s or more ends the session; one row per session."""
    pin_utc(spark)
    s = session_bounds_table(tables.http_log(spark, tables_dir), split_on_equal=True)
    return s.drop("session_id")


def session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (session, campaign id, reward id) rows with the session's first and last time."""
    pin_utc(spark)
    routes = routed_sessions(tables.http_log(spark, tables_dir))
    w = Window.partitionBy(*attr.SESSION_KEYS)
    return routes.select("user_id", "session_id", F.min("first_time").over(w).alias("session_start"),
                         F.max("last_time").over(w).alias("session_end"), "campaign_id", "reward_id")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct in-session (campaign id text, reward id text) pairs with the session's bounds.

    The pairs are the output itself, so their number is views x issues per
    session by definition; only sessions with both kinds produce any.  Lists are
    cut into blocks, and every two blocks are a piece of work of their own, so the
    pairs of one long session are made by many tasks.
    """
    routes = routed_sessions(tables.http_log(spark, tables_dir))
    lists = routes.groupBy(*attr.SESSION_KEYS).agg(
        F.min("first_time").alias("session_start"), F.max("last_time").alias("session_end"),
        F.collect_set("campaign_id").alias("_cs"), F.collect_set("reward_id").alias("_rs"))
    both = lists.where((F.size("_cs") > 0) & (F.size("_rs") > 0))

    def blocks(ids: str):
        starts = F.sequence(F.lit(1), F.size(ids), F.lit(PAIR_BLOCK))
        return F.explode(F.transform(starts, lambda start: F.slice(ids, start, PAIR_BLOCK)))

    pieces = both.withColumn("_cs", blocks("_cs")).withColumn("_rs", blocks("_rs")).repartition(
        F.xxhash64(*attr.SESSION_KEYS, F.col("_cs")[0], F.col("_rs")[0]))
    return (pieces.withColumn("campaign_id", F.explode("_cs"))
            .select(*attr.SESSION_KEYS, "session_start", "session_end", "campaign_id", F.explode("_rs").alias("reward_id")))


def session_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct viewed campaign paired with every distinct issued reward of a session."""
    pin_utc(spark)
    return _pairs(spark, tables_dir)


def pair_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The in-session pairs, each flagged 1 when the mapping links campaign and reward."""
    pin_utc(spark)
    pairs = _pairs(spark, tables_dir)
    links = attr.distinct_links(tables.mapping(spark, tables_dir)).withColumn("_hit", F.lit(1))
    links = broadcast_if_small(links.select(F.col("campaign_id").alias("_lc"), F.col("reward_id").alias("_lr"),
                                            "_hit"))
    # Ids that are no number match nothing; keys of their own spread them over the join's tasks.
    nothing = F.lit(-(1 << 40)) - F.pmod(F.xxhash64(*attr.SESSION_KEYS, "reward_id"), F.lit(1 << 30))
    keyed = pairs.withColumns({"_c": F.coalesce(strict_int("campaign_id").cast("long"), nothing),
                               "_r": F.coalesce(strict_int("reward_id").cast("long"), nothing)})
    flagged = keyed.join(links, (F.col("_c") == F.col("_lc")) & (F.col("_r") == F.col("_lr")), "left")
    return flagged.select("user_id", "session_id", "session_start", "session_end", "campaign_id", "reward_id",
                          F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("reward_driven_by_campaign_view"))


def join_composite_self(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session with views and issues: their row counts and views x issues, without building the pairs."""
    pin_utc(spark)
    routes = routed_sessions(tables.http_log(spark, tables_dir))
    counts = routes.groupBy(*attr.SESSION_KEYS).agg(
        F.sum(F.when(F.col("campaign_id").isNotNull(), F.col("rows")).otherwise(0)).alias("views"),
        F.sum(F.when(F.col("reward_id").isNotNull(), F.col("rows")).otherwise(0)).alias("issues"))
    return (counts.where((F.col("views") > 0) & (F.col("issues") > 0))
            .withColumn("pairs", F.col("views") * F.col("issues")))


def session_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with a campaign view and a reward issue, flagged when a viewed campaign offers an issued reward."""
    pin_utc(spark)
    return attr.session_report(tables.http_log(spark, tables_dir), tables.mapping(spark, tables_dir))


def session_attribution_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As session_attribution, but the view must come strictly before the issue."""
    pin_utc(spark)
    return attr.session_report(tables.http_log(spark, tables_dir), tables.mapping(spark, tables_dir), ordered=True)


def session_report_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session, also those without a view or an issue ('' lists, flag false)."""
    pin_utc(spark)
    return attr.session_report(tables.http_log(spark, tables_dir), tables.mapping(spark, tables_dir), keep_all=True)


def session_report_time_frame(spark: SparkSession, tables_dir: str,
                              start: str = "2024-03-01 00:00:00", end: str = "2024-03-31 23:59:59") -> DataFrame:
    """session_attribution rows whose session starts within [start, end] UTC."""
    pin_utc(spark)
    return attr.session_report(tables.http_log(spark, tables_dir), tables.mapping(spark, tables_dir),
                               start=start, end=end)


def any_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user with attributed-report sessions: how many, and whether any was driven by a view."""
    report = session_attribution(spark, tables_dir)
    return report.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.bool_or("reward_driven_by_campaign_view").alias("any_driven"))


def engagement_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Singapore date: active users, sessions started, requests, campaign views and reward issues."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    rows = with_route_ids(clean_requests(log)).withColumn("date", local_date("timestamp"))
    daily = rows.groupBy("date").agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("requests"),
        F.count("campaign_id").alias("views"), F.count("reward_id").alias("issues"))
    starts = (session_bounds_table(log).groupBy(local_date("session_start").alias("date"))
              .agg(F.count(F.lit(1)).alias("sessions")))
    return (daily.join(starts, "date", "left")
            .select("date", "active_users", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
                    "requests", "views", "issues"))


def campaign_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per viewed campaign id: sessions that viewed it, sessions where a reward it offers was issued, and the rate.

    Sessions are those of session_attribution; a view or issue counts when
    its id text is a decimal integer, and the offer comes from the mapping.
    The matching is a join of each issued reward to the few campaigns that
    offer it, semi-joined to the session's views, so no campaign-by-reward
    pairs are formed.
    """
    pin_utc(spark)
    routes = routed_sessions(tables.http_log(spark, tables_dir), merge=False)
    views, issues = attr.views_and_issues(routes)
    views = views.select(*attr.SESSION_KEYS, F.col("campaign").alias("campaign_id"))
    links = broadcast_if_small(attr.distinct_links(tables.mapping(spark, tables_dir)))
    offered = (issues.join(links, issues["reward"] == links["reward_id"])
               .select(*attr.SESSION_KEYS, links["campaign_id"]).distinct())
    converted = offered.join(views, [*attr.SESSION_KEYS, "campaign_id"], "left_semi")
    viewed = views.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("sessions_viewed"))
    won = converted.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("sessions_converted"))
    out = viewed.join(won, "campaign_id", "left")
    n = F.coalesce(F.col("sessions_converted"), F.lit(0)).cast("long")
    return out.select("campaign_id", "sessions_viewed", n.alias("sessions_converted"),
                      (n / F.col("sessions_viewed")).cast("double").alias("conversion_rate"))


TOP_ACCOUNTS = 3

TOP_ACCOUNT_SESSIONS_SQL = report_sql(
    keep="TRUE", source="top_log",
    prelude=f"""top_accounts AS (
  SELECT user_id FROM http_log WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT {TOP_ACCOUNTS}
), top_log AS (SELECT * FROM http_log WHERE user_id IN (SELECT user_id FROM top_accounts)), """)


def top_account_sessions(spark: SparkSession, tables_dir: str, k: int = TOP_ACCOUNTS) -> DataFrame:
    """Every session of the k accounts with the most requests, as in session_report_all.

    Kiosks and crawlers show up here.  The accounts are a distributed top-k
    of per-user counts (ties by user id); the k ids are broadcast, a size
    fixed by ``k``, to keep only their requests before sessionizing, which
    gives the same sessions as sessionizing the whole log.
    """
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    counts = (log.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc("user_id")).limit(k).select("user_id")
    busy = log.join(F.broadcast(top), "user_id", "left_semi")
    return attr.session_report(busy, tables.mapping(spark, tables_dir), keep_all=True)
