"""Jobs over the request log: route tagging, filters, per-user time context and estimates.

Per-user time context (previous request, first and last request) is taken
from the bucketed sessionizer or from per-user aggregates, never from a
window over a whole user, so one very active account does not land in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.context import pin_utc, shared_root
from rewardlens.functions.routes import (CAMPAIGN_VIEW, REWARD_ISSUE, REWARD_VIEW, campaign_view_id, matches_route,
                                         path_field, reward_issue_id, strict_int)
from rewardlens.functions.times import MICROS_PER_SECOND, local_date, whole_seconds
from rewardlens.operators.sessions import SESSION_GAP_SECONDS, clean_requests, session_bounds, sessionize
from rewardlens.sources import tables

_ROUTES_SQL = """
  CASE WHEN http_method = 'GET' AND starts_with(http_path, '/campaigns/') THEN split_part(http_path, '/', 3) END
    AS campaign_id,
  CASE WHEN http_method = 'POST' AND starts_with(http_path, '/rewards/') THEN split_part(http_path, '/', 3) END
    AS reward_id"""
_TS = 'make_timestamp(epoch_us("timestamp"))'
_TS_SEC = 'make_timestamp(epoch_us("timestamp") // 1000000 * 1000000)'

EXTRACT_ROUTE_IDS_SQL = f"""
SELECT {_TS} AS "timestamp", http_method, http_path, user_id, {_ROUTES_SQL} FROM http_log
"""

CAST_ROUTE_ID_SQL = f"""
SELECT DISTINCT campaign_id AS campaign_id_text,
       CASE WHEN regexp_full_match(campaign_id, '[+-]?[0-9]+') THEN TRY_CAST(campaign_id AS INTEGER) END AS campaign_id
FROM (SELECT {_ROUTES_SQL} FROM http_log) WHERE campaign_id IS NOT NULL
"""

SPLIT_PART_SQL = """
SELECT http_path, split_part(http_path, '/', 3) AS field_3 FROM http_log WHERE http_path IS NOT NULL
"""

FILTER_LIKE_PREFIX_SQL = f"""
SELECT {_TS} AS "timestamp", http_method, http_path, user_id FROM http_log
WHERE http_method = 'GET' AND starts_with(http_path, '/campaigns/')
"""

FILTER_NULLS_SQL = """
SELECT false AS user_known, count(*) FILTER (user_id IS NULL) AS requests FROM http_log
UNION ALL SELECT true, count(*) FILTER (user_id IS NOT NULL) FROM http_log
"""

CASE_WHEN_SQL = """
SELECT CASE WHEN http_method = 'GET' AND starts_with(http_path, '/campaigns/') THEN 'campaign_view'
            WHEN http_method = 'POST' AND starts_with(http_path, '/rewards/') THEN 'reward_issue'
            WHEN http_method = 'GET' AND starts_with(http_path, '/rewards/') THEN 'reward_view'
            WHEN http_method IS NULL OR http_path IS NULL THEN 'unknown'
            ELSE 'other' END AS request_kind,
       count(*) AS requests
FROM http_log GROUP BY ALL
"""

SELECT_DISTINCT_SQL = f"""
SELECT DISTINCT {_TS} AS "timestamp", http_method, http_path, user_id FROM http_log
"""

PROJECT_COLUMNS_SQL = f"""
SELECT user_id, {_TS_SEC} AS event_time, http_method, http_path, CAST(length(http_path) AS INTEGER) AS path_length
FROM http_log
"""

LISTAGG_DISTINCT_SQL = f"""
SELECT user_id, array_to_string(list_sort(list_distinct(list(campaign_id))), ',') AS campaigns
FROM (SELECT user_id, {_ROUTES_SQL} FROM http_log WHERE user_id IS NOT NULL)
WHERE campaign_id IS NOT NULL GROUP BY user_id
"""

_KEPT_SQL = f"""
WITH kept AS (SELECT user_id, {_TS_SEC} AS ts FROM http_log WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
lagged AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM kept)"""

LAG_EVENT_TIME_SQL = _KEPT_SQL + """
SELECT user_id, ts AS "timestamp", prev AS previous_timestamp,
       CAST(epoch(ts) - epoch(prev) AS BIGINT) AS gap_seconds FROM lagged
"""

COALESCE_DEFAULT_SQL = _KEPT_SQL + """
SELECT user_id, ts AS "timestamp", coalesce(prev, ts) AS previous_or_self FROM lagged
"""

PARTITION_MIN_MAX_SQL = _KEPT_SQL + """
SELECT user_id, ts AS "timestamp", min(ts) OVER (PARTITION BY user_id) AS first_seen,
       max(ts) OVER (PARTITION BY user_id) AS last_seen FROM lagged
"""

INTERVAL_ARITHMETIC_SQL = _KEPT_SQL + """, gaps AS (SELECT epoch(ts) - epoch(prev) AS g FROM lagged WHERE prev IS NOT NULL)
SELECT 'within' AS gap_class, count(*) FILTER (g < 300) AS n FROM gaps
UNION ALL SELECT 'exactly_300', count(*) FILTER (g = 300) FROM gaps
UNION ALL SELECT 'over', count(*) FILTER (g > 300) FROM gaps
"""


def extract_route_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with the campaign id it viewed and the reward id it was issued, as logged text."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    return log.withColumns({"campaign_id": campaign_view_id(), "reward_id": reward_issue_id()})


def cast_route_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct viewed campaign id text with its INT value when it is a decimal integer."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    texts = log.select(campaign_view_id().alias("campaign_id_text")).where(
        F.col("campaign_id_text").isNotNull()).distinct()
    return texts.withColumn("campaign_id", strict_int("campaign_id_text"))


def split_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each path beside its third '/'-separated field ('' when absent)."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir).where(F.col("http_path").isNotNull())
    return log.select("http_path", path_field("http_path", 3).alias("field_3"))


def filter_like_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign-view requests: method exactly GET and a path starting with '/campaigns/'."""
    pin_utc(spark)
    return tables.http_log(spark, tables_dir).where(matches_route("http_method", "http_path", CAMPAIGN_VIEW))


def _two_counts(df: DataFrame, label: str, first: tuple, second: tuple) -> DataFrame:
    """Two labelled conditional counts as two rows (both present even when 0)."""
    counts = df.agg(F.count_if(first[1]).alias("a"), F.count_if(second[1]).alias("b"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(first[0]).alias(label), F.col("a").alias("n")),
        F.struct(F.lit(second[0]).alias(label), F.col("b").alias("n")))).alias("r")).select("r.*")


def filter_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with an unknown user and with a known user, counted."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    rows = _two_counts(log, "user_known", (False, F.col("user_id").isNull()), (True, F.col("user_id").isNotNull()))
    return rows.withColumnRenamed("n", "requests")


def request_kind() -> F.Column:
    """First matching rule: campaign view, reward issue, reward view, unknown (NULL method or path), other."""
    return (F.when(matches_route("http_method", "http_path", CAMPAIGN_VIEW), F.lit("campaign_view"))
            .when(matches_route("http_method", "http_path", REWARD_ISSUE), F.lit("reward_issue"))
            .when(matches_route("http_method", "http_path", REWARD_VIEW), F.lit("reward_view"))
            .when(F.col("http_method").isNull() | F.col("http_path").isNull(), F.lit("unknown"))
            .otherwise(F.lit("other")))


def case_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests counted by their first matching class."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    return log.groupBy(request_kind().alias("request_kind")).agg(F.count(F.lit(1)).alias("requests"))


def select_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without exact repeats; NULLs compare equal.

    Few rows repeat, so a first pass over each file would hold nearly all of its rows in
    memory.  Rows go to their partition first and are compared only there.
    """
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    return log.repartition(*log.columns).distinct()


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User, whole-second time, method, path and path length in code points."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    return log.select("user_id", whole_seconds("timestamp").alias("event_time"), "http_method", "http_path",
                      F.char_length("http_path").cast("int").alias("path_length"))


def listagg_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's distinct viewed campaign id texts, sorted by code point and joined with ','.

    Distinct (user, id) pairs are formed by a shuffle on both columns first,
    so a heavy user's views are deduplicated across many tasks before the
    per-user list is built.
    """
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir).where(F.col("user_id").isNotNull())
    pairs = log.select("user_id", campaign_view_id().alias("cid")).where(F.col("cid").isNotNull()).distinct()
    return pairs.groupBy("user_id").agg(F.array_join(F.array_sort(F.collect_list("cid")), ",").alias("campaigns"))


def _with_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = clean_requests(tables.http_log(spark, tables_dir)).select("user_id", "timestamp")
    return sessionize(log)


def lag_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known request with the user's previous request time and the gap in seconds."""
    pin_utc(spark)
    s = _with_previous(spark, tables_dir)
    gap = ((F.unix_micros("timestamp") - F.unix_micros("previous_time")) / MICROS_PER_SECOND).cast("long")
    return s.select("user_id", "timestamp", F.col("previous_time").alias("previous_timestamp"),
                    gap.alias("gap_seconds"))


def coalesce_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known request with the user's previous request time, or its own time for the first."""
    pin_utc(spark)
    s = _with_previous(spark, tables_dir)
    return s.select("user_id", "timestamp", F.coalesce("previous_time", "timestamp").alias("previous_or_self"))


def partition_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known request with its user's first and last request time.

    Computed as a per-user aggregate (partial on the map side) joined back.
    The aggregate is checkpointed: it is computed once, and the join can
    then split the rows of a busy user.
    """
    pin_utc(spark)
    log = clean_requests(tables.http_log(spark, tables_dir)).select("user_id", "timestamp")
    per_user = log.groupBy(F.col("user_id").alias("_u")).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    shared_root(spark)
    return (log.join(per_user.checkpoint(), F.col("user_id") == F.col("_u"))
            .select("user_id", "timestamp", "first_seen", "last_seen"))


def interval_arithmetic(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Gaps between a user's consecutive requests: under, exactly at and over the session gap."""
    pin_utc(spark)
    s = _with_previous(spark, tables_dir).where(F.col("previous_time").isNotNull())
    gap = F.unix_micros("timestamp") - F.unix_micros("previous_time")
    limit = gap_seconds * MICROS_PER_SECOND
    counts = s.agg(F.count_if(gap < limit).alias("within"), F.count_if(gap == limit).alias("exactly"),
                   F.count_if(gap > limit).alias("over"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("within").alias("gap_class"), F.col("within").alias("n")),
        F.struct(F.lit(f"exactly_{gap_seconds}").alias("gap_class"), F.col("exactly").alias("n")),
        F.struct(F.lit("over").alias("gap_class"), F.col("over").alias("n")))).alias("r")).select("r.*")


def approx_daily_active_users(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct users per Singapore date (HyperLogLog++, ~1% standard error)."""
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return log.groupBy(local_date("timestamp").alias("date")).agg(
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("active_users"))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per Singapore date of session start: session count and approximate p50, p90, p99 durations (s)."""
    pin_utc(spark)
    sessions = session_bounds(tables.http_log(spark, tables_dir)).select(
        F.col("session_start").alias("start"), F.col("session_end").alias("end"))
    duration = (F.unix_seconds("end") - F.unix_seconds("start")).cast("double")
    q = F.percentile_approx(duration, [0.5, 0.9, 0.99], accuracy)
    per_day = sessions.groupBy(local_date("start").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
    return per_day.select("date", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99"))


def approx_top_viewed_campaigns(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed campaign id texts with their view counts and rank.

    Counts are exact: a partial aggregate per id costs one small shuffle, well
    within the allowed error, and the top k is taken without sorting all ids
    on one task (``orderBy().limit()`` plans a distributed top-k).
    """
    pin_utc(spark)
    log = tables.http_log(spark, tables_dir)
    views = (log.select(campaign_view_id().alias("campaign_id")).where(F.col("campaign_id").isNotNull())
             .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")))
    top = views.orderBy(F.desc("n"), F.asc("campaign_id")).limit(k)
    # The window runs over the k rows of the top list only.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("campaign_id"))))
    return ranked.select("campaign_id", F.col("n").cast("double").alias("views"), F.col("rank").cast("int"))
