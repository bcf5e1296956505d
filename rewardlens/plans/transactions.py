"""Jobs over reward transactions, rewards and campaigns.

Each job takes a session and the folder of Parquet tables and returns a lazy
DataFrame.  ``*_SQL`` constants state the same result in plain SQL over the
tables registered under their names (run in DuckDB by the tests).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.context import new_database, new_work_dir, pin_utc, shared_root
from rewardlens.functions import numbers
from rewardlens.functions.numbers import rounded_ratio
from rewardlens.functions.times import (LOCAL_OFFSET_HOURS, instant, local_date, local_hour, utc_date, utc_text,
                                        wall_clock, week_start)
from rewardlens.operators import insights, quality, reports
from rewardlens.operators.forecast import forecast_weeks
from rewardlens.operators.joins import broadcast_if_small
from rewardlens.operators import merge
from rewardlens.sources import tables
from rewardlens.sources.staging import truncate_seconds

DEFAULT_START = "2024-03-01 00:00:00"
DEFAULT_END = "2024-03-31 23:59:59"
RESULT_TABLE = "use_case1_output"
RESULT_COLUMNS = "no_of_transactions BIGINT, date DATE, time INT"


def _sec(c: str) -> str:
    """SQL: a timestamptz column as a naive UTC timestamp truncated to whole seconds."""
    return f"make_timestamp(epoch_us({c}) // 1000000 * 1000000)"


def _local(c: str) -> str:
    """SQL: Singapore wall-clock timestamp of a timestamptz column."""
    return f"make_timestamp(epoch_us({c}) + {LOCAL_OFFSET_HOURS * 3600 * 1000000})"


def _slots_sql(lo: str, hi: str, local_bounds: bool = False, limit: str = "") -> str:
    t = f"epoch_us({_sec('t.updated_at')})"
    shift = f" - {LOCAL_OFFSET_HOURS * 3600 * 1000000}" if local_bounds else ""
    return f"""
SELECT count(*) AS no_of_transactions, CAST({_local('t.updated_at')} AS DATE) AS date,
       CAST(hour({_local('t.updated_at')}) AS INTEGER) AS time
FROM reward_transaction t
JOIN reward_campaign r ON t.reward_campaign_id = r.id
JOIN campaign c ON r.campaign_id = c.id
WHERE c.id = (SELECT min(id) FROM campaign)
  AND {t} BETWEEN epoch_us(TIMESTAMP '{lo}'){shift} AND epoch_us(TIMESTAMP '{hi}'){shift}
GROUP BY ALL ORDER BY no_of_transactions DESC, date, time {limit}
"""


PEAK_ENGAGEMENT_SQL = _slots_sql(DEFAULT_START, DEFAULT_END)
PEAK_ENGAGEMENT_LOCAL_BOUNDS_SQL = _slots_sql(DEFAULT_START, DEFAULT_END, local_bounds=True)
PEAK_ENGAGEMENT_TOP_SQL = _slots_sql(DEFAULT_START, DEFAULT_END, limit="LIMIT 5")
REFRESH_RESULT_TABLE_SQL = _slots_sql("2024-04-01 00:00:00", "2024-04-30 23:59:59")

_WEEKLY_SQL = f"""
WITH weekly AS (
  SELECT r.reward_name, date_trunc('week', make_timestamp(epoch_us(t.updated_at))) AS week_start,
         count(*) AS reward_redeemed_count
  FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
  WHERE t.status = 'redeemed' AND t.updated_at IS NOT NULL
  GROUP BY ALL
), lagged AS (
  SELECT *, lag(reward_redeemed_count) OVER (PARTITION BY reward_name ORDER BY week_start) AS prev FROM weekly
)"""

WEEKLY_REWARD_PERFORMANCE_SQL = _WEEKLY_SQL + """
SELECT reward_name, reward_redeemed_count,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN 100.0
            ELSE sign(reward_redeemed_count - prev)
                 * ((abs(reward_redeemed_count - prev) * 20000 + prev) // (2 * prev)) / 100.0 END
         AS percentage_difference,
       week_start
FROM lagged ORDER BY reward_name, week_start
"""

CTE_CHAIN_SQL = _WEEKLY_SQL + """
SELECT reward_name, week_start, reward_redeemed_count, prev AS previous_week_count FROM lagged
"""

PERCENT_CHANGE_SQL = _WEEKLY_SQL + """
SELECT reward_name, week_start,
       CASE WHEN prev = 0 THEN 100.0 ELSE (reward_redeemed_count - prev) * 100.0 / prev END AS change
FROM lagged WHERE prev IS NOT NULL
"""

LAG_PERIOD_SQL = """
WITH w AS (
  SELECT reward_campaign_id, date_trunc('week', make_timestamp(epoch_us(updated_at))) AS week_start, count(*) AS n
  FROM reward_transaction
  WHERE status = 'redeemed' AND updated_at IS NOT NULL AND reward_campaign_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, lag(n) OVER (PARTITION BY reward_campaign_id ORDER BY week_start) AS previous_n FROM w
"""

RUNNING_SUM_SQL = """
WITH d AS (
  SELECT reward_campaign_id, CAST(make_timestamp(epoch_us(updated_at)) AS DATE) AS date, count(*) AS n
  FROM reward_transaction
  WHERE status = 'redeemed' AND updated_at IS NOT NULL AND reward_campaign_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(n) OVER (PARTITION BY reward_campaign_id ORDER BY date) AS cumulative_n FROM d
"""

SORT_DESC_SQL = """
SELECT reward_campaign_id, count(*) AS n FROM reward_transaction
WHERE status = 'redeemed' AND reward_campaign_id IS NOT NULL
GROUP BY ALL ORDER BY n DESC, reward_campaign_id
"""

SORT_MULTI_KEY_SQL = """
SELECT id, reward_name, make_timestamp(epoch_us(updated_at)) AS updated_at, campaign_id FROM reward_campaign
ORDER BY reward_name COLLATE "binary", updated_at NULLS LAST, id
"""

COUNT_BY_KEYS_SQL = f"""
SELECT CAST({_local('updated_at')} AS DATE) AS date, CAST(hour({_local('updated_at')}) AS INTEGER) AS time,
       count(id) AS n
FROM reward_transaction GROUP BY ALL
"""

COUNT_BY_WEEK_SQL = """
SELECT status, date_trunc('week', make_timestamp(epoch_us(updated_at))) AS week_start, count(*) AS n
FROM reward_transaction GROUP BY ALL
"""

EXTRACT_DATE_SQL = f"""
SELECT CAST({_local('updated_at')} AS DATE) AS date, count(*) AS n
FROM reward_transaction WHERE updated_at IS NOT NULL GROUP BY ALL
"""

EXTRACT_HOUR_SQL = f"""
SELECT CAST(hour({_local('updated_at')}) AS INTEGER) AS time, count(*) AS n
FROM reward_transaction WHERE updated_at IS NOT NULL GROUP BY ALL
"""

TRUNCATE_WEEK_SQL = """
SELECT date_trunc('week', make_timestamp(epoch_us(updated_at))) AS week_start, count(*) AS n
FROM reward_transaction WHERE updated_at IS NOT NULL GROUP BY ALL
"""

CONVERT_TIMEZONE_SQL = f"""
SELECT id, make_timestamp(epoch_us(updated_at)) AS updated_at, {_local('updated_at')} AS local_time
FROM reward_transaction
"""

FORMAT_TIMESTAMP_SQL = f"""
SELECT id, strftime({_sec('updated_at')}, '%Y-%m-%d %H:%M:%S') AS updated_at_text FROM reward_transaction
"""

FILTER_EQUALS_SQL = """
SELECT id, status, make_timestamp(epoch_us(updated_at)) AS updated_at, reward_campaign_id
FROM reward_transaction WHERE status = 'redeemed'
"""

FILTER_BETWEEN_SQL = """
SELECT id, status, make_timestamp(epoch_us(updated_at)) AS updated_at, reward_campaign_id
FROM reward_transaction
WHERE make_timestamp(epoch_us(updated_at)) BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT id, status, {_sec('updated_at')} AS updated_at, reward_campaign_id FROM reward_transaction
"""

JOIN_INNER_SQL = """
SELECT t.id, t.status, make_timestamp(epoch_us(t.updated_at)) AS updated_at, r.reward_name
FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
"""

JOIN_CHAIN_SQL = """
SELECT t.id, make_timestamp(epoch_us(t.updated_at)) AS updated_at, r.reward_name,
       c.name AS campaign_name, c.status AS campaign_status
FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
JOIN campaign c ON r.campaign_id = c.id
WHERE c.id = (SELECT min(id) FROM campaign)
"""

JOIN_EXISTS_FLAG_SQL = """
SELECT r.id, r.campaign_id,
       EXISTS (SELECT 1 FROM campaign_reward_mapping m WHERE m.campaign_id = r.campaign_id AND m.reward_id = r.id)
         AS in_mapping
FROM reward_campaign r
"""

PARAMETERIZED_QUERY_SQL = """
SELECT t.status, count(*) AS n
FROM reward_transaction t JOIN reward_campaign r ON t.reward_campaign_id = r.id
WHERE r.reward_name = 'Free Coffee'
GROUP BY ALL
"""

REWARD_INSIGHTS_SQL = """
WITH names AS (SELECT id AS reward_id, min(reward_name) AS reward_name FROM reward_campaign GROUP BY id),
counts AS (
  SELECT reward_campaign_id AS reward_id, count(*) AS transactions, count(*) FILTER (status = 'redeemed') AS redemptions
  FROM reward_transaction WHERE reward_campaign_id IS NOT NULL GROUP BY ALL
)
SELECT n.reward_id, n.reward_name, coalesce(c.transactions, 0) AS transactions,
       coalesce(c.redemptions, 0) AS redemptions,
       CASE WHEN coalesce(c.transactions, 0) > 0 THEN c.redemptions / c.transactions END AS redemption_rate
FROM names n LEFT JOIN counts c USING (reward_id)
"""

CAMPAIGN_REWARD_LINKS_SQL = """
WITH pairs AS (SELECT campaign_id, reward_id, count(*) AS copies FROM campaign_reward_mapping GROUP BY ALL),
cr AS (SELECT campaign_id, count(DISTINCT reward_id) AS campaign_rewards FROM campaign_reward_mapping GROUP BY ALL),
rc AS (SELECT reward_id, count(DISTINCT campaign_id) AS reward_campaigns FROM campaign_reward_mapping GROUP BY ALL)
SELECT p.campaign_id, p.reward_id, p.copies, cr.campaign_rewards, rc.reward_campaigns
FROM pairs p JOIN cr ON p.campaign_id IS NOT DISTINCT FROM cr.campaign_id
JOIN rc ON p.reward_id IS NOT DISTINCT FROM rc.reward_id
"""

AUDIT_PRIMARY_KEY_SQL = """
SELECT id, count(*) AS n FROM reward_transaction GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

AUDIT_NOT_NULL_SQL = """
SELECT id, status, make_timestamp(epoch_us(updated_at)) AS updated_at, reward_campaign_id
FROM reward_transaction WHERE status IS NULL OR updated_at IS NULL
"""

AUDIT_FOREIGN_KEY_SQL = """
SELECT id, status, make_timestamp(epoch_us(updated_at)) AS updated_at, reward_campaign_id
FROM reward_transaction t
WHERE reward_campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reward_campaign r WHERE r.id = t.reward_campaign_id)
"""

AUDIT_ALL_TABLES_SQL = """
SELECT 'campaign' AS table_name, 'primary_key' AS check_name, 'id' AS column_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM campaign GROUP BY id
                                         HAVING count(*) > 1 OR id IS NULL)) AS violations
UNION ALL SELECT 'reward_campaign', 'primary_key', 'id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM reward_campaign GROUP BY id
                                         HAVING count(*) > 1 OR id IS NULL))
UNION ALL SELECT 'reward_transaction', 'primary_key', 'id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM reward_transaction GROUP BY id
                                         HAVING count(*) > 1 OR id IS NULL))
UNION ALL SELECT 'reward_campaign', 'not_null', 'reward_name', (SELECT count(*) FROM reward_campaign WHERE reward_name IS NULL)
UNION ALL SELECT 'reward_campaign', 'not_null', 'updated_at', (SELECT count(*) FROM reward_campaign WHERE updated_at IS NULL)
UNION ALL SELECT 'reward_transaction', 'not_null', 'status', (SELECT count(*) FROM reward_transaction WHERE status IS NULL)
UNION ALL SELECT 'reward_transaction', 'not_null', 'updated_at',
       (SELECT count(*) FROM reward_transaction WHERE updated_at IS NULL)
UNION ALL SELECT 'reward_campaign', 'foreign_key', 'campaign_id',
       (SELECT count(*) FROM reward_campaign r WHERE campaign_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM campaign c WHERE c.id = r.campaign_id))
UNION ALL SELECT 'reward_transaction', 'foreign_key', 'reward_campaign_id',
       (SELECT count(*) FROM reward_transaction t WHERE reward_campaign_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM reward_campaign r WHERE r.id = t.reward_campaign_id))
"""

MERGE_REWARD_TRANSACTIONS_SQL = """
SELECT id, status, make_timestamp(epoch_us(updated_at)) AS updated_at, reward_campaign_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                               status COLLATE "binary" DESC NULLS LAST, reward_campaign_id DESC NULLS LAST) AS rn
  FROM reward_transaction)
WHERE rn = 1
"""


def _default_campaign(spark: SparkSession, tables_dir: str, campaign_id: int | None) -> int:
    if campaign_id is not None:
        return campaign_id
    return reports.smallest_campaign_id(tables.campaigns(spark, tables_dir))


def _slots(spark: SparkSession, tables_dir: str, campaign_id: int | None, start, end,
           offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    return reports.campaign_hourly_activity(
        tables.transactions(spark, tables_dir), tables.rewards(spark, tables_dir),
        tables.campaigns(spark, tables_dir), _default_campaign(spark, tables_dir, campaign_id), start, end,
        offset_hours)


def peak_engagement(spark: SparkSession, tables_dir: str, campaign_id: int | None = None,
                    start: str = DEFAULT_START, end: str = DEFAULT_END, database: str | None = None) -> DataFrame:
    """A campaign's transactions per Singapore date and hour in a UTC range, busiest first.

    The slots are stored in the result table ``use_case1_output`` (replaced
    on each run) and read back in order.  Parameters are bound as values.
    """
    pin_utc(spark)
    database = database or new_database(spark, "reports")
    slots = _slots(spark, tables_dir, campaign_id, start, end)
    stored = reports.store_result(spark, slots, f"`{database}`.{RESULT_TABLE}", RESULT_COLUMNS)
    return stored.orderBy(*reports.slot_order())


def peak_engagement_local_bounds(spark: SparkSession, tables_dir: str, campaign_id: int | None = None,
                                 start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Peak engagement with the range given as Singapore wall-clock times."""
    pin_utc(spark)
    shift = LOCAL_OFFSET_HOURS * 3600
    lo = instant(start) - dt.timedelta(seconds=shift)
    hi = instant(end) - dt.timedelta(seconds=shift)
    return _slots(spark, tables_dir, campaign_id, lo, hi)


def peak_engagement_top(spark: SparkSession, tables_dir: str, k: int = 5, campaign_id: int | None = None,
                        start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The k busiest slots; ties at the cut go to the earlier slot."""
    pin_utc(spark)
    return _slots(spark, tables_dir, campaign_id, start, end).limit(k)


def refresh_result_table(spark: SparkSession, tables_dir: str, campaign_id: int | None = None) -> DataFrame:
    """Fill the result table for March, then refill it for April; only April's rows remain."""
    pin_utc(spark)
    database = new_database(spark, "reports")
    peak_engagement(spark, tables_dir, campaign_id, DEFAULT_START, DEFAULT_END, database=database)
    return peak_engagement(spark, tables_dir, campaign_id, "2024-04-01 00:00:00", "2024-04-30 23:59:59",
                           database=database)


def weekly_reward_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly redemptions per reward name with the rounded change from the previous week with redemptions."""
    pin_utc(spark)
    return reports.weekly_reward_performance(tables.transactions(spark, tables_dir), tables.rewards(spark, tables_dir))


def weekly_redemption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's redemptions per reward name with a likely range, and the same for the last eight weeks."""
    pin_utc(spark)
    weekly = reports.weekly_redemptions_by_name(tables.transactions(spark, tables_dir), tables.rewards(spark, tables_dir))
    shared_root(spark)
    counts = weekly.withColumnRenamed("reward_redeemed_count", "n").checkpoint()
    return forecast_weeks(counts, "reward_name")


def _weekly_with_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    weekly = reports.weekly_redemptions_by_name(tables.transactions(spark, tables_dir),
                                                tables.rewards(spark, tables_dir))
    return reports.with_previous(weekly, "reward_name", "week_start", "reward_redeemed_count", "previous_week_count")


def cte_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly redemptions per reward name beside the previous week-with-redemptions count."""
    pin_utc(spark)
    return _weekly_with_previous(spark, tables_dir).select(
        "reward_name", "week_start", "reward_redeemed_count", "previous_week_count")


def percent_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded week-over-week change of redemptions per reward name."""
    pin_utc(spark)
    w = _weekly_with_previous(spark, tables_dir).where(F.col("previous_week_count").isNotNull())
    change = F.when(F.col("previous_week_count") == 0, F.lit(100.0)).otherwise(
        numbers.percent_change(F.col("reward_redeemed_count"), F.col("previous_week_count")))
    return w.select("reward_name", "week_start", change.alias("change"))


def _redeemed_with_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.redemptions(tables.transactions(spark, tables_dir)).where(
        F.col("reward_campaign_id").isNotNull())


def lag_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly redemptions per reward id beside the id's previous week with redemptions."""
    pin_utc(spark)
    weekly = (_redeemed_with_reward(spark, tables_dir)
              .groupBy("reward_campaign_id", week_start("updated_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    return reports.with_previous(weekly, "reward_campaign_id", "week_start", "n", "previous_n")


def running_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily redemptions per reward id with their running total."""
    pin_utc(spark)
    daily = (_redeemed_with_reward(spark, tables_dir)
             .groupBy("reward_campaign_id", utc_date("updated_at").alias("date"))
             .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("reward_campaign_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_n", F.sum("n").over(w))


def sort_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward ids by redemption count, largest first, then by id."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir)
    return (tx.where((F.col("status") == F.lit(reports.REDEEMED)) & F.col("reward_campaign_id").isNotNull())
            .groupBy("reward_campaign_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("reward_campaign_id")))


def sort_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward rows by name (code point), last update (NULLs last), then id."""
    pin_utc(spark)
    return tables.rewards(spark, tables_dir).orderBy(
        F.asc("reward_name"), F.asc_nulls_last("updated_at"), F.asc("id"))


def count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by Singapore date and hour, all campaigns and statuses."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir)
    return tx.groupBy(local_date("updated_at").alias("date"), local_hour("updated_at").alias("time")).agg(
        F.count("id").alias("n"))


def count_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions by status text and UTC week."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir)
    return tx.groupBy("status", week_start("updated_at").alias("week_start")).agg(F.count(F.lit(1)).alias("n"))


def extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per Singapore calendar date."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir).where(F.col("updated_at").isNotNull())
    return tx.groupBy(local_date("updated_at").alias("date")).agg(F.count(F.lit(1)).alias("n"))


def extract_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per Singapore hour of day over all dates."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir).where(F.col("updated_at").isNotNull())
    return tx.groupBy(local_hour("updated_at").alias("time")).agg(F.count(F.lit(1)).alias("n"))


def truncate_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions per UTC week beginning Monday."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir).where(F.col("updated_at").isNotNull())
    return tx.groupBy(week_start("updated_at").alias("week_start")).agg(F.count(F.lit(1)).alias("n"))


def convert_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction times beside their Singapore wall-clock time (TIMESTAMP_NTZ)."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir)
    return tx.select("id", "updated_at", wall_clock("updated_at").alias("local_time"))


def format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction times as whole-second UTC text."""
    tx = tables.transactions(spark, tables_dir)
    return tx.select("id", utc_text("updated_at").alias("updated_at_text"))


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose status is exactly 'redeemed'."""
    pin_utc(spark)
    return tables.transactions(spark, tables_dir).where(F.col("status") == F.lit(reports.REDEEMED))


def filter_between(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Transactions whose exact time lies in the closed UTC range."""
    pin_utc(spark)
    return tables.transactions(spark, tables_dir).where(
        F.col("updated_at").between(F.lit(instant(start)), F.lit(instant(end))))


def normalize_timestamps(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("updated_at",)) -> DataFrame:
    """Transactions with the listed time columns truncated to whole seconds."""
    pin_utc(spark)
    return truncate_seconds(tables.transactions(spark, tables_dir), list(columns))


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with the names of their rewards; unknown rewards drop out."""
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir)
    rw = tables.rewards(spark, tables_dir).select(F.col("id").alias("_rid"), "reward_name")
    return tx.join(rw, tx["reward_campaign_id"] == rw["_rid"]).select("id", "status", "updated_at", "reward_name")


def join_chain(spark: SparkSession, tables_dir: str, campaign_id: int | None = None) -> DataFrame:
    """Transactions of one campaign with reward name, campaign name and status."""
    pin_utc(spark)
    cid = _default_campaign(spark, tables_dir, campaign_id)
    tx = tables.transactions(spark, tables_dir)
    rw = (tables.rewards(spark, tables_dir).where(F.col("campaign_id") == F.lit(cid))
          .select(F.col("id").alias("_rid"), "reward_name", F.col("campaign_id").alias("_rc")))
    cp = (tables.campaigns(spark, tables_dir).where(F.col("id") == F.lit(cid))
          .select(F.col("id").alias("_cid"), F.col("name").alias("campaign_name"),
                  F.col("status").alias("campaign_status")))
    dims = broadcast_if_small(rw.join(cp, rw["_rc"] == cp["_cid"]))
    return (tx.join(dims, tx["reward_campaign_id"] == dims["_rid"])
            .select("id", "updated_at", "reward_name", "campaign_name", "campaign_status"))


def join_exists_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reward row flagged when the mapping links it to its own campaign."""
    pin_utc(spark)
    rw = tables.rewards(spark, tables_dir)
    links = (tables.mapping(spark, tables_dir).where(F.col("campaign_id").isNotNull() & F.col("reward_id").isNotNull())
             .select(F.col("campaign_id").alias("_c"), F.col("reward_id").alias("_r")).distinct()
             .withColumn("_hit", F.lit(True)))
    flagged = rw.join(links, (rw["campaign_id"] == links["_c"]) & (rw["id"] == links["_r"]), "left")
    return flagged.select("id", "campaign_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("in_mapping"))


def parameterized_query(spark: SparkSession, tables_dir: str, reward_name: str = "Free Coffee") -> DataFrame:
    """Transactions of rewards with exactly this name, counted by status; the name is bound, never spliced."""
    pin_utc(spark)
    suffix = uuid.uuid4().hex[:12]
    tx_view, rw_view = f"transactions_{suffix}", f"rewards_{suffix}"
    tables.transactions(spark, tables_dir).createOrReplaceTempView(tx_view)
    tables.rewards(spark, tables_dir).createOrReplaceTempView(rw_view)
    return spark.sql(
        f"SELECT t.status, count(*) AS n FROM {tx_view} t JOIN {rw_view} r ON t.reward_campaign_id = r.id "
        "WHERE r.reward_name = :reward_name GROUP BY t.status",
        args={"reward_name": reward_name})


def reward_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reward: transactions, redemptions and redemption rate."""
    pin_utc(spark)
    return insights.reward_performance(tables.transactions(spark, tables_dir), tables.rewards(spark, tables_dir))


def campaign_reward_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct mapping links with repeat counts and each side's distinct partner count.

    A NULL campaign or reward id forms its own group, so the joins back to
    the per-side counts are NULL-safe.
    """
    pin_utc(spark)
    m = tables.mapping(spark, tables_dir)
    pairs = m.groupBy("campaign_id", "reward_id").agg(F.count(F.lit(1)).alias("copies"))
    per_campaign = pairs.groupBy(F.col("campaign_id").alias("_c")).agg(F.count("reward_id").alias("campaign_rewards"))
    per_reward = pairs.groupBy(F.col("reward_id").alias("_r")).agg(F.count("campaign_id").alias("reward_campaigns"))
    return (pairs.join(per_campaign, F.col("campaign_id").eqNullSafe(F.col("_c")))
            .join(per_reward, F.col("reward_id").eqNullSafe(F.col("_r")))
            .select("campaign_id", "reward_id", "copies", "campaign_rewards", "reward_campaigns"))


def audit_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids held by several rows, or NULL, with their row counts."""
    pin_utc(spark)
    return quality.repeated_keys(tables.transactions(spark, tables_dir), "id")


def audit_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows missing a status or a time."""
    pin_utc(spark)
    return quality.missing_required(tables.transactions(spark, tables_dir), ["status", "updated_at"])


def audit_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction rows pointing at a reward id that no reward row has."""
    pin_utc(spark)
    return quality.orphans(tables.transactions(spark, tables_dir), "reward_campaign_id",
                           tables.rewards(spark, tables_dir), "id")


def audit_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts of every declared key, required column and reference."""
    pin_utc(spark)
    return quality.audit_tables(tables.campaigns(spark, tables_dir), tables.rewards(spark, tables_dir),
                                tables.transactions(spark, tables_dir))


def merge_reward_transactions(spark: SparkSession, tables_dir: str, cutoff: str = "2024-04-01 00:00:00") -> DataFrame:
    """Upsert the transactions in two overlapping batches and return the merged table.

    The first batch holds the rows updated before ``cutoff``; the second is
    the whole table, so every id of the first batch is merged twice.
    """
    pin_utc(spark)
    database = new_database(spark, "merge")
    table = merge.create_merge_table(spark, f"`{database}`.reward_transaction",
                                     "id BIGINT, status STRING, updated_at TIMESTAMP, reward_campaign_id INT",
                                     new_work_dir(spark, "merge-table"))
    tx = tables.transactions(spark, tables_dir)
    merge.merge_into(spark, table, tx.where(F.col("updated_at") < F.lit(instant(cutoff))))
    return merge.merge_into(spark, table, tx)


def round_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating per reward rounded to two places, halves away from zero."""
    pin_utc(spark)
    r = tables.ratings(spark, tables_dir)
    per = r.groupBy("reward_id").agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("_sum"))
    return per.select("reward_id", "ratings", rounded_ratio(F.col("_sum"), F.col("ratings"), 2).alias("avg_rating"))


ROUND_DECIMAL_SQL = """
SELECT reward_id, count(*) AS ratings, ((sum(rating) * 200 + count(*)) // (2 * count(*))) / 100.0 AS avg_rating
FROM reward_rating GROUP BY reward_id
"""


REDEMPTION_LATENCY_SQL = """
WITH per_id AS (
  SELECT id, min(updated_at) AS first_t, min(updated_at) FILTER (status = 'redeemed') AS red_t
  FROM reward_transaction WHERE updated_at IS NOT NULL GROUP BY id
), redeemed AS (
  SELECT p.id, p.first_t, p.red_t, min(t.reward_campaign_id) AS reward_id
  FROM per_id p JOIN reward_transaction t
    ON t.id = p.id AND t.updated_at = p.red_t AND t.status = 'redeemed'
  WHERE p.red_t > p.first_t
  GROUP BY ALL
), lat AS (
  SELECT reward_id, (epoch_us(red_t) - epoch_us(first_t)) // 1000000 AS s FROM redeemed WHERE reward_id IS NOT NULL
)
SELECT reward_id, count(*) AS redemptions_tracked, avg(s) AS mean_latency_seconds,
       min(s) AS min_latency_seconds, max(s) AS max_latency_seconds
FROM lat GROUP BY reward_id
"""


def redemption_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reward: redemptions whose transaction id was seen earlier, and how long after it they came.

    A transaction id can come again with a later time and a new status.
    Its redemption is tracked when its first row with status exactly
    'redeemed' is later than its first row of any status; the latency is
    the difference in whole seconds, and the reward is that of the first
    redeemed row (the smallest id on a tie).  Versions are reduced per id
    with map-side partial aggregation, then per reward.
    """
    pin_utc(spark)
    tx = tables.transactions(spark, tables_dir).where(F.col("updated_at").isNotNull())
    redeemed = F.col("status") == F.lit(reports.REDEEMED)
    per_id = tx.groupBy("id").agg(
        F.min("updated_at").alias("first_t"),
        F.min(F.when(redeemed, F.struct(F.col("updated_at").alias("t"),
                                        F.col("reward_campaign_id").isNull().alias("no_reward"),
                                        F.col("reward_campaign_id").alias("reward")))).alias("_r"))
    tracked = per_id.where(F.col("_r.t") > F.col("first_t")).where(F.col("_r.reward").isNotNull())
    seconds = numbers.floor_div(F.unix_micros("_r.t") - F.unix_micros("first_t"), 1_000_000)
    lat = tracked.select(F.col("_r.reward").alias("reward_id"), seconds.alias("s"))
    return lat.groupBy("reward_id").agg(
        F.count(F.lit(1)).alias("redemptions_tracked"), F.avg("s").alias("mean_latency_seconds"),
        F.min("s").alias("min_latency_seconds"), F.max("s").alias("max_latency_seconds"))

