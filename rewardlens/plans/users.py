"""Jobs on the users behind the requests: how many are active, and which are no people.

As in the other modules, each job takes a session and the folder of the Parquet tables, and
the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.context import new_work_dir, pin_utc
from rewardlens.operators import activity
from rewardlens.sources import tables

AUTOMATED_USERS_SQL = """
WITH times AS (
  SELECT DISTINCT user_id, epoch_us("timestamp") // 1000000 AS t FROM http_log
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
), gaps AS (SELECT user_id, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM times)
SELECT user_id, count(*) AS requests, avg(gap) AS mean_gap_s, stddev_pop(gap) / avg(gap) AS gap_variation,
       coalesce(count(gap) >= 100 AND stddev_pop(gap) / avg(gap) <= 1.5, FALSE) AS automated
FROM gaps GROUP BY user_id
"""


def automated_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's number of requests and their rhythm; kiosks and crawlers are flagged."""
    pin_utc(spark)
    return activity.with_automation(activity.request_rhythm(tables.http_log(spark, tables_dir)))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active within 7 and 28 days up to each date, estimated from stored daily summaries."""
    pin_utc(spark)
    store = new_work_dir(spark, "daily-users")
    activity.daily_user_summaries(tables.http_log(spark, tables_dir)).write.parquet(store)
    return activity.rolling_active_users(spark.read.parquet(store))
