"""Reward transaction reports: a campaign's busiest local hours and weekly redemptions.

Dimension rows may repeat, and every combination of matching rows counts.
Instead of multiplying fact rows through repeated dimension rows, each
dimension is first reduced to one row per key with its copy count, and the
fact side is weighted by the product of copies.  The fact table is filtered
on its raw columns (pushed into the Parquet scan) and pre-aggregated before
any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rewardlens.functions.numbers import rounded_ratio
from rewardlens.functions.times import (LOCAL_OFFSET_HOURS, local_date, local_hour, truncated_range, week_start,
                                        whole_seconds)
from rewardlens.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

REDEEMED = "redeemed"


def slot_order() -> list[F.Column]:
    """Busiest slot first, then date and hour ascending."""
    return [F.desc("no_of_transactions"), F.asc("date"), F.asc("time")]


def campaign_reward_weights(rewards: DataFrame, campaigns: DataFrame, campaign_id: int) -> DataFrame:
    """(reward id, weight) for one campaign: reward rows times campaign rows that join."""
    reward_rows = (rewards.where(F.col("campaign_id") == F.lit(campaign_id))
                   .groupBy("id", "campaign_id").agg(F.count(F.lit(1)).alias("_r")))
    campaign_rows = (campaigns.where(F.col("id") == F.lit(campaign_id))
                     .groupBy(F.col("id").alias("_cid")).agg(F.count(F.lit(1)).alias("_c")))
    return (reward_rows.join(campaign_rows, reward_rows["campaign_id"] == campaign_rows["_cid"])
            .select(F.col("id").alias("reward_id"), (F.col("_r") * F.col("_c")).alias("weight")))


def campaign_hourly_activity(transactions: DataFrame, rewards: DataFrame, campaigns: DataFrame, campaign_id: int,
                             start: str | dt.datetime, end: str | dt.datetime,
                             offset_hours: int = LOCAL_OFFSET_HOURS,
                             broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Transactions of one campaign per local date and hour within ``[start, end]`` UTC.

    Times are truncated to whole seconds before the range test.  Every status
    counts, and each combination of matching transaction, reward and
    campaign rows counts once.  Returns ``no_of_transactions, date, time``,
    busiest slot first.
    """
    lo, hi = truncated_range(start, end)
    facts = (transactions
             .where((F.col("updated_at") >= F.lit(lo)) & (F.col("updated_at") < F.lit(hi)))
             .select("reward_campaign_id", whole_seconds("updated_at").alias("ts")))
    weights = broadcast_if_small(campaign_reward_weights(rewards, campaigns, campaign_id), broadcast_max_rows)
    joined = facts.join(weights, facts["reward_campaign_id"] == weights["reward_id"])
    return (joined.groupBy(local_date("ts", offset_hours).alias("date"), local_hour("ts", offset_hours).alias("time"))
            .agg(F.sum("weight").cast("long").alias("no_of_transactions"))
            .select("no_of_transactions", "date", "time")
            .orderBy(*slot_order()))


def smallest_campaign_id(campaigns: DataFrame) -> int:
    """The smallest campaign id (one aggregate row to the driver)."""
    return campaigns.agg(F.min("id")).first()[0]


def store_result(spark: SparkSession, df: DataFrame, table: str, columns_ddl: str) -> DataFrame:
    """Create ``table`` if absent, replace its contents with ``df`` and return a scan of it.

    Rows are inserted by position, so ``df`` must have the table's column order.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet")
    df.write.insertInto(table, overwrite=True)
    return spark.table(table)


def redemptions(transactions: DataFrame) -> DataFrame:
    """Transactions whose status is exactly 'redeemed' (case and spaces matter) with a known time."""
    return transactions.where((F.col("status") == F.lit(REDEEMED)) & F.col("updated_at").isNotNull())


def weekly_redemptions_by_name(transactions: DataFrame, rewards: DataFrame,
                               broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``reward_name, week_start, reward_redeemed_count`` counting each transaction-reward row pair.

    Facts are counted per (reward id, week) before the join, and reward rows
    per (id, name), so repeated rows weigh in without multiplying rows.
    """
    per_id = (redemptions(transactions)
              .groupBy(F.col("reward_campaign_id").alias("rid"), week_start("updated_at").alias("week_start"))
              .agg(F.count(F.lit(1)).alias("_n")))
    names = rewards.groupBy("id", "reward_name").agg(F.count(F.lit(1)).alias("_copies"))
    names = broadcast_if_small(names, broadcast_max_rows)
    joined = per_id.join(names, per_id["rid"] == names["id"])
    return (joined.groupBy("reward_name", "week_start")
            .agg(F.sum(F.col("_n") * F.col("_copies")).cast("long").alias("reward_redeemed_count")))


def with_previous(df: DataFrame, key: str, order: str, value: str, previous: str) -> DataFrame:
    """Adds the value of the key's latest earlier row (no empty periods filled)."""
    return df.withColumn(previous, F.lag(value).over(Window.partitionBy(key).orderBy(order)))


def percentage_difference(current: str, previous: str) -> F.Column:
    """0 for a first week, 100 after a zero week, else the change rounded to two places."""
    return (F.when(F.col(previous).isNull(), F.lit(0.0))
            .when(F.col(previous) == 0, F.lit(100.0))
            .otherwise(rounded_ratio((F.col(current) - F.col(previous)) * 100, F.col(previous), 2)))


def weekly_reward_performance(transactions: DataFrame, rewards: DataFrame,
                              broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Weekly redemptions per reward name with the change from its previous week with redemptions."""
    weekly = weekly_redemptions_by_name(transactions, rewards, broadcast_max_rows)
    weekly = with_previous(weekly, "reward_name", "week_start", "reward_redeemed_count", "_prev")
    return (weekly.select("reward_name", "reward_redeemed_count",
                          percentage_difference("reward_redeemed_count", "_prev").alias("percentage_difference"),
                          "week_start")
            .orderBy("reward_name", "week_start"))
