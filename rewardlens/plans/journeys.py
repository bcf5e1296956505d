"""Jobs on what users do on the way to a reward."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.context import pin_utc
from rewardlens.functions.routes import campaign_view_id, strict_int
from rewardlens.functions.times import whole_seconds
from rewardlens.operators import journeys
from rewardlens.operators.sessions import clean_requests
from rewardlens.sources import tables


def campaign_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every viewed campaign's share in the redemptions, by how many would be lost without it."""
    pin_utc(spark)
    redemptions = (tables.vouchers(spark, tables_dir)
                   .where("status = 'redeemed' AND user_id IS NOT NULL AND reward_id IS NOT NULL AND changed_at IS NOT NULL")
                   .groupBy("voucher_id", "user_id", "reward_id").agg(whole_seconds(F.min("changed_at")).alias("at")))
    views = clean_requests(tables.http_log(spark, tables_dir)).select(
        "user_id", strict_int(campaign_view_id()).alias("campaign_id"), F.col("timestamp").alias("at")).where("campaign_id IS NOT NULL")
    return journeys.campaign_credit(views, redemptions)


def paths_to_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of requests that precede a reward issue in at least 1 % of the sessions with one."""
    pin_utc(spark)
    return journeys.paths_to_reward(tables.http_log(spark, tables_dir))
