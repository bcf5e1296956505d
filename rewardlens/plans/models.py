"""Recommendation jobs over ratings and reward issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.context import new_work_dir, pin_utc
from rewardlens.functions.routes import REWARD_ISSUE, matches_route, reward_issue_id, strict_int
from rewardlens.functions.times import instant
from rewardlens.operators import recommend
from rewardlens.sources import tables

HOLDOUT_CUTOFF = "2024-06-01 00:00:00"


def recommend_rewards(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k rewards each rating user has not rated, learned from everyone's latest explicit ratings."""
    pin_utc(spark)
    return recommend.recommend_from_ratings(tables.ratings(spark, tables_dir), k)


def issue_strengths(log: DataFrame, rewards: DataFrame) -> DataFrame:
    """``user_id, reward_id, strength``: how often each known reward was issued to each known user."""
    issued = (log.where(F.col("user_id").isNotNull() & matches_route("http_method", "http_path", REWARD_ISSUE))
              .select("user_id", strict_int(reward_issue_id()).alias("reward_id"))
              .where(F.col("reward_id").isNotNull()))
    known = rewards.select(F.col("id").alias("reward_id")).where(F.col("reward_id").isNotNull())
    return (issued.join(known, "reward_id", "left_semi")
            .groupBy("user_id", "reward_id").agg(F.count(F.lit(1)).alias("strength")))


def recommend_rewards_implicit(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k rewards not yet issued to each user, learned from issue counts (implicit feedback)."""
    pin_utc(spark)
    strengths = issue_strengths(tables.http_log(spark, tables_dir), tables.rewards(spark, tables_dir))
    return recommend.recommend_from_strengths(strengths, k)


def rating_model_holdout_error(spark: SparkSession, tables_dir: str, cutoff: str = HOLDOUT_CUTOFF) -> DataFrame:
    """RMSE of the rating model on ratings after ``cutoff`` against the mean-rating baseline."""
    pin_utc(spark)
    return recommend.holdout_error(tables.ratings(spark, tables_dir), instant(cutoff))


def retrain_rating_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retraining: each candidate's error against the published model's, and which were published."""
    pin_utc(spark)
    return recommend.retrain_monthly(tables.ratings(spark, tables_dir), new_work_dir(spark, "rating-models"))
