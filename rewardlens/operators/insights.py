"""Dashboard tables: per-reward performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.operators.reports import REDEEMED


def reward_performance(transactions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Per distinct reward id: least name, transactions, redemptions and redemption rate.

    Transactions are counted per reward id before joining, so a repeated
    reward row does not count a transaction twice; rewards without
    transactions appear with 0 and a NULL rate.
    """
    counts = (transactions.where(F.col("reward_campaign_id").isNotNull())
              .groupBy(F.col("reward_campaign_id").alias("reward_id"))
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_if(F.col("status") == F.lit(REDEEMED)).alias("redemptions")))
    names = rewards.groupBy(F.col("id").alias("reward_id")).agg(F.min("reward_name").alias("reward_name"))
    joined = names.join(counts, "reward_id", "left")
    tx = F.coalesce(F.col("transactions"), F.lit(0)).cast("long")
    red = F.coalesce(F.col("redemptions"), F.lit(0)).cast("long")
    return joined.select("reward_id", "reward_name", tx.alias("transactions"), red.alias("redemptions"),
                         F.when(tx > 0, red / tx).cast("double").alias("redemption_rate"))
