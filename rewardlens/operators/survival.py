"""How soon vouchers are redeemed, with vouchers that are still open counted fairly.

A voucher that is not over yet says something about the days it has seen and nothing about
later ones.  On each day since issue the share of vouchers redeemed that day is taken of
those still at risk, and weighed by the share that was open until then (the estimate of
Aalen and Johansen: redeeming, expiring and cancelling compete).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div
from rewardlens.functions.times import MICROS_PER_DAY

ISSUED, REDEEMED = "issued", "redeemed"
ENDED = [REDEEMED, "expired", "cancelled"]


def voucher_lives(vouchers: DataFrame) -> DataFrame:
    """``voucher_id, reward_id, issued_at, ended_at, redeemed`` of every voucher with an issue.

    The earliest issue gives the reward; the earliest end from then on counts, a redemption
    before others at the same time.  Open vouchers have no ``ended_at``.
    """
    issues = vouchers.where((F.col("status") == ISSUED) & F.col("reward_id").isNotNull() & F.col("changed_at").isNotNull())
    issues = issues.groupBy("voucher_id").agg(F.min(F.struct("changed_at", "reward_id")).alias("i")).select(
        "voucher_id", "i.reward_id", F.col("i.changed_at").alias("issued_at"))
    ends = vouchers.where(F.col("status").isin(ENDED)).select("voucher_id", F.col("changed_at").alias("at"), "status")
    ends = ends.join(issues, "voucher_id").where("at >= issued_at").groupBy("voucher_id").agg(
        F.min(F.struct("at", (F.col("status") != REDEEMED).alias("other"))).alias("e"))
    return issues.join(ends, "voucher_id", "left").select(
        "voucher_id", "reward_id", "issued_at", F.col("e.at").alias("ended_at"), (~F.col("e.other")).alias("redeemed"))


def redemption_curve(lives: DataFrame, data_end: dt.datetime) -> DataFrame:
    """``reward_id, day, at_risk, redeemed, redeemed_share`` for every day with redemptions.

    Days are 24-hour spans from the issue, numbered from 0; a day counts once it is over at
    ``data_end``.  Vouchers are first counted by the last day they were at risk, so each
    reward has no more rows than days.
    """
    def day(until):
        return floor_div(F.unix_micros(until) - F.unix_micros("issued_at"), MICROS_PER_DAY)

    over = day(F.lit(data_end))
    seen_end = F.coalesce(F.col("end_day") < F.col("days"), F.lit(False))
    exits = (lives.withColumns({"days": over, "end_day": day(F.col("ended_at"))}).where("days > 0")
             .withColumn("seen_end", seen_end)
             .groupBy("reward_id", F.when(F.col("seen_end"), F.col("end_day")).otherwise(F.col("days") - 1).alias("day"))
             .agg(F.count("*").alias("left"), F.count_if("seen_end").alias("ended"),
                  F.count_if(F.col("seen_end") & F.col("redeemed")).alias("redeemed")))
    by_day = Window.partitionBy("reward_id").orderBy("day")
    at_risk = F.sum("left").over(Window.partitionBy("reward_id").orderBy(F.desc("day")))
    days = exits.withColumn("at_risk", at_risk)
    # Once all have ended nobody is left at risk, so that day's factor of 0 is never needed.
    stay = F.when(F.col("ended") < F.col("at_risk"), F.ln(1 - F.col("ended") / F.col("at_risk"))).otherwise(0.0)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("open", F.exp(F.coalesce(F.sum(stay).over(before), F.lit(0.0))))
    share = F.sum(F.col("open") * F.col("redeemed") / F.col("at_risk")).over(by_day)
    return days.select("reward_id", F.col("day").cast("int").alias("day"), "at_risk", "redeemed",
                       share.alias("redeemed_share")).where("redeemed > 0")
