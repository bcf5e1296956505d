"""How many users are active in a period, and how regularly each user sends requests.

Active users of any period come from one small summary per date, a mergeable sketch of the
users seen that day: a user active on several days counts once, and the log is not read
again.  The rhythm of requests needs every gap between a user's requests; gaps are summed
within days first, so a busy account is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div
from rewardlens.functions.times import local_date

#: Sketches of 2^16 registers: a relative standard error of 0.4 %, at most 64 KiB a date.
SKETCH_BITS = 16
DAY_SECONDS = 86_400
#: An account is automated from this many gaps on if they vary no more than this.
MIN_GAPS, MAX_VARIATION = 100, 1.5


def daily_user_summaries(log: DataFrame) -> DataFrame:
    """``date, users``: a sketch of the distinct known users of each Singapore date with requests."""
    known = log.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    return known.groupBy(local_date("timestamp").alias("date")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_users_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``active_users``: estimated distinct users from ``first`` to ``last``, both included, from summaries alone."""
    period = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return period.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("active_users"))


def _merged_days(summaries: DataFrame, days: int, step: int = 1) -> DataFrame:
    """For each date the union of the summaries of ``days`` dates, ``step`` apart, that end with it."""
    later = F.explode(F.sequence(F.lit(0), F.lit((days - 1) * step), F.lit(step)))
    return summaries.select("date", "users", later.alias("later")).groupBy(
        F.date_add("date", F.col("later")).alias("date")).agg(F.hll_union_agg("users").alias("users"))


def rolling_active_users(summaries: DataFrame) -> DataFrame:
    """``date, users_7d, users_28d`` for every date from the first to the last with a summary.

    Four weeks are merged from four single weeks, so each summary is copied 11 times, not 35.
    """
    dates = summaries.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("date"))
    week = _merged_days(summaries, 7)
    month = _merged_days(week, 4, step=7)

    def estimates(merged: DataFrame, name: str) -> DataFrame:
        return merged.select("date", F.hll_sketch_estimate("users").cast("double").alias(name))

    return (dates.join(estimates(week, "users_7d"), "date", "left").join(estimates(month, "users_28d"), "date", "left")
            .fillna(0.0, ["users_7d", "users_28d"]))


def request_rhythm(log: DataFrame, day_seconds: int = DAY_SECONDS) -> DataFrame:
    """``user_id, requests, mean_gap_s, gap_variation``: how evenly each user's requests are spaced.

    Times are whole seconds and several requests in one second are one.  ``gap_variation`` is
    the standard deviation of the gaps divided by their mean.  With ``m`` gaps that add up to
    ``span`` it is ``sqrt(m * sum of squared gaps - span^2) / span``, exact in whole numbers.
    """
    second = floor_div(F.unix_micros("timestamp"), 1_000_000)
    times = log.where("user_id IS NOT NULL AND timestamp IS NOT NULL").select("user_id", second.alias("t")).distinct()
    times = times.withColumn("day", floor_div(F.col("t"), day_seconds))
    gap = F.col("t") - F.lag("t").over(Window.partitionBy("user_id", "day").orderBy("t"))
    days = times.withColumn("gap", gap).groupBy("user_id", "day").agg(
        F.count("*").alias("n"), F.min("t").alias("first"), F.max("t").alias("last"),
        F.coalesce(F.sum(F.col("gap") * F.col("gap")), F.lit(0)).alias("squares"))
    # One row for each user and day: the gap from the last request of the day before.
    between = F.col("first") - F.lag("last").over(Window.partitionBy("user_id").orderBy("day"))
    users = days.withColumn("between", F.coalesce(between, F.lit(0))).groupBy("user_id").agg(
        F.sum("n").alias("requests"), (F.max("last") - F.min("first")).alias("span"),
        F.sum(F.col("squares") + F.col("between") * F.col("between")).alias("squares"))
    gaps, wide = F.col("requests") - 1, "decimal(38,0)"
    spread = gaps.cast("decimal(18,0)") * F.col("squares").cast("decimal(19,0)") - (
        F.col("span").cast("decimal(18,0)") * F.col("span").cast("decimal(18,0)")).cast(wide)
    several = F.col("requests") > 1
    return users.select(
        "user_id", "requests", F.when(several, F.col("span") / gaps).alias("mean_gap_s"),
        F.when(several, F.sqrt(spread.cast("double")) / F.col("span")).alias("gap_variation"))


def with_automation(rhythm: DataFrame, min_gaps: int = MIN_GAPS, max_variation: float = MAX_VARIATION) -> DataFrame:
    """Adds ``automated``: people's requests come in bursts with long pauses, those of kiosks and crawlers do not."""
    regular = (F.col("requests") > min_gaps) & (F.col("gap_variation") <= max_variation)
    return rhythm.withColumn("automated", F.coalesce(regular, F.lit(False)))
