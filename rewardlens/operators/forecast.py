"""Forecasts of weekly counts, with a likely range, and how past forecasts did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div
from rewardlens.functions.times import MICROS_PER_DAY

#: A week counts this much of the one after it.
DECAY = 0.9
#: Standard deviations on either side that hold 80 % of normally distributed counts.
RANGE = 1.2816
WEEK = 7 * MICROS_PER_DAY


def forecast_weeks(counts: DataFrame, name: str, past_weeks: int = 8, decay: float = DECAY) -> DataFrame:
    """``name, week_start, forecast, lower, upper, actual`` for the last weeks and the one to come.

    ``counts`` holds ``name``, ``week_start`` and ``n``; a missing week is one with a count of
    0.  A forecast is the mean of all earlier weeks, recent ones weighing more.  How far counts
    stray from it beyond pure chance is estimated from the same weeks over all names.
    """
    micros = F.unix_micros("week_start")
    first, last = counts.agg(F.min(micros), F.max(micros)).first()
    if first is None:
        return counts.select(name, "week_start", *[F.lit(0.0).alias(c) for c in ("forecast", "lower", "upper")], F.col("n").alias("actual"))
    weeks = counts.select(name, floor_div(micros - first, WEEK).cast("int").alias("week"), "n")
    last = (last - first) // WEEK
    targets = F.sequence(F.lit(max(1, last - past_weeks + 1)), F.lit(last + 1))

    # Weights of the weeks before week t add up to (1 - decay^t) / (1 - decay).
    weight = F.pow(F.lit(decay), F.col("target") - 1 - F.col("week"))
    sums = weeks.withColumn("target", F.explode(targets)).where("week < target").groupBy(name, "target").agg(
        F.sum(weight * F.col("n")).alias("total"), F.sum(weight * F.col("n") * F.col("n")).alias("squares"))
    every = weeks.select(name).distinct().withColumn("target", F.explode(targets))
    weights = (1 - F.pow(F.lit(decay), F.col("target"))) / (1 - decay)
    means = every.join(sums, [name, "target"], "left").fillna(0.0, ["total", "squares"]).select(
        name, "target", (F.col("total") / weights).alias("forecast"), (F.col("squares") / weights).alias("square"))
    # Chance alone gives counts a variance equal to their mean; one row for each forecast week.
    excess = means.groupBy("target").agg(F.greatest(F.lit(1.0), F.sum(
        F.col("square") - F.col("forecast") * F.col("forecast")) / F.sum("forecast")).alias("excess"))
    own = (1 - decay) / (1 + decay)
    reach = RANGE * F.sqrt(F.col("excess") * (F.col("forecast") + own) * (1 + own))
    actual = weeks.withColumnRenamed("week", "target").withColumnRenamed("n", "actual")
    return means.join(F.broadcast(excess), "target").join(actual, [name, "target"], "left").select(
        name, F.timestamp_micros(first + F.col("target").cast("long") * WEEK).alias("week_start"), "forecast",
        F.greatest(F.lit(0.0), F.col("forecast") - reach).alias("lower"), (F.col("forecast") + reach).alias("upper"),
        F.when(F.col("target") <= last, F.coalesce("actual", F.lit(0))).alias("actual"))
