"""As-of lookup: the latest event at or before a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div
from rewardlens.functions.times import MICROS_PER_SECOND

BUCKET_SECONDS = 86_400


def with_latest_event(moments: DataFrame, events: DataFrame, keys: list[str], at: str, latest: str,
                      strict: bool = False, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds ``latest`` to ``moments``: the greatest ``events.at`` not after ``at`` among equal ``keys``.

    ``strict`` leaves out events at the very moment.  Without such an event,
    or with a NULL key, ``latest`` is NULL.  Both inputs name their time
    column ``at``.  Rows are ordered within ``(keys, time bucket)`` and only
    one row per bucket is ordered per key, so a busy key is spread over tasks.
    """
    def bucketed(df: DataFrame) -> DataFrame:
        return df.withColumn("_b", floor_div(F.unix_micros(at), bucket_seconds * MICROS_PER_SECOND))

    known = bucketed(events.select(*keys, at).distinct()).withColumn("_event", F.col(at))
    rows = bucketed(moments).withColumn("_event", F.lit(None).cast("timestamp")).unionByName(
        known, allowMissingColumns=True)
    is_event = F.col("_event").isNotNull()
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(at, is_event if strict else ~is_event).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_key = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, "_b").agg(F.max("_event").alias("_end")).withColumn(
        "_before", F.max("_end").over(per_key)).drop("_end")
    found = rows.withColumn("_within", F.max("_event").over(in_bucket)).where(~is_event)
    return found.join(buckets, [*keys, "_b"], "left").select(
        *moments.columns, F.coalesce("_within", "_before").alias(latest))
