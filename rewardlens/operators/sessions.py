"""Sessionizing requests: runs of one user's requests without a long gap.

A user's request starts a session when it is the user's first or comes more
than ``gap_seconds`` after the previous one (``split_on_equal`` makes a gap
of exactly ``gap_seconds`` split too).  Requests at the same instant always
share a session.  Sessions are numbered per user from 1 in time order.

Skew.  A plain ``Window.partitionBy(user)`` sorts every request of a user in
one task, and one account (a kiosk, a crawler) can hold a third of all rows.
Here rows are grouped by ``(user, time bucket)`` instead, so a heavy user's
history is spread over many tasks.  By default a bucket is as wide as the
session gap, so it can never split a session: the reports reduce each bucket
with a map-side-combined aggregation and no window touches raw rows.  Buckets
are then stitched together per user through a table with one row per user
and bucket, whose size per user is bounded by the time span, not by the
number of requests; it is the only thing windowed per user.  The result is
exactly that of the per-user window.

Two forms: ``sessionize`` numbers every row (for row-level outputs), and
``keyed_sessions`` reduces rows to per-session groups of chosen keys, which
is all the session reports need and windows the log only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rewardlens.context import shared_root
from rewardlens.functions.numbers import floor_div
from rewardlens.functions.routes import campaign_view_id, reward_issue_id
from rewardlens.functions.times import MICROS_PER_SECOND, whole_seconds

SESSION_GAP_SECONDS = 300
# Width of the time buckets that split a user's history across tasks; None
# means the session gap.  Two requests in a bucket no wider than the gap are
# less than a gap apart, so such a bucket never splits a session and needs no
# window over its rows.
BUCKET_SECONDS = None


def clean_requests(log: DataFrame, user_col: str = "user_id", time_col: str = "timestamp") -> DataFrame:
    """Requests with a known user and time, times truncated to whole seconds."""
    return (log.where(F.col(user_col).isNotNull() & F.col(time_col).isNotNull())
            .withColumn(time_col, whole_seconds(time_col)))


def with_route_ids(log: DataFrame) -> DataFrame:
    """Adds ``campaign_id`` and ``reward_id`` texts for campaign views and reward issues."""
    return log.withColumns({"campaign_id": campaign_view_id(), "reward_id": reward_issue_id()})


def _gap_breaks(later: Column, earlier: Column, gap_micros: int, split_on_equal: bool) -> Column:
    delta = later - earlier
    return delta >= gap_micros if split_on_equal else delta > gap_micros


def _width(bucket_seconds: int | None, gap_seconds: int) -> int:
    return gap_seconds if bucket_seconds is None else bucket_seconds


def _bucket_ids(events: DataFrame, time_col: str, width_seconds: int) -> DataFrame:
    return (events.withColumn("_t", F.unix_micros(F.col(time_col)))
            .withColumn("_b", floor_div(F.col("_t"), width_seconds * MICROS_PER_SECOND)))


def _number_buckets(buckets: DataFrame, user_col: str, gap: int, split_on_equal: bool) -> DataFrame:
    """Per (user, bucket) with ``_first``/``_last``: previous bucket's last time and session number."""
    per_user = Window.partitionBy(user_col).orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(per_user))
    buckets = buckets.withColumn(
        "_head", F.when(F.col("_prev_last").isNull()
                        | _gap_breaks(F.col("_first"), F.col("_prev_last"), gap, split_on_equal), 1).otherwise(0))
    return buckets.withColumn(
        "session_id", F.sum("_head").over(per_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


def in_gap_buckets(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Adds ``bucket`` to cleaned requests: the slice of time, as wide as the session gap, that never splits a session."""
    return requests.withColumn("bucket", floor_div(F.unix_micros("timestamp"), gap_seconds * MICROS_PER_SECOND))


def bucket_sessions(requests: DataFrame, *values: Column, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``user_id, bucket, session_id`` of requests with a ``bucket``, and the aggregates ``values`` of each bucket's requests."""
    buckets = requests.groupBy("user_id", F.col("bucket").alias("_b")).agg(
        F.unix_micros(F.min("timestamp")).alias("_first"), F.unix_micros(F.max("timestamp")).alias("_last"), *values)
    numbered = _number_buckets(buckets, "user_id", gap_seconds * MICROS_PER_SECOND, False)
    return numbered.drop("_first", "_last", "_prev_last", "_head").withColumnRenamed("_b", "bucket")


def sessionize(events: DataFrame, user_col: str = "user_id", time_col: str = "timestamp",
               gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
               bucket_seconds: int | None = BUCKET_SECONDS) -> DataFrame:
    """Adds ``session_id`` (INT, per user from 1) and ``previous_time`` to every row.

    ``previous_time`` is the time of the row before this one in the user's
    time order (ties adjacent, so a tied row's previous time is its own), or
    NULL for the user's first row.  Rows with a NULL user or time must be
    removed first.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    width_seconds = _width(bucket_seconds, gap_seconds)
    rows = _bucket_ids(events, time_col, width_seconds)
    if width_seconds <= gap_seconds:
        buckets = rows.groupBy(user_col, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
        numbered = _number_buckets(buckets, user_col, gap, split_on_equal)
        joined = rows.join(numbered.select(user_col, "_b", "_prev_last", "session_id"), [user_col, "_b"])
        in_bucket = Window.partitionBy(user_col, "_b").orderBy("_t")
        previous = F.coalesce(F.lag("_t").over(in_bucket), F.col("_prev_last"))
        return (joined.withColumn("previous_time", F.timestamp_micros(previous))
                .drop("_t", "_b", "_prev_last"))

    in_bucket = Window.partitionBy(user_col, "_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket))
    rows = rows.withColumn(
        "_brk", F.when(F.col("_prev").isNotNull() & _gap_breaks(F.col("_t"), F.col("_prev"), gap, split_on_equal), 1)
        .otherwise(0))
    # RANGE frame: rows tied in time see the same running count.
    rows = rows.withColumn(
        "_run", F.sum("_brk").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)))

    per_user = Window.partitionBy(user_col).orderBy("_b")
    buckets = (rows.groupBy(user_col, "_b")
               .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_brk").alias("_inner")))
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(per_user))
    buckets = buckets.withColumn(
        "_head", F.when(F.col("_prev_last").isNull()
                        | _gap_breaks(F.col("_first"), F.col("_prev_last"), gap, split_on_equal), 1).otherwise(0))
    buckets = buckets.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_head") + F.col("_inner"))
                              .over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    joined = rows.join(buckets.select(user_col, "_b", "_prev_last", "_head", "_offset"), [user_col, "_b"])
    previous = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    return (joined
            .withColumn("session_id", (F.col("_offset") + F.col("_head") + F.col("_run")).cast("int"))
            .withColumn("previous_time", F.timestamp_micros(previous))
            .drop("_t", "_b", "_prev", "_brk", "_run", "_prev_last", "_head", "_offset"))


def session_fragments(events: DataFrame, keys: list[str], user_col: str = "user_id", time_col: str = "timestamp",
                      gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                      bucket_seconds: int | None = BUCKET_SECONDS) -> DataFrame:
    """Rows reduced to fragments: one per user, time bucket, segment within the bucket and ``keys``.

    A segment is a run of the bucket's rows without a breaking gap.  Each
    fragment carries ``_first``/``_last`` (epoch microseconds) and ``rows``.
    With buckets no wider than the gap there is one segment per bucket and
    the reduction is a plain aggregation, combined on the map side; wider
    buckets find their segments with a window over ``(user, bucket)``.  No
    per-user window touches raw rows.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    width_seconds = _width(bucket_seconds, gap_seconds)
    rows = _bucket_ids(events, time_col, width_seconds)
    if width_seconds <= gap_seconds:
        return (rows.groupBy(user_col, "_b", *keys)
                .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("rows"))
                .withColumn("_seg", F.lit(0).cast("long")))
    in_bucket = Window.partitionBy(user_col, "_b").orderBy("_t")
    rows = rows.withColumn("_prev", F.lag("_t").over(in_bucket))
    rows = rows.withColumn(
        "_brk", F.when(F.col("_prev").isNotNull() & _gap_breaks(F.col("_t"), F.col("_prev"), gap, split_on_equal), 1)
        .otherwise(0))
    rows = rows.withColumn(
        "_seg", F.sum("_brk").over(in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return (rows.groupBy(user_col, "_b", "_seg", *keys)
            .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("rows")))


def stitch_fragments(fragments: DataFrame, keys: list[str], user_col: str = "user_id",
                     gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                     merge: bool = True) -> DataFrame:
    """Fragments merged into sessions: ``user, session_id, *keys, first_time, last_time, rows``.

    Segments (one row per user, bucket and segment) are numbered with a
    per-user window; a user has about one segment per session plus one per
    active bucket, never one per request.  With ``merge=False`` a session's
    key combination may appear once per bucket it spans, which per-session
    aggregates of min, max, sums and sets do not mind, and one shuffle is saved.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    segments = (fragments.groupBy(user_col, "_b", "_seg")
                .agg(F.min("_first").alias("_sf"), F.max("_last").alias("_sl")))
    per_user = Window.partitionBy(user_col).orderBy("_sf")
    segments = segments.withColumn("_pl", F.lag("_sl").over(per_user))
    segments = segments.withColumn(
        "_new", F.when(F.col("_pl").isNull() | _gap_breaks(F.col("_sf"), F.col("_pl"), gap, split_on_equal), 1)
        .otherwise(0))
    segments = segments.withColumn(
        "session_id", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    joined = fragments.join(segments.select(user_col, "_b", "_seg", "session_id"), [user_col, "_b", "_seg"])
    if not merge:
        return joined.select(user_col, "session_id", *keys, F.timestamp_micros("_first").alias("first_time"),
                             F.timestamp_micros("_last").alias("last_time"), "rows")
    return (joined.groupBy(user_col, "session_id", *keys)
            .agg(F.timestamp_micros(F.min("_first")).alias("first_time"),
                 F.timestamp_micros(F.max("_last")).alias("last_time"),
                 F.sum("rows").alias("rows")))


def keyed_sessions(events: DataFrame, keys: list[str], gap_seconds: int = SESSION_GAP_SECONDS,
                   split_on_equal: bool = False, bucket_seconds: int | None = BUCKET_SECONDS,
                   checkpoint: bool = True, merge: bool = True) -> DataFrame:
    """``user_id, session_id, *keys, first_time, last_time, rows`` from cleaned events.

    The fragment table is checkpointed (reliably, under the shared
    checkpoint folder): stitching reads it twice, and a lost executor then
    resumes from it instead of the raw log.
    """
    fragments = session_fragments(events, keys, gap_seconds=gap_seconds, split_on_equal=split_on_equal,
                                  bucket_seconds=bucket_seconds)
    if checkpoint:
        shared_root(events.sparkSession)
        fragments = fragments.checkpoint()
    return stitch_fragments(fragments, keys, gap_seconds=gap_seconds, split_on_equal=split_on_equal, merge=merge)


def session_bounds(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                   bucket_seconds: int | None = BUCKET_SECONDS) -> DataFrame:
    """``user_id, session_id, session_start, session_end, requests`` for every session of the log."""
    events = clean_requests(log).select("user_id", "timestamp")
    s = keyed_sessions(events, [], gap_seconds, split_on_equal, bucket_seconds)
    return s.select("user_id", "session_id", F.col("first_time").alias("session_start"),
                    F.col("last_time").alias("session_end"), F.col("rows").alias("requests"))


def routed_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                    bucket_seconds: int | None = BUCKET_SECONDS, checkpoint: bool = True, merge: bool = True) -> DataFrame:
    """Per session and (campaign id, reward id) texts seen together: times and request count.

    ``user_id, session_id, campaign_id, reward_id, first_time, last_time, rows``.
    """
    events = with_route_ids(clean_requests(log)).select("user_id", "timestamp", "campaign_id", "reward_id")
    return keyed_sessions(events, ["campaign_id", "reward_id"], gap_seconds, split_on_equal, bucket_seconds,
                          checkpoint, merge)


def request_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, split_on_equal: bool = False,
                     bucket_seconds: int | None = BUCKET_SECONDS) -> DataFrame:
    """Known-user requests, whole-second times, route ids and session numbers."""
    return sessionize(with_route_ids(clean_requests(log)), gap_seconds=gap_seconds,
                      split_on_equal=split_on_equal, bucket_seconds=bucket_seconds)
