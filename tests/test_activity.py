"""Active users from stored summaries, and session reports kept up to date, against the whole log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from rewardlens.functions.times import local_date
from rewardlens.operators import activity
from rewardlens.operators.attribution import session_report
from rewardlens.plans import users
from rewardlens.sources import tables


@pytest.fixture(scope="module")
def seen(spark, sf001):
    """Distinct users of each date, for exact counts."""
    log = tables.http_log(spark, sf001).where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    found = log.groupBy(local_date("timestamp").alias("date")).agg(F.collect_set("user_id").alias("users")).collect()
    return {row["date"]: set(row["users"]) for row in found}


def exact(seen, first, last):
    return len(set().union(*[users for date, users in seen.items() if first <= date <= last]))


def test_rolling_users_are_close(spark, sf001, seen):
    rows = {r["date"]: r for r in users.rolling_active_users(spark, sf001).collect()}
    first, last = min(seen), max(seen)
    assert sorted(rows) == [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    for date, row in rows.items():
        for days, name in ((7, "users_7d"), (28, "users_28d")):
            assert row[name] == pytest.approx(exact(seen, date - dt.timedelta(days=days - 1), date), rel=0.02)


def test_any_period_needs_only_the_summaries(spark, sf001, seen, tmp_path):
    activity.daily_user_summaries(tables.http_log(spark, sf001)).write.parquet(f"{tmp_path}/days")
    summaries = spark.read.parquet(f"{tmp_path}/days")
    draw, days = random.Random(4), sorted(seen)
    for _ in range(10):
        first, last = sorted(draw.sample(days, 2))
        found = activity.active_users_between(summaries, first, last).first()["active_users"]
        assert found == pytest.approx(exact(seen, first, last), rel=0.02)
    assert activity.active_users_between(summaries, dt.date(1999, 1, 1), dt.date(1999, 1, 2)).first()["active_users"] == 0


def test_only_dates_without_requests_between_two(spark):
    log = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2024, 2, 20)), (None, dt.datetime(2025, 1, 1))],
                                "user_id string, timestamp timestamp")
    rows = {r["date"]: (r["users_7d"], r["users_28d"]) for r in
            activity.rolling_active_users(activity.daily_user_summaries(log)).collect()}
    assert len(rows) == 51
    assert rows[dt.date(2024, 1, 20)] == (0, 1) and rows[dt.date(2024, 2, 1)] == (0, 0) and rows[dt.date(2024, 2, 20)] == (1, 1)
    assert activity.rolling_active_users(activity.daily_user_summaries(log.limit(0))).collect() == []
