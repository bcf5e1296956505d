"""Transaction reports on hand-built tables, with results worked out by hand.

Campaigns, rewards and transactions below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rewardlens.operators import insights, quality, reports

UTC = dt.timezone.utc
TX = "id BIGINT, status STRING, updated_at TIMESTAMP, reward_campaign_id INT"
RW = "id INT, reward_name STRING, updated_at TIMESTAMP, campaign_id INT"
CP = "id INT, name STRING, status STRING"


def at(y, mo, d, h=11, mi=4, s=10):
    return dt.datetime(y, mo, d, h, mi, s, tzinfo=UTC)


@pytest.fixture(scope="module")
def sample(spark):
    days = [12, 13, 14, 15, 16, 17, 18, 19, 21, 22]
    tx = spark.createDataFrame([(i, "redeemed", at(2019, 8, d), 1) for i, d in enumerate(days)], TX)
    rw = spark.createDataFrame([(1, "Free Coffee", at(2019, 8, 1), 1), (2, "Cinema", at(2019, 8, 1), 1),
                                (3, "Spa", at(2019, 8, 1), 1)], RW)
    cp = spark.createDataFrame([(1, "Summer", "active"), (2, "Winter", "inactive"), (3, "Spring", "active")], CP)
    return tx, rw, cp


def test_peak_engagement_sample(sample):
    tx, rw, cp = sample
    rows = reports.campaign_hourly_activity(tx, rw, cp, 1, "2019-08-01 00:00:00", "2019-08-31 23:59:59").collect()
    assert len(rows) == 10
    assert {(r.no_of_transactions, r.time) for r in rows} == {(1, 19)}
    assert [r.date for r in rows] == sorted(r.date for r in rows)
    assert reports.campaign_hourly_activity(tx, rw, cp, 2, "2019-08-01 00:00:00", "2019-08-31 23:59:59").count() == 0


def test_peak_engagement_bounds_dates_and_weights(spark):
    tx = spark.createDataFrame([
        (1, "issued", at(2019, 8, 31, 16, 30, 0), 1),           # local 2019-09-01 00:30
        (2, "redeemed", at(2019, 8, 1, 0, 0, 0), 1),            # on the lower bound
        (3, "expired", dt.datetime(2019, 8, 31, 23, 59, 59, 700000, tzinfo=UTC), 1),  # truncates onto the bound
        (4, "redeemed", at(2019, 9, 1, 0, 0, 0), 1),            # outside
        (5, "redeemed", at(2019, 8, 10), 99),                   # unknown reward
        (6, "redeemed", at(2019, 8, 10), None),
    ], TX)
    rw = spark.createDataFrame([(1, "A", None, 1), (1, "A", None, 1), (2, "B", None, None)], RW)
    cp = spark.createDataFrame([(1, "C", "active"), (1, "C", "inactive")], CP)
    rows = reports.campaign_hourly_activity(tx, rw, cp, 1, "2019-08-01 00:00:00", "2019-08-31 23:59:59").collect()
    got = {(r.date, r.time): r.no_of_transactions for r in rows}
    # Two reward rows x two campaign rows: every transaction counts four times.
    assert got == {(dt.date(2019, 9, 1), 0): 4, (dt.date(2019, 8, 1), 8): 4, (dt.date(2019, 9, 1), 7): 4}


def _weekly(spark, counts, name_rows=(("Free Coffee", 1),)):
    rows, i = [], 0
    for week, n in counts:
        for _ in range(n):
            rows.append((i, "redeemed", at(2024, 1, 1) + dt.timedelta(weeks=week, hours=i % 50), 1))
            i += 1
    tx = spark.createDataFrame(rows + [(999, "Redeemed", at(2024, 1, 2), 1), (998, "issued", at(2024, 1, 2), 1)], TX)
    rw = spark.createDataFrame([(rid, name, None, 1) for name, rid in name_rows], RW)
    return [(r.reward_redeemed_count, r.percentage_difference) for r in
            reports.weekly_reward_performance(tx, rw).collect()]


def test_weekly_sample_numbers(spark):
    assert _weekly(spark, [(0, 7), (1, 3)]) == [(7, 0.0), (3, -57.14)]


def test_weekly_skips_empty_weeks(spark):
    assert _weekly(spark, [(0, 4), (2, 2)]) == [(4, 0.0), (2, -50.0)]


def test_weekly_rounds_half_away_from_zero(spark):
    assert _weekly(spark, [(0, 160), (1, 63)]) == [(160, 0.0), (63, -60.63)]


def test_weekly_two_ids_one_name_form_one_series(spark):
    assert _weekly(spark, [(0, 2)], name_rows=(("Free Coffee", 1), ("Free Coffee", 1))) == [(4, 0.0)]


def test_percentage_branch_for_zero_previous(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (3, 4)], "n BIGINT, p BIGINT")
    got = [r.x for r in df.select(reports.percentage_difference("n", "p").alias("x")).collect()]
    assert got == [100.0, 0.0, -25.0]


def test_audits(spark):
    tx = spark.createDataFrame([(1, "redeemed", at(2024, 1, 1), 1), (1, "redeemed", at(2024, 1, 1), 1),
                                (2, None, at(2024, 1, 1), 7), (None, "", None, None), (3, " ", at(2024, 1, 1), 1)], TX)
    rw = spark.createDataFrame([(1, "A", None, 5), (1, "A", None, 5)], RW)
    keys = {(r.id, r.n) for r in quality.repeated_keys(tx, "id").collect()}
    assert keys == {(1, 2), (None, 1)}
    assert {r.id for r in quality.missing_required(tx, ["status", "updated_at"]).collect()} == {2, None}
    assert [r.id for r in quality.orphans(tx, "reward_campaign_id", rw, "id").collect()] == [2]


def test_reward_insights_counts_each_transaction_once(spark):
    tx = spark.createDataFrame([(1, "redeemed", at(2024, 1, 1), 1), (2, "issued", at(2024, 1, 1), 1),
                                (3, "redeemed", at(2024, 1, 1), 9)], TX)
    rw = spark.createDataFrame([(1, "b", None, 1), (1, "a", None, 1), (2, "c", None, 1)], RW)
    rows = {r.reward_id: tuple(r)[1:] for r in insights.reward_performance(tx, rw).collect()}
    assert rows == {1: ("a", 2, 1, 0.5), 2: ("c", 0, 0, None)}


def test_top_slots_break_ties_toward_the_earlier_slot(spark):
    # Made-up slots: one with three transactions, then three with two each.
    hours = [(1, 10)] * 3 + [(3, 9)] * 2 + [(2, 15)] * 2 + [(2, 9)] * 2 + [(4, 1)]
    tx = spark.createDataFrame([(i, "issued", at(2024, 3, d, h, 0, 0), 1) for i, (d, h) in enumerate(hours)], TX)
    rw = spark.createDataFrame([(1, "A", None, 1)], RW)
    cp = spark.createDataFrame([(1, "C", "active")], CP)
    slots = reports.campaign_hourly_activity(tx, rw, cp, 1, "2024-03-01 00:00:00", "2024-03-31 23:59:59", 0)
    top = [(r.no_of_transactions, r.date.day, r.time) for r in slots.limit(3).collect()]
    assert top == [(3, 1, 10), (2, 2, 9), (2, 2, 15)]


def test_local_bounds_shift_the_range_by_the_offset(spark):
    from rewardlens.functions.times import instant
    tx = spark.createDataFrame([(1, "issued", at(2024, 2, 29, 16, 30, 0), 1),
                                (2, "issued", at(2024, 3, 31, 16, 0, 0), 1)], TX)
    rw = spark.createDataFrame([(1, "A", None, 1)], RW)
    cp = spark.createDataFrame([(1, "C", "active")], CP)
    shift = dt.timedelta(hours=8)
    lo, hi = instant("2024-03-01 00:00:00") - shift, instant("2024-03-31 23:59:59") - shift
    rows = reports.campaign_hourly_activity(tx, rw, cp, 1, lo, hi).collect()
    assert [(r.date, r.time) for r in rows] == [(dt.date(2024, 3, 1), 0)]
