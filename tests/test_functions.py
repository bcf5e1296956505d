"""Column expressions: times, routes, exact rounding and log line handling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardlens.functions.routes import strict_int
from rewardlens.functions import logs, numbers, routes, times

UTC = dt.timezone.utc


def one(spark, expr, value=None, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("2024-01-01T10:24:51.376+08:00", dt.datetime(2024, 1, 1, 2, 24, 51)),
    ("2024-01-01T02:24:51Z", dt.datetime(2024, 1, 1, 2, 24, 51)),
    ("2024-01-01T02:24:51.999+00:00", dt.datetime(2024, 1, 1, 2, 24, 51)),
    ("2024-01-01T09:24:51+07:00", dt.datetime(2024, 1, 1, 2, 24, 51)),
    ("2024-02-30T25:61:00+08:00", None), ("2024-02-30T10:00:00+08:00", None),
    ("-", None), ("null", None), ("1704067200", None), ("2024/01/01 10:00:00", None),
    ("2024-01-01T10:00:00", None), ("2024-01-01", None), ("", None), (None, None),
])
def test_parse_iso_instant(spark, text, expected):
    got = one(spark, times.parse_iso_instant("v"), text)
    assert got == expected


def test_whole_seconds_truncates_toward_the_past(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0, 0, 999_999, tzinfo=UTC),),
                                (dt.datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),), (None,)], "t TIMESTAMP")
    got = [r.r for r in df.select(times.whole_seconds("t").alias("r")).collect()]
    assert got == [dt.datetime(2024, 3, 1), dt.datetime(1969, 12, 31, 23, 59, 59), None]


def test_local_date_hour_and_week_ignore_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 16, 30, tzinfo=UTC),),
                                    (dt.datetime(2024, 3, 10, 23, 59, tzinfo=UTC),)], "t TIMESTAMP")
        rows = df.select(times.local_date("t").alias("d"), times.local_hour("t").alias("h"),
                         F.unix_micros(times.week_start("t")).alias("w"), times.utc_text("t").alias("x")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (rows[0].d, rows[0].h) == (dt.date(2024, 4, 1), 0)
    # 2024-03-10 is a Sunday: its week starts on Monday 2024-03-04.
    monday = int(dt.datetime(2024, 3, 4, tzinfo=UTC).timestamp()) * 1_000_000
    assert rows[1].w == monday
    assert rows[1].x == "2024-03-10 23:59:00"


def test_monday_midnight_starts_its_own_week(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 0, 0, tzinfo=UTC),)], "t TIMESTAMP")
    w = df.select(F.unix_micros(times.week_start("t")).alias("w")).first().w
    assert w == int(dt.datetime(2024, 3, 4, tzinfo=UTC).timestamp()) * 1_000_000


@pytest.mark.parametrize("method,path,campaign,reward", [
    ("GET", "/campaigns/12/x", "12", None), ("GET", "/campaigns/", "", None),
    ("GET", "/campaigns/12?ref=a", "12?ref=a", None), ("POST", "/campaigns/12", None, None),
    ("get", "/campaigns/12", None, None), ("GET", "/campaigns", None, None), ("GET", "/Campaigns/1", None, None),
    ("POST", "/rewards/7", None, "7"), ("GET", "/rewards/7", None, None), (None, "/campaigns/1", None, None),
    ("GET", None, None, None),
])
def test_route_ids(spark, method, path, campaign, reward):
    df = spark.createDataFrame([(method, path)], "http_method STRING, http_path STRING")
    r = df.select(routes.campaign_view_id().alias("c"), routes.reward_issue_id().alias("r")).first()
    assert (r.c, r.r) == (campaign, reward)


@pytest.mark.parametrize("text,value", [
    ("01003", 1003), ("1003", 1003), ("+7", 7), ("-3", -3), ("", None), ("summer-sale", None), ("12x", None),
    ("12?ref=a", None), (" 12", None), ("99999999999", None), ("2147483647", 2147483647), (None, None),
])
def test_strict_int(spark, text, value):
    assert one(spark, routes.strict_int("v"), text) == value


@pytest.mark.parametrize("num,den,expected", [
    (3125, 1000, 3.13), (3124999, 1000000, 3.12), (-60625, 1000, -60.63), (-97 * 100, 160, -60.63),
    (-400, 7, -57.14), (1, 3, 0.33), (2, 3, 0.67), (0, 5, 0.0), (-5, 1000, -0.01), (5, 1000, 0.01),
])
def test_rounded_ratio_halves_away_from_zero(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n BIGINT, d BIGINT")
    assert df.select(numbers.rounded_ratio(F.col("n"), F.col("d"), 2).alias("r")).first().r == expected


def test_rounded_ratio_agrees_with_exact_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal
    pairs = [(a, b) for a in range(-60, 61, 7) for b in range(1, 90, 11)]
    df = spark.createDataFrame(pairs, "n BIGINT, d BIGINT")
    got = [r.r for r in df.select(numbers.rounded_ratio(F.col("n") * 100, F.col("d"), 2).alias("r")).collect()]
    want = [float((Decimal(a * 100) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == want


@pytest.mark.parametrize("line,tokens,n", [
    ("a b c d", ["a", "b", "c", "d"], 4), ("a b c d HTTP/1.1", ["a", "b", "c", "d"], 5),
    ("a  b c", ["a", "", "b", "c"], 4), ("", ["", None, None, None], 1), ("a b c", ["a", "b", "c", None], 3),
    ("a b c d\r", ["a", "b", "c", "d\r"], 4),
])
def test_tokens(spark, line, tokens, n):
    from rewardlens.operators.logparse import line_tokens
    r = line_tokens(spark.createDataFrame([(line,)], "value STRING")).first()
    assert [r.token_0, r.token_1, r.token_2, r.token_3] == tokens and r.n_tokens == n


@pytest.mark.parametrize("line,reason", [
    ("", "empty"), ("2024-01-01T10:00:00+08:00 GET /campaigns/1", "too_few_fields"),
    ("2024-01-01T10:00:00+08:00 GET /campaigns/1 ab4ed990ad HTTP/1.1", "too_many_fields"),
    ("2024-01-01T10:00:00+08:00  GET /campaigns/1", "empty_field"),
    ("- GET /campaigns/1 ab4ed990ad", "bad_timestamp"),
    ("2024-02-30T10:00:00+08:00 GET /campaigns/1 ab4ed990ad", "bad_timestamp"),
    ("2024-01-01T10:00:00+08:00 GET /campaigns/1 ab4ed990ad", None),
    ("2024-01-01T10:00:00Z GET /campaigns/1 ab4ed990ad\r", None),
])
def test_malformed_reason(spark, line, reason):
    assert one(spark, logs.malformed_reason("v"), line) == reason


def test_utc_text_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # The clocks of Sydney skip 02:00 to 03:00 on 2024-10-06 and repeat it on 2024-04-07.
    seconds = [1712421000, 1728181800, 1728178200]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
        df = spark.createDataFrame([(s,) for s in seconds], "s long").select(times.utc_text(F.timestamp_seconds("s")).alias("x"))
        assert [r.x for r in df.collect()] == ["2024-04-06 16:30:00", "2024-10-06 02:30:00", "2024-10-06 01:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_trailing_line_ends_are_not_part_of_numbers_or_times(spark):
    row = spark.range(1).select(
        strict_int(F.lit("12\r")).alias("a"), strict_int(F.lit("12\n")).alias("b"), strict_int(F.lit("12")).alias("c"),
        times.parse_iso_instant(F.lit("2024-01-01T00:00:00Z\r")).alias("d")).first()
    assert tuple(row) == (None, None, 12, None)
