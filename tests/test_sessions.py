"""Session rules on hand-built requests: gaps, ties, truncation, routes and attribution order.

The users, paths and times below are made up for the test.  Times are
Singapore local (+08:00), so 10:00 is 02:00 UTC.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rewardlens.operators import attribution, sessions
from rewardlens.plans import sessions as session_jobs

SGT = dt.timezone(dt.timedelta(hours=8))


def t(hms: str, micros: int = 0) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2020, 6, 1, h, m, s, micros, tzinfo=SGT)


REQUESTS = [
    ("u1", t("10:00:00"), "GET", "/campaigns/10"), ("u1", t("10:01:00"), "GET", "/campaigns/9"),
    ("u1", t("10:02:00"), "POST", "/rewards/100"),
    ("u2", t("10:00:00"), "POST", "/rewards/100"), ("u2", t("10:01:00"), "GET", "/campaigns/10"),
    ("u3", t("10:00:00"), "GET", "/campaigns/10"), ("u3", t("10:05:00"), "POST", "/rewards/100"),
    ("u4", t("10:00:00"), "GET", "/campaigns/10"), ("u4", t("10:05:01"), "POST", "/rewards/100"),
    ("u5", t("10:00:00"), "GET", "/campaigns/20"), ("u5", t("10:04:00"), "GET", "/health"),
    ("u5", t("10:08:00"), "POST", "/rewards/100"),
    ("u6", t("10:00:00"), "GET", "/campaigns/10/details"), ("u6", t("10:00:00"), "POST", "/rewards/100"),
    ("u7", t("10:00:00"), "POST", "/campaigns/10"), ("u7", t("10:01:00"), "GET", "/rewards/100"),
    ("u8", t("10:00:00", 100_000), "GET", "/campaigns/10"), ("u8", t("10:05:00", 900_000), "POST", "/rewards/100"),
    ("u9", t("10:00:00"), "GET", "/campaigns/10?x=1"), ("u9", t("10:01:00"), "POST", "/rewards/100"),
    # Rows that must be ignored: unknown user or time.
    (None, t("10:00:00"), "GET", "/campaigns/10"), ("u1", None, "POST", "/rewards/100"),
]
MAPPING = [(10, 100), (10, 100), (9, 101), (20, 200)]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(ts, m, p, u) for u, ts, m, p in REQUESTS]
    return spark.createDataFrame(rows, "timestamp TIMESTAMP, http_method STRING, http_path STRING, user_id STRING")


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame(MAPPING, "campaign_id INT, reward_id INT")


def _report(log, mapping, **kw):
    rows = attribution.session_report(log, mapping, **kw).collect()
    return {r.user_id: (r.campaigns, r.rewards_issued, r.reward_driven_by_campaign_view) for r in rows}


def test_any_order_report(log, mapping):
    assert _report(log, mapping) == {
        "u1": ("10,9", "100", True), "u2": ("10", "100", True), "u3": ("10", "100", True),
        "u5": ("20", "100", False), "u6": ("10", "100", True), "u8": ("10", "100", True),
        "u9": ("10?x=1", "100", False),
    }


def test_ordered_report_needs_view_strictly_before_issue(log, mapping):
    flags = {u: v[2] for u, v in _report(log, mapping, ordered=True).items()}
    assert flags == {"u1": True, "u2": False, "u3": True, "u5": False, "u6": False, "u8": True, "u9": False}


def test_keep_all_lists_empty_kinds(log, mapping):
    rows = attribution.session_report(log, mapping, keep_all=True).collect()
    assert len(rows) == 10
    u4 = sorted((r.campaigns, r.rewards_issued) for r in rows if r.user_id == "u4")
    assert u4 == [("", "100"), ("10", "")]
    assert [(r.campaigns, r.rewards_issued, r.reward_driven_by_campaign_view)
            for r in rows if r.user_id == "u7"] == [("", "", False)]


def test_strict_gap_splits_at_exactly_300_seconds(log):
    default = sessions.session_bounds(log).count()
    strict = sessions.session_bounds(log, split_on_equal=True).count()
    assert (default, strict) == (10, 12)


def test_truncation_happens_before_the_gap(log):
    rows = sessions.request_sessions(log).where(F.col("user_id") == "u8").collect()
    assert {r.session_id for r in rows} == {1}
    assert all(r.timestamp.microsecond == 0 for r in rows)


def test_row_and_fragment_sessionizers_agree(log):
    per_row = (sessions.request_sessions(log).groupBy("user_id", "session_id")
               .agg(F.min("timestamp").alias("s"), F.max("timestamp").alias("e"), F.count("*").alias("n")))
    reduced = sessions.session_bounds(log)
    a = sorted(tuple(r) for r in per_row.collect())
    b = sorted(tuple(r) for r in reduced.collect())
    assert a == b


@pytest.mark.parametrize("bucket_seconds", [None, 1, 7, 60, 300, 301, 3600, 10 ** 9])
def test_bucket_width_never_changes_sessions(spark, bucket_seconds):
    # A made-up busy account: requests every 100 s with a few long pauses,
    # crossing many buckets, plus ties and an exact 300 s gap.
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    offsets, s = [], 0
    for i in range(400):
        s += 301 if i % 37 == 0 else (300 if i % 53 == 0 else (0 if i % 11 == 0 else 100))
        offsets.append(s)
    rows = [(base + dt.timedelta(seconds=o), "GET", "/campaigns/1", "kiosk") for o in offsets]
    rows += [(base + dt.timedelta(seconds=o * 3), "POST", "/rewards/2", "other") for o in offsets[:50]]
    log = spark.createDataFrame(rows, "timestamp TIMESTAMP, http_method STRING, http_path STRING, user_id STRING")
    expected = _brute_force_sessions([(r[3], r[0]) for r in rows])
    got = sessions.request_sessions(log, bucket_seconds=bucket_seconds).select(
        "user_id", "timestamp", "session_id").collect()
    assert sorted((r.user_id, r.timestamp.replace(tzinfo=None), r.session_id) for r in got) == expected
    bounds = sessions.session_bounds(log, bucket_seconds=bucket_seconds).collect()
    assert len(bounds) == len({(u, sid) for u, _, sid in expected})


def _brute_force_sessions(rows):
    out = []
    by_user = {}
    for u, ts in rows:
        by_user.setdefault(u, []).append(ts.astimezone(dt.timezone.utc).replace(tzinfo=None))
    for u, times in by_user.items():
        times.sort()
        sid, prev = 0, None
        for ts in times:
            if prev is None or (ts - prev).total_seconds() > 300:
                sid += 1
            out.append((u, ts, sid))
            prev = ts
    return sorted(out)


def test_repeated_mapping_rows_change_nothing(log, spark):
    once = spark.createDataFrame([(10, 100), (9, 101), (20, 200)], "campaign_id INT, reward_id INT")
    many = spark.createDataFrame([(10, 100)] * 5 + [(9, 101), (20, 200)] * 3, "campaign_id INT, reward_id INT")
    assert _report(log, once) == _report(log, many)


def test_ordered_flag_implies_any_order_flag(spark, sf001):
    from rewardlens.sources import tables
    log, m = tables.http_log(spark, sf001), tables.mapping(spark, sf001)
    ordered = attribution.session_report(log, m, ordered=True, with_session_id=True).alias("o")
    anyorder = attribution.session_report(log, m, with_session_id=True).alias("a")
    joined = ordered.join(anyorder, ["user_id", "session_id"])
    bad = joined.where(F.col("o.reward_driven_by_campaign_view") & ~F.col("a.reward_driven_by_campaign_view"))
    assert bad.count() == 0
    assert joined.count() == ordered.count() == anyorder.count()


def test_result_ignores_partitioning(spark, sf0001):
    from rewardlens.sources import tables
    log, m = tables.http_log(spark, sf0001), tables.mapping(spark, sf0001)
    a = sorted(tuple(r) for r in attribution.session_report(log, m).collect())
    b = sorted(tuple(r) for r in attribution.session_report(log.repartition(7), m.repartition(3)).collect())
    assert a == b


@pytest.mark.parametrize("ordered", [False, True])
def test_array_flag_equals_join_flag(spark, sf001, ordered):
    from rewardlens.sources import tables
    log, m = tables.http_log(spark, sf001), tables.mapping(spark, sf001)
    report = attribution.session_report(log, m, ordered=ordered, keep_all=True, with_session_id=True)
    by_array = {(r.user_id, r.session_id) for r in report.where("reward_driven_by_campaign_view").collect()}
    routes = sessions.routed_sessions(log)
    by_join = {(r.user_id, r.session_id) for r in attribution.attributed_sessions(routes, m, ordered).collect()}
    assert by_array == by_join and by_array


@pytest.mark.parametrize("strict", [False, True])
def test_every_kept_request_is_in_exactly_one_session(spark, sf001, strict):
    from rewardlens.sources import tables
    log = tables.http_log(spark, sf001)
    kept = sessions.clean_requests(log).count()
    bounds = sessions.session_bounds(log, split_on_equal=strict)
    assert bounds.agg(F.sum("requests")).first()[0] == kept
    rows = sessions.request_sessions(log, split_on_equal=strict)
    assert rows.count() == kept
    assert rows.select("user_id", "session_id").distinct().count() == bounds.count()


def test_strict_sessions_refine_default_sessions(spark, sf001):
    from rewardlens.sources import tables
    log = tables.http_log(spark, sf001)
    default = sessions.request_sessions(log).select("user_id", "timestamp", F.col("session_id").alias("d"))
    strict = sessions.request_sessions(log, split_on_equal=True).select(
        "user_id", "timestamp", F.col("session_id").alias("s"))
    pairs = default.join(strict, ["user_id", "timestamp"]).select("user_id", "d", "s").distinct()
    # Each strict session lies inside one default session.
    assert pairs.groupBy("user_id", "s").count().where("count > 1").count() == 0


def test_long_session_is_attributed(spark):
    """One session of 32,000 requests with as many different ids; only the last reward is offered."""
    n = 16_000
    rows = spark.range(2 * n).select(
        F.timestamp_seconds(F.lit(1704067200) + F.col("id")).alias("timestamp"),
        F.when(F.col("id") < n, "GET").otherwise("POST").alias("http_method"),
        F.concat(F.when(F.col("id") < n, "/campaigns/").otherwise("/rewards/"), F.col("id")).alias("http_path"),
        F.lit("u").alias("user_id"))
    mapping = spark.createDataFrame([(7, 2 * n - 1), (n + 1, n)], "campaign_id int, reward_id int")
    report = attribution.session_report(rows, mapping).collect()
    assert [(r.campaigns.count(","), r.reward_driven_by_campaign_view) for r in report] == [(n - 1, True)]


def test_pairs_of_a_long_session_are_made_in_blocks(spark, tmp_path):
    count = session_jobs.PAIR_BLOCK + 3
    rows = [("kiosk", dt.datetime(2024, 1, 1), method, f"/{kind}/{n}")
            for n in range(count) for method, kind in (("GET", "campaigns"), ("POST", "rewards"))]
    spark.createDataFrame(rows, "user_id string, timestamp timestamp, http_method string, http_path string").write.parquet(
        f"{tmp_path}/http_log.parquet")
    assert session_jobs.session_pairs(spark, str(tmp_path)).distinct().count() == count * count
