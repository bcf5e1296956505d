"""Estimates stay within their stated error of exact answers computed by brute force."""

from __future__ import annotations

import math

import duckdb

from rewardlens.plans import requests


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW http_log AS SELECT * FROM read_parquet('{path}/http_log.parquet')")
    return con.execute(sql).fetchall()


def test_daily_active_users_within_five_percent(spark, sf001):
    exact = dict(_duck(sf001, """SELECT CAST(make_timestamp(epoch_us("timestamp") + 28800000000) AS DATE),
                                count(DISTINCT user_id) FROM http_log
                                WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1"""))
    got = {r.date: r.active_users for r in requests.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_top_viewed_campaigns_membership(spark, sf001):
    exact = _duck(sf001, """SELECT split_part(http_path, '/', 3) AS c, count(*) AS n FROM http_log
                            WHERE http_method = 'GET' AND starts_with(http_path, '/campaigns/')
                            GROUP BY 1 ORDER BY n DESC""")
    counts = dict(exact)
    tenth = exact[9][1]
    got = requests.approx_top_viewed_campaigns(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r.views - counts[r.campaign_id]) <= 0.01 * counts[r.campaign_id]
    missing = {c for c, _ in exact[:10]} - {r.campaign_id for r in got}
    assert all(abs(counts[c] - tenth) <= 0.01 * tenth for c in missing)


def test_session_duration_quantiles_within_rank_error(spark, sf0001):
    from rewardlens.operators.sessions import session_bounds
    from rewardlens.sources import tables
    from pyspark.sql import functions as F
    from rewardlens.functions.times import local_date
    s = session_bounds(tables.http_log(spark, sf0001)).select(
        local_date("session_start").alias("d"),
        (F.unix_seconds("session_end") - F.unix_seconds("session_start")).alias("x"))
    by_day = {}
    for r in s.collect():
        by_day.setdefault(r.d, []).append(r.x)
    got = {r.date: r for r in requests.approx_session_duration_quantiles(spark, sf0001).collect()}
    assert set(got) == set(by_day)
    for d, xs in by_day.items():
        xs.sort()
        n = len(xs)
        assert got[d].sessions == n
        for q, v in [(0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)]:
            assert _nearest_rank(xs, q - 0.01) <= v <= _nearest_rank(xs, q + 0.01)


def _nearest_rank(xs, q):
    """The nearest-rank quantile of sorted values, q clamped to [0, 1]."""
    q = min(max(q, 0.0), 1.0)
    return xs[max(0, math.ceil(q * len(xs)) - 1)]
