"""Randomized checks of sessions and attribution against brute force.

Requests, users and the mapping are generated for the test: a few users,
times clustered around the 300 s gap (including exact ties and exactly
300 s), and route paths with leading zeros, query strings and junk ids.
"""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rewardlens.operators import attribution, sessions

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "timestamp TIMESTAMP, http_method STRING, http_path STRING, user_id STRING"
ROUTES = [("GET", "/campaigns/1"), ("GET", "/campaigns/01"), ("GET", "/campaigns/2?ref=x"), ("GET", "/campaigns/2"),
          ("POST", "/rewards/10"), ("POST", "/rewards/11"), ("POST", "/rewards/abc"), ("GET", "/rewards/10"),
          ("GET", "/health"), ("POST", "/campaigns/1")]

gaps = st.sampled_from([0, 1, 60, 299, 300, 301, 900, 3599, 3600, 7200])
user_requests = st.lists(st.tuples(gaps, st.integers(0, len(ROUTES) - 1), st.integers(0, 999_999)),
                         min_size=1, max_size=25)
logs = st.dictionaries(st.sampled_from(["a", "b", "c", "kiosk"]), user_requests, min_size=1, max_size=4)
mappings = st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([10, 11, 12])), max_size=6)
# Examples per property; raise PROPERTY_EXAMPLES for a longer search.
EXAMPLES = int(os.environ.get("PROPERTY_EXAMPLES", "12"))


def _rows(log):
    rows = []
    for user, reqs in log.items():
        s = 0
        for gap, route, micros in reqs:
            s += gap
            method, path = ROUTES[route]
            rows.append((BASE + dt.timedelta(seconds=s, microseconds=micros), method, path, user))
    return rows


def _brute_sessions(rows, strict=False):
    by_user = {}
    for ts, method, path, user in rows:
        by_user.setdefault(user, []).append((ts.replace(microsecond=0), method, path))
    out = []
    for user, reqs in by_user.items():
        reqs.sort(key=lambda r: r[0])
        current, prev = [], None
        for r in reqs:
            gap = None if prev is None else (r[0] - prev).total_seconds()
            if current and (gap >= 300 if strict else gap > 300):
                out.append((user, current))
                current = []
            current.append(r)
            prev = r[0]
        out.append((user, current))
    return out


def _ids(reqs, method, prefix):
    return {p.split("/")[2] for _, m, p in reqs if m == method and p.startswith(prefix)}


def _as_int(text):
    return int(text) if text.isdigit() else None


def _timed_ids(reqs, method, prefix):
    return [(ts, p.split("/")[2]) for ts, m, p in reqs if m == method and p.startswith(prefix)]


def _brute_report(rows, mapping, ordered=False):
    links = set(mapping)
    report = set()
    for user, reqs in _brute_sessions(rows):
        cs, rs = _ids(reqs, "GET", "/campaigns/"), _ids(reqs, "POST", "/rewards/")
        if not cs or not rs:
            continue
        if ordered:
            flag = any((_as_int(c), _as_int(r)) in links and tv < ti
                       for tv, c in _timed_ids(reqs, "GET", "/campaigns/")
                       for ti, r in _timed_ids(reqs, "POST", "/rewards/"))
        else:
            flag = any((_as_int(c), _as_int(r)) in links for c in cs for r in rs)
        start = min(r[0] for r in reqs).replace(tzinfo=None)
        end = max(r[0] for r in reqs).replace(tzinfo=None)
        report.add((user, start, end, ",".join(sorted(cs)), ",".join(sorted(rs)), flag))
    return report


@settings(max_examples=EXAMPLES, deadline=None, suppress_health_check=list(HealthCheck))
@given(log=logs, strict=st.booleans(), width=st.sampled_from([None, 7, 300, 3600]))
def test_session_bounds_match_brute_force(spark, log, strict, width):
    rows = _rows(log)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.user_id, r.session_start, r.session_end, r.requests) for r in
                 sessions.session_bounds(df, split_on_equal=strict, bucket_seconds=width).collect())
    want = sorted((u, min(x[0] for x in reqs).replace(tzinfo=None), max(x[0] for x in reqs).replace(tzinfo=None),
                   len(reqs)) for u, reqs in _brute_sessions(rows, strict))
    assert got == want


@settings(max_examples=EXAMPLES, deadline=None, suppress_health_check=list(HealthCheck))
@given(log=logs, mapping=mappings, ordered=st.booleans())
def test_session_report_matches_brute_force(spark, log, mapping, ordered):
    rows = _rows(log)
    df = spark.createDataFrame(rows, SCHEMA)
    m = spark.createDataFrame(mapping or [(99, 99)], "campaign_id INT, reward_id INT")
    got = {tuple(r) for r in attribution.session_report(df, m, ordered=ordered).collect()}
    assert got == _brute_report(rows, mapping or [(99, 99)], ordered)
