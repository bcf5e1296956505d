"""Physical plans: no Python UDFs or Cartesian products; filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from rewardlens.plans import logs, requests, sessions, transactions

JOBS = [
    transactions.peak_engagement_top, transactions.weekly_reward_performance, transactions.reward_insights,
    transactions.audit_all_tables, transactions.join_chain, transactions.lag_period,
    sessions.session_attribution, sessions.session_attribution_ordered, sessions.sessionize,
    sessions.engagement_insights, sessions.pair_attribution, requests.partition_min_max,
    requests.lag_event_time, requests.listagg_distinct, logs.parse_http_log, logs.split_tokens,
]


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text


def test_peak_engagement_pushes_time_filter_and_prunes_columns(spark, sf0001):
    df = transactions._slots(spark, sf0001, None, "2024-03-01 00:00:00", "2024-03-31 23:59:59")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in text
    assert "ReadSchema: struct<updated_at:timestamp,reward_campaign_id:int>" in text


def test_session_report_windows_the_log_once(spark, sf0001):
    df = sessions.session_attribution(spark, sf0001)
    # The log was windowed while building the checkpointed fragments; the
    # remaining plan reads the checkpoint and windows only the segment table.
    assert plan_text(df).count("FileScan parquet") <= 1


def test_distinct_requests_are_not_held_before_the_shuffle(spark, sf0001):
    text = plan_text(requests.select_distinct(spark, sf0001)).split("== Physical Plan ==")[1]
    assert "HashAggregate" in text.split("Exchange")[0]
    assert "HashAggregate" not in text.split("Exchange")[-1]
