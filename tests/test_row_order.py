"""Jobs whose result has an order return it: rows are compared without sorting them first."""

from __future__ import annotations

import pytest

from oracle import _norm_value, duckdb_frame
from rewardlens.plans import transactions


@pytest.mark.parametrize("job,sql", [
    (transactions.sort_desc, transactions.SORT_DESC_SQL),
    (transactions.sort_multi_key, transactions.SORT_MULTI_KEY_SQL),
    (transactions.weekly_reward_performance,
     f"SELECT * FROM ({transactions.WEEKLY_REWARD_PERFORMANCE_SQL}) ORDER BY reward_name, week_start"),
], ids=["sort_desc", "sort_multi_key", "weekly_reward_performance"])
def test_rows_come_in_order(spark, sf001, job, sql):
    result = job(spark, sf001)
    want = duckdb_frame(sql, sf001)[result.columns]
    got = [tuple(_norm_value(v) for v in row) for row in result.collect()]
    assert len(got) > 10
    assert got == [tuple(_norm_value(v) for v in row) for row in want.itertuples(index=False, name=None)]
