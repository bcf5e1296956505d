"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd

TABLES = ["campaign", "reward_campaign", "campaign_reward_mapping", "reward_transaction",
          "http_log", "http_log_lines", "reward_rating", "voucher_history"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalized_rows(rows) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized_rows([tuple(r) for r in df.collect()])


def sql_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    frame = duckdb_frame(sql, tables_dir)
    frame = frame[columns]
    rows = [tuple(None if (isinstance(v, float) and v != v) or v is pd.NaT or v is pd.NA else v for v in r)
            for r in frame.itertuples(index=False, name=None)]
    return normalized_rows(rows)


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    got = spark_rows(df)
    want = sql_rows(sql, tables_dir, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
