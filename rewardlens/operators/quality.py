"""Constraint audits: the declared keys, required columns and references, checked as jobs.

Parquet tables do not enforce keys or NOT NULL, so loads keep dirty rows as
they are and these jobs report the offending rows or their counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, n)`` for every key value held by two or more rows, plus NULL if any row lacks a key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col(key).isNull())


def missing_required(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every row in which one of ``columns`` is NULL (an empty text is not NULL)."""
    condition = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(condition)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent ``pk``; repeated parents change nothing."""
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose key is NULL or shared with another row, as one row ``violations``."""
    return repeated_keys(df, key).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"))


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("violations"))


def not_null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, violations`` for several required columns in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in columns])
    return counts.select(F.explode(pairs).alias("r")).select("r.*")


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return orphans(child, fk, parent, pk).agg(F.count(F.lit(1)).cast("long").alias("violations"))


def audit_tables(campaigns: DataFrame, rewards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Nine checks over the three keyed tables, one row each with its violation count."""
    def tag(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         F.lit(column).alias("column_name"), "violations")

    def tag_columns(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         "column_name", "violations")

    checks = [
        tag(primary_key_violations(campaigns, "id"), "campaign", "primary_key", "id"),
        tag(primary_key_violations(rewards, "id"), "reward_campaign", "primary_key", "id"),
        tag(primary_key_violations(transactions, "id"), "reward_transaction", "primary_key", "id"),
        tag_columns(not_null_counts(rewards, ["reward_name", "updated_at"]), "reward_campaign", "not_null"),
        tag_columns(not_null_counts(transactions, ["status", "updated_at"]), "reward_transaction", "not_null"),
        tag(foreign_key_violations(rewards, "campaign_id", campaigns, "id"),
            "reward_campaign", "foreign_key", "campaign_id"),
        tag(foreign_key_violations(transactions, "reward_campaign_id", rewards, "id"),
            "reward_transaction", "foreign_key", "reward_campaign_id"),
    ]
    return reduce(DataFrame.unionByName, checks)
