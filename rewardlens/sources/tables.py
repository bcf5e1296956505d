"""Reading the platform tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Readers select only the columns a
job needs, so the scan's ReadSchema is pruned and filters on raw columns are
pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One platform table with its declared column order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign")


def rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reward_campaign")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reward_transaction")


def mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "campaign_reward_mapping")


def http_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_log")


def http_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_log_lines")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reward_rating")


def vouchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "voucher_history")
