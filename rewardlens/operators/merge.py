"""Upserting transaction rows by id so a table holds each transaction's latest version.

The latest version of an id is the row with the greatest ``updated_at``
(NULL older than any time), then the greatest ``status`` by code point (NULL
least).  It is found with ``max`` over a struct, which Spark aggregates
partially on the map side, so an id with many versions never gathers its
rows in one place.

Parquet has no in-place MERGE, so the table is partitioned by id range and a
merge rewrites only the partitions its batch touches: their merged rows go
to a new version folder and each touched partition is re-pointed at it in
the catalog.  Untouched partitions are neither read nor copied, nothing is
deleted, and every id lives in one partition, so a reader sees each id either
before or after the merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div

# Ids per partition.  Transaction ids grow over time, so recent changes touch
# few partitions.
ID_RANGE_WIDTH = 1_000_000
PARTITION_COLUMN = "id_range"
# Rows without an id have a partition of their own, far from any real one.
NO_ID_RANGE = -(1 << 62)


def latest_versions(rows: DataFrame, key: str = "id", order: tuple[str, ...] = ("updated_at", "status")) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULLs least), then by the remaining columns."""
    rest = [c for c in rows.columns if c != key and c not in order]
    ranked = rows.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
    return ranked.select(key, *[F.col(f"_v.{c}").alias(c) for c in rows.columns if c != key])


def create_merge_table(spark: SparkSession, table: str, columns_ddl: str, location: str) -> str:
    """A Parquet table partitioned by id range, stored under ``location``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, {PARTITION_COLUMN} BIGINT) USING parquet "
              f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'")
    return table


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE FORMATTED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0][1].rstrip("/")


def _partitions(spark: SparkSession, table: str) -> set[int]:
    return {int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def merge_into(spark: SparkSession, table: str, batch: DataFrame, key: str = "id",
               order: tuple[str, ...] = ("updated_at", "status"), range_width: int = ID_RANGE_WIDTH) -> DataFrame:
    """Upsert ``batch`` into ``table`` (made by ``create_merge_table``) by ``key``; returns a scan of it.

    Matched keys take the later version, new keys are inserted, and merging
    the same rows again changes nothing.  NULL counts as one key.
    """
    data_columns = [c for c in spark.table(table).columns if c != PARTITION_COLUMN]
    incoming = batch.select(*data_columns).withColumn(
        PARTITION_COLUMN, F.coalesce(floor_div(F.col(key), range_width), F.lit(NO_ID_RANGE)))
    touched = sorted(r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect())
    current = spark.table(table).where(F.col(PARTITION_COLUMN).isin(touched))
    merged = latest_versions(current.unionByName(incoming), key, order)
    version = f"{_location(spark, table)}/v-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(version)
    existing = _partitions(spark, table)
    for p in touched:
        if p in existing:
            spark.sql(f"ALTER TABLE {table} PARTITION ({PARTITION_COLUMN}={p}) "
                      f"SET LOCATION '{version}/{PARTITION_COLUMN}={p}'")
    added = [p for p in touched if p not in existing]
    if added:
        specs = " ".join(f"PARTITION ({PARTITION_COLUMN}={p}) LOCATION '{version}/{PARTITION_COLUMN}={p}'"
                         for p in added)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*data_columns)
