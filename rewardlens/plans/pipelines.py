"""End-to-end pipelines over files: text log to Avro, and files to tables to the session report.

These take file locations rather than a folder of Parquet tables, because
their inputs are the raw exchange formats: a space-delimited text log, CSV
tables and Avro.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.context import new_database, new_work_dir, pin_utc
from rewardlens.operators.attribution import session_report
from rewardlens.operators.logparse import parse_lines
from rewardlens.schemas import HTTP_LOG_AVRO_SCHEMA
from rewardlens.sources import files, loading


def convert_log_to_avro(spark: SparkSession, text_path: str, avro_path: str) -> DataFrame:
    """Parse a text log into typed requests and write them as Avro with the declared HttpLog schema.

    Fails if ``avro_path`` exists, writes no ``_SUCCESS`` marker, never
    fails on a malformed line, and returns the Avro dataset read back.
    """
    pin_utc(spark)
    parsed = parse_lines(files.read_text(spark, text_path))
    files.write_avro(parsed, avro_path, mode="errorifexists", avro_schema=HTTP_LOG_AVRO_SCHEMA, success_marker=False)
    return files.read_avro(spark, avro_path, avro_schema=HTTP_LOG_AVRO_SCHEMA)


def text_log_to_session_report(spark: SparkSession, text_path: str, mapping_csv_path: str,
                               database: str | None = None) -> DataFrame:
    """Text log to Avro, Avro and mapping CSV into tables, then the session attribution report."""
    pin_utc(spark)
    database = database or new_database(spark, "warehouse")
    avro_path = new_work_dir(spark, "http-log-avro")
    convert_log_to_avro(spark, text_path, avro_path)
    log_table = loading.create_table(spark, database, "http_log")
    loading.append_avro(spark, "http_log", avro_path, log_table)
    mapping_table = loading.create_table(spark, database, "campaign_reward_mapping")
    loading.append_csv(spark, "campaign_reward_mapping", mapping_csv_path, mapping_table)
    return session_report(spark.table(log_table), spark.table(mapping_table))
