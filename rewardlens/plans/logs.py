"""Jobs over raw log lines: tokens, parsing and validation with a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardlens.context import new_database, pin_utc
from rewardlens.operators import logparse
from rewardlens.sources import tables

# DuckDB: the time text as a whole-second UTC timestamp, NULL unless ISO 8601 with an offset.
_TIME_SQL = """CASE WHEN regexp_full_match(split_part(value, ' ', 1),
                     '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
     THEN make_timestamp(epoch_us(TRY_CAST(split_part(value, ' ', 1) AS TIMESTAMPTZ)) // 1000000 * 1000000) END"""


def parse_lines_sql(source: str = "http_log_lines") -> str:
    """SQL parsing the ``value`` lines of ``source`` into the four log columns."""
    return PARSE_HTTP_LOG_SQL.replace("FROM http_log_lines", f"FROM {source}")


PARSE_HTTP_LOG_SQL = f"""
SELECT {_TIME_SQL} AS "timestamp",
       CASE WHEN len(string_split(value, ' ')) >= 2 THEN string_split(value, ' ')[2] END AS http_method,
       CASE WHEN len(string_split(value, ' ')) >= 3 THEN string_split(value, ' ')[3] END AS http_path,
       CASE WHEN len(string_split(value, ' ')) >= 4 THEN string_split(value, ' ')[4] END AS user_id
FROM http_log_lines
"""

SPLIT_TOKENS_SQL = """
SELECT string_split(value, ' ')[1] AS token_0,
       CASE WHEN len(string_split(value, ' ')) >= 2 THEN string_split(value, ' ')[2] END AS token_1,
       CASE WHEN len(string_split(value, ' ')) >= 3 THEN string_split(value, ' ')[3] END AS token_2,
       CASE WHEN len(string_split(value, ' ')) >= 4 THEN string_split(value, ' ')[4] END AS token_3,
       CAST(len(string_split(value, ' ')) AS INTEGER) AS n_tokens
FROM http_log_lines
"""

VALIDATE_HTTP_LOG_LINES_SQL = f"""
SELECT value, reason FROM (
  SELECT value,
         CASE WHEN value = '' THEN 'empty'
              WHEN len(string_split(value, ' ')) < 4 THEN 'too_few_fields'
              WHEN len(string_split(value, ' ')) > 4 THEN 'too_many_fields'
              WHEN list_contains(string_split(value, ' '), '') THEN 'empty_field'
              WHEN ({_TIME_SQL}) IS NULL THEN 'bad_timestamp' END AS reason
  FROM http_log_lines)
WHERE reason IS NOT NULL
"""


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four space-separated pieces of each line and the number of pieces."""
    pin_utc(spark)
    return logparse.line_tokens(tables.http_log_lines(spark, tables_dir))


def parse_http_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line as a typed request; malformed lines give NULLs instead of failing."""
    pin_utc(spark)
    return logparse.parse_lines(tables.http_log_lines(spark, tables_dir))


def validate_http_log_lines(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Quarantine malformed lines with their reason; well-formed lines are parsed into a log table.

    Returns the quarantine table.  The job checks that parsed plus
    quarantined rows equal the input rows and raises otherwise.
    """
    pin_utc(spark)
    database = database or new_database(spark, "ingest")
    result = logparse.ingest_lines(spark, tables.http_log_lines(spark, tables_dir),
                                   f"`{database}`.http_log", f"`{database}`.http_log_quarantine")
    return result.quarantine
