"""Parsing raw request log lines and quarantining malformed ones.

A line is ``timestamp http_method http_path user_id`` separated by single
spaces.  Parsing never fails: missing pieces are NULL, extra pieces are
ignored and an unreadable time is NULL.  Validation tags each line with the
first reason it is malformed, so bad lines can be kept aside with their
reason while good lines go on to the typed table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardlens.functions.logs import malformed_reason, parsed_fields, token, tokens


def parse_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``timestamp, http_method, http_path, user_id`` for every line, repeats and bad lines included."""
    return lines.select(*parsed_fields(column))


def line_tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """Pieces 0-3 of every line (NULL when missing, '' when empty) and the piece count."""
    pieces = tokens(column)
    return lines.select(*[token(pieces, i).alias(f"token_{i}") for i in range(4)],
                        F.size(pieces).cast("int").alias("n_tokens"))


def tag_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``value`` and ``reason`` (NULL for a well-formed line)."""
    return lines.select(F.col(column).alias("value"), malformed_reason(column).alias("reason"))


@dataclass
class IngestResult:
    parsed: DataFrame
    quarantine: DataFrame
    input_rows: int
    parsed_rows: int
    quarantined_rows: int


def ingest_lines(spark: SparkSession, lines: DataFrame, parsed_table: str, quarantine_table: str,
                 column: str = "value") -> IngestResult:
    """Write well-formed lines, parsed, to ``parsed_table`` and malformed ones to ``quarantine_table``.

    Both tables are created when absent and appended to.  Raises when the
    two written counts do not add up to the input count.
    """
    tagged = tag_lines(lines, column)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine_table} (value STRING, reason STRING) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {parsed_table} (`timestamp` TIMESTAMP, http_method STRING, "
              "http_path STRING, user_id STRING) USING parquet")
    before_q = spark.table(quarantine_table).count()
    before_p = spark.table(parsed_table).count()
    tagged.where(F.col("reason").isNotNull()).write.insertInto(quarantine_table)
    parse_lines(tagged.where(F.col("reason").isNull()), "value").write.insertInto(parsed_table)
    n_q = spark.table(quarantine_table).count() - before_q
    n_p = spark.table(parsed_table).count() - before_p
    n_in = lines.count()
    if n_q + n_p != n_in:
        raise RuntimeError(f"ingest lost rows: {n_p} parsed + {n_q} quarantined != {n_in} input")
    return IngestResult(spark.table(parsed_table), spark.table(quarantine_table), n_in, n_p, n_q)
