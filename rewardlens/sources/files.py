"""File and database formats the platform exchanges: CSV, text, Avro and JDBC.

All reads and writes are Spark data sources, so they run as parallel tasks
and work on any Hadoop-compatible URI.  Writes never leave a ``_SUCCESS``
marker when asked not to, and raise on failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# The Avro data source ships with Spark; older deployments register it under
# the short name only when the external module is on the classpath, so the
# implementing class is the fallback.
AVRO_SHORT_NAME = "avro"
AVRO_CLASS_NAME = "org.apache.spark.sql.avro.AvroFileFormat"

# Writer option that stops Hadoop's committer from writing _SUCCESS files.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# CSV times carry their offset so files read back the same in any zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MAX_CSV_ROWS = 1_000_000

_avro_format: str | None = None


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name usable in this session (probed once with a read of a missing path)."""
    global _avro_format
    if _avro_format is None:
        try:
            spark.read.format(AVRO_SHORT_NAME).load("/rewardlens-avro-probe-missing-path")
            _avro_format = AVRO_SHORT_NAME
        except AnalysisException as e:
            missing_source = "DATA_SOURCE_NOT_FOUND" in str(e) or "Failed to find data source" in str(e)
            _avro_format = AVRO_CLASS_NAME if missing_source else AVRO_SHORT_NAME
    return _avro_format


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """CSV files with a header row.

    With a ``schema`` fields map to columns by position and the header names
    are ignored; without one, types are inferred (one extra pass) and
    column names come from the header, lower-cased.  Values are never
    trimmed; an empty unquoted field is NULL, a quoted one is empty text.
    Quoted values may hold line breaks, so each file is read by one task:
    large tables should come in many files, as ``write_csv`` makes them.
    """
    # A text that no value has: with the default, the reader would take quoted empty text for NULL.
    no_value = uuid.uuid4().hex
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", no_value).option("multiLine", True))
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        return reader.option("enforceSchema", True).schema(schema).csv(path)
    df = reader.option("inferSchema", True).csv(path)
    return df.toDF(*[c.lower() for c in df.columns])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", success_marker: bool = True,
              timestamp_format: str = CSV_TIMESTAMP_FORMAT) -> None:
    """CSV with a header line in every file.

    ``errorifexists`` (the default) fails on an existing folder; ``overwrite``
    replaces what the folder held, so pass it only for folders the job owns.
    """
    writer = (df.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", timestamp_format).option("maxRecordsPerFile", MAX_CSV_ROWS))
    if not success_marker:
        writer = writer.options(**NO_SUCCESS_MARKER)
    writer.csv(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``; LF or CR LF ends a line, a lone CR does not."""
    return without_line_end(spark.read.text(path, lineSep="\n"))


def without_line_end(lines: DataFrame) -> DataFrame:
    """Lines split at LF, less the CR of a CR LF."""
    return lines.withColumn("value", F.regexp_replace("value", r"\r\z", ""))


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """An Avro dataset (a folder of files); ``avro_schema`` reads with a declared reader schema."""
    reader = spark.read.format(avro_format(spark))
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", avro_schema: str | None = None,
               success_marker: bool = True) -> None:
    """Avro files; ``errorifexists`` fails on an existing folder, ``overwrite`` replaces it."""
    writer = df.write.format(avro_format(df.sparkSession)).mode(mode)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    if not success_marker:
        writer = writer.options(**NO_SUCCESS_MARKER)
    writer.save(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Rows into a database table over JDBC, one connection per task.

    The table is created when absent; ``overwrite`` truncates it when the
    driver supports it.  A failed write raises.
    """
    if partitions:
        df = df.repartition(partitions)
    opts = dict(properties or {})
    if mode == "overwrite":
        opts.setdefault("truncate", "true")
    df.write.mode(mode).jdbc(url, table, properties=opts)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
