"""Declared schemas of the platform's tables and the HTTP log Avro record."""

from __future__ import annotations

import json

from pyspark.sql import types as T

CAMPAIGN = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
])

REWARD_CAMPAIGN = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("reward_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("campaign_id", T.IntegerType()),
])

REWARD_TRANSACTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("reward_campaign_id", T.IntegerType()),
])

CAMPAIGN_REWARD_MAPPING = T.StructType([
    T.StructField("campaign_id", T.IntegerType()),
    T.StructField("reward_id", T.IntegerType()),
])

HTTP_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("http_method", T.StringType()),
    T.StructField("http_path", T.StringType()),
    T.StructField("user_id", T.StringType()),
])

HTTP_LOG_LINES = T.StructType([T.StructField("value", T.StringType())])

REWARD_RATING = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("reward_id", T.IntegerType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

VOUCHER_HISTORY = T.StructType([
    T.StructField("voucher_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("reward_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

TABLES = {
    "campaign": CAMPAIGN,
    "reward_campaign": REWARD_CAMPAIGN,
    "reward_transaction": REWARD_TRANSACTION,
    "campaign_reward_mapping": CAMPAIGN_REWARD_MAPPING,
    "http_log": HTTP_LOG,
    "http_log_lines": HTTP_LOG_LINES,
    "reward_rating": REWARD_RATING,
    "voucher_history": VOUCHER_HISTORY,
}

# The HttpLog Avro record: a nullable microsecond instant and three nullable
# strings, in this field order.
HTTP_LOG_AVRO_SCHEMA = json.dumps({
    "type": "record",
    "name": "HttpLog",
    "fields": [
        {"name": "timestamp", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": None},
        {"name": "http_method", "type": ["null", "string"], "default": None},
        {"name": "http_path", "type": ["null", "string"], "default": None},
        {"name": "user_id", "type": ["null", "string"], "default": None},
    ],
})


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. ``id INT, name STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
