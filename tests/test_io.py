"""Round trips through CSV, text, Avro, tables and JDBC, with awkward values.

The rows below are made up for the test and include Unicode, quotes,
commas, surrounding spaces, empty texts, NULLs and long paths.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from rewardlens.context import new_database, new_work_dir
from rewardlens.operators import merge
from rewardlens.schemas import HTTP_LOG, HTTP_LOG_AVRO_SCHEMA, REWARD_TRANSACTION
from rewardlens.sources import files

UTC = dt.timezone.utc
TX_ROWS = [
    (1000000000001, "redeemed", dt.datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC), 1),
    (1000000000002, " redeemed", dt.datetime(2024, 2, 29, 23, 59, 59, 999999, tzinfo=UTC), None),
    (1000000000003, "redeemed ", None, 2),
    (1000000000004, None, dt.datetime(2024, 3, 1, tzinfo=UTC), 3),
    (1000000000004, None, dt.datetime(2024, 3, 1, tzinfo=UTC), 3),
    (1000000000005, 'say "hi", ok', dt.datetime(2024, 3, 2, tzinfo=UTC), 4),
    (1000000000006, "Ünïcödé ✓", dt.datetime(2024, 3, 3, tzinfo=UTC), 5),
]
LOG_ROWS = [
    (dt.datetime(2024, 1, 1, 0, 0, 0, 1000, tzinfo=UTC), "GET", "/campaigns/1003", "ab4ed990ad"),
    (None, "get", "/campaigns/" + "x" * 5000, None),
    (dt.datetime(2024, 1, 2, tzinfo=UTC), None, "/search?q=café", "0000000000"),
    (dt.datetime(2024, 1, 2, tzinfo=UTC), None, "/search?q=café", "0000000000"),
]


@pytest.fixture
def tx(spark):
    return spark.createDataFrame(TX_ROWS, REWARD_TRANSACTION)


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG_ROWS, HTTP_LOG)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_replaces_earlier_output(spark, tx):
    path = new_work_dir(spark, "t-csv")
    files.write_csv(tx.limit(1), path)
    with pytest.raises(Exception):
        files.write_csv(tx, path)
    files.write_csv(tx, path, mode="overwrite")
    back = files.read_csv(spark, path, schema=REWARD_TRANSACTION, timestamp_format=files.CSV_TIMESTAMP_FORMAT)
    assert rows(back) == rows(tx)


def test_text_round_trip_drops_carriage_return(spark):
    path = new_work_dir(spark, "t-text")
    lines = spark.createDataFrame([("a b\r",), ("",), ("ü  x",), ("a b\r",)], "value STRING")
    lines.coalesce(1).write.text(path)
    assert sorted(r.value for r in files.read_text(spark, path).collect()) == ["", "a b", "a b", "ü  x"]


def test_avro_modes_and_declared_schema(spark, log):
    path = new_work_dir(spark, "t-avro")
    files.write_avro(log, path, avro_schema=HTTP_LOG_AVRO_SCHEMA)
    with pytest.raises(Exception):
        files.write_avro(log, path, mode="errorifexists")
    assert rows(files.read_avro(spark, path, avro_schema=HTTP_LOG_AVRO_SCHEMA)) == rows(log)
    files.write_avro(log.limit(1), path, mode="overwrite")
    assert files.read_avro(spark, path).count() == 1


def test_merge_keeps_latest_and_is_idempotent(spark):
    schema = REWARD_TRANSACTION
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    batch1 = spark.createDataFrame([(1, "issued", t0, 1), (2, "issued", None, 2), (3, "b", t0, 3)], schema)
    batch2 = spark.createDataFrame([(1, "redeemed", t0 + dt.timedelta(days=1), 1), (2, "expired", t0, 2),
                                    (3, "a", t0, 3), (3, None, t0, 3), (4, "issued", t0, 4)], schema)
    db = new_database(spark, "t")
    table = merge.create_merge_table(spark, f"`{db}`.tx", "id BIGINT, status STRING, updated_at TIMESTAMP, "
                                     "reward_campaign_id INT", new_work_dir(spark, "t-merge"))
    merge.merge_into(spark, table, batch2, range_width=2)
    merge.merge_into(spark, table, batch1, range_width=2)
    first = rows(merge.merge_into(spark, table, spark.createDataFrame([], schema), range_width=2))
    again = merge.merge_into(spark, table, batch1.unionByName(batch2), range_width=2)
    assert rows(again) == first
    got = {r.id: r.status for r in again.collect()}
    assert got == {1: "redeemed", 2: "expired", 3: "b", 4: "issued"}


def test_merge_rewrites_only_touched_partitions(spark):
    schema = REWARD_TRANSACTION
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    db = new_database(spark, "t")
    table = merge.create_merge_table(spark, f"`{db}`.tx", "id BIGINT, status STRING, updated_at TIMESTAMP, "
                                     "reward_campaign_id INT", new_work_dir(spark, "t-merge"))
    merge.merge_into(spark, table, spark.createDataFrame([(i, "issued", t0, 1) for i in range(40)], schema),
                     range_width=10)

    def locations():
        out = {}
        for r in spark.sql(f"SHOW PARTITIONS {table}").collect():
            spec = r[0]
            desc = spark.sql(f"DESCRIBE FORMATTED {table} PARTITION ({spec})").where("col_name = 'Location'")
            out[spec] = desc.first()[1]
        return out

    before = locations()
    later = t0 + dt.timedelta(days=1)
    result = merge.merge_into(spark, table, spark.createDataFrame([(15, "redeemed", later, 1),
                                                                   (99, "issued", later, 2)], schema),
                              range_width=10)
    after = locations()
    assert result.count() == 41
    assert {r.id: r.status for r in result.where("id in (15, 99, 16)").collect()} == {
        15: "redeemed", 99: "issued", 16: "issued"}
    assert after["id_range=0"] == before["id_range=0"] and after["id_range=3"] == before["id_range=3"]
    assert after["id_range=1"] != before["id_range=1"] and "id_range=9" in after


def test_jdbc_overwrite_then_append(spark):
    import uuid
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    campaigns = spark.createDataFrame([(1, "Ünï ", "active"), (2, None, None), (2, None, None)],
                                      "id INT, name STRING, status STRING")
    files.write_jdbc(campaigns, url, "C", mode="overwrite", properties=props)
    files.write_jdbc(campaigns, url, "C", mode="append", properties=props)
    back = files.read_jdbc(spark, url, "C", props)
    assert back.count() == 6
    assert sorted(r[1] or "" for r in back.collect())[-1] == "Ünï "


def test_csv_keeps_empty_text_and_line_breaks(spark):
    texts = ["", None, "a\nb", "a\r\nb", "a\rb", 'quote " and, comma', "back\\slash", " outer ", "null"]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, note string")
    path = new_work_dir(spark, "t-csv-text")
    files.write_csv(df, path)
    assert rows(files.read_csv(spark, path, schema=df.schema)) == rows(df)


def test_text_lines_end_at_line_feeds_only(spark, tmp_path):
    (tmp_path / "log.txt").write_bytes(b"a\rb\nc\r\n\nd")
    assert [r.value for r in files.read_text(spark, str(tmp_path)).collect()] == ["a\rb", "c", "", "d"]


def test_merge_keeps_one_row_without_id(spark):
    database = new_database(spark, "t_merge_null")
    table = merge.create_merge_table(
        spark, f"`{database}`.tx", "id BIGINT, status STRING, updated_at TIMESTAMP, reward_campaign_id INT",
        new_work_dir(spark, "t-merge-null"))
    batch = spark.createDataFrame([(None, "issued", TX_ROWS[0][2], 1), TX_ROWS[0]], REWARD_TRANSACTION)
    merge.merge_into(spark, table, batch)
    assert rows(merge.merge_into(spark, table, batch)) == rows(batch)


def test_csv_keeps_control_characters(spark, tmp_path):
    rows = [(1, "\u0001"), (2, ""), (3, None), (4, "\u0001\u0001"), (5, "null")]
    table = spark.createDataFrame(rows, "id int, note string")
    files.write_csv(table, f"{tmp_path}/csv")
    assert sorted(map(tuple, files.read_csv(spark, f"{tmp_path}/csv", table.schema).collect())) == rows
