"""Incremental updates over small landing folders that the tests write: the rule log, resets, the gate and schemas."""

import os

import pytest
from tidemark.plans import orders
from tidemark.sources import schema_log
from tidemark.sources.files import SchemaConflict, load_new_files, loaded_files, note_loaded_files, read_json_with_rescue

from test_streams import change, order, write_json


@pytest.fixture
def feeds(spark, tmp_path):
    """A landing folder with one file for each feed, and an empty warehouse."""
    landings = {feed: str(tmp_path / feed) for feed in ("order_feed", "status_feed", "customer_feed", "employee_feed", "product_files")}
    write_json(landings["order_feed"], "a.json", [order(1), order(2, ts="2025-01-01T00:00:00"), order(3, flag="maybe")])
    write_json(landings["status_feed"], "a.json", [{"order_id": 1, "order_status": "placed", "status_timestamp": "2026-03-01T11:00:00"}])
    write_json(landings["customer_feed"], "a.json", [change(1, 100, "NEW"), change(2, 100, "NEW")])
    os.makedirs(landings["employee_feed"])
    with open(f"{landings['employee_feed']}/a.csv", "w") as file:
        file.write("EmployeeID,FirstName,Country,Department,Salary,HireDate,Operation,ProcessDate\n1,A,pt,Sales,10,2026-01-01,insert,2026-01-02\n")
    spark.createDataFrame([(1, 2.5)], "product_id long, price double").coalesce(1).write.parquet(landings["product_files"])
    return landings, str(tmp_path / "warehouse")


def counts(log, table, rule):
    return {r.update_no: (r.passed_records, r.failed_records) for r in log.collect() if (r.table_name, r.rule_name) == (table, rule)}


def files_below(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_schema_log_reads_each_file_once(spark, tmp_path):
    folder, log = str(tmp_path / "in"), str(tmp_path / "log")
    write_json(folder, "a.json", [{"id": 1, "name": ""}, {"id": 2.5}], mtime=1_700_000_000)
    assert schema_log.record_schemas(spark, folder, log, "json", "*.json") == 1
    write_json(folder, "a.json", [{"other": 1}], mtime=1_700_000_000)  # would show if it were read again
    write_json(folder, "b.json", [{"id": 3, "coupon": "x"}], mtime=1_600_000_000)
    assert [schema_log.record_schemas(spark, folder, log, "json", "*.json") for _ in range(2)] == [1, 0]
    found = {r.column_name: (r.first_seen_at.timestamp(), r.files_with, r.files_without) for r in schema_log.column_history(spark, log).collect()}
    assert found == {"id": (1.6e9, 2, 0), "name": (1.7e9, 1, 1), "coupon": (1.6e9, 1, 1)}
    write_json(folder, "c.json", [{"id": "three"}])
    with pytest.raises(SchemaConflict, match="id: NUMBER and STRING"):
        schema_log.record_schemas(spark, folder, log, "json", "*.json")
    assert schema_log.column_history(spark, log).count() == 3


def test_loads_go_in_groups_and_are_made_up_for(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    spark.range(30).repartition(5).write.parquet(source)
    assert load_new_files(spark, table, source, glob="*.parquet", files_per_load=2).files_loaded == 5
    assert {r.batch_id: r["count"] for r in loaded_files(spark, table).groupBy("batch_id").count().collect()} == {1: 2, 2: 2, 3: 1}
    # As if the last load had been cut off before its files were noted.
    note_loaded_files(table, 3, loaded_files(spark, table).filter("batch_id < 0"))
    load_new_files(spark, table, source, glob="*.parquet", files_per_load=2)
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == list(range(30))


def test_rescued_values_keep_their_json_type(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    with open(tmp_path / "in" / "a.json", "w") as file:
        file.write('{"a":1,"s":"x","qty":5,"tags":["x",2],"o":{"k":true}}\n{"a":"one","s":7}\n{"a":1.5,"s":null}\n{"a":null}\n')
    found = read_json_with_rescue(spark, str(tmp_path / "in"), spark.createDataFrame([], "a long, s string").schema)
    assert found.schema["s"].dataType.simpleString() == "string"
    assert {(r.a, r.s, r._rescued_data) for r in found.collect()} == {
        (1, "x", '{"qty":5,"tags":["x",2],"o":{"k":true}}'), (None, "7", '{"a":"one"}'), (None, None, '{"a":1.5}'), (None, None, None)
    }
