"""File ingestion on small folders written by the test."""

import json
import os

import pytest
from pyspark.sql import types as T

from tidemark.sources.files import (
    SchemaConflict, list_files, load_new_files, read_json_with_rescue, read_table_merged,
)
from tidemark.streaming.ingest import ResetNotAllowed, protect_from_reset, remembered_schema, replace_table


def write_parquet(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def test_idempotent_loads_merge_columns(spark, tmp_path):
    a, b, table = tmp_path / "a", tmp_path / "b", str(tmp_path / "table")
    write_parquet(spark, [(1, "x")], "id bigint, name string", str(a / "same"))
    write_parquet(spark, [(2, "y", 0.5)], "id bigint, name string, pct double", str(b / "same"))  # same name, other folder
    (a / "export.csv").write_text("id,name\n9,z\n")                                                 # CSV beside Parquet
    r1 = load_new_files(spark, table, str(a), glob="*.parquet", recursive=True)
    r2 = load_new_files(spark, table, str(b), glob="*.parquet", recursive=True)
    r3 = load_new_files(spark, table, str(b), glob="*.parquet", recursive=True)
    assert (r1.files_loaded, r1.num_inserted_rows) == (1, 1)
    assert (r2.files_loaded, r2.num_inserted_rows) == (1, 1)
    assert (r3.files_loaded, r3.num_inserted_rows) == (0, 0)
    got = sorted(tuple(r) for r in read_table_merged(spark, table).select("id", "name", "pct").collect())
    assert got == [(1, "x", None), (2, "y", 0.5)]


def test_changed_type_is_rejected(spark, tmp_path):
    a, b, table = tmp_path / "a", tmp_path / "b", str(tmp_path / "table")
    write_parquet(spark, [(1, "x")], "id bigint, name string", str(a / "p"))
    write_parquet(spark, [("2", "y")], "id string, name string", str(b / "p"))
    load_new_files(spark, table, str(a), recursive=True, glob="*.parquet")
    with pytest.raises(SchemaConflict):
        load_new_files(spark, table, str(b), recursive=True, glob="*.parquet")
    assert read_table_merged(spark, table).count() == 1


def test_empty_directory(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert list_files(spark, str(tmp_path / "empty")).count() == 0


def test_rescued_data(spark, tmp_path):
    d = tmp_path / "orders"
    d.mkdir()
    lines = [
        {"order_id": 1, "order_timestamp": "2026-02-01T00:00:00", "customer_id": 5},
        {"order_id": 2, "coupon_code": "SAVE5", "notifications": "Y"},
        {"order_id": "two", "customer_id": 7},        # misfit id
    ]
    (d / "o.json").write_text("\n".join(json.dumps(x) for x in lines) + "\n")
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("order_timestamp", T.StringType()),
                           T.StructField("customer_id", T.LongType()), T.StructField("notifications", T.StringType())])
    rows = sorted(read_json_with_rescue(spark, str(d), schema).collect(), key=lambda r: r.customer_id or 0)
    by_id = {r.order_id: r for r in rows}
    assert by_id[1]._rescued_data is None
    assert json.loads(by_id[2]._rescued_data) == {"coupon_code": "SAVE5"}
    misfit = [r for r in rows if r.order_id is None][0]
    assert json.loads(misfit._rescued_data) == {"order_id": "two"}
    assert misfit.customer_id == 7 and misfit.source_file == "o.json"


def test_reset_protection(spark, tmp_path):
    table = str(tmp_path / "raw")
    df = spark.range(3)
    replace_table(spark, df, table)
    protect_from_reset(spark, table)
    with pytest.raises(ResetNotAllowed):
        replace_table(spark, df, table)


def test_schema_is_remembered_and_widened(spark, tmp_path):
    folder, mem = tmp_path / "in", str(tmp_path / "schema")
    write_parquet(spark, [(1, "x")], "id bigint, name string", str(folder / "a"))
    s1 = remembered_schema(spark, str(folder), "*.parquet", mem)
    write_parquet(spark, [(2, "y", 0.1)], "id bigint, name string, pct double", str(folder / "b"))
    s2 = remembered_schema(spark, str(folder), "*.parquet", mem)
    assert s1.fieldNames() == ["id", "name"]
    assert s2.fieldNames() == ["id", "name", "pct"]


def test_one_load_merges_columns_and_rejects_mixed_types(spark, tmp_path):
    table = str(tmp_path / "table")
    write_parquet(spark, [(1,)], "id bigint", str(tmp_path / "in" / "a"))
    write_parquet(spark, [(2, "kept")], "id bigint, extra string", str(tmp_path / "in" / "b"))
    load_new_files(spark, table, str(tmp_path / "in"), glob="*.parquet", recursive=True)
    assert {r.id: r.extra for r in read_table_merged(spark, table).collect()} == {1: None, 2: "kept"}
    write_parquet(spark, [(3, "x")], "id bigint, extra string", str(tmp_path / "in" / "c"))
    write_parquet(spark, [(4, 0.5)], "id bigint, extra double", str(tmp_path / "in" / "d"))
    with pytest.raises(SchemaConflict):
        load_new_files(spark, table, str(tmp_path / "in"), glob="*.parquet", recursive=True)
    assert read_table_merged(spark, table).count() == 2


def test_unreadable_line_is_rescued_whole(spark, tmp_path):
    (tmp_path / "f.json").write_text('{"id": 1}\n{"id": 2, broken\n')  # deliberately broken for the test
    rows = read_json_with_rescue(spark, str(tmp_path), T.StructType([T.StructField("id", T.LongType())])).collect()
    assert {(r.id, r._rescued_data) for r in rows} == {(1, None), (None, '{"id": 2, broken')}
