"""Streams over small landing folders written by the test: restarts, late changes, failing rules."""

import json
import os
import time

import pytest

from tidemark.streaming import bronze
from tidemark.streaming.ingest import LISTING_TASKS, ResetNotAllowed


def write_json(folder, name, rows, mtime=None):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        for r in rows:
            fh.write(json.dumps({k: v for k, v in r.items() if v is not None}) + "\n")
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def order(i, ts="2026-03-01T10:00:00", cust=1, region="North", flag="Y"):
    return {"order_id": i, "order_timestamp": ts, "customer_id": cust, "store_region": region, "notifications": flag}


def test_tasks_that_look_up_files_do_not_grow_with_the_files(spark, tmp_path):
    for i in range(60):
        write_json(str(tmp_path / "in"), f"{i}.json", [order(i)])
    before = spark.conf.get(LISTING_TASKS)
    stream = bronze.ingest_orders(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "cp"))
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(stream.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "t")).count() == 60 and spark.conf.get(LISTING_TASKS) == before


def test_bronze_restart_loses_and_duplicates_nothing(spark, tmp_path):
    landing, table, cp = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "cp")
    write_json(os.path.join(landing, "a"), "f.json", [order(1), order(2)])
    bronze.ingest_orders(spark, landing, table, cp)
    first = {r.order_id: r.processing_time for r in spark.read.parquet(table).collect()}
    time.sleep(1)
    write_json(os.path.join(landing, "b"), "f.json", [order(3)])  # same name, other folder: a new file
    bronze.ingest_orders(spark, landing, table, cp)
    bronze.ingest_orders(spark, landing, table, cp)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 3]
    assert {r.order_id: r.processing_time for r in rows if r.order_id in first} == first
    assert {r.source_file for r in rows} == {"f.json"}


# Made-up customer changes for the test.
def change(cid, ts, op, name="N", email="n@example.com"):
    return {"customer_id": cid, "name": name, "address": "A", "city": "C", "state": "S", "zip_code": "01",
            "email": email, "timestamp": ts, "operation": op}


def test_refresh_registers_layers(spark, tmp_path):
    from tidemark.plans.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_namespaces()
    wh.write("gold", "orders_by_date", spark.createDataFrame([(1,)], "n int"))
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES gold.orders_by_date").collect()}
    assert props.get("quality") == "gold"
    spark.sql("DROP TABLE gold.orders_by_date")


def test_new_checkpoint_does_not_overwrite_a_table(spark, tmp_path):
    landing, table = str(tmp_path / "in"), str(tmp_path / "t")
    write_json(landing, "a.json", [order(1), order(2)])
    bronze.ingest_orders(spark, landing, table, str(tmp_path / "first"))
    write_json(landing, "b.json", [order(3)])
    with pytest.raises(ResetNotAllowed):
        bronze.ingest_orders(spark, landing, table, str(tmp_path / "second"))
    assert spark.read.parquet(table).count() == 2
