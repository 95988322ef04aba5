"""Conditional merge clauses on small hand-built catalogs."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators.merge import DuplicateSourceMatch
from tidemark.plans import catalog

TGT = "product_id bigint, product_name string, price double, status string"
SRC = "product_id bigint, product_name string, price double, status string, batch_no int"


def target(spark):
    return spark.createDataFrame(
        [(1, "one", 10.0, "current"), (2, "two", 20.0, "current"), (3, "three", 30.0, "current"),
         (4, "four", 40.0, "current")], TGT)


def result(spark, src_rows):
    src = spark.createDataFrame(src_rows, SRC)
    out = catalog.merge_batch(target(spark), src, 1)
    return sorted(out.result().collect(), key=lambda r: (r.product_id is None, r.product_id or 0, r.product_name)), out


def test_clauses(spark):
    rows, out = result(spark, [
        (1, "renamed", 11.0, "update", 1),   # update keeps the catalog's name
        (2, None, None, "delete", 1),
        (3, "three", 33.0, "new", 1),        # matched new: nothing
        (9, "nine", 90.0, "update", 1),      # unmatched update: nothing
        (8, "eight", 80.0, "delete", 1),     # unmatched delete: nothing
        (7, "seven", 70.0, "new", 1),
        (4, "four", 44.0, "Update", 1),      # case matters: nothing
        (None, "nul", 5.0, "new", 1),        # null key never matches: inserted
        (None, "nul2", 6.0, "update", 1),
        (5, "x", 1.0, "archive", 1),
        (6, "y", 1.0, None, 1),
    ])
    assert [tuple(r) for r in rows] == [
        (1, "one", 11.0, "update"), (3, "three", 30.0, "current"), (4, "four", 40.0, "current"),
        (7, "seven", 70.0, "new"), (None, "nul", 5.0, "new"),
    ]
    acts = {(r.product_id, r.status): (r.matched, r.action) for r in out.actions(["product_id", "status"]).collect()}
    assert acts[(1, "update")] == (True, "update")
    assert acts[(2, "delete")] == (True, "delete")
    assert acts[(3, "new")] == (True, "none")
    assert acts[(9, "update")] == (False, "none")
    assert acts[(None, "new")] == (False, "insert")
    changes = {r.change_type for r in out.changes().collect()}
    assert changes == {"update", "delete", "insert"}


def test_duplicate_source_match_fails(spark):
    src = spark.createDataFrame([(1, "a", 1.0, "update", 1), (1, "b", 2.0, "delete", 1)], SRC)
    with pytest.raises(DuplicateSourceMatch):
        catalog.merge_batch(target(spark), src, 1)


def test_two_unmatched_new_rows_with_one_id_are_both_inserted(spark):
    rows, _ = result(spark, [(9, "a", 1.0, "new", 1), (9, "b", 2.0, "new", 1)])
    assert [r.product_name for r in rows if r.product_id == 9] == ["a", "b"]


def test_empty_source_and_target(spark):
    rows, _ = result(spark, [])
    assert len(rows) == 4
    empty = spark.createDataFrame([], TGT)
    src = spark.createDataFrame([(1, "a", 1.0, "new", 1)], SRC)
    assert catalog.merge_batch(empty, src, 1).result().count() == 1


def test_versions_replay(spark, tmp_path):
    cat = target(spark)
    updates = spark.createDataFrame([
        (2, None, None, "delete", 1), (2, "two again", 22.0, "new", 3), (2, "dup", 23.0, "new", 4),
        (1, "one", 12.0, "update", 2),
    ], SRC)
    table = catalog.build_versions(spark, cat, updates, str(tmp_path / "cat"))
    v = {n: sorted(tuple(r) for r in table.read(n).collect()) for n in range(5)}
    assert (2, "two", 20.0, "current") not in v[1]
    assert (2, "two again", 22.0, "new") in v[3]
    assert v[4] == v[3]  # a new row for a product inserted earlier does nothing
    hist = {r.version: (r.operation, r.num_inserted_rows, r.num_updated_rows, r.num_deleted_rows, r.num_rows)
            for r in catalog.history_from(table).collect()}
    assert hist[0] == ("CREATE", 4, 0, 0, 4)
    assert hist[1] == ("MERGE", 0, 0, 1, 3)
    assert hist[2] == ("MERGE", 0, 1, 0, 3)
    assert hist[3] == ("MERGE", 1, 0, 0, 4)
    # Replaying the change feed in version order rebuilds every version.
    feed = catalog.change_feed_from(table).collect()
    state = {}
    for n in range(5):
        for r in [r for r in feed if r.version == n]:
            if r.change_type == "delete":
                state.pop(r.product_id)
            else:
                prev = state.get(r.product_id)
                name = r.product_name if prev is None else prev[0]
                state[r.product_id] = (name, r.price_after, r.status_after)
        assert sorted((k, *v_) for k, v_ in state.items()) == v[n]


def test_null_and_unmatched_keys(spark):
    from tidemark.operators.merge import merge

    src = spark.createDataFrame([
        (1, "renamed", 11.0, "update", 1), (2, None, None, "delete", 1), (7, "seven", 70.0, "new", 1),
        (None, "nul", 5.0, "new", 1), (3, "three", 33.0, "new", 1),
    ], SRC).drop("batch_no")
    out = merge(target(spark), src, "product_id", catalog.catalog_clauses())
    got = sorted((tuple(r) for r in out.result().collect()), key=str)
    assert got == sorted([(1, "one", 11.0, "update"), (3, "three", 30.0, "current"), (4, "four", 40.0, "current"),
                          (7, "seven", 70.0, "new"), (None, "nul", 5.0, "new")], key=str)


def test_trailing_batches_without_rows_make_versions(spark, tmp_path):
    updates = spark.createDataFrame([(1, None, 12.0, "update", 1)], SRC)
    table = catalog.build_versions(spark, target(spark), updates, str(tmp_path / "versions"))
    history = {r.version: r for r in catalog.history_from(table).collect()}
    assert sorted(history) == [0, 1, 2, 3, 4, 5]
    assert history[5].num_updated_rows == 0 and history[5].num_rows == history[1].num_rows


def test_dry_run_lists_repeated_source_rows(spark):
    updates = spark.createDataFrame([(1, None, 12.0, "update", 1), (1, None, 13.0, "update", 1)], SRC)
    actions = catalog.merge_batch(target(spark), updates, 1, check_duplicates=False).actions(["product_id"])
    assert [r.action for r in actions.collect()] == ["update", "update"]


def test_merge_from_csv_files(spark, tmp_path):
    # Made-up catalog and change files for the test.
    (tmp_path / "target.csv").write_text(
        "product_id,product_name,price,status\n101,Lamp,10.5,current\n102,Desk,99.0,current\n103,Chair,45.0,current\n")
    (tmp_path / "source.csv").write_text(
        "product_id,product_name,price,status\n102,Desk v2,89.0,update\n103,,,delete\n200,Shelf,30.0,new\n101,Lamp,11.0,new\n")
    out = catalog.merge_csv_files(spark, str(tmp_path / "target.csv"), str(tmp_path / "source.csv"), str(tmp_path / "cat"))
    assert [tuple(r) for r in out.collect()] == [
        (101, "Lamp", 10.5, "current"), (102, "Desk", 89.0, "update"), (200, "Shelf", 30.0, "new")]


def test_an_emptied_catalog_keeps_its_versions(spark, tmp_path):
    catalog_rows = spark.createDataFrame([(1, "a", 1.0, "current")], "product_id long, product_name string, price double, status string")
    updates = spark.createDataFrame([(1, "a", None, "delete", 2), (5, "e", 2.0, "new", 4), (5, "e", 3.0, "new", 4), (None, "n", 3.0, "new", 4), (5, "e", 9.0, "update", 5)],
                                    "product_id long, product_name string, price double, status string, batch_no int")
    table = catalog.build_versions(spark, catalog_rows, updates, str(tmp_path / "emptied"))
    assert [r.num_rows for r in catalog.history_from(table).orderBy("version").collect()] == [1, 1, 0, 0, 3, 3]
    assert table.read(3).count() == 0
    assert sorted((r.product_name, r.price) for r in table.read(5).collect()) == [("e", 9.0), ("e", 9.0), ("n", 3.0)]
