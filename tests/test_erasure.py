"""Erasing deleted customers: nothing personal is left, and no other result changes."""

from pyspark.sql import functions as F

from tidemark.plans import customers, erasure

from conftest import rows_of


def current(lines):
    events = customers.customers_clean_from(lines, keep_lineage=True)
    return rows_of(customers.customers_current_from(events).drop("processing_time"))


def test_erasure_keeps_live_customers_and_leaves_nothing_of_deleted_ones(spark, medium, tmp_path):
    lines = customers.customer_lines(spark, medium)
    raw = erasure.rewrite_customer_tables(spark, lines, str(tmp_path))
    erased = raw.where("erased")
    assert erased.count() > 0
    assert erased.where(F.coalesce(*customers.PAYLOAD).isNotNull()).count() == 0
    assert raw.count() == lines.count()
    assert current(raw) == current(lines)
    for table in ("customers_clean", "customers_history"):
        left = spark.read.parquet(f"{tmp_path}/{table}").join(erased, "customer_id", "left_semi")
        assert left.where(F.coalesce(*customers.PAYLOAD).isNotNull()).count() == 0
    assert left.count() == 0  # the history has no version of an erased customer
    again = erasure.erase_deleted(raw.drop("erased"))
    assert rows_of(again.select(raw.columns)) == rows_of(raw)
