"""Rule actions, quarantine and the gate on small hand-built order and customer lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators.expectations import ExpectationFailed, GateClosed, gate, report, require_gate
from tidemark.plans import customers, orders

ORDER_SCHEMA = ("order_id bigint, order_timestamp string, customer_id bigint, store_region string, "
                "notifications string, coupon_code string, file_path string, arrived_at timestamp, line_no int")
A = dt.datetime(2026, 3, 1)


def order_lines(spark, rows):
    return spark.createDataFrame([(*r, "f", A, i) for i, r in enumerate(rows)], ORDER_SCHEMA)


ORDERS = [
    (1, "2026-02-01T10:00:00", 10, "North", "Y", None),
    (2, "2026-01-01 00:00:00", 10, "North", "N", None),       # exactly at the cutoff: dropped
    (3, "2026-01-01 00:00:00.5", 10, "north ", "yes", None),  # fractional, after the cutoff; bad flag: warned
    (4, "N/A", 11, None, None, None),                          # junk time: dropped
    (5, "2026-02-30T10:00:00", 11, "North", "Y", None),        # impossible date: dropped
    (6, "2026-02-01T10:00:00\n", 11, "North", "Y", None),      # trailing newline is not ISO text
    (7, None, 12, "North", "", "C1"),
]


def test_order_rules(spark):
    silver = orders.orders_silver_from(order_lines(spark, ORDERS))
    got = sorted((r.order_id, r.store_region, r.notifications) for r in silver.collect())
    assert got == [(1, "North", "Y"), (3, "north ", "yes")]


def test_fail_rule_raises_before_output(spark):
    rows = ORDERS + [(8, "2025-01-01T00:00:00", None, "North", "Y", None)]  # also breaks the drop rule
    with pytest.raises(ExpectationFailed):
        orders.orders_silver_from(order_lines(spark, rows))


def test_quarantine_partitions_lines(spark):
    lines = order_lines(spark, ORDERS + [(8, "2025-01-01T00:00:00", None, "North", "Y", None)])
    q = {r.order_id: (list(r.failed_rules), r.action) for r in orders.orders_quarantine_from(lines).collect()}
    assert q[3] == (["valid_notifications"], "warn")
    assert q[4] == (["valid_notifications", "valid_date"], "drop")
    assert q[8] == (["valid_date", "valid_id"], "fail")
    assert 1 not in q
    kept = orders.orders_silver_from(lines, check=False).count()
    removed = sum(1 for v in q.values() if v[1] in ("drop", "fail"))
    assert kept + removed == len(ORDERS) + 1


def test_report_and_gate(spark):
    rep = orders.order_rule_report(order_lines(spark, ORDERS))
    counts = {r.rule_name: (r.passed_records, r.failed_records) for r in rep.collect()}
    assert counts == {"valid_notifications": (4, 3), "valid_date": (2, 5), "valid_id": (7, 0)}
    g = {r.rule_name: r.passed for r in gate(rep, 0.5).collect()}
    assert g == {"valid_notifications": True, "valid_date": False, "valid_id": True}
    with pytest.raises(GateClosed):
        require_gate(gate(rep, 0.5))


def test_gate_fail_rule_needs_zero(spark):
    rep = spark.createDataFrame([("t", "r", "fail", 999, 1), ("t", "w", "warn", 0, 0)],
                                "table_name string, rule_name string, action string, passed_records bigint, failed_records bigint")
    g = {r.rule_name: (r.failed_rate, r.passed) for r in gate(rep, 0.5).collect()}
    assert g == {"r": (0.001, False), "w": (0.0, True)}


CUSTOMER_SCHEMA = ("customer_id bigint, name string, address string, city string, state string, zip_code string, "
                   "email string, timestamp bigint, operation string, file_path string, arrived_at timestamp, line_no int")


def test_customer_email_and_delete_rules(spark):
    # Made-up customer changes for the test.
    rows = [
        (1, "Ana", "1 Road", "Town", "ST", "01234", "ana@example.com", 100, "NEW"),
        (2, "Bo", "2 Road", "Town", "ST", "02345", "bo+tag@example.com", 100, "NEW"),   # + tag: dropped
        (3, "Cy", "3 Road", "Town", "ST", "03456", "cy@example.museum", 100, "NEW"),    # six letters: dropped
        (4, "Di", "4 Road", "Town", "ST", "04567", " di@example.com", 100, "NEW"),      # leading space: dropped
        (5, "Ed", "5 Road", "Town", "ST", "05678", None, 100, "UPDATE"),               # null email: dropped
        (6, None, None, None, None, None, None, 100, "DELETE"),                         # delete: kept
        (7, "Fa", "7 Road", "Town", "ST", "07890", "fa@example.com", 100, None),        # null operation: dropped
        (8, None, "8 Road", "Town", "ST", "08901", "ÉMILE@example.com", 100, "NEW"),    # accent: dropped
        (9, None, None, "Town", "ST", "09012", "gu@example.co", 100, "UPDATE"),         # warn only
    ]
    df = spark.createDataFrame([(*r, "d/f.json", A, i) for i, r in enumerate(rows)], CUSTOMER_SCHEMA)
    clean = customers.customers_clean_from(df)
    assert sorted(r.customer_id for r in clean.collect()) == [1, 6, 9]
    assert clean.where(F.col("customer_id") == 1).first().zip_code == "01234"
    assert clean.first().source_file == "f.json"
    q = {r.customer_id: (list(r.failed_rules), r.action) for r in customers.customers_quarantine_from(df).collect()}
    assert q[9] == (["valid_name", "valid_address"], "warn")
    assert q[7] == (["valid_operation"], "drop")
    assert q[5] == (["valid_email"], "drop")
    assert 6 not in q


def test_empty_input(spark):
    empty = order_lines(spark, [])
    assert orders.orders_silver_from(empty).count() == 0
    assert {r.failed_records for r in orders.order_rule_report(empty).collect()} == {0}
