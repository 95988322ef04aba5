"""Approximate reports stay within their error bounds; the product preview lists the first ids."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timestamps import hours_between
from tidemark.plans import order_reports, orders


def test_delivery_quantiles_are_within_a_hundredth_of_the_rank(spark, medium):
    hours = defaultdict(list)
    delivered = orders.run_delivered_orders(spark, medium).select("store_region", hours_between("order_timestamp", "order_status_timestamp").alias("h"))
    for row in delivered.where("h is not null").collect():
        hours[row.store_region].append(row.h)
    found = order_reports.run_delivery_hours_quantiles(spark, medium).collect()
    assert {r.store_region: r.deliveries for r in found} == {k: len(v) for k, v in hours.items()}
    for row in found:
        values = sorted(hours[row.store_region])
        for p, value in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            slack = max(0.01 * len(values), 1)
            assert ranks and ranks[0] - slack <= p * len(values) <= ranks[-1] + slack


def test_daily_customers_are_within_eight_percent(spark, medium):
    silver = orders.silver_orders(spark, medium, ("order_timestamp", "store_region", "customer_id"))
    exact = silver.groupBy(F.to_date("order_timestamp").alias("d"), "store_region").agg(F.count_distinct("customer_id").alias("n"), F.count("*").alias("orders"))
    exact = {(r.d, r.store_region): (r.orders, r.n) for r in exact.collect()}
    found = order_reports.run_daily_customers_approx(spark, medium).collect()
    assert len(found) == len(exact)
    for row in found:
        count, customers = exact[row.order_date, row.store_region]
        assert row.orders == count
        assert row.distinct_customers == pytest.approx(customers, rel=0.08)
