"""Plan shape: no Python in the jobs, filters and column pruning reach the scan, top-k is partial."""

import re

import pytest

from tidemark.plans import customers, order_reports, orders


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    orders.run_orders_by_date, orders.run_full_order_info, customers.run_customers_history,
    order_reports.run_order_status_durations, customers.run_orders_with_customer_asof,
])
def test_no_python_udfs(spark, small, job):
    p = plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_filter_and_pruning_reach_scan(spark, small):
    df = orders.run_cancelled_orders(spark, small)
    p = plan(df)
    assert re.search(r"PushedFilters: \[[^]]*order_status,canceled", p)
    assert "coupon_code" not in p


def test_top_k_is_partial_before_shuffle(spark, small):
    p = plan(order_reports.run_top_customers_by_region(spark, small))
    assert "WindowGroupLimit" in p


def test_heavy_customers_threshold(spark):
    from tidemark.plans.order_reports import heavy_customers_from

    rows = [(1,)] * 50 + [(2,)] * 30 + [(3,)] * 1 + [(None,)] * 19
    got = {r.customer_id: r.orders_estimate for r in heavy_customers_from(
        spark.createDataFrame(rows, "customer_id bigint"), share=0.2).collect()}
    assert got == {1: 50, 2: 30}
