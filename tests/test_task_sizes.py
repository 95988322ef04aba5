"""Large feeds are worked on in many small parts, and status events are shuffled no more often than needed."""

import re

import pytest

from tidemark.plans import order_reports, orders, trends
from tidemark.sources import feeds


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_PART", 1000)


def parts(spark, folder, feed):
    return feeds.read_table(spark, folder, feed).count() // 1000 + 1


def shuffled_by(df):
    """The keys of every shuffle that ran for a report; one that is used again counts once."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    ran = [line for line in final.splitlines() if "ReusedExchange" not in line]
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", "\n".join(ran))]


def test_parts_of_silver_status_grow_in_number(spark, medium, small_parts):
    assert orders.run_status_silver(spark, medium).rdd.getNumPartitions() == parts(spark, medium, "status_feed")


def test_status_durations_shuffle_events_once(spark, medium, small_parts):
    keys = shuffled_by(order_reports.run_order_status_durations(spark, medium))
    assert sorted(keys) == ["order_id", "order_id, event_day"]


def test_status_transitions_shuffle_events_once(spark, medium, small_parts):
    keys = shuffled_by(order_reports.run_status_transitions(spark, medium))
    assert sorted(keys) == ["from_status, to_status", "order_id", "order_id, event_day"]


def test_latest_status_is_found_within_days_first(spark, medium, small_parts):
    events = order_reports.status_events(spark, medium)
    assert events.rdd.getNumPartitions() == parts(spark, medium, "status_feed")
    assert sorted(shuffled_by(order_reports.order_latest_status_from(events))) == ["order_id", "order_id, event_day"]


def test_breaches_of_open_orders_use_the_same_small_parts(spark, medium, small_parts):
    assert sorted(shuffled_by(trends.run_status_sla_breaches(spark, medium))) == ["order_id", "order_id, event_day"]


def test_backlog_shuffles_events_by_order_and_day_only(spark, medium, small_parts):
    keys = shuffled_by(trends.run_open_orders_by_day(spark, medium))
    assert not [k for k in keys if "file_path" in k]
    assert "order_id, event_day" in keys


def test_lines_that_wait_for_their_order_are_shuffled_by_day(spark, medium, small_parts):
    keys = shuffled_by(order_reports.run_status_before_order(spark, medium))
    assert "order_id, landing_day" in keys and not [k for k in keys if "file_path" in k]
