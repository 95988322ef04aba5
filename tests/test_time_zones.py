"""Instants given as Python datetimes mean UTC wherever the driver runs."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timestamps import utc_instant
from tidemark.plans import order_reports


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_instant_is_utc(spark, new_york):
    seconds = spark.range(1).select(F.unix_seconds(utc_instant(dt.datetime(2026, 1, 1)))).first()[0]
    assert seconds == 1767225600


def test_current_orders_keep_every_order(spark, small, new_york):
    current = order_reports.run_orders_current_incremental(spark, small)
    assert current.count() == spark.read.parquet(f"{small}/order_feed.parquet").select("order_id").distinct().count()
