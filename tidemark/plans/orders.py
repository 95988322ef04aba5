"""Order and order-status jobs: silver conversion with rules, and the gold reports.

Flow::

    order_feed  -> orders_silver -+-> orders_by_date
                                  v
    status_feed -> status_silver -> full_order_info -> cancelled_orders, delivered_orders

Each ``*_from`` function is a pure DataFrame transformation (batch or
micro-batch). Each ``run_*`` function takes ``(spark, folder)``, reads the feed
tables ``<folder>/<feed>.parquet`` and returns the job's result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import hours_between, parse_event_time, utc_instant, whole_days_between
from tidemark.operators.expectations import (
    Expectation, check_fail_rules, enforce, keep_passing, quarantine, report,
)
from tidemark.session import use_utc
from tidemark.sources.feeds import STATUS_COLUMNS, landed_lines, read_landed, read_table

# Orders must be placed strictly after this instant (UTC) to reach silver.
ORDER_CUTOFF = dt.datetime(2026, 1, 1, 0, 0, 0)

# The five order statuses a status event may carry (exact text).
KNOWN_STATUSES = ("placed", "preparing", "on the way", "delivered", "canceled")

SILVER_ORDER_COLUMNS = ("order_id", "order_timestamp", "customer_id", "store_region", "notifications")
SILVER_STATUS_COLUMNS = ("order_id", "order_status", "order_status_timestamp")


# ---------------------------------------------------------------- orders

def convert_orders(lines: DataFrame) -> DataFrame:
    """Typed order rows: the order time parsed, everything else as landed."""
    return lines.withColumn("order_timestamp", parse_event_time("order_timestamp"))


def order_rules(cutoff: dt.datetime = ORDER_CUTOFF) -> list[Expectation]:
    """The three order rules, in report order."""
    return [
        Expectation("valid_notifications", F.col("notifications").isin("Y", "N"), "warn"),
        Expectation("valid_date", F.col("order_timestamp") > utc_instant(cutoff), "drop"),
        Expectation("valid_id", F.col("customer_id").isNotNull(), "fail"),
    ]


def checked_orders(lines: DataFrame, cutoff: dt.datetime = ORDER_CUTOFF) -> tuple[DataFrame, Observation]:
    """Silver orders from distinct landed order lines, and the rule counts that writing them fills in."""
    kept, counts = enforce(convert_orders(lines), order_rules(cutoff), "orders_silver")
    return kept.select(*SILVER_ORDER_COLUMNS), counts


def orders_silver_from(lines: DataFrame, cutoff: dt.datetime = ORDER_CUTOFF, check: bool = True) -> DataFrame:
    """Silver orders from distinct landed order lines.

    With ``check`` (the default) the fail rule is verified first and
    :class:`~tidemark.operators.expectations.ExpectationFailed` is raised before
    anything is returned; the drop rule removes early or unreadable dates.
    """
    if check:
        return checked_orders(lines, cutoff)[0]
    return keep_passing(convert_orders(lines), order_rules(cutoff)).select(*SILVER_ORDER_COLUMNS)


def orders_quarantine_from(lines: DataFrame, cutoff: dt.datetime = ORDER_CUTOFF) -> DataFrame:
    return quarantine(
        convert_orders(lines), order_rules(cutoff), ["file_path", "line_no", "order_id"]
    )


def orders_by_date_from(silver: DataFrame) -> DataFrame:
    """Orders per UTC day and exact store_region text (null is a group)."""
    return silver.groupBy(
        F.to_date("order_timestamp").alias("order_date"), "store_region"
    ).agg(F.count(F.lit(1)).alias("total_daily_orders"))


# ---------------------------------------------------------------- status

def convert_status(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_status_timestamp", parse_event_time("status_timestamp"))


def status_rules() -> list[Expectation]:
    return [Expectation("valid_order_status", F.col("order_status").isin(*KNOWN_STATUSES), "warn")]


def checked_status(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Silver status events, and the rule counts that writing them fills in."""
    kept, counts = enforce(convert_status(lines), status_rules(), "status_silver")
    return kept.select(*SILVER_STATUS_COLUMNS), counts


def status_silver_from(lines: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Silver status events: every line kept, time parsed; unknown statuses are only counted."""
    cols = list(SILVER_STATUS_COLUMNS) + (["file_path", "arrived_at", "line_no"] if with_lineage else [])
    return convert_status(lines).select(*cols)


def full_order_info_from(status_silver: DataFrame, orders_silver: DataFrame) -> DataFrame:
    """Inner join of status events to silver orders on order_id (all matching pairs).

    Both sides grow with the data, so no broadcast is forced; adaptive execution
    converts to a broadcast when the order side is small at run time and splits
    the partition of a hot order (a bulk order with many pings) on the status side.
    """
    o = orders_silver.select("order_id", "order_timestamp", "store_region")
    s = status_silver.select(*SILVER_STATUS_COLUMNS)
    return s.join(o, "order_id", "inner").select(
        "order_id", "order_timestamp", "store_region", "order_status", "order_status_timestamp"
    )


def new_order_info_from(status_silver: DataFrame, orders_silver: DataFrame, new: Column) -> DataFrame:
    """The pairs of :func:`full_order_info_from` in which the event, the order or both are ``new``.

    Of the other rows only those between the smallest and the largest new order
    id are read, so the scan skips old files where ids rise with time.
    """
    events, placed = status_silver.where(new), orders_silver.where(new)

    def near(rows: DataFrame, others: DataFrame) -> DataFrame:
        low, high = others.agg(F.min("order_id"), F.max("order_id")).first()
        return rows.where(F.col("order_id").between(low, high))

    late_orders = full_order_info_from(near(status_silver.where(~new), placed), placed)
    return full_order_info_from(events, near(orders_silver, events)).unionByName(late_orders)


def cancelled_orders_from(full_info: DataFrame) -> DataFrame:
    return full_info.where(F.col("order_status") == "canceled").withColumn(
        "days_to_cancel", whole_days_between("order_timestamp", "order_status_timestamp")
    )


def delivered_orders_from(full_info: DataFrame) -> DataFrame:
    return full_info.where(F.col("order_status") == "delivered").withColumn(
        "days_to_delivery", whole_days_between("order_timestamp", "order_status_timestamp")
    )


def reached_statuses(status_silver: DataFrame, steps: tuple[tuple[str, str], ...]) -> DataFrame:
    """One row per order with a flag for each (status, column) of ``steps``: whether any event has exactly that status.

    Reports that count distinct orders join this instead of all pairs of events and order lines.
    """
    return status_silver.groupBy("order_id").agg(*[F.max(F.col("order_status") == s).alias(c) for s, c in steps])


def region_summary_from(silver: DataFrame, reached: DataFrame) -> DataFrame:
    """Distinct orders, delivered and cancelled orders per region, from :func:`reached_statuses`."""
    per_order = silver.select("store_region", "order_id").distinct().join(reached, "order_id", "left")
    return per_order.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if("canceled").alias("cancelled_orders"),
    )


# ---------------------------------------------------------------- runners

def _order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with the five silver inputs (coupon and arrival time are not needed)."""
    return read_landed(spark, folder, "order_feed", SILVER_ORDER_COLUMNS, lineage=())


def _status_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "status_feed", STATUS_COLUMNS, lineage=())


def run_orders_silver(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return orders_silver_from(_order_lines(spark, folder))


def silver_orders(spark: SparkSession, folder: str, columns=("order_id", "order_timestamp", "store_region"),
                  cutoff: dt.datetime = ORDER_CUTOFF, dedupe: bool = True) -> DataFrame:
    """Silver orders narrowed to ``columns``, for reports built on top of silver.

    Same rows as :func:`run_orders_silver`: the fail rule is probed on the raw
    feed (its filter reaches the scan), and only ``columns`` plus the line
    identity are de-duplicated and shuffled. Reports that count only distinct
    order ids pass ``dedupe=False``: repeated lines cannot change their result,
    so they skip the de-duplication shuffle altogether.
    """
    use_utc(spark)
    raw = read_table(spark, folder, "order_feed")
    rules = order_rules(cutoff)
    check_fail_rules(convert_orders(raw), rules, "orders_silver")
    needed = list(dict.fromkeys([*columns, "order_timestamp"]))
    lines = landed_lines(raw, needed, lineage=()) if dedupe else raw.select(*needed)
    return keep_passing(convert_orders(lines), [r for r in rules if r.action == "drop"]).select(*columns)


def status_events_all(spark: SparkSession, folder: str) -> DataFrame:
    """Silver status events without de-duplicating repeated lines (for distinct-order counts only)."""
    use_utc(spark)
    return status_silver_from(read_table(spark, folder, "status_feed").select(*STATUS_COLUMNS))


def run_orders_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return orders_quarantine_from(_order_lines(spark, folder))


def run_orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_date_from(silver_orders(spark, folder, ("order_timestamp", "store_region")))


def run_status_silver(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return status_silver_from(_status_lines(spark, folder))


def run_full_order_info(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return full_order_info_from(run_status_silver(spark, folder), silver_orders(spark, folder))


def run_cancelled_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cancelled_orders_from(run_full_order_info(spark, folder))


def run_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return delivered_orders_from(run_full_order_info(spark, folder))


def run_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct-order counts only, so repeated landed lines need no de-duplication here."""
    closed = ("delivered", "canceled")
    events = status_events_all(spark, folder).where(F.col("order_status").isin(*closed))
    silver = silver_orders(spark, folder, ("order_id", "store_region"), dedupe=False)
    return region_summary_from(silver, reached_statuses(events, tuple((s, s) for s in closed)))


def order_rule_report(lines: DataFrame) -> DataFrame:
    return report(convert_orders(lines), order_rules(), "orders_silver")


def status_rule_report(lines: DataFrame) -> DataFrame:
    return report(convert_status(lines), status_rules(), "status_silver")


def hours_to_status(info: DataFrame) -> DataFrame:
    return info.withColumn("hours", hours_between("order_timestamp", "order_status_timestamp"))
