"""Order trends, backlog and customer retention over silver orders and status events.

Every report first reduces the feed to one row per order, customer or day, so
joins and windows work on these reduced rows and a customer or order with very
many lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import hours_between, month_start, utc_instant, whole_days_between
from tidemark.plans import customers, order_reports, orders
from tidemark.session import use_utc, workspace
from tidemark.sources.feeds import read_table

CLOSED = ("delivered", "canceled")
QUIET_DAYS = 60
BREACH_HOURS = 48

MILESTONES = tuple((status, f"{name}_at") for status, name in order_reports.FUNNEL_STEPS)


def feed_end(feed: DataFrame) -> Column:
    """The latest landing in a feed as a UTC instant; null for an empty feed."""
    end = feed.agg(F.max(F.col("arrived_at").cast("timestamp_ntz"))).first()[0]
    return utc_instant(end) if end else F.lit(None).cast("timestamp")


def is_open(status: str = "order_status") -> Column:
    """Anything but the exact closing statuses is open, unknown spellings and null too."""
    return ~F.coalesce(F.col(status).isin(*CLOSED), F.lit(False))


def orders_by_region_week_from(silver: DataFrame) -> DataFrame:
    """Orders per week (from Monday) and region, with the change from the calendar week before."""
    week = F.to_date(F.date_trunc("week", "order_timestamp"))
    weekly = silver.groupBy(week.alias("week_start"), "store_region").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("store_region").orderBy("week_start")
    adjacent = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    previous = F.coalesce(F.when(adjacent, F.lag("orders").over(w)), F.lit(0))
    return (
        weekly.withColumn("previous_orders", previous)
        .withColumn("change", F.col("orders") - F.col("previous_orders"))
        .withColumn("change_rate", F.try_divide("change", "previous_orders"))
    )


def customer_churn_flags_from(current: DataFrame, silver: DataFrame, end: Column, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Live customers without an order in the last ``quiet_days`` days before ``end``, those who never ordered too."""
    per_order = silver.groupBy("customer_id", "order_id").agg(F.max("order_timestamp").alias("last_at"))
    per_customer = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.max("last_at").alias("last_order_at"))
    cutoff = end - F.make_dt_interval(hours=F.lit(24 * quiet_days))
    listed = current.select("customer_id", "name", "email").join(per_customer, "customer_id", "left")
    return listed.where(F.col("last_order_at").isNull() | (F.col("last_order_at") < cutoff)).select(
        "customer_id", "name", "email", F.coalesce("orders", F.lit(0)).alias("orders"), "last_order_at",
        whole_days_between("last_order_at", end).alias("days_since_order"),
    )


def status_sla_breaches_from(latest: DataFrame, now: Column, threshold_hours: float = BREACH_HOURS) -> DataFrame:
    """Open orders whose latest status is more than ``threshold_hours`` old."""
    aged = latest.where(is_open()).withColumn("open_hours", hours_between("order_status_timestamp", now))
    return aged.where(F.col("open_hours") > threshold_hours).select(
        "order_id", "order_status", "order_status_timestamp", "open_hours"
    )


def order_milestones_from(current: DataFrame, status_silver: DataFrame) -> DataFrame:
    """One row per current order with the first time it reached each status."""
    reached = status_silver.groupBy("order_id").agg(
        *[F.min(F.when(F.col("order_status") == s, F.col("order_status_timestamp"))).alias(c) for s, c in MILESTONES]
    )
    wide = current.select("order_id", "order_timestamp", "customer_id", "store_region").join(reached, "order_id", "left")
    return wide.withColumn("hours_to_close", hours_between("order_timestamp", F.least("delivered_at", "canceled_at")))


def open_orders_by_day_from(events: DataFrame) -> DataFrame:
    """Open orders per status at the end of each day that has events.

    An order's last status of a day counts from that day until the order's next
    day with an event. Summing these entries and exits per day and status gives
    the backlog, so no order is repeated for the days it waits.
    """
    last = F.max_by(F.struct("order_status"), F.struct(*order_reports.EVENT_ORDER))["order_status"]
    ends = events.groupBy("order_id", F.col("event_day").alias("entered")).agg(last.alias("order_status"))
    ends = ends.withColumn("left", F.lead("entered").over(Window.partitionBy("order_id").orderBy("entered")))
    move = F.explode(F.array(
        F.struct(F.col("entered").alias("status_date"), F.lit(1).alias("change")),
        F.struct(F.col("left").alias("status_date"), F.lit(-1).alias("change")),
    ))
    moves = ends.select("order_status", move.alias("m")).select("order_status", "m.*").where("status_date is not null")
    daily = moves.groupBy("status_date", "order_status").agg(F.sum("change").alias("change"))

    # From here on there is one row per day and status.
    by_status = Window.partitionBy("order_status").orderBy("status_date")
    last_day = F.max("status_date").over(Window.partitionBy(F.lit(0)))
    held = daily.select(
        "order_status", "status_date", F.sum("change").over(by_status).alias("open_orders"),
        F.coalesce(F.date_sub(F.lead("status_date").over(by_status), 1), last_day).alias("until"),
    )
    waiting = held.where(is_open() & (F.col("open_orders") > 0))
    days = waiting.select(F.explode(F.sequence("status_date", "until")).alias("status_date"), "order_status", "open_orders")
    return days.join(daily.select("status_date").distinct(), "status_date", "left_semi")


def customer_cohort_retention_from(silver: DataFrame) -> DataFrame:
    """Customers of each first-order month who ordered again in later months."""
    months = silver.select("customer_id", month_start("order_timestamp").alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    starters = F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers"))
    return active.select(
        "cohort_month", "order_month",
        F.months_between("order_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        F.max(starters).over(Window.partitionBy("cohort_month")).alias("cohort_customers"),
    ).withColumn("retention_rate", F.col("active_customers") / F.col("cohort_customers"))


# ---------------------------------------------------------------- runners

def run_orders_by_region_week(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_region_week_from(orders.silver_orders(spark, folder, ("order_timestamp", "store_region")))


def run_customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Only distinct orders and latest times count, so repeated landed lines need no de-duplication."""
    silver = orders.silver_orders(spark, folder, ("order_id", "order_timestamp", "customer_id"), dedupe=False)
    end = feed_end(read_table(spark, folder, "order_feed"))
    return customer_churn_flags_from(customers.run_customers_current(spark, folder), silver, end)


def run_status_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    latest = order_reports.run_order_latest_status(spark, folder)
    return status_sla_breaches_from(latest, feed_end(read_table(spark, folder, "status_feed")))


def run_order_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """The milestones table, written to a new location and read back."""
    use_utc(spark)
    target = workspace(spark, "order_milestones")
    milestones = order_milestones_from(order_reports.run_orders_current(spark, folder), orders.status_events_all(spark, folder))
    milestones.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def run_open_orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return open_orders_by_day_from(order_reports.status_events(spark, folder))


def run_customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention_from(orders.silver_orders(spark, folder, ("order_timestamp", "customer_id"), dedupe=False))
