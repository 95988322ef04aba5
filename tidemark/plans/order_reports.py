"""Reports over silver orders, status events and the order-status join.

Every report is one declarative plan: exact distinct counts are computed by
first grouping to (group, order_id) and then counting, so each step has a
map-side partial aggregate and no group is collected into one task; top-k per
region uses ``row_number() <= k``, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import (
    as_instant, hours_between, month_start, parse_event_time, utc_instant, whole_seconds_between,
)
from tidemark.operators.ordering import latest_by, upsert_latest, with_neighbor
from tidemark.plans import orders
from tidemark.session import use_utc, workspace
from tidemark.sources.feeds import ORDER_COLUMNS, read_landed, read_table, spread

# Status names counted by the daily funnel, with their output column names.
FUNNEL_STEPS = (
    ("placed", "placed"),
    ("preparing", "preparing"),
    ("on the way", "on_the_way"),
    ("delivered", "delivered"),
    ("canceled", "canceled"),
)

TOP_K = 10
LATE_AFTER_SECONDS = 86_400


def status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Silver status events with a timestamp, with landing lineage for ordering.

    They are shuffled once, by order and ``event_day``. Copies of a line, and the
    events of an order's day, then lie in one part, and a hot order in many.
    """
    feed = read_table(spark, folder, "status_feed")
    ev = orders.status_silver_from(feed, with_lineage=True).where(F.col("order_status_timestamp").isNotNull())
    ev = ev.withColumns({"arrived_at": as_instant("arrived_at"), "event_day": F.to_date("order_status_timestamp")})
    return spread(ev, feed.count(), ("order_id", "event_day")).distinct()


EVENT_ORDER = ("order_status_timestamp", "arrived_at", "file_path", "line_no")


def order_latest_status_from(events: DataFrame) -> DataFrame:
    """Latest status per order, from the latest of each of its days; events of equal time share a day."""
    state = F.struct("order_status", "order_status_timestamp")
    daily = events.groupBy("order_id", "event_day").agg(
        F.max_by(state, F.struct(*EVENT_ORDER)).alias("w"), F.count(F.lit(1)).alias("events")
    )
    return daily.groupBy("order_id").agg(F.max_by("w", "event_day").alias("w"), F.sum("events").alias("events")).select(
        "order_id", "w.order_status", "w.order_status_timestamp", "events"
    )


def order_status_durations_from(events: DataFrame) -> DataFrame:
    """Consecutive status events per order; a hot order is split by day of the event."""
    linked = with_neighbor(
        events.select("order_id", "order_status", "event_day", *EVENT_ORDER),
        ["order_id"], list(EVENT_ORDER), ["order_status", "order_status_timestamp"], "next", "to_",
        bucket=F.col("event_day"),
    )
    return linked.where(F.col("to_order_status_timestamp").isNotNull()).select(
        "order_id",
        F.col("order_status").alias("from_status"),
        F.col("order_status_timestamp").alias("from_at"),
        F.col("to_order_status").alias("to_status"),
        F.col("to_order_status_timestamp").alias("to_at"),
        whole_seconds_between("order_status_timestamp", "to_order_status_timestamp").alias("seconds"),
    )


def status_transitions_from(durations: DataFrame) -> DataFrame:
    return durations.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def orphan_status_events_from(status_silver: DataFrame, orders_silver: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Status events whose order has no silver row, and whether the feed has that order at all."""
    known = orders_silver.select("order_id").distinct()
    orphans = status_silver.join(known, "order_id", "left_anti")
    per_order = orphans.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("order_status_timestamp").alias("first_event_at"),
        F.max("order_status_timestamp").alias("last_event_at"),
    )
    in_feed = order_feed.select("order_id").distinct().withColumn("in_feed", F.lit(True))
    return per_order.join(in_feed, "order_id", "left").select(
        "order_id", "events", "first_event_at", "last_event_at",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
    )


def orders_without_status_from(orders_silver: DataFrame, status_silver: DataFrame) -> DataFrame:
    missing = orders_silver.join(status_silver.select("order_id").distinct(), "order_id", "left_anti")
    return missing.groupBy("order_id").agg(
        F.min("order_timestamp").alias("first_order_timestamp"),
        F.count(F.lit(1)).alias("silver_rows"),
    )


def status_before_order_from(order_feed: DataFrame, status_feed: DataFrame) -> DataFrame:
    """Status lines that landed before any line of their order.

    Orders with such lines are found first. They meet their lines day by day, so
    that a hot order's lines never lie in one part.
    """
    landings = order_feed.select("order_id", F.col("arrived_at").alias("order_landed_at")).unionByName(
        status_feed.select("order_id", F.col("arrived_at").alias("first_status_at")), allowMissingColumns=True
    )
    waited = landings.groupBy("order_id").agg(
        F.min("order_landed_at").alias("order_landed_at"), F.min("first_status_at").alias("first_status_at")
    ).where(F.col("first_status_at") < F.col("order_landed_at"))
    days = F.sequence(F.to_date("first_status_at"), F.to_date("order_landed_at"))
    waited = waited.select("order_id", F.explode(days).alias("landing_day"), "order_landed_at")

    lines = status_feed.select(
        "order_id", "file_path", "line_no", F.col("arrived_at").alias("status_landed_at"), F.to_date("arrived_at").alias("landing_day")
    )
    lines = spread(lines, status_feed.count(), ("order_id", "landing_day")).distinct()
    j = lines.join(waited, ["order_id", "landing_day"]).where(F.col("status_landed_at") < F.col("order_landed_at"))
    return j.select(
        "order_id", "file_path", "line_no",
        as_instant("status_landed_at").alias("status_landed_at"),
        as_instant("order_landed_at").alias("order_landed_at"),
        whole_seconds_between(as_instant("status_landed_at"), as_instant("order_landed_at")).alias("wait_seconds"),
    )


def region_daily_funnel_from(silver: DataFrame, reached: DataFrame) -> DataFrame:
    """Orders with any status event per day and region, and how many reached each status."""
    distinct = silver.select(F.to_date("order_timestamp").alias("order_date"), "store_region", "order_id").distinct()
    per_order = distinct.join(reached, "order_id")
    return per_order.groupBy("order_date", "store_region").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col(c)).alias(c) for _, c in FUNNEL_STEPS],
    )


def cancellation_rate_monthly_from(silver: DataFrame, reached: DataFrame) -> DataFrame:
    distinct = silver.select(month_start("order_timestamp").alias("month"), "store_region", "order_id").distinct()
    out = distinct.join(reached, "order_id", "left").groupBy("month", "store_region").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("canceled").alias("cancelled")
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def notification_optin_by_region_from(silver: DataFrame) -> DataFrame:
    n = F.col("notifications")
    out = silver.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(n == "Y").alias("opted_in"),
        F.count_if(n == "N").alias("opted_out"),
        F.count_if(~F.coalesce(n.isin("Y", "N"), F.lit(False))).alias("invalid"),
    )
    both = F.col("opted_in") + F.col("opted_out")
    return out.withColumn("optin_rate", F.when(both > 0, F.col("opted_in") / both))


def delivery_sla_by_region_from(delivered: DataFrame) -> DataFrame:
    d = delivered.where(F.col("days_to_delivery").isNotNull()).withColumn(
        "hours", hours_between("order_timestamp", "order_status_timestamp")
    )
    return d.groupBy("store_region").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("days_to_delivery") == 0).alias("within_day"),
        F.count_if(F.col("days_to_delivery") >= 2).alias("slow"),
        F.count_if(F.col("hours") < 0).alias("early"),
        F.avg("hours").alias("avg_hours"),
    )


def delivery_hours_quantiles_from(delivered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order-to-delivery hours (Greenwald-Khanna sketches merged per region)."""
    d = delivered.where(
        F.col("order_timestamp").isNotNull() & F.col("order_status_timestamp").isNotNull()
    ).withColumn("hours", hours_between("order_timestamp", "order_status_timestamp"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("store_region").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q")).select(
        "store_region", "deliveries",
        F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"), F.col("q")[2].alias("p99_hours"),
    )


def daily_customers_approx_from(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Exact order counts and estimated distinct customers per day and region.

    The sketches list small sets as they are, so a day with few customers isn't
    miscounted; larger sets have a relative standard error of 1.04 / 2^(precision / 2).
    """
    return silver.groupBy(F.to_date("order_timestamp").alias("order_date"), "store_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(precision))).alias("distinct_customers"),
    )


def heavy_customers_from(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all silver orders.

    Per-customer counts come from one aggregate with a map-side partial step
    (a guest account with a large share is reduced before the shuffle). The
    total is summed from those counts (a null customer is its own group), so
    silver is computed once, into a table; only that single number reaches the driver.
    """
    spark, path = silver.sparkSession, workspace(silver.sparkSession, "customer_counts")
    silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_estimate")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("orders_estimate")).first()[0] or 0
    heavy = counts.where(F.col("customer_id").isNotNull() & (F.col("orders_estimate") >= F.lit(share * total)))
    return heavy


def top_customers_by_region_from(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (
        silver.where(F.col("store_region").isNotNull())
        .select("store_region", "customer_id", "order_id").distinct()
        .groupBy("store_region", "customer_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    w = Window.partitionBy("store_region").orderBy(F.col("orders").desc(), F.col("customer_id").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "store_region", "rank", "customer_id", "orders"
    )


def orders_current_from(lines: DataFrame) -> DataFrame:
    """Latest landing of each order wins (arrived_at, then file_path, then line_no)."""
    latest = latest_by(lines, ["order_id"], ["arrived_at", "file_path", "line_no"])
    return latest.select(
        "order_id",
        parse_event_time("order_timestamp").alias("order_timestamp"),
        "customer_id", "store_region", "notifications", "coupon_code", "file_path",
    )


def coupon_usage_monthly_from(current: DataFrame) -> DataFrame:
    c = current.where(F.col("order_timestamp").isNotNull())
    out = c.groupBy(month_start("order_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("coupon_code").alias("with_coupon"),
        F.count_distinct("coupon_code").alias("distinct_coupons"),
    )
    return out.withColumn("coupon_share", F.col("with_coupon") / F.col("orders"))


FEEDS = ("order_feed", "status_feed", "customer_feed", "employee_feed", "product_files")


def landing_file_stats_from(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files, distinct lines and re-delivered rows per feed and UTC arrival day."""
    parts = [
        df.select(F.lit(name).alias("feed"), F.to_date("arrived_at").alias("arrival_date"), "file_path", "line_no")
        for name, df in feeds.items()
    ]
    allf = parts[0]
    for p in parts[1:]:
        allf = allf.unionByName(p)
    per_line = allf.groupBy("feed", "arrival_date", "file_path", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("feed", "arrival_date", "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("rows")
    )
    per_day = per_file.groupBy("feed", "arrival_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("rows").cast("bigint").alias("delivered_rows"),
    )
    return per_day.withColumn("redelivered_rows", F.col("delivered_rows") - F.col("lines"))


def late_arrivals_report_from(order_lines: DataFrame, status_lines: DataFrame) -> DataFrame:
    ev = order_lines.select(
        F.lit("order_feed").alias("feed"), parse_event_time("order_timestamp").alias("event_at"), "arrived_at"
    ).unionByName(
        status_lines.select(
            F.lit("status_feed").alias("feed"), parse_event_time("status_timestamp").alias("event_at"), "arrived_at"
        )
    ).where(F.col("event_at").isNotNull())
    ev = ev.withColumn("lateness", whole_seconds_between("event_at", as_instant("arrived_at")))
    return ev.groupBy("feed", F.to_date("event_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lateness") > LATE_AFTER_SECONDS).alias("late_lines"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


# ---------------------------------------------------------------- runners

def run_order_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_latest_status_from(status_events(spark, folder))


def run_order_status_durations(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_status_durations_from(status_events(spark, folder))


def run_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return status_transitions_from(run_order_status_durations(spark, folder))


def run_orphan_status_events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return orphan_status_events_from(
        orders.run_status_silver(spark, folder), orders.silver_orders(spark, folder, ("order_id",)),
        read_table(spark, folder, "order_feed"),
    )


def run_orders_without_status(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return orders_without_status_from(
        orders.silver_orders(spark, folder, ("order_id", "order_timestamp")), orders.run_status_silver(spark, folder)
    )


def run_status_before_order(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return status_before_order_from(
        read_table(spark, folder, "order_feed"), read_table(spark, folder, "status_feed"),
    )


def run_region_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct-order counts only, so repeated landed lines need no de-duplication here."""
    reached = orders.reached_statuses(orders.status_events_all(spark, folder), FUNNEL_STEPS)
    return region_daily_funnel_from(orders.silver_orders(spark, folder, dedupe=False), reached)


def run_cancellation_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    events = orders.status_events_all(spark, folder).where(F.col("order_status") == "canceled")
    reached = orders.reached_statuses(events, (("canceled", "canceled"),))
    return cancellation_rate_monthly_from(orders.silver_orders(spark, folder, dedupe=False), reached)


def run_notification_optin_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return notification_optin_by_region_from(orders.silver_orders(spark, folder, ("store_region", "notifications")))


def run_delivery_sla_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_sla_by_region_from(orders.run_delivered_orders(spark, folder))


def run_delivery_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_hours_quantiles_from(orders.run_delivered_orders(spark, folder))


def run_daily_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return daily_customers_approx_from(
        orders.silver_orders(spark, folder, ("order_timestamp", "store_region", "customer_id"))
    )


def run_heavy_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_customers_from(orders.silver_orders(spark, folder, ("customer_id",)))


def run_top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_by_region_from(
        orders.silver_orders(spark, folder, ("order_id", "customer_id", "store_region"), dedupe=False)
    )


def run_orders_current(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return orders_current_from(read_landed(spark, folder, "order_feed", ORDER_COLUMNS))


def maintain_orders_current(spark: SparkSession, lines: DataFrame, root: str, loads: int = 3) -> DataFrame:
    """Upsert order lines into a stored current-orders table, one load per arrival period.

    Each load merges its lines by order_id into the previous version and
    writes a new version folder; the last version is returned.
    """
    use_utc(spark)
    arrived = F.col("arrived_at").cast("timestamp_ntz")
    bounds = lines.agg(F.min(arrived), F.max(arrived)).first()
    if bounds[0] is None:
        return orders_current_from(lines)
    span = (bounds[1] - bounds[0]) / loads
    stored = None
    for i in range(loads):
        lo, hi = bounds[0] + span * i, bounds[0] + span * (i + 1)
        part = lines.where((as_instant("arrived_at") >= utc_instant(lo)) & ((as_instant("arrived_at") < utc_instant(hi)) if i < loads - 1 else F.lit(True)))
        upserted = upsert_latest(stored, part, ["order_id"], ["arrived_at", "file_path", "line_no"])
        upserted.write.mode("errorifexists").parquet(f"{root}/version={i + 1}")
        stored = spark.read.parquet(f"{root}/version={i + 1}")
    return orders_current_from(stored)


def run_orders_current_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The current-orders table maintained by upserting three arrival periods in turn."""
    lines = read_landed(spark, folder, "order_feed", ORDER_COLUMNS)
    return maintain_orders_current(spark, lines, workspace(spark, "orders_current"))


def run_coupon_usage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return coupon_usage_monthly_from(run_orders_current(spark, folder))


def run_landing_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return landing_file_stats_from({name: read_table(spark, folder, name) for name in FEEDS})


def run_late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return late_arrivals_report_from(
        read_landed(spark, folder, "order_feed", ["order_timestamp"]),
        read_landed(spark, folder, "status_feed", ["status_timestamp"]),
    )
