"""Sales reports over order items and shipments: revenue, restocking, products bought together, delivery sites.

An item is identified by its order and item number. Its latest landing counts,
so a correction replaces the item and re-sent lines add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import hours_between, utc_instant
from tidemark.operators.ordering import latest_by
from tidemark.plans import orders, products
from tidemark.session import store_table, use_utc
from tidemark.sources.feeds import read_table

LANDING_ORDER = ("arrived_at", "file_path", "line_no")
WINDOW_DAYS = 28
COVER_DAYS = 14
SLOW_DAYS = 2
MIN_ORDERS = 3


def current_items_from(feed: DataFrame) -> DataFrame:
    """The latest landing of every order item; repeated lines need no de-duplication before."""
    return latest_by(feed, ["order_id", "item_no"], LANDING_ORDER).select("order_id", "item_no", "product_id", "quantity", "unit_price")


def revenue_by_date_from(silver: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, revenue and unpriced items per order day and region.

    ``silver`` has one row per distinct landed line, with where it landed. An
    order with several lines counts each of them as an order, but brings its
    items once, to the day and region of its latest line.
    """
    amount = F.col("quantity") * F.col("unit_price")
    per_order = items.groupBy("order_id").agg(F.sum(amount).alias("revenue"), F.count_if(amount.isNull()).alias("unpriced_items"))
    sold = latest_by(silver, ["order_id"], LANDING_ORDER).join(per_order, "order_id")
    # Every day and region with items has an order line too, so both sides add up without a join.
    both = silver.select("order_timestamp", "store_region", F.lit(1).alias("orders")).unionByName(
        sold.select("order_timestamp", "store_region", "revenue", "unpriced_items"), allowMissingColumns=True
    )
    return both.groupBy(F.to_date("order_timestamp").alias("order_date"), "store_region").agg(
        F.sum("orders").alias("total_daily_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("unpriced_items"), F.lit(0)).alias("unpriced_items"),
    )


def restock_list_from(latest: DataFrame, silver: DataFrame, items: DataFrame, end: Column,
                      window_days: int = WINDOW_DAYS, cover_days: int = COVER_DAYS) -> DataFrame:
    """Products for sale whose stock lasts less than ``cover_days`` at the rate of the ``window_days`` before ``end``."""
    start = end - F.make_dt_interval(days=F.lit(window_days))
    recent = silver.where(F.col("order_timestamp").between(start, end)).select("order_id")
    sold = items.join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    in_stock = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0))
    listed = latest.where(F.coalesce("active", F.lit(True))).join(sold.where("sold > 0"), "product_id")
    return listed.select(
        "product_id", "product_name", "stock", "sold", (in_stock * window_days / F.col("sold")).alias("days_left")
    ).where(F.col("days_left") < cover_days)


def baskets_from(items: DataFrame) -> DataFrame:
    """The distinct products of every order, returns left out."""
    return items.where("product_id is not null and quantity > 0").select("order_id", "product_id").distinct()


def products_bought_together_from(baskets: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` orders, more than chance would give.

    A pair can't be in more orders than either product, so products in fewer
    orders leave before any pair is formed. ``baskets`` is read several times; pass a stored table.
    """
    all_orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    rows = baskets.join(frequent, "product_id")
    a = rows.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = rows.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"), F.first("orders_a").alias("orders_a"), F.first("orders_b").alias("orders_b")
    )
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.where(F.col("orders_together") >= min_orders).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * all_orders / expected).alias("lift"),
    ).where("lift > 1")


def delivery_by_site_from(delivered: DataFrame, shipments: DataFrame) -> DataFrame:
    """Deliveries and their hours per site and carrier of the order's latest shipment; orders without one are a group."""
    sent = latest_by(shipments, ["order_id"], LANDING_ORDER).select("order_id", "site", "carrier")
    timed = delivered.where("days_to_delivery is not null").withColumn("hours", hours_between("order_timestamp", "order_status_timestamp"))
    return timed.join(sent, "order_id", "left").groupBy("site", "carrier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("days_to_delivery") >= SLOW_DAYS).alias("slow"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


# ---------------------------------------------------------------- runners

def current_items(spark: SparkSession, folder: str) -> DataFrame:
    return current_items_from(read_table(spark, folder, "order_item_feed"))


def _last_order(silver: DataFrame) -> Column:
    last: dt.datetime | None = silver.agg(F.max("order_timestamp").cast("timestamp_ntz")).first()[0]
    return utc_instant(last) if last else F.lit(None).cast("timestamp")


def run_revenue_by_date(spark: SparkSession, folder: str) -> DataFrame:
    silver = orders.silver_orders(spark, folder, ("order_id", "order_timestamp", "store_region", *LANDING_ORDER))
    return store_table(revenue_by_date_from(silver, current_items(spark, folder)), "revenue_by_date")


def run_restock_list(spark: SparkSession, folder: str) -> DataFrame:
    """Only the times of orders count, so repeated order lines need no de-duplication."""
    silver = orders.silver_orders(spark, folder, ("order_id", "order_timestamp"), dedupe=False)
    latest = products.run_product_latest(spark, folder)
    return restock_list_from(latest, silver, current_items(spark, folder), _last_order(silver))


def run_products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return products_bought_together_from(store_table(baskets_from(current_items(spark, folder)), "baskets"))


def run_delivery_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_by_site_from(orders.run_delivered_orders(spark, folder), read_table(spark, folder, "shipment_feed"))
