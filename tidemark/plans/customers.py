"""Customer change feed: validation, SCD type 1 and 2, as-of reads and reports.

The feed carries one change per line (``NEW``, ``UPDATE`` or ``DELETE``) with
the change time in epoch seconds. Changes arrive late and sometimes tie; the
CDC operators resolve them by sequence, a delete winning a tie, then the later
landing (arrived_at, file_path, line_no).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import file_name, is_valid_email
from tidemark.functions.timestamps import as_instant, epoch_seconds_to_timestamp, utc_instant
from tidemark.operators import cdc
from tidemark.operators.asof import asof_join
from tidemark.operators.expectations import Expectation, enforce, keep_passing, quarantine, report
from tidemark.plans import orders
from tidemark.session import use_utc, workspace
from tidemark.sources.feeds import CUSTOMER_COLUMNS, read_landed

PAYLOAD = ("name", "address", "city", "state", "zip_code", "email")
CURRENT_COLUMNS = ("customer_id", *PAYLOAD, "processing_time", "source_file", "timestamp_datetime")
CLEAN_COLUMNS = (*CUSTOMER_COLUMNS, "processing_time", "source_file", "timestamp_datetime")
LINEAGE = ("arrived_at", "file_path", "line_no")

# Default instant for point-in-time reads of the customer table.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

# The change feed's delete marker (exact, case-sensitive).
DELETE_MARKER = "DELETE"

def change_feed() -> cdc.ChangeFeed:
    """Key, sequence, delete marker and tie-break of this feed."""
    return cdc.ChangeFeed(
        keys=("customer_id",),
        sequence="timestamp_datetime",
        delete_when=F.col("operation") == DELETE_MARKER,
        tiebreak=LINEAGE,
        control=("operation", "timestamp", *LINEAGE),
    )


def customer_rules() -> list[Expectation]:
    is_delete = F.col("operation") == DELETE_MARKER
    address_present = (
        F.col("address").isNotNull() & F.col("city").isNotNull()
        & F.col("state").isNotNull() & F.col("zip_code").isNotNull()
    )
    return [
        Expectation("valid_id", F.col("customer_id").isNotNull(), "fail"),
        Expectation("valid_operation", F.col("operation").isNotNull(), "drop"),
        Expectation("valid_name", F.col("name").isNotNull() | is_delete, "warn"),
        Expectation("valid_address", address_present | is_delete, "warn"),
        Expectation("valid_email", is_valid_email("email") | is_delete, "drop"),
    ]


def stamp(lines: DataFrame) -> DataFrame:
    """Add load time, source file name and the change time as a UTC instant."""
    return lines.withColumns({
        "processing_time": F.current_timestamp(),
        "source_file": file_name("file_path"),
        "timestamp_datetime": epoch_seconds_to_timestamp("timestamp"),
    })


def checked_customers(lines: DataFrame, keep_lineage: bool = True) -> tuple[DataFrame, Observation]:
    """Validated change lines ready for CDC, and the rule counts that writing them fills in."""
    kept, counts = enforce(lines, customer_rules(), "customers_bronze_clean")
    return _clean(kept, keep_lineage), counts


def customers_clean_from(lines: DataFrame, keep_lineage: bool = False, check: bool = True) -> DataFrame:
    """Validated change lines ready for CDC (lineage kept on request for tie-breaks)."""
    return checked_customers(lines, keep_lineage)[0] if check else _clean(keep_passing(lines, customer_rules()), keep_lineage)


def _clean(kept: DataFrame, keep_lineage: bool) -> DataFrame:
    out = stamp(kept)
    cols = list(CLEAN_COLUMNS) + (["file_path", "arrived_at", "line_no"] if keep_lineage else [])
    return out.select(*cols).withColumn("arrived_at", as_instant("arrived_at")) if keep_lineage else out.select(*cols)


def customers_quarantine_from(lines: DataFrame) -> DataFrame:
    return quarantine(lines, customer_rules(), ["file_path", "line_no", "customer_id", "operation"])


def customer_rule_report(lines: DataFrame) -> DataFrame:
    return report(lines, customer_rules(), "customers_bronze_clean")


def customers_current_from(events: DataFrame) -> DataFrame:
    return cdc.scd1(events, change_feed()).select(*CURRENT_COLUMNS)


def customers_history_from(events: DataFrame) -> DataFrame:
    return cdc.scd2(events, change_feed(), bucket=F.to_date("timestamp_datetime")).select(
        *CURRENT_COLUMNS, "__START_AT", "__END_AT"
    )


def customers_as_of_from(events: DataFrame, instant: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return cdc.as_of(events, change_feed(), utc_instant(instant)).select(*CURRENT_COLUMNS)


def customers_compact_from(events: DataFrame) -> DataFrame:
    """One resolving event per key; delete winners are tombstones with null payload."""
    w = cdc.compact(events, change_feed())
    deleted = F.col(cdc.DELETED)
    return w.select(
        "customer_id",
        deleted.alias("deleted"),
        *[F.when(~deleted, F.col(c)).alias(c) for c in PAYLOAD],
        "source_file",
        "timestamp_datetime",
    )


def orders_with_customer_asof_from(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Each silver order with the customer version valid at its time (nulls when none)."""
    versions = history.select("customer_id", "__START_AT", "__END_AT", "name", "city", "state", "email")
    o = silver.select("order_id", "order_timestamp", "customer_id", "store_region")
    j = asof_join(
        o, versions, ["customer_id"], "order_timestamp", "__START_AT",
        ["__END_AT", "name", "city", "state", "email"], prefix="v_",
    )
    valid = F.col("v___END_AT").isNull() | (F.col("order_timestamp") < F.col("v___END_AT"))
    return j.select(
        "order_id", "order_timestamp", "customer_id", "store_region",
        *[F.when(valid, F.col(f"v_{c}")).alias(c) for c in ("name", "city", "state", "email")],
    )


def customer_order_summary_from(current: DataFrame, silver: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per live customer: distinct orders, delivered orders, first and last order time.

    ``delivered`` holds the order_id of every delivery event.
    """
    per_order = silver.groupBy("customer_id", "order_id").agg(
        F.min("order_timestamp").alias("first_at"), F.max("order_timestamp").alias("last_at")
    )
    done = delivered.select("order_id").distinct().withColumn("__d", F.lit(True))
    per_order = per_order.join(done, "order_id", "left")
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("__d").isNotNull()).alias("delivered"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
    )
    return current.select("customer_id", "name", "email").join(per_customer, "customer_id", "left").select(
        "customer_id", "name", "email",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("delivered", F.lit(0)).alias("delivered"),
        "first_order_at", "last_order_at",
    )


# ---------------------------------------------------------------- runners

def customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "customer_feed", CUSTOMER_COLUMNS)


def customer_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned change lines with lineage, the input of every CDC job."""
    use_utc(spark)
    return customers_clean_from(customer_lines(spark, folder), keep_lineage=True)


def run_customers_clean(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return customers_clean_from(customer_lines(spark, folder))


def run_customers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return customers_quarantine_from(customer_lines(spark, folder))


def run_customers_current(spark: SparkSession, folder: str) -> DataFrame:
    return customers_current_from(customer_events(spark, folder))


def run_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers_history_from(customer_events(spark, folder))


def run_customers_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return customers_as_of_from(customer_events(spark, folder))


def run_customers_cdc_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compacted change table written to a new location and read back."""
    target = workspace(spark, "customers_compact")
    customers_compact_from(customer_events(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def run_orders_with_customer_asof(spark: SparkSession, folder: str) -> DataFrame:
    return orders_with_customer_asof_from(
        orders.silver_orders(spark, folder, ("order_id", "order_timestamp", "customer_id", "store_region")),
        run_customers_history(spark, folder),
    )


def run_customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_summary_from(
        run_customers_current(spark, folder),
        orders.silver_orders(spark, folder, ("order_id", "order_timestamp", "customer_id"), dedupe=False),
        orders.status_events_all(spark, folder).where(F.col("order_status") == "delivered"),
    )
