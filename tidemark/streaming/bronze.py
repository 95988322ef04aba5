"""Bronze ingestion streams of the four landing feeds.

Each feed lands as files in its own folder tree; the stream reads them with a
declared schema (values exactly as landed: no trimming, case change or
parsing), stamps each row with the load instant and the source file name, and
appends it once to the bronze table. The raw tables of orders, status events
and employees are protected from a full rebuild, since their landing files may
not be kept forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.streaming.ingest import ingest, protect_from_reset

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_timestamp", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_region", T.StringType()),
    T.StructField("notifications", T.StringType()),
    T.StructField("coupon_code", T.StringType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("status_timestamp", T.StringType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("operation", T.StringType()),
])

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("Salary", T.LongType()),
    T.StructField("HireDate", T.DateType()),
    T.StructField("Operation", T.StringType()),
    T.StructField("ProcessDate", T.DateType()),
])

# CSV options of the employee feed: header line, empty field is null, ISO dates.
EMPLOYEE_CSV = {"header": "true", "dateFormat": "yyyy-MM-dd", "mode": "PERMISSIVE"}


def ingest_orders(spark: SparkSession, landing: str, table: str, checkpoint: str):
    protect_from_reset(spark, table)
    return ingest(spark, landing, table, checkpoint, "json", ORDER_SCHEMA, "*.json")


def ingest_status(spark: SparkSession, landing: str, table: str, checkpoint: str):
    protect_from_reset(spark, table)
    return ingest(spark, landing, table, checkpoint, "json", STATUS_SCHEMA, "*.json")


def ingest_customers(spark: SparkSession, landing: str, table: str, checkpoint: str):
    return ingest(spark, landing, table, checkpoint, "json", CUSTOMER_SCHEMA, "*.json")


def ingest_employees(spark: SparkSession, landing: str, table: str, checkpoint: str):
    protect_from_reset(spark, table)
    return ingest(
        spark, landing, table, checkpoint, "csv", EMPLOYEE_SCHEMA, "*.csv",
        time_col="ingestion_time", **EMPLOYEE_CSV,
    )


def read_bronze(spark: SparkSession, table: str, schema: T.StructType, time_col: str = "processing_time") -> DataFrame:
    """The bronze table's data columns plus load time and file name (tracking columns left out)."""
    return spark.read.parquet(table).select(*schema.fieldNames(), time_col, "source_file")
