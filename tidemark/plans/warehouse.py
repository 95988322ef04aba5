"""The warehouse: where each table is stored, what it holds, and which tables a reset begins anew."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import is_missing_table
from tidemark.streaming.ingest import RESET_ALLOWED, get_properties

NAMESPACES = ("bronze", "silver", "gold")

# Tables in the order they are written, with their namespace.
TABLES = (
    ("bronze", "orders_bronze"),
    ("bronze", "status_bronze"),
    ("bronze", "customers_bronze_raw"),
    ("bronze", "employees_raw_bronze"),
    ("silver", "orders_silver"),
    ("silver", "status_silver"),
    ("gold", "orders_by_date"),
    ("gold", "full_order_info"),
    ("gold", "cancelled_orders"),
    ("gold", "delivered_orders"),
    ("bronze", "customers_bronze_clean"),
    ("silver", "customers_current"),
    ("bronze", "employees_bronze_clean"),
    ("silver", "current_employees"),
)


# What each table holds, stored as its table comment.
TABLE_COMMENTS = {
    "orders_bronze": "Raw order lines as landed, with load time and source file",
    "status_bronze": "Raw order status events as landed, with load time and source file",
    "customers_bronze_raw": "Raw customer change lines as landed, with load time and source file",
    "employees_raw_bronze": "Raw employee change lines as landed, with ingestion time and source file",
    "orders_silver": "Typed orders that passed the order rules",
    "status_silver": "Typed order status events",
    "orders_by_date": "Silver orders per day and store region",
    "full_order_info": "Status events joined to their silver orders",
    "cancelled_orders": "Cancelled order events with whole days to cancellation",
    "delivered_orders": "Delivered order events with whole days to delivery",
    "region_summary": "Orders, delivered and cancelled orders per store region",
    "customers_bronze_clean": "Customer changes that passed the customer rules",
    "customers_current": "Current row per live customer (SCD type 1)",
    "employees_bronze_clean": "Employee changes with an id, country upper-cased",
    "current_employees": "Current row per live employee (SCD type 1)",
}


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if is_missing_table(missing):
            return None
        raise


class Warehouse:
    """Tables stored as Parquet below one root, registered in per-layer namespaces.

    A reset gives a table a new, empty folder and stream checkpoint; the old
    folder is left to readers that still use it. The number of resets of each
    table is stored below the root.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        resets = read_if_any(spark, f"{self.root}/_resets")
        self.resets = {r.table_name: r["count"] for r in resets.groupBy("table_name").count().collect()} if resets else {}

    def _folder(self, table: str) -> str:
        return f"{table}-{self.resets[table]}" if table in self.resets else table

    def reset(self) -> list[str]:
        """Empty every table that its properties allow to be rebuilt; returns the names of those that are kept."""
        kept = [t for ns, t in TABLES if get_properties(self.spark, self.path(ns, t)).get(RESET_ALLOWED) == "false"]
        emptied = [(t,) for _, t in TABLES if t not in kept]
        self.spark.createDataFrame(emptied, "table_name string").coalesce(1).write.mode("append").parquet(f"{self.root}/_resets")
        self.resets |= {t: self.resets.get(t, 0) + 1 for (t,) in emptied}
        return kept

    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}.db'")

    def path(self, ns: str, table: str) -> str:
        return f"{self.root}/{ns}.db/{self._folder(table)}"

    def checkpoint(self, table: str) -> str:
        return f"{self.root}/_checkpoints/{self._folder(table)}"

    def register(self, ns: str, table: str, partitioned: bool = False) -> None:
        """Register the table's folder in its namespace, tagged with its layer and described."""
        comment = TABLE_COMMENTS.get(table, "").replace("'", "")
        if self.spark.catalog.tableExists(f"{ns}.{table}"):
            current = self.spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.{table}").where("col_name = 'Location'").first()
            if current is None or current.data_type.rstrip("/") != self.path(ns, table).rstrip("/"):
                # An external table: dropping the entry leaves its files alone.
                self.spark.sql(f"DROP TABLE {ns}.{table}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ns}.{table} USING parquet LOCATION '{self.path(ns, table)}' "
            f"COMMENT '{comment}' TBLPROPERTIES ('quality' = '{ns}')"
        )
        if partitioned:
            self.spark.sql(f"ALTER TABLE {ns}.{table} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {ns}.{table}")

    def write(self, ns: str, table: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(ns, table))
        self.register(ns, table)
        return self.table(ns, table)

    def write_update(self, ns: str, table: str, df: DataFrame, number: int) -> DataFrame:
        """Write the rows that one update adds to the folder ``update_no=number`` of the table; returns these rows."""
        folder = f"{self.path(ns, table)}/update_no={number}"
        df.write.mode("overwrite").parquet(folder)
        self.register(ns, table, partitioned=True)
        return self.spark.read.parquet(folder)

    def table(self, ns: str, table: str) -> DataFrame:
        """The table's current files, read by path (independent of what the catalog points to)."""
        return self.spark.read.parquet(self.path(ns, table))

    def counts(self) -> DataFrame:
        """One row per table: table_name and row_count, 0 for tables that don't exist yet."""
        found = [(t, read_if_any(self.spark, self.path(ns, t))) for ns, t in TABLES]
        return self.spark.createDataFrame([(t, df.count() if df else 0) for t, df in found], "table_name string, row_count bigint")
