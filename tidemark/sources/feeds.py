"""Reading the landed feeds.

A feed table holds every delivered line with where it landed: ``file_path``,
``arrived_at`` and ``line_no``. A file delivered twice shows up as exact
repeated rows, so (``file_path``, ``line_no``) identifies a landed line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LINEAGE_COLUMNS = ("file_path", "arrived_at", "line_no")
# What identifies a landed line; copies of a line share it.
LINE_IDENTITY = ("file_path", "line_no")

ORDER_COLUMNS = ("order_id", "order_timestamp", "customer_id", "store_region", "notifications", "coupon_code")
STATUS_COLUMNS = ("order_id", "order_status", "status_timestamp")
CUSTOMER_COLUMNS = (
    "customer_id", "name", "address", "city", "state", "zip_code", "email", "timestamp", "operation",
)
EMPLOYEE_COLUMNS = (
    "EmployeeID", "FirstName", "Country", "Department", "Salary", "HireDate", "Operation", "ProcessDate",
)
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price", "stock", "active")
PRODUCT_COLUMNS_LATER = PRODUCT_COLUMNS + ("discount_pct",)

#: So many lines go to one task. Feeds compress so well that parts sized by their bytes would hold far too many lines.
LINES_PER_PART = 200_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(lines: DataFrame, count: int, keys: Sequence[str]) -> DataFrame:
    """Shuffle ``lines`` by ``keys`` into as many parts as ``count`` lines need, so a task's memory doesn't grow with the feed."""
    return lines.repartition(count // LINES_PER_PART + 1, *keys)


def landed_lines(feed: DataFrame, columns: Sequence[str] | None = None,
                 lineage: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Distinct landed lines of a feed, keeping only ``columns`` plus ``lineage``.

    Copies of a line are identical rows, so a ``distinct`` over any columns that
    include the line identity (file_path, line_no) is exact. Few lines have
    copies, so they are shuffled before they are compared. Projecting first keeps
    the scan and the shuffle to the columns a job needs.
    """
    if columns is not None:
        keep = list(dict.fromkeys(list(columns) + list(LINE_IDENTITY) + list(lineage)))
        feed = feed.select(*keep)
    return spread(feed, feed.count(), LINE_IDENTITY).distinct()


def read_landed(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None,
                lineage: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    return landed_lines(read_table(spark, folder, name), columns, lineage)
