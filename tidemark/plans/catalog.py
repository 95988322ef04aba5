"""Product catalog maintained by conditional merges, one version per change batch.

Version 0 is the initial catalog; version ``b`` merges change batch ``b`` into
version ``b - 1``. Clauses, first true wins:

* matched and status exactly ``update``: set price to the source price and
  status to ``update``; the catalog's product name is kept;
* matched and status exactly ``delete``: remove the row;
* not matched and status exactly ``new``: insert id, name, price and ``new``.

Anything else does nothing. Each version stores the rows that it changed, which
also cuts the lineage between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import (
    MergeOutcome, VersionedTable, WhenMatchedDelete, WhenMatchedUpdate, WhenNotMatchedInsert, merge, src,
)
from tidemark.session import workspace
from tidemark.sources.feeds import read_table

CATALOG_COLUMNS = ("product_id", "product_name", "price", "status")
KEY = "product_id"
DEFAULT_VERSION = 3
LAST_BATCH = 5


def catalog_clauses() -> list:
    return [
        WhenMatchedUpdate(src("status") == "update", {"price": src("price"), "status": F.lit("update")}),
        WhenMatchedDelete(src("status") == "delete"),
        WhenNotMatchedInsert(
            src("status") == "new",
            {"product_id": src("product_id"), "product_name": src("product_name"),
             "price": src("price"), "status": F.lit("new")},
        ),
    ]


def batch(updates: DataFrame, batch_no: int) -> DataFrame:
    return updates.where(F.col("batch_no") == batch_no).select(*CATALOG_COLUMNS)


def merge_batch(catalog: DataFrame, updates: DataFrame, batch_no: int, check_duplicates: bool = True) -> MergeOutcome:
    return merge(catalog.select(*CATALOG_COLUMNS), batch(updates, batch_no), KEY, catalog_clauses(), check_duplicates)


def build_versions(spark: SparkSession, catalog: DataFrame, updates: DataFrame, root: str,
                   last_batch: int | None = None) -> VersionedTable:
    """Write version 0 and one version per batch; a batch without rows changes nothing.

    Batches up to ``last_batch`` are merged; by default all of them, and at least :data:`LAST_BATCH`.
    """
    table = VersionedTable(spark, root, KEY)
    base = catalog.select(*CATALOG_COLUMNS)
    initial_changes = base.select(
        F.lit("insert").alias("change_type"), *[F.lit(None).cast(base.schema[c].dataType).alias(f"before_{c}") for c in CATALOG_COLUMNS],
        *[F.col(c).alias(f"after_{c}") for c in CATALOG_COLUMNS],
    )
    table.write(0, initial_changes, "CREATE")
    if last_batch is None:
        last_batch = max(LAST_BATCH, updates.agg(F.max("batch_no")).first()[0] or 0)
    for b in range(1, last_batch + 1):
        table.write(b, merge_batch(table.read(b - 1), updates, b).changes(), "MERGE")
    return table


def history_from(table: VersionedTable) -> DataFrame:
    """Rows inserted, updated and deleted per version, and the row count after it."""
    kinds = {"num_inserted_rows": "insert", "num_updated_rows": "update", "num_deleted_rows": "delete"}
    counts = table.changes().groupBy("version").agg(*[F.count_if(F.col("change_type") == kind).alias(name) for name, kind in kinds.items()])
    versions = table.versions().join(counts, "version", "left").fillna(0, list(kinds))
    # One row a version, so a single window is enough.
    total = F.sum(F.col("num_inserted_rows") - F.col("num_deleted_rows")).over(Window.orderBy("version"))
    return versions.select("version", "operation", *kinds, total.alias("num_rows"))


def change_feed_from(table: VersionedTable) -> DataFrame:
    ch = table.changes()
    deleted = F.col("change_type") == "delete"
    return ch.select(
        F.col("version").cast("int").alias("version"),
        F.coalesce("after_product_id", "before_product_id").alias("product_id"),
        "change_type",
        F.when(deleted, F.col("before_product_name")).otherwise(F.col("after_product_name")).alias("product_name"),
        F.col("before_price").alias("price_before"),
        F.when(~deleted, F.col("after_price")).alias("price_after"),
        F.when(~deleted, F.col("after_status")).alias("status_after"),
    )


def merge_csv_files(spark: SparkSession, target_csv: str, source_csv: str, table: str,
                    view: str = "catalog_updates_source") -> DataFrame:
    """Merge a CSV change file into a catalog loaded from a CSV file, stored at ``table``.

    Both files are read with a header and inferred types; the target replaces
    the table at ``table/version=0`` and the source is named for the session as
    a temporary view, as a SQL user would stage it. The merged catalog is
    written as ``table/version=1`` and returned.
    """
    from tidemark.sources.files import read_files

    target = read_files(spark, target_csv, "csv", header="true", inferSchema="true")
    target.select(*CATALOG_COLUMNS).write.mode("overwrite").parquet(f"{table}/version=0")
    read_files(spark, source_csv, "csv", header="true", inferSchema="true").createOrReplaceTempView(view)
    source = spark.table(view).select(*CATALOG_COLUMNS)
    outcome = merge(spark.read.parquet(f"{table}/version=0"), source, KEY, catalog_clauses())
    outcome.result().write.mode("overwrite").parquet(f"{table}/version=1")
    return spark.read.parquet(f"{table}/version=1").orderBy(KEY)


# ---------------------------------------------------------------- runners

def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "product_catalog"), read_table(spark, folder, "catalog_updates")


def _versions(spark: SparkSession, folder: str, last_batch: int | None = None) -> VersionedTable:
    return build_versions(spark, *_inputs(spark, folder), workspace(spark, "catalog"), last_batch)


def run_products_catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after merging batch 1, which is stored as version 1."""
    return _versions(spark, folder, last_batch=1).read(1)


def run_catalog_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    catalog, updates = _inputs(spark, folder)
    return merge_batch(catalog, updates, 1, check_duplicates=False).actions(["product_id", "status"])


def run_catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    return history_from(_versions(spark, folder))


def run_catalog_as_of(spark: SparkSession, folder: str, version: int = DEFAULT_VERSION) -> DataFrame:
    return _versions(spark, folder, last_batch=version).read(version)


def run_catalog_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return change_feed_from(_versions(spark, folder))
