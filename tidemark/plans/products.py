"""Product rows landed as Parquet files: current products, price changes, category summary.

Only ``.parquet`` landings count; the CSV exports that share the folder are
skipped. The latest landing wins per product (arrived_at, then file_path, then
line_no), so a re-listing or a copied file landing later replaces older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import as_instant
from tidemark.operators.ordering import latest_by, upsert_latest, with_neighbor
from tidemark.session import use_utc, workspace
from tidemark.sources.feeds import PRODUCT_COLUMNS_LATER, read_landed

LANDING_ORDER = ("arrived_at", "file_path", "line_no")


def parquet_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").endswith(".parquet"))


def product_latest_from(lines: DataFrame) -> DataFrame:
    latest = latest_by(parquet_lines(lines), ["product_id"], list(LANDING_ORDER))
    return latest.select(*PRODUCT_COLUMNS_LATER, as_instant("arrived_at").alias("updated_at"))


def product_price_changes_from(lines: DataFrame) -> DataFrame:
    """Every price change between consecutive priced landings of a product."""
    priced = parquet_lines(lines).where(F.col("price").isNotNull()).select("product_id", "price", *LANDING_ORDER)
    linked = with_neighbor(
        priced, ["product_id"], list(LANDING_ORDER), ["price"], "prev", "old_",
        bucket=F.trunc(F.to_date("arrived_at"), "month"),
    )
    return linked.where(F.col("old_price") != F.col("price")).select(
        "product_id",
        as_instant("arrived_at").alias("changed_at"),
        F.col("old_price"),
        F.col("price").alias("new_price"),
    )


def products_by_category_from(latest: DataFrame) -> DataFrame:
    return latest.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("active")).alias("active_products"),
        F.sum("stock").alias("total_stock"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "product_files", PRODUCT_COLUMNS_LATER)


def run_product_latest(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return product_latest_from(product_lines(spark, folder))


def run_product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return product_price_changes_from(product_lines(spark, folder))


def maintain_product_latest(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Upsert landed product files into a stored current-products table, one landing folder at a time.

    Files are merged folder by folder in arrival order; each merge writes a new
    version folder and the last one is returned.
    """
    folders = [r.folder for r in parquet_lines(lines).select(
        F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("folder"), "arrived_at"
    ).groupBy("folder").agg(F.min("arrived_at").alias("first")).orderBy("first").collect()]
    stored = None
    for i, folder in enumerate(folders):
        part = parquet_lines(lines).where(F.col("file_path").startswith(folder + "/"))
        upserted = upsert_latest(stored, part, ["product_id"], list(LANDING_ORDER))
        upserted.write.mode("errorifexists").parquet(f"{root}/version={i + 1}")
        stored = spark.read.parquet(f"{root}/version={i + 1}")
    if stored is None:
        return product_latest_from(lines)
    return stored.select(*PRODUCT_COLUMNS_LATER, as_instant("arrived_at").alias("updated_at"))


def run_product_latest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return maintain_product_latest(spark, product_lines(spark, folder), workspace(spark, "product_latest"))


def run_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return products_by_category_from(run_product_latest(spark, folder))
