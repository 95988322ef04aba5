"""Erase the personal data of deleted customers from the stored customer changes.

The delete markers stay, with customer id, time and operation: without them an
older change that is read again would bring the customer back. Erased changes
have no email, so the customer rules keep them out of the clean table and the
history. Tables fed by a change stream keep replaced folders, which
:func:`tidemark.streaming.cdc.replaced_folders` lists for deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans import customers
from tidemark.session import use_utc, workspace


def erase_deleted(lines: DataFrame) -> DataFrame:
    """Landed change lines with null personal data where the customer's winning change is a delete.

    Adds ``erased``. All lines of such a customer count, also those that landed
    after the delete. Erasing the result again changes nothing.
    """
    events = customers.customers_clean_from(lines, keep_lineage=True)
    gone = cdc.compact(events, customers.change_feed()).where(F.col(cdc.DELETED)).select("customer_id", F.lit(True).alias("gone"))
    marked = lines.join(gone, "customer_id", "left").withColumn("erased", F.coalesce("gone", F.lit(False))).drop("gone")
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in customers.PAYLOAD})


def rewrite_customer_tables(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Write the raw, clean and history tables below ``root`` without erased values; returns the raw table."""

    def written(table: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{table}")
        return spark.read.parquet(f"{root}/{table}")

    raw = written("customers_raw", erase_deleted(lines))
    clean = written("customers_clean", customers.customers_clean_from(raw, keep_lineage=True))
    written("customers_history", customers.customers_history_from(clean))
    return raw


def run_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    raw = rewrite_customer_tables(spark, customers.customer_lines(spark, folder), workspace(spark, "erasure"))
    return raw.select("file_path", "line_no", "customer_id", *customers.PAYLOAD, "timestamp", "operation", "erased")
