"""Session settings and shared storage locations.

Jobs in this package compute calendar days and parse zone-less timestamps as
UTC, so every entry point pins the session time zone. Jobs that must store
intermediate tables, stream checkpoints or versions write them below the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "tidemark", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests, notebooks)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone: feed timestamps are UTC wall times without a zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Only when the session has
    none, as in local tests, a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def is_missing_table(exc: Exception) -> bool:
    """True when a read failed only because the folder does not exist or holds no data yet."""
    cls = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return cls is not None and (cls() or "") in MISSING_TABLE_ERRORS


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, below :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def store_table(result: DataFrame, name: str) -> DataFrame:
    """A table written to a new :func:`workspace` folder and read back."""
    target = workspace(result.sparkSession, name)
    result.write.mode("errorifexists").parquet(target)
    return result.sparkSession.read.schema(result.schema).parquet(target)
