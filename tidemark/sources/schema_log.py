"""A log of which columns each landed file carries, to see when a feed's schema drifts.

Every file is read once, by the run that first finds it. A file carries a column
if at least one of its lines has a value there; an empty string is a value, a JSON
null isn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import SchemaConflict, in_groups, list_files, loaded_files, note_loaded_files, pending_files, read_files

COLUMNS = ("file_path", "arrived_at", "column_name", "type")


def _json_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The columns of JSON Lines files; all numbers are of one type."""
    fields = F.from_json("value", T.MapType(T.StringType(), T.VariantType()))
    lines = read_files(spark, paths, "text").select(*_file(), F.explode(fields).alias("column_name", "v")).filter(~F.expr("is_variant_null(v)"))
    kind = F.regexp_extract(F.schema_of_variant("v"), r"^\w+", 0)
    return lines.select(*COLUMNS[:3], F.when(kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT"), "NUMBER").otherwise(kind).alias("type"))


def _typed_columns(spark: SparkSession, paths: list[str], fmt: str) -> DataFrame:
    """The columns of files that declare their types."""
    rows = read_files(spark, paths, fmt, mergeSchema="true")
    filled = F.explode(F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"), F.col(f"`{f.name}`").isNotNull().alias("filled"))
        for f in rows.schema
    )))
    return rows.select(*_file(), filled.alias("c")).filter("c.filled").select(*COLUMNS[:2], "c.column_name", "c.type")


def _file():
    return F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("arrived_at")


def record_schemas(spark: SparkSession, folder: str, log: str, fmt: str, glob: str) -> int:
    """Add the files below ``folder`` that the log doesn't have yet; returns their number.

    Raises :class:`~tidemark.sources.files.SchemaConflict` if a column of a new
    file has another type than before; those files stay out of the log. The
    result doesn't depend on the order of files or on how many come in one run.
    """
    done = loaded_files(spark, log)
    batch = (done.agg(F.max("batch_id")).first()[0] or 0) + 1
    added = 0
    for paths in in_groups(pending_files(list_files(spark, folder, glob), done)):
        found = _json_columns(spark, paths) if fmt == "json" else _typed_columns(spark, paths, fmt)
        written = f"{log}/batch_id={batch}"
        found.distinct().coalesce(1).write.mode("overwrite").parquet(written)
        _check_types(spark.read.parquet(log).filter(F.col("batch_id") <= batch))
        note_loaded_files(log, batch, spark.createDataFrame([(path,) for path in paths], "file_path string"))
        added, batch = added + len(paths), batch + 1
    return added


def _check_types(columns: DataFrame) -> None:
    types = columns.groupBy("column_name").agg(F.sort_array(F.collect_set("type")).alias("types")).filter(F.size("types") > 1).collect()
    if types:
        raise SchemaConflict("changed column types: " + ", ".join(f"{r.column_name}: {' and '.join(r.types)}" for r in types))


def column_history(spark: SparkSession, log: str) -> DataFrame:
    """When each column first appeared, and in how many files it is and isn't."""
    files = loaded_files(spark, log).select("file_path", "batch_id")
    carried = spark.read.parquet(log).join(files, ["file_path", "batch_id"], "left_semi")
    counted = carried.groupBy("column_name").agg(F.min("arrived_at").alias("first_seen_at"), F.count_distinct("file_path").alias("files_with"))
    total = files.agg(F.count("*").alias("files"))
    return counted.join(F.broadcast(total)).select("column_name", "first_seen_at", "files_with", (F.col("files") - F.col("files_with")).alias("files_without"))
