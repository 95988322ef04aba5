"""Incremental file ingestion with Structured Streaming.

A landing folder is read as a file stream with a declared schema (file streams
need one); each run processes whatever files are new since the checkpoint and
stops (``availableNow``), so a rerun with no new files adds nothing and a
restart loses or duplicates nothing. The file source tracks files by full
path, so a name that recurs in another folder is still a different file.

One streaming query writes one sink folder: a second checkpoint writing to the
same folder would have its batches skipped by the sink's log.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import is_missing_table
from tidemark.sources.files import check_compatible, in_groups, list_files, loaded_files, note_loaded_files, pending_files, read_files

RESET_ALLOWED = "reset_allowed"
#: Spark's setting for the number of tasks that look up files. By default each file or folder gets a task of its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up files in as many tasks as the cluster can use, however many files there are."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def stream_files(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType | str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    **options,
) -> DataFrame:
    """New files under ``path`` (recursively) whose names match ``glob``, as a stream."""
    r = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        r = r.option(k, v)
    with _few_listing_tasks(spark):
        return r.load(path)


TRACKING = ("_source_path", "_arrived_at", "_line_no")


def stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows appended to a stored Parquet table, as a stream (the table's schema, read once).

    Safe for tables written by a streaming file sink, whose log lists each
    committed file exactly once.
    """
    schema = spark.read.parquet(table_path).schema
    return spark.readStream.schema(schema).parquet(table_path)


def stamp(df: DataFrame, time_col: str = "processing_time", file_col: str = "source_file",
          keep_path: bool = True) -> DataFrame:
    """Load instant and file name of each row, plus tracking columns.

    Tracking columns: the full file path (file identity) and the file's
    landing time (its modification time). :func:`with_line_position` adds the
    third, a per-file position, inside a micro-batch.
    """
    cols = {time_col: F.current_timestamp(), file_col: F.col("_metadata.file_name")}
    if keep_path:
        cols.update({
            "_source_path": F.col("_metadata.file_path"),
            "_arrived_at": F.col("_metadata.file_modification_time"),
        })
    return df.withColumns(cols)


def with_line_position(batch: DataFrame) -> DataFrame:
    """An id increasing with each line's position within its file (a file is read by one task, in order)."""
    return batch.withColumn("_line_no", F.monotonically_increasing_id())


def as_landed_lines(df: DataFrame) -> DataFrame:
    """Bronze rows renamed to the lineage columns the silver jobs order by."""
    return df.withColumnsRenamed({"_source_path": "file_path", "_arrived_at": "arrived_at", "_line_no": "line_no"})


def run_to_completion(
    df: DataFrame,
    checkpoint: str,
    sink_path: str | None = None,
    fmt: str = "parquet",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; re-raise a failure of the stream."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    w = w.foreachBatch(foreach_batch) if foreach_batch is not None else w.format(fmt).option("path", sink_path)
    with _few_listing_tasks(df.sparkSession):
        q = w.start()
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {q.exception()}")
    return q


def _readable(spark: SparkSession, fmt: str, path: str) -> bool:
    try:
        spark.read.format(fmt).load(path)
    except AnalysisException as missing:
        if not is_missing_table(missing):
            raise
        return False
    return True


def ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    fmt: str,
    schema: T.StructType | str,
    glob: str,
    time_col: str = "processing_time",
    file_col: str = "source_file",
    **options,
) -> StreamingQuery:
    """One run of a bronze ingestion stream: new landed files appended once, stamped.

    Each micro-batch goes to its own ``batch_id=n`` folder of the table, so a
    replayed batch rewrites its folder instead of appending twice. The files of
    each batch are noted beside the table (:func:`~tidemark.sources.files.loaded_files`). A new
    checkpoint would number its batches from 0 again and overwrite them, so it is
    refused for a table that holds batches.
    """
    if not _readable(spark, "text", f"{checkpoint}/metadata") and _readable(spark, "parquet", table_path):
        raise ResetNotAllowed(f"{table_path} holds batches of another checkpoint than {checkpoint}")
    src = stamp(stream_files(spark, landing, fmt, schema, glob, **options), time_col, file_col)

    def append(batch: DataFrame, batch_id: int) -> None:
        written = f"{table_path}/batch_id={batch_id}"
        with_line_position(batch).write.mode("overwrite").parquet(written)
        note_loaded_files(table_path, batch_id, spark.read.parquet(written).select(F.col("_source_path").alias("file_path")).distinct())

    return run_to_completion(src, checkpoint, foreach_batch=append)


# ---------------------------------------------------------------- table protection

class ResetNotAllowed(RuntimeError):
    """The table is protected from a full rebuild (its raw history cannot be replayed)."""


def _props_path(table_path: str) -> str:
    return table_path.rstrip("/") + "/_table_properties"


def set_properties(spark: SparkSession, table_path: str, props: dict[str, str]) -> None:
    """Store table properties beside the data (a hidden folder readers skip)."""
    spark.createDataFrame([(json.dumps(props),)], "props string").coalesce(1).write.mode("overwrite").text(
        _props_path(table_path)
    )


def get_properties(spark: SparkSession, table_path: str) -> dict[str, str]:
    try:
        rows = spark.read.text(_props_path(table_path)).collect()
    except AnalysisException as exc:
        if is_missing_table(exc):
            return {}
        raise
    out: dict[str, str] = {}
    for r in rows:
        out.update(json.loads(r.value))
    return out


def protect_from_reset(spark: SparkSession, table_path: str) -> None:
    props = get_properties(spark, table_path)
    props[RESET_ALLOWED] = "false"
    set_properties(spark, table_path, props)


def replace_table(spark: SparkSession, df: DataFrame, table_path: str) -> None:
    """Full reload of a table (overwrite), refused on tables protected from reset."""
    if get_properties(spark, table_path).get(RESET_ALLOWED) == "false":
        raise ResetNotAllowed(f"{table_path} does not allow a full rebuild")
    df.write.mode("overwrite").parquet(table_path)


# ---------------------------------------------------------------- schema memory

def remembered_schema(spark: SparkSession, folder: str, glob: str, schema_dir: str) -> T.StructType:
    """Schema of a Parquet landing folder, inferred from each file's footer once and kept between runs.

    A run opens only files that no earlier run has seen. Columns seen before are
    kept and columns that new files add are appended; a changed type raises
    :class:`~tidemark.sources.files.SchemaConflict`.
    """
    try:
        schema = T.StructType.fromJson(json.loads(spark.read.text(f"{schema_dir}/schema").first().value))
    except AnalysisException as exc:
        if not is_missing_table(exc):
            raise
        schema = T.StructType([])
    seen = loaded_files(spark, schema_dir)
    batch = (seen.agg(F.max("batch_id")).first()[0] or 0) + 1
    for paths in in_groups(pending_files(list_files(spark, folder, glob), seen)):
        found = read_files(spark, paths, "parquet", mergeSchema="true").schema
        check_compatible(schema, found)
        schema = T.StructType([*schema.fields, *(f for f in found.fields if f.name not in schema.names)])
        spark.createDataFrame([(schema.json(),)], "s string").coalesce(1).write.mode("overwrite").text(f"{schema_dir}/schema")
        note_loaded_files(schema_dir, batch, spark.createDataFrame([(path,) for path in paths], "file_path string"))
        batch += 1
    return schema
