"""Batch file ingestion: glob scans, lineage stamps, idempotent loads, rescued data.

* :func:`read_files` scans the files of a folder whose names match a glob.
* :func:`with_lineage` stamps rows with the load instant and the source file.
* :func:`list_files` and :func:`pending_files` compare a folder listing with
  the files a table already holds, by full path.
* :func:`load_new_files` appends only files not loaded before (a repeated load
  inserts nothing), merging added columns and rejecting changed types.
* :func:`read_json_with_rescue` keeps fields that do not fit a declared schema
  in a ``_rescued_data`` JSON column instead of failing or dropping the line.

File identity is ``_metadata.file_path`` on both sides of every comparison, so
listing and loaded rows use the same (URL-encoded) form, and the loaded rows
themselves carry it: data and tracking cannot disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tidemark.session import is_missing_table

SOURCE_PATH = "_source_path"
# Readers of a table skip folders that begin with an underscore.
LOADED_FILES = "_loaded_files"
FILES_PER_GROUP = 10_000


def relative_path(path: Column | str, root: str) -> Column:
    """A file's path below ``root`` (any URI form of it), decoded; null for files outside it."""
    import re
    from urllib.parse import urlparse

    p = F.url_decode(F.col(path) if isinstance(path, str) else path)
    base = urlparse(root).path.rstrip("/") if "://" in root or root.startswith("file:") else root.rstrip("/")
    return F.when(p.contains(base + "/"), F.regexp_extract(p, re.escape(base + "/") + r"(.*)$", 1))


def read_files(
    spark: SparkSession,
    path: str | Sequence[str],
    fmt: str,
    glob: str | None = None,
    schema: T.StructType | str | None = None,
    recursive: bool = False,
    **options,
) -> DataFrame:
    """Batch scan of ``fmt`` files under ``path`` whose names match ``glob``."""
    r = spark.read.format(fmt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if schema is not None:
        r = r.schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path if isinstance(path, str) else list(path))


def with_lineage(df: DataFrame, time_col: str = "processing_time", file_col: str = "source_file",
                 path_col: str | None = None) -> DataFrame:
    """Add the load instant and the source file name (and optionally its full path)."""
    cols = {time_col: F.current_timestamp(), file_col: F.col("_metadata.file_name")}
    if path_col:
        cols[path_col] = F.col("_metadata.file_path")
    return df.withColumns(cols)


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` as (file_path, file_name, length, modified); no file content is read."""
    r = spark.read.format("binaryFile")
    if glob:
        r = r.option("pathGlobFilter", glob)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    return r.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("length"),
        F.col("modificationTime").alias("modified"),
    )


def pending_files(listing: DataFrame, loaded_paths: DataFrame) -> DataFrame:
    """Listed files absent from ``loaded_paths`` (a one-column frame of full paths)."""
    loaded = loaded_paths.select(F.col(loaded_paths.columns[0]).alias("file_path")).distinct()
    return listing.join(loaded, "file_path", "left_anti")


class SchemaConflict(ValueError):
    """A column in new files has a different type from the table's."""


def check_compatible(table: T.StructType, incoming: T.StructType) -> None:
    """Allow added columns; reject a column whose type changed."""
    known = {f.name: f.dataType for f in table.fields}
    changed = [f"{f.name}: {known[f.name].simpleString()} -> {f.dataType.simpleString()}"
               for f in incoming.fields if f.name in known and known[f.name] != f.dataType]
    if changed:
        raise SchemaConflict("changed column types: " + ", ".join(changed))


@dataclass
class LoadReport:
    files_loaded: int
    num_inserted_rows: int

    @property
    def num_affected_rows(self) -> int:
        return self.num_inserted_rows


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.option("mergeSchema", "true").parquet(path).schema
        return True
    except AnalysisException as exc:
        if is_missing_table(exc):
            return False
        raise


def read_table_merged(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table written by successive loads, with all their columns merged."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The files that a table was loaded from: file_path and the number of the load, batch_id."""
    try:
        return spark.read.parquet(f"{table_path}/{LOADED_FILES}").select("file_path", "batch_id")
    except AnalysisException as missing:
        if is_missing_table(missing):
            return spark.createDataFrame([], "file_path string, batch_id int")
        raise


def note_loaded_files(table_path: str, batch_id: int, files: DataFrame) -> None:
    """Note the files (file_path) of one load; noting the same load again replaces its files."""
    files.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/{LOADED_FILES}/batch_id={batch_id}")


def in_groups(files: DataFrame, most: int = FILES_PER_GROUP) -> Iterator[list[str]]:
    """The paths (file_path) of ``files`` in lists of at most ``most``, so that no list grows with the backlog."""
    paths = (row.file_path for row in files.select("file_path").toLocalIterator())
    while group := list(islice(paths, most)):
        yield group


def load_new_files(
    spark: SparkSession,
    table_path: str,
    source: str,
    fmt: str = "parquet",
    glob: str | None = None,
    recursive: bool = False,
    files_per_load: int = FILES_PER_GROUP,
) -> LoadReport:
    """Append the files under ``source`` that the table does not hold yet.

    What the table holds is looked up in a small table of loaded files beside it.
    New files are loaded in groups, each into a folder of its own that is noted
    only once it is complete, so a load that was cut off is done again instead
    of twice. Rows carry their file's full path in ``_source_path``. Added
    columns are kept (the table is read with ``mergeSchema``); a changed type
    raises :class:`SchemaConflict` before the group is appended.
    """
    done = loaded_files(spark, table_path)
    batch = (done.agg(F.max("batch_id")).first()[0] or 0) + 1
    files = rows = 0
    for paths in in_groups(pending_files(list_files(spark, source, glob, recursive), done), files_per_load):
        try:
            new = read_files(spark, paths, fmt, mergeSchema="true")
        except Py4JJavaError as conflict:
            if "CANNOT_MERGE_SCHEMAS" not in str(conflict.java_exception):
                raise
            raise SchemaConflict("a column has different types in the new files") from conflict
        new = new.withColumn(SOURCE_PATH, F.col("_metadata.file_path"))
        if _table_exists(spark, table_path):
            check_compatible(read_table_merged(spark, table_path).schema, new.schema)
        obs = Observation("load")
        new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch}")
        note_loaded_files(table_path, batch, spark.createDataFrame([(path,) for path in paths], "file_path string"))
        files, rows, batch = files + len(paths), rows + int(obs.get["rows"]), batch + 1
    return LoadReport(files, rows)


def _field_fits(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return value.isNull() | value.try_cast(dtype).isNotNull()


def read_json_with_rescue(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = "*.json",
                          recursive: bool = True, rescued_col: str = "_rescued_data") -> DataFrame:
    """JSON Lines read against ``schema``; unknown or misfit fields go to ``rescued_col``.

    Each line is parsed once into a map of variants; declared fields are cast
    from it with ``try_cast``. Every other field, and a value that does not fit
    its type, is kept with its JSON type; a line that is not a JSON object is
    kept whole. ``rescued_col`` is null when nothing is rescued. Adds
    ``source_file``.
    """
    raw = read_files(spark, path, "text", glob=glob, recursive=recursive)
    m = F.from_json("value", T.MapType(T.StringType(), T.VariantType()))
    parsed = raw.select("value", m.alias("m"), F.col("_metadata.file_name").alias("source_file"))
    names = [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    def misfit(k: Column, v: Column) -> Column:
        ok = F.lit(False)
        for n in names:
            ok = ok | ((k == F.lit(n)) & _field_fits(v.try_cast("string"), types[n]))
        return ~ok

    rescued = F.map_filter("m", misfit)
    cols = [F.col("m").getItem(n).try_cast("string").try_cast(types[n]).alias(n) for n in names]
    return parsed.select(
        *cols,
        F.when(F.col("m").isNull() & (F.trim("value") != ""), F.col("value")).when(F.size(rescued) > 0, F.to_json(rescued)).alias(rescued_col),
        "source_file",
    )
