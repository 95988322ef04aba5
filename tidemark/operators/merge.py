"""Conditional merge of a source into a keyed target, with versions on plain Parquet.

``merge`` classifies every (target, source) row pair from one full outer join
on the key and picks one action per row from an ordered list of clauses (the
first true clause wins), like ``MERGE INTO ... WHEN MATCHED ... WHEN NOT
MATCHED``. Null keys never match. Two source rows matching one target row is
an error raised before anything is produced.

Without a transactional table format, a merge returns new DataFrames: the
merged table and its row-level changes. :class:`VersionedTable` writes each
version's table and changes to their own folders, never over an input, so every
version stays readable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

T_PREFIX = "__t_"
S_PREFIX = "__s_"


def tgt(name: str) -> Column:
    """A target column inside merge conditions and assignments."""
    return F.col(T_PREFIX + name)


def src(name: str) -> Column:
    """A source column inside merge conditions and assignments."""
    return F.col(S_PREFIX + name)


@dataclass(frozen=True)
class WhenMatchedUpdate:
    condition: Column | None
    assignments: dict[str, Column] = field(default_factory=dict)
    action: str = "update"


@dataclass(frozen=True)
class WhenMatchedDelete:
    condition: Column | None
    action: str = "delete"


@dataclass(frozen=True)
class WhenNotMatchedInsert:
    condition: Column | None
    values: dict[str, Column] = field(default_factory=dict)
    action: str = "insert"


class DuplicateSourceMatch(RuntimeError):
    """More than one source row matched a target row; the merge is ambiguous."""


def _true(c: Column | None) -> Column:
    return F.lit(True) if c is None else F.coalesce(c, F.lit(False))


@dataclass
class MergeOutcome:
    """The classified rows of one merge (lazy; nothing is computed until used)."""

    rows: DataFrame
    target_columns: list[str]
    key: str
    clauses: Sequence

    def result(self) -> DataFrame:
        """The target after the merge, in the target's column order."""
        a = F.coalesce(F.col("__action"), F.lit("none"))
        kept = self.rows.where(
            (F.col("__in_t") & (a != "delete")) | (~F.col("__in_t") & (a == "insert"))
        )
        return kept.select(*[v.alias(c) for c, v in self._assigned().items()])

    def changes(self) -> DataFrame:
        """Row-level changes: change_type, key, and the target's columns before and after."""
        after = self.result_columns()
        a = F.col("__action")
        changed = self.rows.where(a.isin("update", "delete", "insert"))
        return changed.select(
            a.alias("change_type"),
            *[tgt(c).alias(f"before_{c}") for c in self.target_columns],
            *[v.alias(f"after_{c}") for c, v in after.items()],
        )

    def _assigned(self) -> dict[str, Column]:
        """Each target column after the row's action (the old value when nothing assigns it)."""
        a = F.coalesce(F.col("__action"), F.lit("none"))
        cols = {}
        for c in self.target_columns:
            v = tgt(c)
            for cl in self.clauses:
                if isinstance(cl, WhenMatchedUpdate) and c in cl.assignments:
                    v = F.when(a == F.lit(cl.action), cl.assignments[c]).otherwise(v)
                if isinstance(cl, WhenNotMatchedInsert):
                    v = F.when(a == F.lit(cl.action), cl.values.get(c, F.lit(None))).otherwise(v)
            cols[c] = v.cast(self.rows.schema[T_PREFIX + c].dataType)
        return cols

    def result_columns(self) -> dict[str, Column]:
        """Columns after the change; null on every column of a deleted row."""
        a = F.coalesce(F.col("__action"), F.lit("none"))
        return {c: F.when(a != "delete", v) for c, v in self._assigned().items()}

    def actions(self, source_columns: Sequence[str]) -> DataFrame:
        """Per source row: its columns, whether it matched, and the action it takes (``none`` if no clause)."""
        srows = self.rows.where(F.col("__in_s"))
        return srows.select(
            *[src(c).alias(c) for c in source_columns],
            F.col("__matched").alias("matched"),
            F.coalesce(F.col("__action"), F.lit("none")).alias("action"),
        )


def merge(target: DataFrame, source: DataFrame, key: str, clauses: Sequence, check_duplicates: bool = True) -> MergeOutcome:
    """Classify the merge of ``source`` into ``target`` on ``key``.

    Both sides meet in one full outer join on the key.

    With ``check_duplicates``, source keys occurring more than once are checked
    against the target's keys first, raising :class:`DuplicateSourceMatch`
    before any output is produced.
    """
    if check_duplicates:
        dups = source.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)
        if target.select(key).join(dups, key, "left_semi").limit(1).count():
            raise DuplicateSourceMatch(f"several source rows match one target row on {key}")

    t = target.select(*[F.col(c).alias(T_PREFIX + c) for c in target.columns], F.lit(True).alias("__in_t"))
    s = source.select(*[F.col(c).alias(S_PREFIX + c) for c in source.columns], F.lit(True).alias("__in_s"))
    on = tgt(key) == src(key)
    j = t.join(s, on, "full_outer")
    j = j.withColumns({
        "__in_t": F.coalesce("__in_t", F.lit(False)),
        "__in_s": F.coalesce("__in_s", F.lit(False)),
    })
    matched = F.col("__in_t") & F.col("__in_s")
    j = j.withColumn("__matched", matched)

    action = None
    for cl in clauses:
        side = matched if isinstance(cl, (WhenMatchedUpdate, WhenMatchedDelete)) else (F.col("__in_s") & ~matched)
        cond = side & _true(cl.condition)
        action = F.when(cond, F.lit(cl.action)) if action is None else action.when(cond, F.lit(cl.action))
    j = j.withColumn("__action", action if action is not None else F.lit(None).cast("string"))
    return MergeOutcome(j, list(target.columns), key, list(clauses))


class VersionedTable:
    """A table kept as the rows that each version changed; no version is stored in full.

    ``<root>/changes/version=<n>/`` holds the changed rows and
    ``<root>/versions/version=<n>/`` the operation, so a version that changed
    nothing, or left the table empty, is known too.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    def write(self, version: int, changes: DataFrame, operation: str) -> None:
        changes.write.mode("errorifexists").parquet(f"{self.root}/changes/version={version}")
        log = self.spark.createDataFrame([(operation,)], "operation string").coalesce(1)
        log.write.mode("errorifexists").parquet(f"{self.root}/versions/version={version}")

    def read(self, version: int) -> DataFrame:
        """The table at a version: for each key, the rows of the last version that changed it.

        A merge treats all rows of a key alike, so these are all its rows. Rows
        without a key never match and stay as they were inserted.
        """
        changes = self.changes().filter(F.col("version") <= version)
        key = F.coalesce(f"after_{self.key}", f"before_{self.key}")
        last = F.max("version").over(Window.partitionBy("key"))
        current = changes.withColumn("key", key).withColumn("last", last).filter("(key is null or version = last) and change_type <> 'delete'")
        return current.select(*[F.col(c).alias(c.removeprefix("after_")) for c in changes.columns if c.startswith("after_")])

    def versions(self) -> DataFrame:
        """One row per version: version and operation."""
        return self.spark.read.parquet(f"{self.root}/versions")

    def changes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/changes")
