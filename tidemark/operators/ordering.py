"""Per-key ordering operators that stay correct and balanced when one key is hot.

* :func:`latest_by` keeps the last row per key under a total order. It is an
  aggregate (``max_by``), so each map task first reduces its share of a key to
  one row; a key holding a third of the input never lands whole in one task.
* :func:`with_neighbor` attaches the next (or previous) row's values per key.
  A plain window over the key sorts all of a hot key's rows in one task, so
  when given a ``bucket`` (an expression non-decreasing in the order, such as
  the day of the sequence) it windows over (key, bucket) instead and finds the
  neighbours of bucket edges over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (all columns kept).

    ``order`` should make rows of a key distinct; otherwise any greatest row wins.
    """
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*_cols(rest)), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("__w")).select(*keys, "__w.*")


def upsert_latest(stored: DataFrame | None, new: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``new`` rows into a stored latest-per-key table: the greatest row by ``order`` wins.

    Because the winner is a maximum, applying rows in any grouping or order,
    or twice, gives the same table. Write the result to a new location.
    """
    both = new if stored is None else stored.unionByName(new)
    return latest_by(both, keys, order)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is least by ``order``."""
    rest = [c for c in df.columns if c not in keys]
    winner = F.min_by(F.struct(*_cols(rest)), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(winner.alias("__w")).select(*keys, "__w.*")


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    direction: str = "next",
    prefix: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``<prefix><value>`` columns holding the neighbouring row's values per key.

    ``direction`` is ``next`` (lead) or ``prev`` (lag) in ``order``, which must
    be a total order within a key. ``bucket`` must be non-null and
    non-decreasing along ``order``; rows then sort within (key, bucket) only.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    prefix = prefix if prefix is not None else f"{direction}_"
    payload = F.struct(*_cols(values))
    out_cols = [F.col(f"__n.{v}").alias(f"{prefix}{v}") for v in values]
    # The previous row is the next one of the reverse order.
    along = [F.col(c) if direction == "next" else F.col(c).desc() for c in order]

    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*along)
        return df.withColumn("__n", F.lead(payload).over(w)).select(*df.columns, *out_cols)

    b = "__bucket"
    inner = Window.partitionBy(*keys, b).orderBy(*along)
    rows = df.withColumn(b, bucket).withColumns({
        "__n": F.lead(payload).over(inner),
        "__first": F.first(payload).over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    # Only a bucket's last row needs another bucket: the first row of the next one. Both parts read one shuffle.
    across = Window.partitionBy(*keys).orderBy(b if direction == "next" else F.col(b).desc())
    last = rows.where("__n is null").withColumn("__n", F.lead("__first").over(across))
    return rows.where("__n is not null").unionByName(last).select(*df.columns, *out_cols)
