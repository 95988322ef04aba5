"""As-of join: attach to each left row the right row of the same key that is
latest at or before the left row's time.

Written as a union of both sides followed by a running "last non-null" per
key, never as a key equi-join plus a range filter, so no key ever emits all
pairs of its left and right rows. Rows are windowed by (key, time bucket) so a
hot key is spread over many tasks; the last right row of earlier buckets is
carried forward from a table with one row per (key, bucket).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_values: Sequence[str],
    bucket: Callable[[Column], Column] = lambda t: F.to_date(t),
    prefix: str = "",
) -> DataFrame:
    """Left rows with ``<prefix><value>`` columns from the latest right row at or before ``left_time``.

    Left rows with a null key or time, or with no earlier right row, get nulls.
    A right row at exactly the left time counts (at-or-before).
    """
    keys = list(keys)
    lt = left.withColumn("__t", F.col(left_time)).withColumn("__side", F.lit(1))
    lt = lt.withColumn("__b", F.coalesce(bucket(F.col("__t")), F.lit(None).cast("date")))
    payload = F.struct(*[F.col(v) for v in right_values])
    rt = right.select(
        *keys,
        F.col(right_time).alias("__t"),
        payload.alias("__v"),
        F.lit(0).alias("__side"),
    ).where(F.col("__t").isNotNull())
    for k in keys:
        rt = rt.where(F.col(k).isNotNull())
    rt = rt.withColumn("__b", bucket(F.col("__t")))

    # Within (key, bucket): the latest right row up to each left row.
    u = lt.unionByName(rt, allowMissingColumns=True)
    w = (
        Window.partitionBy(*keys, "__b")
        .orderBy("__t", "__side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = u.withColumn("__in", F.last("__v", ignorenulls=True).over(w)).where(F.col("__side") == 1)

    # Across buckets: last right row of any earlier bucket of the key.
    edges = rt.groupBy(*keys, "__b").agg(F.max_by("__v", F.struct("__t")).alias("__last"))
    wanted = lt.select(*keys, "__b").where(F.col("__b").isNotNull()).distinct()
    marks = edges.withColumn("__k", F.lit(1)).unionByName(
        wanted.withColumn("__last", F.lit(None).cast(edges.schema["__last"].dataType)).withColumn("__k", F.lit(0))
    )
    carry_w = (
        Window.partitionBy(*keys).orderBy("__b", "__k").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        marks.withColumn("__carry", F.last("__last", ignorenulls=True).over(carry_w))
        .where(F.col("__k") == 0)
        .select(*keys, "__b", "__carry")
    )

    joined = u.join(carried, [*keys, "__b"], "left")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    v = F.when(has_key, F.coalesce("__in", "__carry"))
    out = [F.col(c) for c in left.columns] + [v.getField(x).alias(f"{prefix}{x}") for x in right_values]
    return joined.select(*out)
