"""Mix sources to target weights by systematic sampling of whole documents.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's words. Summing the expected
copies in a fixed order from one random start, a document is taken once for each
whole number that the sum passes, so every source lands near its target and no
document is taken more often than its expected copies rounded up.

The order within a source is by slice and then by size: neighbours in the order
have nearly the same size, which keeps the taken words close to the target.
Slices of bounded size also split a source that holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most_copies: float) -> DataFrame:
    """Share ``share`` times all words between sources by weight, up to ``most_copies`` times a source's own words.

    ``totals`` has one row per source (source, source_size) and no more, so its
    windows over all rows hold the list of sources, never documents. Sources
    take the weights in turn, in code point order with null last. What exceeds
    a source's limit is shared again by weight among the others: with sources in
    the order in which they reach their limits, the level per unit of weight is
    the highest that any of them would leave.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    limits = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    limits = limits.withColumn("limit", most_copies * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everyone = Window.partitionBy(F.lit(0))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    room = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = limits.withColumn("level", room / weight)
    return levels.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everyone))).drop("weight", "limit", "level")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 0,
    slice_rows: int = 20_000,
) -> DataFrame:
    """Say how often the mix takes each document of ``docs`` (doc_id, text, source and any others).

    Adds size (words of the text), source_size (words of the source), target
    (words wanted from it) and copies; columns of these names are replaced. The
    result depends on the rows and the seed alone, so reruns agree.

    A null source is a source of its own. Null and empty texts have size 0 and
    take part like others; a source with no words is not taken. Rows with equal
    or null ids are rows of their own. An empty table gives an empty table.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    totals = stored(sized.groupBy("source").agg(F.count("*").alias("_rows"), F.sum("size").alias("source_size")), "sources")
    targets = stored(source_targets(totals, weights, share, most_copies), "targets").withColumnRenamed("source", "_source")

    def sliced(rows: DataFrame) -> DataFrame:
        slices = F.ceil(F.col("_rows") / slice_rows)
        joined = rows.drop("source_size", "target", "copies").join(targets, F.col("source").eqNullSafe(F.col("_source")))
        return joined.withColumn("_slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), slices))

    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced(docs.select("doc_id", "source")).groupBy("_source", "_slice").agg(F.count("*").alias("_count"))
    places = stored(counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))), "slices")
    places = places.select(F.col("_source").alias("_of"), F.col("_slice").alias("_part"), "_before")
    placed = sliced(sized).join(places, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_slice") == F.col("_part")))

    # Sizes rise in one slice and fall in the next, so the order has no jumps between slices.
    by_size = F.when(F.col("_slice") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_source", "_slice").orderBy(by_size, "doc_id"))
    start = F.pmod(F.xxhash64("source", F.lit(f"start {seed}")), F.lit(1 << 20)) / (1 << 20)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def passed(n: Column) -> Column:
        return F.floor(start + n * rate)

    ranked = placed.withColumn("_rank", rank)
    taken = ranked.withColumn("copies", passed(F.col("_rank")) - passed(F.col("_rank") - 1))
    return taken.drop("_source", "_of", "_rows", "_slice", "_part", "_before", "_rank")
