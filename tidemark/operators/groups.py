"""Connected groups of linked ids, however long the chains between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import store_table


def _to_least(links: DataFrame, outwards: bool) -> DataFrame:
    """Link the neighbours of every id to the least id around it.

    ``outwards`` moves the greater neighbours, otherwise the id and its lesser ones.
    The least id is found by an aggregate, so an id with very many links is reduced before the shuffle.
    """
    seen = links.select("id", "other")
    if outwards:
        seen = seen.union(links.select("other", "id"))
    least = seen.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    moved = seen.join(least, "id")
    if outwards:
        moved = moved.where("other > id").select(F.col("other").alias("id"), F.col("least").alias("other"))
    else:
        moved = moved.select(F.col("other").alias("id"), F.col("least").alias("other")).union(least)
    return moved.where("id > other").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The least id that each linked id can reach, as (id, group_id); ids that are the least of their group have no row.

    ``links`` holds pairs (id, other) in any direction; repeated pairs, pairs of
    equal ids and pairs with a null add nothing. Each pass halves long chains,
    and its links are stored, so a lost executor costs one pass at most.
    """
    known = links.where("id is not null and other is not null")
    pairs = known.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other"))
    found = store_table(pairs.where("id > other").distinct(), "links")
    before = None
    while (state := tuple(found.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(20,0)"))).first())) != before:
        before = state
        found = store_table(_to_least(_to_least(found, True), False), "links")
    return found.withColumnRenamed("other", "group_id")
