"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them; a node's smaller neighbours, or only its larger ones."""
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
    own = smallest.select("a", F.col("root").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own).filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node it can reach: columns node, component.

    Alternates two steps, large-star and small-star, until the links are stars
    around the smallest nodes. Each step is a grouped minimum and a join, so a
    hub's links stay spread over tasks. Self-links and repeated links don't
    matter; rows with a null end are left out; no links give an empty table.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
