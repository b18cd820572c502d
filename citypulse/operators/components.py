"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.sinks.files import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b), component its smallest node.

    Each round points all larger neighbours of a node at its smallest neighbour, then all
    neighbours at it, until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Links stay a table throughout; only a checksum reaches the driver.
    Nodes are numbers or text. Repeated, reversed and self links are harmless; an empty table
    gives an empty result.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(_point_at_smallest(_point_larger_at_smallest(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    # Every link now leads from a node straight to the smallest node of its component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _point_larger_at_smallest(links: DataFrame) -> DataFrame:
    """For each node: its larger neighbours linked to the smallest of its neighbours and itself."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")).where("a > b").distinct())


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """For each node: its smaller neighbours and itself linked to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return moved.union(least).distinct()
