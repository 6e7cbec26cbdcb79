"""Connected components of a graph held as a table of links.

Works by alternating two steps until nothing changes. In the first, every node
passes its least neighbour to the greater ones; in the second, to the smaller
ones. Each step only groups and joins links, so a hub with very many links is
combined before the shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import write_table


def _least(links: DataFrame) -> DataFrame:
    """The least node among each node ``a`` and its neighbours ``b``."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .filter("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = _least(down)
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Links from a node to itself are ignored, so a node without others is absent.
    An empty table of links gives an empty result.
    """
    links, before = write_table(links.filter("a != b").select("a", "b").distinct(), "links"), None
    while True:
        links = write_table(_small_star(_large_star(links)), "links")
        # sums of hashes tell whether any link changed
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
