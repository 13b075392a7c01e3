"""Connected components of a graph of any size, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse import workspace

MOST_ROUNDS = 60


def _star(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours (a, b) to the smallest among them and the node itself. The
    minimum is taken task by task first, and the join splits hubs, so a hub is no hot spot."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("hub", "m").alias("m"))
    return links.join(least, F.col("a") == F.col("hub"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b): the smallest node that it is linked
    to, directly or through others. Links to itself leave a node out. Each round shortens all
    paths at once, so rounds grow with the logarithm of the longest path."""
    links = workspace.stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "components")
    state = _state(links)
    for _ in range(MOST_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _star(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b"))).filter("a != b").distinct()
        links = workspace.stored(small, "components")
        if (now := _state(links)) == state:
            nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
