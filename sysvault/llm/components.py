"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import by_shuffle, materialize


def _all_stars(edges: DataFrame) -> bool:
    """Whether every u has one v, and no v hangs under another node."""
    branching = edges.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u")
    hanging = edges.select(F.col("v").alias("u")).join(by_shuffle(edges.select("u")), "u", "left_semi")
    return branching.union(hanging).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links(a, b): the smallest id reachable from it.

    Alternates two rewiring steps. The large star hangs every larger neighbour
    of a node under the node's smallest one, the small star does the same for
    the smaller neighbours. Both keep components whole, and the links end as one
    star per component. Each step's links are written to the shared folder, so a
    lost executor costs one step; nothing of the graph reaches the driver.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    while not _all_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(by_shuffle(least), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(by_shuffle(lowest), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = materialize(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots.select("id", F.col("id").alias("component")))
