"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph (a, b of type bigint).

    Returns node and root, for every node with an edge to another one; an empty graph gives no rows.
    Alternates two steps until nothing changes: link every larger neighbour of a node to its smallest
    one, then every smaller neighbour and the node itself. The number of rounds grows with the logarithm
    of the graph. Minima are combined before the shuffle, and the joins can be split at a hub.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = written(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        linked = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(linked.union(low).distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = after
