"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.store import stored


def only_stars(edges: DataFrame) -> bool:
    """Whether no node a has two smaller neighbours b, or one while it is a smaller neighbour itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("n"))
    return nodes.where("up > 0 and n > 1").agg(F.count("*")).first()[0] == 0


def connected(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node with a link.

    `links` has a and b of one sortable type. In turn, each node's larger and
    smaller neighbours are linked to its smallest one, until every component is
    a star; the number of rounds grows with the logarithm of its size. A node
    with very many links is aggregated before it is shuffled.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
