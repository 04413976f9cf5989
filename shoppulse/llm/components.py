"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import stored


def connected(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node (long) can reach.

    ``links`` holds x and y. Every round hangs the larger neighbours of each node
    below its smallest one, then does the same with the smaller neighbours, until
    all that is left are stars. Nodes are never gathered: a node's minimum is
    an aggregate, joined back to its links.
    """
    edges = stored(links.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x")
        small = small.where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y")).union(least)
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("x").alias("node"), F.col("y").alias("component")).union(edges.select("y", "y").distinct())
        state = now
