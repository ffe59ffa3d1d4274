"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``component``, the smallest node reachable.

    ``links`` has two columns of node ids. Every round points the larger
    neighbours of each node at its smallest one, then does the same for the
    smaller neighbours, until each component is a star around its smallest
    node. The number of rounds grows with the logarithm of the longest chain.
    """
    first, second = (F.col(c) for c in links.columns)
    edges = stored(links.where(first != second).select(first.alias("a"), second.alias("b")).distinct())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        both = edges.union(edges.select("b", "a"))
        # Stored, so that the joins below are between plain shuffles and a node
        # with very many neighbours is split over several tasks.
        smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        larger = stored(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = stored(larger.groupBy("a").agg(F.min("b").alias("m")))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, before = stored(smaller.union(smallest).distinct()), now
