"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geospot.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (columns ``a, b``) that is not the smallest.

    ``component`` is the smallest node that can be reached.  Rounds of large and small
    stars: every node hands its larger neighbours, then its smaller ones, to its smallest
    neighbour, until all links point to the smallest node of their component.  The number
    of rounds grows with the logarithm of the longest chain, never with a node's degree.
    """
    edges, seen = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where(
        "node > low").distinct(), None
    while True:
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(lowest, "node").where("low > node").select(
            F.col("low").alias("node"), F.col("m").alias("low")).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(lowest, "node").where("low > m").select("low", "m").union(lowest)
        edges = stored(small.toDF("node", "low").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == seen:
            return edges.select("node", F.col("low").alias("component"))
        seen = now
