"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlake.llm.common import stage


def _to_least(links: DataFrame) -> DataFrame:
    """Point every node's neighbours, and the node, at the least of them.

    ``links`` has each link once as (node, other); the least neighbour comes
    from a partial aggregation and a join, so a node with very many links isn't
    gathered in one task.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return (links.join(least, "node").select("node", "other", F.least("node", "least").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), the component being its least node.

    ``links`` holds pairs (node, other) of longs in any order.  Two steps take
    turns until nothing changes: larger neighbours move to a node's least
    neighbour, then smaller ones do.  Each turn shortens all chains at once, so
    the number of turns grows with the logarithm of the longest chain.
    """
    high, low = F.greatest("node", "other"), F.least("node", "other")
    digest = (F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    edges = stage(links.select(high.alias("node"), low.alias("other")).where("node > other").distinct(), "links")
    state = edges.agg(*digest).first()
    while True:
        both = edges.union(edges.select("other", "node"))
        large = (_to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .where("node > other"))
        pointed = _to_least(large)
        small = (pointed.select(F.col("other").alias("node"), F.col("least").alias("other"))
                 .union(pointed.select("node", F.col("least").alias("other"))).where("node > other").distinct())
        edges = stage(small, "links")
        now = edges.agg(*digest).first()
        if now == state:
            least = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return edges.select("node", F.col("other").alias("component")).union(least)
        state = now
