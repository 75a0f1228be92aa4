"""Connected components of a graph that may be as large as the data.

Links are rewired instead of followed: every round hangs the neighbours of each
node on the lowest of them, first the higher neighbours, then the lower ones.
Chains get shorter by about half each round, however long they are, and in the
end each node hangs on the lowest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.sources.storage import checkpoint


def _hang(neighbours: DataFrame, which) -> DataFrame:
    """Links ``a, b`` from the chosen neighbours ``b`` of each node ``a`` to the lowest one, or to the node if it is lower."""
    lowest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = neighbours.join(lowest, "a")
    return hung.where(which).select(F.col("b").alias("a"), F.col("low").alias("b")).union(hung.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its lowest node.

    Loops and repeated links do no harm.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = checkpoint(links), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        downward = _hang(both, F.col("b") > F.col("a")).where("a > b").distinct()
        links = checkpoint(_hang(downward, F.lit(True)).where("a > b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
