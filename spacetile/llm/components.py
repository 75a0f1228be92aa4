"""Connected components of a graph given by its links, however large."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetile.sources.storage import checkpoint


def _to_least(links: DataFrame) -> DataFrame:
    """For each node ``a``, links from its neighbours ``b`` to the least of them and itself. The least is summed up before the join, so a node with very many neighbours is no burden."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(least, "a")


def connected(links: DataFrame) -> DataFrame:
    """``id, component_id`` for each node of ``links`` (``a, b``), the component being its smallest id.

    Each round hangs the larger neighbours of every node on its smallest one, and then the smaller ones,
    which halves the distances; it ends when nothing moves. Loops and repeated links do no harm.
    """
    links = checkpoint(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_least(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        links = checkpoint(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(links.select("b", "b").distinct())


def labels_of(linked: np.ndarray) -> np.ndarray:
    """For a small symmetric link matrix, the index of the first node of each node's component."""
    n = len(linked)
    label = np.arange(n)
    while True:
        least = np.minimum(label, np.where(linked, label, n).min(1, initial=n))
        least = least[least]
        if (least == label).all():
            return label
        label = least
