"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barledger.session import checkpointed

# Links that one task handles with ease: two numbers each.
LINKS_PER_TASK = 200_000


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (smallest node reachable) for every linked node but the smallest ones.

    ``links`` has two columns ``a`` and ``b`` of node numbers. Nodes in no link,
    and the smallest node of each component, have no row in the result.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then does the same for the smaller neighbours. Only minima are
    aggregated, so a node with very many links is never gathered in one task.
    Every round is checkpointed, which also cuts the lineage. Tasks are as many as the
    number of links calls for; a table that fits one task is not shuffled at all.
    """
    edges = checkpointed(links.where("a is not null and b is not null and a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _digest(edges)
    while before[0]:
        tasks = -(-before[0] // LINKS_PER_TASK)
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(small.unionAll(low.select("a", F.col("low").alias("b"))).coalesce(tasks).distinct())
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
