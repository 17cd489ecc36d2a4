"""Connected components of a graph of pairs, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import cut_lineage


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest id around each node.

    ``larger`` moves a node's larger neighbours; otherwise its smaller ones and
    the node itself move.  Either keeps the components and shortens paths.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        itself = least.select("a", F.col("least").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(itself)
    return moved.where("a != b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) but the smallest of its component: ``b``, that smallest.

    Each round ends in a stored table, so a lost executor costs no more than
    the round; the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.where("a != b").select("a", "b").distinct()
    before = None
    while True:
        edges = cut_lineage(_stars(_stars(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
