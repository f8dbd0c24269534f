"""Connected components of a graph that lies in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sinks.writers import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (component) of every node in ``links`` (a, b).

    Alternates two steps until no link changes: every node connects its larger
    neighbours, then itself and its smaller neighbours, to the smallest of
    them. The number of rounds grows with the logarithm of the longest path.
    Nulls and links of a node with itself are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def to_smallest(edges: DataFrame) -> DataFrame:
        """``edges`` (node, other): every other one linked to the node's smallest."""
        smallest = edges.groupBy("node").agg(F.min("other").alias("smallest"))
        return edges.join(smallest, "node")

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, mark(edges)
    while now != before:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        large = to_smallest(both).where("other > node").select(
            F.col("other").alias("a"), F.least("node", "smallest").alias("b")).distinct()
        small = to_smallest(large.toDF("node", "other"))
        edges = small.where("other <> smallest").select(F.col("other").alias("a"), F.col("smallest").alias("b")).union(
            small.select("node", "smallest")).distinct().checkpoint()
        before, now = now, mark(edges)
    nodes = edges.toDF("node", "component")
    return nodes.union(nodes.select("component", "component")).distinct()
