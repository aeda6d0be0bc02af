"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common import stored


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and all its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these. Edges have a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the undirected ``edges`` (a, b) with the least node of their component.

    Returns (node, component), the least nodes included; an edge from a node to itself is ignored.
    Two steps alternate until each component is a star around its least node, which takes a number of
    rounds that grows with the logarithm of its size. Each round's edges are stored, so that a lost
    executor costs one round at most.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a != b").select(high, low).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
        if now[0]:
            edges = stored(_smaller_to_least(_larger_to_least(edges)), "edges")
    least = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        least.select("node", F.col("node").alias("component"))
    )
