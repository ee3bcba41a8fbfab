"""Connected components of a graph given by its edges, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.session import materialize


def _contract(edges: DataFrame, up: bool) -> DataFrame:
    """Hang neighbours on the smallest node that a node knows.

    Upwards, every node moves its larger neighbours there; downwards, itself and
    its smaller neighbours.  Both keep the components as they are.
    """
    if up:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if up:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        own = least.select("a", F.col("least").alias("b"))
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (``a, b``, longs).

    The component is its smallest node.  Loops, repeated edges and both
    directions of one edge are allowed; an empty table gives no rows.  Each pass
    is written to shared storage; the number of passes grows with the logarithm
    of the longest path.
    """
    edges = edges.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = materialize(_contract(_contract(edges, up=True), up=False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)
